"""Write a compacted copy of the message log that rebuilds the same tables from fewer messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.folders import Folder
from airtally.records import LOG_PARTITION_KEY, LONG, MESSAGE, build_schema

COMPACTED_MESSAGE = build_schema(MESSAGE, superseded=LONG)


def compact_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message per log partition and key, with a count of those it `superseded`.

    A key is deleted if its latest message is a tombstone (null value). Unkeyed messages are all
    retained and are not shuffled.
    """
    is_unkeyed = F.col("msg_key").isNull()
    latest = (
        messages.filter(~is_unkeyed)
        .groupBy(*LOG_PARTITION_KEY, "msg_key")
        .agg(
            F.max(F.struct("msg_offset", "msg_value", "msg_ts", "ts_type")).alias(
                "newest"
            ),
            (F.count("*") - 1).alias("superseded"),
        )
        .select(*LOG_PARTITION_KEY, "msg_key", "newest.*", "superseded")
        .filter(F.col("msg_value").isNotNull())
    )
    unkeyed = messages.filter(is_unkeyed).withColumn("superseded", F.lit(0))
    return latest.to(COMPACTED_MESSAGE).union(unkeyed.to(COMPACTED_MESSAGE))


def write_compacted(messages: DataFrame, target: Folder) -> DataFrame:
    """Write the compacted messages to `target` as a replayable log and return them."""
    target.write_once(compact_messages(messages))
    return target.read(COMPACTED_MESSAGE)
