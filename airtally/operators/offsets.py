"""Consumer offset tracking for the message log.

An offset table has one row per topic and partition, regardless of log size. Spark therefore
broadcasts it automatically, and the joins here do not shuffle the messages.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.records import LOG_PARTITION_KEY, STORED_OFFSET

# Kafka `startingOffsets` values for the start of a topic, and the start or end of a partition.
EARLIEST = "earliest"
EARLIEST_OFFSET = -2
LATEST_OFFSET = -1


def get_max_offsets(messages: DataFrame) -> DataFrame:
    """Return the highest offset per topic and partition as `last_offset`."""
    return messages.groupBy(*LOG_PARTITION_KEY).agg(
        F.max("msg_offset").alias("last_offset")
    )


def get_offsets_before(messages: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the offsets to resume after in order to replay all messages from `timestamp` onward.

    Timestamps can be out of order, so this rewinds to the lowest offset at or after `timestamp`.
    A partition with no such message stays at its latest offset.
    """
    first_replay_offset = F.min(
        F.when(F.col("msg_ts") >= timestamp, F.col("msg_offset"))
    )
    last_offset = F.coalesce(first_replay_offset - 1, F.max("msg_offset"))
    return messages.groupBy(*LOG_PARTITION_KEY).agg(last_offset.alias("last_offset"))


def with_last_offset(df: DataFrame, stored_offsets: DataFrame) -> DataFrame:
    """Add the stored `last_offset` for each row's partition, or null if there is none."""
    return df.join(stored_offsets, list(LOG_PARTITION_KEY), "left")


def is_unread(reread_last: bool = False) -> Column:
    """Return whether a message is after its `last_offset`, if any (inclusive if `reread_last`)."""
    offset = F.col("msg_offset")
    last_offset = F.col("last_offset")
    return last_offset.isNull() | (
        offset >= last_offset if reread_last else offset > last_offset
    )


def unread(
    messages: DataFrame, stored_offsets: DataFrame, reread_last: bool = False
) -> DataFrame:
    """Return the messages a consumer would read when resuming from `stored_offsets`.

    The offsets are inlined as simple comparisons, so predicate pushdown skips consumed messages.
    """
    offset = F.col("msg_offset")
    conditions = [
        (F.col("topic") != topic)
        | (F.col("partition_id") != partition)
        | (offset >= last_offset if reread_last else offset > last_offset)
        for topic, partition, last_offset in stored_offsets.select(*STORED_OFFSET.names)
        .dropna()
        .collect()
    ]
    return messages.filter(_all_of(conditions)) if conditions else messages


def filter_committed(messages: DataFrame, stored_offsets: DataFrame) -> DataFrame:
    """Return the messages that `stored_offsets` marks as processed."""
    return (
        with_last_offset(messages, stored_offsets)
        .filter(~is_unread())
        .select(messages.columns)
    )


def build_starting_offsets(
    stored_offsets: DataFrame, partitions: DataFrame
) -> DataFrame:
    """Build the per-topic `startingOffsets` values for resuming at and after `stored_offsets`.

    The value must list every partition, but the offset table only covers those that have received
    data. `partitions` is any table with the topic and partition_id of the rest.
    """
    partition_offsets = (
        stored_offsets.unionByName(
            partitions.select(*LOG_PARTITION_KEY), allowMissingColumns=True
        )
        .groupBy(*LOG_PARTITION_KEY)
        .agg(F.max("last_offset").cast("decimal(20, 0)").alias("last_offset"))
    )

    def format_offsets(increment: int) -> Column:
        start = F.coalesce(F.col("last_offset") + increment, F.lit(EARLIEST_OFFSET))
        offset_map = F.map_from_entries(
            F.sort_array(F.collect_list(F.struct("partition_id", start)))
        )
        offsets_json = F.to_json(F.create_map("topic", offset_map))
        return F.when(F.count("last_offset") > 0, offsets_json).otherwise(EARLIEST)

    return partition_offsets.groupBy("topic").agg(
        F.count("*").alias("partition_count"),
        format_offsets(0).alias("start_at_stored"),
        format_offsets(1).alias("start_after_stored"),
    )


def _all_of(conditions: list[Column]) -> Column:
    """AND the conditions as a balanced tree, which stays shallow for thousands of partitions."""
    mid = len(conditions) // 2
    return (
        _all_of(conditions[:mid]) & _all_of(conditions[mid:]) if mid else conditions[0]
    )
