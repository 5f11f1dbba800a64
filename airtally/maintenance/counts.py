"""Count table maintenance: backfill from the archive and republish to a topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.keys import all_not_null
from airtally.operators.counts import count_plays
from airtally.operators.messages import encode_counts
from airtally.operators.ranking import number_rows
from airtally.records import COUNT_KEY
from airtally.stores.tables import FileTable
from airtally.stores.topics import FileTopic


def backfill(table: FileTable, events: DataFrame) -> DataFrame:
    """Recompute play counts from `events` and upsert them into the table.

    Each count is written as the next revision of the row it replaces, so replayed messages cannot
    overwrite it but the next new message can. Returns all table rows with their `previous_count`
    and `outcome`.
    """
    key_cols = list(COUNT_KEY)
    existing = table.read_versioned()
    recomputed = count_plays(events.filter(all_not_null(*key_cols)))
    next_revision = F.coalesce("revision", F.lit(0)) + 1
    table.upsert(
        recomputed.join(existing.drop("play_count"), key_cols, "left").withColumn(
            "revision", next_revision
        )
    )

    previous = existing.select(
        *key_cols, F.struct(F.col("play_count"), F.col("revision")).alias("previous")
    )
    outcome = (
        F.when(F.col("previous").isNull(), "inserted")
        .when(F.col("revision").eqNullSafe(F.col("previous.revision")), "kept")
        .when(F.col("play_count") == F.col("previous.play_count"), "unchanged")
        .otherwise("updated")
    )
    return (
        table.read_versioned()
        .join(previous, key_cols, "left")
        .select(
            *key_cols,
            "play_count",
            F.col("previous.play_count").alias("previous_count"),
            outcome.alias("outcome"),
        )
    )


def republish(counts: DataFrame, topic: FileTopic, snapshot: str) -> None:
    """Publish counts as unkeyed messages to partition 0, in key order, once per `snapshot`."""
    if topic.has_published(snapshot):
        return
    start_offset = topic.next_offsets().get(0, 0)
    numbered = number_rows(counts, COUNT_KEY, "msg_offset", start_offset)
    messages = encode_counts(numbered, keyed=False, keep=["msg_offset"])
    topic.append(messages.withColumn("partition_id", F.lit(0)), snapshot)
