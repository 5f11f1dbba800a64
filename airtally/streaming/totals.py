"""Running totals per artist over a stream of count messages.

Messages contain cumulative counts. An additive total sums all of them, so it measures message
traffic for an artist. A cumulative total sums only the latest count per key, which gives the actual
number of plays. Totals that overflow 64 bits are null.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.folders import BatchFolders, Folder
from airtally.functions.keys import WIDE_INTEGER, decimal_sum
from airtally.operators.messages import parse_count_messages
from airtally.records import (
    ARTIST_TOTAL,
    COUNT_KEY,
    LOG_ORDER_COLUMNS,
    LOG_PARTITION_KEY,
    LONG,
    STORED_OFFSET,
    TEXT,
    build_schema,
)
from airtally.session import cached
from airtally.stores.tables import (
    COUNTS,
    OFFSETS,
    FileTable,
    TableSpec,
    open_state_table,
)
from airtally.stores.topics import Topic
from airtally.streaming.queries import Stream, run_available_now
from airtally.streaming.sinks import upsert_into, with_batch_id

ADDITIVE_TOTALS = TableSpec(ARTIST_TOTAL, ("artist",))
SAVED_TOTAL = build_schema(ARTIST_TOTAL, messages_added=LONG)

_CUMULATIVE_TOTALS = TableSpec(
    build_schema(artist=TEXT, play_total=WIDE_INTEGER, radio_titles=LONG), ("artist",)
)


def compute_additive_totals(counts: DataFrame, seed: int = 0) -> DataFrame:
    """Return `seed` plus the running sum of `play_count` per artist, for use in update mode."""
    total = decimal_sum(F.col("play_count")) + seed
    return counts.groupBy("artist").agg(total.try_cast("long").alias("play_total"))


@dataclass(frozen=True)
class CumulativeTotals:
    """Each artist's actual play total and the number of keys that contribute to it."""

    folder: Folder

    def follow(self, counts: DataFrame, checkpoint: Folder) -> Stream:
        """Build the stream that upserts totals for the artists in each micro-batch.

        A state table in the checkpoint holds the latest count per key. Totals are updated from
        deltas against that state, which avoids re-aggregating a popular artist's other keys. New
        totals are staged before any table is modified, and a replay reuses the staged totals.
        """
        latest_counts = open_state_table(checkpoint / "latest_counts", COUNTS)
        totals_table = self._table()
        staged_totals = BatchFolders(
            checkpoint / "new_totals", _CUMULATIVE_TOTALS.row, keep=10
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(COUNTS.winners(batch_df)) as updates:
                deltas = _compute_deltas(
                    updates, latest_counts.read_versioned(only=updates)
                )
                previous_totals = totals_table.read_versioned(only=updates).select(
                    deltas.columns
                )
                totals = (
                    deltas.union(previous_totals)
                    .groupBy("artist")
                    .sum("play_total", "radio_titles")
                )
                staged_totals.write(totals.toDF(*deltas.columns), batch_id)
                totals_table.upsert(
                    with_batch_id(staged_totals.read(batch_id), batch_id)
                )
                latest_counts.upsert(updates)

        return Stream(counts.writeStream.foreachBatch(process_batch), checkpoint)

    def read(self) -> DataFrame:
        return (
            self._table()
            .read()
            .withColumn("play_total", F.col("play_total").try_cast(LONG))
        )

    def _table(self) -> FileTable:
        return open_state_table(self.folder, _CUMULATIVE_TOTALS)


@dataclass(frozen=True)
class SavedTotals:
    """Additive totals persisted as numbered savepoints, independent of streaming checkpoints.

    A savepoint commits the totals and their offsets atomically, so a failure cannot cause a later
    run to double-count messages.
    """

    folder: Folder

    def start_from(self, totals: DataFrame, offsets: DataFrame) -> "SavedTotals":
        """Create the initial savepoint if it does not exist."""
        self._save(0, totals.withColumn("messages_added", F.lit(0)), offsets)
        return self

    def totals(self) -> DataFrame:
        """Return the latest totals and the number of messages the last run added to each."""
        return (self._latest() / "totals").read(SAVED_TOTAL)

    def offsets(self) -> DataFrame:
        return (self._latest() / "offsets").read(STORED_OFFSET)

    def catch_up(self, topic: Topic, checkpoints: Folder, seed: int = 0) -> None:
        """Add messages after the saved offsets and write a savepoint. New artists start at `seed`."""
        savepoint_id = int(self._latest().name) + 1
        checkpoint = checkpoints / f"totals_for_savepoint_{savepoint_id}"
        keys = ("artist", *LOG_PARTITION_KEY)
        sums = (
            parse_count_messages(topic.stream(self.offsets()))
            .groupBy(*keys)
            .agg(
                decimal_sum(F.col("play_count")).alias("amount"),
                F.count("*").alias("messages"),
                F.max("msg_offset").alias("last_offset"),
            )
        )
        sums_table = FileTable(checkpoint / "sums", TableSpec(sums.schema, keys))
        run_available_now(upsert_into(sums, sums_table, checkpoint))

        deltas = sums_table.read()
        has_saved_total = F.count("messages_added") > 0
        start_total = F.when(has_saved_total, F.max("play_total")).otherwise(seed)
        total = start_total + F.coalesce(F.sum("amount"), F.lit(0))
        totals = (
            self.totals()
            .unionByName(deltas, allowMissingColumns=True)
            .groupBy("artist")
            .agg(
                total.try_cast("long").alias("play_total"),
                F.coalesce(F.sum("messages"), F.lit(0)).alias("messages_added"),
            )
        )
        self._save(
            savepoint_id,
            totals,
            OFFSETS.winners(self.offsets().union(OFFSETS.bind(deltas))),
        )

    def _save(self, savepoint_id: int, totals: DataFrame, offsets: DataFrame) -> None:
        def write_savepoint(staging_folder: Folder) -> None:
            totals.to(SAVED_TOTAL).write.parquet((staging_folder / "totals").path)
            offsets.to(STORED_OFFSET).write.parquet((staging_folder / "offsets").path)

        (self.folder / f"{savepoint_id:08d}").create_once(write_savepoint)

    def _latest(self) -> Folder:
        return self.folder.children()[-1]


def _compute_deltas(updates: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """Return each updated key's delta to its artist's totals, relative to `stored_counts`."""
    record = F.struct(
        *LOG_ORDER_COLUMNS, F.col("play_count").cast(WIDE_INTEGER).alias("play_count")
    )
    joined = updates.join(
        stored_counts.select(*COUNT_KEY, record.alias("known")), list(COUNT_KEY), "left"
    )
    delta = F.greatest(record, "known")["play_count"] - F.coalesce(
        "known.play_count", F.lit(0)
    )
    is_new = F.col("known").isNull().cast(LONG)
    return joined.select(
        "artist", delta.alias("play_total"), is_new.alias("radio_titles")
    )
