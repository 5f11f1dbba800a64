"""Streaming leaderboards: top artists of the past hour and most played songs of all time."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.folders import BatchFolders, Folder
from airtally.functions.keys import all_not_null
from airtally.functions.times import HOUR, MINUTE, format_interval
from airtally.operators.frequent import COUNTERS, add_to_summary, frequent_items
from airtally.operators.ranking import top_per_group
from airtally.records import LONG, SONG_KEY, TEXT, TIME, build_schema
from airtally.stores.tables import FileTable, TableSpec
from airtally.streaming.event_time import (
    ALLOWED_LATENESS,
    restore_event_time,
    with_shifted_watermark,
)
from airtally.streaming.queries import Stream

_TOP_ARTIST_CANDIDATES = TableSpec(
    build_schema(window_start=TIME, artist=TEXT, plays=LONG),
    ("window_start", "artist"),
    build_schema(plays=LONG),
)
_SONG_SUMMARY = build_schema(build_schema(artist=TEXT, title=TEXT), COUNTERS)


@dataclass(frozen=True)
class TrendingArtists:
    """Top N artists by play count per sliding window, updated while the window is open.

    Each micro-batch stores only the top N of the counts it updated. This is sufficient because
    counts never decrease: any ranked artist was in the top N of the batch that last updated it.
    """

    folder: Folder
    places: int = 5
    length: timedelta = HOUR
    step: timedelta = 15 * MINUTE
    lateness: timedelta = ALLOWED_LATENESS

    def follow(self, events: DataFrame, checkpoint: Folder) -> Stream:
        """Build the stream that updates the rankings. The watermark evicts closed windows' state."""
        window = F.window(
            "aired_at", format_interval(self.length), format_interval(self.step)
        )
        counts = (
            with_shifted_watermark(events.filter(all_not_null("artist")), self.lateness)
            .groupBy(window, "artist")
            .agg(F.count("*").alias("plays"))
            .select(
                restore_event_time("window.start").alias("window_start"),
                "artist",
                "plays",
            )
        )
        candidates_table = self._contenders()

        def upsert_top_artists(updated_counts: DataFrame, _: int) -> None:
            candidates_table.upsert(self._best(updated_counts))

        return Stream(
            counts.writeStream.outputMode("update").foreachBatch(upsert_top_artists),
            checkpoint,
        )

    def read(self) -> DataFrame:
        rankings = self._best(self._contenders().read())
        return rankings.select("window_start", "artist_rank", "artist", "plays")

    def _contenders(self) -> FileTable:
        return FileTable(self.folder, _TOP_ARTIST_CANDIDATES)

    def _best(self, counts: DataFrame) -> DataFrame:
        order_by = [F.desc("plays"), "artist"]
        return top_per_group(
            counts, ["window_start"], order_by, self.places, "artist_rank"
        )


@dataclass(frozen=True)
class HeavyRotation:
    """Heavy hitters: songs with at least 1/`one_in` of all plays, from a fixed-size summary.

    The summary has four counters for each song that could qualify, so it overestimates a count
    by at most a quarter of the threshold and never underestimates it.
    """

    folder: Folder
    one_in: int = 500

    def follow(self, events: DataFrame, checkpoint: Folder) -> Stream:
        """Build the stream that merges each micro-batch into the previous batch's summary."""
        summaries = self._summaries()

        def update_summary(batch_df: DataFrame, batch_id: int) -> None:
            summary = add_to_summary(
                summaries.read(batch_id - 1), batch_df, SONG_KEY, 4 * self.one_in
            )
            summaries.write(summary, batch_id)

        plays = events.filter(all_not_null(*SONG_KEY)).select(*SONG_KEY)
        return Stream(plays.writeStream.foreachBatch(update_summary), checkpoint)

    def read(self) -> DataFrame:
        return frequent_items(self._summaries().read_latest(), self.one_in).select(
            *SONG_KEY,
            F.col("estimate").alias("plays_estimate"),
            F.col("total").alias("total_plays")
        )

    def _summaries(self) -> BatchFolders:
        return BatchFolders(self.folder, _SONG_SUMMARY, keep=10)
