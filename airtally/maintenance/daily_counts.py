"""A table of daily play counts, refreshed incrementally for each delivery."""

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.folders import Folder, create_empty_df
from airtally.functions.keys import all_not_null
from airtally.functions.times import utc_date
from airtally.operators.keyed import estimate_key_skew
from airtally.records import DATE, LONG, TEXT, build_schema

DAILY_KEY = ("air_date", "radio", "artist")

_STORED_SCHEMA = build_schema(
    radio=TEXT, artist=TEXT, plays=LONG, refresh=TEXT, air_date=DATE
)


@dataclass(frozen=True)
class DailyCounts:
    """Play counts per UTC date, station and artist.

    Partitioned as `refresh=<number>-<delivery>/air_date=<date>`. A refresh writes complete new
    partitions for only the dates its delivery affects. Each date is read from the latest refresh
    that contains it.
    """

    folder: Folder

    def read(
        self, as_of: str | None = None, dates: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current counts, or the counts as of delivery `as_of`.

        Each row includes the `delivery` that last wrote it. Pass `dates`, such as `{"2025-01-20"}`,
        to read only those partitions.
        """
        partitions = self._days(as_of)
        paths = [
            partition.path
            for date, partition in partitions.items()
            if dates is None or date in dates
        ]
        spark = self.folder.spark
        reader = spark.read.schema(_STORED_SCHEMA).option("basePath", self.folder.path)
        df = reader.parquet(*paths) if paths else create_empty_df(spark, _STORED_SCHEMA)
        delivery = F.regexp_replace("refresh", "^[0-9]+-", "")
        return df.select(*DAILY_KEY, "plays", delivery.alias("delivery"))

    def split_dates(self, since: str) -> tuple[set[str], set[str]]:
        """Return the dates added or rewritten after delivery `since`, and the unchanged dates."""
        previous = self._days(since)
        current = self._days()
        changed = {
            date
            for date, partition in current.items()
            if partition != previous.get(date)
        }
        return changed, current.keys() - changed

    def refresh(self, events: DataFrame, delivery: str) -> None:
        """Add a delivery's events to the counts, skipping delivery names already processed."""
        if not re.fullmatch(r"[\w.-]+", delivery):
            raise ValueError(f"{delivery!r} cannot be part of a folder name")
        processed = self._refreshes()
        if delivery in processed:
            return
        plays = events.filter(all_not_null("aired_at")).select(
            utc_date("aired_at").alias("air_date"),
            "radio",
            "artist",
            F.lit(1).alias("plays"),
        )
        dates = plays.select("air_date").distinct().select(F.col("air_date").cast(TEXT))
        existing_counts = self.read(
            dates={date for (date,) in dates.collect()} if processed else ()
        )
        counts = _sum_in_date_ranges(
            plays.unionByName(existing_counts.drop("delivery"))
        )
        target = self.folder / f"refresh={len(processed):08d}-{delivery}"
        target.write_once(counts, partition_by=["air_date"])

    def has(self, delivery: str) -> bool:
        return delivery in self._refreshes()

    def _days(self, as_of: str | None = None) -> dict[str, Folder]:
        """Map each date to its latest partition folder, optionally as of delivery `as_of`."""
        refreshes, partitions = self._refreshes(), {}
        if as_of is not None and as_of not in refreshes:
            raise KeyError(f"no delivery named {as_of} has been added")
        for delivery, refresh in refreshes.items():
            partitions |= {
                partition.name.removeprefix("air_date="): partition
                for partition in refresh.children()
            }
            if delivery == as_of:
                break
        return partitions

    def _refreshes(self) -> dict[str, Folder]:
        return {
            refresh.name.partition("-")[2]: refresh
            for refresh in self.folder.children()
        }


def _sum_in_date_ranges(plays: DataFrame) -> DataFrame:
    """Sum `plays` per key in balanced range partitions, so each task writes few dates and files.

    A single shuffle serves both the aggregation and the output layout. Only hot keys are
    pre-aggregated.
    """
    is_hot_key, num_partitions = estimate_key_skew(plays, DAILY_KEY)
    hot_key_totals = (
        plays.filter(is_hot_key).groupBy(*DAILY_KEY).agg(F.sum("plays").alias("plays"))
    )
    partitioned = (
        plays.filter(~is_hot_key)
        .unionByName(hot_key_totals)
        .repartitionByRange(num_partitions, *DAILY_KEY)
    )
    # A window reuses the sort the writer already needs, whereas an aggregate would add hash tables.
    key_window = Window.partitionBy(*DAILY_KEY).orderBy("air_date")
    window_cols = {
        "plays": F.sum("plays").over(key_window),
        "_row": F.row_number().over(key_window),
    }
    return partitioned.withColumns(window_cols).filter(F.col("_row") == 1).drop("_row")
