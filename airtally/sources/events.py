"""Read broadcast event folders using the declared schema."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, time
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtally.folders import FILES_PER_BATCH, Folder
from airtally.functions.keys import station_partition_value
from airtally.functions.times import DAY
from airtally.records import LANDED_EVENT, build_schema

_COMPACTED = "_compacted"

# Maps canonical column names to those written by station scrapers, where they differ.
SCRAPER_COLUMNS = {
    "aired_at": "timestamp",
    "human_date": "humanDate",
    "air_hour": "hour",
    "air_minute": "minute",
    "all_artists": "allArtists",
    "air_year": "year",
    "air_month": "month",
    "air_day": "day",
}


@dataclass(frozen=True)
class EventFiles:
    """Parquet files of `LANDED_EVENT` rows, unpartitioned or in `column=value` partitions.

    `file_columns` maps canonical column names to source column names, as in `SCRAPER_COLUMNS`.
    If `landing_from_files` is set, `landed_at` is the modification time of each row's file.
    Event-time jobs need this because file streams process files in modification time order.
    """

    folder: Folder
    files_per_batch: int | None = FILES_PER_BATCH
    file_columns: Mapping[str, str] = field(default_factory=dict)
    landing_from_files: bool = False

    def read(
        self,
        radios: Sequence[str] | None = None,
        dates: tuple[date, date] | None = None,
    ) -> DataFrame:
        """Read current events, optionally filtered by `radios` and an inclusive UTC date range.

        Partition pruning applies when the folder is partitioned by `station` or `air_date`.
        """
        if self.compacted.exists():
            active_paths = self.files_in_use()
            compacted_paths = [
                path for path in active_paths if path.startswith(_COMPACTED)
            ]
            raw_df = self._scan(sorted(set(active_paths) - set(compacted_paths)))
        else:
            compacted_paths, raw_df = [], self._scan()
        predicate = F.lit(True)
        if radios is not None:
            predicate &= F.col("radio").isin(*radios)
            if "station" in raw_df.columns:
                stations = [station_partition_value(F.lit(radio)) for radio in radios]
                raw_df = raw_df.filter(F.col("station").isin(stations))
        if dates is not None:
            start, end = (datetime.combine(day, time.min, UTC) for day in dates)
            predicate &= (F.col("aired_at") >= start) & (F.col("aired_at") < end + DAY)
            if "air_date" in raw_df.columns:
                raw_df = raw_df.filter(F.col("air_date").between(*dates))
        events = self._as_events(raw_df)
        if compacted_paths:
            events = events.union(self.folder.read_only(compacted_paths, LANDED_EVENT))
        return events.filter(predicate)

    def stream(self) -> DataFrame:
        """Stream events from existing and new files, oldest files first."""
        raw_df = self.folder.stream(
            self._file_schema(), self.files_per_batch, nested=False
        )
        return self._as_events(raw_df)

    def as_written(self) -> DataFrame:
        """Read landed files with their inferred schema, renaming columns to the canonical names."""
        return self._with_our_names(self.folder.spark.read.parquet(self.folder.path))

    @property
    def compacted(self) -> Folder:
        """The compaction output: one subfolder per run, with a manifest of the files it replaces.

        It is hidden from streams, so they read each event once, from its original file.
        """
        return self.folder / _COMPACTED

    def landed_files(self) -> list[str]:
        """List the landed files as paths relative to the folder."""
        return self.folder.files_of(self._scan())

    def files_in_use(self) -> list[str]:
        """List the landed and compacted files that have not been replaced by a compaction."""
        active_paths = set(self.landed_files())
        for compaction in self.compacted.children():
            active_paths -= set(compaction.read_note())
            active_paths |= set(self.folder.files_of(compaction.read(LANDED_EVENT)))
        return sorted(active_paths)

    def read_files(self, paths: Sequence[str], *extra_columns: Column) -> DataFrame:
        """Read events from the given files, adding `extra_columns` such as `_metadata` fields."""
        compacted_paths = [path for path in paths if path.startswith(_COMPACTED)]
        landed_paths = sorted(set(paths) - set(compacted_paths))
        dfs = (
            [self._as_events(self._scan(landed_paths), *extra_columns)]
            if landed_paths or not compacted_paths
            else []
        )
        if compacted_paths:
            dfs.append(
                self.folder.read_only(compacted_paths, LANDED_EVENT).select(
                    "*", *extra_columns
                )
            )
        return reduce(DataFrame.union, dfs)

    def _scan(self, paths: Sequence[str] | None = None) -> DataFrame:
        reader = self.folder.spark.read.schema(self._file_schema())
        if paths is None:
            return reader.parquet(self.folder.path)
        if not paths:
            return self._scan().filter(F.lit(False))
        if not self.folder.is_file():
            reader = reader.option("basePath", self.folder.path)
        return reader.parquet(*self.folder.paths_of(paths))

    def _file_schema(self) -> StructType:
        return build_schema(
            **{self.file_columns.get(c.name, c.name): c.dataType for c in LANDED_EVENT}
        )

    def _as_events(self, df: DataFrame, *extra_columns: Column) -> DataFrame:
        if self.landing_from_files:
            df = df.withColumn("landed_at", F.col("_metadata.file_modification_time"))
        return self._with_our_names(df).select(*LANDED_EVENT.names, *extra_columns)

    def _with_our_names(self, df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed(
            {source: canonical for canonical, source in self.file_columns.items()}
        )
