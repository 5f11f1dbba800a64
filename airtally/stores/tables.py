"""Keyed tables backed by Cassandra or files: one current row per key, updated by upserts."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtally import records
from airtally.folders import Folder, RetentionPolicy
from airtally.operators.keyed import latest_per_key, skew_safe_join
from airtally.records import LONG, build_schema
from airtally.session import get_state_partitions
from airtally.stores.writers import ParquetRecordWriter


@dataclass(frozen=True)
class TableSpec:
    """A table's `row` schema, its `keys`, and the `version` columns that resolve write conflicts.

    Version columns need not be in the row schema. Missing version values sort lowest.
    """

    row: StructType
    keys: tuple[str, ...]
    version: StructType = field(default_factory=lambda: build_schema(batch_id=LONG))

    @property
    def versioned_row(self) -> StructType:
        return build_schema(self.row, self.version)

    def bind(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the `versioned_row` schema, filling missing version columns with null."""
        missing_columns = set(self.version.names) - set(df.columns)
        return df.select(
            *(
                (F.lit(None) if c.name in missing_columns else F.col(c.name))
                .cast(c.dataType)
                .alias(c.name)
                for c in self.versioned_row
            )
        )

    def winners(self, df: DataFrame) -> DataFrame:
        return latest_per_key(self.bind(df), self.keys, self.version.names)


# The latest message sets a count. `revision` lets a backfill correct it until the next message.
COUNTS = TableSpec(
    records.STORED_COUNT,
    records.COUNT_KEY,
    build_schema(msg_offset=LONG, partition_id=LONG, revision=LONG),
)

# The offset is also the version column, so a stored offset never decreases.
OFFSETS = TableSpec(
    records.STORED_OFFSET, records.LOG_PARTITION_KEY, build_schema(last_offset=LONG)
)


class KeyedTable(Protocol):
    def read(self) -> DataFrame:
        """Read the current row for each key."""

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. Idempotent, and safe to retry after a partial write."""


@dataclass(frozen=True)
class FileTable:
    """A merge-on-read Parquet table supporting one bulk writer and any number of record writers.

    Upserts are append-only, so their cost scales with the change rather than the table size.
    Reads select the highest version per key, so retries and write order do not affect the result.
    After `compact_after` upserts, compaction starts a new generation with only the current rows.
    Files written by this instance expire after `keep_generations` generations; others are kept.

    With multiple `buckets`, rows are hash-partitioned by key, and key lookups scan only the
    matching buckets. The bucket count is fixed by the table's first write.
    """

    folder: Folder
    layout: TableSpec
    compact_after: int = 50
    keep_generations: int = 3
    buckets: int = 1
    _retention: RetentionPolicy = field(
        default_factory=RetentionPolicy, repr=False, compare=False
    )

    def read(self) -> DataFrame:
        return self.read_versioned().select(*self.layout.row.names)

    def read_versioned(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows with version columns, optionally limited to the keys in `only`."""
        paths, keys = self._parts(), self.layout.keys
        if only is not None and paths and self.buckets > 1:
            paths = self._in_buckets_of(only, paths)
        df = self.folder.read_only(paths, self.layout.versioned_row)
        if only is not None:
            df = skew_safe_join(df, only.select(*keys).distinct(), keys, "semi")
        return self.layout.winners(df)

    def start_from(self, df: DataFrame) -> "FileTable":
        """Initialize the table from `df` if it does not exist yet."""
        if not self._parts():
            self._write(self.layout.bind(df), f"bases/{0:08d}", 0)
        return self

    def upsert(self, df: DataFrame) -> None:
        self._compact_if_due()
        generation = self._newest("changes")
        self._write(
            self.layout.bind(df), f"changes/{generation:08d}/{uuid4().hex}", generation
        )

    def record_writer(self) -> ParquetRecordWriter:
        """Return a writer that upserts individual `layout.versioned_row` records from executors."""
        self._compact_if_due()
        changes_dir = (
            (self.folder / f"changes/{self._newest('changes'):08d}").create().parent
        )
        return ParquetRecordWriter(changes_dir.uri, self.layout.versioned_row)

    def compact(self) -> None:
        """Compact the current rows into a new generation.

        The new changes directory is created before the old ones are listed. A concurrent record
        writer whose file misses that listing therefore sees the new directory and copies it there.
        """
        generation = self._newest("changes") + 1
        (self.folder / f"changes/{generation:08d}").create()
        self._write(self.read_versioned(), f"bases/{generation:08d}", generation)
        self._retention.remove_before(generation - self.keep_generations + 1)

    def _compact_if_due(self) -> None:
        if (
            sum(path.startswith("changes/") for path in self._parts())
            >= self.compact_after
        ):
            self.compact()

    def _parts(self) -> list[str]:
        """List the paths of the latest base snapshot and the changes from its generation onward."""
        base_dirs = (self.folder / "bases").children()[-1:]
        change_dirs = (self.folder / "changes").children()
        active_dirs = [
            folder
            for folder in change_dirs
            if not base_dirs or folder.name >= base_dirs[0].name
        ]
        return [f"bases/{base.name}" for base in base_dirs] + [
            f"changes/{folder.name}/{part.name}"
            for folder in active_dirs
            for part in folder.children()
        ]

    def _in_buckets_of(self, keys_df: DataFrame, paths: list[str]) -> list[str]:
        """Prune `paths` to the buckets matching `keys_df`. Unbucketed paths are kept in full."""
        bucket_ids = [
            row[0] for row in keys_df.select(self._bucket()).distinct().collect()
        ]
        if len(bucket_ids) == self.buckets:
            return paths
        bucket_paths = (
            f"{path}/_bucket={bucket_id}" for path in paths for bucket_id in bucket_ids
        )
        unbucketed_paths = [path for path in paths if (self.folder / path).children()]
        return unbucketed_paths + [
            path for path in bucket_paths if (self.folder / path).exists()
        ]

    def _write(self, df: DataFrame, path: str, generation: int) -> None:
        partition_columns = ["_bucket"] if self.buckets > 1 else []
        if partition_columns:
            df = df.withColumn("_bucket", self._bucket()).repartition("_bucket")
        self._retention.write_once(
            self.folder / path, generation, df, partition_columns
        )

    def _bucket(self) -> Column:
        num_buckets = int((self.folder / "buckets").remember(lambda: str(self.buckets)))
        return F.pmod(F.xxhash64(*self.layout.keys), F.lit(num_buckets))

    def _newest(self, subdir: str) -> int:
        return max(
            (int(folder.name) for folder in (self.folder / subdir).children()),
            default=0,
        )


def open_state_table(folder: Folder, spec: TableSpec) -> FileTable:
    """Open a streaming state table for per-batch key lookups, with one bucket per task."""
    return FileTable(folder, spec, buckets=max(2, get_state_partitions(folder.spark)))


@dataclass(frozen=True)
class CassandraTable:
    """A Cassandra table accessed through the Spark Cassandra Connector.

    `table_columns` maps DataFrame column names to Cassandra's where they differ. `constants`
    supplies values for columns the table lacks, such as the topic in a single-topic offset table.

    Cassandra is last-write-wins, so the table also stores the version columns from `layout`.
    Each upsert writes the highest version per key across the incoming and stored rows.
    """

    spark: SparkSession
    keyspace: str
    table: str
    layout: TableSpec
    table_columns: Mapping[str, str] = field(default_factory=dict)
    constants: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "org.apache.spark.sql.cassandra"

    def read(self) -> DataFrame:
        return self._stored().select(*self.layout.row.names)

    def upsert(self, df: DataFrame) -> None:
        df = self.layout.bind(df)
        keys = list(self.layout.keys)
        # Use an inner join on the full key so the connector can optimize it into direct lookups.
        existing_df = self._stored().join(df.select(keys).distinct(), keys)
        latest_df = self.layout.winners(df.unionByName(existing_df)).drop(
            *self.constants
        )
        renamed_df = latest_df.withColumnsRenamed(dict(self.table_columns))
        renamed_df.write.format(self.connector).options(**self._options()).mode(
            "append"
        ).save()

    def _stored(self) -> DataFrame:
        stored_df = (
            self.spark.read.format(self.connector).options(**self._options()).load()
        )
        renamed_df = stored_df.withColumnsRenamed(
            {v: k for k, v in self.table_columns.items()}
        )
        filled_df = renamed_df.withColumns(
            {name: F.lit(value) for name, value in self.constants.items()}
        )
        return self.layout.bind(filled_df)

    def _options(self) -> dict[str, str]:
        return {"keyspace": self.keyspace, "table": self.table, **self.options}
