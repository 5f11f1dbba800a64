"""Utilities for folders and scratch space on the cluster's shared file system.

Paths are resolved through Hadoop, as in Spark's own readers and writers. Like streaming
checkpoints, `Folder.create_once` requires a file system with atomic directory renames.
"""

from __future__ import annotations

import json
import re
import tempfile
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from functools import cache
from typing import Any
from urllib.parse import unquote, urlsplit
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
FILES_PER_BATCH = 1000

_METADATA_FILE = "_note.json"
_SCRATCH_TABLES: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


@dataclass(frozen=True)
class Folder:
    """A path accessible to all executors. `folder / "name"` returns a child path."""

    spark: SparkSession = field(repr=False)
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        fs, hadoop_path = _resolve_hadoop_path(self)
        return Folder(self.spark, fs.makeQualified(hadoop_path).getParent().toString())

    @property
    def uri(self) -> str:
        """The fully qualified URI, for clients that do not know the default file system."""
        fs, hadoop_path = _resolve_hadoop_path(self)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, hadoop_path = _resolve_hadoop_path(self)
        return fs.exists(hadoop_path)

    def is_file(self) -> bool:
        fs, hadoop_path = _resolve_hadoop_path(self)
        return fs.isFile(hadoop_path)

    def create(self) -> Folder:
        fs, hadoop_path = _resolve_hadoop_path(self)
        if not fs.exists(hadoop_path):
            fs.mkdirs(hadoop_path)
        return self

    def children(self) -> list[Folder]:
        """List the entries sorted by name, skipping hidden ones as Spark's readers do."""
        fs, hadoop_path = _resolve_hadoop_path(self)
        if not fs.exists(hadoop_path):
            return []
        names = sorted(
            entry.getPath().getName() for entry in fs.listStatus(hadoop_path)
        )
        return [self / name for name in names if not name.startswith((".", "_"))]

    def move_to(self, target: Folder) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self)
        if not fs.rename(hadoop_path, _resolve_hadoop_path(target)[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def create_once(self, write_fn: Callable[[Folder], None]) -> bool:
        """Create this folder atomically using `write_fn`. Return False if it already exists.

        The content is written to a hidden staging folder and then renamed, so readers never see
        partial output and a retry after success is a no-op.
        """
        if self.exists():
            return False
        staging = self.parent / f".{self.name}-{uuid4().hex}"
        write_fn(staging)
        staging.move_to(self)
        return True

    def write_once(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> bool:
        """Write `rows` to this folder as Parquet unless it already exists."""
        return self.create_once(
            lambda staging: rows.write.partitionBy(*partition_by).parquet(staging.path)
        )

    def remember(self, token_factory: Callable[[], str]) -> str:
        """Get or create a short token, persisted as the name of this folder's only child."""
        self.create_once(lambda staging: (staging / token_factory()).create())
        return self.children()[0].name

    def write_note(self, metadata: Any) -> None:
        """Write `metadata` to a JSON sidecar file that Spark's readers ignore."""
        fs, hadoop_path = _resolve_hadoop_path(self / _METADATA_FILE)
        with closing(fs.create(hadoop_path)) as file:
            file.write(json.dumps(metadata).encode())

    def read_note(self) -> Any:
        fs, hadoop_path = _resolve_hadoop_path(self / _METADATA_FILE)
        with closing(fs.open(hadoop_path)) as file:
            return json.loads(file.readAllBytes())

    def files_of(self, rows: DataFrame) -> list[str]:
        """Return the input files of `rows` as paths relative to this folder."""
        return self.relative(rows.inputFiles())

    def relative(self, uris: Iterable[str]) -> list[str]:
        """Convert URIs under this path to sorted relative paths. The path itself maps to ''."""
        prefix_length = len(unquote(urlsplit(self.uri).path).rstrip("/"))
        return sorted(unquote(urlsplit(uri).path)[prefix_length + 1 :] for uri in uris)

    def paths_of(self, names: Iterable[str]) -> list[str]:
        """Return reader paths for the given entries, with glob characters escaped."""
        paths = ((self / name).path.rstrip("/") for name in names)
        return [re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path) for path in paths]

    def read_only(self, names: Sequence[str], schema: StructType) -> DataFrame:
        """Read only the given Parquet files and subfolders."""
        if not names:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema)
        return reader.parquet(*self.paths_of(names), recursiveFileLookup=True)

    def read(self, schema: StructType) -> DataFrame:
        """Read Parquet files recursively. Return an empty DataFrame if the folder is missing."""
        if not self.exists():
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(
        self,
        schema: StructType,
        files_per_batch: int | None = None,
        nested: bool = True,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Read existing and newly arriving Parquet files as a stream.

        With `nested=False`, subfolders are discovered as `column=value` partitions instead of
        being listed recursively.
        """
        reader = self.spark.readStream.schema(schema).option(
            "recursiveFileLookup", nested
        )
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        source = self.parent / f"{{{self.name}}}" if self.is_file() else self
        return reader.options(**options or {}).parquet(source.path)


class RetentionPolicy:
    """Deletes expired folders, but only those created by this instance."""

    def __init__(self):
        self._made: list[tuple[int, Folder]] = []

    def write_once(
        self,
        folder: Folder,
        version: int,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
    ) -> bool:
        is_new = folder.write_once(rows, partition_by)
        if is_new:
            self._made.append((version, folder))
        return is_new

    def remove_before(self, min_version: int) -> None:
        while self._made and self._made[0][0] < min_version:
            fs, hadoop_path = _resolve_hadoop_path(self._made.pop(0)[1])
            fs.delete(hadoop_path, True)


class BatchFolders:
    """Stores each micro-batch in its own subfolder, written exactly once.

    If `keep` is set, only that many recent batches are retained. Older ones are deleted on write,
    but only if this instance wrote them.
    """

    def __init__(self, folder: Folder, schema: StructType, keep: int | None = None):
        self.folder = folder
        self.schema = schema
        self.keep = keep
        self._retention = RetentionPolicy()

    def write(self, rows: DataFrame, batch_id: int) -> bool:
        """Write a batch idempotently. Return False if it already exists."""
        target = self._folder_of(batch_id)
        rows = rows.to(self.schema)
        if self.keep is None:
            return target.write_once(rows)
        is_new = self._retention.write_once(target, batch_id, rows)
        self._retention.remove_before(batch_id - self.keep + 1)
        return is_new

    def read(self, batch_id: int) -> DataFrame:
        return self._folder_of(batch_id).read(self.schema)

    def read_latest(self) -> DataFrame:
        batches = self.folder.children()
        return (
            batches[-1].read(self.schema)
            if batches
            else create_empty_df(self.folder.spark, self.schema)
        )

    def read_all(self) -> DataFrame:
        return self.folder.read(self.schema)

    def _folder_of(self, batch_id: int) -> Folder:
        return self.folder / f"batch-{batch_id:012d}"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with `schema` that the optimizer recognizes as empty."""
    columns = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(1).select(*columns).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Inline a few rows of numbers and strings in the query plan, avoiding a Python worker."""
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    parsed = F.from_json(F.lit(rows_json), ArrayType(schema))
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create a scratch folder on shared storage that is deleted when the application exits."""
    folder = (_get_scratch_root(spark) / f"airtally-{purpose}-{uuid4().hex}").create()
    fs, hadoop_path = _resolve_hadoop_path(folder)
    fs.deleteOnExit(hadoop_path)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner
    accurate size statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "table")
    rows.write.mode("append").parquet(folder.path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _SCRATCH_TABLES[materialized_df] = folder
    return materialized_df


def drop_materialized(df: DataFrame) -> None:
    """Delete the scratch files of `df` if it came from `materialize`. Do not read it afterwards."""
    if df in _SCRATCH_TABLES:
        fs, hadoop_path = _resolve_hadoop_path(_SCRATCH_TABLES.pop(df))
        fs.delete(hadoop_path, True)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute the aggregates in `metrics` in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def _get_scratch_root(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if path is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        path = local_scratch_space()
    return Folder(spark, path)


@cache
def local_scratch_space() -> str:
    """Return the temporary directory used in local mode when no shared folder is configured."""
    return "file:" + tempfile.mkdtemp(prefix="airtally-")


def _resolve_hadoop_path(folder: Folder):
    """Return the Hadoop `FileSystem` and `Path` for `folder`."""
    hadoop_path = getattr(folder.spark._jvm, "org.apache.hadoop.fs.Path")(folder.path)
    return (
        hadoop_path.getFileSystem(folder.spark._jsc.hadoopConfiguration()),
        hadoop_path,
    )
