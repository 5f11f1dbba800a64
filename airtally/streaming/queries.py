"""Helpers to start, drain and stop streaming queries."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import Lock
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airtally.folders import Folder
from airtally.session import (
    cached,
    changed_settings,
    use_default_settings,
    get_state_partitions,
)

BatchHandler = Callable[[DataFrame, int], None]

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_FS_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
_POLL_SECONDS = 1

# A query copies the session config on startup, so queries must not start concurrently.
_START_LOCK = Lock()


@dataclass(frozen=True)
class Stream:
    """A streaming query definition and its checkpoint location.

    `settings` override the session config for this query only. `defaults` are also scoped to this
    query, but apply only to keys that the session has not set.
    """

    writer: DataStreamWriter
    checkpoint: Folder
    settings: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)

    @property
    def name(self) -> str:
        """The checkpoint name, suffixed with a path hash to distinguish instances of a job."""
        return f"{self.checkpoint.name}_{crc32(self.checkpoint.path.encode()):08x}"

    def start(self, **trigger) -> StreamingQuery:
        """Start with the given `DataStreamWriter.trigger`; by default batches run back to back."""
        spark = self.checkpoint.spark
        writer = self.writer.trigger(**(trigger or {"processingTime": "0 seconds"}))
        writer = writer.queryName(self.name).option(
            "checkpointLocation", self.checkpoint.path
        )
        defaults = {**_default_stream_settings(self.checkpoint), **self.defaults}
        with _START_LOCK, use_default_settings(spark, defaults), changed_settings(
            spark, self.settings
        ):
            return writer.start()


def for_each_batch(
    df: DataFrame,
    handler: BatchHandler,
    checkpoint: Folder,
    output_mode: str = "append",
) -> Stream:
    """Call `handler` with each micro-batch and its id.

    The batch is cached and fully materialized first, so `handler` can reuse it, or skip it on a
    replay, and Spark still commits the query's state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            force_evaluation(batch_df)
            handler(batch_df, batch_id)

    return Stream(
        df.writeStream.outputMode(output_mode).foreachBatch(process_batch), checkpoint
    )


def force_evaluation(batch_df: DataFrame) -> None:
    """Evaluate every partition of a micro-batch so that Spark commits its state."""
    batch_df.select().write.format("noop").mode("append").save()


@contextmanager
def running(streams: Sequence[Stream], **trigger) -> Iterator[list[StreamingQuery]]:
    """Run `streams` concurrently and stop them all when the context exits."""
    queries = []
    try:
        for stream in streams:
            queries.append(stream.start(**trigger))
        yield queries
    finally:
        for query in queries:
            query.stop()


def run_available_now(*streams: Stream) -> None:
    """Process all currently available input, then stop."""
    with running(streams, availableNow=True) as queries:
        for query in queries:
            query.awaitTermination()


def run_until_stopped(*streams: Stream, **trigger) -> None:
    """Run until one of the streams fails or is stopped, then stop the others."""
    with running(streams, **trigger) as queries:
        while not any(query.awaitTermination(_POLL_SECONDS) for query in queries):
            continue


def _default_stream_settings(checkpoint: Folder) -> dict[str, str]:
    """Return the default query config. An existing checkpoint keeps its original state settings."""
    settings = {
        "spark.sql.shuffle.partitions": str(get_state_partitions(checkpoint.spark)),
        # Running counts never expire, so keep their state on disk rather than on the heap.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Merge a hot key's events into sessions before the shuffle.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        # Cached micro-batches are too short-lived to be worth compressing.
        "spark.sql.inMemoryColumnarStorage.compressed": "false",
    }
    if checkpoint.uri.startswith("file:"):
        # On a local filesystem, the default file manager spawns several processes per rename.
        settings["spark.sql.streaming.checkpointFileManagerClass"] = (
            _FS_CHECKPOINT_FILE_MANAGER
        )
    return settings
