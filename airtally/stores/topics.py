"""Topics of `MESSAGE` rows, backed by Kafka or files."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.folders import FILES_PER_BATCH, Folder
from airtally.operators import offsets
from airtally.records import MESSAGE
from airtally.session import get_shuffle_partitions
from airtally.streaming.queries import Stream, for_each_batch

# Kafka's LogAppendTime timestamp type: the broker sets the timestamp on arrival.
_LOG_APPEND_TIME = 1

# Maps `MESSAGE` column names to Kafka source column names.
_KAFKA_COLUMNS = {
    "msg_key": "key",
    "msg_value": "value",
    "topic": "topic",
    "partition_id": "partition",
    "msg_offset": "offset",
    "msg_ts": "timestamp",
    "ts_type": "timestampType",
}


class Topic(Protocol):
    name: str

    def read(self) -> DataFrame:
        """Read all retained messages."""

    def stream(
        self, stored_offsets: DataFrame | None = None, reread_last: bool = False
    ) -> DataFrame:
        """Subscribe starting after `stored_offsets`, or at them if `reread_last` is set.

        Partitions without a stored offset are read from the start. Unavailable offsets are skipped.
        """

    def resolve(self, starting_offsets: Mapping[int, int]) -> dict[int, int]:
        """Resolve per-partition starting offsets, which may be earliest or latest sentinels."""

    def sink(
        self,
        messages: DataFrame,
        checkpoint: Folder,
        consumer_offsets: DataFrame | None = None,
    ) -> Stream:
        """Publish a stream of `msg_key` and `msg_value` in update mode.

        New messages should be assigned offsets above the committed `consumer_offsets`.
        """


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Delivery is at-least-once, which is safe as count upserts are idempotent."""

    spark: SparkSession
    servers: str
    name: str
    partitions: int = 1
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"
    messages_per_batch: int = 10_000_000

    def read(self) -> DataFrame:
        reader = self.spark.read.format(self.connector)
        return self._as_messages(
            reader.options(**self._source_options(offsets.EARLIEST)).load()
        )

    def stream(
        self, stored_offsets: DataFrame | None = None, reread_last: bool = False
    ) -> DataFrame:
        starting_offsets = (
            offsets.EARLIEST
            if stored_offsets is None
            else self._start_text(stored_offsets, reread_last)
        )
        reader = self.spark.readStream.format(self.connector)
        reader = reader.options(maxOffsetsPerTrigger=str(self.messages_per_batch))
        return self._as_messages(
            reader.options(**self._source_options(starting_offsets)).load()
        )

    def resolve(self, starting_offsets: Mapping[int, int]) -> dict[int, int]:
        """Return the offsets unchanged; the connector resolves and checkpoints sentinel offsets."""
        return dict(starting_offsets)

    def sink(
        self,
        messages: DataFrame,
        checkpoint: Folder,
        consumer_offsets: DataFrame | None = None,
    ) -> Stream:
        """Publish to Kafka. The brokers assign offsets, so `consumer_offsets` is ignored."""
        kafka_df = messages.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        writer = (
            kafka_df.writeStream.format(self.connector)
            .outputMode("update")
            .options(**options)
        )
        return Stream(writer, checkpoint)

    def _source_options(self, starting_offsets: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": "false",
            # Split a hot partition into offset ranges so that multiple tasks can read it.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def _start_text(self, stored_offsets: DataFrame, reread_last: bool) -> str:
        partitions_df = self.spark.range(self.partitions).select(
            F.lit(self.name).alias("topic"), F.col("id").alias("partition_id")
        )
        topic_offsets = stored_offsets.filter(F.col("topic") == self.name)
        offsets_row = offsets.build_starting_offsets(
            topic_offsets, partitions_df
        ).first()
        return offsets_row["start_at_stored" if reread_last else "start_after_stored"]

    @staticmethod
    def _as_messages(kafka_df: DataFrame) -> DataFrame:
        return kafka_df.select(
            *(
                F.col(_KAFKA_COLUMNS[c.name]).cast(c.dataType).alias(c.name)
                for c in MESSAGE
            )
        )


@dataclass(frozen=True)
class FileTopic:
    """A single-producer topic stored as Parquet files, with one subdirectory per published batch.

    Batch writes are atomic and idempotent, so delivery is exactly-once. Consumers read a backlog
    in batches of `files_per_batch`, oldest first, and pass `options` to the file source.
    """

    folder: Folder
    name: str
    partitions: int = 1
    files_per_batch: int = FILES_PER_BATCH
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        return self.folder.read(MESSAGE).filter(F.col("topic") == self.name)

    def stream(
        self, stored_offsets: DataFrame | None = None, reread_last: bool = False
    ) -> DataFrame:
        messages = self.folder.create().stream(
            MESSAGE, self.files_per_batch, options=self.options
        )
        topic_filter = F.col("topic") == self.name
        if stored_offsets is None:
            return messages.filter(topic_filter)
        return offsets.unread(
            messages.filter(topic_filter),
            stored_offsets.filter(topic_filter),
            reread_last,
        )

    def resolve(self, starting_offsets: Mapping[int, int]) -> dict[int, int]:
        end_offsets = (
            self.next_offsets()
            if offsets.LATEST_OFFSET in starting_offsets.values()
            else {}
        )
        return {
            partition: (
                end_offsets.get(partition, 0)
                if offset == offsets.LATEST_OFFSET
                else offset
            )
            for partition, offset in starting_offsets.items()
            if offset != offsets.EARLIEST_OFFSET
        }

    def append(self, messages: DataFrame, label: str) -> None:
        """Append messages with preassigned partitions and offsets. Idempotent per `label`."""
        defaults = {
            "topic": F.lit(self.name),
            "msg_ts": F.current_timestamp(),
            "ts_type": F.lit(_LOG_APPEND_TIME),
        }
        missing_columns = {
            name: value
            for name, value in defaults.items()
            if name not in messages.columns
        }
        self._publication(label).write_once(
            messages.withColumns(missing_columns).to(MESSAGE)
        )

    def has_published(self, label: str) -> bool:
        return self._publication(label).exists()

    def next_offsets(self) -> dict[int, int]:
        """Return the log end offset (last offset + 1) of each non-empty partition."""
        max_offsets = offsets.get_max_offsets(self.read()).collect()
        return {row["partition_id"]: row["last_offset"] + 1 for row in max_offsets}

    def sink(
        self,
        messages: DataFrame,
        checkpoint: Folder,
        consumer_offsets: DataFrame | None = None,
    ) -> Stream:
        """A new checkpoint starts all partitions above every offset in use or `consumed`.

        Its messages then outrank the older ones about their key, in whichever partition those
        are, and no reader's stored offset can hide them.
        """

        def get_initial_offset() -> str:
            used_offsets = offsets.get_max_offsets(self.read())
            if consumer_offsets is not None:
                is_target_partition = F.col("partition_id").between(
                    0, self.partitions - 1
                )
                used_offsets = used_offsets.unionByName(
                    consumer_offsets.filter(
                        (F.col("topic") == self.name) & is_target_partition
                    )
                )
            max_offset = used_offsets.agg(F.max("last_offset")).first()[0]
            return str(0 if max_offset is None else max(max_offset + 1, 0))

        publisher = _FilePublisher(
            self,
            producer_id=(checkpoint / "producer_id").remember(lambda: uuid4().hex),
            first_offset=int(
                (checkpoint / "first_offset").remember(get_initial_offset)
            ),
        )
        return for_each_batch(messages, publisher.publish, checkpoint, "update")

    def _publication(self, label: str) -> Folder:
        return self.folder / f"topic-{self.name}-{label}"


@dataclass
class _FilePublisher:
    """Assigns partitions and offsets to the messages in each micro-batch and publishes them."""

    topic: FileTopic
    producer_id: str
    first_offset: int
    _next_offsets: dict[int, int] | None = None

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        label = f"{self.producer_id}-{batch_id:012d}"
        if self.topic.has_published(label):
            self._next_offsets = None
            return
        if self._next_offsets is None:
            self._next_offsets = self.topic.next_offsets() if batch_id else {}

        # Split each partition into hash buckets (`lane`) so offsets are assigned in parallel, even
        # with a single partition. Only the bucket sizes are collected to the driver.
        num_partitions = self.topic.partitions
        num_buckets = num_partitions * max(
            get_shuffle_partitions(messages) // num_partitions, 1
        )
        routing_hash = F.xxhash64(F.coalesce("msg_key", "msg_value"))
        bucketed_df = messages.withColumn(
            "lane", F.pmod(routing_hash, F.lit(num_buckets))
        )
        bucket_sizes = dict(bucketed_df.groupBy("lane").count().collect())
        if not bucket_sizes:
            return

        next_offsets = dict(self._next_offsets)
        base_offsets = []
        for bucket_id in range(num_buckets):
            base_offset = max(
                next_offsets.get(bucket_id % num_partitions, 0), self.first_offset
            )
            base_offsets.append(base_offset)
            next_offsets[bucket_id % num_partitions] = base_offset + bucket_sizes.get(
                bucket_id, 0
            )
        row_index = (
            F.row_number().over(Window.partitionBy("lane").orderBy("msg_value")) - 1
        )
        output_df = bucketed_df.withColumns(
            {
                "partition_id": F.col("lane") % num_partitions,
                "msg_offset": F.lit(base_offsets)[F.col("lane")]
                + row_index.cast("long"),
            }
        )
        self.topic.append(output_df, label)
        self._next_offsets = next_offsets
