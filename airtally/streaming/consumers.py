"""Streaming consumers that read from the message log and write to the stores."""

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from airtally.folders import BatchFolders, Folder, create_literal_df
from airtally.operators import messages as codec
from airtally.operators.keyed import latest_per_key
from airtally.operators.offsets import EARLIEST, get_max_offsets
from airtally.records import (
    COUNT_KEY,
    COUNT_PAYLOAD,
    LOG_PARTITION_KEY,
    MESSAGE,
    STORED_OFFSET,
    TEXT,
    build_schema,
)
from airtally.session import cached
from airtally.stores.tables import COUNTS, KeyedTable
from airtally.stores.topics import Topic
from airtally.stores.writers import RecordWriter
from airtally.streaming.queries import Stream
from airtally.streaming.sinks import write_records

DECODED_MESSAGE = build_schema(MESSAGE, payload=COUNT_PAYLOAD)
REJECTED_MESSAGE = build_schema(MESSAGE, reason=TEXT)


def resume_subscription(
    topic: Topic, offsets: KeyedTable, checkpoint: Folder, reread_last: bool = False
) -> DataFrame:
    """Subscribe from the stored offsets, or from the earliest offsets if none are stored.

    An existing checkpoint takes precedence: the offset table is read only for a new checkpoint,
    and a snapshot of those offsets is saved with it.
    """
    snapshot_dir = checkpoint / "start_offsets"
    snapshot_dir.create_once(
        lambda staging_dir: offsets.read().write.parquet(staging_dir.path)
    )
    return topic.stream(snapshot_dir.read(STORED_OFFSET), reread_last)


def subscribe(
    topics: Sequence[Topic], starting_offsets: str, checkpoint: Folder
) -> DataFrame:
    """Subscribe to multiple topics from `earliest` or from JSON offsets like {"t":{"0":23,"1":-1}}.

    The JSON gives the inclusive starting offset for each partition. -2 or a missing entry means
    earliest, and -1 means latest (new messages only). An existing checkpoint takes precedence.
    """
    requested_offsets = (
        {} if starting_offsets == EARLIEST else json.loads(starting_offsets)
    )

    def resolve_offsets(topic: Topic) -> list[tuple]:
        partition_offsets = {
            int(partition): offset
            for partition, offset in requested_offsets.get(topic.name, {}).items()
        }
        return [
            (topic.name, *entry) for entry in topic.resolve(partition_offsets).items()
        ]

    snapshot_dir = checkpoint / "start_position"
    snapshot_dir.create_once(
        lambda staging_dir: staging_dir.write_note(
            [row for t in topics for row in resolve_offsets(t)]
        )
    )
    offsets_df = create_literal_df(
        checkpoint.spark, snapshot_dir.read_note(), STORED_OFFSET
    )
    return reduce(
        DataFrame.union, (t.stream(offsets_df, reread_last=True) for t in topics)
    )


def store_counts(
    messages: DataFrame, counts: KeyedTable, offsets: KeyedTable, checkpoint: Folder
) -> Stream:
    """Bulk upsert each micro-batch of valid count messages, then commit their offsets.

    Counts are written first. A failure between the two writes leaves the offsets behind the data,
    so a restart only replays idempotent upserts. Committing offsets first could lose counts.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        # Both writes need only the latest message per key and partition, so cache just those rows.
        with cached(
            latest_per_key(batch_df, [*COUNT_KEY, *LOG_PARTITION_KEY], ["msg_offset"])
        ) as latest_df:
            counts.upsert(latest_df)
            offsets.upsert(get_max_offsets(latest_df))

    valid_df = codec.parse_count_messages(messages).drop(
        "msg_key", "msg_value", "msg_ts", "ts_type"
    )
    return Stream(valid_df.writeStream.foreachBatch(upsert_batch), checkpoint)


def store_counts_one_by_one(
    messages: DataFrame, writer: RecordWriter, checkpoint: Folder
) -> Stream:
    """Write each valid count message with `writer`, versioned by its offset and partition."""
    return write_records(
        COUNTS.bind(codec.parse_count_messages(messages)), writer, checkpoint
    )


def track_offsets(
    messages: DataFrame, offsets: KeyedTable, checkpoint: Folder
) -> Stream:
    """Commit the highest offset per topic and partition in `messages` to the `offsets` table."""

    def commit_offsets(batch_df: DataFrame, _: int) -> None:
        offsets.upsert(get_max_offsets(batch_df))

    return Stream(messages.writeStream.foreachBatch(commit_offsets), checkpoint)


def route_messages_by_validity(
    messages: DataFrame, valid_dir: Folder, quarantine_dir: Folder, checkpoint: Folder
) -> Stream:
    """Append each message exactly once to either `valid_dir` or `quarantine_dir`.

    Valid messages include the decoded payload; quarantined ones include the rejection reason.
    """

    def route_batch(decoded_df: DataFrame, batch_id: int) -> None:
        with cached(decoded_df):
            BatchFolders(valid_dir, DECODED_MESSAGE).write(
                codec.filter_valid(decoded_df), batch_id
            )
            BatchFolders(quarantine_dir, REJECTED_MESSAGE).write(
                codec.get_rejected_messages(decoded_df), batch_id
            )

    return Stream(
        codec.decode(messages).writeStream.foreachBatch(route_batch), checkpoint
    )
