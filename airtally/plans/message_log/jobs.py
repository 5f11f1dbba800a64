"""Jobs that consume count messages into tables and totals, and report on message log health."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.maintenance.log_compaction import write_compacted
from airtally.maintenance.topic_migration import migrate
from airtally.operators import messages
from airtally.operators.offsets import get_offsets_before, build_starting_offsets
from airtally.plans.defaults import TOPIC, resolve_output_folder
from airtally.records import LOG_PARTITION_KEY
from airtally.reports import log_health
from airtally.sources.intake import register_new_files
from airtally.sources.tables import Tables
from airtally.stores.tables import COUNTS, OFFSETS, FileTable
from airtally.stores.topics import FileTopic
from airtally.streaming import consumers, totals
from airtally.streaming.queries import run_available_now
from airtally.streaming.sinks import append_to, upsert_into

_MESSAGE_POSITION_COLUMNS = (*LOG_PARTITION_KEY, "msg_offset")
_NO_OPTIONS = MappingProxyType({})


def decoded_message_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, topic: str = TOPIC
) -> DataFrame:
    """Store a topic's valid messages with their decoded payloads and return them flattened."""
    out = resolve_output_folder(spark, out_dir)
    decoded = messages.filter_valid(
        messages.decode(Tables(spark, data_dir).topic(topic).stream())
    )
    run_available_now(
        append_to(decoded, out / "decoded", out / "checkpoints/decode_messages")
    )
    stored_messages = (out / "decoded").read(consumers.DECODED_MESSAGE)
    return messages.flatten(
        stored_messages, keep=[*_MESSAGE_POSITION_COLUMNS, "msg_ts", "ts_type"]
    )


def upsert_counts_from_topic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, topic: str = TOPIC
) -> DataFrame:
    """Consume a topic from the earliest offsets into a new count table and return the table."""
    out = resolve_output_folder(spark, out_dir)
    counts = FileTable(out / "counts", COUNTS)
    offsets = FileTable(out / "offsets", OFFSETS)
    raw_messages = Tables(spark, data_dir).topic(topic).stream()
    run_available_now(
        consumers.store_counts(
            raw_messages, counts, offsets, out / "checkpoints/store_counts"
        )
    )
    return counts.read()


def resume_upsert_from_stored_offsets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, topic: str = TOPIC
) -> DataFrame:
    """Resume upserting into the count table from the stored offsets and return the table."""
    tables = Tables(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    counts = FileTable(out / "counts", COUNTS).start_from(tables.stored_counts())
    offsets = FileTable(out / "offsets", OFFSETS).start_from(tables.stored_offsets())
    checkpoint = out / "checkpoints/store_counts"
    raw_messages = consumers.resume_subscription(
        tables.topic(topic), offsets, checkpoint, reread_last=True
    )
    run_available_now(consumers.store_counts(raw_messages, counts, offsets, checkpoint))
    return counts.read()


def upsert_counts_row_by_row(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, topic: str = TOPIC
) -> DataFrame:
    """Upsert a topic's counts into the mirror count table row by row and return the table."""
    tables = Tables(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    counts = FileTable(out / "counts", COUNTS).start_from(tables.mirror_counts())
    checkpoint = out / "checkpoints/store_counts_one_by_one"
    raw_messages = tables.topic(topic).stream()
    run_available_now(
        consumers.store_counts_one_by_one(
            raw_messages, counts.record_writer(), checkpoint
        )
    )
    return counts.read()


def commit_consumed_offsets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Advance the stored offsets to each partition's last valid message and return them."""
    tables = Tables(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    offsets = FileTable(out / "offsets", OFFSETS).start_from(tables.stored_offsets())
    valid_messages = messages.parse_count_messages(tables.stream_log())
    run_available_now(
        consumers.track_offsets(
            valid_messages, offsets, out / "checkpoints/track_offsets"
        )
    )
    return offsets.read()


def quarantine_malformed_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the log into decoded and rejected messages, and return the rejects with reasons."""
    out = resolve_output_folder(spark, out_dir)
    raw_messages = Tables(spark, data_dir).stream_log()
    valid_folder = out / "passed"
    quarantine_folder = out / "quarantine"
    run_available_now(
        consumers.route_messages_by_validity(
            raw_messages, valid_folder, quarantine_folder, out / "checkpoints/sort_out"
        )
    )
    rejected_messages = quarantine_folder.read(consumers.REJECTED_MESSAGE)
    return rejected_messages.select(
        *_MESSAGE_POSITION_COLUMNS, "reason", _value_bytes()
    )


def artist_totals_additive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str = TOPIC,
    seed: int = 1,
) -> DataFrame:
    """Maintain a running total per artist that starts at `seed` and adds each message's count."""
    out = resolve_output_folder(spark, out_dir)
    table = FileTable(out / "totals", totals.ADDITIVE_TOTALS)
    counts = messages.parse_count_messages(
        Tables(spark, data_dir).topic(topic).stream()
    )
    run_available_now(
        upsert_into(
            totals.compute_additive_totals(counts, seed),
            table,
            out / "checkpoints/add_counts",
        )
    )
    return table.read()


def artist_totals_cumulative(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, topic: str = TOPIC
) -> DataFrame:
    """Maintain each artist's actual play total by summing the latest count per key."""
    out = resolve_output_folder(spark, out_dir)
    artist_totals = totals.CumulativeTotals(out / "totals")
    counts = messages.parse_count_messages(
        Tables(spark, data_dir).topic(topic).stream()
    )
    run_available_now(
        artist_totals.follow(counts, out / "checkpoints/cumulative_totals")
    )
    return artist_totals.read()


def artist_totals_from_saved_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str = TOPIC,
    seed: int = 1,
) -> DataFrame:
    """Update the saved additive totals with messages after the stored offsets and save them."""
    tables = Tables(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    saved_totals = totals.SavedTotals(out / "savepoints")
    saved_totals.start_from(tables.saved_totals(), tables.stored_offsets())
    saved_totals.catch_up(tables.topic(topic), out / "checkpoints", seed)
    return saved_totals.totals()


def compact_message_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a compacted copy of the log (latest message per key) and return its messages."""
    tables = Tables(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    log = tables.log()
    batches = register_new_files(
        out / "intake", tables.location("topic_messages").files_of(log)
    )
    compacted_log = write_compacted(log, out / f"log/generation-{batches[-1].name}")
    return compacted_log.select(
        *_MESSAGE_POSITION_COLUMNS, "msg_ts", _value_bytes(), "superseded"
    )


def consume_topics_from_position(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topics: Sequence[str] = (TOPIC, "staging"),
    start: str = '{"test":{"0":23,"1":-1},"staging":{"0":-2}}',
    source_options: Mapping[str, str] = _NO_OPTIONS,
    sink_options: Mapping[str, str] = _NO_OPTIONS,
) -> DataFrame:
    """Decode topics from the `start` offsets and report each partition's count and offset range."""
    tables = Tables(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    sources = [
        replace(tables.topic(name), options=source_options)
        for name in sorted(set(topics))
    ]
    output = out / "decoded"
    checkpoint = out / "checkpoints/consume_topics"
    decoded = messages.filter_valid(
        messages.decode(consumers.subscribe(sources, start, checkpoint))
    )
    run_available_now(append_to(decoded, output, checkpoint, options=sink_options))

    partitions = (
        tables.log().filter(F.col("topic").isin(*topics)).select(*LOG_PARTITION_KEY)
    )
    consumed_offsets = output.read(consumers.DECODED_MESSAGE).select(
        *_MESSAGE_POSITION_COLUMNS
    )
    return (
        consumed_offsets.unionByName(partitions, allowMissingColumns=True)
        .groupBy(*LOG_PARTITION_KEY)
        .agg(
            F.count("msg_offset").alias("consumed"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )


def migrate_to_keyed_topic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str = TOPIC,
    partitions: int = 8,
) -> DataFrame:
    """Copy a topic's valid messages to a key-partitioned topic and return their destinations."""
    source = Tables(spark, data_dir).topic(topic)
    out = resolve_output_folder(spark, out_dir)
    return migrate(
        source, FileTopic(out / "topic", topic, partitions), out / "migration"
    )


def starting_offsets_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the starting offsets per topic for restarting a Kafka consumer."""
    tables = Tables(spark, data_dir)
    return build_starting_offsets(tables.stored_offsets(), tables.log())


def rewind_offsets_to_time(
    spark: SparkSession,
    data_dir: str,
    time: datetime = datetime(2025, 1, 20, tzinfo=UTC),
) -> DataFrame:
    """Return the offset table a new consumer needs to reprocess all messages from `time` on."""
    return get_offsets_before(Tables(spark, data_dir).log(), time)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag per partition and flag stored offsets that are out of range."""
    tables = Tables(spark, data_dir)
    return log_health.compute_consumer_lag(tables.log(), tables.stored_offsets())


def lost_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset ranges missing from the log, which a consumer silently skips."""
    tables = Tables(spark, data_dir)
    return log_health.find_offset_gaps(tables.log(), tables.stored_offsets())


def count_history_with_deltas(
    spark: SparkSession, data_dir: str, topic: str = TOPIC
) -> DataFrame:
    """Convert a topic's cumulative counts to deltas to expose resends and count decreases."""
    return log_health.build_count_history(Tables(spark, data_dir).topic(topic).read())


def keys_split_across_partitions(
    spark: SparkSession, data_dir: str, topic: str = TOPIC
) -> DataFrame:
    """List keys sent to multiple partitions, where a stale count can override a newer one."""
    return log_health.find_multi_partition_keys(
        Tables(spark, data_dir).topic(topic).read()
    )


def topic_health_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track volume, malformed messages and resends per partition and hour."""
    return log_health.summarize_hourly_health(Tables(spark, data_dir).log())


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and types that producers send, and flag those declared in the schema."""
    return log_health.detect_schema_drift(Tables(spark, data_dir).log())


def _value_bytes() -> Column:
    return F.octet_length("msg_value").cast("long").alias("value_bytes")
