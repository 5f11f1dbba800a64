"""Standalone jobs for each component of the application, for experimentation and benchmarking."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.folders import BatchFolders
from airtally.operators import messages
from airtally.operators.conform import conform_to_schema
from airtally.operators.counts import (
    filter_by_artist,
    count_plays,
    rank_by_ascending_plays,
)
from airtally.operators.keyed import latest_per_key
from airtally.operators.offsets import get_max_offsets, unread
from airtally.plans.defaults import ARTIST, TOPIC, resolve_output_folder
from airtally.records import (
    ARTIST_TOTAL,
    EVENT,
    LOG_PARTITION_KEY,
    LONG,
    PLAY_COUNT,
    build_schema,
)
from airtally.reports import store_health
from airtally.sources.tables import Tables
from airtally.stores.indexes import FileIndex
from airtally.stores.tables import COUNTS, OFFSETS, FileTable, TableSpec
from airtally.stores.topics import FileTopic
from airtally.streaming import consumers, producers, sinks
from airtally.streaming.app import AirplayApp
from airtally.streaming.folds import folded_totals
from airtally.streaming.queries import run_available_now
from airtally.streaming.totals import ADDITIVE_TOTALS, compute_additive_totals

_MESSAGE_POSITION_COLUMNS = (*LOG_PARTITION_KEY, "msg_offset")


def scan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event archive with the declared schema."""
    return Tables(spark, data_dir).archive.read().select(*EVENT.names)


def stream_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the live feed's files as a stream and return all received events."""
    return _materialize_stream(Tables(spark, data_dir).feed.stream(), out_dir)


def read_topic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, topic: str = TOPIC
) -> DataFrame:
    """Consume a topic from the earliest offset and return the raw messages, hex-encoded."""
    messages_df = _materialize_stream(
        Tables(spark, data_dir).topic(topic).stream(), out_dir
    )
    return messages_df.withColumns(
        {name: F.hex(name) for name in ("msg_key", "msg_value")}
    )


def scan_keyed_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the exported counts as a keyed table and read the current row for each key."""
    table = FileTable(resolve_output_folder(spark, out_dir) / "counts", COUNTS)
    return table.start_from(Tables(spark, data_dir).stored_counts()).read()


def filter_artist(
    spark: SparkSession, data_dir: str, artist: str = ARTIST
) -> DataFrame:
    """Return the archived events whose lead artist exactly matches `artist`."""
    return filter_by_artist(scan_events(spark, data_dir), artist)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform a table to the play count schema by column name, regardless of its source schema."""
    return conform_to_schema(
        Tables(spark, data_dir).as_written("mirror_counts"), PLAY_COUNT
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every message's JSON value. Fields are null if parsing fails."""
    return messages.flatten(
        messages.decode(Tables(spark, data_dir).log()), keep=_MESSAGE_POSITION_COLUMNS
    )


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop malformed messages and return the topic partition and offset of each remaining one."""
    return messages.filter_valid(messages.decode(Tables(spark, data_dir).log())).select(
        *_MESSAGE_POSITION_COLUMNS
    )


def flatten_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid message's payload into top-level columns and drop the envelope."""
    return messages.flatten(
        messages.filter_valid(messages.decode(Tables(spark, data_dir).log()))
    )


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each of the archive's play counts as a JSON string."""
    counts_df = play_counts(spark, data_dir).withColumnRenamed("play_count", "count")
    return messages.encode(counts_df).select(
        F.col("msg_value").cast("string").alias("payload")
    )


def play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive's events per station, artist and title."""
    return count_plays(Tables(spark, data_dir).archive.read())


def running_play_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute streaming play counts over the live feed and upsert the latest count per key."""
    output_folder = resolve_output_folder(spark, out_dir)
    table = FileTable(output_folder / "counts", TableSpec(PLAY_COUNT, COUNTS.keys))
    counts_df = count_plays(Tables(spark, data_dir).feed.stream())
    run_available_now(
        sinks.upsert_into(
            counts_df, table, output_folder / "checkpoints/running_counts"
        )
    )
    return table.read()


def max_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest offset in each partition of the log."""
    return get_max_offsets(Tables(spark, data_dir).log())


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the saved artist totals table is empty, its row count and its first row."""
    totals_df = Tables(spark, data_dir).saved_totals()
    return store_health.summarize_table(
        totals_df, "saved_artist_totals", ["artist"], "play_total"
    )


def sort_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the archive's play counts in ascending order."""
    return rank_by_ascending_plays(play_counts(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, artist: str = ARTIST) -> DataFrame:
    """Return an artist's 20 lowest play counts without a full sort."""
    return store_health.get_least_played(
        count_plays(filter_artist(spark, data_dir, artist))
    )


def watermarked_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, artist: str = ARTIST
) -> DataFrame:
    """Stream an artist's archived events with a watermark, which by itself drops no rows."""
    events = Tables(spark, data_dir).archive.stream()
    return _materialize_stream(producers.filter_artist_events(events, artist), out_dir)


def stateful_artist_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str = TOPIC,
    seed: int = 1,
) -> DataFrame:
    """Maintain additive totals per artist with a custom Python state update function."""
    output_folder = resolve_output_folder(spark, out_dir)
    counts_df = messages.parse_count_messages(
        Tables(spark, data_dir).topic(topic).stream()
    )
    table = FileTable(output_folder / "totals", ADDITIVE_TOTALS)
    run_available_now(
        sinks.upsert_into(
            folded_totals(counts_df, seed),
            table,
            output_folder / "checkpoints/folded_totals",
        )
    )
    return table.read()


def commit_offsets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, topic: str = TOPIC
) -> DataFrame:
    """Consume a topic and commit the consumed offsets to a new offset table."""
    output_folder = resolve_output_folder(spark, out_dir)
    offsets = FileTable(output_folder / "offsets", OFFSETS)
    messages_df = Tables(spark, data_dir).topic(topic).stream()
    run_available_now(
        consumers.track_offsets(
            messages_df, offsets, output_folder / "checkpoints/track_offsets"
        )
    )
    return offsets.read()


def resume_from_offsets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, topic: str = TOPIC
) -> DataFrame:
    """Resume after the stored offsets and return each consumed message's partition and offset."""
    tables = Tables(spark, data_dir)
    return _materialize_stream(
        tables.topic(topic)
        .stream(tables.stored_offsets())
        .select(*_MESSAGE_POSITION_COLUMNS),
        out_dir,
    )


def multi_sink_app(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    artist: str = ARTIST,
    partitions: int = 4,
) -> DataFrame:
    """Run all five streaming queries over a partitioned topic and return each output's row count."""
    tables = Tables(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir)
    app = AirplayApp.on_files(
        tables.archive, tables.feed, artist, TOPIC, output_folder, partitions
    )
    app.run_once()
    outputs = {
        "published_keys": app.topic.read().select("msg_key").distinct(),
        "stored_counts": app.counts.read(),
        "indexed_documents": app.index.read(),
        "unread_messages": messages.parse_count_messages(
            unread(app.topic.read(), app.offsets.read())
        ),
    }
    row_count_dfs = (
        df.agg(F.lit(name).alias("output"), F.count("*").alias("row_count"))
        for name, df in outputs.items()
    )
    return reduce(DataFrame.union, row_count_dfs)


def write_topic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, partitions: int = 4
) -> DataFrame:
    """Publish the live feed's running counts for all artists and return the latest message per key."""
    output_folder = resolve_output_folder(spark, out_dir)
    topic = FileTopic(output_folder / "topic", TOPIC, partitions)
    updates_df = messages.encode_counts(
        count_plays(Tables(spark, data_dir).feed.stream())
    )
    run_available_now(
        topic.sink(updates_df, output_folder / "checkpoints/publish_counts")
    )
    latest_df = latest_per_key(topic.read(), ["msg_key"], ["msg_offset"])
    return latest_df.select(F.col("msg_value").cast("string").alias("payload"))


def upsert_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, topic: str = TOPIC
) -> DataFrame:
    """Update the mirror count table by bulk-upserting each micro-batch of messages."""
    tables = Tables(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir)
    table = FileTable(output_folder / "counts", COUNTS).start_from(
        tables.mirror_counts()
    )
    counts_df = messages.parse_count_messages(tables.topic(topic).stream())
    run_available_now(
        sinks.upsert_into(
            counts_df, table, output_folder / "checkpoints/upsert_batches"
        )
    )
    return table.read()


def upsert_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, topic: str = TOPIC
) -> DataFrame:
    """Populate an empty count table by upserting one record at a time."""
    output_folder = resolve_output_folder(spark, out_dir)
    table = FileTable(output_folder / "counts", COUNTS)
    messages_df = Tables(spark, data_dir).topic(topic).stream()
    checkpoint = output_folder / "checkpoints/upsert_rows"
    run_available_now(
        consumers.store_counts_one_by_one(
            messages_df, table.record_writer(), checkpoint
        )
    )
    return table.read()


def index_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, artist: str = ARTIST
) -> DataFrame:
    """Append an artist's archived events to a JSON document index and return the documents."""
    output_folder = resolve_output_folder(spark, out_dir)
    index = FileIndex(output_folder / "index", "json")
    events = Tables(spark, data_dir).archive.stream()
    run_available_now(
        producers.index_artist_events(
            events, artist, index, output_folder / "checkpoints/index_events"
        )
    )
    return index.read()


def inspect_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, topic: str = TOPIC
) -> DataFrame:
    """Stream a topic in append, update and complete output modes and return the totals from each."""
    output_folder = resolve_output_folder(spark, out_dir)
    counts_df = messages.parse_count_messages(
        Tables(spark, data_dir).topic(topic).stream()
    )
    append_output = BatchFolders(output_folder / "append", PLAY_COUNT)
    update_output = BatchFolders(
        output_folder / "update", build_schema(ARTIST_TOTAL, batch_id=LONG)
    )
    complete_output = BatchFolders(output_folder / "complete", ARTIST_TOTAL, keep=2)
    run_available_now(
        sinks.store_batches(
            counts_df, append_output, output_folder / "checkpoints/append", "append"
        ),
        sinks.store_batches(
            compute_additive_totals(counts_df),
            update_output,
            output_folder / "checkpoints/update",
            "update",
        ),
        sinks.store_batches(
            compute_additive_totals(counts_df),
            complete_output,
            output_folder / "checkpoints/whole",
            "complete",
        ),
    )
    totals_by_mode = {
        "append": compute_additive_totals(append_output.read_all()),
        "update": latest_per_key(update_output.read_all(), ["artist"], ["batch_id"]),
        "complete": complete_output.read_latest(),
    }
    labelled_dfs = (
        totals_df.select(F.lit(mode).alias("output_mode"), *ARTIST_TOTAL.names)
        for mode, totals_df in totals_by_mode.items()
    )
    return reduce(DataFrame.union, labelled_dfs)


def _materialize_stream(stream_df: DataFrame, out_dir: str | None) -> DataFrame:
    """Run a stream over all available input and return its output as a batch DataFrame."""
    output_folder = resolve_output_folder(stream_df.sparkSession, out_dir)
    run_available_now(
        sinks.append_to(
            stream_df, output_folder / "rows", output_folder / "checkpoints/append_rows"
        )
    )
    return (output_folder / "rows").read(build_schema(stream_df.schema))
