"""Jobs that turn event files into an artist's play counts per station and indexed documents."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.folders import BatchFolders
from airtally.functions.times import utc_week
from airtally.operators import messages
from airtally.operators.conform import to_typed_broadcasts
from airtally.operators.counts import (
    filter_by_artist,
    count_plays,
    rank_by_ascending_plays,
)
from airtally.operators.keyed import latest_per_key
from airtally.plans.defaults import ARTIST, TOPIC, resolve_output_folder
from airtally.records import (
    ARTIST_TOTAL,
    DATE,
    LANDED_EVENT,
    LONG,
    PLAY_COUNT,
    RADIO_SONG_KEY,
    build_schema,
)
from airtally.reports.event_quality import build_manifest
from airtally.sources.events import EventFiles
from airtally.sources.replay import (
    DELIVERIES,
    ROWS_PER_DELIVERY,
    DeliverySizing,
    Replay,
)
from airtally.sources.tables import Tables
from airtally.stores.indexes import EVENT_DOCUMENTS, FileIndex
from airtally.stores.tables import FileTable
from airtally.stores.topics import FileTopic
from airtally.streaming import producers
from airtally.streaming.app import AirplayApp
from airtally.streaming.playback import run_replay
from airtally.streaming.queries import run_available_now
from airtally.streaming.sinks import PREVIEW_ROWS, store_batches
from airtally.streaming.totals import compute_additive_totals


def batch_play_count_report(
    spark: SparkSession, data_dir: str, artist: str = ARTIST
) -> DataFrame:
    """Count an artist's archived plays per station and title, least played first.

    Also prints a preview of the first rows.
    """
    events = Tables(spark, data_dir).archive.read()
    report_df = rank_by_ascending_plays(
        count_plays(filter_by_artist(events, artist))
    ).orderBy("list_position")
    report_df.show(PREVIEW_ROWS)
    return report_df


def airplay_app_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    artist: str = ARTIST,
    topic: str = TOPIC,
) -> DataFrame:
    """Run the full application and return the stored count and document count per key."""
    tables = Tables(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir)
    app = AirplayApp.on_files(tables.archive, tables.feed, artist, topic, output_folder)
    app.run_once()
    documents_df = app.index.read().select(
        *RADIO_SONG_KEY, F.lit(True).alias("is_document")
    )
    return (
        app.counts.read()
        .unionByName(documents_df, allowMissingColumns=True)
        .groupBy(*RADIO_SONG_KEY)
        .agg(
            F.max("play_count").alias("stored_count"),
            F.count("is_document").alias("documents"),
        )
    )


def airplay_app_rerun_without_checkpoints(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    artist: str = ARTIST,
    topic: str = TOPIC,
) -> DataFrame:
    """Restart the application on its existing topic and tables after checkpoint loss.

    Returns the count table with the `origin` of each count: 'recount' if the producer recomputed
    it, 'topic' if it came from a retained message, or 'stored' if it was already in the table.
    """
    tables = Tables(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir)
    app = AirplayApp.on_files(tables.archive, tables.feed, artist, topic, output_folder)
    retained_messages_df = tables.topic(topic).read()
    app.topic.append(retained_messages_df, "retained")
    app.counts.start_from(tables.stored_counts())
    app.offsets.start_from(tables.stored_offsets())
    run_available_now(app.publish_counts())
    run_available_now(app.store_counts())

    origin = (
        F.when(F.col("msg_offset").isNull(), "stored")
        .when(
            F.col("msg_offset")
            <= retained_messages_df.agg(F.max("msg_offset")).scalar(),
            "topic",
        )
        .otherwise("recount")
    )
    return app.counts.read_versioned().select(
        *app.counts.layout.row.names, origin.alias("origin")
    )


def publish_running_play_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    artist: str = ARTIST,
    topic: str = TOPIC,
) -> DataFrame:
    """Publish an artist's running counts as JSON and return the latest message per key."""
    output_folder = resolve_output_folder(spark, out_dir)
    output_topic = FileTopic(output_folder / "topic", topic)
    events = Tables(spark, data_dir).archive.stream()
    run_available_now(
        producers.publish_counts(
            events, artist, output_topic, output_folder / "checkpoints/publish_counts"
        )
    )
    latest_df = messages.decode(
        latest_per_key(output_topic.read(), ["msg_key"], ["msg_offset"])
    )
    return messages.flatten(latest_df, keep=["msg_value"]).select(
        *PLAY_COUNT.names, F.col("msg_value").cast("string").alias("payload")
    )


def restart_counts_from_checkpoint(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stop_at: datetime = datetime(2025, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Count events landed before `stop_at`, resume from the checkpoint, and compare both outputs."""
    output_folder = resolve_output_folder(spark, out_dir)
    after_stop = (F.col("landed_at") >= stop_at).cast("int")
    archive = Tables(spark, data_dir).archive
    replay = Replay(
        output_folder / "replay", [archive], _select_song_arrivals, after_stop
    )
    run_outputs = [
        BatchFolders(output_folder / f"updates/run-{run}", PLAY_COUNT) for run in (0, 1)
    ]
    # All output after the restart belongs to the second run, however many times it is resumed.
    for run in (1,) if run_outputs[1].folder.exists() else (0, 1):
        for delivery in replay.pending():
            if delivery.number == run:
                run_outputs[run].folder.create()
                replay.land(delivery)
        counts_df = count_plays(replay.stream())
        run_available_now(
            store_batches(
                counts_df,
                run_outputs[run],
                output_folder / "checkpoints/running_counts",
                "update",
            )
        )
    emitted_dfs = [
        output.read_all().withColumn("restarted", F.lit(output is run_outputs[1]))
        for output in run_outputs
    ]

    # Counts increase monotonically, so a key's maximum count is also its latest.
    count_before_stop = F.when(F.col("restarted"), 0).otherwise(F.col("play_count"))
    return (
        DataFrame.union(*emitted_dfs)
        .groupBy(*RADIO_SONG_KEY)
        .agg(
            F.max(count_before_stop).alias("count_at_stop"),
            F.max("play_count").alias("play_count"),
            F.bool_or("restarted").alias("emitted_again"),
        )
    )


def play_count_changelog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, artist: str = ARTIST
) -> DataFrame:
    """Replay the archive week by week and return a changelog of the running counts."""
    output_folder = resolve_output_folder(spark, out_dir)
    archive = Tables(spark, data_dir).archive
    week = utc_week("landed_at")
    select_artist_arrivals = partial(_select_song_arrivals, artist=artist)
    replay = Replay(
        output_folder / "replay", [archive], select_artist_arrivals, F.unix_date(week)
    )
    counts_df = count_plays(replay.stream(), F.max(week).alias("landing_week"))
    changelog = BatchFolders(
        output_folder / "changelog",
        build_schema(build_schema(landing_week=DATE), PLAY_COUNT),
    )
    run_replay(
        replay,
        [
            store_batches(
                counts_df, changelog, output_folder / "checkpoints/changelog", "update"
            )
        ],
    )
    # If a week was processed across several runs, its maximum count is the final one.
    grouped_by_week = changelog.read_all().groupBy("landing_week", *RADIO_SONG_KEY)
    return grouped_by_week.agg(F.max("play_count").alias("play_count"))


def artist_total_update_trace(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    artist: str = ARTIST,
    seed: int = 1,
    deliveries: int = DELIVERIES,
    rows_per_delivery: int = ROWS_PER_DELIVERY,
) -> DataFrame:
    """Trace the additive artist total per micro-batch as the archive is replayed and published.

    `added` is the per-batch delta. It exceeds the number of new plays because counts are cumulative.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    archive = Tables(spark, data_dir).archive
    select_artist_arrivals = partial(_select_song_arrivals, artist=artist)
    replay = Replay(
        output_folder / "replay",
        [archive],
        select_artist_arrivals,
        DeliverySizing(deliveries, rows_per_delivery),
    )
    topic = FileTopic(output_folder / "topic", TOPIC)
    trace = BatchFolders(
        output_folder / "trace", build_schema(build_schema(batch_id=LONG), ARTIST_TOTAL)
    )
    totals_df = compute_additive_totals(
        messages.parse_count_messages(topic.stream()), seed
    )
    checkpoints = output_folder / "checkpoints"
    stages = [
        producers.publish_counts(
            replay.stream(), artist, topic, checkpoints / "publish_counts"
        ),
        store_batches(totals_df, trace, checkpoints / "trace_totals", "update"),
    ]
    run_replay(replay, stages)
    artist_window = Window.partitionBy("artist").orderBy("batch_id")
    previous_total = F.lag("play_total", default=seed).over(artist_window)
    return trace.read_all().withColumn("added", F.col("play_total") - previous_total)


def live_count_board(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, artist: str = ARTIST
) -> DataFrame:
    """Write a complete snapshot of an artist's live counts per micro-batch and return the latest."""
    output_folder = resolve_output_folder(spark, out_dir)
    snapshots = BatchFolders(output_folder / "boards", PLAY_COUNT, keep=2)
    counts_df = count_plays(
        filter_by_artist(Tables(spark, data_dir).feed.stream(), artist)
    )
    run_available_now(
        store_batches(
            counts_df, snapshots, output_folder / "checkpoints/count_board", "complete"
        )
    )
    return snapshots.read_latest()


def index_artist_broadcasts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, artist: str = ARTIST
) -> DataFrame:
    """Append an artist's live events to a document index and return the documents."""
    output_folder = resolve_output_folder(spark, out_dir)
    index = FileIndex(output_folder / "index")
    events = Tables(spark, data_dir).feed.stream()
    run_available_now(
        producers.index_artist_events(
            events, artist, index, output_folder / "checkpoints/index_events"
        )
    )
    return index.read()


def index_broadcasts_once(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index all live events idempotently, deduplicating by a stable document ID."""
    output_folder = resolve_output_folder(spark, out_dir)
    index = FileTable(output_folder / "index", EVENT_DOCUMENTS)
    events = Tables(spark, data_dir).feed.stream()
    run_available_now(
        producers.index_events_once(
            events, index, output_folder / "checkpoints/index_once"
        )
    )
    return index.read().select(
        "doc_id", *RADIO_SONG_KEY, "aired_at", "all_artists", "landed_at"
    )


def archive_feed_by_radio_and_date(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Partition the feed by station and date, quarantine bad rows, and return a manifest of both."""
    output_folder = resolve_output_folder(spark, out_dir)
    archive = output_folder / "archive"
    quarantine = output_folder / "quarantine"
    feed_df = Tables(spark, data_dir).feed.stream()
    run_available_now(
        *producers.archive_feed(
            feed_df, archive, quarantine, output_folder / "checkpoints"
        )
    )
    return build_manifest(EventFiles(archive).read(), quarantine.read(LANDED_EVENT))


def typed_broadcast_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the live feed to typed records with epoch-second times; fail on a schema mismatch."""
    return to_typed_broadcasts(Tables(spark, data_dir).feed.as_written())


def _select_song_arrivals(events: DataFrame, artist: str | None = None) -> DataFrame:
    filtered_df = events if artist is None else filter_by_artist(events, artist)
    return filtered_df.select(*RADIO_SONG_KEY, "landed_at")
