"""Streaming analytics jobs. Those that depend on arrival order run over a replay.

A replay has at least `deliveries` batches, and more if a batch would exceed `rows_per_delivery`.
With `close`, a job also flushes its final windows, after which its output accepts no more events.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airtally.folders import Folder
from airtally.plans.defaults import ARTIST, resolve_output_folder
from airtally.records import AIRING_KEY, EVENT, EVENT_KEY, RADIO_SONG_KEY, build_schema
from airtally.sources.events import EventFiles
from airtally.sources.replay import (
    DELIVERIES,
    ROWS_PER_DELIVERY,
    DeliverySizing,
    Replay,
)
from airtally.sources.tables import Tables
from airtally.stores.tables import FileTable, TableSpec
from airtally.streaming import event_time, silence
from airtally.streaming.leaderboards import HeavyRotation, TrendingArtists
from airtally.streaming.milestones import MILESTONE, emit_milestones
from airtally.streaming.playback import run_replay
from airtally.streaming.producers import find_songs_without_count
from airtally.streaming.queries import Stream, run_available_now
from airtally.streaming.sinks import append_to, upsert_into


def stream_distinct_broadcasts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DELIVERIES,
    rows_per_delivery: int = ROWS_PER_DELIVERY,
    close: bool = True,
) -> DataFrame:
    """Deduplicate the live feed, emitting each on-time event once."""
    out = resolve_output_folder(spark, out_dir)
    sizing = DeliverySizing(deliveries, rows_per_delivery)
    replay = _build_replay(
        [Tables(spark, data_dir).feed], [*EVENT_KEY, "all_artists"], sizing, out
    )
    return _materialize_replay_output(
        event_time.deduplicate_events(replay.stream()), replay, close, out
    )


def stream_hourly_radio_plays(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    artist: str = ARTIST,
    deliveries: int = DELIVERIES,
    rows_per_delivery: int = ROWS_PER_DELIVERY,
    close: bool = True,
) -> DataFrame:
    """Emit final hourly play counts per station. Events that are not on time go to `set_aside`."""
    out = resolve_output_folder(spark, out_dir)
    sizing = DeliverySizing(deliveries, rows_per_delivery)
    replay = _build_replay([Tables(spark, data_dir).feed], EVENT.names, sizing, out)
    rejected_events = event_time.exclude_on_time_events(replay.stream())
    quarantine_stream = append_to(
        rejected_events, out / "set_aside", out / "checkpoints/set_aside"
    )
    return _materialize_replay_output(
        event_time.count_hourly_plays(replay.stream(), artist),
        replay,
        close,
        out,
        quarantine_stream,
    )


def stream_music_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    artist: str = ARTIST,
    deliveries: int = DELIVERIES,
    rows_per_delivery: int = ROWS_PER_DELIVERY,
    close: bool = True,
) -> DataFrame:
    """Emit each station's music sessions, split on gaps longer than 15 minutes."""
    out = resolve_output_folder(spark, out_dir)
    sizing = DeliverySizing(deliveries, rows_per_delivery)
    replay = _build_replay([Tables(spark, data_dir).feed], AIRING_KEY, sizing, out)
    return _materialize_replay_output(
        event_time.sessionize_events(replay.stream(), artist), replay, close, out
    )


def stream_confirm_feed_in_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DELIVERIES,
    rows_per_delivery: int = ROWS_PER_DELIVERY,
    close: bool = True,
) -> DataFrame:
    """Join the live feed and archive streams to check which feed events the archive confirms."""
    tables = Tables(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    sizing = DeliverySizing(deliveries, rows_per_delivery)
    replay = _build_replay([tables.feed, tables.archive], EVENT_KEY, sizing, out)
    joined_events = event_time.match_feed_to_archive(replay.stream(0), replay.stream(1))
    return _materialize_replay_output(joined_events, replay, close, out)


def stream_trending_artists(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DELIVERIES,
    rows_per_delivery: int = ROWS_PER_DELIVERY,
) -> DataFrame:
    """Track the five most played artists per one-hour window, sliding every 15 minutes."""
    out = resolve_output_folder(spark, out_dir)
    sizing = DeliverySizing(deliveries, rows_per_delivery)
    replay = _build_replay(
        [Tables(spark, data_dir).feed], ["artist", "aired_at"], sizing, out
    )
    leaderboards = TrendingArtists(out / "boards")
    run_replay(
        replay,
        [leaderboards.follow(replay.stream(), out / "checkpoints/trending_artists")],
    )
    return leaderboards.read()


def stream_station_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DELIVERIES,
    rows_per_delivery: int = ROWS_PER_DELIVERY,
) -> DataFrame:
    """Alert when a station sends no events for over six hours, and record when it resumes."""
    out = resolve_output_folder(spark, out_dir)
    sizing = DeliverySizing(deliveries, rows_per_delivery)
    replay = _build_replay(
        [Tables(spark, data_dir).feed], ["radio", "aired_at"], sizing, out
    )
    alerts = FileTable(out / "alerts", silence.ALERTS)
    alert_stream = silence.monitor_silence(
        replay.stream(), alerts, out / "checkpoints/watch_silence"
    )
    run_replay(replay, [alert_stream])
    return silence.get_active_alerts(alerts)


def stream_play_milestones(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DELIVERIES,
    rows_per_delivery: int = ROWS_PER_DELIVERY,
) -> DataFrame:
    """Emit the arrival time at which an artist's archived plays reach 10, 100, 1000 and so on."""
    out = resolve_output_folder(spark, out_dir)
    sizing = DeliverySizing(deliveries, rows_per_delivery)
    replay = _build_replay([Tables(spark, data_dir).archive], ["artist"], sizing, out)
    milestone_folder = out / "milestones"
    milestone_stream = emit_milestones(
        replay.stream(), milestone_folder, out / "checkpoints/milestones"
    )
    run_replay(replay, [milestone_stream])
    return milestone_folder.read(MILESTONE)


def stream_songs_new_to_station(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report songs in the live feed that have no row in the count table for their station."""
    tables = Tables(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    new_songs = find_songs_without_count(tables.feed.stream(), tables.stored_counts())
    new_songs_table = FileTable(
        out / "findings", TableSpec(new_songs.schema, RADIO_SONG_KEY)
    )
    run_available_now(
        upsert_into(new_songs, new_songs_table, out / "checkpoints/new_songs")
    )
    return new_songs_table.read()


def approx_heavy_rotation_songs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, one_in: int = 500
) -> DataFrame:
    """Find heavy hitters (songs with at least 1/`one_in` of all plays) using fixed-size state."""
    out = resolve_output_folder(spark, out_dir)
    heavy_rotation = HeavyRotation(out / "summaries", one_in)
    events = Tables(spark, data_dir).archive.stream()
    run_available_now(heavy_rotation.follow(events, out / "checkpoints/heavy_rotation"))
    return heavy_rotation.read()


def _build_replay(
    sources: list[EventFiles],
    columns: Sequence[str],
    sizing: DeliverySizing,
    out: Folder,
) -> Replay:
    return Replay(
        out / "replay", sources, lambda df: df.select(*columns, "landed_at"), sizing
    )


def _materialize_replay_output(
    df: DataFrame, replay: Replay, close: bool, out: Folder, *side_streams: Stream
) -> DataFrame:
    """Run an append-mode stream to the end of the replay and return all emitted rows."""
    stream = append_to(df, out / "emitted", out / "checkpoints/emit")
    run_replay(replay, [stream], close, side_streams)
    return (out / "emitted").read(build_schema(df.schema))
