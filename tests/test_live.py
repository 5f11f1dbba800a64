"""Test the intermediate state and output of event-time streams, not just their final results."""

import pytest
from airtally.plans.defaults import ARTIST
from airtally.plans.live.jobs import stream_hourly_radio_plays
from airtally.records import LANDED_EVENT, build_schema
from airtally.sources.tables import Tables
from airtally.stores.tables import FileTable
from airtally.streaming import event_time, silence
from airtally.streaming.leaderboards import TrendingArtists
from airtally.streaming.milestones import MILESTONE, emit_milestones
from airtally.streaming.queries import Stream, running
from airtally.streaming.sinks import append_to
from tests.builders import at, simulate_crash_before_commit, event, collect_sorted_rows


@pytest.fixture
def feed(spark, data):
    return Tables(spark, data.path).feed.stream()


@pytest.fixture
def deliver(data):
    """Land events, restart a stream to process them, and return its state store row count."""

    def land_and_process(stream: Stream, *events: dict) -> int:
        data.land("live_broadcasts", events)
        with running([stream], availableNow=True) as (query,):
            query.awaitTermination()
            return sum(
                state.numRowsTotal for state in query.lastProgress.stateOperators
            )

    return land_and_process


def test_windows_close_when_session_disables_no_data_micro_batches(
    spark, data, configure
):
    configure({"spark.sql.streaming.noDataMicroBatches.enabled": "false"})
    data.land("live_broadcasts", [event()])
    assert collect_sorted_rows(stream_hourly_radio_plays(spark, data.path)) == [
        (at(), "alpha", 1, 1)
    ]


def test_deduplicates_across_batches_and_evicts_expired_state(feed, deliver, out):
    deduplicated = event_time.deduplicate_events(feed)
    stream = append_to(deduplicated, out / "rows", out / "checkpoint")
    assert deliver(stream, event(), event(at(minutes=9))) == 2
    assert deliver(stream, event(landed_at=at(minutes=9.9), all_artists="credits")) == 2
    assert deliver(stream, event(at(hours=1))) == 1
    emitted = collect_sorted_rows(
        (out / "rows").read(build_schema(deduplicated.schema)),
        "aired_at",
        "all_artists",
    )
    assert emitted == [(at(), "credits"), (at(minutes=9), None)]


def test_hourly_window_is_emitted_after_watermark_passes(feed, deliver, out):
    hourly_counts = event_time.count_hourly_plays(feed, ARTIST)
    stream = append_to(hourly_counts, out / "rows", out / "checkpoint")
    deliver(stream, event(at(minutes=5)), event(at(minutes=68)))
    assert (out / "rows").read(build_schema(hourly_counts.schema)).isEmpty()
    late_event = event(at(minutes=59), artist="other", landed_at=at(minutes=68.5))
    assert deliver(stream, late_event, event(at(minutes=71))) == 1
    assert collect_sorted_rows(
        (out / "rows").read(build_schema(hourly_counts.schema))
    ) == [(at(), "alpha", 2, 1)]


def test_counted_and_quarantined_rows_sum_to_feed_row_count(spark, awkward_dir, out):
    hourly_counts = stream_hourly_radio_plays(
        spark, awkward_dir, out.path, deliveries=1
    )
    total_plays = sum(plays for (plays,) in collect_sorted_rows(hourly_counts, "plays"))
    quarantined_count = (out / "set_aside").read(LANDED_EVENT).count()
    assert (
        quarantined_count
        and total_plays + quarantined_count
        == Tables(spark, awkward_dir).feed.read().count()
    )


def test_late_event_merges_open_sessions_after_restart(feed, deliver, out):
    sessions = event_time.sessionize_events(feed, ARTIST)
    stream = append_to(sessions, out / "rows", out / "checkpoint")
    assert deliver(stream, event(), event(at(minutes=20))) == 2
    assert deliver(stream, event(at(minutes=15), landed_at=at(minutes=21))) == 1
    deliver(stream, event(at(hours=2)))
    emitted = collect_sorted_rows((out / "rows").read(build_schema(sessions.schema)))
    assert emitted == [("alpha", at(), at(minutes=20), 3, 3)]


def test_unmatched_feed_event_is_emitted_only_after_watermark_passes(
    spark, data, feed, deliver, out
):
    joined = event_time.match_feed_to_archive(
        feed, Tables(spark, data.path).archive.stream()
    )
    stream = append_to(joined, out / "rows", out / "checkpoint")

    def read_output() -> list[tuple]:
        return collect_sorted_rows(
            (out / "rows").read(build_schema(joined.schema)),
            "title",
            "archive_aired_at",
        )

    deliver(stream, event(title="filed"), event(title="lost"))
    data.land(
        "broadcasts", [event(at(minutes=-2), title="filed", landed_at=at(hours=71))]
    )
    deliver(stream)
    assert read_output() == [("filed", at(minutes=-2))]
    data.land("broadcasts", [event(at(days=4, minutes=10), title="later")])
    assert deliver(stream, event(at(days=4))) == 2
    assert read_output() == [("filed", at(minutes=-2)), ("lost", None)]


def test_leaderboards_update_while_window_is_open(feed, deliver, out):
    leaderboards = TrendingArtists(out / "boards", places=1)
    stream = leaderboards.follow(feed, out / "checkpoint")
    deliver(stream, event(artist="a"), event(artist="a"), event(artist="b"))
    assert collect_sorted_rows(leaderboards.read(), "artist", "plays") == [("a", 2)] * 4
    assert deliver(stream, *[event(at(minutes=1), artist="b")] * 2) == 8
    assert collect_sorted_rows(leaderboards.read(), "artist", "plays") == [("b", 3)] * 4
    assert deliver(stream, event(at(hours=3))) == 4


def test_silence_alerts_are_raised_closed_and_retracted(feed, deliver, out):
    alerts = FileTable(out / "alerts", silence.ALERTS)
    stream = silence.monitor_silence(feed, alerts, out / "checkpoint")
    deliver(stream, event(radio="quiet"), event(radio="slow"), event(at(hours=3)))
    assert collect_sorted_rows(silence.get_active_alerts(alerts)) == []

    deliver(stream, event(at(hours=6, minutes=1)))
    assert collect_sorted_rows(silence.get_active_alerts(alerts)) == [
        ("quiet", at(), None),
        ("slow", at(), None),
    ]

    simulate_crash_before_commit(out / "checkpoint")
    event_at_threshold = event(at(hours=6), "slow", landed_at=at(hours=6, minutes=5))
    deliver(stream, event_at_threshold, event(at(hours=7), "quiet"))
    assert collect_sorted_rows(silence.get_active_alerts(alerts)) == [
        ("quiet", at(), at(hours=7))
    ]

    deliver(
        stream,
        event(at(hours=6, minutes=55), "quiet", landed_at=at(hours=7, minutes=1)),
    )
    deliver(stream, event(at(hours=8)))
    deliver(stream, event(at(hours=9)))
    assert collect_sorted_rows(silence.get_active_alerts(alerts)) == [
        ("quiet", at(), at(hours=6, minutes=55))
    ]


def test_milestones_are_emitted_exactly_once_across_a_crash(feed, deliver, out):
    stream = emit_milestones(feed, out / "announced", out / "checkpoint")
    deliver(stream, *[event()] * 9)
    deliver(stream, *[event(at(minutes=1))] * 990)
    simulate_crash_before_commit(out / "checkpoint")
    deliver(stream, event(at(days=2)), event(at(days=2, minutes=1)))
    assert collect_sorted_rows(
        (out / "announced").read(MILESTONE), "milestone", "reached_at"
    ) == [
        (10, at(minutes=1)),
        (100, at(minutes=1)),
        (1000, at(days=2)),
    ]
