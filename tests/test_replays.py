"""Tests that replay deliveries are evenly sized and that job reruns ingest new files."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from airtally.plans import catalog
from airtally.sources.replay import DeliverySizing, Replay, ReplayError
from airtally.sources.tables import Tables
from airtally.streaming.event_time import match_feed_to_archive
from airtally.streaming.playback import run_replay
from airtally.streaming.queries import for_each_batch, running
from airtally.streaming.sinks import append_to
from tests.builders import at, event, message, payload, collect_sorted_rows

CLOSING_JOBS = [
    "stream_confirm_feed_in_archive",
    "stream_distinct_broadcasts",
    "stream_hourly_radio_plays",
    "stream_music_sessions",
]


def land(data, index: int, start: datetime | None = None) -> None:
    """Write a few test events and one message; a higher `index` gives later timestamps."""
    times = [(start or at()) + timedelta(hours=7 * index, minutes=n) for n in range(6)]
    events = [
        event(time, f"radio {index}", title=f"t{time.minute % 2}") for time in times
    ]
    data.land("broadcasts", events)
    data.land("live_broadcasts", events[2:])
    data.land(
        "topic_messages", [message(index, payload(index), key=b"key", time=times[0])]
    )


def test_total_update_trace_resumes_with_new_files(spark, data, out):
    job = catalog.jobs()["artist_total_update_trace"]
    for index in range(2):
        land(data, index)
        trace_df = job(spark, data.path, out.path, deliveries=1)
    assert collect_sorted_rows(trace_df, "batch_id", "play_total") == [(0, 7), (1, 13)]


@pytest.mark.parametrize(
    ("close", "number", "reason"), [(True, 2, "closed"), (False, 0, "before")]
)
def test_replay_rejects_events_added_after_close_or_out_of_order(
    spark, data, out, close, number, reason
):
    feed = Tables(spark, data.path).feed
    land(data, 1)
    run_replay(Replay(out, [feed]), [], close)
    Replay(out, [feed])
    land(data, number)
    with pytest.raises(ReplayError, match=reason):
        Replay(out, [feed])


def test_deliveries_stay_balanced_and_ordered_with_arrival_time_outlier(
    spark, data, out
):
    data.land(
        "live_broadcasts",
        [event(at(minutes=n)) for n in range(59)] + [event(at(days=9999))],
    )
    feed, batches = Tables(spark, data.path).feed, []
    initial_replay = Replay(out / "replay", [feed], pace=DeliverySizing(rows=10))
    assert len(initial_replay.pending()) == 6
    resumed_replay = Replay(out / "replay", [feed])

    def collect_batch(batch_df, _) -> None:
        batches.append(collect_sorted_rows(batch_df, "landed_at"))

    run_replay(
        resumed_replay,
        [for_each_batch(resumed_replay.stream(), collect_batch, out / "checkpoint")],
    )
    assert [len(batch) for batch in batches] == [10] * 6
    assert sum(batches, []) == collect_sorted_rows(feed.read(), "landed_at")


def test_join_evicts_archive_state_while_feed_is_idle(spark, data, out):
    data.land("broadcasts", [event(at(days=day)) for day in range(60)])
    tables = Tables(spark, data.path)
    replay = Replay(
        out / "replay", [tables.feed, tables.archive], pace=DeliverySizing(3)
    )
    joined_df = match_feed_to_archive(replay.stream(0), replay.stream(1))
    deliveries = replay.pending()
    replay.land(deliveries[0])
    with running([append_to(joined_df, out / "pairs", out / "checkpoint")]) as (query,):
        for delivery in deliveries:
            replay.land(delivery)
            query.processAllAvailable()
        state_sizes = [
            progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
        ]
    # An event at midnight is stored in two time buckets, so it uses two state rows.
    assert 2 * 20 <= max(state_sizes) <= 2 * 25


def test_daily_file_creates_few_join_state_rows(spark, data, out):
    events = [
        event(at(minutes=3 * n), title=f"t{n}", landed_at=at(days=1))
        for n in range(480)
    ]
    data.land("broadcasts", events)
    tables = Tables(spark, data.path)
    joined_df = match_feed_to_archive(tables.feed.stream(), tables.archive.stream())
    with running([append_to(joined_df, out / "pairs", out / "checkpoint")]) as (query,):
        query.processAllAvailable()
        assert query.recentProgress[0].stateOperators[0].numRowsTotal == 25


def test_replay_checkpoints_state_as_snapshots_without_changelogs(spark, data, out):
    land(data, 0)
    catalog.jobs()["stream_confirm_feed_in_archive"](spark, data.path, out.path)
    suffixes = {
        file.suffix for file in Path(out.path, "checkpoints/emit/state").rglob("*")
    }
    assert ".sst" in suffixes and ".changelog" not in suffixes
