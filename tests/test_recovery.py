"""Tests that stored results are unaffected by stops, restarts, replays and checkpoint loss."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from airtally.operators.messages import parse_count_messages
from airtally.plans.defaults import ARTIST
from airtally.plans.message_log import jobs as log_jobs
from airtally.records import MESSAGE, STORED_COUNT, STORED_OFFSET
from airtally.sources.tables import Tables
from airtally.stores.indexes import EVENT_DOCUMENTS
from airtally.stores.tables import COUNTS, OFFSETS, FileTable
from airtally.streaming import consumers, producers
from airtally.streaming.app import AirplayApp
from airtally.streaming.queries import (
    run_available_now,
    for_each_batch,
    run_until_stopped,
    running,
)
from airtally.streaming.sinks import show_batches
from tests.builders import (
    event,
    make_df,
    message,
    payload,
    collect_sorted_rows,
    stored_offset,
)

STREAMED_TABLES = ["broadcasts", "live_broadcasts", "topic_messages"]


class FailingTable:
    """Keyed table stub that raises on every upsert."""

    def upsert(self, df):
        raise ConnectionError("the store is down")


@pytest.fixture
def app(spark, data, out) -> AirplayApp:
    tables = Tables(spark, data.path)
    return AirplayApp.on_files(
        tables.archive, tables.feed, ARTIST, "test", out, partitions=2
    )


@pytest.mark.parametrize("failing", ["counts", "offsets"])
def test_offsets_are_not_committed_before_counts(spark, data, out, failing):
    data.land(
        "topic_messages",
        [message(4, payload(9)), message(7, payload(3)), message(8, b"?")],
    )
    topic = Tables(spark, data.path).topic("test")
    stores = {
        "counts": FileTable(out / "c", COUNTS),
        "offsets": FileTable(out / "o", OFFSETS),
    }

    def consume(checkpoint, **overrides):
        messages_df = consumers.resume_subscription(
            topic, stores["offsets"], checkpoint
        )
        run_available_now(
            consumers.store_counts(
                messages_df, checkpoint=checkpoint, **(stores | overrides)
            )
        )

    with pytest.raises(StreamingQueryException, match="the store is down"):
        consume(out / "first", **{failing: FailingTable()})
    assert stores["offsets"].read().isEmpty()
    consume(out / "second")
    assert collect_sorted_rows(stores["counts"].read(), "play_count") == [(3,)]
    assert collect_sorted_rows(stores["offsets"].read()) == [("test", 0, 7)]


def test_checkpoint_takes_precedence_over_offset_table(spark, data, out):
    topic = Tables(spark, data.path).topic("test")
    offsets = FileTable(out / "offsets", OFFSETS)

    def read_offsets(checkpoint, committed_offset: int) -> list[tuple]:
        consumed = []
        offsets.upsert(make_df(spark, STORED_OFFSET, [stored_offset(committed_offset)]))
        stream_df = consumers.resume_subscription(topic, offsets, checkpoint).select(
            "msg_offset"
        )
        run_available_now(
            for_each_batch(
                stream_df,
                lambda batch_df, _: consumed.extend(collect_sorted_rows(batch_df)),
                checkpoint,
            )
        )
        return consumed

    data.land("topic_messages", [message(offset, None) for offset in (0, 1)])
    assert read_offsets(out / "kept", committed_offset=0) == [(1,)]
    data.land("topic_messages", [message(offset, None) for offset in (2, 3)])
    assert read_offsets(out / "kept", committed_offset=2) == [(2,), (3,)]
    assert read_offsets(out / "new", committed_offset=2) == [(3,)]


def test_missing_offset_table_defaults_to_earliest(spark, tmp_path):
    log_df = make_df(spark, MESSAGE, [message(5, payload(3))])
    log_df.write.parquet(str(tmp_path / "topic_messages.parquet"))
    make_df(spark, STORED_COUNT, []).write.parquet(
        str(tmp_path / "stored_counts.parquet")
    )
    starting_offsets_df = log_jobs.starting_offsets_spec(spark, str(tmp_path))
    assert collect_sorted_rows(starting_offsets_df) == [
        ("test", 1, "earliest", "earliest")
    ]
    counts_df = log_jobs.resume_upsert_from_stored_offsets(spark, str(tmp_path))
    assert collect_sorted_rows(counts_df, "play_count") == [(3,)]


def test_additive_and_cumulative_totals_update_per_batch(spark, data, out):
    totals = []
    for offset, count in enumerate((2, 5, 6)):
        data.land("topic_messages", [message(offset, payload(count))])
        additive_df = log_jobs.artist_totals_additive(
            spark, data.path, (out / "a").path
        )
        cumulative_df = log_jobs.artist_totals_cumulative(
            spark, data.path, (out / "c").path
        )
        totals.append(
            (additive_df.first()["play_total"], cumulative_df.first()["play_total"])
        )
    assert totals == [(3, 2), (8, 5), (14, 6)]


def test_saved_totals_apply_each_message_exactly_once(spark, data, out):
    def run_job() -> list[tuple]:
        return collect_sorted_rows(
            log_jobs.artist_totals_from_saved_state(spark, data.path, out.path)
        )

    data.land("saved_artist_totals", [{"artist": "old", "play_total": 100}])
    data.land("stored_offsets", [stored_offset(0)])
    data.land(
        "topic_messages",
        [message(offset, payload(5, artist="old")) for offset in (0, 1)],
    )
    assert run_job() == [("old", 105, 1)]
    assert run_job() == [("old", 105, 0)]
    data.land("topic_messages", [message(2, payload(7, artist="new"))])
    assert run_job() == [("new", 8, 1), ("old", 105, 0)]


def test_every_message_is_either_passed_or_quarantined(spark, awkward_dir, out):
    log_jobs.quarantine_malformed_messages(spark, awkward_dir, out.path)
    log_df = Tables(spark, awkward_dir).log()
    output_df = (
        (out / "passed")
        .read(log_df.schema)
        .union((out / "quarantine").read(log_df.schema))
    )
    assert collect_sorted_rows(output_df) == collect_sorted_rows(log_df)


def test_reindexing_with_new_checkpoint_is_idempotent(spark, awkward_dir, out):
    index = FileTable(out / "index", EVENT_DOCUMENTS)
    results = []
    for checkpoint in (out / "first", out / "second"):
        feed_df = Tables(spark, awkward_dir).feed.stream()
        run_available_now(producers.index_events_once(feed_df, index, checkpoint))
        results.append(collect_sorted_rows(index.read()))
    assert results[0] == results[1]


def test_app_overwrites_counts_after_checkpoint_loss(app, data, out):
    data.land("broadcasts", [event()] * 3)
    app.run_once()
    data.land("broadcasts", [event()])
    replace(app, checkpoints=out / "new checkpoints").run_once()
    assert collect_sorted_rows(
        parse_count_messages(app.topic.read()), "play_count"
    ) == [(3,), (4,)]
    assert collect_sorted_rows(app.counts.read(), "play_count") == [(4,)]


def test_all_five_queries_run_concurrently(app, data, capsys):
    with running([*app.producers(), *app.consumers()]) as queries:
        for play_count in (2, 3):
            data.land("broadcasts", [event()] * play_count)
            data.land("live_broadcasts", [event()])
            for query in queries:
                query.processAllAvailable()
        assert len({query.name for query in queries}) == 5
    assert collect_sorted_rows(app.counts.read(), "play_count") == [(5,)]
    assert app.index.read().count() == 2
    assert f"|{ARTIST}|         8|" in capsys.readouterr().out


def test_query_failure_stops_other_queries(spark, data, out):
    events_df = Tables(spark, data.path).feed.stream()
    healthy_query = show_batches(events_df, out / "healthy", "append")
    failing_query = producers.index_events_once(
        events_df, FailingTable(), out / "failing"
    )
    with pytest.raises(StreamingQueryException, match="the store is down"):
        run_until_stopped(healthy_query, failing_query)
    assert not spark.streams.active
