"""Tests for reading events and conforming them to a schema."""

import os
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from airtally.functions.times import utc_date, utc_hour, utc_week
from airtally.operators.conform import (
    SchemaMismatch,
    conform_to_schema,
    to_typed_broadcasts,
)
from airtally.records import EVENT, LANDED_EVENT, PLAY_COUNT, TYPED_BROADCAST
from airtally.sources.events import SCRAPER_COLUMNS, EventFiles
from airtally.sources.tables import Tables
from airtally.streaming.event_time import filter_on_time_events
from airtally.streaming.queries import run_available_now, for_each_batch
from airtally.streaming.sinks import append_to
from tests.builders import at, event, make_df, collect_sorted_rows, table


def test_calendar_functions_round_down_before_1970(spark):
    end_of_week = datetime(1969, 12, 28, 23, 59, 59, 999_999, UTC)
    timestamps_df = table(spark, "time timestamp", [(end_of_week,)])
    assert collect_sorted_rows(
        timestamps_df.select(utc_hour("time"), utc_date("time"), utc_week("time"))
    ) == [
        (datetime(1969, 12, 28, 23, tzinfo=UTC), date(1969, 12, 28), date(1969, 12, 22))
    ]


def test_conform_resolves_columns_by_name_and_widens_types(spark):
    schema = "play_count int, extra int, title string, artist string, radio string"
    conformed_df = conform_to_schema(
        table(spark, schema, [(3, 0, "t", "a", "r")]), PLAY_COUNT
    )
    assert conformed_df.schema == PLAY_COUNT and collect_sorted_rows(conformed_df) == [
        ("r", "a", "t", 3)
    ]


def test_conform_reports_all_mismatched_columns(spark):
    df = table(spark, "radio string, artist string, play_count double", [])
    with pytest.raises(
        SchemaMismatch, match="title is missing; column play_count is double"
    ):
        conform_to_schema(df, PLAY_COUNT)


def test_to_typed_broadcasts_supports_streaming_input(spark, data, out):
    data.land("live_broadcasts", [event(at(milliseconds=999)), event(None)])
    typed_df = to_typed_broadcasts(Tables(spark, data.path).feed.stream())
    run_available_now(append_to(typed_df, out / "typed", out / "checkpoint"))
    epoch_seconds = collect_sorted_rows(
        (out / "typed").read(TYPED_BROADCAST), "epoch_seconds"
    )
    assert epoch_seconds == [(None,), (at().timestamp(),)]


def test_partitioned_scraper_files_are_read_as_events(spark, out):
    events_df = make_df(
        spark, LANDED_EVENT, [event(human_date=20250120, air_hour=3, all_artists="x")]
    )
    scraper_df = events_df.drop("landed_at").withColumnsRenamed(SCRAPER_COLUMNS)
    scraper_df.write.partitionBy("radio", "humanDate").parquet((out / "events").path)
    source = EventFiles(out / "events", file_columns=SCRAPER_COLUMNS)
    run_available_now(append_to(source.stream(), out / "streamed", out / "checkpoint"))
    for actual_df in (source.read(), (out / "streamed").read(LANDED_EVENT)):
        assert collect_sorted_rows(actual_df.drop("landed_at")) == collect_sorted_rows(
            events_df.drop("landed_at")
        )


def test_landed_at_can_be_derived_from_file_modification_time(spark, out):
    make_df(spark, EVENT, [event()]).write.parquet((out / "events").path)
    for file in Path(out.path).rglob("*.parquet"):
        os.utime(file, (0, at(minutes=3).timestamp()))
    source = EventFiles(out / "events", landing_from_files=True)
    run_available_now(
        append_to(
            filter_on_time_events(source.stream()), out / "streamed", out / "checkpoint"
        )
    )
    for actual_df in (source.read(), (out / "streamed").read(LANDED_EVENT)):
        assert collect_sorted_rows(actual_df, "aired_at", "landed_at") == [
            (at(), at(minutes=3))
        ]


def test_stream_respects_files_per_batch_limit(spark, out):
    make_df(spark, LANDED_EVENT, [event()] * 5).write.option(
        "maxRecordsPerFile", 1
    ).parquet((out / "events").path)
    batch_sizes = []
    events_df = EventFiles(out / "events", files_per_batch=2).stream()
    run_available_now(
        for_each_batch(
            events_df,
            lambda batch_df, _: batch_sizes.append(batch_df.count()),
            out / "checkpoint",
        )
    )
    assert max(batch_sizes) == 2 and sum(batch_sizes) == 5
