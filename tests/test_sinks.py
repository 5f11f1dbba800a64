"""Tests for micro-batch handling in the generic streaming sinks."""

import re

import pytest

from airtally.folders import BatchFolders
from airtally.operators.counts import count_plays
from airtally.operators.offsets import get_max_offsets
from airtally.records import PLAY_COUNT
from airtally.sources.tables import Tables
from airtally.stores.tables import OFFSETS, FileTable
from airtally.streaming.queries import run_available_now
from airtally.streaming.sinks import store_batches, show_batches, write_records
from tests.builders import (
    simulate_crash_before_commit,
    event,
    message,
    collect_sorted_rows,
)


@pytest.mark.parametrize(
    ("mode", "second_batch"),
    [("update", [("b", 2)]), ("complete", [("a", 1), ("b", 2)])],
)
def test_stored_and_printed_batches_respect_output_mode(
    spark, data, out, capsys, mode, second_batch
):
    counts_df = count_plays(Tables(spark, data.path).feed.stream())
    batches = BatchFolders(out / "batches", PLAY_COUNT)
    store_query = store_batches(counts_df, batches, out / "keep", mode)
    console_query = show_batches(counts_df, out / "show", mode)
    for titles in ("ab", "b"):
        capsys.readouterr()
        data.land("live_broadcasts", [event(title=title) for title in titles])
        run_available_now(store_query, console_query)
        simulate_crash_before_commit(store_query.checkpoint)

    assert collect_sorted_rows(batches.read(1), "title", "play_count") == second_batch
    assert batches.read_all().count() == 2 + len(second_batch)
    printed_rows = re.findall(r"\| +([ab])\| +(\d)\|", capsys.readouterr().out)
    assert sorted((title, int(count)) for title, count in printed_rows) == second_batch


def test_show_batches_with_limit_preserves_full_state(spark, data, out, capsys):
    counts_df = count_plays(Tables(spark, data.path).feed.stream())
    console_query = show_batches(counts_df, out, "update", limit=1)
    for _ in range(2):
        capsys.readouterr()
        data.land("live_broadcasts", [event(title=f"t{n}") for n in range(30)])
        run_available_now(console_query)
    assert re.findall(r"t\d+\| +(\d)\|", capsys.readouterr().out) == ["2"]


def test_offsets_can_be_committed_one_record_at_a_time(spark, data, out):
    offsets = FileTable(out / "offsets", OFFSETS)
    max_offsets_df = get_max_offsets(Tables(spark, data.path).stream_log())
    for offset in (171, 9):
        data.land("topic_messages", [message(offset, None)])
        run_available_now(
            write_records(max_offsets_df, offsets.record_writer(), out / "checkpoint")
        )
    assert collect_sorted_rows(offsets.read()) == [("test", 0, 171)]
