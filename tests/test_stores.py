"""Tests for file-backed topics, keyed tables and record writers."""

import sqlite3
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import Row

from airtally.operators.messages import parse_count_messages
from airtally.plans.defaults import ARTIST
from airtally.records import MESSAGE, STORED_COUNT, STORED_OFFSET
from airtally.sources.tables import Tables
from airtally.stores.tables import COUNTS, OFFSETS, FileTable
from airtally.stores.topics import FileTopic
from airtally.stores.writers import StatementWriter
from airtally.streaming.consumers import store_counts
from airtally.streaming.producers import publish_counts
from airtally.streaming.queries import run_available_now
from tests.builders import (
    simulate_crash_before_commit,
    event,
    make_df,
    message,
    payload,
    collect_sorted_rows,
    stored_count,
    stored_offset,
)

# Crafted to break any SQL statement that interpolates it instead of binding it.
SQL_INJECTION_TITLE = "it's \"x\" \\'); DROP TABLE counts; --\n"


def make_versioned_df(spark, *updates):
    rows = [
        stored_count(count) | {"msg_offset": o, "partition_id": p}
        for count, o, p in updates
    ]
    return make_df(spark, COUNTS.versioned_row, rows)


def test_upsert_keeps_highest_offset_regardless_of_write_order(spark, out):
    table = FileTable(out, COUNTS).start_from(
        make_df(spark, STORED_COUNT, [stored_count(100)])
    )
    table.upsert(make_versioned_df(spark, (3, 7, 1), (8, 7, 0), (9, 4, 5)))
    table.upsert(make_versioned_df(spark, (9, 4, 5)))
    table.upsert(make_versioned_df(spark))
    table.start_from(make_df(spark, STORED_COUNT, [stored_count(5, title="too late")]))
    assert collect_sorted_rows(table.read(), "play_count") == [(3,)]


def test_compaction_limits_input_files_and_preserves_row_versions(spark, out):
    table = FileTable(out, COUNTS, compact_after=1)
    for offset in (1, 2, 9, 3):
        table.upsert(make_versioned_df(spark, (10 * offset, offset, 0)))
    assert collect_sorted_rows(table.read(), "play_count") == [(90,)]
    assert len(table.read().inputFiles()) == 2


def test_table_instance_deletes_only_its_own_old_generations(spark, out):
    FileTable(out, COUNTS).start_from(make_versioned_df(spark, (1, 0, 0)))
    table = FileTable(out, COUNTS, keep_generations=2)
    for _ in range(4):
        table.compact()
    assert [int(base.name) for base in (out / "bases").children()] == [0, 3, 4]
    assert collect_sorted_rows(table.read(), "play_count") == [(1,)]


@pytest.mark.parametrize("during_the_write", [False, True])
def test_record_writer_handles_concurrent_compaction(spark, out, during_the_write):
    table = FileTable(out, COUNTS).start_from(make_versioned_df(spark, (1, 0, 0)))
    writer = table.record_writer()
    resolve_target = writer._target
    pending_compactions = [table.compact]

    def resolve_target_then_compact() -> str:
        target = resolve_target()
        if pending_compactions:
            pending_compactions.pop()()
        return target

    writer._target = resolve_target_then_compact
    if not during_the_write:
        pending_compactions.pop()()
    writer.open(0, 0)
    writer.process(Row("alpha", "one", ARTIST, 42, 5, 0, None))
    writer.close(None)
    assert collect_sorted_rows(table.read(), "play_count") == [(42,)]


def test_single_key_lookup_reads_one_bucket(spark, out):
    rows = [stored_count(n, title=f"t{n}") for n in range(200)]
    FileTable(out, COUNTS, buckets=8).start_from(make_df(spark, STORED_COUNT, rows))
    table = FileTable(out, COUNTS, buckets=5)
    key_df = make_df(spark, STORED_COUNT, rows[7:8])
    result_df = table.read_versioned(only=key_df)
    assert collect_sorted_rows(result_df, "play_count") == [(7,)]
    assert (len(result_df.inputFiles()), len(table.read().inputFiles())) == (1, 8)


def test_backlog_is_consumed_in_multiple_batches(spark, data, out):
    for offset in range(5):
        data.land("topic_messages", [message(offset, payload(10 + offset))])
    topic = replace(Tables(spark, data.path).topic("test"), files_per_batch=2)
    counts = FileTable(out / "counts", COUNTS)
    offsets = FileTable(out / "offsets", OFFSETS)
    run_available_now(store_counts(topic.stream(), counts, offsets, out / "checkpoint"))
    assert len((out / "checkpoint/commits").children()) == 3
    assert collect_sorted_rows(counts.read(), "play_count") == [(14,)]


def test_stored_offsets_never_decrease(spark, out):
    table = FileTable(out, OFFSETS)
    for offset in (None, 171, 9):
        table.upsert(make_df(spark, STORED_OFFSET, [stored_offset(offset)]))
    assert collect_sorted_rows(table.read()) == [("test", 0, 171)]


@pytest.mark.parametrize("partitions", [1, 4])
def test_counts_are_published_once_in_order_with_contiguous_offsets(
    spark, data, out, partitions
):
    topic = FileTopic(out / "topic", "test", partitions)

    def publish():
        events_df = Tables(spark, data.path).archive.stream()
        run_available_now(publish_counts(events_df, ARTIST, topic, out / "checkpoint"))

    data.land(
        "broadcasts", [event()] * 2 + [event(title=f"rare {n}") for n in range(20)]
    )
    publish()
    data.land("broadcasts", [event()] * 3)
    publish()
    simulate_crash_before_commit(out / "checkpoint")
    data.land("broadcasts", [event(), event(artist="someone else")])
    publish()

    published_df = parse_count_messages(topic.read())
    rows = collect_sorted_rows(
        published_df, "partition_id", "msg_offset", "title", "play_count"
    )
    assert len(rows) == 23
    assert [count for *_, title, count in rows if title == "one"] == [2, 5, 6]
    assert len({partition for partition, _, title, _ in rows if title == "one"}) == 1
    for partition in range(partitions):
        offsets = [row[1] for row in rows if row[0] == partition]
        assert offsets and offsets == list(range(len(offsets)))


def test_topics_in_same_directory_are_isolated(spark, out):
    first_topic = FileTopic(out, "first")
    second_topic = replace(first_topic, name="second")
    for topic, offset in ((first_topic, 4), (second_topic, 8)):
        topic.append(
            make_df(spark, MESSAGE, [message(offset, payload(1))]).drop("topic"), "same"
        )
    assert (first_topic.next_offsets(), second_topic.next_offsets()) == ({0: 5}, {0: 9})


def test_record_writer_discards_failed_write_and_commits_on_retry(out):
    table = FileTable(out / "with space", COUNTS)
    records = [
        Row("r", SQL_INJECTION_TITLE, "a", offset, offset, 0, None)
        for offset in (2, 3, 1)
    ]
    for error, expected in ((OSError("lost"), []), (None, [(SQL_INJECTION_TITLE, 3)])):
        writer = table.record_writer()
        writer.rows_per_group = 2
        assert writer.open(0, 0)
        for record in records:
            writer.process(record)
        writer.close(error)
        assert collect_sorted_rows(table.read(), "title", "play_count") == expected
    assert len(list(Path(out.path).rglob("*.parquet"))) == 1


def test_statement_writer_binds_parameters_and_rolls_back_on_error(tmp_path):
    connections = []

    def connect():
        connections.append(sqlite3.connect(tmp_path / "store.db"))
        return connections[-1]

    reader = sqlite3.connect(tmp_path / "store.db")
    reader.execute("CREATE TABLE counts (title TEXT PRIMARY KEY, play_count INTEGER)")
    writer = StatementWriter(
        connect, "REPLACE INTO counts VALUES (?, ?)", ["title", "play_count"]
    )
    for count, error in ((1, None), (2, OSError("lost"))):
        writer.open(0, 0)
        writer.process(Row(play_count=count, title=SQL_INJECTION_TITLE))
        writer.close(error)
        with pytest.raises(sqlite3.ProgrammingError, match="closed"):
            connections[-1].execute("SELECT 1")
    assert reader.execute("SELECT * FROM counts").fetchall() == [
        (SQL_INJECTION_TITLE, 1)
    ]
    reader.close()
