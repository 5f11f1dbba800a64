"""Test that maintenance jobs are idempotent and that their reports match the data they write."""

import pytest
from pyspark.sql import functions as F

from airtally.folders import Folder
from airtally.functions.keys import event_id
from airtally.maintenance.archive import merge_feed
from airtally.maintenance.counts import backfill, republish
from airtally.maintenance.daily_counts import DailyCounts
from airtally.maintenance.event_compaction import compact_events, list_retired_files
from airtally.maintenance.index_repair import RepairedIndex, repair_index
from airtally.maintenance.log_compaction import compact_messages, write_compacted
from airtally.maintenance.purge import purge
from airtally.maintenance.song_sketches import SongSketches
from airtally.operators.messages import parse_count_messages
from airtally.plans import catalog
from airtally.records import (
    DOCUMENT,
    EVENT_KEY,
    LANDED_EVENT,
    MESSAGE,
    RADIO_SONG_KEY,
    STORED_COUNT,
)
from airtally.sources.events import SCRAPER_COLUMNS, EventFiles
from airtally.sources.tables import Tables
from airtally.stores.tables import COUNTS, FileTable
from airtally.stores.topics import FileTopic
from airtally.streaming.queries import run_available_now, for_each_batch
from tests.builders import (
    at,
    event,
    make_df,
    message,
    payload,
    collect_sorted_rows,
    stored_count,
)
from tests.compare import connect_duckdb
from tests.costs import (
    max_shuffle_records_read,
    total_shuffle_records_read,
    task_metrics,
)


def test_backfill_is_overwritten_by_new_messages_but_not_replays(spark, out):
    table = FileTable(out, COUNTS)

    def upsert_and_read(count: int, offset: int) -> list[tuple]:
        row = stored_count(count) | {"msg_offset": offset, "partition_id": 0}
        table.upsert(make_df(spark, COUNTS.versioned_row, [row]))
        return collect_sorted_rows(table.read(), "play_count")

    upsert_and_read(50, offset=7)
    events = make_df(spark, LANDED_EVENT, [event()] * 2)
    report_columns = ("play_count", "outcome")
    assert collect_sorted_rows(backfill(table, events), *report_columns) == [
        (2, "updated")
    ]
    assert collect_sorted_rows(backfill(table, events), *report_columns) == [
        (2, "unchanged")
    ]
    assert upsert_and_read(50, offset=7) == [(2,)]
    assert upsert_and_read(3, offset=8) == [(3,)]


def test_republish_writes_parseable_messages_once_per_snapshot(spark, out):
    topic = FileTopic(out, "test")
    counts = make_df(
        spark, STORED_COUNT, [stored_count(2, title="b"), stored_count(1, title="a")]
    )
    for snapshot in ("monday", "monday", "tuesday"):
        republish(counts, topic, snapshot)
    published = collect_sorted_rows(
        parse_count_messages(topic.read()), "msg_offset", "msg_key", "title"
    )
    assert published == [(0, None, "a"), (1, None, "b"), (2, None, "a"), (3, None, "b")]


def test_log_compaction_preserves_message_bytes_and_is_idempotent(
    spark, awkward_dir, out
):
    log = Tables(spark, awkward_dir).log()
    compacted = write_compacted(log, out).select(*MESSAGE.names)
    assert set(collect_sorted_rows(compacted)) < set(collect_sorted_rows(log))
    assert collect_sorted_rows(
        compact_messages(compacted), *MESSAGE.names
    ) == collect_sorted_rows(compacted)


def test_interrupted_merge_resumes_without_duplicates(spark, out):
    first = event(title="a", air_hour=1)
    second = event(title="b", air_hour=2)
    duplicate = second | {"landed_at": at(hours=1), "air_hour": None}
    feed = make_df(spark, LANDED_EVENT, [first, duplicate, second, event(title=None)])
    make_df(spark, LANDED_EVENT, [first]).write.parquet(out.path)
    assert collect_sorted_rows(merge_feed(feed, out), "title", "feed_rows") == [
        ("b", 2)
    ]
    assert merge_feed(feed, out).isEmpty()
    assert collect_sorted_rows(out.read(LANDED_EVENT)) == collect_sorted_rows(
        make_df(spark, LANDED_EVENT, [first, second])
    )


def test_refresh_rewrites_only_affected_partitions_and_is_idempotent(spark, out):
    table = DailyCounts(out)
    table.refresh(
        make_df(spark, LANDED_EVENT, [event(at(days=day)) for day in (0, 1)]), "first"
    )
    files_before = set(table.read().inputFiles())
    for _ in range(2):
        table.refresh(make_df(spark, LANDED_EVENT, [event(at(days=1))]), "late-files")
    assert collect_sorted_rows(table.read(), "plays", "delivery") == [
        (1, "first"),
        (2, "late-files"),
    ]
    (unchanged_file,) = files_before & set(table.read().inputFiles())
    assert "air_date=2025-01-20" in unchanged_file


def test_refresh_does_not_shuffle_unaffected_dates(
    spark, data, out, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    job = catalog.jobs()["refresh_daily_counts"]
    days = [at(days=-day) for day in range(1, 11)]
    data.land(
        "broadcasts", [event(day, f"radio {n}") for day in days for n in range(100)]
    )
    job(spark, data.path, out.path)
    data.land("broadcasts", [event(days[0], "radio 0", landed_at=at())])
    with task_metrics(spark, tmp_path) as tasks:
        result = collect_sorted_rows(
            job(spark, data.path, out.path), "plays", "plays_before", "date_refreshed"
        )
    assert result == [(1, 1, False)] * 900 + [(1, 1, True)] * 99 + [(2, 1, True)]
    assert total_shuffle_records_read(tasks) < 500


def test_refresh_shuffles_once_and_writes_one_file_per_date(spark, out, tmp_path):
    days = [at(days=day) for day in range(20)]
    events = make_df(
        spark, LANDED_EVENT, [event(day, str(n)) for n in range(1000) for day in days]
    )
    with task_metrics(spark, tmp_path) as tasks:
        DailyCounts(out).refresh(events, "first")
    counts = DailyCounts(out).read()
    assert collect_sorted_rows(counts, "plays") == [(1,)] * 20_000
    assert len(counts.inputFiles()) == len(days)
    assert total_shuffle_records_read(tasks) < 25_000


def test_refresh_spreads_skewed_dates_and_artists_across_tasks(spark, out, tmp_path):
    name = F.when(F.col("id") % 2 == 0, F.col("id").cast("string"))
    columns = {"aired_at": F.timestamp_micros("id"), "radio": name, "artist": name}
    with task_metrics(spark, tmp_path) as tasks:
        DailyCounts(out).refresh(spark.range(1_200_000).withColumns(columns), "first")
    plays_histogram = DailyCounts(out).read().groupBy("plays").count()
    assert collect_sorted_rows(plays_histogram) == [(1, 600_000), (600_000, 1)]
    assert max_shuffle_records_read(tasks) < 350_000


def test_daily_counts_include_nulls_and_duplicates_across_deliveries(spark, data, out):
    def land_and_refresh(*events: dict) -> list[tuple]:
        data.land("broadcasts", events)
        counts = catalog.jobs()["refresh_daily_counts"](spark, data.path, out.path)
        return [
            (air_date.day, *rest) for air_date, *rest in collect_sorted_rows(counts)
        ]

    null_key_event = event(at(days=-1), None, None)
    land_and_refresh(
        null_key_event,
        null_key_event,
        event(at(days=-1), "", ""),
        event(at(days=-2), artist="x"),
    )
    land_and_refresh(null_key_event | {"landed_at": at()})
    land_and_refresh(event(None))
    land_and_refresh()
    assert land_and_refresh(event(artist=None), event(artist=None)) == [
        (18, "alpha", "x", 1, 1, False),
        (19, None, None, 3, 2, True),
        (19, "", "", 1, 1, True),
        (20, "alpha", None, 2, 0, True),
    ]


def test_refresh_accumulates_counts_for_extreme_dates(spark, out):
    years = F.explode(F.lit([-5, 0, 1, 1582, 1969, 9999, 12345]))
    noon = F.make_timestamp("year", *map(F.lit, (10, 10, 12, 0, 0, "UTC")))
    events = make_df(spark, LANDED_EVENT, [event()]).withColumn("year", years)
    table = DailyCounts(out)
    for delivery in ("first", "second"):
        table.refresh(events.withColumn("aired_at", noon), delivery)
    assert collect_sorted_rows(table.read(), "plays", "delivery") == [(2, "second")] * 7


def test_rejects_invalid_and_unknown_delivery_names(spark, out):
    with pytest.raises(ValueError, match="folder name"):
        DailyCounts(out).refresh(make_df(spark, LANDED_EVENT, [event()]), "2025/01/20")
    with pytest.raises(KeyError, match="monday"):
        DailyCounts(out).read(as_of="monday")


def test_index_repair_is_idempotent(spark, awkward_dir, out):
    tables = Tables(spark, awkward_dir)
    documents = tables.documents()
    events = tables.archive.read()
    report = repair_index(documents, events, out / "once")
    repaired = (out / "once").read(DOCUMENT)
    assert collect_sorted_rows(repaired, *EVENT_KEY) == collect_sorted_rows(
        report, *EVENT_KEY
    )
    assert repaired.select("doc_id").dropna().distinct().count() == report.count()
    assert (
        repaired.intersect(documents).count()
        == report.dropna(subset="kept_doc_id").count()
    )
    repair_index(repaired, events, out / "twice")
    assert collect_sorted_rows((out / "twice").read(DOCUMENT)) == collect_sorted_rows(
        repaired
    )


def test_index_repair_avoids_doc_id_collisions(spark, out):
    events = make_df(spark, LANDED_EVENT, [event(air_hour=5)])
    conflicting_doc = event(title="other") | {
        "doc_id": events.select(event_id()).first()[0]
    }
    repair_index(make_df(spark, DOCUMENT, [conflicting_doc]), events, out)
    (existing_id, _), (added_id, hour) = collect_sorted_rows(
        out.read(DOCUMENT), "doc_id", "air_hour"
    )
    assert existing_id == conflicting_doc["doc_id"] != added_id and hour == 5


def test_sketches_merge_across_deliveries(spark, out):
    sketches = SongSketches(out)
    for delivery, titles in (("one", "abc"), ("two", "cd"), ("two", "cd")):
        sketches.add(
            make_df(spark, LANDED_EVENT, [event(title=title) for title in titles]),
            delivery,
        )
    assert (
        collect_sorted_rows(sketches.breadth(), "plays", "songs_estimate")
        == [(5, 4)] * 4
    )


def test_index_repair_resumes_from_latest_generation(spark, data, out):
    def run_repair() -> list[tuple]:
        report = catalog.jobs()["repair_document_index"](spark, data.path, out.path)
        return [
            (title, doc_id is None, removed)
            for title, doc_id, removed in collect_sorted_rows(report, *columns)
        ]

    columns = ("title", "kept_doc_id", "removed")
    data.land("index_documents", [event() | {"doc_id": doc_id} for doc_id in "ab"])
    assert run_repair() == [("one", False, 1)]
    data.land("broadcasts", [event(title="two")])
    assert run_repair() == [("one", False, 0), ("two", True, 0)]
    assert run_repair() == [("one", False, 0), ("two", False, 0)]
    assert collect_sorted_rows(RepairedIndex(out / "index").read(), "title") == [
        ("one",),
        ("two",),
    ]


def test_purge_matches_last_radio_field_and_preserves_other_messages(spark, out):
    purged = [
        payload(1, "gone"),
        b'{"radio":"\\u0067one"}',
        b'{"radio":"x","radio":"gone"}',
    ]
    retained = [
        payload(1, "Gone"),
        b'{"radio":"gone","radio":null}',
        b'{"a":{"radio":"gone"}}',
        None,
    ]
    retained += [b'{"radio":"gone"} trailing', b'{"Radio":"gone"}']
    log = make_df(
        spark, MESSAGE, [message(n, value) for n, value in enumerate(retained + purged)]
    )
    report = purge(log, ["gone"], out / "once")
    assert collect_sorted_rows(report) == [(None, 5, 5), ("Gone", 1, 1), ("gone", 3, 0)]
    purge((out / "once").read(MESSAGE), ["gone"], out / "twice")
    assert collect_sorted_rows((out / "twice").read(MESSAGE)) == collect_sorted_rows(
        log.where("msg_offset < 6")
    )


def test_migration_writes_each_key_to_one_partition_in_timestamp_order(
    spark, any_dir, out
):
    for _ in range(2):
        report = catalog.jobs()["migrate_to_keyed_topic"](
            spark, any_dir, out.path
        ).toPandas()
    valid_messages = connect_duckdb(any_dir).sql(catalog.sql("topic_counts")).df()
    joined = valid_messages.merge(report).sort_values(
        ["msg_ts", "msg_offset", "partition_id"]
    )
    assert len(joined) == len(report) == len(valid_messages)
    by_key = joined.groupby(list(RADIO_SONG_KEY))
    assert (by_key["new_partition"].nunique() == 1).all()
    assert joined["new_partition"].between(0, 7).all()
    assert (joined["key_position"] == by_key.cumcount() + 1).all()
    assert (joined["new_offset"] == joined.groupby("new_partition").cumcount()).all()

    source = Tables(spark, any_dir).topic("test")
    target = FileTopic(out / "topic", "test")
    columns = ("msg_value", "msg_ts")
    assert collect_sorted_rows(target.read(), *columns) == collect_sorted_rows(
        parse_count_messages(source.read()), *columns
    )
    assert target.read().select("msg_key").distinct().count() == by_key.ngroups


def test_compaction_preserves_rows_without_stream_reprocessing(spark, out, monkeypatch):
    store = EventFiles(out / "small files", file_columns=SCRAPER_COLUMNS)
    batch_sizes = []
    events = make_df(
        spark, LANDED_EVENT, [event()] * 4 + [event(None), event(at(days=1))]
    )

    def land_and_stream() -> None:
        writer = (
            events.withColumnsRenamed(SCRAPER_COLUMNS).coalesce(1).write.mode("append")
        )
        writer.option("maxRecordsPerFile", 1).parquet(store.folder.path)
        stream = for_each_batch(
            store.stream(),
            lambda batch_df, _: batch_sizes.append(batch_df.count()),
            out / "c",
        )
        run_available_now(stream)

    def compact() -> list[tuple]:
        return [
            row[1:4]
            for row in collect_sorted_rows(compact_events(store, rows_per_file=3))
        ]

    land_and_stream()
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Folder, "write_note", None)
        compact()
    assert compact() == [(1, 1, 1), (4, 2, 4), (1, 1, 1)]
    land_and_stream()
    assert compact() == [(2, 1, 2), (6, 3, 8), (2, 1, 2)]
    files = store.files_in_use()
    assert (
        compact() == [(1, 1, 2), (3, 3, 8), (1, 1, 2)] and store.files_in_use() == files
    )
    assert collect_sorted_rows(store.read()) == collect_sorted_rows(
        events.union(events)
    )
    assert batch_sizes == [6, 6] and len(list_retired_files(store)) == 14
