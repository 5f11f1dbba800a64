"""Tests for service-backed stores, using built-in Spark formats in place of their connectors.

These verify the options and rows passed to each connector. No external service is contacted.
"""

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from airtally.functions.keys import event_id
from airtally.plans.defaults import ARTIST
from airtally.records import EVENT, LANDED_EVENT, MESSAGE, STORED_OFFSET
from airtally.sources.tables import Tables
from airtally.stores.indexes import ElasticsearchIndex
from airtally.stores.tables import COUNTS, OFFSETS, CassandraTable
from airtally.stores.topics import KafkaTopic
from airtally.streaming.producers import (
    index_artist_events,
    index_events_once,
    publish_counts,
)
from airtally.streaming.queries import run_available_now
from tests.builders import (
    at,
    event,
    make_df,
    collect_sorted_rows,
    stored_count,
    stored_offset,
    table,
)

KAFKA_ROW = (
    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
    "timestampType int"
)


@pytest.fixture
def options(monkeypatch) -> dict:
    """Capture all options passed to readers and writers during the test."""
    captured_options = {}

    def spy_on(original):
        def spy(self, **kwargs):
            captured_options.update(kwargs)
            return original(self, **kwargs)

        return spy

    for io_class in (
        DataFrameReader,
        DataFrameWriter,
        DataStreamReader,
        DataStreamWriter,
    ):
        monkeypatch.setattr(io_class, "options", spy_on(io_class.options))
    return captured_options


@pytest.mark.parametrize(
    ("stored", "reread_last", "start"),
    [
        ([], False, "earliest"),
        ([stored_offset(5, topic="other")], False, "earliest"),
        ([stored_offset(171)], True, '{"test":{"0":171,"1":-2}}'),
        ([stored_offset(171)], False, '{"test":{"0":172,"1":-2}}'),
        (
            [stored_offset(171), stored_offset(9, 5)],
            False,
            '{"test":{"0":172,"1":-2,"5":10}}',
        ),
    ],
)
def test_kafka_resumes_from_stored_offsets(
    spark, out, options, configure, stored, reread_last, start
):
    configure({"spark.sql.streaming.schemaInference": "true"})
    table(spark, KAFKA_ROW, [(None, b"v", "test", 1, 60, at(), 0)]).write.parquet(
        out.path
    )
    topic = KafkaTopic(
        spark, "broker:9092", "test", 2, {"path": out.path}, connector="parquet"
    )
    assert (
        topic.stream(make_df(spark, STORED_OFFSET, stored), reread_last).schema
        == MESSAGE
    )
    assert options == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "test",
        "startingOffsets": start,
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "10000000",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "path": out.path,
    }
    assert collect_sorted_rows(topic.read()) == [(None, b"v", "test", 1, 60, at(), 0)]


def test_kafka_sink_writes_keyed_json(spark, data, out, options):
    data.land("broadcasts", [event(artist="a")])
    topic = KafkaTopic(spark, "broker:9092", "test", connector="memory")
    stream = publish_counts(Tables(spark, data.path).archive.stream(), "a", topic, out)
    run_available_now(stream)
    assert options == {"kafka.bootstrap.servers": "broker:9092", "topic": "test"}
    assert collect_sorted_rows(spark.table(stream.name), "key", "value") == [
        (
            b'["alpha","a","one"]',
            b'{"radio":"alpha","artist":"a","title":"one","count":1}',
        )
    ]


def test_cassandra_upsert_deduplicates_by_key_and_maps_column_names(
    spark, out, options
):
    counts = CassandraTable(
        spark,
        "ks",
        "t",
        COUNTS,
        {"play_count": "count"},
        {},
        {"path": out.path},
        "parquet",
    )
    out.write_once(
        make_df(spark, COUNTS.versioned_row, []).withColumnRenamed(
            "play_count", "count"
        )
    )
    batch = [
        stored_count(count) | {"msg_offset": offset}
        for count, offset in ((3, 7), (9, 4))
    ]
    counts.upsert(make_df(spark, COUNTS.versioned_row, batch))
    assert options == {"keyspace": "ks", "table": "t", "path": out.path}
    assert collect_sorted_rows(spark.read.parquet(out.path), "count", "msg_offset") == [
        (3, 7)
    ]
    assert collect_sorted_rows(counts.read()) == [("alpha", "one", ARTIST, 3)]

    counts.upsert(make_df(spark, COUNTS.versioned_row, batch[1:]))
    assert set(collect_sorted_rows(counts.read(), "play_count")) == {(3,)}


def test_cassandra_upsert_skips_stale_offsets(spark, out):
    table(spark, "partition long, offset long", [(0, 171)]).write.parquet(out.path)
    column_mapping = {"partition_id": "partition", "last_offset": "offset"}
    offsets = CassandraTable(
        spark,
        "ks",
        "t",
        OFFSETS,
        column_mapping,
        {"topic": "test"},
        {"path": out.path},
        "parquet",
    )
    offsets.upsert(
        make_df(spark, STORED_OFFSET, [stored_offset(9, 0), stored_offset(4, 1)])
    )
    assert set(collect_sorted_rows(offsets.read())) == {
        ("test", 0, 171),
        ("test", 1, 4),
    }


def test_elasticsearch_sink_appends_and_auto_creates_index(spark, data, out, options):
    data.land("live_broadcasts", [event(), event(), event(artist="other")])
    index = ElasticsearchIndex(
        spark, "node", "plays", {"path": (out / "index").path}, "parquet"
    )
    feed = Tables(spark, data.path).feed.stream()
    run_available_now(index_artist_events(feed, ARTIST, index, out / "checkpoint"))
    assert (options["es.resource"], options["es.index.auto.create"]) == (
        "plays",
        "true",
    )
    assert index.read().columns == EVENT.names and index.read().count() == 2


def test_elasticsearch_upserts_latest_event_version_by_id(spark, data, out, options):
    data.land("live_broadcasts", [event(landed_at=at(minutes=1)), event()])
    index = ElasticsearchIndex(
        spark, "node", "plays", {"path": (out / "index").path}, "parquet"
    )
    (out / "index").create()
    run_available_now(
        index_events_once(
            Tables(spark, data.path).feed.stream(), index, out / "checkpoint"
        )
    )
    assert (options["es.mapping.id"], options["es.mapping.version"]) == (
        "doc_id",
        "version",
    )
    assert collect_sorted_rows(index.read(), "landed_at") == [(at(minutes=1),)]

    for minutes in (0, 2):
        update_df = make_df(spark, LANDED_EVENT, [event(landed_at=at(minutes=minutes))])
        index.upsert(update_df.withColumn("doc_id", event_id()))
    written_rows = collect_sorted_rows(index.read().distinct(), "version", "landed_at")
    assert [landed_at for _, landed_at in written_rows] == [
        at(minutes=1),
        at(minutes=2),
    ]
