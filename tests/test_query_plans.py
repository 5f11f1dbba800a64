"""Tests for physical plan properties that determine how jobs scale on large, skewed data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.operators.keyed import skew_safe_join
from airtally.operators.offsets import unread
from airtally.plans import catalog
from airtally.sources.events import EventFiles
from airtally.sources.tables import Tables
from tests.builders import at, event, collect_sorted_rows


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query: DataFrame | str) -> str:
        if isinstance(query, str):
            query = catalog.jobs()[query](spark, str(data_root / "sf0.001"))
        capsys.readouterr()
        query.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_artist_filter_is_pushed_down_and_columns_are_pruned(plan_of):
    plan = plan_of("preview_rows")
    assert "EqualTo(artist,Quorvel Nimbrath)" in plan
    assert "ReadSchema: struct<title:string,artist:string,radio:string>" in plan
    assert "partial_count" in plan and "TakeOrderedAndProject" in plan


def test_messages_are_parsed_once_after_cheaper_filters(plan_of):
    plan = plan_of("audit_store_against_log")
    assert plan.count("from_json") == 1
    assert "EqualTo(topic,test)" in plan and "partial_max" in plan
    assert plan.index("Generate") < plan.rindex(
        "BroadcastHashJoin", 0, plan.index("(1) Scan")
    )


def test_resume_offset_filter_is_pushed_down(spark, data_root, plan_of, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    tables = Tables(spark, str(data_root / "sf0.001"))
    plan = plan_of(unread(tables.log(), tables.stored_offsets()))
    assert (
        re.search(r"PushedFilters: .*GreaterThan\(msg_offset,", plan)
        and "Join" not in plan
    )


def test_archive_read_prunes_partitions_by_station_and_date(spark, data, out, plan_of):
    events = [
        event(at(days=day), radio) for day in range(3) for radio in ("a/b", "A/B")
    ]
    data.land("live_broadcasts", events)
    catalog.jobs()["archive_feed_by_radio_and_date"](spark, data.path, out.path)
    day = at(days=1).date()
    for source in (Tables(spark, data.path).feed, EventFiles(out / "archive")):
        df = source.read(radios=["a/b"], dates=(day, day))
        assert collect_sorted_rows(df, "radio", "aired_at") == [("a/b", at(days=1))]
    assert re.search(
        r"PartitionFilters: .*station#\d+ = a-b_.*air_date#\d+ >=", plan_of(df)
    )


@pytest.mark.parametrize(
    "name", ["count_history_with_deltas", "top_songs_per_radio", "topic_health_by_hour"]
)
def test_input_is_scanned_and_parsed_once(spark, data_root, plan_of, name):
    result_df = catalog.jobs()[name](spark, str(data_root / "sf0.001"))
    result_df.collect()
    assert (
        plan_of(result_df).partition("== Initial Plan ==")[0].count("Scan parquet") == 1
    )


@pytest.mark.parametrize("name", ["top_songs_per_radio", "weekly_airplay_chart"])
def test_charts_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "airplay_rollup",
        "artist_airplay_spikes",
        "collapse_repeated_reports",
        "consumer_lag",
        "count_history_with_deltas",
        "event_lateness_audit",
        "lost_offset_ranges",
        "payload_schema_drift",
        "search_indexed_broadcasts",
        "topic_health_by_hour",
    ],
)
def test_reports_avoid_python_udfs_and_cross_joins(plan_of, name):
    assert not re.search("Python|InPandas|InArrow|Cartesian|NestedLoop", plan_of(name))


def test_sessionization_reuses_shuffle_exchange(spark, data_root, plan_of):
    plays_df = catalog.jobs()["collapse_repeated_reports"](
        spark, str(data_root / "sf0.001")
    )
    plays_df.collect()
    assert "ReusedExchange" in plan_of(plays_df)


def test_join_with_own_aggregate_splits_skewed_partition(spark, configure, plan_of):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    join_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    skewed_df = spark.range(0, 90_000, 1, 8).select(
        join_key.alias("key"), F.xxhash64("id")
    )
    joined_df = skew_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in plan_of(joined_df)
