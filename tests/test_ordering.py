"""Test ranking, lag/lead, running aggregates and sessionization against plain Python results."""

import random
from datetime import timedelta
from itertools import accumulate
from math import ceil

import pytest
from pyspark.sql import functions as F

from airtally.functions.times import floor_div
from airtally.operators.keyed import latest_per_key, skew_safe_join, estimate_key_skew
from airtally.operators.ranking import (
    number_rows,
    number_rows_per_group,
    top_per_group,
    with_rank_by_count,
)
from airtally.operators.sequences import (
    sessionize,
    with_max_before,
    with_lag_and_lead,
    with_sum_before,
)
from tests.builders import at, collect_sorted_rows, table
from tests.costs import (
    max_shuffle_records_read,
    total_shuffle_records_read,
    task_metrics,
)

pytestmark = pytest.mark.usefixtures("spread_out")

_rng = random.Random(5)
STEPS = {
    key: [
        (step, _rng.randint(-9, 9))
        for step in sorted(_rng.sample(range(-300, 300), size))
    ]
    for key, size in {None: 30, "busy": 250, "once": 1, "rare": 4}.items()
}
ROWS = [(key, step, value) for key, steps in STEPS.items() for step, value in steps]


@pytest.fixture
def steps(spark):
    shuffled = random.Random(1).sample(ROWS, len(ROWS))
    return table(spark, "key string, step long, value long", shuffled)


def test_row_numbers_are_contiguous_across_range_partitions(steps):
    numbered = number_rows(steps, ["key", "step"], "number", start=2**40)
    assert len(numbered.inputFiles()) > 1
    assert collect_sorted_rows(numbered) == [
        (number, *row) for number, row in enumerate(ROWS, start=2**40)
    ]


def test_row_numbering_spreads_large_groups_across_tasks(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    df = spark.range(400_000).withColumn("key", F.when(F.col("id") % 2 == 1, "odd"))
    with task_metrics(spark, tmp_path) as tasks:
        numbered = (
            number_rows_per_group(df, ["key"], ["id"], "place").toArrow().to_pandas()
        )
    assert sorted(numbered["id"]) == list(range(400_000))
    assert (numbered["place"] == numbered["id"] // 2).all()
    assert max_shuffle_records_read(tasks) < 100_000


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_rows_per_group_with_and_without_salting(steps, configure, threshold):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": threshold})
    assert collect_sorted_rows(top_per_group(steps, ["key"], ["step"], 3, "place")) == [
        (key, *row, rank)
        for key, rows in STEPS.items()
        for rank, row in enumerate(rows[:3], 1)
    ]


def test_ties_share_a_rank(steps):
    for value, rank in collect_sorted_rows(
        with_rank_by_count(steps, "value", "rank"), "value", "rank"
    ):
        assert rank == 1 + sum(other > value for *_, other in ROWS)


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_lag_lead_and_running_aggregates_are_independent_of_bucket_width(steps, width):
    bucket = floor_div(F.col("step"), width)
    df = with_sum_before(steps, "value", "sum", ["key"], "step", bucket)
    df = with_max_before(df, "value", "max", ["key"], "step", bucket)
    df = with_lag_and_lead(df, "value", ["key"], ["step"], bucket)
    expected = []
    for key, pairs in STEPS.items():
        values = [value for _, value in pairs]
        sums = accumulate(values, initial=0)
        maxima = [None, *accumulate(values, max)]
        window_rows = zip(pairs, sums, maxima, [None, *values], [*values[1:], None])
        expected += [(key, *pair, *rest) for pair, *rest in window_rows]
    assert collect_sorted_rows(df) == expected


@pytest.mark.parametrize("bucket_minutes", [2, 10, 1440])
def test_sessions_merge_across_buckets(spark, bucket_minutes):
    gap = timedelta(minutes=3)
    events = [
        (key, at(minutes=step))
        for key, step, value in ROWS
        for _ in range(1 + (value > 5))
    ]
    expected = []
    for key, time in events:
        if expected and expected[-1][0] == key and time - expected[-1][2] <= gap:
            expected[-1] = (key, expected[-1][1], time, expected[-1][3] + 1)
        else:
            expected.append((key, time, time, 1))
    df = table(spark, "key string, time timestamp", events)
    result = sessionize(df, ["key"], "time", gap, timedelta(minutes=bucket_minutes))
    assert collect_sorted_rows(result) == expected


def test_sessionize_shuffles_non_skewed_keys_once(spark, tmp_path):
    df = spark.range(50_000).select(
        (F.col("id") % 25_000).alias("key"), F.timestamp_seconds("id").alias("time")
    )
    with task_metrics(spark, tmp_path) as tasks:
        assert (
            len(sessionize(df, ["key"], "time", timedelta(minutes=3)).toArrow())
            == 50_000
        )
    assert total_shuffle_records_read(tasks) < 75_000


@pytest.mark.parametrize("seconds_apart", [0, 1])
def test_sessionize_spreads_skewed_key_across_tasks(
    spark, configure, tmp_path, seconds_apart
):
    configure({"spark.sql.shuffle.partitions": "32"})
    key = F.when(F.col("id") % 5 == 4, F.col("id"))
    time = F.timestamp_seconds(F.col("id") * seconds_apart)
    df = spark.range(100_000).select(key.alias("key"), time.alias("time"))
    with task_metrics(spark, tmp_path) as tasks:
        result = collect_sorted_rows(
            sessionize(df, ["key"], "time", timedelta(minutes=3)), "key", "events"
        )
    assert result == [(None, 80_000), *((key, 1) for key in range(4, 100_000, 5))]
    assert max_shuffle_records_read(tasks) < 25_000


@pytest.mark.parametrize("copies", [1, 1000])
def test_sessionize_handles_edge_cases_with_and_without_skew(spark, copies):
    gap = timedelta(minutes=3)
    after_gap = at(minutes=6, microseconds=1)
    edge_cases = [
        (None, time)
        for time in (
            None,
            at(minutes=-1),
            at(),
            at(),
            at(minutes=3),
            after_gap,
            after_gap,
        )
    ]
    unique_key_rows = [(key, at()) for key in range(10_000)]
    df = table(
        spark,
        "key long, time timestamp",
        [*edge_cases * copies, *unique_key_rows, (-1, None)],
    )
    assert collect_sorted_rows(sessionize(df, ["key"], "time", gap)) == [
        (None, at(minutes=-1), at(minutes=3), 4 * copies),
        (None, after_gap, after_gap, 2 * copies),
        *((key, time, time, 1) for key, time in unique_key_rows),
    ]
    assert collect_sorted_rows(sessionize(df.limit(0), ["key"], "time", gap)) == []
    assert collect_sorted_rows(sessionize(df, ["key"], "time", timedelta(0))) == []


def test_task_count_scales_with_non_skewed_row_count(spark):
    df = spark.range(200_000).select(
        F.when(F.col("id") % 2 == 1, F.col("id")).alias("key")
    )
    is_skewed, num_tasks = estimate_key_skew(df, ["key"], rows_per_task=100)
    assert df.where(~is_skewed & F.col("key").isNull()).isEmpty()
    assert num_tasks == ceil(df.where(~is_skewed).count() / 100) > 900


def test_join_to_latest_row_matches_null_keys(steps):
    latest = latest_per_key(steps, ["key"], ["step"]).toDF(
        "key", "last_step", "last_value"
    )
    assert collect_sorted_rows(skew_safe_join(steps, latest, ["key"])) == [
        (*row, *STEPS[row[0]][-1]) for row in ROWS
    ]
