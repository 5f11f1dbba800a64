"""Test the quality report on large inputs, heavy duplication and nulls. Events are synthetic."""

import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.folders import materialize
from airtally.records import EVENT, LANDED_EVENT, TEXT, TIME
from airtally.reports.event_quality import summarize_quality_per_radio
from tests.builders import at, event, make_df, collect_sorted_rows
from tests.costs import max_shuffle_records_read, task_metrics


def make_single_song_reports(
    spark: SparkSession, row_count: int, epoch_seconds: Column
) -> DataFrame:
    """Materialize events for one song and station at `epoch_seconds`, an expression over `id`."""
    timestamp = F.timestamp_seconds(epoch_seconds)
    constant_columns = {field.name: F.lit(1).cast(field.dataType) for field in EVENT}
    events_df = spark.range(row_count).withColumns(
        constant_columns | {"aired_at": timestamp, "landed_at": timestamp}
    )
    return materialize(events_df.drop("id"))


def test_map_tasks_buffer_no_events_and_reducer_input_is_bounded(
    spark, configure, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "1"})
    with task_metrics(spark, tmp_path) as tasks:
        actual = collect_sorted_rows(
            summarize_quality_per_radio(
                make_single_song_reports(spark, 600_000, F.col("id"))
            )
        )
    assert actual == [("1", 600_000, 0, 0, 0, 0, 0, 0)]
    map_tasks = [
        t for t in tasks if t["Shuffle Write Metrics"]["Shuffle Records Written"] > 1000
    ]
    assert max(task["Peak Execution Memory"] for task in map_tasks) == 0
    assert max_shuffle_records_read(tasks) < 300_000


def test_heavily_duplicated_events_are_aggregated_before_shuffle(spark, tmp_path):
    epoch_seconds = F.when(F.col("id") % 5 == 0, F.col("id")).otherwise(-1)
    with task_metrics(spark, tmp_path) as tasks:
        actual = collect_sorted_rows(
            summarize_quality_per_radio(
                make_single_song_reports(spark, 100_000, epoch_seconds)
            )
        )
    assert actual == [("1", 100_000, 0, 0, 0, 0, 0, 79_999)]
    assert max_shuffle_records_read(tasks) < 25_000


@pytest.mark.parametrize("copies", [2, 1000])
def test_duplicate_detection_is_null_safe_and_compares_all_event_fields(spark, copies):
    null_event = {"landed_at": at()}
    values_by_type = {TEXT: "", TIME: at(days=-3)}
    single_field_events = [
        null_event | {field.name: values_by_type.get(field.dataType, 0)}
        for field in EVENT
    ]
    landed_early = {"aired_at": at(days=-3), "landed_at": at(days=-4)}
    valid_events = [event(at(minutes=minute)) for minute in range(5000)]
    events_df = make_df(
        spark,
        LANDED_EVENT,
        [*[null_event, landed_early] * copies, *single_field_events, *valid_events],
    )
    row_count = 2 * copies + 10
    assert collect_sorted_rows(summarize_quality_per_radio(events_df)) == [
        (None, row_count, copies + 9, row_count, row_count, copies, 1, 2 * copies - 1),
        ("", 1, 1, 1, 1, 0, 0, 0),
        ("alpha", 5000, 0, 0, 0, 0, 0, 0),
    ]
    assert collect_sorted_rows(summarize_quality_per_radio(events_df.limit(0))) == []
