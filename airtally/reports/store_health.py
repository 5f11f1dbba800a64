"""Summaries and consistency checks for the stored tables and the search index."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.keys import all_not_null
from airtally.functions.times import utc_hour
from airtally.operators.keyed import latest_per_key
from airtally.operators.messages import parse_count_messages
from airtally.operators.offsets import filter_committed
from airtally.operators.ranking import top_n_rows
from airtally.records import COUNT_KEY, EVENT_KEY, LOG_ORDER_COLUMNS


def summarize_table(
    table: DataFrame, name: str, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return a one-row summary: an empty flag, the row count, and the smallest key and its value."""
    stats = table.agg(
        F.count("*").alias("row_count"),
        F.min(F.struct(*keys, value_column)).alias("row"),
    )
    first_row = F.col("row")
    is_empty = F.col("row_count") == 0
    first_key = F.concat_ws("|", *(first_row[key].cast("string") for key in keys))
    return stats.select(
        F.lit(name).alias("table_name"),
        is_empty.alias("is_empty"),
        "row_count",
        F.when(~is_empty, first_key).alias("first_key"),
        first_row[value_column].alias("first_amount"),
    )


def get_least_played(counts: DataFrame, limit: int = 20) -> DataFrame:
    """Return the rows with the lowest non-null play counts."""
    non_null_counts = counts.filter(all_not_null("play_count"))
    return top_n_rows(
        non_null_counts, ["play_count", *COUNT_KEY], limit, "list_position"
    )


def diff_count_tables(stored: DataFrame, mirror: DataFrame) -> DataFrame:
    """Return keys that exist in only one of the two count tables or whose counts differ."""

    def prepare_join_side(counts: DataFrame, name: str) -> DataFrame:
        count = F.col("play_count").alias(f"{name}_count")
        return counts.select(*COUNT_KEY, count, F.lit(True).alias(f"in_{name}"))

    difference = (
        F.when(F.col("in_mirror").isNull(), "only_stored")
        .when(F.col("in_stored").isNull(), "only_mirror")
        .when(~F.col("stored_count").eqNullSafe(F.col("mirror_count")), "count_differs")
    )
    return (
        prepare_join_side(stored, "stored")
        .join(prepare_join_side(mirror, "mirror"), list(COUNT_KEY), "full")
        .select(
            *COUNT_KEY, "stored_count", "mirror_count", difference.alias("difference")
        )
        .filter(all_not_null("difference"))
    )


def audit_stored_counts(
    counts: DataFrame, offsets: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return keys whose stored count is missing or differs from their latest committed message."""
    committed = parse_count_messages(filter_committed(messages, offsets)).select(
        *COUNT_KEY, *LOG_ORDER_COLUMNS, F.col("play_count").alias("expected_count")
    )
    stored = F.col("stored_count")
    expected = F.col("expected_count")
    finding = (
        F.when(stored.isNull(), "missing")
        .when(stored < expected, "lower")
        .when(stored > expected, "higher")
    )
    return (
        latest_per_key(committed, COUNT_KEY, LOG_ORDER_COLUMNS)
        .join(
            counts.withColumnRenamed("play_count", "stored_count"),
            list(COUNT_KEY),
            "left",
        )
        .select(*COUNT_KEY, expected, stored, finding.alias("finding"))
        .filter(all_not_null("finding"))
    )


def compute_index_coverage(documents: DataFrame, events: DataFrame) -> DataFrame:
    """Count distinct and unindexed events, and orphaned and duplicate documents, by UTC air hour.

    An hour with no events indexed indicates an outage; many duplicates indicate a replay.
    """
    indexed = documents.select(*EVENT_KEY, F.lit(True).alias("indexed"))
    event_coverage = (
        indexed.union(events.select(*EVENT_KEY, F.lit(False)))
        .groupBy(*EVENT_KEY)
        .agg(
            F.count_if("indexed").alias("copies"),
            F.bool_or(~F.col("indexed")).alias("archived"),
        )
    )
    return event_coverage.groupBy(utc_hour("aired_at").alias("hour_start")).agg(
        F.count_if("archived").alias("events"),
        F.count_if(F.col("copies") == 0).alias("not_indexed"),
        F.count_if(~F.col("archived")).alias("not_archived"),
        F.sum(F.greatest(F.col("copies") - 1, F.lit(0))).alias("duplicates"),
    )
