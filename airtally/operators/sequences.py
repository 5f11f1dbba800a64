"""Skew-tolerant ordered operations per key, for keys that may be too large for one task.

A window partitioned by key sorts all of a key's rows in one task. These operators split each key's
rows into range buckets, such as hours or offset ranges, and process the buckets in parallel. Only
one or two rows per bucket are then combined to propagate results across bucket boundaries.

`bucket` must be monotonically non-decreasing with respect to the ordering columns.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.folders import materialize
from airtally.functions.keys import all_not_null
from airtally.functions.times import (
    HOUR,
    floor_div,
    format_interval,
    to_micros,
    micros_between,
    period_number,
)
from airtally.operators.keyed import skew_safe_join, estimate_key_skew

_LOOKAHEADS_PER_BUCKET = 20


def with_lag_and_lead(
    df: DataFrame,
    value_col: Column | str,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """Add `previous` and `following`: the lag and lead per key of the non-null `value_col`."""
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(*order_by)
    bucketed_df = df.withColumn("_bucket", bucket).withColumns(
        {
            "previous": F.lag(value_col).over(bucket_window),
            "following": F.lead(value_col).over(bucket_window),
        }
    )
    # Only each bucket's first and last rows are reshuffled, to fill in values across boundaries.
    is_interior = all_not_null("previous", "following")
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    boundary_df = bucketed_df.filter(~is_interior).withColumns(
        {
            "previous": F.coalesce("previous", F.lag(value_col).over(key_window)),
            "following": F.coalesce("following", F.lead(value_col).over(key_window)),
        }
    )
    return bucketed_df.filter(is_interior).union(boundary_df).drop("_bucket")


def with_next_within(
    df: DataFrame,
    value_col: Column,
    keys: Sequence[str],
    time_col: str,
    lookahead: timedelta,
) -> DataFrame:
    """Add `following`: the `value_col` of the key's next row, if it falls within `lookahead`.

    Timestamp ties are broken by `value_col`. The bounded lookahead avoids a separate boundary
    pass: each bucket gets a copy of the rows just past its end.
    """
    bucket_micros = to_micros(_LOOKAHEADS_PER_BUCKET * lookahead)
    row_bucket, first_bucket = (
        floor_div(F.unix_micros(time_col) - offset, bucket_micros)
        for offset in (0, to_micros(lookahead))
    )
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(time_col, value_col)
    within_lookahead = micros_between(
        time_col, F.lead(time_col).over(bucket_window)
    ) <= to_micros(lookahead)
    return (
        df.withColumn("_bucket", F.explode(F.sequence(first_bucket, row_bucket)))
        .withColumn(
            "following", F.when(within_lookahead, F.lead(value_col).over(bucket_window))
        )
        .filter(F.col("_bucket") == row_bucket)
        .drop("_bucket")
    )


def with_sum_before(
    df: DataFrame,
    value_col: str,
    output_col: str,
    keys: Sequence[str],
    order_by: str,
    bucket: Column,
) -> DataFrame:
    """Add `output_col`: the exclusive running sum of `value_col` per key (0 for the first row)."""
    partials_df = _with_partial_prefix_aggregates(
        df, value_col, F.sum, keys, order_by, bucket
    )
    total = F.coalesce("_inside", F.lit(0)) + F.coalesce("_carried", F.lit(0))
    return partials_df.select(*df.columns, total.alias(output_col))


def with_max_before(
    df: DataFrame,
    value_col: str,
    output_col: str,
    keys: Sequence[str],
    order_by: str,
    bucket: Column,
) -> DataFrame:
    """Add `output_col`: the exclusive running max of `value_col` per key (null for the first row)."""
    partials_df = _with_partial_prefix_aggregates(
        df, value_col, F.max, keys, order_by, bucket
    )
    return partials_df.select(
        *df.columns, F.greatest("_inside", "_carried").alias(output_col)
    )


def median_and_range(
    df: DataFrame, keys: Sequence[str], value_col: str, bucket: Column
) -> DataFrame:
    """Return the `count`, `min`, exact `median` and `max` of the non-null `value_col` per key."""
    value_counts_df = materialize(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("_ties"))
    )
    totals_df = value_counts_df.groupBy(*keys).agg(F.sum("_ties").alias("count"))
    ranked_df = skew_safe_join(
        with_sum_before(value_counts_df, "_ties", "_below", keys, value_col, bucket),
        totals_df,
        keys,
    )
    count_below = F.col("_below")
    total_count = F.col("count")
    is_median_value = (2 * count_below <= total_count) & (
        2 * (count_below + F.col("_ties")) >= total_count
    )
    return ranked_df.groupBy(*keys, "count").agg(
        F.min(value_col).alias("min"),
        F.avg(F.when(is_median_value, F.col(value_col))).alias("median"),
        F.max(value_col).alias("max"),
    )


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    bucket_length: timedelta = HOUR,
) -> DataFrame:
    """Group each key's rows into sessions in which consecutive rows are at most `gap` apart.

    Returns one row per session: the keys, `first_at`, `last_at` and the number of `events`.
    Key frequencies are estimated eagerly, because bucketing is only worth its cost for hot keys.
    """
    # Match session_window: drop null timestamps, and drop all rows if the gap is not positive.
    valid_df = df.select(*keys, time_col).filter(
        all_not_null(time_col) & F.lit(to_micros(gap) > 0)
    )
    is_hot_key, num_partitions = estimate_key_skew(valid_df, keys)
    # Sort first: adjacent equal keys compress much better in the shuffle.
    non_skewed_df = (
        valid_df.filter(~is_hot_key)
        .sortWithinPartitions(*keys, time_col)
        .repartition(num_partitions, *keys)
    )
    return _sessionize_unbucketed(non_skewed_df, keys, time_col, gap).unionByName(
        _sessionize_by_bucket(
            valid_df.filter(is_hot_key), keys, time_col, gap, bucket_length
        )
    )


def _sessionize_unbucketed(
    df: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Keep each session's last row and derive its start from the row after the previous session."""
    key_window = Window.partitionBy(*keys).orderBy(time_col)
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    session_ends_df = df.withColumns(
        {
            "_next": F.lead(time_col).over(key_window),
            "_earliest": F.first(time_col).over(cumulative_window),
            "_seen": F.count("*").over(cumulative_window),
        }
    ).filter(
        F.col("_next").isNull() | (micros_between(time_col, "_next") > to_micros(gap))
    )
    return session_ends_df.select(
        *keys,
        F.coalesce(F.lag("_next").over(key_window), "_earliest").alias("first_at"),
        F.col(time_col).alias("last_at"),
        (F.col("_seen") - F.lag("_seen", default=0).over(key_window)).alias("events"),
    )


def _sessionize_by_bucket(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    bucket_length: timedelta,
) -> DataFrame:
    """Sessionize within each bucket, then merge partial sessions across bucket boundaries."""
    bucket = period_number(time_col, bucket_length).alias("_bucket")
    partial_sessions_df = df.groupBy(
        *keys, bucket, F.session_window(time_col, format_interval(gap))
    ).agg(
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
        F.count("*").alias("events"),
    )
    bucket_start = F.col("_bucket") * to_micros(bucket_length)
    near_boundary = (F.unix_micros("first_at") - bucket_start <= to_micros(gap)) | (
        F.unix_micros("last_at") - bucket_start >= to_micros(bucket_length - gap)
    )
    # Use null-safe equality, or the optimizer infers a filter on one branch and breaks shuffle reuse.
    near_boundary = near_boundary.eqNullSafe(True)
    key_window = Window.partitionBy(*keys).orderBy("first_at")
    is_new_session = micros_between(
        F.lag("last_at").over(key_window), "first_at"
    ) > to_micros(gap)
    merged_df = (
        partial_sessions_df.filter(near_boundary)
        .withColumn("_after_pause", is_new_session)
        .withColumn("_session", F.count_if("_after_pause").over(key_window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("events").alias("events"),
        )
    )
    columns = [*keys, "first_at", "last_at", "events"]
    return (
        partial_sessions_df.filter(~near_boundary)
        .select(columns)
        .unionByName(merged_df.select(columns))
    )


def _with_partial_prefix_aggregates(
    df: DataFrame,
    value_col: str,
    agg_func: Callable[[str], Column],
    keys: Sequence[str],
    order_by: str,
    bucket: Column,
) -> DataFrame:
    """Aggregate preceding rows in the same bucket (`_inside`) and in earlier buckets (`_carried`)."""

    def aggregate_preceding(partition_cols: Sequence[str], sort_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(sort_col)
        return agg_func(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    bucket_key = [*keys, "_bucket"]
    bucketed_df = df.withColumn("_bucket", bucket)
    bucket_prefixes_df = (
        bucketed_df.groupBy(*bucket_key)
        .agg(agg_func(value_col).alias(value_col))
        .select(*bucket_key, aggregate_preceding(keys, "_bucket").alias("_carried"))
    )
    return skew_safe_join(
        bucketed_df.withColumn("_inside", aggregate_preceding(bucket_key, order_by)),
        bucket_prefixes_df,
        bucket_key,
    )
