"""Ranking and row numbering without sorting an entire table or group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.folders import materialize
from airtally.functions.times import floor_div
from airtally.operators.keyed import skew_safe_join
from airtally.session import get_shuffle_partitions

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row number within a partition in the lower 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1
_ROWS_PER_BLOCK = 1 << 14


def number_rows(
    df: DataFrame, order_by: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Prepend `output_col` with consecutive row numbers ordered by `order_by`.

    Each task sorts and numbers one range partition. Only the partition sizes are collected, to
    compute starting offsets. The partitions are materialized first because range boundaries are
    sampled and could change on recomputation.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", F.spark_partition_id())
        .withColumn(
            "_row", F.monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
        )
    )
    sizes = dict(partitioned.groupBy("_range").count().collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = F.lit(list(accumulate(ordered_sizes, initial=start)))
    return partitioned.select(
        (offsets[F.col("_range")] + F.col("_row")).alias(output_col), *df.columns
    )


def number_rows_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Number rows like `number_rows`, but from 0 within each group, for groups of any size.

    Each group's starting offset is replicated per block of rows. Joining on the group alone would
    limit parallelism to the number of groups.
    """
    numbered = number_rows(df, [*group_cols, *order_by], output_col)
    block = floor_div(F.col(output_col), _ROWS_PER_BLOCK)
    group_ranges = numbered.groupBy(*group_cols).agg(
        F.min(output_col).alias("_start"),
        F.sequence(F.min(block), F.max(block)).alias("_block"),
    )
    offsets = materialize(group_ranges.withColumn("_block", F.explode("_block")))
    joined = skew_safe_join(
        numbered.withColumn("_block", block), offsets, [*group_cols, "_block"]
    )
    return joined.withColumn(output_col, F.col(output_col) - F.col("_start")).drop(
        "_start", "_block"
    )


def top_n_rows(
    df: DataFrame, order_by: Order, limit: int, output_col: str
) -> DataFrame:
    """Return the top `limit` rows, numbered from 1. Each task emits at most `limit` rows."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(output_col), *df.columns
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the top `limit` rows per group by `order_by`, numbered from 1 in `output_col`.

    Spark also applies the window group limit before the shuffle, so large groups are pruned
    map-side. For limits above that optimization's threshold, a salted first pass does the same.
    """

    def take_top(candidates: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn(output_col, rank).filter(
            F.col(output_col) <= limit
        )

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top(
            df,
            [
                *group_cols,
                F.pmod(F.xxhash64(*df.columns), F.lit(get_shuffle_partitions(df))),
            ],
        )
    return take_top(df, group_cols)


def with_rank_by_count(df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Add `output_col` as 1 plus the number of rows with a higher `count_col`; ties share a rank.

    Only distinct counts are sorted. Counts that sum to n have at most about sqrt(2n) such values.
    """
    preceding_window = Window.orderBy(F.desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    tie_counts = df.groupBy(count_col).agg(F.count("*").alias("_ties"))
    ranks = tie_counts.select(
        count_col,
        (F.coalesce(F.sum("_ties").over(preceding_window), F.lit(0)) + 1).alias(
            output_col
        ),
    )
    return skew_safe_join(df, ranks, [count_col])
