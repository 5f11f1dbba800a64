"""Approximate frequent items (heavy hitters) using a fixed-size summary.

Implements the Misra-Gries summary, merged as in Agarwal et al., "Mergeable Summaries" (2012). With
`capacity` counters over `total` rows, an item's true count is between `counter` and `counter` +
`slack`, where `slack` is at most total / capacity. Items not in the summary have a counter of 0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.records import LONG, build_schema

COUNTERS = build_schema(counter=LONG, slack=LONG, total=LONG)


def add_to_summary(
    summary: DataFrame, df: DataFrame, item_cols: Sequence[str], capacity: int
) -> DataFrame:
    """Merge the item counts of `df` into `summary`, keeping at most `capacity` rows."""
    counts = df.groupBy(*item_cols).agg(F.count("*").alias("counter"))
    merged = (
        counts.unionByName(summary.select(*item_cols, "counter"))
        .groupBy(*item_cols)
        .agg(F.sum("counter").alias("counter"))
    )
    new_row_count = counts.agg(F.coalesce(F.sum("counter"), F.lit(0))).scalar()
    previous_stats = summary.agg(F.max(F.struct("slack", "total"))).scalar()
    top_items = merged.orderBy(F.desc("counter"), *item_cols).limit(capacity)

    # At capacity, subtract the minimum from every counter so no evicted item's counter exceeds 0.
    window = Window.partitionBy()
    decrement = F.when(
        F.count("*").over(window) == capacity, F.min("counter").over(window)
    ).otherwise(0)
    return top_items.withColumns(
        {"_given_up": decrement, "_before": previous_stats}
    ).select(
        *item_cols,
        (F.col("counter") - F.col("_given_up")).alias("counter"),
        (F.coalesce("_before.slack", F.lit(0)) + F.col("_given_up")).alias("slack"),
        (F.coalesce("_before.total", F.lit(0)) + new_row_count).alias("total"),
    )


def frequent_items(summary: DataFrame, k: int) -> DataFrame:
    """Return items that may account for at least 1/`k` of all rows, with an upper-bound `estimate`.

    There are no false negatives as long as `k` is less than the summary's capacity.
    """
    estimates = summary.withColumn("estimate", F.col("counter") + F.col("slack"))
    return estimates.filter(F.col("estimate") * k >= F.col("total")).drop(
        "counter", "slack"
    )
