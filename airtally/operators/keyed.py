"""Per-key operations that tolerate data skew."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.folders import materialize_with_metrics
from airtally.session import get_shuffle_partitions

_SLOTS_PER_PARTITION = 16


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `version_cols` (nulls sort lowest).

    The remaining columns break ties, so retries are deterministic. Using an aggregate instead of a
    window means each task shuffles one row per key, regardless of skew.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *version_cols)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*version_cols, *other_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(df.columns)


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `lookup` to `df` on possibly skewed `keys`, using null-safe equality.

    AQE splits a skewed join only if both sides come directly from a shuffle. With plain equality,
    a table just grouped by `keys` would skip its shuffle, leaving the hot key in a single task.
    Null-safe equality forces the shuffle, so the skew join optimization applies.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into keys with at most `max_rows` rows and hot keys (None if there are none).

    The first DataFrame can use a cheap per-key window, so only the few hot keys incur the cost of
    being distributed across tasks.
    """
    key_counts = df.groupBy(*keys).count()
    hot_keys, metrics = materialize_with_metrics(
        key_counts.filter(F.col("count") > max_rows).select(*keys), keys=F.count("*")
    )
    if not metrics["keys"]:
        return df, None
    return skew_safe_join(df, hot_keys, keys, "anti"), skew_safe_join(
        df, hot_keys, keys, "semi"
    )


def estimate_key_skew(
    df: DataFrame, keys: Sequence[str], rows_per_task: int = 250_000
) -> tuple[Column, int]:
    """Return a predicate for rows with potentially hot keys, and a task count for the other rows.

    Scans `df` once. Counting per hash slot instead of per key keeps the shuffle and collect small
    regardless of key cardinality. A slot with more than twice the mean row count is hot, and the
    predicate matches every row of every key in that slot.
    """
    num_slots = _SLOTS_PER_PARTITION * get_shuffle_partitions(df)
    slot = F.pmod(F.xxhash64(*keys), F.lit(num_slots))
    slot_sizes = dict(df.groupBy(slot).count().collect())
    skew_threshold = 2 * sum(slot_sizes.values()) / num_slots
    hot_slots = [
        slot_id for slot_id, size in slot_sizes.items() if size > skew_threshold
    ]
    tasks_by_size = (
        sum(size for size in slot_sizes.values() if size <= skew_threshold)
        / rows_per_task
    )
    # Use idle cores for small tables, but keep each task or file at least a quarter full.
    tasks_by_cores = min(
        df.sparkSession.sparkContext.defaultParallelism, 4 * tasks_by_size
    )
    return slot.isin(hot_slots), ceil(max(1, tasks_by_size, tasks_by_cores))
