"""Purge withdrawn stations from a store so that backfills and replays cannot restore them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.folders import Folder
from airtally.operators.messages import decode
from airtally.records import TEXT, build_schema


def purge(df: DataFrame, radios: Sequence[str], target: Folder) -> DataFrame:
    """Write `df` to `target` without the rows for `radios`, leaving other rows unchanged.

    `df` must have a `radio` column or contain messages. A message's radio is taken from its JSON
    payload, even if other fields are missing. The output is written atomically and only once.

    Returns row counts per radio before and after the purge, the latter read back from `target`.
    """
    is_withdrawn = F.coalesce(F.col("radio").isin(*radios), F.lit(False))
    target.write_once(_with_radio(df).filter(~is_withdrawn).select(df.columns))
    before, after = (
        _with_radio(snapshot).select("radio", F.lit(snapshot is df).alias("is_before"))
        for snapshot in (df, target.read(df.schema))
    )
    return (
        before.union(after)
        .groupBy("radio")
        .agg(
            F.count_if("is_before").alias("rows_before"),
            F.count_if(~F.col("is_before")).alias("rows_after"),
        )
    )


def _with_radio(df: DataFrame) -> DataFrame:
    if "radio" in df.columns:
        return df
    return decode(df, build_schema(radio=TEXT)).withColumn(
        "radio", F.col("payload.radio")
    )
