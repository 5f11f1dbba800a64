"""Custom stateful aggregation per key, for logic that built-in aggregates cannot express."""

from collections.abc import Callable, Iterator
from decimal import Decimal
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from airtally.functions.keys import WIDE_INTEGER
from airtally.records import LONG, build_schema
from airtally.session import register_module_by_value

register_module_by_value(__name__)


def fold_by_key(
    df: DataFrame,
    key: str,
    state_schema: StructType,
    initial: tuple,
    step: Callable[[tuple, pd.DataFrame], tuple],
    combine: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
) -> DataFrame:
    """Fold each key's rows into state that never expires. Use the result in update mode.

    `step` takes the current state and an unordered chunk of the key's rows, and returns the new
    state. Each micro-batch emits the key and state for every key it contains. `combine`
    pre-aggregates a chunk, which may span several keys, into fewer equivalent rows. It runs before
    the shuffle so that a hot key does not overload a single task.
    """

    def update_state(
        group_key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state.update(reduce(step, chunks, state.get if state.exists else initial))
        yield pd.DataFrame([(*group_key, *state.get)], columns=output_schema.names)

    output_schema = StructType([df.schema[key], *state_schema])
    if combine is not None:
        df = df.mapInPandas(lambda chunks: map(combine, chunks), df.schema)
    return df.groupBy(key).applyInPandasWithState(
        update_state, output_schema, state_schema, "update", GroupStateTimeout.NoTimeout
    )


def folded_totals(counts: DataFrame, seed: int = 0) -> DataFrame:
    """Compute additive totals per artist with `fold_by_key`, as a template for custom folds."""
    totals = fold_by_key(
        counts.select("artist", F.col("play_count").cast(WIDE_INTEGER)),
        key="artist",
        state_schema=build_schema(total=WIDE_INTEGER),
        initial=(Decimal(seed),),
        step=lambda state, chunk: (state[0] + chunk["play_count"].sum(),),
        combine=lambda chunk: chunk.groupby("artist", as_index=False).sum(),
    )
    return totals.select("artist", F.col("total").try_cast(LONG).alias("play_total"))
