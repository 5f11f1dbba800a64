"""Pack rows into arrays for stateful operators whose cost is dominated by per-row overhead."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType

from airtally.session import register_module_by_value

register_module_by_value(__name__)


def bundle(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Group by `keys` within each Arrow batch and collect `value_column` into an array.

    Grouping per batch needs no shuffle or state, and bounds the array size. Every input row ends
    up in exactly one array, but a key may have several output rows.
    """

    def bundle_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        indexed = pa.table(
            {**{key: batch[key] for key in keys}, "_row": np.arange(len(batch))}
        )
        groups = indexed.group_by(list(keys), use_threads=False).aggregate(
            [("_row", "list")]
        )
        row_indices = groups["_row_list"].combine_chunks()
        values = pa.ListArray.from_arrays(
            row_indices.offsets, batch[value_column].take(row_indices.values)
        )
        first_indices = row_indices.values.take(row_indices.offsets[:-1])
        return (
            batch.select(keys).take(first_indices).append_column(value_column, values)
        )

    array_field = StructField(value_column, ArrayType(df.schema[value_column].dataType))
    schema = StructType([*(df.schema[key] for key in keys), array_field])
    return df.select(*keys, value_column).mapInArrow(
        lambda batches: map(bundle_batch, batches), schema
    )
