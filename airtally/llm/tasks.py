"""Helpers for running vectorized code in Spark tasks on bounded slices of rows."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from airtally.llm.arrays import RaggedArray


def apply_in_slices(
    func: Callable[[RaggedArray], pa.Array],
    column: Column,
    result_type: str,
    slice_size: int = 1 << 19,
) -> Column:
    """Apply `func` as an Arrow UDF to a binary or array column, which must not contain nulls.

    Each call receives whole rows totaling about `slice_size` bytes or elements, so the memory
    usage of `func` is independent of the Arrow batch size.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, RaggedArray.from_arrow(batch).slices(slice_size))

    return F.arrow_udf(process_batches, result_type)(column)


class BroadcastModel:
    """A bounded-size model, broadcast once per executor and deserialized once per worker."""

    def __init__(self, spark: SparkSession, model: Any):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(model)}
        )

    @property
    def value(self) -> Any:
        payload = self._broadcast.value
        if "packed" in payload:
            payload["model"] = cloudpickle.loads(payload.pop("packed"))
        return payload["model"]
