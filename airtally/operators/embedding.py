"""Low-dimensional item embeddings in which items with similar contexts have high cosine similarity.

Context vectors are initialized with random signs. Each item vector is then the weighted sum of its
context vectors, and vice versa, for a few iterations. As in power iteration, this amplifies the
dominant components and suppresses noise (Chen et al., "Fast and Accurate Network Embeddings via
Very Sparse Random Projection", 2019).

The weight matrix is partitioned into tiles by item block and context block. Vectors and partial
sums are shuffled once per block rather than once per weight, and a hot item or context is spread
over a whole row or column of tiles.
"""

from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from airtally.records import DOUBLE, build_schema
from airtally.session import register_module_by_value

register_module_by_value(__name__)

_WEIGHTS_PER_TILE = 1_000_000
_TILE_KEYS = ("item_block", "context_block")

# Each dimension is initialized from one bit of the context's hash.
_DIMENSIONS = 32

# Avoids division by zero when normalizing a zero vector.
_EPSILON = 1e-300


def embed(weights: DataFrame, refinements: int = 1) -> DataFrame:
    """Compute an embedding `vector` per item from (`item`, `context`, `weight`) rows.

    Vectors have unit length, or are zero if the item's weights carry no signal. `weights` is
    scanned several times, so it should be materialized.
    """
    parallelism = weights.sparkSession.sparkContext.defaultParallelism
    num_blocks = ceil(sqrt(max(weights.count() / _WEIGHTS_PER_TILE, parallelism)))
    signs = F.array(
        *(2 * F.getbit("code", F.lit(bit)) - 1 for bit in range(_DIMENSIONS))
    )
    hashed = (
        weights.select("context").distinct().withColumn("code", F.xxhash64("context"))
    )
    contexts = hashed.select("context", signs.cast("array<tinyint>").alias("vector"))
    items = _sum_and_normalize(
        _tile_sums(weights, contexts, "context", "item", num_blocks), "item"
    )
    for _ in range(refinements):
        contexts = _sum_and_normalize(
            _tile_sums(weights, items, "item", "context", num_blocks), "context"
        )
        items = _sum_and_normalize(
            _tile_sums(weights, contexts, "context", "item", num_blocks), "item"
        )
    return items


def _tile_sums(
    weights: DataFrame, vectors: DataFrame, source: str, target: str, num_blocks: int
) -> DataFrame:
    """Compute the weighted sum of `vectors`, keyed by `source`, for each tile and `target`."""

    def block_id(key: str) -> Column:
        return F.pmod(F.hash(key), F.lit(num_blocks)).alias(f"{key}_block")

    def multiply_tile(tile: pa.Table, tile_vectors: pa.Table) -> pa.Table:
        targets = (
            tile[target].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        source_idx = pc.index_in(
            tile[source], tile_vectors[source].combine_chunks()
        ).to_numpy()
        matrix = (
            tile_vectors["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, _DIMENSIONS)
        )
        target_idx = targets.indices.to_numpy()
        weight = tile["weight"].fill_null(0).to_numpy()
        sums = np.column_stack(
            [np.bincount(target_idx, weight * x[source_idx]) for x in matrix.T.copy()]
        )
        offsets = np.arange(0, sums.size + 1, _DIMENSIONS, dtype=np.int32)
        partial_sums = pa.ListArray.from_arrays(
            offsets, pa.array(sums.ravel(), pa.float64())
        )
        return pa.table({target: targets.dictionary, "vector": partial_sums})

    tiles = weights.select(
        "item", "context", "weight", block_id("item"), block_id("context")
    )
    target_blocks = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias(
        f"{target}_block"
    )
    replicas = vectors.select(source, "vector", block_id(source), target_blocks)
    schema = build_schema(
        **{target: weights.schema[target].dataType}, vector=ArrayType(DOUBLE)
    )
    return (
        tiles.groupBy(*_TILE_KEYS)
        .cogroup(replicas.groupBy(*_TILE_KEYS))
        .applyInArrow(multiply_tile, schema)
    )


def _sum_and_normalize(df: DataFrame, key: str) -> DataFrame:
    sums = (F.expr(f"sum(vector[{n}])") for n in range(_DIMENSIONS))
    normalized = F.aggregate(
        "sums",
        F.lit(_EPSILON),
        lambda acc, x: acc + x * x,
        lambda squared_norm: F.transform("sums", lambda x: x / F.sqrt(squared_norm)),
    )
    return (
        df.groupBy(key)
        .agg(F.array(*sums).alias("sums"))
        .select(key, normalized.alias("vector"))
    )
