"""Approximate nearest neighbours by cosine similarity, using an inverted file (IVF) index.

Pivots are sampled from the vectors by hash. Each item is indexed in the cell of its nearest pivot
and compared with the members of its several nearest cells. Dense regions get more pivots, and a
cell that is still large or frequently probed is searched in tiles.
"""

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from airtally.folders import materialize, materialize_with_metrics
from airtally.operators.ranking import top_per_group
from airtally.records import DOUBLE, build_schema
from airtally.session import register_module_by_value

register_module_by_value(__name__)

# Pivots are broadcast, so their number is capped. Beyond the cap, cells grow instead.
_MAX_PIVOTS = 1 << 15
_ITEMS_PER_TILE = 1000
_ROWS_PER_BATCH = 256


def nearest_neighbours(vectors: DataFrame, k: int, num_probes: int = 24) -> DataFrame:
    """Return the top `k` (`rank`, `neighbour`, `similarity`) for each `item` with a unit `vector`.

    Every item gets `k` neighbours if enough other items exist; ties go to the smaller item. A
    true neighbour is missed only if it is outside the `num_probes` nearest cells.
    """
    # Among items with identical vectors, only the first k + 1 can be selected as neighbours.
    eligible = top_per_group(vectors, ["vector"], ["item"], k + 1, "copy")
    index_vectors, metrics = materialize_with_metrics(eligible, items=F.count("*"))
    num_cells = min(4 * isqrt(metrics["items"]) + k + 1, _MAX_PIVOTS)
    sampled = (
        index_vectors.filter(F.col("copy") == 1)
        .orderBy(F.xxhash64("item"))
        .limit(num_cells)
    )
    pivots = _to_matrix(sampled.select("vector").toArrow()["vector"].combine_chunks())
    pivots_bc = vectors.sparkSession.sparkContext.broadcast(pivots)

    def assign_to_cells(df: DataFrame, cells_per_item: int) -> DataFrame:
        def find_nearest_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), _ROWS_PER_BATCH):
                    similarity = (
                        _to_matrix(batch[start : start + _ROWS_PER_BATCH])
                        @ pivots_bc.value.T
                    )
                    nearest = np.argpartition(
                        -similarity, min(cells_per_item, similarity.shape[1]) - 1
                    )
                    yield pa.array(list(nearest[:, :cells_per_item]))

        cell_ids = F.arrow_udf(find_nearest_cells, "array<bigint>")("vector")
        return materialize(
            df.select("item", "vector", F.explode(cell_ids).alias("cell"))
        )

    def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _top_k_in_tile(queries, candidates, k + 1)

    queries = assign_to_cells(vectors, max(num_probes, k + 1))
    candidates = assign_to_cells(index_vectors, 1)
    block_counts = _count_blocks_per_cell(queries, "visitor").join(
        _count_blocks_per_cell(candidates, "resident"), "cell"
    )
    item_type = vectors.schema["item"].dataType
    matches = (
        _group_by_tile(queries, block_counts, "visitor", "resident")
        .cogroup(_group_by_tile(candidates, block_counts, "resident", "visitor"))
        .applyInArrow(
            search_tile,
            build_schema(item=item_type, neighbour=item_type, similarity=DOUBLE),
        )
        .filter(F.col("item") != F.col("neighbour"))
    )
    top_k = top_per_group(
        matches, ["item"], [F.desc("similarity"), "neighbour"], k, "rank"
    )
    return top_k.select("item", "rank", "neighbour", "similarity")


def _count_blocks_per_cell(df: DataFrame, side: str) -> DataFrame:
    return df.groupBy("cell").agg(
        F.ceil(F.count("*") / _ITEMS_PER_TILE).alias(f"{side}_parts")
    )


def _group_by_tile(
    df: DataFrame, block_counts: DataFrame, side: str, other_side: str
) -> GroupedData:
    """Hash each row to one block of `side` and replicate it to every block of `other_side`."""
    block = F.pmod(F.xxhash64("item", "cell"), f"{side}_parts").alias(side)
    other_blocks = F.explode(
        F.sequence(F.lit(0), F.col(f"{other_side}_parts") - 1)
    ).alias(other_side)
    # Safe to broadcast: `block_counts` has at most one row per pivot.
    tiled = df.join(F.broadcast(block_counts), "cell").select(
        *df.columns, block, other_blocks
    )
    return tiled.groupBy("cell", "visitor", "resident")


def _top_k_in_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    candidates = candidates.sort_by("item")
    similarity = np.zeros((len(queries), len(candidates)))
    if similarity.size:
        query_matrix, candidate_matrix = (
            _to_matrix(side["vector"].combine_chunks())
            for side in (queries, candidates)
        )
        similarity = (query_matrix @ candidate_matrix.T).round(6)
    top_k_idx = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
    query_idx = np.repeat(np.arange(len(queries)), top_k_idx.shape[1])
    return pa.table(
        {
            "item": queries["item"].take(query_idx),
            "neighbour": candidates["item"].take(top_k_idx.ravel()),
            "similarity": similarity[query_idx, top_k_idx.ravel()],
        }
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1 if len(vectors) else 0)
