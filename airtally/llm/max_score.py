"""Exact top-k inner product search using the MaxScore algorithm (Turtle and Flood, 1995).

Each vector component is treated as a term. Rows are hash-partitioned into shards and queries into
blocks, and each task searches one shard for one block. The task scans the shard in windows of
ascending id and, for each window, computes an upper bound on every term's contribution to a query's
score. The lowest-bound terms that together cannot exceed the query's k-th score are non-essential.
Postings of essential terms are traversed in full; the other terms are probed one at a time, and
only for rows that can still enter the top k. The results from all shards are then merged.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from airtally.llm.arrays import RaggedArray, concat_ranges
from airtally.llm.scratch import save_with_metrics
from airtally.session import get_shuffle_partitions

_HITS_SCHEMA = "query_id bigint, id bigint, score bigint"
_QUERIES_PER_BATCH = 256
_MAX_WINDOW_SIZE = 2048


def quantise(vector: Column | str, scale: int) -> Column:
    """Apply `floor(scale * x)` to each component. Null or non-finite vectors return null."""
    components = (F.col(vector) if isinstance(vector, str) else vector).cast(
        "array<double>"
    )
    is_finite = F.forall(components, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite, F.transform(components, lambda x: F.floor(x * scale)))


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    exclude_own_id: bool = True,
    shard_rows: int = 32_768,
    block_queries: int = 32_768,
) -> DataFrame:
    """Return up to `k` top-scoring corpus rows per query as `query_id`, `rank`, id and `score`.

    Both inputs need an integer id and an integer vector. Ties go to the smaller id. Each task holds
    up to about `shard_rows` rows and `block_queries` queries; neither setting affects the result.

    Rows with a null id, vector or component are skipped. Shorter vectors are zero-padded, and
    duplicate ids are deduplicated by keeping the greatest vector. Scores are clamped to the 64-bit
    range. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, k, exclude_own_id)

    valid_queries, num_queries = _materialize_valid_vectors(queries, id_col, vector_col)
    valid_corpus, num_rows = _materialize_valid_vectors(corpus, id_col, vector_col)
    # Large tiles limit replication. Small tables are still sharded to use the available tasks.
    num_shards = max(
        num_rows // shard_rows + 1,
        min(get_shuffle_partitions(corpus), num_rows // _MAX_WINDOW_SIZE),
    )
    bucket_counts = {"block": num_queries // block_queries + 1, "shard": num_shards}
    tiles = _group_by_tile(valid_queries, bucket_counts, "block", "shard").cogroup(
        _group_by_tile(valid_corpus, bucket_counts, "shard", "block")
    )
    hits = tiles.applyInArrow(search, _HITS_SCHEMA)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked = hits.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_col), "score"
    )
    return ranked.filter(F.col("rank") <= k)


def _materialize_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str
) -> tuple[DataFrame, int]:
    vectors = df.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(vector_col).cast("array<bigint>").alias("vector"),
    )
    valid_vectors = vectors.dropna().filter(
        F.size(F.array_compact("vector")) == F.size("vector")
    )
    saved, metrics = save_with_metrics(
        valid_vectors.groupBy("id").agg(F.max("vector").alias("vector")),
        rows=F.count("*"),
    )
    return saved, metrics["rows"]


def _group_by_tile(
    df: DataFrame, bucket_counts: dict[str, int], hash_dim: str, replica_dim: str
) -> GroupedData:
    """Group rows by tile, hash-partitioning on `hash_dim` and replicating across `replica_dim`."""
    bucket = (
        F.pmod(F.xxhash64("id"), F.lit(bucket_counts[hash_dim]))
        .cast("int")
        .alias(hash_dim)
    )
    replicas = F.explode(
        F.sequence(F.lit(0), F.lit(bucket_counts[replica_dim] - 1))
    ).alias(replica_dim)
    return df.select("id", "vector", bucket, replicas).groupBy(*bucket_counts)


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    shard = shard.sort_by("id")
    query_ids = block["id"].to_numpy()
    ids = shard["id"].to_numpy()
    weights, postings = _build_exact_matrices(block["vector"], shard["vector"])
    hits = [np.empty((3, 0), np.int64)]
    for start in range(0, len(block), _QUERIES_PER_BATCH):
        batch = slice(start, start + _QUERIES_PER_BATCH)
        acc = _TopKAccumulator(len(weights[batch]), k, weights.dtype)
        for window in _iter_windows(len(shard), k):
            query, row, score = find_rows_above_threshold(
                weights[batch], postings[:, window], acc.to_beat
            )
            row_ids = ids[window][row]
            keep_mask = (row_ids != query_ids[batch][query]) | (not exclude_own_id)
            acc.add(query[keep_mask], row_ids[keep_mask], score[keep_mask])
        hits.append([query_ids[batch][acc.query], acc.ids, acc.score.astype(np.int64)])
    return pa.table(
        list(np.concatenate(hits, axis=1)), names=["query_id", "id", "score"]
    )


def find_rows_above_threshold(
    weights: np.ndarray, postings: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, row index and score of each pair above the query's threshold.

    `weights` has shape (queries, terms) and `postings` has shape (terms, rows).
    """
    bounds = np.maximum(
        weights * postings.max(axis=1), weights * postings.min(axis=1)
    ).clip(0)
    term_order = np.argsort(bounds, axis=1)
    # cum_bounds[q, n] is the maximum contribution of the n lowest-bound terms for query q.
    cum_bounds = np.zeros((len(weights), len(postings) + 1), weights.dtype)
    cum_bounds[:, 1:] = np.cumsum(
        np.take_along_axis(bounds, term_order, axis=1), axis=1
    )
    num_non_essential = np.count_nonzero(
        cum_bounds[:, 1:] <= thresholds[:, None], axis=1
    )
    cutoffs = thresholds[:, None] - cum_bounds

    is_essential = np.argsort(term_order, axis=1) >= num_non_essential[:, None]
    term_mask = is_essential.any(axis=0)
    partial_scores = (weights * is_essential)[:, term_mask] @ postings[term_mask]
    query, row = np.nonzero(
        partial_scores > np.take_along_axis(cutoffs, num_non_essential[:, None], 1)
    )
    score = partial_scores[query, row]
    terms_left = num_non_essential[query]

    results = []
    while True:
        done = terms_left == 0
        results.append((query[done], row[done], score[done]))
        if done.all():
            return tuple(map(np.concatenate, zip(*results)))
        terms_left = terms_left - 1
        term = term_order[query, terms_left]
        score = score + weights[query, term] * postings[term, row]
        active = np.flatnonzero(~done & (score > cutoffs[query, terms_left]))
        query = query[active]
        row = row[active]
        score = score[active]
        terms_left = terms_left[active]


class _TopKAccumulator:
    """Track the running top `k` rows per query. Rows must be added in ascending id order."""

    def __init__(self, num_queries: int, k: int, score_dtype: np.dtype):
        self.k = k
        self.to_beat = np.full(num_queries, -np.inf, score_dtype)
        self.query, self.ids = np.empty((2, 0), np.int64)
        self.score = np.empty(0, score_dtype)

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query = np.append(self.query, query)
        ids = np.append(self.ids, ids)
        score = np.append(self.score, score.clip(-(2**63), 2**63 - 1))
        order = np.lexsort((ids, ~score.astype(np.int64), query))
        rank = concat_ranges(0, np.bincount(query))
        kth_idx = order[rank == self.k - 1]
        top_idx = order[rank < self.k]
        self.to_beat[query[kth_idx]] = score[kth_idx]
        self.query, self.ids, self.score = query[top_idx], ids[top_idx], score[top_idx]


def _iter_windows(num_rows: int, k: int) -> Iterator[slice]:
    """Yield row windows, starting small so that larger ones begin with a high pruning threshold."""
    start, width = 0, 4 * k
    while start < num_rows:
        yield slice(start, start + width)
        start = start + width
        width = min(2 * width, _MAX_WINDOW_SIZE)


def _build_exact_matrices(
    queries: pa.ChunkedArray, corpus: pa.ChunkedArray
) -> tuple[np.ndarray, ...]:
    """Build weight and posting matrices, using doubles if all sums are exact, else Python ints."""
    arrays = [RaggedArray.from_arrow(queries), RaggedArray.from_arrow(corpus)]
    num_terms = max(array.lengths.max(initial=1) for array in arrays)
    max_abs = [np.abs(array.values.astype(float)).max(initial=0) for array in arrays]
    dtype = float if num_terms * max_abs[0] * max_abs[1] < 2**50 else object
    matrices = [np.zeros((len(array), num_terms), dtype) for array in arrays]
    for matrix, array in zip(matrices, arrays):
        matrix[array.owners, concat_ranges(0, array.lengths)] = array.values
    return matrices[0], np.ascontiguousarray(matrices[1].T)
