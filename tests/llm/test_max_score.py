import random

import numpy as np
import pytest

from airtally.llm.max_score import find_rows_above_threshold, quantise, top_k
from tests.llm.corpus import collect_sorted_rows


def make_vectors_df(spark, rows):
    rows = [(*row, "extra", "extra") for row in rows]
    return spark.createDataFrame(
        rows, "vec_id long, vector array<long>, id string, score string"
    )


def brute_force_top_k(queries, rows, k: int) -> list[tuple]:
    hits = []
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, row)), i) for i, row in rows if i != query_id
        ]
        hits += [
            (query_id, n + 1, i, -score)
            for n, (score, i) in enumerate(sorted(scores)[:k])
        ]
    return hits


@pytest.mark.parametrize(
    "values", [range(-1, 2), range(-300, 300), [0] * 40 + [1, 5, 90]]
)
def test_top_k_matches_brute_force_across_shards_and_blocks(spark, values):
    rng = random.Random(2)
    rows = [(n, rng.choices(values, k=12)) for n in range(-50, 1450)]
    queries = rows[::5]
    queries_df = make_vectors_df(spark, queries)
    corpus_df = make_vectors_df(spark, rows)
    hits = top_k(queries_df, corpus_df, 5, shard_rows=400, block_queries=200)
    assert collect_sorted_rows(hits) == brute_force_top_k(queries, rows, 5)


def test_top_k_handles_edge_case_vectors(spark):
    valid_rows = [(1, [2**31, 1]), (2, [2**31, 2, 7]), (3, []), (4, [-1])]
    ignored_rows = [
        (None, [9, 9]),
        (5, None),
        (6, [1, None]),
        (2, [2**31, 2, 7]),
        (4, [-2]),
    ]
    df = make_vectors_df(spark, valid_rows + ignored_rows)
    assert collect_sorted_rows(top_k(df, df, 5)) == brute_force_top_k(
        valid_rows, valid_rows, 5
    )
    overflow_df = make_vectors_df(spark, [(1, [2**62, 2**62])])
    assert collect_sorted_rows(
        top_k(overflow_df, overflow_df, 1, exclude_own_id=False)
    ) == [(1, 1, 1, 2**63 - 1)]
    assert top_k(df.limit(0), df, 5).count() == top_k(df, df.limit(0), 5).count() == 0


def test_quantise_floors_values_and_rejects_non_finite_vectors(spark):
    vectors = [
        [0.5, -0.001, 0.0],
        [],
        None,
        [None],
        [float("nan")],
        [1.0, float("-inf")],
    ]
    df = spark.createDataFrame([(vector,) for vector in vectors], "x array<float>")
    result = [row[0] for row in df.select(quantise("x", 256)).collect()]
    assert result == [[128, -1, 0], [], None, None, None, None]


def test_non_essential_postings_are_probed_only_for_competitive_rows():
    read_sizes = []

    class ReadTrackingArray(np.ndarray):
        def __getitem__(self, index):
            values = np.asarray(self)[index]
            read_sizes.append(values.size)
            return values

        def max(self, axis):
            return np.asarray(self).max(axis)

        def min(self, axis):
            return np.asarray(self).min(axis)

    postings = np.ones((20, 1000))
    postings[0] = np.arange(1000) == 7
    weights = np.array([[100.0] + [1.0] * 19])
    hits = find_rows_above_threshold(
        weights, postings.view(ReadTrackingArray), np.array([50.0])
    )
    assert np.concatenate(hits).tolist() == [0, 7, 119]
    assert sum(read_sizes) == 1000 + 19
