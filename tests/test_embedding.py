"""Check embeddings against dense matrix products and verify their shuffle cost."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from airtally.folders import materialize
from airtally.models import similar_artists
from airtally.operators.embedding import embed
from airtally.records import LANDED_EVENT
from tests.builders import at, event, make_df, collect_sorted_rows
from tests.costs import total_shuffle_bytes_written, task_metrics

SIZE = 400


@pytest.fixture
def weights(spark):
    entries_df = spark.range(SIZE * SIZE).filter(F.hash("id") % 2 == 0)
    return materialize(
        entries_df.select(
            F.floor(F.col("id") / SIZE).alias("item"),
            (F.col("id") % SIZE).alias("context"),
            F.sin("id").alias("weight"),
        )
    )


def test_block_multiplication_matches_dense_matrix_products(spark, weights):
    matrix = np.zeros((SIZE, SIZE))
    for item, context, weight in collect_sorted_rows(weights):
        matrix[item, context] = weight
    hashes = collect_sorted_rows(spark.range(SIZE).select("id", F.xxhash64("id")))
    expected = np.array(
        [[2 * (id_hash >> bit & 1) - 1 for bit in range(32)] for _, id_hash in hashes]
    )
    for factor in (matrix, matrix.T, matrix):
        expected = factor @ expected
        expected /= np.linalg.norm(expected, axis=1, keepdims=True)
    actual = [vector for _, vector in collect_sorted_rows(embed(weights))]
    np.testing.assert_allclose(actual, expected, atol=1e-12)


def test_shuffle_size_stays_bounded_with_many_partitions(
    spark, weights, configure, tmp_path
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    with task_metrics(spark, tmp_path) as tasks:
        assert len(collect_sorted_rows(embed(weights))) == SIZE
    # One vector takes 256 bytes.
    assert total_shuffle_bytes_written(tasks) < 128 * weights.count()


@pytest.mark.parametrize("most_a_day", [10, 1000])
def test_duplicate_airings_add_no_cooccurrence_pairs(spark, monkeypatch, most_a_day):
    monkeypatch.setattr(similar_artists, "_MOST_AIRINGS_A_DAY", most_a_day)
    rows = [
        event(at(minutes=n // 2), f"r{n % 3}", f"artist {n * n % 11}")
        for n in range(90)
    ]
    # Like duplicates, rows with a null timestamp count as plays, but they co-occur with nothing.
    null_time_rows = [row | {"aired_at": None} for row in rows[:40]]

    def compute_vectors(events: list[dict]) -> list[list[float]]:
        vectors_df = similar_artists.artist_vectors(
            make_df(spark, LANDED_EVENT, events)
        )
        return [vector for _, vector in collect_sorted_rows(vectors_df)]

    np.testing.assert_allclose(
        compute_vectors(rows + rows[:40]),
        compute_vectors(rows + null_time_rows),
        atol=1e-12,
    )
