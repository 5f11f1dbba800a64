from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from airtally.llm.documents import lower_ascii
from airtally.llm.exact_dedup import (
    MergeTree,
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from tests.llm.corpus import documents, collect_sorted_rows

LONG_TEXT = "ab" * 2_000_000
EDGE_CASE_ROWS = [
    (-(2**63), "Edge"),
    (2**63 - 1, "EDGE"),
    (1, None),
    (2, ""),
    (None, ""),
    (3, "É"),
    (4, "é"),
    (5, "twice"),
    (5, "twice"),
    (None, "nameless"),
    (None, "NAMELESS"),
    (6, LONG_TEXT),
    (7, LONG_TEXT + "c"),
]


@pytest.mark.parametrize("fan_in", [2, 3, 16])
def test_groups_are_independent_of_merge_tree_height(spark, configure, fan_in):
    configure({"spark.sql.shuffle.partitions": "8"})
    rows = [(n, "hot" if n % 3 == 0 else f"text {n % 700}") for n in range(1500)]
    ids = defaultdict(list)
    for doc_id, text in rows:
        ids[text].append(doc_id)
    expected = [
        (
            n,
            ids[text][0],
            len(ids[text]),
            n == ids[text][0],
            sha256(text.encode()).hexdigest(),
        )
        for n, text in rows
    ]
    assert (
        collect_sorted_rows(
            exact_duplicate_groups(documents(spark, rows), fan_in=fan_in)
        )
        == expected
    )


def test_groups_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    groups = exact_duplicate_groups(docs, normalise=lower_ascii, keep_largest=True)
    assert collect_sorted_rows(groups, "doc_id", "keep_id", "group_size", "kept") == [
        (None, None, 2, True),
        (None, None, 2, True),
        (None, 2, 3, False),
        (-(2**63), 2**63 - 1, 2, False),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 5, 2, True),
        (5, 5, 2, True),
        (6, 6, 1, True),
        (7, 7, 1, True),
        (2**63 - 1, 2**63 - 1, 2, True),
    ]


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduped = drop_exact_duplicates(docs, normalise=lower_ascii)
    assert deduped.dtypes == docs.dtypes
    assert [row[0] for row in collect_sorted_rows(deduped, "doc_id")] == [
        None,
        -(2**63),
        1,
        3,
        4,
        5,
        6,
        7,
    ]
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


def test_digest_collisions_are_not_merged(spark):
    # Simulate a hash collision: the same digest with two different verification hashes.
    rows = [(bytes(32) + bytes([rank % 2]) * 8, rank) for rank in range(5)]
    entries = spark.createDataFrame(rows, "fingerprint binary, rank bigint")
    groups = MergeTree(2, 2).repeated_entries(entries)
    assert collect_sorted_rows(
        groups.withColumn("size", F.length("fingerprint")).drop("fingerprint")
    ) == [
        (0, 3, 40),
        (1, 2, 40),
    ]


def test_merge_tree_adds_levels_to_respect_max_fan_in():
    assert MergeTree.spanning(1, 16) == MergeTree(1, 1)
    assert MergeTree.spanning(200, 16) == MergeTree(15, 2)
    assert MergeTree.spanning(60_000, 16) == MergeTree(16, 4)
