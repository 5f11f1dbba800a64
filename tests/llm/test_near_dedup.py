import random
from fractions import Fraction
from itertools import combinations

import pytest

from airtally.llm import near_dedup
from airtally.llm.minhash import MinHash
from airtally.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import documents, generate_text, collect_sorted_rows


def brute_force_near_dedup(texts: list[str], minhash: MinHash) -> list[tuple]:
    def extract_shingles(text: str) -> set:
        words = text.encode().lower().split()
        width = minhash.shingle_words
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets, component_ids = list(map(extract_shingles, texts)), list(
        range(len(texts))
    )
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and Fraction(len(a & b), len(a | b)) >= Fraction(str(minhash.similarity)):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (i, len(shingle_sets[i]), label, i == label)
        for i, label in enumerate(component_ids)
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    "minhash, block_size", [(MinHash(3, 0.85), 4), (MinHash(), 30)]
)
def test_sparse_clusters_and_transitive_chains_match_brute_force(
    spark, minhash, block_size
):
    rng = random.Random(3)
    texts = [
        apply_random_edits(generate_text(n % 3, 120), rng.randint(1, 4), rng)
        for n in range(180)
    ]
    mutated_text = generate_text(9, 120)
    texts += [
        mutated_text := apply_random_edits(mutated_text, 2, rng) for _ in range(80)
    ]
    texts += [f"{generate_text(10, 60)} {generate_text(100 + n, n)}" for n in range(40)]
    texts += rng.sample(texts, 30)
    rng.shuffle(texts)
    docs = documents(spark, enumerate(texts))
    groups = near_duplicate_groups(docs, minhash, block_size=block_size)
    expected = brute_force_near_dedup(texts, minhash)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 250
    assert collect_sorted_rows(groups) == expected


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    def make_numbered_text(prefix: str, num_words: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(num_words))

    texts = [
        make_numbered_text("a", 22),
        make_numbered_text("a", 19),
        make_numbered_text("b", 102),
        make_numbered_text("b", 86),
    ]
    texts += ["Hi there", "hi\x0b THERE\n", "hi", "there hi", "É", "é", "hi\xa0there"]
    groups = collect_sorted_rows(
        near_duplicate_groups(documents(spark, enumerate(texts)), MinHash(3, 0.85))
    )
    assert groups == brute_force_near_dedup(texts, MinHash(3, 0.85))
    assert [row[2] for row in groups] == [0, 0, 2, 3, 4, 4, 6, 7, 8, 9, 10]


def test_large_dense_cluster_skips_pairwise_block_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_remaining_tiles", None)
    rows = [(n, f"{generate_text(1, 100)} page{n}") for n in range(1500)]
    groups = near_duplicate_groups(documents(spark, rows), block_size=50)
    assert set(collect_sorted_rows(groups, "component_id")) == {(0,)}


def test_pages_sharing_only_boilerplate_skip_pairwise_block_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_remaining_tiles", None)
    rows = [
        (n, f"{generate_text(1, 100)} page{n} {generate_text(n + 2, 16)}")
        for n in range(1500)
    ]
    groups = near_duplicate_groups(documents(spark, rows), block_size=50)
    assert groups.filter("kept").count() == len(rows)


def test_groups_edge_case_rows_and_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 200_000)
    text = generate_text(2, 50)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, text),
        (4, text),
        (4, text),
        (None, "alone"),
    ]
    docs = documents(spark, [*rows, (5, long_text), (6, f"{long_text} more")])
    assert collect_sorted_rows(
        near_duplicate_groups(docs), "doc_id", "component_id", "kept"
    ) == [
        (None, None, True),
        (None, 4, False),
        (1, 1, True),
        (2, 2, True),
        (3, 3, True),
        (4, 4, True),
        (4, 4, True),
        (5, 5, True),
        (6, 5, False),
    ]
    deduped = drop_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    assert [row[0] for row in collect_sorted_rows(deduped, "doc_id")] == [
        None,
        1,
        2,
        3,
        4,
        5,
    ]


def test_handles_empty_text_and_empty_input(spark):
    assert collect_sorted_rows(near_duplicate_groups(documents(spark, [(1, "")]))) == [
        (1, 0, 1, True)
    ]
    assert drop_near_duplicates(documents(spark, [])).count() == 0
