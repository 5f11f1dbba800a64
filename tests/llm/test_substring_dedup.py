import random
import re
from collections import Counter
from hashlib import sha256
from itertools import compress
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm import jobs
from airtally.llm.previous_factors import longest_previous_factors
from airtally.llm.substring_dedup import drop_repeated_passages
from tests.llm.corpus import documents, generate_text, collect_sorted_rows


def brute_force_substring_dedup(rows, window: int, keep_first: bool) -> list[tuple]:
    texts = [(doc_id, text.encode()) for doc_id, text in sorted(rows)]

    def hash_windows(text: bytes) -> list[int]:
        return [
            hash(text[start : start + window])
            for start in range(len(text) - window + 1)
        ]

    counts = Counter(h for _, text in texts for h in hash_windows(text))
    seen = set()
    results = []
    for doc_id, text in texts:
        keep_mask = bytearray([1]) * len(text)
        for start, window_hash in enumerate(hash_windows(text)):
            if counts[window_hash] > 1:
                if window_hash in seen or not keep_first:
                    keep_mask[start : start + window] = bytes(window)
                seen.add(window_hash)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        results.append((doc_id, len(text), spans, bytes(compress(text, keep_mask))))
    return results


@settings(deadline=None)
@given(st.text("ab", min_size=1, max_size=60))
def test_longest_previous_factors_match_brute_force(text):
    text_bytes = np.frombuffer(text.encode(), np.uint8)
    lengths, sources = longest_previous_factors(
        text_bytes, np.arange(len(text_bytes)), 1, 64
    )
    for start, (length, source) in enumerate(zip(lengths, sources)):
        match_lengths = [
            len(commonprefix([text[i:], text[start:]])) for i in range(start)
        ]
        assert length == max(match_lengths, default=0)
        assert length == 0 or match_lengths[source] == length


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("bucket_suffixes", [40, 50_000])
def test_dedup_matches_brute_force_with_skewed_anchors(
    spark, keep_first, bucket_suffixes
):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices("ab", [4, 1], k=rng.randrange(150))) for _ in range(40)
    ]
    texts += [
        f"{generate_text(n, 3)} the same short notice {generate_text(n + 99, 3)}"
        for n in range(80)
    ]
    texts += [generate_text(1, 50)] * 20 + [
        "x" * 300,
        "é\0" * 90,
        "y" * 25,
        "y" * 24,
        "z" * 25,
        "w" * 26,
    ]
    rng.shuffle(texts)
    docs = documents(spark, enumerate(texts))
    result = drop_repeated_passages(
        docs, 25, keep_first, bucket_suffixes=bucket_suffixes
    )
    assert collect_sorted_rows(result) == brute_force_substring_dedup(
        enumerate(texts), 25, keep_first
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "abcdef"),
        (1, "-abcde"),
        (2, "twice"),
        (2, "twice"),
        (3, None),
        (4, ""),
    ]
    rows += [(5, "12"), (6, "34"), (7, "1234")]
    assert collect_sorted_rows(
        drop_repeated_passages(documents(spark, rows), window=4)
    ) == [
        (None, 6, [], b"abcdef"),
        (1, 6, [(1, 6)], b"-"),
        (2, 5, [], b"twice"),
        (2, 5, [], b"twice"),
        (3, 0, [], b""),
        (4, 0, [], b""),
        (5, 2, [], b"12"),
        (6, 2, [], b"34"),
        (7, 4, [], b"1234"),
    ]
    assert drop_repeated_passages(documents(spark, [])).count() == 0


def test_removes_duplicates_at_end_of_long_texts(spark):
    long_text = generate_text(1, 100_000)
    rows = [(1, long_text + long_text[500:900]), (2, "x" * 400_000 + long_text[-250:])]
    assert collect_sorted_rows(
        drop_repeated_passages(documents(spark, rows))
    ) == brute_force_substring_dedup(rows, 200, True)


def test_job_matches_brute_force(spark, sample_dir, sample_texts):
    assert collect_sorted_rows(jobs.repeated_passages(spark, sample_dir)) == [
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped).hexdigest())
        for doc_id, size, spans, deduped in brute_force_substring_dedup(
            sample_texts.items(), 200, False
        )
    ]
