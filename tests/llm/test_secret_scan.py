"""All credentials in these tests are fake."""

import base64
import os
import random
import re
import unittest
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.llm import jobs
from airtally.llm.arrays import RaggedArray
from airtally.llm.randomness import RandomnessModel, labelled_samples
from airtally.llm.secret_scan import MIN_EVIDENCE, SecretScanner
from tests.llm.corpus import documents, collect_sorted_rows

FAKE_SECRET = "q7ZrX2mKp9LwT4vBn8YcH3sD"
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 12),
    ("access", "(AKIA[A-Z0-9]+)", 18),
    ("hex", "([0-9a-f]+)", 16),
]


@pytest.fixture(scope="module")
def model(spark, sample_dir) -> RandomnessModel:
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    return RandomnessModel.train(
        labelled_samples(docs.filter(F.col("doc_id") % 2 == 0))
    )


def find_pattern_matches(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span(), match.start(match.lastindex))
        for kind, pattern, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[match.lastindex]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def detection_rate(model: RandomnessModel, tokens: list[str]) -> float:
    assert len(tokens) > 50
    return (
        model.log_ratio(RaggedArray.from_arrow(pa.array(tokens))) >= MIN_EVIDENCE
    ).mean()


def test_model_distinguishes_keys_from_held_out_words_and_identifiers(
    model, sample_texts
):
    rng = random.Random(5)
    for encode in (
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    ):
        keys = [encode(rng.randbytes(30)).decode()[:32] for _ in range(500)]
        assert detection_rate(model, keys) > 0.97
    held_out_text = " ".join(
        text for doc_id, text in sample_texts.items() if doc_id % 2
    )
    assert (
        detection_rate(model, re.findall(r"\b[A-Z]?[a-z]{16,}\b", held_out_text))
        < 0.002
    )
    identifiers = [
        name for obj in (os, unittest.TestCase, DataFrame, F, pa) for name in dir(obj)
    ]
    assert (
        detection_rate(model, [name for name in identifiers if len(name) >= 16]) < 0.02
    )


def test_spans_use_code_point_offsets_and_include_pattern_and_model_matches(
    spark, model
):
    texts = [
        '😀é PassWd\' : "0123456789abcdef" AKIA' + "A" * 14,
        "token=ab.secret = twelve_chars api_key=eleven_char toKen=twelve_chars",
        "AKIATESTACCOUNTID " + "f" * 15 + " apikey:AKIA" + "1" * 16,
        "x " * 1_000_000 + "secret=" + "z" * 12,
        "",
        None,
    ]
    docs = documents(
        spark,
        [*enumerate(texts), (None, f"é {FAKE_SECRET}."), (None, f"é {FAKE_SECRET}.")],
    )
    result = docs.select(
        "doc_id", SecretScanner(spark, model).spans("text").alias("spans")
    )
    assert [list(map(tuple, spans)) for _, spans in collect_sorted_rows(result)] == [
        [("random", 2, 26, 2)],
        [("random", 2, 26, 2)],
        *(find_pattern_matches(text or "") for text in texts),
    ]
    assert find_pattern_matches(texts[0]) == [
        ("assign", 3, 30, 14),
        ("hex", 14, 30, 14),
        ("access", 32, 50, 32),
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    texts = [
        f"{FAKE_SECRET} é password={'ab12' * 5}, {FAKE_SECRET}",
        "nothing to hide",
        "",
        None,
    ]
    redacted = SecretScanner(spark, model).redact("text", "#").alias("text")
    assert collect_sorted_rows(
        documents(spark, enumerate(texts)).select("doc_id", redacted)
    ) == list(enumerate(["# é password=#, #", *texts[1:]]))


def test_model_trains_without_documents_or_valid_samples(spark):
    samples = labelled_samples(documents(spark, []))
    tokens = RaggedArray.from_arrow(pa.array([FAKE_SECRET, "readConfigFromFile"]))
    secret_score, identifier_score = RandomnessModel.train(samples).log_ratio(tokens)
    assert secret_score > MIN_EVIDENCE > identifier_score
    null_samples = spark.createDataFrame(
        [(None, True), ("abc", None)], samples.schema.simpleString()
    )
    assert not RandomnessModel.train(null_samples).log_ratio(tokens).any()


def test_job_reports_exact_pattern_matches(spark, sample_dir, sample_texts):
    rows = collect_sorted_rows(jobs.secret_spans(spark, sample_dir))
    assert len(rows) == len(sample_texts)
    for doc_id, *counts, digest, spans in rows:
        expected = find_pattern_matches(sample_texts[doc_id])
        formatted_spans = [":".join(map(str, span[:3])) for span in expected]
        assert counts == [
            sum(span[0] == kind for span in expected) for kind, *_ in SECRET_PATTERNS
        ]
        assert digest == sha256(",".join(formatted_spans).encode()).hexdigest()
        assert set(formatted_spans) <= set(spans.split(","))
    assert sum("random" in row[-1] for row in rows) < len(rows) / 50
