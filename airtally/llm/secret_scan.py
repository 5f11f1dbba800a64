"""Detect and redact credentials using known patterns and a randomness model.

Scanning runs map-side, without a shuffle.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from airtally.llm.arrays import (
    RaggedArray,
    is_in_byte_set,
    to_list_array,
    concat_ranges,
    to_struct_array,
    find_true_runs,
)
from airtally.llm.documents import to_utf8_bytes
from airtally.llm.randomness import TOKEN_CHARACTERS, RandomnessModel
from airtally.llm.tasks import BroadcastModel, apply_in_slices

RANDOM = "random"
MIN_EVIDENCE = 10.0

# Known secret patterns: (kind, regex, capture group of the secret, minimum secret length).
_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
_SECRET_PATTERNS = (
    ("assign", f"(?i){_ASSIGNMENT_PATTERN}", 2, 12),
    ("access", "AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", "[0-9a-f]{16,}", 0, 16),
)
_SECRET_KINDS = (*(rule[0] for rule in _SECRET_PATTERNS), RANDOM)
_SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, value_start: bigint>>"
)


class SecretScanner:
    """Column functions that detect and redact secrets in whole texts.

    Three kinds are detected by regex: assignments to a password, secret, token or API key
    (`assign`), access key ids (`access`) and long hexadecimal strings (`hex`). Kinds may overlap.
    Any other run of at least `min_length` letters, digits and `+/_-` is reported as `random` if its
    log-likelihood ratio under `model` is at least `min_evidence` nats, unless it is contained in a
    span of another kind.

    Null and empty texts have no findings. Each row is scanned in linear time, independently of
    other rows and columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        model: RandomnessModel,
        min_length: int = 16,
        min_evidence: float = MIN_EVIDENCE,
    ):
        self._finder = BroadcastModel(
            spark, _SecretFinder(model, min_length, min_evidence)
        )

    def spans(self, text: Column | str) -> Column:
        """Return each finding's `kind`, `start` and exclusive `end`, sorted by start and kind.

        Offsets are in code points. An assignment span starts at the key name, and the secret value
        runs from `value_start` to `end`.
        """
        finder = self._finder
        return apply_in_slices(
            lambda texts: finder.value.spans(texts), to_utf8_bytes(text), _SPANS_TYPE
        )

    def redact(self, text: Column | str, placeholder: str = "[SECRET]") -> Column:
        """Replace each contiguous run of secret values with `placeholder`. Nulls are preserved."""
        finder = self._finder
        replacement = placeholder.encode()
        redacted = apply_in_slices(
            lambda texts: finder.value.redact(texts, replacement),
            to_utf8_bytes(text),
            "binary",
        )
        return F.when(F.isnotnull(text), redacted.cast("string"))


class _Span(NamedTuple):
    """A finding in byte offsets, where `kind` is an index into `_SECRET_KINDS`."""

    start: int
    kind: int
    end: int
    value_start: int


@dataclass(frozen=True)
class _SecretFinder:
    model: RandomnessModel
    min_length: int
    min_evidence: float

    def spans(self, texts: RaggedArray) -> pa.Array:
        findings = [
            (row, *span)
            for row, spans in self._byte_spans(texts).items()
            for span in spans
        ]
        rows, starts, kinds, ends, value_starts = (
            np.array(sorted(findings), np.int64).reshape(-1, 5).T
        )
        continuation_bytes_before = np.flatnonzero(
            texts.values >> 6 == 0b10
        ).searchsorted

        def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            base = texts.offsets[rows]
            return byte_offsets - (
                continuation_bytes_before(base + byte_offsets)
                - continuation_bytes_before(base)
            )

        spans = to_struct_array(
            kind=pa.array(_SECRET_KINDS).take(np.ascontiguousarray(kinds)),
            start=to_code_point_offsets(starts),
            end=to_code_point_offsets(ends),
            value_start=to_code_point_offsets(value_starts),
        )
        return to_list_array(spans, np.searchsorted(rows, np.arange(len(texts) + 1)))

    def redact(self, texts: RaggedArray, replacement: bytes) -> pa.Array:
        results = texts.to_binary().to_pylist()
        for row, spans in self._byte_spans(texts).items():
            segments, max_end = [], 0
            for start, end in sorted((span.value_start, span.end) for span in spans):
                if start > max_end or not segments:
                    segments.append(results[row][max_end:start])
                max_end = max(max_end, end)
            results[row] = replacement.join([*segments, results[row][max_end:]])
        return pa.array(results, pa.binary())

    def _byte_spans(self, texts: RaggedArray) -> dict[int, list[_Span]]:
        """Return sorted findings keyed by row index, omitting rows with no findings."""
        spans_by_row = defaultdict(list)
        arrow_texts = texts.to_binary()
        for kind, (_, pattern, group, min_length) in enumerate(_SECRET_PATTERNS):
            for row in np.flatnonzero(
                pc.match_substring_regex(arrow_texts, pattern)
            ).tolist():
                for match in re.finditer(pattern.encode(), arrow_texts[row].as_py()):
                    start, end = match.span(group)
                    if end - start >= min_length:
                        spans_by_row[row].append(_Span(match.start(), kind, end, start))
        for row, start, end in self._random_tokens(texts):
            spans_by_row[row].append(
                _Span(start, _SECRET_KINDS.index(RANDOM), end, start)
            )
        return {
            row: _drop_covered_spans(sorted(spans))
            for row, spans in spans_by_row.items()
        }

    def _random_tokens(self, texts: RaggedArray) -> list[list[int]]:
        is_token = is_in_byte_set(texts.values, TOKEN_CHARACTERS.encode())
        starts, lengths = find_true_runs(is_token, texts.offsets)
        starts = starts[lengths >= self.min_length]
        lengths = lengths[lengths >= self.min_length]
        tokens = RaggedArray.from_lengths(
            texts.values[concat_ranges(starts, lengths)], lengths
        )
        rows = np.searchsorted(texts.offsets, starts, "right") - 1
        starts -= texts.offsets[rows]
        is_random = self.model.log_ratio(tokens) >= self.min_evidence
        return np.column_stack([rows, starts, starts + lengths])[is_random].tolist()


def _drop_covered_spans(spans: list[_Span]) -> list[_Span]:
    """Drop `random` spans that are fully covered by an earlier span."""
    filtered_spans, max_end = [], 0
    for span in spans:
        if _SECRET_KINDS[span.kind] != RANDOM or span.end > max_end:
            filtered_spans.append(span)
        max_end = max(max_end, span.end)
    return filtered_spans
