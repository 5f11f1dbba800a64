"""Shingling, MinHash signatures and near-duplicate search within a tile of documents."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa

from airtally.llm.arrays import (
    WHITESPACE,
    RaggedArray,
    hash_spans,
    is_in_byte_set,
    lowercase_ascii_bytes,
    mixed,
    concat_ranges,
    to_struct_array,
    find_true_runs,
)

_COORDINATES_PER_BATCH = 32


@dataclass(frozen=True)
class MinHash:
    """Detect near-duplicate texts whose word shingle sets meet a Jaccard `similarity` threshold.

    Texts are ASCII-lowercased and split into words on ASCII whitespace. A text with fewer than
    `shingle_words` words forms one shingle. Signatures have `coordinates` values. A pair exactly at
    the threshold is missed due to too few collisions with probability at most `miss_rate`.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    coordinates: int = 96
    miss_rate: float = 1e-7

    @property
    def exact_similarity(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator()

    @property
    def min_collisions(self) -> int:
        """The number of signature coordinates that must match before two sets are compared."""
        n, p = self.coordinates, self.similarity
        pmf = (comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(cdf <= self.miss_rate for cdf in accumulate(pmf)))

    def sketches(self, texts: RaggedArray) -> pa.Array:
        """Return the size, 128-bit digest and MinHash signature of each text's shingle set."""
        sets = self.shingle_sets(texts)
        digest_halves = [
            sets.sums(),
            RaggedArray(mixed(sets.values), sets.offsets).sums(),
        ]
        digests = RaggedArray(
            np.column_stack(digest_halves).ravel(), 2 * np.arange(len(sets) + 1)
        ).to_binary()
        return to_struct_array(
            n_shingles=sets.lengths, digest=digests, signature=self._signatures(sets)
        )

    def sets_and_signatures(self, texts: RaggedArray) -> pa.Array:
        sets = self.shingle_sets(texts)
        shingles = RaggedArray(sets.values.view(np.int64), sets.offsets).to_lists()
        return to_struct_array(shingles=shingles, signature=self._signatures(sets))

    def shingle_sets(self, texts: RaggedArray) -> RaggedArray:
        """Return the distinct 64-bit shingle hashes of each text."""
        data = lowercase_ascii_bytes(texts.values)
        starts, lengths = find_true_runs(
            ~is_in_byte_set(data, WHITESPACE), texts.offsets
        )
        words = RaggedArray(
            hash_spans(data, starts, lengths), np.searchsorted(starts, texts.offsets)
        )
        counts = np.maximum(words.lengths - self.shingle_words + 1, words.lengths > 0)
        shingle_starts = concat_ranges(words.offsets[:-1], counts)
        text_ends = np.repeat(words.offsets[1:], counts)
        hashes = np.zeros(len(shingle_starts), np.uint64)
        for offset in range(self.shingle_words):
            word = words.values.take(shingle_starts + offset, mode="clip")
            hashes = mixed(hashes + word * (shingle_starts + offset < text_ends))
        shingles = RaggedArray.from_lengths(hashes, counts)
        for row in range(len(shingles)):
            shingles[row].sort()
        row_idx = shingles.owners
        is_new = np.ones(len(hashes), bool)
        is_new[1:] = (hashes[1:] != hashes[:-1]) | (row_idx[1:] != row_idx[:-1])
        sizes = np.bincount(row_idx[is_new], minlength=len(texts))
        return RaggedArray.from_lengths(hashes[is_new], sizes)

    def links(self, tile: pa.Table) -> pa.Table:
        """Return enough verified edges (`src`, `dst`) to span each connected component in a tile.

        Each document with `probes` set merges the posting lists of its prefix tokens to find
        candidates among the non-probe documents, or among later documents if all are probes.
        Candidates already in its component, via `root` or edges found so far, are skipped.
        """
        tile = tile.sort_by([("probes", "descending"), ("node", "ascending")])
        num_probes = np.count_nonzero(tile["probes"].to_numpy())
        nodes = tile["node"].to_numpy()
        roots = tile["root"].to_numpy().copy()
        signatures = RaggedArray.from_arrow(tile["signature"]).values.reshape(
            len(tile), -1
        )
        postings = _Postings(RaggedArray.from_arrow(tile["prefix"]))
        sets = _ShingleSets(tile["shingles"])
        max_mismatches = self.coordinates - self.min_collisions
        threshold = self.exact_similarity
        edges = []
        for doc in range(num_probes):
            candidates = postings.sharing_with(doc)
            candidates = candidates[
                candidates >= (num_probes if num_probes < len(tile) else doc)
            ]
            candidates = _filter_by_signature(
                signatures,
                doc,
                candidates[roots[candidates] != roots[doc]],
                max_mismatches,
            )
            candidates = sets.similar_to(doc, candidates, threshold)
            matched_roots, first_idx = np.unique(roots[candidates], return_index=True)
            edges += [
                (nodes[doc], neighbour) for neighbour in nodes[candidates[first_idx]]
            ]
            roots[np.isin(roots, matched_roots)] = roots[doc]
        src, dst = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"src": src, "dst": dst})

    def _signatures(self, sets: RaggedArray) -> pa.Array:
        """Hash each (coordinate, minimum) pair into a signature token. Empty sets get no tokens."""
        non_empty = sets.lengths > 0
        starts = sets.offsets[:-1][non_empty]
        multipliers = mixed(
            np.arange(1, self.coordinates + 1, dtype=np.uint64)
        ) | np.uint64(1)
        min_hashes = [
            np.minimum.reduceat(sets.values * factor, starts) for factor in multipliers
        ]
        tokens = mixed(np.column_stack(min_hashes) + multipliers).view(np.int64)
        return RaggedArray.from_lengths(
            tokens.ravel(), non_empty * self.coordinates
        ).to_lists()


class _Postings:
    """An inverted index from prefix tokens to the documents in a tile."""

    def __init__(self, prefixes: RaggedArray):
        _, token_ids = np.unique(prefixes.values, return_inverse=True)
        self._lists_of = RaggedArray(token_ids, prefixes.offsets)
        self._members = RaggedArray.from_lengths(
            prefixes.owners[np.argsort(token_ids)], np.bincount(token_ids)
        )

    def sharing_with(self, doc: int) -> np.ndarray:
        return np.flatnonzero(
            np.bincount(self._members.take(self._lists_of[doc]).values)
        )


class _ShingleSets:
    """The full shingle sets of a tile, used to verify exact Jaccard similarity."""

    def __init__(self, shingles: pa.ChunkedArray):
        hashes = RaggedArray.from_arrow(shingles)
        encoded = pa.array(hashes.values).dictionary_encode()
        self._sets = RaggedArray(encoded.indices.to_numpy(), hashes.offsets)
        self._marks = np.zeros(len(encoded.dictionary), np.int32)

    def similar_to(
        self, doc: int, candidates: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        doc_set = self._sets[doc]
        candidate_sets = self._sets.take(candidates)
        self._marks[doc_set] = 1
        intersection = (
            RaggedArray(self._marks[candidate_sets.values], candidate_sets.offsets)
            .sums()
            .astype(np.int64)
        )
        self._marks[doc_set] = 0
        union = len(doc_set) + candidate_sets.lengths - intersection
        return candidates[
            intersection * threshold.denominator >= union * threshold.numerator
        ]


def _filter_by_signature(
    signatures: np.ndarray, doc: int, candidates: np.ndarray, max_mismatches: int
) -> np.ndarray:
    """Keep candidates within `max_mismatches` coordinates of `doc`, pruning the rest early."""
    mismatches = np.zeros(len(candidates), np.int64)
    for start in range(0, signatures.shape[1], _COORDINATES_PER_BATCH):
        batch = signatures[:, start : start + _COORDINATES_PER_BATCH]
        mismatches += np.count_nonzero(batch[candidates] != batch[doc], axis=1)
        candidates = candidates[mismatches <= max_mismatches]
        mismatches = mismatches[mismatches <= max_mismatches]
    return candidates
