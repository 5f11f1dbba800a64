"""Word-level tokenization cache. Most words repeat, so each distinct word is encoded once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from airtally.llm.arrays import WHITESPACE, RaggedArray, is_in_byte_set

# Large enough to amortize the per-slice cost of looking up the cached words.
SLICE_BYTES = 4 << 20


class WordCache:
    """Encodes text word by word, caching up to `capacity` of the most frequently used words.

    A word includes its leading whitespace and any punctuation. `encode_words` must return the same
    ids for a word regardless of its context.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], list[list[int]]],
        capacity: int = 800_000,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return the token ids for each text."""
        boundaries = _find_word_boundaries(texts)
        ids = RaggedArray.from_arrow(
            self._look_up(RaggedArray(texts.values, boundaries).to_binary())
        )
        # Release the lookup hash table's memory. NumPy cannot reuse it while Arrow's pool holds it.
        pa.default_memory_pool().release_unused()
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        word_indices = encoded.indices[num_cached:]
        batch_starts = range(num_cached, len(encoded.dictionary), 10_000)
        new_ids = [
            self._encoded(encoded.dictionary[start : start + batch_starts.step])
            for start in batch_starts
        ]
        frequencies = np.bincount(word_indices, minlength=len(encoded.dictionary))
        frequencies[:num_cached] += self._uses
        ids = pa.concat_arrays([self._ids, *new_ids])
        self._words, self._ids, self._uses = encoded.dictionary, ids, frequencies
        if (
            len(frequencies) > self._capacity
            or self._words.nbytes > 32 * self._capacity
        ):
            self._forget_rare_words()
        return ids.take(word_indices)

    def _encoded(self, words: pa.Array) -> pa.Array:
        decoded_words = [word.decode(errors="replace") for word in words.to_pylist()]
        return pa.array(self._encode_words(decoded_words), self._ids.type)

    def _forget_rare_words(self) -> None:
        top_indices = np.argsort(-self._uses, kind="stable")[: self._capacity * 2 // 3]
        cumulative_bytes = np.cumsum(
            RaggedArray.from_arrow(self._words).lengths[top_indices]
        )
        keep_indices = top_indices[cumulative_bytes <= 16 * self._capacity]
        self._words, self._ids = self._words.take(keep_indices), self._ids.take(
            keep_indices
        )
        self._uses = self._uses[keep_indices]


def _find_word_boundaries(texts: RaggedArray) -> np.ndarray:
    """Return the offsets of text boundaries and of ASCII whitespace that follows non-whitespace."""
    data = texts.values
    space_offsets = np.flatnonzero(is_in_byte_set(data[3:], WHITESPACE)) + 3
    # In UTF-8, non-ASCII whitespace is two bytes with lead byte C2, or three with E1, E2 or E3.
    may_follow_space = (
        (data[space_offsets - 1] <= 0x20)
        | (data[space_offsets - 2] == 0xC2)
        | is_in_byte_set(data[space_offsets - 3], b"\xe1\xe2\xe3")
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets[~may_follow_space]] = True
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
