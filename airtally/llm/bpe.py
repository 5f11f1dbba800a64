"""Column functions for byte-level BPE encoding and decoding, using a tokenization automaton.

The vocabulary is compiled once and broadcast to executors; its size is independent of the corpus.
Encoding runs map-side, without a shuffle.
"""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from airtally.llm.arrays import RaggedArray, to_struct_array
from airtally.llm.documents import to_utf8_bytes
from airtally.llm.tasks import BroadcastModel, apply_in_slices
from airtally.llm.token_automaton import TokenAutomaton
from airtally.llm.word_cache import SLICE_BYTES, WordCache

# Bytes that map to themselves in vocabulary files. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class BytePairCodec:
    """A byte-level BPE codec that matches the `tokenizers` library for a given `tokenizer_file`.

    No tokens are added and there is no padding or truncation, so text may be any length. Special
    tokens in the input are encoded to their ids and restored on decoding. Null text is treated as
    empty and yields no tokens. Each row is processed independently of other rows and columns.
    Raises `ValueError` if the file requires features beyond plain byte-level BPE.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str | Path):
        spec = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        _validate_tokenizer_spec(spec)
        nonprintable_bytes = [
            byte for byte in range(256) if byte not in _PRINTABLE_BYTES
        ]
        byte_decoder = {
            0x100 + index: byte for index, byte in enumerate(nonprintable_bytes)
        }

        def to_bytes(token: str) -> bytes:
            return token.translate(byte_decoder).encode("latin-1")

        vocab = {
            to_bytes(token): token_id
            for token, token_id in spec["model"]["vocab"].items()
        }
        merges = spec["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        automaton = TokenAutomaton(
            vocab, [(to_bytes(left), to_bytes(right)) for left, right in pairs]
        )
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        id_to_bytes = {token_id: token for token, token_id in vocab.items()}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        # The last label is an empty placeholder for out-of-vocabulary ids.
        labels = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)
        ]
        self._words = BroadcastModel(
            spark, WordCache(_WordEncoder(automaton, special_tokens))
        )
        self._labels = BroadcastModel(spark, pa.array(labels, pa.binary()))

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token ids."""
        word_cache = self._words

        def encode_batch(texts: RaggedArray) -> pa.Array:
            return word_cache.value.encode(texts).to_lists()

        return apply_in_slices(
            encode_batch, to_utf8_bytes(text), "array<int>", SLICE_BYTES
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text.

        Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        labels = self._labels
        non_null_ids = F.coalesce(F.array_compact(ids), F.array())
        return apply_in_slices(
            lambda rows: _concat_labels(rows, labels.value), non_null_ids, "string"
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of token `ids` and `decoded` text."""
        word_cache, labels = self._words, self._labels

        def round_trip_batch(texts: RaggedArray) -> pa.Array:
            ids = word_cache.value.encode(texts)
            return to_struct_array(
                ids=ids.to_lists(), decoded=_concat_labels(ids, labels.value)
            )

        return apply_in_slices(
            round_trip_batch,
            to_utf8_bytes(text),
            "ids array<int>, decoded string",
            SLICE_BYTES,
        )


class _WordEncoder:
    """Splits on special tokens, then pre-tokenizes the rest and encodes it with the automaton."""

    def __init__(self, automaton: TokenAutomaton, special_tokens: dict[str, int]):
        self._automaton = automaton
        self._special = special_tokens
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._at_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._pre_splitter = ByteLevel(add_prefix_space=False)

    def __call__(self, words: list[str]) -> list[list[int]]:
        return [self._encode(word) for word in words]

    def _encode(self, word: str) -> list[int]:
        ids = []
        for part in self._at_special.split(word):
            if part in self._special:
                ids.append(self._special[part])
                continue
            for _, (start, end) in self._pre_splitter.pre_tokenize_str(part):
                ids += self._automaton.encode(part[start:end].encode())
        return ids


def _concat_labels(ids: RaggedArray, labels: pa.Array) -> pa.Array:
    """Concatenate the byte labels of each row's token ids and decode them as UTF-8."""
    unknown_id = len(labels) - 1
    label_indices = np.where(
        (ids.values < 0) | (ids.values > unknown_id), unknown_id, ids.values
    )
    token_bytes = RaggedArray.from_arrow(labels.take(label_indices))
    row_bytes = RaggedArray(
        token_bytes.values, token_bytes.offsets[ids.offsets]
    ).to_binary()
    return pa.array(
        [text.decode(errors="replace") for text in row_bytes.to_pylist()], pa.string()
    )


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(name) for name in unsupported_options)
        or any(
            token[name]
            for token in spec["added_tokens"]
            for name in unsupported_token_flags
        )
    ):
        raise ValueError("only plain byte-level BPE can be compiled into an automaton")
