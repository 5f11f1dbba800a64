"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: tokens, pieces (document chunks) and attention cost, which is
the sum of squared piece lengths under block-diagonal attention. Pieces are placed longest first,
each into the best open sequence that satisfies all three limits. They are distributed round-robin
into bounded-size groups, so each has a similar length distribution, and groups are packed in parallel.
"""

from dataclasses import dataclass
from math import ceil
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType
from tokenizers import Tokenizer

from airtally.llm.arrays import RaggedArray, to_list_array, split_spans, to_struct_array
from airtally.llm.documents import to_utf8_bytes
from airtally.llm.scratch import save_with_metrics
from airtally.llm.tasks import BroadcastModel, apply_in_slices
from airtally.llm.word_cache import SLICE_BYTES, WordCache

_PIECES_TYPE = (
    "array<struct<piece: int, start: bigint, length: bigint, tokens: binary>>"
)


@dataclass(frozen=True)
class PackingRule:
    """Sequence capacity limits and the heuristic for choosing among sequences that fit a piece.

    `pieces` and `attention` default to the maximums implied by `tokens`. Remaining capacities are
    normalized by their limits and weighted by `weights`. `residual_norm` picks the sequence with the
    smallest residual, and `dot_product` the one whose remaining capacity vector is best aligned
    with the piece's demand vector.
    """

    tokens: int = 4096
    pieces: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    choice: Literal["residual_norm", "dot_product"] = "residual_norm"

    @property
    def capacity(self) -> tuple[int, int, int]:
        return self.tokens, self.pieces or self.tokens, self.attention or self.tokens**2


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    max_tokens: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result if it exceeds `max_tokens`.

    Returns the id, a zero-based `piece` index, `start`, `length`, and `tokens` as little-endian
    32-bit integers. Raises `ValueError` if the tokenizer does not encode each word independently.

    A null or empty text yields one piece containing only `end_id`. Rows are chunked independently,
    including duplicates and null ids. Other columns are ignored, and empty input returns no rows.
    """
    word_cache = BroadcastModel(docs.sparkSession, _get_word_cache(tokenizer_file))

    def chunk_texts(texts: RaggedArray) -> pa.Array:
        ids = word_cache.value.encode(texts)
        with_eos = RaggedArray.from_lengths(
            np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
        )
        starts, lengths, piece_indices = split_spans(
            with_eos.offsets[:-1], with_eos.lengths, max_tokens
        )
        pieces = to_struct_array(
            piece=piece_indices.astype(np.int32),
            start=piece_indices * max_tokens,
            length=lengths,
            tokens=RaggedArray.from_lengths(
                with_eos.values.astype("<u4"), lengths
            ).to_binary(),
        )
        return to_list_array(pieces, np.searchsorted(starts, with_eos.offsets))

    pieces_col = apply_in_slices(
        chunk_texts, to_utf8_bytes(text_col), _PIECES_TYPE, SLICE_BYTES
    )
    return docs.select(id_col, F.inline(pieces_col))


def pack(
    pieces: DataFrame, rule: PackingRule = PackingRule(), group_size: int = 8192
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, filling sequences contiguously from 0.

    `pieces` must have a `length` column. Other columns are passed through, except that existing
    `sequence_id` and `offset` columns are replaced. Each task packs about `group_size` pieces. Ties
    in length are broken by input order, and duplicate rows are separate pieces. A piece that exceeds
    the sequence capacity raises an error, a null length counts as 0, and empty input returns no rows.
    """
    rows = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"),
        F.coalesce("length", F.lit(0)).cast("bigint").alias("length"),
        F.monotonically_increasing_id().alias("number"),
    )
    numbered, metrics = save_with_metrics(rows, pieces=F.count("*"))
    n_groups = max(1, ceil(metrics["pieces"] / group_size))
    # Ids are consecutive within a partition; hash the partition id to stagger the round-robin start.
    round_robin_index = F.col("number") + F.hash(F.shiftright("number", 33))
    schema = StructType([numbered.schema["row"]])
    schema = schema.add("sequence_id", LongType()).add("offset", LongType())
    packed = (
        numbered.withColumn("group", F.pmod(round_robin_index, F.lit(n_groups)))
        .groupBy("group")
        .applyInArrow(lambda group: _pack_group(group, rule, n_groups), schema)
    )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with `tokens` and piece `lengths` for the attention mask."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "tokens")))
    grouped = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    tokens = F.aggregate("pieces.tokens", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return grouped.select(
        "sequence_id", tokens.alias("tokens"), F.col("pieces.length").alias("lengths")
    )


def best_fit(lengths: np.ndarray, rule: PackingRule) -> tuple[np.ndarray, np.ndarray]:
    """Pack the pieces in the given order and return each one's sequence index and offset."""
    capacity = np.array(rule.capacity, float)
    weights = np.array(rule.weights) / capacity**2
    demands = np.column_stack(
        [lengths, np.ones(len(lengths)), lengths.astype(float) ** 2]
    )
    if (demands > capacity).any():
        raise ValueError(f"a piece of {lengths.max()} tokens does not fit into {rule}")
    remaining = np.repeat(capacity[:, None], len(lengths), axis=1)
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    n_open = 0
    for piece, demand in enumerate(demands):
        candidates = np.flatnonzero(
            (remaining[:, :n_open] >= demand[:, None]).all(axis=0)
        )
        if len(candidates):
            best = candidates[
                _compute_fit_cost(
                    remaining[:, candidates], demand, weights, rule.choice
                ).argmin()
            ]
        else:
            best, n_open = n_open, n_open + 1
        sequences[piece], offsets[piece] = best, rule.tokens - remaining[0, best]
        remaining[:, best] -= demand
    return sequences, offsets


def _compute_fit_cost(
    remaining: np.ndarray, demand: np.ndarray, weights: np.ndarray, choice: str
) -> np.ndarray:
    if choice == "residual_norm":
        return weights @ (remaining - demand[:, None]) ** 2
    if choice == "dot_product":
        return (
            -(weights * demand)
            @ remaining
            / np.sqrt(weights @ remaining**2 + np.finfo(float).tiny)
        )
    raise ValueError(f"unknown choice {choice!r}")


def _pack_group(pieces: pa.Table, rule: PackingRule, n_groups: int) -> pa.Table:
    pieces = pieces.sort_by([("length", "descending"), ("number", "ascending")])
    sequences, offsets = best_fit(pieces["length"].to_numpy(), rule)
    sequence_ids = sequences * n_groups + pieces["group"][0].as_py()
    return pa.table(
        {"row": pieces["row"], "sequence_id": sequence_ids, "offset": offsets}
    )


def _get_word_cache(tokenizer_file: str | Path) -> WordCache:
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode_words(words: list[str]) -> list[list[int]]:
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids = [[] for _ in words]
        for word_id, token_id in zip(encoding.word_ids, encoding.ids):
            ids[word_id].append(token_id)
        return ids

    cache = WordCache(encode_words)
    sample_text = "One of the words,  and more.\n\nIt's 12 345\tin the end. "
    per_word_ids = cache.encode(
        RaggedArray.from_arrow(pa.array([sample_text]))
    ).values.tolist()
    if per_word_ids != tokenizer.encode(sample_text, add_special_tokens=False).ids:
        raise ValueError("the tokenizer's tokens must not depend on neighbouring words")
    return cache
