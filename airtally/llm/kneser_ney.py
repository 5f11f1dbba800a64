"""Two Kneser-Ney bigram models, one per class, that back off to shared counts.

Texts are tokenized into subword pieces: words are ASCII-lowercased and split every six bytes, so
inflected forms of a word share their first piece and a long word becomes a bigram. For class `c`:

    P_c(w | v) = max(N_c(. v w) - D, 0) / N_c(. v .) + gamma_c(v) * P_c(w)
    P_c(w)     = max(N_c(. w) - D, 0) / N_c(. .)     + gamma_c    * P_shared(w)

`N` is the continuation count: the number of distinct pieces that precede an n-gram. A context seen
in both classes is split between them in proportion to its frequency, so duplicate texts do not
inflate the counts. An n-gram keeps class-specific counts only if it is strongly associated with the
positive class. Rare and uninformative n-grams are pruned, which moves all their probability mass to
`gamma` and hence to the shared counts, which cancel out in the likelihood ratio.
"""

from dataclasses import dataclass
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.arrays import (
    RaggedArray,
    is_in_byte_set,
    lowercase_ascii_bytes,
    mixed,
    to_list_array,
    pack_byte_spans,
    split_spans,
    to_struct_array,
    find_true_runs,
)
from airtally.llm.documents import to_utf8_bytes
from airtally.llm.scratch import save, save_with_metrics
from airtally.llm.tasks import apply_in_slices
from airtally.operators.keyed import skew_safe_join

_WORD_BYTES = (ascii_letters + digits).encode() + bytes(range(0x80, 0x100))
_PIECE_BYTES = 6
_DISCOUNT = 0.75
_CLASSES = ("positive", "negative")

# An n-gram is distinctive if it is far more frequent in the positive class, with p < 0.0001 in a
# G-test. Smaller rate ratios can arise just from the classes having different language mixes.
_MIN_EVIDENCE = 15.1
_MIN_RATE_RATIO = 8


@dataclass(frozen=True)
class _LookupTable:
    """A vectorised mapping from integer keys to numeric values."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: np.ndarray | float) -> np.ndarray:
        indices = (
            pc.index_in(keys, value_set=pa.array(self.keys)).fill_null(-1).to_numpy()
        )
        return np.where(indices >= 0, np.append(self.values, 0.0)[indices], default)


@dataclass(frozen=True)
class LikelihoodRatios:
    """Log-likelihood ratios, `log(P_positive / P_negative)`, stored in backoff form."""

    bigrams: _LookupTable
    backoffs: _LookupTable
    unigrams: _LookupTable
    unremarkable: float

    def per_piece(self, texts: RaggedArray) -> np.ndarray:
        """Return each text's mean log-likelihood ratio per piece, or NaN if it has no words."""
        pieces = split_into_pieces(texts)
        contexts = _previous_pieces(pieces).values
        fallback = self.backoffs.get(contexts, 0.0) + self.unigrams.get(
            pieces.values, self.unremarkable
        )
        ratios = RaggedArray(
            self.bigrams.get(_hash_bigram(contexts, pieces.values), fallback),
            pieces.offsets,
        )
        return ratios.sums() / np.where(ratios.lengths > 0, ratios.lengths, np.nan)


def fit_likelihood_ratios(
    examples: DataFrame, max_ngrams: int = 100_000
) -> LikelihoodRatios:
    """Fit both class models on examples with a `text` column and a boolean `positive` label.

    All n-grams are counted in Spark. To bound the model size, only the `max_ngrams` of each order
    most strongly associated with the positive class keep class-specific counts.
    """
    trigram_arrays = apply_in_slices(
        _extract_trigrams,
        to_utf8_bytes("text"),
        "array<struct<first: bigint, context: bigint, piece: bigint>>",
    )
    trigrams = (
        examples.select("positive", F.inline(trigram_arrays))
        .groupBy("first", "context", "piece")
        .agg(
            F.count_if("positive").alias("positive"),
            F.count_if(~F.col("positive")).alias("negative"),
        )
    )
    bigrams = save(_count_continuations(trigrams))
    unigrams, metrics = save_with_metrics(
        _count_continuations(bigrams.withColumn("context", F.lit(0))),
        shared=F.sum("shared"),
    )
    shared_probs = unigrams.select(
        "piece", (F.col("shared") / (metrics["shared"] or 1)).alias("shared")
    )
    top_unigrams, top_bigrams = (
        _select_distinctive_ngrams(ngrams, max_ngrams)
        .join(shared_probs, "piece")
        .toArrow()
        for ngrams in (unigrams, bigrams)
    )
    return _compute_likelihood_ratios(top_unigrams, top_bigrams)


def split_into_pieces(texts: RaggedArray) -> RaggedArray:
    """Tokenize each text into positive integers that pack a piece's bytes and a word-start flag."""
    data = lowercase_ascii_bytes(texts.values)
    word_spans = find_true_runs(is_in_byte_set(data, _WORD_BYTES), texts.offsets)
    starts, lengths, piece_idx = split_spans(*word_spans, _PIECE_BYTES)
    pieces = pack_byte_spans(data, starts, lengths).astype(np.int64) * 2 + (
        piece_idx == 0
    )
    return RaggedArray(pieces, np.searchsorted(starts, texts.offsets))


def _previous_pieces(pieces: RaggedArray) -> RaggedArray:
    """Return the preceding piece at each position, or 0 at the start of a text."""
    previous = np.roll(pieces.values, 1)
    previous[pieces.offsets[:-1][pieces.lengths > 0]] = 0
    return RaggedArray(previous, pieces.offsets)


def _hash_bigram(context: np.ndarray, piece: np.ndarray) -> np.ndarray:
    return mixed(context.astype(np.uint64)) + piece.astype(np.uint64)


def _extract_trigrams(texts: RaggedArray) -> pa.Array:
    pieces = split_into_pieces(texts)
    context = _previous_pieces(pieces)
    trigrams = to_struct_array(
        first=_previous_pieces(context).values,
        context=context.values,
        piece=pieces.values,
    )
    return to_list_array(trigrams, pieces.offsets)


def _count_continuations(ngrams: DataFrame) -> DataFrame:
    """Compute continuation counts one order lower. Each n-gram adds 1, split across the classes."""
    total_count = F.col("positive") + F.col("negative")
    class_counts = [
        F.sum(F.col(label) / total_count).alias(label) for label in _CLASSES
    ]
    return ngrams.groupBy("context", "piece").agg(
        *class_counts, F.count("*").alias("shared")
    )


def _select_distinctive_ngrams(ngrams: DataFrame, max_ngrams: int) -> DataFrame:
    """Select the n-grams most associated with the positive class, with their context totals."""
    totals = ngrams.groupBy("context").agg(
        *(F.sum(label).alias(f"all_{label}") for label in _CLASSES)
    )
    total_count = F.col("positive") + F.col("negative")
    pooled_rate = total_count / (F.col("all_positive") + F.col("all_negative"))

    def class_rate(label: str) -> Column:
        return F.coalesce(F.try_divide(label, f"all_{label}"), pooled_rate)

    def g_test_term(label: str) -> Column:
        return F.coalesce(
            2 * F.col(label) * F.log(class_rate(label) / pooled_rate), F.lit(0.0)
        )

    return (
        skew_safe_join(
            ngrams.filter(F.col("shared") > 1).drop("shared"), totals, ["context"]
        )
        .withColumn("evidence", g_test_term("positive") + g_test_term("negative"))
        .filter(F.col("evidence") >= _MIN_EVIDENCE)
        .filter(class_rate("positive") >= _MIN_RATE_RATIO * class_rate("negative"))
        .orderBy(F.desc("evidence"), "context", "piece")
        .limit(max_ngrams)
    )


def _compute_likelihood_ratios(
    unigrams: pa.Table, bigrams: pa.Table
) -> LikelihoodRatios:
    pieces = unigrams["piece"].to_numpy()
    next_pieces = bigrams["piece"].to_numpy()
    contexts, context_idx = np.unique(
        bigrams["context"].to_numpy(), return_inverse=True
    )

    def discounted_probs(ngrams: pa.Table, label: str) -> np.ndarray:
        discounted = np.maximum(ngrams[label].to_numpy() - _DISCOUNT, 0)
        return discounted / np.maximum(ngrams[f"all_{label}"].to_numpy(), _DISCOUNT)

    def fit_class_model(label: str) -> tuple:
        unigram_mass = discounted_probs(unigrams, label)
        bigram_mass = discounted_probs(bigrams, label)
        shared_mass = 1 - unigram_mass.sum()
        gamma = 1 - np.bincount(context_idx, bigram_mass, len(contexts))
        backoff_probs = (
            _LookupTable(pieces, unigram_mass).get(next_pieces, 0.0)
            + shared_mass * bigrams["shared"].to_numpy()
        )
        unigram_probs = unigram_mass + shared_mass * unigrams["shared"].to_numpy()
        return (
            bigram_mass + gamma[context_idx] * backoff_probs,
            gamma,
            unigram_probs,
            shared_mass,
        )

    bigram_llr, backoff_llr, unigram_llr, default_llr = (
        np.log(p / n) for p, n in zip(*map(fit_class_model, _CLASSES))
    )
    return LikelihoodRatios(
        _LookupTable(_hash_bigram(contexts[context_idx], next_pieces), bigram_llr),
        _LookupTable(contexts, backoff_llr),
        _LookupTable(pieces, unigram_llr),
        float(default_llr),
    )
