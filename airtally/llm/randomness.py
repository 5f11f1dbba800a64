"""Distinguish random strings from identifiers using a character-level Markov model of each.

Both are trigram models with Witten-Bell smoothing. Trigrams are counted in Spark; there are at most
67 ** 3 distinct ones, regardless of the number of samples.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.arrays import RaggedArray, concat_ranges
from airtally.llm.documents import bounded_sample, null_to_empty

TOKEN_CHARACTERS = ascii_letters + digits + "+/_-"

# Code 0 is the start-of-string padding symbol.
_CODES = np.array([TOKEN_CHARACTERS.find(chr(byte)) + 1 for byte in range(256)])
_SYMBOLS = len(TOKEN_CHARACTERS) + 1

# Character class of each code: start, lowercase, uppercase, digit, and one class per separator.
_CLASSES = np.repeat(np.arange(8), [1, 26, 26, 10, 1, 1, 1, 1])
_IN_CLASS = np.eye(8)[_CLASSES]

# Common key alphabets: standard and URL-safe base64, base62, base36, base32 and hex.
_KEY_ALPHABETS = (
    ascii_letters + digits + "+/",
    ascii_letters + digits + "-_",
    ascii_letters + digits,
    ascii_uppercase + digits,
    ascii_lowercase + digits,
    ascii_uppercase + "234567",
    digits + "abcdef",
    digits + "ABCDEF",
)

# Common words in code identifiers, config keys and URL paths.
_NAME_WORDS = """
    abstract access account add address api application array assets async attribute auth base batch
    buffer build cache callback class client column command config connection content context
    controller count create current data database default delete directory document download element
    error event exception factory field file filter format function get group handler header http
    id image index input instance interface item java json key length library list load local log
    manager max message method min model module name network new node number object option output
    package page parameter parse path pool process product property provider public query queue read
    request resource response result retry server service session set size source start state static
    status stream string system table task test thread timeout type update url user util value
    version view window with worker write
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """`log(P_random / P_ordinary)` of each character given the previous two, indexed by code."""

    log_ratios: np.ndarray

    @classmethod
    def train(cls, samples: DataFrame) -> RandomnessModel:
        """Train on samples with a `text` column and an `is_random` label.

        Only letters, digits and `+/_-` are used. Rows containing nulls are ignored. With no
        samples, every log ratio is 0.
        """
        token = F.regexp_replace("text", f"[^{TOKEN_CHARACTERS}]", "")
        padded = samples.select(
            "is_random", F.concat(F.lit("  "), token).alias("text")
        ).dropna()
        trigram = F.explode(F.regexp_extract_all("text", F.lit("(?=(...))"))).alias(
            "trigram"
        )
        trigram_counts = (
            padded.select("is_random", trigram).groupBy("is_random", "trigram").count()
        )
        table = trigram_counts.toArrow()
        counts = np.zeros((2, _SYMBOLS, _SYMBOLS, _SYMBOLS))
        codes = _CODES[RaggedArray.from_arrow(table["trigram"]).values].reshape(-1, 3)
        counts[(table["is_random"].to_numpy().astype(int), *codes.T)] = table["count"]
        ordinary_probs, random_probs = map(_fit_markov_model, counts)
        return cls(np.log(random_probs / ordinary_probs))

    def log_ratio(self, tokens: RaggedArray) -> np.ndarray:
        """Return each token's log-likelihood ratio of random string to identifier, in nats."""
        codes = _CODES[tokens.values]
        positions = concat_ranges(0, tokens.lengths)
        prev2, prev1 = (np.roll(codes, lag) * (positions >= lag) for lag in (2, 1))
        return RaggedArray(self.log_ratios[prev2, prev1, codes], tokens.offsets).sums()


def labelled_samples(
    docs: DataFrame,
    text_col: str = "text",
    max_documents: int = 1_000,
    n_synthetic: int = 20_000,
) -> DataFrame:
    """Build training samples for use when no labelled secrets are available.

    Negative samples are the plain words of up to `max_documents` documents, so that long words in
    the corpus's languages are not flagged, plus `n_synthetic` identifiers in common naming styles.
    Positive samples are `n_synthetic` random strings drawn from common key alphabets.
    """
    texts = bounded_sample(
        docs.select(null_to_empty(text_col).alias("text")), "text", max_documents
    )
    word_pattern = (
        f"(?<![{TOKEN_CHARACTERS}])([A-Z]?[a-z]+|[A-Z]+)(?![{TOKEN_CHARACTERS}])"
    )
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(word_pattern)))
    negatives = (
        texts.repartition("text").select(F.explode(words).alias("text")).distinct()
    )
    negatives = negatives.union(_generate_identifiers(docs.sparkSession, n_synthetic))
    positives = _generate_random_strings(docs.sparkSession, n_synthetic)
    return negatives.withColumn("is_random", F.lit(False)).union(
        positives.withColumn("is_random", F.lit(True))
    )


def _deterministic_randint(upper_bound: Column | int, *salt: Column | str) -> Column:
    """Return a pseudorandom integer in `[0, upper_bound)`, seeded by the row's `id` and `salt`."""
    return F.pmod(F.xxhash64("id", *map(F.lit, salt)), F.lit(upper_bound)).cast("int")


def _deterministic_choice(
    choices: tuple[str, ...] | list[str], *salt: Column | str
) -> Column:
    return F.get(
        F.split(F.lit(" ".join(choices)), " "),
        _deterministic_randint(len(choices), *salt),
    )


def _generate_random_strings(spark: SparkSession, count: int) -> DataFrame:
    rows = spark.range(count).withColumn(
        "alphabet", _deterministic_choice(_KEY_ALPHABETS, "alphabet")
    )
    characters = F.transform(
        F.sequence(F.lit(1), 16 + _deterministic_randint(32, "length")),
        lambda pos: F.substr(
            "alphabet", 1 + _deterministic_randint(F.length("alphabet"), pos), F.lit(1)
        ),
    )
    return rows.select(F.array_join(characters, "").alias("text"))


def _generate_identifiers(spark: SparkSession, count: int) -> DataFrame:
    def generate_part(pos: Column) -> Column:
        word = _deterministic_choice(_NAME_WORDS, pos)
        case_style = _deterministic_randint(5, "case")
        number = _deterministic_randint(
            F.pow(10, 1 + _deterministic_randint(5, "digits", pos)).cast("int"),
            "number",
            pos,
        )
        return (
            F.when(_deterministic_randint(7, "kind", pos) == 0, number.cast("string"))
            .when(case_style == 0, F.upper(word))
            .when(case_style <= 2, F.initcap(word))
            .otherwise(word)
        )

    parts = F.transform(
        F.sequence(F.lit(1), 2 + _deterministic_randint(4, "length")), generate_part
    )
    identifier = F.call_function(
        "array_join", parts, _deterministic_choice(("", "", "_", "-", "/"), "separator")
    )
    return spark.range(count).select(identifier.alias("text"))


def _fit_markov_model(trigrams: np.ndarray) -> np.ndarray:
    """Fit an equally weighted mixture of a character model and a character-class model.

    The class model captures only transitions between cases, digits and separators, plus character
    frequencies, so it generalizes to unseen words.
    """
    class_trigrams = np.einsum(
        "abc,ai,bj,ck->ijk", trigrams, *[_IN_CLASS] * 3, optimize=True
    )
    class_probs = _smooth_witten_bell(class_trigrams)[
        np.ix_(_CLASSES, _CLASSES, _CLASSES)
    ]
    unigrams = trigrams.sum(axis=(0, 1)) + 1
    return (
        _smooth_witten_bell(trigrams)
        + class_probs * unigrams / (unigrams @ _IN_CLASS)[_CLASSES]
    ) / 2


def _smooth_witten_bell(trigrams: np.ndarray) -> np.ndarray:
    probabilities = np.full(len(trigrams), 1 / len(trigrams))
    for counts in (trigrams.sum(axis=(0, 1)), trigrams.sum(axis=0), trigrams):
        n_distinct = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
        total = counts.sum(axis=-1, keepdims=True)
        probabilities = (counts + n_distinct * probabilities) / (total + n_distinct)
    return probabilities
