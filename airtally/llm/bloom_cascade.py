"""Exact set membership as a column expression, using a Bloom filter cascade.

The first level encodes the member keys. The second encodes the first level's false positives
within the key universe, the third encodes the second's false positives among the members, and so
on until a level has none. The first level to reject a key determines its membership
(Larisch et al., "CRLite", 2017). Size grows with the member count, but only logarithmically with
the universe. Levels are built by aggregation and probed with built-in functions, without joins.
"""

from dataclasses import dataclass
from math import ceil, log, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.scratch import save_with_metrics

# Approximate upper bound on each level's key count, as a fraction of the previous level's.
_SHRINK_FACTOR = 1 / 16


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter whose bit array is packed into 64-bit `words`."""

    depth: int
    probes: int
    words: tuple[int, ...]

    def accepts(self, key: Column) -> Column:
        # One string that is constant-folded into an array is far cheaper than a literal per word.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast(
            "array<bigint>"
        )

        def is_bit_set(probe: Column) -> Column:
            bit = _bit_index(key, self.depth, probe, len(self.words))
            word = F.get(words, F.shiftright(bit, 6).cast("int"))
            return F.getbit(word, (bit % 64).cast("int")) == 1

        return F.forall(_probe_indices(self.probes), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A membership filter that is exact for the member keys and universe it was built from."""

    levels: tuple[BloomLevel, ...]

    @property
    def size_in_bytes(self) -> int:
        return sum(8 * len(level.words) for level in self.levels)

    def contains(self, key: Column) -> Column:
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.accepts(key) & ~is_member
        return is_member


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, max_bytes: int = 64 << 20
) -> BloomCascade:
    """Build a cascade that tests which values of `universe_df.key` are in `members_df.key`.

    Both inputs may be empty or contain duplicates; null is treated as a regular key. The universe
    is scanned twice, and only the few keys that pass the first level are shuffled. The cascade is
    embedded in the query plan, so a `ValueError` is raised if it would exceed `max_bytes`. The
    default fits about ten million keys against a universe of a trillion.
    """
    include_df, n_include = _materialize_and_count(members_df.select("key").distinct())
    exclude_df = universe_df.select("key")
    n_exclude = universe_df.count()
    cascade = BloomCascade(())
    while n_include:
        n_probes = ceil(log2(max(n_exclude / n_include, 1) / _SHRINK_FACTOR))
        n_words = ceil(n_include * n_probes / log(2) / 64)
        if cascade.size_in_bytes + 8 * n_words > max_bytes:
            raise ValueError(
                f"the list needs more than {max_bytes} bytes; apply it in parts"
            )
        level = _encode(include_df, len(cascade.levels), n_probes, n_words)
        accepted_df = exclude_df.filter(level.accepts(F.col("key")))
        false_positives_df = (
            accepted_df if cascade.levels else _subtract_keys(accepted_df, include_df)
        )
        cascade = BloomCascade((*cascade.levels, level))
        exclude_df, n_exclude = include_df, n_include
        include_df, n_include = _materialize_and_count(false_positives_df)
    return cascade


def _encode(keys_df: DataFrame, depth: int, n_probes: int, n_words: int) -> BloomLevel:
    probes_df = keys_df.select(
        "key", F.explode(_probe_indices(n_probes)).alias("probe")
    )
    bits_df = probes_df.select(
        _bit_index(F.col("key"), depth, F.col("probe"), n_words).alias("bit")
    )
    words_df = bits_df.groupBy(F.shiftright("bit", 6)).agg(
        F.bit_or(F.expr("shiftleft(1L, int(bit % 64))"))
    )
    words = dict(words_df.collect())
    return BloomLevel(
        depth, n_probes, tuple(words.get(index, 0) for index in range(n_words))
    )


def _probe_indices(n_probes: int) -> Column:
    return F.array(*map(F.lit, range(n_probes)))


def _bit_index(key: Column, depth: int, probe: Column, n_words: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(depth), probe, key), F.lit(64 * n_words))


def _subtract_keys(keys_df: DataFrame, exclude_df: DataFrame) -> DataFrame:
    union_df = keys_df.withColumn("wanted", F.lit(True)).union(
        exclude_df.withColumn("wanted", F.lit(False))
    )
    return (
        union_df.groupBy("key")
        .agg(F.every("wanted").alias("wanted"))
        .filter("wanted")
        .select("key")
    )


def _materialize_and_count(keys_df: DataFrame) -> tuple[DataFrame, int]:
    materialized_df, metrics = save_with_metrics(keys_df, rows=F.count("*"))
    return materialized_df, metrics["rows"]
