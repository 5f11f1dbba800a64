"""Jaccard set-similarity join: MinHash LSH candidate generation, then exact verification.

Sets are stored as (`item`, `element`) rows and are never collected into a single value. See
Leskovec, Rajaraman and Ullman, "Mining of Massive Datasets", chapter 3, for LSH banding.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.folders import materialize, materialize_with_metrics
from airtally.operators.keyed import skew_safe_join
from airtally.records import LONG, build_schema
from airtally.session import register_module_by_value, get_shuffle_partitions

register_module_by_value(__name__)

_ELEMENTS_PER_CHUNK = 100_000
_ITEMS_PER_TILE = 200
_SEED = 7
_EVEN_BITS_MASK = 0x5555555555555555

# A candidate is verified unless its estimate is this many standard errors below the threshold.
_ESTIMATE_MARGIN = 4.5

# Number of hashes per band, and maximum number of bands, used to estimate similarity.
_DIGEST_HASHES, _DIGEST_BANDS = 4, 256


def find_similar_sets(
    members_df: DataFrame, threshold: float, miss_rate: float = 0.005
) -> DataFrame:
    """Return the pairs `item_a` < `item_b` whose Jaccard `similarity` is at least `threshold`.

    `shared` and `similarity` are exact. `miss_rate` is the false negative rate at the threshold;
    it is much lower for more similar pairs. Identical sets are deduplicated before the search,
    so a large group of duplicates costs no more than its rows in the result.

    Band length grows by one hash for every 30x increase in items, so the fraction of dissimilar
    pairs that become candidates keeps falling.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    members_df = materialize(members_df.select("item", "element").distinct())
    canonical_map_df, metrics = materialize_with_metrics(
        _with_canonical_item(members_df), items=F.count("*")
    )
    sizes_df = canonical_map_df.filter(F.col("item") == F.col("original")).select(
        "item", "size"
    )

    bands, band_length = choose_lsh_params(metrics["items"], threshold, miss_rate)
    signatures_df = materialize(
        _compute_minhash_bands(members_df.join(sizes_df, "item"), bands, band_length)
    )
    candidates_df = _find_candidate_pairs(signatures_df, sizes_df, threshold)
    filtered_df = _filter_by_estimated_similarity(
        candidates_df, signatures_df, threshold, min(bands, _DIGEST_BANDS)
    )
    verified_df = _compute_exact_jaccard(filtered_df, members_df, sizes_df).filter(
        F.col("similarity") >= threshold
    )
    self_pairs_df = sizes_df.select("item", "item", "size", F.lit(1.0))
    return _expand_to_duplicates(verified_df.union(self_pairs_df), canonical_map_df)


def choose_lsh_params(
    num_items: int, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Return the number of bands and the number of hashes per band."""
    band_length = _DIGEST_HASHES + int(math.log(max(num_items, 1), 30))
    return (
        math.ceil(math.log(miss_rate) / math.log1p(-(threshold**band_length))),
        band_length,
    )


def _with_canonical_item(members_df: DataFrame) -> DataFrame:
    """Return each item's set `size` and `original`, the smallest item with an identical set."""
    checksums = (F.bit_xor(F.xxhash64(F.lit(seed), "element")) for seed in range(2))
    fingerprints_df = members_df.groupBy("item").agg(
        F.count("*").alias("size"), F.array(*checksums).alias("sum")
    )
    canonical_df = fingerprints_df.groupBy("size", "sum").agg(
        F.min("item").alias("original")
    )
    return skew_safe_join(fingerprints_df, canonical_df, ["size", "sum"]).drop("sum")


def _compute_minhash_bands(
    members_df: DataFrame, bands: int, band_length: int
) -> DataFrame:
    """Compute MinHash `minima` per item and `band`. Large sets are hashed in chunks, then merged."""
    element_hash = F.xxhash64("element")
    chunk_id = F.pmod(element_hash, F.ceil(F.col("size") / _ELEMENTS_PER_CHUNK))
    hash_fields = {f"row_{row}": LONG for row in range(band_length)}
    schema = build_schema(
        item=members_df.schema["item"].dataType, band=LONG, **hash_fields
    )
    return (
        members_df.select("item", element_hash.alias("code"), chunk_id.alias("part"))
        .repartition(get_shuffle_partitions(members_df), "item", "part")
        .sortWithinPartitions("item")
        .mapInArrow(
            partial(_hash_sorted_sets, bands, band_length, schema.names), schema
        )
        .groupBy("item", "band")
        .agg(F.array(*map(F.min, hash_fields)).alias("minima"))
    )


def _hash_sorted_sets(
    bands: int, band_length: int, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """MinHash item-sorted batches. Each hash permutes the 64-bit codes with its own odd multiplier."""
    multipliers = (
        np.random.RandomState(_SEED).randint(2**63, size=bands * band_length) | 1
    )
    for batch in filter(len, batches):
        items, element_hashes = (
            batch["item"].dictionary_encode(),
            batch["code"].to_numpy(),
        )
        item_offsets = np.flatnonzero(np.diff(items.indices.to_numpy(), prepend=-1))
        minima = np.array(
            [
                np.minimum.reduceat(element_hashes * multiplier, item_offsets)
                for multiplier in multipliers
            ]
        )
        band_indices, item_indices = np.divmod(
            np.arange(bands * len(item_offsets)), len(item_offsets)
        )
        hash_columns = minima.reshape(band_length, -1)
        yield pa.record_batch(
            [items.dictionary.take(item_indices), band_indices, *hash_columns],
            names=names,
        )


def _find_candidate_pairs(
    signatures_df: DataFrame, sizes_df: DataFrame, threshold: float
) -> DataFrame:
    """Return pairs that share an LSH bucket and pass the size filter. Large buckets are salted."""
    entries_df = signatures_df.select("item", F.xxhash64("minima").alias("bucket"))
    shared_buckets_df = entries_df.groupBy("bucket").count().filter(F.col("count") > 1)
    entries_df = skew_safe_join(entries_df, shared_buckets_df, ["bucket"]).join(
        sizes_df, "item"
    )
    num_tiles = F.ceil(F.col("count") / _ITEMS_PER_TILE)

    def build_join_side(suffix: str, tile: Column) -> DataFrame:
        suffixed_cols = (
            F.col(column).alias(f"{column}_{suffix}") for column in ("item", "size")
        )
        salted_df = entries_df.select("bucket", tile.alias("tile"), *suffixed_cols)
        return salted_df.repartition(
            get_shuffle_partitions(salted_df), "bucket", "tile"
        )

    return (
        build_join_side("a", F.pmod(F.xxhash64("item"), num_tiles))
        .join(
            build_join_side("b", F.explode(F.sequence(F.lit(0), num_tiles - 1))),
            ["bucket", "tile"],
        )
        .filter(F.col("item_a") < F.col("item_b"))
        .filter(
            F.least("size_a", "size_b") / F.greatest("size_a", "size_b") >= threshold
        )
        .select("item_a", "item_b")
        .distinct()
    )


def _filter_by_estimated_similarity(
    pairs_df: DataFrame, signatures_df: DataFrame, threshold: float, bands: int
) -> DataFrame:
    """Keep the pairs whose signatures are similar enough to justify exact verification.

    Two bits per MinHash value suffice (Li and König, "b-Bit Minwise Hashing", 2010), so each
    band takes one byte and each pair adds only a few hundred bytes to the join.
    """
    minima = F.col("minima")
    band_byte = sum(
        F.xxhash64(minima[row]).bitwiseAND(3) * 4**row for row in range(_DIGEST_HASHES)
    )
    digests_df = (
        signatures_df.filter(F.col("band") < bands)
        .withColumn("byte", band_byte)
        .groupBy("item", F.expr("band div 8").alias("word"))
        .agg(F.expr("bit_or(shiftleft(byte, 8 * (band % 8)))").alias("bits"))
        .groupBy("item")
        .agg(
            F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias(
                "digest"
            )
        )
    )
    mismatches = F.aggregate(
        F.zip_with("digest_a", "digest_b", lambda a, b: a.bitwiseXOR(b)),
        F.lit(0),
        lambda acc, x: acc
        + F.bit_count(x.bitwiseOR(F.shiftright(x, 1)).bitwiseAND(_EVEN_BITS_MASK)),
    )
    num_hashes = bands * _DIGEST_HASHES
    mismatch_prob = 0.75 * (1 - threshold)
    max_mismatches = num_hashes * mismatch_prob + _ESTIMATE_MARGIN * math.sqrt(
        num_hashes * mismatch_prob * (1 - mismatch_prob)
    )
    return (
        _join_item_columns(pairs_df, digests_df)
        .filter(mismatches <= max_mismatches)
        .select("item_a", "item_b")
    )


def _compute_exact_jaccard(
    pairs_df: DataFrame, members_df: DataFrame, sizes_df: DataFrame
) -> DataFrame:
    intersections_df = (
        pairs_df.join(members_df.toDF("item_a", "element"), "item_a")
        .join(members_df.toDF("item_b", "element"), ["item_b", "element"], "semi")
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("shared"))
    )
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared")
    return _join_item_columns(intersections_df, sizes_df).select(
        "item_a", "item_b", "shared", (F.col("shared") / union_size).alias("similarity")
    )


def _expand_to_duplicates(
    pairs_df: DataFrame, canonical_map_df: DataFrame
) -> DataFrame:
    expanded_df = _join_item_columns(
        pairs_df, canonical_map_df.select("original", "item").toDF("item", "copy")
    )
    is_unique_pair = (F.col("item_a") != F.col("item_b")) | (
        F.col("copy_a") < F.col("copy_b")
    )
    return expanded_df.filter(is_unique_pair).select(
        F.least("copy_a", "copy_b").alias("item_a"),
        F.greatest("copy_a", "copy_b").alias("item_b"),
        "shared",
        "similarity",
    )


def _join_item_columns(pairs_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Join `items_df` to both items of each pair, suffixing its columns with _a and _b."""
    for suffix in ("a", "b"):
        renamed_df = items_df.toDF(*(f"{name}_{suffix}" for name in items_df.columns))
        pairs_df = skew_safe_join(pairs_df, renamed_df, [f"item_{suffix}"])
    return pairs_df
