"""Entity resolution for songs that stations spell in different ways.

Spellings are first normalized to a key that ignores case, spacing, punctuation, Latin accents,
guest credits and version tags. Keys one edit apart are found by grouping on their single-character
deletion variants, which avoids comparing each song with the artist's whole catalogue. The less
played key is treated as a typo if there is enough evidence.
"""

import math
import unicodedata
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from airtally.folders import materialize
from airtally.functions.keys import all_not_null
from airtally.operators.components import with_roots
from airtally.operators.keyed import skew_safe_join
from airtally.records import DOUBLE, LONG, RADIO_SONG_KEY, SONG_KEY, TEXT
from airtally.session import register_module_by_value

register_module_by_value(__name__)

# Words that mark bracketed text or a dash suffix as a version tag rather than part of the name.
_VERSION_WORDS = (
    "live|edit|mix|remix|version|remaster|remastered|acoustic|mono|stereo|explicit"
)
_VERSION_TAG_PATTERN = (
    rf"[(\[][^()\[\]]*\b(?:{_VERSION_WORDS})\b[^()\[\]]*[)\]]"
    rf"|\s-\s[^-]*\b(?:{_VERSION_WORDS})\b[^-]*$"
)

# Match a guest credit in brackets, or one that runs up to the next bracket, dash or part number.
# A bare "feat" without a full stop starts a credit only in artist names; in titles it is a word.
_BRACKETED_CREDIT_PATTERN = r"[(\[]\s*(?:feat|ft|featuring)[.\s][^()\[\]]*[)\]]?"
_UP_TO_NEXT_PART_PATTERN = (
    r"\s.*?(?=[(\[]|\s-\s|\b(?:part|pt|vol|no)\.?\s*(?:\d|[ivx]+\b)|$)"
)
_GUEST_CREDIT_PATTERNS = {
    "artist": rf"(?s){_BRACKETED_CREDIT_PATTERN}|\s(?:feat\.?|ft\.?|featuring){_UP_TO_NEXT_PART_PATTERN}",
    "title": rf"(?s){_BRACKETED_CREDIT_PATTERN}|\s(?:feat\.|ft\.|featuring){_UP_TO_NEXT_PART_PATTERN}",
}

# Log odds that an edit is a typo rather than a different word. First letters are rarely mistyped.
_TYPO_LOG_ODDS = {
    "moved": 1.0,
    "added_or_dropped": -1.0,
    "replaced": -1.5,
    "initial": -8.0,
}

_HASH_BASE = 6364136223846793005


def song_identities(events: DataFrame, min_evidence: float = 0.0) -> DataFrame:
    """Return each spelling with its `song_id`, canonical (most played) spelling and play counts.

    A key is corrected if the log odds of a typo exceed `min_evidence`. The odds rise with the
    likelihood of the edit type, the length of the name, and the other key's relative play and
    station counts. They fall if stations repeatedly play both keys, which suggests distinct songs.

    `match` describes how a spelling relates to the canonical one: 'canonical', 'same_key' or
    'typo'. Spellings with a blank artist or title do not identify a song and are excluded.
    """
    station_counts = materialize(
        events.where(all_not_null(*SONG_KEY)).groupBy(*RADIO_SONG_KEY).count()
    )
    spellings = materialize(
        station_counts.groupBy(*SONG_KEY)
        .agg(F.sum("count").alias("plays"))
        .withColumn("key", F.struct(_name_key("artist"), _name_key("title")))
    ).where((F.col("key.artist") != "") & (F.col("key.title") != ""))
    spellings = spellings.withColumn("node", F.sha2(F.to_json("key"), 256))
    key_plays = materialize(
        station_counts.join(spellings, list(SONG_KEY))
        .groupBy("node", "key", "radio")
        .agg(F.sum("count").alias("plays"))
    )

    corrections = _with_evidence(_find_typo_candidates(key_plays), key_plays).where(
        F.col("evidence") > min_evidence
    )
    best_match = F.max(F.struct("evidence", "dst"))["dst"].alias("dst")
    resolved = with_roots(spellings, corrections.groupBy("src").agg(best_match))
    most_played = F.min(F.struct(-F.col("plays"), *SONG_KEY, "node")).alias("best")
    songs = resolved.groupBy("root").agg(
        most_played, F.sum("plays").alias("song_plays")
    )
    is_canonical = (F.col("artist") == F.col("best.artist")) & (
        F.col("title") == F.col("best.title")
    )
    match_type = (
        F.when(is_canonical, "canonical")
        .when(F.col("node") == F.col("best.node"), "same_key")
        .otherwise("typo")
    )
    return skew_safe_join(resolved, songs, ["root"]).select(
        *SONG_KEY,
        F.col("best.node").alias("song_id"),
        F.col("best.artist").alias("canonical_artist"),
        F.col("best.title").alias("canonical_title"),
        match_type.alias("match"),
        "plays",
        "song_plays",
    )


def _normalize_unicode(names: pd.Series) -> pd.Series:
    return names.map(lambda name: unicodedata.normalize("NFKD", name).casefold())


def _name_key(column: str) -> Column:
    normalized = F.pandas_udf(_normalize_unicode, TEXT)(column)
    without_version = F.regexp_replace(normalized, _VERSION_TAG_PATTERN, " ")
    without_credits = F.regexp_replace(
        without_version, _GUEST_CREDIT_PATTERNS[column], " "
    )
    without_accents = F.regexp_replace(without_credits, r"(?<=[a-z])\p{M}+|['’]", "")
    alphanumeric = F.trim(
        F.regexp_replace(without_accents, r"[^\p{L}\p{M}\p{N}]+", " ")
    )
    # Keep symbols and version tags if stripping them would leave an empty key.
    fallback = F.trim(F.regexp_replace(normalized, r"\s+", " "))
    return F.coalesce(F.nullif(alphanumeric, F.lit("")), fallback).alias(column)


def _find_typo_candidates(key_plays: DataFrame) -> DataFrame:
    """Pair each key (`own`) with the most played key (`leader`) of each shared deletion variant."""
    keys = materialize(
        key_plays.groupBy("node", "key").agg(
            F.sum("plays").alias("plays"), F.count("*").alias("radios")
        )
    )
    variants = materialize(
        _generate_deletion_variants(keys, "title", "artist")
        .union(_generate_deletion_variants(keys, "artist", "title"))
        .select("shape", "plays", "node")
    )
    top_keys = variants.groupBy("shape").agg(
        F.max(F.struct("plays", "node")).alias("leader"), F.count("*").alias("keys")
    )
    pairs = (
        skew_safe_join(variants, top_keys.where(F.col("keys") > 1), ["shape"])
        .where(F.col("leader.plays") > F.col("plays"))
        .select(F.col("node").alias("src"), F.col("leader.node").alias("dst"))
        .distinct()
    )
    key_stats = keys.select("node", F.struct("key", "plays", "radios"))
    candidates = pairs.join(key_stats.toDF("src", "own"), "src").join(
        key_stats.toDF("dst", "leader"), "dst"
    )
    return materialize(candidates)


def _with_evidence(candidates: DataFrame, key_plays: DataFrame) -> DataFrame:
    src_plays = key_plays.select(F.col("node").alias("src"), "radio", "plays")
    dst_stations = key_plays.select(F.col("node").alias("dst"), "radio")
    shared_station_repeats = (
        candidates.select("src", "dst")
        .join(src_plays, "src")
        .join(dst_stations, ["dst", "radio"], "semi")
        .groupBy("src", "dst")
        .agg(F.sum(F.col("plays") - 1).alias("repeats"))
    )
    src, dst = F.col("own"), F.col("leader")
    keys = src["key"], dst["key"]
    title_differs = keys[0]["title"] != keys[1]["title"]
    names = (
        F.when(title_differs, key["title"]).otherwise(key["artist"]) for key in keys
    )
    typo_score = F.pandas_udf(
        lambda typed, meant: typed.combine(meant, _typo_log_odds), DOUBLE
    )(*names)
    popularity_score = (
        F.log(dst["plays"] / src["plays"] * dst["radios"] / src["radios"]) / 2
    )
    repeat_penalty = 4 * F.coalesce("repeats", F.lit(0)) / src["plays"]
    joined = candidates.join(shared_station_repeats, ["src", "dst"], "left")
    return joined.select(
        "src", "dst", (typo_score + popularity_score - repeat_penalty).alias("evidence")
    )


def _typo_log_odds(typed: str, meant: str) -> float:
    """Return the log odds of a typo based on the two spellings alone.

    Short names score lower because they are more often similar by chance.
    """
    prefix_len = len(commonprefix([typed, meant]))
    suffix_len = len(commonprefix([typed[prefix_len:][::-1], meant[prefix_len:][::-1]]))
    typed_diff = typed[prefix_len : len(typed) - suffix_len]
    meant_diff = meant[prefix_len : len(meant) - suffix_len]
    if sorted(typed_diff) == sorted(meant_diff):
        edit_type = "moved"
    elif len(typed_diff) > 1 or len(meant_diff) > 1:
        return -math.inf
    elif prefix_len == 0 or meant[prefix_len - 1] == " ":
        edit_type = "initial"
    else:
        edit_type = "replaced" if typed_diff and meant_diff else "added_or_dropped"
    return _TYPO_LOG_ODDS[edit_type] + math.log(min(len(typed), len(meant), 16) / 8)


def _generate_deletion_variants(
    keys: DataFrame, varied_field: str, fixed_field: str
) -> DataFrame:
    """Generate all variants of each key with at most one character deleted from `varied_field`.

    `shape` is the blocking key: two keys share one if they differ by an inserted, deleted, replaced
    or moved character. It includes the digits, because "Part 1" is not a misspelling of "Part 2".
    """
    name = F.col("key")[varied_field]
    context = F.xxhash64(
        F.lit(varied_field),
        F.col("key")[fixed_field],
        F.regexp_replace(name, r"\P{N}+", ""),
    )
    hash_deletions_udf = F.pandas_udf(
        lambda names: names.map(_hash_deletions), ArrayType(LONG)
    )
    return (
        keys.withColumn("context", context)
        .withColumn("remainder", F.explode(hash_deletions_udf(name)))
        .withColumn("shape", F.struct("context", "remainder"))
    )


def _hash_deletions(name: str) -> np.ndarray:
    """Compute polynomial hashes of each single-character deletion and of `name`, in linear time."""
    code_points = np.fromiter(map(ord, name), dtype=np.int64)
    powers = np.cumprod(np.full(len(code_points), _HASH_BASE, dtype=np.int64))
    prefix_hashes = np.cumsum(code_points * powers)
    suffix_hashes = np.cumsum((code_points[1:] * powers[:-1])[::-1])[::-1]
    return np.concatenate([[0], prefix_hashes]) + np.concatenate(
        [suffix_hashes, [0, 0]]
    )
