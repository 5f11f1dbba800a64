"""Exact substring deduplication using longest previous factors (LPF) in a partitioned suffix array.

A suffix starts a duplicate window if its LPF is at least the window length. A single suffix array
would be many times the size of the corpus. However, suffixes that start with the same window share
an anchor (see `fragments`), so the array can be partitioned by anchor into buckets that are sorted
independently. Anchors that occur only once are skipped.

Two kinds of skew are handled. Among identical fragments, only the first and last are sorted; the
interior ones are duplicates just like the last. For a hot anchor with too many distinct fragments,
such as short boilerplate, the fragments are split again using longer anchors. The longest anchor
is the full window, at which point all fragments that share an anchor are identical.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.folders import drop_materialized
from airtally.llm.arrays import RaggedArray, concat_ranges, find_true_runs
from airtally.llm.documents import document_key, to_utf8_bytes
from airtally.llm.fragments import FRAGMENTS_TYPE, cut_into_fragments
from airtally.llm.previous_factors import longest_previous_factors
from airtally.llm.scratch import save, save_with_metrics
from airtally.llm.tasks import apply_in_slices
from airtally.operators.keyed import skew_safe_join
from airtally.session import get_shuffle_partitions

_RUN_COLUMNS = ("doc", "start", "windows")


def drop_repeated_passages(
    docs: DataFrame,
    window: int = 200,
    keep_first: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_suffixes: int = 50_000,
) -> DataFrame:
    """Remove duplicate substrings and return each row's id, `n_bytes`, `spans` and `kept_bytes`.

    A UTF-8 byte is removed if it lies in a `window`-byte sequence that also starts earlier, either
    in the same document (overlaps included) or in one with a smaller id. If `keep_first` is false,
    the first occurrence is removed too. `spans` are the maximal removed ranges `[start, end)` and
    may split multi-byte characters. Each task sorts about `bucket_suffixes` suffixes at a time.

    Null text is treated as empty, and text shorter than the window is unchanged. Null ids sort
    first. Duplicate rows count as one document and get the same result. Other columns are ignored,
    text length is unrestricted, and empty input returns no rows.
    """
    texts = docs.select(
        document_key(id_col, text_col), to_utf8_bytes(text_col).alias("text")
    )
    passages = texts.withColumn("start", F.lit(0))
    all_runs = None
    for anchor_bytes in sorted({ceil(window / 5), ceil(window * 4 / 5), window}):
        fragments = _find_repeated_anchor_fragments(passages, window, anchor_bytes)
        interior_duplicates, boundary_fragments = _split_interior_duplicates(fragments)
        max_suffixes = bucket_suffixes if anchor_bytes < window else float("inf")
        text_fragments, metrics = save_with_metrics(
            _with_text(
                _flag_skewed_anchors(boundary_fragments, max_suffixes), passages, window
            ),
            suffixes=F.sum("windows"),
            crowded=F.count_if("crowded"),
        )
        num_buckets = max(
            ceil((metrics["suffixes"] or 0) / bucket_suffixes),
            4 * get_shuffle_partitions(docs),
        )
        runs = _search_buckets(
            text_fragments.filter(~F.col("crowded")), num_buckets, window, keep_first
        )
        runs = save(runs).union(interior_duplicates.select(*_RUN_COLUMNS))
        all_runs = runs if all_runs is None else all_runs.union(runs)
        passages = save(text_fragments.filter("crowded").select("doc", "text", "start"))
        drop_materialized(text_fragments)
        if not metrics["crowded"]:
            break
    return _remove_spans(
        texts.join(save(_byte_spans(all_runs, window)), "doc", "left"), id_col
    )


def _find_repeated_anchor_fragments(
    passages: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return fragments with a non-unique anchor. `origin` is their passage's start offset."""
    fragment_fn = partial(cut_into_fragments, window=window, anchor_bytes=anchor_bytes)
    exploded = F.inline(apply_in_slices(fragment_fn, F.col("text"), FRAGMENTS_TYPE))
    fragments = passages.select("doc", F.col("start").alias("origin"), exploded)
    fragments = save(fragments.withColumn("start", F.col("origin") + F.col("start")))
    repeated_anchors = (
        fragments.groupBy("anchor").count().filter(F.col("count") > 1).select("anchor")
    )
    candidates = save(fragments.join(save(repeated_anchors), "anchor", "semi"))
    drop_materialized(fragments)
    return candidates


def _split_interior_duplicates(fragments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split groups of identical fragments into interior duplicates and first/last occurrences."""
    content_keys = ["anchor", "digest", "windows"]
    position = F.struct("doc", "start", "origin")
    bounds = F.array_distinct(F.array(F.min(position), F.max(position)))
    groups = save(
        fragments.groupBy(*content_keys).agg(
            bounds.alias("outer"), F.count("*").alias("rows")
        )
    )
    frequent = fragments.join(groups.filter(F.col("rows") > 2), content_keys)
    return (
        frequent.filter(~F.array_contains("outer", position)),
        groups.select("anchor", "windows", F.inline("outer")),
    )


def _flag_skewed_anchors(fragments: DataFrame, max_suffixes: float) -> DataFrame:
    skew_flags = fragments.groupBy("anchor").agg(
        (F.sum("windows") > max_suffixes).alias("crowded")
    )
    return skew_safe_join(
        fragments, skew_flags.filter("crowded"), ["anchor"], "left"
    ).fillna({"crowded": False})


def _with_text(fragments: DataFrame, passages: DataFrame, window: int) -> DataFrame:
    """Add each fragment's `text`, grouping fragments into one row per passage before the join."""
    fragment_struct = F.struct("anchor", "start", "windows", "crowded")
    grouped = fragments.groupBy("doc", "origin").agg(
        F.collect_list(fragment_struct).alias("wanted")
    )

    def with_text(fragment: Column) -> Column:
        offset = fragment["start"] - F.col("origin")
        length = fragment["windows"] + window - 1
        return fragment.withField("text", F.substr("text", offset + 1, length))

    joined = passages.withColumnRenamed("start", "origin").join(
        save(grouped), ["doc", "origin"]
    )
    deduplicated = joined.dropDuplicates(["doc", "origin"])
    return deduplicated.select("doc", F.inline(F.transform("wanted", with_text)))


def _search_buckets(
    fragments: DataFrame, num_buckets: int, window: int, keep_first: bool
) -> DataFrame:
    """Bucket fragments by anchor hash and return the runs of duplicate windows to remove."""
    bucket_id = F.pmod(F.xxhash64("anchor"), F.lit(num_buckets)).alias("bucket")
    grouped = fragments.select(bucket_id, *_RUN_COLUMNS, "text").groupBy("bucket")
    schema = fragments.select(*_RUN_COLUMNS).schema
    return grouped.applyInArrow(
        lambda bucket: _find_repeated_runs(bucket, window, keep_first), schema
    )


def _find_repeated_runs(bucket: pa.Table, window: int, keep_first: bool) -> pa.Table:
    corpus_order = [(name, "ascending") for name in ("doc.id", "doc.variant", "start")]
    bucket = bucket.take(
        pc.sort_indices(
            bucket.flatten(), sort_keys=corpus_order, null_placement="at_start"
        )
    )
    texts = RaggedArray.from_arrow(bucket["text"])
    window_counts = bucket["windows"].to_numpy()
    suffixes = RaggedArray.from_lengths(
        concat_ranges(texts.offsets[:-1], window_counts), window_counts
    )
    depth = 32 * (window // 32 + 1)
    factor_lengths, sources = longest_previous_factors(
        texts.values, suffixes.values, window, depth
    )
    is_duplicate = factor_lengths >= window
    if not keep_first:
        # A window's second occurrence always has the first as its source, so this marks the first.
        is_duplicate[sources[is_duplicate]] = True
    run_starts, run_lengths = find_true_runs(is_duplicate, suffixes.offsets)
    row_indices = np.searchsorted(suffixes.offsets, run_starts, "right") - 1
    byte_offsets = (
        bucket["start"].to_numpy()[row_indices]
        + run_starts
        - suffixes.offsets[row_indices]
    )
    columns = [
        bucket["doc"].take(row_indices),
        byte_offsets.astype(np.int32),
        run_lengths.astype(np.int32),
    ]
    return pa.table(columns, names=_RUN_COLUMNS)


def _byte_spans(runs: DataFrame, window: int) -> DataFrame:
    """Merge overlapping or adjacent runs into byte spans, as `starts` and `ends` per `doc`."""
    end = F.col("start") + F.col("windows") + window - 1
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", end.alias("end"))))

    def has_gap_after(index: Column) -> Column:
        has_gap = F.get("covered", index + 1)["start"] > F.get("covered", index)["end"]
        return F.coalesce(has_gap, F.lit(True))

    spans_by_doc = runs.groupBy("doc").agg(sorted_spans.alias("covered"))
    return spans_by_doc.select(
        "doc",
        F.filter("covered", lambda _, index: has_gap_after(index - 1))["start"].alias(
            "starts"
        ),
        F.filter("covered", lambda _, index: has_gap_after(index))["end"].alias("ends"),
    )


def _remove_spans(texts: DataFrame, id_col: str) -> DataFrame:
    starts, ends = (F.coalesce(name, F.array()) for name in ("starts", "ends"))
    num_bytes = F.octet_length("text")
    retained_segments = F.zip_with(
        F.array_prepend(ends, 0),
        F.array_append(starts, num_bytes),
        lambda start, end: F.substr("text", start + 1, end - start).cast("string"),
    )
    spans = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return texts.select(
        F.col("doc.id").alias(id_col),
        num_bytes.cast("bigint").alias("n_bytes"),
        spans.alias("spans"),
        F.array_join(retained_segments, "").cast("binary").alias("kept_bytes"),
    )
