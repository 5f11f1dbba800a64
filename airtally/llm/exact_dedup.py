"""Exact deduplication using a tree merge of sorted digest runs.

Each task sorts its digests into runs and assigns each run to a node. Node ids are treated as
base-`radix` numbers. In shuffle round `r`, nodes whose ids differ only in digit `r` exchange
partitions of their runs, so each node receives and merges the digests whose digit `r` matches its
own. Each digest follows a binomial reduction tree, and the roots are evenly distributed across
nodes, so the run size per node does not grow.

Each merge aggregates a text's entries into one, holding the minimum rank and the total count, so
even a text with a billion copies takes one entry per run. At every level, matching SHA-256 digests
are verified against a second, independent hash of the text. The texts themselves are not shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count, islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.arrays import RaggedArray
from airtally.llm.documents import (
    document_key,
    select_group_representatives,
    null_to_empty,
)
from airtally.llm.scratch import save_with_metrics
from airtally.session import get_shuffle_partitions

# A fingerprint is the 32-byte SHA-256 digest followed by an 8-byte verification hash.
_ENTRY_DTYPE = np.dtype([("fingerprint", "S40"), ("rank", "<i8"), ("size", "<i8")])
_PARTS_SCHEMA = "node bigint, part binary"
_GROUPS_SCHEMA = "fingerprint binary, best_rank bigint, group_size bigint"
_MAX_RANK = 2**63 - 1
_ROWS_PER_NODE = 500_000
_BATCHES_PER_RUN = 50


def exact_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] | None = None,
    keep_largest: bool = False,
    fan_in: int = 16,
) -> DataFrame:
    """Return the id, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Rows are grouped by their text after applying `normalise`. Each group keeps its smallest integer
    id, or its largest if `keep_largest` is set. Each node merges runs from up to `fan_in` nodes.

    Null texts are treated as empty strings. A null id is kept only if its group has no non-null id.
    Duplicate rows are each counted and get the same result. Other columns are ignored, texts may
    have any length, and empty input returns no rows.
    """
    groups = _assign_duplicate_groups(
        docs, id_col, text_col, normalise, keep_largest, fan_in
    )
    return groups.select(
        F.col("doc.id").alias(id_col), "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] | None = None,
    keep_largest: bool = False,
    fan_in: int = 16,
) -> DataFrame:
    """Return exactly one unmodified row per group, as defined by `exact_duplicate_groups`."""
    groups = _assign_duplicate_groups(
        docs, id_col, text_col, normalise, keep_largest, fan_in
    )
    # Grouping by the join key itself would prevent Spark from splitting skewed join partitions.
    kept_docs = groups.filter("kept").select("doc", F.hex("fingerprint").alias("group"))
    return select_group_representatives(docs, kept_docs, id_col, text_col)


def _assign_duplicate_groups(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    normalise: Callable[[Column], Column] | None,
    keep_largest: bool,
    fan_in: int,
) -> DataFrame:
    def apply_rank_order(value: Column) -> Column:
        """Convert an id to a rank, or a rank back to an id. The lowest rank is kept."""
        return F.bitwise_not(value) if keep_largest else value

    text = normalise(null_to_empty(text_col)) if normalise else null_to_empty(text_col)
    texts = docs.select(document_key(id_col, text_col), text.alias("text"))
    fingerprint = F.unhex(
        F.concat(F.sha2("text", 256), F.lpad(F.hex(F.xxhash64("text")), 16, "0"))
    )
    digests, metrics = save_with_metrics(
        texts.select("doc", fingerprint.alias("fingerprint")), rows=F.count("*")
    )

    doc_id = F.col("doc.id").cast("bigint")
    entries = digests.select(
        "fingerprint",
        F.coalesce(apply_rank_order(doc_id), F.lit(_MAX_RANK)).alias("rank"),
    )
    num_nodes = max(
        get_shuffle_partitions(docs), ceil(metrics["rows"] / _ROWS_PER_NODE)
    )
    duplicates = MergeTree.spanning(num_nodes, fan_in).repeated_entries(entries)

    keep_id = F.coalesce(
        apply_rank_order(F.nullif("best_rank", F.lit(_MAX_RANK))), doc_id
    )
    return digests.join(duplicates, "fingerprint", "left").withColumns(
        {
            "keep_id": keep_id,
            "group_size": F.coalesce("group_size", F.lit(1)),
            "kept": keep_id.eqNullSafe(doc_id),
            "text_sha256": F.lower(F.hex(F.substring("fingerprint", 1, 32))),
        }
    )


@dataclass(frozen=True)
class MergeTree:
    """A tree of `radix ** levels` nodes that shuffle and merge sorted runs in `levels` rounds."""

    radix: int
    levels: int

    @classmethod
    def spanning(cls, min_nodes: int, fan_in: int) -> "MergeTree":
        """Build a tree with at least `min_nodes` nodes, minimising depth first and then radix."""
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        levels = next(height for height in count(1) if fan_in**height >= min_nodes)
        return cls(
            next(radix for radix in count(1) if radix**levels >= min_nodes), levels
        )

    def repeated_entries(self, entries: DataFrame) -> DataFrame:
        """Return `best_rank` and `group_size` for each `fingerprint` that occurs more than once."""
        df = entries.mapInArrow(self._leaves, _PARTS_SCHEMA)
        for level in range(1, self.levels + 1):
            schema = _GROUPS_SCHEMA if level == self.levels else _PARTS_SCHEMA
            df = df.groupBy("node").applyInArrow(self._merger(level), schema)
        return df

    def _leaves(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        while run_batches := list(islice(batches, _BATCHES_PER_RUN)):
            table = pa.Table.from_batches(run_batches)
            entries = np.ones(len(table), _ENTRY_DTYPE)
            entries["fingerprint"] = RaggedArray.from_arrow(
                table["fingerprint"]
            ).values.view("S40")
            entries["rank"] = table["rank"]
            node = int(rng.integers(self.radix**self.levels))
            yield from self._deal(_merged(entries), node, level=0).to_batches()

    def _merger(self, level: int) -> Callable[[pa.Table], pa.Table]:
        def merge(parts: pa.Table) -> pa.Table:
            run = _merged(
                RaggedArray.from_arrow(parts["part"]).values.view(_ENTRY_DTYPE)
            )
            if level < self.levels:
                return self._deal(run, parts["node"][0].as_py(), level)
            run = run[run["size"] > 1]
            fingerprints = RaggedArray(
                run["fingerprint"], np.arange(len(run) + 1)
            ).to_binary()
            return pa.table(
                {
                    "fingerprint": fingerprints,
                    "best_rank": run["rank"],
                    "group_size": run["size"],
                }
            )

        return merge

    def _deal(self, run: np.ndarray, node: int, level: int) -> pa.Table:
        """Partition a node's run among its peers at this level, preserving the sort order."""
        stride = self.radix**level
        digits = run["fingerprint"].astype("S8").view("<u8") // stride % self.radix
        unique_digits = np.unique(digits).tolist()
        first_peer = node - node // stride % self.radix * stride
        return pa.table(
            {
                "node": pa.array(
                    [first_peer + d * stride for d in unique_digits], pa.int64()
                ),
                "part": pa.array(
                    [run[digits == d].tobytes() for d in unique_digits], pa.binary()
                ),
            }
        )


def _merged(entries: np.ndarray) -> np.ndarray:
    """Merge entries into a single sorted run with one entry per fingerprint.

    NumPy's stable sort for byte strings detects and merges presorted runs in its input.
    """
    entries = entries[np.argsort(entries["fingerprint"], kind="stable")]
    fingerprints = entries["fingerprint"]
    group_starts = np.flatnonzero(
        np.concatenate([[True], fingerprints[1:] != fingerprints[:-1]])
    )
    run = entries[group_starts]
    run["rank"] = np.minimum.reduceat(entries["rank"], group_starts)
    run["size"] = np.add.reduceat(entries["size"], group_starts)
    return run
