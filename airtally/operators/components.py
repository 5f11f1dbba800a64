"""Connected components by randomised contraction.

Each iteration merges every node into the node of lowest random priority that it is known to be
connected to. This removes at least a quarter of the nodes in expectation, so the iteration count
is logarithmic regardless of path length (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). Each task also resolves components among its local edges, much like
a map-side combine, which eliminates most of the final iterations.
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.folders import drop_materialized, materialize, materialize_with_metrics
from airtally.operators.keyed import skew_safe_join
from airtally.records import build_schema
from airtally.session import register_module_by_value

register_module_by_value(__name__)

# Number of Arrow batches a task holds in memory at once (one million edges by default).
_BATCHES_PER_CHUNK = 100


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's `component`, identified by its smallest node, and `component_size`.

    `nodes` has one row per `node`. `edges` holds undirected edges between `src` and `dst`.
    """
    labelled = with_roots(nodes, edges)
    components = labelled.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return skew_safe_join(labelled, components, ["root"]).drop("root")


def with_roots(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = 250_000
) -> DataFrame:
    """Add `root`, an arbitrary representative node shared by all nodes of a component."""
    root_mappings = []
    remaining, edge_metrics = materialize_with_metrics(
        edges.select("src", "dst"), edges=F.count("*")
    )
    for iteration in count():
        # Coalesce as the edge count shrinks, so that fewer paths are split across partitions.
        coalesced = remaining.coalesce(edge_metrics["edges"] // edges_per_task + 1)
        merge_targets, merge_metrics = materialize_with_metrics(
            _find_merge_targets(coalesced, iteration), disputed=F.count_if("disputed")
        )
        root_mappings.append(merge_targets.select("node", "root"))
        if not merge_metrics["disputed"]:
            break
        previous_edges = remaining
        contracted = _contract_edges(remaining, root_mappings[-1])
        remaining, edge_metrics = materialize_with_metrics(
            contracted, edges=F.count("*")
        )
        drop_materialized(previous_edges)
    drop_materialized(remaining)

    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        roots = materialize(_replace_with_roots(mapping, "root", roots))
    return _replace_with_roots(nodes.withColumn("root", F.col("node")), "root", roots)


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Find the `root` to merge each node into, setting `disputed` if the proposed roots conflict.

    With no conflicts, both endpoints of every edge share a root and the algorithm has converged.
    """
    node_type = edges.schema["src"].dataType
    prioritised = edges.withColumns(
        {
            f"{endpoint}_priority": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in ("src", "dst")
        }
    )
    proposals = prioritised.mapInArrow(
        _propose_roots, build_schema(node=node_type, root=node_type)
    )
    sort_key = F.struct(F.xxhash64(F.lit(seed), "root"), "root")
    return proposals.groupBy("node").agg(
        F.min(sort_key)["root"].alias("root"),
        (F.min("root") != F.max("root")).alias("disputed"),
    )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    relabelled = _replace_with_roots(
        _replace_with_roots(edges, "src", roots), "dst", roots
    ).filter(F.col("src") != F.col("dst"))
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    return relabelled.select(*endpoints).distinct()


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their roots, leaving unmatched nodes unchanged."""
    joined = skew_safe_join(
        df, roots.select("node", "root").toDF(column, "_root"), [column], "left"
    )
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_root")


def _propose_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        endpoints = pa.concat_arrays(
            edges["src"].chunks + edges["dst"].chunks
        ).dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        priority = np.empty(len(endpoints.dictionary), dtype=np.int64)
        priority[node_indices] = np.concatenate(
            [edges["src_priority"], edges["dst_priority"]]
        )
        priority_order = np.argsort(priority)
        src, dst = np.argsort(priority_order)[node_indices].reshape(2, -1)
        nodes = endpoints.dictionary.take(priority_order)
        roots = nodes.take(_min_component_labels(src, dst, len(nodes)))
        yield pa.record_batch([nodes, roots], names=["node", "root"])


def _min_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node in `range(num_nodes)` with the smallest node index in its component."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        src_labels, dst_labels = labels[src], labels[dst]
        np.minimum.at(
            labels,
            np.maximum(src_labels, dst_labels),
            np.minimum(src_labels, dst_labels),
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
