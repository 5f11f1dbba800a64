"""Weighted PageRank.

Scores propagate in two steps: from nodes to relays (virtual nodes), then from relays to nodes. A
node's explicit outgoing edges share one relay. Other relays represent many-to-many edges without
enumerating their pairs: bundles and teleportation. Each iteration is two joins and two aggregations
with no action in between, so several iterations run as one query and reuse the graph's shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.folders import drop_materialized, materialize, materialize_with_metrics
from airtally.operators.keyed import skew_safe_join
from airtally.session import use_default_settings

_ITERATIONS_PER_QUERY = 5

# The score table is small relative to the edges it fans out over, so its size understates the work.
_SCORE_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"
}


@dataclass(frozen=True)
class Graph:
    """A directed graph of `edges` (`src`, `dst`, `weight`) and edge bundles.

    `bundles` has the columns `bundle`, `node` and `sends`. A bundle represents an edge of weight
    1 from each of its nodes where `sends` is true to each where it is false.
    """

    edges: DataFrame
    bundles: DataFrame

    def without_loops(self) -> Graph:
        """Remove self-loops; those within bundles are cancelled by negative-weight edges."""
        edges = self.edges.filter(F.col("src") != F.col("dst"))
        loops = (
            self.bundles.groupBy("bundle", "node").count().filter(F.col("count") == 2)
        )
        return Graph(
            edges.union(_select_edges(loops, "node", "node", F.lit(-1))), self.bundles
        )

    def through_relays(self) -> tuple[DataFrame, DataFrame]:
        """Return the graph as node-to-relay edges and relay-to-node edges."""
        node_relay = F.concat(F.lit("node "), "src")
        unit_weight = F.lit(1)
        to_relay = _select_edges(self.edges, "src", node_relay, unit_weight).distinct()
        from_relay = _select_edges(self.edges, node_relay, "dst", "weight")
        bundle_relay = F.concat(F.lit("bundle "), "bundle")
        is_source = F.col("sends")
        return (
            to_relay.union(
                _select_edges(
                    self.bundles.filter(is_source), "node", bundle_relay, unit_weight
                )
            ),
            from_relay.union(
                _select_edges(
                    self.bundles.filter(~is_source), bundle_relay, "node", unit_weight
                )
            ),
        )


def page_rank(
    nodes: DataFrame, graph: Graph, iterations: int, damping: float
) -> DataFrame:
    """Return each `node` with its `score` after a fixed number of iterations and total `weight_in`.

    Scores start uniform and sum to 1. Dangling nodes distribute their score evenly to all nodes.
    The graph is scanned several times, so its tables should be materialized.
    """
    to_relay, from_relay = graph.through_relays()
    degrees, metrics = materialize_with_metrics(
        _compute_weighted_degrees(nodes, to_relay, from_relay), nodes=F.count("*")
    )
    num_nodes = max(metrics["nodes"], 1)
    has_outgoing = F.col("weight_out") > 0

    teleport_relay = F.lit("anywhere")
    teleport_prob = F.when(has_outgoing, 1 - damping).otherwise(1.0)
    non_dangling = to_relay.join(
        degrees.filter(has_outgoing), F.col("src") == F.col("node")
    )
    to_relay = materialize(
        _select_edges(non_dangling, "src", "dst", damping / F.col("weight_out")).union(
            _select_edges(degrees, "node", teleport_relay, teleport_prob)
        )
    )
    from_relay = materialize(
        from_relay.union(
            _select_edges(degrees, teleport_relay, "node", F.lit(1 / num_nodes))
        )
    )

    scores = checkpoint = degrees.select("node", F.lit(1 / num_nodes).alias("amount"))
    with use_default_settings(nodes.sparkSession, _SCORE_PARTITION_SETTINGS):
        for iteration in range(1, iterations + 1):
            scores = _propagate(_propagate(scores, to_relay), from_relay)
            if iteration % _ITERATIONS_PER_QUERY == 0:
                scores = materialize(scores)
                drop_materialized(checkpoint)
                checkpoint = scores
    return scores.toDF("node", "score").join(degrees.drop("weight_out"), "node")


def _select_edges(
    df: DataFrame, src: Column | str, dst: Column | str, weight: Column | str
) -> DataFrame:
    return df.select(src, dst, weight).toDF("src", "dst", "weight")


def _propagate(amounts: DataFrame, edges: DataFrame) -> DataFrame:
    """Multiply each source node's `amount` by the edge weight and sum per destination node."""
    return (
        skew_safe_join(edges, amounts.toDF("src", "amount"), ["src"])
        .groupBy(F.col("dst").alias("node"))
        .agg(F.sum(F.col("amount") * F.col("weight")).alias("amount"))
    )


def _compute_weighted_degrees(
    nodes: DataFrame, to_relay: DataFrame, from_relay: DataFrame
) -> DataFrame:
    """Compute `weight_in` and `weight_out` by propagating 1 from every node in both directions."""
    in_degrees = _propagate(to_relay.groupBy("dst").sum("weight"), from_relay)
    out_degrees = _propagate(
        from_relay.groupBy("src").sum("weight"),
        _select_edges(to_relay, "dst", "src", "weight"),
    )
    return (
        nodes.join(in_degrees.toDF("node", "weight_in"), "node", "left")
        .join(out_degrees.toDF("node", "weight_out"), "node", "left")
        .fillna(0, ["weight_in", "weight_out"])
    )
