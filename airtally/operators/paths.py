"""Shortest paths in a graph where nodes are adjacent if they belong to the same group.

Each iteration hashes the groups into partitions of bounded size. A task runs a breadth-first search
within its partition, starting from all known distances, and the shortest proposed path to each node
is kept. Each iteration therefore advances at least one hop. Finished groups are dropped, so the
rest fit in fewer and fewer partitions, and long chains advance by many hops per iteration.
"""

from collections import defaultdict
from heapq import heappop, heappush
from itertools import count
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.folders import materialize_with_metrics
from airtally.operators.components import with_roots
from airtally.operators.keyed import skew_safe_join
from airtally.session import register_module_by_value

register_module_by_value(__name__)

# Most searches converge sooner. For the rest, pruning unreachable components is worth the cost.
_PRUNE_AFTER_PASSES = 6


def hops_from(
    members: DataFrame, source: str, partition_size: int = 200_000
) -> DataFrame:
    """Find shortest paths from `source` over the (`group`, `node`) pairs in `members`.

    Returns each reachable `node` with its minimum `hops` and its predecessor `via`, the smallest
    adjacent node that is one hop closer. Cost is linear in group size rather than quadratic. Each
    task processes whole groups totalling about `partition_size` members.
    """
    initial_hops = F.when(F.col("node") == source, 0).alias("hops")
    remaining, num_remaining = _stored(members.select("group", "node", initial_hops))
    null_via = F.lit(None).cast("string").alias("via")
    reached = (
        remaining.filter(F.col("hops") == 0).select("node", "hops", null_via).distinct()
    )
    for iteration in count(1):
        if not num_remaining:
            return reached
        partition_id = F.pmod(
            F.xxhash64(F.lit(iteration), "group"),
            F.lit(ceil(num_remaining / partition_size)),
        )
        partitions = remaining.withColumn("part", partition_id).groupBy("part")
        proposals = partitions.applyInArrow(
            _search_partition, "node string, hops int, via string"
        )
        reached, min_changed_hops = _merged(reached, proposals)
        if min_changed_hops is None or num_remaining <= partition_size:
            return reached
        remaining = _drop_finished_groups(remaining, reached, min_changed_hops)
        if iteration == _PRUNE_AFTER_PASSES:
            remaining = _filter_reachable(_stored(remaining)[0])
        remaining, num_remaining = _stored(remaining)


def _stored(members: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_with_metrics(members, rows=F.count("*"))
    return materialized, metrics["rows"]


def _merged(reached: DataFrame, proposals: DataFrame) -> tuple[DataFrame, int | None]:
    """Return the shortest known path to each node and the minimum updated distance, if any."""
    candidates = reached.withColumn("old", F.col("hops")).unionByName(
        proposals, allowMissingColumns=True
    )
    shortest = candidates.groupBy("node").agg(
        F.min(F.struct("hops", "via")).alias("best"), F.min("old").alias("old")
    )
    changed_hops = F.when(
        ~F.col("best.hops").eqNullSafe(F.col("old")), F.col("best.hops")
    )
    materialized, metrics = materialize_with_metrics(
        shortest, nearest=F.min(changed_hops)
    )
    return materialized.select("node", "best.*"), metrics["nearest"]


def _drop_finished_groups(
    members: DataFrame, reached: DataFrame, min_changed_hops: int
) -> DataFrame:
    """Drop groups with a node closer than `min_changed_hops`, as they cannot improve any path."""
    distances = members.drop("hops").join(reached.drop("via"), "node", "left")
    finished_groups = (
        distances.filter(F.col("hops") < min_changed_hops).select("group").distinct()
    )
    return skew_safe_join(distances, finished_groups, ["group"], "anti")


def _filter_reachable(members: DataFrame) -> DataFrame:
    representatives = members.groupBy("group").agg(F.min("node").alias("dst"))
    edges = skew_safe_join(members, representatives, ["group"]).select(
        F.col("node").alias("src"), "dst"
    )
    labelled = with_roots(members, edges)
    reached_roots = labelled.filter(F.col("hops").isNotNull()).select("root").distinct()
    return skew_safe_join(labelled, reached_roots, ["root"], "semi").drop("root")


def _search_partition(part: pa.Table) -> pa.Table:
    """Run BFS in (hops, node) order, so the first node visited in a group is its best `via`."""
    groups_by_node = defaultdict(list)
    nodes_by_group = defaultdict(list)
    seeds = set()
    for group, node, hops in zip(
        *(part[name].to_pylist() for name in ("group", "node", "hops"))
    ):
        groups_by_node[node].append(group)
        nodes_by_group[group].append(node)
        if hops is not None:
            seeds.add((hops, node))
    queue, discovered = sorted(seeds), {}
    while queue:
        hops, via = heappop(queue)
        for node in (
            n
            for group in groups_by_node.pop(via, ())
            for n in nodes_by_group.pop(group, ())
        ):
            if node in groups_by_node and node not in discovered:
                discovered[node] = {"node": node, "hops": hops + 1, "via": via}
                heappush(queue, (hops + 1, node))
    schema = pa.schema({"node": pa.string(), "hops": pa.int32(), "via": pa.string()})
    return pa.Table.from_pylist(list(discovered.values()), schema)
