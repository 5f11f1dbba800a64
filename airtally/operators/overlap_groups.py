"""Exact connected components of sets linked by large overlaps.

Computing the overlap of every pair of sets that share an element is quadratic in the group size.
Only group membership is needed, so edges between sets already known to be in the same group can
be skipped. The search has two steps:

1. Compare each set only with the largest set containing each of its elements. This is linear and
   finds enough edges to connect most groups.
2. Find the remaining edges among sets that still share enough elements with other groups.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.folders import materialize, materialize_with_metrics
from airtally.operators.components import connected_components, with_roots
from airtally.operators.keyed import skew_safe_join


def overlap_groups(
    members: DataFrame, min_overlap: int, min_ratio: Fraction
) -> DataFrame:
    """Return each `node` in `members` with its set `size`, `component` and `component_size`.

    `members` contains (`node`, `element`) pairs. Two nodes are linked if they share at least
    `min_overlap` elements and the overlap covers at least `min_ratio` of the smaller set.
    """
    members = materialize(members.select("node", "element").distinct())
    min_overlap_by_ratio = F.ceil(
        F.col("size") * min_ratio.numerator / min_ratio.denominator
    )
    nodes = materialize(
        members.groupBy("node")
        .agg(F.count("*").alias("size"))
        .withColumn("needed", F.greatest(min_overlap_by_ratio, F.lit(min_overlap)))
    )
    shared = materialize(_find_shared_elements(members.join(nodes, "node")))
    edges = materialize(_link_to_largest_sets(shared))

    labelled = shared.join(materialize(with_roots(nodes.select("node"), edges)), "node")
    cross_group, metrics = materialize_with_metrics(
        _filter_cross_group_elements(labelled), rows=F.count("*")
    )
    if metrics["rows"]:
        edges = edges.union(_find_remaining_links(cross_group))
    return connected_components(nodes.drop("needed"), edges)


def _find_shared_elements(members: DataFrame) -> DataFrame:
    """Keep rows whose element is in multiple sets, adding the set count and the `largest` set."""
    element_stats = members.groupBy("element").agg(
        F.count("*").alias("holders"),
        F.max(F.struct("size", "node"))["node"].alias("largest"),
    )
    return skew_safe_join(
        members, element_stats.filter(F.col("holders") > 1), ["element"]
    )


def _link_to_largest_sets(shared: DataFrame) -> DataFrame:
    overlaps = shared.filter(F.col("node") != F.col("largest")).groupBy(
        "node", "needed", "largest"
    )
    matches = overlaps.count().filter(F.col("count") >= F.col("needed"))
    return matches.select(F.col("node").alias("src"), F.col("largest").alias("dst"))


def _filter_cross_group_elements(shared: DataFrame) -> DataFrame:
    element_flags = shared.groupBy("element").agg(
        (F.min("root") != F.max("root")).alias("mixed")
    )
    return skew_safe_join(
        shared, element_flags.filter("mixed"), ["element"], "semi"
    ).drop("size", "largest")


def _find_remaining_links(cross_group: DataFrame) -> DataFrame:
    """Find edges from each node to nodes in other groups that share at least `needed` elements.

    Uses prefix filtering: candidate generation skips a node's most frequent elements, up to half
    of its required overlap. A true match must make up the rest from the other elements, so the
    frequent elements are checked only for candidates that do.
    """
    probes = skew_safe_join(
        cross_group, _build_search_plan(cross_group), ["node", "holders"]
    )
    pair_cols = ["node", "other", "needed"]
    other_members = cross_group.select("element", "root", "node").toDF(
        "element", "other_root", "other"
    )
    other_groups = other_members.select("element", "other_root").distinct()
    candidates = materialize(
        skew_safe_join(probes.filter(~F.col("crowded")), other_groups, ["element"])
        .filter(F.col("root") != F.col("other_root"))
        .join(other_members, ["element", "other_root"])
        .groupBy(*pair_cols, "skipped")
        .count()
        .filter(F.col("count") + F.col("skipped") >= F.col("needed"))
        .drop("skipped")
    )
    frequent_overlaps = (
        candidates.join(probes.filter("crowded").select("node", "element"), "node")
        .join(other_members, ["element", "other"], "semi")
        .select(*pair_cols, F.lit(1).alias("count"))
    )
    overlaps = candidates.unionByName(frequent_overlaps).groupBy(*pair_cols)
    matches = overlaps.agg(F.sum("count").alias("count")).filter(
        F.col("count") >= F.col("needed")
    )
    return matches.select(F.col("node").alias("src"), F.col("other").alias("dst"))


def _build_search_plan(cross_group: DataFrame) -> DataFrame:
    """Flag the element frequencies to skip (`crowded`) for each node that could still match."""
    node_window = Window.partitionBy("node")
    frequency_window = node_window.orderBy(F.desc("holders"))
    return (
        cross_group.groupBy("node", "needed", "holders")
        .count()
        .withColumn("available", F.sum("count").over(node_window))
        .withColumn(
            "crowded", 2 * F.sum("count").over(frequency_window) <= F.col("needed")
        )
        .withColumn(
            "skipped",
            F.sum(F.col("count") * F.col("crowded").cast("int")).over(node_window),
        )
        .filter(F.col("available") >= F.col("needed"))
        .select("node", "holders", "crowded", "skipped")
    )
