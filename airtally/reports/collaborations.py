"""The collaboration graph of artists who are credited together."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.folders import materialize
from airtally.functions.text import credited_names
from airtally.operators.components import connected_components
from airtally.operators.paths import hops_from


def find_collaboration_groups(events: DataFrame) -> DataFrame:
    """Assign each credited name to its connected component in the collaboration graph."""
    # Linking each name to one member of its line-up gives the same components as linking all pairs.
    edges = materialize(_explode_credits(events, F.array_min).toDF("src", "dst"))
    nodes = edges.select(F.col("dst").alias("node")).distinct()
    return connected_components(nodes, edges).toDF(
        "credited_name", "group_label", "group_size"
    )


def hops(events: DataFrame, artist: str) -> DataFrame:
    """Return the hop count and predecessor of each name linked to `artist` by shared credits."""
    memberships = _explode_credits(
        events, lambda names: F.unhex(F.sha2(F.to_json(F.sort_array(names)), 256))
    )
    paths = hops_from(memberships.toDF("group", "node"), artist)
    return paths.toDF("credited_name", "hops", "via_name")


def _explode_credits(
    events: DataFrame, label_fn: Callable[[Column], Column]
) -> DataFrame:
    """Label each distinct line-up with `label_fn(names)` and explode it to one row per name."""
    line_ups = events.select("artist", "all_artists").distinct()
    labelled_line_ups = line_ups.withColumn("line_up", label_fn(credited_names()))
    return labelled_line_ups.select("line_up", F.explode(credited_names()))
