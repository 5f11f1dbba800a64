"""Graph analysis of segues: transitions from one artist to the next on a station."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.folders import materialize
from airtally.functions.keys import all_not_null
from airtally.functions.times import MINUTE
from airtally.operators.keyed import skew_safe_join
from airtally.operators.page_rank import Graph, page_rank
from airtally.operators.sequences import with_next_within
from airtally.records import AIRING_KEY


def compute_segue_pagerank(
    events: DataFrame,
    max_gap: timedelta = 10 * MINUTE,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each artist's PageRank in the segue graph and number of incoming segues."""
    airings = events.filter(all_not_null(*AIRING_KEY)).select(*AIRING_KEY)
    artists = airings.select(F.col("artist").alias("node")).distinct()
    ranks = page_rank(artists, build_segue_graph(airings, max_gap), iterations, damping)
    return ranks.toDF("artist", "score", "segues_in")


def build_segue_graph(airings: DataFrame, max_gap: timedelta) -> Graph:
    """Link each artist at a timestamp to every other artist at the station's next timestamp.

    Almost all timestamps have a single artist, and those segues are counted as edges. When several
    artists share a timestamp (possibly thousands if a clock is stuck), the two timestamps are
    stored as a bundle of source and destination nodes.
    """
    transitions = materialize(_count_transitions(airings, max_gap))
    edges = transitions.filter(all_not_null("src", "dst")).drop("bundle")
    bundles = materialize(_members(transitions.filter(all_not_null("bundle")), airings))
    return Graph(edges, bundles).without_loops()


def _count_transitions(airings: DataFrame, max_gap: timedelta) -> DataFrame:
    sole_artist = F.when(F.min("artist") == F.max("artist"), F.min("artist"))
    timestamps = airings.groupBy("radio", "aired_at").agg(sole_artist.alias("artist"))
    bundle_key = F.struct(
        "radio", "aired_at", F.col("following.aired_at").alias("next_at")
    )
    return (
        with_next_within(
            timestamps, F.struct("aired_at", "artist"), ["radio"], "aired_at", max_gap
        )
        .filter(all_not_null("following"))
        .groupBy(
            F.col("artist").alias("src"),
            F.col("following.artist").alias("dst"),
            F.when(~all_not_null("artist", "following.artist"), bundle_key).alias(
                "bundle"
            ),
        )
        .agg(F.count("*").alias("weight"))
    )


def _members(bundles: DataFrame, airings: DataFrame) -> DataFrame:
    bundle_id = F.concat_ws(" ", F.unix_micros("bundle.aired_at"), "bundle.radio")
    endpoint_times = F.create_map(
        F.lit(True), "bundle.aired_at", F.lit(False), "bundle.next_at"
    )
    endpoints = bundles.select(bundle_id, "bundle.radio", F.explode(endpoint_times))
    endpoints = endpoints.toDF("bundle", "radio", "sends", "aired_at")
    members = skew_safe_join(airings, endpoints, ["radio", "aired_at"])
    return members.select("bundle", F.col("artist").alias("node"), "sends").distinct()
