"""Cluster stations into formats by the artists they play."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.folders import materialize
from airtally.functions.keys import all_not_null
from airtally.operators.clustering import k_means
from airtally.operators.keyed import skew_safe_join


def station_profiles(events: DataFrame) -> DataFrame:
    """Build sparse profiles with the station as `item` and the artist as `feature`.

    `weight` is the square root of the artist's share of the station's plays. This gives every
    profile unit L2 norm and keeps a few hit artists from dominating the distances.
    """
    counts = (
        events.filter(all_not_null("radio", "artist"))
        .groupBy("radio", "artist")
        .count()
    )
    totals = counts.groupBy("radio").agg(F.sum("count").alias("plays"))
    return skew_safe_join(counts, totals, ["radio"]).select(
        F.col("radio").alias("item"),
        F.col("artist").alias("feature"),
        F.sqrt(F.col("count") / F.col("plays")).alias("weight"),
        "plays",
    )


def station_formats(events: DataFrame, formats: int = 8) -> DataFrame:
    """Return each station's format cluster and its squared distance from the centroid."""
    profiles = materialize(station_profiles(events))
    stations = profiles.select("item", "plays").distinct()
    return stations.join(k_means(profiles, formats), "item").toDF(
        "radio", "plays", "cluster_id", "distance"
    )
