"""Graph jobs that link artists by credits and segues, and stations by programming."""

from pyspark.sql import DataFrame, SparkSession

from airtally.plans.defaults import ARTIST
from airtally.reports import collaborations, segues, stations
from airtally.sources.tables import Tables


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group credited names into connected components based on shared credits."""
    return collaborations.find_collaboration_groups(
        Tables(spark, data_dir).archive.read()
    )


def collaboration_hops_from_artist(
    spark: SparkSession, data_dir: str, artist: str = ARTIST
) -> DataFrame:
    """Return the hop count and predecessor of each name linked to `artist` by shared credits."""
    return collaborations.hops(Tables(spark, data_dir).archive.read(), artist)


def artist_segue_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Rank artists by PageRank over the graph of consecutive plays on each station."""
    return segues.compute_segue_pagerank(
        Tables(spark, data_dir).archive.read(), iterations=iterations
    )


def approx_similar_playlists(
    spark: SparkSession, data_dir: str, threshold: float = 0.4
) -> DataFrame:
    """Find the pairs of stations that play largely the same songs."""
    return stations.find_similar_playlists(
        Tables(spark, data_dir).archive.read(), threshold
    )


def simulcast_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find networks of stations that simulcast a programme, which inflates an artist's reach."""
    return stations.find_simulcast_networks(Tables(spark, data_dir).archive.read())
