"""Models trained on the archive. Jobs with a cutoff also return the actual outcomes after it."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from airtally.models import forecasts, recommendations
from airtally.models.formats import station_formats
from airtally.models.similar_artists import similar_artists
from airtally.models.song_identity import song_identities
from airtally.sources.tables import Tables

_LAST_WEEK_START = datetime(2025, 1, 20, tzinfo=UTC)
_LAST_TWO_WEEKS_START = datetime(2025, 1, 13, tzinfo=UTC)


def station_format_clusters(
    spark: SparkSession, data_dir: str, formats: int = 8
) -> DataFrame:
    """Cluster stations into formats based on the artists they play."""
    return station_formats(Tables(spark, data_dir).archive.read(), formats)


def station_song_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = _LAST_TWO_WEEKS_START
) -> DataFrame:
    """Recommend ten unplayed songs per station and flag those it played after the cutoff."""
    archive = Tables(spark, data_dir).archive.read()
    recommended_songs = recommendations.recommend_songs(archive, cutoff)
    return recommendations.with_outcome(recommended_songs, archive, cutoff)


def next_week_plays_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = _LAST_WEEK_START
) -> DataFrame:
    """Forecast each current song's play count for the week starting at the cutoff."""
    return forecasts.forecast_plays(Tables(spark, data_dir).archive.read(), cutoff)


def playlist_drop_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = _LAST_WEEK_START,
    training_weeks: int = 3,
) -> DataFrame:
    """Predict which current songs each station will not play in the week starting at the cutoff.

    The classifier is trained on playlist drops from the last `training_weeks` weeks.
    """
    return forecasts.predict_drops(
        Tables(spark, data_dir).archive.read(), cutoff, training_weeks
    )


def similar_artists_from_airplay(
    spark: SparkSession, data_dir: str, neighbours: int = 5
) -> DataFrame:
    """Find each artist's nearest neighbours based on stations and play sequences."""
    return similar_artists(Tables(spark, data_dir).archive.read(), neighbours)


def resolve_song_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spellings and versions in the archive and feed to canonical songs for counting plays."""
    tables = Tables(spark, data_dir)
    return song_identities(tables.archive.read().union(tables.feed.read()))
