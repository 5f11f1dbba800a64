"""Play count aggregations for batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.operators.ranking import number_rows
from airtally.records import RADIO_SONG_KEY


def filter_by_artist(events: DataFrame, artist: str) -> DataFrame:
    """Return events whose lead artist exactly matches `artist`. Guest credits are ignored."""
    return events.filter(F.col("artist") == artist)


def count_plays(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `play_count` and any `extra_aggs` per station and song, including null keys.

    On a stream this is a running count whose state never expires; in update mode each batch
    emits the new cumulative count of the keys that it updated.
    """
    return events.groupBy(*RADIO_SONG_KEY).agg(
        F.count("*").alias("play_count"), *extra_aggs
    )


def rank_by_ascending_plays(counts: DataFrame) -> DataFrame:
    """Add `list_position`, a row number ordered by ascending play count, then station and song."""
    return number_rows(counts, ["play_count", *RADIO_SONG_KEY], "list_position")
