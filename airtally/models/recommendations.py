"""Recommend songs that a station is likely to add to its playlist.

Stations are clustered into formats, and each format ranks all songs by how many of its stations
currently have them in rotation. A station's recommendations are the top songs of its format that it
has never played. This needs one ranking per format instead of a score for every station-song pair.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.folders import materialize
from airtally.functions.keys import all_not_null
from airtally.functions.times import DAY, to_micros, micros_between
from airtally.models.formats import station_profiles
from airtally.operators.clustering import approximate_clusters
from airtally.operators.keyed import skew_safe_join
from airtally.operators.ranking import number_rows, top_per_group
from airtally.operators.sequences import with_lag_and_lead
from airtally.records import EVENT_KEY, RADIO_SONG_KEY, SONG_KEY

# Weight of a station from another format in a song's score, relative to one of the same format.
_OTHER_FORMATS_WEIGHT = 0.03


def recommend_songs(
    events: DataFrame,
    cutoff: datetime,
    suggestions: int = 10,
    formats: int = 8,
    half_life: timedelta = 3 * DAY,
) -> DataFrame:
    """Return ranked recommendations for every station, using only events before `cutoff`."""
    history = events.filter(all_not_null(*EVENT_KEY)).filter(F.col("aired_at") < cutoff)
    stations = approximate_clusters(station_profiles(history), formats).toDF(
        "radio", "format"
    )
    decayed_plays = F.sum(
        F.pow(0.5, micros_between("aired_at", F.lit(cutoff)) / to_micros(half_life))
    )
    played = materialize(
        history.groupBy(*RADIO_SONG_KEY)
        .agg((decayed_plays / (1 + decayed_plays)).alias("rotation"))
        .join(stations, "radio")
    )
    scores = _score_songs_by_format(played, formats)
    ranking = number_rows(scores, ["format", F.desc("score"), *SONG_KEY], "place")
    return (
        _find_top_unplayed_ranks(played, stations, ranking, suggestions)
        .join(ranking, "place")
        .select("radio", "suggestion_rank", *SONG_KEY, "score")
    )


def with_outcome(
    recommendations: DataFrame, events: DataFrame, cutoff: datetime
) -> DataFrame:
    """Add `aired_later`, which is true if the station played the song at or after `cutoff`."""
    later_plays = (
        events.filter(F.col("aired_at") >= cutoff).select(*RADIO_SONG_KEY).distinct()
    )
    joined = recommendations.join(
        later_plays.withColumn("aired_later", F.lit(True)), list(RADIO_SONG_KEY), "left"
    )
    return joined.select(
        *recommendations.columns, F.col("aired_later").isNotNull().alias("aired_later")
    )


def _score_songs_by_format(played: DataFrame, formats: int) -> DataFrame:
    """Compute a `score` for every song in every format."""

    def compute_score(format_id: int) -> Column:
        weight = F.when(F.col("format") == format_id, 1).otherwise(
            _OTHER_FORMATS_WEIGHT
        )
        return F.round(F.sum(F.col("rotation") * weight), 9)

    songs = played.groupBy(*SONG_KEY).agg(
        F.array(*map(compute_score, range(formats))).alias("scores")
    )
    return songs.select(*SONG_KEY, F.posexplode("scores").alias("format", "score"))


def _find_top_unplayed_ranks(
    played: DataFrame, stations: DataFrame, ranking: DataFrame, limit: int
) -> DataFrame:
    """Find the ranks of the top `limit` songs in each station's format that it has not played.

    These lie in the first gaps between played ranks, so the cost scales with the playlist size
    rather than the catalogue size. Sentinel rows mark both ends of the format's ranking.
    """
    bounds = F.array(F.min("place") - 1, F.max("place") + 1).alias("ends")
    sentinels = skew_safe_join(
        stations, ranking.groupBy("format").agg(bounds), ["format"]
    )
    played_ranks = (
        played.join(ranking, ["format", *SONG_KEY])
        .select("radio", "place")
        .union(sentinels.select("radio", F.explode("ends")))
    )
    rank = F.col("place")
    next_rank = F.col("following")
    adjacent_ranks = with_lag_and_lead(
        played_ranks, rank, ["radio"], ["place"], F.shiftright(rank, 16)
    )
    gaps = top_per_group(
        adjacent_ranks.filter(next_rank > rank + 1), ["radio"], [rank], limit, "gap"
    )
    unplayed_rank = F.explode(
        F.sequence(rank + 1, F.least(next_rank - 1, rank + limit))
    ).alias("place")
    return top_per_group(
        gaps.select("radio", unplayed_rank), ["radio"], [rank], limit, "suggestion_rank"
    )
