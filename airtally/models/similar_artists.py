"""Artist similarity based on station airplay and co-occurrence.

An artist's contexts are the stations that play it and the artists played directly before or after
it. Artists with similar contexts get similar embeddings, which feed a nearest-neighbour search.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.folders import materialize, materialize_with_metrics
from airtally.functions.keys import all_not_null
from airtally.functions.times import DAY, HOUR, period_number
from airtally.operators.embedding import embed
from airtally.operators.keyed import skew_safe_join, split_hot_keys
from airtally.operators.neighbours import nearest_neighbours
from airtally.operators.sequences import with_next_within
from airtally.records import AIRING_KEY

_MOST_AIRINGS_A_DAY = 100_000


def similar_artists(
    events: DataFrame, num_neighbours: int = 5, max_gap: timedelta = HOUR
) -> DataFrame:
    """Return the nearest neighbours by cosine similarity for every artist played by a station."""
    nearest = nearest_neighbours(artist_vectors(events, max_gap), num_neighbours)
    return nearest.toDF("artist", "neighbour_rank", "similar_artist", "similarity")


def artist_vectors(events: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Return an embedding `vector` for each artist, keyed by `item`.

    Two artists co-occur if one directly follows the other within `max_gap`. Timestamp ties are
    broken by artist name.
    """
    plays = events.filter(all_not_null("radio", "artist"))
    weights = _compute_station_weights(plays).union(
        _compute_cooccurrence_weights(plays, max_gap)
    )
    return materialize(embed(materialize(weights)))


def _compute_station_weights(plays: DataFrame) -> DataFrame:
    """Compute the context weight of each artist-station pair."""
    counts, metrics = materialize_with_metrics(
        plays.groupBy("artist", F.col("radio").alias("name")).count(),
        plays=F.sum("count"),
    )
    pairs = counts
    for key in ("artist", "name"):
        pairs = skew_safe_join(
            pairs, counts.groupBy(key).agg(F.sum("count").alias(f"of_{key}")), [key]
        )
    return _weight_by_association(pairs, "radio", metrics["plays"] or 1)


def _compute_cooccurrence_weights(plays: DataFrame, max_gap: timedelta) -> DataFrame:
    """Compute weights for adjacent artists. Each pair is stored once and mirrored at the end."""
    sorted_pair = (F.least("artist", "following"), F.greatest("artist", "following"))
    pairs, metrics = materialize_with_metrics(
        with_next_within(
            _deduplicate_skewed_airings(plays),
            F.col("artist"),
            ["radio"],
            "aired_at",
            max_gap,
        )
        .filter(F.col("artist") != F.col("following"))
        .groupBy(sorted_pair[0].alias("artist"), sorted_pair[1].alias("name"))
        .count(),
        segues=F.sum("count"),
    )
    pair_members = pairs.select(
        F.explode(F.array("artist", "name")).alias("end"), "count"
    )
    artist_totals = materialize(
        pair_members.groupBy("end").agg(F.sum("count").alias("segues"))
    )
    for key in ("artist", "name"):
        pairs = skew_safe_join(pairs, artist_totals.toDF(key, f"of_{key}"), [key])
    swaps = {
        "artist": "name",
        "name": "artist",
        "of_artist": "of_name",
        "of_name": "of_artist",
    }
    mirrored = F.struct(
        *(F.col(source).alias(target) for target, source in swaps.items())
    )
    symmetric_pairs = pairs.select(
        F.inline(F.array(F.struct(*swaps), mirrored)), "count"
    )
    return _weight_by_association(
        symmetric_pairs, "artist", 2 * (metrics["segues"] or 1)
    )


def _deduplicate_skewed_airings(plays: DataFrame) -> DataFrame:
    """Return timestamped airings, deduplicating only the hot station-day keys.

    Duplicates sort next to each other and produce no pair, so they only need removing when a
    station has enough rows in one day to overload a task.
    """
    day = period_number("aired_at", DAY).alias("day")
    airings = plays.filter(all_not_null("aired_at")).select(*AIRING_KEY, day)
    regular, skewed = split_hot_keys(airings, ["radio", "day"], _MOST_AIRINGS_A_DAY)
    return (regular if skewed is None else regular.union(skewed.distinct())).drop("day")


def _weight_by_association(counts: DataFrame, kind: str, total_count: int) -> DataFrame:
    """Weight each artist-context pair by pointwise mutual information, scaled by its log count.

    Raw counts would make every artist similar to the hit artists, who are played everywhere.
    """
    lift = (F.col("count") / F.col("of_artist")) / (F.col("of_name") / total_count)
    return counts.select(
        F.col("artist").alias("item"),
        F.concat_ws(":", F.lit(kind), "name").alias("context"),
        (F.log(lift) * F.log1p("count")).alias("weight"),
    )
