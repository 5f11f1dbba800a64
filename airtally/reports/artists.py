"""Artist airplay by volume, station and time. Events are not deduplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.folders import materialize, materialize_with_metrics
from airtally.functions.keys import all_not_null
from airtally.functions.text import credited_names
from airtally.functions.times import utc_date
from airtally.operators.counts import count_plays
from airtally.operators.ranking import with_rank_by_count

# Inclusive hour range of each daypart, in the station's local time.
DAYPARTS = {
    "night": (0, 5),
    "morning": (6, 9),
    "daytime": (10, 15),
    "drive": (16, 19),
    "evening": (20, 23),
}

# Indexed by grouping_id(radio, artist).
_SUBTOTAL_GRAINS = ["radio_artist", "radio", "artist"]


def compute_share_per_radio(events: DataFrame, artist: str) -> DataFrame:
    """Compute the plays and airplay share of `artist` per station, ranked by those plays."""
    is_artist = F.col("artist") == artist
    radio_stats = (
        events.filter(all_not_null("radio"))
        .groupBy("radio")
        .agg(
            F.count("*").alias("total_plays"),
            F.count_if(is_artist).alias("artist_plays"),
            F.count_distinct(F.when(is_artist, F.col("title"))).alias("artist_titles"),
        )
        .withColumn("airplay_share", F.col("artist_plays") / F.col("total_plays"))
    )
    return with_rank_by_count(materialize(radio_stats), "artist_plays", "radio_rank")


def rollup(events: DataFrame) -> DataFrame:
    """Count plays and distinct titles per `grain`: station-artist, station, artist and overall."""
    counts = count_plays(events)
    measures = [
        F.coalesce(F.sum("play_count"), F.lit(0)).alias("plays"),
        F.count_distinct("title").alias("titles"),
    ]
    radio, artist = F.col("radio"), F.col("artist")
    subtotals = counts.groupingSets(
        [[radio, artist], [radio], [artist]], radio, artist
    ).agg(F.lit(_SUBTOTAL_GRAINS)[F.grouping_id()].alias("grain"), *measures)
    # Computed separately because grouping sets return no grand total for an empty table.
    grand_total = counts.agg(F.lit("all").alias("grain"), *measures)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "grain", "radio", "artist", "plays", "titles"
    )


def count_credited_plays(events: DataFrame) -> DataFrame:
    """Count lead plays, guest plays and distinct stations for each credited name."""
    credits = (
        events.groupBy("artist", "all_artists", "radio")
        .count()
        .withColumn("credited_name", F.explode(credited_names()))
    )
    is_lead = F.col("credited_name").eqNullSafe(F.trim("artist"))
    return credits.groupBy("credited_name").agg(
        F.sum(F.when(is_lead, F.col("count")).otherwise(0)).alias("lead_plays"),
        F.sum(F.when(is_lead, 0).otherwise(F.col("count"))).alias("guest_plays"),
        F.count_distinct("radio").alias("radios"),
    )


def build_daypart_profile(events: DataFrame) -> DataFrame:
    """Return each artist's plays per daypart and peak hour, breaking ties by earliest hour."""
    hour, plays = F.col("hour"), F.col("count")
    valid_hour = F.when(F.col("air_hour").between(0, 23), F.col("air_hour")).alias(
        "hour"
    )
    daypart_conditions = {
        name: hour.between(*hour_range) for name, hour_range in DAYPARTS.items()
    }
    daypart_conditions["unknown"] = hour.isNull()
    return (
        events.filter(all_not_null("artist"))
        .groupBy("artist", valid_hour)
        .count()
        .groupBy("artist")
        .agg(
            *(
                F.sum(F.when(in_daypart, plays).otherwise(0)).alias(f"{name}_plays")
                for name, in_daypart in daypart_conditions.items()
            ),
            F.max_by(hour, F.when(hour.isNotNull(), F.struct(plays, -hour))).alias(
                "peak_hour"
            ),
        )
    )


def detect_play_spikes(
    events: DataFrame, min_plays: int = 5, min_lift: int = 3, lookback_days: int = 7
) -> DataFrame:
    """Find dates on which an artist's plays reach `min_lift` times their trailing daily average.

    The first `lookback_days` days of data have an incomplete lookback window and are excluded.
    """
    daily_plays, metrics = materialize_with_metrics(
        events.filter(all_not_null("artist", "aired_at"))
        .groupBy("artist", utc_date("aired_at").alias("air_date"))
        .agg(F.count("*").alias("plays")),
        first_day=F.min(F.unix_date("air_date")),
    )
    # One row per date keeps window partitions small, even for the most played artist.
    lookback_window = (
        Window.partitionBy("artist")
        .orderBy(F.unix_date("air_date"))
        .rangeBetween(-lookback_days, -1)
    )
    scaled_plays = F.col("plays") * lookback_days
    prior_plays = F.col("prior_plays")
    return (
        daily_plays.withColumn(
            "prior_plays", F.coalesce(F.sum("plays").over(lookback_window), F.lit(0))
        )
        .filter(
            (F.col("plays") >= min_plays) & (scaled_plays >= min_lift * prior_plays)
        )
        .filter(F.unix_date("air_date") >= (metrics["first_day"] or 0) + lookback_days)
        .withColumn("lift", F.try_divide(scaled_plays, prior_plays))
    )
