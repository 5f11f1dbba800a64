"""Song rotation reports: sessionized plays, repeat intervals and adoption across stations."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.folders import materialize
from airtally.functions.keys import all_not_null
from airtally.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    WEEK,
    to_micros,
    micros_between,
    period_number,
)
from airtally.operators.keyed import skew_safe_join, split_hot_keys
from airtally.operators.sequences import (
    median_and_range,
    sessionize,
    with_lag_and_lead,
    with_sum_before,
)
from airtally.records import EVENT_KEY, RADIO_SONG_KEY, SONG_KEY


def actual_plays(events: DataFrame, gap: timedelta = 4 * MINUTE) -> DataFrame:
    """Sessionize events into plays per station and song, merging consecutive ones within `gap`."""
    # Put the song first in the key: its strings are longer, so they benefit most from compression.
    plays = sessionize(
        events.filter(all_not_null(*EVENT_KEY)), (*SONG_KEY, "radio"), "aired_at", gap
    )
    return plays.select(
        *RADIO_SONG_KEY, "first_at", "last_at", "events"
    ).withColumnsRenamed(
        {"first_at": "started_at", "last_at": "last_report_at", "events": "reports"}
    )


def compute_rotation_intervals(
    events: DataFrame, busy_above: int = 50_000
) -> DataFrame:
    """Compute the minimum, median and maximum interval between airings per station and song.

    Hot keys with more than `busy_above` events are bucketed by hour to spread them across tasks.
    """
    valid_events = events.filter(all_not_null(*EVENT_KEY)).select(*EVENT_KEY)
    unskewed_events, skewed_events = split_hot_keys(
        valid_events, RADIO_SONG_KEY, busy_above
    )
    gap_stats = _compute_unskewed_gap_stats(unskewed_events)
    if skewed_events is not None:
        gap_stats = gap_stats.union(_compute_skewed_gap_stats(skewed_events))
    gap_seconds = (
        (F.col(name) / to_micros(SECOND)).alias(f"{name}_gap_seconds")
        for name in ("min", "median", "max")
    )
    return gap_stats.select(
        *RADIO_SONG_KEY, (F.col("count") + 1).alias("airings"), *gap_seconds
    )


def compute_song_adoption(events: DataFrame) -> DataFrame:
    """Find the station that first aired each song and measure how quickly others adopted it."""
    debuts = materialize(
        events.filter(all_not_null(*EVENT_KEY))
        .groupBy(*RADIO_SONG_KEY)
        .agg(F.min("aired_at").alias("debut_at"))
        .groupBy(*SONG_KEY, "debut_at")
        .agg(F.count("*").alias("debuts"), F.min("radio").alias("radio"))
    )
    songs = debuts.groupBy(*SONG_KEY).agg(
        F.min("debut_at").alias("premiere_at"),
        F.min_by("radio", "debut_at").alias("premiere_radio"),
        F.sum("debuts").alias("radios"),
    )
    hour_bucket = period_number("debut_at", HOUR)
    running_totals = with_sum_before(
        debuts, "debuts", "earlier", SONG_KEY, "debut_at", hour_bucket
    )
    in_first_week = micros_between("premiere_at", "debut_at") < to_micros(WEEK)
    half_reached = 2 * (F.col("earlier") + F.col("debuts")) >= F.col("radios")
    return (
        skew_safe_join(running_totals, songs, SONG_KEY)
        .groupBy(*songs.columns)
        .agg(
            F.sum(F.when(in_first_week, F.col("debuts"))).alias("radios_first_week"),
            F.min(F.when(half_reached, F.col("debut_at"))).alias("half_reached_at"),
        )
    )


def _compute_unskewed_gap_stats(events: DataFrame) -> DataFrame:
    previous_time = F.lag("aired_at").over(
        Window.partitionBy(*RADIO_SONG_KEY).orderBy("aired_at")
    )
    gaps = events.withColumn("gap", micros_between(previous_time, "aired_at")).filter(
        F.col("gap") > 0
    )
    return gaps.groupBy(*RADIO_SONG_KEY).agg(
        F.count("*").alias("count"),
        F.min("gap").alias("min"),
        F.median("gap").alias("median"),
        F.max("gap").alias("max"),
    )


def _compute_skewed_gap_stats(events: DataFrame) -> DataFrame:
    hour_bucket = period_number("aired_at", HOUR)
    gaps = (
        with_lag_and_lead(
            events.distinct(), "aired_at", RADIO_SONG_KEY, ["aired_at"], hour_bucket
        )
        .filter(all_not_null("previous"))
        .withColumn("gap", micros_between("previous", "aired_at"))
    )
    return median_and_range(gaps, RADIO_SONG_KEY, "gap", bucket=F.floor(F.sqrt("gap")))
