"""Song charts and playlist turnover. Songs are keyed by artist and title."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.keys import all_not_null
from airtally.functions.times import utc_week
from airtally.operators.ranking import top_per_group
from airtally.records import EVENT_KEY, RADIO_SONG_KEY, SONG_KEY

_PREVIOUS_WEEK_RANGE = (-7, -7)


def rank_top_songs(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each station's most played songs and compute their cumulative airplay share."""
    song_plays = (
        events.filter(all_not_null(*RADIO_SONG_KEY))
        .groupBy(*RADIO_SONG_KEY)
        .agg(F.count("*").alias("plays"))
    )
    radio_totals = song_plays.groupBy("radio").agg(F.sum("plays").alias("count"))
    top_songs = top_per_group(
        song_plays, ["radio"], [F.desc("plays"), *SONG_KEY], top_n, "song_rank"
    )
    cumulative_plays = F.sum("plays").over(
        Window.partitionBy("radio").orderBy("song_rank")
    )
    return top_songs.join(radio_totals, "radio").select(
        "radio",
        "song_rank",
        *SONG_KEY,
        "plays",
        (cumulative_plays / F.col("count")).alias("cumulative_share"),
    )


def build_weekly_chart(events: DataFrame, top_n: int = 40) -> DataFrame:
    """Build the weekly chart across all stations, with last week's position and weeks on chart."""
    weekly_plays = (
        events.filter(all_not_null("aired_at", *SONG_KEY))
        .groupBy(utc_week("aired_at").alias("week_start"), *SONG_KEY)
        .agg(F.count("*").alias("plays"), F.count_distinct("radio").alias("radios"))
    )
    chart = top_per_group(
        weekly_plays,
        ["week_start"],
        [F.desc("plays"), *SONG_KEY],
        top_n,
        "chart_position",
    )
    history_window = Window.partitionBy(*SONG_KEY).orderBy(F.unix_date("week_start"))
    previous_week_window = history_window.rangeBetween(*_PREVIOUS_WEEK_RANGE)
    return chart.select(
        "week_start",
        "chart_position",
        *SONG_KEY,
        "plays",
        "radios",
        F.max("chart_position").over(previous_week_window).alias("previous_position"),
        F.count("*").over(history_window).alias("weeks_on_chart"),
    )


def compute_playlist_changes(events: DataFrame) -> DataFrame:
    """Count the songs retained, added, dropped and played for the first time per station and week."""
    playlist_entries = (
        events.filter(all_not_null(*EVENT_KEY))
        .select(*RADIO_SONG_KEY, utc_week("aired_at").alias("week_start"))
        .distinct()
    )
    # Partitions of both windows have at most one row per week.
    last_played_week = F.lag("week_start").over(
        Window.partitionBy(*RADIO_SONG_KEY).orderBy("week_start")
    )
    previous_week_window = (
        Window.partitionBy("radio")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(*_PREVIOUS_WEEK_RANGE)
    )
    weekly_counts = (
        playlist_entries.withColumn(
            "days_since", F.datediff("week_start", last_played_week)
        )
        .groupBy("radio", "week_start")
        .agg(
            F.count("*").alias("songs"),
            F.count_if(F.col("days_since") == 7).alias("kept"),
            F.count_if(F.col("days_since").isNull()).alias("debuts"),
        )
    )
    previous_song_count = F.coalesce(
        F.max("songs").over(previous_week_window), F.lit(0)
    )
    return weekly_counts.select(
        "radio",
        "week_start",
        "songs",
        "kept",
        (F.col("songs") - F.col("kept")).alias("added"),
        (previous_song_count - F.col("kept")).alias("dropped"),
        "debuts",
    )
