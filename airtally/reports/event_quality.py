"""Event data quality reports: missing values, clock errors, spelling variants and latency."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.keys import all_not_null
from airtally.functions.text import normalize_spelling, is_blank
from airtally.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    floor_div,
    to_micros,
    micros_between,
    period_number,
    utc_date,
)
from airtally.operators.keyed import skew_safe_join, estimate_key_skew
from airtally.operators.sequences import with_max_before
from airtally.records import EVENT, EVENT_KEY

_LAG_MINUTES = (1, 10, 60)
_DELAY_PERCENTILES = (50, 90, 99)


def summarize_quality_per_radio(
    events: DataFrame, late_after: timedelta = 48 * HOUR
) -> DataFrame:
    """Count incomplete, future-dated, late and duplicate rows per station.

    Most events are unique, so map-side aggregation would only waste memory. It is used only for
    hot keys, which a scan detects quickly. Other duplicates are found by sorting, with the
    partition count scaled to the number of rows.
    """
    delay = micros_between("aired_at", "landed_at")
    quality_checks = {
        "no_time": F.col("aired_at").isNull(),
        "no_artist": is_blank("artist"),
        "no_title": is_blank("title"),
        "dated_ahead": delay < 0,
        "late_rows": delay > to_micros(late_after),
    }
    count_exprs = [
        F.count("*").alias("total_rows"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in quality_checks.items()
        ),
    ]
    is_hot_key, num_partitions = estimate_key_skew(events, EVENT_KEY)
    duplicate_window = Window.partitionBy(*EVENT.names).orderBy("landed_at")
    unskewed_counts = (
        events.filter(~is_hot_key)
        .repartition(num_partitions, *EVENT_KEY)
        .withColumn("_is_repeat", F.row_number().over(duplicate_window) > 1)
        .groupBy("radio")
        .agg(*count_exprs, F.count_if("_is_repeat").alias("repeats"))
    )
    skewed_counts = (
        events.filter(is_hot_key)
        .groupBy(*EVENT.names)
        .agg(*count_exprs, (F.count("*") - 1).alias("repeats"))
    )
    totals = (
        F.sum(name).alias(name) for name in ("total_rows", *quality_checks, "repeats")
    )
    return (
        unskewed_counts.union(skewed_counts.select(unskewed_counts.columns))
        .groupBy("radio")
        .agg(*totals)
    )


def infer_utc_offsets(events: DataFrame) -> DataFrame:
    """Infer each station's most common UTC offset; count matching, mismatched and unusable rows."""
    time_columns = ("air_year", "air_month", "air_day", "air_hour", "air_minute")
    wall_clock = F.try_make_timestamp(*time_columns, F.lit(0), F.lit("UTC"))
    utc_offset = period_number(wall_clock, MINUTE) - period_number("aired_at", MINUTE)
    plausible_offset = F.when(F.col("air_year").between(1900, 2100), utc_offset)
    by_offset = events.filter(all_not_null("radio")).groupBy(
        "radio", plausible_offset.alias("shift")
    )

    has_offset = F.col("shift").isNotNull()
    usable_count = F.when(has_offset, F.col("count")).otherwise(0)
    return (
        by_offset.count()
        .groupBy("radio")
        .agg(
            F.max_by("shift", F.struct(usable_count, -F.col("shift"))).alias(
                "offset_minutes"
            ),
            F.max(usable_count).alias("agreeing"),
            (F.sum(usable_count) - F.max(usable_count)).alias("disagreeing"),
            (F.sum("count") - F.sum(usable_count)).alias("unusable"),
        )
    )


def find_spelling_variants(events: DataFrame) -> DataFrame:
    """Map artist spellings that differ only in case or whitespace to the most played variant."""
    spellings = (
        events.filter(all_not_null("artist"))
        .groupBy(F.col("artist").alias("spelling"))
        .agg(F.count("*").alias("plays"))
        .withColumn("folded", normalize_spelling("spelling"))
    )
    groups = spellings.groupBy("folded").agg(
        F.min_by("spelling", F.struct(-F.col("plays"), "spelling")).alias(
            "canonical_artist"
        ),
        F.sum("plays").alias("group_plays"),
        F.count_if(F.col("folded") != "").alias("variants"),
    )
    return skew_safe_join(
        spellings, groups.filter(F.col("variants") > 1), ["folded"]
    ).select("spelling", "canonical_artist", "plays", "group_plays")


def lateness(events: DataFrame) -> DataFrame:
    """Summarize, per station, how far events lag the maximum event time seen before they landed.

    Watermarks are based on this lag, so the report shows what a given watermark delay would drop.
    """
    valid_events = events.filter(F.col("aired_at") <= F.col("landed_at"))
    landings = valid_events.groupBy("landed_at").agg(F.max("aired_at").alias("newest"))
    hour_bucket = period_number("landed_at", HOUR)
    max_event_times = with_max_before(
        landings, "newest", "front", [], "landed_at", hour_bucket
    )
    lag = F.greatest(micros_between("aired_at", "front"), F.lit(0))
    return (
        skew_safe_join(valid_events, max_event_times, ["landed_at"])
        .groupBy("radio")
        .agg(
            F.count("*").alias("event_count"),
            *(
                F.count_if(lag > to_micros(n * MINUTE)).alias(f"over_{n}m")
                for n in _LAG_MINUTES
            ),
            floor_div(F.max(lag), to_micros(SECOND)).alias("max_lag_seconds"),
        )
    )


def estimate_delay_quantiles(events: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate percentiles of the delay from airing to landing, per station and overall.

    The estimates use mergeable sketches, with a relative rank error of at most 1 / `accuracy`.
    """
    delay = micros_between("aired_at", "landed_at") / to_micros(SECOND)
    probabilities = [percent / 100 for percent in _DELAY_PERCENTILES]
    delay_stats = (
        events.filter(all_not_null("aired_at"))
        .rollup("radio")
        .agg(
            F.when(F.grouping("radio") == 1, "all").otherwise("radio").alias("grain"),
            F.count("*").alias("event_count"),
            F.percentile_approx(delay, probabilities, accuracy).alias("delays"),
        )
    )
    percentiles = (
        F.col("delays")[index].alias(f"p{percent}_seconds")
        for index, percent in enumerate(_DELAY_PERCENTILES)
    )
    return delay_stats.select("grain", "radio", "event_count", *percentiles)


def find_missing_days(archive: DataFrame, feed: DataFrame) -> DataFrame:
    """Find UTC date ranges missing from each station's archive and count the feed events in them.

    A gap with `feed_events` suggests lost daily files. A gap without any may be time off air.
    """

    def count_daily_events(events: DataFrame) -> DataFrame:
        valid_events = events.filter(all_not_null("radio", "aired_at"))
        return valid_events.groupBy(
            "radio", utc_date("aired_at").alias("air_date")
        ).count()

    # The window and join inputs are both pre-aggregated to one row per station and date.
    date = F.col("air_date")
    next_date = F.lead(date).over(Window.partitionBy("radio").orderBy(date))
    gap_start = F.col("first_missing")
    gap_end = F.col("last_missing")
    gaps = (
        count_daily_events(archive)
        .select(
            "radio",
            (date + 1).alias("first_missing"),
            (next_date - 1).alias("last_missing"),
        )
        .filter(gap_start <= gap_end)
    )
    feed_counts = count_daily_events(feed).withColumnRenamed("radio", "live_radio")
    return (
        gaps.join(
            feed_counts,
            [F.col("radio") == F.col("live_radio"), date.between(gap_start, gap_end)],
            "left",
        )
        .groupBy(*gaps.columns)
        .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("feed_events"))
    )


def build_manifest(archived: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Return event counts and time ranges per station and date, plus a quarantine total, if any."""
    event_count = F.count("*").alias("event_count")
    daily_stats = archived.groupBy("radio", utc_date("aired_at").alias("air_date")).agg(
        event_count,
        F.min("aired_at").alias("first_aired_at"),
        F.max("aired_at").alias("last_aired_at"),
    )
    quarantine_stats = quarantined.agg(event_count).filter(F.col("event_count") > 0)
    return daily_stats.unionByName(quarantine_stats, allowMissingColumns=True)
