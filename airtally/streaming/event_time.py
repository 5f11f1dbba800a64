"""Event-time windows, sessions and joins on `aired_at`, with state bounded by a watermark.

Which rows Spark drops as late depends on micro-batch boundaries, so these operators first filter
to on-time rows using each row's arrival time (`landed_at`). If rows are processed in arrival order,
an on-time row is never behind the watermark, and the results are independent of batching.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.keys import all_not_null
from airtally.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_div,
    format_interval,
    to_micros,
    micros_between,
    period_number,
)
from airtally.operators.bundles import bundle
from airtally.records import EVENT_KEY, HEARTBEAT_COLUMN, RADIO_SONG_KEY

ALLOWED_LATENESS = 10 * MINUTE
ARCHIVE_LATENESS = 72 * HOUR
REPORT_TOLERANCE = 2 * MINUTE

_TOLERANCES_PER_SLOT = 30

# Large enough to shift year 1 past the Unix epoch, and a multiple of all common window durations.
_EVENT_TIME_SHIFT = to_micros(720_720 * DAY)


def is_on_time(lateness: timedelta = ALLOWED_LATENESS) -> Column:
    """Return whether an event's arrival delay is non-negative and below `lateness`. Never null."""
    delay = micros_between("aired_at", "landed_at")
    return delay.isNotNull() & (delay >= 0) & (delay < to_micros(lateness))


def filter_on_time_events(
    events: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return the events that arrived less than `lateness` after they aired."""
    return events.filter(is_on_time(lateness))


def with_shifted_watermark(
    events: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Filter to on-time events and apply a watermark with a delay of `lateness`.

    The watermark starts at the Unix epoch and would drop earlier events, so `aired_at` is shifted
    forward; `restore_event_time` reverses this. Heartbeats advance the watermark, then are dropped.
    """
    return _apply_watermark(filter_on_time_events(events, lateness), lateness)


def restore_event_time(shifted_time: Column | str) -> Column:
    """Undo the shift that `with_shifted_watermark` applies to times derived from `aired_at`."""
    return F.timestamp_micros(F.unix_micros(shifted_time) - _EVENT_TIME_SHIFT)


def exclude_on_time_events(
    events: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return the events that `filter_on_time_events` drops, for use as a side output."""
    return events.filter(~is_on_time(lateness)).drop(HEARTBEAT_COLUMN)


def deduplicate_events(
    events: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Deduplicate on-time events, emitting each as soon as no further duplicate can be on time.

    Uses an aggregation rather than `dropDuplicates` so that duplicates are merged before the
    shuffle, and `all_artists` is preserved even if the first record lacks it.
    """
    grouped_events = with_shifted_watermark(events, lateness).groupBy(*EVENT_KEY)
    deduplicated_df = grouped_events.agg(F.max("all_artists").alias("all_artists"))
    return deduplicated_df.withColumn("aired_at", restore_event_time("aired_at"))


def count_hourly_plays(
    events: DataFrame, artist: str, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Count on-time plays per station and UTC hour, both in total and for `artist`."""
    hourly_window = F.window("aired_at", format_interval(HOUR))
    grouped_events = with_shifted_watermark(events, lateness).groupBy(
        hourly_window, "radio"
    )
    return grouped_events.agg(*_plays(artist)).select(
        restore_event_time("window.start").alias("window_start"),
        "radio",
        "plays",
        "artist_plays",
    )


def sessionize_events(
    events: DataFrame,
    artist: str,
    gap: timedelta = 15 * MINUTE,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Group each station's on-time events into sessions, split by inactivity longer than `gap`."""
    return (
        with_shifted_watermark(events.filter(all_not_null("radio")), lateness)
        .groupBy("radio", F.session_window("aired_at", format_interval(gap)))
        .agg(
            restore_event_time(F.min("aired_at")).alias("started_at"),
            restore_event_time(F.max("aired_at")).alias("last_aired_at"),
            *_plays(artist),
        )
        .drop("session_window")
    )


def match_feed_to_archive(
    feed: DataFrame,
    archive: DataFrame,
    tolerance: timedelta = REPORT_TOLERANCE,
    feed_lateness: timedelta = ALLOWED_LATENESS,
    archive_lateness: timedelta = ARCHIVE_LATENESS,
) -> DataFrame:
    """Left join feed events to archive events for the same station and song within `tolerance`.

    An unmatched feed event is emitted with nulls once a match can no longer arrive.

    The join key is the station and a time bucket (`slot`). This spreads a high-volume station over
    many tasks and compares each feed event with one bucket rather than days of state. Archive rows
    are grouped into arrays, so a station's daily file needs a few state entries, not one per row.
    """
    slot_duration = max(_TOLERANCES_PER_SLOT * tolerance, MINUTE)
    slotted_feed = with_shifted_watermark(
        feed.filter(all_not_null(*RADIO_SONG_KEY)), feed_lateness
    ).select(
        *RADIO_SONG_KEY,
        period_number(restore_event_time("aired_at"), slot_duration).alias("slot"),
        F.col("aired_at").alias("feed_aired_at"),
    )
    valid_archive = filter_on_time_events(
        archive.filter(all_not_null(*RADIO_SONG_KEY)), archive_lateness
    )
    slotted_archive = _apply_watermark(
        _group_airings_by_slot(valid_archive, slot_duration, tolerance),
        archive_lateness,
    ).select(
        *(F.col(name).alias(f"archive_{name}") for name in ("slot", "radio")),
        F.col("aired_at").alias("first_aired_at"),
        "airings",
    )
    feed_time = F.col("feed_aired_at")

    def is_match(airing: Column) -> Column:
        diff_micros = F.abs(
            micros_between(restore_event_time(feed_time), airing["aired_at"])
        )
        same_song = (airing["title"] == F.col("title")) & (
            airing["artist"] == F.col("artist")
        )
        return (diff_micros <= to_micros(tolerance)) & same_song

    key_conditions = [
        F.col(name) == F.col(f"archive_{name}") for name in ("slot", "radio")
    ]
    # The time range is implied by the other conditions, but Spark needs it to evict join state.
    lookback, lookahead = (
        F.expr(f"INTERVAL {format_interval(s)}")
        for s in (slot_duration + tolerance, tolerance)
    )
    in_time_range = F.col("first_aired_at").between(
        feed_time - lookback, feed_time + lookahead
    )
    joined_df = slotted_feed.join(
        slotted_archive,
        [*key_conditions, in_time_range, F.exists("airings", is_match)],
        "left",
    )
    return joined_df.withColumn(
        "airing", F.explode_outer(F.filter("airings", is_match))
    ).select(
        *RADIO_SONG_KEY,
        restore_event_time(feed_time).alias("feed_aired_at"),
        F.col("airing.aired_at").alias("archive_aired_at"),
        F.col("airing.landed_at").alias("confirmed_at"),
    )


def _apply_watermark(df: DataFrame, lateness: timedelta) -> DataFrame:
    shifted_time = F.timestamp_micros(F.unix_micros("aired_at") + _EVENT_TIME_SHIFT)
    watermarked_df = df.withColumn("aired_at", shifted_time).withWatermark(
        "aired_at", format_interval(lateness)
    )
    if HEARTBEAT_COLUMN not in df.columns:
        return watermarked_df
    # Filter on the event-time column to prevent predicate pushdown below the watermark.
    return watermarked_df.filter(
        ~restore_event_time("aired_at").eqNullSafe(F.col(HEARTBEAT_COLUMN))
    ).drop(HEARTBEAT_COLUMN)


def _group_airings_by_slot(
    events: DataFrame, slot_duration: timedelta, tolerance: timedelta
) -> DataFrame:
    """Group each station's events within `tolerance` of a time slot into `airings` arrays.

    The output `aired_at` is the earliest event time in each array.
    """
    time_bounds = [
        F.unix_micros("aired_at") + sign * to_micros(tolerance) for sign in (-1, 1)
    ]
    slots = F.sequence(
        *(floor_div(bound, to_micros(slot_duration)) for bound in time_bounds)
    )
    airing = F.struct("artist", "title", "aired_at", "landed_at")
    exploded_df = events.withColumn("slot", F.explode(slots)).withColumn(
        "airings", airing
    )
    keys = [
        name
        for name in ("radio", "slot", HEARTBEAT_COLUMN)
        if name in exploded_df.columns
    ]
    return bundle(exploded_df, keys, "airings").withColumn(
        "aired_at", F.array_min("airings.aired_at")
    )


def _plays(artist: str) -> list[Column]:
    is_artist = F.col("artist") == artist
    return [F.count("*").alias("plays"), F.count_if(is_artist).alias("artist_plays")]
