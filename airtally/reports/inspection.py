"""Read-only checks of a deployed application's event folder, topic and tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.keys import all_not_null
from airtally.operators import messages
from airtally.operators.counts import (
    filter_by_artist,
    count_plays,
    rank_by_ascending_plays,
)
from airtally.operators.keyed import latest_per_key, skew_safe_join
from airtally.operators.offsets import is_unread, with_last_offset
from airtally.records import (
    COUNT_KEY,
    LOG_ORDER_COLUMNS,
    LOG_PARTITION_KEY,
    RADIO_SONG_KEY,
)
from airtally.reports import log_health, store_health
from airtally.streaming.app import AirplayApp
from airtally.streaming.sinks import PREVIEW_ROWS


def inspect_app(app: AirplayApp) -> DataFrame:
    """Print the batch report, table summaries, lag and audit; return `reconcile_key_counts`."""
    counts = app.counts.read()
    offsets = app.offsets.read()
    log = app.topic.read()
    summaries = store_health.summarize_table(
        counts, "counts", COUNT_KEY, "play_count"
    ).union(
        store_health.summarize_table(
            offsets, "offsets", LOG_PARTITION_KEY, "last_offset"
        )
    )
    sections = {
        "Plays in the event folder": rank_by_ascending_plays(
            _count_archived_plays(app)
        ).orderBy("list_position"),
        "Tables": summaries,
        "Consumer lag": log_health.compute_consumer_lag(log, offsets),
        "Counts that differ from the consumed log": store_health.audit_stored_counts(
            counts, offsets, log
        ),
    }
    for heading, report in sections.items():
        print(heading)
        report.show(PREVIEW_ROWS)
    return reconcile_key_counts(app)


def reconcile_key_counts(app: AirplayApp) -> DataFrame:
    """Return each key's count from the event files, its latest message and the count table.

    `finding` is 'unstorable' if any key column is null, 'pending' if the key has no message or the
    stored offsets do not cover its latest one, and 'current' otherwise.
    """
    decoded = messages.flatten(
        messages.decode(app.topic.read()), keep=["topic", *LOG_ORDER_COLUMNS]
    )
    latest = latest_per_key(
        decoded.filter(all_not_null("play_count")), RADIO_SONG_KEY, LOG_ORDER_COLUMNS
    )
    published = with_last_offset(latest, app.offsets.read()).select(
        *RADIO_SONG_KEY,
        F.col("play_count").alias("published_count"),
        is_unread().alias("unread")
    )
    stored = app.counts.read().withColumnRenamed("play_count", "stored_count")
    finding = (
        F.when(~all_not_null(*COUNT_KEY), "unstorable")
        .when(~F.col("unread"), "current")
        .otherwise("pending")
    )
    archived = _count_archived_plays(app).withColumnRenamed("play_count", "file_count")
    return skew_safe_join(
        skew_safe_join(archived, published, RADIO_SONG_KEY, "left"),
        stored,
        RADIO_SONG_KEY,
        "left",
    ).select(
        *RADIO_SONG_KEY,
        "file_count",
        "published_count",
        "stored_count",
        finding.alias("finding")
    )


def _count_archived_plays(app: AirplayApp) -> DataFrame:
    return count_plays(filter_by_artist(app.archive.read(), app.artist))
