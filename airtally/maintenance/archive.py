"""Maintenance jobs for the event archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.folders import Folder, materialize
from airtally.functions.keys import all_not_null
from airtally.records import EVENT_KEY, LANDED_EVENT


def find_missing_events(feed: DataFrame, archived: DataFrame) -> DataFrame:
    """Return the earliest landed row and `feed_rows` count of each feed event not in `archived`."""
    key_cols = list(EVENT_KEY)
    value_cols = [
        name for name in LANDED_EVENT.names if name not in (*key_cols, "landed_at")
    ]
    valid_feed = feed.filter(all_not_null(*key_cols))
    events = valid_feed.groupBy(*key_cols).agg(
        F.min(F.struct("landed_at", *value_cols)).alias("first"),
        F.count("*").alias("feed_rows"),
    )
    # Use literals for the feed's time range so that predicate pushdown can prune the archive scan.
    aired_micros = F.unix_micros("aired_at")
    time_range = valid_feed.agg(F.min(aired_micros), F.max(aired_micros)).first()
    in_range = F.col("aired_at").between(
        *(F.timestamp_micros(F.lit(bound or 0)) for bound in time_range)
    )
    archived_keys = archived.filter(in_range).select(*key_cols).distinct()
    return events.join(archived_keys, key_cols, "anti").select(
        *key_cols, "first.*", "feed_rows"
    )


def merge_feed(
    feed: DataFrame, archive: Folder, sealed: DataFrame | None = None
) -> DataFrame:
    """Append the feed events that are missing from `archive` and return them.

    `sealed` is an older, read-only part of the archive stored elsewhere. A retry sees any rows
    appended by an interrupted run, so it does not create duplicates.
    """
    archived = archive.read(LANDED_EVENT)
    if sealed is not None:
        archived = archived.unionByName(sealed)
    missing = materialize(find_missing_events(feed, archived))
    missing.select(*LANDED_EVENT.names).write.mode("append").parquet(archive.path)
    return missing
