"""Jobs that validate, repair and refresh the data stores."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.maintenance.archive import merge_feed
from airtally.maintenance.counts import backfill, republish
from airtally.maintenance.daily_counts import DAILY_KEY, DailyCounts
from airtally.maintenance.index_repair import RepairedIndex
from airtally.maintenance.purge import purge
from airtally.operators.counts import filter_by_artist
from airtally.operators.keyed import skew_safe_join
from airtally.plans.defaults import ARTIST, TOPIC, resolve_output_folder
from airtally.records import COUNT_KEY, EVENT_KEY, LOG_PARTITION_KEY
from airtally.reports import store_health
from airtally.reports.store_health import summarize_table
from airtally.sources.intake import register_new_files
from airtally.sources.tables import Tables
from airtally.stores.tables import COUNTS, FileTable
from airtally.stores.topics import FileTopic


def stored_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each keyed table: whether it is empty, its size, and its first row by key."""
    tables = Tables(spark, data_dir)
    return (
        summarize_table(
            tables.stored_counts(), "stored_counts", COUNT_KEY, "play_count"
        )
        .union(
            summarize_table(
                tables.mirror_counts(), "mirror_counts", COUNT_KEY, "play_count"
            )
        )
        .union(
            summarize_table(
                tables.stored_offsets(),
                "stored_offsets",
                LOG_PARTITION_KEY,
                "last_offset",
            )
        )
    )


def least_played_preview(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the rows of the stored count table with the lowest play counts."""
    return store_health.get_least_played(Tables(spark, data_dir).stored_counts(), limit)


def compare_count_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys on which the stored and mirror count tables differ."""
    tables = Tables(spark, data_dir)
    return store_health.diff_count_tables(
        tables.stored_counts(), tables.mirror_counts()
    )


def audit_store_against_log(
    spark: SparkSession, data_dir: str, topic: str = TOPIC
) -> DataFrame:
    """List the stored counts that do not match the log as of the stored offsets."""
    tables = Tables(spark, data_dir)
    messages = tables.topic(topic).read()
    return store_health.audit_stored_counts(
        tables.stored_counts(), tables.stored_offsets(), messages
    )


def index_coverage_by_hour(
    spark: SparkSession, data_dir: str, artist: str = ARTIST
) -> DataFrame:
    """Compare an artist's index with the archive by hour to locate outages and replays."""
    tables = Tables(spark, data_dir)
    return store_health.compute_index_coverage(
        tables.documents(), filter_by_artist(tables.archive.read(), artist)
    )


def backfill_counts_from_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the count table from the archive and return the outcome for each key."""
    tables = Tables(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    counts = FileTable(out / "counts", COUNTS).start_from(tables.stored_counts())
    return backfill(counts, tables.archive.read())


def republish_stored_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str = TOPIC,
    snapshot: str = "stored-counts",
) -> DataFrame:
    """Rebuild a lost topic from the count table and return its messages."""
    target_topic = FileTopic(resolve_output_folder(spark, out_dir) / "topic", topic)
    republish(Tables(spark, data_dir).stored_counts(), target_topic, snapshot)
    return target_topic.read().select(
        "msg_offset", F.col("msg_value").cast("string").alias("payload")
    )


def merge_feed_into_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert the live events missing from the archive and return the inserted events."""
    tables = Tables(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    inserted = merge_feed(
        tables.feed.read(), out / "archive", sealed=tables.archive.read()
    )
    return inserted.select(*EVENT_KEY, "landed_at", "feed_rows")


def refresh_daily_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    built_at: datetime = datetime(2025, 1, 20, tzinfo=UTC),
) -> DataFrame:
    """Build daily counts as of `built_at`, apply later arrivals, and compare before and after."""
    archive = Tables(spark, data_dir).archive
    out = resolve_output_folder(spark, out_dir)
    table = DailyCounts(out / "daily_counts")
    for batch_index, batch in enumerate(
        register_new_files(out / "intake", archive.landed_files())
    ):
        if table.has(batch.name):
            continue
        events = archive.read_files(*batch.files)
        if batch_index == 0:
            table.refresh(events.filter(F.col("landed_at") < built_at), "initial")
            events = events.filter(F.col("landed_at") >= built_at)
        table.refresh(events, batch.name)
    changed_dates, unchanged_dates = table.split_dates("initial")
    initial_counts = table.read("initial", changed_dates).select(
        *DAILY_KEY, F.col("plays").alias("plays_before")
    )
    comparison = skew_safe_join(
        table.read(dates=changed_dates), initial_counts, DAILY_KEY, "left"
    ).select(
        *DAILY_KEY,
        "plays",
        F.coalesce("plays_before", F.lit(0)).alias("plays_before"),
        F.lit(True).alias("date_refreshed"),
    )
    unchanged_defaults = {
        "plays_before": F.col("plays"),
        "date_refreshed": F.lit(False),
    }
    return comparison.unionByName(
        table.read(dates=unchanged_dates)
        .drop("delivery")
        .withColumns(unchanged_defaults)
    )


def repair_document_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, artist: str = ARTIST
) -> DataFrame:
    """Rewrite an artist's index with exactly one document per event, and report on each event."""
    tables = Tables(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    index = RepairedIndex(out / "index")
    return index.repair(
        tables.documents(), filter_by_artist(tables.archive.read(), artist)
    )


def purge_stations_from_stores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    radios: Sequence[str] = ("ceznuvsyl am/fm", "ophzynquo_fm"),
) -> DataFrame:
    """Rewrite every store without `radios` and report row counts per station before and after.

    The purged stores are written together under `out_dir/stores` as replacements for the originals.
    """
    tables = Tables(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    stores = {
        "broadcasts": tables.archive.read(),
        "live_broadcasts": tables.feed.read(),
        "topic_messages": tables.log(),
        "index_documents": tables.documents(),
        "stored_counts": tables.stored_counts(),
        "mirror_counts": tables.mirror_counts(),
    }
    files = (tables.location(name).files_of(df) for name, df in stores.items())
    request_hash = sha256(repr(sorted(radios)).encode()).hexdigest()[:16]
    purged_folder = (
        out
        / f"stores/{register_new_files(out / 'intake', *files)[-1].name}-{request_hash}"
    )
    reports = (
        purge(df, radios, purged_folder / f"{name}.parquet").select(
            F.lit(name).alias("store_name"), "*"
        )
        for name, df in stores.items()
    )
    return reduce(DataFrame.union, reports)
