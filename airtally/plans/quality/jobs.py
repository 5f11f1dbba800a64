"""Data quality checks on each station's events."""

from pyspark.sql import DataFrame, SparkSession

from airtally.reports import event_quality
from airtally.sources.tables import Tables


def broadcast_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's incomplete, misdated, late and duplicate archive rows."""
    return event_quality.summarize_quality_per_radio(
        Tables(spark, data_dir).archive.read()
    )


def station_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each station's UTC offset and count the rows inconsistent with it."""
    return event_quality.infer_utc_offsets(Tables(spark, data_dir).archive.read())


def artist_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each artist's spelling variants to show the plays an exact-match filter misses."""
    return event_quality.find_spelling_variants(Tables(spark, data_dir).archive.read())


def missing_archive_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates missing from each station's archive, with their live feed coverage."""
    tables = Tables(spark, data_dir)
    return event_quality.find_missing_days(tables.archive.read(), tables.feed.read())


def event_lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far live events lag the latest event time seen, to tune the watermark delay."""
    return event_quality.lateness(Tables(spark, data_dir).feed.read())


def approx_delivery_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the delay from airing to archive arrival, per station and overall."""
    return event_quality.estimate_delay_quantiles(
        Tables(spark, data_dir).archive.read()
    )
