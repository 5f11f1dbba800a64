"""Compact a feed's small files into a few large files per UTC date.

The compacted files and the manifest of replaced files are committed atomically, so an interrupted
run changes nothing. Batch reads then use the compacted files. Streams continue to read only the
landed files, so no row is counted twice. Replaced files are retired but retained for streams that
have not read them yet; `list_retired_files` lists what can be deleted once they have.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.folders import Folder, materialize
from airtally.functions.times import utc_date
from airtally.operators.keyed import skew_safe_join
from airtally.operators.ranking import number_rows_per_group
from airtally.records import LANDED_EVENT
from airtally.sources.events import EventFiles

ROWS_PER_FILE = 1_000_000


def compact_events(store: EventFiles, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Compact each date into the fewest files of at most `rows_per_file` rows, where needed.

    Returns one row per `air_date` with its file counts before and after compaction, and its
    resulting event count and `landed_at` range.
    """
    files_before = materialize(_list_active_files(store))
    target_file_count = F.ceil(F.sum("rows") / rows_per_file)
    date_stats = files_before.groupBy("air_date").agg(
        F.count("*").alias("files_before"),
        ((F.count("*") != target_file_count) | (F.max("rows") > rows_per_file)).alias(
            "due"
        ),
    )
    to_compact = (
        skew_safe_join(files_before, date_stats.filter("due"), ["air_date"], "semi")
        .select("file")
        .distinct()
    )
    source_paths = store.folder.relative(row["file"] for row in to_compact.collect())
    if source_paths:
        compaction = store.compacted / f"{len(store.compacted.children()):08d}"
        compaction.create_once(
            lambda staging: _rewrite_files(store, source_paths, rows_per_file, staging)
        )

    files_after = _list_active_files(store).groupBy("air_date")
    totals = files_after.agg(
        F.count("*").alias("files_after"),
        F.sum("rows").alias("event_count"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
    )
    return skew_safe_join(date_stats.drop("due"), totals, ["air_date"])


def list_retired_files(store: EventFiles) -> list[str]:
    """List the files that batch reads no longer use, relative to the store's folder."""
    return [
        name
        for compaction in store.compacted.children()
        for name in compaction.read_note()
    ]


def _list_active_files(store: EventFiles) -> DataFrame:
    """Return the row count and `landed_at` range for each active file and date."""
    events = store.read_files(
        store.files_in_use(), F.col("_metadata.file_path").alias("file")
    )
    return events.groupBy("file", utc_date("aired_at").alias("air_date")).agg(
        F.count("*").alias("rows"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


def _rewrite_files(
    store: EventFiles, files: list[str], rows_per_file: int, staging: Folder
) -> None:
    # Break ties by file path and row index so that even identical rows are spread across tasks.
    tiebreaker = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(
        "origin"
    )
    events = store.read_files(files, tiebreaker).withColumn(
        "air_date", utc_date("aired_at")
    )
    numbered = number_rows_per_group(
        events, ["air_date"], ["radio", "aired_at", "origin"], "place"
    )
    (
        numbered.repartition("air_date", F.floor(F.col("place") / rows_per_file))
        .sortWithinPartitions("air_date", "place")
        .select(*LANDED_EVENT.names, "air_date")
        .write.option("maxRecordsPerFile", rows_per_file)
        .partitionBy("air_date")
        .parquet(staging.path)
    )
    staging.write_note(files)
