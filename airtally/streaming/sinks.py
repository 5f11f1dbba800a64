"""General-purpose streaming sinks. All of them tolerate micro-batch replays."""

from collections.abc import Mapping, Sequence
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.folders import BatchFolders, Folder
from airtally.stores.tables import KeyedTable
from airtally.stores.writers import RecordWriter
from airtally.streaming.queries import Stream, force_evaluation

PREVIEW_ROWS = 20

# Prevents concurrent streams from interleaving their headings and tables.
_PRINT_LOCK = Lock()


def append_to(
    df: DataFrame,
    folder: Folder,
    checkpoint: Folder,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> Stream:
    """Append each row exactly once to Parquet files in `folder`, passing `options` to the sink."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", folder.path)
    )
    writer = writer.options(**options or {})
    return Stream(
        writer.partitionBy(*partition_by) if partition_by else writer, checkpoint
    )


def upsert_into(df: DataFrame, table: KeyedTable, checkpoint: Folder) -> Stream:
    """Upsert each micro-batch's updated rows, adding `batch_id` for use as a version column."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(with_batch_id(batch_df, batch_id))

    return Stream(
        df.writeStream.outputMode("update").foreachBatch(upsert_batch), checkpoint
    )


def write_records(df: DataFrame, writer: RecordWriter, checkpoint: Folder) -> Stream:
    """Write each row with `writer` on the executors, with at-least-once semantics."""
    return Stream(df.writeStream.outputMode("update").foreach(writer), checkpoint)


def store_batches(
    df: DataFrame, batch_folders: BatchFolders, checkpoint: Folder, output_mode: str
) -> Stream:
    """Save each micro-batch for inspection. `output_mode` is append, update or complete."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not batch_folders.write(with_batch_id(batch_df, batch_id), batch_id):
            force_evaluation(batch_df)

    return Stream(
        df.writeStream.outputMode(output_mode).foreachBatch(write_batch), checkpoint
    )


def show_batches(
    df: DataFrame, checkpoint: Folder, output_mode: str, limit: int = PREVIEW_ROWS
) -> Stream:
    """Print the first rows of each batch. Spark's console sink would collect the whole batch."""

    def show_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Sorting evaluates every row, so Spark commits state for all rows, not just those shown.
        first_rows = (
            batch_df.orderBy(F.monotonically_increasing_id()).limit(limit + 1).toArrow()
        )
        preview = batch_df.sparkSession.createDataFrame(first_rows, batch_df.schema)
        with _PRINT_LOCK:
            print(f"{checkpoint.name}, batch {batch_id}")
            preview.show(limit)

    return Stream(
        df.writeStream.outputMode(output_mode).foreachBatch(show_batch), checkpoint
    )


def with_batch_id(batch_df: DataFrame, batch_id: int) -> DataFrame:
    return batch_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
