"""Repair a document index that has duplicates from replays and missing events from outages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.folders import Folder, materialize
from airtally.functions.keys import event_id
from airtally.operators.keyed import skew_safe_join
from airtally.records import DOCUMENT, EVENT, EVENT_KEY

_DETAIL_COLUMNS = [name for name in EVENT.names if name not in EVENT_KEY]


@dataclass(frozen=True)
class RepairedIndex:
    """An index with one document per event, stored as numbered generations in a folder."""

    folder: Folder

    def read(self) -> DataFrame:
        return self.folder.read_only(
            [latest.name for latest in self.folder.children()[-1:]], DOCUMENT
        )

    def repair(self, exported: DataFrame, events: DataFrame) -> DataFrame:
        """Write the next generation and return the report from `repair_index`.

        Starts from the latest generation. Documents `exported` from the original index are
        included only for events that the generation does not already contain.
        """
        current = self.read()
        documents = current.unionByName(
            skew_safe_join(exported, current, EVENT_KEY, "anti")
        )
        generation = self.folder / f"generation-{len(self.folder.children()):08d}"
        return repair_index(documents, events, generation)


def repair_index(documents: DataFrame, events: DataFrame, target: Folder) -> DataFrame:
    """Write an index with one document per event in either input and return a per-event report.

    Among duplicates, the document with the smallest id is kept unchanged. The report contains its
    `kept_doc_id` (null for added documents), the number of duplicates `removed`, and an
    `in_archive` flag.
    """
    if target.exists():
        raise FileExistsError(f"{target.path} already holds an index")
    indexed = documents.select(
        *EVENT_KEY, F.struct("doc_id", *_DETAIL_COLUMNS).alias("document")
    )
    archived = events.select(*EVENT_KEY, F.struct(*_DETAIL_COLUMNS).alias("event"))
    reconciled = materialize(
        indexed.unionByName(archived, allowMissingColumns=True)
        .groupBy(*EVENT_KEY)
        .agg(
            F.min("document").alias("document"),
            F.count("document").alias("documents"),
            F.max("event").alias("event"),
        )
    )
    is_indexed = F.col("documents") > 0
    existing_docs = reconciled.filter(is_indexed).select(*EVENT_KEY, "document.*")
    missing_events = reconciled.filter(~is_indexed).select(*EVENT_KEY, "event.*")
    new_docs = _with_unused_ids(missing_events, documents)
    target.write_once(existing_docs.unionByName(new_docs).select(*DOCUMENT.names))
    return reconciled.select(
        *EVENT_KEY,
        F.col("document.doc_id").alias("kept_doc_id"),
        F.greatest(F.col("documents") - 1, F.lit(0)).alias("removed"),
        F.col("event").isNotNull().alias("in_archive"),
    )


def _with_unused_ids(events: DataFrame, documents: DataFrame) -> DataFrame:
    """Set `doc_id` to the event id or, on collision, to an id that sorts after all existing ids."""
    existing_ids = documents.select("doc_id", F.lit(True).alias("taken"))
    fallback_id = F.concat(documents.agg(F.max("doc_id")).scalar(), "doc_id")
    return (
        events.withColumn("doc_id", event_id())
        .join(existing_ids, "doc_id", "left")
        .withColumn(
            "doc_id", F.when(F.col("taken"), fallback_id).otherwise(F.col("doc_id"))
        )
        .drop("taken")
    )
