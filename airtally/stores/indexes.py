"""Document indexes backed by Elasticsearch or files. Both are created on first write."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.folders import Folder, create_empty_df
from airtally.records import DOCUMENT, EVENT, TEXT, TIME, build_schema
from airtally.stores.tables import TableSpec
from airtally.streaming.queries import Stream

# An index with one document per event, holding its most recently delivered version.
EVENT_DOCUMENTS = TableSpec(
    build_schema(DOCUMENT, landed_at=TIME),
    ("doc_id",),
    build_schema(landed_at=TIME, all_artists=TEXT),
)

# The JSON writer would otherwise truncate timestamps to milliseconds.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_ALLOW_MISSING_INDEX_OPTIONS = {"es.index.read.missing.as.empty": "true"}
_VERSIONED_UPSERT_OPTIONS = {
    "es.mapping.id": "doc_id",
    "es.mapping.version": "version",
    "es.mapping.version.type": "external_gte",
    "es.mapping.exclude": "version",
}

# Versions must not be negative, even for timestamps before the Unix epoch.
_VERSION_AT_EPOCH = 1 << 60


class DocumentIndex(Protocol):
    def read(self) -> DataFrame:
        """Read all documents."""

    def sink(self, documents: DataFrame, checkpoint: Folder) -> Stream:
        """Append each row of a stream as a document."""


@dataclass(frozen=True)
class FileIndex:
    """Stores `EVENT` documents in Parquet, ORC or JSON files. Batch replays are idempotent."""

    folder: Folder
    file_format: str = "parquet"

    def read(self) -> DataFrame:
        if not self.folder.exists():
            return create_empty_df(self.folder.spark, EVENT)
        reader = self.folder.spark.read.options(**_TIMESTAMP_OPTIONS)
        return reader.load(self.folder.path, self.file_format, EVENT)

    def sink(self, documents: DataFrame, checkpoint: Folder) -> Stream:
        writer = documents.writeStream.format(self.file_format).outputMode("append")
        return Stream(
            writer.options(path=self.folder.path, **_TIMESTAMP_OPTIONS), checkpoint
        )


@dataclass(frozen=True)
class ElasticsearchIndex:
    """An Elasticsearch index accessed through elasticsearch-hadoop.

    `sink` uses auto-generated IDs, so replaying a batch creates duplicates. `upsert` writes
    `EVENT_DOCUMENTS` keyed by `doc_id`, which makes the index usable as a keyed table.
    """

    spark: SparkSession
    nodes: str
    resource: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "org.elasticsearch.spark.sql"

    def read(self) -> DataFrame:
        return self.spark.read.format(self.connector).options(**self._options()).load()

    def sink(self, documents: DataFrame, checkpoint: Folder) -> Stream:
        writer = documents.writeStream.format(self.connector).outputMode("append")
        return Stream(writer.options(**self._options()), checkpoint)

    def upsert(self, df: DataFrame) -> None:
        """Upsert the latest record for each event, using `landed_at` as the external version.

        Stale versions are filtered out because the index would reject them and fail the batch.
        This check reads only documents at or after the batch's earliest `landed_at`.
        """
        df = EVENT_DOCUMENTS.bind(df)
        min_landed_micros = df.agg(F.min(F.unix_micros("landed_at"))).first()[0]
        reader = self.spark.read.format(self.connector).schema(EVENT_DOCUMENTS.row)
        stored_df = reader.options(
            **self._options(), **_ALLOW_MISSING_INDEX_OPTIONS
        ).load()
        recent_df = stored_df.filter(
            F.col("landed_at") >= F.timestamp_micros(F.lit(min_landed_micros or 0))
        )
        latest_df = EVENT_DOCUMENTS.winners(
            df.unionByName(recent_df.join(df, "doc_id", "semi"))
        )
        versioned_df = latest_df.withColumn(
            "version", F.unix_micros("landed_at") + _VERSION_AT_EPOCH
        )
        options = {**self._options(), **_VERSIONED_UPSERT_OPTIONS}
        versioned_df.write.format(self.connector).options(**options).mode(
            "append"
        ).save()

    def _options(self) -> dict[str, str]:
        return {
            "es.nodes": self.nodes,
            "es.resource": self.resource,
            "es.index.auto.create": "true",
            **self.options,
        }
