"""Input tables in a data directory: one Parquet file or directory each, named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from airtally import records
from airtally.folders import FILES_PER_BATCH, Folder
from airtally.sources.events import SCRAPER_COLUMNS, EventFiles
from airtally.stores.topics import FileTopic

# Set this Spark config to "true" when event files use the scrapers' column names.
SCRAPER_COLUMNS_SETTING = "spark.airtally.scraperColumns"


class Tables:
    """Reads the input tables of the built-in jobs with their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._folder = Folder(spark, str(data_dir))
        use_scraper_columns = spark.conf.get(SCRAPER_COLUMNS_SETTING, "false") == "true"
        self._event_columns = SCRAPER_COLUMNS if use_scraper_columns else {}

    @property
    def archive(self) -> EventFiles:
        """Events from the stations' daily archive files."""
        return EventFiles(self.location("broadcasts"), file_columns=self._event_columns)

    @property
    def feed(self) -> EventFiles:
        """Events from the stations' live feed."""
        return EventFiles(
            self.location("live_broadcasts"), file_columns=self._event_columns
        )

    def topic(self, name: str) -> FileTopic:
        """Return the named topic from the message log."""
        return FileTopic(self.location("topic_messages"), name)

    def log(self) -> DataFrame:
        """Read the retained messages from all topics."""
        return self.location("topic_messages").read(records.MESSAGE)

    def stream_log(self) -> DataFrame:
        """Stream existing and new messages from all topics."""
        return self.location("topic_messages").stream(records.MESSAGE, FILES_PER_BATCH)

    def documents(self) -> DataFrame:
        """Read the document index export."""
        return self.location("index_documents").read(records.DOCUMENT)

    def stored_counts(self) -> DataFrame:
        """Read the export of the count table that is written in bulk."""
        return self.location("stored_counts").read(records.STORED_COUNT)

    def mirror_counts(self) -> DataFrame:
        """Read the export of the count table that is written row by row."""
        return self.location("mirror_counts").read(records.STORED_COUNT)

    def stored_offsets(self) -> DataFrame:
        """Read the consumer's offsets. Only this table may be missing, as on the first run."""
        return (self._folder / "stored_offsets.parquet").read(records.STORED_OFFSET)

    def saved_totals(self) -> DataFrame:
        """Read the per-artist totals that were saved with the stored offsets."""
        return self.location("saved_artist_totals").read(records.ARTIST_TOTAL)

    def as_written(self, name: str) -> DataFrame:
        """Read a table with its inferred schema, so missing columns are not filled with nulls."""
        return self._folder.spark.read.parquet(self.location(name).path)

    def location(self, name: str) -> Folder:
        """Return a table's file or directory, raising `FileNotFoundError` if it is missing."""
        table = self._folder / f"{name}.parquet"
        if not table.exists():
            raise FileNotFoundError(f"no table {name} at {table.path}")
        return table
