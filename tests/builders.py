"""Builders for test rows, DataFrames and data folders. All test data is synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtally import records
from airtally.folders import Folder
from airtally.plans.defaults import ARTIST, TOPIC

START = datetime(2025, 1, 20, tzinfo=UTC)

SCHEMAS = {
    "broadcasts": records.LANDED_EVENT,
    "live_broadcasts": records.LANDED_EVENT,
    "index_documents": records.DOCUMENT,
    "topic_messages": records.MESSAGE,
    "stored_counts": records.STORED_COUNT,
    "mirror_counts": records.STORED_COUNT,
    "stored_offsets": records.STORED_OFFSET,
    "saved_artist_totals": records.ARTIST_TOTAL,
}


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def event(aired_at=START, radio="alpha", artist=ARTIST, title="one", **fields) -> dict:
    """Build an event row. `landed_at` defaults to `aired_at`, or to `START` if that is None."""
    defaults = {"landed_at": aired_at or START}
    return (
        dict(aired_at=aired_at, radio=radio, artist=artist, title=title)
        | defaults
        | fields
    )


def payload(count, radio="alpha", artist=ARTIST, title="one") -> bytes:
    return json.dumps(
        {"radio": radio, "artist": artist, "title": title, "count": count}
    ).encode()


def message(offset, value, partition=0, topic=TOPIC, key=None, time=START) -> dict:
    return dict(
        zip(records.MESSAGE.names, (key, value, topic, partition, offset, time, 0))
    )


def stored_count(count, radio="alpha", artist=ARTIST, title="one") -> dict:
    return {"radio": radio, "title": title, "artist": artist, "play_count": count}


def stored_offset(offset, partition=0, topic=TOPIC) -> dict:
    return {"topic": topic, "partition_id": partition, "last_offset": offset}


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    return make_df(spark, schema, (dict(zip(schema.names, row)) for row in rows))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted nulls first, with timestamps in UTC."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


class DataFolder:
    """A folder of initially empty Parquet tables that tests can append files to."""

    def __init__(self, root: Path):
        self.root = root
        self.path = str(root)
        for table_name in SCHEMAS:
            self.land(table_name, [])

    def land(self, table_name: str, rows: Iterable[dict]) -> None:
        folder = self.root / f"{table_name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        file = folder / f"part-{len(list(folder.iterdir())):04d}.parquet"
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        pq.write_table(_to_arrow_table(SCHEMAS[table_name], rows), folder / ".landing")
        (folder / ".landing").rename(file)


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def simulate_crash_before_commit(checkpoint: Folder) -> None:
    """Delete the latest commit, as if the query crashed after writing that batch's output."""
    commits_dir = Path(checkpoint.path) / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
