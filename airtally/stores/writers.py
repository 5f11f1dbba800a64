"""Row-by-row `foreach` writers for stores without a bulk connector.

Spark copies a writer to every task, calls `open`, then `process` for each record, and always
`close`. Prefer bulk upserts where supported, since these writers run Python code for every record.
"""

from collections.abc import Callable, Sequence
from typing import Any, Protocol
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Row
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtally.session import register_module_by_value

register_module_by_value(__name__)


class RecordWriter(Protocol):
    def open(self, partition_id: int, epoch_id: int) -> bool:
        """Prepare to write one partition of a micro-batch and return whether to process it."""

    def process(self, row: Row) -> None:
        """Write one record."""

    def close(self, error: Exception | None) -> None:
        """Commit the records, or roll back on `error`, and release resources acquired in `open`."""


class StatementWriter:
    """Executes a parameterised statement per record, using one DB-API connection per task.

    The values of `columns` are bound as parameters, never interpolated into the statement. Each
    task writes in a single transaction. To make writes idempotent and order-independent, the
    statement should replace a row only when the incoming offset is higher.
    """

    def __init__(
        self, connect: Callable[[], Any], statement: str, columns: Sequence[str]
    ):
        self.connect = connect
        self.statement = statement
        self.columns = tuple(columns)
        self._connection = None
        self._cursor = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self._connection = self.connect()
        self._cursor = self._connection.cursor()
        return True

    def process(self, row: Row) -> None:
        self._cursor.execute(self.statement, [row[name] for name in self.columns])

    def close(self, error: Exception | None) -> None:
        try:
            if error is None:
                self._connection.commit()
            else:
                self._connection.rollback()
        finally:
            self._connection.close()


class ParquetRecordWriter:
    """Writes one Parquet file per task to the last subdirectory, by name, of a shared directory.

    The file is staged under a hidden name until complete. If a newer subdirectory exists once the
    file is committed, the file is also copied there.
    """

    def __init__(
        self, folder_uri: str, schema: StructType, rows_per_group: int = 50_000
    ):
        self.folder_uri = folder_uri
        self.schema = to_arrow_schema(schema)
        self.rows_per_group = rows_per_group
        self._rows: list[Row] = []
        self._files = self._folder = self._file = self._name = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self._files, self._folder = FileSystem.from_uri(self.folder_uri)
        self._name = f"records-{epoch_id}-{partition_id}-{uuid4().hex}.parquet"
        self._rows, self._file = [], None
        return True

    def process(self, row: Row) -> None:
        self._rows.append(row)
        if len(self._rows) >= self.rows_per_group:
            self._flush()

    def close(self, error: Exception | None) -> None:
        if error is None and self._rows:
            self._flush()
        if self._file is None:
            return
        self._file.close()
        if error is None:
            self._publish()
        else:
            self._files.delete_file(self._draft)

    @property
    def _draft(self) -> str:
        return f"{self._folder}/.{self._name}"

    def _target(self) -> str:
        entries = self._files.get_file_info(FileSelector(self._folder))
        return (
            f"{max(entry.path for entry in entries if not entry.is_file)}/{self._name}"
        )

    def _publish(self) -> None:
        committed_path = self._target()
        self._files.move(self._draft, committed_path)
        while (target_path := self._target()) != committed_path:
            self._files.copy_file(committed_path, self._draft)
            self._files.move(self._draft, target_path)
            committed_path = target_path

    def _flush(self) -> None:
        if self._file is None:
            self._file = pq.ParquetWriter(
                self._draft, self.schema, filesystem=self._files
            )
        columns = [list(values) for values in zip(*self._rows)]
        self._file.write_table(pa.table(columns, schema=self.schema))
        self._rows = []
