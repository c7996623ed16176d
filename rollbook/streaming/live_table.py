"""Base class for tables that are updated incrementally by a streaming query."""

from abc import ABC, abstractmethod
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollbook.operators.frames import extend
from rollbook.operators.ordering import last_per_key
from rollbook.sources.parquet_store import ParquetStore
from rollbook.streaming.arrivals import start_foreach_batch
from rollbook.tables import Table


def with_batch_id(table: Table) -> Table:
    """Return the table definition with a ``batch_id`` column for the batch that wrote each row."""
    return replace(table, columns={**table.columns, "batch_id": "BIGINT"})


class LiveTable(ABC):
    """A merge-on-read table that stores a stream's output and checkpoint under one location.

    Each micro-batch appends only changed rows, and readers take the latest version of each key.
    Update cost therefore scales with the change rather than the table, and writes are idempotent.
    Compaction drops superseded rows whenever the table reaches ``max_folders`` folders.
    """

    table: Table

    def __init__(self, spark: SparkSession, location: str, max_folders: int = 32):
        self._store = ParquetStore(spark, location)
        self._progress = f"{location}/_progress"
        self._versions = with_batch_id(self.table)
        self._max_folders = max_folders

    @abstractmethod
    def _changes(self, stream: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`_apply`."""

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        self._store.append(self._versions, extend(changes, batch_id=str(batch_id)))
        if self._store.folder_count(self._versions) >= self._max_folders:
            self._store.replace(self._versions, self._latest())

    def _latest(self) -> DataFrame:
        return last_per_key(
            self._store.read_or_empty(self._versions), self.table.key, ["batch_id"]
        )

    def follow(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` or only for available data."""
        return start_foreach_batch(
            self._changes(stream), self._apply, self._progress, interval
        )

    def read(self) -> DataFrame:
        """Return the table as of the last completed micro-batch."""
        return self.table.conform(self._latest())
