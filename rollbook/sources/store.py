"""The table storage interface used by the jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.frames import create_local_df
from rollbook.operators.merge import filter_new_rows
from rollbook.operators.skew import prefilter_for_join
from rollbook.session import run_in_parallel
from rollbook.tables import Table


class StoreUnreachableError(RuntimeError):
    """Raised when a store or one of its expected tables can't be opened."""


class Store(ABC):
    """A set of typed tables with one writer at a time.

    Reads are snapshots: a DataFrame read from a store is unaffected by later writes, although
    vacuuming can invalidate it.
    """

    spark: SparkSession

    # Identifier shared by all instances that point to the same underlying store.
    identity: str

    # Whether the store enforces foreign key constraints.
    foreign_keys = False

    @abstractmethod
    def has(self, table: Table) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, table: Table, *columns: str) -> DataFrame:
        """Read the table's current rows, selecting ``columns`` if any are given."""

    @abstractmethod
    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows whose keys are known to be new."""

    @abstractmethod
    def replace(self, table: Table, rows: DataFrame) -> None:
        """Atomically overwrite the table. On failure, the existing rows are preserved."""

    @abstractmethod
    def clear(self, table: Table) -> int:
        """Truncate the table, preserving its schema, and return the number of rows removed."""

    @abstractmethod
    def _create(self, table: Table) -> None:
        """Create an empty table. The table must not already exist."""

    def count(self, table: Table) -> int:
        return self.read(table).count()

    def empty(self, table: Table) -> DataFrame:
        return create_local_df(self.spark, [], table.schema)

    def read_for(self, table: Table, rows: DataFrame, *columns: str) -> DataFrame:
        """Read the table prefiltered to match ``rows`` on its first key column.

        The result may include extra rows. Prefiltering lets the cost of a small change scale with
        its own size rather than the table's.
        """
        return prefilter_for_join(self.read(table, *columns), rows, table.key[:1])

    def superseded(self, table: Table) -> list[str]:
        """Return the folders that still contain deleted or replaced rows of the table."""
        return []

    def vacuum(self, table: Table) -> list[str]:
        """Delete the superseded folders written by this process and return their paths."""
        return []

    def read_or_empty(self, table: Table) -> DataFrame:
        return self.read(table) if self.has(table) else self.empty(table)

    def read_all(self, *tables: Table) -> list[DataFrame]:
        return run_in_parallel(
            self.spark, *(partial(self.read, table) for table in tables)
        )

    def create(self, *tables: Table) -> None:
        """Create any of the tables that don't exist yet."""
        missing_tables = [table for table in tables if not self.has(table)]
        run_in_parallel(
            self.spark, *(partial(self._create, table) for table in missing_tables)
        )

    def require(self, *tables: Table) -> None:
        """Raise an error unless the store is reachable and all the tables exist."""
        missing_names = [table.name for table in tables if not self.has(table)]
        if missing_names:
            raise StoreUnreachableError(
                f"{self} has no table {', '.join(missing_names)}"
            )

    def append_together(self, rows_by_table: Mapping[Table, DataFrame]) -> None:
        """Append to several tables in order, atomically if the store supports transactions."""
        for table, rows in rows_by_table.items():
            self.append(table, rows)

    def append_absent(self, table: Table, rows: DataFrame) -> None:
        """Append only the rows whose keys aren't already stored, making the write idempotent."""
        if self.has(table):
            rows = filter_new_rows(rows, self.read(table, *table.key), table.key)
        self.append(table, rows)
