"""A table store backed by versioned folders of Parquet files."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.frames import to_parquet_bytes
from rollbook.sources.folders import Folder, OwnFolder, write_marked
from rollbook.sources.store import Store, StoreUnreachableError
from rollbook.tables import Table

_FULL, _ADDED = "full", "added"
_EMPTY_FILE_NAME = "no-rows.parquet"

# Version folders created by this process, keyed by URI. Only these are ever deleted.
_own_versions: dict[str, OwnFolder] = {}


class ParquetStore(Store):
    """Stores tables under one location, with a numbered version folder for each write.

    A table consists of its latest ``NNNNNNNN-full`` folder plus any later ``NNNNNNNN-added``
    folders. Only folders with Spark's ``_SUCCESS`` marker are read, so writes are atomic, and
    no file is ever overwritten.

    If ``base``, a folder of ``<table>.parquet`` datasets, is given, the store starts as a shallow
    clone of those tables. They are read in place and never modified, so no data is copied.
    """

    def __init__(self, spark: SparkSession, location: str, base: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, location)
        self._base = Folder(spark, base) if base else None
        self.identity = self._folder.uri

    def __str__(self) -> str:
        return self._folder.location

    def _current(self, table: Table) -> list[str]:
        base_dataset = f"{table.name}.parquet"
        active_folders = []
        if self._base and self._base.exists(base_dataset):
            active_folders.append(f"{self._base.location}/{base_dataset}")
        for marker in self._folder.glob(f"{table.name}/[0-9]*/_SUCCESS"):
            folder = marker.removesuffix("/_SUCCESS")
            active_folders = (
                [folder] if folder.endswith(_FULL) else [*active_folders, folder]
            )
        return active_folders

    def _all_writes(self, table: Table) -> list[str]:
        return self._folder.glob(f"{table.name}/[0-9]*")

    def _new_version(self, table: Table, kind: str) -> str:
        version_numbers = (
            int(path.rpartition("/")[2].split("-")[0])
            for path in self._all_writes(table)
        )
        version = f"{table.name}/{max(version_numbers, default=0) + 1:08d}-{kind}"
        _own_versions[f"{self.identity}/{version}"] = self._folder.new_child(version)
        return version

    def _write(self, table: Table, rows: DataFrame, kind: str) -> None:
        write_marked(
            table.conform(rows), f"{self}/{self._new_version(table, kind)}", "append"
        )

    def _create(self, table: Table) -> None:
        version = self._new_version(table, _FULL)
        self._folder.write(
            f"{version}/{_EMPTY_FILE_NAME}", to_parquet_bytes([], table.schema)
        )
        self._folder.write(f"{version}/_SUCCESS", b"")

    def has(self, table: Table) -> bool:
        return bool(self._current(table))

    def read(self, table: Table, *columns: str) -> DataFrame:
        folders = self._current(table)
        if not folders:
            raise StoreUnreachableError(f"{self} has no table {table.name}")
        rows = self.spark.read.schema(table.schema).parquet(*folders)
        return rows.selectExpr(*columns) if columns else rows

    def append(self, table: Table, rows: DataFrame) -> None:
        self._write(table, rows, _ADDED)

    def replace(self, table: Table, rows: DataFrame) -> None:
        self._write(table, rows, _FULL)

    def clear(self, table: Table) -> int:
        row_count = self.count(table)
        self._create(table)
        return row_count

    def folder_count(self, table: Table) -> int:
        """Return the number of folders scanned when reading the table."""
        return len(self._current(table))

    def compact(self, table: Table, min_folders: int = 2) -> None:
        """Compact a table with at least ``min_folders`` folders into one, rebalancing its files."""
        if self.folder_count(table) >= min_folders:
            self.replace(table, self.read(table).hint("rebalance"))

    def _unused(self, table: Table) -> list[str]:
        return sorted(set(self._all_writes(table)) - set(self._current(table)))

    def superseded(self, table: Table) -> list[str]:
        empty_files = self._folder.glob(f"{table.name}/[0-9]*/{_EMPTY_FILE_NAME}")
        return [
            folder
            for folder in self._unused(table)
            if f"{folder}/{_EMPTY_FILE_NAME}" not in empty_files
        ]

    def vacuum(self, table: Table) -> list[str]:
        owned_folders = [
            folder for folder in self._unused(table) if folder in _own_versions
        ]
        for folder in owned_folders:
            _own_versions[folder].remove()
            del _own_versions[folder]
        return owned_folders

    def rows_in_files(self, table: Table) -> int:
        """Count the rows in all of the table's remaining version folders, including unused ones."""
        reader = self.spark.read.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{self}/{table.name}").count()
