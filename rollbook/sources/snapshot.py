"""A read-only folder of ``<table>.parquet`` datasets, and scratch stores initialized from it."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.scratch import new_scratch_location
from rollbook.sources.journal import Journal
from rollbook.sources.parquet_store import ParquetStore
from rollbook.sources.text_files import write_text_files
from rollbook.tables import Table


class Snapshot:
    """Read-only access to the tables in a folder, using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def __getitem__(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(
            f"{self.folder}/{table.name}.parquet"
        )

    def read_all(self, *tables: Table) -> list[DataFrame]:
        return [self[table] for table in tables]

    def copy(self) -> ParquetStore:
        """Return a new store initialized with the snapshot's tables."""
        return ParquetStore(
            self.spark, new_scratch_location(self.spark), base=self.folder
        )

    def empty_store(self) -> ParquetStore:
        return ParquetStore(self.spark, new_scratch_location(self.spark))

    def journal(self) -> Journal:
        """Return a new journal that extends the snapshot's audit log."""
        return Journal(self.spark, new_scratch_location(self.spark), base=self.folder)

    def text_files(self, lines_table: Table) -> str:
        """Rebuild the source text files from a table of lines and return their folder."""
        location = new_scratch_location(self.spark)
        write_text_files(self[lines_table], location)
        return location
