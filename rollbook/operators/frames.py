"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import cache, reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def alias_expressions(**expressions: str) -> list[str]:
    """Alias each SQL expression to its keyword argument name."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def extend(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add a column for each SQL expression."""
    return rows.selectExpr("*", *alias_expressions(**expressions))


def break_codegen_stage(rows: DataFrame) -> DataFrame:
    """Split whole-stage codegen at this point, leaving the rows unchanged.

    Spark compiles a chain of projections into one method, and the JVM doesn't JIT-compile methods
    larger than 8,000 bytes. Inserting a single-row generator starts a new method.
    """
    return rows.selectExpr("*", "explode(array(0)) AS _once").drop("_once")


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by ``keys`` and compute a column for each SQL aggregate."""
    return rows.groupBy(*keys).agg(*map(F.expr, alias_expressions(**aggregates)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


@cache
def _parse_schema(schema: str) -> StructType:
    return StructType.fromDDL(schema)


def _to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    records = [dict(zip(_parse_schema(schema).names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(_parse_schema(schema)))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples that has size statistics and needs no Python worker."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), _parse_schema(schema))


def to_parquet_bytes(rows: Iterable[Sequence], schema: str) -> bytes:
    """Serialise a small number of tuples to Parquet without running a Spark job."""
    sink = pa.BufferOutputStream()
    pq.write_table(_to_arrow_table(rows, schema), sink, store_decimal_as_integer=True)
    return sink.getvalue().to_pybytes()
