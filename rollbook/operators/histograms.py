"""Exact ranks and quantiles of low-cardinality columns, such as scores and GPAs.

Rows are pre-aggregated, so windows process one row per distinct value regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.functions.text import comma_join
from rollbook.operators.frames import extend, aggregate_by


def build_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return ``frequency`` and the ``below``, ``above`` and ``total`` counts per key and value.

    A null value gets its own row and frequency, but is excluded from the other counts.
    """
    non_null_frequency = f"if({value_col} IS NULL, 0, frequency)"
    partition_clause = f"PARTITION BY {comma_join(keys)}" if keys else ""
    histogram_df = extend(
        aggregate_by(df, [*keys, value_col], frequency="count(*)"),
        below=f"sum({non_null_frequency}) OVER ({partition_clause} ORDER BY {value_col}) - {non_null_frequency}",
        total=f"sum({non_null_frequency}) OVER ({partition_clause})",
    )
    return extend(histogram_df, above=f"total - below - {non_null_frequency}")


def value_at_rank(value_col: str, rank: str) -> str:
    """Return a SQL aggregate over :func:`build_histogram` rows for the value at 1-based ``rank``."""
    return f"max(if(below < {rank}, {value_col}, NULL))"
