"""Find frequent values (heavy hitters) without shuffling the input rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import comma_join
from rollbook.operators.frames import extend, aggregate_by

_MAX_EMITTED_PER_TASK = 2_000
_MAX_TRACKED_PER_TASK = 10_000


def find_frequent_values(
    df: DataFrame, exprs: Mapping[str, str], min_fraction: float
) -> DataFrame:
    """Find the values that occur in at least ``min_fraction`` of all rows.

    The result has ``column_name``, ``value`` and ``estimated_rows``. ``exprs`` maps names to SQL
    expressions of the same type; nulls are ignored. Each task builds a frequent-items sketch of its
    partition, and the top counts are summed by value, so no single task has to merge all sketches.
    The error in each count is less than 0.075% of the total row count.
    """
    sketches = {
        name: f"approx_top_k({expr}, {_MAX_EMITTED_PER_TASK}, {_MAX_TRACKED_PER_TASK})"
        for name, expr in exprs.items()
    }
    with_partition_id = extend(df, _task="spark_partition_id()")
    partition_stats = aggregate_by(
        with_partition_id, ["_task"], _rows="count(*)", **sketches
    )
    # Carry the row count as a single sentinel entry under an empty column name.
    total_entry = "'', array(struct(NULL AS item, _rows AS count))"
    map_args = comma_join([total_entry, *(f"'{name}', {name}" for name in exprs)])
    entries = partition_stats.selectExpr(
        f"explode(map({map_args})) AS (column_name, top)"
    ).selectExpr("column_name", "inline(top) AS (value, held)")
    counts = aggregate_by(entries, ["column_name", "value"], estimated_rows="sum(held)")
    threshold = (
        entries.filter("column_name = ''")
        .selectExpr(f"sum(held) * {min_fraction}D")
        .scalar()
    )
    return counts.filter("value IS NOT NULL").filter(
        F.col("estimated_rows") >= threshold
    )
