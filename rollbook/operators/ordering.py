"""Ordered deduplication and row numbering without moving a whole group into one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from rollbook.functions.text import comma_join
from rollbook.operators.frames import extend, create_local_df, aggregate_by
from rollbook.scratch import materialize


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = [column for column in df.columns if column not in keys]
    agg_expr = (
        f"{agg_func}(struct({comma_join(value_cols)}), struct({comma_join(order_by)}))"
    )
    return aggregate_by(df, keys, _picked=agg_expr).selectExpr(*keys, "_picked.*")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row for each key, using partial aggregation before the shuffle."""
    return _pick_per_key(df, keys, order_by, "min_by")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key."""
    return _pick_per_key(df, keys, order_by, "max_by")


def get_earliest_candidates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Return a few ``order_by`` values per key, including the earliest, with partial ``aggregates``.

    Taking the minimum of a struct forces a sort-based aggregation. To allow hash aggregation, this
    packs the low bits of the integer columns into one bigint and takes its minimum, grouping by
    the high bits and the remaining columns.
    """
    dtypes = dict(df.dtypes)
    int_cols = [column for column in order_by if dtypes[column] in ("int", "bigint")]
    other_cols = [column for column in order_by if column not in int_cols]
    bit_width = 63 // max(len(int_cols), 1)
    mask = (1 << bit_width) - 1
    shifts = {c: i * bit_width for i, c in enumerate(reversed(int_cols))}
    high_bits = {
        f"_high_{c}": f"shiftright(bigint({c}), {bit_width})" for c in int_cols
    }
    low_bits = (f"shiftleft(coalesce({c}, 0) & {mask}L, {shifts[c]})" for c in int_cols)
    min_expr = f"min({' | '.join(['0L', *low_bits])})"
    grouped_df = aggregate_by(
        extend(df, **high_bits),
        [*keys, *other_cols, *high_bits],
        _low=min_expr,
        **aggregates,
    )

    def unpack_column(column: str) -> str:
        value_expr = f"shiftleft(_high_{column}, {bit_width}) | (shiftright(_low, {shifts[column]}) & {mask}L)"
        return f"CAST({value_expr} AS {dtypes[column]}) AS {column}"

    return grouped_df.selectExpr(
        *keys, *other_cols, *map(unpack_column, int_cols), *aggregates
    )


def add_file_positions(materialized_df: DataFrame) -> DataFrame:
    """Add the file name (``_file``) and row index (``_place``) to a materialized table."""
    return extend(
        materialized_df, _file="_metadata.file_name", _place="_metadata.row_index"
    )


def _part_file_sort_key(file_name: str) -> tuple[int, int, str]:
    return int(file_name.split("-")[1]), len(file_name), file_name


def number_rows_by_position(
    positioned_df: DataFrame, output_col: str
) -> tuple[DataFrame, int]:
    """Convert file positions to 1-based row numbers; return the DataFrame and its row count.

    The input must consist of whole, unfiltered tables. A row's number is its row index plus its
    file's cumulative offset, so it is stable across task retries. One count per file is collected
    to the driver.
    """
    row_counts = dict(positioned_df.groupBy("_file").count().collect())
    files = sorted(row_counts, key=_part_file_sort_key)
    offsets = zip(
        files, accumulate(map(row_counts.get, files), initial=1), strict=False
    )
    offsets_df = create_local_df(
        positioned_df.sparkSession, offsets, "_file STRING, _start BIGINT"
    )
    numbered_df = positioned_df.join(offsets_df, "_file").selectExpr(
        "* EXCEPT (_file, _place, _start)", f"_start + _place AS {output_col}"
    )
    return numbered_df, sum(row_counts.values())


def number_rows_in_write_order(
    materialized_df: DataFrame, output_col: str
) -> DataFrame:
    """Add a 1-based row number to a materialized table, in write order."""
    if len(materialized_df.inputFiles()) <= 1:
        return extend(materialized_df, **{output_col: "_metadata.row_index + 1"})
    return number_rows_by_position(add_file_positions(materialized_df), output_col)[0]


def number_rows(df: DataFrame, output_col: str, order_by: Sequence[str]) -> DataFrame:
    """Add a 1-based row number ordered by ``order_by``, using a distributed global sort."""
    return number_rows_in_write_order(materialize(df.orderBy(*order_by)), output_col)
