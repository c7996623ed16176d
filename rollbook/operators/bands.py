"""Range join of integer values to the closed intervals that contain them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.frames import extend


def band_join(
    df: DataFrame,
    value_col: str,
    bands: DataFrame,
    bound_cols: tuple[str, str],
    usual: tuple[int, int],
    how: str = "inner",
) -> DataFrame:
    """Join each row to every band whose ``bound_cols`` contain its ``value_col``, inclusive.

    Each band is exploded into one bucket per integer it covers in the ``usual`` range, which turns
    the range join into a hash join. Values below and above that range share one overflow bucket on
    each side, so even a very wide band adds few rows and still matches exactly. Nulls never match.
    """
    low, high = bound_cols

    def to_bucket(column: str) -> str:
        return f"least(greatest({column}, {usual[0] - 1}), {usual[1] + 1})"

    buckets_expr = f"explode(sequence({to_bucket(low)}, {to_bucket(high)}))"
    exploded_bands = extend(bands.filter(f"{low} <= {high}"), _entry=buckets_expr)
    condition = f"{to_bucket(value_col)} = _entry AND {value_col} >= {low} AND {value_col} <= {high}"
    return df.join(exploded_bands, F.expr(condition), how).drop("_entry")
