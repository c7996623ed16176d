"""Pair generation for rows that share a key, avoiding quadratic cost on very large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.functions.text import comma_join
from rollbook.operators.frames import aggregate_by
from rollbook.operators.skew import lookup_join, tiled_join
from rollbook.scratch import materialize

SMALL_GROUP_ROWS = 64


def split_by_group_size(
    rows: DataFrame, key: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups of at most ``SMALL_GROUP_ROWS`` and larger groups (None if absent)."""
    group_sizes_df = aggregate_by(rows, [key], size="count(*)")
    large_keys_df = group_sizes_df.filter(f"size > {SMALL_GROUP_ROWS}").drop("size")
    if large_keys_df.isEmpty():
        return rows, None
    large_keys_df = materialize(large_keys_df)
    large_groups_df = materialize(lookup_join(rows, large_keys_df, [key], "left_semi"))
    return lookup_join(rows, large_keys_df, [key], "left_anti"), large_groups_df


def generate_small_group_pairs(
    rows: DataFrame, key: str, columns: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return struct pairs ``a <= b`` of ``columns`` in each small group, with its ``aggregates``.

    Self-pairs are included. Each row appears in at most ``SMALL_GROUP_ROWS`` pairs.
    """
    members_expr = f"sort_array(collect_list(struct({comma_join(columns)})))"
    grouped_df = aggregate_by(rows, [key], members=members_expr, **aggregates)
    exploded_df = grouped_df.selectExpr("*", "posexplode(members) AS (place, a)")
    return exploded_df.selectExpr(
        *aggregates, "a", "explode(slice(members, place + 1, size(members))) AS b"
    )


def find_cooccurring_pairs(
    rows: DataFrame, key: str, item_col: str, value: str, min_groups: int
) -> DataFrame:
    """Return each group's values for every item pair that occurs in at least ``min_groups`` groups.

    Pairs are structs ``a < b`` of item and value. Less frequent pairs may also appear, possibly
    incomplete, and the caller must filter them out. Items must be unique within a group.

    Large groups are self-joined only on items that occur in at least ``min_groups`` large groups.
    Any other qualifying pair must also occur in a small group, so it is found there and then
    looked up in the large groups.
    """
    small_df, large_df = split_by_group_size(rows, key)
    small_pairs_df = generate_small_group_pairs(
        small_df, key, [item_col, value]
    ).filter(f"a.{item_col} < b.{item_col}")
    if large_df is None:
        return small_pairs_df

    item_flags_df = materialize(
        aggregate_by(large_df, [item_col], is_common=f"count(*) >= {min_groups}")
    )
    entries_df = lookup_join(large_df, item_flags_df, [item_col]).selectExpr(
        key, item_col, f"struct({item_col}, {value})", "is_common"
    )
    x_df, y_df = (
        entries_df.toDF(key, f"{side}_item", side, f"{side}_is_common") for side in "xy"
    )
    common_pairs_df = tiled_join(
        x_df.filter("x_is_common"), y_df.filter("y_is_common"), [key]
    )

    symmetric_expr = f"stack(2, a.{item_col}, b.{item_col}, b.{item_col}, a.{item_col}) AS (x_item, y_item)"
    candidates_df = materialize(small_pairs_df.selectExpr(symmetric_expr).distinct())
    rare_pairs_df = lookup_join(
        candidates_df, x_df.filter("NOT x_is_common"), ["x_item"], "inner"
    )
    rare_pairs_df = rare_pairs_df.join(y_df, [key, "y_item"]).filter(
        "y_is_common OR x_item < y_item"
    )

    large_pairs_df = common_pairs_df.filter("x_item < y_item").unionByName(
        rare_pairs_df
    )
    return small_pairs_df.union(
        large_pairs_df.selectExpr("least(x, y)", "greatest(x, y)")
    )
