"""Diff and upsert operations on two tables that share a unique key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.functions.text import comma_join
from rollbook.operators.frames import extend
from rollbook.operators.skew import prefilter_for_join


def filter_new_rows(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``."""
    return df.join(
        prefilter_for_join(existing_df.selectExpr(*keys), df, keys),
        list(keys),
        "left_anti",
    )


def diff_by_key(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join target and source by key, with the target's non-key columns as ``old`` and ``new``.

    The struct is null on the side that lacks the key. ``action`` is what an upsert would do:
    'inserted', 'updated', 'unchanged', or 'kept' if the source lacks the key. Value comparison
    is null-safe.
    """
    value_struct = f"struct({comma_join(column for column in target_df.columns if column not in keys)})"
    joined_df = target_df.selectExpr(*keys, f"{value_struct} AS old").join(
        source_df.selectExpr(*keys, f"{value_struct} AS new"), list(keys), how
    )
    action = """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept'
                     WHEN old = new THEN 'unchanged' ELSE 'updated' END"""
    return extend(joined_df, action=action)


def plan_upsert(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows with their upsert ``action`` and, for updates, the ``old`` values."""
    diff_df = diff_by_key(
        prefilter_for_join(target_df, source_df, keys), source_df, keys, "right"
    )
    return diff_df.selectExpr(
        *keys, "new.*", "action", "if(action = 'updated', old, NULL) AS old"
    )


def apply_upsert(
    target_df: DataFrame, actions_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union the output of :func:`plan_upsert` with the unmatched target rows, labelled 'kept'."""
    unmatched_df = extend(
        target_df.join(actions_df.select(*keys), list(keys), "left_anti"),
        action="'kept'",
    )
    return actions_df.unionByName(unmatched_df, allowMissingColumns=True)
