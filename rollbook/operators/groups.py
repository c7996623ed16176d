"""Skew-tolerant window calculations over groups of any size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from rollbook.functions.text import comma_join
from rollbook.operators.frames import extend, aggregate_by
from rollbook.operators.ordering import number_rows
from rollbook.operators.skew import (
    build_hot_key_condition,
    lookup_join,
    prefilter_for_join,
)
from rollbook.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class KeyGroups:
    """Rows grouped by key, with chainable methods that add per-group columns.

    A window function processes all rows of a key in one task, so only non-hot keys use windows,
    sharing one shuffle across all steps. Hot-key rows are materialized once, stay distributed,
    and get the same results from partial aggregates, joins and a global sort.
    """

    keys: tuple[str, ...]
    usual: DataFrame
    hot: DataFrame | None = None
    is_hot: str | None = None

    @classmethod
    def of(cls, rows: DataFrame, *keys: str) -> "KeyGroups":
        is_hot = build_hot_key_condition(rows, keys)
        if is_hot is None:
            return cls(keys, rows.repartition(*keys))
        non_hot_df = rows.filter(f"NOT ({is_hot})").repartition(*keys)
        return cls(keys, non_hot_df, materialize(rows.filter(is_hot)), is_hot)

    def rows(self) -> DataFrame:
        return self.usual if self.hot is None else self.usual.unionByName(self.hot)

    def _apply(self, non_hot_func: Transform, hot_func: Transform) -> "KeyGroups":
        hot_df = None if self.hot is None else hot_func(self.hot)
        return replace(self, usual=non_hot_func(self.usual), hot=hot_df)

    def transform(self, func: Transform) -> "KeyGroups":
        """Apply a transform that preserves the key columns and handles each key independently."""
        return self._apply(func, func)

    def with_lookup(self, lookup_df: DataFrame) -> "KeyGroups":
        """Left join a lookup table that has at most one row per key."""
        return self._apply(
            lambda rows: rows.join(
                prefilter_for_join(lookup_df, rows, self.keys), list(self.keys), "left"
            ),
            lambda rows: lookup_join(
                rows, materialize(lookup_df.filter(self.is_hot)), self.keys
            ),
        )

    def with_totals(self, *extra_keys: str, **aggregates: str) -> "KeyGroups":
        """Add SQL aggregates partitioned by the key columns and ``extra_keys``."""
        group = [*self.keys, *extra_keys]
        over_clause = f"OVER (PARTITION BY {comma_join(group)})"
        return self._apply(
            lambda rows: extend(
                rows,
                **{name: f"{expr} {over_clause}" for name, expr in aggregates.items()},
            ),
            lambda rows: _join_group_aggregates(rows, group, **aggregates),
        )

    def with_row_number(self, output_col: str, order_by: Sequence[str]) -> "KeyGroups":
        """Add a 1-based row number within each key. ``order_by`` must not produce ties."""

        def number_hot_rows(rows: DataFrame) -> DataFrame:
            numbered_df = number_rows(rows, "_number", [*self.keys, *order_by])
            with_start_df = _join_group_aggregates(
                numbered_df, self.keys, _first="min(_number)"
            )
            return with_start_df.selectExpr(
                *rows.columns, f"_number - _first + 1 AS {output_col}"
            )

        row_number_expr = f"bigint(row_number() {self._over(order_by)})"
        return self._apply(
            lambda rows: extend(rows, **{output_col: row_number_expr}), number_hot_rows
        )

    def with_shifted(
        self, output_col: str, value_expr: str, order_by: Sequence[str], by: int
    ) -> "KeyGroups":
        """Add ``value_expr`` at offset ``by`` within each key (lead if positive, lag if negative)."""

        def shift_hot_rows(rows: DataFrame) -> DataFrame:
            numbered_df = number_rows(rows, "_number", [*self.keys, *order_by])
            numbered_df = extend(numbered_df, _group=f"struct({comma_join(self.keys)})")
            shifted_df = numbered_df.selectExpr(
                "_group", f"_number - {by} _number", f"{value_expr} AS {output_col}"
            )
            return numbered_df.join(shifted_df, ["_group", "_number"], "left").drop(
                "_group", "_number"
            )

        lead_expr = f"lead({value_expr}, {by}) {self._over(order_by)}"
        return self._apply(
            lambda rows: extend(rows, **{output_col: lead_expr}), shift_hot_rows
        )

    def _over(self, order_by: Sequence[str]) -> str:
        return f"OVER (PARTITION BY {comma_join(self.keys)} ORDER BY {comma_join(order_by)})"


def _join_group_aggregates(
    rows: DataFrame, group: Sequence[str], **aggregates: str
) -> DataFrame:
    # A struct join key is null-safe in its fields, matching how windows partition null keys.
    keyed_df = extend(rows, _group=f"struct({comma_join(group)})")
    aggregates_df = materialize(aggregate_by(keyed_df, ["_group"], **aggregates))
    return lookup_join(keyed_df, aggregates_df, ["_group"]).drop("_group")
