"""Pivot and unpivot between numbered columns (subject1, subject2, ...) and one row per slot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.functions.text import comma_join
from rollbook.operators.frames import alias_expressions, aggregate_by


def unpivot_slots(
    rows: DataFrame, id_cols: Sequence[str], slots: Sequence[int], **patterns: str
) -> DataFrame:
    """Unpivot to one row per ``slot``. With ``subject="subject{}"``, slot 2 reads ``subject2``."""

    def build_slot_struct(slot: int) -> str:
        fields = {name: pattern.format(slot) for name, pattern in patterns.items()}
        return f"struct({comma_join(alias_expressions(slot=str(slot), **fields))})"

    return rows.selectExpr(
        *id_cols, f"inline(array({comma_join(map(build_slot_struct, slots))}))"
    )


def pivot_slots(
    rows: DataFrame, keys: Sequence[str], slots: Sequence[int], **patterns: str
) -> DataFrame:
    """Pivot to one row per key, with null in unused slots. Inverse of :func:`unpivot_slots`."""
    aggregates = {
        pattern.format(slot): f"max(if(slot = {slot}, {name}, NULL))"
        for name, pattern in patterns.items()
        for slot in slots
    }
    return aggregate_by(rows, keys, **aggregates)
