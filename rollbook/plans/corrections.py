"""Corrections to stored data: updating re-sent students and marks, and deduplicating names."""

from pyspark.sql import DataFrame

from rollbook.operators.dimensions import Dimension
from rollbook.operators.groups import KeyGroups
from rollbook.operators.ordering import last_per_key
from rollbook.operators.skew import lookup_join
from rollbook.plans.admission import STUDENT_VALUES, only_if
from rollbook.plans.normalise import DEPARTMENT_DIMENSION, SUBJECT_DIMENSION
from rollbook.plans.roster import (
    ROSTER_RULES,
    validate_and_group_by_student,
    unpivot_mark_slots,
)
from rollbook.tables import MARKS, POSITION_KEY, STUDENTS, Table

# Order by export time before delivery order so a late-arriving file can't overwrite newer data.
_RECENCY_ORDER = ("exported_at", *POSITION_KEY)

UNRESOLVED_SLOTS = Table(
    "unresolved_slots",
    {
        "file_id": "BIGINT",
        "line_no": "BIGINT",
        "slot": "INT",
        "student_id": "BIGINT",
        "department": "STRING",
        "subject": "STRING",
        "score": "INT",
    },
    key=(*POSITION_KEY, "slot", "student_id", "department", "subject", "score"),
)
MERGED_IDS = Table(
    "merged_ids",
    {"table_name": "STRING", "old_id": "BIGINT", "new_id": "BIGINT"},
    key=("table_name", "old_id", "new_id"),
)


def validate_students(roster_df: DataFrame) -> DataFrame:
    """Return each row's ``failed`` rules, with typed student columns if valid or ``raw`` if not."""
    is_invalid = ROSTER_RULES.any_broken()
    attribute_cols = [column for column in STUDENT_VALUES if column in STUDENTS.columns]
    validated_df = validate_and_group_by_student(roster_df).rows()
    return validated_df.selectExpr(
        *_RECENCY_ORDER,
        f"{ROSTER_RULES.all_broken()} AS failed",
        *only_if(is_invalid, "raw"),
        *only_if(f"NOT {is_invalid}", "student_id", "department_key", *attribute_cols),
    )


def get_latest_students(valid_df: DataFrame, departments_df: DataFrame) -> DataFrame:
    """Return the most recently exported record for each student."""
    students_df = DEPARTMENT_DIMENSION.with_ids(valid_df, departments_df).selectExpr(
        *STUDENTS.columns, *_RECENCY_ORDER
    )
    return last_per_key(students_df, STUDENTS.key, _RECENCY_ORDER)


def resolve_resent_slots(
    roster_df: DataFrame,
    students_df: DataFrame,
    departments_df: DataFrame,
    subjects_df: DataFrame,
) -> DataFrame:
    """Unpivot valid rows of existing students into slots; ``subject_id`` is null if unresolved."""
    existing_df = students_df.selectExpr(
        "student_id AS student_key", "true AS is_stored"
    )
    df = validate_and_group_by_student(roster_df).with_lookup(existing_df).rows()
    df = df.filter(f"is_stored AND {ROSTER_RULES.none_broken()}")
    df = DEPARTMENT_DIMENSION.with_ids(
        df, DEPARTMENT_DIMENSION.stored_members(departments_df)
    )
    slots_df = unpivot_mark_slots(
        df, *_RECENCY_ORDER, "student_id", "department", "department_id"
    )
    slots_df = SUBJECT_DIMENSION.with_ids(
        slots_df, SUBJECT_DIMENSION.stored_members(subjects_df)
    )
    return slots_df.selectExpr(*UNRESOLVED_SLOTS.columns, "exported_at", "subject_id")


def get_latest_marks(slots_df: DataFrame) -> DataFrame:
    """Return the most recently exported record for each mark with a resolved subject."""
    marks_df = slots_df.filter("subject_id IS NOT NULL").selectExpr(
        *MARKS.columns, *_RECENCY_ORDER
    )
    return last_per_key(marks_df, MARKS.key, _RECENCY_ORDER)


def map_duplicate_ids(dimension: Dimension, existing_df: DataFrame) -> DataFrame:
    """Map each duplicate's ``old_id`` to ``new_id``, the lowest id with the same normalised name."""
    keyed_df = existing_df.selectExpr(
        f"{dimension.id} AS old_id",
        f"{dimension.fold(dimension.name)} AS {dimension.key}",
        *dimension.scope,
    )
    resolved_df = dimension.with_ids(keyed_df, dimension.stored_members(existing_df))
    return resolved_df.selectExpr("old_id", f"{dimension.id} AS new_id").filter(
        "old_id != new_id"
    )


def remap_ids(df: DataFrame, id_col: str, mapping_df: DataFrame) -> DataFrame:
    """Replace each ``old_id`` in ``id_col`` with its ``new_id``."""
    joined_df = lookup_join(
        df, mapping_df.selectExpr(f"old_id AS {id_col}", "new_id"), [id_col]
    )
    return joined_df.selectExpr(
        *(f"coalesce(new_id, {c}) AS {c}" if c == id_col else c for c in df.columns)
    )


def drop_merged_rows(df: DataFrame, id_col: str, mapping_df: DataFrame) -> DataFrame:
    """Drop the rows whose ``id_col`` matches an ``old_id``."""
    return lookup_join(
        df, mapping_df.selectExpr(f"old_id AS {id_col}"), [id_col], "left_anti"
    )


def plan_mark_moves(marks_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Label the marks of merged subjects as 'moved', or 'dropped' if the student already has one.

    Only marks in the affected subjects are shuffled. On conflict, the lowest subject id is kept.
    """
    affected_df = mapping_df.selectExpr("old_id", "new_id").union(
        mapping_df.selectExpr("new_id", "new_id")
    )
    affected_df = affected_df.distinct().toDF("subject_id", "new_subject_id")
    candidates_df = lookup_join(marks_df, affected_df, ["subject_id"], "inner")
    student_groups = KeyGroups.of(candidates_df, "student_id")
    return (
        student_groups.with_totals("new_subject_id", survivor="min(subject_id)")
        .rows()
        .filter("subject_id != new_subject_id")
        .selectExpr(
            "student_id",
            "subject_id AS old_subject_id",
            "new_subject_id",
            "score",
            "if(subject_id = survivor, 'moved', 'dropped') AS action",
        )
    )
