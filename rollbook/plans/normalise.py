"""Normalise accepted roster rows into departments, students, subjects and marks."""

from pyspark.sql import DataFrame

from rollbook.functions.text import normalise_name, trim_to_null
from rollbook.operators.constraints import require_unique
from rollbook.operators.dimensions import Dimension
from rollbook.operators.frames import extend
from rollbook.operators.merge import filter_new_rows
from rollbook.operators.slots import unpivot_slots
from rollbook.plans.roster import valid_department_expr
from rollbook.scratch import materialize
from rollbook.tables import MARKS, POSITION_KEY, SLOTS

DEPARTMENT_DIMENSION = Dimension(
    "department_id", "department_name", key="department_key"
)
SUBJECT_DIMENSION = Dimension(
    "subject_id", "subject_name", key="subject_key", scope=("department_id",)
)


def extract_department_names(roster: DataFrame) -> DataFrame:
    """Extract each raw row's trimmed ``department`` and ``department_key`` without parsing other fields."""
    trimmed = roster.selectExpr(*POSITION_KEY, f"{trim_to_null('department')} AS text")
    department_names = extend(trimmed, department=valid_department_expr("text"))
    return extend(department_names, department_key=normalise_name("department"))


def resolve_departments(
    department_names: DataFrame, stored_departments: DataFrame
) -> DataFrame:
    """Return the referenced departments, existing or new, with their ids."""
    return DEPARTMENT_DIMENSION.get_or_create(
        department_names, "department", POSITION_KEY, stored_departments
    )


def resolve_roster_departments(
    roster: DataFrame, stored_departments: DataFrame
) -> DataFrame:
    """Resolve the departments of all rows in a raw roster, including invalid rows."""
    return resolve_departments(extract_department_names(roster), stored_departments)


def get_new_students(outcomes: DataFrame, departments: DataFrame) -> DataFrame:
    """Return the inserted rows with their department ids, materialized if the lookup needs a shuffle."""
    students = DEPARTMENT_DIMENSION.with_ids(
        outcomes.filter("outcome = 'inserted'"), departments
    )
    return (
        students if DEPARTMENT_DIMENSION.are_few(departments) else materialize(students)
    )


def resolve_subjects(students: DataFrame, stored_subjects: DataFrame) -> DataFrame:
    """Resolve the subjects that new students have marks in. Subject names are scoped to a department."""
    slots = unpivot_slots(
        students, [*POSITION_KEY, "department_id"], SLOTS, subject="subject{}"
    )
    populated_slots = slots.filter("subject IS NOT NULL")
    return SUBJECT_DIMENSION.get_or_create(
        populated_slots, "subject", [*POSITION_KEY, "slot"], stored_subjects
    )


def get_new_marks(
    students: DataFrame, subjects: DataFrame, stored_marks: DataFrame
) -> DataFrame:
    """Return the marks of new students, excluding any already written by an interrupted load."""
    column_patterns = {"subject_key": "subject_key{}", "score": "score{}"}
    slots = unpivot_slots(
        students, ["student_id", "department_id"], SLOTS, **column_patterns
    )
    populated_slots = slots.filter("subject_key IS NOT NULL")
    marks = SUBJECT_DIMENSION.with_ids(populated_slots, subjects).selectExpr(
        *MARKS.columns
    )
    return filter_new_rows(require_unique(marks, MARKS.key), stored_marks, MARKS.key)
