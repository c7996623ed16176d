"""Denormalise the stored tables into the wide roster format."""

from pyspark.sql import DataFrame

from rollbook.operators.frames import extend
from rollbook.operators.groups import KeyGroups
from rollbook.operators.skew import lookup_join
from rollbook.operators.slots import pivot_slots
from rollbook.plans.report import filter_known_subjects, with_department_name
from rollbook.tables import MARK_FIELDS, SLOTS, STUDENT_FIELDS, SUBJECT_FIELDS

SHEET_TEXT_COLUMNS = ("first_name", "last_name", "email", "department", *SUBJECT_FIELDS)


def build_roster_sheets(
    students: DataFrame, departments: DataFrame, subjects: DataFrame, marks: DataFrame
) -> DataFrame:
    """Return one row per student and ``sheet``. Marks that exceed a sheet's slots overflow to the next."""
    subject_names = subjects.selectExpr("subject_id", "subject_name")

    def pivot_marks(df: DataFrame) -> DataFrame:
        slotted_marks = extend(
            lookup_join(df, subject_names, ["subject_id"]),
            sheet=f"int((number - 1) DIV {len(SLOTS)} + 1)",
            slot=f"(number - 1) % {len(SLOTS)} + 1",
        )
        column_patterns = {"subject_name": "subject{}", "score": "subject{}_marks"}
        return pivot_slots(
            slotted_marks, ["student_id", "sheet"], SLOTS, **column_patterns
        )

    scored_marks = filter_known_subjects(marks.filter("score IS NOT NULL"), subjects)
    numbered_marks = KeyGroups.of(scored_marks, "student_id").with_row_number(
        "number", ["subject_id"]
    )
    return (
        with_department_name(students, departments, "left")
        .join(numbered_marks.transform(pivot_marks).rows(), "student_id", "left")
        .selectExpr(
            "student_id",
            "coalesce(sheet, 1) AS sheet",
            *STUDENT_FIELDS[1:],
            *SUBJECT_FIELDS,
            *MARK_FIELDS,
        )
    )
