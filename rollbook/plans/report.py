"""Build and validate the GPA report, and reconcile it with the published version."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from rollbook import tables
from rollbook.functions.numbers import to_scaled_integer, rounded_mean
from rollbook.functions.text import (
    EMAIL_PATTERN,
    fits_width,
    comma_join,
    matches,
    row_to_json,
)
from rollbook.operators.bands import band_join
from rollbook.operators.frames import extend, aggregate_by
from rollbook.operators.merge import diff_by_key
from rollbook.operators.rules import Rules
from rollbook.operators.skew import lookup_join
from rollbook.tables import STUDENT_ACADEMICS, STUDENT_FIELDS, Table

REPORT_COLUMNS = (*STUDENT_FIELDS, "gpa")

REPORT_QUARANTINE = Table(
    "report_quarantine",
    {
        "student_id": "BIGINT",
        "reason": "STRING",
        "gpa": "DECIMAL(4,2)",
        "payload": "STRING",
    },
    key=("student_id", "payload"),
)

_COLUMN_WIDTHS = {**tables.STUDENTS.widths, "department": tables.DEPARTMENT_WIDTH}
REPORT_RULES = Rules(
    missing_field="""student_id != 0 AND first_name != '' AND last_name != '' AND email != ''
                     AND joining_date IS NOT NULL AND gpa IS NOT NULL""",
    email=matches("email", EMAIL_PATTERN),
    gpa_range=f"gpa BETWEEN {tables.MIN_POINTS} AND {tables.MAX_POINTS}",
    too_long=" AND ".join(
        fits_width(column, width) for column, width in _COLUMN_WIDTHS.items()
    ),
)

# Aggregates over graded marks, and the GPA expression derived from them.
POINT_AGGREGATES = {"pair_count": "count(tenths)", "total_tenths": "sum(tenths)"}
GPA_EXPR = rounded_mean(
    "total_tenths", "pair_count", unit_places=1, precision=4, scale=2
)


class NormalisedTables(NamedTuple):
    """The five normalised tables."""

    departments: DataFrame
    students: DataFrame
    subjects: DataFrame
    marks: DataFrame
    grade_bands: DataFrame


def filter_known_subjects(marks: DataFrame, subjects: DataFrame) -> DataFrame:
    """Keep only marks whose subject exists in ``subjects``."""
    return lookup_join(
        marks, subjects.selectExpr("subject_id"), ["subject_id"], "left_semi"
    )


def join_grade_bands(
    scores: DataFrame, bands: DataFrame, how: str = "inner"
) -> DataFrame:
    """Range-join each ``score`` to every band that contains it, adding the grade points in ``tenths``."""
    bands = extend(bands, tenths=to_scaled_integer("gpa", 1))
    expected_range = (tables.MIN_SCORE, tables.MAX_SCORE)
    return band_join(
        scores, "score", bands, ("min_pct", "max_pct"), expected_range, how
    )


def with_department_name(
    students: DataFrame, departments: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the name of each student's department as ``department``."""
    department_names = departments.selectExpr(
        "department_id", "department_name AS department"
    )
    return lookup_join(students, department_names, ["department_id"], how)


def build_gpa_report(normalised: NormalisedTables) -> DataFrame:
    """Return one row per student with a department and a graded mark; ``gpa`` is their mean grade points.

    Marks in a gap between bands are dropped, and marks in overlapping bands count once per band.
    Marks are aggregated per student before the join to student attributes, so only totals are shuffled.
    """
    graded_marks = join_grade_bands(
        filter_known_subjects(normalised.marks, normalised.subjects),
        normalised.grade_bands,
    )
    totals = aggregate_by(graded_marks, ["student_id"], **POINT_AGGREGATES)
    report = with_department_name(normalised.students, normalised.departments).join(
        totals, "student_id"
    )
    return report.selectExpr(*STUDENT_FIELDS, f"{GPA_EXPR} AS gpa")


def validate_report(report: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` and a JSON ``payload`` of the row. Both are null for valid rows."""
    validated = extend(REPORT_RULES.check(report), reason=REPORT_RULES.first_broken())
    payload_expr = f"if(reason IS NULL, NULL, {row_to_json(*REPORT_COLUMNS)})"
    return validated.selectExpr(*REPORT_COLUMNS, "reason", f"{payload_expr} AS payload")


def classify_publish_outcomes(report: DataFrame, published: DataFrame) -> DataFrame:
    """Validate the report and label each row 'rejected', 'existing' or 'inserted'."""
    published_ids = published.selectExpr(
        "student_academics_id AS student_id", "true AS is_published"
    )
    outcome = """CASE WHEN reason IS NOT NULL THEN 'rejected'
                      WHEN is_published THEN 'existing' ELSE 'inserted' END"""
    return extend(
        validate_report(report).join(published_ids, "student_id", "left"),
        outcome=outcome,
    )


def to_published_schema(report: DataFrame) -> DataFrame:
    """Rename and cast valid report rows to match the schema of the published table."""
    renamed = report.selectExpr(*REPORT_COLUMNS).toDF(*STUDENT_ACADEMICS.columns)
    return STUDENT_ACADEMICS.conform(renamed)


def diff_reports(report: DataFrame, published: DataFrame) -> DataFrame:
    """Return students whose current and published report rows differ, with the changed columns."""
    published = published.selectExpr(*STUDENT_ACADEMICS.columns).toDF(*REPORT_COLUMNS)
    published = published.selectExpr(
        *STUDENT_FIELDS, "CAST(gpa AS DECIMAL(4,2)) AS gpa"
    )
    diff_exprs = (f"if(old.{c} <=> new.{c}, NULL, '{c}')" for c in REPORT_COLUMNS[1:])
    return (
        diff_by_key(published, report, ["student_id"])
        .filter("action != 'unchanged'")
        .selectExpr(
            "student_id",
            """CASE action WHEN 'inserted' THEN 'unpublished' WHEN 'kept' THEN 'unsupported'
                           ELSE 'differs' END AS status""",
            f"if(action = 'updated', concat_ws(',', {comma_join(diff_exprs)}), NULL) AS changed",
            "new.gpa AS current_gpa",
            "CAST(old.gpa AS DECIMAL(3,2)) AS published_gpa",
        )
    )


def find_excluded_students(normalised: NormalisedTables) -> DataFrame:
    """Find students missing from the report. ``reason`` identifies the first join that drops them."""
    known_subjects = normalised.subjects.selectExpr("subject_id", "true AS is_known")
    marks = lookup_join(normalised.marks, known_subjects, ["subject_id"])
    graded_marks = join_grade_bands(
        marks.filter("is_known"), normalised.grade_bands, "left_semi"
    )
    match_flags = marks.selectExpr(
        "student_id", "is_known", "false AS is_banded"
    ).union(graded_marks.selectExpr("student_id", "is_known", "true"))
    match_stats = aggregate_by(
        match_flags,
        ["student_id"],
        marks="count_if(NOT is_banded)",
        has_subject="count(is_known) > 0",
        has_band="bool_or(is_banded)",
    )
    reason = """CASE WHEN department IS NULL THEN 'no_department' WHEN marks IS NULL THEN 'no_marks'
                     WHEN NOT has_subject THEN 'no_subject' WHEN NOT has_band THEN 'no_band' END"""
    return (
        with_department_name(normalised.students, normalised.departments, "left")
        .join(match_stats, "student_id", "left")
        .selectExpr(
            "student_id", f"{reason} AS reason", "coalesce(marks, 0) AS mark_count"
        )
        .filter("reason IS NOT NULL")
    )


def build_transcripts(normalised: NormalisedTables) -> DataFrame:
    """Return each reported student's GPA with the underlying subjects, scores and grades.

    A student has one mark per subject, so the number of subjects bounds a transcript's length.
    Marks are repartitioned before names and labels are joined, so only three numeric columns are shuffled.
    """
    marks = filter_known_subjects(normalised.marks, normalised.subjects).repartition(
        "student_id"
    )
    subject_names = normalised.subjects.selectExpr("subject_id", "subject_name")
    entry_fields = "subject_id, subject_name, score, grade_id, grade_code, grade_label, gpa AS points"
    transcripts = aggregate_by(
        join_grade_bands(
            lookup_join(marks, subject_names, ["subject_id"]),
            normalised.grade_bands,
            "left",
        ),
        ["student_id"],
        entries=f"sort_array(collect_list(struct({entry_fields})))",
        grades="count(grade_id)",
        **POINT_AGGREGATES,
    )
    return (
        with_department_name(normalised.students, normalised.departments)
        .join(transcripts.filter("grades > 0"), "student_id")
        .selectExpr("student_id", "department", f"{GPA_EXPR} AS gpa", "entries")
    )
