"""Test the reports against hand-computed results on the small- and large-table code paths."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from rollbook.plans import deliveries, gpa_statistics, grades, mark_statistics
from rollbook.plans.report import build_transcripts
from rollbook.plans.roster import find_ignored_slots
from rollbook.tables import DEPARTMENTS, STUDENTS
from tests.compare import rows
from tests.samples import (
    GRADE_HEADER,
    BASE_TIMESTAMP,
    make_grade_band,
    make_roster_row,
    make_lines_df,
    make_records,
    make_roster_df,
    make_student,
    make_subject,
    make_table_df,
)

pytestmark = pytest.mark.usefixtures("both_routes")

# The first two bands overlap at 50, no band covers 81 to 89, and the last three award no points.
GRADE_BANDS = [
    make_grade_band(1, 0, 50, "1.0"),
    make_grade_band(2, 50, 80, "2.0"),
    make_grade_band(3, 90, 99, "4.0"),
    make_grade_band(4, 100, 120, None),
    make_grade_band(5, None, 9, "3.0"),
    make_grade_band(6, 9, 0, "3.0"),
]


def school(spark, scores_by_student, students=()):
    """Build records that assign each student's scores to subject IDs starting at 1.

    Only subjects 1 to 4 exist in the subjects table.
    """
    return make_records(
        spark,
        departments=[(1, "Art"), (2, "Law")],
        students=students,
        subjects=[make_subject(n, f"S{n}") for n in range(1, 5)],
        marks=[
            (student_id, n, score)
            for student_id, scores in scores_by_student.items()
            for n, score in enumerate(scores, 1)
        ],
        grade_bands=GRADE_BANDS,
    )


@pytest.fixture
def graded_school(spark):
    """Return records for six students in two departments.

    Art has GPAs of 4, 4 and 1.33 in the 2024 cohort and a GPA of 2 in the null cohort.
    Law has one student with a GPA of 2 and one with no GPA.
    """
    scores = {1: [95], 2: [90], 3: [10, 50], 4: [60], 5: [80], 6: [100]}
    law_fields = {"department_id": 2, "joining_date": date(2019, 12, 31)}
    students = [*map(make_student, (1, 2, 3)), make_student(4, joining_date=None)]
    return school(
        spark,
        scores,
        [*students, make_student(5, **law_fields), make_student(6, **law_fields)],
    )


def test_ignored_slots_are_reported_with_reason(spark):
    slots = [(" ", "5"), ("B", None), ("C", "64%"), ("D", ""), (None, " ")]
    assert rows(
        find_ignored_slots(
            make_roster_df(spark, make_roster_row("1", *slots, subject4_mark="999"))
        )
    ) == [
        (1, 1, 1, None, "5", "no_subject"),
        (1, 1, 2, "B", None, "no_mark"),
        (1, 1, 3, "C", "64%", "not_a_number"),
    ]


def test_column_profile_breaks_ties_by_code_point_and_handles_all_null_columns(spark):
    names = ["a", " a", "Z", "Z　", "🌱🌱", "", " ", None]
    roster_df = make_roster_df(
        spark, *(make_roster_row(None, first_name=name) for name in names)
    )
    assert rows(
        deliveries.profile_columns(roster_df, ("first_name", "student_id"))
    ) == [
        ("first_name", 1, 2, 5, 2, 3, 2, "Z", 2),
        ("student_id", 8, 0, 0, 0, 0, None, None, 0),
    ]


def test_quality_report_counts_row_under_each_violated_rule(spark):
    roster_df = make_roster_df(
        spark,
        make_roster_row("1", email="x", first_name="R2"),
        make_roster_row("2", email="x", department="ÁRT"),
        make_roster_row("3", email="x", file_id=2),
        make_roster_row("4"),
        make_roster_row("5", department=" "),
        make_roster_row("6", department="Law"),
        *[make_roster_row("7", department="Music")] * 10,
    )
    departments_df = make_table_df(spark, DEPARTMENTS, [(4, "Art")])
    assert rows(deliveries.quality_by_department(roster_df, departments_df)) == [
        (None, "department", 1, 1, 1, 1.0),
        (4, "email", 3, 4, 2, 0.75),
        (4, "name", 1, 4, 1, 0.25),
        (6, "duplicate_id", 10, 10, 1, 1.0),
    ]


def test_department_history_orders_late_files_and_versions_return_to_department(spark):
    days = [BASE_TIMESTAMP + timedelta(days=n) for n in range(12)]
    exports = [(0, "Art"), (1, "ART"), (3, "Music"), (3, "Art"), (2, "Law")]
    exports += [(n, "Art") for n in range(4, 12)]
    roster_rows = [
        make_roster_row("1", file_id=file_id, exported_at=days[day], department=name)
        for file_id, (day, name) in enumerate(exports)
    ]
    invalid_row = make_roster_row(
        "1", file_id=99, exported_at=days[5], department="Law", email="x"
    )
    departments_df = make_table_df(spark, DEPARTMENTS, [(1, "Art"), (2, "Law")])
    roster_df = make_roster_df(spark, *roster_rows, invalid_row)
    assert rows(deliveries.department_history(roster_df, departments_df)) == [
        (1, 1, 1, days[0], days[2]),
        (1, 2, 2, days[2], days[3]),
        (1, 3, 1, days[3], None),
    ]


def test_transcript_includes_band_overlaps_gaps_and_null_scores(spark):
    scores = {1: [50, 85, None, 100, 10], 2: [100], 3: [85]}
    records = school(spark, scores, map(make_student, scores))
    columns = ("student_id", "string(gpa)", "entries.subject_name", "entries.grade_id")
    assert rows(build_transcripts(records), *columns) == [
        (1, "1.50", ["S1", "S1", "S2", "S3", "S4"], [1, 2, None, None, 4]),
        (2, None, ["S1"], [4]),
    ]


def test_coverage_lists_all_valid_scores_and_observed_out_of_range_scores(spark):
    records = school(spark, {1: [50, 50, None, 120], 2: [50, -3]})
    coverage = rows(
        mark_statistics.compute_score_coverage(records.marks, records.grade_bands)
    )
    assert [row[0] for row in coverage] == [-3, *range(101), 120]
    assert [row for row in coverage if row[0] in (-3, 5, 50, 81, 120)] == [
        (-3, 0, "gap", 1, 1),
        (5, 1, "ok", 0, 0),
        (50, 2, "overlap", 3, 2),
        (81, 0, "gap", 0, 0),
        (120, 1, "ok", 1, 1),
    ]


def test_regrade_impact_when_some_or_all_students_lose_their_gpa(spark, graded_school):
    file_contents = [
        "1,A,,0-60,2\n2,B,,91-100,3\n2,C,,0-100,0",
        "1,A,,0-1,4",
        "1,A,,0-100,4\n2,B,,9-0,1",
    ]
    lines_df = make_lines_df(
        spark, *(f"{GRADE_HEADER}\n{text}" for text in file_contents)
    )
    scales = grades.build_grading_scales(
        grades.parse_bands(lines_df, grades.GRADE_FORMAT.layouts(lines_df))
    )
    assert rows(gpa_statistics.compute_regrade_impact(graded_school, scales)) == [
        (1, "Art", 4, 1, 1, 1, 1, Decimal("-0.11")),
        (1, "Law", 1, 0, 0, 0, 1, None),
        (2, "Art", 4, 0, 0, 0, 4, None),
        (2, "Law", 1, 0, 0, 0, 1, None),
    ]


def test_gpa_summary_distinguishes_null_cohort_from_subtotal(graded_school):
    summary = rows(gpa_statistics.summarise_gpas(graded_school))
    assert [(*row[:4], *map(str, row[4:7]), row[7]) for row in summary] == [
        ("all", None, None, 5, "2.67", "1.33", "4.00", 1),
        ("cohort", "Art", None, 1, "2.00", "2.00", "2.00", 0),
        ("cohort", "Art", 2024, 3, "3.11", "1.33", "4.00", 1),
        ("cohort", "Law", 2019, 1, "2.00", "2.00", "2.00", 0),
        ("department", "Art", None, 4, "2.83", "1.33", "4.00", 1),
        ("department", "Law", None, 1, "2.00", "2.00", "2.00", 0),
    ]


def test_tied_gpas_share_rank_and_leave_gap(graded_school):
    ranks_df = gpa_statistics.compute_gpa_ranks(graded_school)
    assert rows(ranks_df, "student_id", "class_size", "class_rank", "overall_rank") == [
        (1, 3, 1, 1),
        (2, 3, 1, 1),
        (3, 3, 3, 5),
        (4, 1, 1, 3),
        (5, 1, 1, 3),
    ]


def test_gpa_percentiles_use_nearest_rank_method(graded_school):
    percentiles = rows(gpa_statistics.compute_gpa_percentiles(graded_school))
    assert [(name, count, str(gpa)) for name, _, count, gpa in percentiles] == [
        *(("Art", 4, gpa) for gpa in ("1.33", "1.33", "2.00", "4.00", "4.00")),
        *[("Law", 1, "2.00")] * 5,
    ]


def test_grade_distribution_counts_overlaps_twice_and_gaps_under_null_band(spark):
    records = school(spark, {1: [50], 2: [10], 3: [85], 4: [None]})
    distribution_df = mark_statistics.compute_grade_distribution(
        records.marks, records.subjects, records.grade_bands
    )
    assert rows(distribution_df) == [
        (1, "S1", None, None, 2, 0.5),
        (1, "S1", 1, "G1", 2, 0.5),
        (1, "S1", 2, "G2", 1, 0.25),
    ]


def test_score_statistics_for_even_count_single_score_and_no_scores(spark):
    records = school(spark, {1: [10, 70, 101], 2: [10, None], 3: [20], 4: [100]})
    assert rows(
        mark_statistics.compute_score_statistics(records.marks, records.subjects)
    ) == [
        (1, 4, 0, 10, 100, 35, 15, pytest.approx(1900**0.5)),
        (2, 1, 1, 70, 70, 70, 70, None),
        (3, 0, 1, None, None, None, None, None),
        (4, 0, 0, None, None, None, None, None),
    ]


def test_correlation_requires_three_students_and_nonzero_variance(spark):
    records = school(
        spark, {1: [10, 30, 7, 1, 1], 2: [20, 10, 7, 2, 2], 3: [30, 20, 7, 101, 3]}
    )
    correlations_df = mark_statistics.compute_subject_correlations(
        records.marks, records.subjects
    )
    assert rows(correlations_df) == [(1, 2, 3, -0.5), (1, 3, 3, None), (2, 3, 3, None)]


def test_deviation_of_exactly_35_is_an_outlier(spark):
    scores = {1: [85, 50, 50], 2: [85, 50, 51], 3: [0, 100, 101], 4: [15, *[50] * 11]}
    outliers_df = mark_statistics.find_outlier_marks(school(spark, scores).marks)
    assert rows(outliers_df) == [(1, 1, 85, 2, 50), (4, 1, 15, 11, 50)]
