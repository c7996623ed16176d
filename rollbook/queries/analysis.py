"""Statistics and models over the stored students and marks."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans import ability, gpa_statistics, grades, identity, mark_statistics
from rollbook.plans.department_model import predict_departments
from rollbook.plans.segments import assign_performance_segments
from rollbook.queries.publishing import read_normalised_tables
from rollbook.scratch import materialize
from rollbook.sources.snapshot import Snapshot
from rollbook.tables import (
    DEPARTMENTS,
    GRADE_BANDS,
    GRADE_LINES,
    MARKS,
    ROSTER,
    STUDENTS,
    SUBJECTS,
)


def band_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report gaps and overlaps in the grade bands, with mark and student counts per score."""
    return mark_statistics.compute_score_coverage(
        *Snapshot(spark, folder).read_all(MARKS, GRADE_BANDS)
    )


def regrade_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute GPA changes per department if an incoming grade file replaced the stored bands."""
    lines = Snapshot(spark, folder)[GRADE_LINES]
    bands = materialize(grades.parse_bands(lines, grades.GRADE_FORMAT.layouts(lines)))
    scales = grades.build_grading_scales(bands)
    return gpa_statistics.compute_regrade_impact(
        read_normalised_tables(spark, folder), scales
    )


def department_gpa_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise GPAs by department and joining year, with subtotals and a grand total."""
    return gpa_statistics.summarise_gpas(read_normalised_tables(spark, folder))


def student_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank students by GPA, both within their department and cohort and overall."""
    return gpa_statistics.compute_gpa_ranks(read_normalised_tables(spark, folder))


def approx_gpa_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each department's 10th, 25th, 50th, 75th and 90th GPA percentiles."""
    return gpa_statistics.compute_gpa_percentiles(read_normalised_tables(spark, folder))


def subject_grade_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distribution of each subject's marks across the grade bands."""
    tables = Snapshot(spark, folder).read_all(MARKS, SUBJECTS, GRADE_BANDS)
    return mark_statistics.compute_grade_distribution(*tables)


def subject_score_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each subject's score count, range, mean, median and standard deviation."""
    return mark_statistics.compute_score_statistics(
        *Snapshot(spark, folder).read_all(MARKS, SUBJECTS)
    )


def subject_pair_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the score correlation for pairs of subjects taken by the same students."""
    return mark_statistics.compute_subject_correlations(
        *Snapshot(spark, folder).read_all(MARKS, SUBJECTS)
    )


def suspect_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Find outliers among each student's marks, which may be data entry errors."""
    return mark_statistics.find_outlier_marks(Snapshot(spark, folder)[MARKS])


def subject_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each subject's difficulty, adjusted for the ability of its students."""
    return ability.adjusted_subject_means(
        *Snapshot(spark, folder).read_all(MARKS, SUBJECTS)
    )


def predict_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every score, including missing ones, from the student and the subject."""
    return ability.predicted_marks(Snapshot(spark, folder)[MARKS])


def predict_department(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each roster row's department from its subjects, to resolve blank or misspelt names."""
    return predict_departments(*Snapshot(spark, folder).read_all(ROSTER, DEPARTMENTS))


def student_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster students into five performance segments, since GPA alone hides score spread."""
    return assign_performance_segments(
        *Snapshot(spark, folder).read_all(STUDENTS, MARKS)
    )


def student_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster student ids linked transitively by a shared email, or by shared names and date."""
    return identity.build_identity_clusters(Snapshot(spark, folder)[STUDENTS])


def match_similar_students(spark: SparkSession, folder: str) -> DataFrame:
    """Return scored pairs of student records that differ by a typo and are likely duplicates."""
    return identity.find_similar_students(Snapshot(spark, folder)[STUDENTS])
