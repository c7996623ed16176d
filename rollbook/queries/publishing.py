"""GPA report queries and dry runs of the publishing jobs."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs import install, maintain
from rollbook.jobs.publish import publish
from rollbook.operators.frames import create_local_df
from rollbook.plans import report
from rollbook.queries.loading import get_input_locations
from rollbook.sources.snapshot import Snapshot
from rollbook.tables import GRADE_LINES, NORMALISED_TABLES, ROSTER, STUDENT_ACADEMICS


def read_normalised_tables(spark: SparkSession, folder: str) -> report.NormalisedTables:
    """Read the five normalised tables from a snapshot."""
    return report.NormalisedTables(
        *Snapshot(spark, folder).read_all(*NORMALISED_TABLES)
    )


def student_gpa(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each student's GPA as the mean grade points of the bands matching their marks."""
    return report.build_gpa_report(read_normalised_tables(spark, folder))


def report_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid report rows; return each with its rejection reason and JSON payload."""
    journal = Snapshot(spark, folder).journal()
    rejected = report.validate_report(student_gpa(spark, folder)).filter(
        "reason IS NOT NULL"
    )
    journal.set_aside(report.REPORT_QUARANTINE, rejected)
    return journal.read(report.REPORT_QUARANTINE)


def publish_academics(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the students missing from the report table; return the full table."""
    snapshot = Snapshot(spark, folder)
    target = snapshot.copy()
    publish(snapshot.copy(), target, snapshot.journal())
    return target.read(STUDENT_ACADEMICS)


def publish_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish twice to show that the job is idempotent; return each run's row counts."""
    snapshot = Snapshot(spark, folder)
    source = snapshot.copy()
    target = snapshot.copy()
    journal = snapshot.journal()
    runs = []
    for run_no in (1, 2):
        result = publish(source, target, journal)
        counts = (
            result.report_rows,
            result.inserted,
            result.existing,
            result.rejected,
            result.processed,
        )
        runs.append((run_no, *counts, target.count(STUDENT_ACADEMICS)))
    schema = """run_no INT, report_rows BIGINT, inserted BIGINT, existing BIGINT, rejected BIGINT,
                processed BIGINT, target_rows BIGINT"""
    return create_local_df(spark, runs, schema)


def publish_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the current report into the report table; return every row with its merge action."""
    snapshot = Snapshot(spark, folder)
    return maintain.refresh_report(snapshot.copy(), snapshot.copy(), snapshot.journal())


def publish_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the differences between the published report and a freshly computed one."""
    published = Snapshot(spark, folder)[STUDENT_ACADEMICS]
    return report.diff_reports(student_gpa(spark, folder), published)


def students_without_gpa(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored students excluded from the report, each with the reason."""
    return report.find_excluded_students(read_normalised_tables(spark, folder))


def student_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's GPA with their subjects, scores and grades."""
    return report.build_transcripts(read_normalised_tables(spark, folder))


def files_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """Create empty tables, load the text files and publish; return the report table."""
    snapshot = Snapshot(spark, folder)
    target = snapshot.empty_store()
    install.install(
        *get_input_locations(snapshot),
        snapshot.empty_store(),
        target,
        snapshot.journal()
    )
    return target.read(STUDENT_ACADEMICS)


def rebuild_report(spark: SparkSession, folder: str) -> DataFrame:
    """Purge both stores, reload the roster and the grade files and publish; return the report."""
    snapshot = Snapshot(spark, folder)
    target = snapshot.copy()
    inputs = snapshot.read_all(ROSTER, GRADE_LINES)
    install.rebuild(*inputs, snapshot.copy(), target, snapshot.journal())
    return target.read(STUDENT_ACADEMICS)
