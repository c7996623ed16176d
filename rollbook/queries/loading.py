"""Dry runs of the load job and its individual steps."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs import load
from rollbook.operators.frames import aggregate_by
from rollbook.operators.merge import filter_new_rows
from rollbook.plans import admission, normalise
from rollbook.plans.refusals import REFUSALS
from rollbook.scratch import materialize, new_scratch_location, scratch_scope
from rollbook.session import run_in_parallel
from rollbook.sources.journal import utc_now
from rollbook.sources.parquet_store import ParquetStore
from rollbook.sources.snapshot import Snapshot
from rollbook.sources.store import Store
from rollbook.tables import (
    DEPARTMENTS,
    GRADE_BANDS,
    GRADE_LINES,
    MARKS,
    ROSTER,
    ROSTER_LINES,
    STUDENTS,
    SUBJECTS,
    Table,
)


def _flag_new_rows(table: Table, store: Store, snapshot: Snapshot) -> DataFrame:
    """Read the stored table, setting ``is_new`` on rows whose key is not in the snapshot."""
    existing_keys = snapshot[table].selectExpr(*table.key, "true AS was_stored")
    joined = store.read(table).join(existing_keys, list(table.key), "left")
    return joined.selectExpr(*table.columns, "was_stored IS NULL AS is_new")


def with_mark_totals(students: DataFrame, store: Store) -> DataFrame:
    """Add each student's number of stored marks and the sum of their scores."""
    totals = aggregate_by(
        store.read(MARKS), ["student_id"], marks="count(*)", scores="sum(score)"
    )
    return students.join(totals, "student_id", "left").selectExpr(
        *students.columns,
        "coalesce(marks, 0) AS mark_count",
        "coalesce(scores, 0) AS score_sum",
    )


def get_input_locations(snapshot: Snapshot) -> list[str]:
    """Return the locations of the snapshot's roster text files and grade text files."""
    return run_in_parallel(
        snapshot.spark,
        lambda: snapshot.text_files(ROSTER_LINES),
        lambda: snapshot.text_files(GRADE_LINES),
    )


def load_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the roster and grade text files, rejecting invalid files; return the inserted students."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.copy()
    load.load_files(*get_input_locations(snapshot), store, snapshot.journal())
    inserted = filter_new_rows(store.read(STUDENTS), snapshot[STUDENTS], STUDENTS.key)
    enriched = inserted.join(store.read(DEPARTMENTS), "department_id").selectExpr(
        "student_id",
        "first_name",
        "last_name",
        "email",
        "joining_date",
        "department_id",
        "department_name",
    )
    return with_mark_totals(enriched, store)


def explain_refusals(spark: SparkSession, folder: str) -> DataFrame:
    """Load the text files; return the line, field and value that caused each file's rejection."""
    snapshot = Snapshot(spark, folder)
    journal = snapshot.journal()
    load.load_files(*get_input_locations(snapshot), snapshot.copy(), journal)
    return journal.read(REFUSALS).filter("error_rule != 'empty'").drop("content_hash")


def load_roster_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Load the roster, all-or-nothing per file; return each file's row counts or first error."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.copy()
    journal = snapshot.journal()
    result = load.load_roster(
        snapshot[ROSTER], store, journal, load.BadRowPolicy.STRICT
    )
    return admission.file_report(result.verdicts, result.outcomes)


def load_roster_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load the roster, quarantining invalid rows; return every row's outcome."""
    snapshot = Snapshot(spark, folder)
    result = load.load_roster(snapshot[ROSTER], snapshot.copy(), snapshot.journal())
    return result.outcomes.selectExpr(
        "file_id", "line_no", "student_id", "outcome", "reason"
    )


class _InjectedFailure(Exception):
    """Raised to simulate a crash partway through a load."""


class _FaultInjectingStore(ParquetStore):
    """Store that fails a load at the worst point: after writing marks but before students."""

    def append(self, table: Table, rows: DataFrame) -> None:
        if table is STUDENTS:
            raise _InjectedFailure("stopped before the students were written")
        super().append(table, rows)


def load_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate crash recovery: fail a load between writes, rerun it, and return all students."""
    snapshot = Snapshot(spark, folder)
    location = new_scratch_location(spark)
    journal = snapshot.journal()
    with scratch_scope(spark), suppress(_InjectedFailure):
        load.load_roster(
            snapshot[ROSTER],
            _FaultInjectingStore(spark, location, base=folder),
            journal,
        )
    store = ParquetStore(spark, location, base=folder)
    with scratch_scope(spark):
        load.load_roster(snapshot[ROSTER], store, journal)
    students = _flag_new_rows(STUDENTS, store, snapshot)
    return with_mark_totals(
        students.selectExpr("student_id", "is_new", "department_id"), store
    )


def load_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Get or create the roster's departments; return all departments with roster row counts."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.copy()
    resolved = normalise.resolve_roster_departments(
        snapshot[ROSTER], store.read(DEPARTMENTS)
    )
    load.insert_new_departments(store, resolved)
    roster_counts = resolved.selectExpr("department_id", "is_new", "mentions")
    return (
        store.read(DEPARTMENTS)
        .join(roster_counts, "department_id", "left")
        .selectExpr(
            *DEPARTMENTS.columns,
            "is_new IS TRUE AS is_new",
            "coalesce(mentions, 0) AS roster_rows",
        )
    )


def _load_dimensions(roster: DataFrame, store: Store) -> tuple[DataFrame, DataFrame]:
    """Insert new departments and subjects; return the new students and their resolved subjects."""

    def get_rows_to_insert() -> DataFrame:
        outcomes = admission.quarantine_outcomes(roster, store.read(STUDENTS))
        return materialize(outcomes.filter("outcome = 'inserted'").drop("raw"))

    rows_to_insert, departments = run_in_parallel(
        store.spark,
        get_rows_to_insert,
        lambda: normalise.resolve_roster_departments(roster, store.read(DEPARTMENTS)),
    )
    students = normalise.get_new_students(rows_to_insert, departments)
    subjects = normalise.resolve_subjects(students, store.read(SUBJECTS))
    load.insert_new_departments(store, departments)
    load.insert_new_subjects(store, subjects, utc_now())
    return students, subjects


def load_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Get or create the subjects that the roster's new students have marks in; return all subjects."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.copy()
    _load_dimensions(snapshot[ROSTER], store)
    return _flag_new_rows(SUBJECTS, store, snapshot).drop("created_at")


def load_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Append the new students' marks after a uniqueness check; return the inserted marks."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.copy()
    students, subjects = _load_dimensions(snapshot[ROSTER], store)
    marks = materialize(normalise.get_new_marks(students, subjects, store.read(MARKS)))
    store.append(MARKS, marks)
    return marks


def load_grade_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Load the grade files, keeping the first band for each new id; return all bands."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.copy()
    load.load_grades(snapshot[GRADE_LINES], store, snapshot.journal())
    return _flag_new_rows(GRADE_BANDS, store, snapshot)


def load_audit_events(spark: SparkSession, folder: str) -> DataFrame:
    """Load the roster; return the audit events for its rows, departments, subjects and marks."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.copy()
    journal = snapshot.journal()
    with journal.run("load") as run:
        load_plan = load.plan_roster(
            snapshot[ROSTER], store, load.BadRowPolicy.QUARANTINE
        )
        load.commit_roster(load_plan, store, journal, run)
    events = journal.events().filter(f"run_id = '{run.id}' AND entity != 'run'")
    return events.selectExpr("run_id", "entity", "record_key", "outcome", "reason")
