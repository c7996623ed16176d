"""Integrity checks on the stored tables and dry runs of the maintenance, export and purge jobs."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs import maintain
from rollbook.jobs.export import export_rosters
from rollbook.jobs.purge import purge, purge_before, vacuum
from rollbook.operators.frames import create_local_df
from rollbook.plans import integrity
from rollbook.scratch import new_scratch_location
from rollbook.session import run_in_parallel
from rollbook.sources.snapshot import Snapshot
from rollbook.tables import (
    DEPARTMENTS,
    MARKS,
    ROSTER,
    STORED_TABLES,
    STUDENT_ACADEMICS,
    STUDENTS,
    SUBJECTS,
    Table,
)

OLD_STUDENTS_CUTOFF = date(2018, 1, 1)


def _read_tables(snapshot: Snapshot, *tables: Table) -> integrity.Contents:
    return {table: snapshot[table] for table in tables}


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicates of each primary key and name key, and record the offending rows."""
    snapshot = Snapshot(spark, folder)
    return maintain.check_duplicate_keys(
        _read_tables(snapshot, *STORED_TABLES), snapshot.journal()
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return orphan rows that reference a missing department, student or subject."""
    table_dfs = _read_tables(
        Snapshot(spark, folder), DEPARTMENTS, STUDENTS, SUBJECTS, MARKS
    )
    return integrity.broken_foreign_keys(table_dfs)


def check_column_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored strings that exceed their maximum length and scores that are out of range."""
    return integrity.broken_bounds(
        _read_tables(Snapshot(spark, folder), *STORED_TABLES)
    )


def merge_student_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert students from their latest valid roster rows; return all with their merge action."""
    snapshot = Snapshot(spark, folder)
    return maintain.update_students(
        snapshot[ROSTER], snapshot.copy(), snapshot.journal()
    )


def merge_mark_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert resubmitted marks for existing students; return the updated and inserted scores."""
    snapshot = Snapshot(spark, folder)
    return maintain.correct_marks(snapshot[ROSTER], snapshot.copy(), snapshot.journal())


def merge_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate departments and subjects by normalised name; return the affected marks."""
    snapshot = Snapshot(spark, folder)
    return maintain.merge_spellings(snapshot.copy(), snapshot.journal())


def export_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Export the stored students and marks as roster files; return the exported rows."""
    snapshot = Snapshot(spark, folder)
    return export_rosters(
        snapshot.copy(), new_scratch_location(spark), snapshot.journal()
    )


def purge_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Purge copies of both stores; return each table's deleted and remaining row counts."""
    snapshot = Snapshot(spark, folder)
    stores = {"normalised": snapshot.copy(), "report": snapshot.copy()}
    deleted_counts = purge(stores["normalised"], stores["report"], snapshot.journal())

    def count_rows(table: Table) -> tuple[str, str, int, int]:
        store_name = "report" if table is STUDENT_ACADEMICS else "normalised"
        return (
            table.name,
            store_name,
            deleted_counts[table],
            stores[store_name].count(table),
        )

    row_counts = run_in_parallel(
        spark, *(partial(count_rows, table) for table in deleted_counts)
    )
    schema = "table_name STRING, store STRING, rows_deleted BIGINT, rows_left BIGINT"
    return create_local_df(spark, row_counts, schema)


def purge_old_students(
    spark: SparkSession, folder: str, cutoff: date = OLD_STUDENTS_CUTOFF
) -> DataFrame:
    """Delete students who joined before ``cutoff`` from copies of both stores; return row counts."""
    snapshot = Snapshot(spark, folder)
    row_counts = purge_before(
        cutoff, snapshot.copy(), snapshot.copy(), snapshot.journal()
    )
    schema = (
        "table_name STRING, rows_before BIGINT, rows_deleted BIGINT, rows_left BIGINT"
    )
    return create_local_df(spark, row_counts, schema)


def vacuum_stores(
    spark: SparkSession, folder: str, cutoff: date = OLD_STUDENTS_CUTOFF
) -> DataFrame:
    """Purge students who joined before ``cutoff``, then all data, vacuuming after each purge.

    Return each table's logical and physical row counts after each round.
    """
    snapshot = Snapshot(spark, folder)
    normalised = snapshot.empty_store()
    report = snapshot.empty_store()
    journal = snapshot.journal()
    store_by_table = {
        table: report if table is STUDENT_ACADEMICS else normalised
        for table in STORED_TABLES
    }
    run_in_parallel(
        spark,
        *(
            partial(store_by_table[table].append, table, snapshot[table])
            for table in store_by_table
        )
    )

    def count_rows(round_no: int, table: Table) -> tuple[int, str, int, int]:
        return (
            round_no,
            table.name,
            store_by_table[table].count(table),
            store_by_table[table].rows_in_files(table),
        )

    row_counts = []
    for round_no, purge_fn in enumerate([partial(purge_before, cutoff), purge], 1):
        purge_fn(normalised, report, journal)
        for store in (normalised, report):
            vacuum(store, journal)
        row_counts += run_in_parallel(
            spark, *(partial(count_rows, round_no, table) for table in store_by_table)
        )
    schema = "round_no INT, table_name STRING, rows_left BIGINT, rows_in_files BIGINT"
    return create_local_df(spark, row_counts, schema)
