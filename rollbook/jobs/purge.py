"""Purge jobs: truncate both stores, or delete the students who joined before a cutoff date.

In a folder store, deleted rows remain readable in superseded folders. Each job lists those folders
in a warning and in the journal, and :func:`vacuum` removes the ones written by this process.
"""

import logging
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from rollbook.operators.skew import lookup_join
from rollbook.session import run_in_parallel
from rollbook.sources.journal import Journal, Run, format_error
from rollbook.sources.store import Store
from rollbook.tables import (
    DEPARTMENTS,
    GRADE_BANDS,
    MARKS,
    STORED_TABLES,
    STUDENT_ACADEMICS,
    STUDENTS,
    SUBJECTS,
    Table,
)

logger = logging.getLogger(__name__)

# Purge child tables before their parents, so an interrupted purge leaves no orphaned rows.
PURGE_ORDER = (MARKS, STUDENTS, SUBJECTS, DEPARTMENTS, GRADE_BANDS)


class PurgeFailed(RuntimeError):
    """Some tables could not be truncated; ``deleted`` holds the row counts of those that were."""

    def __init__(self, failed: list[str], deleted: dict[Table, int]):
        super().__init__(f"could not empty {', '.join(failed)}")
        self.deleted = deleted


class DeletionResult(NamedTuple):
    table_name: str
    rows_before: int
    rows_deleted: int
    rows_left: int


def _report_residual_folders(store: Store, table: Table, run: Run) -> list[str]:
    if folders := store.superseded(table):
        run.note("table", "retained", table.name, folders=folders)
        logger.warning(
            "deleted rows of %s can still be read in %s", table.name, ", ".join(folders)
        )
    return folders


def purge(normalised: Store, report: Store, journal: Journal) -> dict[Table, int]:
    """Truncate all six tables and return the deleted row counts. Schemas and the journal are kept.

    Nothing is deleted unless both stores are reachable. A failure in the first store skips its
    remaining tables, but is raised only after the second store has been purged.
    """
    targets = ((normalised, PURGE_ORDER), (report, (STUDENT_ACADEMICS,)))
    deleted_counts: dict[Table, int] = {}
    failures: dict[str, Exception] = {}
    with journal.run("purge") as run:
        for store, tables in targets:
            store.require(*tables)
            journal.settle(store, *tables)
        for store, tables in targets:
            for table in tables:
                try:
                    deleted_counts[table] = store.clear(table)
                except Exception as error:
                    failures[table.name] = error
                    run.note("table", "failed", table.name, format_error(error))
                    break
                run.note("table", "deleted", table.name, rows=deleted_counts[table])
                _report_residual_folders(store, table, run)
        if failures:
            raise PurgeFailed(list(failures), deleted_counts) from next(
                iter(failures.values())
            )
    return deleted_counts


def purge_before(
    cutoff: date, normalised: Store, report: Store, journal: Journal
) -> list[DeletionResult]:
    """Delete the students who joined before ``cutoff``, with their marks and published rows.

    Students are deleted last, so a rerun after an interruption can still find their child rows.
    """
    is_expired = f"joining_date < DATE '{cutoff.isoformat()}'"
    with journal.run("purge") as run:
        journal.settle(normalised, STUDENTS, MARKS)
        journal.settle(report, STUDENT_ACADEMICS)
        students, marks = normalised.read_all(STUDENTS, MARKS)
        published = report.read(STUDENT_ACADEMICS)

        def overwrite_table(
            store: Store, table: Table, retained: DataFrame
        ) -> DeletionResult:
            rows_before = store.count(table)
            store.replace(table, retained)
            rows_left = store.count(table)
            run.note("table", "deleted", table.name, rows=rows_before - rows_left)
            _report_residual_folders(store, table, run)
            return DeletionResult(
                table.name, rows_before, rows_before - rows_left, rows_left
            )

        def drop_expired(df: DataFrame, join_key: str) -> DataFrame:
            expired_ids = students.filter(is_expired).selectExpr(
                f"student_id AS {join_key}"
            )
            return lookup_join(df, expired_ids, [join_key], "left_anti")

        child_results = run_in_parallel(
            normalised.spark,
            partial(
                overwrite_table, normalised, MARKS, drop_expired(marks, "student_id")
            ),
            partial(
                overwrite_table,
                report,
                STUDENT_ACADEMICS,
                drop_expired(published, "student_academics_id"),
            ),
        )
        return [
            overwrite_table(
                normalised, STUDENTS, students.filter(f"({is_expired}) IS NOT TRUE")
            ),
            *child_results,
        ]


def vacuum(store: Store, journal: Journal) -> list[str]:
    """Remove superseded folders and return those that still hold deleted or replaced rows.

    Only superseded folders written by this process are removed, so table contents never change and
    a misconfigured location is harmless. Folders from earlier processes must be removed by their
    owner. DataFrames read from the store before its last write are invalid afterwards.
    """
    residual_folders = []
    with journal.run("vacuum") as run:
        for table in filter(store.has, STORED_TABLES):
            run.note("table", "cleared", table.name, folders=store.vacuum(table))
            residual_folders += _report_residual_folders(store, table, run)
    return residual_folders
