"""Orchestration jobs for the initial load and a full rebuild."""

from pyspark.sql import DataFrame

from rollbook.jobs.load import BadRowPolicy, load_files, load_grades, load_roster
from rollbook.jobs.publish import PublishCounts, publish
from rollbook.jobs.purge import purge
from rollbook.scratch import scratch_scope
from rollbook.session import run_in_parallel
from rollbook.sources.journal import Journal
from rollbook.sources.store import Store
from rollbook.tables import NORMALISED_TABLES, STUDENT_ACADEMICS


def create_tables(normalised_store: Store, report_store: Store) -> None:
    """Create the six typed tables if they don't exist."""
    run_in_parallel(
        normalised_store.spark,
        lambda: normalised_store.create(*NORMALISED_TABLES),
        lambda: report_store.create(STUDENT_ACADEMICS),
    )


def install(
    roster_path: str,
    grade_path: str,
    normalised_store: Store,
    report_store: Store,
    journal: Journal,
    policy: BadRowPolicy = BadRowPolicy.STRICT,
) -> tuple[DataFrame, PublishCounts]:
    """Create the tables, load text files and publish; return rejected files and publish counts."""
    create_tables(normalised_store, report_store)
    rejected_files = load_files(
        roster_path, grade_path, normalised_store, journal, policy
    )
    return rejected_files, publish(normalised_store, report_store, journal)


def rebuild(
    roster: DataFrame,
    grade_lines: DataFrame,
    normalised_store: Store,
    report_store: Store,
    journal: Journal,
) -> PublishCounts:
    """Purge both stores, run a full reload that quarantines invalid rows, and republish."""
    purge(normalised_store, report_store, journal)
    with scratch_scope(normalised_store.spark):
        run_in_parallel(
            normalised_store.spark,
            lambda: load_grades(grade_lines, normalised_store, journal),
            lambda: load_roster(
                roster, normalised_store, journal, BadRowPolicy.QUARANTINE
            ),
        )
    return publish(normalised_store, report_store, journal)
