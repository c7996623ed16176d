"""Jobs that update or validate stored rows, unlike the insert-only load and publish jobs.

Tables are replaced atomically, so an interrupted job loses no rows and can safely be rerun.
"""

from itertools import compress

from pyspark.sql import DataFrame

from rollbook.functions.text import record_key, row_to_json
from rollbook.jobs.load import insert_new_departments, prepare_store
from rollbook.jobs.publish import read_records
from rollbook.operators.frames import extend
from rollbook.operators.merge import plan_upsert, apply_upsert
from rollbook.plans import corrections, integrity
from rollbook.plans.corrections import (
    MERGED_IDS,
    UNRESOLVED_SLOTS,
    remap_ids,
    drop_merged_rows,
)
from rollbook.plans.normalise import (
    DEPARTMENT_DIMENSION,
    SUBJECT_DIMENSION,
    resolve_roster_departments,
)
from rollbook.plans.report import (
    REPORT_QUARANTINE,
    to_published_schema,
    validate_report,
    build_gpa_report,
)
from rollbook.plans.roster import ROSTER_QUARANTINE, to_quarantine_rows
from rollbook.scratch import materialize, materialise_with_metrics
from rollbook.session import run_in_parallel
from rollbook.sources.journal import Journal, Run, to_events
from rollbook.sources.store import Store
from rollbook.tables import (
    DEPARTMENTS,
    MARKS,
    STUDENT_ACADEMICS,
    STUDENTS,
    SUBJECTS,
    Table,
)

_IS_CHANGE = "action IN ('inserted', 'updated')"


def _upsert_table(store: Store, table: Table, source: DataFrame, run: Run) -> DataFrame:
    """Upsert ``source`` into a table and log each change with its previous values.

    Only the source rows are materialised. The table is written once, and only if there are changes.
    """
    target = store.read(table)
    actions, has_changes = materialise_with_metrics(
        plan_upsert(target, source, table.key), f"any({_IS_CHANGE})"
    )
    if has_changes:
        changes = actions.filter(_IS_CHANGE)
        key = record_key(*table.key)
        old_values = f"if(old IS NULL, NULL, {row_to_json('old.*')})"
        events = to_events(changes, table.entity, key, "action", payload=old_values)
        with run.writing(store, [table], events):
            if changes.filter("action = 'updated'").isEmpty():
                store.append(table, changes)
            else:
                store.replace(table, apply_upsert(target, changes, table.key))
    return apply_upsert(target, actions, table.key)


def refresh_report(source: Store, target: Store, journal: Journal) -> DataFrame:
    """Upsert the published report and return all rows with their ``action``."""
    with journal.run("refresh") as run:
        prepare_store(target, journal, STUDENT_ACADEMICS)
        report = materialize(validate_report(build_gpa_report(read_records(source))))
        valid_rows = to_published_schema(report.filter("reason IS NULL"))
        merged, _ = run_in_parallel(
            target.spark,
            lambda: _upsert_table(target, STUDENT_ACADEMICS, valid_rows, run),
            lambda: journal.set_aside(
                REPORT_QUARANTINE, report.filter("reason IS NOT NULL")
            ),
        )
    return merged.drop("old")


def update_students(roster: DataFrame, store: Store, journal: Journal) -> DataFrame:
    """Upsert each student's latest valid roster row; return all students with their ``action``."""
    with journal.run("merge") as run:
        journal.settle(store, STUDENTS, DEPARTMENTS)
        validated, departments = run_in_parallel(
            store.spark,
            lambda: materialize(corrections.validate_students(roster)),
            lambda: resolve_roster_departments(roster, store.read(DEPARTMENTS)),
        )
        insert_new_departments(store, departments)
        latest_students = corrections.get_latest_students(
            validated.filter("failed = ''"), departments
        )
        invalid_rows = to_quarantine_rows(validated.filter("failed != ''"))
        merged, _ = run_in_parallel(
            store.spark,
            lambda: _upsert_table(store, STUDENTS, latest_students, run),
            lambda: journal.set_aside(ROSTER_QUARANTINE, invalid_rows),
        )
    return merged.drop("old")


def correct_marks(roster: DataFrame, store: Store, journal: Journal) -> DataFrame:
    """Upsert the latest resubmitted marks for existing students and return the changes.

    No departments or subjects are created; slots that reference an unknown one are quarantined in
    the journal.
    """
    with journal.run("merge") as run:
        journal.settle(store, MARKS)
        dimensions = store.read_all(STUDENTS, DEPARTMENTS, SUBJECTS)
        slots = materialize(corrections.resolve_resent_slots(roster, *dimensions))
        merged, _ = run_in_parallel(
            store.spark,
            lambda: _upsert_table(
                store, MARKS, corrections.get_latest_marks(slots), run
            ),
            lambda: journal.set_aside(
                UNRESOLVED_SLOTS, slots.filter("subject_id IS NULL")
            ),
        )
    changes = merged.filter(_IS_CHANGE)
    return changes.selectExpr(
        *MARKS.key, "old.score AS old_score", "score AS new_score", "action"
    )


def merge_spellings(store: Store, journal: Journal) -> DataFrame:
    """Merge departments and subjects whose names differ only in case and accents.

    Returns the marks that were moved or dropped. Foreign keys are remapped before parent rows are
    deleted, so an interrupted run leaves no orphans and a rerun finds the same merges.
    """
    with journal.run("merge") as run:
        tables = DEPARTMENTS, SUBJECTS, STUDENTS, MARKS
        journal.settle(store, *tables)
        departments, subjects, students, marks = store.read_all(*tables)
        department_id_map = corrections.map_duplicate_ids(
            DEPARTMENT_DIMENSION, departments
        )
        department_id_map, num_merged_departments = materialise_with_metrics(
            department_id_map, "count(*)"
        )
        subjects = remap_ids(subjects, "department_id", department_id_map)
        subject_id_map = corrections.map_duplicate_ids(SUBJECT_DIMENSION, subjects)
        subject_id_map, num_merged_subjects = materialise_with_metrics(
            subject_id_map, "count(*)"
        )
        moves, num_moves = materialise_with_metrics(
            corrections.plan_mark_moves(marks, subject_id_map), "count(*)"
        )

        def remap_marks() -> None:
            key = record_key("student_id", "old_subject_id")
            payload = row_to_json("new_subject_id", "score")
            events = to_events(moves, "mark", key, "action", payload=payload)
            moved_marks = extend(
                moves.filter("action = 'moved'"), subject_id="new_subject_id"
            )
            unchanged_marks = drop_merged_rows(marks, "subject_id", subject_id_map)
            with run.writing(store, [MARKS], events):
                store.replace(
                    MARKS, unchanged_marks.unionByName(MARKS.conform(moved_marks))
                )

        def remap_students() -> None:
            store.replace(
                STUDENTS, remap_ids(students, "department_id", department_id_map)
            )

        if num_merged_departments or num_merged_subjects:
            merged_ids = extend(
                department_id_map, table_name="'departments'"
            ).unionByName(extend(subject_id_map, table_name="'subjects'"))
            journal.set_aside(MERGED_IDS, merged_ids)
            tasks = compress(
                [remap_marks, remap_students], [num_moves, num_merged_departments]
            )
            run_in_parallel(store.spark, *tasks)
            store.replace(
                SUBJECTS, drop_merged_rows(subjects, "subject_id", subject_id_map)
            )
        if num_merged_departments:
            store.replace(
                DEPARTMENTS,
                drop_merged_rows(departments, "department_id", department_id_map),
            )
    return moves


def check_duplicate_keys(contents: integrity.Contents, journal: Journal) -> DataFrame:
    """Summarise all declared keys and write the current uniqueness violations to the journal."""
    duplicates = materialize(integrity.duplicate_keys(contents))
    violations = integrity.rows_with_keys(contents, duplicates)
    journal.tables.replace(integrity.KEY_VIOLATIONS, violations)
    return integrity.key_summary(contents, duplicates)
