"""Validate roster and grade files and insert new records into the normalised tables.

A roster is fully validated and planned before any of it is written, and students are written last.
A stored student therefore always has all their marks, and rerunning an interrupted load completes it.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from enum import StrEnum

from pyspark.sql import DataFrame

from rollbook.functions.text import record_key, row_to_json
from rollbook.operators.frames import extend, union_all
from rollbook.operators.ordering import add_file_positions
from rollbook.plans import admission, grades, normalise
from rollbook.plans.refusals import (
    REFUSALS,
    grade_refusals,
    header_refusals,
    roster_refusals,
)
from rollbook.plans.roster import (
    ROSTER_FORMAT,
    ROSTER_QUARANTINE,
    with_student_key,
    to_quarantine_rows,
    parse_roster_lines,
)
from rollbook.scratch import materialize
from rollbook.session import run_in_background, run_in_parallel
from rollbook.sources.journal import Journal, Run, to_events
from rollbook.sources.store import Store
from rollbook.sources.text_files import TextFiles, read_text_files, require_inputs
from rollbook.tables import (
    DEPARTMENTS,
    GRADE_BANDS,
    MARKS,
    NORMALISED_TABLES,
    POSITION_KEY,
    STUDENTS,
    SUBJECTS,
    Table,
)

ROSTER_TABLES = (DEPARTMENTS, STUDENTS, SUBJECTS, MARKS)


class BadRowPolicy(StrEnum):
    """How to handle an invalid roster row: reject the whole file, or quarantine only that row."""

    STRICT = "strict"
    QUARANTINE = "quarantine"


@dataclass(frozen=True)
class RosterLoadPlan:
    """The planned inserts and validation results for a roster load.

    ``outcomes`` has one row per roster row. Under the strict policy it covers only accepted files,
    and ``verdicts`` holds the validation result for each file. ``departments`` and ``subjects``
    contain every referenced entry, flagged with ``is_new``. ``refusals`` holds the rejected files,
    and is None when no file-level validation applies.
    """

    outcomes: DataFrame
    departments: DataFrame
    students: DataFrame
    subjects: DataFrame
    marks: DataFrame
    verdicts: DataFrame | None = None
    refusals: DataFrame | None = None

    def events(self) -> list[DataFrame]:
        outcome_expr = "if(is_new, 'inserted', 'existing')"
        raw_row_json = f"if(raw IS NULL, NULL, {row_to_json(*POSITION_KEY, 'exported_at', 'raw.*')})"
        outcomes = add_file_positions(self.outcomes)
        marks = add_file_positions(self.marks)
        events = [
            to_events(self.departments, "department", "department_name", outcome_expr),
            to_events(
                outcomes, "student", "student_id", "outcome", "reason", raw_row_json
            ),
            to_events(self.subjects, "subject", "subject_id", outcome_expr),
            to_events(marks, "mark", record_key(*MARKS.key), "'inserted'"),
        ]
        if self.refusals is not None:
            events.append(_build_rejection_events(self.refusals, "roster_file"))
        return events

    def set_aside(self, journal: Journal) -> None:
        rejected_rows = self.outcomes.filter("outcome = 'rejected'")
        journal.set_aside(ROSTER_QUARANTINE, to_quarantine_rows(rejected_rows))
        if self.refusals is not None:
            journal.set_aside(REFUSALS, self.refusals)

    def write_ahead(self, store: Store, created_at: datetime) -> None:
        """Write departments and subjects, plus marks if the store doesn't enforce foreign keys.

        This is safe to retry: until the students are written, replanning the same roster gives the
        same outcomes and reuses the ids already assigned.
        """

        def insert_dimensions() -> None:
            insert_new_departments(store, self.departments)
            insert_new_subjects(store, self.subjects, created_at)

        if store.foreign_keys:
            insert_dimensions()
        else:
            run_in_parallel(
                store.spark, insert_dimensions, lambda: store.append(MARKS, self.marks)
            )

    def write_students(self, store: Store) -> None:
        """Write the students, in one transaction with their marks if foreign keys are enforced."""
        if store.foreign_keys:
            store.append_together({STUDENTS: self.students, MARKS: self.marks})
        else:
            store.append(STUDENTS, self.students)


@dataclass(frozen=True)
class GradeLoadPlan:
    """The plan for a grade load: the outcome of each band in a valid file, and the rejected files."""

    outcomes: DataFrame
    refusals: DataFrame

    def events(self) -> list[DataFrame]:
        band_events = to_events(
            add_file_positions(self.outcomes), "grade", "grade_id", "outcome"
        )
        return [band_events, _build_rejection_events(self.refusals, "grade_file")]


def _build_rejection_events(rejections: DataFrame, entity: str) -> DataFrame:
    details = row_to_json("error_line", "record_id", "column_name", "bad_value")
    with_positions = add_file_positions(rejections)
    return to_events(
        with_positions, entity, "file_id", "'rejected'", "error_rule", details
    )


def _build_file_events(files: TextFiles, entity: str) -> DataFrame:
    all_files = files.paths.unionByName(files.unread, allowMissingColumns=True)
    outcome_expr = "if(reason IS NULL, 'read', 'rejected')"
    return to_events(
        all_files, entity, "file_id", outcome_expr, "reason", row_to_json("path")
    )


def prepare_store(store: Store, journal: Journal, *tables: Table) -> None:
    """Create any missing tables and finalise the audit log of any interrupted run on them."""
    store.create(*tables)
    journal.settle(store, *tables)


def plan_roster(
    roster: DataFrame,
    store: Store,
    policy: BadRowPolicy,
    date_formats: Sequence[str] = (),
    lines: DataFrame | None = None,
    layouts: DataFrame | None = None,
) -> RosterLoadPlan:
    """Validate a roster against the store and compute the inserts without writing to the store.

    For a roster parsed from text files, also pass the raw ``lines`` and the files' ``layouts``.
    """
    existing_ids, existing_departments, existing_subjects = run_in_parallel(
        store.spark,
        lambda: store.read_for(STUDENTS, with_student_key(roster), *STUDENTS.key),
        lambda: store.read(DEPARTMENTS),
        lambda: store.read(SUBJECTS),
    )
    file_results = None
    if BadRowPolicy(policy) is BadRowPolicy.STRICT:
        fatal_errors = materialize(
            admission.fatal_faults(roster, existing_ids, date_formats)
        )
        file_results = materialize(admission.file_verdicts(fatal_errors))
        outcomes = materialize(admission.strict_outcomes(fatal_errors, file_results))
    else:
        outcomes = materialize(
            admission.quarantine_outcomes(roster, existing_ids, date_formats)
        )

    def plan_inserts() -> tuple[DataFrame, ...]:
        departments = normalise.resolve_departments(outcomes, existing_departments)
        students = normalise.get_new_students(outcomes, departments)
        subjects = normalise.resolve_subjects(students, existing_subjects)
        existing_marks = store.read_for(MARKS, students, *MARKS.key)
        marks = materialize(normalise.get_new_marks(students, subjects, existing_marks))
        return departments, students, subjects, marks

    def get_rejected_files() -> DataFrame | None:
        rejection_dfs = (
            [] if file_results is None else [roster_refusals(file_results, lines)]
        )
        rejection_dfs += [] if layouts is None else [header_refusals(layouts, "roster")]
        return materialize(union_all(rejection_dfs)) if rejection_dfs else None

    inserts, rejected_files = run_in_parallel(
        store.spark, plan_inserts, get_rejected_files
    )
    return RosterLoadPlan(outcomes, *inserts, file_results, rejected_files)


def plan_grade_load(lines: DataFrame, store: Store) -> GradeLoadPlan:
    """Validate grade file lines and compute the inserts without writing to the store."""
    layouts = grades.GRADE_FORMAT.layouts(lines)
    bands = materialize(grades.parse_bands(lines, layouts))
    outcomes, rejected_files = run_in_parallel(
        store.spark,
        lambda: materialize(
            grades.classify_band_outcomes(
                bands, store.read(GRADE_BANDS, *GRADE_BANDS.key)
            )
        ),
        lambda: materialize(
            header_refusals(layouts, "grade").union(grade_refusals(bands))
        ),
    )
    return GradeLoadPlan(outcomes, rejected_files)


def insert_new_departments(store: Store, departments: DataFrame) -> None:
    """Append the resolved departments flagged ``is_new``."""
    store.append(DEPARTMENTS, departments.filter("is_new"))


def insert_new_subjects(
    store: Store, subjects: DataFrame, created_at: datetime
) -> None:
    """Append the resolved subjects flagged ``is_new``, with a UTC ``created_at`` timestamp."""
    timestamp_literal = f"TIMESTAMP_NTZ '{created_at:%Y-%m-%d %H:%M:%S}'"
    store.append(
        SUBJECTS, extend(subjects.filter("is_new"), created_at=timestamp_literal)
    )


def commit_roster(
    plan: RosterLoadPlan,
    store: Store,
    journal: Journal,
    run: Run,
    *extra_events: DataFrame,
) -> None:
    """Write a roster load plan, students last, and log its events along with ``extra_events``."""
    with (
        run_in_background(
            store.spark, lambda: plan.set_aside(journal)
        ) as quarantine_future,
        run.writing(store, ROSTER_TABLES, *plan.events(), *extra_events),
    ):
        plan.write_ahead(store, run.started_at)
        quarantine_future.result()
        plan.write_students(store)


def commit_grades(
    plan: GradeLoadPlan,
    store: Store,
    journal: Journal,
    run: Run,
    *extra_events: DataFrame,
) -> None:
    """Write the planned grade bands and log their events along with ``extra_events``."""
    with (
        run_in_background(
            store.spark, lambda: journal.set_aside(REFUSALS, plan.refusals)
        ),
        run.writing(store, [GRADE_BANDS], *plan.events(), *extra_events),
    ):
        store.append(GRADE_BANDS, plan.outcomes.filter("outcome = 'inserted'"))


def load_roster(
    roster: DataFrame,
    store: Store,
    journal: Journal,
    policy: BadRowPolicy = BadRowPolicy.QUARANTINE,
    date_formats: Sequence[str] = (),
) -> RosterLoadPlan:
    """Load rows with the :data:`rollbook.tables.ROSTER` schema. Existing rows are never updated.

    A joining date may also use any of ``date_formats``, if all matching formats give the same date.
    """
    with journal.run("load") as run:
        prepare_store(store, journal, *ROSTER_TABLES)
        plan = plan_roster(roster, store, policy, date_formats)
        commit_roster(plan, store, journal, run)
    return plan


def load_grades(lines: DataFrame, store: Store, journal: Journal) -> GradeLoadPlan:
    """Load the numbered lines of grade files. A file with any invalid line is rejected entirely."""
    with journal.run("load") as run:
        prepare_store(store, journal, GRADE_BANDS)
        plan = plan_grade_load(lines, store)
        commit_grades(plan, store, journal, run)
    return plan


def load_files(
    roster_path: str,
    grade_path: str,
    store: Store,
    journal: Journal,
    policy: BadRowPolicy = BadRowPolicy.STRICT,
    quoting: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Load roster and grade text files. Each path may be a single file or a directory tree.

    A rejected file doesn't block the others and is revalidated on the next run. The result has the
    ``path`` of each rejected or unreadable file, with the ``reason`` and, where available,
    ``line_no``, ``record_id``, ``column_name`` and ``bad_value``. With ``quoting``, roster fields
    may be enclosed in double quotes.
    """
    spark = store.spark
    roster_format = replace(ROSTER_FORMAT, quoting=quoting)

    def plan_roster_files() -> tuple[TextFiles, RosterLoadPlan]:
        files = read_text_files(spark, roster_path)
        layouts = roster_format.layouts(files.openings)
        roster = parse_roster_lines(roster_format, files.lines, layouts)
        return files, plan_roster(
            roster, store, policy, date_formats, files.lines, layouts
        )

    def load_grade_files() -> DataFrame:
        files = read_text_files(spark, grade_path)
        plan = plan_grade_load(files.lines, store)
        commit_grades(
            plan, store, journal, run, _build_file_events(files, "grade_file")
        )
        return _get_unloaded_files(files, plan.refusals)

    with journal.run("load") as run:
        require_inputs(spark, roster_path, grade_path)
        prepare_store(store, journal, *NORMALISED_TABLES)
        (files, plan), rejected_grade_files = run_in_parallel(
            spark, plan_roster_files, load_grade_files
        )
        commit_roster(
            plan, store, journal, run, _build_file_events(files, "roster_file")
        )
    return _get_unloaded_files(files, plan.refusals).union(rejected_grade_files)


def _get_unloaded_files(files: TextFiles, rejections: DataFrame) -> DataFrame:
    rejected_files = rejections.join(files.paths, "file_id").selectExpr(
        "path",
        "error_rule AS reason",
        "error_line AS line_no",
        "record_id",
        "column_name",
        "bad_value",
    )
    return rejected_files.unionByName(files.unread, allowMissingColumns=True)
