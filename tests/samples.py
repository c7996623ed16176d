"""Helpers for building small test tables. All names and email addresses are fictional."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

from rollbook.operators.frames import create_local_df
from rollbook.plans.report import NormalisedTables
from rollbook.session import run_in_parallel
from rollbook.tables import (
    AUDIT_TRAIL,
    NORMALISED_TABLES,
    ROSTER,
    ROSTER_LINES,
    STORED_TABLES,
)

JOINING_DATE = date(2024, 9, 2)
BASE_TIMESTAMP = datetime(2025, 1, 6, 12)

ROSTER_HEADER = "student_id,first_name,last_name,email,department,joining_date"
GRADE_HEADER = "grade_id, grade_code, grade_label, percentage_range, gpa_equivalent"


def make_table_df(spark, table, records):
    """Build a DataFrame with the table's schema from tuples or dicts. Missing keys become null."""
    tuples = (
        tuple(map(r.get, table.columns)) if isinstance(r, dict) else r for r in records
    )
    return create_local_df(spark, tuples, table.schema)


def make_roster_row(student_id, *marks, **fields):
    """Build a valid roster row from (subject, mark) pairs, then apply ``fields`` as overrides."""
    row = {
        "file_id": 1,
        "exported_at": BASE_TIMESTAMP,
        "student_id": student_id,
        "first_name": "Ada",
        "last_name": "Quill",
        "email": "ada@school.example",
        "department": "Art",
        "joining_date": JOINING_DATE.isoformat(),
    }
    for slot, (subject, mark) in enumerate(marks, 1):
        row |= {f"subject{slot}": subject, f"subject{slot}_marks": mark}
    return row | fields


def add_line_numbers(records):
    return [{"line_no": line_no} | row for line_no, row in enumerate(records, 1)]


def make_roster_df(spark, *records):
    return make_table_df(spark, ROSTER, add_line_numbers(records))


def make_lines_df(spark, *texts):
    """Build a DataFrame of numbered lines, treating each text as a separate file."""
    lines = (
        (file_id, line_no, line)
        for file_id, text in enumerate(texts, 1)
        for line_no, line in enumerate(text.split("\n"), 1)
    )
    return make_table_df(spark, ROSTER_LINES, lines)


def make_student(student_id, **fields):
    return (
        make_roster_row(student_id)
        | {"department_id": 1, "joining_date": JOINING_DATE}
        | fields
    )


def make_subject(subject_id, name="Drawing", department_id=1):
    return (subject_id, name, department_id, BASE_TIMESTAMP)


def make_grade_band(grade_id, low, high, points):
    return (grade_id, f"G{grade_id}", None, low, high, points and Decimal(points))


def make_published_row(student_id, gpa, department="Art"):
    return (
        student_id,
        "Ada",
        "Quill",
        "ada@school.example",
        department,
        JOINING_DATE,
        Decimal(gpa),
    )


def make_audit_event(seq, timestamp=BASE_TIMESTAMP, **fields):
    defaults = {
        "run_id": "r",
        "stage": "load",
        "entity": "student",
        "outcome": "inserted",
    }
    return (
        defaults
        | {"seq": seq, "event_ts": timestamp, "run_date": BASE_TIMESTAMP.date()}
        | fields
    )


def make_audit_trail_df(spark, *events):
    return make_table_df(spark, AUDIT_TRAIL, events)


def make_records(spark, **rows_by_table):
    return NormalisedTables(
        *(
            make_table_df(spark, t, rows_by_table.get(t.name, []))
            for t in NORMALISED_TABLES
        )
    )


def populate_store(store, **rows_by_table):
    """Append rows to each table named by a keyword argument."""
    writes = (
        partial(
            store.append,
            table,
            make_table_df(store.spark, table, rows_by_table[table.name]).coalesce(1),
        )
        for table in STORED_TABLES
        if table.name in rows_by_table
    )
    run_in_parallel(store.spark, *writes)


class Stopped(Exception):
    """Raised to simulate a crash."""


def inject_store_failure(monkeypatch, store, method_name, table):
    """Patch a store method to raise ``Stopped`` for ``table`` until ``monkeypatch.undo()``."""
    original = getattr(store, method_name)

    def failing_method(target_table, *args):
        if target_table.name == table.name:
            raise Stopped(table.name)
        return original(target_table, *args)

    monkeypatch.setattr(store, method_name, failing_method)
