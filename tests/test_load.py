import json
import random
from datetime import date, datetime

import pytest

from rollbook.jobs.load import (
    ROSTER_TABLES,
    BadRowPolicy,
    load_files,
    load_grades,
    load_roster,
)
from rollbook.operators.ordering import add_file_positions
from rollbook.plans.log import summarise_runs
from rollbook.plans.roster import (
    ROSTER_QUARANTINE,
    list_failed_rules,
    recover_dates,
    extract_usable_marks,
)
from rollbook.scratch import materialize
from rollbook.sources.folders import Folder
from rollbook.sources.journal import Journal, to_events
from rollbook.tables import GRADE_BANDS, MARKS, ROSTER, STUDENTS, SUBJECTS
from tests.brute_force import fold
from tests.compare import rows
from tests.samples import (
    GRADE_HEADER,
    Stopped,
    make_grade_band,
    make_roster_row,
    populate_store,
    make_lines_df,
    add_line_numbers,
    make_roster_df,
    inject_store_failure,
    make_student,
    make_subject,
    make_table_df,
)

EXISTING_ROWS = {
    "departments": [(3, "Art"), (8, "ART"), (5, "Law ")],
    "students": [make_student(1, department_id=3), make_student(2, department_id=None)],
    "subjects": [
        make_subject(7, "Drawing", 3),
        make_subject(4, "DRÁWING", 3),
        make_subject(9, None, None),
    ],
    "marks": [(1, 7, 10), *((orphan_id, 4, None) for orphan_id in range(3, 12))],
}


def test_validation_rule_edge_cases(spark):
    cases = [
        (make_roster_row(" 012b "), 12, ""),
        (make_roster_row("-3", first_name="x" * 50, department="x" * 100), -3, ""),
        (make_roster_row("7"), 7, "duplicate_id"),
        (make_roster_row(" 7"), 7, "duplicate_id"),
        (make_roster_row("007"), 7, ""),
        (make_roster_row("x"), None, "duplicate_id,identity"),
        (
            make_roster_row("x", department=" "),
            None,
            "duplicate_id,department,identity",
        ),
        (make_roster_row(None), None, "identity"),
        (make_roster_row(""), None, "identity"),
        (make_roster_row("-0"), 0, "identity"),
        (
            make_roster_row("20", joining_date="2021-02-30", department="x" * 101),
            20,
            "department,identity",
        ),
        (make_roster_row("21", last_name="José", email=None), 21, "name,email"),
        (make_roster_row("22", first_name=None), 22, "name"),
        (make_roster_row("9" * 24), None, "too_long"),
        (make_roster_row("23", last_name="x" * 51), 23, "too_long"),
        (make_roster_row("24", ("A", "101")), 24, "mark_range"),
        (make_roster_row("25", ("Art", ".5"), ("ÁRT ", "1")), 25, "mark_range,subject"),
        (
            make_roster_row(
                "26", ("Art", "absent"), ("Art", "1"), (None, "999"), ("x" * 101, "")
            ),
            26,
            "",
        ),
        (make_roster_row("27", ("x" * 101, "1")), 27, "subject"),
        (make_roster_row("7", file_id=2), 7, ""),
    ]
    validated_df = list_failed_rules(
        make_roster_df(spark, *(case[0] for case in cases))
    )
    assert [row[2:] for row in rows(validated_df)] == [case[1:] for case in cases]


def test_score_is_leading_integer_of_fully_numeric_mark(spark):
    first_row = make_roster_row(
        "1", ("A", "0"), ("B", "100.9"), ("C", "-0.5"), ("D", "1e2"), ("E", "-1")
    )
    second_row = make_roster_row(
        "2", ("A", " "), ("B", "78abc"), subject1_mark="60", subject2_mark="70"
    )
    assert rows(
        extract_usable_marks(make_roster_df(spark, first_row, second_row)),
        "line_no",
        "slot",
        "score",
    ) == [
        *((1, slot, score) for slot, score in enumerate([0, 100, 0, 1, None], 1)),
        (2, 1, 60),
    ]


def generate_random_backlog(seed):
    """Generate twelve files, reusing ids and names to force key collisions. Id 3 is a hot key."""
    rng = random.Random(seed)
    backlog = []
    for file_id in range(12):
        ids = ["3", *rng.sample(["03", "3b", "1", "2", *map(str, range(4, 30))], 5)]
        for raw_id in ids + ["3"] * (file_id % 5 == 0):
            names = rng.sample(["drawing", "Élan", "Knots", "Maps"], rng.randint(0, 3))
            marks = [
                (rng.choice([name, name.upper()]), str(rng.randint(0, 106)))
                for name in names
            ]
            backlog.append(
                make_roster_row(
                    raw_id,
                    *marks,
                    file_id=file_id,
                    department=rng.choice(["árt", "Law", "LAW", f"Wing {file_id}"]),
                    email=rng.choice(["a@school.example"] * 30 + ["nobody"]),
                )
            )
    return add_line_numbers(backlog)


class SequentialLoader:
    """Reference implementation that loads :func:`generate_random_backlog` output row by row."""

    def __init__(self):
        self.departments = list(EXISTING_ROWS["departments"])
        self.subjects = [row[:3] for row in EXISTING_ROWS["subjects"]]
        self.students = {
            row["student_id"]: row["department_id"] for row in EXISTING_ROWS["students"]
        }
        self.marks = {row[:2]: row[2] for row in EXISTING_ROWS["marks"]}

    @staticmethod
    def parse(row):
        slots = [n for n in range(1, 6) if f"subject{n}" in row]
        marks = [(row[f"subject{n}"], int(row[f"subject{n}_marks"])) for n in slots]
        return int(row["student_id"].rstrip("b")), marks

    @staticmethod
    def id_of(table, name, *scope):
        matching_ids = [
            r[0] for r in table if r[1] and (fold(r[1]), *r[2:]) == (fold(name), *scope)
        ]
        if not matching_ids:
            table.append((max(table)[0] + 1, name, *scope))
        return min(matching_ids, default=table[-1][0])

    def is_bad(self, row, file_rows, known_ids):
        student_id, marks = self.parse(row)
        id_count = sum(other["student_id"] == row["student_id"] for other in file_rows)
        has_invalid_marks = student_id not in known_ids and any(
            score > 100 for _, score in marks
        )
        return id_count > 1 or "@" not in row["email"] or has_invalid_marks

    def load(self, backlog, policy):
        existing_ids = set(self.students)
        for file_id in sorted({row["file_id"] for row in backlog}):
            file_rows = [row for row in backlog if row["file_id"] == file_id]
            if policy is BadRowPolicy.STRICT and any(
                self.is_bad(
                    row,
                    file_rows,
                    existing_ids
                    | {self.parse(prior_row)[0] for prior_row in file_rows[:index]},
                )
                for index, row in enumerate(file_rows)
            ):
                continue
            for row in file_rows:
                department_id = self.id_of(self.departments, row["department"])
                student_id, marks = self.parse(row)
                if student_id not in self.students and not self.is_bad(
                    row, file_rows, self.students
                ):
                    self.students[student_id] = department_id
                    for name, score in marks:
                        subject_id = self.id_of(self.subjects, name, department_id)
                        self.marks.setdefault((student_id, subject_id), score)
        marks = [(*key, score) for key, score in self.marks.items()]
        return [
            sorted(t)
            for t in (self.departments, self.students.items(), self.subjects, marks)
        ]


def collect_store_rows(store):
    departments, students, subjects, marks = store.read_all(*ROSTER_TABLES)
    return [
        rows(departments),
        rows(students, "student_id", "department_id"),
        rows(subjects.drop("created_at")),
        rows(marks),
    ]


@pytest.mark.parametrize("policy", BadRowPolicy)
def test_backlog_load_matches_sequential_loader(
    spark, store, journal, policy, both_routes
):
    backlog = generate_random_backlog(1)
    populate_store(store, **EXISTING_ROWS)
    load_roster(make_table_df(spark, ROSTER, reversed(backlog)), store, journal, policy)
    expected = SequentialLoader().load(backlog, policy)
    assert len(expected[1]) > 10
    assert collect_store_rows(store) == expected


def test_loads_small_delivery_into_large_store(spark, store, journal, configured):
    ids = spark.range(1, 200_000).toDF("student_id")
    store.append(
        STUDENTS, store.empty(STUDENTS).unionByName(ids, allowMissingColumns=True)
    )
    store.append(MARKS, ids.selectExpr("-student_id", "1", "9").toDF(*MARKS.columns))
    roster = make_roster_df(
        spark,
        make_roster_row("5", ("A", "1")),
        make_roster_row("-5", ("A", "1"), ("B", "2")),
    )
    with configured({"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        result = load_roster(roster, store, journal)
    assert rows(result.outcomes, "student_id", "outcome") == [
        (-5, "inserted"),
        (5, "existing"),
    ]
    assert rows(result.marks) == [(-5, 2, 2)]


def test_load_is_idempotent_after_failure_before_each_write(
    spark, store, journal, monkeypatch
):
    backlog = generate_random_backlog(2)
    roster = make_table_df(spark, ROSTER, backlog)
    populate_store(store, **EXISTING_ROWS)
    for table in (SUBJECTS, MARKS, STUDENTS):
        inject_store_failure(monkeypatch, store, "append", table)
        with pytest.raises(Stopped):
            load_roster(roster, store, journal)
        monkeypatch.undo()
    recovery_result = load_roster(roster, store, journal)
    rerun_result = load_roster(roster, store, journal)

    assert collect_store_rows(store) == SequentialLoader().load(
        backlog, BadRowPolicy.QUARANTINE
    )
    assert rerun_result.outcomes.filter("outcome = 'inserted'").isEmpty()
    rejected_df = roster.join(
        recovery_result.outcomes.filter("outcome = 'rejected'"), "line_no", "left_semi"
    )
    assert rows(journal.read(ROSTER_QUARANTINE), *roster.columns) == rows(
        rejected_df, *roster.columns
    )
    assert_each_insert_is_logged_once(store, journal)


def assert_each_insert_is_logged_once(store, journal):
    initial_tables = SequentialLoader().load([], BadRowPolicy.QUARANTINE)
    inserted = (
        set(after) - set(before)
        for after, before in zip(collect_store_rows(store), initial_tables, strict=True)
    )
    departments, students, subjects, marks = inserted
    assert rows(
        journal.events().filter("outcome = 'inserted'"), "entity", "record_key"
    ) == sorted(
        [
            *(("department", name) for _, name in departments),
            *(("student", str(row[0])) for row in students),
            *(("subject", str(row[0])) for row in subjects),
            *(("mark", f"{row[0]}:{row[1]}") for row in marks),
        ]
    )
    assert set(rows(summarise_runs(journal.events()), "missing_events")) == {(0,)}


def test_restart_logs_rows_written_just_before_failure(
    spark, store, journal, monkeypatch
):
    original_move = Folder.move

    def fail_before_logging(folder, child, new_child):
        if child.startswith("pending"):
            raise Stopped
        original_move(folder, child, new_child)

    roster = make_table_df(spark, ROSTER, generate_random_backlog(3))
    populate_store(store, **EXISTING_ROWS)
    monkeypatch.setattr(Folder, "move", fail_before_logging)
    with pytest.raises(Stopped):
        load_roster(roster, store, journal)
    monkeypatch.undo()
    assert rows(journal.events(), "outcome") == [("failed",), ("started",)]
    assert load_roster(roster, store, journal).students.isEmpty()
    assert_each_insert_is_logged_once(store, journal)


def test_journal_recovery_materializes_only_in_doubt_events(
    spark, store, journal, monkeypatch
):
    def make_mark_events(outcome, *student_ids):
        marks = make_table_df(spark, MARKS, [(n, 4, 1) for n in student_ids])
        marks = add_file_positions(materialize(marks))
        return to_events(
            marks, "mark", "student_id || ':4'", f"'{outcome}'", payload=old_score
        )

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    old_score = """'{"score":1}'"""
    materialized_dfs = []
    pending_events = (
        make_mark_events("inserted", -1, 2),
        make_mark_events("updated", -1, 2, 3),
        make_mark_events("dropped", 2, 3),
    )
    with pytest.raises(Stopped), journal.run("load") as run, run.writing(
        store, [MARKS], *pending_events
    ):
        populate_store(store, marks=[(-1, 4, 1), (2, 4, 9), (3, 5, 9)])
        raise Stopped
    monkeypatch.setattr("rollbook.sources.journal.materialize", materialize_spy)
    journal.settle(store, MARKS)

    in_doubt_events = [("dropped", "3:4"), ("updated", "2:4")]
    logged_events = rows(
        journal.events().filter("entity = 'mark'"), "outcome", "record_key"
    )
    assert logged_events == sorted(
        [*in_doubt_events, ("inserted", "-1:4"), ("inserted", "2:4")]
    )
    assert rows(journal.events(), "seq") == [(seq,) for seq in range(1, 7)]
    assert [rows(df, "outcome", "record_key") for df in materialized_dfs] == [
        in_doubt_events
    ]


def test_corrected_file_loads_with_same_journal(spark, store, journal):
    invalid_row = make_roster_row("1", ("Maps", "50"), ("Maps", "60"))
    corrected_row = invalid_row | {"subject2_marks": None, "subject1_mark": "60"}
    for row, status in ((invalid_row, "refused"), (corrected_row, "loaded")):
        result = load_roster(
            make_roster_df(spark, row), store, journal, BadRowPolicy.STRICT
        )
        assert rows(result.verdicts, "status") == [(status,)]


def test_optional_date_formats_recover_only_unambiguous_dates(spark, store, journal):
    formats = ["MM/dd/yyyy", "dd/MM/yyyy"]
    raw_dates = [
        "2024-09-02",
        " 13/09/2024",
        "09/09/2024",
        "02/09/2024",
        "13/13/2024",
        None,
    ]
    roster_rows = [
        make_roster_row(str(n), joining_date=raw_date)
        for n, raw_date in enumerate(raw_dates, 1)
    ]
    roster = make_roster_df(
        spark, *roster_rows, make_roster_row("7", joining_date="09/13/2024", email="x")
    )
    assert [row[1:] for row in rows(recover_dates(roster, formats))] == [
        (2, "13/09/2024", "dd/MM/yyyy", date(2024, 9, 13), False, True),
        (3, "09/09/2024", "MM/dd/yyyy", date(2024, 9, 9), False, True),
        (4, "02/09/2024", "MM/dd/yyyy", date(2024, 2, 9), True, False),
        (5, "13/13/2024", None, None, False, False),
        (6, None, None, None, False, False),
        (7, "09/13/2024", "MM/dd/yyyy", date(2024, 9, 13), False, False),
    ]
    load_roster(roster, store, journal, date_formats=formats)
    days = rows(store.read(STUDENTS), "student_id", "day(joining_date)")
    assert days == [(1, 2), (2, 13), (3, 9)]


def test_audit_log_covers_every_record(spark, store, tmp_path):
    timestamps = iter([datetime(2024, 1, 1, 23, 59, 59)])
    journal = Journal(
        spark, str(tmp_path), clock=lambda: next(timestamps, datetime(2024, 1, 2))
    )
    populate_store(store, **EXISTING_ROWS)
    resent_row = make_roster_row("1", ("Knots", "999"), department="Music")
    invalid_row = make_roster_row("41", ("Knots", "999"), email=None)
    load_roster(
        make_roster_df(
            spark, resent_row, make_roster_row("40", ("Maps", "5")), invalid_row
        ),
        store,
        journal,
    )

    events = journal.events()
    assert rows(events, "entity", "record_key", "outcome", "reason") == [
        ("department", "Art", "existing", None),
        ("department", "Music", "inserted", None),
        ("mark", "40:10", "inserted", None),
        ("run", None, "completed", None),
        ("run", None, "started", None),
        ("student", "1", "existing", None),
        ("student", "40", "inserted", None),
        ("student", "41", "rejected", "email"),
        ("subject", "10", "inserted", None),
    ]
    assert rows(events, "seq") == [(seq,) for seq in range(1, 10)]
    assert [folder.name for folder in tmp_path.glob("log/*")] == ["run_date=2024-01-01"]
    [(payload,)] = rows(events.filter("payload IS NOT NULL"), "payload")
    assert json.loads(payload).items() >= {"student_id": "41", "email": None}.items()
    assert rows(journal.read(ROSTER_QUARANTINE), "failed") == [("email,mark_range",)]
    assert rows(store.read(SUBJECTS))[-1] == (
        10,
        "Maps",
        3,
        datetime(2024, 1, 1, 23, 59, 59),
    )


def test_load_grades_keeps_first_band_per_id_from_valid_files(spark, store, journal):
    populate_store(store, grade_bands=[make_grade_band(1, None, 5, "9.9")])
    files = [
        "2,A,,0-9,1\n3,B,,9-0,1",
        "1,C,,0-9,1\n2,D,,0-9,1\n2,E,,0-9,1",
        "2,F,,0-9,1\n3,G,,0-9,1",
    ]
    lines = make_lines_df(spark, *(f"{GRADE_HEADER}\n{text}" for text in files))
    for _ in range(2):
        load_grades(lines, store, journal)
        stored_bands = rows(store.read(GRADE_BANDS), "grade_id", "grade_code")
        assert stored_bands == [(1, "G1"), (2, "D"), (3, "G")]


def test_missing_input_fails_before_writing_to_store(store, journal, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_files(str(tmp_path), str(tmp_path / "absent.txt"), store, journal)
    assert not store.has(STUDENTS)
    assert rows(journal.events(), "seq", "outcome") == [(1, "started"), (2, "failed")]
