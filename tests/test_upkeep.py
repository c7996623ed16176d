import json
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from rollbook.jobs import maintain
from rollbook.jobs.export import export_rosters
from rollbook.jobs.install import rebuild
from rollbook.jobs.purge import PURGE_ORDER, PurgeFailed, purge, purge_before, vacuum
from rollbook.plans.corrections import MERGED_IDS, UNRESOLVED_SLOTS
from rollbook.plans.roster import ROSTER_QUARANTINE
from rollbook.sources import parquet_store
from rollbook.sources.store import StoreUnreachableError
from rollbook.tables import (
    DEPARTMENTS,
    MARKS,
    ROSTER_FIELDS,
    STUDENT_ACADEMICS,
    STUDENTS,
    SUBJECTS,
)
from tests.compare import rows
from tests.samples import (
    GRADE_HEADER,
    BASE_TIMESTAMP,
    Stopped,
    make_grade_band,
    make_roster_row,
    populate_store,
    make_lines_df,
    make_published_row,
    make_roster_df,
    inject_store_failure,
    make_student,
    make_subject,
)

PREVIOUS_DAY_TIMESTAMP = BASE_TIMESTAMP - timedelta(days=1)


@pytest.fixture
def school(store, report):
    populate_store(
        store,
        departments=[(1, "Art")],
        students=[
            make_student(1, joining_date=date(2017, 12, 31)),
            make_student(2, joining_date=None),
        ],
        subjects=[make_subject(5, "Drawing"), make_subject(6, "Maps")],
        marks=[(1, 5, 50), (2, 5, None), (9, 5, 70)],
        grade_bands=[make_grade_band(1, 0, 100, "2.0")],
    )
    populate_store(
        report,
        student_academics=[
            make_published_row(1, "1.00"),
            make_published_row(9, "1.00"),
        ],
    )


def test_purge_clears_child_tables_first_and_logs_row_counts(
    school, store, report, journal
):
    tables = [*PURGE_ORDER, STUDENT_ACADEMICS]
    expected_counts = dict(zip(tables, [3, 2, 2, 1, 1, 2], strict=True))
    assert purge(store, report, journal) == expected_counts
    delete_events = rows(
        journal.events().filter("outcome = 'deleted'"), "seq", "record_key", "payload"
    )
    assert [
        (name, json.loads(payload)["rows"]) for _, name, payload in delete_events
    ] == [(table.name, count) for table, count in expected_counts.items()]
    assert purge(store, report, journal) == dict.fromkeys(tables, 0)


def test_purge_deletes_nothing_unless_both_stores_are_reachable(school, store, journal):
    with pytest.raises(StoreUnreachableError):
        purge(store, journal.tables, journal)
    assert store.count(MARKS) == 3


def test_purge_continues_with_second_store_after_first_fails(
    school, store, report, journal, monkeypatch
):
    inject_store_failure(monkeypatch, store, "clear", STUDENTS)
    with pytest.raises(PurgeFailed, match="students") as exc_info:
        purge(store, report, journal)
    assert exc_info.value.deleted == {MARKS: 3, STUDENT_ACADEMICS: 2}
    failed_events_df = journal.events().filter("outcome = 'failed'")
    assert rows(failed_events_df, "entity", "record_key") == [
        ("run", None),
        ("table", "students"),
    ]


def test_purge_before_is_restartable(school, store, report, journal, monkeypatch):
    inject_store_failure(monkeypatch, report, "replace", STUDENT_ACADEMICS)
    with pytest.raises(Stopped):
        purge_before(date(2018, 1, 1), store, report, journal)
    monkeypatch.undo()
    assert purge_before(date(2018, 1, 1), store, report, journal) == [
        ("students", 2, 1, 1),
        ("marks", 2, 0, 2),
        ("student_academics", 2, 1, 1),
    ]
    assert rows(store.read(MARKS, "student_id")) == [(2,), (9,)]


def read_student_ids_from_disk(tmp_path):
    files = tmp_path.glob("store/students/**/*.parquet")
    return sorted(
        student_id
        for path in files
        for student_id in pq.read_table(path)["student_id"].to_pylist()
    )


def test_vacuum_deletes_folders_that_purge_logged_as_retained(
    school, store, report, journal, tmp_path
):
    purge_before(date(2018, 1, 1), store, report, journal)
    retained_events_df = journal.events().filter(
        "outcome = 'retained' AND record_key = 'students'"
    )
    assert rows(retained_events_df, "contains(payload, 'students/00000001-added')") == [
        (True,)
    ]
    assert read_student_ids_from_disk(tmp_path) == [1, 2, 2]
    assert vacuum(store, journal) == vacuum(store, journal) == []
    assert read_student_ids_from_disk(tmp_path) == [2] and store.count(STUDENTS) == 1

    purge(store, report, journal)
    vacuum(store, journal)
    assert read_student_ids_from_disk(tmp_path) == [] and store.read(
        STUDENTS
    ).columns == [*STUDENTS.columns]


def test_vacuum_reports_but_keeps_folders_written_by_other_processes(
    school, store, report, journal, tmp_path, monkeypatch
):
    monkeypatch.setattr(parquet_store, "_own_versions", {})
    purge(store, report, journal)
    assert len(vacuum(store, journal)) == 5 and read_student_ids_from_disk(
        tmp_path
    ) == [1, 2]


def test_merge_rewrites_only_changed_tables_and_is_idempotent(
    spark, school, store, journal, tmp_path
):
    folders_before = set(tmp_path.glob("store/*/*"))
    for _ in range(2):
        maintain.correct_marks(
            make_roster_df(spark, make_roster_row("1", ("Drawing", "51"))),
            store,
            journal,
        )
    maintain.merge_spellings(store, journal)
    assert set(tmp_path.glob("store/*/*")) - folders_before == {
        tmp_path / "store/marks/00000002-full"
    }


def test_rebuild_resets_ids_and_preserves_audit_log(
    spark, school, store, report, journal
):
    roster_df = make_roster_df(
        spark, make_roster_row("1", ("Maps", "5"), department="ART")
    )
    rebuild(
        roster_df,
        make_lines_df(spark, f"{GRADE_HEADER}\n1,A,,0-9,3"),
        store,
        report,
        journal,
    )
    assert rows(report.read(STUDENT_ACADEMICS)) == [
        make_published_row(1, "3.00", "ART")
    ]
    assert rows(store.read(MARKS)) == [(1, 1, 5)]
    assert set(rows(journal.events(), "stage")) == {("purge",), ("load",), ("publish",)}


def test_refresh_report_is_idempotent_and_logs_overwritten_values(
    school, store, report, journal, monkeypatch
):
    inject_store_failure(monkeypatch, report, "replace", STUDENT_ACADEMICS)
    with pytest.raises(Stopped):
        maintain.refresh_report(store, report, journal)
    monkeypatch.undo()
    for action in ("updated", "unchanged"):
        merged_df = maintain.refresh_report(store, report, journal)
        assert rows(merged_df, "student_academics_id", "action") == [
            (1, action),
            (9, "kept"),
        ]
        assert rows(report.read(STUDENT_ACADEMICS)) == rows(merged_df.drop("action"))
    [(payload,)] = rows(journal.events().filter("outcome = 'updated'"), "payload")
    assert json.loads(payload)["student_academics_gpa"] == 1


def test_late_arriving_file_does_not_overwrite_newer_student_record(
    spark, school, store, journal
):
    roster_df = make_roster_df(
        spark,
        make_roster_row("1", last_name="Newer", department="Law"),
        make_roster_row("3"),
        make_roster_row(
            "1", last_name="Older", file_id=2, exported_at=PREVIOUS_DAY_TIMESTAMP
        ),
        make_roster_row("2", email="nobody", file_id=2),
    )
    for expected_actions in (
        ["updated", "kept", "inserted"],
        ["unchanged", "kept", "unchanged"],
    ):
        merged_df = maintain.update_students(roster_df, store, journal)
        assert [
            action for _, action in rows(merged_df, "student_id", "action")
        ] == expected_actions
    stored_students = rows(
        store.read(STUDENTS), "student_id", "last_name", "department_id"
    )
    assert stored_students == [(1, "Newer", 2), (2, "Quill", 1), (3, "Quill", 1)]
    assert rows(store.read(DEPARTMENTS)) == [(1, "Art"), (2, "Law")]
    assert rows(journal.read(ROSTER_QUARANTINE), "student_id", "failed") == [
        ("2", "email")
    ]


def test_correct_marks_upserts_marks_for_existing_students(
    spark, school, store, journal
):
    roster_df = make_roster_df(
        spark,
        make_roster_row("1", ("drawing", "50"), ("Maps", "60"), ("Knots", "1")),
        make_roster_row("2", ("Drawing", "40")),
        make_roster_row("9", ("Drawing", "1")),
        make_roster_row(
            "1", ("Maps", "1"), file_id=2, exported_at=PREVIOUS_DAY_TIMESTAMP
        ),
    )
    expected_changes = [(1, 6, None, 60, "inserted"), (2, 5, None, 40, "updated")]
    assert rows(maintain.correct_marks(roster_df, store, journal)) == expected_changes
    assert rows(maintain.correct_marks(roster_df, store, journal)) == []
    assert rows(store.read(MARKS)) == [(1, 5, 50), (1, 6, 60), (2, 5, 40), (9, 5, 70)]
    assert rows(journal.read(UNRESOLVED_SLOTS), "subject") == [("Knots",)]


def test_merge_spellings_is_restartable(store, journal, monkeypatch):
    subjects = [
        make_subject(1, "Maps", 2),
        make_subject(2, "MAPS", 1),
        make_subject(3, "máps", 1),
    ]
    populate_store(
        store,
        departments=[(1, "Art"), (2, "ÁRT"), (3, "Art ")],
        students=[make_student(1, department_id=2)],
        subjects=[
            *subjects,
            make_subject(4, "Maps", None),
            make_subject(5, "Maps", None),
        ],
        marks=[(1, 1, None), (1, 2, 20), (2, 2, 30), (2, 3, 40), (2, 5, 50)],
    )
    inject_store_failure(monkeypatch, store, "replace", SUBJECTS)
    with pytest.raises(Stopped):
        maintain.merge_spellings(store, journal)
    monkeypatch.undo()
    maintain.merge_spellings(store, journal)

    assert rows(store.read(MARKS)) == [(1, 1, None), (2, 1, 30), (2, 5, 50)]
    remaining_subjects_df = store.read(SUBJECTS, "subject_id", "department_id")
    assert rows(remaining_subjects_df) == [(1, 1), (4, None), (5, None)]
    assert rows(store.read(STUDENTS, "department_id")) == [(1,)]
    assert rows(store.read(DEPARTMENTS, "department_id")) == [(1,), (3,)]
    merged_ids = rows(journal.read(MERGED_IDS))
    assert merged_ids == [("departments", 2, 1), ("subjects", 2, 1), ("subjects", 3, 1)]


def test_export_writes_values_verbatim_and_rejects_rows_containing_delimiter(
    store, journal, tmp_path
):
    populate_store(
        store,
        departments=[(1, "Art")],
        students=[
            make_student(1, first_name='"Ada" ', last_name=""),
            make_student(2, last_name="Quill, Jr"),
        ],
        subjects=[make_subject(n, f"S\\{n}") for n in range(1, 8)],
        marks=[(1, n, n if n > 1 else None) for n in range(1, 9)],
    )
    export_rosters(store, str(tmp_path / "out"), journal)

    def read_sheet(sheet_number):
        [path] = tmp_path.glob(f"out/sheet={sheet_number}/*.csv")
        return path.read_text().splitlines()

    header = ",".join(ROSTER_FIELDS[:16])
    student_fields = '1,"Ada" ,,ada@school.example,Art,2024-09-02'
    assert read_sheet(1) == [header, rf"{student_fields},S\2,S\3,S\4,S\5,S\6,2,3,4,5,6"]
    assert read_sheet(2) == [header, rf"{student_fields},S\7,,,,,7,,,,"]
    [(key, payload)] = rows(
        journal.events().filter("outcome = 'rejected'"), "record_key", "payload"
    )
    assert (key, json.loads(payload)["last_name"]) == ("2", "Quill, Jr")
