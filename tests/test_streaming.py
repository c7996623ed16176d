"""Test streaming queries with restarts between batches and injected failures that force a replay."""

from datetime import timedelta
from decimal import Decimal
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from rollbook.jobs.load import plan_roster
from rollbook.plans.roster import ROSTER_QUARANTINE
from rollbook.scratch import get_checkpoint_folder
from rollbook.session import clone_session
from rollbook.streaming import continuous
from rollbook.streaming.arrivals import Replay, read_inbox
from rollbook.streaming.continuous import (
    ADMISSIONS,
    load_continuously,
    publish_continuously,
)
from rollbook.streaming.log_monitors import HourlyEvents, PublishLag, RunActivity
from rollbook.streaming.record_monitors import CurrentGpa, RosterQuality
from rollbook.tables import AUDIT_TRAIL, MARKS, ROSTER, STUDENT_ACADEMICS, STUDENTS
from tests.compare import rows
from tests.samples import (
    BASE_TIMESTAMP,
    Stopped,
    make_grade_band,
    make_roster_row,
    make_audit_event,
    populate_store,
    add_line_numbers,
    make_published_row,
    make_records,
    inject_store_failure,
    make_student,
    make_subject,
    make_table_df,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes a batch to the inbox and returns a stream over the inbox."""
    batch_ids = count()

    def write_batch(table, records):
        make_table_df(spark, table, records).write.parquet(
            str(tmp_path / f"inbox/{next(batch_ids)}")
        )
        return read_inbox(spark, str(tmp_path / "inbox"), table)

    return write_batch


@pytest.fixture
def follow(deliver, monkeypatch):
    """Return a function that streams two batches into a live table and returns its rows after each.

    The query fails after writing the second batch, so that batch is replayed on restart.
    """

    def run_batches(live_table, table, first_batch, second_batch):
        live_table.follow(deliver(table, first_batch)).awaitTermination()
        rows_after_first = rows(live_table.read())
        stream = deliver(table, second_batch)
        original_apply = live_table._apply

        def apply_and_crash(changes, batch_id):
            original_apply(changes, batch_id)
            raise Stopped

        monkeypatch.setattr(live_table, "_apply", apply_and_crash)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            live_table.follow(stream).awaitTermination()
        monkeypatch.undo()
        live_table.follow(stream).awaitTermination()
        return rows_after_first, rows(live_table.read())

    return run_batches


def timestamp_after(seconds):
    return BASE_TIMESTAMP + timedelta(seconds=seconds)


def test_rosters_load_exactly_once_after_crash(
    deliver, store, journal, tmp_path, monkeypatch
):
    def run_load(stream):
        load_continuously(
            stream, store, journal, str(tmp_path / "progress")
        ).awaitTermination()

    run_load(
        deliver(
            ROSTER,
            add_line_numbers(
                [make_roster_row("1", ("A", "10")), make_roster_row("2", ("B", "101"))]
            ),
        )
    )
    second_batch = [
        make_roster_row("1", ("C", "1")),
        make_roster_row("2", ("B", "20"), ("a", "30")),
        make_roster_row("x"),
    ]
    stream = deliver(
        ROSTER, add_line_numbers(row | {"file_id": 2} for row in second_batch)
    )
    inject_store_failure(monkeypatch, store, "append", STUDENTS)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run_load(stream)
    monkeypatch.undo()
    run_load(stream)

    assert rows(store.read(MARKS)) == [(1, 1, 10), (2, 1, 30), (2, 2, 20)]
    assert rows(store.read(STUDENTS, "student_id")) == [(1,), (2,)]
    assert rows(journal.read(ADMISSIONS)) == [(1, 1, 1), (2, 2, 2)]
    assert rows(journal.read(ROSTER_QUARANTINE), "file_id", "line_no") == [
        (1, 2),
        (2, 3),
    ]


def test_micro_batch_is_loaded_without_materializing_a_copy(
    spark, deliver, store, journal, tmp_path, monkeypatch, both_routes
):
    def plan_roster_spy(roster, *args):
        checkpoint_files = [
            file for file in roster.inputFiles() if get_checkpoint_folder(spark) in file
        ]
        calls.append((roster.sparkSession is spark, checkpoint_files))
        return plan_roster(roster, *args)

    calls = []
    monkeypatch.setattr(continuous, "plan_roster", plan_roster_spy)
    resent_rows = (make_roster_row("1", ("A", str(n)), file_id=n) for n in range(1, 21))
    stream = deliver(
        ROSTER, add_line_numbers([*resent_rows, make_roster_row("2", ("B", "5"))])
    )
    load_continuously(
        stream, store, journal, str(tmp_path / "progress")
    ).awaitTermination()
    assert calls == [(True, [])]
    assert rows(store.read(MARKS)) == [(1, 1, 1), (2, 2, 5)]


def test_replay_delivers_all_rows_and_preserves_session_config(spark, configured):
    marks = [(n, 1, n) for n in range(10, 40)]
    with configured({"spark.sql.shuffle.partitions": "5"}):
        original_conf = spark.conf.getAll
        replay = Replay(
            make_table_df(spark, MARKS, marks).coalesce(1), MARKS, "student_id % 10"
        )
        assert (
            spark.conf.getAll == original_conf == clone_session(spark, {}).conf.getAll
        )
    streams = list(replay)
    writer = streams[-1].writeStream.format("memory").queryName("replayed")
    writer.trigger(availableNow=True).start().awaitTermination()
    assert len(streams) == 10 and rows(spark.table("replayed")) == marks


def test_duplicate_student_is_published_once(deliver, store, report, journal, tmp_path):
    reference_data = {"departments": [(1, "Art")], "subjects": [make_subject(1)]}
    populate_store(
        store,
        **reference_data,
        marks=[(1, 1, 5), (2, 1, 5)],
        grade_bands=[make_grade_band(1, 0, 9, "2.0")],
    )
    for batch in (
        [make_student(1)],
        [make_student(1), make_student(2), make_student(2)],
    ):
        stream = deliver(STUDENTS, batch)
        checkpoint_dir = str(tmp_path / "progress")
        publish_continuously(
            stream, store, report, journal, checkpoint_dir
        ).awaitTermination()
    assert rows(report.read(STUDENT_ACADEMICS)) == [
        make_published_row(1, "2.00"),
        make_published_row(2, "2.00"),
    ]


def test_current_gpa_updates_incrementally(spark, follow, tmp_path):
    bands = [
        make_grade_band(1, 0, 50, "1.0"),
        make_grade_band(2, 50, 99, "3.0"),
        make_grade_band(3, 100, 100, None),
    ]
    records = make_records(
        spark, subjects=[make_subject(1), make_subject(2)], grade_bands=bands
    )
    live_table = CurrentGpa(
        spark, str(tmp_path / "live"), records.subjects, records.grade_bands
    )
    assert follow(
        live_table, MARKS, [(1, 1, 80), (2, 1, 100)], [(1, 2, 50), (1, 3, 0)]
    ) == (
        [(1, 1, Decimal("3.0"), Decimal("3.00"))],
        [(1, 3, Decimal("7.0"), Decimal("2.33"))],
    )


def test_roster_quality_counts_redelivered_file_once(spark, follow, tmp_path):
    first_batch = add_line_numbers(
        [make_roster_row("1"), make_roster_row("2"), make_roster_row("2")]
    )
    live_table = RosterQuality(spark, str(tmp_path / "live"), max_folders=2)
    _, counts = follow(
        live_table,
        ROSTER,
        first_batch,
        first_batch + add_line_numbers([make_roster_row("2", file_id=2)]),
    )
    assert counts == [
        (BASE_TIMESTAMP.date(), "duplicate_id", 2, 1),
        (BASE_TIMESTAMP.date(), "valid", 2, 2),
    ]


def test_hourly_counts_include_late_events_and_drop_duplicates(spark, follow, tmp_path):
    live_table = HourlyEvents(spark, str(tmp_path / "live"))
    old_timestamp = BASE_TIMESTAMP - timedelta(days=900)
    first_batch = [make_audit_event(1), make_audit_event(1)]
    second_batch = [
        make_audit_event(1),
        make_audit_event(2, timestamp_after(3599)),
        make_audit_event(3, old_timestamp),
    ]
    assert follow(live_table, AUDIT_TRAIL, first_batch, second_batch) == (
        [(BASE_TIMESTAMP, "load", "inserted", 1, BASE_TIMESTAMP)],
        [
            (old_timestamp, "load", "inserted", 1, old_timestamp),
            (BASE_TIMESTAMP, "load", "inserted", 2, timestamp_after(3599)),
        ],
    )


def test_live_table_consumes_journal_stream(spark, journal, tmp_path):
    live_table = HourlyEvents(spark, str(tmp_path / "live"))
    for stage in ("load", "purge"):
        with journal.run(stage):
            live_table.follow(journal.stream()).awaitTermination()
    event_counts = rows(live_table.read(), "stage", "outcome", "event_count")
    assert event_counts == [
        ("load", "completed", 1),
        ("load", "started", 1),
        ("purge", "started", 1),
    ]


def test_late_event_merges_two_session_windows(spark, follow, tmp_path):
    first_batch = [
        make_audit_event(1),
        make_audit_event(3, timestamp_after(1200)),
        make_audit_event(4, timestamp_after(1800.001)),
    ]
    live_table = RunActivity(spark, str(tmp_path / "live"))
    initial_sessions, merged_sessions = follow(
        live_table,
        AUDIT_TRAIL,
        first_batch,
        [make_audit_event(2, timestamp_after(600)), make_audit_event(1)],
    )
    assert len(initial_sessions) == 3
    assert merged_sessions == [
        ("r", BASE_TIMESTAMP, timestamp_after(1200), 3),
        ("r", timestamp_after(1800.001), timestamp_after(1800.001), 1),
    ]


def test_publish_lags_are_independent_of_arrival_order(
    spark, follow, tmp_path, as_if_large
):
    max_lag = 60 * 86_400
    event_times = [
        -1,
        0,
        0,
        1.5,
        *range(1000, 9000, 1000),
        max_lag - 1,
        max_lag,
        max_lag + 0.5,
        2 * max_lag,
    ]
    load_events = [
        make_audit_event(n, timestamp_after(t), record_key="7")
        for n, t in enumerate(event_times)
    ]
    publish_events = [e | {"run_id": "p", "stage": "publish"} for e in load_events]
    first_batch = load_events[::2] + publish_events[1::3]
    second_batch = (
        load_events + publish_events + [make_audit_event(99, stage="publish")]
    )
    _, lags = follow(
        PublishLag(spark, str(tmp_path / "live")),
        AUDIT_TRAIL,
        first_batch,
        second_batch,
    )
    assert lags == [
        ("7", "r", load_seq, "p", publish_seq, int(end - start))
        for load_seq, start in enumerate(event_times)
        for publish_seq, end in enumerate(event_times)
        if 0 <= end - start <= max_lag
    ]
