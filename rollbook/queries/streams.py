"""Dry runs of the streaming jobs.

A full table is replayed in several batches. The stream stops after each batch and resumes from
its checkpoint for the next.
"""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.text import comma_join
from rollbook.operators.merge import filter_new_rows
from rollbook.queries.loading import with_mark_totals
from rollbook.scratch import new_scratch_location
from rollbook.sources.snapshot import Snapshot
from rollbook.streaming.arrivals import Replay
from rollbook.streaming.continuous import (
    ADMISSIONS,
    load_continuously,
    publish_continuously,
)
from rollbook.streaming.live_table import LiveTable
from rollbook.streaming.log_monitors import HourlyEvents, PublishLag, RunActivity
from rollbook.streaming.record_monitors import CurrentGpa, RosterQuality
from rollbook.tables import (
    AUDIT_TRAIL,
    DEPARTMENTS,
    GRADE_BANDS,
    MARKS,
    ROSTER,
    STUDENT_ACADEMICS,
    STUDENTS,
    SUBJECTS,
    Table,
)

NUM_REPLAY_BATCHES = 3


def _replay_out_of_order(snapshot: Snapshot, table: Table, *batch_keys: str) -> Replay:
    """Replay rows out of order, keeping rows with equal ``batch_keys`` in the same batch."""
    return Replay(
        snapshot[table],
        table,
        f"pmod(xxhash64({comma_join(batch_keys)}), {NUM_REPLAY_BATCHES})",
    )


def _replay_files_in_order(snapshot: Snapshot) -> Replay:
    roster = snapshot[ROSTER]
    probabilities = [i / NUM_REPLAY_BATCHES for i in range(1, NUM_REPLAY_BATCHES)]
    quantiles = roster.approxQuantile("file_id", probabilities, 0.01)
    return Replay(
        roster,
        ROSTER,
        " + ".join(["0", *(f"int(file_id > {int(q)})" for q in quantiles)]),
    )


def _replay_log_events(spark: SparkSession, folder: str) -> Replay:
    # Hash the row index rather than the key so that duplicate events can land in different batches.
    return _replay_out_of_order(
        Snapshot(spark, folder), AUDIT_TRAIL, "_metadata.row_index"
    )


def _run_replay(live_table: LiveTable, replay: Replay) -> DataFrame:
    for stream in replay:
        live_table.follow(stream).awaitTermination()
    return live_table.read()


def stream_load_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Load roster files as they arrive; return each inserted student with their source line."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.copy()
    journal = snapshot.journal()
    checkpoint_location = new_scratch_location(spark)
    for roster in _replay_files_in_order(snapshot):
        load_continuously(
            roster, store, journal, checkpoint_location
        ).awaitTermination()
    students = store.read(STUDENTS).join(store.read(DEPARTMENTS), "department_id")
    inserted = journal.read(ADMISSIONS).join(students, "student_id")
    return with_mark_totals(
        inserted.selectExpr(*ADMISSIONS.columns, "department_name"), store
    )


def stream_publish_academics(spark: SparkSession, folder: str) -> DataFrame:
    """Publish students as they arrive; return the rows inserted into the report table."""
    snapshot = Snapshot(spark, folder)
    source, target = snapshot.copy(), snapshot.copy()
    journal = snapshot.journal()
    checkpoint_location = new_scratch_location(spark)
    for students in _replay_out_of_order(snapshot, STUDENTS, *STUDENTS.key):
        publish_continuously(
            students, source, target, journal, checkpoint_location
        ).awaitTermination()
    published = target.read(STUDENT_ACADEMICS)
    return filter_new_rows(
        published, snapshot[STUDENT_ACADEMICS], STUDENT_ACADEMICS.key
    )


def stream_student_gpa(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each student's GPA incrementally from a stream of marks."""
    snapshot = Snapshot(spark, folder)
    live_table = CurrentGpa(
        spark, new_scratch_location(spark), *snapshot.read_all(SUBJECTS, GRADE_BANDS)
    )
    return _run_replay(live_table, _replay_out_of_order(snapshot, MARKS, *MARKS.key))


def stream_roster_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid and invalid rows per export date from a stream of roster files."""
    replay = _replay_out_of_order(Snapshot(spark, folder), ROSTER, "file_id")
    return _run_replay(RosterQuality(spark, new_scratch_location(spark)), replay)


def stream_audit_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Count streamed audit events per hour, stage and outcome, handling duplicates and late data."""
    return _run_replay(
        HourlyEvents(spark, new_scratch_location(spark)),
        _replay_log_events(spark, folder),
    )


def stream_run_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionise streamed audit events by run; multiple sessions indicate that the run stalled."""
    return _run_replay(
        RunActivity(spark, new_scratch_location(spark)),
        _replay_log_events(spark, folder),
    )


def stream_publish_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each student's load-to-publish lag from streamed audit events."""
    return _run_replay(
        PublishLag(spark, new_scratch_location(spark)),
        _replay_log_events(spark, folder),
    )
