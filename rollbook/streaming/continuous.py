"""Streaming versions of the load and publish jobs, run once per micro-batch.

Both jobs insert only missing keys, so replaying a micro-batch after a failure is idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollbook.jobs.load import (
    ROSTER_TABLES,
    BadRowPolicy,
    commit_roster,
    plan_roster,
    prepare_store,
)
from rollbook.jobs.publish import publish
from rollbook.scratch import materialize
from rollbook.session import share_with_session
from rollbook.sources.journal import Journal
from rollbook.sources.store import Store
from rollbook.streaming.arrivals import start_foreach_batch
from rollbook.tables import POSITION_KEY, Table

# Lineage: the source file and line that each student was inserted from.
ADMISSIONS = Table(
    "admissions",
    dict.fromkeys(("student_id", *POSITION_KEY), "BIGINT"),
    key=("student_id", *POSITION_KEY),
)


def load_continuously(
    roster: DataFrame,
    store: Store,
    journal: Journal,
    progress: str,
    interval: str | None = None,
    date_formats: Sequence[str] = (),
) -> StreamingQuery:
    """Load a stream of complete roster files, quarantining invalid rows.

    If the files arrive in order, the result matches a single batch load of all the files.
    """

    def load_batch(batch_df: DataFrame, _: int) -> None:
        with journal.run("load") as run, share_with_session(
            batch_df, store.spark
        ) as roster_df:
            prepare_store(store, journal, *ROSTER_TABLES)
            plan = plan_roster(roster_df, store, BadRowPolicy.QUARANTINE, date_formats)
            journal.set_aside(ADMISSIONS, plan.outcomes.filter("outcome = 'inserted'"))
            commit_roster(plan, store, journal, run)

    store.create(*ROSTER_TABLES)
    return start_foreach_batch(roster, load_batch, progress, interval)


def publish_continuously(
    students: DataFrame,
    source: Store,
    target: Store,
    journal: Journal,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish each streamed student using the marks in ``source`` at processing time."""

    def publish_batch(batch_df: DataFrame, _: int) -> None:
        students_df = materialize(batch_df.dropDuplicates(["student_id"]), source.spark)
        publish(source, target, journal, students_df)

    return start_foreach_batch(students, publish_batch, progress, interval)
