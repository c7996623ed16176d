import random
from datetime import timedelta

import pytest

from rollbook.jobs import export
from rollbook.jobs.export import append_log, export_log
from rollbook.plans.log import find_open_rejections, summarise_runs
from rollbook.sources.folders import Folder
from tests.compare import rows
from tests.samples import BASE_TIMESTAMP, Stopped, make_audit_event, make_audit_trail_df


def test_export_log_partitions_by_run_date_and_sorts_by_time(
    spark, tmp_path, both_routes
):
    events = [
        make_audit_event(
            n, BASE_TIMESTAMP + timedelta(minutes=9 * n), record_key=f"{n}\r\nx"
        )
        for n in range(99)
    ]
    events += [
        *events[:9],
        make_audit_event(
            1, run_id="s", run_date=BASE_TIMESTAMP.date() - timedelta(days=1)
        ),
    ]
    random.Random(1).shuffle(events)
    export_log(
        make_audit_trail_df(spark, *events), str(tmp_path / "out"), zone="Europe/Paris"
    )

    assert len(list(tmp_path.glob("out/log_name=*"))) == 2
    part_files = sorted(tmp_path.glob("out/log_name=etl_log_2025-01-06/part*"))
    local_times = (
        f"{BASE_TIMESTAMP + timedelta(minutes=60 + 9 * n):%d %b %Y %H:%M:%S}"
        for n in range(99)
    )
    assert "".join(path.read_text() for path in part_files).splitlines() == [
        f"[{time}] load student {n} x inserted" for n, time in enumerate(local_times)
    ]


# NOTE: The patched name must match the helper's current name, write_marked.
@pytest.mark.parametrize("owner, step", [(export, "write_marked"), (Folder, "move")])
def test_append_log_writes_each_event_exactly_once_after_failure(
    spark, tmp_path, monkeypatch, owner, step
):
    def read_log_files():
        return {path: path.read_text() for path in tmp_path.glob("log_name=*/*.txt")}

    def simulate_failure(*_):
        raise Stopped

    def make_events(day, *seqs):
        return [
            make_audit_event(
                n, run_id=f"r{day}", run_date=BASE_TIMESTAMP.date().replace(day=day)
            )
            for n in seqs
        ]

    append_log(
        make_audit_trail_df(spark, *make_events(1, 1), *make_events(2, 2, 2)),
        str(tmp_path),
    )
    initial_files = read_log_files()
    updated_df = make_audit_trail_df(
        spark, *make_events(1, 1), *make_events(2, 1, 2, 3), *make_events(3, 1)
    )
    date_range = {"last_day": BASE_TIMESTAMP.date().replace(day=2)}
    monkeypatch.setattr(owner, step, simulate_failure)
    with pytest.raises(Stopped):
        append_log(updated_df, str(tmp_path), **date_range)
    monkeypatch.undo()
    append_log(updated_df, str(tmp_path), **date_range)
    assert append_log(updated_df, str(tmp_path), **date_range).isEmpty()

    assert read_log_files().items() >= initial_files.items()
    logged_days = [
        path.parent.name[-2:]
        for path, text in read_log_files().items()
        for _ in text.splitlines()
    ]
    assert sorted(logged_days) == ["01", "02", "02", "02"]


def test_summarise_runs_reports_status_and_counts(spark):
    events_df = make_audit_trail_df(
        spark,
        make_audit_event(9, entity="run", outcome="failed"),
        make_audit_event(4, entity="run", outcome="completed", stage="purge"),
        make_audit_event(5),
        make_audit_event(5),
        make_audit_event(1, run_id="s", entity="table", outcome="completed"),
    )
    assert rows(summarise_runs(events_df).drop("first_ts", "last_ts")) == [
        ("r", "purge", "failed", 3, 1, 0, 0, 3),
        ("s", "load", "unfinished", 1, 0, 0, 0, 0),
    ]


def test_only_rejections_since_last_success_are_open(spark, both_routes):
    def make_attempt(seq, key, outcome="rejected", **fields):
        return make_audit_event(
            seq,
            BASE_TIMESTAMP + timedelta(seconds=seq),
            record_key=key,
            outcome=outcome,
            **fields,
        )

    events_df = make_audit_trail_df(
        spark,
        make_attempt(1, "a"),
        make_attempt(2, "a", "existing"),
        *[make_attempt(3, "a", reason="email")] * 12,
        make_attempt(4, "a", payload='{"department": "Art"}'),
        make_attempt(5, "b"),
        make_attempt(6, "b", "inserted"),
        # This JSON payload is intentionally truncated.
        make_attempt(
            7, "b", stage="publish", reason="name", payload='{"department": "Art", "e'
        ),
        make_attempt(8, None),
    )
    assert rows(find_open_rejections(events_df)) == [
        ("load", "a", 2, BASE_TIMESTAMP + timedelta(seconds=3), None, "Art"),
        ("publish", "b", 1, BASE_TIMESTAMP + timedelta(seconds=7), "name", None),
    ]
