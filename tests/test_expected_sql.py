"""Check that queries with a SQL equivalent return the same rows and types as DuckDB."""

import json

import pytest

from rollbook.queries import (
    loading,
    loading_sql,
    publishing,
    publishing_sql,
)
from tests.compare import assert_same_table, run_duckdb, rows


@pytest.fixture(scope="module")
def snapshot(data):
    return str(data / "sf0.01")


def test_load_events_match_sql_except_for_run_id(spark, snapshot):
    events = loading.load_audit_events(spark, snapshot).toArrow()
    [run_id] = events["run_id"].unique().to_pylist()
    assert (
        run_duckdb(snapshot, f"FROM audit_trail WHERE run_id = '{run_id}'").num_rows
        == 0
    )
    expected = run_duckdb(snapshot, loading_sql.LOAD_EVENTS_WITHOUT_RUN_ID)
    assert_same_table(events.drop_columns("run_id"), expected)


def test_report_rejects_match_sql_after_parsing_json(spark, snapshot):
    def parse_payloads(records):
        return {(*fields,): json.loads(payload) for *fields, payload in records}

    expected = run_duckdb(snapshot, publishing_sql.REJECTED_REPORT_ROWS).to_pylist()
    actual = rows(publishing.report_rejects(spark, snapshot))
    assert len(actual) == len(expected) > 0
    assert parse_payloads(actual) == parse_payloads(
        record.values() for record in expected
    )
