"""Monitoring reports built from the audit log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs.export import append_log, export_log
from rollbook.operators.frames import extend, aggregate_by, union_all
from rollbook.plans import log
from rollbook.scratch import materialize, new_scratch_location
from rollbook.sources.folders import Folder
from rollbook.sources.snapshot import Snapshot
from rollbook.tables import AUDIT_TRAIL


def daily_log_files(
    spark: SparkSession, folder: str, zone: str = log.DISPLAY_TIMEZONE
) -> DataFrame:
    """Export the audit log to daily text files with timestamps in ``zone``; return the lines."""
    return export_log(
        Snapshot(spark, folder)[AUDIT_TRAIL], new_scratch_location(spark), zone
    )


def append_daily_logs(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2024, 11, 9, 12)
) -> DataFrame:
    """Incrementally export the events before ``cutoff``, then the full audit log twice.

    Return the added and total line counts for each export and daily log.
    """
    events = Snapshot(spark, folder)[AUDIT_TRAIL]
    location = Folder(spark, new_scratch_location(spark)).new_child("logs").location

    def export_and_count(export_no: int, batch: DataFrame) -> DataFrame:
        added_lines = append_log(batch, location).selectExpr(
            "log_name", "true AS is_added"
        )
        file_lines = spark.read.schema("line STRING, log_name STRING").text(location)
        lines = added_lines.union(file_lines.selectExpr("log_name", "false"))
        aggs = {
            "lines_added": "count_if(is_added)",
            "lines_total": "count_if(NOT is_added)",
        }
        daily_counts = aggregate_by(
            extend(lines, export_no=export_no), ["export_no", "log_name"], **aggs
        )
        return materialize(daily_counts)

    batches = (events.filter(f"event_ts < TIMESTAMP_NTZ '{cutoff}'"), events, events)
    return union_all(
        [
            export_and_count(export_no, batch)
            for export_no, batch in enumerate(batches, 1)
        ]
    )


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each logged run's status, outcome counts and number of missing events."""
    return log.summarise_runs(Snapshot(spark, folder)[AUDIT_TRAIL])


def open_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the students whose latest load or publish attempt was rejected."""
    return log.find_open_rejections(Snapshot(spark, folder)[AUDIT_TRAIL])
