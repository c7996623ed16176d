"""Jobs that export the store as roster files and the audit log as daily text files."""

from datetime import date

from pyspark.sql import DataFrame

from rollbook.functions.text import row_to_json
from rollbook.operators.merge import filter_new_rows
from rollbook.operators.skew import get_shuffle_partitions
from rollbook.plans.export import SHEET_TEXT_COLUMNS, build_roster_sheets
from rollbook.plans.log import DISPLAY_TIMEZONE, LOG_NAME_PREFIX, format_log_lines
from rollbook.scratch import materialize, materialise_with_metrics
from rollbook.session import run_in_parallel
from rollbook.sources.delimited import needs_quoting, write_delimited
from rollbook.sources.folders import Folder, write_marked
from rollbook.sources.journal import Journal, to_events
from rollbook.sources.store import Store
from rollbook.tables import DEPARTMENTS, MARKS, STUDENTS, SUBJECTS, Table

_EXPORTED_EVENTS = Table(
    "events",
    {"run_id": "STRING", "seq": "BIGINT", "log_name": "STRING"},
    key=("run_id", "seq"),
)


def export_rosters(store: Store, location: str, journal: Journal) -> DataFrame:
    """Export the store to a new location as roster files partitioned by sheet; return all sheets.

    Rows containing a comma or line break would misalign the columns, so they are excluded from the
    files and logged in full as rejected.
    """
    with journal.run("export") as run:
        sheets = materialize(
            build_roster_sheets(*store.read_all(STUDENTS, DEPARTMENTS, SUBJECTS, MARKS))
        )
        has_separator = needs_quoting(SHEET_TEXT_COLUMNS)
        events = to_events(
            sheets.filter(has_separator),
            "student",
            "student_id",
            "'rejected'",
            "'separator'",
            row_to_json("*"),
        )
        run_in_parallel(
            store.spark,
            lambda: write_delimited(
                sheets.filter(f"NOT {has_separator}"), location, "sheet"
            ),
            lambda: run.record(events),
        )
    return sheets


def _write_lines(lines: DataFrame, location: str) -> None:
    sort_columns = ("log_name", "event_ts", "run_id", "seq")
    partitioned_df = lines.repartitionByRange(
        get_shuffle_partitions(lines), *sort_columns
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_columns).select(
        "log_name", "line"
    )
    sorted_df.write.partitionBy("log_name").text(location)


def export_log(
    events: DataFrame, location: str, zone: str = DISPLAY_TIMEZONE
) -> DataFrame:
    """Write log events to a new location as text partitioned by day, and return the lines.

    A large partition is split into part files, which are chronological when sorted by file name.
    """
    lines = materialize(format_log_lines(events, zone))
    _write_lines(lines, location)
    return lines.drop("event_ts")


def append_log(
    events: DataFrame,
    location: str,
    first_day: date = date.min,
    last_day: date = date.max,
    zone: str = DISPLAY_TIMEZONE,
) -> DataFrame:
    """Append unexported events in a ``run_date`` range to the daily text logs; return their lines.

    Existing files are never modified. Each export stages new files under ``_exports``, commits by
    writing a manifest of its events there, and then moves the files into place. The next export
    completes any interrupted moves and ignores uncommitted exports.
    """
    spark = events.sparkSession
    log_dir = Folder(events.sparkSession, location)

    def move_staged_files(export_id: str) -> None:
        for path in log_dir.glob(f"_exports/{export_id}/text/*/part-*"):
            *_, partition, file_name = path.split("/")
            log_dir.move(
                f"_exports/{export_id}/text/{partition}/{file_name}",
                f"{partition}/{export_id}-{file_name}",
            )

    lines = format_log_lines(
        events.filter(f"run_date BETWEEN '{first_day}' AND '{last_day}'"), zone
    )
    if committed_ids := [
        path.split("/")[-3] for path in log_dir.glob("_exports/*/events/_SUCCESS")
    ]:
        move_staged_files(committed_ids[-1])
        manifest_paths = (
            f"{log_dir.location}/_exports/{export_id}/events"
            for export_id in committed_ids
        )
        exported_events = spark.read.schema(_EXPORTED_EVENTS.schema).parquet(
            *manifest_paths
        )
        date_filter = f"log_name BETWEEN '{LOG_NAME_PREFIX}{first_day}' AND '{LOG_NAME_PREFIX}{last_day}'"
        lines = filter_new_rows(
            lines, exported_events.filter(date_filter), _EXPORTED_EVENTS.key
        )
    lines, line_count = materialise_with_metrics(lines, "count(*)")
    if line_count:
        export_id = f"{len(log_dir.glob('_exports/*')) + 1:08d}"
        _write_lines(lines, f"{log_dir.location}/_exports/{export_id}/text")
        write_marked(
            _EXPORTED_EVENTS.conform(lines),
            f"{log_dir.location}/_exports/{export_id}/events",
        )
        move_staged_files(export_id)
    return lines.drop("event_ts")
