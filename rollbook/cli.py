"""Command-line interface. Each command's options are derived from its function signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs import export, install, load, maintain, migrate, publish, purge
from rollbook.plans import integrity, log
from rollbook.queries import (
    analysis,
    databases,
    intake,
    loading,
    monitoring,
    publishing,
    streams,
    upkeep,
)
from rollbook.scratch import scratch_scope
from rollbook.session import build_session
from rollbook.sources.journal import Journal
from rollbook.sources.locations import open_store
from rollbook.sources.parquet_store import ParquetStore
from rollbook.sources.store import Store, StoreUnreachableError
from rollbook.sources.text_files import read_text_files, require_inputs
from rollbook.streaming.arrivals import read_inbox
from rollbook.streaming.continuous import load_continuously, publish_continuously
from rollbook.tables import (
    AUDIT_TRAIL,
    NORMALISED_TABLES,
    ROSTER,
    STORED_TABLES,
    STUDENT_ACADEMICS,
    STUDENTS,
    Table,
)

logger = logging.getLogger(__name__)

# Exit codes: success; job failure; completed with rejected files or constraint violations.
OK, FAILED, FINDINGS = 0, 1, 3

QUERIES = {
    name: query
    for module in (
        analysis,
        databases,
        intake,
        loading,
        monitoring,
        publishing,
        streams,
        upkeep,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(query).parameters)[:2] == ["spark", "folder"]
    and inspect.signature(query).return_annotation is DataFrame
}

_LOCATION = "a folder, a JDBC URL or a .toml file of database settings"
_OPTIONS = {
    "store": {"help": f"the normalised tables: {_LOCATION}"},
    "report": {"help": f"the report table: {_LOCATION}"},
    "journal": {"help": "the folder for the log and the quarantines"},
    "rosters": {"help": "a roster text file, or a folder of them"},
    "grades": {"help": "a grade text file, or a folder of them"},
    "roster": {"help": "roster rows in Parquet"},
    "policy": {
        "help": "what a bad row does",
        "type": load.BadRowPolicy,
        "choices": list(load.BadRowPolicy),
    },
    "quoting": {"help": "allow roster fields in double quotes", "action": "store_true"},
    "date_formats": {
        "help": "further formats of dates, such as dd/MM/yyyy",
        "nargs": "+",
    },
    "target": {"help": "a .toml file of database settings, with constraints = true"},
    "first_day": {
        "help": "leave out runs that began earlier",
        "type": date.fromisoformat,
    },
    "last_day": {"help": "leave out runs that began later", "type": date.fromisoformat},
    "logs": {"help": "the folder of the daily text logs"},
    "joined_before": {
        "help": "delete only earlier students",
        "type": date.fromisoformat,
    },
    "zone": {"help": "the time zone that lines show"},
    "inbox": {"help": "the folder into which arrivals are moved"},
    "progress": {"help": "the folder for the stream's saved progress"},
    "interval": {"help": "keep running and look this often, such as '1 minute'"},
    "name": {
        "help": "one of: %(choices)s",
        "choices": sorted(QUERIES),
        "metavar": "NAME",
    },
    "snapshot": {"help": "a folder of <table>.parquet datasets"},
    "output": {"help": "a folder that doesn't exist yet"},
}


def _report_findings(*findings: DataFrame) -> int:
    non_empty_dfs = [df for df in findings if not df.isEmpty()]
    for df in non_empty_dfs:
        df.show(truncate=False)
    return FINDINGS if non_empty_dfs else OK


def _read_stored_tables(store: Store, report: Store) -> dict[Table, DataFrame]:
    dfs = [*store.read_all(*NORMALISED_TABLES), report.read(STUDENT_ACADEMICS)]
    return dict(zip(STORED_TABLES, dfs, strict=True))


def _create(store, report):
    """Create the six typed tables if they don't exist."""
    install.create_tables(store, report)


def _load(
    rosters,
    grades,
    store,
    journal,
    policy=load.BadRowPolicy.STRICT,
    quoting=False,
    date_formats=(),
):
    """Validate roster and grade text files and insert the new records."""
    rejected_files = load.load_files(
        rosters, grades, store, journal, policy, quoting, date_formats
    )
    return _report_findings(rejected_files)


def _load_rows(
    roster, store, journal, policy=load.BadRowPolicy.QUARANTINE, date_formats=()
):
    """Load roster rows that are already split into fields."""
    plan = load.load_roster(roster, store, journal, policy, date_formats)
    return (
        OK
        if plan.refusals is None
        else _report_findings(plan.refusals.drop("content_hash"))
    )


def _publish(store, report, journal):
    """Add each unpublished student's GPA to the report table."""
    publish.publish(store, report, journal)


def _purge(store, report, journal, joined_before=None):
    """Truncate both stores, or delete the students who joined before a date."""
    if joined_before:
        purge.purge_before(joined_before, store, report, journal)
    else:
        purge.purge(store, report, journal)


def _vacuum(store, journal):
    """Print and log the store directories that still contain deleted rows."""
    stale_dirs = purge.vacuum(store, journal)
    for path in stale_dirs:
        print(path)
    return FINDINGS if stale_dirs else OK


def _migrate(store, target, journal):
    """Copy the rows that satisfy all constraints into a database that enforces them."""
    outcomes = migrate.migrate(store, target, journal)
    return _report_findings(outcomes.filter("outcome != 'stored'"))


def _install(rosters, grades, store, report, journal, policy=load.BadRowPolicy.STRICT):
    """Create the tables, load text files and publish."""
    rejected_files, _ = install.install(rosters, grades, store, report, journal, policy)
    return _report_findings(rejected_files)


def _rebuild(spark, roster, grades, store, report, journal):
    """Purge both stores, run a full reload and publish."""
    require_inputs(spark, grades)
    install.rebuild(
        roster, read_text_files(spark, grades).lines, store, report, journal
    )


def _refresh(store, report, journal):
    """Publish new students and update previously published rows."""
    maintain.refresh_report(store, report, journal)


def _merge_students(roster, store, journal):
    """Update student names, emails and departments from resubmitted roster rows."""
    maintain.update_students(roster, store, journal)


def _merge_marks(roster, store, journal):
    """Update existing students' marks from resubmitted roster rows."""
    maintain.correct_marks(roster, store, journal)


def _merge_spellings(store, journal):
    """Deduplicate departments and subjects that are stored under several spellings."""
    maintain.merge_spellings(store, journal)


def _check(store, report, journal):
    """Check the declared primary key, foreign key, length and range constraints."""
    table_dfs = _read_stored_tables(store, report)
    return _report_findings(
        maintain.check_duplicate_keys(table_dfs, journal).filter("duplicate_keys > 0"),
        integrity.broken_foreign_keys(table_dfs),
        integrity.broken_bounds(table_dfs),
    )


def _export(store, journal, output):
    """Write the stored students and marks as roster files."""
    export.export_rosters(store, output, journal)


def _export_log(
    journal, logs, first_day=date.min, last_day=date.max, zone=log.DISPLAY_TIMEZONE
):
    """Append events that haven't been exported yet to the daily text logs."""
    export.append_log(journal.events(), logs, first_day, last_day, zone)


def _snapshot(store, report, journal, output):
    """Copy both stores and the audit log to a snapshot directory for the query command."""
    for table, df in {
        **_read_stored_tables(store, report),
        AUDIT_TRAIL: journal.events(),
    }.items():
        df.write.parquet(f"{output}/{table.name}.parquet")


def _compact(store):
    """Compact a Parquet store's tables and print the superseded directories."""
    if not isinstance(store, ParquetStore):
        raise ValueError("only a folder store can be compacted")
    for table in filter(store.has, STORED_TABLES):
        store.compact(table)
        for path in store.superseded(table):
            print(path)


def _stream_load(
    spark, inbox, store, journal, progress, interval=None, date_formats=()
):
    """Load roster rows as they arrive in an inbox directory."""
    roster = read_inbox(spark, inbox, ROSTER)
    load_continuously(
        roster, store, journal, progress, interval, date_formats
    ).awaitTermination()


def _stream_publish(spark, inbox, store, report, journal, progress, interval=None):
    """Publish students as they arrive in an inbox directory."""
    students = read_inbox(spark, inbox, STUDENTS)
    publish_continuously(
        students, store, report, journal, progress, interval
    ).awaitTermination()


def _query(spark, name, snapshot, output=None):
    """Run a report or dry-run a job on a snapshot, then show the result or write it as Parquet."""
    result = QUERIES[name](spark, snapshot)
    if output:
        result.write.parquet(output)
    else:
        result.show()


COMMANDS: dict[str, Callable[..., int | None]] = {
    "create": _create,
    "load": _load,
    "load-rows": _load_rows,
    "publish": _publish,
    "purge": _purge,
    "vacuum": _vacuum,
    "migrate": _migrate,
    "install": _install,
    "rebuild": _rebuild,
    "refresh": _refresh,
    "merge-students": _merge_students,
    "merge-marks": _merge_marks,
    "merge-spellings": _merge_spellings,
    "check": _check,
    "export": _export,
    "export-log": _export_log,
    "snapshot": _snapshot,
    "compact": _compact,
    "stream-load": _stream_load,
    "stream-publish": _stream_publish,
    "query": _query,
}

# Loaders that convert an option's location string into the object passed to the command.
_ARGUMENT_LOADERS = {
    "store": open_store,
    "report": open_store,
    "journal": Journal,
    "roster": lambda spark, path: spark.read.schema(ROSTER.schema).parquet(path),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "rollbook", description="Load and publish student records."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for param in inspect.signature(command).parameters.values():
            if param.name != "spark":
                subparser.add_argument(
                    "--" + param.name.replace("_", "-"),
                    required=param.default is param.empty,
                    default=param.default,
                    **_OPTIONS[param.name],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = vars(_build_parser().parse_args(argv))
    command = COMMANDS[options.pop("command")]
    logging.basicConfig(format="[%(asctime)s] %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    master = options.pop("master")
    spark = SparkSession.getActiveSession() or build_session(master)
    if "spark" in inspect.signature(command).parameters:
        options["spark"] = spark
    try:
        for name in options.keys() & _ARGUMENT_LOADERS.keys():
            options[name] = _ARGUMENT_LOADERS[name](spark, options[name])
        with scratch_scope(spark):
            return command(**options) or OK
    except (
        OSError,
        ValueError,
        AnalysisException,
        StoreUnreachableError,
        purge.PurgeFailed,
    ) as error:
        logger.error("%s", error)
        return FAILED
