"""The jobs' audit log and quarantined rows.

The log records only committed writes. Their events are first staged under ``pending`` and moved
into the log once the store write succeeds. If a job stops in between, the next job to write those
tables reconciles the pending events against the store and logs those that were committed.
"""

import hashlib
import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import quote_literal, record_key, row_to_json
from rollbook.operators.frames import extend, to_parquet_bytes, union_all
from rollbook.operators.ordering import number_rows_by_position, add_file_positions
from rollbook.operators.skew import lookup_join
from rollbook.scratch import materialize, materialise_with_metrics
from rollbook.sources.folders import Folder, write_marked
from rollbook.sources.parquet_store import ParquetStore
from rollbook.sources.store import Store
from rollbook.tables import AUDIT_TRAIL, DEPARTMENTS, STORED_TABLES, Table

logger = logging.getLogger(__name__)

Clock = Callable[[], datetime]

# ``run_date`` and ``run_id`` are partition columns, and each write in a run is a ``part`` partition.
_EVENT_FILE_COLUMNS = {
    c: dtype
    for c, dtype in AUDIT_TRAIL.columns.items()
    if c not in ("run_date", "run_id")
}
_EVENT_FILES = Table("events", _EVENT_FILE_COLUMNS, key=("seq",))
_LOG_SCHEMA = f"{AUDIT_TRAIL.schema}, part STRING"

_CHANGE_OUTCOMES = ("inserted", "updated", "moved", "dropped")


def utc_now() -> datetime:
    """Return the current UTC time as the tables store it: naive and truncated to the second."""
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def format_error(error: Exception) -> str:
    """Format an exception as its type and the first line of its message."""
    return f"{type(error).__name__}: " + str(error).strip().partition("\n")[0]


def to_events(
    df: DataFrame,
    entity: str,
    key: str,
    outcome: str,
    reason: str = "NULL",
    payload: str = "NULL",
) -> DataFrame:
    """Convert each row to a log event for ``entity``. The remaining arguments are SQL expressions."""
    return df.selectExpr(
        f"{quote_literal(entity)} AS entity",
        f"string({key}) AS record_key",
        f"{outcome} AS outcome",
        f"string({reason}) AS reason",
        f"string({payload}) AS payload",
        *(column for column in ("_file", "_place") if column in df.columns),
    )


def _number_events(events: Sequence[DataFrame]) -> tuple[DataFrame, int]:
    """Return the events with a 1-based ``number`` column, and the event count.

    Events are numbered by file position. Those derived from :func:`add_file_positions` output
    already have one; the others are materialized first.
    """
    positioned_dfs = [df for df in events if "_file" in df.columns]
    if unpositioned_dfs := [df for df in events if "_file" not in df.columns]:
        positioned_dfs.append(
            add_file_positions(materialize(union_all(unpositioned_dfs)))
        )
    return number_rows_by_position(union_all(positioned_dfs), "number")


def _get_pending_folder(store: Store) -> str:
    return f"pending/{hashlib.sha256(store.identity.encode()).hexdigest()[:16]}"


class Run:
    """Logs the events of one job run, with gapless sequence numbers starting at 1."""

    def __init__(self, journal: Folder, stage: str, clock: Clock):
        self.id = f"{stage}-{uuid.uuid4().hex}"
        self.stage = stage
        self.started_at = clock()
        self._clock = clock
        self._journal = journal
        self._folder = f"run_date={self.started_at.date()}/run_id={self.id}"
        self._lock = Lock()
        self._last_seq = 0

    def note(
        self,
        entity: str,
        outcome: str,
        key: str | None = None,
        reason: str | None = None,
        **details: object,
    ) -> None:
        """Log a single event immediately, with ``details`` as its JSON payload."""
        payload = json.dumps(details) if details else None
        event = (self.stage, entity, key, outcome, reason, payload)
        seq = self._reserve(1) + 1
        content = to_parquet_bytes([(seq, self._clock(), *event)], _EVENT_FILES.schema)
        self._journal.write(f"log/{self._folder}/part=notes/{seq}.parquet", content)
        logger.info(" ".join(field for field in event if field))

    def record(self, *events: DataFrame) -> None:
        """Log events built by :func:`to_events` in bulk."""
        self._write(events, f"log/{self._folder}/part={uuid.uuid4().hex}")

    @contextmanager
    def writing(
        self, store: Store, tables: Sequence[Table], *events: DataFrame
    ) -> Iterator[None]:
        """Stage the events, and commit them to the log once the block has written ``tables``."""
        partition = f"{self._folder}/part={uuid.uuid4().hex}"
        pending_path = f"{_get_pending_folder(store)}/{'+'.join(table.name for table in tables)}/{partition}"
        seq_range = self._write(events, pending_path)
        try:
            yield
            self._journal.move(pending_path, f"log/{partition}")
        except Exception:
            with self._lock:
                if self._last_seq == seq_range.stop - 1:
                    self._last_seq = seq_range.start - 1
            raise

    def _reserve(self, count: int) -> int:
        """Reserve the next ``count`` sequence numbers and return the number preceding them."""
        with self._lock:
            self._last_seq += count
            return self._last_seq - count

    def _write(self, events: Sequence[DataFrame], folder: str) -> range:
        numbered_df, count = _number_events(events)
        offset = self._reserve(count)
        log_df = extend(
            numbered_df,
            seq=f"number + {offset}",
            event_ts=f"TIMESTAMP_NTZ '{self._clock()}'",
            stage=quote_literal(self.stage),
        )
        write_marked(
            log_df.select(*_EVENT_FILE_COLUMNS), f"{self._journal.location}/{folder}"
        )
        return range(offset + 1, offset + count + 1)


class Journal:
    """A folder containing the audit log, partitioned by ``run_date``, and quarantine tables.

    It is separate from the stores, so it survives a purge and can record a store outage.
    If ``base`` is given, the log extends that folder's ``audit_trail.parquet``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        base: str | None = None,
        clock: Clock = utc_now,
    ):
        self.spark = spark
        self._clock = clock
        self.tables = ParquetStore(spark, location, base)
        self._folder = Folder(spark, location)

    @contextmanager
    def run(self, stage: str) -> Iterator[Run]:
        """Log the start of a block, and then whether it completed or failed."""
        run = Run(self._folder, stage, self._clock)
        run.note("run", "started")
        try:
            yield run
        except Exception as error:
            run.note("run", "failed", reason=format_error(error))
            raise
        run.note("run", "completed")

    def settle(self, store: Store, *tables: Table) -> None:
        """Log the changes that interrupted runs committed. Call this before writing ``tables``."""
        for marker in self._folder.glob(
            f"{_get_pending_folder(store)}/*/*/*/*/_SUCCESS"
        ):
            *_, table_names, date_dir, run_dir, part_dir, _ = marker.split("/")
            pending_tables = [
                table for table in STORED_TABLES if table.name in table_names.split("+")
            ]
            if set(pending_tables) & set(tables) and not self._folder.exists(
                f"log/{date_dir}/{run_dir}/{part_dir}"
            ):
                pending_df = self._read_files(marker.removesuffix("/_SUCCESS"))
                self._add_to_run(
                    f"log/{date_dir}/{run_dir}",
                    part_dir,
                    _filter_committed_events(pending_df, store, pending_tables),
                )

    def events(self) -> DataFrame:
        """Return all logged events, including those from the base audit trail."""
        base_df = self.read(AUDIT_TRAIL)
        if not self._folder.exists("log"):
            return base_df
        log_df = self.spark.read.schema(_LOG_SCHEMA).parquet(
            f"{self._folder.location}/log"
        )
        return base_df.unionByName(log_df.drop("part"))

    def stream(self) -> DataFrame:
        """Stream this journal's events as they are logged. At least one run must have started."""
        reader = self.spark.readStream.schema(_LOG_SCHEMA)
        return reader.parquet(f"{self._folder.location}/log").drop("part")

    def set_aside(self, table: Table, df: DataFrame) -> None:
        """Quarantine rows that a job couldn't process. Reruns don't add duplicates."""
        self.tables.append_absent(table, df)

    def read(self, table: Table) -> DataFrame:
        return self.tables.read_or_empty(table)

    def _read_files(self, location: str) -> DataFrame:
        return self.spark.read.schema(_EVENT_FILES.schema).parquet(location)

    def _add_to_run(
        self, run_path: str, part_dir: str, events: Sequence[DataFrame]
    ) -> None:
        """Atomically append events to a run that has ended."""
        log_df = self._read_files(f"{self._folder.location}/{run_path}")
        last_seq = log_df.selectExpr("max(seq)").first()[0]
        staging_path = f"drafts/{uuid.uuid4().hex}"
        numbered_df = extend(_number_events(events)[0], seq=f"number + {last_seq}")
        write_marked(
            numbered_df.select(*_EVENT_FILE_COLUMNS),
            f"{self._folder.location}/{staging_path}",
        )
        self._folder.move(staging_path, f"{run_path}/{part_dir}")


def _find_uncommitted_events(
    events: DataFrame, store: Store, table: Table, outcome: str
) -> DataFrame:
    """Return the ``seq`` of events for one table and outcome that the store doesn't reflect."""
    if table is DEPARTMENTS:
        key_exprs = {"department_name": "record_key"}
    else:
        key_template = "try_cast(substring_index(substring_index(record_key, ':', {}), ':', -1) AS {})"
        key_exprs = {
            c: key_template.format(i, table.columns[c])
            for i, c in enumerate(table.key, 1)
        }
    events = extend(events, **key_exprs)
    if outcome == "updated":
        value_columns = (column for column in table.columns if column not in table.key)
        stored_df = store.read(table).selectExpr(
            *key_exprs, f"{row_to_json(*value_columns)} AS stored"
        )
        changed_df = (
            lookup_join(events, stored_df, [*key_exprs])
            .filter("stored != payload")
            .select("seq")
        )
        return events.select("seq").join(changed_df, "seq", "left_anti")
    join_type = "left_anti" if outcome == "inserted" else "left_semi"
    return events.join(store.read(table, *key_exprs), [*key_exprs], join_type).select(
        "seq"
    )


def _filter_committed_events(
    events: DataFrame, store: Store, tables: Sequence[Table]
) -> list[DataFrame]:
    """Return the change events that the store reflects. The next run logs other event types again.

    Only keys (and payloads, for updates) are compared with the store. Files containing only fully
    committed change types keep their row positions, so their events can be numbered without being
    shuffled or materialized again.
    """
    positioned_df = add_file_positions(events)
    tables_by_entity = {table.entity: table for table in tables}
    file_counts = positioned_df.groupBy("_file", "entity", "outcome").count().collect()
    change_counts = Counter()
    for _, entity, outcome, count in file_counts:
        if entity in tables_by_entity and outcome in _CHANGE_OUTCOMES:
            change_counts[entity, outcome] += count
    committed_filters = {}
    partially_committed_dfs = []
    for (entity, outcome), count in change_counts.items():
        change_filter = f"entity = '{entity}' AND outcome = '{outcome}'"
        changes_df = events.filter(change_filter)
        uncommitted_df, uncommitted_count = materialise_with_metrics(
            _find_uncommitted_events(
                changes_df, store, tables_by_entity[entity], outcome
            ),
            "count(*)",
        )
        if not uncommitted_count:
            committed_filters[entity, outcome] = change_filter
        elif uncommitted_count < count:
            partially_committed_dfs.append(
                changes_df.join(uncommitted_df, "seq", "left_anti")
            )
    mixed_files = {
        file
        for file, entity, outcome, _ in file_counts
        if (entity, outcome) not in committed_filters
    }
    in_mixed_file = F.col("_file").isin(mixed_files)
    mixed_committed_df = positioned_df.filter(in_mixed_file).filter(
        " OR ".join(["false", *committed_filters.values()])
    )
    committed_dfs = (
        positioned_df.filter(~in_mixed_file),
        mixed_committed_df.select(*events.columns),
        *partially_committed_dfs,
    )
    return [df.drop("seq") for df in committed_dfs]
