"""Live tables over the audit log stream, whose events may be out of order or duplicated."""

from dataclasses import replace

from pyspark.sql import DataFrame

from rollbook.functions.dates import epoch_micros
from rollbook.operators.frames import extend, aggregate_by, union_all
from rollbook.operators.skew import lookup_join, tiled_join
from rollbook.scratch import materialize, materialise_with_metrics
from rollbook.streaming.live_table import LiveTable, with_batch_id
from rollbook.tables import Table

STALL_SECONDS = 600
MAX_LAG_DAYS = 60

_MICROS_PER_SECOND = 1_000_000
_STALL_MICROS = STALL_SECONDS * _MICROS_PER_SECOND
_MAX_LAG_MICROS = MAX_LAG_DAYS * 86_400 * _MICROS_PER_SECOND


def _time_bucket_expr(micros_expr: str, bucket_micros: int) -> str:
    return f"({micros_expr} - pmod({micros_expr}, {bucket_micros})) DIV {bucket_micros}"


def _deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate events. No watermark is set because a duplicate may arrive arbitrarily late."""
    return events.selectExpr("run_id", "seq", *columns).dropDuplicates(
        ["run_id", "seq"]
    )


class HourlyEvents(LiveTable):
    """Event counts per UTC hour, stage and outcome. Late events are bucketed by event time."""

    table = Table(
        "hourly_events",
        {
            "hour_start": "TIMESTAMP_NTZ",
            "stage": "STRING",
            "outcome": "STRING",
            "event_count": "BIGINT",
            "last_ts": "TIMESTAMP_NTZ",
        },
        key=("hour_start", "stage", "outcome"),
    )

    def _changes(self, stream: DataFrame) -> DataFrame:
        hour_expr = (
            "timestampadd(HOUR, hour(event_ts), CAST(date(event_ts) AS TIMESTAMP_NTZ))"
        )
        events = extend(
            _deduplicate_events(stream, "event_ts", "stage", "outcome"),
            hour_start=hour_expr,
        )
        return aggregate_by(
            events, self.table.key, event_count="count(*)", last_ts="max(event_ts)"
        )


class RunActivity(LiveTable):
    """Activity sessions per run, split by inactivity gaps longer than ``STALL_SECONDS``.

    Events are pre-aggregated into time slices of that length, which cannot contain such a gap.
    Slices are merged into sessions on read, so even a very large run stores one row per slice,
    and a late event can still merge two sessions.
    """

    table = Table(
        "activity_slices",
        {
            "run_id": "STRING",
            "slice": "BIGINT",
            "first_ts": "TIMESTAMP_NTZ",
            "last_ts": "TIMESTAMP_NTZ",
            "event_count": "BIGINT",
        },
        key=("run_id", "slice"),
    )

    def _changes(self, stream: DataFrame) -> DataFrame:
        events = _deduplicate_events(stream, "event_ts")
        return aggregate_by(
            extend(
                events, slice=_time_bucket_expr(epoch_micros("event_ts"), _STALL_MICROS)
            ),
            self.table.key,
            first_ts="min(event_ts)",
            last_ts="max(event_ts)",
            event_count="count(*)",
        )

    def read(self) -> DataFrame:
        run_window = "OVER (PARTITION BY run_id ORDER BY slice)"
        exceeds_gap = (
            f"first_ts - lag(last_ts) {run_window} > INTERVAL {STALL_SECONDS} SECONDS"
        )
        slices = extend(super().read(), follows_stall=exceeds_gap)
        return aggregate_by(
            extend(slices, stretch=f"count_if(follows_stall) {run_window}"),
            ["run_id", "stretch"],
            first_ts="min(first_ts)",
            last_ts="max(last_ts)",
            event_count="sum(event_count)",
        ).drop("stretch")


class PublishLag(LiveTable):
    """Lag from each student load to every publish of that student in the next ``MAX_LAG_DAYS``.

    Either event may arrive first and the other arbitrarily late, so all events are retained, in
    one history table per period of that length. A micro-batch scans only its own and adjacent
    periods, filtered to its own students. Unlike a stream-stream join, this can split a hot key.
    """

    table = Table(
        "publish_lag",
        {
            "record_key": "STRING",
            "load_run_id": "STRING",
            "load_seq": "BIGINT",
            "publish_run_id": "STRING",
            "publish_seq": "BIGINT",
            "lag_seconds": "BIGINT",
        },
        key=("load_run_id", "load_seq", "publish_run_id", "publish_seq"),
    )
    _inserts = with_batch_id(
        Table(
            "student_inserts",
            {
                "run_id": "STRING",
                "seq": "BIGINT",
                "stage": "STRING",
                "record_key": "STRING",
                "micros": "BIGINT",
                "period": "BIGINT",
            },
            key=("run_id", "seq"),
        )
    )

    def _changes(self, stream: DataFrame) -> DataFrame:
        inserts = stream.filter(
            """entity = 'student' AND outcome = 'inserted' AND record_key IS NOT NULL
               AND stage IN ('load', 'publish')"""
        )
        micros_expr = f"{epoch_micros('event_ts')} AS micros"
        inserts = inserts.selectExpr(
            "run_id", "seq", "stage", "record_key", micros_expr
        )
        return extend(inserts, period=_time_bucket_expr("micros", _MAX_LAG_MICROS))

    def _history(self, period: int) -> Table:
        return replace(self._inserts, name=f"{self._inserts.name}_{period}")

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        batch_events, periods = materialise_with_metrics(
            changes.distinct(),
            "collect_set(period)",
            store=lambda df: materialize(df, self._store.spark),
        )
        if not periods:
            return
        periods_to_scan = {
            period + offset for period in periods for offset in (-1, 0, 1)
        }
        history = union_all(
            self._store.read_or_empty(self._history(period))
            for period in periods_to_scan
        )
        student_keys = batch_events.select("record_key").distinct()
        existing_events = materialize(
            lookup_join(history, student_keys, ["record_key"], "left_semi")
        )
        new_events = batch_events.join(
            existing_events, list(self._inserts.key), "left_anti"
        )
        new_events = materialize(extend(new_events, batch_id=f"{batch_id}L"))
        for period in periods:
            self._store.append(
                self._history(period), new_events.filter(f"period = {period}")
            )
            self._store.compact(self._history(period), self._max_folders)
        events = existing_events.unionByName(new_events)

        # A matching event is in the same or an adjacent period: the next for a load, the previous
        # for a publish. If both events are in this batch, only the load side emits the pair.
        event_struct = "struct(run_id, seq, micros, batch_id)"
        probe_events = events.filter(f"batch_id = {batch_id}").selectExpr(
            "record_key",
            "if(stage = 'load', 'publish', 'load') AS stage",
            "explode(array(period, period + if(stage = 'load', 1, -1))) AS period",
            f"{event_struct} AS seeker",
        )
        candidate_events = events.selectExpr(
            "record_key", "stage", "period", f"{event_struct} AS partner"
        )
        pairs = extend(
            tiled_join(
                probe_events, candidate_events, ["record_key", "stage", "period"]
            ),
            loaded="if(stage = 'load', partner, seeker)",
            published="if(stage = 'load', seeker, partner)",
        )
        lags = pairs.filter(
            f"""(stage = 'publish' OR partner.batch_id != {batch_id})
                AND published.micros - loaded.micros BETWEEN 0 AND {_MAX_LAG_MICROS}"""
        ).selectExpr(
            "record_key",
            "loaded.run_id AS load_run_id",
            "loaded.seq AS load_seq",
            "published.run_id AS publish_run_id",
            "published.seq AS publish_seq",
            f"(published.micros - loaded.micros) DIV {_MICROS_PER_SECOND} AS lag_seconds",
        )
        super()._apply(lags, batch_id)
