"""Queries over the job event log. Events may be delivered more than once, so they are deduplicated."""

from pyspark.sql import DataFrame

from rollbook.functions.dates import format_timestamp
from rollbook.functions.text import extract_json_string
from rollbook.operators.frames import extend, aggregate_by
from rollbook.operators.groups import KeyGroups

# Name prefix of the daily logs, and the default time zone for their timestamps.
LOG_NAME_PREFIX = "etl_log_"
DISPLAY_TIMEZONE = "Asia/Kolkata"


def _deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    return events.selectExpr("run_id", "seq", *columns).distinct()


def format_log_lines(events: DataFrame, timezone: str = DISPLAY_TIMEZONE) -> DataFrame:
    """Format each event as one timestamped line in the daily log for its run's start date."""
    message_columns = ("stage", "entity", "record_key", "outcome", "reason")
    message = (
        "concat_ws(': ', concat_ws(' ', stage, entity, record_key, outcome), reason)"
    )
    events = _deduplicate_events(events, "event_ts", "run_date", *message_columns)
    return extend(events, shown_time=format_timestamp("event_ts", timezone)).selectExpr(
        "run_id",
        "seq",
        "event_ts",
        f"concat('{LOG_NAME_PREFIX}', string(run_date)) AS log_name",
        "shown_time",
        rf"concat('[', shown_time, '] ', regexp_replace({message}, r'\R', ' ')) AS line",
    )


def summarise_runs(events: DataFrame) -> DataFrame:
    """Return each run's time range, final status, outcome counts and number of missing events."""
    is_terminal = "entity = 'run' AND outcome IN ('completed', 'failed')"
    # Keep the terminal outcome as a flag and resolve the stage last, so that the aggregation
    # over all events has only fixed-width buffers and avoids a sort-based aggregate.
    stage_stats = aggregate_by(
        _deduplicate_events(events, "event_ts", "stage", "entity", "outcome"),
        ["run_id", "stage"],
        first_seq="min(seq)",
        last_seq="max(seq)",
        first_ts="min(event_ts)",
        last_ts="max(event_ts)",
        closed_at=f"max(if({is_terminal}, seq, NULL))",
        has_failed=f"max_by(outcome = 'failed', if({is_terminal}, seq, NULL))",
        events="count(*)",
        inserted="count_if(outcome = 'inserted')",
        existing="count_if(outcome = 'existing')",
        rejected="count_if(outcome = 'rejected')",
    )
    return aggregate_by(
        stage_stats,
        ["run_id"],
        stage="min_by(stage, first_seq)",
        first_ts="min(first_ts)",
        last_ts="max(last_ts)",
        status="coalesce(max_by(if(has_failed, 'failed', 'completed'), closed_at), 'unfinished')",
        event_count="sum(events)",
        inserted="sum(inserted)",
        existing="sum(existing)",
        rejected="sum(rejected)",
        missing_events="max(last_seq) - min(first_seq) - (sum(events) - 1)",
    )


def find_open_rejections(events: DataFrame) -> DataFrame:
    """Find students whose latest attempt at a stage was rejected, and when that failure streak began."""
    group_keys = ("stage", "record_key")
    attempts = events.filter(
        "entity = 'student' AND record_key IS NOT NULL"
    ).selectExpr(
        *group_keys,
        "struct(event_ts, run_id, seq) AS moment",
        "if(outcome = 'rejected', struct(reason, payload), NULL) AS rejection",
    )

    def aggregate_open_rejections(df: DataFrame) -> DataFrame:
        return aggregate_by(
            df.filter("last_success IS NULL OR moment > last_success").distinct(),
            group_keys,
            attempts="count(*)",
            since_ts="min(moment.event_ts)",
            latest="max_by(rejection, moment)",
        )

    return (
        KeyGroups.of(attempts, *group_keys)
        .with_totals(last_success="max(if(rejection IS NULL, moment, NULL))")
        .transform(aggregate_open_rejections)
        .rows()
        .selectExpr(
            *group_keys,
            "attempts",
            "since_ts",
            "latest.reason",
            f"{extract_json_string('latest.payload', 'department')} AS department",
        )
    )
