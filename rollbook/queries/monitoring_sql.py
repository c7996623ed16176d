"""DuckDB SQL for the expected results of :mod:`rollbook.queries.monitoring`."""

from rollbook.queries.shared_sql import select

DISTINCT_EVENTS_CTE = "once AS (SELECT DISTINCT * FROM audit_trail)"

LOG_LINES = select(
    DISTINCT_EVENTS_CTE,
    r"""SELECT run_id, seq, 'etl_log_' || run_date AS log_name,
        strftime(event_ts + INTERVAL 330 MINUTE, '%d %b %Y %H:%M:%S') AS shown_time,
        regexp_replace(
            concat('[', shown_time, '] ', stage, ' ', entity, ' ' || record_key, ' ', outcome,
                   ': ' || reason),
            '\r\n|[\n-\r\x85\x{2028}\x{2029}]', ' ', 'g') AS line
    FROM once""",
)

LOG_GROWTH = select(
    DISTINCT_EVENTS_CTE,
    """first_seen AS (
        SELECT run_date, if(event_ts < TIMESTAMP '2024-11-09 12:00:00', 1, 2) AS since
        FROM once)""",
    """SELECT export_no, 'etl_log_' || run_date AS log_name,
        count(*) FILTER (since = export_no) AS lines_added, count(*) AS lines_total
    FROM first_seen JOIN (VALUES (1), (2), (3)) exports(export_no) ON since <= export_no
    GROUP BY export_no, run_date""",
)

RUN_SUMMARIES = select(
    DISTINCT_EVENTS_CTE,
    """SELECT run_id, arg_min(stage, seq) AS stage, min(event_ts) AS first_ts,
        max(event_ts) AS last_ts,
        coalesce(arg_max(outcome, seq)
                     FILTER (entity = 'run' AND outcome IN ('completed', 'failed')),
                 'unfinished') AS status,
        count(*) AS event_count, count(*) FILTER (outcome = 'inserted') AS inserted,
        count(*) FILTER (outcome = 'existing') AS existing,
        count(*) FILTER (outcome = 'rejected') AS rejected,
        max(seq) - min(seq) + 1 - count(*) AS missing_events
    FROM once GROUP BY run_id""",
)

OPEN_REJECTIONS = select(
    DISTINCT_EVENTS_CTE,
    """closing AS (
        SELECT *, if(json_valid(payload), payload, NULL)::JSON AS document
        FROM once WHERE entity = 'student' AND record_key IS NOT NULL
        QUALIFY bool_and(outcome = 'rejected')
            OVER (PARTITION BY stage, record_key ORDER BY event_ts DESC, run_id DESC, seq DESC))""",
    """SELECT stage, record_key, count(*) AS attempts, min(event_ts) AS since_ts,
        last(reason ORDER BY event_ts, run_id, seq) AS reason,
        last(if(json_type(document, '$.department') = 'VARCHAR', document ->> '$.department', NULL)
             ORDER BY event_ts, run_id, seq) AS department
    FROM closing GROUP BY stage, record_key""",
)
