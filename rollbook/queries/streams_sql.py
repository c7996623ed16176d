"""DuckDB SQL for the expected final state of the live tables in :mod:`rollbook.queries.streams`."""

from rollbook.queries.monitoring_sql import DISTINCT_EVENTS_CTE
from rollbook.queries.shared_sql import VALIDATED_ROSTER_CTES, exact_mean, select

CURRENT_GPAS = f"""
    SELECT student_id, count(*) AS pair_count, sum(b.gpa)::DECIMAL(18, 1) AS points_sum,
           {exact_mean("b.gpa", 4, 2)} AS gpa
    FROM marks SEMI JOIN subjects USING (subject_id)
        JOIN grade_bands b ON score BETWEEN min_pct AND max_pct
    WHERE b.gpa IS NOT NULL GROUP BY student_id"""

DAILY_ROSTER_QUALITY = select(
    VALIDATED_ROSTER_CTES,
    """SELECT exported_at::DATE AS export_date, coalesce(first_failed, 'valid') AS verdict,
        count(*) AS row_count, count(DISTINCT file_id) AS file_count
    FROM checked GROUP BY ALL""",
)

HOURLY_EVENTS = select(
    DISTINCT_EVENTS_CTE,
    """SELECT date_trunc('hour', event_ts) AS hour_start, stage, outcome, count(*) AS event_count,
        max(event_ts) AS last_ts
    FROM once GROUP BY ALL""",
)

ACTIVITY_SESSIONS = select(
    DISTINCT_EVENTS_CTE,
    """starts AS (
        SELECT run_id, event_ts FROM once
        QUALIFY coalesce(event_ts > INTERVAL 600 SECOND
            + lag(event_ts) OVER (PARTITION BY run_id ORDER BY event_ts), true))""",
    """SELECT e.run_id, s.event_ts AS first_ts, max(e.event_ts) AS last_ts, count(*) AS event_count
    FROM once e ASOF JOIN starts s ON e.run_id = s.run_id AND e.event_ts >= s.event_ts
    GROUP BY ALL""",
)

PUBLISH_LAGS = select(
    DISTINCT_EVENTS_CTE,
    "inserts AS (FROM once WHERE entity = 'student' AND outcome = 'inserted')",
    """SELECT record_key, l.run_id AS load_run_id, l.seq AS load_seq, p.run_id AS publish_run_id,
        p.seq AS publish_seq, date_sub('second', l.event_ts, p.event_ts) AS lag_seconds
    FROM inserts l JOIN inserts p USING (record_key)
    WHERE l.stage = 'load' AND p.stage = 'publish'
      AND p.event_ts BETWEEN l.event_ts AND l.event_ts + INTERVAL 60 DAY""",
)
