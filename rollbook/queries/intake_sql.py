"""DuckDB reference queries for :mod:`rollbook.queries.intake`."""

from rollbook.queries.shared_sql import (
    VALIDATED_ROSTER_CTES,
    PARSED_BANDS_CTES,
    QUARANTINE_LOAD_CTES,
    ROSTER_FIELDS,
    SLOTS,
    TEXT_ROSTER_CTES,
    select,
    trim,
)

_ROSTER_FIELDS_SQL = ", ".join(ROSTER_FIELDS)

ROSTER_FILE_ROWS = select(
    TEXT_ROSTER_CTES,
    f"""SELECT file_id, line_no, {", ".join(ROSTER_FIELDS[:11])},
        {", ".join(f"coalesce(subject{n}_marks, subject{n}_mark) subject{n}_marks" for n in SLOTS)}
    FROM text_roster""",
)

GRADE_FILE_ROWS = select(PARSED_BANDS_CTES, "FROM parsed_bands")

ROSTER_FILE_LAYOUTS = select(
    TEXT_ROSTER_CTES,
    f"""lines AS (
        SELECT *, {trim("line")} IS NULL AS is_blank,
               NOT is_blank AND line_no > header_line AS is_data,
               len(string_split(line, ',')) - len(names) AS surplus
        FROM roster_lines LEFT JOIN text_roster_headers USING (file_id))""",
    f"""SELECT file_id,
        CASE WHEN names IS NULL THEN 'empty' WHEN fault IS NOT NULL THEN fault
             WHEN bool_or(is_data) THEN 'ok' ELSE 'no_rows' END AS status,
        coalesce(len(names), 0)::INTEGER AS header_fields,
        coalesce(len([x FOR x IN names IF NOT list_contains({ROSTER_FIELDS}, coalesce(x, ''))]),
                 0)::INTEGER AS unknown_fields,
        count(*) FILTER (is_data) AS data_lines, count(*) FILTER (is_blank) AS blank_lines,
        count(*) FILTER (is_data AND surplus < 0) AS short_lines,
        count(*) FILTER (is_data AND surplus > 0) AS long_lines
    FROM lines GROUP BY file_id, names, fault""",
)

USABLE_MARKS = select(VALIDATED_ROSTER_CTES, "FROM slots")

IGNORED_SLOTS = select(
    VALIDATED_ROSTER_CTES,
    """SELECT *, if(subject IS NULL, 'no_subject', if(mark IS NULL, 'no_mark', 'not_a_number'))
        AS reason
    FROM all_slots ANTI JOIN slots USING (file_id, line_no, slot)
    WHERE coalesce(subject, mark) IS NOT NULL""",
)

FAILED_RULES = select(
    VALIDATED_ROSTER_CTES, "SELECT file_id, line_no, student_id, failed FROM checked"
)

COLUMN_PROFILE = select(
    f"""cells AS (
        SELECT column_name, raw, {trim("raw")} AS value,
               count(value) OVER (PARTITION BY column_name, value) AS frequency
        FROM roster UNPIVOT INCLUDE NULLS (raw FOR column_name IN ({_ROSTER_FIELDS_SQL})))""",
    f"""SELECT column_name, count(frequency) - count(raw) AS null_count,
        count(raw) - count(value) AS blank_count, count(value) AS filled_count,
        count(*) FILTER (raw != value) AS padded_count, count(DISTINCT value) AS distinct_count,
        max(length(value))::INTEGER AS max_length,
        first(value ORDER BY frequency DESC, value) AS top_value,
        coalesce(max(frequency), 0) AS top_count
    FROM (SELECT unnest({ROSTER_FIELDS}) AS column_name) LEFT JOIN cells USING (column_name)
    GROUP BY column_name""",
)

QUALITY_BY_DEPARTMENT = select(
    QUARANTINE_LOAD_CTES,
    """sized AS (SELECT *, count(*) OVER (PARTITION BY department_id) AS total_rows FROM placed)""",
    """SELECT department_id, rule_name, count(*) AS failed_rows, total_rows,
        count(DISTINCT file_id) AS failed_files, count(*) / total_rows AS failure_rate
    FROM (SELECT *, unnest(string_split(failed, ',')) AS rule_name FROM sized WHERE failed != '')
    GROUP BY department_id, rule_name, total_rows""",
)

REJECTION_FOLLOW_UP = select(
    QUARANTINE_LOAD_CTES,
    """SELECT r.file_id, r.line_no, r.student_id, r.first_failed AS reason,
        CASE WHEN r.student_id IS NULL OR r.student_id = 0 THEN 'no_id'
             WHEN r.is_stored OR i.place < r.place THEN 'stored'
             WHEN i.place > r.place THEN 'corrected' ELSE 'open' END AS status,
        if(status = 'corrected', i.file_id, NULL) AS corrected_file_id
    FROM outcomes r LEFT JOIN inserted i USING (student_id) WHERE r.outcome = 'rejected'""",
)

DUPLICATE_FILES = f"""
    SELECT file_id, row_count, min(file_id) OVER (PARTITION BY content) AS original_file_id,
           file_id != original_file_id AS is_resent
    FROM (SELECT file_id, count(*) AS row_count,
                 list_sort(list(json_array({_ROSTER_FIELDS_SQL})::VARCHAR)) AS content
          FROM roster GROUP BY file_id)"""

DEPARTMENT_HISTORY = select(
    QUARANTINE_LOAD_CTES,
    """exports AS (
        FROM placed WHERE failed = '' QUALIFY row_number()
            OVER (PARTITION BY student_id, exported_at ORDER BY place DESC) = 1)""",
    """moves AS (
        FROM exports QUALIFY department_id IS DISTINCT FROM
            lag(department_id) OVER (PARTITION BY student_id ORDER BY exported_at))""",
    """SELECT student_id, (row_number() OVER w)::INTEGER AS version, department_id,
        exported_at AS valid_from, lead(exported_at) OVER w AS valid_to
    FROM moves WINDOW w AS (PARTITION BY student_id ORDER BY exported_at)""",
)

# Each fallback date format with its regex and the replacement that rewrites it as yyyy-MM-dd.
_DATE_PATTERNS_CTE = r"""date_shapes(preference, date_format, shape, reordering) AS (VALUES
    (1, 'MM/dd/yyyy', '(\d\d)/(\d\d)/(\d{4})', '\3-\1-\2'),
    (2, 'dd/MM/yyyy', '(\d\d)/(\d\d)/(\d{4})', '\3-\2-\1'),
    (3, 'yyyyMMdd', '(\d{4})(\d\d)(\d\d)', '\1-\2-\3'))"""
RECOVERED_DATES = select(
    VALIDATED_ROSTER_CTES,
    _DATE_PATTERNS_CTE,
    """readings AS (
        SELECT file_id, line_no, arg_min(date_format, preference) AS date_format,
               arg_min(day, preference) AS day, count(DISTINCT day) > 1 AS ambiguous
        FROM (SELECT *, try_cast(regexp_replace(joining_date, shape, reordering) AS DATE) AS day
              FROM tidy JOIN date_shapes ON regexp_full_match(joining_date, shape))
        WHERE day >= DATE '0001-01-01' GROUP BY file_id, line_no)""",
    """SELECT file_id, line_no, tidy.joining_date AS date_text, date_format, day AS joining_date,
        ambiguous IS TRUE AS ambiguous,
        ambiguous IS FALSE AND failed = 'identity' AND coalesce(c.student_id, 0) != 0 AS recovered
    FROM checked c JOIN tidy USING (file_id, line_no) LEFT JOIN readings USING (file_id, line_no)
    WHERE c.joining_date IS NULL""",
)
