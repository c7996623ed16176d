"""DuckDB common table expressions (CTEs) shared by the expected-result queries.

They are deliberately simple and independent of the Spark code, so that the two implementations
can be cross-checked.
"""

_WHITESPACE_CHARS = r"\t-\r\p{Z}\x{FEFF}"
DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
EMAIL_PATTERN = (
    rf"[^@{_WHITESPACE_CHARS}]+@[^@{_WHITESPACE_CHARS}]+\.[^@{_WHITESPACE_CHARS}]+"
)
NAME = rf"[A-Za-z{_WHITESPACE_CHARS}''-]+"

SLOTS = range(1, 6)
STUDENT_FIELDS = [
    "student_id",
    "first_name",
    "last_name",
    "email",
    "department",
    "joining_date",
]
_SLOT_FIELDS = [
    f"subject{n}{suffix}" for suffix in ("", "_marks", "_mark") for n in SLOTS
]
ROSTER_FIELDS = STUDENT_FIELDS + _SLOT_FIELDS
GRADE_FIELDS = [
    "grade_id",
    "grade_code",
    "grade_label",
    "percentage_range",
    "gpa_equivalent",
]


def select(*parts: str) -> str:
    """Build a query from CTEs followed by a final SELECT."""
    return "WITH " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def trim(expr: str) -> str:
    return f"nullif(regexp_replace({expr}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g'), '')"


def fold(expr: str) -> str:
    return f"lower(strip_accents({expr}))"


def exact_mean(expr: str, precision: int, scale: int) -> str:
    """Build SQL for a mean rounded with integer arithmetic, as DuckDB averages decimals as doubles."""
    total = f"sum(CAST(({expr})::DECIMAL(12, 2) * {10**scale} AS BIGINT))"
    count = f"count({expr})"
    scaled_mean = (
        f"sign({total}) * ((2 * abs({total}) + {count}) // nullif(2 * {count}, 0))"
    )
    return f"CAST(({scaled_mean})::BIGINT * {10**-scale:.{scale}f} AS DECIMAL({precision}, {scale}))"


def _build_text_file_ctes(
    cte_name: str, lines_table: str, required_fields: list[str], fields: list[str]
) -> str:
    columns = ", ".join(
        trim(f"string_split(line, ',')[list_position(names, '{field}')]")
        + f" AS {field}"
        for field in fields
    )
    return f"""
    {cte_name}_names AS (
        SELECT file_id, min(line_no) AS header_line,
               [{trim("x")} FOR x IN string_split(arg_min(line, line_no), ',')] AS names
        FROM {lines_table} WHERE {trim("line")} IS NOT NULL GROUP BY file_id),
    {cte_name}_headers AS (
        SELECT *, CASE WHEN list_unique(names) < list_count(names) THEN 'repeated_column'
                       WHEN NOT list_has_all(names, {required_fields}) THEN 'missing_column' END AS fault
        FROM {cte_name}_names),
    {cte_name} AS (
        SELECT file_id, line_no, {columns}
        FROM {lines_table} JOIN {cte_name}_headers USING (file_id)
        WHERE fault IS NULL AND line_no > header_line AND {trim("line")} IS NOT NULL)"""


TEXT_ROSTER_CTES = _build_text_file_ctes(
    "text_roster", "roster_lines", STUDENT_FIELDS, ROSTER_FIELDS
)


def _parse_range_bound(bound: str) -> str:
    return f"""CASE WHEN {bound} IS NOT NULL AND {trim(bound)} IS NULL THEN 0
                    WHEN regexp_full_match({trim(bound)}, '{DECIMAL_PATTERN}')
                    THEN try_cast({trim(bound)} AS DECIMAL(38, 20)) END"""


PARSED_BANDS_CTES = rf"""{_build_text_file_ctes("text_grades", "grade_lines", GRADE_FIELDS, GRADE_FIELDS)},
    band_numbers AS (
        SELECT *, try_cast(regexp_extract(grade_id, '^[+-]?\d+') AS INTEGER) AS id,
               {_parse_range_bound("string_split(percentage_range, '-')[1]")} AS low,
               {_parse_range_bound("string_split(percentage_range, '-')[2]")} AS high,
               try_cast(regexp_extract(gpa_equivalent, '^{DECIMAL_PATTERN}') AS DECIMAL(38, 20)) AS points
        FROM text_grades),
    band_faults AS (
        SELECT *, CASE WHEN low IS NULL OR high IS NULL OR low > high OR high > 100 THEN 'range'
                       WHEN points IS NULL OR points < 0 OR points > 4 THEN 'gpa'
                       WHEN id IS NULL THEN 'id'
                       WHEN length(grade_code) > 10 OR length(grade_label) > 50 THEN 'too_long'
                  END AS fault
        FROM band_numbers),
    parsed_bands AS (
        SELECT file_id, line_no, if(fault IS NULL, id, NULL)::BIGINT AS grade_id,
               grade_code, grade_label,
               round(if(fault IS NULL, low, NULL))::INTEGER AS min_pct,
               round(if(fault IS NULL, high, NULL))::INTEGER AS max_pct,
               round(if(fault IS NULL, points, NULL), 1)::DECIMAL(3, 1) AS gpa, fault
        FROM band_faults),
    sound_bands AS (FROM parsed_bands QUALIFY count(fault) OVER (PARTITION BY file_id) = 0),
    first_bands AS (
        SELECT grade_id, grade_code, grade_label, min_pct, max_pct, gpa FROM sound_bands
        QUALIFY row_number() OVER (PARTITION BY grade_id ORDER BY file_id, line_no) = 1)"""


def _build_validation_ctes(roster_table: str) -> str:
    unpivoted_slots = " UNION ALL ".join(
        f"""SELECT file_id, line_no, {n} AS slot, subject{n} AS subject,
                   coalesce(subject{n}_marks, subject{n}_mark) AS mark FROM tidy"""
        for n in SLOTS
    )
    return rf"""
    tidy AS (
        SELECT * REPLACE ({", ".join(f"{trim(field)} AS {field}" for field in ROSTER_FIELDS)})
        FROM {roster_table}),
    all_slots AS ({unpivoted_slots}),
    slots AS (
        SELECT * EXCLUDE (whole), if(whole BETWEEN 0 AND 100, whole, NULL) AS score
        FROM (SELECT *, try_cast(regexp_extract(mark, '^[+-]?\d+') AS INTEGER) AS whole
              FROM all_slots WHERE subject IS NOT NULL AND regexp_full_match(mark, '{DECIMAL_PATTERN}'))),
    slot_faults AS (
        SELECT file_id, line_no, count(score) < count(*) AS bad_score,
               max(length(subject)) > 100
                   OR count(DISTINCT {fold("subject")}) < count(*) AS bad_subject
        FROM slots GROUP BY ALL),
    typed AS (
        SELECT * EXCLUDE (student_id, joining_date),
               count(tidy.student_id) OVER (PARTITION BY file_id, tidy.student_id) AS copies,
               nullif(regexp_extract(tidy.student_id, '^[+-]?\d+'), '') AS digits,
               try_cast(digits AS INTEGER)::BIGINT AS student_id,
               CASE WHEN regexp_full_match(tidy.joining_date, '\d\d\d\d-\d\d-\d\d')
                         AND tidy.joining_date >= '0001'
                    THEN try_cast(tidy.joining_date AS DATE) END AS joining_date
        FROM tidy),
    checked AS (
        SELECT typed.*, concat_ws(',',
                   if(copies > 1, 'duplicate_id', NULL),
                   if(length(department) <= 100, NULL, 'department'),
                   if(digits IS NULL OR student_id = 0 OR joining_date IS NULL, 'identity', NULL),
                   if(regexp_full_match(first_name || last_name, '{NAME}'), NULL, 'name'),
                   if(regexp_full_match(email, '{EMAIL_PATTERN}'), NULL, 'email'),
                   if((digits IS NOT NULL AND student_id IS NULL) OR length(first_name) > 50
                      OR length(last_name) > 50 OR length(email) > 100, 'too_long', NULL),
                   if(bad_score, 'mark_range', NULL),
                   if(bad_subject, 'subject', NULL)) AS failed,
               nullif(split_part(failed, ',', 1), '') AS first_failed,
               row_number() OVER (ORDER BY file_id, line_no) AS place
        FROM typed LEFT JOIN slot_faults USING (file_id, line_no))"""


VALIDATED_ROSTER_CTES = _build_validation_ctes("roster")
VALIDATED_TEXT_ROSTER_CTES = (
    f"{TEXT_ROSTER_CTES}, {_build_validation_ctes('text_roster')}"
)

_LOADED_TABLES = ("departments", "students", "subjects", "marks")
STORED_TABLES_CTES = ", ".join(
    f"old_{table} AS (FROM {table})" for table in _LOADED_TABLES
)
EMPTY_TABLES_CTES = ", ".join(
    f"old_{table} AS (FROM {table} WHERE false)" for table in _LOADED_TABLES
)

QUARANTINE = """
    outcomes AS (
        SELECT *, min(place) FILTER (failed = '') OVER (PARTITION BY student_id) AS first_valid,
               CASE WHEN first_failed NOT IN ('mark_range', 'subject') THEN 'rejected'
                    WHEN is_stored OR first_valid < place THEN 'existing'
                    WHEN failed != '' THEN 'rejected' ELSE 'inserted' END AS outcome
        FROM checked LEFT JOIN (SELECT student_id, true AS is_stored FROM old_students)
            USING (student_id)),
    loaded AS (FROM checked),
    inserted AS (FROM outcomes WHERE outcome = 'inserted')"""

STRICT = """
    candidates AS (
        FROM checked ANTI JOIN old_students USING (student_id) WHERE failed NOT LIKE '%too_long%'
        QUALIFY row_number() OVER (PARTITION BY file_id, student_id ORDER BY line_no) = 1),
    errors AS (
        SELECT file_id, line_no AS error_line, first_failed AS error_rule
        FROM (FROM checked WHERE first_failed NOT IN ('too_long', 'mark_range', 'subject')
              UNION ALL BY NAME FROM candidates WHERE failed != '')
        QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY
            first_failed != 'duplicate_id', first_failed != 'department', line_no) = 1),
    loaded AS (FROM checked ANTI JOIN errors USING (file_id)),
    inserted AS (
        FROM candidates ANTI JOIN errors USING (file_id)
        QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY place) = 1)"""

NORMALISED_CTES = f"""
    department_names AS (
        SELECT {fold("department")} AS folded, arg_min(department, place) AS spelling,
               min(place) AS place, count(*) AS roster_rows
        FROM loaded WHERE length(department) <= 100 GROUP BY 1),
    all_departments AS (
        SELECT *, false AS is_new FROM old_departments
        UNION ALL
        SELECT (SELECT coalesce(max(department_id), 0) FROM old_departments)
                   + row_number() OVER (ORDER BY place), spelling, true
        FROM department_names
        WHERE folded NOT IN (SELECT {fold("department_name")} FROM old_departments)),
    department_ids AS (
        SELECT folded, min(department_id) AS department_id, roster_rows
        FROM all_departments JOIN department_names ON folded = {fold("department_name")}
        GROUP BY ALL),
    placed AS (
        SELECT checked.*, department_id FROM checked LEFT JOIN department_ids
            ON folded = if(length(department) <= 100, {fold("department")}, NULL)),
    new_students AS (FROM placed SEMI JOIN inserted USING (place)),
    new_slots AS (
        SELECT student_id, department_id, subject, {fold("subject")} AS folded, score,
               place * 10 + slot AS place
        FROM slots JOIN new_students USING (file_id, line_no)),
    all_subjects AS (
        SELECT subject_id, subject_name, department_id, false AS is_new FROM old_subjects
        UNION ALL
        SELECT (SELECT coalesce(max(subject_id), 0) FROM old_subjects)
                   + row_number() OVER (ORDER BY min(place)),
               arg_min(subject, place), department_id, true
        FROM new_slots ANTI JOIN (SELECT *, {fold("subject_name")} AS folded FROM old_subjects)
            USING (department_id, folded)
        GROUP BY department_id, folded),
    slot_marks AS (
        SELECT student_id, min(subject_id) AS subject_id, score
        FROM new_slots JOIN (SELECT *, {fold("subject_name")} AS folded FROM all_subjects)
            USING (department_id, folded)
        GROUP BY student_id, place, score),
    new_marks AS (FROM slot_marks ANTI JOIN old_marks USING (student_id, subject_id)),
    mark_totals AS (
        SELECT student_id, count(subject_id) AS mark_count,
               coalesce(sum(score), 0)::BIGINT AS score_sum
        FROM (FROM old_marks UNION ALL BY NAME FROM new_marks
              UNION ALL BY NAME SELECT student_id FROM old_students
              UNION ALL BY NAME SELECT student_id FROM new_students)
        GROUP BY student_id)"""

QUARANTINE_LOAD_CTES = ", ".join(
    [VALIDATED_ROSTER_CTES, STORED_TABLES_CTES, QUARANTINE, NORMALISED_CTES]
)


def _build_report_ctes(
    departments: str, students: str, subjects: str, marks: str, bands: str
) -> str:
    return f"""
    report AS (
        SELECT s.student_id, s.first_name, s.last_name, s.email, d.department_name AS department,
               s.joining_date, {exact_mean("g.gpa", 4, 2)} AS gpa
        FROM {marks} m, {bands} g, {students} s, {departments} d
        WHERE m.subject_id IN (SELECT subject_id FROM {subjects})
          AND g.min_pct <= m.score AND m.score <= g.max_pct
          AND s.student_id = m.student_id AND d.department_id = s.department_id
        GROUP BY ALL),
    checked_report AS (
        SELECT *, CASE WHEN student_id = 0 OR joining_date IS NULL OR gpa IS NULL
                            OR coalesce(first_name, '') = '' OR coalesce(last_name, '') = ''
                            OR coalesce(email, '') = '' THEN 'missing_field'
                       WHEN NOT regexp_full_match(email, '{EMAIL_PATTERN}') THEN 'email'
                       WHEN gpa < 0 OR gpa > 4 THEN 'gpa_range'
                       WHEN length(first_name) > 50 OR length(last_name) > 50
                            OR length(email) > 100 OR length(department) > 100 THEN 'too_long'
                  END AS reason
        FROM report),
    publishable AS (
        SELECT student_id AS student_academics_id, first_name AS student_academics_first_name,
               last_name AS student_academics_last_name, email AS student_academics_email,
               department AS student_academics_department,
               joining_date AS student_academics_joining_date,
               try_cast(gpa AS DECIMAL(3, 2)) AS student_academics_gpa
        FROM checked_report WHERE reason IS NULL)"""


REPORT_CTES = _build_report_ctes(
    "departments", "students", "subjects", "marks", "grade_bands"
)
FRESH_REPORT_CTES = _build_report_ctes(
    "all_departments", "new_students", "all_subjects", "new_marks", "first_bands"
)
