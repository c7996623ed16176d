"""DuckDB SQL for the expected results of :mod:`rollbook.queries.upkeep`."""

from rollbook.queries.shared_sql import (
    VALIDATED_ROSTER_CTES,
    QUARANTINE_LOAD_CTES,
    SLOTS,
    fold,
    select,
)

_KEY_EXPRS = {
    "departments": "department_id",
    "students": "student_id",
    "subjects": "subject_id",
    "marks": "student_id || ':' || subject_id",
    "grade_bands": "grade_id",
    "student_academics": "student_academics_id",
}

KEY_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{key_name}' AS key_name,
        coalesce(sum(n), 0)::BIGINT AS rows_checked, count(*) FILTER (n > 1) AS duplicate_keys,
        coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows
    FROM (SELECT {key_expr} AS value, count(*) AS n FROM {table} WHERE value IS NOT NULL GROUP BY 1)"""
    for table, key_name, key_expr in (
        *((table, "primary", key_expr) for table, key_expr in _KEY_EXPRS.items()),
        ("departments", "name", fold("department_name")),
        ("subjects", "name", f"department_id || ':' || {fold('subject_name')}"),
    )
)

ORPHANS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
        ({_KEY_EXPRS[table]})::VARCHAR AS record_key, {column} AS missing_id
    FROM {table} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL"""
    for table, column, parent in (
        ("students", "department_id", "departments"),
        ("subjects", "department_id", "departments"),
        ("marks", "student_id", "students"),
        ("marks", "subject_id", "subjects"),
    )
)

VALUES_OUT_OF_BOUNDS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
        ({_KEY_EXPRS[table]})::VARCHAR AS record_key,
        {column if column == "score" else f"length({column})"}::INTEGER AS measured
    FROM {table} WHERE measured < 0 OR measured > {upper_bound}"""
    for table, column, upper_bound in (
        ("departments", "department_name", 100),
        ("students", "first_name", 50),
        ("students", "last_name", 50),
        ("students", "email", 100),
        ("subjects", "subject_name", 100),
        ("marks", "score", 100),
        ("grade_bands", "grade_code", 10),
        ("grade_bands", "grade_label", 50),
        ("student_academics", "student_academics_first_name", 50),
        ("student_academics", "student_academics_last_name", 50),
        ("student_academics", "student_academics_email", 100),
        ("student_academics", "student_academics_department", 100),
    )
)

UPDATED_STUDENTS = select(
    QUARANTINE_LOAD_CTES,
    """latest AS (
        SELECT student_id, first_name, last_name, email, department_id, joining_date
        FROM placed WHERE failed = '' QUALIFY row_number()
            OVER (PARTITION BY student_id ORDER BY exported_at DESC, place DESC) = 1)""",
    """SELECT l.*, if(l IS NOT DISTINCT FROM s, 'unchanged', 'updated') AS action
    FROM latest l JOIN students s ON l.student_id = s.student_id
    UNION ALL SELECT *, 'inserted' FROM latest ANTI JOIN students USING (student_id)
    UNION ALL SELECT *, 'kept' FROM students ANTI JOIN latest USING (student_id)""",
)

CORRECTED_MARKS = select(
    VALIDATED_ROSTER_CTES,
    f"""resent AS (
        SELECT file_id, line_no, exported_at, student_id, min(department_id) AS department_id
        FROM checked SEMI JOIN students USING (student_id)
            JOIN departments ON {fold("department")} = {fold("department_name")}
        WHERE failed = '' GROUP BY ALL)""",
    f"""resolved AS (
        SELECT file_id, line_no, slot, exported_at, student_id, score, min(subject_id) AS subject_id
        FROM resent JOIN slots USING (file_id, line_no) JOIN subjects USING (department_id)
        WHERE {fold("subject")} = {fold("subject_name")} GROUP BY ALL)""",
    """latest AS (
        SELECT student_id, subject_id,
               last(score ORDER BY exported_at, file_id, line_no) AS new_score
        FROM resolved GROUP BY ALL)""",
    """SELECT l.student_id, l.subject_id, score AS old_score, new_score,
        if(m.student_id IS NULL, 'inserted', 'updated') AS action
    FROM latest l LEFT JOIN marks m USING (student_id, subject_id)
    WHERE score IS DISTINCT FROM new_score""",
)

REMAPPED_MARKS = select(
    f"""merged_departments AS (
        SELECT department_id,
               min(department_id) OVER (PARTITION BY {fold("department_name")}) AS merged_id
        FROM departments)""",
    f"""merged_subjects AS (
        SELECT subject_id, min(subject_id) OVER (PARTITION BY {fold("subject_name")},
                   coalesce(merged_id, department_id)) AS new_subject_id
        FROM subjects LEFT JOIN merged_departments USING (department_id)
        WHERE subject_name IS NOT NULL AND department_id IS NOT NULL)""",
    """SELECT student_id, subject_id AS old_subject_id, new_subject_id, score,
        if(rank() OVER (PARTITION BY student_id, new_subject_id ORDER BY subject_id) = 1,
           'moved', 'dropped') AS action
    FROM marks JOIN merged_subjects USING (subject_id) QUALIFY subject_id != new_subject_id""",
)

_SLOT_COLUMNS = ", ".join(
    f"any_value({column}) FILTER (place % 5 = {n - 1}) AS subject{n}{suffix}"
    for column, suffix in (("subject_name", ""), ("score", "_marks"))
    for n in SLOTS
)
ROSTER_SHEETS = select(
    """numbered AS (
        SELECT student_id, subject_name, score,
               row_number() OVER (PARTITION BY student_id ORDER BY subject_id) - 1 AS place
        FROM marks JOIN subjects USING (subject_id) WHERE score IS NOT NULL)""",
    f"""SELECT student_id, coalesce(place // 5 + 1, 1)::INTEGER AS sheet, first_name, last_name,
        email, department_name AS department, joining_date, {_SLOT_COLUMNS}
    FROM students LEFT JOIN departments USING (department_id) LEFT JOIN numbered USING (student_id)
    GROUP BY ALL""",
)

PURGE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name,
        '{"report" if table == "student_academics" else "normalised"}' AS store,
        count(*) AS rows_deleted, 0::BIGINT AS rows_left FROM {table}"""
    for table in _KEY_EXPRS
)

OLD_STUDENT_PURGE_COUNTS = select(
    "old AS (SELECT student_id AS old_id FROM students WHERE joining_date < DATE '2018-01-01')",
    " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, count(*) AS rows_before, count(old_id) AS rows_deleted,
            count(*) - count(old_id) AS rows_left
        FROM {table} LEFT JOIN old ON old_id = {column}"""
        for table, column in (
            ("students", "student_id"),
            ("marks", "student_id"),
            ("student_academics", "student_academics_id"),
        )
    ),
)

ROWS_AFTER_VACUUMS = select(
    f"""remaining AS (
        SELECT table_name, coalesce(old.rows_left, whole.rows_deleted) AS n
        FROM ({PURGE_COUNTS}) whole LEFT JOIN ({OLD_STUDENT_PURGE_COUNTS}) old USING (table_name))""",
    """SELECT 1 AS round_no, table_name, n AS rows_left, n AS rows_in_files FROM remaining
    UNION ALL SELECT 2, table_name, 0, 0 FROM remaining""",
)


def _build_migration_check_cte(
    table: str, foreign_keys: dict[str, str], name_key: str = "NULL"
) -> str:
    orphan_conditions = (
        f"{column} NOT IN (SELECT {column} FROM judged_{parent} WHERE outcome = 'stored')"
        f" AND {column} IS NOT NULL"
        for column, parent in foreign_keys.items()
    )
    return f"""judged_{table} AS (
        SELECT *, coalesce(fault, if({name_key} IS NOT NULL AND rank() OVER (
            PARTITION BY fault, {name_key} ORDER BY {_KEY_EXPRS[table]}) > 1, 'duplicate_name', 'stored'))
            AS outcome
        FROM (SELECT *, '{table}' AS table_name, ({_KEY_EXPRS[table]})::VARCHAR AS own_key, CASE
                  WHEN ({_KEY_EXPRS[table]})::VARCHAR IN (
                      SELECT record_key FROM too_large b WHERE b.table_name = '{table}')
                  THEN 'bounds' WHEN {" OR ".join(["false", *orphan_conditions])} THEN 'reference' END AS fault
              FROM {table}))"""


MIGRATION_OUTCOMES = select(
    f"too_large AS ({VALUES_OUT_OF_BOUNDS})",
    _build_migration_check_cte("departments", {}, fold("department_name")),
    _build_migration_check_cte("students", {"department_id": "departments"}),
    _build_migration_check_cte(
        "subjects",
        {"department_id": "departments"},
        f"department_id || ':' || {fold('subject_name')}",
    ),
    _build_migration_check_cte(
        "marks", {"student_id": "students", "subject_id": "subjects"}
    ),
    _build_migration_check_cte("grade_bands", {}),
    " UNION ALL ".join(
        f"SELECT table_name, own_key AS record_key, outcome FROM judged_{table}"
        for table in _KEY_EXPRS
        if table != "student_academics"
    ),
)
