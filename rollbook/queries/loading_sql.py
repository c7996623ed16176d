"""DuckDB reference queries for :mod:`rollbook.queries.loading` and other variants of the load."""

from rollbook.queries.shared_sql import (
    VALIDATED_ROSTER_CTES,
    VALIDATED_TEXT_ROSTER_CTES,
    STORED_TABLES_CTES,
    GRADE_FIELDS,
    NAME,
    NORMALISED_CTES,
    PARSED_BANDS_CTES,
    QUARANTINE_LOAD_CTES,
    SLOTS,
    STRICT,
    STUDENT_FIELDS,
    fold,
    select,
    trim,
)

STUDENTS_FROM_TEXT = select(
    VALIDATED_TEXT_ROSTER_CTES,
    STORED_TABLES_CTES,
    STRICT,
    NORMALISED_CTES,
    """SELECT student_id, first_name, last_name, email, joining_date, department_id,
        department_name, mark_count, score_sum
    FROM new_students JOIN all_departments USING (department_id)
        JOIN mark_totals USING (student_id)""",
)

_HEADER_ERRORS = " UNION ALL ".join(
    f"""SELECT '{source}', file_id, header_line, fault, NULL,
        coalesce(list_min([x FOR x IN names IF len([y FOR y IN names IF y = x]) > 1]),
                 list_min([x FOR x IN {required_fields} IF NOT list_contains(names, x)])), NULL
    FROM {headers_cte} WHERE fault IS NOT NULL"""
    for source, headers_cte, required_fields in (
        ("roster", "text_roster_headers", STUDENT_FIELDS),
        ("grade", "text_grades_headers", GRADE_FIELDS),
    )
)
_ERROR_FIELD_EXPRS = {
    field: field for field in (*STUDENT_FIELDS, *(f"subject{n}" for n in SLOTS))
} | {f"subject{n}_marks": f"coalesce(subject{n}_marks, subject{n}_mark)" for n in SLOTS}
REJECTED_FILE_ERRORS = select(
    VALIDATED_TEXT_ROSTER_CTES,
    STORED_TABLES_CTES,
    STRICT,
    PARSED_BANDS_CTES,
    f"""bad_slots AS (
        SELECT file_id, line_no, min(slot) FILTER (score IS NULL) AS mark_slot,
               min(slot) FILTER (length(subject) > 100 OR nth > 1) AS subject_slot
        FROM (SELECT *, rank() OVER (PARTITION BY file_id, line_no, {fold("subject")}
                                     ORDER BY slot) AS nth FROM slots)
        GROUP BY ALL)""",
    f"""roster_errors AS (
        SELECT file_id, line_no, error_rule, CASE error_rule
            WHEN 'duplicate_id' THEN 'student_id'
            WHEN 'identity' THEN if(digits IS NULL OR student_id = 0, 'student_id', 'joining_date')
            WHEN 'name' THEN if(regexp_full_match(first_name, '{NAME}'), 'last_name', 'first_name')
            WHEN 'mark_range' THEN 'subject' || mark_slot || '_marks'
            WHEN 'subject' THEN 'subject' || subject_slot ELSE error_rule END AS field
        FROM checked JOIN errors USING (file_id) LEFT JOIN bad_slots USING (file_id, line_no)
        WHERE line_no = error_line)""",
    """grade_errors AS (
        SELECT *, CASE WHEN fault = 'range' THEN 'percentage_range'
                       WHEN fault = 'gpa' THEN 'gpa_equivalent' WHEN fault = 'id' THEN 'grade_id'
                       WHEN length(grade_code) > 10 THEN 'grade_code' ELSE 'grade_label' END field
        FROM band_faults WHERE fault IS NOT NULL
        QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id))""",
    f"""refusals(source, file_id, error_line, error_rule, record_id, column_name, bad_value) AS (
        SELECT 'roster', file_id, line_no, error_rule, student_id, field,
               [{", ".join(_ERROR_FIELD_EXPRS.values())}][list_position({list(_ERROR_FIELD_EXPRS)}, field)]
        FROM roster_errors JOIN tidy USING (file_id, line_no)
        UNION ALL SELECT 'grade', file_id, line_no, fault, grade_id, field,
               [{", ".join(GRADE_FIELDS)}][list_position({GRADE_FIELDS}, field)]
        FROM grade_errors UNION ALL {_HEADER_ERRORS})""",
    """lines(source, file_id, error_line, line) AS (
        SELECT 'roster', * FROM roster_lines UNION ALL SELECT 'grade', * FROM grade_lines)""",
    f"""SELECT refusals.*, {trim("line")} AS line
    FROM refusals JOIN lines USING (source, file_id, error_line)""",
)

FILE_OUTCOMES = select(
    VALIDATED_ROSTER_CTES,
    STORED_TABLES_CTES,
    STRICT,
    """SELECT c.file_id, if(error_rule IS NULL, 'loaded', 'refused') AS status,
        count(*) AS rows_read, count(i.place) AS inserted,
        if(error_rule IS NULL, count(*) - count(i.place), 0) AS skipped, error_line, error_rule
    FROM checked c LEFT JOIN errors USING (file_id) LEFT JOIN inserted i ON i.place = c.place
    GROUP BY c.file_id, error_line, error_rule""",
)

ROW_OUTCOMES = select(
    QUARANTINE_LOAD_CTES,
    """SELECT file_id, line_no, student_id, outcome,
        if(outcome = 'rejected', first_failed, NULL) AS reason
    FROM outcomes""",
)

STUDENTS_AFTER_LOAD = select(
    QUARANTINE_LOAD_CTES,
    """SELECT student_id, is_new, department_id, mark_count, score_sum
    FROM (SELECT student_id, false AS is_new, department_id FROM students
          UNION ALL SELECT student_id, true, department_id FROM new_students)
    JOIN mark_totals USING (student_id)""",
)

DEPARTMENTS_AFTER_LOAD = select(
    QUARANTINE_LOAD_CTES,
    """SELECT all_departments.*, coalesce(roster_rows, 0) AS roster_rows
    FROM all_departments LEFT JOIN department_ids USING (department_id)""",
)

SUBJECTS_AFTER_LOAD = select(QUARANTINE_LOAD_CTES, "FROM all_subjects")

ADDED_MARKS = select(QUARANTINE_LOAD_CTES, "FROM new_marks")

BANDS_AFTER_LOAD = select(
    PARSED_BANDS_CTES,
    """SELECT *, false AS is_new FROM grade_bands
    UNION ALL SELECT *, true FROM first_bands ANTI JOIN grade_bands USING (grade_id)""",
)

LOAD_EVENTS_WITHOUT_RUN_ID = select(
    QUARANTINE_LOAD_CTES,
    """SELECT 'student' AS entity, student_id::VARCHAR AS record_key, outcome,
        if(outcome = 'rejected', first_failed, NULL) AS reason
    FROM outcomes
    UNION ALL SELECT 'department', department_name, if(is_new, 'inserted', 'existing'), NULL
    FROM all_departments SEMI JOIN department_ids USING (department_id)
    UNION ALL SELECT 'subject', subject_id::VARCHAR, if(is_new, 'inserted', 'existing'), NULL
    FROM all_subjects SEMI JOIN slot_marks USING (subject_id)
    UNION ALL SELECT 'mark', student_id || ':' || subject_id, 'inserted', NULL FROM new_marks""",
)

TABLE_GROWTH = select(
    QUARANTINE_LOAD_CTES,
    """sizes(table_name, rows_before, rows_added) AS (VALUES
        ('departments', (SELECT count(*) FROM departments),
                        (SELECT count(*) FROM all_departments WHERE is_new)),
        ('students', (SELECT count(*) FROM students), (SELECT count(*) FROM new_students)),
        ('subjects', (SELECT count(*) FROM subjects),
                     (SELECT count(*) FROM all_subjects WHERE is_new)),
        ('marks', (SELECT count(*) FROM marks), (SELECT count(*) FROM new_marks)))""",
    "SELECT *, rows_before + rows_added AS rows_after FROM sizes",
)

INSERTED_STUDENTS = select(
    QUARANTINE_LOAD_CTES,
    """SELECT student_id, file_id, line_no, department_name, mark_count, score_sum
    FROM new_students JOIN all_departments USING (department_id)
        JOIN mark_totals USING (student_id)""",
)
