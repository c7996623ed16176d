"""DuckDB SQL for the expected results of :mod:`rollbook.queries.publishing`."""

from rollbook.queries.shared_sql import (
    VALIDATED_ROSTER_CTES,
    VALIDATED_TEXT_ROSTER_CTES,
    FRESH_REPORT_CTES,
    EMPTY_TABLES_CTES,
    NORMALISED_CTES,
    PARSED_BANDS_CTES,
    QUARANTINE,
    REPORT_CTES,
    STRICT,
    STUDENT_FIELDS,
    select,
)

_UNPUBLISHED = (
    "FROM publishable ANTI JOIN student_academics USING (student_academics_id)"
)
_CHANGED_COLUMNS = ", ".join(
    f"if({column} IS DISTINCT FROM student_academics_{column}, '{column}', NULL)"
    for column in (*STUDENT_FIELDS[1:], "gpa")
)

GPA_REPORT = select(REPORT_CTES, "FROM report")

REJECTED_REPORT_ROWS = select(
    REPORT_CTES,
    """SELECT student_id, reason, report.gpa, to_json(report)::VARCHAR AS payload
    FROM report JOIN checked_report USING (student_id) WHERE reason IS NOT NULL""",
)

NEWLY_PUBLISHED = select(REPORT_CTES, _UNPUBLISHED)

PUBLISHED_TABLE = select(
    REPORT_CTES, f"FROM student_academics UNION ALL {_UNPUBLISHED}"
)

PUBLISH_RUN_COUNTS = select(
    REPORT_CTES,
    f"""sizes AS (
        SELECT count(*) AS report_rows, count(reason) AS rejected,
               (SELECT count(*) {_UNPUBLISHED}) AS added,
               (SELECT count(*) FROM student_academics) AS held
        FROM checked_report)""",
    """SELECT run_no, report_rows, if(run_no = 1, added, 0) AS inserted,
        report_rows - rejected - inserted AS existing, rejected,
        report_rows - rejected AS processed, held + added AS target_rows
    FROM (SELECT *, unnest([1, 2]) AS run_no FROM sizes)""",
)

REFRESHED_TABLE = select(
    REPORT_CTES,
    f"""SELECT p.*, if(p IS NOT DISTINCT FROM a, 'unchanged', 'updated') AS action
    FROM publishable p JOIN student_academics a ON p.student_academics_id = a.student_academics_id
    UNION ALL SELECT *, 'inserted' {_UNPUBLISHED}
    UNION ALL SELECT *, 'kept'
    FROM student_academics ANTI JOIN publishable USING (student_academics_id)""",
)

REPORT_DIFFERENCES = select(
    REPORT_CTES,
    f"""FROM (
        SELECT coalesce(report.student_id, student_academics_id) AS student_id,
            CASE WHEN student_academics_id IS NULL THEN 'unpublished'
                 WHEN report.student_id IS NULL THEN 'unsupported' ELSE 'differs' END AS status,
            if(status = 'differs', concat_ws(',', {_CHANGED_COLUMNS}), NULL) AS changed,
            gpa AS current_gpa, student_academics_gpa AS published_gpa
        FROM report FULL JOIN student_academics ON report.student_id = student_academics_id)
    WHERE changed IS DISTINCT FROM ''""",
)

EXCLUDED_STUDENTS = select(
    REPORT_CTES,
    """SELECT student_id,
        CASE WHEN count(d.department_id) = 0 THEN 'no_department'
             WHEN count(m.subject_id) = 0 THEN 'no_marks'
             WHEN count(j.subject_id) = 0 THEN 'no_subject' ELSE 'no_band' END AS reason,
        count(m.subject_id) AS mark_count
    FROM students s ANTI JOIN report USING (student_id) LEFT JOIN marks m USING (student_id)
        LEFT JOIN departments d ON d.department_id = s.department_id
        LEFT JOIN subjects j ON j.subject_id = m.subject_id
    GROUP BY student_id""",
)

TRANSCRIPTS = select(
    REPORT_CTES,
    """graded AS (FROM marks LEFT JOIN grade_bands ON score BETWEEN min_pct AND max_pct)""",
    """SELECT student_id, department, report.gpa,
        list(struct_pack(subject_id, subject_name, score, grade_id, grade_code, grade_label,
                         points := graded.gpa) ORDER BY subject_id, grade_id) AS entries
    FROM report JOIN graded USING (student_id) JOIN subjects USING (subject_id)
    GROUP BY ALL""",
)

REPORT_FROM_TEXT = select(
    VALIDATED_TEXT_ROSTER_CTES,
    PARSED_BANDS_CTES,
    EMPTY_TABLES_CTES,
    STRICT,
    NORMALISED_CTES,
    FRESH_REPORT_CTES,
    "FROM publishable",
)

REBUILT_REPORT = select(
    VALIDATED_ROSTER_CTES,
    PARSED_BANDS_CTES,
    EMPTY_TABLES_CTES,
    QUARANTINE,
    NORMALISED_CTES,
    FRESH_REPORT_CTES,
    "FROM publishable",
)
