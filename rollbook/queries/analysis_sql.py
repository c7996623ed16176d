"""DuckDB reference queries for the exact results of :mod:`rollbook.queries.analysis`."""

from rollbook.queries.shared_sql import (
    PARSED_BANDS_CTES,
    REPORT_CTES,
    exact_mean,
    select,
)

_GPAS_CTE = f"""{REPORT_CTES}, gpas AS (
    SELECT student_id, department, year(joining_date)::INTEGER AS cohort, gpa
    FROM report WHERE gpa IS NOT NULL)"""
_VALID_MARKS_CTE = "valid AS (FROM marks WHERE score BETWEEN 0 AND 100)"

SCORE_COVERAGE = """
    SELECT score, count(grade_id) AS band_count,
           CASE band_count WHEN 0 THEN 'gap' WHEN 1 THEN 'ok' ELSE 'overlap' END AS status,
           mark_count, student_count
    FROM (SELECT score, count(student_id) AS mark_count, count(DISTINCT student_id) AS student_count
          FROM (FROM marks UNION ALL BY NAME SELECT range::INTEGER AS score FROM range(101))
          WHERE score IS NOT NULL GROUP BY score)
        LEFT JOIN grade_bands ON score BETWEEN min_pct AND max_pct
    GROUP BY score, mark_count, student_count"""

REGRADE_IMPACT = select(
    _GPAS_CTE,
    PARSED_BANDS_CTES,
    """scales AS (
        FROM sound_bands
        QUALIFY row_number() OVER (PARTITION BY file_id, grade_id ORDER BY line_no) = 1)""",
    f"""regraded AS (
        SELECT file_id, student_id, {exact_mean("gpa", 4, 2)} AS new_gpa
        FROM marks SEMI JOIN subjects USING (subject_id)
            JOIN scales ON score BETWEEN min_pct AND max_pct
        GROUP BY ALL)""",
    f"""SELECT file_id, department, count(*) AS student_count,
        count(*) FILTER (new_gpa > gpa) AS raised, count(*) FILTER (new_gpa < gpa) AS lowered,
        count(*) FILTER (new_gpa = gpa) AS unchanged, count(*) FILTER (new_gpa IS NULL) AS lost,
        {exact_mean("new_gpa - gpa", 7, 4)} AS mean_change
    FROM (SELECT *, unnest((SELECT list(DISTINCT file_id) FROM scales)) AS file_id FROM gpas)
        LEFT JOIN regraded USING (file_id, student_id)
    GROUP BY ALL""",
)

GPA_SUMMARY = select(
    _GPAS_CTE,
    f"""SELECT ['cohort', 'department', NULL, 'all'][grouping(department, cohort) + 1] AS level,
        department, cohort, count(*) AS student_count, {exact_mean("gpa", 4, 2)} AS mean_gpa,
        min(gpa) AS min_gpa, max(gpa) AS max_gpa, count(*) FILTER (gpa < 2) AS below_two
    FROM gpas GROUP BY ROLLUP (department, cohort) HAVING count(*) > 0""",
)

GPA_RANKS = select(
    _GPAS_CTE,
    """SELECT *, count(*) OVER (PARTITION BY department, cohort) AS class_size,
        rank() OVER (PARTITION BY department, cohort ORDER BY gpa DESC) AS class_rank,
        rank() OVER (ORDER BY gpa DESC) AS overall_rank
    FROM gpas""",
)

GPA_PERCENTILES = select(
    _GPAS_CTE,
    """SELECT department, pct, len(sorted) AS student_count,
        sorted[ceil(pct * len(sorted) / 100)::BIGINT] AS gpa
    FROM (SELECT department, list(gpa ORDER BY gpa) AS sorted, unnest([10, 25, 50, 75, 90]) AS pct
          FROM gpas GROUP BY department)""",
)

GRADE_DISTRIBUTION = """
    SELECT subject_id, subject_name, grade_id, grade_code, count(*) AS mark_count,
           count(*) / any_value(all_marks) AS share
    FROM (SELECT *, count(*) OVER (PARTITION BY subject_id) AS all_marks FROM marks)
        JOIN subjects USING (subject_id) LEFT JOIN grade_bands ON score BETWEEN min_pct AND max_pct
    GROUP BY ALL"""

SCORE_STATISTICS = """
    SELECT subject_id, count(valid) AS scored, count(student_id) - count(valid) AS unscored,
           min(valid) AS min_score, max(valid) AS max_score, avg(valid) AS mean_score,
           median(valid)::DOUBLE AS median_score, stddev_samp(valid) AS stddev_score
    FROM subjects LEFT JOIN (SELECT *, if(score BETWEEN 0 AND 100, score, NULL) AS valid FROM marks)
        USING (subject_id)
    GROUP BY subject_id"""

SUBJECT_CORRELATIONS = select(
    _VALID_MARKS_CTE,
    "known AS (FROM valid SEMI JOIN subjects USING (subject_id))",
    """SELECT a.subject_id AS subject_a, b.subject_id AS subject_b, count(*) AS student_count,
        if(min(a.score) < max(a.score) AND min(b.score) < max(b.score),
           round(corr(a.score, b.score), 8), NULL) AS correlation
    FROM known a JOIN known b ON a.student_id = b.student_id AND a.subject_id < b.subject_id
    GROUP BY 1, 2 HAVING count(*) >= 3""",
)

OUTLIER_MARKS = select(
    _VALID_MARKS_CTE,
    """SELECT *, count(*) OVER others AS other_count, avg(score) OVER others AS others_mean
    FROM valid
    WINDOW others AS (PARTITION BY student_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
    QUALIFY other_count >= 2 AND abs(score - others_mean) >= 35""",
)
