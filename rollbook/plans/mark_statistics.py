"""Mark statistics by score, subject and student."""

from pyspark.sql import DataFrame

from rollbook.operators.frames import extend, aggregate_by
from rollbook.operators.groups import KeyGroups
from rollbook.operators.histograms import build_histogram, value_at_rank
from rollbook.operators.pairs import find_cooccurring_pairs
from rollbook.plans.report import join_grade_bands, filter_known_subjects
from rollbook.tables import IS_VALID_SCORE, MAX_SCORE, MIN_SCORE


def _co_moment_expr(count: str, sum_x: str, sum_y: str, sum_xy: str) -> str:
    """Build n * sum(xy) - sum(x) * sum(y), using decimals to avoid overflow and catastrophic cancellation."""
    count, sum_x = (f"CAST({factor} AS DECIMAL(19))" for factor in (count, sum_x))
    return f"double({count} * {sum_xy} - {sum_x} * {sum_y})"


def compute_score_coverage(marks: DataFrame, bands: DataFrame) -> DataFrame:
    """For each score, count the bands that contain it and the marks and students that have it."""
    observed_scores = aggregate_by(
        marks.filter("score IS NOT NULL"),
        ["score"],
        marks="count(*)",
        students="count(DISTINCT student_id)",
    )
    score_range = marks.sparkSession.range(MIN_SCORE, MAX_SCORE + 1, numPartitions=1)
    scores = aggregate_by(
        observed_scores.union(score_range.selectExpr("int(id)", "0L", "0L")),
        ["score"],
        mark_count="sum(marks)",
        student_count="sum(students)",
    )
    coverage = aggregate_by(
        join_grade_bands(scores, bands, "left"),
        scores.columns,
        band_count="count(grade_id)",
    )
    status_expr = "CASE band_count WHEN 0 THEN 'gap' WHEN 1 THEN 'ok' ELSE 'overlap' END AS status"
    return coverage.selectExpr(
        "score", "band_count", status_expr, "mark_count", "student_count"
    )


def compute_grade_distribution(
    marks: DataFrame, subjects: DataFrame, bands: DataFrame
) -> DataFrame:
    """Count each subject's marks per band, pre-aggregating by score before the band join."""
    score_counts = aggregate_by(marks, ["subject_id", "score"], marks="count(*)")
    score_counts = extend(
        score_counts, all_marks="sum(marks) OVER (PARTITION BY subject_id)"
    )
    return aggregate_by(
        join_grade_bands(score_counts.join(subjects, "subject_id"), bands, "left"),
        ["subject_id", "subject_name", "grade_id", "grade_code"],
        mark_count="sum(marks)",
        share="sum(marks) / max(all_marks)",
    )


def compute_score_statistics(marks: DataFrame, subjects: DataFrame) -> DataFrame:
    """Compute the count, range, mean, exact median and standard deviation of valid scores per subject."""
    scores = marks.selectExpr(
        "subject_id", f"if({IS_VALID_SCORE}, score, NULL) AS score"
    )
    subject_stats = aggregate_by(
        build_histogram(scores, ["subject_id"], "score"),
        ["subject_id"],
        n="max(total)",
        all_marks="sum(frequency)",
        min_score="min(score)",
        max_score="max(score)",
        plain="sum(frequency * score)",
        squared="sum(frequency * score * score)",
        lower_middle=value_at_rank("score", "(total + 1) DIV 2"),
        upper_middle=value_at_rank("score", "total DIV 2 + 1"),
    )
    variance = f"try_divide({_co_moment_expr('n', 'plain', 'plain', 'squared')}, double(n) * (n - 1))"
    return subjects.join(subject_stats, "subject_id", "left").selectExpr(
        "subject_id",
        "coalesce(n, 0) AS scored",
        "coalesce(all_marks - n, 0) AS unscored",
        "min_score",
        "max_score",
        "try_divide(plain, n) AS mean_score",
        "(lower_middle + upper_middle) / 2 AS median_score",
        f"sqrt({variance}) AS stddev_score",
    )


def compute_subject_correlations(
    marks: DataFrame, subjects: DataFrame, min_students: int = 3
) -> DataFrame:
    """Compute the Pearson correlation for subject pairs with at least ``min_students`` students in common."""
    valid_marks = filter_known_subjects(marks.filter(IS_VALID_SCORE), subjects)
    pairs = find_cooccurring_pairs(
        valid_marks, "student_id", "subject_id", "score", min_students
    )
    sums = aggregate_by(
        pairs.selectExpr("a.*", "b.*").toDF("subject_a", "a", "subject_b", "b"),
        ["subject_a", "subject_b"],
        n="count(*)",
        a="sum(a)",
        b="sum(b)",
        aa="sum(a * a)",
        ab="sum(a * b)",
        bb="sum(b * b)",
    )
    denominator = f"sqrt({_co_moment_expr('n', 'a', 'a', 'aa')} * {_co_moment_expr('n', 'b', 'b', 'bb')})"
    return sums.filter(f"n >= {min_students}").selectExpr(
        "subject_a",
        "subject_b",
        "n AS student_count",
        f"round(try_divide({_co_moment_expr('n', 'a', 'b', 'ab')}, {denominator}), 8) AS correlation",
    )


def find_outlier_marks(
    marks: DataFrame, min_gap: int = 35, min_others: int = 2
) -> DataFrame:
    """Find valid marks that differ by at least ``min_gap`` from the mean of the student's other valid marks."""
    grouped = KeyGroups.of(marks.filter(IS_VALID_SCORE), "student_id")
    marks_with_totals = grouped.with_totals(
        all_marks="count(*)", all_points="sum(score)"
    ).rows()
    return (
        extend(
            marks_with_totals,
            other_count="all_marks - 1",
            other_points="all_points - score",
        )
        .filter(f"other_count >= {min_others}")
        .filter(f"abs(score * other_count - other_points) >= {min_gap} * other_count")
        .selectExpr(
            *marks.columns, "other_count", "other_points / other_count AS others_mean"
        )
    )
