"""Summary statistics, ranks and what-if analysis of student GPAs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.numbers import to_scaled_integer, rounded_mean
from rollbook.functions.text import comma_join
from rollbook.operators.frames import extend, alias_expressions, aggregate_by
from rollbook.operators.groups import KeyGroups
from rollbook.operators.histograms import build_histogram, value_at_rank
from rollbook.operators.skew import lookup_join
from rollbook.plans.report import (
    GPA_EXPR,
    POINT_AGGREGATES,
    NormalisedTables,
    build_gpa_report,
    join_grade_bands,
    filter_known_subjects,
    with_department_name,
)
from rollbook.scratch import materialize

PERCENTILES = (10, 25, 50, 75, 90)
_COHORT_KEYS = ["department", "cohort"]


def _compute_student_gpas(normalised: NormalisedTables) -> DataFrame:
    report = build_gpa_report(normalised).filter("gpa IS NOT NULL")
    return report.selectExpr(
        "student_id", "department", "year(joining_date) AS cohort", "gpa"
    )


def summarise_gpas(normalised: NormalisedTables) -> DataFrame:
    """Roll up GPA statistics by department and cohort, by department, and overall."""
    cohort_stats = aggregate_by(
        _compute_student_gpas(normalised),
        _COHORT_KEYS,
        students="count(*)",
        hundredths=f"sum({to_scaled_integer('gpa', 2)})",
        lowest="min(gpa)",
        highest="max(gpa)",
        weak="count_if(gpa < 2)",
    )
    rollup_exprs = alias_expressions(
        level="CASE grouping_id() WHEN 0 THEN 'cohort' WHEN 1 THEN 'department' ELSE 'all' END",
        student_count="sum(students)",
        mean_gpa=rounded_mean(
            "sum(hundredths)", "sum(students)", 2, precision=4, scale=2
        ),
        min_gpa="min(lowest)",
        max_gpa="max(highest)",
        below_two="sum(weak)",
    )
    summary = cohort_stats.rollup(*_COHORT_KEYS).agg(*map(F.expr, rollup_exprs))
    return summary.selectExpr("level", "* EXCEPT (level)")


def compute_gpa_ranks(normalised: NormalisedTables) -> DataFrame:
    """Rank students within their department cohort and overall, using histograms to avoid a full sort."""
    gpas = materialize(_compute_student_gpas(normalised))
    class_ranks = build_histogram(gpas, _COHORT_KEYS, "gpa").selectExpr(
        "struct(department, cohort) AS class",
        "gpa",
        "total AS class_size",
        "above + 1 AS class_rank",
    )
    overall_ranks = build_histogram(gpas, [], "gpa").selectExpr(
        "gpa", "above + 1 AS overall_rank"
    )
    ranks = materialize(class_ranks.join(overall_ranks, "gpa"))
    students = gpas.selectExpr("*", "struct(department, cohort) AS class")
    return lookup_join(students, ranks, ["class", "gpa"]).selectExpr(
        *gpas.columns, "class_size", "class_rank", "overall_rank"
    )


def compute_gpa_percentiles(
    normalised: NormalisedTables, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Compute each department's GPA percentiles using the nearest-rank method.

    GPAs have two decimal places, so an exact histogram is as compact as a quantile sketch.
    """
    histogram = build_histogram(
        _compute_student_gpas(normalised), ["department"], "gpa"
    )
    return aggregate_by(
        extend(histogram, pct=f"explode(array({comma_join(map(str, percentiles))}))"),
        ["department", "pct"],
        student_count="max(total)",
        gpa=value_at_rank("gpa", "greatest((pct * total + 99) DIV 100, 1)"),
    )


def _union_with_stored_scale(scales: DataFrame, stored_bands: DataFrame) -> DataFrame:
    """Union the bands of the candidate scales with the stored bands, which get a null ``file_id``.

    Each candidate scale also gets a catch-all band with null points, so that a student whose
    scores match none of its bands still has a row for that scale.
    """
    columns = ("min_pct", "max_pct", "gpa")
    catch_all_bands = scales.selectExpr(
        "file_id", f"{-(2**31)}", f"{2**31 - 1}", "NULL"
    ).distinct()
    candidate_bands = scales.selectExpr("file_id", *columns).union(catch_all_bands)
    return materialize(candidate_bands.union(stored_bands.selectExpr("NULL", *columns)))


def compute_regrade_impact(
    normalised: NormalisedTables, scales: DataFrame
) -> DataFrame:
    """Compute, per scale and department, how GPAs would change if the scale replaced the stored bands.

    Marks are shuffled once, before the join fans them out by the number of scales.
    """
    bands = _union_with_stored_scale(scales, normalised.grade_bands)

    def compute_gpa_per_scale(marks: DataFrame) -> DataFrame:
        totals = aggregate_by(
            join_grade_bands(marks, bands),
            ["student_id", "file_id"],
            **POINT_AGGREGATES,
        )
        return totals.selectExpr(
            "student_id", "file_id", f"{to_scaled_integer(GPA_EXPR, 2)} AS hundredths"
        )

    students = with_department_name(normalised.students, normalised.departments)
    gpas = (
        KeyGroups.of(
            filter_known_subjects(normalised.marks, normalised.subjects), "student_id"
        )
        .transform(compute_gpa_per_scale)
        .with_totals(today="max(if(file_id IS NULL, hundredths, NULL))")
        .rows()
        .filter("file_id IS NOT NULL AND today IS NOT NULL")
        .join(students.selectExpr("student_id", "department"), "student_id")
    )
    return aggregate_by(
        extend(gpas, change="hundredths - today"),
        ["file_id", "department"],
        student_count="count(*)",
        raised="count_if(change > 0)",
        lowered="count_if(change < 0)",
        unchanged="count_if(change = 0)",
        lost="count_if(change IS NULL)",
        mean_change=rounded_mean(
            "sum(change)", "count(change)", 2, precision=7, scale=4
        ),
    )
