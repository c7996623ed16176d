"""Additive score model: global mean + student effect (ability) + subject effect (easiness)."""

from pyspark.sql import DataFrame

from rollbook.functions.text import comma_join
from rollbook.operators.frames import extend, aggregate_by, union_all
from rollbook.operators.groups import KeyGroups
from rollbook.operators.linear import solve_linear_system
from rollbook.operators.pairs import generate_small_group_pairs, split_by_group_size
from rollbook.operators.skew import lookup_join
from rollbook.plans.report import filter_known_subjects
from rollbook.scratch import materialize
from rollbook.session import run_in_parallel
from rollbook.tables import IS_VALID_SCORE, MARKS, MAX_SCORE, MIN_SCORE

NUM_FOLDS = 5

# The effect each fitting pass estimates, and its prior weight as a pseudo-count of average marks.
_PASSES = (("student_id", 0.5), ("subject_id", 2.0), ("student_id", 0.5))


def _build_reduced_equations(marks_df: DataFrame) -> DataFrame:
    """Build the normal equations over subjects, with the student effects eliminated."""
    student_aggs = {"damping": "1 / (count(*) + 1)", "total": "sum(excess)"}
    pairs_df = generate_small_group_pairs(
        marks_df, "student_id", ["subject_id", "excess"], **student_aggs
    )
    upper_triangle_df = aggregate_by(
        extend(pairs_df, low="a.subject_id", high="b.subject_id"),
        ["low", "high"],
        weight="sum(if(low = high, 1, 0) - damping)",
        target="sum(if(low = high, a.excess - total * damping, 0))",
    )
    symmetric_expr = "stack(2, string(low), string(high), false, string(high), string(low), low = high)"
    entries_df = upper_triangle_df.selectExpr(
        f"{symmetric_expr} AS (unknown, other, is_copy)", "weight", "target"
    )
    return entries_df.filter("NOT is_copy").drop("is_copy")


def _build_full_equations(marks_df: DataFrame) -> DataFrame:
    """Build the normal equations with both student and subject effects as unknowns."""
    labelled_df = marks_df.selectExpr(
        "string(subject_id) AS e", "'student ' || student_id AS a", "excess"
    )
    return labelled_df.selectExpr(
        """stack(4, e, e, 1D, excess, a, a, 1D, excess, e, a, 1D, 0D, a, e, 1D, 0D)
           AS (unknown, other, weight, target)"""
    )


def adjusted_subject_means(marks_df: DataFrame, subjects_df: DataFrame) -> DataFrame:
    """Return each subject's raw and ability-adjusted mean score; lower means harder.

    Student and subject effects are fitted by ridge regression. Given the subject effects, each
    student effect has a closed form, so one pass over the marks reduces the system to subjects
    only. Students with very many marks would make it dense, so they remain as unknowns instead.
    """
    valid_df = filter_known_subjects(marks_df.filter(IS_VALID_SCORE), subjects_df)
    global_mean, (small_groups_df, large_groups_df) = run_in_parallel(
        marks_df.sparkSession,
        lambda: valid_df.selectExpr("coalesce(avg(score), 0D)").first()[0],
        lambda: split_by_group_size(valid_df, "student_id"),
    )
    centered_score = f"score - {global_mean!r}D"
    equation_dfs = [
        _build_reduced_equations(extend(small_groups_df, excess=centered_score))
    ]
    if large_groups_df is not None:
        equation_dfs.append(
            _build_full_equations(extend(large_groups_df, excess=centered_score))
        )
    matrix_df = aggregate_by(
        union_all(equation_dfs),
        ["unknown", "other"],
        weight="sum(weight) + if(unknown = other, 1, 0)",
        target="sum(target)",
    )
    raw_means_df = aggregate_by(
        valid_df, ["subject_id"], mark_count="count(*)", raw_mean="avg(score)"
    )
    effects_df = extend(raw_means_df, unknown="string(subject_id)").join(
        solve_linear_system(matrix_df), "unknown"
    )
    return effects_df.selectExpr(
        *raw_means_df.columns, f"{global_mean!r}D + solution AS adjusted_mean"
    )


def _compute_training_means(training_df: DataFrame) -> list[float]:
    """Return the mean score with each fold held out, followed by the mean over all folds."""
    midpoint = (MIN_SCORE + MAX_SCORE) / 2
    mean_exprs = (
        f"coalesce(avg(if(fold = {fold}, NULL, score)), {midpoint}D)"
        for fold in range(NUM_FOLDS + 1)
    )
    return list(training_df.selectExpr(*mean_exprs).first())


def predicted_marks(marks_df: DataFrame) -> DataFrame:
    """Return every mark with a predicted score. Valid scores get out-of-fold predictions.

    Each student's valid marks are assigned to folds round-robin, starting from a hash of the id.
    The cross-validation models and the full model, which predicts the missing scores, are fitted
    together: every effect is an array with one element per model.
    """
    student_groups = KeyGroups.of(marks_df.filter(IS_VALID_SCORE), "student_id")
    fold_expr = f"int(pmod(hash(student_id) + place, {NUM_FOLDS})) AS fold"
    training_df = student_groups.with_row_number("place", ["subject_id"]).rows()
    training_df = materialize(training_df.selectExpr(*MARKS.columns, fold_expr))
    means = _compute_training_means(training_df)

    effects: dict[str, DataFrame] = {}
    for key, prior_weight in _PASSES:
        other_keys = [other_key for other_key in effects if other_key != key]
        df = training_df
        for other_key in other_keys:
            df = lookup_join(df, effects[other_key], [other_key])
        estimates = []
        for model_index, mean in enumerate(means):
            residual = " - ".join(
                [f"score - {mean!r}D", *(f"by_{k}[{model_index}]" for k in other_keys)]
            )
            is_training = f"fold != {model_index}"
            estimates.append(
                f"sum(if({is_training}, {residual}, 0)) / (count_if({is_training}) + {prior_weight}D)"
            )
        fitted_df = aggregate_by(
            df, [key], **{f"by_{key}": f"array({comma_join(estimates)})"}
        )
        effects[key] = materialize(fitted_df)

    missing_df = marks_df.filter(f"({IS_VALID_SCORE}) IS NOT TRUE")
    df = training_df.unionByName(missing_df, allowMissingColumns=True)
    for key, effect_df in effects.items():
        df = lookup_join(df, effect_df, [key])
    model_index = f"coalesce(fold, {NUM_FOLDS})"
    intercept = f"array({comma_join(f'{mean!r}D' for mean in means)})[{model_index}]"
    raw_prediction = " + ".join(
        [intercept, *(f"coalesce(by_{key}[{model_index}], 0)" for key in effects)]
    )
    clipped_prediction = (
        f"least(greatest({raw_prediction}, {MIN_SCORE}), {MAX_SCORE}) AS predicted"
    )
    return df.selectExpr(*MARKS.columns, "fold", clipped_prediction)
