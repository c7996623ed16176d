"""Naive Bayes classifier that predicts a roster row's department from its subject names.

The model is a sparse table of non-zero counts. With smoothing, a department's score is a base term,
which depends only on the row's number of in-vocabulary names, plus a gain for each name observed
with that department. Each row is therefore joined only to departments that co-occur with its names.
"""

from pyspark.sql import DataFrame

from rollbook.functions.text import comma_join, normalise_name, trim_to_null
from rollbook.operators.frames import extend, aggregate_by
from rollbook.operators.ordering import number_rows
from rollbook.operators.skew import (
    lookup_join,
    get_shuffle_partitions,
    repartition_if_small,
)
from rollbook.plans.normalise import DEPARTMENT_DIMENSION
from rollbook.scratch import materialize
from rollbook.session import run_in_parallel
from rollbook.tables import POSITION_KEY, SUBJECT_FIELDS

NUM_FOLDS = 5
_SMOOTHING = "0.01D"
_EXPLODE_FOLDS = f"explode(sequence(0, {NUM_FOLDS - 1}))"


def _build_examples(roster: DataFrame, departments: DataFrame) -> DataFrame:
    """Return rows that have at least one subject, with their label, fold and sorted ``names``."""
    trimmed = repartition_if_small(roster, POSITION_KEY).selectExpr(
        *POSITION_KEY,
        *(
            f"{trim_to_null(field)} AS {field}"
            for field in ("department", *SUBJECT_FIELDS)
        ),
    )
    normalised = trimmed.selectExpr(
        *POSITION_KEY,
        f"{normalise_name('department')} AS department_key",
        f"sort_array(array({comma_join(map(normalise_name, SUBJECT_FIELDS))}), false) AS names",
    )
    labelled = DEPARTMENT_DIMENSION.with_ids(
        normalised, DEPARTMENT_DIMENSION.stored_members(departments)
    )
    examples = materialize(labelled.drop("department_key")).filter(
        "names[0] IS NOT NULL"
    )
    numbered_files = number_rows(
        examples.selectExpr("file_id").distinct(), "number", ["file_id"]
    )
    folds = numbered_files.selectExpr(
        "file_id", f"int(pmod(number, {NUM_FOLDS})) AS fold"
    )
    return lookup_join(examples, folds, ["file_id"])


def _compute_training_counts(examples: DataFrame) -> DataFrame:
    """For each fold, count the (name, department) occurrences in the other folds as ``seen``.

    Empty slots are counted under a null name, so a department's total is proportional to its row count.
    """
    slots = extend(examples.filter("department_id IS NOT NULL"), name="explode(names)")
    out_of_fold_exprs = comma_join(
        f"count_if(fold != {fold})" for fold in range(NUM_FOLDS)
    )
    counts = aggregate_by(
        slots, ["name", "department_id"], outside=f"array({out_of_fold_exprs})"
    )
    counts = counts.selectExpr(
        "name", "department_id", "posexplode(outside) AS (fold, seen)"
    )
    return counts.filter("seen > 0")


def _compute_class_priors(counts: DataFrame, departments: DataFrame) -> DataFrame:
    """Compute the log ``prior`` and the log likelihood of an ``unseen`` name per fold and department.

    A model predicts only departments in its training data, with the lowest department id as a fallback.
    """
    min_department = aggregate_by(
        departments, [], department_id="min(department_id)"
    ).dropna()
    fallback = extend(min_department, fold=_EXPLODE_FOLDS, seen=_SMOOTHING)
    class_totals = aggregate_by(
        counts.unionByName(fallback, allowMissingColumns=True),
        ["fold", "department_id"],
        prior="ln(sum(seen))",
        named="sum(if(name IS NULL, 0, seen))",
    )
    vocab_sizes = aggregate_by(counts, ["fold"], vocabulary="count(DISTINCT name)")
    unseen_expr = f"-ln(named / {_SMOOTHING} + greatest(vocabulary, 1))"
    return extend(class_totals.join(vocab_sizes, "fold", "left"), unseen=unseen_expr)


def _predict_subject_sets(
    subject_sets: DataFrame, counts: DataFrame, priors: DataFrame
) -> DataFrame:
    """Return ``predicted_id`` and ``confidence`` for each distinct set of subject names in a fold."""
    gain_expr = (
        f"struct(department_id, log1p(seen / {_SMOOTHING}) AS gain, prior, unseen)"
    )
    name_gains = lookup_join(
        counts.filter("name IS NOT NULL"), priors, ["fold", "department_id"]
    )
    name_gains = materialize(
        aggregate_by(name_gains, ["fold", "name"], gains=f"collect_list({gain_expr})")
    )
    names = subject_sets.selectExpr("set_id", "fold", "explode(names) AS name")
    names = lookup_join(names, name_gains, ["fold", "name"], "inner")
    names = names.repartition(get_shuffle_partitions(subject_sets), "set_id")
    names = extend(names, known="count(*) OVER (PARTITION BY set_id)")
    scores = aggregate_by(
        names.selectExpr("set_id", "known", "inline(gains)"),
        ["set_id", "known", "department_id"],
        base="max(prior + known * unseen)",
        gain="sum(gain)",
    )
    # Round scores so that ties, which go to the lower id, don't depend on floating-point summation order.
    best_candidates = aggregate_by(
        scores,
        ["set_id", "known"],
        best="min(struct(-round(base + gain, 9) AS cost, department_id))",
        odds="sum(exp(base) * expm1(gain))",
    )
    expanded_priors = extend(
        priors, known=f"explode(sequence(0L, {len(SUBJECT_FIELDS)}))"
    )
    baselines = aggregate_by(
        extend(expanded_priors, base="prior + known * unseen"),
        ["fold", "known"],
        best_base="min(struct(-round(base, 9) AS cost, department_id))",
        base_odds="sum(exp(base))",
    )
    scored = subject_sets.join(best_candidates, "set_id", "left").fillna(
        {"known": 0, "odds": 0}
    )
    scored = lookup_join(scored, materialize(baselines), ["fold", "known"])
    return extend(scored, winner="least(best, best_base)").selectExpr(
        "fold",
        "names",
        "winner.department_id AS predicted_id",
        "least(coalesce(exp(-winner.cost) / (odds + base_odds), 0), 1) AS confidence",
    )


def predict_departments(roster: DataFrame, departments: DataFrame) -> DataFrame:
    """Return the stored department, if any, and the predicted one for each row that has a subject.

    Predictions are out-of-fold: whole files are assigned to folds, and each row is scored by the
    model trained on the other folds. ``confidence`` is the posterior probability of the prediction.
    """
    examples = _build_examples(roster, departments)
    distinct_sets = examples.select("fold", "names").distinct()
    counts, subject_sets = run_in_parallel(
        roster.sparkSession,
        lambda: materialize(_compute_training_counts(examples)),
        lambda: materialize(
            extend(distinct_sets, set_id="monotonically_increasing_id()")
        ),
    )
    priors = materialize(_compute_class_priors(counts, departments))
    predictions = materialize(_predict_subject_sets(subject_sets, counts, priors))
    return lookup_join(examples, predictions, ["fold", "names"]).selectExpr(
        *POSITION_KEY,
        "department_id",
        "fold",
        "predicted_id",
        "round(confidence, 9) AS confidence",
    )
