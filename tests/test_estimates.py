"""Check queries with no SQL equivalent against brute-force results or accuracy thresholds."""

import random
from collections import Counter
from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from rollbook.functions.text import WHITESPACE
from rollbook.operators import pairs
from rollbook.plans import ability, deliveries, identity
from rollbook.plans.department_model import predict_departments
from rollbook.plans.segments import assign_performance_segments
from rollbook.queries import analysis, intake
from rollbook.tables import DEPARTMENTS, MARKS, STUDENTS
from tests.brute_force import (
    levenshtein_distance,
    fold,
    find_connected_components,
    is_within_one_typo,
)
from tests.compare import rows
from tests.samples import make_roster_row, make_roster_df, make_student, make_table_df


def to_pandas(df):
    return df.toArrow().to_pandas()


def trim_to_null(series):
    return series.str.strip(WHITESPACE).replace("", None)


def test_weekly_estimates_are_within_five_percent(spark, data):
    roster = pd.read_parquet(
        data / "sf0.1/roster.parquet", columns=["exported_at", "student_id"]
    )
    ids = (
        trim_to_null(roster.student_id).str.extract(r"^([+-]?[0-9]+)")[0].astype(float)
    )
    ids = ids.where((ids != 0) & ids.between(-(2**31), 2**31 - 1))
    weeks = roster.exported_at.dt.to_period("W").dt.start_time.dt.date
    actual = rows(intake.approx_distinct_students(spark, data / "sf0.1"))
    assert [row[:2] for row in actual] == sorted(Counter(weeks).items())
    for week, _, weekly_count, cumulative_count in actual:
        assert weekly_count == pytest.approx(ids[weeks == week].nunique(), rel=0.05)
        assert cumulative_count == pytest.approx(ids[weeks <= week].nunique(), rel=0.05)


def test_finds_all_frequent_values(spark, data):
    roster = pd.read_parquet(
        data / "sf0.1/roster.parquet", columns=list(deliveries.KEY_FIELDS)
    )
    counts = Counter(
        (c, value)
        for c in roster
        for value in trim_to_null(roster[c]).dropna().str.lower()
    )
    actual = {
        row[:2]: row[2]
        for row in rows(intake.approx_frequent_values(spark, data / "sf0.1"))
    }
    assert {
        key for key, count in counts.items() if count >= 0.004 * len(roster)
    } <= actual.keys()
    for key, estimate in actual.items():
        assert counts[key] >= 0.002 * len(roster)
        assert estimate == pytest.approx(counts[key], abs=0.0005 * len(roster))


def test_department_typos_match_brute_force(spark, data):
    roster = pd.read_parquet(data / "sf0.01/roster.parquet").sort_values(
        ["file_id", "line_no"]
    )
    departments = pd.read_parquet(data / "sf0.01/departments.parquet").values
    names = trim_to_null(roster.department).dropna()
    expected = []
    for key, spellings in names[names.str.len() <= 100].groupby(names.map(fold)):
        new_name = spellings.iloc[0]
        distance, *nearest = min(
            (levenshtein_distance(new_name.lower(), n.lower()), i, n)
            for i, n in departments
        )
        if distance <= 2 and key not in {fold(name) for _, name in departments}:
            expected.append((new_name, len(spellings), *nearest, distance))
    assert expected
    assert rows(intake.misspelt_departments(spark, data / "sf0.01")) == sorted(expected)


def test_duplicate_delivery_detection_ignores_row_order(spark):
    row_a = make_roster_row("1", ("A", None))
    row_b = make_roster_row("2")
    shifted_row = make_roster_row("1", (None, "A"))
    empty_mark_row = make_roster_row("1", ("A", ""))
    files = [
        [row_a, row_a, row_b],
        [row_b, row_a, row_a],
        [row_a, row_b, row_b],
        [row_a],
        [shifted_row],
        [empty_mark_row],
    ]
    roster = make_roster_df(
        spark, *(row | {"file_id": n} for n, f in enumerate(files) for row in f)
    )
    actual = rows(deliveries.repeated_deliveries(roster), "file_id", "original_file_id")
    assert [original_id for _, original_id in actual] == [0, 0, 2, 3, 4, 5]


def compute_ridge_means(marks):
    """Return adjusted subject means by solving the dense ridge regression problem."""
    design = pd.get_dummies(
        marks[["subject_id", "student_id"]].astype("category"), dtype=float
    )
    mean, design = marks.score.mean(), design.values
    normal_matrix = design.T @ design + np.eye(design.shape[1])
    effects = np.linalg.solve(normal_matrix, design.T @ (marks.score - mean))
    return list(mean + effects[: marks.subject_id.nunique()])


@pytest.mark.parametrize("small_group", [4, pairs.SMALL_GROUP_ROWS])
def test_subject_difficulty_matches_least_squares_solution(
    spark, data, monkeypatch, small_group
):
    monkeypatch.setattr(pairs, "SMALL_GROUP_ROWS", small_group)
    marks = pd.read_parquet(data / "sf0.001/marks.parquet")
    subject_ids = pd.read_parquet(data / "sf0.001/subjects.parquet").subject_id
    marks = marks[marks.score.between(0, 100) & marks.subject_id.isin(subject_ids)]
    actual = to_pandas(
        analysis.subject_difficulty(spark, data / "sf0.001")
    ).sort_values("subject_id")
    assert list(actual.adjusted_mean) == pytest.approx(
        compute_ridge_means(marks), abs=1e-7
    )
    assert list(actual.raw_mean) == pytest.approx(
        list(marks.groupby("subject_id").score.mean())
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_predicted_marks_outperform_mean_baseline(spark, data, scale):
    actual = to_pandas(analysis.predict_marks(spark, data / scale))
    labelled = actual[actual.score.between(0, 100)]
    assert len(actual) == len(pd.read_parquet(data / scale / "marks.parquet"))
    assert actual.predicted.between(0, 100).all() and actual.fold.count() == len(
        labelled
    )
    assert list(labelled.fold.value_counts(normalize=True)) == pytest.approx(
        [0.2] * 5, abs=0.01
    )
    assert (
        np.sqrt(((labelled.predicted - labelled.score) ** 2).mean())
        < 0.7 * labelled.score.std()
    )


def test_mark_predictions_have_no_target_leakage_within_fold(spark):
    rng = random.Random(1)
    marks = [
        (student_id, n, rng.randint(0, 100))
        for student_id in range(9)
        for n in range(7)
    ]
    baseline = rows(
        ability.predicted_marks(make_table_df(spark, MARKS, [*marks, (1, 9, 500)]))
    )
    perturbed_marks = [
        (*row[:2], {2: 0, None: -9}.get(row[3], row[2])) for row in baseline
    ]
    perturbed = rows(
        ability.predicted_marks(make_table_df(spark, MARKS, perturbed_marks))
    )
    for before, after in zip(baseline, perturbed, strict=True):
        assert before[3] == after[3]
        assert (before[4] == pytest.approx(after[4], abs=1e-9)) == (before[3] == 2)


@pytest.mark.parametrize("scale, accuracy", [("sf0.001", 0.8), ("sf0.01", 0.97)])
def test_department_predictions_are_accurate_with_folds_grouped_by_file(
    spark, data, scale, accuracy
):
    actual = to_pandas(analysis.predict_department(spark, data / scale))
    labelled = actual.dropna(subset="department_id")
    assert (labelled.predicted_id == labelled.department_id).mean() > accuracy
    assert actual.confidence.between(0, 1).all() and actual.predicted_id.notna().all()
    assert (
        actual.fold.nunique() == 5
        and (actual.groupby("file_id").fold.nunique() == 1).all()
    )


def test_predictions_match_dense_naive_bayes_despite_unused_departments(
    spark, both_routes
):
    rng = random.Random(3)
    names = [f"S{n}" for n in range(25)]
    cases = [
        (n % 5, rng.randint(1, 4), rng.choices(["S0"] * 9 + names, k=rng.randint(1, 5)))
        for n in range(60)
    ]
    roster_rows = (
        make_roster_row(
            "1",
            *((name, None) for name in subjects),
            file_id=file_id,
            department=f"D{label}",
        )
        for file_id, label, subjects in cases
    )
    departments = (
        spark.range(1, 30_000).selectExpr("id", "'d' || id").toDF(*DEPARTMENTS.columns)
    )
    actual = predict_departments(make_roster_df(spark, *roster_rows), departments)

    def compute_class_scores(file_id, subjects):
        counts = Counter(
            (n, d)
            for f, d, train_subjects in cases
            if f != file_id
            for n in train_subjects
        )
        vocabulary = {name for name, _ in counts}
        for label in range(1, 5):
            smoothed_total = sum(counts[name, label] + 0.01 for name in vocabulary)
            likelihoods = [
                (counts[name, label] + 0.01) / smoothed_total
                for name in subjects
                if name in vocabulary
            ]
            slot_count = 5 * sum(f != file_id and d == label for f, d, _ in cases)
            yield (slot_count + 0.01 * (label == 1)) * np.prod(likelihoods)

    for line_no, predicted, confidence in rows(
        actual, "line_no", "predicted_id", "confidence"
    ):
        class_scores = np.array([*compute_class_scores(*cases[line_no - 1][::2])])
        assert predicted == class_scores.argmax() + 1
        assert confidence == pytest.approx(class_scores.max() / class_scores.sum())


def test_department_predictions_have_no_label_leakage_within_file(spark):
    departments = make_table_df(
        spark, DEPARTMENTS, [(1, "Art"), (2, "Law"), (3, "LAW")]
    )
    roster = make_roster_df(
        spark,
        make_roster_row("1", ("Maps", None)),
        make_roster_row("2", (" ", "5")),
        make_roster_row("3", ("MAPS", None), department="law", file_id=2),
        make_roster_row("4", ("Unheard Of", None), department=None, file_id=2),
    )
    predictions = predict_departments(roster, departments)
    actual = rows(predictions, "line_no", "department_id", "predicted_id")
    assert actual == [(1, 1, 2), (3, 2, 1), (4, None, 1)]


def test_relabelling_a_fold_does_not_change_its_predictions(spark):
    departments = make_table_df(
        spark, DEPARTMENTS, [(1, "Art"), (2, "Law"), (3, "Music")]
    )
    train_rows = [
        make_roster_row("1", ("Maps", None)),
        make_roster_row("2", ("Torts", None), department="Law"),
    ]

    def predict_with_label(label):
        row = make_roster_row(
            "3", ("Maps", None), ("Harp", None), department=label, file_id=2
        )
        predictions = predict_departments(
            make_roster_df(spark, *train_rows, row), departments
        )
        return rows(predictions.where("file_id = 2"), "predicted_id", "confidence")

    assert predict_with_label("Music") == predict_with_label(None)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segments_have_low_inertia_and_assign_nearest_centroid(spark, data, scale):
    actual = to_pandas(analysis.student_segments(spark, data / scale))
    points = actual[["mean_score", "min_score", "max_score"]].values
    centroids = actual.groupby("segment")[
        ["centre_mean", "centre_min", "centre_max"]
    ].first()
    distances = ((points[:, None] - centroids.values) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.centre_mean.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) + 1 == actual.segment).all()
    means = actual.groupby("segment")[["mean_score", "min_score", "max_score"]].mean()
    assert centroids.values == pytest.approx(means.values, abs=1e-6)
    assert (
        distances.min(axis=1).sum() < 0.22 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_segment_count_is_limited_by_distinct_points(spark):
    students = make_table_df(spark, STUDENTS, map(make_student, range(1, 5)))
    scores_by_student = {1: (80, 90), 2: (10, 30), 3: (30, 10), 4: (50, 101), 5: (1, 2)}
    marks = [
        (student_id, n, score)
        for student_id, scores in scores_by_student.items()
        for n, score in enumerate(scores)
    ]
    segments = assign_performance_segments(students, make_table_df(spark, MARKS, marks))
    actual = rows(segments, "student_id", "segment", "centre_mean")
    assert actual == [(1, 2, 85), (2, 1, 20), (3, 1, 20)]


def test_identity_clusters_match_brute_force(spark, both_routes):
    rng = random.Random(2)
    emails = [None, " ", "desk@x", " DESK@x", *(f"{n}@x" for n in range(60))]
    names = [None, "", "ann", "Ann ", "ánn", "a", "nn", "annn", "n"]
    students = [
        (n, rng.choice(names), rng.choice(names), rng.choice(emails), 1, joining_date)
        for n, joining_date in enumerate(
            [None, date(2020, 1, 1), date(2020, 1, 2)] * 25
        )
    ]

    def get_match_keys(student):
        first_name, last_name, email = (
            (text or "").strip().lower() for text in student[1:4]
        )
        return {
            key for key in [(email,), (first_name, last_name, student[5])] if all(key)
        }

    edges = [
        (a[0], b[0])
        for a, b in combinations(students, 2)
        if get_match_keys(a) & get_match_keys(b)
    ]
    clusters = {n: n for n in range(len(students))} | find_connected_components(edges)
    sizes = Counter(clusters.values())
    actual = identity.build_identity_clusters(make_table_df(spark, STUDENTS, students))
    assert rows(actual) == [
        (n, cluster, sizes[cluster]) for n, cluster in clusters.items()
    ]


def make_student_row(student_id, name, local_part, day=2):
    email = local_part and f"{local_part}@school.example"
    joining_date = day and date(2024, 9, day)
    return (student_id, *name.split(), email, 1, joining_date)


def test_fuzzy_matching_handles_duplicate_names_and_ignores_missing_email(spark):
    students = [
        make_student_row(1, "Mirela Tovane", "zzzzzzzz"),
        make_student_row(2, "Mirela Tovnae", "qqqqqqqq"),
        make_student_row(3, "Mirela Tovane", "mirela.tovane1"),
        make_student_row(4, "Mirela Tovnae", "mirela.tovane77"),
        make_student_row(5, "Oskar Brindle", None),
        make_student_row(6, "Oskar Brindl", "oskar"),
    ]
    actual = identity.find_similar_students(make_table_df(spark, STUDENTS, students))
    assert rows(actual, "student_a", "student_b") == [(3, 4), (5, 6)]


def test_similar_students_match_brute_force(spark, both_routes):
    rng = random.Random(4)
    names = ["ann lee", "lee ann", "ann lea", "anne lee", "ann marsh", "ivo pell"]
    local_parts = [
        None,
        *["desk"] * 5,
        "desks",
        "ann",
        "ann1",
        "ann2",
        "nan",
        "ivo",
        "pell",
    ]
    days = [None, 2, 12, 21, 30]
    students = [
        make_student_row(n, *map(rng.choice, (names, local_parts, days)))
        for n in range(90)
    ]
    email_counts = Counter(row[3] for row in students)

    def get_match_fields(row):
        local_part = (
            row[3].split("@")[0] if row[3] and email_counts[row[3]] <= 10 else None
        )
        return " ".join(sorted(row[1:3])), local_part, row[5] and str(row[5])

    def score_pair(a, b):
        name_pair, email_pair, date_pair = zip(
            get_match_fields(a), get_match_fields(b), strict=True
        )
        blocking_rules = [
            (date_pair, name_pair),
            (name_pair, date_pair),
            ((a[1], b[1]), email_pair),
        ]
        is_candidate = any(
            all(s + t) and s[0] == s[1] and is_within_one_typo(*t)
            for s, t in blocking_rules
        )
        is_exact_match = (
            a[3] and a[3] == b[3] or a[5] and (*a[1:3], a[5]) == (*b[1:3], b[5])
        )
        field_scores = [
            (
                weight,
                max(
                    1
                    - levenshtein_distance(*pair)
                    / (3 if pair is date_pair else max(map(len, pair))),
                    0,
                ),
            )
            for weight, pair in (
                (0.4, name_pair),
                (0.35, email_pair),
                (0.25, date_pair),
            )
            if all(pair)
        ]
        weights, similarities = zip(*field_scores, strict=True)
        return round(np.average(similarities, weights=weights), 4) * (
            is_candidate and not is_exact_match
        )

    expected = {
        (a[0], b[0]): s
        for a, b in combinations(students, 2)
        if (s := score_pair(a, b)) >= 0.75
    }
    actual = identity.find_similar_students(make_table_df(spark, STUDENTS, students))
    assert len(expected) > 100
    assert {row[:2]: row[-1] for row in rows(actual)} == pytest.approx(
        expected, abs=1.1e-4
    )


def test_fuzzy_matching_finds_injected_typos_but_not_name_only_matches(
    spark, both_routes
):
    students = [
        make_student_row(1, "Mirela Tovane", "mirela.tovane1"),
        make_student_row(2, "Miréla Tovnae", "mirela.tovane77"),
        make_student_row(3, "Oskar Brindle", "oskar.b"),
        make_student_row(4, "Brindle Oskar", "oskar.brin"),
        make_student_row(5, "Yuna Pell", "yuna.pell", day=12),
        make_student_row(6, "Yuna Pell", "yuna.pell22", day=13),
        make_student_row(7, "Ivo Marsh", "ivo.marsh"),
        make_student_row(8, "Ivo Marshall", "ivo.marhs"),
        make_student_row(9, "Ivo Marsh", "IVO.MARSH"),
        (10, "Yuna", "Pell", "yp@elsewhere.test", 1, date(2017, 2, 1)),
        (11, None, None, None, None, None),
        *(
            make_student_row(20 + n, f"Kit {letter * 5}", "desk")
            for n, letter in enumerate("abcdefghijkl")
        ),
    ]
    actual = identity.find_similar_students(make_table_df(spark, STUDENTS, students))
    assert rows(actual, "student_a", "student_b") == [
        (1, 2),
        (3, 4),
        (5, 6),
        (7, 8),
        (8, 9),
    ]
