import random
from collections import Counter
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from rollbook.operators import pairs
from rollbook.operators.bands import band_join
from rollbook.operators.components import connected_components
from rollbook.operators.dimensions import Dimension
from rollbook.operators.frames import extend, create_local_df, aggregate_by
from rollbook.operators.frequent import find_frequent_values
from rollbook.operators.groups import KeyGroups
from rollbook.operators.histograms import build_histogram, value_at_rank
from rollbook.operators.linear import solve_linear_system
from rollbook.operators.merge import filter_new_rows, plan_upsert, apply_upsert
from rollbook.operators.ordering import first_per_key, last_per_key, number_rows
from rollbook.operators.rules import Rules
from rollbook.operators.similarity import edit_distance_join, find_single_typo_pairs
from rollbook.operators.skew import lookup_join, tiled_join
from rollbook.operators.slots import pivot_slots, unpivot_slots
from rollbook.scratch import materialize
from tests.brute_force import (
    levenshtein_distance,
    find_connected_components,
    is_within_one_typo,
)
from tests.compare import rows


def make_skewed_df(spark, size=90):
    """Build a skewed DataFrame: a third of the keys are 0, a sixth are null, the rest are rare."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id DIV 5 END AS k"
    return spark.range(size, numPartitions=3).selectExpr(
        "id", key_expr, "nullif(id % 4, 0) AS part"
    )


def get_max_partition_fraction(df):
    partition_sizes = Counter(rows(df, "spark_partition_id()"))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, as_if_large, how):
    lookup_df = spark.range(0, 20, 2).selectExpr("int(id) AS k", "id * 10 AS v")
    facts_df = make_skewed_df(spark)
    assert rows(lookup_join(facts_df, lookup_df, ["k"], how)) == rows(
        facts_df.join(lookup_df, "k", how)
    )


def test_hot_keys_are_spread_across_partitions(spark, as_if_large, configured):
    facts_df = make_skewed_df(spark, 3000).repartition(16)
    lookup_df = spark.range(600).toDF("k")
    with configured({"spark.sql.shuffle.partitions": "16"}):
        assert get_max_partition_fraction(facts_df.join(lookup_df, "k", "left")) > 1 / 3
        assert (
            get_max_partition_fraction(lookup_join(facts_df, lookup_df, ["k"])) < 1 / 6
        )
        assert (
            get_max_partition_fraction(
                KeyGroups.of(facts_df, "k").with_totals(n="count(*)").rows()
            )
            < 1 / 6
        )


def test_filter_new_rows_avoids_shuffle_for_small_batch(spark, configured, capsys):
    stored_df = materialize(spark.range(0, 100_000, 2))
    batch_df = materialize(spark.range(5))
    with configured({"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        new_df = filter_new_rows(batch_df, stored_df, ["id"])
        new_df.explain()
        assert "hashpartitioning" not in capsys.readouterr().out
        assert rows(new_df) == [(1,), (3,)]


def test_frequent_value_counts_are_summed_across_partitions(spark):
    numbers_df = spark.range(200_000, numPartitions=4)
    value_exprs = {"a": "if(id % 100 = 0, -1, id)", "b": "if(id < 1500, 7L, NULL)"}
    [(*first, multi_partition_count), (*second, single_partition_count)] = rows(
        find_frequent_values(numbers_df, value_exprs, 0.005)
    )
    assert (first, second, single_partition_count) == (["a", -1], ["b", 7], 1500)
    assert multi_partition_count == pytest.approx(2000, abs=150)


def test_tiled_join_matches_plain_join_and_splits_hot_key(spark, as_if_large):
    left = make_skewed_df(spark)
    right = make_skewed_df(spark, 60).toDF("other_id", "k", "other_part")
    assert rows(tiled_join(left, right, ["k"])) == rows(left.join(right, "k"))
    assert get_max_partition_fraction(tiled_join(left, right, ["k"])) < 0.6


def test_key_groups_match_window_functions(spark, both_routes):
    facts_df = make_skewed_df(spark)
    labels_df = spark.range(3).selectExpr("id AS k", "id + 7 AS label")
    grouped = (
        KeyGroups.of(facts_df, "k")
        .with_lookup(labels_df)
        .with_totals("part", total="sum(id)")
        .with_row_number("number", ["id"])
        .with_shifted("previous", "id", ["id"], by=-1)
    )
    expected_df = extend(
        facts_df.join(labels_df, "k", "left"),
        total="sum(id) OVER (PARTITION BY k, part)",
        number="row_number() OVER (PARTITION BY k ORDER BY id)",
        previous="lag(id) OVER (PARTITION BY k ORDER BY id)",
    )
    assert rows(grouped.rows(), *expected_df.columns) == rows(expected_df)


def test_number_rows_follows_sort_order(spark, both_routes):
    numbered_df = number_rows(spark.range(50).selectExpr("-id AS x"), "n", ["x"])
    assert rows(numbered_df) == [(x, x + 50) for x in range(-49, 1)]


def test_first_and_last_per_key_return_whole_rows_including_nulls(spark):
    records = [(1, 2, "b"), (1, 1, None), (None, 3, "c")]
    df = create_local_df(spark, records, "k INT, at INT, v STRING")
    assert rows(first_per_key(df, ["k"], ["at"])) == [(None, 3, "c"), (1, 1, None)]
    assert rows(last_per_key(df, ["k"], ["at"])) == [(None, 3, "c"), (1, 2, "b")]


def test_rules_report_violations_in_order_and_treat_null_as_violation(spark):
    rules = Rules(even="x % 2 = 0") + Rules(small="x < 5")
    checked_df = rules.check(
        create_local_df(spark, [(None,), (2,), (6,), (7,)], "x INT")
    )
    assert rows(checked_df, "x", rules.first_broken(), rules.all_broken()) == [
        (None, "even", "even,small"),
        (2, None, ""),
        (6, "small", "small"),
        (7, "even", "even,small"),
    ]


def test_get_or_create_keeps_stored_ids_and_assigns_new_ids_in_order(
    spark, both_routes
):
    town_dim = Dimension("id", "name", key="key")
    stored_df = create_local_df(
        spark, [(9, "ÁRT"), (4, "Art"), (2, "Elm ")], "id BIGINT, name STRING"
    )
    names = ["Zed", "art", None, "ZED", "Elm", "Ash"]
    mentions_df = create_local_df(spark, enumerate(names), "at INT, seen STRING")
    members_df = town_dim.get_or_create(
        extend(mentions_df, key=town_dim.fold("seen")), "seen", ["at"], stored_df
    )
    assert rows(members_df, "id", "name", "is_new", "mentions") == [
        (4, "Art", False, 1),
        (10, "Zed", True, 2),
        (11, "Elm", True, 1),
        (12, "Ash", True, 1),
    ]


def test_resolve_finds_exact_first_mentions_using_hash_aggregate(spark, capsys):
    boundary_values = [
        None,
        -(2**63),
        -(2**31) - 1,
        -1,
        0,
        1,
        2**31 - 1,
        2**31,
        2**63 - 1,
    ]
    rng = random.Random(1)
    records = [
        (*position, rng.choice("abcdefghijABCDEFGHIJ"))
        for position in product(boundary_values, boundary_values)
    ]
    expected = {
        name.lower(): (page, line, name) for page, line, name in reversed(records)
    }
    counts = Counter(name.lower() for *_, name in records)
    rng.shuffle(records)
    town_dim = Dimension("id", "name", key="key")
    mentions_df = create_local_df(
        spark, records, "page BIGINT, line BIGINT, seen STRING"
    )
    mentions_df = extend(mentions_df, key=town_dim.fold("seen"))
    stored_df = create_local_df(spark, [], "id BIGINT, name STRING")
    members_df = town_dim.resolve(mentions_df, "seen", ["page", "line"], stored_df)
    assert rows(members_df, "key", "first_mention.*", "mentions") == [
        (key, *expected[key], counts[key]) for key in sorted(expected)
    ]
    members_df.explain()
    assert capsys.readouterr().out.rpartition("Aggregate(")[0].endswith("- Hash")


def test_get_or_create_supports_exact_matching(spark):
    town_dim = Dimension("id", "name", key="key", fold=str)
    stored_df = create_local_df(spark, [(1, "Art")], "id BIGINT, name STRING")
    mentions_df = create_local_df(spark, [(1, "ART"), (2, "Art")], "at INT, key STRING")
    members_df = town_dim.get_or_create(mentions_df, "key", ["at"], stored_df)
    assert rows(members_df, "id", "name") == [(1, "Art"), (2, "ART")]


def test_band_join_is_exact_outside_expected_range(spark):
    values = [None, -(2**31), -7, -1, 0, 5, 10, 11, 12, 500]
    ranges = [
        (0, 5),
        (5, 11),
        (-7, -2),
        (12, 2**31 - 1),
        (8, 3),
        (None, 4),
        (-(2**31), 0),
    ]
    joined_df = band_join(
        create_local_df(spark, zip(values), "v INT"),
        "v",
        create_local_df(spark, ranges, "low INT, high INT"),
        ("low", "high"),
        usual=(0, 10),
    )
    candidates = ((v, low, high) for v, (low, high) in product(values, ranges))
    assert rows(joined_df) == sorted(
        c for c in candidates if None not in c and c[1] <= c[0] <= c[2]
    )


def test_unpivot_and_pivot_slots_round_trip(spark):
    wide_df = create_local_df(
        spark, [(1, "x", None), (2, "y", "z")], "id INT, a1 STRING, a2 STRING"
    )
    long_df = unpivot_slots(wide_df, ["id"], (1, 2), a="a{}")
    assert rows(long_df) == [(1, 1, "x"), (1, 2, None), (2, 1, "y"), (2, 2, "z")]
    assert rows(pivot_slots(long_df, ["id"], (1, 2), a="a{}")) == rows(wide_df)


def test_upsert_uses_null_safe_comparison(spark):
    target_df = create_local_df(
        spark, [(1, None), (2, "a"), (3, None), (4, None)], "k INT, v STRING"
    )
    source_df = create_local_df(
        spark, [(1, None), (2, None), (3, "b"), (5, None)], "k INT, v STRING"
    )
    merged_df = apply_upsert(target_df, plan_upsert(target_df, source_df, ["k"]), ["k"])
    assert rows(merged_df, "k", "v", "action", "old.v AS old") == [
        (1, None, "unchanged", None),
        (2, None, "updated", "a"),
        (3, "b", "updated", None),
        (4, None, "kept", None),
        (5, None, "inserted", None),
    ]


def test_histogram_gives_exact_order_statistics(spark):
    histogram_df = build_histogram(
        create_local_df(spark, zip([5, None, 1, 5, 9]), "v INT"), [], "v"
    )
    ranked_df = aggregate_by(
        histogram_df, [], **{f"r{n}": value_at_rank("v", str(n)) for n in (1, 2, 3, 4)}
    )
    assert rows(ranked_df) == [(1, 5, 5, 9)]


def test_connected_components_handles_long_chains_and_star_graphs(spark, both_routes):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *pairwise(chain),
        *((200, leaf) for leaf in range(100, 130)),
        (51, 50),
        (50, 51),
    ]
    edges_df = create_local_df(
        spark, [*edges, (77, 77), (78, None)], "a BIGINT, b BIGINT"
    )
    assert dict(
        rows(connected_components(edges_df, "a", "b"))
    ) == find_connected_components(edges)


def words(seed, count):
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices("abé🌱", k=rng.randint(0, 7))) for _ in range(count)}
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_edit_distance_join_matches_brute_force(spark, max_edits):
    left, right = words(1, 80), words(2, 80)
    dfs = create_local_df(spark, zip(left), "l STRING"), create_local_df(
        spark, zip(right), "r STRING"
    )
    distances = ((a, b, levenshtein_distance(a, b)) for a, b in product(left, right))
    expected = [pair for pair in distances if pair[2] <= max_edits]
    assert rows(edit_distance_join(dfs[0], "l", dfs[1], "r", max_edits)) == expected


def test_single_typo_pairs_match_brute_force(spark):
    records = [(n, n % 2, word) for n, word in enumerate(words(3, 120))]
    expected = [
        (a[0], b[0])
        for a, b in combinations(records, 2)
        if a[1] == b[1] and is_within_one_typo(a[2], b[2])
    ]
    df = create_local_df(spark, records, "id INT, side INT, word STRING")
    assert rows(find_single_typo_pairs(df, "id", "word", ["side"])) == expected


def test_cooccurring_pairs_are_complete_without_exploding_large_group(
    spark, monkeypatch
):
    monkeypatch.setattr(pairs, "SMALL_GROUP_ROWS", 4)
    rng = random.Random(4)
    baskets = [rng.sample(range(14), size) for size in [2, 3, 4] * 6 + [6, 7, 8, 9]]
    baskets.append(list(range(500)))
    records = [
        (group, item, group + item)
        for group, items in enumerate(baskets)
        for item in items
    ]
    df = create_local_df(spark, records, "g INT, item INT, v INT")
    actual = pairs.find_cooccurring_pairs(df, "g", "item", "v", min_groups=3)
    actual = rows(actual, "a.item AS a", "b.item AS b", "a.v AS av", "b.v AS bv")

    all_pairs = [
        (a, b, group + a, group + b)
        for group, items in enumerate(baskets)
        for a, b in combinations(sorted(items), 2)
    ]
    support = Counter(pair[:2] for pair in all_pairs)
    expected = sorted(pair for pair in all_pairs if support[pair[:2]] >= 3)
    assert [pair for pair in actual if support[pair[:2]] >= 3] == expected
    assert len(actual) == len(set(actual)) < len(all_pairs) / 100


def test_solve_linear_system_matches_numpy(spark, both_routes):
    rng = np.random.default_rng(5)
    factor = rng.normal(size=(4, 4))
    target = rng.normal(size=4)
    matrix = factor @ factor.T + np.eye(4)
    entries = [(i, j, matrix[i, j], target[i]) for i, j in product(range(4), repeat=2)]
    df = create_local_df(
        spark, entries, "unknown INT, other INT, weight DOUBLE, target DOUBLE"
    )
    solution = [value for _, value in rows(solve_linear_system(df))]
    assert solution == pytest.approx(list(np.linalg.solve(matrix, target)), abs=1e-9)
