import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from rollbook.llm import chosen_path, jaccard_join, shingles
from rollbook.llm.chosen_path import ChosenPathSearch
from rollbook.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from rollbook.llm.shingles import (
    compute_minhash,
    count_pairwise_overlaps,
    build_shingle_sets,
)
from rollbook.llm.tiles import in_tiles
from tests.brute_force import find_connected_components
from tests.compare import rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    words,
)


def get_shingles(text):
    tokens = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
    return {
        tuple(tokens[n : n + 5]) or text or "" for n in range(max(len(tokens) - 4, 1))
    }


def brute_force_jaccard_join(records, threshold):
    records = sorted(records, key=lambda row: (row[0] is None, row[0]))
    shingle_sets = [get_shingles(text) for _, text in records]
    edges = [
        (m, n)
        for (m, a), (n, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b)) / (len(a) + len(b) - overlap) >= threshold
    ]
    roots = {n: n for n in range(len(records))} | find_connected_components(edges)
    cluster_sizes = Counter(roots.values())
    degrees = Counter(n for edge in edges for n in edge)
    return sort_rows(
        (records[n][0], records[root][0], cluster_sizes[root], degrees[n], n == root)
        for n, root in roots.items()
    )


def test_links_and_clusters_match_brute_force(spark, scattered):
    base_words = words(60, "base")
    passage = generate_text(40, "passage")
    tokens = words(300, "strip")
    texts = [
        *(
            " ".join([*base_words[:n], f"edit{n}", *base_words[n + 1 :]])
            for n in range(60)
        ),
        *[" ".join(base_words)] * 30,
        *(f"{passage} {generate_text(30, n)}" for n in range(40)),
        *(" ".join(tokens[start : start + 100]) for start in range(0, 200, 8)),
        *(" ".join(words(44, "edge")[:size]) for size in (44, 36, 35)),
        "Two words",
        "two, WORDS!",
        "two words more",
        "***",
        "***",
        "###",
        LONG_TEXT[:-100_000],
    ]
    records = [*EDGE_CASE_ROWS, *enumerate(texts), (None, "two words")]
    search = ChosenPathSearch(small_bucket=6, block_sets=16)
    result_df = find_near_duplicates(documents(spark, records), search)
    expected = brute_force_jaccard_join(records, 0.8)
    assert rows(result_df.drop("row_key")) == expected
    deduplicated_df = drop_near_duplicates(
        documents(spark, records), ChosenPathSearch(block_sets=16)
    )
    assert rows(deduplicated_df, "doc_id") == [row[:1] for row in expected if row[-1]]


@pytest.fixture
def tiled(monkeypatch):
    """Record the row count of each tile assignment: MinHash sketches first, then texts."""
    row_counts = []

    def assign_tiles_spy(*args, **kwargs):
        row_counts.append((tiles_df := in_tiles(*args, **kwargs)).count())
        return tiles_df

    for module in (chosen_path, jaccard_join):
        # NOTE: The patched name must match the helper's current name, in_tiles.
        monkeypatch.setattr(module, "in_tiles", assign_tiles_spy)
    return row_counts


def test_dense_cluster_links_are_counted_without_pairwise_comparison(spark, tiled):
    base_text = generate_text(200, "base")
    result_df = find_near_duplicates(
        documents(spark, [(n, f"{base_text} page{n}") for n in range(1500)])
    )
    assert (
        set(rows(result_df, "class_id", "n_links")) == {(0, 1499)} and sum(tiled) < 1500
    )


def test_long_edit_chain_compares_only_neighbours(spark, tiled, configured):
    num_docs = 2000
    tokens = [f"word{n}" for n in range(16_100)]
    texts = [" ".join(tokens[8 * n : 8 * n + 100]) for n in range(num_docs)]
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        result_df = find_near_duplicates(
            documents(spark, enumerate(texts)), ChosenPathSearch(block_sets=16)
        )
    expected = [(n, 0, 2 if 0 < n < num_docs - 1 else 1) for n in range(num_docs)]
    assert rows(result_df, "doc_id", "class_id", "n_links") == expected
    # The chain spans 125 blocks, so comparing all block pairs would exceed this bound.
    assert tiled[-1] < 25 * num_docs


@pytest.mark.parametrize("threshold, recall", [(0.8, 0.9), (0.5, 0.95)])
def test_pairs_at_threshold_meet_target_recall(spark, threshold, recall):
    sizes = (104, 4 + int(100 * threshold))
    texts = [
        " ".join(words(104, pair_id)[:size]) for pair_id in range(600) for size in sizes
    ]
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), ChosenPathSearch(threshold, recall)
    )
    matched_rows = rows(result_df.filter("n_links > 0"), "doc_id", "class_id")
    assert len(matched_rows) >= recall * len(texts)
    assert all(doc_id // 2 * 2 == class_id for doc_id, class_id in matched_rows)


def test_required_runs_increase_with_depth_and_recall():
    assert ChosenPathSearch(recall=0.9).runs_needed(3) < ChosenPathSearch().runs_needed(
        3
    )
    assert ChosenPathSearch().runs_needed(3) < ChosenPathSearch().runs_needed(12)
    assert ChosenPathSearch(threshold=1).runs_needed(12) == 1


def test_overlaps_are_exact_and_minhash_approximates_jaccard(monkeypatch):
    monkeypatch.setattr(shingles, "_CELLS_AT_ONCE", 500)
    texts = [
        " ".join(words(4000, 1)[start : start + 2000]) for start in range(0, 2000, 150)
    ]
    shingle_sets = build_shingle_sets(pa.array(texts), 5)
    reference_sets = [*map(get_shingles, texts)]
    overlaps = count_pairwise_overlaps(shingle_sets)
    for m, n in combinations(range(len(texts)), 2):
        assert (
            overlaps[m, n]
            == overlaps[n, m]
            == len(reference_sets[m] & reference_sets[n])
        )
        estimate = (
            compute_minhash(shingle_sets[m]) == compute_minhash(shingle_sets[n])
        ).mean()
        assert estimate == pytest.approx(
            overlaps[m, n] / len(reference_sets[m] | reference_sets[n]), abs=0.15
        )


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    text = generate_text(80, 1)
    docs_df = documents(
        spark, [(3, text), *[(2, f"{text} more")] * 2, (2, "other"), (None, text)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert rows(deduplicated_df, "doc_id", "text") == sorted(
        [(2, f"{text} more"), (2, "other")]
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicates(documents(spark, []))) == []
