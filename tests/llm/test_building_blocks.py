import re
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.corpus import select_texts
from rollbook.llm.hashing import NOT_FOUND, FrequentKeys, HashIndexer, HashTable
from rollbook.llm.tiles import union_roots
from rollbook.llm.words import hash_words
from rollbook.llm.workers import map_batches, rebatch, tree_aggregate, rebatch_by_group
from tests.brute_force import find_connected_components
from tests.compare import rows

property_test_settings = settings(max_examples=200)
small_int_lists = st.lists(st.integers(0, 12), max_size=30)


def split_into_batches(values, batch_size):
    full_batch = pa.record_batch({"n": pa.array(values, pa.int64())})
    return [
        full_batch[start : start + batch_size]
        for start in range(0, len(values) + 1, batch_size)
    ]


@property_test_settings
@given(
    st.lists(
        st.lists(st.sampled_from([*"aAz09@[`{ _é\0", "b" * 8, "c" * 61])).map("".join)
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    actual = hash_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [re.findall("[a-z0-9é]+", text.lower()) for text in texts]
    assert actual.sizes.tolist() == [*map(len, expected)]
    words = sum(expected, [])
    hashes = actual.values.tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_hash_table_finds_colliding_keys():
    keys = np.arange(40, dtype=np.uint64) << 32
    table = HashTable(30)
    table.add(keys[:10], np.arange(10))
    table.add(keys[10:30], np.arange(10, 30))
    assert table.get(keys).tolist() == [*range(30), *[NOT_FOUND] * 10]
    with pytest.raises(OverflowError):
        table.add(keys[30:], np.arange(10))


def test_hash_indexer_keeps_insertion_order_for_keys_colliding_in_last_slot():
    keys = ~(np.arange(40, dtype=np.uint64) << 32)
    indexer = HashIndexer(30)
    assert [*indexer.add(keys[:10]), *indexer.add(keys[10:30])] == [*range(30)]
    assert indexer.get(np.append(keys, np.uint64(0))).tolist() == [
        *range(30),
        *[NOT_FOUND] * 11,
    ]
    with pytest.raises(OverflowError):
        indexer.add(keys[30:])


@property_test_settings
@given(st.lists(small_int_lists, min_size=1))
def test_merged_frequent_keys_undercount_within_error_bound(partitions):
    partition_counts = (
        np.unique(np.array(partition, np.uint64), return_counts=True)
        for partition in partitions
    )
    summary = reduce(
        FrequentKeys.merge,
        (FrequentKeys(4, *c) for c in partition_counts),
        FrequentKeys(4),
    )
    estimates = dict(zip(summary.keys, summary.counts, strict=True))
    true_counts = Counter(sum(partitions, []))
    assert len(estimates) <= 4 and summary.error <= true_counts.total() / 4
    assert all(
        0 <= count - estimates.get(key, 0) <= summary.error
        for key, count in true_counts.items()
    )


@property_test_settings
@given(small_int_lists, st.integers(1, 9))
def test_rebatch_is_independent_of_input_batch_boundaries(sizes, batch_size):
    def rebatch_to_lists(batches):
        return [
            b["n"].to_pylist()
            for b in rebatch(batches, lambda b: b["n"].to_numpy(), 10)
        ]

    actual = rebatch_to_lists(split_into_batches(sizes, batch_size))
    assert (
        actual == rebatch_to_lists(split_into_batches(sizes, 99))
        and sum(actual, []) == sizes
    )
    assert all(batch and (sum(batch) <= 10 or len(batch) == 1) for batch in actual)


@property_test_settings
@given(small_int_lists.map(sorted), st.integers(1, 9))
def test_rebatch_by_group_never_splits_groups(keys, batch_size):
    actual = [
        batch["n"].to_pylist()
        for batch in rebatch_by_group(split_into_batches(keys, batch_size), "n")
    ]
    assert sum(actual, []) == keys and sum(len(set(batch)) for batch in actual) == len(
        set(keys)
    )


@property_test_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_union_find_root_is_smallest_node_in_component(edges):
    expected = {node: node for node in range(20)} | find_connected_components(edges)
    assert union_roots(np.arange(20), *np.array(edges).T).tolist() == list(
        expected.values()
    )


def test_tree_aggregate_merges_partitions_in_order(spark):
    def collect_ids(batches):
        return [row_id for batch in batches for row_id in batch["id"].to_pylist()]

    assert tree_aggregate(
        spark.range(50, numPartitions=19), collect_ids, list.__add__
    ) == list(range(50))
    assert tree_aggregate(spark.range(0), collect_ids, list.__add__) == []


@pytest.mark.parametrize("own_limit, most_bytes", [(None, 4 << 20), ("1m", 1 << 20)])
def test_map_batches_limits_batch_bytes_without_truncating_texts(
    spark, own_limit, most_bytes
):
    def measure_batches(batches):
        for batch in batches:
            yield [len(batch)], [sum(len(text.as_py()) for text in batch["text"])]

    session, text_length = spark.newSession(), 100_000
    if own_limit:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_limit)
    texts_df = session.range(300, numPartitions=1).selectExpr(
        f"rpad(id, {text_length}, 'a') AS text"
    )
    batch_stats = rows(
        map_batches(texts_df, measure_batches, "texts BIGINT, size BIGINT")
    )
    assert [*map(sum, zip(*batch_stats, strict=True))] == [300, 300 * text_length]
    assert max(size for _, size in batch_stats) <= most_bytes + text_length


def test_select_texts_replaces_invalid_utf8(spark):
    # The text is deliberately invalid UTF-8.
    malformed_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert rows(select_texts(malformed_df)) == [(1, "a�b")]
