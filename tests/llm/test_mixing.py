from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest

from rollbook.llm import pfair
from rollbook.llm.mixing import (
    MAX_PERIOD,
    SourcePool,
    mix_sources,
    select_mixed_rows,
    compute_temperature_shares,
)
from tests.compare import rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents


def corpus(spark, sizes, text="x" * 10):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(
        spark, [(n, text, None, source) for n, source in enumerate(sources)]
    )


def earliest_deadline_first(shares, num_slots):
    weights = {
        source: Fraction(share, sum(shares.values()))
        for source, share in shares.items()
    }
    block_counts = Counter()
    for slot in range(num_slots):
        windows = {
            s: (floor(block_counts[s] / w), ceil((block_counts[s] + 1) / w))
            for s, w in weights.items()
        }
        source = min(
            (s for s in shares if windows[s][0] <= slot), key=lambda s: windows[s][1]
        )
        yield slot, source, block_counts[source], *windows[source]
        block_counts[source] += 1


@pytest.mark.parametrize(
    "shares",
    [
        {"a": 6, "it's": 4, None: 2},
        {"a": 12, **dict.fromkeys("bcdefgh", 1)},
        {"a": 97, "b": 3},
    ],
)
def test_mix_matches_edf_schedule_with_lag_under_one_block(spark, shares):
    mixed_df = mix_sources(
        corpus(spark, dict.fromkeys(shares, 130)), shares, block_bytes=10
    )
    actual = rows(
        mixed_df.filter("in_mix"), "slot", "source", "block", "release", "deadline"
    )
    *expected, first_excluded = earliest_deadline_first(shares, len(actual) + 1)
    assert actual == expected and first_excluded[2] == 130

    block_counts = Counter()
    for num_slots, (_, source, *_) in enumerate(actual, 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[s] - num_slots * shares[s] / sum(shares.values())) < 1
            for s in shares
        )


def test_edge_case_rows_have_contiguous_offsets_regardless_of_partitioning(
    spark, request
):
    records = [
        *EDGE_CASE_ROWS,
        *((n, "é" * n, None, "hot" if n % 3 else "cold") for n in range(90)),
    ]
    shares = {"hot": 2, "cold": 1, None: 1}

    def collect_offsets(num_partitions):
        mixed_df = mix_sources(
            documents(spark, records, num_partitions), shares, block_bytes=64
        )
        assert mixed_df.columns.count("slot") == 1 and "lane" in mixed_df.columns
        size_expr = "greatest(octet_length(text), 1)"
        return rows(
            mixed_df, "source", "block * 64 + block_offset", size_expr, "slot", "doc_id"
        )

    offsets = collect_offsets(1)
    end_offsets = Counter()
    for source, start, size, *_ in offsets:
        assert start == end_offsets[source]
        end_offsets[source] += size
    request.getfixturevalue("scattered")
    assert len(offsets) == len(records) and collect_offsets(7) == offsets


def test_handles_sources_without_shares_and_shares_without_sources(spark):
    docs = corpus(spark, {"a": 2, "b": 1, "c": 1, None: 1})
    mixed_df = mix_sources(docs, {"a": 1, "b": 0, "absent": 5}, block_bytes=10)
    assert rows(mixed_df, "source", "weight", "slot", "in_mix") == [
        (None, None, None, False),
        ("a", 1.0, 0, True),
        ("a", 1.0, 1, True),
        ("b", None, None, False),
        ("c", None, None, False),
    ]
    pooled_df = select_mixed_rows(docs, {SourcePool.OTHERS: 1, "a": 1}, block_bytes=10)
    assert pooled_df.dtypes == docs.dtypes
    assert [row.source == "a" for row in pooled_df.collect()] == [
        False,
        True,
        False,
        True,
        False,
    ]


def test_temperature_upweights_small_sources_up_to_their_size(spark):
    docs = corpus(
        spark, {"large": 900, None: 400, "small": 100, "crumb": 9, "speck": 9}
    )
    shares = compute_temperature_shares(
        docs.filter("doc_id < 1400"), least_kept=0.1, block_bytes=1
    )
    assert dict(rows(shares)) == {"large": 700, None: 467, "small": 234}
    shares = compute_temperature_shares(docs, least_kept=0.7, block_bytes=10)
    assert dict(rows(shares)) == {
        "large": 525,
        None: 350,
        "small": 100,
        "crumb": 9,
        "speck": 9,
    }


def test_mix_includes_sources_much_smaller_than_a_block(spark):
    large_source_rows = [(n, "x" * 4096, None, "large") for n in range(100)]
    docs = documents(
        spark, [*large_source_rows, (100, "x", None, ""), (101, "y", None, None)]
    )
    mixed_df = mix_sources(docs, compute_temperature_shares(docs)).filter(
        "doc_id >= 100"
    )
    assert rows(mixed_df, "source", "weight", "in_mix") == [
        (None, 1 / 77, True),
        ("", 1 / 77, True),
    ]


def test_preserves_per_source_weights_with_thousands_of_small_sources(spark):
    small_sources = {f"small{n}": 2 for n in range(2000)}
    docs = corpus(spark, {"hot": 2000, **small_sources})
    mixed_df = mix_sources(
        docs, compute_temperature_shares(docs, block_bytes=10), block_bytes=10
    )
    mixed_rows = mixed_df.filter("in_mix").orderBy("slot").collect()
    # The hot source takes the first slot of the second period. The mix then ends because the
    # first small source is exhausted.
    assert Counter(row.source for row in mixed_rows) == {"hot": 501, **small_sources}
    for slot, row in enumerate(mixed_rows):
        weight = Fraction(small_sources.get(row.source, 500), 4500)
        assert row.weight == float(weight)
        assert (
            floor(row.block / weight)
            <= row.slot
            == slot
            < ceil((row.block + 1) / weight)
        )


@pytest.mark.parametrize("stretch", [3, 32])
def test_segmented_schedule_matches_edf_schedule(
    spark, monkeypatch, scattered, stretch
):
    monkeypatch.setattr(pfair, "_STRETCH", stretch)
    shares = dict(enumerate([211, 1, 97, 50, *(n * n % 13 + 1 for n in range(40))]))
    lanes_df = spark.createDataFrame(shares.items(), ["lane", "share"])
    period = sum(shares.values())
    actual = rows(
        pfair.schedule_period(lanes_df, period, max(shares)), "place", "lane", "turn"
    )
    assert actual == [
        assignment[:3] for assignment in earliest_deadline_first(shares, period)
    ]


def test_rejects_period_above_maximum(spark):
    with pytest.raises(ValueError, match="lowest terms"):
        mix_sources(corpus(spark, {"a": 1, "b": 1}), {"a": MAX_PERIOD, "b": 1})


def test_handles_empty_table(spark):
    empty_df = documents(spark, [])
    assert (
        rows(shares := compute_temperature_shares(empty_df))
        == rows(select_mixed_rows(empty_df, shares))
        == []
    )
    assert (
        rows(select_mixed_rows(empty_df, {}))
        == rows(select_mixed_rows(empty_df, {"a": 1}))
        == []
    )
