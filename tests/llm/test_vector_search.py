from math import inf, nan

import numpy as np
import pytest

from rollbook.llm.va_file import MAX_SCORE, TopK, VaFile, write_va_file
from rollbook.llm.vector_search import quantise, search_vector_index, write_vector_index
from rollbook.operators.frames import create_local_df
from tests.compare import rows


def make_vectors_df(spark, records):
    df = create_local_df(
        spark, records, "vec_id BIGINT, vector ARRAY<BIGINT>"
    ).repartition(3)
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in ("score", "query", "rank"))
    )


def brute_force_top_k(records, queries, k):
    def filter_valid(entries):
        return [
            (n, v)
            for n, v in entries
            if n is not None and v is not None and None not in v
        ]

    def clamped_dot_product(a, b):
        return max(min(sum(map(int.__mul__, a, b)), MAX_SCORE), -MAX_SCORE)

    for query_id, query in filter_valid(queries):
        ranked = sorted(
            (-clamped_dot_product(query, v), n)
            for n, v in filter_valid(records)
            if n != query_id
        )
        yield from (
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize("bits, k", [(1, 5), (5, 500)])
def test_search_matches_brute_force(spark, tmp_path, scattered, bits, k):
    random_vectors = np.random.default_rng(1).integers(-3, 4, (120, 6)).tolist()
    edge_cases = [
        None,
        [1, None],
        [],
        [5],
        [0] * 6,
        [1] * 9,
        [2**40] * 6,
        [-(2**63)] * 6,
        [2**53 + 1],
    ]
    records = [
        *enumerate(random_vectors + [[2] * 6] * 60 + edge_cases),
        (None, [9] * 6),
        *[(400, [3] * 6)] * 2,
    ]
    queries = records[:180:9] + records[180:]
    write_vector_index(
        make_vectors_df(spark, records), str(tmp_path), bits, shard_components=200
    )
    result_df = search_vector_index(
        str(tmp_path),
        make_vectors_df(spark, queries),
        k,
        block_queries=4,
        task_shards=3,
    )
    assert rows(result_df) == sorted(brute_force_top_k(records, queries, k))


def test_finer_quantisation_prunes_more_vectors(tmp_path):
    vectors = np.random.default_rng(2).normal(0, 300, (20_000, 32)).astype(np.int64)
    read_counts = []
    for bits in (2, 4, 8):
        write_va_file(f"{tmp_path}/{bits}", np.arange(len(vectors)), vectors, bits)
        top_k = TopK(vectors[0], 10)
        VaFile(f"{tmp_path}/{bits}").search([top_k])
        assert top_k.ids.tolist() == np.argsort(-(vectors @ vectors[0]))[:10].tolist()
        read_counts.append(top_k.vectors_read)
    assert (
        read_counts[0] > read_counts[1] > read_counts[2]
        and read_counts[1] < len(vectors) / 20
    )


def test_quantise_floors_components_and_nulls_non_finite_values(spark):
    records = [(1, [0.5, -0.001, 0.999]), (2, [nan, inf, -inf, None]), (3, None)]
    embeddings_df = create_local_df(
        spark, records, "vec_id BIGINT, embedding ARRAY<FLOAT>"
    )
    assert rows(quantise(embeddings_df, 64)) == [
        (1, [32, -1, 63]),
        (2, [None] * 4),
        (3, None),
    ]


@pytest.mark.parametrize(
    "indexed, asked", [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])],) * 2]
)
def test_search_returns_no_rows_for_empty_inputs_or_self_match(
    spark, tmp_path, indexed, asked
):
    write_vector_index(make_vectors_df(spark, indexed), str(tmp_path))
    assert (
        rows(search_vector_index(str(tmp_path), make_vectors_df(spark, asked), 3)) == []
    )
