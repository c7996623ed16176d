import math
import random
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest

from rollbook.llm.bm25 import K1, B, ShardIndex, count_terms
from rollbook.llm.corpus import select_texts
from rollbook.llm.packing import pack_by_retrieval
from rollbook.llm.queries import BYTE_VOCABULARY, vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    unpack_token_ids,
)


def collect_packed_sequences(docs, **options):
    sequences = pack_by_retrieval(docs, vocabulary_path(BYTE_VOCABULARY), 0, **options)
    return sequences.toArrow().sort_by("sequence_id").to_pylist()


def test_packs_every_token_once_regardless_of_partitioning(spark, byte_ids, request):
    records = [*EDGE_CASE_ROWS, *((n, generate_text(n, n % 50)) for n in range(150))]
    sequences = collect_packed_sequences(
        documents(spark, records, 1), window=100, shard_bytes=300_000
    )
    reconstructed = []
    for sequence in sequences:
        ids, pieces = unpack_token_ids(sequence["input_ids"]), sequence["pieces"]
        bounds = [0, *accumulate(piece["length"] for piece in pieces)]
        assert bounds == [*(piece["offset"] for piece in pieces), sequence["n_tokens"]]
        assert ids[bounds[-1] :] == [0] * (100 - bounds[-1])
        for piece in pieces:
            if piece["start"] == 0:
                reconstructed.append((piece["doc_id"], piece["doc_tokens"], []))
            assert (piece["doc_id"], piece["start"]) == (
                reconstructed[-1][0],
                len(reconstructed[-1][2]),
            )
            reconstructed[-1][2].extend(ids[piece["offset"] :][: piece["length"]])
    encoded = [(doc_id, [*byte_ids(text), 0]) for doc_id, text in records]
    assert sort_rows(reconstructed) == sort_rows(
        (doc_id, len(ids), ids) for doc_id, ids in encoded
    )
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    assert sum(sequence["n_tokens"] < 100 for sequence in sequences) <= 7

    request.getfixturevalue("scattered")
    assert (
        collect_packed_sequences(
            documents(spark, records, 6), window=100, shard_bytes=300_000
        )
        == sequences
    )


@pytest.mark.parametrize("shard_bytes", [40_000, 10**7])
def test_packs_same_topic_documents_together(spark, shard_bytes):
    def generate_topic_text(n):
        terms = random.Random(n).choices(
            [f"topic{n % 40}term{k}" for k in range(3)], k=6
        )
        return f"the same common words {' '.join(terms)}"

    docs = documents(spark, [(n, generate_topic_text(n)) for n in range(1200)])
    sequences = collect_packed_sequences(docs, window=64, shard_bytes=shard_bytes)
    topic_counts = [
        len({piece["doc_id"] % 40 for piece in s["pieces"]}) for s in sequences
    ]
    assert topic_counts.count(1) > 0.75 * len(topic_counts)


def test_shard_scores_use_global_corpus_statistics(spark):
    corpus = [Counter(generate_text(10 + n, n).split()) for n in range(40)]
    texts = [" ".join(counts.elements()) for counts in corpus]
    statistics, _ = count_terms(select_texts(documents(spark, enumerate(texts))))
    mean_length = sum(counts.total() for counts in corpus) / 40

    def bm25_weight(term, counts):
        doc_freq = sum(term in doc for doc in corpus)
        norm = K1 * (1 - B + B * counts.total() / mean_length)
        idf = math.log(1 + (40 - doc_freq + 0.5) / (doc_freq + 0.5))
        return idf * counts[term] * (K1 + 1) / (counts[term] + norm)

    seed_doc, *other_docs = corpus[25:]
    shared_terms = [term for term in seed_doc if any(term in doc for doc in other_docs)]
    index = ShardIndex(pa.record_batch({"text": texts[25:]}), statistics)
    assert index.scores(0)[0] == pytest.approx(
        sum(bm25_weight(term, seed_doc) for term in shared_terms)
    )
    expected = [sum(bm25_weight(term, doc) for term in seed_doc) for doc in other_docs]
    assert index.scores(0)[1:] == pytest.approx(expected)


def test_colocates_document_pairs_sharing_a_rare_term_in_large_vocabulary(spark):
    filler = [
        (1000 + n, " ".join(f"w{n}x{k}" for k in range(1000))) for n in range(270)
    ]
    pairs = [(n, f"pair{n // 2}") for n in range(40)]
    sequences = collect_packed_sequences(
        documents(spark, filler + pairs), shard_bytes=300_000
    )
    pieces = [(s["sequence_id"] >> 32, p) for s in sequences for p in s["pieces"]]
    pieces = [(shard, piece) for shard, piece in pieces if piece["doc_id"] < 40]
    assert len({(shard, piece["doc_id"] // 2) for shard, piece in pieces}) == 20
    expected_score = (
        math.log(1 + 308.5 / 2.5) * (K1 + 1) / (1 + K1 * (1 - B + B * 310 / 270_040))
    )
    assert max(piece["relevance"] for _, piece in pieces) == pytest.approx(
        expected_score
    )


def test_joined_and_broadcast_frequencies_give_same_result(spark, scattered):
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS[-5:], *((n, generate_text(n, n % 70)) for n in range(100))],
    )
    options = {"window": 100, "shard_bytes": 8000}
    assert collect_packed_sequences(
        docs, max_frequent_terms=25, **options
    ) == collect_packed_sequences(docs, **options)


def test_retrieval_includes_lowest_weight_seed_term(spark):
    strong_terms = " ".join(f"strong{n} strong{n}" for n in range(40))
    unrelated = [(n, f"alone{n}") for n in range(1, 30)]
    records = [
        (0, f"{strong_terms} weak"),
        *unrelated,
        *((n, strong_terms) for n in (30, 31)),
        (32, "weak"),
    ]
    [sequence] = collect_packed_sequences(documents(spark, records))
    assert [piece["doc_id"] for piece in sequence["pieces"][:5]] == [0, 30, 31, 32, 1]
    assert sequence["pieces"][3]["relevance"] > 0


def test_handles_empty_table_and_null_or_empty_text(spark):
    assert collect_packed_sequences(documents(spark, [])) == []
    [sequence] = collect_packed_sequences(documents(spark, [(2, None), (1, "")]))
    assert [piece["doc_id"] for piece in sequence["pieces"]] == [1, 2]
