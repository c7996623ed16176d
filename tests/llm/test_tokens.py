"""Test the cached tokenizer, token counts and token store against the tokenizer libraries."""

from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import tokenizer
from rollbook.llm.corpus import select_texts
from rollbook.llm.hashing import NOT_FOUND
from rollbook.llm.queries import BYTE_VOCABULARY, PIECE_VOCABULARY, vocabulary_path
from rollbook.llm.token_counts import count_tokens, build_token_length_cache
from rollbook.llm.token_store import (
    TokenShardReader,
    read_token_store,
    write_token_store,
)
from rollbook.llm.tokenizer import Tokenizer
from tests.compare import rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    unpack_token_ids,
)

TEXT_FRAGMENTS = [
    *"  \n\n\t\r.,'as1é▁ \u0085 　﻿\x1c\0語😀",
    "<|endoftext|>",
    "<s>",
    "'ll",
]
CORPUS = [*EDGE_CASE_ROWS, *((n, generate_text(n, n)) for n in range(60))]


@cache
def load_cached_tokenizer(name):
    return Tokenizer.from_file(vocabulary_path(name))


def encode_texts(name, texts):
    ids = load_cached_tokenizer(name).encode(pa.array(texts, pa.string()), 7)
    assert all(ids[row][-1] == 7 for row in range(len(ids)))
    return [ids[row][:-1].tolist() for row in range(len(ids))]


@settings(max_examples=500)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text()))
def test_pre_token_encoding_matches_full_text_encoding(byte_ids, piece_ids, texts):
    assert encode_texts(BYTE_VOCABULARY, texts) == [*map(byte_ids, texts)]
    assert encode_texts(PIECE_VOCABULARY, texts) == [*map(piece_ids, texts)]


def test_tokenizer_with_normaliser_encodes_full_texts():
    name = "word_bpe_49k.json"
    texts = EDGE_CASE_TEXTS[1:]
    reference = tokenizers.Tokenizer.from_file(vocabulary_path(name))
    assert encode_texts(name, texts) == [
        reference.encode(t, add_special_tokens=False).ids for t in texts
    ]


def test_cache_eviction_does_not_change_token_ids(byte_ids, monkeypatch):
    monkeypatch.setattr(tokenizer, "_CACHED_PRE_TOKENS", 150)
    monkeypatch.setattr(tokenizer, "_CACHED_IDS", 200)
    for seed in range(20):
        text = generate_text(10 * seed, seed)
        assert encode_texts(BYTE_VOCABULARY, [text]) == [byte_ids(text)]


@pytest.mark.parametrize("table_size", [0, 50, 1 << 17])
def test_token_counts_match_reference_for_any_cache_size(spark, piece_ids, table_size):
    counts_df = count_tokens(
        documents(spark, CORPUS), vocabulary_path(PIECE_VOCABULARY), table_size
    )
    expected = (
        (n, len((text or "").encode()), len(piece_ids(text))) for n, text in CORPUS
    )
    assert rows(counts_df) == sort_rows(expected)


def test_length_cache_contains_frequent_pre_tokens(spark, byte_ids):
    docs = documents(
        spark, [(n, f"{generate_text(3, n)} zebraic zebraic") for n in range(40)]
    )
    broadcast_tokenizer = spark.sparkContext.broadcast(
        load_cached_tokenizer(BYTE_VOCABULARY)
    )
    length_cache = build_token_length_cache(select_texts(docs), broadcast_tokenizer, 3)
    pre_tokens, _ = load_cached_tokenizer(BYTE_VOCABULARY).split(
        pa.array(["unheard zebraic"])
    )
    assert length_cache.get(pre_tokens.hashes).tolist() == [
        NOT_FOUND,
        len(byte_ids(" zebraic")),
    ]


def test_token_store_round_trips_ids_in_document_order(
    spark, byte_ids, tmp_path, scattered
):
    docs = documents(spark, CORPUS)
    vocab_path = vocabulary_path(BYTE_VOCABULARY)
    write_token_store(
        docs,
        str(tmp_path),
        vocab_path,
        end_id=2,
        sequence_length=37,
        batch_sequences=16,
    )
    # Orphan files from failed task attempts are not in the manifest. This one is deliberately corrupt.
    (tmp_path / "shard-000000-lost.arrows").write_bytes(b"cut off")

    stored = rows(
        read_token_store(spark, str(tmp_path)), "start", "doc_id", "n_tokens", "ids"
    )
    assert sort_rows(
        (n, unpack_token_ids(ids)) for _, n, _, ids in stored
    ) == sort_rows((n, [*byte_ids(text), 2]) for n, text in CORPUS)
    assert [row[1:2] for row in stored] == sort_rows(row[:1] for row in CORPUS)
    assert [start for start, *_ in stored] == [
        0,
        *(row[0] + row[2] for row in stored[:-1]),
    ]


@pytest.mark.parametrize("end_id, id_type", [(2, pa.uint16()), (70_000, pa.uint32())])
def test_shard_reader_supports_zero_copy_random_access(
    spark, byte_ids, tmp_path, end_id, id_type
):
    texts = [generate_text(n, n) for n in range(30)]
    docs = documents(spark, enumerate(reversed(texts)))
    vocab_path = vocabulary_path(BYTE_VOCABULARY)
    write_token_store(
        docs, f"file://{tmp_path}", vocab_path, end_id, 37, 4, order=["-doc_id"]
    )
    [entry] = pq.read_table(tmp_path / "manifest").to_pylist()
    table = pa.ipc.open_stream(tmp_path / f"{entry['shard']}.arrows").read_all()
    assert table.schema.field("input_ids").type == pa.list_(id_type, 37)

    ids_per_doc = [[*byte_ids(text), end_id] for text in texts]
    padding = entry["n_sequences"] * 37 - entry["n_tokens"]
    expected = {
        "input_ids": sum(ids_per_doc, []) + [0] * padding,
        "attention_mask": [True] * entry["n_tokens"] + [False] * padding,
        "document_start": [n == 0 for ids in ids_per_doc for n in range(len(ids))]
        + [False] * padding,
    }
    reader = TokenShardReader(f"{tmp_path}/{entry['shard']}")
    allocated_before = pa.total_allocated_bytes()
    sequences = {
        index: reader.sequence(index) for index in reversed(range(entry["n_sequences"]))
    }
    assert pa.total_allocated_bytes() <= allocated_before and 0 < padding < 37
    for name, values in expected.items():
        assert (
            sum((sequences[index][name].to_pylist() for index in sorted(sequences)), [])
            == values
        )


def test_handles_empty_table(spark, tmp_path):
    empty_df = documents(spark, [])
    vocab_path = vocabulary_path(BYTE_VOCABULARY)
    write_token_store(empty_df, str(tmp_path), vocab_path, end_id=2)
    assert (
        rows(read_token_store(spark, str(tmp_path)))
        == rows(count_tokens(empty_df, vocab_path))
        == []
    )
