"""Tests for the operators' memory use outside the JVM heap, which Spark cannot track or spill."""

import tracemalloc

import pyarrow as pa
import pytest

from rollbook.llm.bm25 import CorpusStatistics, ShardIndex
from rollbook.llm.hashing import HashTable
from rollbook.llm.queries import BYTE_VOCABULARY, vocabulary_path
from rollbook.llm.tokenizer import Tokenizer
from rollbook.llm.workers import prepare_workers, rebatch_by_text_size
from tests.llm.corpora import generate_text

VECTORED_IO_KEY = "parquet.hadoop.vectored.io.enabled"


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_index_build_uses_under_40_bytes_per_word():
    batch = pa.record_batch({"text": [generate_text(400, n) for n in range(2500)]})
    statistics = CorpusStatistics(2500, 10**6, batch.nbytes, HashTable(0))
    assert (
        measure_peak_memory(lambda: ShardIndex(batch, statistics))
        < 40 * statistics.words
    )


def test_tokenizer_cache_allocates_under_40_mb():
    tokenizer = Tokenizer.from_file(vocabulary_path(BYTE_VOCABULARY))
    texts = pa.array(["a b"])
    tokenizer.split(texts)
    assert measure_peak_memory(lambda: tokenizer.encode(texts, 0)) < 40 << 20


def test_rebatch_by_text_size_holds_single_copy_of_texts():
    input_batches = (pa.record_batch({"text": ["x" * 1000] * 100}) for _ in range(100))
    baseline_bytes = pa.total_allocated_bytes()
    output_batches = rebatch_by_text_size(input_batches, 4 << 20)
    batch = next(output_batches)
    assert pa.total_allocated_bytes() - baseline_bytes < 1.2 * batch.nbytes


@pytest.mark.parametrize(
    "own, expected",
    [
        (None, "false"),
        (VECTORED_IO_KEY, "true"),
        (f"spark.hadoop.{VECTORED_IO_KEY}", None),
    ],
)
def test_parquet_vectored_io_is_disabled_unless_configured(spark, own, expected):
    session = spark.newSession()
    if own:
        session.conf.set(own, "true")
    prepare_workers(session)
    assert session.conf.get(VECTORED_IO_KEY, None) == expected
