"""Queries that run each operator with production parameters, given a session and a corpus folder.

The folder contains ``documents.parquet`` and ``embeddings.parquet``. Vocabulary files are loaded
from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.corpus import read_documents, read_embeddings
from rollbook.llm.exact_dedup import find_exact_duplicates
from rollbook.llm.jaccard_join import find_near_duplicates
from rollbook.llm.language_id import fit_language_classifier, identify_languages
from rollbook.llm.licenses import scan_licenses
from rollbook.llm.mixing import mix_sources, compute_temperature_shares
from rollbook.llm.packing import pack_by_retrieval
from rollbook.llm.pseudo_likelihood import fit_masked_model, score_documents
from rollbook.llm.token_counts import count_tokens
from rollbook.llm.token_store import read_token_store, write_token_store
from rollbook.llm.vector_search import quantise, search_vector_index, write_vector_index
from rollbook.operators.frames import extend
from rollbook.scratch import new_scratch_location

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def vocabulary_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def token_stream_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write and read back a token store, returning each document's offset and token id checksum."""
    docs = read_documents(spark, folder)
    store_path = new_scratch_location(spark)
    write_token_store(docs, store_path, vocabulary_path(BYTE_VOCABULARY), end_id=2)
    stored = read_token_store(spark, store_path)
    return stored.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's block and slot in a mix weighted by the square root of source size."""
    n_bytes = "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    docs = read_documents(spark, folder).selectExpr("doc_id", "source", n_bytes, "text")
    return mix_sources(docs, compute_temperature_shares(docs)).drop("text")


def pseudo_likelihood_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a masked model on the whole corpus, and score every document with it."""
    docs = read_documents(spark, folder)
    return score_documents(docs, fit_masked_model(docs))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_documents(spark, folder)).drop("row_key")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        read_documents(spark, folder), vocabulary_path(PIECE_VOCABULARY)
    )
    return extend(counts, over_limit=f"n_tokens > {CONTEXT_TOKENS}")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding by integer inner product."""
    vectors = quantise(read_embeddings(spark, folder), 64)
    index_path = new_scratch_location(spark)
    write_vector_index(vectors, index_path)
    return search_vector_index(index_path, vectors.filter("vec_id % 20 = 0"), k=20)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, excluding the ``held_out`` quarter from training."""
    held_out = "crc32(CAST(doc_id AS STRING)) % 4 <=> 2 AS held_out"
    docs = read_documents(spark, folder).selectExpr("doc_id", held_out, "text", "lang")
    classifier = fit_language_classifier(docs.filter("NOT held_out"))
    return identify_languages(docs, classifier).drop("text", "lang")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and links at Jaccard similarity 0.8 on five-word shingles."""
    return find_near_duplicates(read_documents(spark, folder)).drop("row_key")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece with its token id checksum."""
    docs = read_documents(spark, folder)
    sequences = pack_by_retrieval(docs, vocabulary_path(BYTE_VOCABULARY), end_id=0)
    return sequences.selectExpr(
        "sequence_id", "input_ids", "inline(pieces)"
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(substring(input_ids, int(4 * offset + 1), int(4 * length))) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "relevance",
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence phrase positions, matched labels and maximum coverage."""
    scanned = scan_licenses(read_documents(spark, folder))
    return extend(scanned, base="filter(spans, span -> span.is_phrase)").selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(spans.label)), ',') AS labels",
        "coalesce(array_max(spans.coverage), 0D) AS score",
    )
