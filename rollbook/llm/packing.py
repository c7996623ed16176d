"""Sequence packing of related documents by BM25 retrieval (Zhao et al. 2024).

The corpus is sharded by each document's highest-weighted term, which co-locates documents on the
same topic. Each shard has an inverted index weighted by corpus-wide statistics. The first document
in a window is its seed, and the seed's highest-scoring unused neighbours fill the window. A document
that overflows is split, and its remainder seeds the next window, so only the last sequence of a
shard is padded.
"""

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from rollbook.llm.arrays import Ragged, sizes_to_offsets
from rollbook.llm.bm25 import CorpusStatistics, Postings, ShardIndex, count_terms
from rollbook.llm.corpus import select_texts
from rollbook.llm.tokenizer import Tokenizer
from rollbook.llm.workers import (
    SLICE_BYTES,
    Batches,
    split_batches_by_key,
    map_batches,
    release_memory,
    rebatch_by_text_size,
)
from rollbook.operators.frames import extend, aggregate_by
from rollbook.operators.skew import get_shuffle_partitions
from rollbook.scratch import materialize

_SEQUENCE_SCHEMA = """sequence_id BIGINT, n_tokens BIGINT, input_ids BINARY, pieces ARRAY<STRUCT<
    doc_id: BIGINT, start: BIGINT, length: BIGINT, doc_tokens: BIGINT, offset: BIGINT,
    relevance: DOUBLE>>"""

# Terms are salted so that the documents containing one fill at most this fraction of any shard.
_TERM_SHARE = 0.25


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 1024,
    shard_bytes: int = 8 << 20,
    max_frequent_terms: int = 1 << 18,
) -> DataFrame:
    """Pack related documents into fixed-length token sequences.

    Returns one row per sequence with ``sequence_id``, ``n_tokens``, ``input_ids`` and ``pieces``.
    ``input_ids`` holds ``window`` little-endian uint32 token ids, padded with ``end_id``. Each
    document is encoded as its token ids followed by ``end_id``, so a null or empty text becomes just
    ``end_id``. Each token belongs to exactly one piece, which records its ``doc_id``, ``start`` in
    the document, ``length``, the document's ``doc_tokens``, its ``offset`` in the sequence, and the
    document's retrieval score (``relevance``).

    Score ties go to the smaller ``doc_id``, and duplicate rows are all packed. Sequence ids are
    unique but not consecutive. Document frequencies are broadcast for up to ``max_frequent_terms``
    terms and joined for the rest; neither this limit nor the input partitioning affects the result.
    """
    sc = docs.sparkSession.sparkContext
    texts = select_texts(docs)
    corpus_stats, rare_terms = count_terms(texts, max_frequent_terms)
    stats_bc = sc.broadcast(corpus_stats)
    tokenizer_bc = sc.broadcast(Tokenizer.from_file(tokenizer_path))
    num_shards = max(-(-corpus_stats.size // shard_bytes), 1)

    def pack_batches(batches: Batches):
        for shard, shard_stats, shard_batches in _iter_shards(batches, stats_bc.value):
            next_id = shard << 32
            # Oversized shards are packed in chunks.
            for batch in rebatch_by_text_size(shard_batches, 3 * shard_bytes // 2):
                for token_counts, *columns in _pack_shard(
                    batch, shard_stats, tokenizer_bc.value, end_id, window
                ):
                    yield next_id + np.arange(len(token_counts)), token_counts, *columns
                    next_id += len(token_counts)
                del batch
                release_memory()

    sharded = _assign_shards(texts, stats_bc, rare_terms, num_shards)
    sharded = sharded.repartitionById(
        min(num_shards, get_shuffle_partitions(docs)), "shard"
    )
    sharded = extend(sharded, section="2L * shard + int(text IS NOT NULL)")
    return map_batches(
        sharded.sortWithinPartitions("section", "doc_id", "text"),
        pack_batches,
        _SEQUENCE_SCHEMA,
    )


def _pack_shard(
    batch: pa.RecordBatch,
    shard_stats: CorpusStatistics,
    tokenizer: Tokenizer,
    end_id: int,
    window: int,
):
    """Yield ``n_tokens``, ``input_ids`` and ``pieces`` for one shard, in chunks of windows."""
    id_dtype = np.min_scalar_type(max(tokenizer.size - 1, end_id))
    encoded = (
        tokenizer.encode(chunk["text"], end_id)
        for chunk in rebatch_by_text_size([batch])
    )
    token_ids = Ragged.joined(
        [Ragged(chunk.values.astype(id_dtype), chunk.bounds) for chunk in encoded]
    )
    release_memory()
    order, relevance = compute_retrieval_order(
        ShardIndex(batch, shard_stats), token_ids.sizes, window
    )
    pieces = _split_into_pieces(
        batch["doc_id"].take(order), token_ids.sizes[order], relevance, window
    )
    stream = np.concatenate([token_ids[doc_idx] for doc_idx in order])
    step = max(SLICE_BYTES // (4 * window), 1)
    for start in range(0, len(pieces), step):
        tokens = stream[start * window : (start + step) * window]
        padded = np.append(tokens, np.full(-len(tokens) % window, end_id, np.uint32))
        bounds = np.arange(0, len(padded) + 1, window)
        token_counts = np.diff(np.minimum(bounds, len(tokens)))
        yield token_counts, Ragged(padded, bounds).to_binary(), pieces[
            start : start + step
        ]


def compute_retrieval_order(
    index: ShardIndex, sizes: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the packing order of a shard's documents and each one's BM25 score against its seed."""
    order = np.empty(len(sizes), np.int64)
    relevance = np.empty(len(sizes))
    scores = np.zeros(len(sizes))
    is_used = np.zeros(len(sizes), bool)
    window_offset = 0
    for position in range(len(sizes)):
        order[position] = best = scores.argmax()
        relevance[position], scores[best], is_used[best] = scores[best], -1, True
        if window_offset == 0 or window_offset + sizes[best] > window:
            scores = np.where(is_used, -1.0, index.scores(best))
        window_offset = (window_offset + sizes[best]) % window
    return order, relevance


def _split_into_pieces(
    doc_ids: pa.Array, sizes: np.ndarray, relevance: np.ndarray, window: int
) -> pa.Array:
    """Split the concatenated documents at window boundaries and return the pieces of each window."""
    bounds = sizes_to_offsets(sizes)
    window_starts = np.arange(0, bounds[-1], window)
    piece_starts = np.union1d(bounds[:-1], window_starts)
    doc_indices = np.searchsorted(bounds, piece_starts, "right") - 1
    fields = {
        "doc_id": doc_ids.take(doc_indices),
        "start": piece_starts - bounds[doc_indices],
        "length": np.diff(piece_starts, append=bounds[-1]),
        "doc_tokens": sizes[doc_indices],
        "offset": piece_starts % window,
        "relevance": relevance[doc_indices],
    }
    list_offsets = np.append(
        np.searchsorted(piece_starts, window_starts), len(piece_starts)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        list_offsets, pa.record_batch(fields).to_struct_array()
    )


def _iter_shards(batches: Batches, corpus_stats: CorpusStatistics):
    """Yield each shard's id, statistics and text batches.

    A shard's rare terms arrive in the section immediately before its texts.
    """
    shard_stats = corpus_stats
    slices = split_batches_by_key(batches, "section")
    for section, section_batches in groupby(
        slices, lambda batch: batch["section"][0].as_py()
    ):
        shard, has_texts = divmod(section, 2)
        if has_texts:
            yield shard, shard_stats, (
                batch.select(["doc_id", "text"]) for batch in section_batches
            )
        else:
            rare_terms = pa.concat_arrays(
                [batch["rare"].flatten() for batch in section_batches]
            )
            shard_stats = corpus_stats.with_rare(
                *(column.to_numpy() for column in rare_terms.flatten())
            )


def _assign_shards(
    texts: DataFrame,
    stats_bc: Broadcast[CorpusStatistics],
    rare_terms: DataFrame,
    num_shards: int,
) -> DataFrame:
    """Assign each row a ``shard``, and append null-text rows carrying each shard's ``rare`` terms.

    Common terms are salted. A text that shares no term with another is assigned by its hash.
    """
    texts = extend(texts, draw="xxhash64(doc_id, text)")
    # Frequent terms need no lookup, so give their rows a salted negative join key to avoid skew.
    doc_terms = extend(
        _extract_shard_terms(texts, stats_bc),
        key="if(known > 1, -1 - abs(draw DIV 2), term)",
    )
    term_stats = doc_terms.join(
        rare_terms.withColumnRenamed("term", "key"), "key", "left"
    ).selectExpr(
        "draw", "term", "count", "length", "coalesce(holders, known) AS holders"
    )
    routing = aggregate_by(
        term_stats.filter("holders > 1").repartition(
            get_shuffle_partitions(texts), "draw"
        ),
        ["draw"],
        best=f"max(struct({stats_bc.value.weight_sql()} AS weight, term, holders))",
        rare="collect_list(struct(term, holders))",
    )
    num_salts_expr = f"ceil(best.holders / {stats_bc.value.documents} * {num_shards} / {_TERM_SHARE}D)"
    routing = materialize(
        routing.selectExpr(
            "draw", f"best.term + pmod(draw, {num_salts_expr}) cell", "rare"
        )
    )
    # Materialize the salted keys without the rare terms so they stay broadcastable on larger inputs.
    routed = texts.join(materialize(routing.select("draw", "cell")), "draw", "left")
    shard_expr = f"int(pmod(xxhash64(coalesce(cell, draw)), {num_shards})) AS shard"
    return routed.selectExpr(shard_expr, "doc_id", "text").unionByName(
        routing.selectExpr(shard_expr, "rare"), allowMissingColumns=True
    )


def _extract_shard_terms(
    texts: DataFrame, stats_bc: Broadcast[CorpusStatistics]
) -> DataFrame:
    """Return each text's highest-weighted frequent term and all of its infrequent terms.

    ``known`` is the term's document frequency in the broadcast statistics, or 1 if it is infrequent.
    """

    def extract_terms(batches: Batches):
        for batch in rebatch_by_text_size(batches):
            corpus_stats = stats_bc.value
            postings = Postings(batch)
            doc_indices = postings.documents.values
            term_indices = postings.documents.owners()
            doc_freqs = corpus_stats.holders(postings.terms)[term_indices]
            weights = corpus_stats.weights(postings) * (doc_freqs > 1)
            # Pack the weight in the high bits and the posting index in the low bits, so the
            # maximum also gives the argmax.
            max_keys = np.full(len(batch), -1)
            weight_bits = weights.view(np.int32).astype(np.int64)
            np.maximum.at(
                max_keys, doc_indices, weight_bits << 32 | np.arange(len(weight_bits))
            )
            is_selected = doc_freqs == 1
            is_selected[max_keys[max_keys >= 0] % (1 << 32)] = True
            yield (
                batch["draw"].take(doc_indices[is_selected]),
                postings.terms[term_indices[is_selected]].view(np.int64),
                postings.counts[is_selected],
                postings.lengths[doc_indices[is_selected]],
                doc_freqs[is_selected],
            )

    schema = "draw BIGINT, term BIGINT, count BIGINT, length BIGINT, known BIGINT"
    return map_batches(texts.select("draw", "text"), extract_terms, schema)
