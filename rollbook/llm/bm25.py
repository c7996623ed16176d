"""BM25 (Robertson and Zaragoza 2009): corpus-wide statistics and a per-shard inverted index."""

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.llm.arrays import Ragged, concat_ranges, find_run_starts
from rollbook.llm.hashing import HashTable
from rollbook.llm.words import hash_words
from rollbook.llm.workers import (
    Batches,
    map_batches,
    estimate_row_bytes,
    rebatch_by_text_size,
)
from rollbook.operators.frames import aggregate_by
from rollbook.operators.histograms import build_histogram
from rollbook.scratch import materialise_with_metrics

# Standard values for term frequency saturation (K1) and document length normalisation (B).
K1, B = 1.2, 0.75

_DOCUMENT_BITS = 20
_COUNT_BATCH_BYTES = 8 << 20
# Sentinel keys for the document, word and byte totals. Real terms are never negative.
_TOTALS_KEYS = (-1, -2, -3)
# For terms in more than this fraction of a shard's documents, adding a dense row of weights is
# faster than scanning the posting list.
_DENSE_TERM_FRACTION = 1 / 12


class Postings:
    """Posting lists for a batch of texts: each term's documents and term frequencies."""

    def __init__(self, rows: pa.RecordBatch):
        if len(rows) > 1 << _DOCUMENT_BITS:
            raise ValueError(f"a shard may hold {1 << _DOCUMENT_BITS} documents")
        keys, self.lengths = _compute_word_keys(rows)
        keys.sort()
        run_starts = find_run_starts(keys).astype(np.int32)
        keys, self.counts = keys[run_starts], np.diff(
            run_starts, append=np.int32(len(keys))
        )
        doc_indices = keys.astype(np.int32)
        doc_indices &= (1 << _DOCUMENT_BITS) - 1
        keys >>= _DOCUMENT_BITS
        term_starts = find_run_starts(keys)
        self.terms = keys[term_starts]
        self.documents = Ragged(doc_indices, np.append(term_starts, len(keys)))


def _compute_word_keys(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a packed (term, document) key for every word, and the word count of each text."""
    keys, lengths, doc_offset = [], [], 0
    for batch in rebatch_by_text_size([rows]):
        words = hash_words(batch["text"])
        # Pack the document index into the low bits, so one sort orders by term and then document.
        keys.append(
            words.values << _DOCUMENT_BITS
            | (doc_offset + words.owners()).view(np.uint64)
        )
        lengths.append(words.sizes)
        doc_offset += len(batch)
    return np.concatenate(keys), np.concatenate(lengths)


@dataclass(frozen=True)
class CorpusStatistics:
    """Exact corpus totals, and document frequencies of all frequent and selected rare terms."""

    documents: int
    words: int
    size: int
    frequent: HashTable
    rare: HashTable = field(default_factory=lambda: HashTable(0))

    def with_rare(self, terms: np.ndarray, doc_freqs: np.ndarray) -> "CorpusStatistics":
        """Return a copy with the given rare terms, which may contain duplicates."""
        terms, first_indices = np.unique(terms.view(np.uint64), return_index=True)
        return replace(self, rare=HashTable.of(terms, doc_freqs[first_indices]))

    def holders(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's document frequency, defaulting to 1 for terms in neither table."""
        return np.maximum(self.frequent.get(terms), self.rare.get(terms)).clip(1)

    def weights(self, postings: Postings) -> np.ndarray:
        """Return each posting's contribution to its document's score for a query with that term."""
        doc_freqs = self.holders(postings.terms)
        idf = np.log1p((self.documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
        norms = K1 * (
            1 - B + B * postings.lengths * (self.documents / max(self.words, 1))
        )
        weights = norms[postings.documents.values]
        weights += postings.counts
        np.divide(postings.counts * (K1 + 1), weights, out=weights)
        weights *= np.repeat(idf, postings.documents.sizes)
        return weights.astype(np.float32)

    def weight_sql(self) -> str:
        """Return the BM25 weight as SQL over the ``holders``, ``count`` and ``length`` columns."""
        idf = f"log1p(({self.documents} - holders + 0.5D) / (holders + 0.5D))"
        norm = f"{K1}D * ({1 - B}D + {B}D * length * {self.documents / max(self.words, 1)}D)"
        return f"float({idf} * (count * {K1 + 1}D / (count + {norm})))"


def count_terms(
    texts: DataFrame, max_terms: int = 1 << 18
) -> tuple[CorpusStatistics, DataFrame]:
    """Return statistics with at most ``max_terms`` frequent terms, and a DataFrame of rare terms.

    The DataFrame has the document frequency (``holders``) of every remaining ``term`` that occurs
    in more than one document.
    """

    def count_partition(batches: Batches):
        for batch in rebatch_by_text_size(batches, _COUNT_BATCH_BYTES):
            postings = Postings(batch)
            yield _TOTALS_KEYS, [
                len(batch),
                postings.lengths.sum(),
                estimate_row_bytes(batch).sum(),
            ]
            yield postings.terms.view(np.int64), postings.documents.sizes

    partial_counts = map_batches(
        texts.select("text"), count_partition, "term BIGINT, holders BIGINT"
    )
    counts, *totals = materialise_with_metrics(
        aggregate_by(partial_counts, ["term"], holders="sum(holders)").filter(
            "holders > 1 OR term < 0"
        ),
        *(f"coalesce(max(if(term = {key}, holders, NULL)), 0)" for key in _TOTALS_KEYS),
    )
    counts = counts.filter("term >= 0")
    rare_cutoff = (
        f"coalesce(max(if(above + frequency > {max_terms}, holders, NULL)), 0)"
    )
    is_rare = f"holders <= {build_histogram(counts, [], 'holders').selectExpr(rare_cutoff).first()[0]}"
    frequent = counts.filter(f"NOT {is_rare}").toArrow()
    terms = frequent["term"].to_numpy().view(np.uint64)
    doc_freqs = frequent["holders"].to_numpy()
    return CorpusStatistics(*totals, HashTable.of(terms, doc_freqs)), counts.filter(
        is_rare
    )


class ShardIndex:
    """An inverted index over one shard, queried with the shard's own documents.

    A document's query consists of the terms it shares with at least one other document.
    """

    def __init__(self, rows: pa.RecordBatch, statistics: CorpusStatistics):
        postings = Postings(rows)
        self._lists = postings.documents
        self._sizes = postings.documents.sizes
        self._weights = statistics.weights(postings)
        self._queries = self._shared_terms(len(rows))

        self._is_dense = self._sizes > max(_DENSE_TERM_FRACTION * len(rows), 1)
        self._dense_rows = np.cumsum(self._is_dense) - 1
        self._dense = np.zeros((self._is_dense.sum(), len(rows)), np.float32)
        weights = Ragged(self._weights, self._lists.bounds)
        for row, term in enumerate(np.flatnonzero(self._is_dense)):
            self._dense[row, self._lists[term]] = weights[term]

    def _shared_terms(self, num_docs: int) -> Ragged:
        """Return, for each document, the indices of the terms it shares with other documents."""
        is_shared = self._sizes > 1
        keys = self._lists.values[np.repeat(is_shared, self._sizes)].astype(np.int64)
        keys <<= 32
        keys |= np.repeat(
            np.flatnonzero(is_shared).astype(np.int32), self._sizes[is_shared]
        )
        keys.sort()
        return Ragged(
            keys.astype(np.int32), np.searchsorted(keys, np.arange(num_docs + 1) << 32)
        )

    def scores(self, query_doc: int) -> np.ndarray:
        """Score every document, using the document at index ``query_doc`` as the query."""
        terms = self._queries[query_doc]
        dense_terms = terms[self._is_dense[terms]]
        sparse_terms = terms[~self._is_dense[terms]]
        posting_indices = concat_ranges(
            self._lists.bounds[sparse_terms], self._sizes[sparse_terms]
        )
        doc_indices = self._lists.values[posting_indices]
        scores = self._dense.take(self._dense_rows[dense_terms], axis=0).sum(
            axis=0, dtype=np.float64
        )
        return scores + np.bincount(
            doc_indices, self._weights[posting_indices], len(self._queries)
        )
