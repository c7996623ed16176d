"""Count tokens entirely on the map side, using a two-tier cache of pre-token lengths.

The first tier is a broadcast hash table of the corpus's frequent pre-tokens. Misses fall back to a
worker-local cache, and only pre-tokens missing from both are encoded. Pre-tokens are never
shuffled: to find the frequent ones, each partition emits one fixed-size summary.
"""

import numpy as np
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from rollbook.llm.arrays import sizes_to_offsets, find_run_starts
from rollbook.llm.corpus import select_texts
from rollbook.llm.hashing import NOT_FOUND, FrequentKeys, HashTable
from rollbook.llm.tokenizer import Tokenizer
from rollbook.llm.workers import (
    Batches,
    map_batches,
    rebatch_by_text_size,
    tree_aggregate,
)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, cache_size: int = 1 << 17
) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` per row, matching the tokenizer library.

    A null or empty text has zero bytes and zero tokens. ``cache_size`` limits the number of entries
    in the broadcast table (18 bytes each) and does not affect the counts.
    """
    sc = docs.sparkSession.sparkContext
    texts = select_texts(docs)
    tokenizer = sc.broadcast(Tokenizer.from_file(tokenizer_path))
    length_cache = sc.broadcast(build_token_length_cache(texts, tokenizer, cache_size))

    def count_partition(batches: Batches):
        for batch in rebatch_by_text_size(batches):
            pre_tokens, offsets = tokenizer.value.split(batch["text"])
            lengths = length_cache.value.get(pre_tokens.hashes).astype(np.int64)
            cache_misses = np.flatnonzero(lengths == NOT_FOUND)
            lengths[cache_misses] = tokenizer.value.lengths(
                pre_tokens.take(cache_misses)
            )
            n_tokens = np.diff(sizes_to_offsets(lengths)[offsets])
            yield batch["doc_id"], pc.binary_length(batch["text"]), n_tokens

    return map_batches(
        texts, count_partition, "doc_id BIGINT, n_bytes BIGINT, n_tokens BIGINT"
    )


def build_token_length_cache(
    texts: DataFrame, tokenizer: Broadcast[Tokenizer], cache_size: int
) -> HashTable:
    """Map the hashes of up to ``cache_size`` of the most frequent pre-tokens to their token counts."""

    def summarise_partition(batches: Batches) -> FrequentKeys:
        summary = FrequentKeys(cache_size)
        for batch in rebatch_by_text_size(batches):
            pre_tokens, _ = tokenizer.value.split(batch["text"])
            order = np.argsort(pre_tokens.hashes)
            starts = find_run_starts(pre_tokens.hashes[order])
            counts = np.diff(starts, append=len(order))
            # Pre-tokens that occur only once in a batch are too rare to be worth encoding here.
            repeated = pre_tokens.take(order[starts[counts > 1]])
            counts = counts[counts > 1]
            lengths = tokenizer.value.lengths(repeated)
            fits_int8 = lengths <= np.iinfo(np.int8).max
            entries = (
                repeated.hashes[fits_int8],
                counts[fits_int8],
                lengths[fits_int8].astype(np.int8),
            )
            summary = summary.merge(FrequentKeys(cache_size, *entries, error=1))
        return summary

    heavy_hitters = tree_aggregate(
        texts.select("text"), summarise_partition, FrequentKeys.merge
    )
    return HashTable.of(heavy_hitters.keys, heavy_hitters.values)
