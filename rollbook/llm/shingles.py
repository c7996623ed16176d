"""Word shingle sets, MinHash sketches and exact set overlaps."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from rollbook.llm.arrays import sizes_to_offsets, find_run_starts
from rollbook.llm.hashing import GOLDEN_RATIO_64, mix64
from rollbook.llm.words import hash_words

SKETCH_SIZE = 128
SKETCH_TYPE = np.dtype("<u2")

# Multiplying by an odd number permutes the 32-bit integers.
_PERMUTATIONS = (
    mix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)).astype(np.uint32)[:, None] | 1
)
_HASH_BATCH_SIZE = 1024
_CELLS_AT_ONCE = 1 << 21


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of ``width`` lower-cased words.

    A shorter text has a single shingle: all its words, or the raw text if it has no words.
    """
    words = hash_words(pc.utf8_lower(texts))
    padded = np.insert(words.values, np.repeat(words.bounds[1:], width), 0)
    hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[offset : offset + len(hashes)]
    hashes, shingle_sets = mix64(hashes), []
    for row, n_words in enumerate(words.sizes.tolist()):
        start = words.bounds[row] + row * width
        if not n_words:
            hashes[start] = xxh3_64_intdigest(texts[row].as_py().encode())
        sorted_hashes = np.sort(hashes[start : start + max(n_words - width + 1, 1)])
        shingle_sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
    return shingle_sets


def compute_minhash(shingles: np.ndarray) -> np.ndarray:
    """Compute the MinHash sketch of a shingle set.

    The fraction of positions at which two sketches agree estimates the sets' Jaccard similarity.
    """
    hashes32 = shingles.astype(np.uint32)
    step = _HASH_BATCH_SIZE
    minima = [
        (_PERMUTATIONS * hashes32[i : i + step]).min(axis=1)
        for i in range(0, len(hashes32), step)
    ]
    return np.minimum.reduce(minima).astype(SKETCH_TYPE)


def jaccard_similarity(one: np.ndarray, other: np.ndarray) -> float:
    """Return the exact Jaccard similarity of two sorted shingle sets."""
    overlap = np.count_nonzero(
        other.take(np.searchsorted(other, one), mode="clip") == one
    )
    return overlap / (len(one) + len(other) - overlap)


def count_pairwise_overlaps(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of intersection sizes for all pairs of sets, with a zero diagonal."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    doc_freqs = np.diff(find_run_starts(shingles[order]), append=len(order))
    rows = np.repeat(np.arange(len(shingle_sets)), [*map(len, shingle_sets)])[order]
    rows = rows[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = sizes_to_offsets(doc_freqs)
    step = max(_CELLS_AT_ONCE // len(shingle_sets), 1)
    overlaps = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for start in range(0, len(doc_freqs), step):
        counts = doc_freqs[start : start + step]
        columns = np.repeat(np.arange(len(counts)), counts)
        incidence = np.zeros((len(shingle_sets), len(counts)), np.float32)
        incidence[rows[offsets[start] :][: len(columns)], columns] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlaps, 0)
    return overlaps
