"""A vector-approximation file (Weber et al. 1998) for inner products of integer vectors.

``<shard>.cells.arrows`` stores each component's grid cell index in a few bits and is scanned in
full. ``<shard>.vectors.arrows`` stores the exact vectors in small pages that are read on demand.
"""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from rollbook.llm.arrays import from_fixed_lists, to_fixed_lists
from rollbook.llm.stream_files import (
    RandomAccessStream,
    read_stream,
    open_stream_writer,
)

MAX_SCORE = np.iinfo(np.int64).max
_PAGE_ROWS = 128
_BOUNDS_BATCH_SIZE = 1 << 20


@dataclass
class TopK:
    """A query and its running top ``k`` results, ordered by descending score, then ascending id."""

    vector: np.ndarray
    k: int
    excluded_id: int | None = None
    ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    vectors_read: int = 0

    @property
    def needed(self) -> float:
        """The minimum score a candidate needs to enter the top ``k``."""
        return float(self.scores[-1]) if len(self.scores) == self.k else -np.inf

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        self.vectors_read += len(ids)
        ids = np.append(self.ids, ids)
        scores = np.append(self.scores, scores)
        top_indices = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[top_indices], scores[top_indices]


def write_va_file(
    path_prefix: str, ids: np.ndarray, vectors: np.ndarray, bits: int
) -> None:
    """Write a shard's cells and vectors files.

    Cell edges are the average of the equal-width and equal-frequency bin edges.
    """
    quantiles = np.arange(1, 2**bits) / 2**bits
    num_dims = vectors.shape[1]
    cells = np.empty(vectors.shape, np.uint8)
    grid = np.zeros((2, num_dims, 2**bits))
    for dim, values in enumerate(vectors.T.astype(np.float64)):
        ordered = np.sort(values)
        edges = (
            np.quantile(ordered, quantiles) + ordered[0] + np.ptp(ordered) * quantiles
        ) / 2
        cells[:, dim] = np.searchsorted(edges, values)
        # Tighten each cell's bounds to the min and max of the values it contains.
        ends = np.searchsorted(ordered, edges, "right")
        grid[0, dim] = ordered.take(np.append(0, ends), mode="clip")
        grid[1, dim] = ordered[np.append(ends, len(ordered)) - 1]
    cell_bits = np.unpackbits(cells[:, :, None], axis=2, count=bits, bitorder="little")
    packed = np.packbits(cell_bits.reshape(len(ids), -1), axis=1)

    metadata = {"bits": str(bits), "grid": grid.astype("<f8").tobytes()}
    batch = pa.record_batch(
        {"vec_id": ids, "cells": to_fixed_lists(packed)}, metadata=metadata
    )
    with open_stream_writer(f"{path_prefix}.cells.arrows", batch.schema) as writer:
        writer.write(batch)
    vector_table = pa.table({"vector": to_fixed_lists(vectors)})
    with open_stream_writer(
        f"{path_prefix}.vectors.arrows", vector_table.schema
    ) as writer:
        writer.write_table(vector_table, _PAGE_ROWS)


class VaFile:
    """Searches one shard, using the negated inner product as the distance."""

    def __init__(self, path_prefix: str):
        (batch,) = read_stream(f"{path_prefix}.cells.arrows")
        bits = int(batch.schema.metadata[b"bits"])
        low, high = np.frombuffer(batch.schema.metadata[b"grid"], "<f8").reshape(
            2, -1, 2**bits
        )
        cell_bits = np.unpackbits(
            from_fixed_lists(batch["cells"]), axis=1, count=len(low) * bits
        )
        cells = np.packbits(
            cell_bits.reshape(len(batch), -1, bits), axis=2, bitorder="little"
        )[..., 0]
        dims = np.arange(len(low))
        self._ids = batch["vec_id"].to_numpy()
        self._centres = ((high + low) / 2)[dims, cells]
        # The second term allows for floating-point rounding error in the bounds.
        self._radii = ((high - low) / 2 + (abs(high) + abs(low)) * 1e-10)[dims, cells]
        self._largest = np.maximum(abs(high), abs(low)).max(axis=1)

        self._pages = RandomAccessStream(f"{path_prefix}.vectors.arrows")
        self._vectors = np.empty(cells.shape, np.int64)
        self._is_read = np.zeros(len(batch), bool)

    def search(self, queries: list[TopK]) -> None:
        """Update each query's top-k results in place with matches from this shard."""
        num_dims = len(self._largest)
        block_size = max(_BOUNDS_BATCH_SIZE // len(self._ids), 1)
        for start in range(0, len(queries), block_size):
            block = queries[start : start + block_size]
            matrix = np.zeros((len(block), num_dims), np.int64)
            for row, query in zip(matrix, block, strict=True):
                row[: len(query.vector)] = query.vector[:num_dims]
            float_matrix = matrix.astype(np.float64)
            estimates = float_matrix @ self._centres.T
            margins = abs(float_matrix) @ self._radii.T
            for query, vector, estimate, margin in zip(
                block, matrix, estimates, margins, strict=True
            ):
                lower = np.minimum(estimate - margin, MAX_SCORE)
                upper = estimate + margin
                self._refine(query, vector, lower, np.maximum(upper, -MAX_SCORE))

    def _refine(
        self, query: TopK, vector: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ) -> None:
        """Compute exact scores for candidates in descending order of their ``upper`` score bound.

        The batch size doubles each round, until no remaining candidate can enter the top k.
        """
        candidates = np.flatnonzero(upper >= query.needed)
        if query.excluded_id is not None:
            candidates = candidates[self._ids[candidates] != query.excluded_id]
        if len(candidates) > query.k:
            candidates = candidates[
                upper[candidates] >= np.partition(lower[candidates], -query.k)[-query.k]
            ]
        candidates = candidates[np.argsort(-upper[candidates])]
        batch_size = 2 * query.k
        may_overflow = abs(vector.astype(np.float64)) @ self._largest >= MAX_SCORE / 2
        while len(candidates := candidates[upper[candidates] >= query.needed]):
            exact_vectors = self._read(candidates[:batch_size])
            if may_overflow:
                scores = (exact_vectors.astype(object) @ vector.astype(object)).clip(
                    -MAX_SCORE, MAX_SCORE
                )
            else:
                scores = exact_vectors @ vector
            query.offer(self._ids[candidates[:batch_size]], scores.astype(np.int64))
            candidates = candidates[batch_size:]
            batch_size = 2 * batch_size

    def _read(self, indices: np.ndarray) -> np.ndarray:
        page_size = self._pages.batch_rows
        for page in set((indices[~self._is_read[indices]] // page_size).tolist()):
            page_slice = slice(page * page_size, (page + 1) * page_size)
            self._vectors[page_slice] = from_fixed_lists(
                self._pages.batch(page)["vector"]
            )
            self._is_read[page_slice] = True
        return self._vectors[indices]
