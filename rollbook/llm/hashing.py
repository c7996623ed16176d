"""Vectorised 64-bit hashing of short strings, with hash tables and frequency counts.

Strings with equal hashes are treated as equal. A lookup against a million keys gives a false
positive about once per 2 * 10^13 distinct strings.
"""

from dataclasses import dataclass, field

import numpy as np
from xxhash import xxh3_64_intdigest

from rollbook.llm.arrays import find_run_starts

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_SPAN_BYTES = 64
NOT_FOUND = -1


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each byte span of ``data``. Short spans are vectorised, eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))

    def read_uint64(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return uint64_view[offsets] & _LOW_BYTE_MASKS.take(remaining, mode="clip")

    hashes = mix64(
        sizes.astype(np.uint64) * GOLDEN_RATIO_64 ^ read_uint64(starts, sizes)
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _SHORT_SPAN_BYTES, 8):
        if not len(pending):
            break
        remaining = sizes[pending] - offset
        hashes[pending] = mix64(
            hashes[pending] ^ read_uint64(starts[pending] + offset, remaining)
        )
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxh3_64_intdigest(
            data[starts[span] : starts[span] + sizes[span]]
        )
    return hashes


def _slot_mask(capacity: int) -> int:
    """Return the slot bitmask for a power-of-two table with a load factor of at most 0.5."""
    return (1 << max(2 * capacity - 1, 1).bit_length()) - 1


class HashTable:
    """An open-addressing map from up to ``capacity`` hashes to non-negative integers."""

    def __init__(self, capacity: int, value_type: type = np.int32):
        self.room = capacity
        self._mask = _slot_mask(capacity)
        self._keys = np.zeros(self._mask + 1, np.uint64)
        self._values = np.full(self._mask + 1, NOT_FOUND, value_type)

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray | None = None) -> "HashTable":
        """Build a table mapping distinct keys to ``values``, or to their indices by default."""
        values = np.arange(len(keys), dtype=np.int32) if values is None else values
        table = cls(len(keys), values.dtype.type)
        table.add(keys, values)
        return table

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's value, or ``NOT_FOUND``."""
        slots = keys.view(np.int64) & self._mask
        values = self._values.take(slots)
        probing = np.flatnonzero(
            (values != NOT_FOUND) & (self._keys.take(slots) != keys)
        )
        slots = slots[probing]
        while len(probing):
            slots = (slots + 1) & self._mask
            values[probing] = found = self._values.take(slots)
            is_collision = (found != NOT_FOUND) & (
                self._keys.take(slots) != keys[probing]
            )
            probing = probing[is_collision]
            slots = slots[is_collision]
        return values

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert keys, which must be distinct and not already in the table."""
        if len(keys) > self.room:
            raise OverflowError("the hash table is full")
        self.room -= len(keys)
        slots = keys.view(np.int64) & self._mask
        while len(keys):
            is_free = self._values[slots] == NOT_FOUND
            self._keys[slots[is_free]] = keys[is_free]
            inserted = is_free & (self._keys[slots] == keys)
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) & self._mask


class HashIndexer:
    """Assigns zero-based indices to up to ``capacity`` hashes, in insertion order.

    Hashes are stored contiguously and slots hold only indices, so an empty slot takes four bytes.
    """

    def __init__(self, capacity: int):
        self.room = capacity
        self._mask = _slot_mask(capacity)
        self._keys = np.zeros(capacity + 1, np.uint64)
        self._numbers = np.full(self._mask + 1, NOT_FOUND, np.int32)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index, or ``NOT_FOUND``."""
        slots = keys.view(np.int64) & self._mask
        indices = self._numbers.take(slots)
        probing = np.flatnonzero(
            (indices != NOT_FOUND) & (self._keys.take(indices) != keys)
        )
        while len(probing):
            slots[probing] += 1
            indices[probing] = found = self._numbers.take(slots[probing] & self._mask)
            probing = probing[
                (found != NOT_FOUND) & (self._keys.take(found) != keys[probing])
            ]
        return indices

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Insert keys, which must be distinct and not yet indexed, and return their indices."""
        if len(keys) > self.room:
            raise OverflowError("the numbering is full")
        start_index = len(self._keys) - 1 - self.room
        self.room -= len(keys)
        indices = pending = np.arange(
            start_index, start_index + len(keys), dtype=np.int32
        )
        self._keys[indices], slots = keys, keys.view(np.int64) & self._mask
        while len(pending):
            is_free = self._numbers[slots] == NOT_FOUND
            self._numbers[slots[is_free]] = pending[is_free]
            is_collision = self._numbers[slots] != pending
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) & self._mask
        return indices


@dataclass(frozen=True)
class FrequentKeys:
    """A mergeable Misra-Gries summary: at most ``capacity`` keys, each with a count and a value.

    Counts are underestimated by at most ``error``, which is bounded by total count / ``capacity``.
    """

    capacity: int
    keys: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    counts: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    values: np.ndarray = field(default_factory=lambda: np.empty(0, np.int8))
    error: int = 0

    def merge(self, other: "FrequentKeys") -> "FrequentKeys":
        keys = np.concatenate([self.keys, other.keys])
        order = np.argsort(keys, kind="stable")
        starts = find_run_starts(keys[order])
        counts = np.add.reduceat(
            np.concatenate([self.counts, other.counts])[order], starts
        )
        num_excess = len(counts) - self.capacity
        cutoff = (
            int(np.partition(counts, num_excess - 1)[num_excess - 1])
            if num_excess > 0
            else 0
        )
        retained_indices = order[starts[counts > cutoff]]
        values = np.concatenate([self.values, other.values])
        return FrequentKeys(
            self.capacity,
            keys[retained_indices],
            counts[counts > cutoff] - cutoff,
            values[retained_indices] if len(values) else values,
            self.error + other.error + cutoff,
        )
