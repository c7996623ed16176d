"""Split texts into words, defined as runs of ASCII letters, digits and non-ASCII characters."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.arrays import Ragged
from rollbook.llm.hashing import hash_spans


def is_ascii_alphanumeric(data: np.ndarray) -> np.ndarray:
    # Unsigned bytes wrap around, so one comparison tests both ends of a range.
    return ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10)


def hash_words(texts: pa.Array) -> Ragged:
    """Return each text's word hashes in order, lowercasing ASCII letters before hashing."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    padded = Ragged.of_bytes(pc.binary_join_element_wise(texts, empty, space))
    data = padded.values | (padded.values - ord("A") < 26) * np.uint8(0x20)
    in_word = is_ascii_alphanumeric(data) | (data >= 0x80)
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Ragged(
        hash_spans(data, starts, ends - starts), np.searchsorted(starts, padded.bounds)
    )
