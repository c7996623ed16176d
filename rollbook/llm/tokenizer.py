"""A wrapper for tokenizers and SentencePiece vocabularies that caches token ids per pre-token.

A *pre-token* is a span of text whose boundaries no token crosses: a word with its leading
whitespace, or a trailing comma or period. A text's ids are the concatenated ids of its pre-tokens.
"""

import json
import os
from array import array
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from rollbook.llm.arrays import Ragged, sizes_to_offsets, concat_ranges
from rollbook.llm.hashing import NOT_FOUND, HashIndexer, mix64, hash_spans
from rollbook.llm.words import is_ascii_alphanumeric

_CACHED_PRE_TOKENS = 1 << 21
_CACHED_IDS = 1 << 23
_PRE_TOKENS_PER_TEXT = 64
# Keep batches small: the library's encodings use many times more memory than the ids alone.
_TEXTS_PER_CALL = 32


@dataclass(frozen=True)
class PreTokens:
    """Byte spans of ``data``. ``opens`` flags each text's first, which may encode differently."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    opens: np.ndarray
    hashes: np.ndarray

    def take(self, indices: np.ndarray) -> "PreTokens":
        columns = ("starts", "sizes", "opens", "hashes")
        return replace(self, **{name: getattr(self, name)[indices] for name in columns})

    def strings(self) -> list[str]:
        data = self.data.tobytes()
        ends = (self.starts + self.sizes).tolist()
        return [
            data[a:b].decode() for a, b in zip(self.starts.tolist(), ends, strict=True)
        ]


def _find_pre_token_starts(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 bytes at which a pre-token starts."""
    # Non-ASCII whitespace and SentencePiece's space marker have a lead byte of C2 or E1 to E3.
    ends_non_space = data > 0x20
    ends_non_space[1:] &= data[:-1] != 0xC2
    ends_non_space[2:] &= data[:-2] - 0xE1 > 2
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_punct = (data == ord(",")) | (data == ord("."))
    mask = np.zeros(len(data), bool)
    mask[1:] = is_space[1:] & ends_non_space[:-1] | is_punct[
        1:
    ] & is_ascii_alphanumeric(data[:-1])
    return mask


def _no_token_spans_boundary(tokens: list[str]) -> bool:
    return not _find_pre_token_starts(
        np.frombuffer("\0".join(tokens).encode(), np.uint8)
    ).any()


def _to_ragged(rows: list[list[int]]) -> Ragged:
    return Ragged(
        np.fromiter(chain.from_iterable(rows), np.uint32),
        sizes_to_offsets([*map(len, rows)]),
    )


class _JsonVocabulary:
    def __init__(self, content: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = tokenizers.Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        config = json.loads(content)
        vocabulary = self._library.get_vocab()
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        self.size = max(vocabulary.values()) + 1
        self.can_be_cut = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and vocabulary.keys() >= set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
            and not any(
                t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens
            )
            and _no_token_spans_boundary([token["content"] for token in added_tokens])
        )
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(self.size, np.int64)
        self._token_bytes[list(vocabulary.values())] = [*map(len, vocabulary)]
        for token in added_tokens:
            self._token_bytes[token["id"]] = len(token["content"].encode())

    def _ids(self, texts: list[str]) -> Ragged:
        parts = []
        for batch in batched(texts, _TEXTS_PER_CALL):
            encoded = self._library.encode_batch_fast(batch, add_special_tokens=False)
            parts.append(_to_ragged([encoding.ids for encoding in encoded]))
        return Ragged.joined(parts)

    def encode(self, pre_tokens: PreTokens) -> Ragged:
        if not self.can_be_cut:
            return self._ids(pre_tokens.strings())
        # The library is slow on many short texts, so concatenate pre-tokens wherever that
        # doesn't change their ids.
        data = pre_tokens.data[concat_ranges(pre_tokens.starts, pre_tokens.sizes)]
        offsets = sizes_to_offsets(pre_tokens.sizes)
        is_split = ~_find_pre_token_starts(data)[offsets[:-1]]
        is_split[::_PRE_TOKENS_PER_TEXT] = True
        chunks = (
            Ragged(data, offsets[np.append(is_split, True)])
            .to_binary()
            .cast(pa.string())
        )
        ids = self._ids(chunks.to_pylist()).values
        return Ragged(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )


class _SentencePieceVocabulary:
    def __init__(self, content: bytes):
        self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.size = self._library.get_piece_size()
        pieces = self._library.id_to_piece(list(range(self.size)))
        probe = "  A\tﬁ\n  "
        preserves_text = self._library.normalize(probe).replace("▁", " ") in (
            probe,
            " " + probe,
        )
        self.can_be_cut = preserves_text and _no_token_spans_boundary(
            [p.replace("▁", " ") for p in pieces]
        )

    def encode(self, pre_tokens: PreTokens) -> Ragged:
        # The library prepends a space to each text, so prefix non-initial pre-tokens with a dummy
        # letter and strip its ids afterwards.
        prefix_len = len(self._library.encode("a"))
        is_first = pre_tokens.opens.tolist()
        texts = [
            s if first else "a" + s
            for s, first in zip(pre_tokens.strings(), is_first, strict=True)
        ]
        rows = self._library.encode(texts, num_threads=1)
        return _to_ragged(
            [
                ids if first else ids[prefix_len:]
                for ids, first in zip(rows, is_first, strict=True)
            ]
        )


class Tokenizer:
    """A tokenizer loaded from a ``.json`` or ``.model`` file, with a bounded pre-token cache.

    Ids match the underlying library's, without BOS/EOS ids, truncation or padding. If tokens could
    cross pre-token boundaries, texts are encoded whole. Only the file content is pickled: when the
    tokenizer is broadcast, each worker reuses one instance, and its cache, across all its tasks.
    """

    def __init__(self, content: bytes, is_json: bool):
        self._content, self._is_json = content, is_json
        self._empty_cache(0)

    @classmethod
    def from_file(cls, path: str | os.PathLike) -> "Tokenizer":
        return cls(Path(path).read_bytes(), Path(path).suffix == ".json")

    def __reduce__(self):
        return Tokenizer, (self._content, self._is_json)

    @cached_property
    def _vocabulary(self) -> _JsonVocabulary | _SentencePieceVocabulary:
        return (_JsonVocabulary if self._is_json else _SentencePieceVocabulary)(
            self._content
        )

    @property
    def size(self) -> int:
        return self._vocabulary.size

    def split(self, texts: pa.Array) -> tuple[PreTokens, np.ndarray]:
        """Return the pre-tokens of all texts and each text's offsets into them."""
        text_bytes = Ragged.of_bytes(texts)
        data = text_bytes.values
        text_starts = text_bytes.bounds[:-1][text_bytes.sizes > 0]
        is_start = (
            _find_pre_token_starts(data)
            if self._vocabulary.can_be_cut
            else np.zeros(len(data), bool)
        )
        is_start[text_starts] = True
        starts = np.flatnonzero(is_start)
        sizes = np.diff(starts, append=len(data))
        is_first = np.zeros(len(starts), bool)
        is_first[np.searchsorted(starts, text_starts)] = True
        hashes = hash_spans(data, starts, sizes)
        hashes[is_first] = mix64(hashes[is_first])
        return PreTokens(data, starts, sizes, is_first, hashes), np.searchsorted(
            starts, text_bytes.bounds
        )

    def lengths(self, pre_tokens: PreTokens) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        return self._cached(pre_tokens)[1]

    def encode(self, texts: pa.Array, end_id: int) -> Ragged:
        """Return each text's token ids, followed by ``end_id``."""
        pre_tokens, offsets = self.split(texts)
        starts, sizes = self._cached(pre_tokens)
        ids = np.frombuffer(self._ids, np.uint32).take(concat_ranges(starts, sizes))
        offsets = sizes_to_offsets(sizes)[offsets]
        return Ragged(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )

    def _empty_cache(self, capacity: int) -> None:
        self._ids, self._bounds = array("I"), array("i", [0])
        self._entries = HashIndexer(capacity)

    def _cached(self, pre_tokens: PreTokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the cache offset and length of each pre-token's ids, encoding any cache misses.

        The cache is cleared when it is full.
        """
        hashes = pre_tokens.hashes
        if len(hashes) > self._entries.room or len(self._ids) > _CACHED_IDS:
            self._empty_cache(max(_CACHED_PRE_TOKENS, len(hashes)))
        entries = self._entries.get(hashes)
        misses = np.flatnonzero(entries == NOT_FOUND)
        if len(misses):
            new_hashes, first_idx, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            encoded = self._vocabulary.encode(pre_tokens.take(misses[first_idx]))
            new_entries = self._entries.add(new_hashes)
            self._bounds.extend((encoded.bounds[1:] + len(self._ids)).tolist())
            self._ids.frombytes(encoded.values.tobytes())
            entries[misses] = new_entries[inverse]
        offsets = np.frombuffer(self._bounds, np.int32)
        starts = offsets.take(entries)
        return starts, offsets[1:].take(entries) - starts
