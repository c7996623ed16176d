"""Store token ids as Arrow stream files of fixed-length sequences, for random access in training.

A store is a folder of shards plus a Parquet ``manifest`` that lists them in order. Each shard has:

* ``<shard>.arrows``: batches of the fixed-size lists ``input_ids``, ``attention_mask`` (false on
  padding) and ``document_start``. Documents are concatenated, and only the last sequence is padded;
* ``<shard>.index.arrows``: each document's ``doc_id``, ``offset`` in the shard and ``n_tokens``.
"""

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    from_fixed_lists,
    to_fixed_lists,
)
from rollbook.llm.corpus import select_texts
from rollbook.llm.stream_files import (
    RandomAccessStream,
    get_task_attempt_name,
    read_stream,
    open_stream_writer,
)
from rollbook.llm.tokenizer import Tokenizer
from rollbook.llm.workers import (
    SLICE_BYTES,
    Batches,
    map_batches,
    rebatch,
    rebatch_by_text_size,
)
from rollbook.operators.frames import extend, alias_expressions
from rollbook.operators.skew import get_shuffle_partitions

_INDEX_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "offset": pa.int64(), "n_tokens": pa.int64()}
)
_SHARD_SCHEMA = (
    "place INT, shard STRING, n_documents BIGINT, n_tokens BIGINT, n_sequences BIGINT"
)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    batch_sequences: int = 128,
    order: Sequence[str] = ("doc_id",),
) -> None:
    """Tokenize each text, append ``end_id``, and write a new store sorted by the ``order`` columns.

    An empty or null text is stored as just ``end_id``. Nulls sort first, and ties are broken by a
    hash of the id and the text. Token ids use 16 bits if the vocabulary fits, and 32 otherwise. An
    empty input produces a store with no shards.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        Tokenizer.from_file(tokenizer_path)
    )

    def write_shard(batches: Batches):
        text_batches = rebatch_by_text_size(batches)
        if (first_batch := next(text_batches, None)) is None:
            return
        id_dtype = (
            np.uint16 if max(tokenizer.value.size - 1, end_id) < 1 << 16 else np.uint32
        )
        batcher = _SequenceBatcher(id_dtype, sequence_length, batch_sequences)
        shard_name = get_task_attempt_name()
        n_documents = n_tokens = 0
        with (
            open_stream_writer(
                f"{folder}/{shard_name}.arrows", batcher.schema
            ) as sequence_writer,
            open_stream_writer(
                f"{folder}/{shard_name}.index.arrows", _INDEX_SCHEMA
            ) as index_writer,
        ):
            for text_batch in chain([first_batch], text_batches):
                ids = tokenizer.value.encode(text_batch["text"], end_id)
                index_columns = [
                    text_batch["doc_id"],
                    n_tokens + ids.bounds[:-1],
                    ids.sizes,
                ]
                index_writer.write(pa.record_batch(index_columns, schema=_INDEX_SCHEMA))
                n_documents, n_tokens = n_documents + len(ids), n_tokens + len(
                    ids.values
                )
                for batch in batcher.add(ids):
                    sequence_writer.write(batch)
            for batch in batcher.finish():
                sequence_writer.write(batch)
        yield first_batch["place"][:1], [shard_name], [n_documents], [n_tokens], [
            -(-n_tokens // sequence_length)
        ]

    sort_keys = {
        f"key{i}": key for i, key in enumerate([*order, "xxhash64(doc_id, text)"])
    }
    sorted_docs = (
        select_texts(docs, *alias_expressions(**sort_keys))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with_partition_id = sorted_docs.selectExpr(
        "doc_id", "text", "spark_partition_id() AS place"
    )
    manifest = extend(
        map_batches(with_partition_id, write_shard, _SHARD_SCHEMA),
        first_token="sum(n_tokens) OVER (ORDER BY place) - n_tokens",
        first_sequence="sum(n_sequences) OVER (ORDER BY place) - n_sequences",
    )
    manifest.drop("place").write.parquet(f"{folder}/manifest")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, the global token offset ``start``, ``n_tokens`` and ``ids`` per document.

    ``ids`` is a single binary value of little-endian unsigned 32-bit integers.
    """

    def read_shards(batches: Batches):
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            reader = TokenShardReader(f"{folder}/{entry['shard']}")
            for index_batch, ids in reader.documents():
                starts = index_batch["offset"].to_numpy() + entry["first_token"]
                yield index_batch["doc_id"], starts, index_batch[
                    "n_tokens"
                ], ids.to_binary()

    manifest = spark.read.parquet(f"{folder}/manifest")
    partitioned_manifest = manifest.repartitionByRange(
        get_shuffle_partitions(manifest), "first_token"
    )
    schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    return map_batches(partitioned_manifest, read_shards, schema)


class TokenShardReader:
    """Reads one shard, given its path without the file extension. Needs no Spark session."""

    def __init__(self, location: str):
        self._location = location
        self._stream = RandomAccessStream(f"{location}.arrows")
        self._batch_ids = from_fixed_lists(self._stream.batch(0)["input_ids"]).size

    def sequence(self, index: int) -> dict[str, pa.Array]:
        """Return the token ids and masks of a sequence as views of the file."""
        row = self._stream.row(index)
        return {name: row[name].flatten() for name in row.column_names}

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, which may span multiple sequences."""
        first_batch_index, offset = divmod(start, self._batch_ids)
        batches = map(
            self._stream.batch, range(first_batch_index, -(-stop // self._batch_ids))
        )
        chunks = [from_fixed_lists(batch["input_ids"]).ravel() for batch in batches]
        return np.concatenate(chunks, dtype=np.uint32)[offset : offset + stop - start]

    def documents(self) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
        """Yield batches of the index, each with the token ids of its documents."""
        index_stream = read_stream(f"{self._location}.index.arrows")
        for index_batch in rebatch(
            index_stream, lambda batch: batch["n_tokens"].to_numpy(), SLICE_BYTES
        ):
            start = index_batch["offset"][0].as_py()
            offsets = sizes_to_offsets(index_batch["n_tokens"].to_numpy())
            yield index_batch, Ragged(self.ids(start, start + offsets[-1]), offsets)


class _SequenceBatcher:
    """Buffers concatenated documents and splits them into batches of fixed-length sequences."""

    def __init__(self, id_dtype: type, length: int, batch_sequences: int):
        self._length = length
        self._batch_ids = length * batch_sequences
        self._ids = np.empty(0, id_dtype)
        self._starts = np.empty(0, bool)
        self.schema = self._take(0).schema

    def add(self, documents: Ragged) -> Iterator[pa.RecordBatch]:
        start_mask = np.zeros(len(documents.values), bool)
        start_mask[documents.bounds[:-1]] = True
        self._ids = np.concatenate(
            [self._ids, documents.values.astype(self._ids.dtype)]
        )
        self._starts = np.concatenate([self._starts, start_mask])
        while len(self._ids) >= self._batch_ids:
            yield self._take(self._batch_ids)

    def finish(self) -> Iterator[pa.RecordBatch]:
        if len(self._ids):
            yield self._take(len(self._ids))

    def _take(self, n_tokens: int) -> pa.RecordBatch:
        def to_padded_sequences(values: np.ndarray) -> pa.Array:
            padded = np.pad(values, (0, -n_tokens % self._length))
            return to_fixed_lists(padded.reshape(-1, self._length))

        columns = {
            "input_ids": to_padded_sequences(self._ids[:n_tokens]),
            "attention_mask": to_padded_sequences(np.ones(n_tokens, bool)),
            "document_start": to_padded_sequences(self._starts[:n_tokens]),
        }
        self._ids, self._starts = self._ids[n_tokens:], self._starts[n_tokens:]
        return pa.record_batch(columns)
