"""Read and write Arrow IPC stream files directly from tasks, on any PyArrow filesystem."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(use_mmap=True), os.path.abspath(
            location.removeprefix("file:")
        )
    return fs.FileSystem.from_uri(location)


def get_task_attempt_name() -> str:
    """Return a shard name that is unique to this task attempt.

    A file is visible only once its name is in the task's committed output, so files written by
    failed or discarded speculative attempts are never read.
    """
    return f"shard-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"


@contextmanager
def open_stream_writer(
    location: str, schema: pa.Schema
) -> Iterator[pa.ipc.RecordBatchStreamWriter]:
    filesystem, path = _resolve_filesystem(location)
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_stream(
        sink, schema
    ) as writer:
        yield writer


def read_stream(location: str) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(location)
    with filesystem.open_input_file(path) as source:
        yield from pa.ipc.open_stream(source)


class RandomAccessStream:
    """Random-access reader for a stream of fixed-width columns where only the last batch is partial.

    A stream has no footer, but such batches are stored at a fixed byte stride. Local files are
    memory-mapped, so their reads are zero-copy.
    """

    def __init__(self, location: str):
        filesystem, path = _resolve_filesystem(location)
        self._source = filesystem.open_input_file(path)
        self._schema = pa.ipc.read_schema(pa.ipc.read_message(self._source))
        self._start = self._source.tell()
        self.batch_rows = len(self._next_batch())
        self._stride = self._source.tell() - self._start

    def _next_batch(self) -> pa.RecordBatch:
        return pa.ipc.read_record_batch(pa.ipc.read_message(self._source), self._schema)

    def batch(self, index: int) -> pa.RecordBatch:
        self._source.seek(self._start + index * self._stride)
        return self._next_batch()

    def row(self, index: int) -> pa.RecordBatch:
        return self.batch(index // self.batch_rows).slice(index % self.batch_rows, 1)
