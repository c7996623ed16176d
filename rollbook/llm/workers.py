"""Utilities for running NumPy code over Arrow batches in Spark's Python workers."""

import ctypes
import io
import pickle
import sys
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import rollbook
from rollbook.llm.arrays import sizes_to_offsets
from rollbook.scratch import (
    get_application_folder,
    materialise_with_metrics,
    scratch_scope,
)
from rollbook.sources.folders import Folder

type Batches = Iterator[pa.RecordBatch]

# Process text in slices small enough for their arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 128
_MERGE_FAN_IN = 8
_OFF_HEAP_LIMIT_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20,
    "parquet.hadoop.vectored.io.enabled": False,
}

_shipped_apps: set[str] = set()
_ship_lock = Lock()
# malloc_trim is only available in glibc.
_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so that workers can import it without having it installed."""
    sc = spark.sparkContext
    package_dir = Path(rollbook.__file__).parent
    with _ship_lock:
        # A package that isn't a directory came from an archive, which spark-submit distributes.
        if sc.applicationId not in _shipped_apps and package_dir.is_dir():
            app_dir = get_application_folder(spark)
            zip_name = f"rollbook-{uuid.uuid4().hex}.zip"
            Folder(spark, app_dir).write(zip_name, _zip_package(package_dir))
            sc.addPyFile(f"{app_dir}/{zip_name}")
            _shipped_apps.add(sc.applicationId)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package and limit the use of off-heap memory, which can't be spilled to disk.

    By default an Arrow batch of texts can reach 64 MB, and each task holds several off-heap copies:
    as Arrow vectors, as an IPC message, and in the Python worker. Vectored Parquet reads also
    retain an off-heap buffer per thread, as large as a row group's texts. These configs are read at
    execution time, so they remain set on the session. Existing values are not overridden.
    """
    ship_package(spark)
    for name, value in _OFF_HEAP_LIMIT_CONF.items():
        if all(
            spark.conf.get(key, None) is None for key in (name, f"spark.hadoop.{name}")
        ):
            spark.conf.set(name, value)


def release_memory() -> None:
    """Return freed memory to the OS, since allocators retain it and workers outlive their tasks."""
    pa.default_memory_pool().release_unused()
    if _malloc_trim:
        _malloc_trim(ctypes.c_size_t(0))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield lists of columns in ``schema`` order."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def rebatch(
    batches: Iterable[pa.RecordBatch],
    size_fn: Callable[[pa.RecordBatch], np.ndarray],
    limit: int,
) -> Batches:
    """Repack rows into batches as full as ``limit`` allows, regardless of the input batching."""
    buffered, remaining = [], limit
    for batch in batches:
        offsets = sizes_to_offsets(size_fn(batch))
        start = 0
        while start < len(batch):
            max_stop = (
                int(np.searchsorted(offsets, offsets[start] + remaining, "right")) - 1
            )
            stop = max(max_stop, start if buffered else start + 1)
            buffered.append(batch[start:stop])
            remaining = remaining - (offsets[stop] - offsets[start])
            start = stop
            if stop < len(batch):
                yield _drain_batches(buffered)
                remaining = limit
    if buffered:
        yield _drain_batches(buffered)


def _drain_batches(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the batches and clear the list, so the rows aren't kept in memory twice."""
    combined = pa.concat_batches(buffered)
    buffered.clear()
    return combined


def estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    """Estimate each row's size in a worker as its ``text`` bytes plus a fixed overhead."""
    return pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Batches:
    """Repack rows into batches of at most ``limit`` bytes. An oversized row gets its own batch."""
    return rebatch(batches, estimate_row_bytes, limit)


def split_batches_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Split each batch wherever the value of ``key`` changes."""
    for batch in batches:
        keys = batch[key].to_numpy()
        boundaries = (np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()
        for start, stop in zip([0, *boundaries], [*boundaries, len(keys)], strict=True):
            if start < stop:
                yield batch[start:stop]


def rebatch_by_group(batches: Batches, key: str) -> Batches:
    """Repack rows sorted by ``key`` so that no group spans batches. Group size must be bounded."""
    remainder = None
    for batch in filter(len, batches):
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield batch[:last_group_start]
        remainder = batch[last_group_start:]
    if remainder is not None:
        yield remainder


def tree_aggregate[Summary](
    df: DataFrame,
    summarise: Callable[[Batches], Summary],
    merge: Callable[[Summary, Summary], Summary],
) -> Summary:
    """Aggregate each partition into a bounded-size summary, then merge the summaries in a tree.

    Neither a task nor the driver receives more than a few summaries. They are merged in partition
    order, so the result is deterministic across retries.
    """

    def summarise_partition(batches: Batches):
        yield [TaskContext.get().partitionId()], [pickle.dumps(summarise(batches))]

    def merge_summaries(table: pa.Table) -> Summary:
        summaries = table.sort_by("place")["summary"]
        return reduce(
            merge, (pickle.loads(summary.as_buffer()) for summary in summaries)
        )

    def merge_group(table: pa.Table) -> pa.Table:
        return pa.table(
            {
                "place": table["parent"][:1],
                "summary": [pickle.dumps(merge_summaries(table))],
            }
        )

    schema = "place BIGINT, summary BINARY"
    with scratch_scope(df.sparkSession):
        partials, max_index = materialise_with_metrics(
            map_batches(df, summarise_partition, schema), "max(place)"
        )
        if max_index is None:
            return summarise(iter(()))
        while max_index >= _MERGE_FAN_IN:
            with_parent = partials.selectExpr(
                "*", f"place DIV {_MERGE_FAN_IN} AS parent"
            )
            partials = with_parent.groupBy("parent").applyInArrow(merge_group, schema)
            max_index //= _MERGE_FAN_IN
        return merge_summaries(partials.toArrow())
