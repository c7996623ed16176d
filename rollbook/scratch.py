"""Intermediate results, kept as Parquet in the shared folder named by ``spark.checkpoint.dir``.

A written table outlives any executor, and it has a measured size, so Spark can tell whether it may
be broadcast. It also stays as it is when the tables that it came from are written to.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rollbook.session import is_local
from rollbook.sources.folders import Folder, OwnFolder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[tuple[str, str], str] = {}
_lock = Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="rollbook-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def _create_scratch_folder(spark: SparkSession) -> OwnFolder:
    return Folder(spark, get_checkpoint_folder(spark)).new_child(
        f"rollbook-{uuid.uuid4().hex}"
    )


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's scratch folder, which is deleted when the application exits."""
    cache_key = (spark.sparkContext.applicationId, get_checkpoint_folder(spark))
    with _lock:
        if cache_key not in _application_folders:
            folder = _create_scratch_folder(spark)
            folder.remove_at_exit()
            _application_folders[cache_key] = folder.location
        return _application_folders[cache_key]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate results when the block exits instead of at application exit.

    DataFrames materialized inside the block can't be used after it.
    """
    folder = _create_scratch_folder(spark)
    token = _scope.set(folder.location)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def new_scratch_location(spark: SparkSession) -> str:
    """Return a unique, unused path in the current scratch folder."""
    return f"{_scope.get() or get_application_folder(spark)}/{uuid.uuid4().hex}"


def _stored(rows: DataFrame, location: str, spark: SparkSession) -> DataFrame:
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write the rows to Parquet and read them back, in ``spark`` if given or else their session."""
    spark = spark or rows.sparkSession
    return _stored(rows, new_scratch_location(spark), spark)


def materialise_with_metrics(
    rows: DataFrame,
    *aggregates: str,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[Any, ...]:
    """Return the materialized rows, followed by the SQL aggregates observed during the write."""
    observation = Observation()
    metrics = [
        F.expr(aggregate).alias(f"total_{i}") for i, aggregate in enumerate(aggregates)
    ]
    return store(rows.observe(observation, *metrics)), *observation.get.values()


class IterationCheckpointer:
    """Checkpoints each iteration of a loop, deleting the previous checkpoint after each write."""

    def __init__(self) -> None:
        self._folder: OwnFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        previous_folder = self._folder
        parent = Folder(spark, _scope.get() or get_application_folder(spark))
        self._folder = parent.new_child(uuid.uuid4().hex)
        checkpointed_df = _stored(rows, f"{self._folder.location}/rows", spark)
        if previous_folder:
            previous_folder.remove()
        return checkpointed_df
