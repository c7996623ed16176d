"""Helpers for creating Spark sessions and running independent steps concurrently."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state has a row per student or event, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": _STATE_STORE_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # One load overflows the default codegen cache, and streaming repeats the load every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Building ICU case mappings blocks all tasks on a new JVM for seconds; Java's need no setup.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Spark regenerates the plan description after every stage, and roster checks have large plans.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the jobs' session. Omit ``master`` to take it from ``spark-submit``."""
    builder = SparkSession.builder.appName("rollbook").config(
        map={**_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return a copy of the session with config ``overrides`` that don't affect the original."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_conf.get(name) != value:
            session.conf.set(name, value)
    return session


@contextmanager
def share_with_session(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Expose the rows to another session through a global temp view, without copying them."""
    view = f"rows_{uuid.uuid4().hex}"
    database = spark.conf.get("spark.sql.globalTempDatabase")
    rows.createGlobalTempView(view)
    try:
        yield spark.table(f"{database}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that straggler tasks don't leave the cluster idle.

    Returns their results in order. Waits for all steps to finish before raising the first failure.
    """
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [pool.submit(copy_context().run, wrap_target(step)) for step in steps]
    return [future.result() for future in futures]


@contextmanager
def run_in_background(spark: SparkSession, step: Callable[[], Any]) -> Iterator[Future]:
    """Run a step in a background thread. On exit, wait for it and propagate any failure."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
        yield future
    future.result()
