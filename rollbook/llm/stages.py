"""Run a corpus through a resumable pipeline of checkpointed stages.

Each stage writes Parquet to ``<output>/<stage>/<key>-<attempt>``. The key is a fingerprint of the
corpus files and the stage names so far. A folder is complete only if it has Spark's ``_SUCCESS``
marker, and every attempt writes to a new folder, so partial output is never read or overwritten.
"""

import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.corpus import read_documents
from rollbook.scratch import scratch_scope
from rollbook.sources.folders import Folder, write_marked

type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

logger = logging.getLogger(__name__)


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    corpus: str,
    output: str,
    keep_all: bool = False,
) -> str:
    """Run each named stage on the previous stage's output and return the final output location.

    The run resumes after the last completed stage in ``output`` for the same corpus. Changes to a
    stage's code are not detected, so they require a new name or a new ``output``. Intermediate
    output written by this call is deleted once the next stage completes, unless ``keep_all`` is set.
    """
    if not stages:
        raise ValueError("a run needs at least one stage")
    docs = read_documents(spark, corpus)
    output_folder = Folder(spark, output)
    prefixes = _build_stage_prefixes(docs, [name for name, _ in stages])
    n_completed, location = _progress(output_folder, prefixes)
    previous_folder = None
    for (name, stage), prefix in zip(
        stages[n_completed:], prefixes[n_completed:], strict=True
    ):
        input_df = spark.read.parquet(location) if location else docs
        attempt_folder = output_folder.new_child(f"{prefix}-{uuid.uuid4().hex}")
        with scratch_scope(spark):
            write_marked(
                stage(spark, input_df, corpus), attempt_folder.location, "append"
            )
        logger.info("%s is complete in %s", name, attempt_folder.location)
        if previous_folder and not keep_all:
            previous_folder.remove()
        previous_folder = attempt_folder
        location = attempt_folder.location
    return location


def _build_stage_prefixes(docs: DataFrame, stage_names: Sequence[str]) -> list[str]:
    """Return the ``<stage>/<key>`` prefix for each stage, reading only the corpus's file metadata."""
    file_hash_expr = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
    fingerprint = docs.selectExpr(f"bit_xor(DISTINCT {file_hash_expr})").first()[0]
    hasher = hashlib.sha256(str(fingerprint).encode())
    prefixes = []
    for name in stage_names:
        hasher.update(f"/{name}".encode())
        prefixes.append(f"{name}/{hasher.hexdigest()[:16]}")
    return prefixes


def _progress(output_folder: Folder, prefixes: Sequence[str]) -> tuple[int, str | None]:
    """Return the number of stages that can be skipped and the output location of the last one."""
    for n_completed in range(len(prefixes), 0, -1):
        if markers := output_folder.glob(f"{prefixes[n_completed - 1]}-*/_SUCCESS"):
            return n_completed, markers[0].removesuffix("/_SUCCESS")
    return 0, None
