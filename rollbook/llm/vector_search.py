"""Exact top-k search by inner product, over a folder of vector-approximation files.

Input rows have a ``vec_id`` and an integer array ``vector``. Rows with a null id, vector or
component are ignored. Shorter vectors are treated as zero-padded.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rollbook.llm.arrays import concat_ranges
from rollbook.llm.stream_files import get_task_attempt_name
from rollbook.llm.va_file import TopK, VaFile, write_va_file
from rollbook.llm.workers import Batches, map_batches, rebatch
from rollbook.operators.frames import extend, aggregate_by
from rollbook.operators.skew import get_shuffle_partitions
from rollbook.scratch import materialize

_MATCH_SCHEMA = "query BIGINT, query_id BIGINT, vec_id BIGINT, score BIGINT"


def quantise(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``vector``, which holds floor(scale * x) for each x in ``embedding``.

    Non-finite components become null, which excludes their rows from indexing and search.
    """
    component = f"if(abs(x) < double('inf'), floor({scale} * double(x)), NULL)"
    return embeddings.selectExpr(
        "vec_id", f"transform(embedding, x -> {component}) AS vector"
    )


def write_vector_index(
    vectors: DataFrame, index_dir: str, bits: int = 4, shard_components: int = 1 << 21
) -> None:
    """Index each partition's vectors without a shuffle, using ``bits`` (1 to 8) per component."""
    if not 1 <= bits <= 8:
        raise ValueError("a cell takes 1 to 8 bits")

    def write_shards(batches: Batches):
        for batch in rebatch(
            batches, lambda b: _get_vector_lengths(b) + 1, shard_components
        ):
            lengths = _get_vector_lengths(batch)
            shard = get_task_attempt_name()
            matrix = np.zeros((len(batch), max(lengths.max(), 1)), np.int64)
            flat_indices = concat_ranges(
                np.arange(len(batch)) * matrix.shape[1], lengths
            )
            matrix.ravel()[flat_indices] = batch["vector"].flatten().to_numpy()
            write_va_file(
                f"{index_dir}/{shard}", batch["vec_id"].to_numpy(), matrix, bits
            )
            yield [shard], [len(batch)]

    manifest = map_batches(
        _filter_valid_vectors(vectors), write_shards, "shard STRING, n_vectors BIGINT"
    )
    manifest.write.parquet(f"{index_dir}/manifest")


def search_vector_index(
    index_dir: str,
    queries: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_queries: int = 2048,
    task_shards: int = 64,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ranks start at 1, and ties go to the smaller ``vec_id``. Neither queries nor candidates are
    deduplicated. Scores that overflow 64 bits are clamped. Each task searches one group of shards
    for one block of queries, so neither side is broadcast and only the results are merged.
    """
    if k < 1:
        raise ValueError("k must be positive")
    manifest = queries.sparkSession.read.parquet(f"{index_dir}/manifest")
    num_groups = max(-(-manifest.count() // task_shards), 1)
    grouped = extend(manifest, shard_group=f"pmod(hash(shard), {num_groups})")
    shards = aggregate_by(grouped, ["shard_group"], shards="collect_list(shard)")

    def pack_query_blocks(batches: Batches):
        for batch in rebatch(batches, lambda b: np.ones(len(b), int), block_queries):
            yield [
                pa.ListArray.from_arrays([0, len(batch)], column)
                for column in batch.columns
            ]

    def search_shards(batches: Batches):
        for task in chain.from_iterable(batch.to_struct_array() for batch in batches):
            query_ids = task["ids"].values.to_numpy()
            results = [
                TopK(vector.values.to_numpy(), k, query_id if exclude_self else None)
                for query_id, vector in zip(
                    query_ids, task["vectors"].values, strict=True
                )
            ]
            for shard in task["shards"].as_py():
                VaFile(f"{index_dir}/{shard}").search(results)
            match_counts = [len(top_k.ids) for top_k in results]
            yield (
                np.repeat(task["queries"].values.to_numpy(), match_counts),
                np.repeat(query_ids, match_counts),
                np.concatenate([top_k.ids for top_k in results]),
                np.concatenate([top_k.scores for top_k in results]),
            )

    keyed_queries = extend(
        _filter_valid_vectors(queries), query="monotonically_increasing_id()"
    )
    schema = "ids ARRAY<BIGINT>, vectors ARRAY<ARRAY<BIGINT>>, queries ARRAY<BIGINT>"
    blocks = materialize(map_batches(keyed_queries, pack_query_blocks, schema))
    tasks = extend(blocks, shard_group=f"explode(sequence(0, {num_groups - 1}))")
    tasks = tasks.join(shards, "shard_group")
    tasks = tasks.repartition(get_shuffle_partitions(tasks), "queries", "shard_group")
    rank = "row_number() OVER (PARTITION BY query ORDER BY score DESC, vec_id)"
    ranked = extend(map_batches(tasks, search_shards, _MATCH_SCHEMA), rank=rank).filter(
        f"rank <= {k}"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "CAST(vec_id AS BIGINT)", "CAST(vector AS ARRAY<BIGINT>)"
    )
    return typed.filter("vec_id IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")


def _get_vector_lengths(batch: pa.RecordBatch) -> np.ndarray:
    return pc.list_value_length(batch["vector"]).to_numpy()
