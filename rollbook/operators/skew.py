"""Joins that keep partitions balanced when the join keys are skewed.

Size estimates and hot keys only affect the join strategy. Every strategy gives the same result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import comma_join
from rollbook.operators.frames import extend, aggregate_by
from rollbook.scratch import materialize, materialise_with_metrics

HOT_KEY_ROWS_CONF = "spark.rollbook.hotKeyRows"
TILE_ROWS_CONF = "spark.rollbook.tileRows"
_DEFAULTS = {HOT_KEY_ROWS_CONF: 20_000, TILE_ROWS_CONF: 500}

# A hot key must also exceed this fraction of an average partition, which bounds the hot key count.
_HOT_PARTITION_FRACTION = 0.25
# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLED_HOT_ROWS = 100
_STREAM_SALT_BUCKETS = 32


def _get_int_conf(df: DataFrame, conf_key: str) -> int:
    return int(df.sparkSession.conf.get(conf_key, str(_DEFAULTS[conf_key])))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count. Passing it explicitly prevents AQE from coalescing."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark sizes the rows at no more than ``spark.sql.autoBroadcastJoinThreshold``.

    Sizes of files are measured. Filters and aggregates get no credit and joins multiply, so
    materialize a derived table first if it is likely to be much smaller than its inputs.
    """
    size_in_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_in_bytes <= _get_broadcast_threshold(df)


def _has_only_small_inputs(df: DataFrame) -> bool:
    """Return whether every input is within the broadcast threshold, so skew can be ignored."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    threshold = _get_broadcast_threshold(df)
    return all(
        leaves.apply(i).stats().sizeInBytes() <= threshold for i in range(leaves.size())
    )


def repartition_if_small(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a small input across all cores before costly work; large ones have enough splits."""
    if not _has_only_small_inputs(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def prefilter_for_join(
    table_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large ``table_df`` down to the join keys of a small ``batch_df``.

    Spark can't broadcast the preserved side of an outer or anti join, so joining a daily batch
    would shuffle the whole table. Prefiltering to the batch's keys needs only a scan, which skips
    the files and row groups outside the key range.
    """
    if (
        batch_df.isStreaming
        or is_broadcastable(table_df)
        or not _has_only_small_inputs(batch_df)
    ):
        return table_df
    keys_df = batch_df.selectExpr(*keys).distinct()
    keys_df, min_key, max_key = materialise_with_metrics(
        keys_df, f"min({keys[0]})", f"max({keys[0]})"
    )
    in_range_df = table_df.filter(F.col(keys[0]).between(min_key, max_key))
    return materialize(in_range_df.join(keys_df, list(keys), "left_semi"))


def build_hot_key_condition(df: DataFrame, keys: Sequence[str]) -> str | None:
    """Return a SQL predicate matching keys too large for one task, or None if there are none.

    Scans the key columns once and shuffles only the counts from a sample.
    """
    if df.isStreaming or _has_only_small_inputs(df):
        return None
    hash_expr = f"xxhash64({comma_join(f'CAST({key} AS STRING)' for key in keys)})"
    min_hot_rows = _get_int_conf(df, HOT_KEY_ROWS_CONF)
    sample_fraction = min(_SAMPLED_HOT_ROWS / min_hot_rows, 1.0)
    sample_df = (
        df.selectExpr(*keys)
        .sample(sample_fraction, seed=0)
        .selectExpr(f"{hash_expr} AS digest")
    )
    counts_df = aggregate_by(sample_df, ["digest"], held="count(*)")
    min_share = _HOT_PARTITION_FRACTION / get_shuffle_partitions(df)
    threshold = counts_df.selectExpr(
        f"greatest(sum(held) * {min_share}D, {min_hot_rows * sample_fraction}D)"
    ).scalar()
    hot_keys = counts_df.filter(F.col("held") > threshold).collect()
    return (
        f"{hash_expr} IN ({comma_join(f'{row.digest}L' for row in hot_keys)})"
        if hot_keys
        else None
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table that has one or a few rows per key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Spark broadcasts a small lookup
    table. Otherwise hot keys are salted across all partitions, and only their matching lookup rows
    are replicated. The salt is a hash of the whole row, so rows should be distinct. A stream's hot
    keys aren't known in advance, so all its keys are salted into a few buckets.
    """
    is_hot = (
        None
        if is_broadcastable(lookup_df)
        else "true" if df.isStreaming else build_hot_key_condition(df, keys)
    )
    if is_hot is None:
        return df.join(lookup_df, list(keys), how)
    num_salts = (
        _STREAM_SALT_BUCKETS if df.isStreaming else 4 * get_shuffle_partitions(df)
    )
    salted_df = extend(df, _salt=f"if({is_hot}, pmod(hash(*), {num_salts}), 0)")
    replicated_df = extend(
        lookup_df, _salt=f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0)))"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def tiled_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a many-to-many inner join in which both sides may be skewed.

    A hot key's cross product is split into a grid of tiles, each with a few hundred rows per side,
    and the tiles are distributed across tasks. Every match falls in exactly one tile.
    """
    tile_size = _get_int_conf(left_df, TILE_ROWS_CONF)
    tagged_keys_df = left_df.selectExpr(*keys, "true AS _left").union(
        right_df.selectExpr(*keys, "false")
    )
    grids_df = aggregate_by(
        tagged_keys_df,
        keys,
        _height=f"int(ceil(count_if(_left) / {tile_size}))",
        _width=f"int(ceil(count_if(NOT _left) / {tile_size}))",
    )
    grids_df = materialize(grids_df.filter("_height > 1 OR _width > 1"))
    if grids_df.isEmpty():
        return left_df.join(right_df, list(keys))

    def assign_tiles(df: DataFrame, hash_dim: str, replicate_dim: str) -> DataFrame:
        matchable_df = lookup_join(df, grids_df, keys).filter(
            f"{replicate_dim} IS DISTINCT FROM 0"
        )
        tiled_df = matchable_df.selectExpr(
            *df.columns,
            f"pmod(hash({comma_join(df.columns)}), coalesce({hash_dim}, 1)) AS {hash_dim}_tile",
            f"explode(sequence(0, coalesce({replicate_dim}, 1) - 1)) AS {replicate_dim}_tile",
        )
        return tiled_df.repartition(get_shuffle_partitions(df), *keys, *tile_cols)

    tile_cols = ["_height_tile", "_width_tile"]
    left_tiled_df = assign_tiles(left_df, "_height", "_width")
    right_tiled_df = assign_tiles(right_df, "_width", "_height")
    return left_tiled_df.join(right_tiled_df, [*keys, *tile_cols]).drop(*tile_cols)
