"""Tile pairwise comparisons in groups of any size into bounded tasks, without materializing pairs.

In a large group of near duplicates, most members are close to one member, the pivot. They form the
*core*, and their similarity to the pivot decides the pairs among them. Only pairs that involve the
*rim* (the remaining members) are compared, so the cost of a tight group is roughly linear in size.

The same holds for a group formed by a long chain of small edits, once neighbourhoods are known:
each member is then replicated only to the blocks that contain one of its neighbours.
"""

import numpy as np
from pyspark.sql import DataFrame

from rollbook.operators.frames import extend, aggregate_by
from rollbook.operators.skew import lookup_join, get_shuffle_partitions, tiled_join
from rollbook.scratch import materialize


def add_block_counts(
    members: DataFrame, group: str, load_expr: str, **aggregations: str
) -> DataFrame:
    """Add each group's ``rim_blocks`` and ``core_blocks``, plus ``aggregations`` if it has a core.

    ``is_core`` flags the core members. ``load_expr`` is the fraction of a block that a member fills.
    """
    group_stats = aggregate_by(
        members,
        [group],
        rim_blocks=f"ceil(sum(if(is_core, 0D, {load_expr})))",
        core_blocks=f"ceil(sum(if(is_core, {load_expr}, 0D)))",
        **aggregations,
    )
    large_groups = materialize(group_stats.filter("rim_blocks > 1 OR core_blocks > 0"))
    return lookup_join(members, large_groups, [group]).fillna(
        {"rim_blocks": 1, "core_blocks": 0}
    )


def in_tiles(
    members: DataFrame,
    group: str,
    id_col: str,
    *columns: str,
    circles: DataFrame | None = None,
) -> DataFrame:
    """Hash members into blocks and co-locate each pair of blocks to compare in a sorted ``tile``.

    ``members`` must have the columns from ``add_block_counts``. A member's ``side`` is -1 or 1, or
    0 in the tile that compares its block with itself. Every pair in a group, except core-core
    pairs, has exactly one tile in which its sides sum to 0.

    ``circles`` maps each ``id_col`` to one or more neighbourhoods (``circle``) within its group. If
    given, only pairs that share a neighbourhood are guaranteed a tile; others have at most one.
    """
    member_hash = f"xxhash64({id_col})"
    bucketed = extend(
        members.filter("rim_blocks > 0"),
        own_block=f"if(is_core, rim_blocks + pmod({member_hash}, core_blocks), pmod({member_hash}, rim_blocks))",
    )
    replicated = (
        _replicate_to_all_blocks(bucketed)
        if circles is None
        else _replicate_to_neighbour_blocks(bucketed, circles, id_col)
    )
    tile_key = f"xxhash64({group}, least(own_block, other_block), greatest(own_block, other_block))"
    tiles = replicated.selectExpr(
        f"{tile_key} AS tile",
        "tinyint(sign(own_block - other_block)) AS side",
        id_col,
        *columns,
    )
    return tiles.repartition(
        get_shuffle_partitions(members), "tile"
    ).sortWithinPartitions("tile")


def _replicate_to_all_blocks(bucketed: DataFrame) -> DataFrame:
    last_block = "rim_blocks - 1 + if(is_core, 0, core_blocks)"
    return extend(bucketed, other_block=f"explode(sequence(0L, {last_block}))")


def _replicate_to_neighbour_blocks(
    bucketed: DataFrame, circles: DataFrame, id_col: str
) -> DataFrame:
    """Replicate each member once per ``other_block`` that contains one of its neighbours."""
    multi_block = bucketed.filter("rim_blocks + core_blocks > 1")
    memberships = materialize(
        circles.join(multi_block.select(id_col, "own_block", "is_core"), id_col)
    )
    # Core blocks match rim members only, so the join never produces core-core pairs.
    match_flags_expr = (
        "explode(if(is_core, array(false), array(false, true))) AS is_core"
    )
    target_blocks = materialize(
        memberships.selectExpr(
            "circle", "own_block AS other_block", match_flags_expr
        ).distinct()
    )
    neighbour_blocks = tiled_join(
        memberships, target_blocks, ["circle", "is_core"]
    ).filter("other_block != own_block")
    replicas = multi_block.join(
        neighbour_blocks.select(id_col, "other_block").distinct(), id_col
    )
    return extend(bucketed.filter("NOT is_core"), other_block="own_block").unionByName(
        replicas
    )


def union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return each node's root in a flat union-find forest after adding edges ``src`` to ``dst``."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = src[unmerged]
        dst = dst[unmerged]
        roots = roots.copy()
        edge_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
