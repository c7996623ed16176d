"""Connected components, by hooking to the lowest neighbour and shortcutting (Liu, Tarjan 2019)."""

from pyspark.sql import DataFrame

from rollbook.operators.frames import aggregate_by
from rollbook.operators.skew import lookup_join
from rollbook.scratch import IterationCheckpointer, materialise_with_metrics


def connected_components(input_edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Return each non-isolated ``node`` with its lowest reachable node as ``component``.

    Each iteration shortens all paths by a constant factor and never increases the edge count. A
    node's edges are only combined through partial aggregation, so its degree can be unbounded.
    """
    edge_checkpointer = IterationCheckpointer()
    parent_checkpointer = IterationCheckpointer()
    edges = edge_checkpointer.store(_orient_edges(input_edges, src, dst))
    while True:
        parents, num_unconverged = materialise_with_metrics(
            _find_unconverged_nodes(edges), "count(*)", store=parent_checkpointer.store
        )
        if not num_unconverged:
            roots = edges.selectExpr("low AS high", "low").distinct()
            return edges.union(roots).toDF("node", "component")
        edges = edge_checkpointer.store(_shortcut_edges(edges, parents))


def _orient_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    oriented = edges.selectExpr(
        f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low"
    )
    return oriented.filter("high > low").distinct()


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with a lower neighbour and another edge. The lowest neighbour is the parent."""
    adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
    nodes = aggregate_by(adjacency, ["node"], parent="min(other)", highest="max(other)")
    return nodes.filter("parent < node AND parent < highest").drop("highest")


def _shortcut_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Redirect parent edges to the grandparent, and all other edges to their endpoints' parents."""
    for endpoint in ("high", "low"):
        edges = lookup_join(
            edges, parents.toDF(endpoint, f"{endpoint}_parent"), [endpoint]
        )
    return _orient_edges(
        edges, "if(high_parent < low, high_parent, high)", "coalesce(low_parent, low)"
    )
