"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatecraft.operators.groups import join_lookup
from slatecraft.session import ScratchSpace


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = (
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    return edges.selectExpr(both_directions)


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    min_neighbors = edges.groupBy("node").agg(expr("least(node, min(other)) AS least"))
    return join_lookup(edges, min_neighbors, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    larger_neighbors = _with_min_neighbor(_symmetrize_edges(edges)).filter(
        "other > node"
    )
    return larger_neighbors.selectExpr("other AS node", "least AS other").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    source_node = "if(other = least, node, other) AS node"
    return (
        _with_min_neighbor(edges).selectExpr(source_node, "least AS other").distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbor has exactly one neighbor."""
    is_unconverged = expr("min(other) < node AND count(1) > 1 AS open")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_unconverged)
        .filter("open")
        .count()
        == 0
    )


def find_connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots have no row.

    `edges` has one (`node`, `other`) row per edge, with the larger endpoint first. The iteration
    count is logarithmic in the longest path, and no step collects a node's adjacency list.
    """
    edges = scratch.save(edges)
    while not _is_star_forest(edges):
        edges = scratch.save(_small_star(scratch.save(_large_star(edges))))
    return edges.withColumnRenamed("other", "root")
