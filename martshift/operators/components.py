"""Connected components of a graph, computed by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations is logarithmic
in the length of a chain, no step increases the edge count, and no node's adjacency list is ever collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count

from martshift.operators.joins import lookup, union_by_name, aggregate_by_key
from martshift.sources.workspace import Workspace


def connected_components(node_pairs: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` in an edge list to its ``root``, the smallest node in its component. Roots have no row."""
    src_col, dst_col = node_pairs.columns
    edges = (
        node_pairs.selectExpr(
            f"greatest({src_col}, {dst_col}) AS high",
            f"least({src_col}, {dst_col}) AS low",
        )
        .where("high != low")
        .distinct()
    )
    edges = workspace.keep(edges, "edges")
    while not _has_converged(edges):
        edges = workspace.keep(
            _small_star(workspace.keep(_large_star(edges), "edges")), "edges"
        )
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_by_key(edges, ["high"], {"lowest": F.min("low")})


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), "low"
    )
    return joined.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = lookup(edges, _min_neighbours(edges), "high", "inner")
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    endpoints = union_by_name(
        edges.selectExpr("high AS node", "true AS points"),
        edges.selectExpr("low AS node", "false AS points"),
    )
    nodes = aggregate_by_key(
        endpoints, ["node"], {"points": bool_or("points"), "degree": count("*")}
    )
    return nodes.where("points AND degree > 1").isEmpty()
