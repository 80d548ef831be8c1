"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from riskloom.llm.frames import join_salted, with_group_aggregates
from riskloom.runtime.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (``node``, ``root``) edges, return each node's smallest reachable node as its ``root``.

    Roots have no row of their own. Adjacency lists are never collected: minima are aggregated
    before each shuffle and joined back with salting to handle skew from high-degree nodes.
    """
    edges = materialize(_orient_edges(edges))
    while not (inner_nodes := materialize(_find_inner_nodes(edges))).isEmpty():
        edges = materialize(_small_star(_large_star(edges, inner_nodes)))
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.selectExpr(
        "greatest(node, root) as node", "least(node, root) as root"
    )
    return oriented.filter("node != root").distinct()


def _find_inner_nodes(edges: DataFrame) -> DataFrame:
    """Find nodes with multiple edges and a smaller neighbour (``lowest``). Stars have none."""
    endpoints = edges.selectExpr("stack(2, node, root, root, null) as (root, lower)")
    nodes = endpoints.groupBy("root").agg(
        F.min("lower").alias("lowest"), count("*").alias("n_rows")
    )
    return nodes.filter("lowest is not null and n_rows > 1")


def _large_star(edges: DataFrame, inner_nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined = join_salted(edges, inner_nodes, "root", "node", "left")
    return joined.selectExpr("node", "coalesce(lowest, root) as root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = with_group_aggregates(edges, "node", "root", F.min("root").alias("lowest"))
    return _orient_edges(
        joined.selectExpr("if(root = lowest, node, root) as node", "lowest as root")
    )
