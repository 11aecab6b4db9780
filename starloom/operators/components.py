"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Path lengths shrink
geometrically. Each step needs only a `min` aggregate over each node's neighbours, so the adjacency
list of a high-degree node is never collected into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.session import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    `pairs_df` is an edge list with two columns of the same orderable type. Edge direction,
    duplicate edges and self-loops are ignored. The result has columns `node` and `root`, and omits
    nodes that are their own root.
    """
    edges_df = materialize(
        pairs_df.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct(),
        narrow=True,
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)), narrow=True)
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbour_df = (
        edges_df.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .toDF("root", "lowest")
    )
    return lookup(edges_df, min_neighbour_df, "root").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root").alias("lowest"))
    joined_df = lookup(edges_df, min_neighbour_df, "node", "inner")
    return joined_df.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every non-root node has exactly one outgoing edge and no root has any."""
    endpoints_df = edges_df.selectExpr("stack(2, node, 1, root, 0) AS (id, points)")
    degrees_df = endpoints_df.groupBy("id").agg(
        F.sum("points").alias("out"), F.count("*").alias("degree")
    )
    return degrees_df.filter("out > 0 AND degree > 1").isEmpty()
