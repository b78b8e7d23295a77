"""Connected components by alternating large-star and small-star steps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, stack, when

from flightlens.llm.partitioning import with_group_aggregates
from flightlens.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own. The steps repeat until the graph is a star forest, which takes a
    logarithmic number of iterations in practice, and never increase the number of edges. Each
    iteration is materialized, and high-degree nodes are processed in slices to handle skew.
    """
    src, dst = (col(name) for name in edges.columns)
    pointers = edges.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    while True:
        pointers = materialize(pointers.distinct())
        if _is_star_forest(pointers):
            return pointers
        pointers = _small_star(_large_star(pointers))


def _symmetrize_edges(pointers: DataFrame) -> DataFrame:
    return pointers.select(
        stack(lit(2), "node", "root", "root", "node").alias("at", "other")
    )


def _is_star_forest(pointers: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has exactly one edge."""
    by_node = _symmetrize_edges(pointers).groupBy("at")
    degrees = by_node.agg(count("*").alias("degree"), F.min("other").alias("lowest"))
    return degrees.filter((col("degree") > 1) & (col("lowest") < col("at"))).isEmpty()


def _large_star(pointers: DataFrame) -> DataFrame:
    """Point each node's larger neighbours to the minimum of that node and its neighbours."""
    neighbours = with_group_aggregates(
        _symmetrize_edges(pointers), col("at"), col("other"), lowest=(F.min, "other")
    )
    return neighbours.filter(col("other") > col("at")).select(
        col("other").alias("node"), least("at", "lowest").alias("root")
    )


def _small_star(pointers: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_aggregates(
        pointers, col("node"), col("root"), lowest=(F.min, "root")
    )
    child = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return neighbours.select(child.alias("node"), col("lowest").alias("root"))
