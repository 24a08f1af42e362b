"""Connected components of a graph, computed by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Neither step
increases the edge count, and the number of steps is logarithmic in the length of the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from tillwise.operators.joins import lookup_join
from tillwise.workspace import materialize, release


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the two-column edge list with the minimum node of its ``component``.

    The minimum node itself is omitted from the result.
    """
    endpoint_cols = edges_df.columns
    links = edges_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("neighbour")
    )
    links = materialize(links.filter(col("node") != col("neighbour")).distinct())
    while not _is_forest_of_stars(links):
        for step in (_large_star, _small_star):
            previous_links, links = links, step(links)
            release(previous_links)
    return links.withColumnRenamed("neighbour", "component")


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours_df = _add_min_neighbour(_symmetrize_edges(links)).filter(
        col("neighbour") > col("node")
    )
    relinked_df = larger_neighbours_df.select("neighbour", least("node", "lowest"))
    return materialize(relinked_df.toDF("node", "neighbour").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    is_min_neighbour = col("neighbour") == col("lowest")
    source_node = when(is_min_neighbour, col("node")).otherwise(col("neighbour"))
    relinked_df = _add_min_neighbour(links).select(source_node, "lowest")
    return materialize(relinked_df.toDF("node", "neighbour").distinct())


def _add_min_neighbour(links: DataFrame) -> DataFrame:
    return lookup_join(
        links, links.groupBy("node").agg(F.min("neighbour").alias("lowest")), "node"
    )


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.union(links.select("neighbour", "node"))


def _is_forest_of_stars(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    edges_by_node = _symmetrize_edges(links).groupBy("node")
    node_stats_df = edges_by_node.agg(
        F.min("neighbour").alias("lowest"), count("*").alias("degree")
    )
    return node_stats_df.filter(
        (col("lowest") < col("node")) & (col("degree") > 1)
    ).isEmpty()
