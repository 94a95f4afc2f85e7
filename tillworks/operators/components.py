"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, and the number of iterations is logarithmic in the component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.lookup import lookup
from tillworks.operators.staging import stage_and_measure


def find_connected_components(
    edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots have no row of their own."""
    non_loop_edges = edges.filter(F.col(src_col) != F.col(dst_col))
    oriented = non_loop_edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    links, size = stage_and_measure(oriented.distinct())
    while not _is_star_forest(links):
        for step in (_large_star, _small_star):
            links, size = stage_and_measure(step(links, size))
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = links.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.bool_or("points_down").alias("points_down")
    )
    return degrees.filter(F.col("points_down") & (F.col("links") > 1)).isEmpty()


def _with_min_neighbour(
    links: DataFrame, size: int, node_col: str, neighbour_col: str
) -> DataFrame:
    """Add `lowest` to each edge: the minimum neighbour of the node in `node_col`, or null if none is smaller."""
    min_neighbours = (
        links.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", node_col)
    )
    return lookup(
        links, min_neighbours, [node_col], spread_by=neighbour_col, at_most_bytes=size
    )


def _large_star(links: DataFrame, size: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min = _with_min_neighbour(links, size, "low", "high")
    return with_min.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(links: DataFrame, size: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        _with_min_neighbour(links, size, "high", "low")
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )
