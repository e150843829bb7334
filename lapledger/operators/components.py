"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Long chains shrink geometrically, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from lapledger.operators.skew import salted_join, with_group_aggregates
from lapledger.scratch import checkpoint, scratch_table


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a lower id has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "side", "node")
    degrees = endpoints.groupBy("node").agg(
        count_if(col("side") == "high").alias("downward"), count("*").alias("all")
    )
    return degrees.filter((col("downward") > 0) & (col("all") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the lowest id among itself and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined = salted_join(edges, min_neighbours, ["low"], "left", spread_by="high")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest id among them."""
    joined = with_group_aggregates(
        edges, ["high"], F.min("low").alias("lowest"), spread_by="low"
    )
    source_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(
        source_node.alias("high"), col("lowest").alias("low")
    ).distinct()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``.

    A component is identified by its lowest node id. That root node has no row of its own.
    """
    id_columns = edge_list.columns
    edges = edge_list.select(
        greatest(*id_columns).alias("high"), least(*id_columns).alias("low")
    )
    edges = scratch_table(edges.filter(col("high") > col("low")).distinct())
    while not _is_star_forest(edges):
        edges = scratch_table(_small_star(checkpoint(_large_star(edges))))
    return edges.select(col("high").alias("node"), col("low").alias("component"))
