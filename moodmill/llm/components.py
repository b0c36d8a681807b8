"""Connected components of an edge list, computed with DataFrame joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for edges (a, b): each node's smallest reachable id, omitted if that is its own id.

    Edges point from larger ids to smaller ones. Each iteration reconnects a node's other neighbours to its smallest
    neighbour, then applies pointer jumping, halving paths until only stars remain. Every iteration is staged to shared
    storage. No task collects all of a node's edges: the smallest neighbour comes from a partial aggregation, and hot
    keys only occur in joins between staged tables, where adaptive query execution splits skewed partitions.
    """
    non_self_links = links.filter(F.col("a") != F.col("b"))
    edges = stage(
        non_self_links.select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("neighbour")
        ).distinct()
    )
    while True:
        min_neighbours = stage(
            edges.groupBy("node").agg(F.min("neighbour").alias("lowest"))
        )
        reconnected = edges.join(min_neighbours, "node").selectExpr(
            "if(neighbour = lowest, node, neighbour) AS node",
            "lowest",
            "neighbour != lowest AS is_handed",
        )
        with_next_hop = reconnected.join(
            min_neighbours.toDF("lowest", "next"), "lowest", "left"
        )
        has_moved = F.bool_or(F.col("is_handed") | F.isnotnull("next")).alias(
            "has_moved"
        )
        edges = stage(
            with_next_hop.groupBy(
                "node", F.coalesce("next", "lowest").alias("neighbour")
            ).agg(has_moved)
        )
        if edges.filter("has_moved").isEmpty():
            return min_neighbours.toDF("node", "component")


def with_component(
    df: DataFrame,
    components: DataFrame,
    node_col: str,
    output_col: str = "component_id",
) -> DataFrame:
    """Add the component id for ``node_col``, defaulting to the node's own id if it has no edges."""
    joined = df.join(components.toDF(node_col, output_col), node_col, "left")
    return joined.withColumn(output_col, F.coalesce(output_col, node_col))
