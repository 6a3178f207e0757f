"""Connected components using only DataFrame operations.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge count never grows, and each iteration halves long paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftworks.functions.rows import explode_records
from liftworks.llm.skew import with_group_aggregates
from liftworks.sources.workspace import Materializer


def connected_components(
    input_edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return `(node, root)` for edges `(node, other)` between non-null values of any orderable type.

    The root is the smallest node in the component. Roots have no row of their own. Edge direction, duplicate
    edges and self-loops are ignored. `materialize` truncates the lineage after every iteration.
    """
    node, other = F.col("node"), F.col("other")
    oriented_edges = input_edges.select(
        F.greatest(node, other).alias("node"), F.least(node, other).alias("other")
    )
    edges = materialize(oriented_edges.filter(node != other).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    node, other = F.col("node"), F.col("other")
    return edges.select(
        explode_records(
            [{"node": node, "other": other}, {"node": other, "other": node}]
        )
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, ["node"], "other", lowest=F.min("other"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        F.col("other") > F.col("node")
    )
    return larger_neighbours.select(
        F.col("other").alias("node"), F.least("lowest", "node").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        _with_min_neighbour(edges)
        .select(source_node.alias("node"), F.col("lowest").alias("other"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour must have degree one."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("lowest"))
    )
    return (
        node_stats.filter(
            (F.col("lowest") < F.col("node")) & (F.col("degree") > 1)
        ).count()
        == 0
    )
