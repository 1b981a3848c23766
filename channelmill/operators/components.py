"""Connected components, using the alternating large-star/small-star algorithm of Kiveris et al. (2014)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmill.functions.columns import named_struct
from channelmill.operators.skew import lookup
from channelmill.workspace import materialize

JoinFn = Callable[[DataFrame, DataFrame, str], DataFrame]


def connected_components(edges: DataFrame, join: JoinFn = lookup) -> DataFrame:
    """Label each `node` of the distinct edges (`low` < `high`) with its `component`: the smallest connected node.

    Each iteration reconnects a node's neighbours to its minimum neighbour, until every component is a star.
    This takes O(log^2 n) iterations regardless of path length, and never adds edges. The minimum neighbour is
    aggregated and joined back with `join`, so the edges of a high-degree node are not collected in one task.
    """
    while True:
        min_neighbours = _find_min_neighbours(edges)
        if min_neighbours.filter("NOT settled").isEmpty():
            return min_neighbours.select("node", F.col("least").alias("component"))
        edges = materialize(_small_star(_large_star(edges, min_neighbours, join), join))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's minimum neighbour (including itself), and whether it is already a star's centre or leaf."""
    endpoints = edges.select(
        F.inline(
            F.array(
                named_struct(node="low", least="low"),
                named_struct(node="high", least="low"),
            )
        )
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("least").alias("least"), F.count("*").alias("degree")
    )
    return materialize(
        nodes.selectExpr("node", "least", "node = least OR degree = 1 AS settled")
    )


def _large_star(edges: DataFrame, min_neighbours: DataFrame, join: JoinFn) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    return join(edges, min_neighbours.withColumnRenamed("node", "low"), "low").select(
        F.col("least").alias("low"), "high"
    )


def _small_star(edges: DataFrame, join: JoinFn) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        join(edges, min_neighbours, "high")
        .select(F.col("least").alias("low"), new_high.alias("high"))
        .distinct()
    )
