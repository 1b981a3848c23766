"""Traversal of linked lists of any length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.operators.skew import build_skew_predicate
from channelmill.settings import MAX_CHAIN_NODES
from channelmill.workspace import materialize


def walk_chains(nodes: DataFrame) -> DataFrame:
    """Follow `next` from the head of each chain and return each visited `node` with its 1-based `step`.

    `nodes` should be materialized, with one row per node: `chain`, `node`, `next` (null at the tail) and `is_first`.
    Traversal stops on a cycle. The target of a dangling `next` is included as the last step.
    """
    is_long = build_skew_predicate(nodes, ["chain"], MAX_CHAIN_NODES)
    if is_long is None:
        return _walk_with_map(nodes)
    return _walk_with_map(nodes.filter(~is_long)).unionByName(
        _walk_by_pointer_doubling(nodes.filter(is_long))
    )


def _walk_with_map(nodes: DataFrame) -> DataFrame:
    """Traverse short chains by collecting each chain's links into a map and doing one lookup per node."""

    def append_next_node(path: Column, _: Column) -> Column:
        return F.array_append(path, F.try_element_at("links", F.element_at(path, -1)))

    chains = nodes.groupBy("chain").agg(
        F.map_from_entries(F.collect_list(F.struct("node", "next"))).alias("links"),
        F.max(F.when(F.col("is_first"), F.col("node"))).alias("first"),
    )
    # Drop the nulls produced past the tail and the duplicates produced by cycles.
    path = F.array_distinct(
        F.array_compact(
            F.aggregate(F.map_keys("links"), F.array("first"), append_next_node)
        )
    )
    visited = chains.select("chain", F.posexplode(path).alias("index", "node"))
    return visited.select(
        "chain", "node", (F.col("index") + 1).cast("bigint").alias("step")
    )


def _walk_by_pointer_doubling(nodes: DataFrame) -> DataFrame:
    """Traverse long chains by pointer doubling, which takes log2(n) rounds of joins for n nodes.

    No task holds a whole chain. Links that point past the tail are dropped, so later rounds are cheap.
    """
    links = nodes.filter(F.col("next").isNotNull()).select("chain", "node", "next")
    visited = nodes.filter("is_first").select(
        "chain", "node", F.lit(1).cast("bigint").alias("step")
    )
    stride = 1
    while True:
        new_nodes = (
            visited.join(links, ["chain", "node"])
            .groupBy("chain", F.col("next").alias("node"))
            .agg((F.min("step") + stride).alias("step"))
            .join(visited, ["chain", "node"], "left_anti")
        )
        next_hops = links.select("chain", F.col("node").alias("via"), "next")
        doubled_links = (
            links.withColumnRenamed("next", "via")
            .join(next_hops, ["chain", "via"])
            .drop("via")
        )

        combined = materialize(
            new_nodes.unionByName(doubled_links, allowMissingColumns=True)
        )
        visited = visited.unionByName(
            combined.filter(F.col("step").isNotNull()).drop("next")
        )
        if not all(combined.agg(F.count("step"), F.count("next")).first()):
            return visited
        links = combined.filter(F.col("next").isNotNull()).drop("step")
        stride *= 2
