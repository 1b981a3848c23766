"""Centrality metrics for a co-membership graph, computed without materializing its edges.

The edge between two members is weighted by the number of groups they share. A group of k members
produces O(k^2) such edges, so all computations use its k (group, member) links instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelmill.operators.ranking import latest_per_key
from channelmill.operators.skew import lookup
from channelmill.settings import MAX_GROUP_ROWS, SHUFFLE_TASKS, TILE_SIZE
from channelmill.workspace import materialize, run_in_parallel

_CHECKPOINT_INTERVAL = 5


def rank_members(
    links: DataFrame, group_col: str, member_col: str, iterations: int, damping: float
) -> DataFrame:
    """Return `neighbours`, `total_weight` and weighted PageRank `score` for each member that shares a group.

    `links` must be distinct (group, member) rows. It is read several times and should be materialized.
    """
    groups = (
        links.groupBy(group_col).agg(F.count("*").alias("width")).filter("width > 1")
    )
    groups = materialize(groups.withColumn("group_no", F.monotonically_increasing_id()))
    shared_links = links.join(groups, group_col)
    members = shared_links.groupBy(member_col).agg(
        F.sum(F.col("width") - 1).alias("total_weight")
    )
    members = materialize(
        members.withColumn("member_no", F.monotonically_increasing_id())
    )
    indexed_links = materialize(
        shared_links.join(members, member_col).select(
            "group_no", "width", "member_no", "total_weight"
        )
    )
    neighbours, scores = run_in_parallel(
        links.sparkSession,
        lambda: materialize(_count_neighbours(indexed_links)),
        lambda: _pagerank(indexed_links.drop("width"), members, iterations, damping),
    )
    metrics = members.join(neighbours, "member_no").join(scores, "member_no")
    return metrics.select(member_col, "neighbours", "total_weight", "score")


def _pagerank(
    links: DataFrame, members: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute weighted PageRank by summing score / weight per group and subtracting each member's own contribution."""
    spark = links.sparkSession
    member_count = members.count()
    rows_per_task = MAX_GROUP_ROWS.get(spark)
    can_broadcast = member_count <= rows_per_task
    if can_broadcast:
        num_partitions = max(
            spark.sparkContext.defaultParallelism, links.count() // rows_per_task
        )
        links = (
            links.repartition(num_partitions, "group_no")
            .sortWithinPartitions("group_no")
            .persist()
        )
    sum_contributions = (
        _sum_contributions_broadcast if can_broadcast else _sum_contributions_by_join
    )
    uniform_score = 1 / max(member_count, 1)
    score = (1 - damping) * uniform_score + damping * F.expr(
        "sum(pot - score / total_weight)"
    )
    scores = members.select("member_no", F.lit(uniform_score).alias("score"))
    try:
        for remaining in reversed(range(iterations)):
            scores = (
                sum_contributions(links, scores)
                .groupBy("member_no")
                .agg(score.alias("score"))
            )
            if not can_broadcast or remaining % _CHECKPOINT_INTERVAL == 0:
                scores = materialize(scores)
    finally:
        links.unpersist()
    return scores


def _sum_contributions_broadcast(links: DataFrame, scores: DataFrame) -> DataFrame:
    """Sum contributions per group without shuffling `links`. Needs few members, to bound broadcast and group size."""
    group_total = F.sum(F.col("score") / F.col("total_weight")).over(
        Window.partitionBy("group_no")
    )
    return links.join(F.broadcast(scores), "member_no").withColumn("pot", group_total)


def _sum_contributions_by_join(links: DataFrame, scores: DataFrame) -> DataFrame:
    scored_links = lookup(links, scores, "member_no")
    return lookup(
        scored_links,
        scored_links.groupBy("group_no").agg(
            F.expr("sum(score / total_weight) AS pot")
        ),
        "group_no",
    )


def _count_neighbours(links: DataFrame) -> DataFrame:
    """Count each member's distinct neighbours: the rest of its largest group, plus any new ones from its other groups.

    The largest group is counted by its size, so a group containing every member is cheap. The others are unioned as
    bitmaps of 64 members per word. Large bitmaps are replicated across bands (salting); a member reads only one band.
    """
    spark = links.sparkSession
    links = links.withColumn("bands", F.ceil(F.col("width") / TILE_SIZE.get(spark)))
    largest_groups = materialize(
        latest_per_key(links, ["member_no"], ["width", "group_no"]).drop(
            "bands", "total_weight"
        )
    )
    by_word = links.groupBy(
        "group_no", "bands", F.shiftright("member_no", 6).alias("word")
    )
    bitmaps = by_word.agg(F.expr("bit_or(shiftleft(1L, int(member_no & 63))) AS bits"))

    salted_links = links.join(
        largest_groups, ["member_no", "group_no"], "left_anti"
    ).select(
        "group_no", F.pmod(F.xxhash64("member_no"), "bands").alias("band"), "member_no"
    )
    neighbour_bitmaps = (
        salted_links.repartition(SHUFFLE_TASKS.get(spark), "group_no", "band")
        .join(
            bitmaps.withColumn(
                "band", F.explode(F.sequence(F.lit(0), F.col("bands") - 1))
            ),
            ["group_no", "band"],
        )
        .groupBy("member_no", "word")
        .agg(F.bit_or("bits").alias("reached"))
    )
    joined = lookup(
        lookup(neighbour_bitmaps, largest_groups, "member_no"),
        bitmaps,
        ["group_no", "word"],
        "left",
    )
    extra_counts = joined.selectExpr(
        "member_no", "bit_count(reached & ~zeroifnull(bits)) AS found"
    )
    counts = extra_counts.union(largest_groups.selectExpr("member_no", "width - 1"))
    return counts.groupBy("member_no").agg(F.sum("found").alias("neighbours"))
