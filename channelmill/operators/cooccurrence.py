"""Pairwise co-occurrence counts, such as the videos shared by two tags or the authors shared by two channels."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmill.operators.skew import lookup
from channelmill.settings import SHUFFLE_TASKS, TILE_SIZE
from channelmill.workspace import materialize


def count_cooccurrences(
    links: DataFrame,
    group_col: str,
    member_col: str,
    at_least: int = 1,
    copies: str | None = None,
) -> DataFrame:
    """Return member pairs `a` < `b` sharing `at_least` groups, with the group counts `shared`, `size_a` and `size_b`.

    `links` must be distinct (group, member) rows. It is read several times and should be materialized. Groups with
    identical members may be passed once, with their multiplicity in the column named by `copies`.

    Counts are exact and uncapped, but candidate pairs are pruned: members in fewer than `at_least` groups are
    dropped, and the largest groups are only checked for pairs that co-occur elsewhere. The remaining pairs are
    generated in tiles of bounded size and partially aggregated before the shuffle, so a large group becomes
    many small tasks instead of one straggler.
    """
    weight = F.lit(1) if copies is None else F.col(copies)
    links = links.select(
        F.col(group_col).alias("group"),
        F.col(member_col).alias("member"),
        weight.alias("copies"),
    )
    sizes = materialize(
        links.groupBy("member")
        .agg(F.sum("copies").alias("size"))
        .filter(F.col("size") >= at_least)
    )
    if at_least > 1:
        links = lookup(links, sizes, "member", "left_semi")
    num_bands = F.ceil(F.count("*") / TILE_SIZE.get(links.sparkSession)).alias("bands")
    large_groups = materialize(
        links.groupBy("group", "copies").agg(num_bands).filter("bands > 1")
    )

    pruned_groups = _find_prunable_groups(large_groups, at_least)
    pair_counts = _count_in_tiles(
        links.filter(~F.col("group").isin(list(pruned_groups))), large_groups
    )
    pair_counts = pair_counts.filter(
        F.col("shared") >= at_least - sum(pruned_groups.values())
    )
    pruned_counts = [
        F.when(F.col("aside_a")[n] & F.col("aside_b")[n], k)
        for n, k in enumerate(pruned_groups.values())
    ]
    pruned_by_member = links.filter(F.col("group").isin(list(pruned_groups))).groupBy(
        "member"
    )
    membership_flags = pruned_by_member.agg(
        F.array(*(F.bool_or(F.col("group") == name) for name in pruned_groups))
    )
    members = sizes.join(membership_flags, "member", "left")
    for side in "ab":
        pair_counts = lookup(
            pair_counts, members.toDF(side, f"size_{side}", f"aside_{side}"), side
        )
    shared = sum(map(F.zeroifnull, pruned_counts), F.col("shared"))
    return pair_counts.select(
        "a", "b", shared.alias("shared"), "size_a", "size_b"
    ).filter(F.col("shared") >= at_least)


def _find_prunable_groups(large_groups: DataFrame, at_least: int) -> dict[object, int]:
    """Map the largest groups to their multiplicities, while the cumulative total stays below `at_least`.

    These are safe to prune because any qualifying pair must also share another group.
    """
    largest = large_groups.orderBy(F.desc("bands"), "group").take(at_least - 1)
    running_totals = accumulate(row.copies for row in largest)
    return {
        row.group: row.copies
        for row, total in zip(largest, running_totals)
        if total < at_least
    }


def _count_in_tiles(links: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Count pairs by hashing each large group's members into `bands`, with one tile per pair of bands.

    All other groups have one band, and therefore one tile.
    """
    num_bands = F.coalesce("bands", F.lit(1))
    tiled_links = (
        lookup(links, large_groups.drop("copies"), "group", "left")
        .withColumn("band", F.pmod(F.xxhash64("member"), num_bands))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_bands - 1)))
        .withColumns({"i": F.least("band", "other"), "j": F.greatest("band", "other")})
    )
    # Fix the partition count: AQE would coalesce partitions by bytes, but a tile's cost is quadratic in its size.
    tiles = (
        tiled_links.repartition(
            SHUFFLE_TASKS.get(links.sparkSession), "group", "i", "j"
        )
        .groupBy("group", "i", "j", "copies")
        .agg(
            F.collect_list(F.when(F.col("band") == F.col("i"), F.col("member"))).alias(
                "across"
            ),
            F.collect_list(F.when(F.col("band") == F.col("j"), F.col("member"))).alias(
                "down"
            ),
        )
    )
    pairs = (
        tiles.withColumn("x", F.explode("across"))
        .withColumn("y", F.explode("down"))
        .filter("x < y OR i < j")
    )
    return pairs.groupBy(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")
    ).agg(F.sum("copies").alias("shared"))
