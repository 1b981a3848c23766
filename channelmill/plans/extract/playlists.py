"""Rebuild each run's uploads playlist by following its page tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.functions.columns import named_struct, total
from channelmill.operators.chains import walk_chains
from channelmill.operators.responses import PLAYLIST_ENDPOINT, get_latest_responses
from channelmill.operators.sequences import build_ordered_groups
from channelmill.sources.tables import read_table
from channelmill.workspace import materialize


def _traverse_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest playlist pages, with `step` set for those reachable from the first page.

    Traversal stops at a faulty page, so only the last visited page can be faulty. A page that is referenced
    during traversal but missing gets a placeholder row with only its keys and `step`.
    """
    pages = get_latest_responses(
        read_table(spark, data_dir, PLAYLIST_ENDPOINT.table), PLAYLIST_ENDPOINT
    )
    next_token = F.when(
        F.col("reason").isNull(), F.nullif("next_page_token", F.lit(""))
    )
    # Prefix each token to distinguish the first page (null token) from a page with an empty token.
    pages = materialize(
        pages.select(
            F.col("workflow").alias("chain"),
            F.coalesce(F.concat(F.lit(">"), "page_token"), F.lit("")).alias("node"),
            F.concat(F.lit(">"), next_token).alias("next"),
            F.col("page_token").isNull().alias("is_first"),
            F.col("reason").isNull().alias("is_sound"),
            "page_token",
            next_token.alias("next_token"),
            "playlist_id",
            F.size("items").alias("item_count"),
            F.col("items.contentDetails.videoId").alias("video_ids"),
        )
    )
    return pages.join(walk_chains(pages), ["chain", "node"], "full")


def uploads_playlist_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's uploads in playlist order, up to the first break in pagination."""
    visited = _traverse_pages(spark, data_dir).filter("is_sound AND step IS NOT NULL")
    visited = materialize(
        visited.select("chain", "step", "playlist_id", "item_count", "video_ids")
    )
    pages = (
        build_ordered_groups(visited, ["chain"], ["step"])
        .with_running_total(listed=F.col("item_count"))
        .rows
    )
    return pages.select(
        "*", F.posexplode("video_ids").alias("index", "video_id")
    ).select(
        F.col("chain").alias("workflow"),
        (F.col("listed") - F.col("item_count") + F.col("index") + 1).alias("list_no"),
        "playlist_id",
        F.col("step").cast("int").alias("page_no"),
        (F.col("index") + 1).alias("item_no"),
        "video_id",
    )


def playlist_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each run's playlist pagination completed and, if not, where it stopped."""
    is_archived = F.col("is_sound").isNotNull()
    is_visited = F.col("is_sound") & F.col("step").isNotNull()
    page = named_struct(
        is_sound="is_sound", token="page_token", next_token="next_token"
    )
    pages_by_run = _traverse_pages(spark, data_dir).groupBy(
        F.col("chain").alias("workflow")
    )
    run_summaries = pages_by_run.agg(
        F.max_by(page, F.when(is_archived, F.col("step"))).alias("last"),
        F.bool_or(~is_archived).alias("dangles"),
        F.count_if(is_archived).alias("pages_held"),
        F.count_if(is_visited).alias("pages_visited"),
        total(F.when(is_visited, F.col("item_count"))).alias("videos_listed"),
    )
    last_page = F.col("last")
    stop_reason = (
        F.when(last_page.isNull() | F.col("dangles"), "missing_page")
        .when(~last_page.is_sound, "faulty_page")
        .when(last_page.next_token.isNull(), "complete")
        .otherwise("loop")
    )
    return run_summaries.select(
        "workflow",
        stop_reason.alias("ending"),
        F.when(last_page.is_sound, last_page.next_token)
        .otherwise(last_page.token)
        .alias("stop_token"),
        "pages_held",
        "pages_visited",
        "videos_listed",
    )
