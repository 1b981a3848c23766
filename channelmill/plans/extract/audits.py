"""Audit archived responses for faults, playlist and video detail mismatches, and API usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.functions.columns import total
from channelmill.functions.times import MICROS_PER_SECOND, micros_between
from channelmill.lake import Lake
from channelmill.model import RUN
from channelmill.operators.frames import union_all
from channelmill.operators.responses import ENDPOINTS, PLAYLIST_ENDPOINT, VIDEO_ENDPOINT
from channelmill.plans.extract.harvest import ResponseArchive
from channelmill.sources.tables import read_table


def faulty_response_quarantine(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    workflow: str | None = None,
) -> DataFrame:
    """Quarantine responses that cause a run to fail or skip a video, recording the reason for each."""
    quarantined = ResponseArchive(spark, data_dir, workflow=workflow).quarantine(
        Lake(spark, lake_dir)
    )
    return quarantined.select(
        "api", "response_id", *RUN, "reason", "effect", "error_reason"
    )


def playlist_detail_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find videos listed in a run's playlist but missing from its detail responses, and vice versa."""
    latest_responses = ResponseArchive(
        spark, data_dir, [PLAYLIST_ENDPOINT, VIDEO_ENDPOINT]
    ).current
    id_columns = {"playlist": "items.contentDetails.videoId", "video": "items.id"}
    video_occurrences = union_all(
        latest_responses[endpoint_name]
        .filter(F.col("error_reason").isNull())
        .select(
            "workflow",
            F.lit(endpoint_name).alias("api"),
            F.explode(id_column).alias("video_id"),
        )
        for endpoint_name, id_column in id_columns.items()
    )
    listed_count, returned_count = (
        F.count_if(F.col("api") == endpoint_name) for endpoint_name in id_columns
    )
    return (
        video_occurrences.filter(F.col("video_id").isNotNull())
        .groupBy("workflow", "video_id")
        .agg(
            F.when(returned_count == 0, "no_details")
            .when(listed_count == 0, "not_listed")
            .alias("problem"),
            listed_count.alias("times_listed"),
            returned_count.alias("times_returned"),
        )
        .filter(F.col("problem").isNotNull())
    )


def api_call_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize API usage per run and endpoint: calls, retries, errors, items returned and elapsed time.

    Every call counts against the API quota, so this shows which channels use the most and how much is wasted.
    """
    archived = union_all(
        read_table(spark, data_dir, endpoint.table).select(
            *RUN,
            F.lit(endpoint.name).alias("api"),
            "response_id",
            "fetched_at",
            F.array(*endpoint.request).alias("request"),
            F.col("error_reason").isNotNull().alias("failed"),
            F.array_size("items").alias("items"),
        )
        for endpoint in ENDPOINTS
    )
    grouped_calls = archived.distinct().groupBy(*RUN, "api")
    return grouped_calls.agg(
        F.count("*").alias("calls"),
        (F.count("*") - F.count_distinct("request")).alias("retries"),
        F.count_if("failed").alias("failed_calls"),
        total("items").alias("items_returned"),
        (
            micros_between(F.min("fetched_at"), F.max("fetched_at")) / MICROS_PER_SECOND
        ).alias("seconds"),
    )
