"""Deduplication, validation and flattening of archived API responses."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.functions.columns import any_of, evaluate_once
from channelmill.functions.text import count_or_zero, is_bad_count, join_tags
from channelmill.model import RUN
from channelmill.operators.ranking import latest_per_key, top_per_group
from channelmill.operators.sequences import build_ordered_groups
from channelmill.workspace import materialize

TOP_VIDEOS = 10
COMMENTS_PER_VIDEO = 10


@dataclass(frozen=True)
class Endpoint:
    """An API endpoint: the columns that identify a request within a run, and the response fields and items to read."""

    name: str
    table: str
    request: Sequence[str]
    mandatory: Sequence[str]
    counts: Sequence[str] = ()
    items_read: int | None = None
    effect: str = "fail_run"


CHANNEL_ENDPOINT = Endpoint(
    "channel",
    "channel_responses",
    request=(),
    mandatory=("id", "snippet.title", "snippet.publishedAt", "statistics"),
    counts=("subscriberCount", "viewCount", "videoCount"),
    items_read=1,
)
PLAYLIST_ENDPOINT = Endpoint(
    "playlist",
    "playlist_pages",
    request=("page_token",),
    mandatory=("contentDetails.videoId",),
)
VIDEO_ENDPOINT = Endpoint(
    "video",
    "video_responses",
    request=("page_token",),
    mandatory=(
        "id",
        "snippet.title",
        "snippet.publishedAt",
        "statistics",
        "contentDetails.duration",
    ),
    counts=("viewCount", "likeCount", "commentCount"),
)
_COMMENT_SNIPPET_PATH = "snippet.topLevelComment.snippet"
COMMENT_ENDPOINT = Endpoint(
    "comment",
    "comment_responses",
    request=("video_id",),
    mandatory=(
        "id",
        *(
            f"{_COMMENT_SNIPPET_PATH}.{n}"
            for n in ("authorDisplayName", "publishedAt", "textDisplay", "likeCount")
        ),
    ),
    items_read=COMMENTS_PER_VIDEO,
    effect="skip_video",
)
ENDPOINTS = (CHANNEL_ENDPOINT, PLAYLIST_ENDPOINT, VIDEO_ENDPOINT, COMMENT_ENDPOINT)


def get_latest_responses(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return the latest response per request, truncated to `items_read` items, with a `reason` if it is invalid.

    There is no fallback to an earlier response when the latest one is invalid.
    """
    if endpoint.items_read is not None:
        responses = responses.withColumn(
            "items", F.slice("items", 1, endpoint.items_read)
        )
    return latest_per_key(
        responses.withColumn("reason", _failure_reason(endpoint)),
        ["workflow", *endpoint.request],
        ["response_id"],
    )


def _failure_reason(endpoint: Endpoint) -> Column:
    def has_missing_field(item: Column) -> Column:
        return any_of(
            reduce(getitem, path.split("."), item).isNull()
            for path in endpoint.mandatory
        )

    def has_bad_count(item: Column) -> Column:
        return any_of(
            is_bad_count(item["statistics"][name]) for name in endpoint.counts
        )

    items = F.col("items")
    no_items = (
        items.isNull() | (F.size(items) == 0)
        if endpoint is CHANNEL_ENDPOINT
        else items.isNull()
    )
    return (
        F.when(F.col("error_reason").isNotNull(), "error")
        .when(no_items, "no_items")
        .when(F.exists(items, has_missing_field), "missing_field")
        .when(F.exists(items, has_bad_count), "bad_count")
    )


def filter_valid_responses(latest_responses: DataFrame) -> DataFrame:
    return latest_responses.filter(F.col("reason").isNull())


def faults(latest_responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return the invalid responses, each with its effect on the run."""
    return latest_responses.filter(F.col("reason").isNotNull()).select(
        F.lit(endpoint.name).alias("api"),
        "response_id",
        *RUN,
        "reason",
        F.lit(endpoint.effect).alias("effect"),
        "error_reason",
        F.coalesce(*endpoint.request, F.lit(None).cast("string")).alias("request"),
    )


def build_channel_records(responses: DataFrame) -> DataFrame:
    """Build a landing record from each valid channel response, including the channel's uploads playlist ID."""
    return (
        filter_valid_responses(responses)
        .select(*RUN, F.inline("items"))
        .select(
            *RUN,
            F.col("id").alias("channel_id"),
            F.col("snippet.title").alias("channel_name"),
            F.col("snippet.publishedAt").alias("published_at"),
            count_or_zero(F.col("statistics.subscriberCount")).alias(
                "subscriber_count"
            ),
            count_or_zero(F.col("statistics.viewCount")).alias("total_views"),
            count_or_zero(F.col("statistics.videoCount")).alias("video_count"),
            F.col("contentDetails.relatedPlaylists.uploads").alias(
                "uploads_playlist_id"
            ),
        )
    )


def build_video_records(
    playlist_pages: DataFrame, video_responses: DataFrame
) -> DataFrame:
    """Build a landing record for each video item listed on its playlist page, with `line_no` in API order.

    Responses are joined before being exploded, so the join handles one row per page rather than per video. Each
    response's line offset is computed from the IDs alone, so numbering does not shuffle the text fields.
    """
    listings = playlist_pages.select(
        F.col("workflow").alias("listed_by"),
        F.col("page_token").alias("listed_on"),
        F.col("items.contentDetails.videoId").alias("listed_ids"),
    )
    same_page = (F.col("workflow") == F.col("listed_by")) & F.col(
        "page_token"
    ).eqNullSafe(F.col("listed_on"))

    def is_listed(video_id: Column) -> Column:
        return ~F.array_contains("unlisted_ids", video_id)

    line_count = F.zeroifnull(F.array_size(F.filter("ids", is_listed))).alias("lines")
    page_counts = (
        video_responses.select(
            "workflow", "page_token", "response_id", F.col("items.id").alias("ids")
        )
        .join(listings, same_page)
        .withColumn("unlisted_ids", evaluate_once(F.array_except("ids", "listed_ids")))
        .select("listed_by", "listed_on", "response_id", "unlisted_ids", line_count)
    )
    ordered_pages = build_ordered_groups(
        page_counts, ["listed_by"], ["response_id"], sized_by=listings
    )
    page_offsets = ordered_pages.with_running_total(
        last_line=F.col("lines")
    ).rows.select(
        "listed_by",
        "listed_on",
        "unlisted_ids",
        (F.col("last_line") - F.col("lines") + 1).alias("first_line"),
    )
    listed_items = F.posexplode(
        F.filter("items", lambda item: is_listed(item["id"]))
    ).alias("item_no", "item")
    # Materialize the offsets so that Spark knows their size and broadcasts them when they are small enough.
    items = video_responses.join(materialize(page_offsets), same_page).select(
        *RUN, "first_line", listed_items
    )
    return items.select(
        *RUN,
        F.col("item.id").alias("video_id"),
        F.col("item.snippet.title").alias("title"),
        F.col("item.snippet.publishedAt").alias("published_at"),
        count_or_zero(F.col("item.statistics.viewCount")).alias("view_count"),
        count_or_zero(F.col("item.statistics.likeCount")).alias("like_count"),
        count_or_zero(F.col("item.statistics.commentCount")).alias("comment_count"),
        F.col("item.contentDetails.duration").alias("duration"),
        join_tags(F.col("item.snippet.tags")).alias("tags"),
        (F.col("first_line") + F.col("item_no")).alias("line_no"),
    )


def get_most_viewed(
    videos: DataFrame, keys: Sequence[str], limit: int = TOP_VIDEOS
) -> DataFrame:
    """Return the `limit` most viewed videos per group, ranked in `video_rank`. Ties are broken by ascending ID."""
    return top_per_group(
        videos, keys, [F.desc_nulls_last("view_count"), "video_id"], limit, "video_rank"
    )


def build_comment_records(responses: DataFrame, top_videos: DataFrame) -> DataFrame:
    """Build landing records for the comments on `top_videos`. Invalid responses are skipped entirely."""
    matched_df = filter_valid_responses(responses).join(
        top_videos.select("workflow", "video_id", "video_rank"),
        ["workflow", "video_id"],
    )
    comment = F.col(f"item.{_COMMENT_SNIPPET_PATH}")
    return matched_df.select(
        "*", F.posexplode("items").alias("item_no", "item")
    ).select(
        *RUN,
        "video_rank",
        (F.col("item_no") + 1).alias("comment_rank"),
        "video_id",
        F.col("item.id").alias("comment_id"),
        comment["authorDisplayName"].alias("author_display_name"),
        comment["publishedAt"].alias("published_at"),
        comment["textDisplay"].alias("text_display"),
        comment["likeCount"].alias("like_count"),
    )
