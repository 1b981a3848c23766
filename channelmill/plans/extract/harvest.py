"""The extract job: flatten archived responses into landing files, then publish run completion events."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill import layout
from channelmill.lake import Lake
from channelmill.model import CHANNEL, COMMENT, KINDS, RUN, VIDEO
from channelmill.operators import responses
from channelmill.operators.events import DEFAULT_BUCKET, build_completion_events
from channelmill.operators.frames import union_all
from channelmill.operators.responses import (
    ENDPOINTS,
    CHANNEL_ENDPOINT,
    COMMENT_ENDPOINT,
    COMMENTS_PER_VIDEO,
    PLAYLIST_ENDPOINT,
    TOP_VIDEOS,
    VIDEO_ENDPOINT,
    Endpoint,
)
from channelmill.operators.skew import lookup
from channelmill.sinks.landing import record_lines, write_lines
from channelmill.sinks.run_files import run_files
from channelmill.sinks.run_log import build_log_records
from channelmill.sources.tables import SCHEMAS, read_table
from channelmill.workspace import run_named_in_parallel, materialize, run_in_parallel

SERVICE = "extract"
QUARANTINE = "response_quarantine"
EVENT_OUTBOX = "completion_events"


def overwrite_outbox_events(lake: Lake, runs: DataFrame, events: DataFrame) -> None:
    """Replace the outbox events for `runs` with `events`, deleting the event of any run missing from `events`."""
    lake.replace_runs(
        EVENT_OUTBOX,
        build_completion_events(runs, DEFAULT_BUCKET),
        events,
        run_key=["event_id"],
    )


def read_outbox_events(lake: Lake) -> DataFrame:
    """Read the completion events from the lake's outbox, using the `bus_events` schema."""
    outbox = lake.run_tables(EVENT_OUTBOX, ["event_id"])
    return (
        outbox.read(EVENT_OUTBOX)
        if outbox.names()
        else lake.spark.createDataFrame([], SCHEMAS["bus_events"])
    )


class ResponseArchive:
    """Archived responses from the given endpoints, for one run or all runs, and the records derived from them."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        apis: Sequence[Endpoint] = ENDPOINTS,
        workflow: str | None = None,
        top_videos: int = TOP_VIDEOS,
        comments_per_video: int = COMMENTS_PER_VIDEO,
    ):
        self.apis = [
            (
                replace(api, items_read=comments_per_video)
                if api is COMMENT_ENDPOINT
                else api
            )
            for api in apis
        ]
        self.archived = {
            api.name: read_table(spark, data_dir, api.table, workflow)
            for api in self.apis
        }
        self.current = {
            api.name: responses.get_latest_responses(self.archived[api.name], api)
            for api in self.apis
        }
        self.top_videos = top_videos
        self.comments_per_video = comments_per_video

    def store_current(self) -> None:
        """Materialize the latest responses so they are ranked once and reused for faults, records and logging."""
        spark = next(iter(self.current.values())).sparkSession
        self.current = run_named_in_parallel(
            spark, {name: partial(materialize, df) for name, df in self.current.items()}
        )

    @cached_property
    def faults(self) -> DataFrame:
        return materialize(
            union_all(
                responses.faults(self.current[api.name], api) for api in self.apis
            )
        )

    @cached_property
    def videos(self) -> DataFrame:
        """Video records from runs with no fatal fault, with a `line_no` that preserves the API order."""
        failed_runs = (
            self.faults.filter("effect = 'fail_run'").select("workflow").distinct()
        )
        video_records = responses.build_video_records(
            self.current["playlist"], self.current["video"]
        )
        return materialize(lookup(video_records, failed_runs, "workflow", "left_anti"))

    def channels(self) -> DataFrame:
        return responses.build_channel_records(self.current["channel"]).withColumn(
            "line_no", F.lit(1)
        )

    def comments(self) -> DataFrame:
        line_no = (
            F.col("video_rank").cast("bigint") - 1
        ) * self.comments_per_video + F.col("comment_rank")
        return responses.build_comment_records(
            self.current["comment"], self._most_viewed()
        ).withColumn("line_no", line_no)

    def skipped_video_log(self, runs: DataFrame | None = None) -> DataFrame:
        """Build a warning for each top video whose comments could not be read, optionally limited to `runs`."""
        outcomes = self.current["comment"].select(
            "workflow", "video_id", "response_id", "reason", "error_reason"
        )
        top_ids = self._most_viewed().select("workflow", "video_id").distinct()
        if runs is not None:
            top_ids = top_ids.join(runs, "workflow", "left_semi")
        return build_log_records(
            top_ids.join(outcomes, ["workflow", "video_id"], "left").filter(
                "response_id IS NULL OR reason IS NOT NULL"
            ),
            SERVICE,
            "WARNING",
            "video skipped",
            video_id=F.col("video_id"),
            reason=F.coalesce("reason", F.lit("no_response")),
            cause=F.col("error_reason"),
        )

    def quarantine(self, lake: Lake) -> DataFrame:
        """Overwrite the quarantined faults per endpoint and run, clearing any that a retry has resolved."""
        run_keys = union_all(
            df.select(F.lit(name).alias("api"), "workflow")
            for name, df in self.archived.items()
        )
        return lake.replace_runs(
            QUARANTINE, run_keys, self.faults, run_key=["api", "workflow"]
        )

    def runs_of(self, api: Endpoint) -> DataFrame:
        return self.archived[api.name].select(*RUN).distinct()

    def _most_viewed(self) -> DataFrame:
        return responses.get_most_viewed(self.videos, ["workflow"], self.top_videos)


def extract_channels(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    workflow: str | None = None,
) -> DataFrame:
    """Write each run's channel record to the landing zone and return it with its uploads playlist ID.

    If a run's latest channel response is faulty, the response is quarantined and no record is written.
    """
    lake = Lake(spark, lake_dir)
    archive = ResponseArchive(spark, data_dir, [CHANNEL_ENDPOINT], workflow)
    channels = archive.channels()
    files = run_files(archive.runs_of(CHANNEL_ENDPOINT), CHANNEL, expected=False)
    run_in_parallel(
        spark,
        lambda: write_lines(record_lines(channels, CHANNEL), lake.landing_dir, files),
        lambda: archive.quarantine(lake),
    )
    return channels.drop("line_no")


def extract_videos(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    workflow: str | None = None,
) -> DataFrame:
    """Write the details of every video in a run's playlist pages to the landing zone.

    A single faulty page or detail response fails the entire run, since a partial catalog would look like
    deleted videos downstream. The response is quarantined with the failure reason.
    """
    lake = Lake(spark, lake_dir)
    archive = ResponseArchive(
        spark, data_dir, [PLAYLIST_ENDPOINT, VIDEO_ENDPOINT], workflow
    )
    lines = record_lines(archive.videos, VIDEO)
    files = run_files(archive.runs_of(VIDEO_ENDPOINT), VIDEO, expected=False)
    run_in_parallel(
        spark,
        lambda: write_lines(lines, lake.landing_dir, files),
        lambda: archive.quarantine(lake),
    )
    return archive.videos.select(*RUN, *VIDEO.fields)


def extract_top_video_comments(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    workflow: str | None = None,
    top_videos: int = TOP_VIDEOS,
    comments_per_video: int = COMMENTS_PER_VIDEO,
) -> DataFrame:
    """Write the most relevant comments on each run's most viewed videos to the landing zone.

    A video with a missing or faulty comment response is logged and skipped entirely; no other video replaces it.
    """
    lake = Lake(spark, lake_dir)
    apis = [PLAYLIST_ENDPOINT, VIDEO_ENDPOINT, COMMENT_ENDPOINT]
    archive = ResponseArchive(
        spark, data_dir, apis, workflow, top_videos, comments_per_video
    )
    comments = materialize(archive.comments())
    files = run_files(archive.runs_of(COMMENT_ENDPOINT), COMMENT, expected=False)
    run_in_parallel(
        spark,
        lambda: write_lines(record_lines(comments, COMMENT), lake.landing_dir, files),
        lambda: lake.log.append(archive.skipped_video_log()),
    )
    return comments.drop("line_no")


def extract_runs_to_landing(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    workflow: str | None = None,
    top_videos: int = TOP_VIDEOS,
    comments_per_video: int = COMMENTS_PER_VIDEO,
    bucket_name: str = DEFAULT_BUCKET,
) -> DataFrame:
    """Write each run's three landing files and publish completion events for the successful runs.

    Processes every run with a channel response, or only `workflow` if given. Returns each run's status and
    the number of lines written to each of its files.
    """
    archive = ResponseArchive(
        spark, data_dir, ENDPOINTS, workflow, top_videos, comments_per_video
    )
    started_runs = read_table(spark, data_dir, "channel_runs", workflow)
    run_results = land_runs(Lake(spark, lake_dir), archive, started_runs, bucket_name)
    return run_results.select(*RUN, "status", *(f"{kind.name}_rows" for kind in KINDS))


def land_runs(
    lake: Lake,
    archive: ResponseArchive,
    started_runs: DataFrame,
    bucket_name: str = DEFAULT_BUCKET,
) -> DataFrame:
    """Write landing files for `started_runs` that have a channel response; return their `status` and line counts."""
    eligible_runs = started_runs.join(
        archive.archived["channel"].select("workflow").distinct(),
        "workflow",
        "left_semi",
    )
    run_in_parallel(
        lake.spark,
        archive.store_current,
        lambda: lake.log.append(
            build_log_records(eligible_runs, SERVICE, "INFO", "started")
        ),
    )
    runs = materialize(_with_status(started_runs, archive))
    has_channel = F.col("status") != "channel_failed"
    is_landed = F.col("status") == "landed"
    records = {
        CHANNEL: archive.channels(),
        VIDEO: archive.videos,
        COMMENT: archive.comments(),
    }
    # Partition files by the channel the run was started for, regardless of the channel in the response.
    lines = union_all(
        record_lines(lookup(df.drop("channel"), runs.select(*RUN), "workflow"), kind)
        for kind, df in records.items()
    )
    files = union_all(
        run_files(runs, kind, has_channel if kind is CHANNEL else is_landed)
        for kind in KINDS
    )
    write_results, *_ = run_in_parallel(
        lake.spark,
        lambda: write_lines(lines, lake.landing_dir, files),
        lambda: archive.quarantine(lake),
        lambda: lake.log.append(archive.skipped_video_log(runs)),
    )

    stored_files = write_results.join(
        files.filter("expected"), [*RUN, "kind"], "left_semi"
    )
    object_key = F.format_string(
        f"channel=%s/workflow=%s/{layout.raw_file_path('%s')}", *RUN, "kind"
    )
    log_fields = {
        "bucket_name": F.lit(bucket_name),
        "object_key": object_key,
        "lines": F.col("lines"),
    }
    # Events trigger the transform job, so publish them only after the files are fully written.
    run_in_parallel(
        lake.spark,
        lambda: overwrite_outbox_events(
            lake, runs, build_completion_events(runs.filter(is_landed), bucket_name)
        ),
        lambda: lake.log.append(
            build_log_records(
                stored_files, SERVICE, "INFO", "file stored", **log_fields
            ),
            build_log_records(runs.filter(is_landed), SERVICE, "INFO", "finished"),
            build_log_records(
                runs.filter(~is_landed),
                SERVICE,
                "ERROR",
                "failed",
                cause=F.col("status"),
            ),
        ),
    )
    count_exprs = {
        f"{kind.name}_rows": F.sum(F.when(F.col("kind") == kind.name, F.col("lines")))
        for kind in KINDS
    }
    line_counts = write_results.groupBy(*RUN).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    return runs.join(line_counts, list(RUN))


def _with_status(started_runs: DataFrame, archive: ResponseArchive) -> DataFrame:
    indicators = union_all(
        [
            archive.archived["channel"].select(
                "workflow", F.lit("answered").alias("sign")
            ),
            archive.faults.select(
                "workflow", F.concat("api", F.lit(" fault")).alias("sign")
            ),
            archive.videos.select("workflow", F.lit("video").alias("sign")),
        ]
    )
    indicator = F.col("sign")
    status = (
        F.when(F.bool_or(indicator == "channel fault"), "channel_failed")
        .when(
            F.bool_or(indicator.isin("playlist fault", "video fault")), "videos_failed"
        )
        .when(F.bool_or(indicator == "video"), "landed")
        .otherwise("no_videos")
    )
    statuses = indicators.groupBy("workflow").agg(
        status.alias("status"), F.bool_or(indicator == "answered").alias("answered")
    )
    return started_runs.join(statuses.filter("answered").drop("answered"), "workflow")
