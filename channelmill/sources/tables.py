"""Schemas and readers for the harvest input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.files import HadoopPath
from channelmill.model import KINDS, RecordKind

_RESPONSE_METADATA_DDL = "response_id bigint, channel string, workflow string, fetched_at timestamp, error_reason string"
_LINE_METADATA_DDL = (
    "channel string, workflow string, line_no bigint, ingested_at timestamp"
)

SCHEMAS = {
    "channel_runs": """
        workflow string, channel string, started_at timestamp,
        artist_name_slug string, artist_name_display string""",
    "channel_responses": f"""{_RESPONSE_METADATA_DDL},
        items array<struct<
            id string,
            snippet struct<title string, publishedAt string>,
            statistics struct<subscriberCount string, viewCount string, videoCount string>,
            contentDetails struct<relatedPlaylists struct<uploads string>>>>""",
    "playlist_pages": f"""{_RESPONSE_METADATA_DDL}, playlist_id string, page_token string, next_page_token string,
        items array<struct<contentDetails struct<videoId string>>>""",
    "video_responses": f"""{_RESPONSE_METADATA_DDL}, page_token string,
        items array<struct<
            id string,
            snippet struct<title string, publishedAt string, tags array<string>>,
            statistics struct<viewCount string, likeCount string, commentCount string>,
            contentDetails struct<duration string>>>""",
    "comment_responses": f"""{_RESPONSE_METADATA_DDL}, video_id string,
        items array<struct<
            id string,
            snippet struct<topLevelComment struct<snippet struct<
                authorDisplayName string, publishedAt string, textDisplay string, likeCount bigint>>>>>""",
    "landing_lines": f"{_LINE_METADATA_DDL}, kind string, line_text string",
    **{
        f"landed_{kind.name}s": f"{_LINE_METADATA_DDL}, {kind.schema}" for kind in KINDS
    },
    "bus_events": """
        event_id string, event_time timestamp, source string, detail_type string,
        detail struct<
            statusCode int, bucket_name string, input_keys array<string>, correlation_id string,
            report_base_path string, processed_base_path string,
            artist_name_display string, artist_name_slug string>""",
    "run_logs": """
        log_id bigint, logged_at timestamp, service string, log_level string, correlation_id string,
        message string, extra struct<object_key string, cause string>""",
    "lake_objects": "bucket_name string, object_key string, size_bytes bigint, modified_at timestamp",
}


def table_path(data_dir: str, name: str, file_format: str = "parquet") -> str:
    return f"{data_dir}/{name}.{file_format}"


def detect_table_format(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return "json" for a JSON Lines archive (common for API responses, events and logs), otherwise "parquet"."""
    return (
        "json"
        if HadoopPath(spark, table_path(data_dir, name, "json")).exists()
        else "parquet"
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, workflow: str | None = None
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` or `.json` (a file or directory), optionally filtered by `workflow`."""
    file_format = detect_table_format(spark, data_dir, name)
    df = spark.read.load(
        table_path(data_dir, name, file_format),
        file_format,
        SCHEMAS[name],
        mode="FAILFAST",
    )
    return df if workflow is None else df.filter(F.col("workflow") == workflow)


def read_landed(
    spark: SparkSession, data_dir: str, kind: RecordKind, workflow: str | None = None
) -> DataFrame:
    """Read the landed table for a record kind. Rows are typed but not yet cleaned."""
    return read_table(spark, data_dir, f"landed_{kind.name}s", workflow)


def read_all_landed(
    spark: SparkSession, data_dir: str, workflow: str | None = None
) -> dict[RecordKind, DataFrame]:
    return {kind: read_landed(spark, data_dir, kind, workflow) for kind in KINDS}
