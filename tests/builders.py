"""Builders for small test input tables. All ids, names and texts are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from functools import cache
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from channelmill.sources.tables import SCHEMAS, table_path

MONDAY = datetime(2025, 9, 1, tzinfo=UTC)
PUBLISHED = "2024-05-06T07:08:09Z"

_id_counter = count(1)


def at(**offset: float) -> datetime:
    return MONDAY + timedelta(**offset)


def naive_at(**offset: float) -> datetime:
    """Return `at(**offset)` as a naive UTC datetime, matching the output of `to_sorted_tuples`."""
    return at(**offset).replace(tzinfo=None)


@cache
def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame. `schema` is either a DDL string or the name of an input table."""
    arrow_schema = _arrow_schema(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


class InputTables:
    """A directory with all input tables, initially empty. Each `add` call appends one Parquet file."""

    def __init__(self, data_dir: Path):
        self.dir = str(data_dir)
        for name in SCHEMAS:
            Path(table_path(self.dir, name)).mkdir(parents=True)
            self.add(name)

    def add(self, name: str, *rows: dict) -> None:
        # Write, then rename atomically, so that a running stream never sees a partial file.
        temp_path = Path(table_path(self.dir, name), "_draft")
        pq.write_table(pa.Table.from_pylist(list(rows), _arrow_schema(name)), temp_path)
        temp_path.rename(temp_path.with_name(f"{next(_id_counter):09d}.parquet"))

    def add_sound_run(
        self, workflow: str, slug: str | None = "artist", **overrides: object
    ) -> None:
        """Add a valid run with landed rows for one channel, two videos and one comment."""
        self.add("channel_runs", started_run(workflow, slug))
        self.add("landed_channels", channel(workflow, **overrides))
        self.add(
            "landed_videos",
            video(workflow, "v1", **overrides),
            video(workflow, "v2", **overrides),
        )
        self.add("landed_comments", comment(workflow, "m1", **overrides))

    def add_answered_run(self, workflow: str, slug: str | None = "artist") -> None:
        """Add a run with API responses for one channel, two videos and a comment on the first video."""
        self.add("channel_runs", started_run(workflow, slug))
        self.add(
            "channel_responses",
            response(workflow, [channel_item(subscriberCount="1000")]),
        )
        self.add("playlist_pages", page(workflow, ["v1", "v2"]))
        self.add(
            "video_responses",
            response(workflow, [video_item("v1", "50000"), video_item("v2", "10000")]),
        )
        self.add(
            "comment_responses", response(workflow, [comment_item("m1")], video_id="v1")
        )


def started_run(workflow: str, slug: str | None = "artist", **other: object) -> dict:
    artist_names = {"artist_name_slug": slug, "artist_name_display": "The Artist"}
    return {
        "channel": "c",
        "workflow": workflow,
        "started_at": MONDAY,
        **artist_names,
        **other,
    }


def _line_metadata(workflow: str) -> dict:
    return {
        "channel": "c",
        "workflow": workflow,
        "line_no": next(_id_counter),
        "ingested_at": MONDAY,
    }


def channel(workflow: str, channel_id: str | None = "c", **other: object) -> dict:
    return {
        **_line_metadata(workflow),
        "channel_id": channel_id,
        "channel_name": "name",
        "published_at": PUBLISHED,
        **other,
    }


def video(workflow: str, video_id: str | None, **other: object) -> dict:
    fields = {
        "video_id": video_id,
        "title": "title",
        "published_at": PUBLISHED,
        "view_count": 1,
        "duration": "PT1M",
    }
    return {**_line_metadata(workflow), **fields, **other}


def comment(workflow: str, comment_id: str | None, **other: object) -> dict:
    fields = {
        "comment_id": comment_id,
        "video_id": "v1",
        "published_at": PUBLISHED,
        "text_display": "text",
    }
    return {**_line_metadata(workflow), **fields, **other}


def line(workflow: str, kind: str, text: str, **other: object) -> dict:
    return {**_line_metadata(workflow), "kind": kind, "line_text": text, **other}


def valid_run_lines(
    workflow: str, title: str = "title", **overrides: object
) -> list[dict]:
    """Return the lines of a run's three landing files: one channel, two videos and one comment."""
    records = [
        ("channel", {"channel_id": "c"}),
        ("video", {"video_id": "v1", "title": title, "duration": "PT4M13S"}),
        ("video", {"video_id": "v2", "title": title}),
        ("comment", {"comment_id": "m1", "video_id": "v1"}),
    ]
    return [
        line(
            workflow,
            kind,
            json.dumps({**fields, "published_at": PUBLISHED}),
            **overrides,
        )
        for kind, fields in records
    ]


def response(workflow: str, items: list | None, **other: object) -> dict:
    metadata = {
        "response_id": next(_id_counter),
        "channel": "c",
        "workflow": workflow,
        "fetched_at": MONDAY,
    }
    return {**metadata, "playlist_id": "uploads", "items": items, **other}


def page(
    workflow: str,
    video_ids: list,
    token: str | None = None,
    next_token: str | None = None,
    **other: object,
) -> dict:
    items = [{"contentDetails": {"videoId": video_id}} for video_id in video_ids]
    return response(
        workflow, items, page_token=token, next_page_token=next_token, **other
    )


def channel_item(
    channel_id: str = "c", published: str | None = PUBLISHED, **statistics: str
) -> dict:
    return {
        "id": channel_id,
        "snippet": {"title": "チャンネル", "publishedAt": published},
        "statistics": statistics,
    }


def video_item(
    video_id: str | None, views: str | None = "1", **snippet: object
) -> dict:
    return {
        "id": video_id,
        "snippet": {"title": "title", "publishedAt": PUBLISHED, **snippet},
        "statistics": {"viewCount": views},
        "contentDetails": {"duration": "PT1M"},
    }


def comment_item(comment_id: str | None, **other: object) -> dict:
    fields = {
        "authorDisplayName": "@fan",
        "publishedAt": PUBLISHED,
        "textDisplay": "text",
        "likeCount": 0,
        **other,
    }
    return {"id": comment_id, "snippet": {"topLevelComment": {"snippet": fields}}}


def completion(workflow: str | None, when: datetime = MONDAY, **detail: object) -> dict:
    base_path = f"bucket/channel=c/workflow={workflow}"
    return {
        "event_id": f"e{next(_id_counter):06d}",
        "event_time": when,
        "source": "my-scraper",
        "detail_type": "ScrapingCompleted",
        "detail": {
            "bucket_name": "bucket",
            "input_keys": ["channel.json", "video.json", "comment.json"],
            "correlation_id": workflow,
            "report_base_path": f"{base_path}/dq_reports/",
            "processed_base_path": f"{base_path}/processed_data/",
            "artist_name_slug": "artist",
            **detail,
        },
    }


def log_record(
    workflow: str | None,
    service: str,
    message: str | None,
    when: datetime,
    **other: object,
) -> dict:
    fields = {
        "service": service,
        "log_level": "INFO",
        "correlation_id": workflow,
        "message": message,
    }
    return {"log_id": next(_id_counter), "logged_at": when, **fields, **other}


def stored_object(
    key: str, bucket: str = "bucket", when: datetime = MONDAY, size: int = 1
) -> dict:
    return {
        "bucket_name": bucket,
        "object_key": key,
        "size_bytes": size,
        "modified_at": when,
    }
