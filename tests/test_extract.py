"""Tests for the extract job: landing files, completion events, logging and quarantine."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from channelmill.operators.events import parse_completion_events
from channelmill.plans.extract.audits import api_call_usage, faulty_response_quarantine
from channelmill.plans.extract.harvest import (
    QUARANTINE,
    extract_channels,
    extract_runs_to_landing,
    extract_top_video_comments,
    extract_videos,
    read_outbox_events,
)
from tests.builders import (
    PUBLISHED,
    at,
    channel_item,
    comment_item,
    page,
    response,
    video_item,
)
from tests.comparison import to_records, to_sorted_tuples


def landed(tmp_path: Path, workflow: str, kind: str) -> list[dict]:
    path = (
        tmp_path
        / f"lake/landing/channel=c/workflow={workflow}/raw_data/data_{kind}.json/part-00000.json"
    )
    return [json.loads(line) for line in path.read_text("utf-8").splitlines()]


def test_emits_completion_events_only_for_fully_landed_runs(
    spark, tables, lake, tmp_path
):
    for workflow in ("sound", "no_channel", "bad_page", "empty"):
        tables.add_answered_run(workflow)
    tables.add("channel_responses", response("no_channel", []))
    tables.add("playlist_pages", page("bad_page", [None], "t2"), page("empty", []))

    assert to_sorted_tuples(
        extract_runs_to_landing(spark, tables.dir, lake.root, bucket_name="b").drop(
            "channel"
        )
    ) == [
        ("bad_page", "videos_failed", 1, 0, 0),
        ("empty", "no_videos", 1, 0, 0),
        ("no_channel", "channel_failed", 0, 0, 0),
        ("sound", "landed", 1, 2, 1),
    ]
    counts = {"subscriber_count": 1_000, "total_views": 0, "video_count": 0}
    assert landed(tmp_path, "sound", "channel") == [
        {
            "channel_id": "c",
            "channel_name": "チャンネル",
            "published_at": PUBLISHED,
            **counts,
        }
    ]
    assert [row["video_id"] for row in landed(tmp_path, "sound", "video")] == [
        "v1",
        "v2",
    ]
    assert not (tmp_path / "lake/landing/channel=c/workflow=no_channel").exists()

    (event,) = to_records(parse_completion_events(read_outbox_events(lake)))
    assert (
        event["correlation_id"],
        event["reason"],
        event["detail"]["statusCode"],
    ) == ("sound", None, 200)
    assert (
        event["detail"]["input_keys"][2]
        == "s3://b/channel=c/workflow=sound/raw_data/data_comment.json"
    )
    log_df = lake.log.read(
        "cause string", "video_id string", "object_key string", "lines bigint"
    )
    assert log_df.filter("message = 'started'").count() == 4
    assert to_sorted_tuples(
        log_df.filter("message = 'file stored'"), "object_key", "lines"
    ) == [
        ("channel=c/workflow=bad_page/raw_data/data_channel.json", 1),
        ("channel=c/workflow=empty/raw_data/data_channel.json", 1),
        ("channel=c/workflow=sound/raw_data/data_channel.json", 1),
        ("channel=c/workflow=sound/raw_data/data_comment.json", 1),
        ("channel=c/workflow=sound/raw_data/data_video.json", 2),
    ]
    outcomes_df = log_df.filter("message NOT IN ('started', 'file stored')")
    assert to_sorted_tuples(
        outcomes_df, "correlation_id", "log_level", "cause", "video_id"
    ) == [
        ("bad_page", "ERROR", "videos_failed", None),
        ("empty", "ERROR", "no_videos", None),
        ("no_channel", "ERROR", "channel_failed", None),
        ("sound", "INFO", None, None),
        ("sound", "WARNING", None, "v2"),
    ]


def test_emits_no_event_when_landing_write_fails(spark, tables, lake, tmp_path):
    tables.add_answered_run("w1")
    (tmp_path / "lake/landing").mkdir(parents=True)
    (tmp_path / "lake/landing/channel=c").write_text("a file in the way")
    with pytest.raises(Exception, match="channel=c"):
        extract_runs_to_landing(spark, tables.dir, lake.root)
    assert read_outbox_events(lake).isEmpty()


def test_single_workflow_rerun_overwrites_its_files_and_emits_same_event(
    spark, tables, lake, tmp_path
):
    for workflow in ("w1", "w2"):
        tables.add_answered_run(workflow)
    extract_runs_to_landing(spark, tables.dir, lake.root)
    tables.add("playlist_pages", page("w1", ["v2"]), page("w2", ["v2"]))

    rerun_df = extract_runs_to_landing(spark, tables.dir, lake.root, workflow="w1")
    assert to_sorted_tuples(rerun_df) == [("c", "w1", "landed", 1, 1, 0)]
    assert [
        len(landed(tmp_path, w, kind))
        for w in ("w1", "w2")
        for kind in ("video", "comment")
    ] == [1, 0, 2, 1]
    assert read_outbox_events(lake).count() == 2


def test_malformed_count_fails_run_and_is_quarantined(spark, tables, lake, tmp_path):
    tables.add(
        "playlist_pages", page("w1", ["v1", "v1", "gone"]), page("w2", ["v1", "v2"])
    )
    tables.add(
        "video_responses",
        response(
            "w1", [video_item("v1", None, tags=["a,b", "c"]), video_item("unlisted")]
        ),
        response("w2", [video_item("v1"), video_item("v2", "1.2K")]),
    )
    videos_df = extract_videos(spark, tables.dir, lake.root)
    assert to_sorted_tuples(
        videos_df, "workflow", "video_id", "view_count", "tags"
    ) == [("w1", "v1", 0, "a,b,c")]
    assert len(landed(tmp_path, "w1", "video")) == 1
    assert to_sorted_tuples(
        lake.run_tables(QUARANTINE).read(QUARANTINE), "workflow", "reason"
    ) == [("w2", "bad_count")]


def test_skips_video_with_invalid_comment_without_promoting_next_video(
    spark, tables, lake, tmp_path
):
    tables.add("playlist_pages", page("w1", ["v1", "v2", "v3"]))
    tables.add(
        "video_responses",
        response(
            "w1", [video_item("v1", "9"), video_item("v2", "10"), video_item("v3")]
        ),
    )
    tables.add(
        "comment_responses",
        response(
            "w1",
            [comment_item("a"), comment_item("b"), comment_item(None)],
            video_id="v1",
        ),
        response(
            "w1", [comment_item("c"), comment_item("d", likeCount=None)], video_id="v2"
        ),
        response("w1", [comment_item("e")], video_id="v3"),
    )
    comments_df = extract_top_video_comments(
        spark, tables.dir, lake.root, top_videos=2, comments_per_video=2
    )
    assert to_sorted_tuples(
        comments_df, "video_rank", "comment_rank", "comment_id"
    ) == [(2, 1, "a"), (2, 2, "b")]
    assert [row["comment_id"] for row in landed(tmp_path, "w1", "comment")] == [
        "a",
        "b",
    ]
    assert to_sorted_tuples(
        lake.log.read("video_id string", "reason string"), "video_id", "reason"
    ) == [("v2", "missing_field")]


def test_successful_retry_clears_quarantine_and_counts_toward_api_usage(
    spark, tables, lake
):
    quota_error = response("w1", None, error_reason="quota")
    tables.add("channel_responses", quota_error, quota_error, response("w2", []))
    quarantine_df = faulty_response_quarantine(spark, tables.dir, lake.root)
    assert to_sorted_tuples(quarantine_df, "workflow", "reason") == [
        ("w1", "error"),
        ("w2", "no_items"),
    ]

    tables.add(
        "channel_responses",
        response("w1", [channel_item()], fetched_at=at(seconds=2.5)),
    )
    assert to_sorted_tuples(
        faulty_response_quarantine(spark, tables.dir, lake.root, workflow="w1"),
        "workflow",
    ) == [("w2",)]
    assert to_sorted_tuples(api_call_usage(spark, tables.dir))[0] == (
        "c",
        "w1",
        "channel",
        2,
        1,
        1,
        1,
        2.5,
    )


def test_reads_responses_archived_as_json_lines(spark, tmp_path):
    archived = response(
        "w1",
        [{**channel_item(viewCount="12"), "etag": "ignored"}],
        fetched_at="2025-09-01T00:00:00Z",
    )
    (tmp_path / "channel_responses.json").write_text(json.dumps(archived) + "\n")
    assert to_sorted_tuples(
        extract_channels(spark, str(tmp_path)), "channel_name", "total_views"
    ) == [("チャンネル", 12)]
