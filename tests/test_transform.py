"""Tests for the transform job's publishing, rejection and rerun behavior."""

from __future__ import annotations

import json
from datetime import date, datetime
from channelmill.model import KINDS, VIDEO
from channelmill.plans.extract.harvest import (
    extract_runs_to_landing,
    read_outbox_events,
)
from channelmill.plans.quality.gate import OUTCOMES_TABLE
from channelmill.plans.transform import runs
from channelmill.plans.transform.curation import curate_videos
from channelmill.plans.transform.publishing import read_warehouse_rows
from channelmill.plans.transform.runs import (
    HARVEST_OUTCOMES,
    responses_to_warehouse,
    transform_and_publish_runs,
    transform_files,
)
from channelmill.settings import LINES_PER_FILE
from tests.builders import (
    PUBLISHED,
    at,
    channel_item,
    line,
    response,
    valid_run_lines,
    started_run,
    video,
)
from tests.comparison import to_sorted_tuples


def test_cleaning_keeps_latest_valid_row_and_rerun_replaces_only_its_runs(
    spark, tables, redelivered, lake
):
    tables.add(
        "landed_videos",
        video("w1", "v1", title="tied, earlier line"),
        video(
            "w1",
            "v1",
            title="tied, later line",
            published_at="2024-05-06T16:08:09+09:00",
        ),
        video("w1", "v1", title="older", published_at="2020"),
        video("w1", "v1", title="unreadable", published_at="unknown"),
        video("w1", None),
        video("w2", "v1"),
        video("w3", "v1"),
    )
    curate_videos(spark, tables.dir, lake.root)
    redelivered.add("landed_videos", video("w2", "v2", title="new"), video("w3", None))
    stored_df = curate_videos(spark, redelivered.dir, lake.root)
    assert to_sorted_tuples(stored_df, "workflow", "title") == [
        ("w1", "tied, later line"),
        ("w2", "new"),
    ]


def test_run_is_published_atomically(spark, tables, lake):
    slugs = {
        "sound": "artist",
        "no_videos": "artist",
        "one_untimed": "artist",
        "no_artist": "",
    }
    tables.add(
        "channel_runs",
        *(started_run(workflow, slug) for workflow, slug in slugs.items()),
    )
    tables.add(
        "landing_lines",
        *valid_run_lines("sound", ingested_at=at(days=2)),
        *valid_run_lines("no_artist"),
    )
    tables.add(
        "landing_lines",
        *(row for row in valid_run_lines("no_videos") if row["kind"] != "video"),
    )
    extra_channels = [
        json.dumps({"channel_id": f"c{n}", "published_at": PUBLISHED if n else None})
        for n in range(9)
    ]
    tables.add(
        "landing_lines",
        *valid_run_lines("one_untimed"),
        *(line("one_untimed", "channel", text) for text in extra_channels),
    )

    result_df = transform_and_publish_runs(spark, tables.dir, lake.root)
    assert to_sorted_tuples(
        result_df.filter("kind = 'channel'"),
        "workflow",
        "status",
        "rows_clean",
        "rows_published",
    ) == [
        ("no_artist", "refused", 1, 0),
        ("no_videos", "failed_quality", 1, 0),
        ("one_untimed", "refused", 10, 0),
        ("sound", "published", 1, 1),
    ]
    for kind in KINDS:
        processed_df, warehouse_df = (
            lake.catalog.table(f"{layer}_{kind.name}")
            for layer in ("processed", "warehouse")
        )
        assert to_sorted_tuples(processed_df) == to_sorted_tuples(
            warehouse_df, *kind.processed_columns
        )
    videos_df = lake.catalog.table("warehouse_video").filter("video_id = 'v1'")
    assert to_sorted_tuples(
        videos_df,
        "workflow",
        "published_at",
        "total_seconds",
        "artist_name_slug",
        "ingest_date",
    ) == [("sound", datetime(2024, 5, 6, 7, 8, 9), 253, "artist", date(2025, 9, 3))]
    assert lake.reports("cleaned").read(OUTCOMES_TABLE).count() == 40
    log_counts_df = lake.log.read().groupBy("log_level", "message").count()
    assert [
        count
        for *_, count in to_sorted_tuples(log_counts_df.filter("log_level <> 'INFO'"))
    ] == [3, 4]
    stage_counts = to_sorted_tuples(
        log_counts_df.filter("log_level = 'INFO'"), "message", "count"
    )
    assert stage_counts == [
        ("finished", 1),
        ("quality checked", 4),
        ("read, typed and cleaned", 4),
        ("started", 4),
    ]


def test_end_to_end_pipeline_records_each_outcome_and_is_idempotent(
    spark, tables, lake
):
    for workflow, slug in {
        "sound": "artist",
        "no_artist": None,
        "untimed": "artist",
        "refused": "artist",
    }.items():
        tables.add_answered_run(workflow, slug)
    tables.add(
        "channel_responses",
        response("untimed", [channel_item(published="unknown")]),
        response("refused", []),
    )

    for _ in range(2):
        videos_df = responses_to_warehouse(spark, tables.dir, lake.root)
        assert to_sorted_tuples(videos_df, "workflow", "video_id", "view_count") == [
            ("sound", "v1", 50000),
            ("sound", "v2", 10000),
        ]
    assert to_sorted_tuples(read_warehouse_rows(lake).groupBy("kind").count()) == [
        ("channel", 1),
        ("comment", 1),
        ("video", 2),
    ]
    outcomes_df = lake.keyed_table(HARVEST_OUTCOMES, ["workflow"]).read()
    assert to_sorted_tuples(
        outcomes_df, "workflow", "extract_status", "load_status"
    ) == [
        ("no_artist", "landed", "refused"),
        ("refused", "channel_failed", None),
        ("sound", "landed", "published"),
        ("untimed", "landed", "failed_quality"),
    ]

    tables.add("video_responses", response("sound", None, error_reason="quota"))
    assert responses_to_warehouse(spark, tables.dir, lake.root).isEmpty()
    assert to_sorted_tuples(
        read_outbox_events(lake).select("detail.correlation_id")
    ) == [("no_artist",), ("untimed",)]


def test_event_input_keys_cover_all_part_files_of_a_run(spark, tables, lake, configure):
    configure({LINES_PER_FILE.key: 1})
    tables.add_answered_run("w1")
    extract_runs_to_landing(spark, tables.dir, lake.root, bucket_name="b")
    paths = [
        key.replace("s3://b", lake.landing_dir)
        for key in read_outbox_events(lake).first().detail.input_keys
    ]
    videos_df = spark.read.json(paths[1])
    assert (len(videos_df.inputFiles()), to_sorted_tuples(videos_df, "video_id")) == (
        2,
        [("v1",), ("v2",)],
    )
    transform_files(spark, *paths, "c", "w1", "artist", lake.root)
    assert to_sorted_tuples(lake.catalog.table("warehouse_video"), "video_id") == [
        ("v1",),
        ("v2",),
    ]
