"""Tests for the event-driven transform: it uses only the paths in each event, and a bad path fails only that run."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from channelmill.model import KINDS
from channelmill.plans.transform.announced import (
    PENDING_REMOVALS,
    WORKFLOW_MESSAGES,
    transform_from_event_paths,
)
from channelmill.settings import LINES_PER_FILE
from channelmill.streaming.workflow import event_driven_run_workflow
from tests.builders import completion, valid_run_lines, started_run
from tests.comparison import to_sorted_tuples


def test_writes_expected_files_per_outcome_and_rerun_is_idempotent(
    spark, tables, lake, tmp_path, configure
):
    slugs = {
        "sound": "artist",
        "no_slug": None,
        "empty_slug": "",
        "no_comments": "artist",
        "no_lines": "artist",
    }
    tables.add(
        "channel_runs",
        *(started_run(workflow, slug) for workflow, slug in slugs.items()),
    )
    tables.add(
        "landing_lines",
        *valid_run_lines("sound"),
        *valid_run_lines("no_slug"),
        *valid_run_lines("empty_slug"),
    )
    tables.add("landing_lines", *valid_run_lines("no_comments")[:3])

    for lines_per_file in (1, 100):
        configure({LINES_PER_FILE.key: lines_per_file})
        assert to_sorted_tuples(
            transform_from_event_paths(spark, tables.dir, lake.root).drop("channel")
        ) == [
            ("empty_slug", "rejected", 0, 0, 0, 0),
            ("no_comments", "missing_input", 0, 0, 0, 0),
            ("no_slug", "not_started", 3, 0, 0, 0),
            ("sound", "published", 3, 1, 2, 1),
        ]
    run_dir = tmp_path / "lake/landing/channel=c/workflow=sound"
    assert sorted(path.name for path in run_dir.parent.iterdir()) == [
        "workflow=no_slug",
        "workflow=sound",
    ]
    videos = pq.read_table(
        run_dir / "processed_data/processed_video", partitioning=None
    )
    assert to_sorted_tuples(videos, "total_seconds", "published_at")[1] == (
        253,
        datetime(2024, 5, 6, 7, 8, 9),
    )
    reports = [
        json.loads(line)
        for file in run_dir.glob("dq_reports/*/*")
        for line in file.read_text().splitlines()
    ]
    assert [report["outcome"] for report in reports] == ["Passed"] * 10
    assert (
        to_sorted_tuples(lake.catalog.table("warehouse_video"), "workflow")
        == [("sound",)] * 2
    )
    assert to_sorted_tuples(
        lake.folder(WORKFLOW_MESSAGES).read(WORKFLOW_MESSAGES),
        "correlation_id",
        "status",
    ) == [
        ("empty_slug", "FAILED"),
        ("no_comments", "FAILED"),
        ("sound", "SUCCESS"),
    ]


def test_supports_arbitrary_paths_and_isolates_failures_per_run(
    spark, tables, lake, tmp_path
):
    bucket = tmp_path / "bucket"
    keys = ["s3://b/any/channel", f"file://{tmp_path}/video", f"{tmp_path}/comment"]
    (bucket / "any").mkdir(parents=True)
    for kind, path in zip(
        KINDS, [bucket / "any/channel", tmp_path / "video", tmp_path / "comment"]
    ):
        path.write_text(
            "\n".join(
                row["line_text"]
                for row in valid_run_lines("any")
                if row["kind"] == kind.name
            )
        )
    (bucket / "unreadable/part-00000.json").mkdir(parents=True)
    (bucket / "unwritable").mkdir()
    (bucket / "unwritable/processed_comment").write_text("a file in the way")
    inputs = {
        "sound": keys,
        "missing": [keys[0], "nowhere", "nowhere"],
        "unreadable": [*keys[:2], "b/unreadable"],
        "unwritable": keys,
    }
    for run, input_keys in inputs.items():
        outputs = {
            "processed_base_path": f"b/{run}",
            "report_base_path": f"{tmp_path}/reports/{run}/",
        }
        tables.add("bus_events", completion(run, input_keys=input_keys, **outputs))

    for _ in range(2):
        outcomes_df = event_driven_run_workflow(
            spark, tables.dir, lake.root, input_dir=str(bucket)
        )
        assert to_sorted_tuples(
            outcomes_df, "correlation_id", "status", "video_rows"
        ) == [
            ("missing", "FAILED", 0),
            ("sound", "SUCCESS", 2),
            ("unreadable", "FAILED", 0),
            ("unwritable", "FAILED", 0),
        ]
    assert to_sorted_tuples(outcomes_df)[0][-1].endswith(
        "Error: cannot read nowhere: it names nothing inside a bucket"
    )
    assert [
        len(pq.read_table(bucket / run / "processed_video"))
        for run in ("sound", "unwritable")
    ] == [2, 0]
    assert spark.read.json(f"{tmp_path}/reports/sound/video").count() == 4
    pending_df = lake.run_tables(PENDING_REMOVALS).read(PENDING_REMOVALS)
    assert to_sorted_tuples(pending_df.groupBy("workflow").count()) == [
        ("missing", 5),
        ("unreadable", 5),
        ("unwritable", 5),
    ]
    assert Path(keys[2]).exists()
