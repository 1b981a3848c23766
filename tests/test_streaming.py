"""Tests for streaming jobs under interruptions, restarts and late-arriving data."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow.parquet as pq
import pytest

from channelmill.jobs import JOBS
from channelmill.model import VIDEO
from channelmill.plans.quality.gate import OUTCOMES_TABLE
from channelmill.plans.transform.announced import WORKFLOW_MESSAGES
from channelmill.settings import TRIGGER_SECONDS
from channelmill.sources.tables import table_path
from channelmill.sql import get_expected_sql
from channelmill.streaming.alarms import (
    EPISODES_TABLE,
    alarm_episodes_stream,
    failure_alarms_stream,
)
from channelmill.streaming.completions import (
    RUN_REQUESTS,
    completion_events_stream,
    extract_timeouts_stream,
)
from channelmill.streaming.landing import (
    MALFORMED_LINES,
    landing_stream_curation,
    get_streamed_table,
)
from channelmill.streaming.monitors import quality_monitor_stream
from channelmill.streaming.workflow import (
    INVALID_EVENTS,
    event_driven_harvest,
    event_driven_run_workflow,
)
from tests.builders import (
    at,
    channel,
    completion,
    line,
    log_record,
    naive_at,
    valid_run_lines,
    video,
)
from tests.comparison import assert_same_rows, run_sql, to_sorted_tuples
from tests.hostile import AdversarialData
from tests.running import stopped_at_commit

# Maps each job to its input tables and a folder that every micro-batch commits to.
STREAMS = {
    "completion_events_stream": (["bus_events"], "run_requests"),
    "extract_timeouts_stream": (["bus_events", "run_logs"], "extract_attempts"),
    "failure_alarms_stream": (["run_logs"], "failure_alarms"),
    "alarm_episodes_stream": (["run_logs"], "alarm_episodes"),
    "landing_stream_curation": (["landing_lines"], "streamed_processed_video"),
    "quality_monitor_stream": (["landed_videos"], "quality_windows"),
    "view_milestones_stream": (["landed_videos"], "milestone_times"),
}


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": 2})


def failure_record(minutes: float, workflow: str = "w1") -> dict:
    return log_record(
        workflow, "extract", "failed", at(minutes=minutes), log_level="ERROR"
    )


@pytest.mark.parametrize("job", STREAMS)
def test_stream_recovers_from_crashes_before_and_after_commit(
    spark, tables, redelivered, lake, job
):
    AdversarialData(seed=3).fill(tables)
    input_tables, folder = STREAMS[job]

    def append_chunk(chunk_index: int) -> None:
        for name in input_tables:
            redelivered.add(
                name,
                *pq.read_table(table_path(tables.dir, name)).to_pylist()[
                    chunk_index::3
                ],
            )

    run_stream = partial(JOBS[job], spark, redelivered.dir, lake.root)
    append_chunk(0)
    run_stream()
    append_chunk(1)
    for committed in (False, True):
        with stopped_at_commit(folder, committed=committed):
            run_stream()
    append_chunk(2)
    assert_same_rows(run_stream(), run_sql(get_expected_sql(JOBS[job]), tables.dir))


def test_single_file_table_is_replayed_in_multiple_batches(spark, sample_dir):
    files = completion_events_stream(spark, sample_dir("sf0.001")).inputFiles()
    assert {file.split("/")[-2] for file in files} == {
        "load_id=1",
        "load_id=2",
        "load_id=3",
    }


def test_late_failure_merges_two_episodes(spark, tables, lake):
    tables.add("run_logs", failure_record(0), failure_record(20, "w2"))
    assert alarm_episodes_stream(spark, tables.dir, lake.root).count() == 2
    tables.add("run_logs", failure_record(19.9))
    episodes_df = alarm_episodes_stream(spark, tables.dir, lake.root)
    assert to_sorted_tuples(episodes_df) == [
        ("extract", naive_at(), naive_at(minutes=30), 3, 2)
    ]


def test_alarm_streams_are_stateless_and_write_only_affected_rows(spark, tables, lake):
    initial_failures = [failure_record(2_000 * n) for n in range(20)]
    for batch in (
        initial_failures,
        [initial_failures[3], failure_record(2_000 * 3 + 10)],
    ):
        tables.add("run_logs", *batch)
        alarms_df, episodes_df = (
            job(spark, tables.dir, lake.root)
            for job in (failure_alarms_stream, alarm_episodes_stream)
        )
    assert (
        to_sorted_tuples(alarms_df, "failures") == [(1,)] * 21
        and episodes_df.count() == 20
    )
    assert to_sorted_tuples(
        lake.folder(EPISODES_TABLE).scan(EPISODES_TABLE).filter("load_id = 2"),
        "failures",
    ) == [(2,)]
    assert not lake.has("checkpoints/*/state")


def test_late_records_are_dropped_only_when_lateness_is_set(spark, tables, tmp_path):
    for weeks, expected_window_counts in [(10, [2, 2]), (0, [4, 2])]:
        tables.add("landed_videos", video("w1", "v1", ingested_at=at(weeks=weeks)))
        unbounded_df = quality_monitor_stream(
            spark, tables.dir, str(tmp_path / "patient")
        )
        watermarked_df = quality_monitor_stream(
            spark, tables.dir, str(tmp_path / "strict"), lateness="1 hour"
        )
        assert [unbounded_df.count(), watermarked_df.count()] == expected_window_counts


def test_late_arriving_completion_retracts_timeout(spark, tables, lake):
    tables.add(
        "run_logs",
        *(
            log_record(name, "extract", "started", at())
            for name in ("in_time", "too_slow")
        ),
    )
    assert to_sorted_tuples(
        extract_timeouts_stream(spark, tables.dir, lake.root), "timed_out"
    ) == [(True,), (True,)]
    tables.add(
        "bus_events",
        completion("in_time", at(seconds=300)),
        completion("too_slow", at(seconds=300.000_001)),
    )
    attempts_df = extract_timeouts_stream(spark, tables.dir, lake.root)
    assert to_sorted_tuples(attempts_df, "correlation_id", "timed_out") == [
        ("in_time", False),
        ("too_slow", True),
    ]


def test_landing_stream_stores_valid_lines_and_quarantines_malformed_lines(
    spark, tables, lake
):
    # The truncated line is synthetic.
    tables.add(
        "landing_lines", *valid_run_lines("w1"), line("w1", "video", '{"video_id": "v')
    )
    landing_stream_curation(spark, tables.dir, lake.root)
    assert to_sorted_tuples(
        get_streamed_table(lake, VIDEO).read(), "video_id", "total_seconds"
    ) == [("v1", 253), ("v2", 0)]
    assert to_sorted_tuples(
        lake.folder(MALFORMED_LINES).read(MALFORMED_LINES), "line_text"
    ) == [('{"video_id": "v',)]


def test_stream_with_trigger_interval_keeps_processing_new_data(
    spark, tables, lake, configure
):
    configure({TRIGGER_SECONDS.key: 1})
    requests_table = lake.keyed_table(RUN_REQUESTS, ["correlation_id"])
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(completion_events_stream, spark, tables.dir, lake.root)
        for expected_count, workflow in enumerate(["w1", "w2"], 1):
            tables.add("bus_events", completion(workflow))
            while time.monotonic() < deadline and not (
                requests_table.exists()
                and requests_table.read().count() == expected_count
            ):
                time.sleep(0.2)
        for query in spark.streams.active:
            query.stop()
    assert to_sorted_tuples(future.result(), "correlation_id") == [("w1",), ("w2",)]


def test_workflow_publishes_and_reports_each_run_exactly_once_across_restart(
    spark, tables, lake
):
    for workflow in ("w1", "w2"):
        tables.add_sound_run(workflow)
    tables.add("landed_channels", channel("no_videos"))
    tables.add(
        "bus_events",
        completion("w1"),
        completion("no_videos"),
        completion("w2", report_base_path=None),
    )
    with stopped_at_commit(WORKFLOW_MESSAGES):
        event_driven_run_workflow(spark, tables.dir, lake.root)
    tables.add("bus_events", completion("w1"), completion("w2"))

    failure_message = (
        "ETL Pipeline FAILED for ID: no_videos. Error: quality rules failed for video"
    )
    assert to_sorted_tuples(
        event_driven_run_workflow(spark, tables.dir, lake.root)
    ) == [
        ("no_videos", "FAILED", 0, 0, 0, failure_message),
        ("w1", "SUCCESS", 1, 2, 1, "ETL Pipeline SUCCESS ID: w1"),
        ("w2", "SUCCESS", 1, 2, 1, "ETL Pipeline SUCCESS ID: w2"),
    ]
    assert lake.folder(WORKFLOW_MESSAGES).read(WORKFLOW_MESSAGES).count() == 3
    assert to_sorted_tuples(
        lake.keyed_table(INVALID_EVENTS, ["event_id"]).read(), "reason"
    ) == [("no_path",)]
    assert to_sorted_tuples(lake.catalog.table("processed_channel"), "workflow") == [
        ("w1",),
        ("w2",),
    ]
    assert (
        spark.read.parquet(lake.path("published/processed_channel"))
        .filter("workflow = 'no_videos'")
        .isEmpty()
    )
    assert lake.reports("cleaned").read(OUTCOMES_TABLE).count() == 30


def test_second_harvest_transforms_only_new_runs(spark, tables, lake):
    for workflow in ("w1", "w2"):
        tables.add_answered_run(workflow)
        outcomes_df = event_driven_harvest(spark, tables.dir, lake.root)
    assert to_sorted_tuples(outcomes_df, "correlation_id", "status", "video_rows") == [
        ("w1", "SUCCESS", 2),
        ("w2", "SUCCESS", 2),
    ]
    assert to_sorted_tuples(lake.published.commits(), "workflow", "load_id") == [
        ("w1", 1),
        ("w2", 2),
    ]
