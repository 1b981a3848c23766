"""Tests for the lake maintenance jobs, including repeated runs against the same lake."""

from __future__ import annotations

from datetime import date

import pytest

from channelmill.model import KINDS
from channelmill.operators.events import parse_completion_events, run_requests
from channelmill.plans.extract.harvest import read_outbox_events
from channelmill.plans.operations.gaps import (
    DEAD_LETTERS,
    dead_letter_events,
    reannounce_lost_runs,
)
from channelmill.plans.operations.logs import (
    NOTIFICATION_OUTBOX,
    SERVICE_LOG,
    run_notifications,
    structured_run_log,
)
from channelmill.plans.operations.objects import (
    CRAWLED_PARTITIONS,
    RETAINED_OBJECTS,
    catalog_crawl_partitions,
    lake_retention_sweep,
)
from channelmill.plans.operations.progress import stalled_runs, weekly_run_funnel
from channelmill.plans.operations.rollback import rollback_failed_runs
from channelmill.sinks.run_log import RunLog
from channelmill.sources.tables import read_table
from tests.builders import (
    at,
    completion,
    log_record,
    naive_at,
    started_run,
    stored_object,
)
from tests.comparison import to_records, to_sorted_tuples


def test_rollback_deletes_only_failed_run_prefix_and_is_idempotent(spark, tables, lake):
    deleted_keys = [
        f"channel=c/workflow=w1/{subdir}/x"
        for subdir in ("dq_reports", "processed_data", "raw_data")
    ]
    retained_keys = [
        f"channel=c/workflow={workflow}/raw_data/x"
        for workflow in ("w1-copy", "w10", "W1", "retried", "pathless")
    ]
    tables.add(
        "lake_objects",
        *map(stored_object, deleted_keys + retained_keys),
        stored_object(deleted_keys[0], "mirror"),
    )
    tables.add(
        "bus_events",
        completion("w1"),
        completion("retried"),
        completion("pathless", processed_base_path=""),
    )
    tables.add(
        "run_logs",
        *(
            log_record(workflow, "workflow", "job failed", at())
            for workflow in ("w1", "retried", "pathless")
        ),
    )
    tables.add("run_logs", log_record("retried", "workflow", "succeeded", at(hours=1)))

    for _ in range(2):
        objects_df = rollback_failed_runs(spark, tables.dir, lake.root)
        assert objects_df.count() == 9
        assert to_sorted_tuples(
            objects_df.filter("deleted"), "bucket_name", "object_key"
        ) == [("bucket", key) for key in deleted_keys]
    assert to_sorted_tuples(
        lake.log.read("deleted_count bigint"),
        "correlation_id",
        "message",
        "deleted_count",
    ) == [
        *[("pathless", "payload skipped", None)] * 2,
        ("w1", "prefix cleaned", 0),
        ("w1", "prefix cleaned", 3),
    ]
    assert read_table(spark, tables.dir, "lake_objects").count() == 9


def test_recrawl_updates_existing_partition(spark, tables, lake):
    prefix = "channel=c/workflow=w1/processed_data/processed_video/"
    tables.add(
        "lake_objects",
        *(
            stored_object(prefix + name)
            for name in ("a.parquet", "_SUCCESS", "t/b.parquet")
        ),
    )
    catalog_crawl_partitions(spark, tables.dir, lake.root)
    tables.add("lake_objects", stored_object(prefix + "c.parquet", size=5))
    catalog_crawl_partitions(spark, tables.dir, lake.root)
    partitions_df = lake.catalog.table(CRAWLED_PARTITIONS)
    assert to_sorted_tuples(partitions_df, "location", "file_count", "total_bytes") == [
        (f"s3://bucket/{prefix}", 2, 6)
    ]


def test_retention_sweep_uses_inclusive_thresholds_and_is_idempotent(
    spark, tables, lake
):
    ages_in_days = {
        "expired": 60,
        "nearly expired": 59.999,
        "cold": 30,
        "nearly cold": 29.999,
    }
    tables.add(
        "lake_objects",
        *(
            stored_object(key, when=at(days=-days))
            for key, days in ages_in_days.items()
        ),
    )
    for _ in range(2):
        lake_retention_sweep(spark, tables.dir, lake.root, sweep_at=at().isoformat())
        assert to_sorted_tuples(
            lake.folder(RETAINED_OBJECTS).read(RETAINED_OBJECTS),
            "object_key",
            "storage_class",
        ) == [
            ("cold", "STANDARD_IA"),
            ("nearly cold", "STANDARD"),
            ("nearly expired", "STANDARD_IA"),
        ]
    with pytest.raises(ValueError, match="tomorrow"):
        lake_retention_sweep(spark, tables.dir, sweep_at="tomorrow")


def test_run_log_deduplicates_records_and_flattens_extra_fields(spark, tables, lake):
    failure_record = log_record(
        "w1", "transform", "failed", at(microseconds=1), extra={"cause": "disk\nfull"}
    )
    tables.add("run_logs", failure_record, failure_record)
    structured_run_log(spark, tables.dir, lake.root)
    tables.add("run_logs", failure_record, log_record(None, "bus", None, at()))
    assert to_sorted_tuples(
        structured_run_log(spark, tables.dir, lake.root), "records", "last_cause"
    ) == [(1, "disk\nfull")]
    log_df = RunLog(spark, lake.path(SERVICE_LOG)).read("cause string")
    assert to_sorted_tuples(log_df, "timestamp", "cause") == [
        (naive_at(), None),
        (naive_at(microseconds=1), "disk\nfull"),
    ]


def test_notification_is_written_to_outbox_once(spark, tables, lake):
    tables.add(
        "run_logs",
        log_record(
            "w1", "workflow", "crawl failed", at(), extra={"cause": "100% {full}"}
        ),
    )
    run_notifications(spark, tables.dir, lake.root)
    tables.add("run_logs", log_record("w2", "workflow", "succeeded", at()))
    run_notifications(spark, tables.dir, lake.root)
    assert to_sorted_tuples(
        lake.folder(NOTIFICATION_OUTBOX).scan(NOTIFICATION_OUTBOX), "load_id", "message"
    ) == [
        (1, "ETL Pipeline FAILED for ID: w1. Error: 100% {full}"),
        (2, "ETL Pipeline SUCCESS ID: w2"),
    ]


def test_dead_letter_preserves_original_event_and_tracks_recovery(spark, tables, lake):
    tables.add("bus_events", completion("w1", artist_name_slug=None))
    (original_event,) = to_records(read_table(spark, tables.dir, "bus_events"))
    assert to_sorted_tuples(
        dead_letter_events(spark, tables.dir, lake.root), "reason", "recovered"
    ) == [("no_slug", False)]
    tables.add("bus_events", completion("w1"))
    assert to_sorted_tuples(
        dead_letter_events(spark, tables.dir, lake.root), "reason", "recovered"
    ) == [("no_slug", True)]
    assert to_records(
        lake.keyed_table(DEAD_LETTERS, ["event_id"]).read().select(*original_event)
    ) == [original_event]


def test_reemits_events_only_for_complete_runs_with_artist_and_no_valid_event(
    spark, tables, lake
):
    for workflow in (
        "lost",
        "garbled",
        "announced",
        "partial",
        "nameless",
        "succeeded",
    ):
        tables.add(
            "channel_runs",
            started_run(workflow, "" if workflow == "nameless" else "artist"),
        )
        keys = [
            f"channel=c/workflow={workflow}/raw_data/data_{kind.name}.json"
            for kind in KINDS
        ]
        tables.add(
            "lake_objects",
            *map(stored_object, keys[:2] if workflow == "partial" else keys),
        )
    tables.add(
        "bus_events", completion("garbled", input_keys=[]), completion("announced")
    )
    tables.add("run_logs", log_record("succeeded", "workflow", "succeeded", at()))

    reemitted_df = reannounce_lost_runs(
        spark, tables.dir, lake.root, bucket_name="bucket"
    )
    assert to_sorted_tuples(reemitted_df, "workflow", "cause") == [
        ("garbled", "bad_input_keys"),
        ("lost", "no_event"),
    ]
    assert reannounce_lost_runs(
        spark, tables.dir, lake.root, bucket_name="bucket"
    ).isEmpty()
    requests_df = run_requests(parse_completion_events(read_outbox_events(lake)))
    assert to_sorted_tuples(requests_df, "correlation_id") == [("garbled",), ("lost",)]


def test_distinguishes_slow_runs_from_stalled_runs(spark, tables):
    start_offsets = {
        "in_time": 0,
        "slow": 0,
        "stalled": 0,
        "running": 1,
        "ends_twice": 0,
    }
    tables.add("channel_runs", *map(started_run, start_offsets))
    tables.add(
        "run_logs",
        *(
            log_record(workflow, "workflow", "started", at(seconds=s))
            for workflow, s in start_offsets.items()
        ),
    )
    tables.add(
        "run_logs",
        log_record("stalled", "transform", "rules checked", at(seconds=60)),
        log_record("in_time", "workflow", "job failed", at(seconds=900)),
        log_record("ends_twice", "workflow", "job failed", at(seconds=10)),
        log_record("ends_twice", "workflow", "succeeded", at(seconds=901)),
        log_record("slow", "workflow", "succeeded", at(seconds=901)),
    )
    marker_template = "channel=c/workflow=stalled/processed_data/processed_{}/_SUCCESS"
    tables.add(
        "lake_objects",
        stored_object(marker_template.format("channel")),
        stored_object(marker_template.format("video"), "copy"),
    )
    stalled_df = stalled_runs(spark, tables.dir, bucket_name="bucket")
    assert to_sorted_tuples(
        stalled_df, "correlation_id", "last_message", "unwritten_kinds"
    ) == [("stalled", "rules checked", "video,comment")]
    funnel = to_sorted_tuples(
        weekly_run_funnel(spark, tables.dir),
        "week_start",
        "started",
        "succeeded",
        "failed",
        "over_limit",
    )
    assert funnel == [(date(2025, 9, 1), 5, 2, 1, 2)]
