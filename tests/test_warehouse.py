"""Tests for warehouse loading, recovery, reprocessing and compaction."""

from __future__ import annotations

from collections import Counter
from contextlib import closing
from itertools import islice

import pytest
from pyspark.sql import functions as F

from channelmill.model import CHANNEL, KINDS, RUN, VIDEO
from channelmill.operators.cleaning import clean
from channelmill.plans.operations.rollback import unused_folders, withdraw_run
from channelmill.plans.transform.publishing import RUN_OUTCOMES
from channelmill.plans.warehouse.compaction import (
    CompactionError,
    compact_partitions,
    compact_processed_videos,
    fold_published_loads,
)
from channelmill.plans.warehouse.erasure import (
    SNAPSHOTS,
    purge_vanished_content,
    withdraw_failed_runs,
    withdraw_failures,
)
from channelmill.plans.warehouse.loading import (
    CONFORMED_CHANNELS,
    REJECTED_RUNS,
    artist_table,
    warehouse_conform_channels,
    warehouse_load_by_artist,
)
from channelmill.plans.warehouse.recovery import (
    STORED_COMMENTS,
    load_pending_runs,
    iter_load_steps,
    reprocess_dirty_runs,
)
from channelmill.sinks.loads import Load
from channelmill.sinks.runs import REPLACED
from channelmill.sinks.warehouse import declared_columns, to_warehouse_rows
from channelmill.sources.tables import read_all_landed
from tests.builders import at, channel, comment, make_df, log_record, video
from tests.comparison import assert_same_rows, run_sql, to_sorted_tuples
from tests.hostile import AdversarialData
from tests.running import stopped_at_commit


def test_runs_load_idempotently_per_artist_and_can_be_withdrawn(spark, tables, lake):
    tables.add_sound_run("w1", "a-b")
    tables.add_sound_run("w2", "a-b", ingested_at=at(days=7))
    tables.add_sound_run("w3", "a_b")
    tables.add_sound_run("nameless", None)
    tables.add("landed_videos", video("no_channel", "v1"))
    initial_rows = to_sorted_tuples(
        warehouse_load_by_artist(spark, tables.dir, lake.root)
    )
    assert (
        to_sorted_tuples(
            warehouse_load_by_artist(spark, tables.dir, lake.root, workflow="w1")
        )
        == initial_rows
    )

    assert [
        artist_table(spark, lake.root, slug, "video").count()
        for slug in ("a-b", "a_b", "A-B")
    ] == [4, 2, 0]
    assert to_sorted_tuples(
        lake.catalog.table(RUN_OUTCOMES).filter("status <> 'published'"),
        "workflow",
        "reason",
    ) == [
        ("nameless", "no artist to load the run for"),
        ("no_channel", "quality rules failed for channel"),
    ]
    (backing_table,) = spark.catalog.listTables(
        lake.catalog.database, "warehouse_video_files_*"
    )
    partitions_df = spark.sql(
        f"SHOW PARTITIONS {lake.catalog.database}.{backing_table.name}"
    )
    assert {
        name.split("/ingest_date=")[1] for (name,) in to_sorted_tuples(partitions_df)
    } == {"2025-09-01", "2025-09-08"}

    assert to_sorted_tuples(withdraw_run(spark, lake.root, "w1")) == [("c", "w1")]
    for name in ("warehouse_comment", "processed_channel"):
        assert to_sorted_tuples(lake.catalog.table(name), "workflow") == [
            ("w2",),
            ("w3",),
        ]
    rerun_folders = [
        (lake.published.folder.path(name, 2),)
        for name in [*lake.published.names(), REPLACED]
    ]
    assert to_sorted_tuples(unused_folders(spark, lake.root)) == sorted(rerun_folders)

    rows_before = to_sorted_tuples(lake.catalog.table("warehouse_video"))
    assert to_sorted_tuples(fold_published_loads(spark, lake.root)) == [(4, 5)]
    assert to_sorted_tuples(lake.catalog.table("warehouse_video")) == rows_before


def test_single_null_timestamp_rejects_entire_run(spark, tables, lake):
    tables.add(
        "landed_channels",
        *(channel("w1", f"c{n}") for n in range(9)),
        channel("w1", published_at=None),
    )
    tables.add("landed_channels", channel("w2"))
    result_df = warehouse_conform_channels(spark, tables.dir, lake.root)
    assert to_sorted_tuples(result_df.groupBy("workflow", "loaded").count()) == [
        ("w1", False, 10),
        ("w2", True, 1),
    ]
    assert to_sorted_tuples(
        lake.catalog.table(REJECTED_RUNS), "workflow", "column_name"
    ) == [("w1", "published_at")]
    expected_columns = [
        "published_at",
        "video_count",
        "total_views",
        "channel_id",
        "subscriber_count",
        "channel_name",
    ]
    assert lake.catalog.table(CONFORMED_CHANNELS).columns == [*expected_columns, *RUN]


def test_null_in_required_column_fails_write_when_validation_is_bypassed(spark):
    df = clean(
        make_df(spark, "landed_channels", [channel("w1", published_at=None)]), CHANNEL
    )
    with pytest.raises(Exception, match="published_at is required"):
        df.select(*declared_columns(CHANNEL)).collect()


def test_interrupted_load_exposes_only_complete_runs_and_resumes_pending_runs(
    spark, tables, lake
):
    for workflow in ("w1", "w2", "w3", "w4"):
        tables.add_sound_run(workflow)
    landed_dfs = read_all_landed(spark, tables.dir)

    def count_stored_rows() -> list[int]:
        return [
            lake.run_tables("load").read(kind.processed_table).count() for kind in KINDS
        ]

    with closing(
        iter_load_steps(lake.run_tables("load"), landed_dfs, batches=2)
    ) as steps:
        assert list(islice(steps, 5)) == [1, 1, 1, 0, 0]
    assert count_stored_rows() == [2, 4, 2]
    for _ in range(2):
        load_pending_runs(lake.run_tables("load"), landed_dfs)
        assert count_stored_rows() == [4, 8, 4]
    assert to_sorted_tuples(
        lake.run_tables("load").commits().groupBy("load_id").count()
    ) == [(1, 2), (3, 2)]


def test_reprocessing_rewrites_only_dirty_runs_and_is_idempotent(spark, tables, lake):
    rows = [
        comment("sound", "m1"),
        comment("twice", "m1"),
        comment("twice", "m1", like_count=4),
        comment("void", None),
    ]
    tables.add("landed_comments", *rows)
    assert to_sorted_tuples(
        reprocess_dirty_runs(spark, tables.dir, lake.root).drop("channel")
    ) == [
        ("sound", False, 1, 1, 0),
        ("twice", True, 2, 1, 4),
        ("void", True, 1, 0, 0),
    ]
    rerun_rows = to_sorted_tuples(
        reprocess_dirty_runs(spark, tables.dir, lake.root),
        "reprocessed",
        "rows_before",
        "rows_after",
    )
    assert rerun_rows == [(False, 0, 0), (False, 1, 1), (False, 1, 1)]
    rewritten_df = lake.run_tables(STORED_COMMENTS).commits().filter("load_id > 1")
    assert to_sorted_tuples(rewritten_df, "workflow") == [("twice",), ("void",)]


def test_compaction_writes_one_file_per_week_and_preserves_rows(spark, tables, lake):
    AdversarialData(seed=2).fill(tables)
    weekly_stats = compact_processed_videos(spark, tables.dir, lake.root).toArrow()
    expected_sql = """
        SELECT date_trunc('week', ingested_at)::DATE AS week_start, count(*) AS row_count,
            count(DISTINCT workflow) AS run_count, count(DISTINCT video_id) AS video_count,
            coalesce(sum(view_count), 0)::BIGINT AS view_sum
        FROM {{clean_videos}} GROUP BY ALL"""
    assert_same_rows(
        weekly_stats.drop_columns(["files_before", "files_after"]),
        run_sql(expected_sql, tables.dir),
    )
    assert (
        set(weekly_stats["files_after"].to_pylist()) == {1}
        and max(weekly_stats["files_before"].to_pylist()) > 1
    )
    rerun_df = compact_processed_videos(spark, tables.dir, lake.root)
    assert to_sorted_tuples(rerun_df, "row_count", "files_before") == to_sorted_tuples(
        weekly_stats, "row_count", "files_after"
    )


@pytest.mark.parametrize("job", [reprocess_dirty_runs, compact_processed_videos])
def test_existing_lake_is_updated_when_a_run_is_redelivered_with_different_rows(
    spark, tables, redelivered, lake, job
):
    tables.add_sound_run("w1")
    redelivered.add_sound_run("w1", ingested_at=at(weeks=1))
    redelivered.add("landed_videos", video("w1", "v3", ingested_at=at(weeks=1)))
    redelivered.add("landed_comments", comment("w1", "m2"))
    job(spark, tables.dir, lake.root)
    assert_same_rows(
        job(spark, redelivered.dir, lake.root), job(spark, redelivered.dir)
    )


def test_skewed_day_is_range_partitioned_by_artist_without_aqe(spark, configure):
    configure({"spark.sql.adaptive.enabled": False})
    df = clean(
        make_df(
            spark,
            "landed_videos",
            [video("w1", f"v{n}", view_count=n) for n in range(2_400)],
        ),
        VIDEO,
    )
    slug = F.when(F.col("view_count") < 1_200, "hot").otherwise(
        F.format_string("a%d", F.col("view_count") % 40)
    )
    partitioned_df = to_warehouse_rows(
        df.withColumn("artist_name_slug", slug), VIDEO
    ).withColumn("task", F.spark_partition_id())
    assignments = to_sorted_tuples(partitioned_df, "task", "artist_name_slug")
    assert (
        max(Counter(partition_id for partition_id, _ in assignments).values()) < 500
        and len(set(assignments)) <= 41 + 7
    )


def test_withdrawal_deletes_only_failed_runs_from_all_tables_and_files(
    spark, tables, lake
):
    messages_by_run = {
        "failed": ["succeeded", "job failed"],
        "retried": ["job failed", "succeeded"],
        "crawl": ["crawl failed"],
    }
    for run, messages in messages_by_run.items():
        tables.add_sound_run(run)
        tables.add(
            "run_logs",
            *(
                log_record(run, "workflow", text, at(hours=n))
                for n, text in enumerate(messages)
            ),
        )
    result_df = (
        withdraw_failed_runs(spark, tables.dir, lake.root)
        .filter("kind = 'video'")
        .drop("channel", "kind")
    )
    assert to_sorted_tuples(result_df) == [
        ("crawl", False, 2, 2),
        ("failed", True, 2, 0),
        ("retried", False, 2, 2),
    ]
    for name in ("processed_comment", "warehouse_comment"):
        for stored_df in (
            lake.catalog.table(name),
            spark.read.parquet(lake.path(f"published/{name}")),
        ):
            assert to_sorted_tuples(stored_df, "workflow") == [("crawl",), ("retried",)]

    assert (
        withdraw_failures(spark, tables.dir, lake.root)
        .filter("withdrawn OR rows_after <> rows_before")
        .isEmpty()
    )
    log_df = lake.log.read("deleted_video_rows bigint").filter(
        "message = 'run withdrawn'"
    )
    assert to_sorted_tuples(log_df, "correlation_id", "deleted_video_rows") == [
        ("failed", 2)
    ]


@pytest.mark.parametrize("stopped", [False, True])
def test_purge_deletes_expired_content_and_keeps_history_of_reappearing_content(
    spark, tables, lake, stopped
):
    video_ids_by_day = {
        0: ["gone", "back"],
        10: ["on the cutoff"],
        40: ["back", "Gone"],
    }
    for day, video_ids in video_ids_by_day.items():
        tables.add(
            "landed_videos",
            *(
                video(f"w{day}", video_id, ingested_at=at(days=day))
                for video_id in video_ids
            ),
        )
    tables.add("landed_comments", comment("w0", "back", video_id="back"))
    if stopped:
        with stopped_at_commit(SNAPSHOTS, committed=True):
            purge_vanished_content(spark, tables.dir, lake.root)
    assert to_sorted_tuples(
        purge_vanished_content(spark, tables.dir, lake.root).drop("channel")
    ) == [
        ("w0", "comment", 1, 1, 0),
        ("w0", "video", 2, 1, 1),
        ("w10", "video", 1, 0, 1),
        ("w40", "video", 2, 0, 2),
    ]
    on_disk_df = spark.read.parquet(lake.path(f"{SNAPSHOTS}/video_snapshots")).filter(
        "video_id = 'gone'"
    )
    assert (on_disk_df.count(), unused_folders(spark, lake.root).count()) == (
        (1, 2) if stopped else (0, 0)
    )
    assert (
        to_sorted_tuples(
            purge_vanished_content(spark, tables.dir, lake.root), "rows_deleted"
        )
        == [(0,)] * 3
    )


@pytest.fixture
def fragmented(spark, lake):
    tables = lake.run_tables("small_files", [*RUN, "week"])
    for workflow in ("w1", "w2"):
        df = make_df(
            spark,
            "channel string, workflow string, n int, week int",
            [("c", workflow, n, 1) for n in (1, 2)],
        )
        tables.publish(df, {"rows": df}, partition_by="week")
    return tables


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(fragmented):
    rows_before = to_sorted_tuples(fragmented.read("rows"))
    with stopped_at_commit("small_files"):
        compact_partitions(fragmented, "rows", "week")
    assert to_sorted_tuples(fragmented.read("rows")) == rows_before
    compact_partitions(fragmented, "rows", "week")
    assert (
        to_sorted_tuples(fragmented.read("rows")) == rows_before
        and len(fragmented.read("rows").inputFiles()) == 1
    )


@pytest.mark.parametrize(
    "damage",
    [lambda df: df.filter("n = 1"), lambda df: df.withColumn("n", -F.col("n"))],
)
def test_compaction_keeps_original_files_when_rewritten_rows_differ(
    fragmented, monkeypatch, damage
):
    original_files = fragmented.read("rows").inputFiles()
    original_append = Load.append
    monkeypatch.setattr(
        Load,
        "append",
        lambda load, name, df, partition_by: original_append(
            load, name, damage(df), partition_by
        ),
    )
    with pytest.raises(CompactionError):
        compact_partitions(fragmented, "rows", "week")
    assert fragmented.read("rows").inputFiles() == original_files
