"""Tests for shuffle counts and partition sizing. All data is synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from channelmill.layout import raw_file_path, run_folder
from channelmill.model import RUN, VIDEO
from channelmill.operators.cleaning import clean, clean_stored, with_total_seconds
from channelmill.operators.gathering import BUCKET_COL, plan_gathering
from channelmill.operators.quality import evaluate_rules
from channelmill.plans.analytics.charts import weekly_trending_videos
from channelmill.plans.extract.harvest import extract_runs_to_landing
from channelmill.plans.history.mart import MART_TABLE, refresh_mart
from channelmill.plans.history.videos import (
    video_changes_between_runs,
    video_metadata_history,
)
from channelmill.plans.warehouse.compaction import compact_partitions
from channelmill.plans.warehouse.erasure import (
    purge_vanished_content,
    withdraw_failures,
)
from channelmill.plans.warehouse.loading import load_landed_runs
from channelmill.plans.warehouse.recovery import resume_interrupted_load
from channelmill.settings import (
    MAX_BROADCAST_RUNS,
    MAX_NAMED_RUNS,
    ROWS_PER_FILE,
    ROWS_PER_TASK,
    TARGET_FILE_BYTES,
)
from channelmill.sources.landing import read_lines
from channelmill.sources.tables import read_all_landed
from channelmill.streaming.workflow import event_driven_run_workflow
from channelmill.workspace import materialize
from tests.builders import at, completion, make_df, log_record, video
from tests.comparison import assert_same_rows, to_sorted_tuples


@pytest.mark.parametrize(
    ("weeks", "file_bytes", "files"), [(12, 1_000_000, 12), (1, 8_000, 2)]
)
def test_compaction_writes_one_file_per_task_and_limits_rows_per_file(
    spark, lake, configure, weeks, file_bytes, files
):
    configure({ROWS_PER_FILE.key: 100, TARGET_FILE_BYTES.key: file_bytes})
    run_tables = lake.run_tables("small_files", [*RUN, "week"])
    for workflow in ("w1", "w2", "w3"):
        rows = [("c", workflow, n, week) for week in range(weeks) for n in range(60)]
        df = make_df(
            spark, "channel string, workflow string, n int, week int", rows
        ).coalesce(1)
        run_tables.publish(df, {"rows": df}, partition_by="week")
    rows_before = to_sorted_tuples(run_tables.read("rows"))
    compact_partitions(run_tables, "rows", "week")
    task_ids = [
        re.search(r"part-(\d+)", path)[1]
        for path in run_tables.read("rows").inputFiles()
    ]
    assert len(set(task_ids)) == len(task_ids) == files
    assert to_sorted_tuples(run_tables.read("rows")) == rows_before


def test_empty_run_does_not_keep_compacted_loads_referenced(spark, lake):
    run_tables = lake.run_tables("small_files", [*RUN, "week"])
    for workflow in ("w1", "w2"):
        runs_df = make_df(
            spark,
            "channel string, workflow string, week int",
            [("c", workflow, 1), ("empty", workflow, 1)],
        )
        run_tables.publish(
            runs_df, {"rows": runs_df.filter("channel = 'c'")}, partition_by="week"
        )
    compact_partitions(run_tables, "rows", "week")
    assert (
        run_tables.folder.tables()["rows"].loads,
        run_tables.read("rows").count(),
    ) == ([3], 2)


@pytest.fixture
def shuffles(monkeypatch, capsys):
    """Return a function that finds shuffles matching a regex in the plans of Parquet writes since its last call."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, *args: object, **options: object) -> None:
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **options)

    def find_shuffles(pattern: str) -> list[str]:
        while written_dfs:
            written_dfs.pop().explain("formatted")
        exchanges = re.findall(
            r"^\(\d+\) Exchange\n.*\n.*", capsys.readouterr().out, re.MULTILINE
        )
        return [shuffle for shuffle in exchanges if re.search(pattern, shuffle)]

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return find_shuffles


@pytest.fixture
def many_runs(tables, configure):
    """Add four weekly runs, exceeding the lowered thresholds for filtering runs by name and for broadcasting them."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            MAX_BROADCAST_RUNS.key: 1,
            MAX_NAMED_RUNS.key: 1,
        }
    )
    for week in range(4):
        tables.add_sound_run(f"w{week}", ingested_at=at(weeks=week))
    return tables


def test_bucketing_preserves_cleaning_join_and_quality_check_results(
    spark, either_path
):
    video_rows = [video(f"w{n % 5}", "hot", view_count=n) for n in range(20)]
    video_rows += [video(f"w{n % 2}", f"v{n // 3}", view_count=n) for n in range(30)]
    video_rows += [
        video("w0", None),
        video("x", "hot", channel="d"),
        video("y", "v1", channel=None),
    ]
    landed_df = with_total_seconds(make_df(spark, "landed_videos", video_rows))
    run_rows = [
        ("c", "w0", 1),
        ("c", "w1", None),
        ("d", "x", 3),
        (None, "y", 4),
        ("e", "empty", 5),
    ]
    runs_df = make_df(spark, "channel string, workflow string, n int", run_rows)
    expected_df = clean(landed_df, VIDEO)
    bucketing = plan_gathering(landed_df, "video_id")
    assert_same_rows(clean_stored(landed_df, VIDEO), expected_df)
    assert_same_rows(
        clean_stored(landed_df, VIDEO, runs_df),
        expected_df.join(runs_df, list(RUN), "left_semi"),
    )
    assert_same_rows(
        bucketing.meet(landed_df, runs_df).drop(BUCKET_COL),
        landed_df.join(runs_df, list(RUN)),
    )
    outcomes_df = evaluate_rules(
        {"video": bucketing.gather(landed_df)}, split_by=[BUCKET_COL]
    )
    assert_same_rows(
        outcomes_df.drop("evaluated_metrics"),
        evaluate_rules({"video": landed_df}).drop("evaluated_metrics"),
    )


def test_withdrawing_run_does_not_shuffle_retained_rows(spark, tables, lake, shuffles):
    tables.add_sound_run("sound")
    tables.add_sound_run("failed")
    tables.add("run_logs", log_record("failed", "workflow", "job failed", at()))
    load_landed_runs(lake, tables.dir)
    assert shuffles("title#")
    withdraw_failures(spark, tables.dir, lake.root)
    assert not shuffles("title#")
    assert (
        to_sorted_tuples(lake.catalog.table("warehouse_video"), "workflow")
        == [("sound",)] * 2
    )


def test_many_small_landing_files_are_read_into_one_partition(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.minPartitionNum": 1})
    for n in range(200):
        file = (
            tmp_path / "landing" / run_folder("c", f"w{n}") / raw_file_path("comment")
        )
        file.parent.mkdir(parents=True)
        file.write_text("{}\n")
    lines_df = read_lines(spark, str(tmp_path / "landing"))
    assert lines_df.rdd.getNumPartitions() == 1
    assert to_sorted_tuples(lines_df, "workflow") == sorted(
        (f"w{n}",) for n in range(200)
    )


def test_video_row_numbering_adds_no_shuffle(spark, tables, shuffles):
    tables.add_answered_run("w1")
    assert to_sorted_tuples(
        extract_runs_to_landing(spark, tables.dir), "video_rows"
    ) == [(2,)]
    assert not shuffles("title#")


def test_filtering_runs_by_completion_event_reuses_cleaning_shuffle(
    spark, many_runs, shuffles
):
    many_runs.add("bus_events", completion("w0"), completion("w1"))
    outcomes_df = event_driven_run_workflow(spark, many_runs.dir)
    assert to_sorted_tuples(outcomes_df, "correlation_id", "video_rows") == [
        ("w0", 2),
        ("w1", 2),
    ]
    # One shuffle each for cleaning, the quality check results and the warehouse load.
    assert len(shuffles("title#")) == 3


def test_workflow_landed_under_multiple_channels_is_treated_as_one_run(
    spark, many_runs, lake
):
    many_runs.add("bus_events", *(completion(f"w{n}") for n in range(3)))
    many_runs.add(
        "landed_videos", video("w0", "v1", channel="d"), video("w0", "v3", channel=None)
    )
    event_driven_run_workflow(spark, many_runs.dir, lake.root)
    counts_df = lake.catalog.table("processed_video").groupBy(*RUN).count()
    assert to_sorted_tuples(counts_df) == [
        ("c", "w0", 3),
        ("c", "w1", 2),
        ("c", "w2", 2),
    ]


def test_diffing_consecutive_runs_uses_one_shuffle(spark, many_runs, shuffles):
    many_runs.add("landed_videos", video("w1", "v3", ingested_at=at(weeks=1)))
    many_runs.add(
        "landed_videos", video("w3", "v1", title="renamed", ingested_at=at(weeks=3))
    )
    changes_df = materialize(video_changes_between_runs(spark, many_runs.dir))
    expected = [("w1", "v3", "added"), ("w2", "v3", "removed"), ("w3", "v1", "edited")]
    assert (
        to_sorted_tuples(changes_df, "workflow", "video_id", "change_type") == expected
    )
    assert len(shuffles(r"\b(metadata|old|new)#")) == 1


def test_weekly_snapshots_are_colocated_by_video_in_both_tables(
    spark, many_runs, lake, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    for week in range(4):
        many_runs.add(
            "landed_videos",
            *(
                video(f"w{week}", f"v{n}", ingested_at=at(weeks=week))
                for n in range(100)
            ),
        )
    load_landed_runs(lake, many_runs.dir)
    for name in ("processed_video", "warehouse_video"):
        stored_rows = to_sorted_tuples(
            lake.published.read(name, with_files=True), "video_id", "file_path"
        )
        video_partitions = {
            (video_id, re.search(r"part-(\d+)", path)[1])
            for video_id, path in stored_rows
        }
        # Each of the seven range partition boundaries may split one video's snapshots.
        assert len(stored_rows) == 400 and len(video_partitions) <= 100 + 7


def test_purge_writes_snapshots_with_one_shuffle(spark, many_runs, shuffles):
    counts_df = purge_vanished_content(spark, many_runs.dir).filter("kind = 'video'")
    assert to_sorted_tuples(counts_df, "rows_before", "rows_after") == [(2, 2)] * 4
    assert len(shuffles("title#")) == 1


def test_mart_refresh_does_not_hash_partition_records_by_week(
    spark, many_runs, lake, shuffles
):
    refresh_mart(lake, read_all_landed(spark, many_runs.dir))
    assert to_sorted_tuples(
        lake.catalog.table(MART_TABLE), "video_count", "new_videos"
    ) == [(2, 0)] * 3 + [(2, 2)]
    exchanges = shuffles("record_id#")
    assert exchanges and not any(
        re.search(r"hashpartitioning\(.*week_start#", shuffle) for shuffle in exchanges
    )


@pytest.fixture(params=[1_000, 2_000])
def snapshot_count(request, tables, configure):
    """Add two snapshots per video, set a target of 100 rows per task and return the total snapshot count."""
    configure({ROWS_PER_TASK.key: 100})
    for week in range(2):
        views = {f"v{n}": n * week for n in range(request.param // 2)}
        snapshots = (
            video(f"w{week}", video_id, view_count=n, ingested_at=at(weeks=week))
            for video_id, n in views.items()
        )
        tables.add("landed_videos", *snapshots)
    return request.param


def test_metadata_history_partition_count_scales_with_input_size(
    spark, tables, snapshot_count, shuffles
):
    assert to_sorted_tuples(video_metadata_history(spark, tables.dir), "snapshots") == [
        (2,)
    ] * (snapshot_count // 2)
    (shuffle,) = shuffles("title#")
    assert f", {snapshot_count // 100}), REPARTITION_BY_NUM" in shuffle


def test_trending_chart_partition_count_scales_with_input_size(
    spark, tables, snapshot_count, shuffles
):
    chart_df = materialize(weekly_trending_videos(spark, tables.dir))
    assert to_sorted_tuples(chart_df, "chart_rank", "views_gained") == [
        (n, snapshot_count // 2 - n) for n in range(1, 11)
    ]
    (shuffle,) = shuffles("line_no#")
    assert f", {snapshot_count // 100}), REPARTITION_BY_NUM" in shuffle


def test_resumed_load_uses_one_shuffle_per_batch(spark, many_runs, shuffles):
    assert (
        to_sorted_tuples(
            resume_interrupted_load(spark, many_runs.dir), "video_rows", "commits"
        )
        == [(2, 1)] * 4
    )
    assert len(shuffles("title#")) == 2
