"""Tests for read consistency of stored tables after reruns, interruptions and concurrent writes."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from channelmill.files import ManagedDirectory
from channelmill.settings import MAX_LOADS, MAX_UPSERTS
from channelmill.sinks.loads import ConcurrentLoadError, Load
from channelmill.workspace import materialize, get_shared_folder, staging
from tests.builders import make_df
from tests.comparison import to_sorted_tuples
from tests.running import stopped_at_commit


@pytest.fixture
def rows(spark):
    """Return a factory that builds a DataFrame for channel `c` from (workflow, n) tuples."""
    return (
        lambda *data: make_df(spark, "workflow string, n int", data)
        .withColumn("channel", F.lit("c"))
        .coalesce(1)
    )


def test_reloading_a_run_replaces_only_that_run(lake, rows):
    tables = lake.run_tables("things")
    initial_df = rows(("w1", 1), ("w1", 2), ("w2", 3), ("w3", 4))
    rerun_df = rows(("w1", 5))
    tables.publish(initial_df, {"things": initial_df})
    tables.publish(rerun_df, {"things": rerun_df})
    tables.withdraw(rows(("w3", 0)))
    lake.catalog.register(tables.folder)
    for stored_df in (tables.read("things"), lake.catalog.table("things")):
        assert to_sorted_tuples(stored_df, "workflow", "n") == [("w1", 5), ("w2", 3)]


def test_compacting_later_loads_keeps_superseded_rows_hidden(lake, rows):
    tables = lake.run_tables("things")
    for df in (
        rows(("w1", 1), ("w2", 2), ("w3", 3)),
        rows(("w1", 4), ("w4", 5)),
        rows(("w4", 6)),
    ):
        tables.publish(df, {"things": df})
    tables.withdraw(rows(("w2", 0)))
    tables.rewrite([2, 3, 4])
    assert to_sorted_tuples(tables.read("things"), "workflow", "n") == [
        ("w1", 4),
        ("w3", 3),
        ("w4", 6),
    ]
    assert tables.folder.tables()["things"].loads == [1, 5]


def test_rewriting_an_earlier_load_preserves_latest_run_versions(lake, rows):
    tables = lake.run_tables("things")
    for df in (rows(("w1", 1), ("w2", 2)), rows(("w1", 3))):
        tables.publish(df, {"things": df})
    tables.rewrite(tables.loads_with_replaced_rows())
    assert to_sorted_tuples(tables.folder.read("things"), "workflow", "n") == [
        ("w1", 3),
        ("w2", 2),
    ]
    assert to_sorted_tuples(tables.read("things"), "workflow", "n") == [
        ("w1", 3),
        ("w2", 2),
    ]


def test_auto_compaction_merges_small_loads_and_skips_large_old_load(
    lake, rows, configure
):
    configure({MAX_LOADS.key: 3})
    tables = lake.run_tables("things")
    for df in (
        rows(*((f"old{n}", n) for n in range(5_000))),
        *(rows((f"w{n}", n)) for n in range(4)),
    ):
        tables.publish(df, {"things": df})
        lake.catalog.register(tables.folder)
    assert tables.folder.tables()["things"].loads == [1, 6, 7]
    assert lake.catalog.table("things").count() == 5_004


def test_cleanup_removes_only_folders_written_by_the_same_job(lake, rows):
    lake.replace_runs("things", rows(("w1", 1)), rows(("w1", 1)))
    tables = lake.run_tables("things")
    for n in (2, 3):
        tables.publish(rows(("w1", n)), {"things": rows(("w1", n))})
    assert tables.folder.remove_own_unused() == [tables.folder.path("things", 1)]


def test_interrupted_multi_table_load_is_invisible_to_readers(lake, rows):
    tables = lake.run_tables("things")
    old_df, new_df = rows(("w1", 1)), rows(("w1", 2))
    tables.publish(old_df, {"a": old_df, "b": old_df})
    with pytest.raises(KeyboardInterrupt), tables.replacing(new_df) as load:
        load.append("a", new_df)
        raise KeyboardInterrupt
    assert [
        to_sorted_tuples(df, "n") for df in tables.read_together(["a", "b"]).values()
    ] == [[(1,)], [(1,)]]

    tables.publish(new_df, {"a": new_df, "b": new_df})
    assert [
        to_sorted_tuples(df, "n") for df in tables.read_together(["a", "b"]).values()
    ] == [[(2,)], [(2,)]]
    unused_paths = [
        path.removeprefix(tables.folder.root) for path in tables.folder.unused_folders()
    ]
    assert unused_paths == ["/a/load_id=1", "/a/load_id=2", "/b/load_id=1"]


def test_readers_have_snapshot_isolation(lake, rows):
    snapshot_df = lake.replace_runs("things", rows(("w1", 1)), rows(("w1", 1)))
    lake.replace_runs("things", rows(("w1", 2)), rows(("w1", 2)))
    assert to_sorted_tuples(snapshot_df, "n") == [(1,)]


def test_concurrent_load_that_commits_second_fails(lake, rows):
    folder = lake.folder("things")
    with pytest.raises(ConcurrentLoadError), folder.load() as slow_load:
        slow_load.append("things", rows(("w1", 1)))
        with lake.folder("things").load() as fast_load:
            fast_load.append("things", rows(("w2", 2)))
    assert to_sorted_tuples(folder.read("things"), "n") == [(2,)]


def test_run_is_published_despite_a_concurrent_commit(lake, rows, monkeypatch):
    df = rows(("w1", 1))
    concurrent_df = rows(("w2", 2))
    original_append = Load.append

    def append_after_concurrent_commit(load: Load, name: str, *args: object) -> None:
        if (load.id, name) == (1, "things"):
            lake.replace_runs("things", concurrent_df, concurrent_df)
        original_append(load, name, *args)

    monkeypatch.setattr(Load, "append", append_after_concurrent_commit)
    assert to_sorted_tuples(lake.replace_runs("things", df, df), "workflow", "n") == [
        ("w1", 1),
        ("w2", 2),
    ]


def test_rewrite_based_on_stale_version_is_rejected(lake, rows):
    tables = lake.run_tables("things")
    stale_df = lake.replace_runs("things", rows(("w1", 1)), rows(("w1", 1)))
    version = tables.folder.version()
    lake.replace_runs("things", rows(("w1", 2)), rows(("w1", 2)))
    with pytest.raises(ConcurrentLoadError), tables.replacing(
        stale_df, based_on=version
    ) as load:
        load.append("things", stale_df)
    assert to_sorted_tuples(tables.read("things"), "n") == [(2,)]


def test_truncated_commit_file_is_ignored(lake, rows, tmp_path):
    table = lake.keyed_table("things", ["workflow"])
    table.upsert(rows(("w1", 1)))
    (tmp_path / "lake/things/_commits/2").write_text('{"things": ')
    assert to_sorted_tuples(table.read(), "n") == [(1,)]
    table.upsert(rows(("w2", 2)))
    assert to_sorted_tuples(table.read(), "n") == [(1,), (2,)]


def test_upserts_keep_latest_row_and_are_compacted_above_threshold(
    lake, rows, configure
):
    configure({MAX_UPSERTS.key: 2})
    table = lake.keyed_table("things", ["workflow"], newest_by=["n"])
    table.upsert(rows(("w1", 5), ("w2", 1)))
    table.upsert(rows(("w1", 4), ("w2", 2)))
    with stopped_at_commit("things"):
        table.upsert(rows(("w1", 9)))
    assert to_sorted_tuples(table.read(), "workflow", "n") == [("w1", 5), ("w2", 2)]

    table.upsert(rows(("w3", 3)))
    assert len(table.folder.tables()["things"].loads) == 1
    assert to_sorted_tuples(table.read(), "workflow", "n") == [
        ("w1", 5),
        ("w2", 2),
        ("w3", 3),
    ]


def test_materialize_writes_to_the_shared_folder(spark, rows):
    (file,) = materialize(rows(("w1", 1))).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_staged_files_are_removed_on_error(spark, rows):
    with pytest.raises(KeyError), staging(spark) as stage:
        (file,) = stage(rows(("w1", 1))).inputFiles()
        path = Path(file.removeprefix("file://"))
        assert path.exists()
        raise KeyError
    assert not path.exists()


def test_shared_folder_must_be_configured_on_a_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_managed_directory_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedDirectory(spark, str(tmp_path))
