"""Tests for merging out-of-order, replayed and interrupted batches."""

from __future__ import annotations

from channelmill.model import KINDS
from channelmill.plans.history.mart import MART_TABLE, refresh_mart
from channelmill.plans.history.merges import merge_comments, merge_videos
from channelmill.plans.history.videos import METADATA_HISTORY, video_metadata_history
from channelmill.settings import MAX_UPSERTS
from tests.builders import at, channel, comment, make_df, naive_at, video
from tests.comparison import to_sorted_tuples
from tests.running import stopped_at_commit


def test_merge_videos_handles_late_replayed_and_interrupted_batches(
    spark, lake, configure
):
    configure({MAX_UPSERTS.key: 1})
    table = lake.keyed_table("videos", ["video_id"])
    older_df = make_df(
        spark,
        "landed_videos",
        [video("z", "v1", title="early"), video("z", "v1"), video("z", "gone")],
    )
    newer_df = make_df(
        spark, "landed_videos", [video("a", "v1", title=None, ingested_at=at(days=7))]
    )
    columns = ["video_id", "title", "first_seen_at", "last_seen_at", "runs_seen"]

    merge_videos(table, newer_df)
    with stopped_at_commit("videos"):
        merge_videos(table, older_df)
    assert to_sorted_tuples(table.read(), *columns) == [
        ("v1", None, naive_at(days=7), naive_at(days=7), 1)
    ]
    for batch_df in (older_df, older_df, newer_df):
        merge_videos(table, batch_df)
    assert to_sorted_tuples(table.read(), *columns) == [
        ("gone", "title", naive_at(), naive_at(), 1),
        ("v1", None, naive_at(), naive_at(days=7), 2),
    ]


def test_redelivered_run_upserts_new_and_corrected_rows_but_counts_once(spark, lake):
    table = lake.keyed_table("videos", ["video_id"])
    original_row = video("w1", "v1", title="wrong")
    for rows in (
        [original_row],
        [{**original_row, "title": "right"}, video("w1", "v2")],
    ):
        merge_videos(table, make_df(spark, "landed_videos", rows))
    assert to_sorted_tuples(table.read(), "video_id", "title", "runs_seen") == [
        ("v1", "right", 1),
        ("v2", "title", 1),
    ]


def test_late_arriving_run_recomputes_later_weeks_for_its_channel_only(spark, lake):
    def make_batch(week: int, views: int, channel_id: str = "c") -> dict:
        common_fields = {"ingested_at": at(weeks=week), "channel": channel_id}
        workflow = f"{channel_id}{week}"
        rows_per_kind = [
            [
                channel(workflow, channel_id, subscriber_count=week, **common_fields),
                channel(workflow, "other", subscriber_count=99, **common_fields),
            ],
            [
                video(workflow, "v1", view_count=views, **common_fields),
                video(workflow, f"from{week}", **common_fields),
            ],
            [
                comment(
                    workflow, f"m{week}", author_display_name="@fan", **common_fields
                )
            ],
        ]
        return {
            kind: make_df(spark, f"landed_{kind.name}s", rows)
            for kind, rows in zip(KINDS, rows_per_kind)
        }

    refresh_mart(lake, make_batch(0, 5, "d"))
    refresh_mart(lake, make_batch(2, 70))
    with stopped_at_commit(MART_TABLE):
        refresh_mart(lake, make_batch(0, 100))
    assert to_sorted_tuples(lake.catalog.table(MART_TABLE))[0] == (
        "c",
        at(weeks=2).date(),
        2,
        2,
        0,
        2,
        1,
        1,
    )
    refresh_mart(lake, make_batch(0, 100))
    assert to_sorted_tuples(lake.catalog.table(MART_TABLE)) == [
        ("c", at().date(), 0, 2, 0, 2, 1, 1),
        ("c", at(weeks=2).date(), 2, 2, -30, 1, 1, 0),
        ("d", at().date(), 0, 2, 0, 2, 1, 1),
    ]
    assert to_sorted_tuples(
        lake.folder(MART_TABLE).scan(MART_TABLE).filter("channel = 'd'"), "load_id"
    ) == [(1,)]


def test_merge_comments_detects_edit_across_snapshot_with_null_text(spark, lake):
    table = lake.keyed_table("comments", ["comment_id"])
    snapshots = {0: ("first", 9), 2: (None, None), 1: ("First", 3)}
    for week in [0, 2, 2, 1]:
        text, likes = snapshots[week]
        common_fields = {"ingested_at": at(weeks=week), "like_count": likes}
        rows = [
            comment(f"w{week}", "edited", text_display=text, **common_fields),
            comment(f"w{week}", "kept", **common_fields),
        ]
        merge_comments(table, make_df(spark, "landed_comments", rows))
    assert to_sorted_tuples(
        table.read(),
        "comment_id",
        "text_display",
        "like_count",
        "peak_like_count",
        "edited",
    ) == [
        ("edited", None, None, 9, True),
        ("kept", "text", None, 9, False),
    ]


def test_late_arriving_run_splits_scd2_version_without_duplicates(spark, tables, lake):
    tables.add(
        "landed_videos",
        *(video(f"w{n}", "v1", title="A", ingested_at=at(weeks=n)) for n in (0, 2)),
    )
    assert to_sorted_tuples(
        video_metadata_history(spark, tables.dir, lake.root), "title", "snapshots"
    ) == [("A", 2)]
    tables.add("landed_videos", video("w1", "v1", title="B", ingested_at=at(weeks=1)))
    video_metadata_history(spark, tables.dir, lake.root)
    assert to_sorted_tuples(
        lake.catalog.table(METADATA_HISTORY), "version_no", "title", "valid_to"
    ) == [
        (1, "A", naive_at(weeks=1)),
        (2, "B", naive_at(weeks=2)),
        (3, "A", None),
    ]
