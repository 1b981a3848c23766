"""Test each report on a small set of synthetic edge-case rows against manually calculated results."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

import pytest
from pytest import approx

from channelmill.jobs import JOBS
from tests.builders import (
    InputTables,
    at,
    channel,
    comment,
    completion,
    log_record,
    naive_at,
    page,
    response,
    started_run,
    stored_object,
    video,
    video_item,
)
from tests.comparison import to_sorted_tuples
from tests.running import get_selected_names, run_concurrently


@dataclass
class Example:
    columns: list[str]
    expected: list[tuple]
    given: dict[str, list[dict]]


def example(columns: str, *expected_rows: tuple, **input_tables: list[dict]) -> Example:
    return Example(columns.split(), list(expected_rows), input_tables)


def ingested_in_week(week_offset: int) -> dict:
    return {"ingested_at": at(weeks=week_offset)}


def snapshots(
    video_id: str, *view_counts: int | None, **overrides: object
) -> list[dict]:
    return [
        video(f"w{i}", video_id, view_count=count, **ingested_in_week(i), **overrides)
        for i, count in enumerate(view_counts)
    ]


def tagged_videos(*tags_per_video: str | None) -> list[dict]:
    return [
        video("w", f"v{i}", tags=tags, view_count=i)
        for i, tags in enumerate(tags_per_video)
    ]


def author_comments(**channels_by_author: str) -> list[dict]:
    """Build one comment per listed (author, channel) pair, treating each character as a channel name."""
    pairs = [
        (author, name) for author, names in channels_by_author.items() for name in names
    ]
    return [
        comment("w", f"m{i}", author_display_name=author, channel=name)
        for i, (author, name) in enumerate(pairs)
    ]


PAGE_CHAINS = [
    page("complete", ["c"], "z", ""),
    page("complete", [], "y", "z"),
    page("complete", ["a", "a"], None, "y"),
    page("complete", ["stray"], "x"),
    page("faulty", ["a"], None, "y"),
    page("faulty", ["b", None], "y"),
    page("loop", ["a"], None, "y"),
    page("loop", ["b"], "y", "y"),
    page("missing", ["a"], "y"),
]
DUPLICATE_RECORD = log_record(
    "w", "transform", "started", at(seconds=600), log_level="FATAL"
)

EXAMPLES = {
    "playlist_detail_mismatches": example(
        "video_id problem times_listed times_returned",
        ("A", "not_listed", 0, 1),
        ("a", "no_details", 2, 0),
        playlist_pages=[
            page("w", ["old"]),
            page("w", ["a", "a", "b", None]),
            page("w", ["x"], "t", error_reason="e"),
        ],
        video_responses=[
            response("w", [video_item("A")]),
            response("w", [video_item("b")], page_token="t"),
        ],
    ),
    "uploads_playlist_order": example(
        "workflow list_no page_no item_no video_id",
        ("complete", 1, 1, 1, "a"),
        ("complete", 2, 1, 2, "a"),
        ("complete", 3, 3, 1, "c"),
        ("faulty", 1, 1, 1, "a"),
        ("loop", 1, 1, 1, "a"),
        ("loop", 2, 2, 1, "b"),
        playlist_pages=PAGE_CHAINS,
    ),
    "playlist_chain_audit": example(
        "ending stop_token pages_held pages_visited videos_listed",
        ("complete", None, 4, 3, 3),
        ("faulty_page", "y", 2, 1, 1),
        ("loop", "y", 2, 2, 2),
        ("missing_page", None, 1, 0, 0),
        playlist_pages=PAGE_CHAINS,
    ),
    "curate_channels": example(
        "channel_id channel_name published_at",
        ("", "later line", None),
        ("c", "timed", datetime(2020, 1, 1)),
        landed_channels=[
            channel("w", channel_name="timed", published_at=" 2020 "),
            channel("w", published_at=None),
            channel("w", "", published_at="unknown"),
            channel("w", "", channel_name="later line", published_at=None),
            channel("w", None),
        ],
    ),
    "curate_comments": example(
        "comment_id video_id text_display",
        ("M", "v1", "text"),
        ("m", None, ""),
        landed_comments=[
            comment(
                "w",
                "m",
                video_id=None,
                text_display="",
                published_at="2024-01-01T01:00:00Z",
            ),
            comment("w", "m", published_at="2024-01-01T09:00:00+09:00"),
            comment("w", "m", published_at="2024-02-30"),
            comment("w", "M"),
        ],
    ),
    "resume_interrupted_load": example(
        "workflow channel_rows video_rows comment_rows commits",
        ("a", 1, 1, 0, 1),
        ("b", 0, 0, 0, 1),
        landed_channels=[channel("a", published_at=None)],
        landed_videos=[video("a", "v"), video("a", "v")],
        landed_comments=[comment("b", None)],
    ),
    "cleaning_row_ledger": example(
        "kind rows_read missing_id missing_time unreadable_time repeats rows_kept",
        ("channel", 2, 0, 0, 0, 1, 1),
        ("video", 6, 1, 1, 1, 1, 2),
        landed_channels=[
            channel("w", published_at=None),
            channel("w", published_at=""),
        ],
        landed_videos=[
            *(
                video("w", name, published_at=text)
                for name, text in [(None, None), ("v", None), ("v", "")]
            ),
            *(video("w", name) for name in "vvV"),
        ],
    ),
    "duplicate_key_report": example(
        "record_id copies versions ambiguous",
        ("equal", 2, 1, False),
        ("newer", 2, 2, False),
        ("tied", 2, 2, True),
        landed_videos=[
            *(
                video("w", name)
                for name in ["equal", "equal", "newer", None, None, "apart"]
            ),
            *(video("w", "tied", title=title) for title in (None, "")),
            video("w", "newer", published_at="2025"),
            video("other", "apart"),
        ],
    ),
    "column_completeness_profile": example(
        "column_name null_count default_count distinct_count completeness",
        ("channel_id", 0, 0, 2, 1.0),
        ("channel_name", 1, 1, 1, 0.5),
        ("published_at", 0, 0, 1, 1.0),
        ("subscriber_count", 1, 1, 1, 0.5),
        ("total_views", 2, 0, 0, 0.0),
        ("video_count", 2, 0, 0, 0.0),
        landed_channels=[
            channel("w", "c", channel_name="", subscriber_count=0),
            channel(
                "w", "C", channel_name=None, ingested_at=at(weeks=1, microseconds=-1)
            ),
        ],
    ),
    "strict_duration_audit": example(
        "duration total_seconds strict_seconds problem",
        (None, 0, None, "unreadable"),
        ("P1DT1S", 1, 86_401, "misread"),
        ("P1M", 60, None, "unreadable"),
        ("PT1.5S", 5, 1, "misread"),
        landed_videos=[
            video("w", str(d), duration=d)
            for d in (None, "P1DT1S", "P1M", "PT1.5S", "PT1H", "P0D")
        ],
    ),
    "orphan_comments": example(
        "video_id reason",
        (None, "no_video_id"),
        ("V", "unknown_video"),
        ("elsewhere", "other_run"),
        ("untimed", "video_dropped"),
        landed_comments=[
            comment("w", str(v), video_id=v)
            for v in (None, "v", "V", "elsewhere", "untimed")
        ],
        landed_videos=[
            video("w", "v"),
            video("w", "untimed", published_at=None),
            video("other", "untimed"),
            video("other", "elsewhere", published_at=None),
        ],
    ),
    "channel_total_reconciliation": example(
        "workflow harvested_videos missing_videos harvested_views missing_views matches",
        ("a", 3, 0, 9, 0, True),
        ("b", 0, 0, 0, None, False),
        landed_channels=[
            channel("a", video_count=3, total_views=9),
            channel("b", video_count=0),
            channel("c", "x"),
        ],
        landed_videos=[
            video("a", v, view_count=n)
            for v, n in [("x", 99), ("x", 10), ("y", -1), ("z", None)]
        ],
    ),
    "top_video_comment_coverage": example(
        "top_videos uncovered_videos comments_on_top comments_elsewhere",
        (10, 9, 2, 2),
        landed_videos=[video("w", f"v{n}", view_count=n or None) for n in range(11)],
        landed_comments=[
            *(
                comment("w", m, video_id=v)
                for m, v in zip("aabcd", ["v2", "v1", "v1", "v0", None])
            ),
            comment("no videos", "a"),
        ],
    ),
    "run_volume_anomalies": example(
        "workflow videos baseline verdict",
        ("w0", 2, None, "first"),
        ("w1", 4, 2.0, "normal"),
        ("w2", 1, 3.0, "drop"),
        ("w3", 5, 2.0, "spike"),
        ("w4", 6, 3.0, "normal"),
        ("w5", 0, 4.5, "drop"),
        landed_videos=[
            video(f"w{n}", str(v), **ingested_in_week(n))
            for n, k in enumerate([2, 4, 1, 5, 6])
            for v in range(k)
        ],
        landed_channels=[channel("w5", **ingested_in_week(5))],
    ),
    "upsert_current_videos": example(
        "video_id workflow view_count first_seen_at runs_seen",
        ("gone", "w0", 7, naive_at(), 1),
        ("v", "w2", None, naive_at(), 3),
        landed_videos=[
            *snapshots("v", 1, 2, None),
            *snapshots("gone", 7),
            video("w3", "v", published_at=None),
        ],
    ),
    "upsert_comment_archive": example(
        "text_display like_count peak_like_count edited last_seen_at",
        ("text ", 2, 5, True, naive_at(weeks=1)),
        landed_comments=[
            comment("z", "m", like_count=5),
            comment(
                "a", "m", like_count=2, text_display="text ", **ingested_in_week(1)
            ),
        ],
    ),
    "video_changes_between_runs": example(
        "workflow previous_workflow video_id change_type old_title new_title",
        ("w2", "w0", "back", "removed", "title", None),
        ("w3", "w2", "back", "added", None, "title"),
        ("w3", "w2", "stays", "edited", "title", "title"),
        landed_videos=[
            video("w0", "stays"),
            video("w0", "back"),
            video("w1", None, **ingested_in_week(1)),
            video("w2", "stays", view_count=99, **ingested_in_week(2)),
            video("w3", "stays", tags="", **ingested_in_week(3)),
            video("w3", "back", **ingested_in_week(3)),
        ],
    ),
    "channels_as_of_day": example(
        "as_of_date workflow total_views age_days stale",
        *((date(2025, 9, 1 + age), "b", 2, age, age == 8) for age in range(9)),
        (date(2025, 9, 10), "c", None, 0, False),
        landed_channels=[
            channel("a", total_views=1),
            channel("b", total_views=2),
            channel("c", ingested_at=at(days=9, hours=23)),
        ],
    ),
    "channel_growth": example(
        "workflow subscribers_gained views_gained views_per_day",
        ("a", None, None, None),
        ("b", -5, 10, None),
        ("c", None, 30, 60.0),
        landed_channels=[
            channel("a", subscriber_count=5, total_views=10),
            channel("b", subscriber_count=0, total_views=20),
            channel("c", total_views=50, ingested_at=at(hours=12)),
        ],
    ),
    "weekly_channel_mart": example(
        "week_start subscriber_count video_count views_gained new_videos",
        (date(2025, 9, 1), None, 1, 0, 1),
        (date(2025, 9, 8), None, 1, 0, 0),
        (date(2025, 9, 15), None, 1, 0, 0),
        (date(2025, 9, 22), None, 1, -2, 0),
        landed_videos=snapshots("v", 1, None, 9, 7),
        landed_channels=[channel("w0", subscriber_count=5, published_at=None)],
    ),
    "abandoned_run_files": example(
        "bucket_name workflow object_count missing_kinds",
        ("bucket", "look-alike", 2, "channel,comment"),
        lake_objects=[
            stored_object("channel=c/workflow=look-alike/raw_data/data_video.json"),
            stored_object(
                "channel=c/workflow=look-alike/old/raw_data/data_channel.json"
            ),
            stored_object("channel=c/workflow=announced/raw_data/data_video.json"),
            stored_object("channel=/workflow=nameless/raw_data/data_video.json"),
        ],
        bus_events=[
            completion("announced", input_keys=None),
            {**completion("look-alike"), "source": "My-Scraper"},
        ],
    ),
    "transform_attempt_durations": example(
        "attempt_no outcome seconds over_limit",
        (1, "failed", 300.5, True),
        (2, "unfinished", 0.0, False),
        run_logs=[
            *(
                log_record("w", "transform", m, at(seconds=s))
                for s, m in [(-1, "finished"), (0, "started")]
            ),
            log_record("w", "transform", "failed", at(seconds=300.5)),
            *[DUPLICATE_RECORD] * 2,
        ],
    ),
    "missed_weekly_runs": example(
        "channel first_week last_week weeks_missed ongoing",
        ("c", date(2025, 9, 8), date(2025, 9, 15), 2, False),
        ("d", date(2025, 9, 22), date(2025, 9, 22), 1, True),
        channel_runs=[
            started_run("a"),
            started_run("monday in tokyo", started_at=at(weeks=3, hours=-9)),
            started_run(
                "sunday in tokyo",
                channel="d",
                started_at=at(weeks=3, hours=-9, seconds=-1),
            ),
        ],
    ),
    "failure_alarms_stream": example(
        "window_start failures",
        (naive_at(), 1),
        (naive_at(seconds=600), 1),
        run_logs=[
            *(
                log_record("w", "transform", "failed", at(seconds=599), log_level=n)
                for n in ("ERROR", "error", None)
            ),
            *[DUPLICATE_RECORD] * 3,
        ],
    ),
    "view_milestones_stream": example(
        "milestone reached_at",
        (10_000, naive_at(weeks=2)),
        (100_000, naive_at(weeks=2)),
        landed_videos=snapshots("v", None, 1_000, 100_000, 5, 999_999),
    ),
    "top_videos_per_run": example(
        "workflow video_rank video_id view_share",
        ("w", 1, "B", 0.5),
        ("w", 2, "a", 0.5),
        ("w", 3, "A", None),
        ("x", 1, "a", None),
        landed_videos=[
            *(
                video("w", name, view_count=views)
                for name, views in [("a", 3), ("B", 3), ("A", None)]
            ),
            video("x", "a", view_count=-1),
        ],
    ),
    "weekly_trending_videos": example(
        "week_start chart_rank video_id views_gained previous_rank",
        (date(2025, 9, 8), 1, "a", 5, None),
        (date(2025, 9, 8), 2, "b", 5, None),
        (date(2025, 9, 15), 1, "b", 0, 2),
        (date(2025, 9, 15), 2, "a", -1, 1),
        landed_videos=[
            *snapshots("a", 0, 5, 4),
            *snapshots("b", 1, 6, 6),
            *snapshots("gap", 0, None, 900),
        ],
    ),
    "view_gain_by_age": example(
        "age_weeks interval_count video_count views_gained views_per_day",
        (0, 1, 1, 14, 2.0),
        (52, 2, 1, 7, 0.5),
        landed_videos=[
            *snapshots("old", 0, 7, 3, 3),
            *snapshots("premiere", 0, 1, 15, published_at="2025-09-02"),
        ],
    ),
    "engagement_by_duration": example(
        "length_band video_count median_views like_rate",
        ("medium", 1, 1.0, None),
        ("short", 2, 15.5, 0.2),
        ("unknown", 1, None, None),
        landed_videos=[
            video("w", "a", view_count=10, like_count=2),
            video("w", "hidden likes", view_count=21, like_count=0),
            video("w", "b", duration="PT61S"),
            video("w", "c", duration="P2D", view_count=None),
        ],
    ),
    "upload_cadence": example(
        "channel video_count median_gap_days longest_gap_days longest_month_streak",
        ("c", 4, 1.0, 60.0, 2),
        ("d", 1, None, None, 1),
        landed_videos=[
            *(
                video("w", text, published_at=text)
                for text in ("2023-12-31", "2024", "2024-01", "2024-03")
            ),
            video("x", "alone", channel="d"),
        ],
    ),
    "artist_release_rollup": example(
        "grain artist release_year video_count view_sum like_sum",
        ("artist", "(unknown)", "(all)", 2, 0, 0),
        ("artist_year", "(unknown)", "2023", 1, -1, 0),
        ("artist_year", "(unknown)", "2024", 1, 1, 0),
        ("total", "(all)", "(all)", 2, 0, 0),
        ("year", "(all)", "2023", 1, -1, 0),
        ("year", "(all)", "2024", 1, 1, 0),
        landed_videos=[
            video("a", "x"),
            video("b", "y", view_count=-1, published_at="2024-01-01T08:00:00+09:00"),
        ],
        channel_runs=[started_run("a", "")],
    ),
    "tag_performance": example(
        "tag video_count view_sum median_views top_video_id",
        ("pop", 2, 1, 0.5, "v1"),
        ("póp", 1, 2, 2.0, "v2"),
        landed_videos=tagged_videos("Pop, pop ,,", "POP", "PÓP", None),
    ),
    "tag_pairs": example(
        "tag_a tag_b videos_both videos_a videos_b lift",
        ("a", "b", 3, 4, 3, 1.25),
        landed_videos=tagged_videos("a,b,c", "B,A,c", "a,b,b", "a", "d", ""),
    ),
    "tag_communities": example(
        "tag community community_size link_count",
        ("a", "a", 3, 1),
        ("b", "a", 3, 1),
        ("c", "a", 3, 2),
        landed_videos=tagged_videos(
            *["a,c", "c,b", "b,common"] * 3, *["common"] * 25, "x,y", "x,y"
        ),
    ),
    "top_commenters": example(
        "author_rank author_display_name comment_count video_count like_sum",
        (1, "liked", 1, 0, 1),
        (2, "busy", 2, 1, 0),
        (3, "Z", 1, 1, 0),
        (4, "a", 1, 1, 0),
        landed_comments=[
            *author_comments(a="c", Z="c", busy="cc"),
            comment("w", "x", author_display_name="liked", video_id=None, like_count=1),
            comment("w", "nameless", like_count=9),
        ],
    ),
    "audience_overlap": example(
        "channel_a channel_b shared_authors authors_a authors_b jaccard",
        ("a", "b", 1, 2, 3, 0.25),
        landed_comments=author_comments(fan="aab", Fan="a", x="b", y="b", z="c"),
    ),
    # Each iteration updates the middle node's score from s to 0.9 - 0.85 * s, so it oscillates around 18/37.
    "channel_influence_rank": example(
        "channel neighbours total_weight score",
        ("a", 1, 1, approx((19 / 37 + 17 / 111 * 0.85**20) / 2)),
        ("b", 2, 2, approx(18 / 37 - 17 / 111 * 0.85**20)),
        ("c", 1, 1, approx((19 / 37 + 17 / 111 * 0.85**20) / 2)),
        landed_comments=author_comments(x="ab", y="bcc", z="d"),
    ),
    "comment_report_table": example(
        "comment_id artist_name_slug video_views delay_seconds",
        ("early", "artist", 2, -1),
        ("orphan", None, None, None),
        landed_comments=[
            comment("w", "early", published_at="2024-05-06T07:08:08.9Z"),
            comment("x", "orphan", video_id="V1"),
        ],
        landed_videos=snapshots("v1", 1, 2, channel="d"),
        channel_runs=[started_run("w")],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(name: str):
        tables = InputTables(base_dir / name)
        for table, rows in EXAMPLES[name].given.items():
            tables.add(table, *rows)
        return JOBS[name](spark, tables.dir).toArrow()

    return run_concurrently(run_example, get_selected_names(request))


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_expected_rows(results, name):
    assert (
        to_sorted_tuples(results[name].result(), *EXAMPLES[name].columns)
        == EXAMPLES[name].expected
    )
