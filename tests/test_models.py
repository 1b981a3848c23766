"""Tests for the models: accuracy on held-out data, absence of data leakage and robustness to edge cases."""

from __future__ import annotations

import math
import random
from statistics import mean, median

import numpy as np
import pytest

from channelmill.jobs import AREAS
from channelmill.plans.models import forecast, likes, recommendations
from channelmill.plans.models.evaluation import get_evaluation_table
from channelmill.plans.models.segments import (
    FEATURES,
    SegmentModel,
    build_channel_features,
    channel_segments,
)
from channelmill.plans.models.themes import NO_THEME, comment_themes
from tests.builders import at, comment, make_df, video
from tests.comparison import assert_same_rows, to_records, run_sql, to_sorted_tuples
from tests.hostile import AdversarialData
from tests.running import TINY_LIMITS

HELD_OUT_SNAPSHOTS_SQL = """
    SELECT video_id, ingested_at AS target_at, lag(view_count) OVER history AS previous_views,
        view_count AS actual_views
    FROM {{video_snapshots}} WHERE view_count >= 0
    WINDOW history AS (PARTITION BY video_id ORDER BY ingested_at, workflow)
    QUALIFY row_number() OVER history >= 3 AND lead(workflow) OVER history IS NULL"""
LIKE_SUBSETS_SQL = """
    SELECT video_id, if(like_count > 0, if(view_count % 5 = 0, 'test', 'train'), 'hidden') AS subset,
        view_count, like_count
    FROM {{current_videos}} WHERE view_count > 0"""
CHANNEL_FEATURES_SQL = """
    SELECT channel, ln(count(*)) AS catalogue_size, avg(ln(1 + greatest(view_count, 0))) AS reach,
        avg(ln(1 + greatest(like_count, 0))) - reach AS liking, avg(ln(1 + greatest(comment_count, 0))) - reach AS talk
    FROM {{current_videos}} GROUP BY channel"""
AUTHOR_LINKS_SQL = """
    SELECT author_display_name, list(channel ORDER BY since, channel) AS channels
    FROM (SELECT author_display_name, channel, min(published_at) AS since FROM {{typed_comments}} GROUP BY ALL)
    WHERE author_display_name IS NOT NULL AND since IS NOT NULL GROUP BY ALL"""


@pytest.fixture(params=["sample", "hostile"])
def source(request) -> str:
    return request.param


@pytest.fixture
def data_dir(source, sample_dir, tables, configure) -> str:
    if source == "sample":
        return sample_dir("sf0.1")
    configure(TINY_LIMITS)
    AdversarialData(seed=4).fill(tables)
    return tables.dir


def absolute_log_error(predicted: float, actual: float) -> float:
    return abs(math.log1p(predicted) - math.log1p(actual))


def read_reported_metrics(lake, model_name: str) -> tuple:
    (metrics,) = to_sorted_tuples(
        get_evaluation_table(lake, model_name).read(), "cases", "model", "baseline"
    )
    return metrics


def test_like_estimates_outperform_median_rate_baseline(spark, source, data_dir, lake):
    result = likes.estimate_hidden_likes(spark, data_dir, lake.root).toArrow()
    assert_same_rows(
        result.drop_columns("estimated_likes"), run_sql(LIKE_SUBSETS_SQL, data_dir)
    )
    rows = to_records(result)
    assert all(0 <= row["estimated_likes"] <= row["view_count"] for row in rows)
    if source == "sample":
        median_rate = median(
            row["like_count"] / row["view_count"]
            for row in rows
            if row["subset"] == "train"
        )
        test_rows = [row for row in rows if row["subset"] == "test"]
        model_error = mean(
            absolute_log_error(row["estimated_likes"], row["like_count"])
            for row in test_rows
        )
        baseline_error = mean(
            absolute_log_error(median_rate * row["view_count"], row["like_count"])
            for row in test_rows
        )
        assert model_error <= 0.8 * baseline_error
        assert read_reported_metrics(lake, likes.MODEL) == pytest.approx(
            (len(test_rows), model_error, baseline_error), rel=0.01
        )


def test_segments_are_compact_and_channels_are_assigned_to_nearest_centroid(
    spark, data_dir
):
    result = channel_segments(spark, data_dir).toArrow()
    assert_same_rows(
        result.drop_columns("segment"), run_sql(CHANNEL_FEATURES_SQL, data_dir)
    )
    points, segments = (
        np.column_stack([result[name] for name in FEATURES]),
        result["segment"].to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    expected_segments = range(min(4, len(np.unique(points, axis=0))))
    assert set(segments) == set(expected_segments)
    distances = np.array(
        [
            ((points - points[segments == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in expected_segments
        ]
    )
    assert (distances.argmin(axis=0) == segments).mean() >= 0.95
    assert np.choose(segments, distances).sum() <= 0.7 * (points**2).sum()


def test_oldest_author_interaction_can_determine_top_recommendation(spark, tables):
    histories = {"@a": "a1234z", "@b": "b1234z", "@x": "ax", "@y": "by"}
    interactions = [
        (author, step, channel)
        for author, history in histories.items()
        for step, channel in enumerate(history)
    ]
    rows = (
        comment("w", "m", author_display_name=a, channel=c, published_at=f"202{step}")
        for a, step, c in interactions
    )
    tables.add("landed_comments", *rows)
    top_ranked_df = recommendations.recommend_channels(spark, tables.dir).filter(
        "suggestion_rank = 1"
    )
    assert to_sorted_tuples(top_ranked_df, "author_display_name", "channel")[:2] == [
        ("@a", "x"),
        ("@b", "y"),
    ]


def test_shared_author_counts_regardless_of_gap_between_interactions(spark, tables):
    histories = {"@a": "a", "@b": "a1234bz", "@c": "12", "@d": "34"}
    interactions = [
        (author, step, channel)
        for author, history in histories.items()
        for step, channel in enumerate(history)
    ]
    rows = (
        comment("w", "m", author_display_name=a, channel=c, published_at=f"202{step}")
        for a, step, c in interactions
    )
    tables.add("landed_comments", *rows)
    top_ranked_df = recommendations.recommend_channels(spark, tables.dir).filter(
        "suggestion_rank = 1"
    )
    assert to_sorted_tuples(top_ranked_df, "author_display_name", "channel")[0] == (
        "@a",
        "b",
    )


def test_held_out_values_do_not_leak_into_predictions(spark, tables, redelivered):
    for dataset, holdout_factor in ((tables, 1), (redelivered, 50)):
        dataset.add(
            "landed_videos",
            *(
                video(
                    f"w{week}",
                    f"v{n}",
                    view_count=n * 1_000
                    + week * 35 * (holdout_factor if week == 3 else 1),
                    **common_fields,
                )
                for week in range(4)
                for common_fields in [{"ingested_at": at(weeks=week)}]
                for n in range(1, 20)
            ),
            *(
                video(
                    "w",
                    f"liked{n}",
                    view_count=101 * n,
                    like_count=n if n % 5 else n * holdout_factor,
                )
                for n in range(1, 40)
            ),
        )
        interactions = [
            (n, step, (n + step * (holdout_factor if step == 2 else 1)) % 9)
            for n in range(30)
            for step in range(3)
        ]
        dataset.add(
            "landed_comments",
            *(
                comment(
                    "w",
                    "m",
                    author_display_name=f"@{n}",
                    channel=f"c{c}{step // 2}",
                    published_at=f"202{step}",
                )
                for n, step, c in interactions
            ),
        )

    def get_predictions(data_dir: str) -> list:
        return [
            forecast.forecast_video_views(spark, data_dir).drop("actual_views"),
            likes.estimate_hidden_likes(spark, data_dir)
            .filter("subset <> 'hidden'")
            .drop("like_count"),
            recommendations.recommend_channels(spark, data_dir).drop(
                "held_out_channel"
            ),
        ]

    for original_df, perturbed_df in zip(
        get_predictions(tables.dir), get_predictions(redelivered.dir)
    ):
        assert not original_df.isEmpty()
        assert_same_rows(original_df, perturbed_df)


def test_four_distinct_channels_get_separate_segments_and_new_channel_gets_nearest(
    spark, tables, lake
):
    views = [10] * 20 + [11, 10**4, 10**8]
    tables.add(
        "landed_videos",
        *(
            video("w", f"v{n}", channel=f"c{n}", view_count=v)
            for n, v in enumerate(views)
        ),
    )
    segments = dict(
        to_sorted_tuples(
            channel_segments(spark, tables.dir, lake.root), "channel", "segment"
        )
    )
    assert {segments[f"c{n}"] for n in range(19, 23)} == {0, 1, 2, 3}
    new_channel_df = build_channel_features(
        make_df(spark, "landed_videos", [video("w", "v", view_count=2 * 10**8)])
    )
    assert to_sorted_tuples(
        SegmentModel.load(lake).assign(new_channel_df), "segment"
    ) == [(segments["c22"],)]


def test_comment_themes_recovers_synthetic_topics_and_tracks_weekly_share(
    spark, tables, redelivered
):
    rng = random.Random(5)
    # Each synthetic comment mixes words from one topic with stop words. One channel switches topics.
    weekly_topics = [
        ("tours", 0, "ticket"),
        ("covers", 0, "chord"),
        ("mixed", 0, "ticket"),
        ("mixed", 1, "歌詞"),
    ]
    for channel, week, topic in weekly_topics:
        common_fields = {"channel": channel, "ingested_at": at(weeks=week)}
        texts = [
            " the <br> and ".join(f"{topic}{rng.randrange(12)}" for _ in range(3))
            for _ in range(400)
        ]
        texts[:2] = [None, "the 🔥"]
        workflow = f"{channel}{week}"
        rows = [
            comment(
                workflow,
                f"{workflow}-{n}",
                video_id=f"v{n // 8}",
                text_display=t,
                **common_fields,
            )
            for n, t in enumerate(texts)
        ]
        tables.add("landed_comments", *rows)
        redelivered.add(
            "landed_comments",
            *({**row, "line_no": 1_000 * row["line_no"]} for row in rows),
        )

    themes = comment_themes(spark, tables.dir).toArrow()
    assert_same_rows(comment_themes(spark, redelivered.dir), themes)
    theme_rows = to_records(themes)
    assert {row["comments"] for row in theme_rows if row["theme"] == NO_THEME} == {2}
    shares = {
        (
            row["channel"],
            row["week_start"].day,
            *{word.rstrip("0123456789") for word in row["theme_words"].split()},
        ): (
            row["share"],
            row["share_change"],
        )
        for row in theme_rows
        if row["theme"] != NO_THEME
    }
    assert shares == {
        ("tours", 1, "ticket"): (0.995, None),
        ("covers", 1, "chord"): (0.995, None),
        ("mixed", 1, "ticket"): (0.995, None),
        ("mixed", 8, "ticket"): (0.0, -0.995),
        ("mixed", 8, "歌詞"): (0.995, 0.995),
    }


@pytest.mark.parametrize("job", AREAS["models"])
def test_model_jobs_handle_single_row_input(spark, tables, job):
    tables.add("landed_videos", video("w1", "v1", view_count=7, like_count=1))
    tables.add("landed_comments", comment("w1", "m1", author_display_name="@fan"))
    assert len(job(spark, tables.dir).collect()) <= 1
