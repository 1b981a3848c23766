"""Tests comparing sketch estimates with exact results on inputs that exceed sketch capacity."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from channelmill.plans.analytics.sketches import (
    COMMENTER_SKETCHES,
    approx_distinct_commenters,
    approx_frequent_tags,
    approx_view_quantiles,
)
from tests.builders import at, comment, video
from tests.comparison import to_records


def test_distinct_author_estimates_are_within_five_percent_at_every_grain(
    spark, tables, lake
):
    rng = random.Random(1)
    samples = [
        ("big", rng.randrange(2), f"@fan{rng.randrange(30_000)}") for _ in range(60_000)
    ]
    samples += [
        ("odd", week, name)
        for week in range(3)
        for name in ("", "@a", "@A", "@a ", "@a", None)
    ]
    rows = [
        comment("w", None, channel=c, ingested_at=at(weeks=w), author_display_name=name)
        for c, w, name in samples
    ]
    tables.add("landed_comments", *rows)
    authors_by_group = defaultdict(list)
    for channel, week, name in (row for row in samples if row[2] is not None):
        for group in (
            (c, w)
            for c in (channel, "(all)")
            for w in (str(at(weeks=week).date()), "(all)")
        ):
            authors_by_group[group].append(name)

    estimates = to_records(approx_distinct_commenters(spark, tables.dir, lake.root))
    assert len(estimates) == len(authors_by_group)
    for row in estimates:
        authors = authors_by_group[row["channel"], row["week_start"]]
        assert row["row_count"] == len(authors) and abs(
            row["authors"] - len(set(authors))
        ) <= 0.05 * len(set(authors))
    assert Counter(row["grain"] for row in estimates) == {
        "channel_week": 5,
        "channel": 2,
        "week": 3,
        "total": 1,
    }
    sketches_df = lake.folder(COMMENTER_SKETCHES).read(COMMENTER_SKETCHES)
    assert (
        sketches_df.count() == 5
        and sketches_df.filter(F.length("sketch") > 17_000).isEmpty()
    )


def test_quantiles_are_observed_values_within_rank_error_bound(spark, tables):
    rng = random.Random(2)
    views = {
        2023: [2**63 - 1, -1, 7, 7],
        2024: [int(rng.lognormvariate(9, 3)) for _ in range(60_000)],
        2025: [3],
    }
    rows = [
        video(
            "w", f"{year}-{n}", view_count=count, published_at=f"{year}-01-01T00:00:00Z"
        )
        for year, counts in views.items()
        for n, count in enumerate([*counts, None])
    ]
    tables.add(
        "landed_videos", *rows, video("older", "2025-1", ingested_at=at(days=-7))
    )

    estimates = to_records(approx_view_quantiles(spark, tables.dir))
    assert {row["release_year"]: row["video_count"] for row in estimates} == {
        year: len(v) for year, v in views.items()
    }
    for row in estimates:
        counts = sorted(views[row["release_year"]])
        for percentile in (50, 90, 99):
            value = row[f"p{percentile}"]
            tolerance = 0.001 * len(counts) + 1
            min_rank = bisect_left(counts, value) + 1
            max_rank = bisect_right(counts, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile / 100 * len(counts)
                <= max_rank + tolerance
            )


def test_frequent_tags_are_detected_in_long_tailed_data(spark, tables):
    rng = random.Random(3)
    tag_sets = [
        {f"t{int(rng.paretovariate(0.4))}", *(f"rare{n}-{k}" for k in range(3))}
        for n in range(25_000)
    ]
    tables.add(
        "landed_videos",
        *(
            video("w", None, tags=" , ".join([*tags, *tags]).upper())
            for tags in tag_sets
        ),
    )
    tables.add(
        "landed_videos",
        video("w", "v1", tags=None),
        video("w", "v1", tags=" ,", ingested_at=at(weeks=1)),
    )
    tag_counts = Counter(tag for tags in tag_sets for tag in tags)
    total = tag_counts.total()

    estimates = to_records(approx_frequent_tags(spark, tables.dir))
    assert {row["tag"] for row in estimates} >= {
        tag for tag, count in tag_counts.items() if count >= 0.002 * total
    }
    for row in estimates:
        assert row["total_uses"] == total and tag_counts[row["tag"]] >= 0.001 * total
        assert abs(row["estimated_uses"] - tag_counts[row["tag"]]) <= 0.0005 * total
