"""Tests for the physical plan properties that the jobs rely on."""

from __future__ import annotations

import re

import pytest

from channelmill.model import VIDEO
from channelmill.operators.cleaning import clean
from channelmill.plans.analytics.charts import top_videos_overall
from channelmill.plans.quality.anomalies import counter_regressions
from channelmill.sources.landing import parse_typed_lines
from channelmill.sources.tables import read_landed, read_table


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def test_cleaning_partially_deduplicates_before_a_single_shuffle(
    spark, tables, plan_of
):
    plan = plan_of(clean(read_landed(spark, tables.dir, VIDEO, workflow="w1"), VIDEO))
    operators = re.findall(r"^\(\d+\) (Exchange|WindowGroupLimit)", plan, re.MULTILINE)
    assert operators == ["WindowGroupLimit", "Exchange", "WindowGroupLimit"]
    assert re.search(
        r"PushedFilters: .*EqualTo\(workflow,w1\).*IsNotNull\(video_id\)", plan
    )
    assert plan.count(" as timestamp)") == 1


def test_cleaning_and_history_share_one_shuffle_without_skew(spark, tables, plan_of):
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange",
                plan_of(counter_regressions(spark, tables.dir)),
                re.MULTILINE,
            )
        )
        == 1
    )


def test_top_videos_prunes_columns_and_avoids_global_sort(spark, tables, plan_of):
    plan = plan_of(top_videos_overall(spark, tables.dir))
    (read_schema,) = re.findall(r"ReadSchema: .*", plan)
    assert not {"tags", "duration", "like_count"} & set(re.findall(r"\w+", read_schema))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_valid_line_is_parsed_once_without_python_udfs(spark, tables, plan_of):
    plan = plan_of(
        clean(
            parse_typed_lines(read_table(spark, tables.dir, "landing_lines"), VIDEO),
            VIDEO,
        )
    )
    fallback_parse_count = plan.count("ELSE isnull(from_json(")
    assert plan.count("from_json(") - fallback_parse_count == 1 and "Python" not in plan
