"""Tests for data quality rules, the quality gate, and their reports and logs."""

from __future__ import annotations

import pytest

from channelmill.operators.quality import (
    Completeness,
    IsComplete,
    IsUnique,
    QualityGateError,
    RuleSet,
    evaluate_rules,
)
from channelmill.plans.quality.gate import (
    FAILED_RULE_MESSAGE,
    OUTCOMES_TABLE,
    failed_rule_report,
    quality_gate_decisions,
    quality_outcomes_before_cleaning,
)
from tests.builders import channel, make_df, video
from tests.comparison import to_records, to_sorted_tuples


@pytest.mark.parametrize(
    ("rule", "passing", "failing", "metrics"),
    [
        (IsComplete("x"), [1, 1], [1, None], [1.0, 0.5]),
        (IsUnique("x"), [None, None], [1, 1, 2, None], [0.0, 0.5]),
        (
            Completeness("x", 0.90),
            [None, *range(9)],
            [None, None, *range(8)],
            [0.9, 0.8],
        ),
    ],
)
def test_rules_are_evaluated_per_group(spark, rule, passing, failing, metrics):
    df = make_df(
        spark,
        "day int, x int",
        [(day, x) for day, values in enumerate([passing, failing]) for x in values],
    )
    passed, failed = sorted(
        to_records(evaluate_rules({"k": df}, None, {"k": RuleSet([rule])}, ["day"])),
        key=str,
    )
    assert [passed["outcome"], failed["outcome"]] == ["Passed", "Failed"]
    assert [passed["metric"], failed["metric"]] == metrics
    assert passed["failure_reason"] is None and failed["failure_reason"]


def test_unknown_kind_is_rejected(spark):
    with pytest.raises(ValueError, match="playlist"):
        evaluate_rules({"playlist": spark.range(1)})


def test_gate_writes_reports_before_raising_for_a_single_failing_run(
    spark, tables, lake
):
    tables.add_sound_run("good")
    tables.add("landed_channels", channel("bad", published_at="unknown"))
    assert to_sorted_tuples(
        quality_gate_decisions(spark, tables.dir, lake.root, "good"), "passed"
    ) == [(True,)]
    with pytest.raises(QualityGateError, match="Run bad .* channel"):
        quality_gate_decisions(spark, tables.dir, lake.root, "bad")

    outcome_counts_df = (
        lake.reports("cleaned")
        .read(OUTCOMES_TABLE)
        .groupBy("workflow", "outcome")
        .count()
    )
    assert to_sorted_tuples(outcome_counts_df) == [
        ("bad", "Failed", 5),
        ("bad", "Passed", 5),
        ("good", "Passed", 10),
    ]
    assert (
        to_sorted_tuples(lake.log.read(), "correlation_id", "log_level")
        == [("bad", "FATAL")] * 5
    )


def test_failed_rule_is_logged_with_metrics(spark, tables, lake):
    tables.add_sound_run("w1")
    tables.add("landed_channels", channel("w1", "other", published_at=None))
    assert to_sorted_tuples(
        failed_rule_report(spark, tables.dir, lake.root), "metric", "stops_run"
    ) == [(0.5, True)]

    string_fields = (
        f"{name} string"
        for name in ("data_frame", "rule_outcome", "rule_type", "failure_reason")
    )
    (record,) = to_records(
        lake.log.read(*string_fields, "evaluated_metrics map<string, double>")
    )
    assert record.pop("timestamp")
    assert record == {
        "log_level": "FATAL",
        "service": "transform",
        "correlation_id": "w1",
        "message": FAILED_RULE_MESSAGE,
        "data_frame": "channel",
        "rule_outcome": "Failed",
        "rule_type": 'Completeness "published_at" >= 0.90',
        "failure_reason": "1 of 2 rows have no published_at",
        "evaluated_metrics": [("Column.published_at.Completeness", 0.5)],
    }


def test_duplicate_and_null_ids_fail_rules_only_before_cleaning(spark, tables, lake):
    tables.add_sound_run("w1")
    tables.add("landed_videos", video("w1", "v1"), video("w1", None))
    quality_outcomes_before_cleaning(spark, tables.dir, lake.root)
    failed_df = lake.reports("landed").read(OUTCOMES_TABLE).filter("outcome = 'Failed'")
    assert to_sorted_tuples(failed_df, "kind", "rule_type") == [
        ("video", "IsComplete"),
        ("video", "IsUnique"),
    ]
    assert to_sorted_tuples(quality_gate_decisions(spark, tables.dir), "passed") == [
        (True,)
    ]
