"""Data quality gate: evaluate rules, write reports and log failures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelmill.lake import Lake
from channelmill.model import RUN, RecordKind
from channelmill.operators.cleaning import (
    clean_all,
    with_total_seconds,
    parse_published_at,
)
from channelmill.operators.frames import get_distinct_runs
from channelmill.operators.quality import (
    QualityGateError,
    evaluate_rules,
    failed_rules,
    evaluate_quality_gate,
)
from channelmill.sinks.run_log import build_log_records
from channelmill.sources.tables import read_all_landed
from channelmill.workspace import materialize, run_in_parallel

SERVICE = "transform"
OUTCOMES_TABLE = "rule_outcomes"

# Log message for a failed rule. Alerts match on this text.
FAILED_RULE_MESSAGE = "DQ Rule Failed. Data will NOT be committed."


def evaluate_kinds(
    typed_dfs: Mapping[RecordKind, DataFrame],
    runs: DataFrame | None = None,
    split_by: Sequence[str] = (),
) -> DataFrame:
    return evaluate_rules(
        {kind.name: df for kind, df in typed_dfs.items()}, runs, split_by=split_by
    )


def report_outcomes(lake: Lake, outcomes: DataFrame, stage: str) -> None:
    """Overwrite the runs' reports for `stage`, partitioned by kind, and log one FATAL record per failed rule."""
    failure_logs = build_log_records(
        failed_rules(outcomes),
        SERVICE,
        "FATAL",
        FAILED_RULE_MESSAGE,
        channel=F.col("channel"),
        stage=F.lit(stage),
        data_frame=F.col("kind"),
        rule_outcome=F.col("outcome"),
        rule_type=F.col("rule"),
        failure_reason=F.col("failure_reason"),
        evaluated_metrics=F.col("evaluated_metrics"),
    )
    run_in_parallel(
        lake.spark,
        lambda: lake.reports(stage).publish(
            outcomes, {OUTCOMES_TABLE: outcomes}, partition_by="kind"
        ),
        lambda: lake.log.append(failure_logs),
    )


def _validate_cleaned_rows(
    lake: Lake, landed: Mapping[RecordKind, DataFrame]
) -> DataFrame:
    outcomes = materialize(
        evaluate_kinds(clean_all(landed), get_distinct_runs(landed.values()))
    )
    report_outcomes(lake, outcomes, "cleaned")
    return outcomes


def quality_outcomes_before_cleaning(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    workflow: str | None = None,
) -> DataFrame:
    """Evaluate all rules on each run's landed rows before cleaning.

    Cleaned data passes most rules by construction, so this stage is what measures source data quality.
    """
    landed = read_all_landed(spark, data_dir, workflow)
    outcomes = materialize(
        evaluate_kinds(
            {
                kind: with_total_seconds(parse_published_at(df))
                for kind, df in landed.items()
            }
        )
    )
    report_outcomes(Lake(spark, lake_dir), outcomes, "landed")
    return outcomes.select(
        *RUN,
        "kind",
        "rule_type",
        "column_name",
        "row_count",
        "metric",
        "outcome",
        "failure_reason",
    )


def quality_gate_decisions(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    workflow: str | None = None,
) -> DataFrame:
    """Return whether each run's cleaned data can be published, and the first record kind that failed.

    If a single `workflow` is given and it fails, raises `QualityGateError` after writing the reports.
    """
    outcomes = _validate_cleaned_rows(
        Lake(spark, lake_dir), read_all_landed(spark, data_dir, workflow)
    )
    channel_time_completeness = F.when(
        (F.col("kind") == "channel") & (F.col("column_name") == "published_at"),
        F.col("metric"),
    )
    decisions = evaluate_quality_gate(
        outcomes, F.max(channel_time_completeness).alias("channel_time_completeness")
    )
    if workflow is not None and (failure := decisions.filter("NOT passed").first()):
        raise QualityGateError(workflow, failure.first_failed_kind)
    return decisions


def failed_rule_report(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    workflow: str | None = None,
) -> DataFrame:
    """Log one FATAL record for every rule that a run's cleaned data fails, and return the failures.

    All record kinds are evaluated; `stops_run` flags the failures of the first failing kind.
    """
    outcomes = _validate_cleaned_rows(
        Lake(spark, lake_dir), read_all_landed(spark, data_dir, workflow)
    )
    return failed_rules(outcomes).select(
        "channel",
        F.col("workflow").alias("correlation_id"),
        F.col("kind").alias("data_frame"),
        F.col("rule").alias("rule_type"),
        F.lit("FATAL").alias("log_level"),
        F.col("outcome").alias("rule_outcome"),
        F.lit(FAILED_RULE_MESSAGE).alias("message"),
        "metric",
        (F.col("kind_no") == F.min("kind_no").over(Window.partitionBy(*RUN))).alias(
            "stops_run"
        ),
        "failure_reason",
    )
