"""Data quality rules, evaluated for all runs at once."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.functions.columns import safe_divide, named_struct
from channelmill.model import RUN, RunRejectedError
from channelmill.operators.frames import union_all


class QualityGateError(RunRejectedError):
    """Raised when a run fails a data quality rule."""

    def __init__(self, correlation_id: str, kind: str):
        super().__init__(correlation_id, f"quality rules failed for {kind}")
        self.kind = kind


@dataclass(frozen=True)
class Rule:
    """A column check requiring a run's ratio of valid (`good`) to evaluated (`judged`) rows to reach `at_least`.

    The reported metric is the fraction of valid rows among all rows in the run.
    """

    column: str
    at_least: float = 1.0

    metric_name = "Completeness"
    fault = "have no"

    @property
    def rule_type(self) -> str:
        return type(self).__name__

    @property
    def text(self) -> str:
        return f'{self.rule_type} "{self.column}"'

    def good(self) -> Column:
        return F.count(self.column)

    def judged(self) -> Column:
        return F.count("*")


class IsComplete(Rule):
    """Require every value to be non-null."""


@dataclass(frozen=True)
class Completeness(Rule):
    """Require the non-null fraction to reach `at_least`. Nulls are first replaced with `default`, if set."""

    default: int | str | None = None

    @property
    def text(self) -> str:
        return f"{super().text} >= {self.at_least:.2f}"

    def good(self) -> Column:
        return F.count(F.coalesce(self.column, F.lit(self.default)))


class IsUnique(Rule):
    """Require values to be unique. Nulls do not count as duplicates."""

    metric_name = "Uniqueness"
    fault = "repeat a"

    def good(self) -> Column:
        return F.count_distinct(self.column)

    def judged(self) -> Column:
        return F.count(self.column)


@dataclass(frozen=True)
class RuleSet:
    """The rules for one record kind. All of them fail on empty input unless `may_be_empty` is set."""

    rules: Sequence[Rule]
    may_be_empty: bool = False


COMPLETENESS_THRESHOLD = 0.90

_COUNT_FIELDS = ("rows", "good", "judged")

# Rules that every run must pass, in failure-reporting order. An unparseable duration counts as 0, like a
# missing one. A run has no comments if they are disabled.
RULE_SETS = {
    "channel": RuleSet(
        [
            IsComplete("channel_id"),
            IsUnique("channel_id"),
            Completeness("published_at", COMPLETENESS_THRESHOLD),
        ]
    ),
    "video": RuleSet(
        [
            IsComplete("video_id"),
            IsUnique("video_id"),
            Completeness("total_seconds", COMPLETENESS_THRESHOLD, default=0),
            Completeness("published_at", COMPLETENESS_THRESHOLD),
        ]
    ),
    "comment": RuleSet(
        [
            IsComplete("comment_id"),
            IsUnique("comment_id"),
            Completeness("published_at", COMPLETENESS_THRESHOLD),
        ],
        may_be_empty=True,
    ),
}


def evaluate_rules(
    dfs_by_kind: Mapping[str, DataFrame],
    runs: DataFrame | None = None,
    rule_sets: Mapping[str, RuleSet] = RULE_SETS,
    group_by: Sequence[str] = RUN,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Return one outcome per run and rule. `dfs_by_kind` maps each record kind's name to its typed rows.

    A run is evaluated if it has rows of any kind or is listed in `runs`. Each DataFrame is scanned once, by a single
    aggregation covering all of its rules. DataFrames partitioned by `split_by` are pre-aggregated without a shuffle.
    Within a run, duplicates of a value that should be unique must have the same `split_by` values.
    """
    if unknown := sorted(set(dfs_by_kind) - set(rule_sets)):
        raise ValueError(
            f"No quality rules for {', '.join(unknown)}; known kinds are {', '.join(rule_sets)}."
        )
    rules_by_kind = {
        kind: rule_set.rules
        for kind, rule_set in rule_sets.items()
        if kind in dfs_by_kind
    }
    kinds, rules = zip(
        *((kind, rule) for kind in rules_by_kind for rule in rules_by_kind[kind])
    )
    outcome_columns = _outcome_columns(
        kinds, rules, tuple(rule_sets[kind].may_be_empty for kind in kinds)
    )
    return _count_rows(dfs_by_kind, runs, rules_by_kind, group_by, split_by).select(
        *group_by, *outcome_columns
    )


@cache
def _outcome_columns(
    kinds: Sequence[str], rules: Sequence[Rule], may_be_empty: Sequence[bool]
) -> Sequence[Column]:
    """Build outcome columns for `_count_rows`. Cached, as building them is slower than running them on a micro-batch."""

    def lookup_by_rule(values: Iterable[object]) -> Column:
        return F.lit(list(values))[F.col("rule_no")]

    kind = lookup_by_rule(kinds)
    column = lookup_by_rule(rule.column for rule in rules)
    row_count, valid_count, evaluated_count = (
        F.col(f"counts.{name}") for name in _COUNT_FIELDS
    )
    meets_threshold = (evaluated_count == 0) | (
        safe_divide(valid_count, evaluated_count)
        >= lookup_by_rule(float(rule.at_least) for rule in rules)
    )
    passed = F.when(row_count.isNull(), lookup_by_rule(may_be_empty)).otherwise(
        meets_threshold
    )
    failure_reason = F.when(
        row_count.isNull(), F.format_string("the run has no %s rows", kind)
    ).otherwise(
        F.format_string(
            "%d of %d rows %s %s",
            evaluated_count - valid_count,
            row_count,
            lookup_by_rule(rule.fault for rule in rules),
            column,
        )
    )
    metric_name = lookup_by_rule(
        f"Column.{rule.column}.{rule.metric_name}" for rule in rules
    )
    return (
        kind.alias("kind"),
        lookup_by_rule(map(list(dict.fromkeys(kinds)).index, kinds)).alias("kind_no"),
        lookup_by_rule(rule.text for rule in rules).alias("rule"),
        lookup_by_rule(rule.rule_type for rule in rules).alias("rule_type"),
        column.alias("column_name"),
        F.zeroifnull(row_count).alias("row_count"),
        safe_divide(valid_count, row_count).alias("metric"),
        F.when(passed, "Passed").otherwise("Failed").alias("outcome"),
        F.when(~passed, failure_reason).alias("failure_reason"),
        F.create_map(metric_name, safe_divide(valid_count, row_count)).alias(
            "evaluated_metrics"
        ),
    )


def _count_rows(
    dfs_by_kind: Mapping[str, DataFrame],
    runs: DataFrame | None,
    rules: Mapping[str, Sequence[Rule]],
    group_by: Sequence[str],
    split_by: Sequence[str],
) -> DataFrame:
    """Compute `counts` per run and rule, null if there are no rows. `rule_no` indexes the rules across all kinds."""
    count_dfs = [] if runs is None else [runs.select(*group_by)]
    count_arrays = []
    for kind, kind_rules in rules.items():
        counts = F.array(
            *(
                named_struct(rows=F.count("*"), good=rule.good(), judged=rule.judged())
                for rule in kind_rules
            )
        )
        df = dfs_by_kind[kind]
        if split_by:
            df = df.groupBy(*group_by, *split_by).agg(counts.alias("counts"))
            partial_counts = (
                F.col("counts")[rule_no] for rule_no in range(len(kind_rules))
            )
            counts = F.array(
                *(
                    named_struct(
                        **{name: F.sum(partial[name]) for name in _COUNT_FIELDS}
                    )
                    for partial in partial_counts
                )
            )
        count_dfs.append(df.groupBy(*group_by).agg(counts.alias(f"{kind}_counts")))
        null_counts = F.array_repeat(F.lit(None), len(kind_rules))
        count_arrays.append(
            F.coalesce(F.any_value(f"{kind}_counts", True), null_counts)
        )
    per_run = (
        union_all(count_dfs)
        .groupBy(*group_by)
        .agg(F.concat(*count_arrays).alias("counts"))
    )
    return per_run.select(*group_by, F.posexplode("counts").alias("rule_no", "counts"))


def failed_rules(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("outcome") == "Failed")


def evaluate_quality_gate(
    outcomes: DataFrame, *extra_aggs: Column, group_by: Sequence[str] = RUN
) -> DataFrame:
    """Summarize each run's outcomes as `passed`, `failed_rules`, `first_failed_kind` and any `extra_aggs`."""
    failed = F.col("outcome") == "Failed"
    return outcomes.groupBy(*group_by).agg(
        (F.count_if(failed) == 0).alias("passed"),
        F.count_if(failed).alias("failed_rules"),
        F.min_by("kind", F.when(failed, F.col("kind_no"))).alias("first_failed_kind"),
        *extra_aggs,
    )
