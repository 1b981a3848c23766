"""Helpers for combining DataFrames and splitting them into batches of complete runs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from channelmill.model import RUN, RecordKind
from channelmill.settings import MAX_NAMED_RUNS, Setting


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_kinds(dfs_by_kind: Mapping[RecordKind, DataFrame]) -> DataFrame:
    """Union DataFrames of different record kinds, adding a `kind` discriminator column."""
    return union_all(
        df.withColumn("kind", F.lit(kind.name)) for kind, df in dfs_by_kind.items()
    )


def get_distinct_runs(dfs: Iterable[DataFrame]) -> DataFrame:
    """Return the distinct runs that appear in any of the DataFrames."""
    return union_all(df.select(*RUN) for df in dfs).distinct()


def collect_if_small(
    runs: DataFrame, limit: Setting = MAX_NAMED_RUNS
) -> list[Row] | None:
    """Collect `runs` so they can be listed individually for a reader, or return None if they exceed `limit`."""
    max_rows = limit.get(runs.sparkSession)
    collected = runs.take(max_rows + 1)
    return collected if len(collected) <= max_rows else None


def with_artists(runs: DataFrame, channel_runs: DataFrame) -> DataFrame:
    """Add the artist slug and display name for each row's workflow, or null if it is not in `channel_runs`."""
    return runs.join(
        channel_runs.select("workflow", "artist_name_slug", "artist_name_display"),
        "workflow",
        "left",
    )


def build_workflow_batch_filters(df: DataFrame, num_batches: int) -> list[Column]:
    """Build filters that split `df` by workflow into `num_batches` batches with similar workflow counts.

    Every row matches exactly one filter. With fewer workflows than batches, each workflow gets its own batch.
    """
    workflow_hash = F.xxhash64("workflow").cast("double")
    quantiles = [(n + 1) / num_batches for n in range(num_batches)]
    workflows = df.select("workflow").distinct()
    bounds = sorted(
        set(
            workflows.agg(F.percentile_approx(workflow_hash, quantiles)).first()[0]
            or []
        )
    )
    edges = [float("-inf"), *bounds[:-1], float("inf")]
    return [
        (workflow_hash > low) & (workflow_hash <= high) for low, high in pairwise(edges)
    ]
