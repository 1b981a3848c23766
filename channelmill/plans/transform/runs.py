"""Transform landed files into published tables, either standalone or downstream of the extract job."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.functions.columns import named_struct, total
from channelmill.lake import Lake
from channelmill.model import KINDS, RUN, VIDEO, RunRejectedError
from channelmill.operators.cleaning import (
    get_deduplicated_rows,
    deduplicate_with_totals,
)
from channelmill.operators.frames import union_kinds, with_artists
from channelmill.plans.extract.harvest import ResponseArchive, land_runs
from channelmill.plans.landing.files import line_counts, restore_files
from channelmill.plans.transform.publishing import (
    publish_cleaned,
    publish_runs,
    normalize_artist_slugs,
    read_warehouse_rows,
)
from channelmill.sinks import warehouse
from channelmill.sources.landing import (
    landed_rows,
    read_file,
    read_lines,
    read_run_folders,
    parse_rows_with_blanks,
)
from channelmill.sources.tables import read_table
from channelmill.workspace import (
    run_named_in_parallel,
    materialize,
    staging,
    run_in_parallel,
)

HARVEST_OUTCOMES = "harvest_outcomes"


def publish_files(lake: Lake, file_lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Parse the lines into typed rows and pass them to `publish_runs`. Every line must belong to one of `runs`."""
    parsed = run_named_in_parallel(
        lake.spark, {kind: partial(landed_rows, file_lines, kind) for kind in KINDS}
    )
    return publish_runs(lake, parsed, runs)


def discover_and_publish_runs(
    lake: Lake, file_lines: DataFrame, artists: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Publish all runs found in `file_lines`, and return their line counts and outcomes.

    Run discovery and line counting share a pass with parsing and cleaning, so each file is read only once.
    """
    min_ingested_at = F.min("ingested_at").alias("ingested_at")
    with staging(lake.spark) as stage:

        def deduplicate_and_stage(kind: Kind) -> DataFrame:
            num_lines = F.count_if(~F.col("blank")).alias("lines")
            return stage(
                deduplicate_with_totals(
                    parse_rows_with_blanks(file_lines, kind),
                    kind,
                    min_ingested_at,
                    num_lines,
                )
            )

        staged = run_named_in_parallel(
            lake.spark, {kind: partial(deduplicate_and_stage, kind) for kind in KINDS}
        )
        counts = [
            total(F.when(F.col("kind") == k.name, F.col("lines"))).alias(
                f"{k.name}_lines"
            )
            for k in KINDS
        ]
        by_run = union_kinds(
            {kind: df.drop("winner") for kind, df in staged.items()}
        ).groupBy(*RUN)
        runs = materialize(with_artists(by_run.agg(min_ingested_at, *counts), artists))
        cleaned = {kind: get_deduplicated_rows(df) for kind, df in staged.items()}
        return runs, publish_cleaned(lake, cleaned, normalize_artist_slugs(runs))


def transform_files(
    spark: SparkSession,
    channel_path: str,
    video_path: str,
    comment_path: str,
    channel: str,
    workflow: str,
    artist_name_slug: str,
    lake_dir: str,
    processed_dir: str | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Transform one run from three JSON Lines files or folders at arbitrary paths; raise if it is not published.

    Intended for orchestrators that launch one job per completion event and monitor its exit status.
    """
    lake = Lake(spark, lake_dir, processed_dir=processed_dir, report_dir=report_dir)
    fields = {
        "channel": channel,
        "workflow": workflow,
        "artist_name_slug": artist_name_slug,
    }
    run = normalize_artist_slugs(
        spark.range(0, 1, numPartitions=1).withColumns(
            {name: F.lit(v) for name, v in fields.items()}
        )
    )
    paths = zip(KINDS, (channel_path, video_path, comment_path))
    landed = {
        kind: landed_rows(read_file(spark, path, kind, channel, workflow), kind)
        for kind, path in paths
    }
    verdict = publish_runs(lake, landed, run)
    if reason := verdict.first().reason:
        raise RunRejectedError(workflow, reason)
    return verdict


def transform_and_publish_runs(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    workflow: str | None = None,
    input_dir: str | None = None,
    processed_dir: str | None = None,
    report_dir: str | None = None,
    channel: str | None = None,
) -> DataFrame:
    """Read, clean and validate the runs' JSON Lines files, and publish the runs that pass.

    Files are read from `input_dir` and dated by their write time; passing `channel` avoids listing the files of
    other channels. Without `input_dir`, they are first restored from the `landing_lines` table. Returns one row per
    run and record kind, with the run's status and the counts of rows read, left after cleaning, and in the warehouse.
    """
    lake = Lake(
        spark,
        lake_dir,
        landing_dir=input_dir,
        processed_dir=processed_dir,
        report_dir=report_dir,
    )
    artists = read_table(spark, data_dir, "channel_runs", workflow)
    if input_dir is None:
        archived_lines = read_table(spark, data_dir, "landing_lines", workflow)
        archived_lines = (
            archived_lines
            if channel is None
            else archived_lines.filter(F.col("channel") == channel)
        )
        runs, file_lines = run_in_parallel(
            spark,
            lambda: materialize(with_artists(line_counts(archived_lines), artists)),
            lambda: read_run_folders(
                restore_files(archived_lines, lake.landing_dir).filter("lines > 0"),
                lake.landing_dir,
            ),
        )
        verdicts = publish_files(lake, file_lines, normalize_artist_slugs(runs))
    else:
        runs, verdicts = discover_and_publish_runs(
            lake, read_lines(spark, input_dir, channel, workflow), artists
        )

    counts_by_kind = [
        named_struct(
            kind=F.lit(kind.name),
            rows_read=f"{kind.name}_lines",
            rows_clean=f"{kind.name}_rows",
        )
        for kind in KINDS
    ]
    published_counts = read_warehouse_rows(lake).groupBy(*RUN, "kind").count()
    return (
        runs.join(verdicts, list(RUN))
        .select(*RUN, "status", F.inline(F.array(*counts_by_kind)))
        .join(published_counts, [*RUN, "kind"], "left")
        .select(
            *RUN,
            "kind",
            "status",
            "rows_read",
            "rows_clean",
            F.zeroifnull("count").alias("rows_published"),
        )
    )


def responses_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    workflow: str | None = None,
) -> DataFrame:
    """Run extract, cleaning, quality gate and load end to end, and return the warehouse's videos.

    The load date is the run's start time rather than the current time, so a rerun writes to the same partition.
    A previously published run that now fails to land is unpublished. Each run's extract and load status is
    upserted into `harvest_outcomes`.
    """
    lake = Lake(spark, lake_dir)
    started_runs = read_table(spark, data_dir, "channel_runs", workflow)
    extracted = materialize(
        land_runs(
            lake, ResponseArchive(spark, data_dir, workflow=workflow), started_runs
        )
    )
    landed_runs = extracted.filter("status = 'landed'").withColumnRenamed(
        "started_at", "ingested_at"
    )
    for tables in (lake.published, lake.reports("cleaned")):
        if tables.names():
            tables.withdraw(extracted.filter("status <> 'landed'"))
    verdicts = publish_files(
        lake,
        read_run_folders(landed_runs, lake.landing_dir),
        normalize_artist_slugs(landed_runs),
    )

    outcomes = extracted.select(*RUN, F.col("status").alias("extract_status")).join(
        verdicts.select(*RUN, F.col("status").alias("load_status"), "reason"),
        list(RUN),
        "left",
    )
    lake.keyed_table(HARVEST_OUTCOMES, RUN).upsert(outcomes)
    return lake.catalog.table(warehouse.table_name(VIDEO)).select(
        "artist_name_slug",
        warehouse.INGEST_DATE,
        "workflow",
        "video_id",
        "title",
        "published_at",
        "view_count",
        "total_seconds",
    )
