"""Read JSON Lines files from the landing zone and parse them with the declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill import layout
from channelmill.files import HadoopPath
from channelmill.functions.columns import evaluate_once, named_struct
from channelmill.functions.json_lines import (
    ANY_OBJECT_SCHEMA,
    is_blank,
    parse_line,
    get_valid_object,
)
from channelmill.model import KINDS, RUN, RecordKind
from channelmill.operators.frames import collect_if_small, union_all
from channelmill.session import clone_session
from channelmill.settings import MAX_LISTED_RUNS, SHUFFLE_TASKS
from channelmill.sinks.landing import landed_path
from channelmill.sinks.run_files import store_at
from channelmill.sources.named_files import list_named_files, read_listed_splits
from channelmill.sources.part_reader import MISSING_FILE_MESSAGE
from channelmill.workspace import materialize

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"


def read_lines(
    spark: SparkSession,
    landing_dir: str,
    channel: str | None = None,
    workflow: str | None = None,
) -> DataFrame:
    """Read landed files as lines, each with its run, kind, `file_split` and ingestion time.

    Passing `channel` or `workflow` lists only the matching directories, and a filter on `kind` prunes other files.
    """
    pattern = (
        "channel=*"
        if channel is None
        else layout.partition_dir_name("channel", channel)
    )
    if workflow is not None:
        pattern += "/" + layout.partition_dir_name("workflow", workflow)
    path_glob = f"{landing_dir}/{pattern}"
    return _read_folders(
        spark,
        landing_dir,
        [path_glob] if HadoopPath(spark, path_glob).matches_anything() else [],
    )


def read_run_folders(runs: DataFrame, landing_dir: str) -> DataFrame:
    """Like `read_lines`, but list and read only the directories of `runs`, which must exist.

    Spark processes a scan's entire file list on a single core before any task starts, which is fine for a
    few runs. For more runs, the paths stay in a DataFrame, and executor tasks list and read the files.
    """
    runs = runs.select(*RUN).distinct()
    if (keys := collect_if_small(runs, MAX_LISTED_RUNS)) is None:
        return _read_many_runs(runs, store_at(runs.sparkSession, landing_dir))
    return _read_folders(
        runs.sparkSession,
        landing_dir,
        [f"{landing_dir}/{layout.run_folder(*key)}" for key in keys],
    )


def read_file(
    spark: SparkSession, path: str, kind: RecordKind, channel: str, workflow: str
) -> DataFrame:
    """Like `read_lines`, but read a file or directory of part files at any path, with an explicit run and kind."""
    df = spark.read.text(path, lineSep="\n").withColumns(
        {"channel": F.lit(channel), "workflow": F.lit(workflow)}
    )
    return _as_lines(df, F.lit(kind.name))


def _read_many_runs(runs: DataFrame, store: layout.Store) -> DataFrame:
    """List and read files on executors. As in a scan, missing files are skipped and unreadable ones fail the job."""
    files = runs.withColumn(
        "kind", F.explode(F.lit([kind.name for kind in KINDS]))
    ).withColumn("path", landed_path())
    error = F.col("fault")
    is_landed = F.when(error.isNull(), F.col("name").endswith(".json")).otherwise(
        ~error.endswith(MISSING_FILE_MESSAGE)
    )
    splits = materialize(list_named_files(store, files).filter(is_landed))
    text = (
        F.when(error.isNull(), F.col("line_text"))
        .otherwise(F.raise_error(error))
        .alias("line_text")
    )

    def read_kind(kind: RecordKind) -> DataFrame:
        """Read the lines of one kind. `kind` is a literal, so filtering on it prunes the other kinds' reads."""
        lines = read_listed_splits(store, splits.filter(F.col("kind") == kind.name))
        return lines.select(
            *RUN, F.lit(kind.name).alias("kind"), "file_split", "ingested_at", text
        )

    return union_all(map(read_kind, KINDS)).filter(F.isnotnull("line_text"))


def _read_folders(spark: SparkSession, landing_dir: str, paths: list[str]) -> DataFrame:
    if paths:
        # By default, Spark lists each directory in its own task, and the task overhead exceeds the listing cost.
        parallelism = max(
            2 * spark.sparkContext.defaultParallelism, SHUFFLE_TASKS.get(spark)
        )
        # The default open cost of 4 MB per file would also create a task for every 32 tiny files.
        defaults = {_LISTING_PARALLELISM_KEY: str(parallelism), _OPEN_COST_KEY: "128k"}
        reader = clone_session(
            spark, {key: spark.conf.get(key, value) for key, value in defaults.items()}
        ).read
        reader = reader.schema("value string, channel string, workflow string").option(
            "basePath", landing_dir
        )
        raw_df = reader.text(paths, lineSep="\n", pathGlobFilter="*.json")
    else:
        raw_df = spark.read.text([]).withColumns({name: F.lit("") for name in RUN})
    kind = F.regexp_extract("_metadata.file_path", layout.RAW_FILE_PATTERN, 1)
    return _as_lines(raw_df.filter(kind != ""), kind)


def _as_lines(raw_df: DataFrame, kind: Column) -> DataFrame:
    part = F.concat(
        F.lit("0"), F.regexp_extract("_metadata.file_name", layout.PART_FILE_PATTERN, 1)
    ).cast("bigint")
    return raw_df.select(
        *(F.coalesce(column, F.lit("")).alias(column) for column in RUN),
        kind.alias("kind"),
        named_struct(part=part, split="_metadata.file_block_start").alias("file_split"),
        F.col("_metadata.file_modification_time").alias("ingested_at"),
        F.col("value").alias("line_text"),
    )


def parse_lines(lines: DataFrame, schema: str) -> DataFrame:
    """Drop blank lines and parse the rest with `schema` into `object`, which is null for malformed lines."""
    text = F.col("line_text")
    parsed_df = lines.filter(~is_blank(text)).withColumn(
        "object", evaluate_once(parse_line(text, schema))
    )
    return parsed_df.withColumn(
        "object", evaluate_once(get_valid_object(F.col("object"), text, schema))
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines that are not a single JSON object. The parser skips all values for speed."""
    return (
        parse_lines(lines, ANY_OBJECT_SCHEMA)
        .filter(F.col("object").isNull())
        .drop("object")
    )


def parse_typed_lines(lines: DataFrame, kind: RecordKind) -> DataFrame:
    """Parse the non-blank lines of one kind into typed columns, flagging malformed lines as `broken`.

    A malformed line has null in every field. A type mismatch nulls only the affected field.
    """
    parsed_df = parse_lines(
        lines.filter(F.col("kind") == kind.name), f"struct<{kind.schema}>"
    )
    return parsed_df.select(
        *lines.columns, "object.*", F.col("object").isNull().alias("broken")
    )


def landed_rows(file_lines: DataFrame, kind: RecordKind, *carried: str) -> DataFrame:
    """Parse the output of `read_lines` into rows of one kind for cleaning, passing `carried` columns through.

    Files are read in splits, so absolute line numbers are not available. `line_no` is instead a struct
    that sorts in file order, which is all the cleaning step requires.
    """
    kind_df = file_lines.filter(F.col("kind") == kind.name)
    indexed_df = kind_df.withColumn(
        "line_no", named_struct(split="file_split", row=F.monotonically_increasing_id())
    )
    return parse_typed_lines(indexed_df, kind).select(
        *RUN, "line_no", "ingested_at", *kind.fields, *carried
    )


def parse_rows_with_blanks(file_lines: DataFrame, kind: RecordKind) -> DataFrame:
    """Like `landed_rows`, but keep blank lines as null rows flagged `blank`, so all-blank runs are not dropped."""
    blank = is_blank("line_text")
    filled = file_lines.withColumns(
        {"blank": blank, "line_text": F.when(blank, "{}").otherwise(F.col("line_text"))}
    )
    return landed_rows(filled, kind, "blank")
