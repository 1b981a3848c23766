"""Generate skewed sample tables, where a hot key holds a third of the rows, and collect per-task shuffle metrics."""

from __future__ import annotations

import json
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from channelmill import settings
from channelmill.jobs import JOBS
from channelmill.sources.tables import table_path
from tests.builders import page
from tests.comparison import run_sql
from tests.running import run_concurrently, start_session

FILES_PER_TABLE = 12

# Cluster thresholds scaled down to the test tables. Automatic broadcast joins are disabled.
SMALL_CLUSTER_CONFIG = {
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.files.minPartitionNum": FILES_PER_TABLE,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.shuffle.compress": False,
    settings.MAX_GROUP_ROWS.key: 100,
    settings.MAX_CHAIN_NODES.key: 20,
    settings.MAX_NAMED_RUNS.key: 1,
    settings.MAX_BROADCAST_RUNS.key: 1,
    settings.LINES_PER_FILE.key: 100,
    settings.TILE_SIZE.key: 16,
    settings.TARGET_FILE_BYTES.key: 32 * 1024,
}


def _skewed_id_expr(
    column: str, first: str = "'hot'", second: str | None = None
) -> str:
    """Build SQL for a per-copy ID, replaced by `first` in a third of the copies and `second`, if set, in another."""
    per_copy_id = f"{column} || copy_no"
    return f"CASE copy_no % 3 WHEN 0 THEN {first} WHEN 1 THEN {second or per_copy_id} ELSE {per_copy_id} END"


# A third of each table belongs to a single run of one channel. Another third of the records share a single record ID.
_RUN_EXPRS = {
    "channel": _skewed_id_expr("channel"),
    "workflow": _skewed_id_expr("workflow"),
}
_RESPONSE_EXPRS = {**_RUN_EXPRS, "response_id": "response_id * 1000 + copy_no"}
_PAGE_EXPRS = {
    **_RESPONSE_EXPRS,
    "page_token": "if(copy_no % 3 = 0, concat(workflow, copy_no, page_token), page_token)",
}
_LINE_EXPRS = {**_RUN_EXPRS, "line_no": "row_no"}
_HOT_FILE_EXPR = (
    "'channel=hot/workflow=hot/processed_data/processed_video/' || row_no || '.parquet'"
)
_COLUMN_OVERRIDES = {
    "channel_runs": {
        "channel": _skewed_id_expr("channel"),
        "workflow": "if(row_no = 1, 'hot', workflow || copy_no)",
    },
    "channel_responses": _RESPONSE_EXPRS,
    "playlist_pages": _PAGE_EXPRS,
    "video_responses": _PAGE_EXPRS,
    "comment_responses": _RESPONSE_EXPRS,
    "landing_lines": {
        **_LINE_EXPRS,
        "line_text": """replace(line_text, '_id":"', '_id":"' || row_no)""",
    },
    "landed_channels": {
        **_LINE_EXPRS,
        "channel_id": _skewed_id_expr("channel_id", second="'hot'"),
    },
    "landed_videos": {
        **_LINE_EXPRS,
        "video_id": _skewed_id_expr("video_id", "'v' || row_no", "'hot'"),
        "tags": "if(copy_no % 3 = 0, 'hot', tags)",
    },
    "landed_comments": {
        **_LINE_EXPRS,
        "comment_id": _skewed_id_expr("comment_id", "'m' || row_no", "'hot'"),
        "video_id": _skewed_id_expr("video_id"),
        "author_display_name": "if(hash(row_no) % 3 = 0, '@hot', author_display_name || copy_no)",
    },
    "bus_events": {
        "event_id": "event_id || copy_no",
        "detail": f"struct_update(detail, correlation_id := {_skewed_id_expr('detail.correlation_id')})",
    },
    "run_logs": {
        "log_id": "log_id * 1000 + copy_no",
        "correlation_id": _skewed_id_expr("correlation_id"),
    },
    "lake_objects": {"object_key": _skewed_id_expr("object_key", _HOT_FILE_EXPR)},
}

# In tables that allow duplicates, one row matching the filter is duplicated until it makes up a third of the table.
_REPEATED_ROW_FILTERS = {
    "channel_responses": "error_reason IS NULL",
    "comment_responses": "error_reason IS NULL",
    "bus_events": "source = 'my-scraper' AND detail_type = 'ScrapingCompleted'",
    "run_logs": "log_level = 'ERROR' AND service = 'transform'",
}


def _make_long_playlist(num_pages: int, schema: pa.Schema) -> pa.Table:
    token_pairs = pairwise([None, *map(str, range(1, num_pages)), None])
    pages = [
        page("long", ["v1"], *pair, response_id=-page_no)
        for page_no, pair in enumerate(token_pairs, 1)
    ]
    return pa.Table.from_pylist(pages, schema)


def write_skewed_tables(source_dir: str, data_dir: str, copies: int) -> None:
    for name, overrides in _COLUMN_OVERRIDES.items():
        replacements = ", ".join(
            f"{expr} AS {column}" for column, expr in overrides.items()
        )
        query = f"""
            SELECT * EXCLUDE (copy_no, row_no) REPLACE ({replacements})
            FROM (
                SELECT *, row_number() OVER (ORDER BY copy_no, source_row) AS row_no
                FROM {name} source_row, range({copies}) copies(copy_no)
            )"""
        rows = run_sql(f"{query} ORDER BY row_no", source_dir)
        if name in _REPEATED_ROW_FILTERS:
            hot_row = run_sql(
                f"{query} WHERE {_REPEATED_ROW_FILTERS[name]} ORDER BY row_no LIMIT 1",
                source_dir,
            )
            rows = pa.concat_tables([rows, hot_row.take([0] * (len(rows) // 2))])
        if name == "playlist_pages":
            rows = pa.concat_tables(
                [rows, _make_long_playlist(len(rows) // 2, rows.schema)]
            )
        table_dir = Path(table_path(data_dir, name))
        table_dir.mkdir()
        for file_index in range(FILES_PER_TABLE):
            pq.write_table(
                rows[file_index::FILES_PER_TABLE], table_dir / f"{file_index}.parquet"
            )


def run_with_shuffle_metrics(
    work_dir: Path,
    data_dir: str,
    names: list[str],
    jobs: dict = JOBS,
    cluster_config: dict = SMALL_CLUSTER_CONFIG,
) -> dict[str, tuple[pa.Table, dict[str, list[int]]]]:
    """Run jobs in a new session and return each job's result and per-task shuffle read row counts by stage."""
    log_config = {
        "spark.eventLog.enabled": True,
        "spark.eventLog.dir": str(work_dir),
        "spark.eventLog.compress": False,
    }
    spark = start_session(
        work_dir,
        {**cluster_config, **log_config, "spark.eventLog.rolling.enabled": False},
    )

    def run_job(name: str) -> pa.Table:
        spark.sparkContext.setLocalProperty("job", name)
        return jobs[name](spark, data_dir).toArrow()

    results = {
        name: future.result()
        for name, future in run_concurrently(run_job, names).items()
    }
    event_log = work_dir / spark.sparkContext.applicationId
    spark.stop()
    metrics_by_job = _parse_rows_per_task(event_log)
    return {name: (result, metrics_by_job[name]) for name, result in results.items()}


def _parse_rows_per_task(event_log: Path) -> dict[str, dict[str, list[int]]]:
    metrics_by_job = defaultdict(dict)
    counts_by_stage = {}
    with event_log.open() as lines:
        for event in (
            json.loads(line)
            for line in lines
            if line.startswith('{"Event":"SparkListener')
        ):
            if event["Event"] == "SparkListenerStageSubmitted":
                stage = event["Stage Info"]
                operators = " < ".join(
                    json.loads(rdd["Scope"])["name"]
                    for rdd in stage["RDD Info"]
                    if "Scope" in rdd
                )
                job_metrics = metrics_by_job[event["Properties"].get("job")]
                job_metrics[f"{stage['Stage ID']}: {operators}"] = counts_by_stage[
                    stage["Stage ID"]
                ] = []
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                counts_by_stage[event["Stage ID"]].append(
                    event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
                )
    return dict(metrics_by_job)
