"""Tests for writing and reading landing files. All lines, including the malformed ones, are synthetic."""

from __future__ import annotations

import json

import pyarrow as pa
import pytest

from channelmill.layout import Store
from channelmill.model import VIDEO
from channelmill.operators.cleaning import clean
from channelmill.plans.landing.inspection import (
    landing_schema_discovery,
    quarantine_bad_lines,
)
from channelmill.settings import LINES_PER_FILE, SPLIT_BYTES
from channelmill.sources.named_files import read_named_files
from tests.builders import make_df, line, valid_run_lines
from tests.comparison import to_sorted_tuples


@pytest.mark.parametrize("split_bytes", [1, 4, 7, 1_000])
def test_read_named_files_returns_each_line_once_for_any_split_size(
    spark, configure, tmp_path, split_bytes
):
    configure({SPLIT_BYTES.key: split_bytes})
    expected_lines = ["abc", "日本語の長い行", "d\r", "abc", "last"]
    (tmp_path / "some file").write_bytes(
        ("\ufeff" + "\n".join(expected_lines)).encode()
    )
    file_rows = [
        ("c", "w1", "video", f"{tmp_path}/some file"),
        ("c", "w2", "video", "s3://bucket/../some file"),
    ]
    files_df = make_df(
        spark, "channel string, workflow string, kind string, path string", file_rows
    )
    lines_df = read_named_files(Store((tmp_path / "bucket").as_uri()), files_df)
    assert to_sorted_tuples(lines_df.filter("line_text <> ''"), "line_text") == sorted(
        zip(expected_lines)
    )
    assert to_sorted_tuples(lines_df.filter("fault IS NOT NULL"), "workflow") == [
        ("w2",)
    ]


def test_redelivery_removes_only_corrected_run_from_quarantine(
    spark, tables, redelivered, lake
):
    tables.add(
        "landing_lines",
        line("w1", "video", "{"),
        line("w2", "channel", '{"channel_id": "c"}'),
    )
    quarantined = to_sorted_tuples(
        quarantine_bad_lines(spark, tables.dir, lake.root),
        "workflow",
        "reason",
        "dropped",
    )
    assert quarantined == [("w1", "broken", True), ("w2", "bad_time", False)]
    redelivered.add("landing_lines", *valid_run_lines("w1"))
    assert to_sorted_tuples(
        quarantine_bad_lines(spark, redelivered.dir, lake.root), "workflow"
    ) == [("w2",)]
