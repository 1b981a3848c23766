"""Tests for the CLI and its README documentation."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from channelmill import settings
from channelmill.cli import build_parser, get_commands, main
from tests.builders import valid_run_lines, video
from tests.comparison import to_sorted_tuples


def test_help_and_readme_document_all_commands_and_settings(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    keys = [
        value.key
        for value in vars(settings).values()
        if isinstance(value, settings.Setting)
    ]
    assert [name for name in get_commands() if name not in help_text] == []
    assert [
        name for name in [*get_commands(), *keys] if f"`{name}`" not in readme
    ] == []


def test_boolean_flag_can_be_disabled():
    command = ["resume_interrupted_load", "--data-dir", "tables"]
    assert [
        build_parser().parse_args(command + flags).drill
        for flags in ([], ["--no-drill"])
    ] == [True, False]


def test_passes_options_to_job_and_writes_result(tables, tmp_path):
    tables.add("landed_videos", *(video("w1", f"v{n}", view_count=n) for n in range(5)))
    assert (
        main(
            [
                "top_videos_overall",
                "--data-dir",
                tables.dir,
                "--places",
                "2",
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert to_sorted_tuples(
        pq.read_table(tmp_path / "out"), "video_rank", "video_id"
    ) == [(1, "v4"), (2, "v3")]


def test_runs_in_separate_directories_share_warehouse_and_rejected_run_exits_nonzero(
    lake, tmp_path, capsys
):
    def run_transform(workflow: str, lines: list[dict]) -> int:
        run_dir = tmp_path / workflow
        run_dir.mkdir()
        command = [
            "transform_files",
            "--channel=c",
            f"--workflow={workflow}",
            "--artist-name-slug=a-b",
        ]
        for kind in ("channel", "video", "comment"):
            (run_dir / kind).write_text(
                "\n".join(row["line_text"] for row in lines if row["kind"] == kind)
            )
            command.append(f"--{kind}-path={run_dir / kind}")
        return main(
            [
                *command,
                f"--lake-dir={lake.root}",
                f"--processed-dir={run_dir}/processed_data/",
            ]
        )

    assert run_transform("w1", valid_run_lines("w1")) == 0
    assert run_transform("w2", valid_run_lines("w2")[:1]) == 1
    assert (
        "Run w2 was rejected: quality rules failed for video."
        in capsys.readouterr().err
    )
    assert (
        to_sorted_tuples(
            lake.catalog.table("warehouse_video"), "artist_name_slug", "workflow"
        )
        == [("a-b", "w1")] * 2
    )
    assert to_sorted_tuples(lake.catalog.table("run_outcomes"), "workflow") == [
        ("w1",),
        ("w2",),
    ]
    assert len(pq.read_table(tmp_path / "w1/processed_data/processed_video")) == 2
