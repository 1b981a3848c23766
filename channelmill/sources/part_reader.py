"""Executor-side file listing and reading for paths given in rows. Errors are reported in the `fault` column."""

from __future__ import annotations

import codecs
import io
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyarrow import fs

from channelmill import layout

_FILE_FIELDS = dict.fromkeys(["channel", "workflow", "kind", "path"], pa.string())
_SPLIT_METADATA_FIELDS = {
    "part": pa.int64(),
    "start": pa.int64(),
    "ingested_at": pa.timestamp("us", "UTC"),
    "fault": pa.string(),
}
SPLIT_SCHEMA = pa.schema(
    {**_FILE_FIELDS, **_SPLIT_METADATA_FIELDS, "name": pa.string(), "size": pa.int64()}
)
SPLIT_LINES_SCHEMA = pa.schema(
    {**_FILE_FIELDS, **_SPLIT_METADATA_FIELDS, "lines": pa.list_(pa.binary())}
)
RUN_FOLDER_SCHEMA = pa.schema({"channel": pa.string(), "workflow": pa.string()})

# Suffix of the `fault` message for a missing file.
MISSING_FILE_MESSAGE = "it does not exist"

# Batch small files up to roughly this size, since building and sending a batch costs more than reading one file.
_BATCH_BYTES = 1024**2
_BATCH_SPLITS = 1_000


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def list_splits(
    store: layout.Store, size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Divide each input file, or the non-hidden files of an input directory, into splits of `size` bytes."""
    splits = []
    for row in _rows(batches):
        try:
            filesystem, path = store.locate(row["path"])
            path_info = filesystem.get_file_info(path)
            children = (
                filesystem.get_file_info(fs.FileSelector(path))
                if path_info.type == fs.FileType.Directory
                else []
            )
            parts = (
                [path_info]
                if path_info.is_file
                else [info for info in children if info.base_name[0] not in "._"]
            )
            if not parts:
                raise FileNotFoundError(MISSING_FILE_MESSAGE)
            for part_index, info in enumerate(
                sorted(parts, key=lambda info: (len(info.path), info.path))
            ):
                metadata = {
                    "name": info.path,
                    "part": part_index,
                    "ingested_at": info.mtime,
                    "size": size,
                }
                splits += (
                    {**row, **metadata, "start": start}
                    for start in range(0, info.size or 1, size)
                )
        except (OSError, pa.ArrowInvalid) as error:
            splits.append({**row, "fault": f"cannot read {row['path']}: {error}"})
    yield pa.RecordBatch.from_pylist(splits, SPLIT_SCHEMA)


def read_splits(
    store: layout.Store, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Populate each split with the lines that start within its byte range."""
    buffer, buffered_bytes = [], 0
    for split in _rows(batches):
        try:
            split["lines"] = None if split["fault"] else _read_split_lines(store, split)
        except OSError as error:
            split["fault"] = f"cannot read {split['path']}: {error}"
        buffer.append(split)
        lines = split.get("lines") or []
        buffered_bytes += len(lines) + sum(map(len, lines))
        if buffered_bytes >= _BATCH_BYTES or len(buffer) == _BATCH_SPLITS:
            yield pa.RecordBatch.from_pylist(buffer, SPLIT_LINES_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, SPLIT_LINES_SCHEMA)


def _read_split_lines(store: layout.Store, split: dict) -> list[bytes]:
    filesystem, _ = store.locate(split["path"])
    with filesystem.open_input_file(split["name"]) as file:
        reader = io.BufferedReader(file)
        if split["start"]:
            reader.seek(split["start"] - 1)
            reader.readline()
        data = reader.read(
            max(min(split["start"] + split["size"], file.size()) - reader.tell(), 0)
        )
        if data and not data.endswith(b"\n"):
            data += reader.readline()
    lines = (data if split["start"] else data.removeprefix(codecs.BOM_UTF8)).split(
        b"\n"
    )
    return lines if lines[-1] else lines[:-1]


def absent_folders(
    store: layout.Store, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the runs that have no directory in the store."""
    locations = ((run, *store.run_folder(**run)) for run in _rows(batches))
    missing = [
        run
        for run, filesystem, path in locations
        if filesystem.get_file_info(path).type == fs.FileType.NotFound
    ]
    yield pa.RecordBatch.from_pylist(missing, RUN_FOLDER_SCHEMA)
