"""Where a run's landed files lie: `channel=<id>/workflow=<id>/raw_data/data_<kind>.json`.

The library writes each of them as a folder of numbered parts, at every size, so that this one path always names
all of its lines. A plain file in that place is read just as well.
"""

from __future__ import annotations

import re

from pyarrow import fs

# Subdirectories of a run's directory.
RAW_AREA = "raw_data"
REPORT_AREA = "dq_reports"
PROCESSED_AREA = "processed_data"

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Matches the path suffix of a landing file or one of its part files, and captures the kind.
RAW_FILE_PATTERN = rf"/{RAW_AREA}/data_([^./]*)\.json(?:/[^/]*)?$"
# Matches the prefix of a part file name and captures the part number.
PART_FILE_PATTERN = r"^part-(\d{1,18})"

# Characters with special meaning in paths or globs. Spark unescapes them when reading partition values.
_SPECIAL_CHARS_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\\[\]^{}]""")
_MANIFEST_KEY_PATTERN = re.compile(
    rf"(?s)channel=(.*?)/workflow=(.*)/((?:{RAW_AREA}|{REPORT_AREA}|{PROCESSED_AREA})/.*)"
)


def escape_partition_value(value: str) -> str:
    return _SPECIAL_CHARS_PATTERN.sub(lambda match: f"%{ord(match.group()):02X}", value)


def partition_dir_name(column: str, value: str) -> str:
    """Build a Hive-style partition directory name. An empty value uses `NULL_PARTITION`, which Spark reads as null."""
    return f"{column}={escape_partition_value(value) or NULL_PARTITION}"


def run_folder(channel: str, workflow: str) -> str:
    return f"{partition_dir_name('channel', channel)}/{partition_dir_name('workflow', workflow)}"


def raw_file_path(kind: str) -> str:
    """Return the raw file path for `kind`, relative to the run's directory."""
    return f"{RAW_AREA}/data_{kind}.json"


class Store:
    """Resolves paths from manifests and events to a file system and path, for use inside Spark tasks.

    `s3://<bucket>/<key>` and `<bucket>/<key>` resolve under `root` instead of the bucket when `root` is set.
    Other URIs and absolute paths are used as is.
    """

    def __init__(self, root: str | None):
        self.root = root and re.sub(r"\As3[an]:", "s3:", root)
        self._opened: dict[str, tuple[fs.FileSystem, str]] = {}

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        scheme, host, key = re.fullmatch(
            r"(?s)(?:(\w+):(?://|(?=/)))?([^/]*)/?(.*?)/*", path
        ).groups()
        if not host or scheme not in (None, "s3", "s3a"):
            return self._below(f"{scheme or 'file'}://{host}/", key)
        # Channel and workflow ids are unescaped in manifests but escaped in directory names.
        if key_match := _MANIFEST_KEY_PATTERN.fullmatch(key):
            key = f"{run_folder(key_match[1], key_match[2])}/{key_match[3]}"
        if not key or ".." in key.split("/"):
            raise FileNotFoundError("it names nothing inside a bucket")
        return self._below(self.root or f"s3://{host}", key)

    def run_folder(self, channel: str, workflow: str) -> tuple[fs.FileSystem, str]:
        return self._below(self.root, run_folder(channel, workflow))

    def _below(self, uri: str, key: str) -> tuple[fs.FileSystem, str]:
        if uri not in self._opened:
            self._opened[uri] = fs.FileSystem.from_uri(uri)
        filesystem, base_path = self._opened[uri]
        return filesystem, f"{base_path.rstrip('/')}/{key}"
