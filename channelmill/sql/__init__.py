"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

Each job's query lives in `<job>.sql` next to its code, and the tests compare their results. A `{{name}}`
placeholder expands to the subquery or expression in this package's `<name>.sql`.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path


def expand_statement(statement: str) -> str:
    """Recursively replace `{{name}}` placeholders with the shared SQL fragments."""

    def expand_placeholder(match: re.Match) -> str:
        return (
            "(\n"
            + expand_statement((files(__name__) / f"{match[1]}.sql").read_text("utf-8"))
            + ")"
        )

    return re.sub(r"\{\{(\w+)\}\}", expand_placeholder, statement)


def get_expected_sql(job: Callable) -> str | None:
    """Return a job's reference SQL, or None if it has no fixed expected result (e.g. model output)."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return expand_statement(path.read_text("utf-8")) if path.is_file() else None
