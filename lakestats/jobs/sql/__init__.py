"""DuckDB SQL stating the result of a job, one file per job.

Each ``<job name>.sql`` reads the input tables as views named after them and
returns what the job of the same name returns; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every job that has one."""
    folder = resources.files(__name__)
    return {entry.name[:-4]: entry.read_text(encoding="utf-8")
            for entry in folder.iterdir() if entry.name.endswith(".sql")}
