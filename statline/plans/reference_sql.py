"""Reference SQL (DuckDB dialect) stating what some jobs return, for tests.

Each ``sql/<job>.sql`` file reads the raw tables as views named after them
(``batting_raw``, ``pitching_raw``, ...) and returns exactly the rows the job returns.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every job that has reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
