"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<job>.sql`` file computes the job's result independently of
Spark over views named after the tables; tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def all_sql() -> dict[str, str]:
    """Job name -> SQL text, for every job that has one."""
    folder = resources.files("cellscope.plans") / "sql"
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
