"""Reference SQL for queries whose result SQL can state exactly.

Each file computes one query's result over the landed tables, registered as
views under their table names.  The test suite runs them in an embedded
SQL engine and compares them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The reference SQL of the result called ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
