"""Reference SQL for queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file holds the body of one query; the shared
``sql/incident_views.sql`` defines clean rows, entities and feature blocks as
common table expressions.  The composed text runs in DuckDB over views named
after the raw tables and is used by the test suite to check the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_PRELUDE = "incident_views"


def _read(name: str) -> str:
    return resources.files("sevora.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of queries that have reference SQL."""
    folder = resources.files("sevora.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] != _PRELUDE)


def reference_sql(name: str) -> str:
    """Complete DuckDB SQL for one query: the shared views plus its body."""
    body = _read(name).strip()
    prelude = _read(_PRELUDE).strip()
    return f"WITH\n{prelude}\n{body}"
