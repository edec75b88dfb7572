"""Multi-step jobs: the dashboard report, validated loading and upload ingestion.

``sql/`` holds the plain-SQL statements of the flat dashboard outputs,
used by the tests to check the Spark results on DuckDB.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The plain-SQL statement of a dashboard output, by job name."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))
