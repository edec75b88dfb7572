"""DataFrame-to-DataFrame operators of the analytics engine.

Beside the operators, ``sql/`` holds, for each report with a fully
determined answer, the same report written as one plain SQL statement over
the tables ``customers``, ``products``, ``invoice_lines``,
``raw_invoice_rows`` and ``customer_updates``.  The tests run those
statements on DuckDB to check the Spark results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The plain-SQL statement of a report, by report name."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))
