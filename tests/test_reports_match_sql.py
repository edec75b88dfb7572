"""Every report with a plain-SQL statement gives the same rows as that statement on DuckDB."""

import pytest

from salesmetrics import jobs
from salesmetrics import operators, plans
from tests.conftest import data_dir
from tests.helpers import assert_same, duck

SQL = {n: m.reference_sql for m in (operators, plans) for n in m.reference_sql_names()}
NAMES = sorted(n for n in SQL if hasattr(jobs, n))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, name, folder):
    path = data_dir(folder)
    expected = duck(path).execute(SQL[name](name)).fetchall()
    assert_same(getattr(jobs, name)(spark, path), expected)
