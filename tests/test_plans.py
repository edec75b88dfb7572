"""Physical plans: pruned scans, pushed filters, no Python in the hot path, no single-task windows."""

import pytest

from salesmetrics import jobs
from salesmetrics.operators import customers as cust
from salesmetrics.operators.lines import current_lines
from salesmetrics.operators.quality import key_violations
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def path():
    return data_dir("sf0.001")


def test_scan_reads_only_needed_columns(spark, path):
    text = plan(jobs.top_products(spark, path))
    line_scan = [l for l in text.split("\n") if "invoice_lines.parquet" in l][0]
    for unused in ("batch_id", "unit_price", "order_date", "customer_id"):
        assert unused not in line_scan.split("ReadSchema")[1]


def test_category_filter_reaches_the_scan(spark, path):
    text = plan(jobs.top_products_in_category(spark, path))
    scan = [l for l in text.split("\n") if "products.parquet" in l][0]
    assert "EqualTo(category,Children's Books)" in scan


@pytest.mark.parametrize("name", ["top_products", "monthly_revenue", "revenue_by_country", "kpi_summary",
                                  "customer_summary", "revenue_rollup", "data_quality_report",
                                  "quarantine_upload_rows", "cohort_retention", "top_products_per_category"])
def test_no_python_in_core_jobs(spark, path, name):
    text = plan(getattr(jobs, name)(spark, path))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_current_lines_shuffle_once(spark, path):
    text = plan(current_lines(spark.read.parquet(f"{path}/invoice_lines.parquet")).select("invoice_id", "revenue"))
    assert text.count("Exchange hashpartitioning") == 1 and "Sort" not in text


def test_scores_need_no_sort(spark, path):
    lines = current_lines(spark.read.parquet(f"{path}/invoice_lines.parquet"))
    df = cust.rfm_scores(lines)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in text and "Sort" not in text and "rangepartitioning" not in text


def test_country_report_aggregates_before_the_customer_join(spark, path):
    text = plan(jobs.revenue_by_country(spark, path))
    lines = text.split("\n")
    join = next(i for i, l in enumerate(lines) if "Join" in l)
    # Below the join, the fact side is already summed per customer.
    assert any("HashAggregate(keys=[customer_id" in l for l in lines[join:])


def test_stored_keys_are_reduced_before_their_shuffle(spark, tmp_path_factory):
    tmp_path = tmp_path_factory.mktemp("k")  # plans cut long paths short
    spark.range(200_000).selectExpr("id AS k", "id % 7 AS v").write.parquet(str(tmp_path / "stored"))
    spark.range(199_990, 200_010).selectExpr("id AS k").write.parquet(str(tmp_path / "batch"))
    stored, batch = (spark.read.parquet(str(tmp_path / name)) for name in ("stored", "batch"))
    found = key_violations(batch, ["k"], stored)
    assert [r.k for r in found.orderBy("k").collect()] == list(range(199_990, 200_000))
    text = found._jdf.queryExecution().executedPlan().toString()
    lines = text.split("\n")
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "/stored]" in line)
    # Reading upwards from the stored table, the semi join comes before any exchange.
    above = next(line for line in reversed(lines[:scan]) if "LeftSemi" in line or "Exchange hashpartitioning" in line)
    assert "BroadcastHashJoin" in above and "LeftSemi" in above
