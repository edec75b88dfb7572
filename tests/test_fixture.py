"""Reports on the hand-checkable data set, including row order."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from salesmetrics.operators import customers as cust
from salesmetrics.operators import revenue as rev
from salesmetrics.operators import tiling
from salesmetrics.plans import report
from tests.fixture_tables import frames


@pytest.fixture(scope="module")
def tables(spark):
    return frames(spark)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_top_products(tables):
    customers, products, lines = tables
    got = rows(rev.top_products(lines, products, 10), "product_name", "category", "units_sold", "total_revenue")
    assert got == [("Radio", "Electronics", 3, D("300.00")), ("Lamp", "Home & Kitchen", 8, D("80.00")),
                   ("Lamp", "Home & Kitchen", 4, D("80.00")), ("Atlas", "Children's Books", 10, D("52.50"))]


def test_monthly_category_country(tables):
    customers, products, lines = tables
    assert sorted(rows(rev.monthly_revenue(lines), "order_month", "num_orders", "monthly_revenue")) == [
        ("2024-01", 3, D("320.00")), ("2024-02", 2, D("45.25")), ("2024-12", 2, D("20.00")),
        ("2025-01", 3, D("81.50")), ("2025-10", 2, D("15.75")), ("2025-12", 2, D("30.00"))]
    got = rev.revenue_by_category(lines, products).orderBy(F.desc("total_revenue"))
    assert rows(got, "category", "num_orders", "total_revenue", "avg_order_value") == [
        ("Electronics", 2, D("300.00"), D("150.00")), ("Home & Kitchen", 8, D("160.00"), D("20.00")),
        ("Children's Books", 4, D("52.50"), D("13.13"))]
    got = rev.revenue_by_country(lines, customers).orderBy(F.desc("total_revenue"))
    assert rows(got, "country", "num_customers", "total_revenue") == [
        ("France", 2, D("266.75")), ("Germany", 2, D("205.75")), ("India", 2, D("40.00"))]


@pytest.mark.parametrize("bins", [tiling.BINS, 2])
def test_rfm_segments_however_values_are_binned(tables, monkeypatch, bins):
    monkeypatch.setattr(tiling, "BINS", bins)
    _, _, lines = tables
    seg = cust.rfm_segments(lines)
    got = sorted(rows(seg, "customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score",
                      "m_score", "rfm_total", "customer_segment"), key=lambda r: (-r[7], r[0]))
    assert got == [
        (1, 1, 4, D("261.50"), 3, 4, 4, 11, "Champion"),
        (2, 92, 3, D("135.25"), 2, 2, 3, 7, "Loyal"),
        (3, 91, 3, D("70.50"), 2, 3, 2, 7, "Loyal"),
        (6, 1, 1, D("10.00"), 4, 1, 1, 6, "At Risk"),
        (4, 366, 2, D("30.00"), 1, 2, 2, 5, "At Risk"),
        (5, 672, 1, D("5.25"), 1, 1, 1, 3, "Churn Risk")]
    dist = dict((s, (c, p)) for s, c, p in rows(cust.segment_distribution(seg), "segment", "count", "pct"))
    assert dist == {"Champion": (1, 16.7), "Loyal": (2, 33.3), "At Risk": (2, 33.3), "Churn Risk": (1, 16.7)}


def test_churn_top_customers_kpis(tables):
    customers, products, lines = tables
    assert rows(cust.churn_risk_customers(lines, customers), "customer_id", "customer_name", "last_order_date",
                "total_orders", "lifetime_value", "days_since_last_order") == [
        (2, "Ben Okoro", dt.date(2025, 10, 1), 3, D("135.25"), 91)]
    assert rows(cust.top_customers(lines, customers), "customer_id", "total_orders", "lifetime_value") == [
        (1, 4, D("261.50")), (2, 3, D("135.25")), (3, 3, D("70.50")), (4, 2, D("30.00")),
        (6, 1, D("10.00")), (5, 1, D("5.25"))]
    assert rows(rev.kpi_summary(lines), "total_revenue", "total_customers", "total_orders",
                "avg_order_value") == [(D("512.50"), 6, 14, D("36.61"))]
    assert sorted(r[0] for r in rev.product_categories(products).collect()) == [
        "Children's Books", "Electronics", "Home & Kitchen", "Toys"]
    per_cat = rows(rev.top_products_per_category(lines, products).orderBy("category", "rank"),
                   "category", "rank", "product_name", "total_revenue")
    assert per_cat == [("Children's Books", 1, "Atlas", D("52.50")), ("Electronics", 1, "Radio", D("300.00")),
                       ("Home & Kitchen", 1, "Lamp", D("80.00")), ("Home & Kitchen", 2, "Lamp", D("80.00"))]


def test_empty_fact_table(tables, spark):
    customers, products, lines = tables
    empty = lines.limit(0)
    assert rows(rev.kpi_summary(empty), "total_revenue", "total_customers", "total_orders",
                "avg_order_value") == [(None, 0, 0, None)]
    assert rev.monthly_revenue(empty).count() == 0


def test_dashboard_payload_shape(tables):
    customers, products, lines = tables
    p = report.dashboard_payload(lines, products, customers).first()
    assert p.top_products["Toys"] == []
    assert [r.label for r in p.top_products["all"]] == ["Radio", "Lamp", "Lamp", "Atlas"]
    assert [r.segment for r in p.rfm_segments] == ["Champion", "Loyal", "At Risk", "Churn Risk"]
    assert p.kpis.total_orders == 14


def test_category_named_all_fails(tables, spark):
    customers, products, lines = tables
    bad = products.withColumn("category", F.when(F.col("product_id") == 5, "all").otherwise(F.col("category")))
    with pytest.raises(Exception):
        report.dashboard_payload(lines, bad, customers).collect()
