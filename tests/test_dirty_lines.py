"""Reports over lines with faults, against values worked out by hand.  All rows are made up for the test."""

import datetime as dt
from decimal import Decimal as D

import pytest

from salesmetrics.operators import customers as cust
from salesmetrics.operators import quality
from salesmetrics.operators import revenue as rev
from salesmetrics.operators.lines import current_lines
from salesmetrics.schema import CUSTOMERS, INVOICE_LINES, PRODUCTS

CUSTOMER_ROWS = [(1, "Ana", "France", dt.date(2024, 1, 1)), (2, "Ben", "Spain", None), (3, "Cy", None, None)]
PRODUCT_ROWS = [(1, "Lamp", "Home", D("10.00")), (2, "Radio", "Electronics", D("100.00")), (3, "Kite", "Toys", None)]


def row(invoice, line_no, customer, product, quantity, price, day, revenue, arrived):
    amount = {"price": price and D(price), "revenue": revenue and D(revenue)}
    return (invoice, line_no, customer, product, quantity, amount["price"], dt.date.fromisoformat(day),
            amount["revenue"], dt.datetime.fromisoformat(arrived), "b1")


FIRST = row(1, 1, 1, 1, 2, "10.00", "2025-01-10", "20.00", "2025-01-11T08:00")
LINES = [
    FIRST, FIRST,                                                                      # delivered twice
    row(1, 1, 1, 1, 3, "10.00", "2025-01-10", "30.00", "2025-01-20T08:00"),            # its late correction
    row(1, 2, 1, 2, 1, "100.00", "2025-01-10", "100.00", "2025-01-11T08:00"),
    row(2, 1, None, 1, 1, "10.00", "2025-02-01", "10.00", "2025-02-01T12:00"),         # guest
    row(3, 1, 2, 2, -1, "100.00", "2025-02-05", "-100.00", "2025-02-05T12:00"),        # return
    row(4, 1, 9, 1, 4, "10.00", "2025-02-06", "40.00", "2025-02-06T12:00"),            # unknown customer
    row(5, 1, 2, 9, 1, "5.00", "2025-02-07", "5.00", "2025-02-07T12:00"),              # unknown product
    row(6, 1, 3, 1, 2, None, "2025-03-01", None, "2025-03-01T12:00"),                  # no amounts
    row(7, 1, 3, 1, 1, "10.00", "2025-03-02", "9.00", "2025-03-02T12:00"),             # revenue isn't quantity x price
]


@pytest.fixture(scope="module")
def tables(spark):
    return (spark.createDataFrame(LINES, INVOICE_LINES), spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS),
            spark.createDataFrame(PRODUCT_ROWS, PRODUCTS))


def values(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_quality_report_counts_every_fault_once(tables):
    assert dict(quality.data_quality_report(*tables).collect()) == {
        "rows": 10, "repeated_rows": 1, "corrected_lines": 1, "null_customer": 1, "unknown_customer": 1,
        "unknown_product": 1, "null_unit_price": 1, "null_revenue": 1, "revenue_mismatch": 1, "returns": 1,
        "late_lines": 1}


def test_quality_report_of_no_lines_is_all_zero(tables):
    lines, customers, products = tables
    report = dict(quality.data_quality_report(lines.limit(0), customers, products).collect())
    assert len(report) == 11 and set(report.values()) == {0}


def test_key_faults(tables):
    lines, customers, products = tables
    assert values(quality.primary_key_violations(lines), "invoice_id", "line_no", "occurrences", "versions") == {
        (1, 1, 3, 2)}
    assert values(quality.foreign_key_violations(current_lines(lines), customers, products), "invoice_id",
                  "missing_customer", "missing_product") == {(4, True, False), (5, False, True)}


def test_revenue_reports(tables):
    lines, customers, products = tables
    lines = current_lines(lines)
    # 94.00 over the seven lines with revenue.
    assert values(rev.kpi_summary(lines), "total_revenue", "total_customers", "total_orders", "avg_order_value") == {
        (D("94.00"), 4, 7, D("13.43"))}
    assert values(rev.monthly_revenue(lines), "order_month", "num_orders", "monthly_revenue") == {
        ("2025-01", 1, D("130.00")), ("2025-02", 4, D("-45.00")), ("2025-03", 2, D("9.00"))}
    assert values(rev.top_products(lines, products, 10), "product_id", "units_sold", "total_revenue") == {
        (1, 11, D("89.00")), (2, 0, D("0.00"))}
    assert values(rev.revenue_by_category(lines, products), "category", "num_orders", "total_revenue",
                  "avg_order_value") == {("Home", 5, D("89.00"), D("22.25")), ("Electronics", 2, D("0.00"), D("0.00"))}
    assert values(rev.revenue_by_country(lines, customers), "country", "num_customers", "total_revenue") == {
        ("France", 1, D("130.00")), ("Spain", 1, D("-95.00")), (None, 1, D("9.00"))}
    assert values(rev.returns_by_category(lines, products), "category", "return_lines", "returned_units",
                  "returned_value", "sold_units", "return_rate") == {
        ("Home", 0, 0, D("0.00"), 11, 0.0), ("Electronics", 1, 1, D("100.00"), 1, 1.0)}


def test_customer_reports(tables):
    lines, customers, _ = tables
    lines = current_lines(lines)
    assert values(cust.rfm_metrics(lines), "customer_id", "recency_days", "frequency", "monetary") == {
        (1, 52, 1, D("130.00")), (2, 24, 2, D("-95.00")), (3, 1, 2, D("9.00")), (9, 25, 1, D("40.00"))}
    assert values(cust.customer_summary(lines, customers), "customer_id", "orders", "lifetime_value",
                  "returned_units") == {(1, 1, D("130.00"), 0), (2, 2, D("-95.00"), 1), (3, 2, D("9.00"), 0)}
    assert values(cust.new_vs_returning_by_month(lines), "order_month", "new_customers", "returning_customers") == {
        ("2025-01", 1, 0), ("2025-02", 2, 0), ("2025-03", 1, 0)}
