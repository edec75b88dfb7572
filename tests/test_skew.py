"""Results stay exact when one group of copies and one customer hold about a third of all rows."""

import datetime as dt
from decimal import Decimal as D

import duckdb
import pytest

from salesmetrics.operators import changes
from salesmetrics.operators import customers as cust
from salesmetrics.operators import revenue as rev
from salesmetrics.operators.lines import current_lines
from salesmetrics.schema import INVOICE_LINES
from tests.helpers import assert_same

T0 = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    # Made-up lines: 3,000 ordinary lines, 1,500 copies of one line and
    # 1,500 lines of one heavy customer, plus a correction of the copied line.
    rows = []
    for i in range(3000):
        rows.append((100000 + i // 3, i % 3, 1000 + i % 97, 50 + i % 11, 1 + i % 4, D("2.50"),
                     dt.date(2025, 1, 1) + dt.timedelta(days=i % 300), D("2.50") * (1 + i % 4),
                     T0 + dt.timedelta(minutes=i), f"b{i // 50}"))
    copy = (999999, 1, 7, 50, 2, D("9.00"), dt.date(2025, 3, 1), D("18.00"), T0, "hot")
    rows += [copy] * 1500
    rows.append((999999, 1, 7, 50, 3, D("9.00"), dt.date(2025, 3, 1), D("27.00"),
                 T0 + dt.timedelta(days=1), "fix"))
    for i in range(1500):
        rows.append((500000 + i, 1, 42, 60 + i % 5, 1, D("4.00"), dt.date(2025, 1, 1) + dt.timedelta(days=i % 200),
                     D("4.00"), T0 + dt.timedelta(hours=i), f"h{i // 100}"))
    lines = spark.createDataFrame(rows, INVOICE_LINES).repartition(16)
    path = str(tmp_path_factory.mktemp("skew") / "invoice_lines.parquet")
    lines.write.parquet(path)
    return spark.read.parquet(path), path


def test_current_lines_exact_under_hot_copies(skewed):
    lines, path = skewed
    cur = current_lines(lines)
    want = duckdb.sql(f"""SELECT * FROM '{path}/*.parquet'
        QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1""").fetchall()
    assert_same(cur, want)
    hot = cur.where("invoice_id = 999999").collect()
    assert len(hot) == 1 and hot[0].quantity == 3


def test_reports_exact_under_hot_customer(skewed, spark):
    lines, path = skewed
    cur = current_lines(lines)
    stats = {r.customer_id: (r.frequency, r.monetary) for r in cust.rfm_metrics(cur).collect()}
    want = dict(duckdb.sql(f"""WITH c AS (SELECT * FROM '{path}/*.parquet'
        QUALIFY row_number() OVER (PARTITION BY invoice_id, line_no ORDER BY ingested_at DESC) = 1)
        SELECT customer_id, (count(DISTINCT invoice_id), sum(revenue)) FROM c GROUP BY 1""").fetchall())
    assert {k: (v[0], v[1]) for k, v in stats.items()} == {k: (v[0], v[1]) for k, v in want.items()}
    assert stats[42][0] == 1500
    k = rev.kpi_summary(cur).first()
    assert k.total_orders == duckdb.sql(f"SELECT count(DISTINCT invoice_id) FROM '{path}/*.parquet'").fetchall()[0][0]


def test_history_of_a_busy_customer(spark):
    # Made-up change feed: one customer with most of the events.
    events = [(i, 7, "update", f"name {i}", "Spain", T0 + dt.timedelta(minutes=i)) for i in range(1, 600)]
    events += [(1000 + i, 100 + i, "insert", "x", None, T0) for i in range(50)]
    updates = spark.createDataFrame(events, "change_id long, customer_id long, op string, customer_name string, "
                                            "country string, changed_at timestamp")
    customers = spark.createDataFrame([(7, "first", "Italy", dt.date(2024, 1, 1))],
                                      "customer_id long, customer_name string, country string, signup_date date")
    hist = changes.customer_history(customers, updates, rows_per_partition=200)
    busy = sorted((r.version, r.customer_name, r.valid_to) for r in hist.where("customer_id = 7").collect())
    assert busy[0] == (1, "first", T0 + dt.timedelta(minutes=1))
    assert [b[0] for b in busy] == list(range(1, 601)) and busy[-1][2] is None
