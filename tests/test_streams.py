"""Streaming jobs over small made-up deliveries: results, restarts and late rows."""

import datetime as dt
from decimal import Decimal as D

import pytest

from salesmetrics.schema import INVOICE_LINES
from salesmetrics.session import STATE_STORE
from salesmetrics.sources.stored import stored_table
from salesmetrics.streaming import streams

T0 = dt.datetime(2025, 1, 10, 8, 0, 0)


def line(invoice, line_no, qty, revenue, order_day, minutes, batch="b1", customer=7):
    return (invoice, line_no, customer, 40, qty, D("10.00"), dt.date(2025, 1, order_day),
            None if revenue is None else D(revenue), T0 + dt.timedelta(minutes=minutes), batch)


def deliver(spark, folder, rows):
    spark.createDataFrame(rows, INVOICE_LINES).coalesce(1).write.mode("append").parquet(folder)


def on(day, row):
    return (*row[:6], dt.date.fromisoformat(day), *row[7:])


def test_months_behind_the_watermark_are_final(spark, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")

    def figures():
        return {r.order_month: (r.num_orders, r.monthly_revenue, r.dropped_rows)
                for r in streams.stream_monthly_revenue_watermark(spark, src, work).collect()}

    deliver(spark, src, [on("2025-01-20", line(1, 1, 1, "10.00", 1, 0))])
    deliver(spark, src, [on("2025-02-20", line(2, 1, 1, "5.00", 1, 10))])
    assert figures() == {"2025-01": (1, D("10.00"), 0), "2025-02": (1, D("5.00"), 0)}
    assert [r.order_month for r in stored_table(spark, f"{work}/final_months").collect()] == ["2025-01"]
    deliver(spark, src, [on("2025-01-21", line(3, 1, 1, "7.00", 1, 20)), on("2025-02-21", line(4, 1, 1, "1.00", 1, 21))])
    assert figures() == figures() == {"2025-01": (1, D("10.00"), 1), "2025-02": (2, D("6.00"), 0)}


@pytest.mark.parametrize("runs_after", [(3,), (1, 3), (1, 2, 3)])
def test_lines_that_leave_a_final_month(spark, tmp_path, runs_after):
    """A correction moves a line to another month; stops in between change nothing."""
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    deliveries = [
        [on("2025-01-10", line(1, 1, 1, "10.00", 1, 0)), on("2025-01-11", line(2, 1, 1, "3.00", 1, 1)),
         on("2025-02-20", line(3, 1, 1, "5.00", 1, 10))],
        [on("2025-02-21", line(2, 1, 1, "4.00", 1, 20)), on("2025-03-20", line(4, 1, 1, "1.00", 1, 30))],
        [on("2025-03-21", line(1, 1, 1, "30.00", 1, 40))]]
    for number, rows in enumerate(deliveries, 1):
        deliver(spark, src, rows)
        if number in runs_after:
            found = streams.stream_monthly_revenue_watermark(spark, src, work).collect()
    assert {r.order_month: (r.num_orders, r.monthly_revenue, r.dropped_rows) for r in found} == {
        "2025-02": (2, D("9.00"), 0), "2025-03": (2, D("31.00"), 0)}


def test_compacted_lines_still_take_corrections(spark, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")

    def revenue():
        rows = streams.streamed_lines(spark, src, work, compact_every=2).collect()
        return {(r.invoice_id, r.line_no): r.revenue for r in rows}

    deliver(spark, src, [line(1, 1, 2, "20.00", 10, 0)])
    deliver(spark, src, [line(2, 1, 1, "5.00", 10, 1)])
    assert revenue() == {(1, 1): D("20.00"), (2, 1): D("5.00")}
    assert stored_table(spark, f"{work}/compacted").count() == 2
    deliver(spark, src, [line(1, 1, 3, "30.00", 10, 60), line(2, 1, 1, "4.00", 10, 0)])
    assert revenue() == revenue() == {(1, 1): D("30.00"), (2, 1): D("5.00")}


def test_log_holds_only_the_columns_used(spark, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    deliver(spark, src, [line(1, 1, 2, "20.00", 10, 0), line(2, 1, 1, "5.00", 10, 1)])
    assert streams.stream_kpi_totals(spark, src, work).first().total_revenue == D("25.00")
    assert set(spark.read.parquet(f"{work}/log").columns) == {
        "invoice_id", "line_no", "ingested_at", "customer_id", "revenue", "epoch"}
    streams.stream_monthly_revenue_watermark(spark, src, f"{work}/months")
    assert set(spark.read.parquet(f"{work}/months/rows").columns) == {
        "invoice_id", "line_no", "ingested_at", "order_date", "revenue", "dropped", "epoch"}


def test_dedup_survives_restart(spark, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    first = [line(1, 1, 2, "20.00", 10, 0), line(1, 2, 1, "10.00", 10, 1)]
    deliver(spark, src, first)
    assert streams.stream_line_dedup(spark, src, work).count() == 2
    # A repeated file piece, a correction and a new line arrive after a restart.
    deliver(spark, src, [first[0], line(1, 1, 3, "30.00", 10, 90), line(2, 1, 1, "10.00", 11, 95)])
    out = streams.stream_line_dedup(spark, src, work)
    assert out.count() == 4
    assert streams.stream_line_dedup(spark, src, work).count() == 4


@pytest.mark.parametrize("job", [streams.stream_line_dedup, streams.stream_hourly_ingest])
def test_dedup_state_is_stored_as_changes(spark, tmp_path, job):
    """Also in a session that has no settings for the state."""
    src, work = str(tmp_path / "src"), tmp_path / "work"
    deliver(spark, src, [line(1, 1, 2, "20.00", 10, 0)])
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    try:
        for name in STATE_STORE:
            spark.conf.unset(name)
        assert job(spark, src, str(work)).count() == 1
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert list((work / "_checkpoint" / "state").rglob("*.changelog"))


def test_kpis_replace_corrections(spark, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    deliver(spark, src, [line(1, 1, 2, "20.00", 10, 0), line(1, 2, 1, None, 10, 1)])
    deliver(spark, src, [line(1, 1, 3, "30.00", 10, 60), line(1, 1, 3, "30.00", 10, 60)])
    k = streams.stream_kpi_totals(spark, src, work).first()
    assert (k.total_revenue, k.total_customers, k.total_orders, k.avg_order_value) == (D("30.00"), 1, 1, D("30.00"))
    again = streams.stream_kpi_totals(spark, src, work).first()
    assert again == k


def test_hourly_ingest_counts_distinct_rows(spark, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    deliver(spark, src, [line(1, 1, 2, "20.00", 10, 0, "b1"), line(1, 2, 1, None, 10, 5, "b2")])
    deliver(spark, src, [line(1, 1, 2, "20.00", 10, 0, "b1"), line(2, 1, 1, "10.00", 10, 70, "b3")])
    rows = sorted(streams.stream_hourly_ingest(spark, src, work).collect())
    assert [(r.window_start, r.rows, r.batches, r.revenue) for r in rows] == [
        (T0, 2, 2, D("20.00")), (T0 + dt.timedelta(hours=1), 1, 1, D("10.00"))]


def test_watermark_drops_late_rows(spark, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    deliver(spark, src, [line(1, 1, 1, "10.00", 20, 0)])
    # Order date 12 days behind the newest earlier order date: dropped.
    deliver(spark, src, [line(2, 1, 1, "5.00", 8, 10), line(3, 1, 1, "7.00", 15, 11)])
    got = {r.order_month: (r.num_orders, r.monthly_revenue, r.dropped_rows)
           for r in streams.stream_monthly_revenue_watermark(spark, src, work).collect()}
    assert got == {"2025-01": (2, D("17.00"), 1)}


def test_watermark_moves_within_a_delivery(spark, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    # The order of day 2 arrives before, with and after the first one of day 10.
    deliver(spark, src, [line(1, 1, 1, "1.00", 2, 0), line(2, 1, 1, "2.00", 10, 5), line(3, 1, 1, "4.00", 2, 5),
                         line(4, 1, 1, "8.00", 2, 6), line(5, 1, 1, "16.00", 3, 7)])
    (row,) = streams.stream_monthly_revenue_watermark(spark, src, work).collect()
    assert (row.num_orders, row.monthly_revenue, row.dropped_rows) == (4, D("23.00"), 1)


def test_unreadable_progress_fails_the_stream(spark, tmp_path):
    src, work = str(tmp_path / "src"), tmp_path / "work"
    (work / "log" / "epoch=99").mkdir(parents=True)
    (work / "log" / "epoch=99" / "part-0.parquet").write_text("not a table")
    deliver(spark, src, [line(1, 1, 1, "1.00", 2, 0)])
    with pytest.raises(Exception, match="(?i)parquet"):
        streams.stream_kpi_totals(spark, src, str(work)).collect()


def test_customer_upserts_any_order(spark, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    schema = streams.CUSTOMER_UPDATES_SCHEMA
    at = dt.datetime(2025, 3, 1, 23, 30)
    customers = spark.createDataFrame([(1, "Ana", "Spain", dt.date(2024, 1, 1)), (2, "Bo", "Italy", None)],
                                      "customer_id long, customer_name string, country string, signup_date date")
    # The newer update arrives first; the older one must not overwrite it.
    spark.createDataFrame([(11, 1, "update", "Ana B", "Japan", at + dt.timedelta(hours=2))], schema) \
        .write.mode("append").parquet(src)
    spark.createDataFrame([(10, 1, "update", "Ana A", "Kenya", at), (12, 2, "delete", None, None, at),
                           (13, 3, "insert", "Cy", None, at), (13, 3, "insert", "Cy", None, at)], schema) \
        .write.mode("append").parquet(src)
    got = sorted(streams.stream_customer_upserts(spark, src, work, customers).collect())
    assert [tuple(r) for r in got] == [(1, "Ana B", "Japan", dt.date(2024, 1, 1)),
                                       (3, "Cy", None, dt.date(2025, 3, 1))]


def test_kpis_pick_up_new_deliveries_after_a_restart(spark, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    deliver(spark, src, [line(1, 1, 2, "20.00", 10, 0), line(2, 1, 1, "5.00", 10, 1, customer=8)])
    first = streams.stream_kpi_totals(spark, src, work).first()
    assert (first.total_revenue, first.total_orders) == (D("25.00"), 2)
    # After the restart: a correction of invoice 1 and a new invoice.
    deliver(spark, src, [line(1, 1, 1, "10.00", 10, 30), line(3, 1, 4, "40.00", 11, 31, customer=9)])
    second = streams.stream_kpi_totals(spark, src, work).first()
    assert (second.total_revenue, second.total_customers, second.total_orders) == (D("55.00"), 3, 3)
