"""Distinct buyers and orders from stored bitmaps."""

import datetime as dt

from salesmetrics.operators.activity import activity_by_period, daily_activity


def test_ids_are_shuffled_instead_of_bitmaps(spark):
    rows = [(dt.date(2025, 1 + i % 4, 1 + i % 28), i % 7 * 40_000 or None, i * 10_000) for i in range(200)]
    lines = spark.createDataFrame(rows, "order_date date, customer_id long, invoice_id long").repartition(5)
    activity = daily_activity(lines)
    plan = activity._jdf.queryExecution().executedPlan().toString()
    assert "bitmap_construct_agg" in plan.split("Exchange")[0]
    assert "bitmap_construct_agg" not in plan.split("Exchange", 1)[1]
    found = {r.first_day: (r.buyers, r.orders) for r in activity_by_period(activity, ["month"]).collect()}
    for month in range(1, 5):
        own = [r for r in rows if r[0].month == month]
        assert found[dt.date(2025, month, 1)] == (len({r[1] for r in own} - {None}), len({r[2] for r in own}))
