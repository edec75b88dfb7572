"""Matching returns against a step-by-step version that keeps what every customer still has."""

import datetime as dt
import random
from collections import defaultdict

from salesmetrics.operators.returns import match_returns_to_purchases


def one_by_one(rows):
    kept, found = defaultdict(list), []
    for invoice, line_no, customer, product, quantity, day in sorted(rows, key=lambda r: (r[5], r[4] < 0, r[0], r[1])):
        if quantity > 0:
            kept[customer, product].append([invoice, line_no, day, quantity])
        wanted = -quantity
        for purchase in kept[customer, product] if customer is not None else []:
            taken = min(max(wanted, 0), purchase[3])
            if taken:
                found.append((invoice, line_no, *purchase[:2], taken, (day - purchase[2]).days))
                purchase[3] -= taken
                wanted -= taken
        if wanted > 0:
            found.append((invoice, line_no, None, None, wanted, None))
    return found


def test_returns_equal_a_step_by_step_match(spark):
    # Made-up lines: one customer buys and returns most; some lines have no customer or no units.
    rng = random.Random(6)
    rows = [(rng.randint(1, 400), n, rng.choice([7, 7, 7, 8, 9, None]), rng.randint(1, 3), rng.choice([3, 2, 1, 0, -1, -2, -4]),
             dt.date(2025, 1, 1) + dt.timedelta(days=rng.randint(0, 40))) for n in range(900)]
    lines = spark.createDataFrame(rows, "invoice_id long, line_no int, customer_id long, product_id long, quantity int, order_date date")
    found = [tuple(r) for r in match_returns_to_purchases(lines.repartition(5)).collect()]
    assert sorted(found, key=str) == sorted(one_by_one(rows), key=str)
