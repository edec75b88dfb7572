"""A small hand-checkable retail data set (made up for the tests).

It holds repeated names, a customer without orders, an unsold category,
an apostrophe, a revenue tie, ties across quartiles, a half-cent average,
a leap day, a year boundary and a buyer idle for exactly 90 days.
"""

import datetime as dt
from decimal import Decimal

D = Decimal

CUSTOMERS = [
    (1, "Ana Ruiz", "France", dt.date(2024, 1, 1)),
    (2, "Ben Okoro", "Germany", dt.date(2024, 1, 2)),
    (3, "Ana Ruiz", "Germany", dt.date(2024, 1, 3)),
    (4, "Cy Lind", "India", dt.date(2024, 1, 4)),
    (5, "Dee Park", "France", dt.date(2024, 1, 5)),
    (6, "Eli Voss", "India", dt.date(2024, 1, 6)),
    (7, "Fay Moss", "Canada", dt.date(2024, 1, 7)),
]
PRODUCTS = [
    (1, "Lamp", "Home & Kitchen", D("10.00")),
    (2, "Lamp", "Home & Kitchen", D("20.00")),
    (3, "Atlas", "Children's Books", D("5.25")),
    (4, "Radio", "Electronics", D("100.00")),
    (5, "Kite", "Toys", D("7.00")),
]
TRANSACTIONS = [
    (10001, 1, 4, 2, "100.00", "2024-01-15", "200.00"),
    (10002, 1, 1, 1, "10.00", "2024-12-31", "10.00"),
    (10003, 1, 3, 6, "5.25", "2025-01-01", "31.50"),
    (10004, 1, 2, 1, "20.00", "2025-12-31", "20.00"),
    (10005, 2, 4, 1, "100.00", "2024-01-15", "100.00"),
    (10006, 2, 1, 3, "10.00", "2025-01-01", "30.00"),
    (10007, 2, 3, 1, "5.25", "2025-10-01", "5.25"),
    (10008, 3, 2, 2, "20.00", "2024-02-29", "40.00"),
    (10009, 3, 1, 2, "10.00", "2025-01-01", "20.00"),
    (10010, 3, 3, 2, "5.25", "2025-10-02", "10.50"),
    (10011, 4, 2, 1, "20.00", "2024-01-15", "20.00"),
    (10012, 4, 1, 1, "10.00", "2024-12-31", "10.00"),
    (10013, 5, 3, 1, "5.25", "2024-02-29", "5.25"),
    (10014, 6, 1, 1, "10.00", "2025-12-31", "10.00"),
]


def frames(spark):
    customers = spark.createDataFrame(
        CUSTOMERS, "customer_id long, customer_name string, country string, signup_date date")
    products = spark.createDataFrame(
        PRODUCTS, "product_id long, product_name string, category string, unit_price decimal(10,2)")
    rows = [(i, 1, c, p, q, D(u), dt.date.fromisoformat(d), D(r), dt.datetime(2026, 1, 1), "b1")
            for i, c, p, q, u, d, r in TRANSACTIONS]
    lines = spark.createDataFrame(
        rows, "invoice_id long, line_no int, customer_id long, product_id long, quantity int, "
              "unit_price decimal(10,2), order_date date, revenue decimal(10,2), ingested_at timestamp, "
              "batch_id string")
    return customers, products, lines
