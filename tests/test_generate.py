"""Generated tables: ranges, keys, determinism, Pareto skew and weighted draws."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from salesmetrics import jobs
from salesmetrics.operators import generate as gen
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def path():
    return data_dir("sf0.01")


def test_generated_customers_and_products(spark, path):
    ids = spark.read.parquet(f"{path}/customers.parquet").select("customer_id")
    rows = jobs.generate_customers(spark, path).collect()
    assert sorted(r.customer_id for r in rows) == sorted(r.customer_id for r in ids.collect())
    for r in rows:
        assert r.customer_name and len(r.customer_name) <= 100
        assert r.country in gen.COUNTRIES
        assert dt.date(2024, 1, 1) <= r.signup_date <= dt.date(2024, 6, 29)
    assert rows == jobs.generate_customers(spark, path).collect() or \
        sorted(rows) == sorted(jobs.generate_customers(spark, path).repartition(7).collect())
    products = jobs.generate_products(spark, path).collect()
    bands = dict(zip(gen.CATEGORIES, gen.PRICE_BANDS))
    names = set()
    for p in products:
        low, high = bands[p.category]
        assert low <= p.unit_price <= high
        assert p.product_name.endswith(f" {p.category.split()[0]} {p.product_id}")
        names.add(p.product_name)
    assert len(names) == len(products)


def test_pareto_weights(spark, path):
    rows = jobs.pareto_weights(spark, path).collect()
    assert all(r.weight >= 1000 for r in rows)
    assert math.isclose(sum(r.share for r in rows), 1.0, rel_tol=1e-9)
    # About x^-1.5 of customers exceed 1000 x: for x = 4 that is 1/8.
    over = sum(r.weight > 4000 for r in rows) / len(rows)
    assert 0.08 < over < 0.18


def test_weighted_sample_counts_follow_shares(spark, path):
    n = 15000
    weights = {r.customer_id: r.share for r in jobs.pareto_weights(spark, path).collect()}
    draws = jobs.weighted_sample(spark, path, n=n).collect()
    assert sorted(r.draw_id for r in draws) == list(range(1, n + 1))
    counts = {}
    for r in draws:
        counts[r.customer_id] = counts.get(r.customer_id, 0) + 1
    assert set(counts) <= set(weights)
    for cid, share in weights.items():
        expected = n * share
        assert abs(counts.get(cid, 0) - expected) <= 5 * math.sqrt(expected * (1 - share)) + 1


def test_weighted_sample_bucketed_path_agrees(spark):
    # Small made-up weights: the bucketed running total must equal the single-task one.
    w = spark.createDataFrame([(i, 1000 + (i * 37) % 5000) for i in range(1, 501)], "customer_id long, weight long")
    from salesmetrics.operators import tiling
    one = tiling.prefix_sum(w, [("customer_id", True)], "weight", "lo").collect()
    many = tiling.prefix_sum(w, [("customer_id", True)], "weight", "lo", rows_per_partition=37).collect()
    assert sorted(one) == sorted(many)


def test_generated_transactions(spark, path):
    tx = jobs.generate_transactions(spark, path, n=3000)
    rows = tx.collect()
    assert sorted(r.invoice_id for r in rows) == list(range(10001, 13001))
    prices = {r.product_id: r.unit_price for r in
              spark.read.parquet(f"{path}/products.parquet").where("unit_price IS NOT NULL").collect()}
    customers = {r.customer_id for r in spark.read.parquet(f"{path}/customers.parquet").collect()}
    for r in rows:
        assert r.customer_id in customers and r.product_id in prices
        assert 1 <= r.quantity <= 6
        assert dt.date(2024, 1, 1) <= r.order_date <= dt.date(2025, 12, 31)
        assert r.unit_price == prices[r.product_id]
        assert r.revenue == r.quantity * r.unit_price
    again = jobs.generate_transactions(spark, path, n=3000).repartition(5).collect()
    assert sorted(rows) == sorted(again)


def test_generate_retail_tables_writes_csv(spark, path, tmp_path):
    out = str(tmp_path / "gen")
    counts = dict(jobs.generate_retail_tables(spark, path, out_dir=out, n_t=500).collect())
    n_customers = spark.read.parquet(f"{path}/customers.parquet").count()
    n_products = spark.read.parquet(f"{path}/products.parquet").count()
    assert counts == {"customers": n_customers, "products": n_products, "transactions": 500}
    back = spark.read.option("header", True).csv(f"{out}/transactions")
    assert back.count() == 500 and back.agg(F.min("invoice_id")).first()[0] == "10001"
