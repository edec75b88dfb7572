"""Global ranks and histogram-based tiles equal Spark's single-task window."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmetrics.operators import tiling
from salesmetrics.operators.tiling import add_tiles, global_rank


@pytest.mark.parametrize("bins", [tiling.BINS, 7])
def test_tiles_equal_builtin_ntile(spark, monkeypatch, bins):
    monkeypatch.setattr(tiling, "BINS", bins)
    # Made-up metrics with heavy ties (id mod 7), one value for a third of all rows, far values and nulls.
    df = spark.range(1, 2001).select(
        (F.col("id") * 4_000_000_007).alias("customer_id"), (F.col("id") % 7).alias("v"),
        F.when(F.col("id") % 3 == 0, 5).otherwise(F.col("id") * F.col("id") * 10 ** 9).cast("decimal(20,2)").alias("m"),
        F.date_add(F.lit(dt.date(2024, 1, 1)), F.when(F.col("id") % 50 > 0, F.col("id") % 90).cast("int")).alias("d"))
    orders = {"t": [("v", False), ("customer_id", True)], "u": [("m", True), ("customer_id", True)],
              "w": [("d", True), ("v", False), ("customer_id", False)]}
    want = df
    for name, order in orders.items():
        keys = [F.asc_nulls_first(c) if up else F.desc_nulls_first(c) for c, up in order]
        want = want.withColumn(name, F.ntile(4).over(Window.orderBy(*keys)))
    got = add_tiles(df, list(orders.items()))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_tile_sizes_differ_by_at_most_one(spark):
    for n in (0, 1, 2, 3, 5, 9, 40):
        df = spark.range(n).select(F.col("id").alias("k"), F.lit(Decimal("1.50")).alias("v"))
        tiles = add_tiles(df, [("t", [("v", True), ("k", True)])])
        sizes = [r[1] for r in tiles.groupBy("t").count().orderBy("t").collect()]
        assert sum(sizes) == n and sizes == sorted(sizes, reverse=True) and (n == 0 or max(sizes) - min(sizes) <= 1)


def test_global_rank_is_a_permutation(spark):
    df = spark.range(0, 777).select(F.col("id").alias("k"), (F.col("id") * 37 % 11).alias("v"))
    ranked, n = global_rank(df, [("v", True), ("k", True)], rows_per_partition=50)
    got = sorted((r["v"], r["k"], r["rank"]) for r in ranked.collect())
    assert n == 777 and [g[2] for g in got] == list(range(777))
