"""Forecasts are held against what customers did afterwards."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmetrics import jobs
from salesmetrics.operators.lines import current_lines
from tests.conftest import data_dir


def test_recommendations_are_catalog_products_not_bought_before(spark):
    path = data_dir("sf0.01")
    products, lines = (spark.read.parquet(f"{path}/{t}.parquet") for t in ("products", "invoice_lines"))
    found = jobs.product_recommendations(spark, path).select("customer_id", "product_id")
    assert not found.isEmpty()
    assert found.join(products, "product_id", "left_anti").isEmpty()
    assert found.join(current_lines(lines), ["customer_id", "product_id"], "left_semi").isEmpty()


def test_clusters_are_numbered_by_value(spark):
    path = data_dir("sf0.01")
    clusters = jobs.rfm_kmeans_clusters(spark, path)
    means = [r.value for r in clusters.groupBy("cluster").agg(F.avg("monetary").alias("value")).orderBy("cluster").collect()]
    assert len(means) == 4 and means == sorted(means)
    assert sorted(clusters.collect()) == sorted(jobs.rfm_kmeans_clusters(spark, path).collect())
