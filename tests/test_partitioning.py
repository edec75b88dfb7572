"""Results do not depend on how the input is partitioned."""

import pytest
from pyspark.sql import functions as F

from salesmetrics.operators import baskets
from salesmetrics.operators import customers as cust
from salesmetrics.operators import revenue as rev
from salesmetrics.operators.lines import current_lines
from salesmetrics.session import INITIAL_PARTITIONS, TASK_SIZES, fit_shuffles, store_once
from tests.conftest import data_dir


@pytest.mark.parametrize("partitions", [1, 13])
def test_reports_survive_repartitioning(spark, partitions):
    path = data_dir("sf0.001")
    lines = spark.read.parquet(f"{path}/invoice_lines.parquet")
    customers = spark.read.parquet(f"{path}/customers.parquet")
    shuffled = lines.repartition(partitions, "batch_id")
    for build in (lambda l: cust.rfm_segments(current_lines(l)),
                  lambda l: cust.churn_risk_customers(current_lines(l), customers),
                  lambda l: rev.kpi_summary(current_lines(l)),
                  lambda l: baskets.copurchase_components(current_lines(l))):
        assert sorted(build(shuffled).collect()) == sorted(build(lines).collect())


def test_larger_tables_get_more_shuffle_partitions(spark, tmp_path):
    path = str(tmp_path / "lines.parquet")
    spark.range(100_000).write.parquet(path)
    # Partitions this small would be joined again otherwise.
    sizes = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1b"}
    before = {name: spark.conf.get(name, None) for name in [*sizes, *TASK_SIZES, INITIAL_PARTITIONS]}

    def largest_task():
        groups = spark.read.parquet(path).groupBy("id").count()
        return groups.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]

    try:
        for name, value in sizes.items():
            spark.conf.set(name, value)
        fit_shuffles(spark, path)
        assert largest_task() > 10_000
        fit_shuffles(spark, path, bytes_per_partition=8_000)
        assert largest_task() < 5_000
        fit_shuffles(spark, path)
        assert largest_task() < 5_000
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_few_stored_rows_are_broadcast(spark, tmp_path):
    spark.range(1000).write.parquet(str(tmp_path / "many"))
    many = spark.read.parquet(str(tmp_path / "many"))
    kept = many.join(store_once(many.where("id < 5")), "id", "left_anti")
    assert "BroadcastHashJoin" in kept._jdf.queryExecution().executedPlan().toString()
    assert kept.count() == 995
