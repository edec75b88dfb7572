"""Statements over named DataFrames."""

import pytest
from pyspark.errors import AnalysisException

from salesmetrics import jobs
from salesmetrics.sources.sql import run_sql
from tests.conftest import data_dir


def test_views_of_the_session_survive_a_statement(spark):
    spark.range(3).createOrReplaceTempView("customers")
    sql = "SELECT count(*) AS n FROM customers WHERE customer_id > :least"
    counted = jobs.run_sql_adhoc(spark, data_dir("sf0.001"), sql, {"least": 0})
    assert spark.table("customers").columns == ["id"] and spark.table("customers").count() == 3
    assert counted.first().n == spark.read.parquet(f"{data_dir('sf0.001')}/customers.parquet").count()
    with pytest.raises(AnalysisException):
        run_sql(spark, "SELECT nothing FROM customers", {"customers": spark.range(1), "extra": spark.range(2)})
    assert spark.table("customers").count() == 3 and not spark.catalog.tableExists("extra")
    spark.catalog.dropTempView("customers")
