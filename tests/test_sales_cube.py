"""The stored sales table equals one computed afresh, whatever way batches and countries arrive."""

from pyspark.sql import functions as F

from salesmetrics import jobs
from salesmetrics.operators import changes, cube
from salesmetrics.operators.lines import current_lines
from salesmetrics.sources.stored import stored_table
from tests.conftest import data_dir


def afresh(lines, customers):
    return sorted(cube.country_sales(current_lines(lines), customers.select("customer_id", "country"))
                  .select(*cube.CUBE_KEY, *cube.MEASURES).collect(), key=str)


def refreshed(*args):
    return sorted(cube.refresh_sales_cube(*args).select(*cube.CUBE_KEY, *cube.MEASURES).collect(), key=str)


def test_batches_in_any_order_reach_the_same_table(spark, tmp_path):
    path, table = data_dir("sf0.001"), str(tmp_path / "cube")
    lines, customers = (spark.read.parquet(f"{path}/{t}.parquet") for t in ("invoice_lines", "customers"))
    turn = F.crc32(F.col("batch_id").cast("binary")) % 3
    assert refreshed(spark, lines.where(turn == 2), customers, table) == afresh(lines.where(turn == 2), customers)
    assert refreshed(spark, lines.where(turn > 0), customers, table) == afresh(lines.where(turn > 0), customers)
    assert refreshed(spark, lines, customers, table) == afresh(lines, customers)
    contents = spark.read.parquet(f"{table}/_contents").count()
    assert refreshed(spark, lines, customers, table) == afresh(lines, customers)
    assert spark.read.parquet(f"{table}/_contents").count() == contents


def test_a_customer_who_moves_takes_their_sales_along(spark, tmp_path):
    path, table = data_dir("sf0.001"), str(tmp_path / "cube")
    lines, customers = (spark.read.parquet(f"{path}/{t}.parquet") for t in ("invoice_lines", "customers"))
    cube.refresh_sales_cube(spark, lines, customers, table)
    moved = customers.withColumn("country", F.when(F.col("customer_id") % 5 == 0, "Peru").otherwise(F.col("country")))
    assert refreshed(spark, lines, moved, table) == afresh(lines, moved)


def test_withdrawn_files_leave_no_trace(spark, tmp_path):
    """Sales and cube are as if the files had never come, also after the next refresh."""
    path, sales, stored = data_dir("sf0.01"), str(tmp_path / "sales"), str(tmp_path / "cube")
    lines = spark.read.parquet(f"{path}/invoice_lines.parquet")
    customers = spark.read.parquet(f"{path}/customers.parquet")
    kept = lines.join(changes.faulty_batches(lines, "2025-11-01", "2025-12-01"), "batch_id", "left_anti")
    want = afresh(kept, customers)
    for _ in range(2):
        assert jobs.withdraw_delivery_files(spark, path, table_dir=sales, cube_dir=stored).count() > 100
        assert refreshed(spark, lines, customers, stored) == want
    assert len(list((tmp_path / "cube").glob("content-*"))) == 2
    assert stored_table(spark, sales).count() == current_lines(kept).count()
