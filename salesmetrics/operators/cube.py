"""A stored sales table per day, product and country, kept current from delivery batches.

Each refresh reads the batches it has not applied yet, finds the lines they
touch and adds the difference between those lines' old and new state to the
stored totals.  A customer whose country changed since the last refresh has
their lines moved the same way, so the table always equals one computed from
all current lines.

A refresh is stored as one content of the table (``sources.stored``): the
totals, the ids of all applied batches and the customers' countries it used.
The delivered rows it added lie in a partition named after that content, and
only partitions of recorded contents are read, so all parts count together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmetrics.functions.columns import money_sum
from salesmetrics.operators.lines import VERSION_KEY, current_lines
from salesmetrics.schema import LINE_KEY
from salesmetrics.session import materialize, path_exists
from salesmetrics.sources.stored import add_rows, added_rows, new_content, newest_content, record_content

CUBE_KEY = ["order_date", "product_id", "country"]
LINE_COLUMNS = [*LINE_KEY, "ingested_at", "order_date", "product_id", "customer_id", "quantity", "revenue"]
MEASURES = ["line_count", "units", "revenue"]


def country_sales(lines: DataFrame, countries: DataFrame) -> DataFrame:
    """Line count, units and revenue of current lines per day, product and customer country.

    Lines are summed per customer before the join, so a customer holding a
    large share of all lines costs one row per day and product.
    """
    per_customer = lines.groupBy("order_date", "product_id", "customer_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("units"), money_sum("revenue").alias("revenue"))
    return _totals(per_customer.join(countries, "customer_id", "left"))


def _totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*CUBE_KEY).agg(F.sum("line_count").alias("line_count"), F.sum("units").alias("units"),
                                        money_sum("revenue").alias("revenue"))


def refresh_sales_cube(spark: SparkSession, lines: DataFrame, customers: DataFrame, table_dir: str) -> DataFrame:
    """Apply the batches of ``lines`` not applied before and return the stored table.

    Batches may come in any order and more than once; a stopped refresh
    changes nothing and is made up for by the next.
    """
    countries = customers.select("customer_id", "country")
    newest, (number, folder) = newest_content(spark, table_dir), new_content(spark, table_dir)
    if newest is None:
        add_rows(lines.select(*LINE_COLUMNS), folder, "lines")
        lines.select("batch_id").distinct().write.parquet(f"{folder}/batches")
        countries.write.parquet(f"{folder}/countries")
        country_sales(current_lines(lines.select(*LINE_COLUMNS)), countries).write.parquet(f"{folder}/totals")
        record_content(spark, table_dir, number, folder)
    elif _refresh(spark, lines, countries, table_dir, newest[1], folder):
        record_content(spark, table_dir, number, folder)
    return spark.read.parquet(f"{newest_content(spark, table_dir)[1]}/totals")


def _refresh(spark: SparkSession, lines: DataFrame, countries: DataFrame, table_dir: str, last: str,
             folder: str) -> bool:
    """Write the content that follows the ``last`` one; False if nothing changed."""
    applied, then = spark.read.parquet(f"{last}/batches"), spark.read.parquet(f"{last}/countries")
    pending = materialize(lines.select("batch_id").distinct().join(applied, "batch_id", "left_anti"))
    moved = materialize(countries.join(then.withColumnRenamed("country", "_then"), "customer_id", "full_outer")
                        .where(~F.col("country").eqNullSafe(F.col("_then"))).select("customer_id"))
    if pending.isEmpty() and moved.isEmpty():
        return False
    new_rows = materialize(lines.join(pending, "batch_id", "left_semi").select(*LINE_COLUMNS))
    history = _history(spark, table_dir)
    touched = (new_rows.select(*LINE_KEY)
               .unionByName(history.join(moved, "customer_id", "left_semi").select(*LINE_KEY)).distinct())
    earlier = materialize(current_lines(history.join(touched, LINE_KEY, "left_semi")))
    totals = _moved(spark.read.parquet(f"{last}/totals"), country_sales(earlier, then),
                    country_sales(current_lines(earlier.unionByName(new_rows)), countries))

    add_rows(new_rows, folder, "lines")
    applied.unionByName(pending).write.parquet(f"{folder}/batches")
    countries.write.parquet(f"{folder}/countries")
    totals.write.parquet(f"{folder}/totals")
    return True


def _moved(totals: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """The totals after lines that added up to ``before`` add up to ``after``."""
    removed = before.select(*CUBE_KEY, *[(-F.col(m)).alias(m) for m in MEASURES])
    return _totals(totals.unionByName(removed).unionByName(after)).where("line_count > 0")


def _history(spark: SparkSession, table_dir: str) -> DataFrame:
    """The delivered rows that count, withdrawn ones aside."""
    rows = added_rows(spark, table_dir, "lines")
    if path_exists(spark, f"{table_dir.rstrip('/')}/withdrawn"):
        rows = rows.join(added_rows(spark, table_dir, "withdrawn"), VERSION_KEY, "left_anti").select(*LINE_COLUMNS)
    return rows


def withdraw_from_cube(spark: SparkSession, versions: DataFrame, table_dir: str) -> DataFrame:
    """Take delivered line versions back out of the stored table and return it.

    ``versions`` has the keys of their rows.  Lines return to their latest version
    left, if any.  Their batches stay known, so later refreshes don't bring them
    back.  Withdrawing the same versions again changes nothing.
    """
    last, (number, folder) = newest_content(spark, table_dir)[1], new_content(spark, table_dir)
    versions = materialize(versions.select(*VERSION_KEY).distinct())
    # All versions of the lines named, so that the history is shuffled once.
    named = materialize(_history(spark, table_dir).join(versions, LINE_KEY, "left_semi"))
    gone = materialize(named.join(versions, VERSION_KEY, "left_semi").select(*VERSION_KEY).distinct())
    if not gone.isEmpty():
        countries = spark.read.parquet(f"{last}/countries")
        touched = materialize(named.join(gone, LINE_KEY, "left_semi"))
        left = touched.join(gone, VERSION_KEY, "left_anti")
        totals = _moved(spark.read.parquet(f"{last}/totals"), country_sales(current_lines(touched), countries),
                        country_sales(current_lines(left), countries))
        add_rows(gone, folder, "withdrawn")
        spark.read.parquet(f"{last}/batches").write.parquet(f"{folder}/batches")
        countries.write.parquet(f"{folder}/countries")
        totals.write.parquet(f"{folder}/totals")
        record_content(spark, table_dir, number, folder)
    return spark.read.parquet(f"{newest_content(spark, table_dir)[1]}/totals")
