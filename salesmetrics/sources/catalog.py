"""Catalog tables: the analytics database, the clustered fact table and published snapshots."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmetrics.session import materialize

TRANSACTION_COLUMNS = ["invoice_id", "customer_id", "product_id", "quantity", "unit_price",
                       "order_date", "revenue"]


def _q(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _drop(spark: SparkSession, name: str) -> None:
    """Drop a catalog table or view, whichever it is."""
    if spark.catalog.tableExists(name):
        kind = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} {_q(name)}")


def create_retail_schema(spark: SparkSession, database: str, customers: DataFrame,
                         products: DataFrame, lines: DataFrame) -> DataFrame:
    """Create ``database`` if missing and (re)create its three empty tables.

    Column types are taken from the given tables (only their schemas are
    read).  Returns one row per table and column: table_name, position
    (from 1), column_name, data_type.

    The rows of each table lie in ``<table>_loaded``, partitioned by load, and
    ``loads`` lists the finished loads.  The table itself is a view of the rows
    whose load is listed, so one new row in ``loads`` shows a load's rows in
    all three tables at once.
    """
    schemas = {
        "customers": customers.select("customer_id", "customer_name", "country", "signup_date").schema,
        "products": products.select("product_id", "product_name", "category", "unit_price").schema,
        "transactions": lines.select(*TRANSACTION_COLUMNS).schema,
    }
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(database)}")
    for name in [*schemas, *[f"{name}_loaded" for name in schemas], "loads"]:
        _drop(spark, f"{database}.{name}")
    counts = ", ".join(f"`{name}` bigint" for name in schemas)
    spark.sql(f"CREATE TABLE {_q(database)}.`loads` (load_id string, {counts}) USING parquet")
    for name, schema in schemas.items():
        spark.sql(f"CREATE TABLE {_q(database)}.`{name}_loaded` ({_ddl(schema)}, load_id string) "
                  "USING parquet PARTITIONED BY (load_id)")
        spark.sql(f"CREATE VIEW {_q(database)}.{_q(name)} AS "
                  f"SELECT {', '.join(f'`{c}`' for c in schema.names)} FROM {_q(database)}.`{name}_loaded` "
                  f"WHERE load_id IN (SELECT load_id FROM {_q(database)}.`loads`)")
    return table_columns(spark, database, list(schemas))


def append_together(spark: SparkSession, database: str, rows: dict[str, DataFrame]) -> dict[str, int]:
    """Append rows to all tables of ``create_retail_schema`` in one commit; return the rows per table.

    Readers see either none of the new rows or all of them.  A stop midway
    leaves every table as it was; the rows written by then stay invisible.
    """
    load_id, counts = uuid.uuid4().hex, {}
    for name, new in rows.items():
        # Count the appended rows while writing them (no second pass).
        written = Observation(f"load_{name}")
        columns = spark.table(f"{_q(database)}.{_q(name)}").columns
        (new.select(*columns, F.lit(load_id).alias("load_id")).observe(written, F.count(F.lit(1)).alias("rows"))
         .write.insertInto(f"{_q(database)}.`{name}_loaded`"))
        counts[name] = written.get["rows"]
    entry = spark.createDataFrame([(load_id, *counts.values())], spark.table(f"{_q(database)}.`loads`").schema)
    entry.coalesce(1).write.insertInto(f"{_q(database)}.`loads`")
    return counts


def table_columns(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """Column listing of catalog tables, read from the catalog."""
    rows = []
    for t in tables:
        for i, f in enumerate(spark.table(f"{_q(database)}.{_q(t)}").schema.fields):
            rows.append((t, i + 1, f.name, f.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def write_clustered(current: DataFrame, table: str, buckets: int | None = None) -> DataFrame:
    """Write fact rows as a table partitioned by order_year and bucketed by customer.

    All rows of a customer lie in the bucket that Spark expects them in, so
    aggregating the table per customer, or joining it on customer_id, shuffles
    none of its rows.  Rows are written in order of customer and product, so
    Parquet min/max statistics let readers skip files and row groups.  A customer
    holding many rows is written by several tasks, as several files of one
    bucket; to read these in parallel too, turn off
    ``spark.sql.sources.bucketing.enabled``.  Replaces an earlier table of that
    name.
    """
    spark = current.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Tasks take ranges of buckets, so each writes few files.
    order = ["order_year", F.pmod(F.hash("customer_id"), F.lit(n)), "customer_id", "product_id"]
    laid_out = current.withColumn("order_year", F.year("order_date")).repartitionByRange(n, *order).sortWithinPartitions(*order)
    (laid_out.write.mode("overwrite").format("parquet").partitionBy("order_year")
     .bucketBy(n, "customer_id").sortBy("customer_id", "product_id").saveAsTable(table))
    return spark.table(table)


def publish_snapshot(df: DataFrame, table: str, partition_column: str) -> DataFrame:
    """Insert dated snapshots into a table partitioned by ``partition_column``.

    Creates the table on first use.  Every date in ``df`` is written to its
    own named partition, replacing what that partition held; other dates stay.
    """
    spark = df.sparkSession
    rows = materialize(df.select(*[c for c in df.columns if c != partition_column], partition_column))
    if not spark.catalog.tableExists(table):
        rows.limit(0).write.format("parquet").partitionBy(partition_column).saveAsTable(table)
    for (date,) in rows.select(partition_column).distinct().collect():
        spark.sql(f"INSERT OVERWRITE {_q(table)} PARTITION (`{partition_column}` = DATE'{date}') SELECT * FROM {{rows}}",
                  rows=rows.where(F.col(partition_column) == F.lit(date)).drop(partition_column))
    return spark.table(table)
