"""Reading the retail tables from a folder of Parquet files.

Each table is one ``<name>.parquet`` file or folder.  Reads are lazy, so
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmetrics.session import fit_shuffles

TABLE_NAMES = ("customers", "products", "invoice_lines", "raw_invoice_rows", "customer_updates")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One retail table from ``data_dir``; shuffles get partitions to match its size."""
    table = spark.read.parquet(table_path(data_dir, name))
    fit_shuffles(spark, table_path(data_dir, name))
    return table


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Several tables at once, in the order named."""
    return [read_table(spark, data_dir, n) for n in names]
