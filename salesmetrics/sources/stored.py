"""Stored tables that a job replaces as a whole, safely for readers and restarts.

Every replacement is written to a folder of its own and then recorded by one
small row, so readers see the earlier content until the new one is complete,
a job may read the table it replaces, and a stopped job leaves no trace in
the table.  Earlier contents stay on disk until a retention job removes them.
One job at a time may write a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmetrics.session import path_exists


def newest_content(spark: SparkSession, table_dir: str) -> tuple[int, str] | None:
    """Number and folder of the table's current content; None before the first one."""
    record = f"{table_dir.rstrip('/')}/_contents"
    if not path_exists(spark, record):
        return None
    newest = spark.read.parquet(record).agg(F.max(F.struct("number", "folder")).alias("c")).first()["c"]
    return newest and (newest["number"], f"{table_dir.rstrip('/')}/{newest['folder']}")


def new_content(spark: SparkSession, table_dir: str) -> tuple[int, str]:
    """Number and unused folder for the table's next content."""
    newest = newest_content(spark, table_dir)
    number = newest[0] + 1 if newest else 1
    return number, f"{table_dir.rstrip('/')}/content-{number:09d}-{uuid.uuid4().hex[:8]}"


def record_content(spark: SparkSession, table_dir: str, number: int, folder: str) -> None:
    """Make a completely written folder the table's current content."""
    row = spark.createDataFrame([(number, folder.rsplit("/", 1)[1])], "number long, folder string")
    row.coalesce(1).write.mode("append").parquet(f"{table_dir.rstrip('/')}/_contents")


def replace_table(df: DataFrame, table_dir: str) -> DataFrame:
    """Store ``df`` as the table's content and return the stored rows."""
    spark = df.sparkSession
    number, folder = new_content(spark, table_dir)
    df.write.parquet(folder)
    record_content(spark, table_dir, number, folder)
    return spark.read.parquet(folder)


def stored_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The table's current content; None before the first one."""
    newest = newest_content(spark, table_dir)
    return spark.read.parquet(newest[1]) if newest else None


def add_rows(df: DataFrame, folder: str, name: str) -> None:
    """Write rows that count as soon as the content in ``folder`` is recorded; earlier contents' rows stay."""
    table_dir, content = folder.rsplit("/", 1)
    df.write.parquet(f"{table_dir}/{name}/folder={content}")


def added_rows(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """The rows that all recorded contents added under ``name``."""
    base = table_dir.rstrip("/")
    recorded = spark.read.parquet(f"{base}/_contents").select("folder")
    return spark.read.parquet(f"{base}/{name}").join(recorded, "folder", "left_semi").drop("folder")
