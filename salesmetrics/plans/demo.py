"""The whole workflow on invented data: generate CSV files, load them, report on them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmetrics.operators.generate import generate_retail_tables
from salesmetrics.plans import loading, report
from salesmetrics.schema import TABLE_SPECS
from salesmetrics.sources.catalog import create_retail_schema
from salesmetrics.sources.files import read_csv

# Transactions per customer: 75 for every 4.
TRANSACTIONS, CUSTOMERS = 75, 4


def generate_load_report(spark: SparkSession, customers: DataFrame, products: DataFrame, out_dir: str,
                         database: str, seed: int = 42) -> DataFrame:
    """Stand-ins for the given customers and products, loaded and reported.

    Each run writes its CSV folders to a folder of its own under ``out_dir``,
    creates the tables of ``database`` anew and replaces ``out_dir``/report.json.
    Returns the document flattened, with the rows loaded per table as section
    'loaded'.  Fails if the generated rows don't pass the checks of a load.
    """
    folder, document = f"{out_dir.rstrip('/')}/csv-{uuid.uuid4().hex[:12]}", f"{out_dir.rstrip('/')}/report.json"
    n = customers.select("customer_id").distinct().count() * TRANSACTIONS // CUSTOMERS
    generate_retail_tables(spark, customers, products, folder, n, seed)
    batch = {name: read_csv(spark, f"{folder}/{name}", schema) for name, (schema, _, _) in TABLE_SPECS.items()}
    create_retail_schema(spark, database, batch["customers"], batch["products"], batch["transactions"])
    loaded = loading.load_retail_tables(spark, database, batch)
    if loaded.where("rows_loaded > 0").isEmpty():
        raise ValueError(f"the rows in {folder} fail the checks of a load")
    tables = {name: spark.table(f"`{database}`.`{name}`") for name in TABLE_SPECS}
    report.write_dashboard_json(
        report.dashboard_payload(tables["transactions"], tables["products"], tables["customers"]), document)
    position = F.array_position(F.array(*[F.lit(t) for t in loading.LOAD_ORDER]), F.col("table_name"))
    return report.flatten_payload(report.read_dashboard_json(spark, document)).unionByName(loaded.select(
        F.lit("loaded").alias("section"), F.lit("").alias("group_key"), position.cast("int").alias("position"),
        F.col("table_name").alias("label"), F.col("rows_loaded").cast("decimal(20,2)").alias("value")))
