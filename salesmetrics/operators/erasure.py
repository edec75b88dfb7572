"""Erasing the personal data of deleted customers while every sales total stays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesmetrics.functions.parsing import parse_value
from salesmetrics.operators.changes import last_events
from salesmetrics.session import materialize

# Columns that become null for an erased customer; rows of customers go as a whole.
PERSONAL = {"invoice_lines": ["customer_id"], "raw_invoice_rows": ["customer_id"],
            "customer_updates": ["customer_name", "country"]}
TABLES = ["customers", *PERSONAL]


def deleted_customers(updates: DataFrame) -> DataFrame:
    """Ids of the customers whose last event is a delete."""
    return last_events(updates).where("e.op = 'delete'").select("customer_id")


def _flagged(table: DataFrame, ids: DataFrame, key: Column) -> DataFrame:
    """Adds ``_erased``: the row belongs to one of ``ids``."""
    found = ids.select(F.col("customer_id").alias("_key"), F.lit(True).alias("_erased"))
    return (table.withColumn("_key", key).join(found, "_key", "left")
            .select(*table.columns, F.coalesce("_erased", F.lit(False)).alias("_erased")))


def erase_deleted_customers(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the four tables without deleted customers' data to ``out_dir``/<table>.parquet.

    Repeated rows and superseded line versions are kept and erased alike; a
    customer number in uploaded text counts whatever spaces or zeros surround
    it.  Returns rows_changed and rows_left per table.  The written folder has
    the layout of the input, and erasing it again changes no row.
    """
    ids = materialize(deleted_customers(tables["customer_updates"]))
    counts = []
    for name in TABLES:
        key = parse_value("customer_id", "bigint") if name == "raw_invoice_rows" else F.col("customer_id")
        rows, personal = _flagged(tables[name], ids, key), PERSONAL.get(name)
        changed = F.col("_erased")
        if personal:
            changed = changed & F.coalesce(*personal).isNotNull()
        seen = Observation(f"erase_{name}")
        rows = rows.observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if(changed).alias("changed"))
        if personal:
            rows = rows.withColumns({c: F.when(~F.col("_erased"), F.col(c)) for c in personal})
        else:
            rows = rows.where(~F.col("_erased"))
        rows.drop("_erased").write.parquet(f"{out_dir.rstrip('/')}/{name}.parquet")
        total, gone = seen.get["rows"], seen.get["changed"]
        counts.append((name, gone, total if personal else total - gone))
    return spark.createDataFrame(counts, "table_name string, rows_changed bigint, rows_left bigint")
