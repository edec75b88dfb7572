"""One refresh of all stored sales tables and their dashboard report, published together.

A refresh merges new deliveries into what the last one stored and writes every
table to one new folder, with the report made from them.  Recording that folder
publishes all of it at once (``sources.stored``), so a stop midway leaves the
earlier tables and report in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from salesmetrics.functions.parsing import RAW_TYPES
from salesmetrics.operators.changes import customer_states, present_customers
from salesmetrics.operators.lines import current_lines
from salesmetrics.operators.quality import distinct_uploads, upload_reject_reason
from salesmetrics.plans import report
from salesmetrics.schema import RAW_VALUE_COLUMNS
from salesmetrics.sources.stored import new_content, newest_content, record_content

UPLOAD_KEY = ["source_file", "line_number"]


def _write(df: DataFrame, path: str) -> tuple[int, int]:
    """Write a table; return its row count and a hash of its rows, whatever their order."""
    seen = Observation()
    rows = F.count(F.lit(1)).alias("rows")
    df.observe(seen, rows, F.bit_xor(F.xxhash64(*df.columns)).alias("hash")).write.parquet(path)
    return seen.get["rows"], seen.get["hash"] or 0


def refresh_warehouse(deliveries: dict[str, DataFrame], table_dir: str) -> DataFrame:
    """Merge deliveries into the tables at ``table_dir`` and return their new report, flattened.

    ``deliveries`` has customers, customer_updates, products, invoice_lines and
    raw_invoice_rows.  The first refresh starts from the given customers; later
    ones may bring everything again or only what is new.  Each stores

    * ``customers`` after all changes and ``products`` as given last;
    * ``sales``: all current delivered lines, and each uploaded row that passes
      the checks of a load against these customers as a line of its own;
    * ``quarantine``: the other uploaded rows with the first reason;
    * ``report.json``: the dashboard report of these tables.

    The last section of the result, 'loaded', counts customers, delivered and
    uploaded lines and rejected rows.  Deliveries that hold nothing new change
    nothing.
    """
    spark = deliveries["customers"].sparkSession
    newest, (number, folder) = newest_content(spark, table_dir), new_content(spark, table_dir)

    def stored(name: str) -> DataFrame | None:
        return spark.read.parquet(f"{newest[1]}/{name}") if newest else None

    def with_stored(name: str, new: DataFrame) -> DataFrame:
        return new.unionByName(stored(name)) if newest else new

    merged = {
        "states": customer_states(deliveries["customers"], deliveries["customer_updates"], stored("states")),
        "products": deliveries["products"],
        "lines": current_lines(with_stored("lines", deliveries["invoice_lines"])),
        "uploads": distinct_uploads(with_stored("uploads", deliveries["raw_invoice_rows"]))}
    marks = [(name, *_write(df, f"{folder}/{name}")) for name, df in merged.items()]
    if newest and sorted(map(tuple, stored("marks").collect())) == sorted(marks):
        return warehouse_report(stored("loaded"), newest[1])
    spark.createDataFrame(marks, "name string, rows long, hash long").coalesce(1).write.parquet(f"{folder}/marks")

    states, products, lines, uploads = (spark.read.parquet(f"{folder}/{name}") for name in merged)
    customers, _ = _write(present_customers(states), f"{folder}/customers")
    known = spark.read.parquet(f"{folder}/customers")
    upload_reject_reason(known, products, lines, uploads).write.parquet(f"{folder}/checked")
    checked = spark.read.parquet(f"{folder}/checked")
    rejected, _ = _write(checked.where("reason IS NOT NULL").select(*UPLOAD_KEY, "reason", *RAW_VALUE_COLUMNS),
                         f"{folder}/quarantine")
    uploaded = checked.where("reason IS NULL").select(*UPLOAD_KEY, *[F.col(f"_t_{c}").alias(c) for c in RAW_TYPES])
    sold, _ = _write(lines.select("line_no", *RAW_TYPES).unionByName(uploaded, allowMissingColumns=True), f"{folder}/sales")
    delivered = next(rows for name, rows, _ in marks if name == "lines")

    payload = report.dashboard_payload(spark.read.parquet(f"{folder}/sales"), products, known)
    report.write_dashboard_json(payload, f"{folder}/report.json")
    counts = {"customers": customers, "delivered_lines": delivered, "uploaded_lines": sold - delivered,
              "rejected_rows": rejected}
    loaded = spark.createDataFrame([(i, *count) for i, count in enumerate(counts.items(), 1)],
                                   "position int, label string, value long")
    loaded.coalesce(1).write.parquet(f"{folder}/loaded")
    record_content(spark, table_dir, number, folder)
    return warehouse_report(loaded, folder)


def warehouse_report(loaded: DataFrame, folder: str) -> DataFrame:
    """The stored report of one refresh and its row counts, flattened."""
    return report.flatten_payload(report.read_dashboard_json(loaded.sparkSession, f"{folder}/report.json")).unionByName(
        loaded.select(F.lit("loaded").alias("section"), F.lit("").alias("group_key"), "position", "label",
                      F.col("value").cast("decimal(20,2)").alias("value")))
