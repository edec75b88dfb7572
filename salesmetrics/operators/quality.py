"""Data-quality checks of the delivered fact table, the dimensions and uploads.

Each check is one pass of built-in aggregates (``count_if`` over
predicates), so the whole report costs a scan and a few small shuffles.
Reference checks are left anti/outer joins against the distinct keys of a
dimension.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.functions.columns import epoch_seconds, month_label, utc_midnight_seconds
from salesmetrics.functions.parsing import RAW_TYPES, missing_of, type_error_of, with_parsed
from salesmetrics.operators.lines import VERSION_KEY
from salesmetrics.schema import LINE_KEY, RAW_VALUE_COLUMNS

LATE_AFTER_HOURS = 72


def _unpivot(wide: DataFrame, labels: list[tuple], names: list[str], value: str) -> DataFrame:
    """Turn one wide row of counts into one row per label."""
    structs = [F.struct(*[F.lit(x).alias(n) for x, n in zip(lab, names)],
                        F.col(f"_c{i}").cast("long").alias(value)) for i, lab in enumerate(labels)]
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def key_violations(df: DataFrame, keys: list[str], existing: DataFrame | None = None) -> DataFrame:
    """Key values held by more than one row of ``df``, or already present in ``existing``.

    Returns the key columns and ``occurrences`` (rows in ``df`` plus rows in
    ``existing``).  Counting is a partially aggregated group-by, so a key
    repeated millions of times costs one row per task in the shuffle.  Stored
    rows are first reduced to the keys of ``df``: a small batch is broadcast to
    them, so only its own keys are shuffled, however large the stored table.
    """
    batch = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_batch"))
    if existing is None:
        return batch.where(F.col("_batch") > 1).withColumnRenamed("_batch", "occurrences")
    known = existing.select(*keys).join(batch.select(*keys), keys, "left_semi")
    stored = known.groupBy(*keys).agg(F.count(F.lit(1)).alias("_stored"))
    both = batch.join(stored, keys, "left").withColumn(
        "occurrences", F.col("_batch") + F.coalesce(F.col("_stored"), F.lit(0)))
    return both.where(F.col("occurrences") > 1).select(*keys, "occurrences")


def orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Rows of ``child`` whose non-null ``key`` is missing from ``parent``."""
    return (child.where(F.col(key).isNotNull())
            .join(parent.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti"))


def primary_key_violations(lines: DataFrame) -> DataFrame:
    """(invoice_id, line_no) keys held by more than one stored row, with row and version counts."""
    return (lines.groupBy(*LINE_KEY)
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.count_distinct("ingested_at").alias("versions"))
            .where(F.col("occurrences") > 1))


def _flag_missing(df: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Adds ``flag``: the row's non-null ``key`` is absent from ``keys``."""
    present = keys.select(key).distinct().withColumn("_present", F.lit(True))
    return (df.join(present, key, "left")
            .withColumn(flag, F.col(key).isNotNull() & F.col("_present").isNull())
            .drop("_present"))


def foreign_key_violations(current: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Current lines naming a customer or product missing from the dimensions."""
    flagged = _flag_missing(_flag_missing(current.select(*LINE_KEY, "customer_id", "product_id"),
                                          customers, "customer_id", "missing_customer"),
                            products, "product_id", "missing_product")
    return (flagged.where(F.col("missing_customer") | F.col("missing_product"))
            .select(*LINE_KEY, "customer_id", "product_id", "missing_customer", "missing_product"))


def _late(lines: DataFrame):
    return epoch_seconds("ingested_at") > utc_midnight_seconds("order_date") + LATE_AFTER_HOURS * 3600


def data_quality_report(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Counts of repeated, corrected, orphan, null, mismatched, returned and late fact rows.

    Stored rows collapse to current lines in one shuffle, and these to one row
    of counts per customer and product, so a customer with a large share of all
    lines brings few rows to the joins.  Only the number of different versions
    needs a shuffle of its own, of the version keys alone.
    """
    values = ["customer_id", "product_id", "quantity", "unit_price", "order_date", "revenue"]
    versions = lines.select(*VERSION_KEY).distinct().agg(F.count(F.lit(1)).alias("_versions"))
    current = lines.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("ingested_at").alias("_first"),
        F.max("ingested_at").alias("ingested_at"), *[F.max_by(c, "ingested_at").alias(c) for c in values])
    mismatch = (F.col("unit_price").isNotNull() & F.col("revenue").isNotNull()
                & (F.col("revenue") != F.col("quantity") * F.col("unit_price")))
    per_reference = current.groupBy("customer_id", "product_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("_rows").alias("rows"),
        F.count_if(F.col("_first") < F.col("ingested_at")).alias("corrected_lines"),
        F.count_if(F.col("unit_price").isNull()).alias("null_unit_price"),
        F.count_if(F.col("revenue").isNull()).alias("null_revenue"),
        F.count_if(mismatch).alias("revenue_mismatch"),
        F.count_if(F.col("quantity") < 0).alias("returns"),
        F.count_if(_late(current)).alias("late_lines"))
    flagged = _flag_missing(_flag_missing(per_reference, customers, "customer_id", "_unknown_customer"),
                            products, "product_id", "_unknown_product")
    of_lines = {"null_customer": F.col("customer_id").isNull(), "unknown_customer": F.col("_unknown_customer"),
                "unknown_product": F.col("product_id").isNull() | F.col("_unknown_product")}
    order = ["rows", "repeated_rows", "corrected_lines", "null_customer", "unknown_customer",
             "unknown_product", "null_unit_price", "null_revenue", "revenue_mismatch", "returns",
             "late_lines"]
    sums = [F.sum(F.when(of_lines[c], F.col("_lines")) if c in of_lines else F.col(c)).alias(c)
            for c in order if c != "repeated_rows"]
    # Both sides of this join are a single row.
    wide = (flagged.agg(*sums).crossJoin(versions).withColumn("repeated_rows", F.col("rows") - F.col("_versions"))
            .select(*[F.coalesce(c, F.lit(0)).alias(f"_c{i}") for i, c in enumerate(order)]))
    return _unpivot(wide, [(c,) for c in order], ["check"], "count")


def late_arrival_report(current: DataFrame) -> DataFrame:
    """Per order month: lines, late lines, late revenue and the longest delay in whole hours."""
    delay_hours = F.floor((epoch_seconds("ingested_at") - utc_midnight_seconds("order_date")) / 3600)
    late = _late(current)
    return (current.groupBy(month_label("order_date").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(late).alias("late_lines"),
                 F.coalesce(F.sum(F.when(late, F.col("revenue"))), F.lit(0)).cast("decimal(20,2)")
                 .alias("late_revenue"),
                 F.max(delay_hours).cast("long").alias("max_delay_hours")))


# Uploaded rows --------------------------------------------------------------

def distinct_uploads(raw: DataFrame) -> DataFrame:
    """Uploaded rows with repeated (source_file, line_number) counted once."""
    return raw.dropDuplicates(["source_file", "line_number"])


def parse_upload_rows(raw: DataFrame) -> DataFrame:
    """Typed transaction rows of the uploads whose every value parses.

    customer_id may be missing (a guest checkout) and becomes null.
    """
    rows = with_parsed(distinct_uploads(raw))
    ok = F.lit(True)
    for c in RAW_VALUE_COLUMNS:
        ok = ok & (F.col(f"_t_{c}").isNotNull() | missing_of(c)) if c == "customer_id" \
            else ok & F.col(f"_t_{c}").isNotNull()
    return rows.where(ok).select("source_file", "line_number",
                                 *[F.col(f"_t_{c}").alias(c) for c in RAW_VALUE_COLUMNS])


def upload_reject_reason(customers: DataFrame, products: DataFrame,
                         invoice_lines: DataFrame, raw: DataFrame) -> DataFrame:
    """Distinct uploaded rows with ``reason``: the first check they fail, or null.

    Checks in order: for each value column '<column>:missing' (customer_id
    may be missing) or '<column>:type'; then 'unknown_customer',
    'unknown_product' and 'invoice_exists' (the invoice is already in the
    fact table).  Typed values stay available as ``_t_<column>``.
    """
    typed = with_parsed(distinct_uploads(raw))
    cust = customers.select(F.col("customer_id").alias("_t_customer_id")).distinct() \
        .withColumn("_known_customer", F.lit(True))
    prod = products.select(F.col("product_id").alias("_t_product_id")).distinct() \
        .withColumn("_known_product", F.lit(True))
    # Few invoices are in the uploads, so the fact table is reduced to these before its shuffle.
    invoices = invoice_lines.select(F.col("invoice_id").alias("_t_invoice_id")) \
        .join(typed.select("_t_invoice_id"), "_t_invoice_id", "left_semi").distinct() \
        .withColumn("_invoice_exists", F.lit(True))
    joined = (typed.join(cust, "_t_customer_id", "left").join(prod, "_t_product_id", "left")
              .join(invoices, "_t_invoice_id", "left"))
    reason = None
    for c in RAW_VALUE_COLUMNS:
        checks = [] if c == "customer_id" else [(missing_of(c), f"{c}:missing")]
        checks.append((type_error_of(c), f"{c}:type"))
        for cond, label in checks:
            reason = F.when(cond, label) if reason is None else reason.when(cond, label)
    reason = (reason.when(F.col("_t_customer_id").isNotNull() & F.col("_known_customer").isNull(),
                          "unknown_customer")
              .when(F.col("_known_product").isNull(), "unknown_product")
              .when(F.col("_invoice_exists").isNotNull(), "invoice_exists"))
    return joined.withColumn("reason", reason).drop(
        "_known_customer", "_known_product", "_invoice_exists", *[f"_s_{c}" for c in RAW_VALUE_COLUMNS])


def quarantine_upload_rows(customers: DataFrame, products: DataFrame, invoice_lines: DataFrame,
                           raw: DataFrame) -> DataFrame:
    """Uploaded rows a load must reject, with the first reason and the raw text."""
    return (upload_reject_reason(customers, products, invoice_lines, raw)
            .where(F.col("reason").isNotNull())
            .select("source_file", "line_number", "reason", *RAW_VALUE_COLUMNS))


def table_violations(df: DataFrame, spec: dict[str, int | str | None]) -> DataFrame:
    """(column_name, rule, violations) of every rule that rows of ``df`` break.

    ``spec`` gives each column to check the most characters it may have, the
    type that its text must parse to (``functions.parsing``), or None.  Rules are
    'missing' for every column, and 'too_long' or 'type'.  One aggregation
    counts them all.
    """
    typed = {column: rule for column, rule in spec.items() if isinstance(rule, str)}
    checks = {}
    for column, rule in spec.items():
        checks[column, "missing"] = missing_of(column) if column in typed else F.col(column).isNull()
        if column in typed:
            checks[column, "type"] = type_error_of(column)
        elif rule is not None:
            checks[column, "too_long"] = F.length(column) > rule
    counts = with_parsed(df, typed).agg(*[F.count_if(broken).alias(f"_c{i}") for i, broken in enumerate(checks.values())])
    return _unpivot(counts, list(checks), ["column_name", "rule"], "violations").where(F.col("violations") > 0)


def column_violations(raw: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Missing, over-long and unparseable values per table, column and rule of a load (non-zero only)."""
    specs = {
        "customers": (customers, {"customer_name": 100, "country": 50, "signup_date": None}),
        "products": (products, {"product_name": 150, "category": 50, "unit_price": None}),
        "raw_invoice_rows": (distinct_uploads(raw), RAW_TYPES)}
    return reduce(DataFrame.unionByName, [table_violations(df, spec).select(F.lit(name).alias("table_name"), "*")
                                          for name, (df, spec) in specs.items()])
