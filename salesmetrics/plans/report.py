"""The dashboard report: one nested row, its JSON document and the chart datasets.

Every section is a small aggregate (one row per month, category, country,
segment or top-10 entry).  The fact table is read once per section through
the shared current-line plan; Spark reuses identical shuffle stages within
a query.  Sections are assembled into one row with one-row cross joins, so
nothing passes through the driver.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmetrics.operators import customers as cust
from salesmetrics.operators import revenue as rev
from salesmetrics.operators.tiling import global_rank
from salesmetrics.sources.files import replace_file

ALL_KEY = "all"
TOP_N = 10

SERIES = T.ArrayType(T.StructType([T.StructField("label", T.StringType()),
                                   T.StructField("value", T.DecimalType(20, 2))]))
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("kpis", T.StructType([
        T.StructField("total_revenue", T.DecimalType(20, 2)),
        T.StructField("total_customers", T.LongType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("avg_order_value", T.DecimalType(20, 2))])),
    T.StructField("top_products", T.MapType(T.StringType(), SERIES)),
    T.StructField("monthly_trend", SERIES),
    T.StructField("by_category", SERIES),
    T.StructField("by_country", SERIES),
    T.StructField("rfm_segments", T.ArrayType(T.StructType([
        T.StructField("segment", T.StringType()), T.StructField("count", T.LongType()),
        T.StructField("pct", T.DoubleType())]))),
])


def _ordered_series(df: DataFrame, sort_keys: list[Column], label: str, value: str, name: str) -> DataFrame:
    """One row holding ``name``: (label, value) pairs in the order of ``sort_keys``."""
    keyed = F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(sort_keys)],
                     F.col(label).alias("label"), F.col(value).cast("decimal(20,2)").alias("value"))
    return df.agg(F.sort_array(F.collect_list(keyed)).alias("_s")).select(
        F.coalesce(F.transform("_s", lambda s: F.struct(s["label"].alias("label"),
                                                          s["value"].alias("value"))),
                   F.array().cast(SERIES)).alias(name))


def _revenue_desc_label_asc(value: str, label: str) -> list[Column]:
    """Revenue descending, ties to the smaller label, null labels last."""
    return [-F.col(value), F.col(label).isNull(), F.col(label)]


def checked_categories(products: DataFrame) -> DataFrame:
    """Distinct categories; fails the job when one is named like the overall key."""
    return products.select(
        F.when(F.col("category") == ALL_KEY,
               F.raise_error(F.lit(f"a product category is named '{ALL_KEY}'"))
               ).otherwise(F.col("category")).alias("category")).distinct()


def dashboard_payload(lines: DataFrame, products: DataFrame, customers: DataFrame,
                      segments: DataFrame | None = None) -> DataFrame:
    """One nested row: KPIs, top products overall and per category, trend and breakdowns.

    Unsold categories map to an empty list; a category named 'all' fails
    the job, because it would collide with the overall list.
    """
    kpis = rev.kpi_summary(lines).select(F.struct("total_revenue", "total_customers", "total_orders",
                                                  "avg_order_value").alias("kpis"))
    best = F.struct(-F.col("total_revenue"), F.col("product_id"))
    top_all = (rev.top_products(lines, products, TOP_N)
               .agg(F.sort_array(F.collect_list(F.struct(
                   best.alias("k"), F.col("product_name").alias("label"),
                   F.col("total_revenue").alias("value")))).alias("_s"))
               .select(F.lit(ALL_KEY).alias("key"), "_s"))
    per_cat = (rev.top_products_per_category(lines, products, TOP_N)
               .groupBy(F.col("category").alias("key"))
               .agg(F.sort_array(F.collect_list(F.struct(
                   F.struct(F.col("rank")).alias("k"), F.col("product_name").alias("label"),
                   F.col("total_revenue").alias("value")))).alias("_s")))
    per_cat = (checked_categories(products).withColumnRenamed("category", "key")
               .join(per_cat, "key", "left"))
    entries = top_all.select("key", F.transform("_s", lambda s: F.struct(
        s["label"].alias("label"), s["value"].alias("value"))).alias("v")).unionByName(
        per_cat.select("key", F.coalesce(F.transform("_s", lambda s: F.struct(
            s["label"].alias("label"), s["value"].alias("value"))), F.array().cast(SERIES)).alias("v")))
    top_products = entries.agg(F.map_from_entries(F.collect_list(F.struct("key", "v"))).alias("top_products"))

    monthly = rev.monthly_revenue(lines)
    trend = _ordered_series(monthly, [F.col("order_month")], "order_month", "monthly_revenue", "monthly_trend")
    by_category = _ordered_series(rev.revenue_by_category(lines, products),
                                  _revenue_desc_label_asc("total_revenue", "category"),
                                  "category", "total_revenue", "by_category")
    by_country = _ordered_series(rev.revenue_by_country(lines, customers),
                                 _revenue_desc_label_asc("total_revenue", "country"),
                                 "country", "total_revenue", "by_country")
    if segments is None:
        segments = cust.rfm_segments(lines)
    dist = cust.segment_distribution(segments)
    seg = dist.agg(F.sort_array(F.collect_list(F.struct(
        cust.segment_rank(F.col("segment")).alias("k"), "segment", "count", "pct"))).alias("_s")).select(
        F.coalesce(F.transform("_s", lambda s: F.struct(s["segment"].alias("segment"),
                                                          s["count"].alias("count"), s["pct"].alias("pct"))),
                   F.array().cast(PAYLOAD_SCHEMA["rfm_segments"].dataType)).alias("rfm_segments"))
    return (kpis.crossJoin(top_products).crossJoin(trend).crossJoin(by_category)
            .crossJoin(by_country).crossJoin(seg))


def flatten_payload(payload: DataFrame) -> DataFrame:
    """(section, group_key, position, label, value) rows of a payload; positions count from 1."""
    k = F.col("kpis")
    kpi_rows = payload.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("label"),
                 k[name].cast("decimal(20,2)").alias("value"))
        for i, name in enumerate(["total_revenue", "total_customers", "total_orders", "avg_order_value"])
    ])).alias("r")).select(F.lit("kpis").alias("section"), F.lit("").alias("group_key"), "r.*")

    def series(section: str, column: str) -> DataFrame:
        return payload.select(F.posexplode(column).alias("p", "r")).select(
            F.lit(section).alias("section"), F.lit("").alias("group_key"),
            (F.col("p") + 1).alias("position"), "r.label", "r.value")

    tops = (payload.select(F.explode("top_products").alias("group_key", "items"))
            .select("group_key", F.posexplode("items").alias("p", "r"))
            .select(F.lit("top_products").alias("section"), "group_key",
                    (F.col("p") + 1).alias("position"), "r.label", "r.value"))
    segs = payload.select(F.posexplode("rfm_segments").alias("p", "r"))
    seg_rows = (segs.select(F.lit("rfm_segments").alias("section"), F.lit("count").alias("group_key"),
                            (F.col("p") + 1).alias("position"), F.col("r.segment").alias("label"),
                            F.col("r.count").cast("decimal(20,2)").alias("value"))
                .unionByName(segs.select(F.lit("rfm_segments").alias("section"),
                                         F.lit("pct").alias("group_key"),
                                         (F.col("p") + 1).alias("position"),
                                         F.col("r.segment").alias("label"),
                                         F.col("r.pct").cast("decimal(20,2)").alias("value"))))
    out = (kpi_rows.unionByName(tops).unionByName(series("monthly_trend", "monthly_trend"))
           .unionByName(series("by_category", "by_category"))
           .unionByName(series("by_country", "by_country")).unionByName(seg_rows))
    return out.select("section", "group_key", F.col("position").cast("int"), "label",
                      F.col("value").cast("decimal(20,2)"))


def write_dashboard_json(payload: DataFrame, path: str) -> None:
    """Write the payload as the JSON document ``path``, replacing an earlier one in a single step.

    Spark writes the one row to a new folder beside the document, and the
    finished file is then renamed over it, so readers never see half a
    document.  Counts stay JSON integers and nulls are written.
    """
    staging = f"{path}-{uuid.uuid4().hex[:12]}"
    payload.coalesce(1).write.option("ignoreNullFields", "false").json(staging)
    replace_file(payload.sparkSession, staging, path)


def read_dashboard_json(spark: SparkSession, path: str) -> DataFrame:
    """The document written by ``write_dashboard_json``."""
    return spark.read.schema(PAYLOAD_SCHEMA).json(path)


def chart_data(lines: DataFrame, products: DataFrame, customers: DataFrame,
               segments: DataFrame | None = None) -> DataFrame:
    """(chart, position, label, value) for the five standard charts."""
    def ranked(chart: str, df: DataFrame, order, label: str, value: str) -> DataFrame:
        with_rank, _ = global_rank(df, order, "_pos")
        return with_rank.select(F.lit(chart).alias("chart"), (F.col("_pos") + 1).cast("int").alias("position"),
                                F.col(label).alias("label"), F.col(value).cast("decimal(20,2)").alias("value"))

    top = rev.top_products(lines, products, TOP_N)
    top_rows = ranked("top_products", top.withColumn("_neg", -F.col("total_revenue")),
                      [("_neg", True), ("product_id", True)], "product_name", "total_revenue")
    monthly = ranked("monthly_revenue", rev.monthly_revenue(lines), [("order_month", True)],
                     "order_month", "monthly_revenue")

    def by_label(chart: str, df: DataFrame, label: str, value: str) -> DataFrame:
        # Revenue descending, then label ascending with the null label last;
        # labels are unique within these reports, so the order is total.
        keyed = (df.withColumn("_neg", -F.col(value)).withColumn("_null", F.col(label).isNull().cast("int"))
                 .withColumn("_label", F.coalesce(F.col(label), F.lit(""))))
        return ranked(chart, keyed, [("_neg", True), ("_null", True), ("_label", True)], label, value)

    cats = by_label("revenue_by_category", rev.revenue_by_category(lines, products), "category", "total_revenue")
    countries = by_label("revenue_by_country", rev.revenue_by_country(lines, customers), "country",
                         "total_revenue")
    if segments is None:
        segments = cust.rfm_segments(lines)
    seg_counts = cust.segment_distribution(segments).withColumn("_r", cust.segment_rank(F.col("segment")))
    seg_rows = ranked("segments", seg_counts, [("_r", True)], "segment", "count")
    return top_rows.unionByName(monthly).unionByName(cats).unionByName(countries).unionByName(seg_rows)


def write_chart_data(charts: DataFrame, path: str) -> dict[str, str]:
    """Write each chart's rows as its own Parquet dataset under a new version folder."""
    base = f"{path.rstrip('/')}/version={int(time.time() * 1000)}"
    charts.write.mode("errorifexists").partitionBy("chart").parquet(base)
    return {"charts": base}
