"""Approximate reports for very large fact tables: one pass, bounded memory per group.

Distinct buyers use mergeable HLL sketches (exact coupon lists for small
counts), quantiles use Spark's Greenwald-Khanna ``percentile_approx``, and
heavy hitters use a partially aggregated count per product (exact, with
map-side combining, so each task sends one small count per product).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.functions.columns import money_sum, month_label

# log2 of the HLL sketch size: 2^14 buckets, about 0.8% relative standard error.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most 1/ACCURACY of the group size.
ACCURACY = 10_000


def approx_distinct_buyers_by_month(lines: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-null buyers per order month, from stored lines."""
    return (lines.groupBy(month_label("order_date").alias("order_month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("approx_buyers")))


def approx_monetary_quartiles(lines: DataFrame, fractions=(0.25, 0.5, 0.75),
                              accuracy: int = ACCURACY) -> DataFrame:
    """Approximate quartile cut-offs of per-buyer revenue, without a full sort."""
    monetary = (lines.where(F.col("customer_id").isNotNull())
                .groupBy("customer_id").agg(money_sum("revenue").alias("monetary")))
    cuts = monetary.agg(F.percentile_approx("monetary", list(fractions), accuracy).alias("v"))
    return (cuts.select(F.posexplode("v").alias("i", "value"))
            .select(F.element_at(F.array(*[F.lit(float(f)) for f in fractions]), F.col("i") + 1)
                    .alias("fraction"), F.col("value").cast("decimal(20,2)")))


def approx_top_products(lines: DataFrame, threshold: float = 0.002) -> DataFrame:
    """Products holding at least ``threshold`` of all stored lines, with their line counts."""
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = lines.agg(F.count(F.lit(1)).alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("approx_lines") >= F.col("_total") * F.lit(threshold))
            .select("product_id", "approx_lines"))


def approx_median_line_revenue(lines: DataFrame, products: DataFrame,
                               accuracy: int = ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of line revenue per category."""
    q = (lines.where(F.col("revenue").isNotNull())
         .join(products.select("product_id", "category"), "product_id")
         .groupBy("category").agg(F.percentile_approx("revenue", [0.5, 0.9], accuracy).alias("q")))
    return q.select("category", F.col("q")[0].cast("decimal(10,2)").alias("median_revenue"),
                    F.col("q")[1].cast("decimal(10,2)").alias("p90_revenue"))
