"""Synthetic retail tables of any size, generated on the executors.

Every random value is a hash of (seed, field, row key) scaled to its range,
so a row's values depend only on the seed and its key: the same inputs
give the same rows on any cluster layout or partitioning.  Buyers are
drawn with Pareto weights by a distributed inverse-CDF lookup: each draw
hits an interval of the running total of weights, found by an equi-join on
fixed-width cells instead of a range join.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesmetrics.operators.tiling import global_rank, prefix_sum
from salesmetrics.sources.files import write_csv
from salesmetrics.session import materialize

# The eight countries and eight product categories of the generated data.
COUNTRIES = ["United States", "United Kingdom", "Germany", "France",
             "India", "Australia", "Canada", "Netherlands"]
CATEGORIES = ["Home & Kitchen", "Electronics", "Stationery", "Apparel",
              "Toys", "Beauty", "Sports & Outdoors", "Books"]
# Price band (low, high) of each category, in the order of CATEGORIES.
PRICE_BANDS = [(8, 90), (15, 400), (2, 25), (10, 120), (5, 60), (5, 70), (10, 150), (5, 35)]

# Invented name parts and product words of the generated tables.
FIRST_NAMES = ["Ada", "Bram", "Cleo", "Dario", "Elin", "Femi", "Greta", "Hugo", "Ines", "Jonas",
               "Kira", "Lars", "Mira", "Nico", "Olga", "Pavel", "Quinn", "Rosa", "Sami", "Tove"]
LAST_NAMES = ["Alder", "Brook", "Castell", "Dunmore", "Eastwood", "Fairley", "Garrow", "Hollis",
              "Ingram", "Jessop", "Kellet", "Lowther", "Marsh", "Norcott", "Oakes", "Pryor",
              "Quarry", "Rowntree", "Selby", "Thorne"]
PRODUCT_WORDS = ["amber", "bright", "cedar", "delta", "ember", "fable", "glow", "harbor", "iris",
                 "juniper", "kindle", "lumen", "maple", "nova", "orbit", "prism", "quartz", "ripple",
                 "summit", "tide"]

SIGNUP_START = dt.date(2024, 1, 1)
SIGNUP_DAYS = 181          # 2024-01-01 .. 2024-06-29
ORDER_START = dt.date(2024, 1, 1)
ORDER_DAYS = 731           # 2024-01-01 .. 2025-12-31
FIRST_INVOICE = 10001


def uniform(seed: int, field: str, key: Column) -> Column:
    """A uniform double in [0, 1) from md5 of 'seed:field:key' (first 32 bits)."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(2 ** 32)


def _pick(values: list, u: Column) -> Column:
    """The element of ``values`` chosen by a uniform ``u``."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.floor(u * len(values)) + 1).cast("int"))


def generate_customers(ids: DataFrame, seed: int = 42) -> DataFrame:
    """A synthetic customer for every customer_id: name, one of eight countries, signup day."""
    key = F.col("customer_id")
    return ids.select("customer_id").distinct().select(
        "customer_id",
        F.concat_ws(" ", _pick(FIRST_NAMES, uniform(seed, "first_name", key)),
                    _pick(LAST_NAMES, uniform(seed, "last_name", key))).alias("customer_name"),
        _pick(COUNTRIES, uniform(seed, "country", key)).alias("country"),
        F.date_add(F.lit(SIGNUP_START), F.floor(uniform(seed, "signup", key) * SIGNUP_DAYS).cast("int"))
        .alias("signup_date"))


def generate_products(ids: DataFrame, seed: int = 42) -> DataFrame:
    """A synthetic product for every product_id: category, a price in its band, a unique name."""
    key = F.col("product_id")
    idx = F.floor(uniform(seed, "category", key) * len(CATEGORIES)).cast("int") + 1
    low = F.element_at(F.array(*[F.lit(lo) for lo, _ in PRICE_BANDS]), idx)
    high = F.element_at(F.array(*[F.lit(hi) for _, hi in PRICE_BANDS]), idx)
    category = F.element_at(F.array(*[F.lit(c) for c in CATEGORIES]), idx)
    price = F.round(low + uniform(seed, "price", key) * (high - low), 2).cast("decimal(10,2)")
    return ids.select("product_id").distinct().select(
        "product_id",
        F.concat_ws(" ", F.initcap(_pick(PRODUCT_WORDS, uniform(seed, "word", key))),
                    F.substring_index(category, " ", 1), key.cast("string")).alias("product_name"),
        category.alias("category"), price.alias("unit_price"))


def pareto_weights(ids: DataFrame, alpha: float = 1.5, seed: int = 42) -> DataFrame:
    """weight = floor(1000 * (1 - u)^(-1/alpha)) per customer_id, and its share of the total."""
    u = uniform(seed, "pareto", F.col("customer_id"))
    weights = ids.select("customer_id").distinct().select(
        "customer_id", F.floor(F.lit(1000.0) * F.pow(1 - u, -1.0 / alpha)).cast("long").alias("weight"))
    total = weights.agg(F.sum("weight").alias("_total"))
    return (weights.crossJoin(F.broadcast(total))
            .select("customer_id", "weight", (F.col("weight") / F.col("_total")).cast("double").alias("share")))


def weighted_sample(weights: DataFrame, n: int, seed: int = 42, key: str = "customer_id",
                    weight: str = "weight", first_draw: int = 1) -> DataFrame:
    """n draws with replacement, each picking ``key`` with probability weight / total.

    Draw i takes t = floor(u_i * W) in [0, W) and picks the row whose
    interval [lo, hi) of the running weight total holds t.  Intervals are
    cut into cells of equal width, so the lookup is an equi-join on the cell
    plus a filter; a heavy row spans many cells, and the cells number about
    twice the rows.
    """
    spark = weights.sparkSession
    ranges = prefix_sum(weights.select(key, weight), [(key, True)], weight, "_lo")
    ranges = materialize(ranges.withColumn("_hi", F.col("_lo") + F.col(weight)))
    stats = ranges.agg(F.count(F.lit(1)).alias("rows"), F.max("_hi").alias("total")).first()
    rows, total = stats["rows"], stats["total"]
    width = max(1, math.ceil(total / max(rows, 1)))
    cells = ranges.select(key, "_lo", "_hi", F.explode(F.sequence(
        F.floor(F.col("_lo") / width), F.floor((F.col("_hi") - 1) / width))).alias("_cell"))
    draw_id = F.col("id")
    draws = spark.range(first_draw, first_draw + n).select(
        draw_id.alias("draw_id"),
        F.floor(uniform(seed, "draw", draw_id) * F.lit(total)).cast("long").alias("_t"))
    draws = draws.withColumn("_cell", F.floor(F.col("_t") / width))
    return (draws.join(cells, "_cell")
            .where((F.col("_t") >= F.col("_lo")) & (F.col("_t") < F.col("_hi")))
            .select("draw_id", key))


def generate_transactions(customers: DataFrame, products: DataFrame, n: int = 15000,
                          seed: int = 42, alpha: float = 1.5) -> DataFrame:
    """n transactions: Pareto-weighted buyers, uniform products, quantities 1-6 and dates."""
    spark = customers.sparkSession
    buyers = weighted_sample(pareto_weights(customers, alpha, seed).select("customer_id", "weight"),
                             n, seed, first_draw=FIRST_INVOICE)
    priced = products.where(F.col("unit_price").isNotNull()).select("product_id", "unit_price")
    indexed, count = global_rank(priced, [("product_id", True)], "_idx")
    lines = spark.range(FIRST_INVOICE, FIRST_INVOICE + n).select(
        F.col("id").alias("invoice_id"),
        F.floor(uniform(seed, "product", F.col("id")) * count).cast("long").alias("_idx"),
        (F.floor(uniform(seed, "quantity", F.col("id")) * 6) + 1).cast("int").alias("quantity"),
        F.date_add(F.lit(ORDER_START), F.floor(uniform(seed, "order_date", F.col("id")) * ORDER_DAYS)
                   .cast("int")).alias("order_date"))
    return (lines.join(indexed, "_idx")
            .join(buyers.withColumnRenamed("draw_id", "invoice_id"), "invoice_id")
            .select("invoice_id", "customer_id", "product_id", "quantity", "unit_price", "order_date",
                    (F.col("quantity") * F.col("unit_price")).cast("decimal(10,2)").alias("revenue")))


def generate_retail_tables(spark: SparkSession, customers: DataFrame, products: DataFrame, out_dir: str,
                           n_t: int = 15000, seed: int = 42) -> DataFrame:
    """Generate customers, products and transactions and write each as a header CSV folder.

    Returns (table_name, rows) of the written folders, counted while writing.
    """
    gen_customers = generate_customers(customers, seed)
    gen_products = generate_products(products, seed)
    tables = {
        "customers": gen_customers,
        "products": gen_products,
        "transactions": generate_transactions(gen_customers, gen_products, n_t, seed),
    }
    counts = []
    for name, df in tables.items():
        obs = Observation(f"generated_{name}")
        write_csv(df.observe(obs, F.count(F.lit(1)).alias("rows")), f"{out_dir.rstrip('/')}/{name}")
        counts.append((name, obs.get["rows"]))
    return spark.createDataFrame(counts, "table_name string, rows bigint")
