"""Revenue reports by product, month, category and country.

All functions take *current* lines (see ``lines.current_lines``).  Where a
report needs a dimension attribute, lines are aggregated to the dimension
key first (partial aggregation absorbs the skew of hot keys) and joined to
the dimension afterwards; joins are left to Catalyst and AQE, which
broadcast a dimension only when its measured size is under the broadcast
threshold and otherwise shuffle, splitting skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmetrics.functions.columns import (money_sum, money_total, month_label,
                                            rounded_ratio, utc_date)
from salesmetrics.schema import LINE_KEY
from salesmetrics.session import materialize


def product_totals(lines: DataFrame) -> DataFrame:
    """units_sold and total_revenue per product_id."""
    return lines.groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("units_sold"),
        money_sum("revenue").alias("total_revenue"))


def top_products(lines: DataFrame, products: DataFrame, n: int = 10,
                 category: str | None = None) -> DataFrame:
    """The n products with the highest revenue, ties to the lower product_id.

    Lines of unknown products are left out; products sharing a name stay
    separate rows.  With ``category`` only products of exactly that category
    (case and spaces matter) compete.
    """
    dims = products.select("product_id", "product_name", "category")
    if category is not None:
        dims = dims.where(F.col("category") == F.lit(category))
    return (product_totals(lines).join(dims, "product_id")
            .orderBy(F.desc("total_revenue"), "product_id").limit(n)
            .select("product_id", "product_name", "category", "units_sold", "total_revenue"))


def top_products_per_category(lines: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The n best sellers by revenue within every category, with their rank from 1.

    One pass: a per-category ``row_number`` with a ``<= n`` filter, which
    Spark plans with a partial per-category limit before the shuffle, so a
    category holding most products does not gather them in one task.
    """
    ranked = product_totals(lines).join(
        products.select("product_id", "product_name", "category"), "product_id")
    best_first = Window.partitionBy("category").orderBy(F.desc("total_revenue"), "product_id")
    return (ranked.withColumn("rank", F.row_number().over(best_first))
            .where(F.col("rank") <= n)
            .select("category", F.col("rank").cast("int"), "product_id", "product_name",
                    "total_revenue"))


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Distinct invoices and revenue per yyyy-MM of order_date; guest lines count."""
    return (lines.groupBy(month_label("order_date").alias("order_month"))
            .agg(F.count_distinct("invoice_id").alias("num_orders"),
                 money_sum("revenue").alias("monthly_revenue")))


def revenue_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct invoices, revenue and average *line* revenue per category."""
    return (lines.join(products.select("product_id", "category"), "product_id")
            .groupBy("category")
            .agg(F.count_distinct("invoice_id").alias("num_orders"),
                 money_sum("revenue").alias("total_revenue"),
                 F.sum("revenue").alias("_sum"), F.count("revenue").alias("_n"))
            .select("category", "num_orders", "total_revenue",
                    rounded_ratio("_sum", "_n").alias("avg_order_value")))


def customer_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per non-null customer_id (pre-aggregation before a customer join)."""
    return (lines.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(money_sum("revenue").alias("revenue")))


def revenue_by_country(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Buying customers and revenue per country value as stored.

    Lines are summed per customer first, so the join to customers is one row
    per buyer however many lines a hot customer holds.
    """
    return (customer_revenue(lines).join(customers.select("customer_id", "country"), "customer_id")
            .groupBy("country")
            .agg(F.count(F.lit(1)).alias("num_customers"),
                 money_sum("revenue").alias("total_revenue")))


def kpi_summary(lines: DataFrame) -> DataFrame:
    """One row: total revenue, buying customers, orders and average line revenue."""
    return (lines.agg(money_total("revenue").alias("total_revenue"),
                      F.count_distinct("customer_id").alias("total_customers"),
                      F.count_distinct("invoice_id").alias("total_orders"),
                      F.sum("revenue").alias("_sum"), F.count("revenue").alias("_n"))
            .select("total_revenue", "total_customers", "total_orders",
                    rounded_ratio("_sum", "_n").alias("avg_order_value")))


def product_categories(products: DataFrame) -> DataFrame:
    """Distinct categories of the catalog, sold or not."""
    return products.select("category").distinct()


def monthly_revenue_by_country(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct invoices and revenue per order month and customer country."""
    per_invoice = (lines.where(F.col("customer_id").isNotNull())
                   .groupBy("customer_id", month_label("order_date").alias("order_month"), "invoice_id")
                   .agg(money_sum("revenue").alias("revenue")))
    return (per_invoice.join(customers.select("customer_id", "country"), "customer_id")
            .groupBy("order_month", "country")
            .agg(F.count_distinct("invoice_id").alias("num_orders"),
                 money_sum("revenue").alias("revenue")))


def monthly_revenue_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct invoices, units and revenue per order month and category."""
    return (lines.join(products.select("product_id", "category"), "product_id")
            .groupBy(month_label("order_date").alias("order_month"), "category")
            .agg(F.count_distinct("invoice_id").alias("num_orders"),
                 F.sum("quantity").cast("long").alias("units"),
                 money_sum("revenue").alias("revenue")))


def revenue_rollup(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue by category and country, with category subtotals and a grand total.

    A null country is a group of its own, so levels come from
    ``grouping_id`` rather than from nulls.  Distinct invoices are counted at
    every level (a category's orders are not the sum of its countries').
    """
    joined = (lines.join(products.select("product_id", "category"), "product_id")
              .join(customers.select("customer_id", "country"), "customer_id"))
    rolled = (joined.rollup("category", "country")
              .agg(F.grouping_id().alias("_g"),
                   F.count_distinct("invoice_id").alias("num_orders"),
                   money_sum("revenue").alias("revenue")))
    level = (F.when(F.col("_g") == 0, "category_country")
             .when(F.col("_g") == 1, "category").otherwise("total"))
    return rolled.select(level.alias("level"), "category", "country", "num_orders", "revenue")


def monthly_growth(lines: DataFrame) -> DataFrame:
    """Monthly revenue with month-over-month and year-over-year change in percent.

    The monthly table holds one row per month, so the self-joins that find
    the previous month and the same month a year earlier are tiny.
    """
    monthly = (lines.groupBy(F.trunc("order_date", "month").alias("m"))
               .agg(money_sum("revenue").alias("revenue")))
    prev = monthly.select(F.add_months("m", 1).alias("m"), F.col("revenue").alias("prev_revenue"))
    last_year = monthly.select(F.add_months("m", 12).alias("m"),
                               F.col("revenue").alias("last_year_revenue"))

    def change(now, before):
        return F.when(F.col(before).isNotNull() & (F.col(before) != 0),
                      ((F.col(now) - F.col(before)) / F.col(before) * 100).cast("double"))

    return (monthly.join(prev, "m", "left").join(last_year, "m", "left")
            .select(month_label("m").alias("order_month"), "revenue", "prev_revenue",
                    change("revenue", "prev_revenue").alias("mom_pct"),
                    "last_year_revenue",
                    change("revenue", "last_year_revenue").alias("yoy_pct")))


def cumulative_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per month and its running total (one row per month, so one small window)."""
    monthly = lines.groupBy(month_label("order_date").alias("order_month")).agg(
        money_sum("revenue").alias("revenue"))
    running = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("cumulative_revenue", F.sum("revenue").over(running).cast("decimal(20,2)"))


def invoice_value_by_month(lines: DataFrame) -> DataFrame:
    """Average revenue per invoice and lines per invoice, per order month."""
    return (lines.groupBy(month_label("order_date").alias("order_month"))
            .agg(F.count_distinct("invoice_id").alias("invoices"),
                 money_sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("_lines"))
            .select("order_month", "invoices", "revenue",
                    rounded_ratio("revenue", "invoices").alias("avg_invoice_value"),
                    (F.col("_lines") / F.col("invoices")).cast("double").alias("avg_lines_per_invoice")))


def returns_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Returned lines, units and value per category, and returned units per sold unit."""
    is_return = F.col("quantity") < 0
    agg = (lines.join(products.select("product_id", "category"), "product_id")
           .groupBy("category")
           .agg(F.count_if(is_return).alias("return_lines"),
                F.coalesce(-F.sum(F.when(is_return, F.col("quantity"))), F.lit(0)).cast("long")
                .alias("returned_units"),
                F.coalesce(-F.sum(F.when(is_return, F.col("revenue"))),
                           F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias("returned_value"),
                F.coalesce(F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))), F.lit(0))
                .cast("long").alias("sold_units")))
    return agg.withColumn("return_rate", F.when(F.col("sold_units") != 0,
                                                F.col("returned_units") / F.col("sold_units")))


def daily_sales_summary(lines: DataFrame) -> DataFrame:
    """Orders, buyers, units, revenue and return lines per order day."""
    return (lines.groupBy("order_date")
            .agg(F.count_distinct("invoice_id").alias("orders"),
                 F.count_distinct("customer_id").alias("buyers"),
                 F.sum("quantity").cast("long").alias("units"),
                 money_sum("revenue").alias("revenue"),
                 F.count_if(F.col("quantity") < 0).alias("return_lines")))


def invoice_summary(lines: DataFrame) -> DataFrame:
    """Lines, units, revenue and first order date per invoice."""
    return (lines.groupBy("invoice_id")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.sum("quantity").cast("long").alias("units"),
                 money_sum("revenue").alias("invoice_revenue"),
                 F.min("order_date").alias("first_order_date")))


def price_discounts_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines sold below list price, their discount value and mean discount percent."""
    priced = lines.join(products.select("product_id", "category",
                                        F.col("unit_price").alias("list_price")), "product_id")
    discounted = priced.where((F.col("quantity") > 0) & F.col("unit_price").isNotNull()
                              & F.col("list_price").isNotNull()
                              & (F.col("unit_price") < F.col("list_price")))
    gap = F.col("list_price") - F.col("unit_price")
    return (discounted.groupBy("category")
            .agg(F.count(F.lit(1)).alias("discounted_lines"),
                 F.sum(gap * F.col("quantity")).cast("decimal(21,2)").alias("discount_value"),
                 F.avg((gap / F.col("list_price") * 100).cast("double")).alias("avg_discount_pct")))


def line_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each line's quantity times its product's list price, exact to the cent."""
    return (lines.join(products.select("product_id", F.col("unit_price").alias("list_price")),
                       "product_id")
            .select("invoice_id", "line_no", "product_id", "quantity", "list_price",
                    (F.col("quantity") * F.col("list_price")).cast("decimal(21,2)")
                    .alias("derived_revenue")))


def revenue_mismatches(lines: DataFrame) -> DataFrame:
    """Lines whose stored revenue differs from quantity times the line's unit price."""
    expected = (F.col("quantity") * F.col("unit_price")).cast("decimal(21,2)")
    return (lines.where(F.col("unit_price").isNotNull() & F.col("revenue").isNotNull())
            .withColumn("expected_revenue", expected)
            .where(F.col("revenue") != F.col("expected_revenue"))
            .select("invoice_id", "line_no", "quantity", "unit_price", "revenue", "expected_revenue",
                    (F.col("revenue") - F.col("expected_revenue")).cast("decimal(22,2)")
                    .alias("difference")))


def product_return_rates(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sold and returned units, returned value and return rate per product with lines."""
    is_return = F.col("quantity") < 0
    per_product = lines.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))), F.lit(0)).cast("long")
        .alias("sold_units"),
        F.coalesce(-F.sum(F.when(is_return, F.col("quantity"))), F.lit(0)).cast("long").alias("returned_units"),
        F.coalesce(-F.sum(F.when(is_return, F.col("revenue"))), F.lit(0).cast("decimal(20,2)"))
        .cast("decimal(20,2)").alias("returned_value"))
    return (per_product.join(products.select("product_id", "product_name", "category"), "product_id")
            .select("product_id", "product_name", "category", "sold_units", "returned_units", "returned_value",
                    F.when(F.col("sold_units") != 0, F.col("returned_units") / F.col("sold_units"))
                    .cast("double").alias("return_rate")))


def revenue_as_known_by_month(lines: DataFrame) -> DataFrame:
    """Revenue per order month as known at the end of every later month, with its restatement.

    Takes *delivered* lines.  The last version of a line within a month of
    arrival is the known one until the next month that brings another.  Those
    spans are totalled per order month before they are spread over the
    calendar, so no line is repeated for every month in which it is known.
    """
    arrived = utc_date("ingested_at")
    month = F.year(arrived) * 12 + F.month(arrived) - 1
    versions = lines.groupBy(*LINE_KEY, month.alias("_from")).agg(
        F.max_by(F.struct("order_date", "revenue"), "ingested_at").alias("v"))
    following = F.lead("_from").over(Window.partitionBy(*LINE_KEY).orderBy("_from"))
    spans = materialize(versions.withColumn("_until", following)
                        .groupBy(month_label("v.order_date").alias("order_month"), "_from", "_until")
                        .agg(F.count(F.lit(1)).alias("lines"), money_sum("v.revenue").alias("revenue")))
    last = spans.agg(F.max("_from").alias("_last"))
    known = (spans.crossJoin(F.broadcast(last))
             .withColumn("_known", F.explode(F.sequence("_from", F.coalesce(F.col("_until") - 1, F.col("_last")))))
             .groupBy("order_month", "_known").agg(F.sum("lines").alias("lines"), money_sum("revenue").alias("revenue")))
    earlier = Window.partitionBy("order_month").orderBy("_known")
    change = F.when(F.lag("_known").over(earlier) == F.col("_known") - 1,
                    F.col("revenue") - F.lag("revenue").over(earlier))
    return known.select("order_month",
                        F.format_string("%04d-%02d", F.floor(F.col("_known") / 12), F.col("_known") % 12 + 1)
                        .alias("known_month"), "lines", "revenue", change.alias("change"))
