"""Customer-level analytics: RFM scores and segments, churn, lifetime value, cohorts.

Everything starts from one per-customer aggregate of current lines, built
with partial aggregation so a customer holding a large share of all lines
costs no more than any other.  Snapshot dates are scalars read from that
aggregate and attached with a one-row broadcast join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmetrics.functions.columns import money_sum, month_label, pct_one_decimal
from salesmetrics.operators.tiling import ROWS_PER_PARTITION, add_tiles, global_rank
from salesmetrics.session import materialize

SEGMENTS = ["Champion", "Loyal", "At Risk", "Churn Risk"]


def order_totals(lines: DataFrame) -> DataFrame:
    """Revenue, lines and returned lines per customer, invoice and order day, stored for several readers.

    Reports over more than one period take these rows in place of the lines,
    so they read the fact table once.
    """
    return materialize(lines.groupBy("customer_id", "invoice_id", "order_date").agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("quantity") < 0).alias("return_lines")))


def customer_stats(lines: DataFrame) -> DataFrame:
    """Per customer_id, including the null (guest) group: last order, orders, revenue."""
    return lines.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("invoice_id").alias("total_orders"),
        money_sum("revenue").alias("lifetime_value"))


def _with_snapshot(stats: DataFrame, days_after: int) -> DataFrame:
    """Attach snapshot = latest order date over all groups + days_after (one broadcast row).

    The per-customer aggregate is read twice (for the snapshot and for the
    rows), with different columns, so Spark could not share one shuffle:
    it is checkpointed once instead of recomputing the fact pipeline.
    """
    stats = materialize(stats)
    snapshot = stats.agg(F.date_add(F.max("last_order_date"), days_after).alias("snapshot_date"))
    return stats.crossJoin(F.broadcast(snapshot))


def rfm_metrics(lines: DataFrame) -> DataFrame:
    """Recency (days to the day after the latest order), frequency and monetary per buyer."""
    stats = _with_snapshot(customer_stats(lines), 1)
    return (stats.where(F.col("customer_id").isNotNull())
            .select("customer_id",
                    F.datediff("snapshot_date", "last_order_date").cast("int").alias("recency_days"),
                    F.col("total_orders").alias("frequency"),
                    F.col("lifetime_value").alias("monetary")))


def score_rfm(metrics: DataFrame, materialized: bool = False) -> DataFrame:
    """Equal-count quartile scores, 4 best: recency descending, frequency and monetary ascending.

    Ties go to the lower customer_id.  Exact NTILE semantics, without sorting the buyers.
    """
    return add_tiles(metrics, [
        ("r_score", [("recency_days", False), ("customer_id", True)]),
        ("f_score", [("frequency", True), ("customer_id", True)]),
        ("m_score", [("monetary", True), ("customer_id", True)]),
    ], tiles=4, materialized=materialized)


def rfm_scores(lines: DataFrame) -> DataFrame:
    """RFM metrics and quartile scores of every buyer.

    The metrics read the checkpointed per-customer aggregate, so tiling
    does not materialise them a second time.
    """
    return score_rfm(rfm_metrics(lines), materialized=True).select(
        "customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def segment_of(total) -> "F.Column":
    """Segment label of an RFM score sum (first matching band wins)."""
    return (F.when(total >= 10, "Champion").when(total >= 7, "Loyal")
            .when(total >= 5, "At Risk").otherwise("Churn Risk"))


def rfm_segments(lines: DataFrame) -> DataFrame:
    """RFM scores plus their sum and the segment label of every buyer."""
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    return (rfm_scores(lines)
            .withColumn("rfm_total", total.cast("int"))
            .withColumn("customer_segment", segment_of(F.col("rfm_total"))))


def rfm_snapshot(lines: DataFrame) -> DataFrame:
    """Every buyer's RFM scores and segment, dated by the snapshot (latest order date + 1)."""
    snapshot = lines.agg(F.date_add(F.max("order_date"), 1).alias("snapshot_date"))
    return (rfm_segments(lines).crossJoin(F.broadcast(snapshot))
            .select("snapshot_date", "customer_id", "recency_days", "frequency", "monetary",
                    "r_score", "f_score", "m_score", "customer_segment"))


def segment_rank(c) -> "F.Column":
    """Display position of a segment label: Champion, Loyal, At Risk, Churn Risk."""
    return F.array_position(F.array(*[F.lit(s) for s in SEGMENTS]), c)


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Buyers per non-empty segment and their share in percent (one decimal, half to even)."""
    counts = segments.groupBy(F.col("customer_segment").alias("segment")).agg(
        F.count(F.lit(1)).alias("count"))
    # At most four rows: the grand total is a window over all of them.
    total = F.sum("count").over(Window.partitionBy())
    return counts.select("segment", "count", pct_one_decimal(F.col("count"), total).alias("pct"))


def churn_candidates(lines: DataFrame, customers: DataFrame, min_orders: int = 3,
                     inactive_days: int = 90, how: str = "inner") -> DataFrame:
    """Repeat customers idle for more than ``inactive_days`` before the latest order date.

    With ``how="inner"`` only customers of the table are kept; with
    ``how="left"`` unknown buyers stay, with a null name.
    """
    stats = _with_snapshot(customer_stats(lines), 0)
    idle = F.datediff("snapshot_date", "last_order_date").cast("int")
    return (stats.where(F.col("customer_id").isNotNull())
            .withColumn("days_since_last_order", idle)
            .where((F.col("total_orders") >= min_orders) & (F.col("days_since_last_order") > inactive_days))
            .join(customers.select("customer_id", "customer_name"), "customer_id", how)
            .select("customer_id", "customer_name", "last_order_date", "total_orders",
                    "lifetime_value", "days_since_last_order"))


def churn_risk_customers(lines: DataFrame, customers: DataFrame, min_orders: int = 3,
                         inactive_days: int = 90, n: int = 20) -> DataFrame:
    """The n most valuable churn candidates, ties to the lower customer_id."""
    return (churn_candidates(lines, customers, min_orders, inactive_days)
            .orderBy(F.desc("lifetime_value"), "customer_id").limit(n))


def top_customers(lines: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """Known customers with the highest lifetime revenue, ties to the lower customer_id."""
    stats = customer_stats(lines.where(F.col("customer_id").isNotNull()))
    return (stats.join(customers.select("customer_id", "customer_name", "country"), "customer_id")
            .orderBy(F.desc("lifetime_value"), "customer_id").limit(n)
            .select("customer_id", "customer_name", "country", "total_orders", "lifetime_value"))


def customer_summary(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """One profile row per customer of the table, buyers or not."""
    stats = (lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("invoice_id").alias("orders"),
        money_sum("revenue").alias("lifetime_value"),
        (-F.sum(F.when(F.col("quantity") < 0, F.col("quantity")))).cast("long").alias("returned_units")))
    return (customers.select("customer_id", "customer_name", "country")
            .join(stats, "customer_id", "left")
            .select("customer_id", "customer_name", "country", "first_order_date", "last_order_date",
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    F.coalesce("lifetime_value", F.lit(0).cast("decimal(20,2)")).alias("lifetime_value"),
                    F.coalesce("returned_units", F.lit(0)).cast("long").alias("returned_units")))


def rfm_segments_by_country(segments: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers per country (as stored) and segment; unknown buyers left out."""
    return (segments.select("customer_id", "customer_segment")
            .join(customers.select("customer_id", "country"), "customer_id")
            .groupBy("country", F.col("customer_segment").alias("segment"))
            .agg(F.count(F.lit(1)).alias("customers")))


def segment_migration(lines: DataFrame, cutoff: dt.date | str = "2024-12-31") -> DataFrame:
    """Buyers per (segment at the cutoff, segment at the end); 'New' for buyers after it.

    The segments at the cutoff are scored only on lines up to the cutoff,
    with their own snapshot and quartiles.
    """
    orders = order_totals(lines)
    before = (rfm_segments(orders.where(F.col("order_date") <= F.lit(cutoff).cast("date")))
              .select("customer_id", F.col("customer_segment").alias("from_segment")))
    after = rfm_segments(orders).select(
        "customer_id", F.col("customer_segment").alias("to_segment"))
    return (after.join(before, "customer_id", "left")
            .groupBy(F.coalesce("from_segment", F.lit("New")).alias("from_segment"), "to_segment")
            .agg(F.count(F.lit(1)).alias("customers")))


def _buyer_months(lines: DataFrame) -> DataFrame:
    """Per buyer, the set of order months (a set bounded by the months of the data)."""
    return (lines.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.collect_set(F.trunc("order_date", "month")).alias("months")))


def new_vs_returning_by_month(lines: DataFrame) -> DataFrame:
    """Per month, buyers ordering for the first time and buyers who had ordered before."""
    exploded = (_buyer_months(lines)
                .select(F.array_min("months").alias("first"), F.explode("months").alias("m")))
    return (exploded.groupBy(month_label("m").alias("order_month"))
            .agg(F.count_if(F.col("m") == F.col("first")).alias("new_customers"),
                 F.count_if(F.col("m") > F.col("first")).alias("returning_customers")))


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort active k calendar months later."""
    exploded = (_buyer_months(lines)
                .select(F.array_min("months").alias("cohort"), F.explode("months").alias("m")))
    active = (exploded.groupBy("cohort", F.months_between("m", "cohort").cast("int").alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = active.where(F.col("month_offset") == 0).select(
        "cohort", F.col("active_customers").alias("cohort_size"))
    return (active.join(sizes, "cohort")
            .select(month_label("cohort").alias("cohort_month"), "month_offset", "cohort_size",
                    "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention")))


def purchase_intervals(lines: DataFrame) -> DataFrame:
    """Mean and median days between consecutive purchase days of repeat buyers.

    A buyer's purchase days are bounded by the days the data spans, so the
    per-buyer window and exact median stay small even for the heaviest buyer.
    """
    days = (lines.where(F.col("customer_id").isNotNull())
            .select("customer_id", "order_date").distinct())
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(by_day)))
    return (gaps.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("purchase_days"),
                 F.min("order_date").alias("_first"), F.max("order_date").alias("_last"),
                 F.median("gap").alias("median_gap_days"))
            .where(F.col("purchase_days") >= 2)
            .select("customer_id", "purchase_days",
                    (F.datediff("_last", "_first") / (F.col("purchase_days") - 1)).cast("double")
                    .alias("mean_gap_days"),
                    F.col("median_gap_days").cast("double")))


def customer_concentration(lines: DataFrame, top_pcts=(1, 5, 10, 20, 50),
                           rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Share of buyer revenue earned by the top p percent of buyers.

    Buyers are ranked by revenue descending, ties to the lower customer_id;
    the top ceil(N * p / 100) buyers of each p are summed in one aggregation.
    """
    per_buyer = (lines.where(F.col("customer_id").isNotNull())
                 .groupBy("customer_id").agg(money_sum("revenue").alias("revenue")))
    ranked, n = global_rank(per_buyer, [("revenue", False), ("customer_id", True)],
                            rows_per_partition=rows_per_partition)
    counts = {p: -(-n * p // 100) for p in top_pcts}
    sums = [F.sum(F.when(F.col("rank") < counts[p], F.col("revenue"))).alias(f"s{p}") for p in top_pcts]
    totals = ranked.agg(F.sum("revenue").alias("total"), *sums)
    rows = [F.struct(F.lit(p).alias("top_pct"), F.lit(counts[p]).cast("long").alias("top_customers"),
                     F.when(F.col("total") != 0,
                            F.coalesce(F.col(f"s{p}"), F.lit(0)).cast("double") / F.col("total").cast("double"))
                     .alias("revenue_share")) for p in top_pcts]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def rfm_score_grid(scores: DataFrame) -> DataFrame:
    """Buyers and their revenue per (r_score, f_score) cell: the classic RFM heat map."""
    return (scores.groupBy("r_score", "f_score")
            .agg(F.count(F.lit(1)).alias("customers"), money_sum("monetary").alias("monetary")))


def second_purchase_lag(lines: DataFrame) -> DataFrame:
    """Per first-purchase month: buyers, buyers who came back, and the median days to their return.

    A buyer's purchase days are their distinct order dates (bounded by the
    days the data spans); the lag is the gap between the first two.  The
    median is exact (mean of the two middle lags for an even count).
    """
    days = (lines.where(F.col("customer_id").isNotNull())
            .select("customer_id", "order_date").distinct())
    first_two = (days.withColumn("_n", F.row_number().over(
        Window.partitionBy("customer_id").orderBy("order_date"))).where(F.col("_n") <= 2))
    per_buyer = first_two.groupBy("customer_id").agg(
        F.min("order_date").alias("_first"),
        F.max(F.when(F.col("_n") == 2, F.col("order_date"))).alias("_second"))
    return (per_buyer.groupBy(month_label("_first").alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count("_second").alias("repeat_buyers"),
                 F.median(F.datediff("_second", "_first")).cast("double").alias("median_days_to_second")))
