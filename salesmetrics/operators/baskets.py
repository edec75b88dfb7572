"""Market-basket analysis: product pairs bought together and their connected clusters.

A basket is the set of distinct products on an invoice's current lines.
Pairs are counted by a self-join of baskets on invoice_id, after dropping
products that sit in fewer than ``min_invoices`` baskets (a pair cannot be
more frequent than either of its products), which keeps the join to the
products that can still qualify.  Pair work grows with the square of a
basket's size; invoices hold a bounded number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from salesmetrics.session import materialize

MIN_INVOICES = 3


def baskets(lines: DataFrame) -> DataFrame:
    """Distinct (invoice_id, product_id) of current lines, returns included."""
    return lines.select("invoice_id", "product_id").distinct()


def pair_counts(lines: DataFrame, min_invoices: int = MIN_INVOICES) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pairs product_a < product_b in at least ``min_invoices`` baskets, baskets per product, and all baskets.

    The last is one row (``_total``).  The stored baskets are read several
    times, so they are checkpointed once rather than recomputed from the fact
    table.
    """
    items = materialize(baskets(lines))
    total = items.agg(F.count_distinct("invoice_id").alias("_total"))
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    frequent = items.join(per_product.where(F.col("baskets") >= min_invoices).select("product_id"),
                          "product_id", "left_semi")
    a = frequent.select("invoice_id", F.col("product_id").alias("product_a"))
    b = frequent.select("invoice_id", F.col("product_id").alias("product_b"))
    pairs = (a.join(b, "invoice_id").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("invoices"))
             .where(F.col("invoices") >= min_invoices))
    return pairs, per_product, total


def product_pairs(lines: DataFrame, min_invoices: int = MIN_INVOICES) -> DataFrame:
    """Frequent pairs with support (share of all invoices) and confidence (share of a's baskets)."""
    pairs, per_product, total = pair_counts(lines, min_invoices)
    return (pairs.join(per_product.withColumnRenamed("product_id", "product_a"), "product_a")
            .crossJoin(F.broadcast(total))
            .select("product_a", "product_b", "invoices",
                    (F.col("invoices") / F.col("_total")).cast("double").alias("support"),
                    (F.col("invoices") / F.col("baskets")).cast("double").alias("confidence")))


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]


def _both_ways(edges: DataFrame) -> DataFrame:
    return (edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .where(F.col("a") != F.col("b")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest of the node and its neighbours."""
    low = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    linked = edges.join(low, "a").where(F.col("b") > F.col("a")).select(
        F.col("b").alias("a"), F.col("m").alias("b"))
    return _both_ways(linked)


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.where(F.col("b") < F.col("a"))
    low = down.groupBy("a").agg(F.min("b").alias("m"))
    linked = (down.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
              .unionByName(low.select("a", F.col("m").alias("b"))))
    return _both_ways(linked)


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(node, component) for every node of an undirected edge list (a, b).

    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    turn every component into a star around its smallest node in
    O(log^2 n) rounds; each round is checkpointed to the shared folder, so
    lineage stays short and a lost executor costs one round at most.
    """
    current = materialize(_both_ways(edges.select("a", "b")))
    previous = _fingerprint(current)
    for _ in range(max_rounds):
        current = materialize(_small_star(_large_star(current)))
        now = _fingerprint(current)
        if now == previous:
            break
        previous = now
    else:
        raise RuntimeError("connected components did not converge")
    return current.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.col("a")).alias("component"))


def copurchase_components(lines: DataFrame, min_invoices: int = MIN_INVOICES) -> DataFrame:
    """Clusters of products linked by being bought together in at least ``min_invoices`` invoices.

    component_id is the smallest product_id of the cluster; products with no
    link are absent.
    """
    pairs, _, _ = pair_counts(lines, min_invoices)
    comp = connected_components(pairs.select(F.col("product_a").alias("a"),
                                             F.col("product_b").alias("b")))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("product_id"), F.col("component").alias("component_id"), "component_size")
