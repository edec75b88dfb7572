"""Returned units traced to the purchases they came from, first in, first out.

Units are numbered per customer and product: a purchase line holds the next
numbers sold, a return line the next numbers given back.  Returns for which
nothing was left count as lost from then on, and their running number is the
highest excess of returns over purchases so far.  A unit then belongs to the
return and the purchase whose numbers include it, so running sums and one sort
per step match everything, without comparing returns with purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ITEM = ["customer_id", "product_id"]


def match_returns_to_purchases(lines: DataFrame) -> DataFrame:
    """One row per return line and purchase line it takes units from, and per return line with units left over.

    Lines of a customer and product count in order of order_date, purchases
    first, then invoice_id and line_no.  A return takes the earliest units that
    are still there; what it can't take stays unmatched, with null purchase
    columns and days_kept.  Returns of guests are wholly unmatched.
    """
    units = F.abs(F.col("quantity").cast("long"))
    rows = lines.where("quantity <> 0").select(
        *ITEM, "order_date", "invoice_id", "line_no", units.alias("units"), (F.col("quantity") < 0).alias("returned"))
    known, guests = rows.where("customer_id IS NOT NULL"), rows.where("customer_id IS NULL AND returned")

    in_order = Window.partitionBy(*ITEM).orderBy("order_date", "returned", "invoice_id", "line_no")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = lambda which: F.coalesce(F.sum(F.when(which, F.col("units"))).over(so_far), F.lit(0))
    counted = (known.withColumn("sold", running(~F.col("returned"))).withColumn("back", running(F.col("returned")))
               .withColumn("lost", F.greatest(F.lit(0), F.max(F.col("back") - F.col("sold")).over(so_far)))
               .withColumn("unmatched", F.col("lost") - F.lag("lost", 1, 0).over(in_order)))

    # The number of the last unit that a line sells or takes back; lines that take none have no unit.
    numbered = counted.where("NOT returned OR unmatched < units").withColumn(
        "upto", F.when(F.col("returned"), F.col("back") - F.col("lost")).otherwise(F.col("sold")))
    line = F.struct("invoice_id", "line_no", "order_date")
    by_unit = Window.partitionBy(*ITEM).orderBy(F.desc("upto"))
    from_here = by_unit.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    holder = lambda which: F.last(F.when(which, line), ignorenulls=True).over(from_here)
    # Between two neighbouring numbers, all units have the same purchase and the same return.
    runs = numbered.select(
        (F.col("upto") - F.lead("upto", 1, 0).over(by_unit)).alias("units"),
        holder(F.col("returned")).alias("r"), holder(~F.col("returned")).alias("p")).where("units > 0 AND r IS NOT NULL")
    matched = runs.select(
        F.col("r.invoice_id").alias("return_invoice_id"), F.col("r.line_no").alias("return_line_no"),
        F.col("p.invoice_id").alias("purchase_invoice_id"), F.col("p.line_no").alias("purchase_line_no"),
        "units", F.datediff("r.order_date", "p.order_date").alias("days_kept"))
    left = counted.where("returned AND unmatched > 0").select("invoice_id", "line_no", F.col("unmatched").alias("units"))
    return matched.unionByName(left.unionByName(guests.select("invoice_id", "line_no", "units")).select(
        F.col("invoice_id").alias("return_invoice_id"), F.col("line_no").alias("return_line_no"), "units"),
        allowMissingColumns=True)
