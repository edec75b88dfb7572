"""Exact numbers of different buyers and orders in periods of any length.

Distinct counts of two days can't be added up, but sets of ids can be merged.
``daily_activity`` keeps each day's ids as bitmaps, which answer for any period
without the lines.  Rolling periods, which would merge every bitmap many times,
come from the days on which an id enters and leaves the period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KINDS = {"buyers": "customer_id", "orders": "invoice_id"}


def _ids(lines: DataFrame) -> DataFrame:
    """(order_date, kind, id) of every buyer and order; guests count as orders only."""
    both = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(column).alias("id")) for kind, column in KINDS.items()])
    return lines.select("order_date", F.inline(both)).where("id IS NOT NULL AND order_date IS NOT NULL")


def daily_activity(lines: DataFrame) -> DataFrame:
    """Per order day, kind and block of 32,768 ids: a bitmap of the ids seen.

    Ids are brought together before they become bitmaps.  A bitmap takes 4 KB
    however few ids it has, and every task would make one for nearly every day and block.
    """
    placed = _ids(lines).withColumn("block", F.bitmap_bucket_number("id")).repartition("order_date", "kind", "block")
    return (placed.groupBy("order_date", "kind", "block")
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("ids")))


def activity_by_period(activity: DataFrame, units: Sequence[str] = ("month", "quarter", "year")) -> DataFrame:
    """Different buyers and orders per calendar period, merged from ``daily_activity``.

    For a period of other days, filter ``activity`` by order_date and merge
    with a single unit that covers them.
    """
    # Days are merged to months once, and longer periods from those.
    months = (activity.groupBy(F.trunc("order_date", "month").alias("month"), "kind", "block")
              .agg(F.bitmap_or_agg("ids").alias("ids")))
    periods = F.array(*[F.struct(F.lit(unit).alias("period"), F.trunc("month", unit).alias("first_day")) for unit in units])
    merged = (months.select(F.inline(periods), "kind", "block", "ids").groupBy("period", "first_day", "kind", "block")
              .agg(F.bitmap_count(F.bitmap_or_agg("ids")).alias("ids")))
    return merged.groupBy("period", "first_day").agg(*[
        F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("ids"))), F.lit(0)).alias(kind) for kind in KINDS])


def active_by_day(lines: DataFrame, windows: Sequence[int] = (7, 30, 90)) -> DataFrame:
    """For every calendar day, the different buyers and orders of the N days that end with it.

    An id counts from each of its days until N days later or until its next
    day, whichever comes first, so a day's figure is a running sum of entries
    and exits.  An id has at most one entry per calendar day, however many
    lines it has.
    """
    days = _ids(lines).groupBy("kind", "id").agg(F.array_sort(F.collect_set("order_date")).alias("days"))
    stays = days.select("kind", F.inline(F.transform("days", lambda day, i: F.struct(
        day.alias("day"), F.get("days", i + 1).alias("next")))))
    steps = F.array(*[step for n in windows for step in (
        F.struct(F.col("day"), F.lit(n).alias("n"), F.lit(1).alias("step")),
        F.struct(F.least(F.date_add("day", n), F.col("next")).alias("day"), F.lit(n).alias("n"), F.lit(-1).alias("step")))])
    names = {f"{kind}_{n}": (F.col("kind") == kind) & (F.col("n") == n) for kind in KINDS for n in windows}
    changes = stays.select("kind", F.inline(steps)).groupBy("day").agg(
        *[F.sum(F.when(condition, F.col("step"))).alias(name) for name, condition in names.items()])
    calendar = lines.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("day"))
    # One row per calendar day, so a single task can add them up.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(changes, "day", "left").select(
        "day", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in names])
