"""Column expressions for money, months, percentages and UTC instants.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.  Instants are converted with epoch arithmetic,
which does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmetrics.schema import MONEY_TOTAL

SECONDS_PER_DAY = 86400


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(c: str | Column = "revenue") -> Column:
    """Sum of a money column as DECIMAL(20,2), 0.00 when nothing is left to add.

    Re-summing partial totals keeps the same type as summing lines.
    """
    return F.coalesce(F.sum(col_(c)).cast(MONEY_TOTAL), F.lit(0).cast(MONEY_TOTAL))


def money_total(c: str | Column = "revenue") -> Column:
    """Sum of a DECIMAL(10,2) column, null when every value is null."""
    return F.sum(col_(c)).cast(MONEY_TOTAL)


def rounded_ratio(total: str | Column, count: str | Column) -> Column:
    """total / count rounded once to cents, half away from zero; null for count 0.

    Dividing the exact decimal sum by the count before rounding avoids the
    double rounding of ``round(avg(x), 2)`` (avg keeps only six places).
    """
    n = col_(count)
    return F.when(n > 0, F.round(col_(total) / n, 2)).cast(MONEY_TOTAL)


def month_label(c: str | Column = "order_date") -> Column:
    """yyyy-MM of a date."""
    return F.date_format(col_(c), "yyyy-MM")


def pct_one_decimal(part: str | Column, whole: str | Column) -> Column:
    """part / whole * 100 as a double, rounded to one decimal half to even."""
    return F.rint(col_(part) / col_(whole) * 100 * 10) / 10


def epoch_seconds(ts: str | Column) -> Column:
    """Seconds since the epoch of a timestamp, as a double with microseconds."""
    return F.unix_micros(col_(ts)) / 1_000_000


def utc_midnight_seconds(d: str | Column) -> Column:
    """Seconds since the epoch of midnight UTC starting a date."""
    return F.unix_date(col_(d)).cast("long") * SECONDS_PER_DAY


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / (SECONDS_PER_DAY * 1_000_000)).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """The whole UTC hour an instant falls in."""
    return F.timestamp_micros(F.floor(F.unix_micros(col_(ts)) / 3_600_000_000) * 3_600_000_000)
