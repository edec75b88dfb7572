"""Strict parsing of uploaded text fields into typed values.

Rules (the same for loading, quarantining and column checks):

* a field is trimmed of spaces and tabs; null or empty means missing;
* ids are 64-bit integers and quantity a 32-bit integer: an optional minus
  and digits only (no '2.0', no 'C123', no thousand separators);
* money is an optional minus, 1 to 8 digits, and optionally a point with
  1 or 2 digits ('44.9' is 44.90);
* a date is yyyy-MM-dd naming a real calendar day (no '2025-02-30').

Each rule is a built-in expression; a value that breaks a rule parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A-?[0-9]+\z"
MONEY_PATTERN = r"\A-?[0-9]{1,8}(\.[0-9]{1,2})?\z"
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Type each uploaded value column parses to.
RAW_TYPES = {
    "invoice_id": "bigint",
    "customer_id": "bigint",
    "product_id": "bigint",
    "quantity": "int",
    "unit_price": "decimal(10,2)",
    "order_date": "date",
    "revenue": "decimal(10,2)",
}


def trimmed(c: str | Column) -> Column:
    """The field without leading or trailing spaces and tabs."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"\A[ \t]+|[ \t]+\z", "")


def is_missing(c: str | Column) -> Column:
    t = trimmed(c)
    return t.isNull() | (t == "")


def parse_value(c: str | Column, type_name: str) -> Column:
    """The typed value of a text field, null when missing or unparseable."""
    t = trimmed(c)
    if type_name in ("bigint", "int"):
        return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(type_name))
    if type_name.startswith("decimal"):
        return F.when(t.rlike(MONEY_PATTERN), t.try_cast(type_name))
    if type_name == "date":
        return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
    raise ValueError(f"no parse rule for {type_name}")


def is_type_error(c: str | Column, type_name: str) -> Column:
    """Present but not parseable."""
    return ~is_missing(c) & parse_value(c, type_name).isNull()


def _parse_trimmed(t: Column, type_name: str) -> Column:
    if type_name in ("bigint", "int"):
        return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(type_name))
    if type_name.startswith("decimal"):
        return F.when(t.rlike(MONEY_PATTERN), t.try_cast(type_name))
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def with_parsed(df, types: dict[str, str] = RAW_TYPES):
    """Adds ``_s_<col>`` (trimmed text) and ``_t_<col>`` (typed value) for every column in ``types``.

    Trimming runs once per field in its own projection; the checks below
    read those columns instead of re-running the regular expressions.
    """
    trimmed_df = df.select("*", *[trimmed(c).alias(f"_s_{c}") for c in types])
    return trimmed_df.select("*", *[_parse_trimmed(F.col(f"_s_{c}"), t).alias(f"_t_{c}")
                                    for c, t in types.items()])


def missing_of(c: str) -> Column:
    """Missing, for a frame from ``with_parsed``."""
    s = F.col(f"_s_{c}")
    return s.isNull() | (s == "")


def type_error_of(c: str) -> Column:
    """Present but not parseable, for a frame from ``with_parsed``."""
    return ~missing_of(c) & F.col(f"_t_{c}").isNull()

