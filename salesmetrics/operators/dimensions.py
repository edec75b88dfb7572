"""Consistency checks of the customer dimension: duplicate people and country spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.functions.text import casefold_trim, name_key


def duplicate_customer_names(customers: DataFrame) -> DataFrame:
    """Names shared by several customers once case, spacing and Unicode form are ignored."""
    keyed = customers.select(name_key("customer_name").alias("normalized_name"), "customer_id")
    return (keyed.where(F.col("normalized_name").isNotNull())
            .groupBy("normalized_name")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
            .where(F.col("customers") >= 2))


def country_variants(customers: DataFrame) -> DataFrame:
    """Country keys spelled in more than one way, with the spellings and their customers."""
    keyed = (customers.where(F.col("country").isNotNull())
             .select(casefold_trim("country").alias("country_key"), "country"))
    return (keyed.groupBy("country_key")
            .agg(F.array_sort(F.collect_set("country")).alias("variants"),
                 F.count(F.lit(1)).alias("customers"))
            .where(F.size("variants") >= 2))
