"""Ad-hoc Spark SQL over named DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, sql: str, tables: dict[str, DataFrame], args: dict | None = None) -> DataFrame:
    """Run ``sql`` with each DataFrame readable under its name.

    The names stand for these DataFrames in this statement only: temporary views
    that the session has under the same names are the same afterwards.  ``args``
    binds named parameter markers (``:name``), so values never need to be pasted
    into the SQL text.
    """
    own = {view.name for view in spark.catalog.listTables() if view.isTemporary}
    hidden = {name: spark.table(name) for name in tables if name in own}
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        # The statement is resolved here, so its result doesn't need the names any more.
        return spark.sql(sql, args=args)
    finally:
        for name in tables:
            if name in hidden:
                hidden[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)
