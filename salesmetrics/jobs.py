"""Runnable jobs: each reads the retail tables from a folder and returns its report.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds one
``<table>.parquet`` per table, and returns a DataFrame.  Plain reports are
lazy; jobs that share an intermediate result, write a table or train a model
run Spark jobs when called.  The operator functions they call take DataFrames
and can be reused on any source (catalog tables, CSV, JDBC).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmetrics.operators import activity, approx, baskets, changes, cube, erasure
from salesmetrics.operators import customers as cust
from salesmetrics.operators import dimensions as dims
from salesmetrics.operators import generate as gen
from salesmetrics.operators import models
from salesmetrics.operators import quality, returns
from salesmetrics.operators import revenue as rev
from salesmetrics.operators.lines import current_lines
from salesmetrics.plans import demo, loading, report, warehouse
from salesmetrics.schema import CUSTOMERS
from salesmetrics.sources import catalog, files, jdbc
from salesmetrics.sources.stored import replace_table
from salesmetrics.sources import sql as sqlrun
from salesmetrics.session import materialize, new_output_dir, store_once
from salesmetrics.sources.tables import TABLE_NAMES, read_table


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_lines(read_table(spark, data_dir, "invoice_lines"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


REPORT_COLUMNS = ["invoice_id", "customer_id", "product_id", "quantity", "order_date", "revenue"]


def _current_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines with the report columns, materialised once for jobs that read them many times."""
    return materialize(_current(spark, data_dir).select(*REPORT_COLUMNS))


# Revenue reports ------------------------------------------------------------

def top_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Best-selling products by revenue, with units sold."""
    return rev.top_products(_current(spark, data_dir), _table(spark, data_dir, "products"), n)


def top_products_in_category(spark: SparkSession, data_dir: str, category: str = "Children's Books",
                             n: int = 10) -> DataFrame:
    """Best-selling products by revenue within one category."""
    return rev.top_products(_current(spark, data_dir), _table(spark, data_dir, "products"), n,
                            category=category)


def top_products_per_category(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Best sellers within every category, with their rank."""
    return rev.top_products_per_category(_current(spark, data_dir),
                                         _table(spark, data_dir, "products"), n)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per order month."""
    return rev.monthly_revenue(_current(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue and mean line revenue per category."""
    return rev.revenue_by_category(_current(spark, data_dir), _table(spark, data_dir, "products"))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buying customers and revenue per country."""
    return rev.revenue_by_country(_current(spark, data_dir), _table(spark, data_dir, "customers"))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures in one row."""
    return rev.kpi_summary(_current(spark, data_dir))


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct catalog categories, sold or not."""
    return rev.product_categories(_table(spark, data_dir, "products"))


def monthly_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per order month and country."""
    return rev.monthly_revenue_by_country(_current(spark, data_dir),
                                          _table(spark, data_dir, "customers"))


def monthly_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and revenue per order month and category."""
    return rev.monthly_revenue_by_category(_current(spark, data_dir),
                                           _table(spark, data_dir, "products"))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by category and country with subtotals and a grand total."""
    return rev.revenue_rollup(_current(spark, data_dir), _table(spark, data_dir, "products"),
                              _table(spark, data_dir, "customers"))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue with month-over-month and year-over-year change."""
    return rev.monthly_growth(_current(spark, data_dir))


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue and its running total."""
    return rev.cumulative_revenue(_current(spark, data_dir))


def invoice_value_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average invoice value and lines per invoice per month."""
    return rev.invoice_value_by_month(_current(spark, data_dir))


def returns_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned units and value per category."""
    return rev.returns_by_category(_current(spark, data_dir), _table(spark, data_dir, "products"))


def match_returns_to_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where returned units came from and how long customers kept them."""
    return returns.match_returns_to_purchases(_current(spark, data_dir))


def daily_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, buyers, units and revenue per order day."""
    return rev.daily_sales_summary(_current(spark, data_dir))


def invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and revenue per invoice."""
    return rev.invoice_summary(_current(spark, data_dir))


def revenue_as_known_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per order month as known at every later month's end, and how it was restated."""
    return rev.revenue_as_known_by_month(_table(spark, data_dir, "invoice_lines"))


def price_discounts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines sold below list price per category."""
    return rev.price_discounts_by_category(_current(spark, data_dir),
                                           _table(spark, data_dir, "products"))


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity times list price per current line."""
    return rev.line_revenue(_current(spark, data_dir), _table(spark, data_dir, "products"))


def revenue_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines whose revenue is not quantity times unit price."""
    return rev.revenue_mismatches(_current(spark, data_dir))


def current_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every invoice line."""
    return _current(spark, data_dir)


# Customer analytics -----------------------------------------------------------

def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per buyer."""
    return cust.rfm_metrics(_current(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM quartile scores per buyer."""
    return cust.rfm_scores(_current(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM segment label per buyer."""
    return cust.rfm_segments(_current(spark, data_dir))


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers and their percentage per RFM segment."""
    return cust.segment_distribution(cust.rfm_segments(_current(spark, data_dir)))


def churn_risk_customers(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Most valuable repeat customers idle for more than 90 days."""
    return cust.churn_risk_customers(_current(spark, data_dir), _table(spark, data_dir, "customers"),
                                     n=n)


def top_customers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Customers with the highest lifetime revenue."""
    return cust.top_customers(_current(spark, data_dir), _table(spark, data_dir, "customers"), n)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """A profile row per customer, buyers or not."""
    return cust.customer_summary(_current(spark, data_dir), _table(spark, data_dir, "customers"))


def rfm_segments_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per country and RFM segment."""
    return cust.rfm_segments_by_country(cust.rfm_segments(_current(spark, data_dir)),
                                        _table(spark, data_dir, "customers"))


def segment_migration(spark: SparkSession, data_dir: str, cutoff: str = "2024-12-31") -> DataFrame:
    """Moves between RFM segments from a cutoff date to the end of the data."""
    return cust.segment_migration(_current(spark, data_dir), cutoff)


def new_vs_returning_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-time and returning buyers per month."""
    return cust.new_vs_returning_by_month(_current(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention of first-order-month cohorts."""
    return cust.cohort_retention(_current(spark, data_dir))


def active_buyers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every day, the different buyers and orders of the last 7, 30 and 90 days."""
    return activity.active_by_day(_current(spark, data_dir))


def activity_by_period(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Store each day's buyers and orders as bitmaps; count them exactly per month, quarter and year from these."""
    return activity.activity_by_period(replace_table(activity.daily_activity(_current(spark, data_dir)),
                                                     table_dir or new_output_dir(spark, "activity")))


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median days between purchase days of repeat buyers."""
    return cust.purchase_intervals(_current(spark, data_dir))


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue share of the top 1, 5, 10, 20 and 50 percent of buyers."""
    return cust.customer_concentration(_current(spark, data_dir))


# Data quality -----------------------------------------------------------------

def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice line keys held by more than one delivered row."""
    return quality.primary_key_violations(_table(spark, data_dir, "invoice_lines"))


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines naming an unknown customer or product."""
    return quality.foreign_key_violations(_current(spark, data_dir),
                                          _table(spark, data_dir, "customers"),
                                          _table(spark, data_dir, "products"))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of repeated, corrected, orphan, null, mismatched, returned and late rows."""
    return quality.data_quality_report(_table(spark, data_dir, "invoice_lines"),
                                       _table(spark, data_dir, "customers"),
                                       _table(spark, data_dir, "products"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late lines, late revenue and longest delay per order month."""
    return quality.late_arrival_report(_current(spark, data_dir))


def parse_upload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the uploads whose every value parses."""
    return quality.parse_upload_rows(_table(spark, data_dir, "raw_invoice_rows"))


def quarantine_upload_rows(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Store the uploaded rows a load must reject, with the first reason, in a quarantine table."""
    return replace_table(quality.quarantine_upload_rows(_table(spark, data_dir, "customers"),
                                                        _table(spark, data_dir, "products"),
                                                        _table(spark, data_dir, "invoice_lines"),
                                                        _table(spark, data_dir, "raw_invoice_rows")),
                         table_dir or new_output_dir(spark, "quarantine"))


def column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, over-long and unparseable values per table, column and rule."""
    return quality.column_violations(_table(spark, data_dir, "raw_invoice_rows"),
                                     _table(spark, data_dir, "customers"),
                                     _table(spark, data_dir, "products"))


# Baskets, approximations and dimension checks ---------------------------------

def product_pairs(spark: SparkSession, data_dir: str, min_invoices: int = 3) -> DataFrame:
    """Products bought together, with support and confidence."""
    return baskets.product_pairs(_current(spark, data_dir), min_invoices)


def copurchase_components(spark: SparkSession, data_dir: str, min_invoices: int = 3) -> DataFrame:
    """Clusters of products connected by frequent co-purchase."""
    return baskets.copurchase_components(_current(spark, data_dir), min_invoices)


def approx_distinct_buyers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per month."""
    return approx.approx_distinct_buyers_by_month(_table(spark, data_dir, "invoice_lines"))


def approx_monetary_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of buyer revenue."""
    return approx.approx_monetary_quartiles(_current(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str, threshold: float = 0.002) -> DataFrame:
    """Products holding a large share of all lines."""
    return approx.approx_top_products(_table(spark, data_dir, "invoice_lines"), threshold)


def approx_median_line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of line revenue per category."""
    return approx.approx_median_line_revenue(_current(spark, data_dir),
                                             _table(spark, data_dir, "products"))


def duplicate_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers sharing a name apart from case, spacing and Unicode form."""
    return dims.duplicate_customer_names(_table(spark, data_dir, "customers"))


def country_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country values differing only by case or surrounding spaces."""
    return dims.country_variants(_table(spark, data_dir, "customers"))


# Dashboard report ---------------------------------------------------------------

def dashboard_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's nested one-row report."""
    return report.dashboard_payload(_current_shared(spark, data_dir), _table(spark, data_dir, "products"),
                                    _table(spark, data_dir, "customers"))


def export_dashboard_json(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the dashboard report as the JSON document ``path``, replacing it, and return it flattened."""
    path = path or f"{new_output_dir(spark, 'dashboard')}/report.json"
    payload = report.dashboard_payload(_current_shared(spark, data_dir), _table(spark, data_dir, "products"),
                                       _table(spark, data_dir, "customers"))
    report.write_dashboard_json(payload, path)
    return report.flatten_payload(report.read_dashboard_json(spark, path))


def chart_data_reports(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Data behind the five standard charts, each written as its own dataset and read back."""
    path = path or new_output_dir(spark, "charts")
    charts = report.chart_data(_current_shared(spark, data_dir), _table(spark, data_dir, "products"),
                               _table(spark, data_dir, "customers"))
    written = report.write_chart_data(charts, path)["charts"]
    return spark.read.parquet(written).select("chart", "position", "label", "value")


# Sources, sinks and loading ---------------------------------------------------------

def _fresh_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def create_retail_schema(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Create the analytics database and its three empty tables; list their columns."""
    return catalog.create_retail_schema(spark, database or _fresh_name("retail"),
                                        _table(spark, data_dir, "customers"),
                                        _table(spark, data_dir, "products"),
                                        _table(spark, data_dir, "invoice_lines"))


def load_retail_tables(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Load all given rows, then only the clean ones, into the catalog tables; return the rows loaded.

    One bad row fails a batch as a whole, so the first batch (``delivered``)
    shows whether the deliveries are sound, and the second (``clean``) loads
    what is.  Without ``database`` a new database is created for the load.
    """
    customers, products = _table(spark, data_dir, "customers"), _table(spark, data_dir, "products")
    if database is None:
        database = _fresh_name("retail")
        catalog.create_retail_schema(spark, database, customers, products,
                                     _table(spark, data_dir, "invoice_lines"))
    delivered = loading.delivered_batch(customers, products, _table(spark, data_dir, "raw_invoice_rows"))
    loads = [loading.load_retail_tables(spark, database, batch).select(F.lit(name).alias("batch"), "*")
             for name, batch in (("delivered", delivered), ("clean", loading.clean_batch(delivered)))]
    return loads[0].unionByName(loads[1])


def ingest_upload_files(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Load upload files one group of files at a time, quarantining bad rows; restart-safe."""
    return loading.ingest_upload_files(spark, _table(spark, data_dir, "raw_invoice_rows"),
                                       _table(spark, data_dir, "customers"),
                                       _table(spark, data_dir, "products"),
                                       _table(spark, data_dir, "invoice_lines"),
                                       state_dir or new_output_dir(spark, "ingest"))


def customers_csv_round_trip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write customers as a header CSV folder and read it back with the declared schema."""
    path = path or new_output_dir(spark, "customers-csv")
    files.write_csv(_table(spark, data_dir, "customers").select(*CUSTOMERS.fieldNames()), path)
    return files.read_csv(spark, path, CUSTOMERS)


def customers_jdbc_round_trip(spark: SparkSession, data_dir: str, url: str | None = None,
                              properties: dict | None = None) -> DataFrame:
    """Append customers to an empty database table and read the whole table back.

    Without ``url`` a local session uses an in-memory Derby database, which
    only executors inside the same JVM can reach; on a cluster pass the URL
    of a database every worker can reach.
    """
    if url is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("pass the JDBC url of a database reachable from every worker")
        url = f"jdbc:derby:memory:{_fresh_name('salesmetrics')};create=true"
        properties = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", **(properties or {})}
    table = _fresh_name("CUSTOMERS").upper()
    customers = _table(spark, data_dir, "customers").select(*CUSTOMERS.fieldNames())
    jdbc.write_jdbc(customers, url, table, properties, mode="append")
    back = jdbc.read_jdbc(spark, url, table, properties, partition_column="customer_id")
    return back.select([F.col(c.upper()).alias(c) if c.upper() in back.columns else F.col(c)
                        for c in CUSTOMERS.fieldNames()])


def write_clustered_lines(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Write current lines as a year-partitioned, customer/product-clustered table and read it back."""
    return catalog.write_clustered(_current(spark, data_dir), table or _fresh_name("invoice_lines_clustered"))


def publish_rfm_segments(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Publish every buyer's RFM segment as a snapshot partition of a table, and read it back."""
    table = table or _fresh_name("rfm_segment_snapshots")
    snap = cust.rfm_snapshot(_current(spark, data_dir))
    published = catalog.publish_snapshot(snap, table, "snapshot_date")
    return published.join(snap.select("snapshot_date").distinct(), "snapshot_date", "left_semi").select(
        "snapshot_date", "customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score",
        "m_score", "customer_segment")


ADHOC_DEFAULT_SQL = """
SELECT c.country, p.category, count(DISTINCT t.invoice_id) AS orders, sum(t.revenue) AS revenue
FROM transactions t
JOIN customers c ON t.customer_id = c.customer_id
JOIN products p ON t.product_id = p.product_id
GROUP BY c.country, p.category
"""


def run_sql_adhoc(spark: SparkSession, data_dir: str, sql: str = ADHOC_DEFAULT_SQL,
                  args: dict | None = None) -> DataFrame:
    """Run a caller's Spark SQL statement over customers, products and current transactions.

    ``transactions`` holds the current invoice lines with the transaction
    columns; ``args`` binds named parameters (``:name``) safely.
    """
    views = {
        "customers": _table(spark, data_dir, "customers"),
        "products": _table(spark, data_dir, "products"),
        "transactions": _current(spark, data_dir).select(*catalog.TRANSACTION_COLUMNS),
    }
    return sqlrun.run_sql(spark, sql, views, args)


# Change feeds --------------------------------------------------------------------

def apply_customer_updates(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the change feed into the stored customer table, which starts as ``customers``."""
    return changes.update_customer_table(_table(spark, data_dir, "customers"), _table(spark, data_dir, "customer_updates"),
                                         table_dir or new_output_dir(spark, "customers"))


def customer_history(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Bring the stored versions of every customer, each with its validity interval, up to date with the feed."""
    return changes.update_customer_history(_table(spark, data_dir, "customers"), _table(spark, data_dir, "customer_updates"),
                                           table_dir or new_output_dir(spark, "customer-history"))


def erase_deleted_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all tables without deleted customers' personal data; count the rows changed and left."""
    tables = {name: _table(spark, data_dir, name) for name in erasure.TABLES}
    return erasure.erase_deleted_customers(spark, tables, out_dir or new_output_dir(spark, "erased"))


def merge_line_corrections(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                           batches_per_commit: int | None = None) -> DataFrame:
    """Upsert the delivered line batches, in delivery order, into a line table; return the table."""
    return changes.apply_line_batches(spark, _table(spark, data_dir, "invoice_lines"),
                                      table_dir or new_output_dir(spark, "line-table"), batches_per_commit)


def sales_at_order_time(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Store current lines with their customer's name and country as of the order day."""
    history = changes.customer_history(_table(spark, data_dir, "customers"),
                                       _table(spark, data_dir, "customer_updates"))
    return replace_table(changes.sales_at_order_time(_current(spark, data_dir), history),
                         table_dir or new_output_dir(spark, "sales-at-order-time"))


def refresh_sales_cube(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Apply new delivery batches to the stored sales per day, product and country; return the table."""
    return cube.refresh_sales_cube(spark, _table(spark, data_dir, "invoice_lines"),
                                   _table(spark, data_dir, "customers"),
                                   table_dir or new_output_dir(spark, "sales-cube"))


def withdraw_delivery_files(spark: SparkSession, data_dir: str, since: str = "2025-11-01", until: str = "2025-12-01",
                            table_dir: str | None = None, cube_dir: str | None = None) -> DataFrame:
    """Take files that arrived in a period back out of the stored sales and the sales cube; list the lines changed."""
    lines = _table(spark, data_dir, "invoice_lines")
    faulty = store_once(changes.faulty_batches(lines, since, until))
    replace_table(current_lines(lines.join(faulty, "batch_id", "left_anti")).select(*lines.columns),
                  table_dir or new_output_dir(spark, "sales"))
    cube_dir = cube_dir or new_output_dir(spark, "sales-cube")
    refresh_sales_cube(spark, data_dir, cube_dir)
    cube.withdraw_from_cube(spark, lines.join(faulty, "batch_id", "left_semi"), cube_dir)
    return changes.withdrawn_lines(lines, faulty)


def refresh_warehouse_and_report(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge everything delivered into the stored sales tables and publish them with a new dashboard report."""
    tables = {name: _table(spark, data_dir, name) for name in TABLE_NAMES}
    return warehouse.refresh_warehouse(tables, table_dir or new_output_dir(spark, "warehouse"))


# Synthetic tables -------------------------------------------------------------------

def generate_customers(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A synthetic stand-in for every customer id of the customers table."""
    return gen.generate_customers(_table(spark, data_dir, "customers"), seed)


def generate_products(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A synthetic stand-in for every product id of the products table."""
    return gen.generate_products(_table(spark, data_dir, "products"), seed)


def pareto_weights(spark: SparkSession, data_dir: str, alpha: float = 1.5, seed: int = 42) -> DataFrame:
    """Heavy-tailed purchase weight and share of every customer."""
    return gen.pareto_weights(_table(spark, data_dir, "customers"), alpha, seed)


def weighted_sample(spark: SparkSession, data_dir: str, n: int = 15000, seed: int = 42) -> DataFrame:
    """Customers drawn with replacement in proportion to their Pareto weight."""
    weights = gen.pareto_weights(_table(spark, data_dir, "customers"), seed=seed)
    return gen.weighted_sample(weights.select("customer_id", "weight"), n, seed)


def generate_transactions(spark: SparkSession, data_dir: str, n: int = 15000, seed: int = 42) -> DataFrame:
    """Synthetic transactions over the given customers and products."""
    return gen.generate_transactions(_table(spark, data_dir, "customers"),
                                     _table(spark, data_dir, "products"), n, seed)


def generate_retail_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           n_t: int = 15000, seed: int = 42) -> DataFrame:
    """Synthetic customers, products and transactions written as header CSV folders."""
    return gen.generate_retail_tables(spark, _table(spark, data_dir, "customers"),
                                      _table(spark, data_dir, "products"),
                                      out_dir or new_output_dir(spark, "generated"), n_t, seed)


def generate_load_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         database: str | None = None, seed: int = 42) -> DataFrame:
    """Generate stand-in tables as CSV, load them into the catalog and report on what was loaded.

    The report is the document ``out_dir``/report.json; a later run replaces
    it and the catalog tables.
    """
    return demo.generate_load_report(spark, _table(spark, data_dir, "customers"), _table(spark, data_dir, "products"),
                                     out_dir or new_output_dir(spark, "demo"), database or _fresh_name("demo"), seed)


# Models --------------------------------------------------------------------------------

def rfm_kmeans_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """k-means clusters of buyers on standardised RFM values."""
    return models.rfm_kmeans_clusters(_current(spark, data_dir), k)


def churn_propensity(spark: SparkSession, data_dir: str, cutoff: str = "2025-06-30") -> DataFrame:
    """Every buyer's probability of not buying in the six months after the cutoff."""
    return models.churn_propensity(_current(spark, data_dir), _table(spark, data_dir, "customers"), cutoff)


def lifetime_value_forecast(spark: SparkSession, data_dir: str, horizon_months: int = 12) -> DataFrame:
    """Forecast revenue of every buyer over the next twelve months."""
    return models.lifetime_value_forecast(_current(spark, data_dir), _table(spark, data_dir, "customers"),
                                          horizon_months)


def category_demand_forecast(spark: SparkSession, data_dir: str, horizon_months: int = 6) -> DataFrame:
    """Forecast monthly units per category after the data ends."""
    return models.category_demand_forecast(_current(spark, data_dir), _table(spark, data_dir, "products"),
                                           horizon_months)


def product_recommendations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Catalog products each buyer has not bought, ranked by co-purchase confidence."""
    catalog_ids = _table(spark, data_dir, "products").select("product_id")
    return models.product_recommendations(_current(spark, data_dir).join(catalog_ids, "product_id", "left_semi"), k)


# Further reports ------------------------------------------------------------------------

def rfm_score_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers and revenue per recency/frequency score cell."""
    return cust.rfm_score_grid(cust.rfm_scores(_current(spark, data_dir)))


def second_purchase_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first-purchase month: returning buyers and median days to their second purchase day."""
    return cust.second_purchase_lag(_current(spark, data_dir))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold and returned units and the return rate of every product."""
    return rev.product_return_rates(_current(spark, data_dir), _table(spark, data_dir, "products"))
