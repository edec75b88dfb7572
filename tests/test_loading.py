"""Loading, ingestion restarts, batch corrections, CSV and JDBC round trips, catalog tables."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from salesmetrics import jobs
from salesmetrics.functions.parsing import parse_value
from salesmetrics.operators import changes
from salesmetrics.operators.lines import current_lines
from salesmetrics.sources import catalog, files
from salesmetrics.schema import CUSTOMERS
from tests.conftest import data_dir
from tests.fixture_tables import frames


def _raw(spark, rows):
    return spark.createDataFrame(
        [("f1.csv", i + 2, *[None if v is None else str(v) for v in r]) for i, r in enumerate(rows)],
        "source_file string, line_number long, invoice_id string, customer_id string, product_id string, "
        "quantity string, unit_price string, order_date string, revenue string")


NOTHING = {"customers": 0, "products": 0, "transactions": 0}


def test_delivered_then_clean_rows(spark):
    loaded = {(r.batch, r.table_name): r.rows_loaded
              for r in jobs.load_retail_tables(spark, data_dir("sf0.001")).collect()}
    assert {t: loaded["delivered", t] for t in NOTHING} == NOTHING
    assert all(loaded["clean", t] > 0 for t in NOTHING)


def test_create_schema_lists_columns(spark):
    path = data_dir("sf0.001")
    listing = jobs.create_retail_schema(spark, path, database=f"t_{uuid.uuid4().hex[:8]}").collect()
    got = [(r.table_name, r.position, r.column_name, r.data_type) for r in listing]
    assert got[:4] == [("customers", 1, "customer_id", "bigint"), ("customers", 2, "customer_name", "string"),
                       ("customers", 3, "country", "string"), ("customers", 4, "signup_date", "date")]
    assert ("transactions", 7, "revenue", "decimal(10,2)") in got and len(got) == 15


def test_line_corrections_resume(spark, tmp_path):
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/invoice_lines.parquet")
    table = str(tmp_path / "lines")
    changes.apply_line_batches(spark, lines, table, batches_per_commit=3000, max_commits=2)
    resumed = changes.apply_line_batches(spark, lines, table, batches_per_commit=3000)
    want = sorted(current_lines(lines).collect())
    assert sorted(resumed.collect()) == want
    again = changes.apply_line_batches(spark, lines, table, batches_per_commit=3000)
    assert sorted(again.collect()) == want


def test_later_deliveries_are_applied_whatever_the_commit_size(spark, tmp_path):
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/invoice_lines.parquet")
    table = str(tmp_path / "lines")
    early = lines.where(F.crc32(F.col("batch_id").cast("binary")) % 3 > 0)
    got = changes.apply_line_batches(spark, early, table)
    assert sorted(got.collect()) == sorted(current_lines(early).collect())
    changes.apply_line_batches(spark, lines, table, batches_per_commit=700, max_commits=1)
    got = changes.apply_line_batches(spark, lines, table, batches_per_commit=2500)
    assert sorted(got.collect()) == sorted(current_lines(lines).collect())


def test_line_table_compaction(spark, tmp_path):
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/invoice_lines.parquet")
    table = str(tmp_path / "lines")
    got = changes.apply_line_batches(spark, lines, table, batches_per_commit=2000, compact_every=2)
    assert sorted(got.collect()) == sorted(current_lines(lines).collect())
    changes.compact_line_table(spark, table)
    assert sorted(changes.read_line_table(spark, table).collect()) == sorted(current_lines(lines).collect())


@pytest.mark.parametrize("text, kind", [("12\n", "int"), ("12\n", "bigint"), ("1.50\n", "decimal(10,2)"), ("2024-01-02\n", "date")])
def test_values_with_a_line_feed_do_not_parse(spark, text, kind):
    values = spark.createDataFrame([(text,), (text.strip(),)], "v string").select(parse_value("v", kind).isNull())
    assert [r[0] for r in values.collect()] == [True, False]


def test_csv_round_trip_keeps_text(spark, tmp_path):
    # Made-up awkward names: quotes, commas, tabs, new lines, spaces, empty and null.
    rows = [(1, 'O\'Neil, "Jr"', "  Spain ", dt.date(2024, 2, 29)), (2, "", None, None),
            (3, None, "", dt.date(2023, 1, 1)), (4, "tab\there\nand line", "Ωmega", dt.date(2024, 1, 1)),
            (5, "x" * 300, "\\back\\slash", dt.date(2024, 1, 2))]
    df = spark.createDataFrame(rows, CUSTOMERS)
    out = str(tmp_path / "csv")
    files.write_csv(df, out)
    back = files.read_csv(spark, out, CUSTOMERS)
    assert sorted(back.collect()) == sorted(df.collect())


def test_damaged_csv_records_are_listed_with_their_file(spark, tmp_path):
    # Made-up good and damaged records, in two files.
    folder = tmp_path / "csv"
    folder.mkdir()
    header = "customer_id,customer_name,country,signup_date\n"
    (folder / "a.csv").write_text(header + '1,"Ann, ""A""",,2024-01-02\n2,x\n3,"two\nlines","",\n4,x,y,2025-02-30\n')
    (folder / "b.csv").write_text(header + "5,x,y,2025-01-01,z\n6,Bo,Spain,2024-02-29\nseven,x,y,2025-01-01\n")
    rows, bad = files.salvage_csv(spark, str(folder), CUSTOMERS, str(tmp_path / "out"))
    name = F.element_at(F.split("source_file", "/"), -1)
    assert sorted(map(tuple, rows.withColumn("source_file", name).collect())) == [
        (1, 'Ann, "A"', None, dt.date(2024, 1, 2), "a.csv"), (3, "two\nlines", "", None, "a.csv"),
        (6, "Bo", "Spain", dt.date(2024, 2, 29), "b.csv")]
    assert sorted(map(tuple, bad.withColumn("source_file", name).collect())) == [
        ("2,x", "a.csv"), ("4,x,y,2025-02-30", "a.csv"), ("5,x,y,2025-01-01,z", "b.csv"),
        ("seven,x,y,2025-01-01", "b.csv")]
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
        files.read_csv(spark, str(folder), CUSTOMERS).collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_and_jdbc_round_trips_on_tables(spark, folder):
    path = data_dir(folder)
    want = sorted(spark.read.parquet(f"{path}/customers.parquet").select(*CUSTOMERS.fieldNames()).collect())
    assert sorted(jobs.customers_csv_round_trip(spark, path).collect()) == want
    assert sorted(jobs.customers_jdbc_round_trip(spark, path).collect()) == want


def test_clustered_table_and_snapshots(spark):
    path = data_dir("sf0.01")
    table = f"clustered_{uuid.uuid4().hex[:8]}"
    back = jobs.write_clustered_lines(spark, path, table=table)
    cur = jobs.current_invoice_lines(spark, path)
    assert sorted(back.drop("order_year").collect()) == sorted(cur.collect())
    year = spark.table(table).where("order_year = 2024")
    assert year.count() == cur.where(F.year("order_date") == 2024).count()
    snap_table = f"snap_{uuid.uuid4().hex[:8]}"
    first = jobs.publish_rfm_segments(spark, path, table=snap_table).count()
    second = jobs.publish_rfm_segments(spark, path, table=snap_table).count()
    assert first == second == spark.table(snap_table).count()


def test_clustered_lines_are_not_shuffled_per_customer(spark):
    """One customer holds a third of these made-up lines."""
    lines = spark.range(9000).select(
        F.floor(F.col("id") / 2).alias("invoice_id"), F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 500).alias("customer_id"),
        (F.col("id") % 40).alias("product_id"), F.date_add(F.lit(dt.date(2024, 6, 1)), (F.col("id") % 400).cast("int")).alias("order_date"))
    table = catalog.write_clustered(lines, f"clustered_{uuid.uuid4().hex[:8]}", buckets=16)
    per_customer = table.groupBy("customer_id").agg(F.count_distinct("invoice_id").alias("orders"))
    customers = spark.range(500).select(F.col("id").alias("customer_id"), F.lit("x").alias("name"))
    joined = table.join(customers.hint("merge"), "customer_id")
    for found, shuffled in [(per_customer, 0), (joined, 1)]:
        text = found._jdf.queryExecution().executedPlan().toString()
        assert text.count("Exchange hashpartitioning") == shuffled, text
    want = lines.groupBy("customer_id").agg(F.count_distinct("invoice_id").alias("orders"))
    assert sorted(per_customer.collect()) == sorted(want.collect()) and joined.count() == 9000
    # The busy customer's lines come from more than one task.
    files = table.where("customer_id = 7 AND order_year = 2024").select(F.input_file_name()).distinct().count()
    assert files > 1


def test_snapshots_of_other_dates_stay(spark):
    table = f"snap_{uuid.uuid4().hex[:8]}"
    rows = spark.createDataFrame([(dt.date(2024, 1, 1), 1), (dt.date(2024, 2, 1), 2)], "day date, n int")
    first, second = rows.where("n = 1"), rows.where("n = 2")
    for snapshot in (first, second, first):
        catalog.publish_snapshot(snapshot, table, "day")
    assert sorted(map(tuple, spark.table(table).select("day", "n").collect())) == sorted(map(tuple, rows.collect()))


def test_customer_history_does_not_depend_on_partition_size(spark):
    path = data_dir("odd")
    customers = spark.read.parquet(f"{path}/customers.parquet")
    updates = spark.read.parquet(f"{path}/customer_updates.parquet")
    one = changes.customer_history(customers, updates).collect()
    many = changes.customer_history(customers, updates, rows_per_partition=200).collect()
    assert sorted(one) == sorted(many) and len(one) > customers.count()


def test_generic_key_and_reference_checks(spark):
    from salesmetrics.operators import quality
    customers, products, lines = frames(spark)
    tx = lines.drop("line_no", "ingested_at", "batch_id")
    assert quality.key_violations(tx, ["invoice_id"]).count() == 0
    repeated = tx.unionByName(tx.where("invoice_id = 10001"))
    assert [tuple(r) for r in quality.key_violations(repeated, ["invoice_id"]).collect()] == [(10001, 2)]
    # Loading the same batch again: every key already exists.
    assert quality.key_violations(tx, ["invoice_id"], existing=tx).count() == 14
    bad = tx.unionByName(spark.createDataFrame(
        [(20001, 99, 4, 1, None, None, None)], tx.schema))
    assert [r.customer_id for r in quality.orphans(bad, customers, "customer_id").collect()] == [99]
    assert quality.orphans(bad, products, "product_id").count() == 0


def test_column_checks_of_any_table(spark):
    from salesmetrics.operators.quality import table_violations
    rows = spark.createDataFrame([("abc", "2", None), ("\U0001f600\U0001f600", "2.0", 1), (None, " ", 2), ("abcd", None, 3)],
                                 "name string, size string, n int")
    found = table_violations(rows, {"name": 2, "size": "int", "n": None}).collect()
    assert sorted(map(tuple, found)) == [("n", "missing", 1), ("name", "missing", 1), ("name", "too_long", 2),
                                         ("size", "missing", 2), ("size", "type", 1)]
