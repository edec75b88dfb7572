"""Jobs that keep a table: what is stored, and what a second run changes."""

from pyspark.sql import functions as F

from salesmetrics import jobs
from salesmetrics.operators import changes
from salesmetrics.sources.stored import replace_table, stored_table
from salesmetrics.sources.tables import read_table, read_tables
from tests.conftest import data_dir


def test_a_table_can_be_replaced_from_itself(spark, tmp_path):
    table = str(tmp_path / "t")
    assert stored_table(spark, table) is None
    replace_table(spark.range(3), table)
    replace_table(stored_table(spark, table).where("id > 0"), table)
    assert sorted(r.id for r in stored_table(spark, table).collect()) == [1, 2]


def test_applying_the_same_changes_again_changes_nothing(spark, tmp_path):
    path, table = data_dir("odd"), str(tmp_path / "customers")
    first = sorted(jobs.apply_customer_updates(spark, path, table).collect())
    assert sorted(jobs.apply_customer_updates(spark, path, table).collect()) == first
    assert sorted(stored_table(spark, table).collect()) == first


def test_a_feed_in_parts_leads_to_the_same_tables(spark, tmp_path):
    """Parts may come in any order: an older event in a later part changes neither table."""
    customers, updates = read_tables(spark, data_dir("sf0.01"), "customers", "customer_updates")
    parts = [updates.where(F.crc32(F.col("change_id").cast("string").cast("binary")) % 3 == n) for n in range(3)]
    for update, whole in [(changes.update_customer_table, changes.apply_customer_updates),
                          (changes.update_customer_history, changes.customer_history)]:
        want, table = sorted(whole(customers, updates).collect(), key=str), str(tmp_path / update.__name__)
        for part in [parts[2], parts[0], parts[1], parts[0]]:
            got = update(customers, part, table)
        assert sorted(got.collect(), key=str) == want


def test_erased_tables_keep_sales_and_stay_as_they_are(spark, tmp_path):
    path, out = data_dir("sf0.001"), str(tmp_path / "erased")
    counts = {r.table_name: r for r in jobs.erase_deleted_customers(spark, path, out).collect()}
    assert counts["customers"].rows_changed > 0 and counts["invoice_lines"].rows_changed > 0

    def sales(folder):
        return sorted(read_table(spark, folder, "invoice_lines").groupBy("invoice_id").agg(
            F.count("*"), F.sum("quantity"), F.sum("revenue")).collect())

    assert sales(path) == sales(out)
    again = jobs.erase_deleted_customers(spark, out, str(tmp_path / "again")).collect()
    assert {r.table_name: (r.rows_changed, r.rows_left) for r in again} == {
        name: (0, r.rows_left) for name, r in counts.items()}
