"""The JSON report document and the chart datasets as written files."""

import glob
import json
import os
import uuid

from pyspark.sql import functions as F

from salesmetrics.plans import demo, report
from tests.fixture_tables import frames


def test_one_json_document_with_integer_counts_is_replaced(spark, tmp_path):
    customers, products, lines = frames(spark)
    out = str(tmp_path / "report.json")
    report.write_dashboard_json(report.dashboard_payload(lines, products, customers), out)
    assert report.read_dashboard_json(spark, out).first().kpis.total_orders == 14
    changed = report.dashboard_payload(lines.where(F.col("invoice_id") != 10001), products, customers)
    report.write_dashboard_json(changed, out)
    assert report.read_dashboard_json(spark, out).first().kpis.total_orders == 13
    assert [p for p in os.listdir(tmp_path) if not p.startswith(".")] == ["report.json"]
    doc = json.loads(open(out).read())
    assert isinstance(doc["kpis"]["total_orders"], int) and isinstance(doc["rfm_segments"][0]["count"], int)
    assert doc["top_products"]["Toys"] == []


def test_generated_files_are_loaded_and_reported(spark, tmp_path):
    customers, products, _ = frames(spark)
    first = demo.generate_load_report(spark, customers, products, str(tmp_path), f"demo_{uuid.uuid4().hex[:8]}")
    rows = {(r.section, r.group_key, r.label): r.value for r in first.collect()}
    assert [rows["loaded", "", t] for t in ("customers", "products", "transactions")] == [7, 5, 131]
    assert rows["kpis", "", "total_orders"] == 131
    for section in ("monthly_trend", "by_category", "by_country"):
        assert sum(v for (s, _, _), v in rows.items() if s == section) == rows["kpis", "", "total_revenue"]


def test_each_chart_is_its_own_dataset(spark, tmp_path):
    customers, products, lines = frames(spark)
    charts = report.chart_data(lines, products, customers)
    written = report.write_chart_data(charts, str(tmp_path / "charts"))["charts"]
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(written, "chart=*")))
    assert folders == ["chart=monthly_revenue", "chart=revenue_by_category", "chart=revenue_by_country",
                       "chart=segments", "chart=top_products"]
    top = spark.read.parquet(os.path.join(written, "chart=top_products")).orderBy("position").collect()
    assert [r.label for r in top] == ["Radio", "Lamp", "Lamp", "Atlas"]
