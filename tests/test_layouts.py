"""Output columns and types of the jobs (the published layout of each report)."""

import pytest

from salesmetrics import jobs
from tests.conftest import data_dir

EXPECTED = {
    "top_products": "product_id bigint, product_name string, category string, units_sold bigint, total_revenue decimal(20,2)",
    "top_products_per_category": "category string, rank int, product_id bigint, product_name string, total_revenue decimal(20,2)",
    "monthly_revenue": "order_month string, num_orders bigint, monthly_revenue decimal(20,2)",
    "revenue_by_category": "category string, num_orders bigint, total_revenue decimal(20,2), avg_order_value decimal(20,2)",
    "revenue_by_country": "country string, num_customers bigint, total_revenue decimal(20,2)",
    "kpi_summary": "total_revenue decimal(20,2), total_customers bigint, total_orders bigint, avg_order_value decimal(20,2)",
    "monthly_revenue_by_country": "order_month string, country string, num_orders bigint, revenue decimal(20,2)",
    "monthly_revenue_by_category": "order_month string, category string, num_orders bigint, units bigint, revenue decimal(20,2)",
    "revenue_rollup": "level string, category string, country string, num_orders bigint, revenue decimal(20,2)",
    "monthly_growth": "order_month string, revenue decimal(20,2), prev_revenue decimal(20,2), mom_pct double, last_year_revenue decimal(20,2), yoy_pct double",
    "cumulative_revenue": "order_month string, revenue decimal(20,2), cumulative_revenue decimal(20,2)",
    "invoice_value_by_month": "order_month string, invoices bigint, revenue decimal(20,2), avg_invoice_value decimal(20,2), avg_lines_per_invoice double",
    "returns_by_category": "category string, return_lines bigint, returned_units bigint, returned_value decimal(20,2), sold_units bigint, return_rate double",
    "daily_sales_summary": "order_date date, orders bigint, buyers bigint, units bigint, revenue decimal(20,2), return_lines bigint",
    "invoice_summary": "invoice_id bigint, line_count bigint, units bigint, invoice_revenue decimal(20,2), first_order_date date",
    "price_discounts_by_category": "category string, discounted_lines bigint, discount_value decimal(21,2), avg_discount_pct double",
    "line_revenue": "invoice_id bigint, line_no int, product_id bigint, quantity int, list_price decimal(10,2), derived_revenue decimal(21,2)",
    "revenue_mismatches": "invoice_id bigint, line_no int, quantity int, unit_price decimal(10,2), revenue decimal(10,2), expected_revenue decimal(21,2), difference decimal(22,2)",
    "rfm_metrics": "customer_id bigint, recency_days int, frequency bigint, monetary decimal(20,2)",
    "rfm_scores": "customer_id bigint, recency_days int, frequency bigint, monetary decimal(20,2), r_score int, f_score int, m_score int",
    "rfm_segments": "customer_id bigint, recency_days int, frequency bigint, monetary decimal(20,2), r_score int, f_score int, m_score int, rfm_total int, customer_segment string",
    "segment_distribution": "segment string, count bigint, pct double",
    "churn_risk_customers": "customer_id bigint, customer_name string, last_order_date date, total_orders bigint, lifetime_value decimal(20,2), days_since_last_order int",
    "top_customers": "customer_id bigint, customer_name string, country string, total_orders bigint, lifetime_value decimal(20,2)",
    "customer_summary": "customer_id bigint, customer_name string, country string, first_order_date date, last_order_date date, orders bigint, lifetime_value decimal(20,2), returned_units bigint",
    "rfm_segments_by_country": "country string, segment string, customers bigint",
    "segment_migration": "from_segment string, to_segment string, customers bigint",
    "new_vs_returning_by_month": "order_month string, new_customers bigint, returning_customers bigint",
    "cohort_retention": "cohort_month string, month_offset int, cohort_size bigint, active_customers bigint, retention double",
    "purchase_intervals": "customer_id bigint, purchase_days bigint, mean_gap_days double, median_gap_days double",
    "customer_concentration": "top_pct int, top_customers bigint, revenue_share double",
    "primary_key_violations": "invoice_id bigint, line_no int, occurrences bigint, versions bigint",
    "foreign_key_violations": "invoice_id bigint, line_no int, customer_id bigint, product_id bigint, missing_customer boolean, missing_product boolean",
    "data_quality_report": "check string, count bigint",
    "late_arrival_report": "order_month string, lines bigint, late_lines bigint, late_revenue decimal(20,2), max_delay_hours bigint",
    "parse_upload_rows": "source_file string, line_number bigint, invoice_id bigint, customer_id bigint, product_id bigint, quantity int, unit_price decimal(10,2), order_date date, revenue decimal(10,2)",
    "quarantine_upload_rows": "source_file string, line_number bigint, reason string, invoice_id string, customer_id string, product_id string, quantity string, unit_price string, order_date string, revenue string",
    "column_violations": "table_name string, column_name string, rule string, violations bigint",
    "product_pairs": "product_a bigint, product_b bigint, invoices bigint, support double, confidence double",
    "copurchase_components": "product_id bigint, component_id bigint, component_size bigint",
    "approx_distinct_buyers_by_month": "order_month string, approx_buyers bigint",
    "approx_monetary_quartiles": "fraction double, value decimal(20,2)",
    "approx_top_products": "product_id bigint, approx_lines bigint",
    "approx_median_line_revenue": "category string, median_revenue decimal(10,2), p90_revenue decimal(10,2)",
    "duplicate_customer_names": "normalized_name string, customers bigint, customer_ids array<bigint>",
    "country_variants": "country_key string, variants array<string>, customers bigint",
    "apply_customer_updates": "customer_id bigint, customer_name string, country string, signup_date date",
    "customer_history": "customer_id bigint, version int, customer_name string, country string, valid_from timestamp, valid_to timestamp, is_current boolean",
    "churn_propensity": "customer_id bigint, churn_probability double",
    "generate_customers": "customer_id bigint, customer_name string, country string, signup_date date",
    "generate_products": "product_id bigint, product_name string, category string, unit_price decimal(10,2)",
    "pareto_weights": "customer_id bigint, weight bigint, share double",
    "weighted_sample": "draw_id bigint, customer_id bigint",
    "generate_transactions": "invoice_id bigint, customer_id bigint, product_id bigint, quantity int, unit_price decimal(10,2), order_date date, revenue decimal(10,2)",
    "dashboard_payload": "kpis struct<total_revenue:decimal(20,2),total_customers:bigint,total_orders:bigint,avg_order_value:decimal(20,2)>, top_products map<string,array<struct<label:string,value:decimal(20,2)>>>, monthly_trend array<struct<label:string,value:decimal(20,2)>>, by_category array<struct<label:string,value:decimal(20,2)>>, by_country array<struct<label:string,value:decimal(20,2)>>, rfm_segments array<struct<segment:string,count:bigint,pct:double>>",
    "export_dashboard_json": "section string, group_key string, position int, label string, value decimal(20,2)",
    "chart_data_reports": "chart string, position int, label string, value decimal(20,2)",
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_output_layout(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == EXPECTED[name]
