"""Sales and customer analytics on Spark.

Composable functions from DataFrames to DataFrames: current-line
reduction of a delivered fact table, revenue reports, RFM segmentation,
churn detection, data-quality checks, validated loading, change-feed
merges, streaming reports, synthetic table generation and a dashboard
report export.  ``salesmetrics.jobs`` wires them to Parquet folders.
"""

__version__ = "0.1.0"
