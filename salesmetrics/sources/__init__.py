"""Readers and writers: Parquet folders, CSV, JDBC, catalog tables, JSON."""
