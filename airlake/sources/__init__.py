"""Readers: lake tables, CSV exports, partitioned and loose Parquet files, catalog tables and the weather API."""
