"""Readers and writers: registry tables, CSV, Parquet and spreadsheet workbooks."""

from carelake.sources.tables import RAW_TABLES, read_raw_table, read_raw_tables

__all__ = ["RAW_TABLES", "read_raw_table", "read_raw_tables"]
