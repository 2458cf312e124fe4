"""Readers and writers: declared-schema Parquet and CSV tables."""

from hallmark.sources.tables import read_table, table_path
from hallmark.sources.csv import read_csv, write_csv

__all__ = ["read_table", "table_path", "read_csv", "write_csv"]
