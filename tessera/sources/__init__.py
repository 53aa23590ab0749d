"""Batch sources: Parquet tables, text, JSON, CSV, SQL on files, JDBC and the catalog."""
from tessera.sources.files import query_file, read_csv, read_json, read_parquet, read_table, read_text

__all__ = [
    "query_file",
    "read_csv",
    "read_json",
    "read_parquet",
    "read_table",
    "read_text",
]
