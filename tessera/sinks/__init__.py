"""Sinks: text, JSON and Parquet files, partitioned and bucketed catalog tables, JDBC,
and tables kept up to date by streams."""
from tessera.sinks.stream_tables import StreamTable, append_batch, appended_rows, latest_rows, not_stored

__all__ = [
    "StreamTable",
    "append_batch",
    "appended_rows",
    "latest_rows",
    "not_stored",
]
