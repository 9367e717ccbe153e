"""Readers for the event tables, as batch scans or incremental file streams."""

from tidemark.sources.tables import SCHEMAS, read_table, stream_table, table_path

__all__ = ["SCHEMAS", "read_table", "stream_table", "table_path"]
