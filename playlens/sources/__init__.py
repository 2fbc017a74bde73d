"""Readers and writers: Parquet tables, log text, numbered lines, sinks, fetches."""

from playlens.sources.tables import read_table, shared_dir, table_path

__all__ = ["read_table", "shared_dir", "table_path"]
