"""Typed readers and writers of the stored tables."""

from civicflow.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
