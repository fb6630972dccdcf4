"""Readers and writers: landed Parquet tables, JSON payloads, JDBC databases."""

from sprintlake.sources.tables import TrackerTables, read_table

__all__ = ["TrackerTables", "read_table"]
