"""Readers for the input tables and writers for job outputs."""

from mailmetrics.sources.tables import load_tables, scan_table
from mailmetrics.sources.files import (
    append_rows, has_marker, read_table, stage_table, write_marker, write_table,
)

__all__ = ["load_tables", "scan_table", "append_rows", "has_marker", "read_table",
           "stage_table", "write_marker", "write_table"]
