"""Readers: line tables (Parquet), plain text files, lookups and the file inventory."""

from lineflow.sources.tables import LINE_TABLES, distinct_lines, distinct_wide_lines, line_table
from lineflow.sources.text_files import read_lookup, read_text_lines
from lineflow.sources.inventory import data_file_inventory, line_file_inventory

__all__ = [
    "LINE_TABLES",
    "data_file_inventory",
    "distinct_lines",
    "distinct_wide_lines",
    "line_file_inventory",
    "line_table",
    "read_lookup",
    "read_text_lines",
]
