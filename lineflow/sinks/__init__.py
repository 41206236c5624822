"""Writers for delimited text lines and tables, with output-path safety checks."""

from lineflow.sinks.text import check_new_folder, check_output_path, check_replaceable, write_delimited, write_partitioned_text
from lineflow.sinks.tables import append_new, read_existing, replace_partitions, upsert_partitions, write_table

__all__ = [
    "append_new",
    "check_new_folder",
    "check_output_path",
    "check_replaceable",
    "read_existing",
    "replace_partitions",
    "upsert_partitions",
    "write_delimited",
    "write_partitioned_text",
    "write_table",
]
