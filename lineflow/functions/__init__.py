"""Column expressions shared by every parser and query."""

from lineflow.functions.fields import field, field_from_end, n_fields, split_fields, join_fields
from lineflow.functions.parse import (
    epoch_millis_ts,
    epoch_seconds_ts,
    is_strict_integer,
    strict_int,
    strict_long,
    two_place_decimal,
    utc_date,
    utc_hour,
)
from lineflow.functions.text import fold_case, format_record, strip_one_cr

__all__ = [
    "epoch_millis_ts",
    "epoch_seconds_ts",
    "field",
    "field_from_end",
    "fold_case",
    "format_record",
    "is_strict_integer",
    "join_fields",
    "n_fields",
    "split_fields",
    "strict_int",
    "strict_long",
    "strip_one_cr",
    "two_place_decimal",
    "utc_date",
    "utc_hour",
]
