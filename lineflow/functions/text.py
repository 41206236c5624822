"""Text helpers: case folding, CR handling and record rendering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_case(text: Column | str) -> Column:
    """Locale-independent full Unicode lower-casing.

    Spark's ``lower`` applies the default case mapping with context, so a capital dotted I
    becomes ``i`` plus a combining dot and a word-final capital sigma becomes a final sigma.
    """
    return F.lower(_col(text))


def strip_one_cr(text: Column | str) -> Column:
    """Remove a single trailing carriage return."""
    return F.regexp_replace(_col(text), "\r\\z", "")


def format_record(columns: Sequence[Column | str], sep: str = "\t", null_text: str = "null") -> Column:
    """Render columns as one delimited line; a NULL value prints as ``null_text``.

    ``concat_ws`` skips NULLs, which would shift later columns, so each value is coalesced
    first.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(null_text)) for c in columns]
    return F.concat_ws(sep, *parts)
