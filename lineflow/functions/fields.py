"""The tab split rule as Spark column expressions.

A line's fields are the line split on a separator with *trailing* empty fields dropped:
``"a\\tb\\t\\t"`` has two fields, a line of only tabs has none, and an empty line has one
empty field. Leading and interior empty fields are kept. Nothing is trimmed, quoted or
unescaped, so spaces and carriage returns stay inside fields.

Spark's ``split`` keeps trailing empties, so the rule strips the trailing separators first
(``rtrim`` with the separator as the trim character, which leaves a final CR alone) and
then splits with limit -1. All of it stays inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"
_REGEX_META = set(".$|()[]{}^?*+\\")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, sep: str = TAB, keep_trailing: bool = False) -> Column:
    """Array of fields of ``line`` under the split rule (``keep_trailing`` keeps empties).

    A one-character separator (the usual tab) uses ``rtrim`` to drop the trailing run and
    Spark's non-regex split fast path; longer separators are regex-quoted.
    """
    line = _col(line)
    if len(sep) == 1:
        pattern = sep if sep not in _REGEX_META else re.escape(sep)
        stripped = F.rtrim(line, F.lit(sep))
    else:
        pattern = re.escape(sep)
        stripped = F.regexp_replace(line, f"(?:{pattern})+\\z", "")
    if keep_trailing:
        return F.split(line, pattern, -1)
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def n_fields(fields: Column | str) -> Column:
    """Number of fields as an int."""
    return F.size(_col(fields)).cast("int")


def field(fields: Column | str, index: int) -> Column:
    """0-based field ``index``; NULL when the row is too short (never raises)."""
    return F.get(_col(fields), index)


def field_from_end(fields: Column | str, k: int) -> Column:
    """The ``k``-th field counted from the end (``k=1`` is the last); NULL if too short."""
    return F.try_element_at(_col(fields), F.lit(-k))


def join_fields(fields: Column | str, sep: str = TAB) -> Column:
    """Inverse of the split: the fields joined by ``sep``."""
    return F.array_join(_col(fields), sep)
