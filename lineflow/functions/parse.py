"""Strict typing of text fields.

Spark's casts are lenient (``cast(" 12" as bigint)`` is 12), so every integer is guarded by
an ASCII regex before ``try_cast``. The result is NULL for anything that is not an optionally
signed run of digits fitting the target type; callers turn NULL into a quarantine reason.
Anchors are ``\\A``/``\\z`` so a trailing CR or LF never slips through ``$``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_INTEGER = r"\A[+-]?[0-9]+\z"
EPOCH_MILLIS_WITH_SPACE = r"\A[0-9]+ \z"
TWO_PLACE_DECIMAL = r"\A[0-9]+\.[0-9]{2}\z"

# Largest magnitudes that Spark's microsecond timestamps can hold.
_MAX_EPOCH_MILLIS = 9_223_372_036_854_775
_MAX_EPOCH_SECONDS = 9_223_372_036_854


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_strict_integer(text: Column | str) -> Column:
    """True when ``text`` is ``[+-]?[0-9]+`` (NULL text gives false)."""
    return F.coalesce(_col(text).rlike(STRICT_INTEGER), F.lit(False))


def strict_long(text: Column | str) -> Column:
    """``text`` as bigint when it is a strict integer that fits 64 bits, else NULL."""
    text = _col(text)
    return F.when(is_strict_integer(text), text.try_cast("bigint"))


def strict_int(text: Column | str) -> Column:
    """``text`` as int when it is a strict integer that fits 32 bits, else NULL."""
    text = _col(text)
    return F.when(is_strict_integer(text), text.try_cast("int"))


def epoch_millis_ts(text: Column | str) -> Column:
    """Digits followed by exactly one space, read as epoch milliseconds; else NULL."""
    text = _col(text)
    ms = F.when(
        F.coalesce(text.rlike(EPOCH_MILLIS_WITH_SPACE), F.lit(False)),
        F.rtrim(text).try_cast("bigint"),
    )
    return F.when(ms <= F.lit(_MAX_EPOCH_MILLIS), F.timestamp_millis(ms))


def epoch_seconds_ts(text: Column | str) -> Column:
    """A strict integer read as epoch seconds; NULL when absent or not an integer."""
    s = strict_long(text)
    return F.when(s.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), F.timestamp_seconds(s))


def two_place_decimal(text: Column | str, precision: int = 12) -> Column:
    """``digits.dd`` as ``decimal(precision, 2)``; NULL when malformed or too wide."""
    text = _col(text)
    return F.when(
        F.coalesce(text.rlike(TWO_PLACE_DECIMAL), F.lit(False)),
        text.try_cast(f"decimal({precision},2)"),
    )


def utc_hour(ts: Column | str) -> Column:
    """``ts`` truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / F.lit(3600)) * F.lit(3600))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))
