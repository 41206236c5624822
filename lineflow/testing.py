"""Helpers for comparing a query's rows with rows computed another way (e.g. DuckDB SQL)."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from collections.abc import Iterable, Sequence


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, decimal.Decimal):
        return ("d", v)
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("", None)
    return ("v", v)


def _key(row):
    return tuple((k, "" if x is None else repr(x)) for k, x in row)


def values_equal(a, b, rel: float = 1e-9, abs_tol: float = 1e-12) -> bool:


    """Whether two normalised values match (floats within ``rel``, decimals exactly)."""
    (ka, va), (kb, vb) = a, b
    if ka == "f" or kb == "f":
        if va is None or vb is None:
            return va is None and vb is None
        fa, fb = float(va), float(vb)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    if ka == "l" and kb == "l":
        return len(va) == len(vb) and all(values_equal(x, y, rel, abs_tol) for x, y in zip(va, vb))
    if ka == "d" or kb == "d":
        return va is not None and vb is not None and decimal.Decimal(va) == decimal.Decimal(vb)
    return va == vb


def diff_rows(left: Iterable[Sequence], right: Iterable[Sequence], rel: float = 1e-9) -> list[str]:
    """Compare two bags of rows ignoring order; returns human-readable differences."""
    ln = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    rn = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    problems = []
    if len(ln) != len(rn):
        problems.append(f"row count {len(ln)} != {len(rn)}")
    for a, b in zip(ln, rn):
        if len(a) != len(b) or not all(values_equal(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"{[v for _, v in a]} != {[v for _, v in b]}")
            if len(problems) > 5:
                break
    return problems
