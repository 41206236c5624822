"""Finds passwords, keys and other secrets in texts.

Three patterns find secrets that follow a known form. Others are found by how random they
look: a window slides over every long token, the Shannon entropy of its characters is kept
up to date from the counts of the one character that enters and the one that leaves, and
stretches above the limit of their character class are reported unless an allow-list
pattern explains them. Where a pattern already covers part of a token, the rest of it is
looked at like a token of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from math import log2

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The kinds found by pattern, in the order in which equal starts are listed.
PATTERN_KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: What is looked at in a token: all of it, and the runs without separators and of one case,
#: as a key can follow a path or a prefix of another alphabet.
_PARTS = tuple(re.compile(f"[{chars}]{{16,}}") for chars in ("A-Za-z0-9+/_=-", "A-Za-z0-9", "a-z0-9", "A-Z0-9"))
#: By character class, smallest alphabet first: what a part consists of, and the bits per
#: character from which windows of 16, 20 and 24 characters count as random. Of random strings
#: of that length (base32 for upper case), 93 to 99 in 100 reach the limit.
ENTROPY_CLASSES = (
    ("random_hex", re.compile(r"[0-9A-Fa-f-]+"), {16: 2.75, 20: 2.96, 24: 3.2}),
    ("random_upper", re.compile(r"[A-Z0-9]+"), {16: 3.15, 20: 3.4, 24: 3.6}),
    ("random_lower", re.compile(r"[a-z0-9]+"), {16: 3.2, 20: 3.44, 24: 3.65}),
    ("random_base64", re.compile(r"[A-Za-z0-9+/_=-]+"), {16: 3.45, 20: 3.68, 24: 4.05}),
)
#: Tokens that look random but are no secrets: words without digits, plain numbers, UUIDs,
#: paths of words, fill characters, and names of words with a short number behind them.
ALLOWED = (
    r"[A-Za-z_=/+-]+",
    r"[0-9_=/+-]+",
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"/?(?:[A-Za-z]+|[0-9]+)?(?:[/_-]+(?:[A-Za-z]+|[0-9]+))*[/_-]*",
    r"(?=.*[a-z]{{3}}){0}([/_=+-]{0})*".format(r"(([A-Z]?[a-z]+([A-Z][a-z]+)*|[A-Z]{0,4})[0-9]{0,4}|[0-9]{1,4}[a-z]{1,3})"),
)


def random_stretches(token: str, limit: float, window: int = 24) -> list[tuple[int, int]]:
    """The stretches of ``token`` covered by windows with ``limit`` bits a character or more."""
    cost = [0.0] + [n * log2(n) for n in range(1, window + 1)]
    counts: dict[str, int] = {}
    total, out = 0.0, []  # total: the sum of n * log2(n) over the counts n
    for at, char in enumerate(token):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += cost[n + 1] - cost[n]
        start = at + 1 - window
        if start < 0:
            continue
        if log2(window) - total / window >= limit:
            if out and out[-1][1] >= start:
                out[-1] = (out[-1][0], at + 1)
            else:
                out.append((start, at + 1))
        n = counts[token[start]]
        counts[token[start]] = n - 1
        total += cost[n - 1] - cost[n]
    return out


def _tokens_beside(text: str, known: list[tuple[int, int]], allowed: re.Pattern) -> Iterator[re.Match]:
    """The tokens of ``text``, without the ``known`` spans in them and without allowed ones."""
    covered: list[tuple[int, int]] = []
    for start, end in sorted(known):
        if covered and start <= covered[-1][1]:
            start, end = covered[-1][0], max(end, covered.pop()[1])
        covered.append((start, end))
    first = 0
    for token in _TOKEN.finditer(text):
        while first < len(covered) and covered[first][1] <= token.start():
            first += 1
        if allowed.fullmatch(token[0]):
            continue
        at, i = token.start(), first
        while i < len(covered) and covered[i][0] < token.end():
            yield from _TOKEN.finditer(text, at, max(at, covered[i][0]))
            at, i = covered[i][1], i + 1
        yield from _TOKEN.finditer(text, at, max(at, token.end()))


def _random_spans(text: str, token: re.Match, allowed: re.Pattern) -> list[tuple[int, int, int, str]]:
    """``start, order, end, kind`` of the random stretches of one token; overlapping ones are joined."""
    found = []
    for start, end in {m.span() for part in _PARTS for m in part.finditer(text, *token.span())}:
        part = text[start:end]
        if allowed.fullmatch(part):
            continue
        order, (kind, _, limits) = next((i, c) for i, c in enumerate(ENTROPY_CLASSES, 3) if c[1].fullmatch(part))
        window = max(w for w in limits if w <= len(part))
        found += [(start + a, order, start + b, kind) for a, b in random_stretches(part, limits[window], window)]
    out: list[tuple[int, int, int, str]] = []
    for start, order, end, kind in sorted(found):
        if out and start < out[-1][2]:
            first, other, last, name = out.pop()
            start, end, (order, kind) = first, max(end, last), min((order, kind), (other, name))
        out.append((start, order, end, kind))
    return out


def secrets_in(text: str | None, allowed: re.Pattern) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of every secret of one text, in code points, by start and kind."""
    if not text:
        return []
    found = [(m.start(), 0, m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), "access") for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), "hex") for m in _HEX.finditer(text)]
    for token in _tokens_beside(text, [(start, end) for start, _, end, _ in found], allowed):
        if not allowed.fullmatch(token[0]):
            found += _random_spans(text, token, allowed)
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def secret_spans(text: str, allow: Sequence[str] = ALLOWED) -> Column:
    """An array of ``kind, start, end`` for a text column; empty for null texts."""
    allowed = "|".join(f"(?:{pattern})" for pattern in allow)

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def find(texts: pd.Series) -> pd.Series:
        pattern = re.compile(allowed)
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in secrets_in(t, pattern)] for t in texts], dtype=object)

    return find(text)


def find_secrets(docs: DataFrame, text: str = "text", allow: Sequence[str] = ALLOWED) -> DataFrame:
    """``docs`` with ``secrets``, the array of :func:`secret_spans` over the whole text.

    ``allow`` holds patterns of whole tokens that the entropy test skips; secrets of a known
    form are always reported. A column named ``secrets`` is replaced.
    """
    return docs.withColumn("secrets", secret_spans(text, allow))
