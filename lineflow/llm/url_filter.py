"""Filters URLs by a list of hosts and paths.

Every URL stands for a few canonical entries: each parent domain with each leading part of
the path. A blocked Bloom filter of the listed entries, of fixed size, drops nearly all that
are not listed while the table is scanned; each entry has one 64-bit block, in which three
bits are set. What passes is joined with the list itself, which removes the false hits, and
the longest listed entry decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineflow.llm.rows import unfolded

BLOCKS = 1 << 17  # 1 MB; a fuller filter passes more entries on to the exact join, never fewer
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str) -> Column:
    """What stands between ``://`` and the next ``/``, ``?``, ``#`` or the end, in ASCII lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty for what is no URL."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(entry: Column) -> Column:
    return F.pmod(F.xxhash64(entry), F.lit(BLOCKS)).cast("int")


def _bits(entry: Column) -> Column:
    hashed = F.xxhash64(entry, F.lit(1))
    one = F.lit(1).cast("long")
    chosen = [F.call_function("shiftleft", one, F.shiftright(hashed, s).bitwiseAND(F.lit(63)).cast("int")) for s in (0, 6, 12)]
    return chosen[0].bitwiseOR(chosen[1]).bitwiseOR(chosen[2])


def _filter(entries: DataFrame) -> Column:
    """The Bloom filter as one array, indexed by block."""
    blocks = entries.groupBy(_block(F.col("entry")).alias("block")).agg(F.bit_or(_bits(F.col("entry"))).alias("bits"))
    filled = entries.sparkSession.range(BLOCKS).join(blocks, F.col("id") == F.col("block"), "left")
    pair = F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))
    return filled.agg(F.transform(F.array_sort(F.collect_list(pair)), lambda b: b["bits"])).scalar()


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` lists ``host``, ``path`` (starting and ending with ``/``) and ``verdict``. An entry
    fits its host and all subdomains where the URL's path starts with its path; the longest
    entry decides, and ``rule`` shows it as host and path. URLs that no entry fits have a null
    ``rule`` and the verdict ``allow``. Null and malformed URLs have an empty host and path and
    fit nothing. Entries with a null are skipped; of equal entries the first verdict in string
    order counts. Columns with the names of the new ones are replaced.
    """
    listed = (
        rules.where("host is not null and path is not null and verdict is not null")
        .groupBy(F.concat("host", "path").alias("entry"))
        .agg(F.min("verdict").alias("verdict"), F.first("host").alias("host"), F.first("path").alias("path"))
    )
    # Entries deeper than any listed one cannot fit, so they are not made.
    depth = listed.agg(
        F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(0)).alias("labels"),
        F.coalesce(F.max(F.length("path") - F.length(F.replace("path", F.lit("/")))), F.lit(0)).alias("slashes"),
    ).first()
    rows = pages.select(F.struct("*").alias("row"), url_host(url).alias("host"), url_path(url).alias("path"))
    suffixes = F.transform(
        F.sequence(F.lit(1), F.lit(max(1, depth["labels"]))), lambda i: F.call_function("substring_index", "host", F.lit("."), -i)
    )
    leading = F.transform(
        F.sequence(F.lit(1), F.lit(max(1, depth["slashes"]))),
        lambda i: F.concat(F.call_function("substring_index", "path", F.lit("/"), i), F.lit("/")),
    )
    bloom, entry = _filter(listed), F.col("entry")
    possible = (
        rows.select("host", "path", F.explode(F.array_distinct(suffixes)).alias("suffix"))
        .select("host", "path", "suffix", F.explode(F.array_distinct(leading)).alias("leading"))
        .where(F.startswith("path", "leading"))
        .select("host", "path", F.concat("suffix", "leading").alias("entry"))
        .where(F.get(bloom, _block(entry)).bitwiseAND(_bits(entry)) == _bits(entry))
        .distinct()
    )
    best = F.max_by(F.struct("entry", "verdict"), F.struct(F.length("entry"), "entry"))
    judged = possible.join(listed.select("entry", "verdict"), "entry").groupBy("host", "path").agg(best.alias("best"))
    return rows.join(judged, ["host", "path"], "left").select(
        unfolded(
            "row",
            pages.columns,
            host=F.col("host"),
            path=F.col("path"),
            rule=F.col("best.entry"),
            verdict=F.coalesce("best.verdict", F.lit("allow")),
        )
    )
