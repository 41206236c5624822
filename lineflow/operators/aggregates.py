"""Counting and summing operators.

All aggregates here are algebraic (count, sum, min, max), so Spark splits them into a
partial aggregate before the exchange and a final one after it: a key that holds a third of
all rows contributes one partial row per task to the shuffle, not a third of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineflow.functions import fold_case, split_fields


def tokens(lines: DataFrame, sep: str = "\t", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per field of each line: ``pos`` (0-based), ``token`` and lower-cased ``word``.

    Empty tokens between separators are kept, a blank line gives one empty token and a
    separators-only line none (the split rule). Extra ``keep`` columns are carried along.
    """
    exploded = lines.select(*keep, F.posexplode(split_fields("line", sep)).alias("pos", "token"))
    return exploded.select(
        *keep, F.col("pos").cast("int").alias("pos"), "token", fold_case("token").alias("word")
    )


def word_count(token_rows: DataFrame) -> DataFrame:
    """``word, n``: tokens per lower-cased word."""
    return token_rows.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def sum_partial_counts(partials: DataFrame, key: str = "word", count: str = "n") -> DataFrame:
    """Merge partial counts (e.g. per file or per shard) into totals per ``key``."""
    return partials.groupBy(key).agg(F.sum(count).cast("bigint").alias(count))


def count_rows(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row holding the row count (0 for empty input)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, keys: Sequence[str] | str, name: str = "n") -> DataFrame:
    """Row count per key."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def traffic_totals(df: DataFrame, keys: Sequence[str] | str, lines: bool = False) -> DataFrame:
    """Sum ``up`` and ``down`` per key and add ``total = up + down``.

    Sums are exact 64-bit integers; under ANSI mode a sum that overflows raises.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    aggs = [F.sum("up").alias("up"), F.sum("down").alias("down")]
    if lines:
        aggs.append(F.count(F.lit(1)).alias("lines"))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, "up", "down", (F.col("up") + F.col("down")).alias("total")]
    if lines:
        cols.append("lines")
    return out.select(*cols)


def last_per_key(
    df: DataFrame, key: str, order: Column | str, values: Sequence[str], versions: str | None = None
) -> DataFrame:
    """For each ``key`` keep the ``values`` of the row with the greatest ``order``.

    ``max_by`` over a struct is a mergeable aggregate, so this is a partial/final hash
    aggregate rather than a sort of all versions. ``versions`` optionally counts rows.
    """
    order = F.col(order) if isinstance(order, str) else order
    aggs = [F.max_by(F.struct(*values), order).alias("_last")]
    if versions:
        aggs.append(F.count(F.lit(1)).alias(versions))
    out = df.groupBy(key).agg(*aggs)
    return out.select(key, *[F.col(f"_last.{v}").alias(v) for v in values],
                      *([versions] if versions else []))
