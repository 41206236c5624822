"""Shuffles a collection reproducibly into shards of equal row counts.

Rows are numbered in the order of their ids, and a keyed permutation of these numbers gives
each row its shard and slot. The permutation is a Feistel network over the next power of
four; numbers that fall outside the collection are passed through it again until they fall
inside (cycle walking). It can be computed for any single row, in both directions, without
the others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineflow.llm.hashing import mix
from lineflow.llm.rows import unfolded
from lineflow.session import materialize

_ROUNDS = 6
_ROWS = (1 << 33) - 1  # monotonically_increasing_id keeps the row within its partition here


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random order of the numbers from 0 to ``size`` - 1, fixed by ``seed``."""

    size: int
    seed: int = 0

    def _pass(self, numbers: np.ndarray, rounds: list[int]) -> np.ndarray:
        half = np.uint64(max(1, ((self.size - 1).bit_length() + 1) // 2))
        low = np.uint64((1 << int(half)) - 1)
        left, right = numbers >> half, numbers & low
        for k in rounds:
            key = np.uint64((self.seed * _ROUNDS + k + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
            left, right = right, left ^ (mix(right ^ key) & low)
        return right << half | left  # halves swapped, so that reversed rounds undo the pass

    def _walk(self, numbers: np.ndarray, rounds: list[int]) -> np.ndarray:
        out = self._pass(numbers.astype(np.uint64), rounds)
        while len(outside := np.flatnonzero(out >= self.size)):
            out[outside] = self._pass(out[outside], rounds)
        return out.astype(np.int64)

    def place(self, numbers: np.ndarray) -> np.ndarray:
        """The shuffled place of each row number."""
        return self._walk(numbers, list(range(_ROUNDS)))

    def number(self, places: np.ndarray) -> np.ndarray:
        """The row number at each shuffled place."""
        return self._walk(places, list(range(_ROUNDS))[::-1])


def shard_rows(docs: DataFrame, shards: int, by: str = "doc_id", seed: int = 0) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0 without gaps).

    Row counts of shards differ by one at most. Place ``p`` of the permutation is slot
    ``p // shards`` of shard ``p % shards``. Rows are numbered by ``by``, nulls first, and rows
    equal in it by a hash of all their columns, so runs over the same rows agree; rows equal
    in everything take neighbouring numbers. Columns named ``shard`` or ``slot`` are replaced.
    """
    hashable = [F.col(f"`{f.name}`") for f in docs.schema if "map<" not in f.dataType.simpleString()]
    keyed = docs.select(F.struct("*").alias("row"), F.col(by).alias("by"), F.xxhash64(*hashable).alias("tie"))
    ordered = keyed.repartitionByRange("by", "tie").sortWithinPartitions("by", "tie")
    rows = materialize(ordered.select("row", F.monotonically_increasing_id().alias("at")), "numbered")
    part = F.shiftright("at", 33)
    sizes = rows.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    first = sizes.select("part", F.coalesce(before, F.lit(0)).alias("first"))  # one row per partition
    order = Permutation(rows.count(), seed)

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(order.place(numbers.to_numpy()))

    number = F.col("first") + F.col("at").bitwiseAND(F.lit(_ROWS))
    return (
        rows.withColumn("part", part)
        .join(F.broadcast(first), "part")
        .select("row", place(number).alias("place"))
        .select(
            unfolded("row", docs.columns, shard=(F.col("place") % shards).cast("int"), slot=F.expr(f"place div {shards}"))
        )
    )
