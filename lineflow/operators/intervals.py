"""Finds the intervals that cover points in time, by equality of time slots instead of a range join.

Time is cut into slots of several widths, each eight times the one before. An interval takes the
narrowest width that is no shorter than itself, so it touches two slots at most, however long it
is. A point looks into its one slot of every width that occurs. Both sides then meet by equal keys
and slots, which Spark can shuffle, split and broadcast like any other join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NARROWEST = 1 << 18  # of the unit in which times are given: about four minutes in milliseconds


def join_covering(points: DataFrame, intervals: DataFrame, keys: Sequence[str], narrowest: int = NARROWEST) -> DataFrame:
    """Every pair of a point and an interval of equal ``keys`` with ``start <= at <= end``.

    ``points`` has a long column ``at``, ``intervals`` have ``start`` and ``end`` with ``start <= end``; null keys
    match nothing. All other columns of both sides are kept and need different names. The
    distinct widths, 16 at most, are read first.
    """
    # Widths are powers of two, so a slot is the time without its last bits, for negative times too.
    length = F.col("end").cast("decimal(20)") - F.col("start")
    first = narrowest.bit_length() - 1
    bits = F.least(F.lit(63), first + 3 * F.greatest(F.lit(0), F.ceil((F.log2(length + 1) - first) / 3))).cast("int")
    slot = lambda time, bits: F.call_function("shiftright", time, bits)
    sized = intervals.withColumn("bits", bits)
    widths = [row["bits"] for row in sized.select("bits").distinct().collect()]
    slots = F.array_distinct(F.array(slot(F.col("start"), F.col("bits")), slot(F.col("end"), F.col("bits"))))
    placed = sized.select("*", F.explode(slots).alias("slot"))
    looking = points.select("*", F.explode(F.array(*map(F.lit, widths)).cast("array<int>")).alias("bits"))
    looking = looking.withColumn("slot", slot(F.col("at"), F.col("bits")))
    return looking.join(placed, [*keys, "bits", "slot"]).where("start <= at and at <= end").drop("bits", "slot")
