"""Groups near-duplicate texts by 64-bit SimHash fingerprints.

Fingerprints within a small distance are found by meeting in the middle. Every fingerprint
emits all numbers within half the distance of itself; two fingerprints are close enough
exactly if they emit a number in common. The emitted numbers are shuffled, so no fingerprint
is ever compared with the whole collection.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineflow.llm.rows import unfolded
from lineflow.operators.graph import connected_components
from lineflow.session import materialize


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The unsigned SimHash of a text's word shingles; 0 for a text without words."""
    found = (text or "").encode().lower().split()  # both work on ASCII only
    if not found:
        return 0
    data = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = np.append(0, ends[:-1])
    last = max(1, len(found) - shingle + 1)
    spans = zip(starts[:last].tolist(), (ends[-last:] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(data[a:b], 42) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(text: str, shingle: int = 3) -> Column:
    """The fingerprint of a text column as a signed 64-bit number."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return compute(text)


def close_fingerprints(prints: DataFrame, distance: int = 2) -> DataFrame:
    """``src, dst`` pairs that connect all fingerprints within ``distance`` bits.

    ``prints`` has one row per distinct ``fingerprint``. Those that emit the same number are all
    within ``distance`` of each other, so linking each to the smallest of them connects them
    without listing every pair. ``distance`` is even, as both sides cover half of it.
    """
    if distance < 0 or distance % 2:
        raise ValueError("distance has to be an even number of bits")
    flips = [sum(1 << b for b in bits) for n in range(distance // 2 + 1) for bits in combinations(range(64), n)]
    signed = [f - (1 << 64) if f >> 63 else f for f in flips]
    emitted = prints.select("fingerprint", F.explode(F.array(*map(F.lit, signed))).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant")
    )
    smallest = F.min("fingerprint").over(Window.partitionBy("variant"))
    return (
        emitted.select(F.col("fingerprint").alias("src"), smallest.alias("dst"))
        .where("src <> dst")
        .distinct()
        .where(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= distance)
    )


def group_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Texts link if their fingerprints differ in at most ``distance`` bits; ``component_id`` is the
    smallest id reachable over links, the row's own included. Texts without words, null ones
    too, have the fingerprint 0 and link like any others. A null id is never the smallest, so
    only a group without any other id has a null ``component_id``.
    """
    ids = docs.select(F.col(doc_id).alias("id"), fingerprints(text, shingle).alias("fingerprint"))
    ids = materialize(ids, "fingerprints")
    return ids.join(_least_of_groups(ids, "id", distance), "fingerprint").select(
        F.col("id").alias(doc_id), "fingerprint", F.col("least").alias("component_id")
    )


def _least_of_groups(rows: DataFrame, value: str, distance: int) -> DataFrame:
    """``fingerprint, least``: the smallest ``value`` in the group of each distinct fingerprint."""
    prints = materialize(rows.groupBy("fingerprint").agg(F.min(value).alias("least")), "distinct-fingerprints")
    groups = connected_components(close_fingerprints(prints, distance)).withColumnRenamed("node", "fingerprint")
    grouped = prints.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("component", "fingerprint"))
    least = grouped.groupBy("group").agg(F.min("least").alias("least"))
    return grouped.select("fingerprint", "group").join(least, "group").select("fingerprint", "least")


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2
) -> DataFrame:
    """``docs`` with only one row of every group of near duplicates.

    That is the row with the smallest id; a null id comes after all others. Ids may repeat: of
    rows with the same id, a hash of the text decides, and between equal texts any one stays.
    """
    # A row number is only the same in every later read if it is written with its row.
    place = F.struct(
        F.isnull(doc_id).alias("no_id"),
        F.col(doc_id).alias("id"),
        F.xxhash64(text).alias("digest"),
        F.monotonically_increasing_id().alias("number"),
    )
    rows = docs.select(F.struct("*").alias("row"), place.alias("place"), fingerprints(text, shingle).alias("fingerprint"))
    rows = materialize(rows, "fingerprinted-rows")
    members = rows.select("fingerprint", "place")
    first = _least_of_groups(members, "place", distance)
    extra = members.join(first, "fingerprint").where("place.number <> least.number").select("place.number")
    numbered = rows.select("row", "place.number")
    return numbered.join(extra, "number", "left_anti").select(unfolded("row", docs.columns))
