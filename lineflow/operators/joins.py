"""Equi-joins: the shuffled inner join and the broadcast lookup join.

``join_lookup`` broadcasts its lookup side only after measuring it: the side is counted
(rows and bytes of its columns) and hinted for broadcast only under both limits. Beyond
them the join stays a shuffled left join, which AQE may still convert at runtime and whose
skewed keys AQE splits. A lookup that grows past memory therefore degrades to a slower
plan instead of failing executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def measured_size(df: DataFrame) -> tuple[int, int]:
    """Rows and approximate bytes (string/binary lengths plus 8 per other value)."""
    parts = []
    for name, dtype in df.dtypes:
        c = F.col(f"`{name}`")
        if dtype in ("string", "binary"):
            parts.append(F.coalesce(F.octet_length(c), F.lit(0)))
        else:
            parts.append(F.lit(8))
    width = parts[0] if parts else F.lit(0)
    for p in parts[1:]:
        width = width + p
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(width.cast("bigint")).alias("bytes")).first()
    return int(row["rows"]), int(row["bytes"] or 0)


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """``broadcast(df)`` when its measured size is under both limits, else ``df``."""
    rows, nbytes = measured_size(df)
    if rows <= max_rows and nbytes <= max_bytes:
        return F.broadcast(df)
    return df


def join_inner(left: DataFrame, right: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Inner equi-join keeping every matching pair (many-to-many)."""
    return left.join(right, on=on, how="inner")


def join_lookup(
    left: DataFrame,
    lookup: DataFrame,
    on: Sequence[str] | str,
    max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
    broadcast: bool = True,
) -> DataFrame:
    """Left outer join to a lookup with unique keys: exactly one row per left row.

    The lookup must already hold one row per key (see ``last_per_key``). With
    ``broadcast`` the lookup is broadcast when it is measured under the limits, and the
    large left side is never shuffled; without it both sides are shuffled on the key and
    joined with a hash table built from the lookup side.
    """
    side = broadcast_if_small(lookup, max_rows, max_bytes) if broadcast else lookup.hint("shuffle_hash")
    return left.join(side, on=on, how="left")
