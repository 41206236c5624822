"""Keyed one-way tokens that stand for a value without giving it away (HMAC-SHA-256)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCK = 64  # bytes of a SHA-256 block
LEAST_KEY = 16


def replace_by_tokens(df: DataFrame, tokens: Mapping[str, str], key: bytes) -> DataFrame:
    """``df`` with each column of ``tokens`` replaced by a token column of the given new name.

    Equal values of a column get equal tokens, also in other runs with the same ``key``; tokens of
    different new names never agree. Whoever lacks the key cannot test a guessed value. A null
    stays null. The key reaches the tasks as data of a one-row table, not as a literal, so it
    stands in no query plan, log or event file.
    """
    if len(key) < LEAST_KEY:
        raise ValueError(f"the key needs {LEAST_KEY} bytes or more; a short one could be guessed")
    spark = df.sparkSession
    if len(key) > _BLOCK:
        raise ValueError(f"the key may have {_BLOCK} bytes at most")
    padded = key.ljust(_BLOCK, b"\0")
    pads = [(bytearray(b ^ 0x36 for b in padded), bytearray(b ^ 0x5C for b in padded))]
    pads = spark.createDataFrame(pads, "inner binary, outer binary")
    inner, outer = pads.select("inner").scalar(), pads.select("outer").scalar()

    def token(column: str, name: str):
        message = F.concat(F.lit(f"{name}:").cast("binary"), F.col(column).cast("binary"))
        return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)

    return df.select(*[token(c, tokens[c]).alias(tokens[c]) if c in tokens else c for c in df.columns])
