"""Encodes texts into byte-pair tokens and decodes tokens back into bytes.

The vocabulary comes from a rank file (one base64 token and its rank a line), which the driver
reads and broadcasts: a vocabulary has a few megabytes at most. tiktoken splits a text by the
pattern and merges the bytes of each match. Long texts are cut first, at places where no match
can reach across, so that the pieces give the tokens of the whole text and neither the regex
engine nor the memory of a worker has to take in a whole book at once.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

PIECE = 1 << 18  # characters
#: No match goes on with white space after anything else, nor from a full stop to a letter.
_SAFE = re.compile("(?<=[!-~])(?=[ \t\n\r])|(?<=[。，、！？])(?=[一-龥ぁ-ゖァ-ヺ])")
#: All characters that the pattern's ``\s`` stands for. Its engine gives up on runs of about a million.
_LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def _pieces(text: str) -> Iterator[tuple[str, bool]]:
    """The text in pieces, and whether a piece is a single match of the pattern."""
    at = 0
    for gap in _LONG_GAP.finditer(text) if len(text) > PIECE else ():
        yield from ((p, False) for p in _cut(text, at, gap.start()))
        # The last space of a gap belongs to the word behind it.
        at = gap.end() if gap.end() == len(text) else gap.end() - 1
        yield text[gap.start() : at], True
    yield from ((p, False) for p in _cut(text, at, len(text)))


def _cut(text: str, start: int, end: int) -> Iterator[str]:
    while end - start > PIECE:
        safe = _SAFE.search(text, start + PIECE, end)
        if not safe:
            break
        yield text[start : safe.start()]
        start = safe.start()
    if end > start:
        yield text[start:end]


class Codec:
    """Encoder and decoder for the vocabulary of one rank file."""

    def __init__(self, rank_file: bytes, pattern: str = PATTERN):
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in rank_file.splitlines() if line)}
        self._by_pattern = tiktoken.Encoding("pattern", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._as_one = tiktoken.Encoding("one", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> bytes:
        """The token ids of a whole text as little-endian unsigned 32-bit integers."""
        encoders = ((self._as_one if one else self._by_pattern, piece) for piece, one in _pieces(text or ""))
        return b"".join(e.encode_to_numpy(piece, disallowed_special=()).astype("<u4").tobytes() for e, piece in encoders)

    def decode(self, tokens: bytes | None) -> bytes:
        """The bytes that the tokens stand for. They need not be valid UTF-8 for a part of a text."""
        ids = np.frombuffer(tokens or b"", "<u4")
        return b"".join(self._by_pattern.decode_bytes(ids[at : at + PIECE].tolist()) for at in range(0, len(ids), PIECE))


def share_ranks(spark: SparkSession, rank_file: str | None = None) -> Broadcast:
    """The content of a rank file, sent to all workers.

    Without a path it is the file :data:`RANK_FILE` in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encoded(text: str, ranks: Broadcast, pattern: str = PATTERN) -> Column:
    """The tokens of a text column, packed as by :meth:`Codec.encode`."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(ranks.value, pattern)
        for texts in batches:
            yield pa.array([codec.encode(t.as_py()) for t in texts], pa.binary())

    return encode(text)


def decoded(tokens: str, ranks: Broadcast) -> Column:
    """The bytes of a column of packed tokens."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(ranks.value)
        for rows in batches:
            yield pa.array([codec.decode(t.as_py()) for t in rows], pa.binary())

    return decode(tokens)


def encode_texts(docs: DataFrame, text: str = "text", rank_file: str | None = None, pattern: str = PATTERN) -> DataFrame:
    """``docs`` with ``tokens``: the ids of the whole text, four bytes each.

    Null and empty texts have no tokens. Names of special tokens in a text are ordinary text. A
    column named ``tokens`` is replaced.
    """
    return docs.withColumn("tokens", encoded(text, share_ranks(docs.sparkSession, rank_file), pattern))


def decode_tokens(docs: DataFrame, tokens: str = "tokens", rank_file: str | None = None) -> DataFrame:
    """``docs`` with ``decoded``: the bytes that its packed ``tokens`` stand for; none for null."""
    return docs.withColumn("decoded", decoded(tokens, share_ranks(docs.sparkSession, rank_file)))
