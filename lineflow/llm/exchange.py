"""Lets groups of documents learn which of their text windows occur in other groups.

Shuffling every window of a large collection with its document and place would take many
times the space of the text. Here the documents are first dealt into parts of a few
megabytes. A part sends the sorted distinct hashes of its windows, cut up by hash range,
and gets one bit per hash back: "this one occurs elsewhere too". Since an answer belongs to
a hash and not to a place, the part can work out its own windows again from its text, and
no document id or position travels. A passage that millions of documents share is one hash
per part, so no task gathers more than the number of parts for it.

A large collection has many parts and many hash ranges. So that a part need not send to every
range, hashes travel in levels: parts send to a bounded number of wide ranges, where the
hashes of a group of parts are merged and sent on to narrower ranges like those of one part.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineflow.llm.hashing import Groups, distinct
from lineflow.session import intermediates_removed, materialize

QUESTIONS = "part long, bucket int, keys binary, owners binary, others binary"
ANSWERS = "part long, bucket int, bits binary"
HASHES_PER_BUCKET = 400_000
BYTES_PER_PART = 4_000_000
BITS_PER_LEVEL = 10  # a part sends to 2**10 ranges at most


@dataclass(frozen=True)
class Layout:
    """How a collection is dealt out: into how many parts and, level by level, hash ranges."""

    parts: int
    levels: tuple[int, ...]  # leading hash bits that number the ranges of each level
    filter_bits: int  # leading hash bits that tell windows apart with one chance error in 256

    @classmethod
    def of(cls, docs: DataFrame, text: str, hashes_per_byte: float) -> Layout:
        """Sized by the bytes of all texts, which one pass adds up."""
        size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
        return cls.sized(size, int(size * hashes_per_byte))

    @classmethod
    def sized(cls, size: int, hashes: int) -> Layout:
        """For so many bytes and hashes."""
        bits = (hashes // HASHES_PER_BUCKET).bit_length()
        count = max(1, -(-bits // BITS_PER_LEVEL))
        return cls(
            parts=size // BYTES_PER_PART + 1,
            levels=tuple(bits * (i + 1) // count for i in range(count)),
            filter_bits=min(64, hashes.bit_length() + 8),
        )

    @property
    def bits(self) -> int:
        """Leading hash bits that number the ranges to which parts send."""
        return self.levels[0]

    def part(self, *columns: str) -> Column:
        """The part of a row, fixed by the values of ``columns``."""
        return F.pmod(F.xxhash64(*columns), F.lit(self.parts))

    def coarse(self, hashes: np.ndarray) -> np.ndarray:
        """Hashes cut to the bits that a first, approximate comparison needs."""
        drop = np.uint64(64 - self.filter_bits)
        return hashes >> drop << drop


def pack(values: np.ndarray) -> bytes:
    """An array as bytes, all first bytes first, so that constant bytes compress away."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(data: bytes, dtype: type) -> np.ndarray:
    """The array that :func:`pack` was given."""
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def _pack_sorted(hashes: np.ndarray) -> bytes:
    return pack(np.diff(hashes, prepend=np.uint64(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def _ranges(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The number of each hash's range: its leading ``bits``."""
    return (hashes >> np.uint64(1) >> np.uint64(63 - bits)).astype(np.int64)


def _slices(hashes: np.ndarray, bits: int, buckets: np.ndarray) -> list[slice]:
    """Where the hashes of each of these ranges stand among the sorted ``hashes``."""
    numbers = _ranges(hashes, bits)
    return list(map(slice, np.searchsorted(numbers, buckets), np.searchsorted(numbers, buckets, "right")))


def questions(
    part: int, bits: int, keys: np.ndarray, owners: np.ndarray | None = None, others: np.ndarray | None = None
) -> pa.Table:
    """One row per hash range: sorted distinct ``keys`` to be answered, each with its owner if
    owners count, and ``others``, which only bear witness for other parts' keys."""
    others = np.empty(0, np.uint64) if others is None else others
    buckets = np.union1d(_ranges(keys, bits), _ranges(others, bits))
    rows = [
        (bucket, _pack_sorted(keys[own]), b"" if owners is None else pack(owners[own]), _pack_sorted(others[more]))
        for bucket, own, more in zip(buckets.tolist(), _slices(keys, bits, buckets), _slices(others, bits, buckets))
    ]
    columns = list(zip(*rows)) or [()] * 4
    return pa.table(
        {
            "part": pa.array([part] * len(rows), pa.int64()),
            "bucket": pa.array(columns[0], pa.int32()),
            "keys": pa.array(columns[1], pa.binary()),
            "owners": pa.array(columns[2], pa.binary()),
            "others": pa.array(columns[3], pa.binary()),
        }
    )


def _unpack(asked: pa.Table) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
    return (
        [_unpack_sorted(x) for x in asked["keys"].to_pylist()],
        [unpack(x, np.int64) for x in asked["owners"].to_pylist()],
        [_unpack_sorted(x) for x in asked["others"].to_pylist()],
    )


def _merged(part: int, bits: int, asked: pa.Table) -> pa.Table:
    """The questions of several parts about one range as those of a single part."""
    keys, owners, others = _unpack(asked)
    if any(map(len, owners)):
        groups = Groups(np.concatenate(keys))
        return questions(part, bits, groups.keys, owners=groups.least(np.concatenate(owners)))
    index, more = distinct(np.concatenate(keys)), distinct(np.concatenate(others))
    return questions(part, bits, index, others=more[~among(more, index)])


def _answer(asked: pa.Table, bits: int = 0, found: pa.Table | None = None) -> pa.Table:
    """Answers from the questions of these parts and, where they were merged, from those
    that the merged part ``found`` at the next level."""
    keys, owners, others = _unpack(asked)
    if any(map(len, owners)):
        groups = Groups(np.concatenate(keys))
        least = groups.least(np.concatenate(owners))
        bits_of = [least[np.searchsorted(groups.keys, k)] < o for k, o in zip(keys, owners)]
    else:
        every = np.sort(np.concatenate([*keys, *others]))
        again = every[1:][every[1:] == every[:-1]]
        bits_of = [among(k, again) for k in keys]
    if found is not None:
        index = distinct(np.concatenate(keys))
        elsewhere = answered(index, bits, found)
        bits_of = [own | elsewhere[np.searchsorted(index, k)] for own, k in zip(bits_of, keys)]
    return pa.table(
        {"part": asked["part"], "bucket": asked["bucket"], "bits": pa.array([np.packbits(x).tobytes() for x in bits_of], pa.binary())}
    )


def _answers(asked: DataFrame, levels: tuple[int, ...]) -> DataFrame:
    if len(levels) == 1:
        return asked.groupBy("bucket").applyInArrow(lambda rows: _answer(rows), ANSWERS)
    bits, step = levels[1], levels[1] - levels[0]
    # A merged part is numbered by its range and, in the last 32 bits, by its group of parts.
    group = F.shiftleft(F.col("bucket").cast("long"), 32) + F.shiftright(F.col("part").bitwiseAND((1 << 32) - 1), step)
    grouped = materialize(asked.withColumn("group", group), "questions").groupBy("group")

    def merge(key: tuple, rows: pa.Table) -> pa.Table:
        return _merged(key[0].as_py(), bits, rows)

    def settle(rows: pa.Table, found: pa.Table) -> pa.Table:
        return _answer(rows, bits, found)

    found = _answers(grouped.applyInArrow(merge, QUESTIONS), levels[1:])
    return grouped.cogroup(found.groupBy("part")).applyInArrow(settle, ANSWERS)


def answers(asked: DataFrame, layout: Layout, name: str) -> DataFrame:
    """One bit per key of every question, written to the shared folder.

    Without owners, the bit says that another part sent the key as well. With owners, it
    says that another part sent it with a smaller owner.
    """
    with intermediates_removed():
        return materialize(_answers(asked, layout.levels), name, keep=True)


def answered(keys: np.ndarray, bits: int, found: pa.Table) -> np.ndarray:
    """A part's answers, in the order of its sorted distinct ``keys``."""
    out = np.zeros(len(keys), bool)
    for here, data in zip(_slices(keys, bits, found["bucket"].to_numpy()), found["bits"].to_pylist()):
        here = out[here]
        here[:] = np.unpackbits(np.frombuffer(data, np.uint8), count=len(here))
    return out


def among(values: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Which values occur in the sorted array ``chosen``."""
    if not len(chosen):
        return np.zeros(len(values), bool)
    at = np.searchsorted(chosen, values)
    at[at == len(chosen)] = 0
    return chosen[at] == values
