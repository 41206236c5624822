"""Finds and removes benchmark passages in training texts.

Benchmark items are cut into word n-grams, and a hash set of them is broadcast. Every window
of a document looks itself up by a rolling hash; a hit counts only if the words themselves
agree. A benchmark too large for one broadcast is dealt into several, scanned one after the
other.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineflow.llm.exchange import among
from lineflow.llm.hashing import covered, mix, window_sums, words
from lineflow.llm.rows import unfolded
from lineflow.session import materialize

MAX_NGRAMS = 400_000  # in one broadcast; about 200 bytes each in a worker
HITS = "struct<n_words: long, spans: array<struct<start: int, end: int>>, items: array<string>>"
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_HITS = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(_SPAN)), ("items", pa.list_(pa.string()))])
_SLOTS = 1 << 20
#: ASCII letters in lower case, digits and all bytes beyond ASCII stay; the rest are spaces.
_NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


class NgramSet:
    """The word n-grams of benchmark items, with the items that hold each."""

    def __init__(self, items: list[tuple[str | None, str]], width: int):
        grams: dict[bytes, set] = defaultdict(set)
        self.lengths, hashes = set(), [np.empty(0, np.uint64)]
        for item, text in items:
            data = text.encode().translate(_NORMAL)
            found = data.split()
            if not found:
                continue
            n = min(width, len(found))
            self.lengths.add(n)
            hashes.append(mix(window_sums(words(data)[2], n)[0]))
            for at in range(len(found) - n + 1):
                grams[b" ".join(found[at : at + n])].add(item)
        self.items = dict(grams)
        self.hashes = np.unique(np.concatenate(hashes))

    def scan(self, text: str | None, slots: np.ndarray) -> dict:
        """Word count, hit word spans and hit items of one whole text."""
        data = (text or "").encode().translate(_NORMAL)
        starts, ends, codes = words(data)
        hit, items = np.zeros(len(codes), bool), set()
        for length in self.lengths:
            hashes = mix(window_sums(codes, length)[0])
            marks = np.zeros(len(codes), bool)
            likely = np.flatnonzero(slots[hashes & np.uint64(_SLOTS - 1)])
            for at in likely[among(hashes[likely], self.hashes)].tolist():
                found = self.items.get(b" ".join(data[starts[at] : ends[at + length - 1]].split()))
                if found:
                    marks[at] = True
                    items |= found
            if marks.any():
                hit |= covered(marks, length)
        edges = np.flatnonzero(np.diff(hit, prepend=False, append=False)).tolist()
        spans = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]
        return {"n_words": len(codes), "spans": spans, "items": sorted(i for i in items if i is not None)}


def _scan(benchmark: DataFrame, width: int):
    """A function from a text column to its :data:`HITS` with these benchmark rows."""
    grams = NgramSet([(r["item"], r["text"]) for r in benchmark.collect()], width)
    shared = benchmark.sparkSession.sparkContext.broadcast(grams)

    @F.arrow_udf(HITS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slots = np.zeros(_SLOTS, bool)
        slots[shared.value.hashes & np.uint64(_SLOTS - 1)] = True
        for texts in batches:
            yield pa.array([shared.value.scan(t.as_py(), slots) for t in texts], _HITS)

    return scan


def find_benchmark_words(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    width: int = 13,
) -> DataFrame:
    """``docs`` with ``hits``: the words that also stand in a benchmark item, and the items.

    Words are lower-cased (A to Z) runs of ASCII letters, digits and characters beyond ASCII.
    A document word is hit if ``width`` consecutive words around it occur in an item; an item
    with fewer words is hit as a whole. ``hits`` holds ``n_words``, ``spans`` of word numbers
    (end exclusive, possibly overlapping) and ``items``, the ids as sorted strings. Null texts
    have no words. Benchmark rows with a null text are skipped; those with a null id count
    for the spans, but cannot be listed; rows that share an id are one item. A column named
    ``hits`` is replaced.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text"))
    items = items.where("text is not null")
    n_grams = items.agg(F.sum(F.length("text") / 2 + 1)).first()[0] or 0  # words have a character and a gap at least
    slices = int(n_grams // MAX_NGRAMS) + 1
    if slices == 1:
        return docs.withColumn("hits", _scan(items, width)(text))
    # Hits depend on the text alone, so those of each slice are kept by the digest of the text.
    digest = F.sha2(F.coalesce(text, F.lit("")), 256)
    rows, found = docs.select(F.struct("*").alias("row"), digest.alias("digest")), None
    for k in range(slices):
        scan = _scan(items.where(F.pmod(F.xxhash64("item", "text"), F.lit(slices)) == k), width)
        part = docs.select(digest.alias("digest"), scan(text).alias("hits"))
        part = materialize(part.groupBy("digest").agg(F.first("hits").alias("hits")), "benchmark-hits")
        found = part if found is None else found.unionByName(part)
    merged = found.groupBy("digest").agg(
        F.struct(
            F.max("hits.n_words").alias("n_words"),
            F.flatten(F.collect_list("hits.spans")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits.items")))).alias("items"),
        ).alias("hits")
    )
    return rows.join(merged, "digest").select(unfolded("row", docs.columns, hits=F.col("hits")))


def hit_words(hits: str = "hits") -> Column:
    """The number of different words in the spans of a ``hits`` column."""
    places = F.transform(F.col(hits)["spans"], lambda s: F.sequence(s["start"], s["end"] - 1))
    return F.size(F.array_distinct(F.flatten(places))).cast("long")


def is_contaminated(hits: str = "hits", one_in: int = 20) -> Column:
    """Whether at least one in ``one_in`` of a document's words is a benchmark word."""
    return (hit_words(hits) > 0) & (hit_words(hits) * one_in >= F.col(hits)["n_words"])


def cut_benchmark_words(text: str = "text", hits: str = "hits") -> Column:
    """The text without its hit spans; each cut runs to the start of the next kept word."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for t, found in zip(texts, spans):
            if t is not None and found is not None and len(found):
                data = t.encode()
                starts = np.append(words(data.translate(_NORMAL))[0], len(data))
                keep = np.ones(len(data), bool)
                for span in found:
                    keep[starts[span["start"]] : starts[span["end"]]] = False
                t = np.frombuffer(data, np.uint8)[keep].tobytes().decode()
            out.append(t)
        return pd.Series(out, dtype=object)

    return cut(text, F.col(hits)["spans"])
