"""Removes long word passages that occur more than once in a collection.

The method is fixed-block anchoring. Every document is cut into non-overlapping reference
blocks of half a window, so that any repeated window holds one whole block. The blocks are
the index; every rolling window of block length, at any word, probes it. Only around blocks
that a probe hits elsewhere are full windows compared, and neighbouring repeated windows
join into maximal repeated passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineflow.llm.exchange import QUESTIONS, Layout, among, answered, answers, questions
from lineflow.llm.hashing import Groups, covered, distinct, mix, places_in, window_sums, words


_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")


class _Part:
    """The words of one part's documents, end to end, with the windows that may recur."""

    def __init__(self, docs: pa.Table, width: int, layout: Layout):
        texts = [(t or b"").translate(_SPACES) for t in docs["text"].cast(pa.binary()).to_pylist()]
        self.data = b" ".join(texts)
        self.starts, self.ends, codes = words(self.data)
        edges = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.lengths = np.diff(np.searchsorted(self.starts, edges))
        self.layout, self.block = layout, (width + 1) // 2
        place, length = places_in(self.lengths), np.repeat(self.lengths, self.lengths)
        short, full = window_sums(codes, self.block, width)
        probing = ((place + self.block <= length) & (length >= width))[: len(short)]
        self.probes = layout.coarse(mix(short[probing]))
        self.is_block = np.zeros(len(place), bool)
        self.is_block[np.flatnonzero(probing)] = place[: len(short)][probing] % self.block == 0
        self.blocks = self.probes[self.is_block[np.flatnonzero(probing)]]
        self.full, self.fits = full, (place + width <= length)[: len(full)]
        self.next_block = -place % self.block  # words from each place to the next block

    def anchor_questions(self, part: int) -> pa.Table:
        index, probes = distinct(self.blocks), distinct(self.probes)
        return questions(part, self.layout.bits, index, others=probes[~among(probes, index)])

    def candidates(self, found: pa.Table) -> np.ndarray:
        """Hashes of the full windows whose reference block a probe has hit; 0 elsewhere."""
        blocks, ordered = Groups(self.blocks), np.sort(self.probes)
        again = among(blocks.keys, ordered[1:][ordered[1:] == ordered[:-1]])
        anchored = np.zeros(len(self.starts), bool)
        anchored[self.is_block] = blocks.spread(answered(blocks.keys, self.layout.bits, found) | again)
        starts = np.flatnonzero(self.fits)
        starts = starts[anchored[starts + self.next_block[starts]]]
        out = np.zeros(len(self.starts), np.uint64)
        out[starts] = mix(self.full[starts]) | np.uint64(1)
        return out


def _of_step(found: pa.Table, step: int) -> pa.Table:
    return found.filter(pc.equal(found["step"], step))


def remove_repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 35
) -> DataFrame:
    """Cut every word that lies in a window of ``width`` words which also starts elsewhere.

    Words are runs of anything but ASCII white space, compared as they are. A window elsewhere
    may be in another row or at another place of the same text; all copies are cut, the
    first too. Windows are judged on the input, not on what is left of it.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the
    remaining words joined by one space. Null and empty texts have no words and an empty
    ``kept``. Ids may be null or repeated, since rows are told apart by their text alone; rows
    equal in both are copies of each other. Other columns are not read.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    layout = Layout.of(docs, "text", 1 / 6)
    parts = docs.withColumn("part", layout.part("id", "text"))

    def anchor(key: tuple, rows: pa.Table) -> pa.Table:
        return _Part(rows, width, layout).anchor_questions(key[0].as_py())

    def compare(key: tuple, rows: pa.Table, found: pa.Table) -> pa.Table:
        windows = _Part(rows, width, layout).candidates(found)
        return questions(key[0].as_py(), layout.bits, distinct(windows[windows > 0]))

    def cut(key: tuple, rows: pa.Table, found: pa.Table) -> pa.Table:
        part = _Part(rows, width, layout)
        windows = part.candidates(_of_step(found, 1))
        compared = np.flatnonzero(windows)
        groups = Groups(windows[compared])
        repeated = np.zeros(len(windows), bool)
        repeated[compared] = groups.spread(answered(groups.keys, layout.bits, _of_step(found, 2)) | (groups.sizes > 1))
        gone = covered(repeated, width)
        kept, removed, at = [], [], 0
        for n in part.lengths.tolist():
            stays = np.flatnonzero(~gone[at : at + n]) + at
            removed.append(n - len(stays))
            kept.append(b" ".join([part.data[i:j] for i, j in zip(part.starts[stays].tolist(), part.ends[stays].tolist())]))
            at += n
        return pa.table(
            {
                "id": rows["id"],
                "n_words": pa.array(part.lengths, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "kept": pa.array(kept, pa.binary()).cast(pa.string()),
            }
        )

    hits = answers(parts.groupBy("part").applyInArrow(anchor, QUESTIONS), layout, "anchors").withColumn("step", F.lit(1))
    grouped = parts.groupBy("part")
    repeats = answers(grouped.cogroup(hits.groupBy("part")).applyInArrow(compare, QUESTIONS), layout, "passages")
    found = hits.unionByName(repeats.withColumn("step", F.lit(2)))
    id_type = docs.schema["id"].dataType.simpleString()
    return (
        grouped.cogroup(found.groupBy("part"))
        .applyInArrow(cut, f"id {id_type}, n_words long, n_removed long, kept string")
        .withColumnRenamed("id", doc_id)
    )
