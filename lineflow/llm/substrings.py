"""Removes long byte strings that an earlier document already holds.

The method is blockwise suffix sorting with a difference cover. Places of a text count as
sampled if their number modulo a period lies in the cover. For any two places there is a
step shorter than the period that takes both to sampled places, so two equal long strings
always hold two equal sampled strings at the same step. The sampled strings are compared
first; this settles which suffixes can tie over the whole length. Only those suffixes are
then sorted, one range of suffixes at a time, and the smallest document of each tie is
found. Since only ties count here and not the order between different suffixes, suffixes are
sorted by hashes of their leading bytes instead of the bytes themselves.

Most repeated strings lie in long repeated passages. So texts are first cut into passages at
places that their content fixes, and passages that an earlier document holds are settled whole.
Their strings need no sorting: the earliest document with a string is never settled for it, so
it always remains to be found.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineflow.llm.exchange import QUESTIONS, Layout, answered, answers, questions
from lineflow.llm.hashing import Groups, covered, distinct, mix, mix_all, window_sums
from lineflow.session import materialize_bucketed

#: Perfect difference sets by period: every difference modulo the period occurs in the set.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}

PARTS_PER_FILE = 4  # parts whose texts are stored, and later read by a task, together
PASSAGE_BITS = 5  # a passage ends at one string in 2**5
PASSAGES, SAMPLES = -2, -1  # steps of the comparison before the suffix ranges 0, 1, ...


class _Part:
    """The bytes of one part's documents, end to end."""

    def __init__(self, docs: pa.Table, width: int, layout: Layout, sample: bool = True):
        self.rows = docs
        texts = [t or b"" for t in docs["text"].cast(pa.binary()).to_pylist()]
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        del texts
        self.ends = np.cumsum(self.lengths)
        self.ids = docs["id"].fill_null(0).to_numpy().astype(np.int64)
        self.layout, self.period = layout, period_for(width)
        sampled_width = width - self.period + 1
        *sampled, self.full = window_sums(self.data, *[sampled_width] * sample, width)
        mix_all(self.full)
        usable = ~np.array(docs["id"].is_null()) & (self.lengths >= width)
        self.fits = np.repeat(usable, self.lengths)[: len(self.full)]
        firsts, ends = (self.ends - self.lengths)[usable], self.ends[usable]
        samples = [np.empty(0, np.int64)]
        steps = np.array(COVERS[self.period])
        for start, end in zip(firsts.tolist(), ends.tolist()):
            self.fits[end - width + 1 : end] = False
            if sample:
                places = (np.arange(start, end, self.period)[:, None] + steps).ravel()
                samples.append(places[: np.searchsorted(places, end - sampled_width, "right")])
        self.samples = np.concatenate(samples)
        self.sampled = sampled[0][self.samples] if sample else None
        self.full *= self.fits
        begins = self.fits & (self.full < np.uint64(1 << 64 - PASSAGE_BITS))
        begins[firsts] = True
        self.firsts = np.flatnonzero(begins)
        # Passages with equal sums hold the same strings, whatever their order.
        sums = np.add.reduceat(self.full, self.firsts) if len(self.firsts) else self.full[:0]
        self.passages, self.passage_owners = Groups(mix(sums)), self.owner(self.firsts)

    def owner(self, places: np.ndarray) -> np.ndarray:
        """The id of the document at each place."""
        return self.ids[np.searchsorted(self.ends, places, "right")]

    def passage_questions(self, part: int) -> pa.Table:
        return questions(part, self.layout.bits, self.passages.keys, owners=self.passages.least(self.passage_owners))

    def settle(self, found: pa.Table) -> np.ndarray:
        """Leave out the strings of passages that an earlier document holds; returns their starts."""
        earlier = self.passages.spread(answered(self.passages.keys, self.layout.bits, found))
        earlier |= self.passage_owners > self.passages.spread(self.passages.least(self.passage_owners))
        n = len(self.full)
        settled = np.zeros(n, bool)
        if len(self.firsts):
            settled[self.firsts[0] :] = np.repeat(earlier, np.diff(self.firsts, append=n))
        gone = np.flatnonzero(settled & self.fits)
        self.fits[gone] = False
        left = np.zeros(n + 1, np.int32)
        np.cumsum(self.fits, dtype=np.int32, out=left[1:])
        needed = left[np.minimum(self.samples + 1, n)] > left[np.maximum(self.samples + 1 - self.period, 0)]
        self.samples, self.sampled = self.samples[needed], self.sampled[needed]
        return gone

    def sample_keys(self) -> np.ndarray:
        return self.layout.coarse(mix(self.sampled))

    def sample_questions(self, part: int) -> pa.Table:
        return questions(part, self.layout.bits, distinct(self.sample_keys()))

    def suffixes(self, found: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the full windows that hold a sampled string of another document."""
        groups, owners = Groups(self.sample_keys()), self.owner(self.samples)
        shared = groups.least(owners) < ~groups.least(~owners)
        tied = groups.spread(answered(groups.keys, self.layout.bits, found) | shared)
        ties = np.zeros(len(self.data) + self.period, np.int32)
        ties[self.samples[tied] + 1] = 1
        ties = np.cumsum(ties, dtype=np.int32)
        n = len(self.full)
        starts = np.flatnonzero(self.fits & (ties[self.period : self.period + n] > ties[:n]))
        return starts, self.full[starts]


def period_for(width: int) -> int:
    """The longest period that leaves at least two fifths of ``width`` to the sampled strings."""
    return max(p for p in COVERS if p == 1 or 5 * (width - p + 1) >= 2 * width)


def remove_earlier_substrings(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 50, ranges: int = 2
) -> DataFrame:
    """Cut every byte that lies in a ``width``-byte string also starting in a document with a
    smaller id.

    Texts are UTF-8 bytes; matches never cross documents, overlapping matches count, and all
    strings are judged on the input. ``ranges`` is the number of suffix ranges sorted one
    after the other: more ranges need less disk at a time and read the texts more often.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    runs of removed bytes) and ``kept``, the remaining bytes. A null text counts as empty.
    Ids are integers. Rows that share an id are no earlier than each other, so they cut
    nothing from one another; a row with a null id has no place in the order, so it is kept
    whole and cuts nothing. Other columns are not read.

    Every step reads the texts again, so they are dealt out once and stored that way in the
    checkpoint folder; the result reads them from there.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    layout = Layout.of(docs, "text", len(COVERS[period_for(width)]) / period_for(width))
    dealt = docs.withColumn("part", layout.part("id", "text"))
    grouped = materialize_bucketed(dealt, "part", layout.parts // PARTS_PER_FILE + 1, "texts").groupBy("part")

    def passages(key: tuple, rows: pa.Table) -> pa.Table:
        return _Part(rows, width, layout, sample=False).passage_questions(key[0].as_py())

    def sample(key: tuple, rows: pa.Table, found: pa.Table) -> pa.Table:
        part = _Part(rows, width, layout)
        part.settle(found)
        return part.sample_questions(key[0].as_py())

    def of_step(found: pa.Table, step: int) -> pa.Table:
        return found.filter(pc.equal(found["step"], step))

    def sort_range(number: int):
        def ask(key: tuple, rows: pa.Table, found: pa.Table) -> pa.Table:
            part = _Part(rows, width, layout)
            part.settle(of_step(found, PASSAGES))
            starts, hashes = part.suffixes(of_step(found, SAMPLES))
            here = hashes % np.uint64(ranges) == number
            groups = Groups(hashes[here])
            return questions(key[0].as_py(), layout.bits, groups.keys, owners=groups.least(part.owner(starts[here])))

        return ask

    def cut(key: tuple, rows: pa.Table, found: pa.Table) -> pa.Table:
        part = _Part(rows, width, layout)
        later = np.zeros(len(part.data), bool)
        later[part.settle(of_step(found, PASSAGES))] = True
        starts, hashes = part.suffixes(of_step(found, SAMPLES))
        for number in range(ranges):
            here = hashes % np.uint64(ranges) == number
            groups, owners = Groups(hashes[here]), part.owner(starts[here])
            smaller_elsewhere = answered(groups.keys, layout.bits, of_step(found, number))
            later[starts[here]] = groups.spread(smaller_elsewhere) | (owners > groups.spread(groups.least(owners)))
        gone = covered(later, width)
        kept, removed, spans, at = [], [], [], 0
        for n in part.lengths.tolist():
            here = gone[at : at + n]
            removed.append(int(here.sum()))
            spans.append(int(np.count_nonzero(np.diff(here.view(np.int8), prepend=np.int8(0)) == 1)))
            kept.append(part.data[at : at + n][~here].tobytes())
            at += n
        return pa.table(
            {
                "id": part.rows["id"],
                "n_bytes": pa.array(part.lengths, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(spans, pa.int64()),
                "kept": pa.array(kept, pa.binary()),
            }
        )

    whole = answers(grouped.applyInArrow(passages, QUESTIONS), layout, "passages").withColumn("step", F.lit(PASSAGES))
    samples = answers(grouped.cogroup(whole.groupBy("part")).applyInArrow(sample, QUESTIONS), layout, "cover-samples")
    known = whole.unionByName(samples.withColumn("step", F.lit(SAMPLES)))
    ties = [
        answers(grouped.cogroup(known.groupBy("part")).applyInArrow(sort_range(k), QUESTIONS), layout, "suffixes")
        .withColumn("step", F.lit(k))
        for k in range(ranges)
    ]
    found = reduce(DataFrame.unionByName, ties, known)
    id_type = docs.schema["id"].dataType.simpleString()
    return (
        grouped.cogroup(found.groupBy("part"))
        .applyInArrow(cut, f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
        .withColumnRenamed("id", doc_id)
    )
