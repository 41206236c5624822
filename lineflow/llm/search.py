"""Ranks documents for queries by the words they share (Block-Max MaxScore).

The index holds, for shards of some ten thousand documents, one posting list a term in blocks of
128 documents. Beside each block stand its highest term frequency and its shortest document,
which limit what the block can add to a score. A query goes through each shard once. The lists
that can bring a document among the best on their own are read whole; the others are only
looked up for documents that still have a chance, and only in blocks whose limit leaves them
one. The best documents of the shards are then merged.

The index knows nothing of the whole collection, so new documents only need new shards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineflow.session import materialize

BLOCK = 128
QUERY_TERMS = 1_000_000  # in one broadcast
_DOCS = 1 << 16  # in a shard at most, so that two bytes number them
_TERMS = 500_000  # different ones, after which a shard ends
_HELD = 4_000_000  # words that are counted at a time
_PIECE = 1 << 22
#: Letters and digits of ASCII, in lower case, and all bytes beyond ASCII stay; the rest are spaces.
_NORMAL = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text with their repeats, a piece of the text at a time."""
    data, at = (text or "").encode().translate(_NORMAL), 0
    while at < len(data):
        end = data.find(b" ", at + _PIECE) if len(data) - at > _PIECE else -1
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def _binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One binary value for each stretch of ``values`` that begins at one of ``starts``."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _smallest(values: np.ndarray) -> np.ndarray:
    """The same numbers in as few bytes each as the largest one needs."""
    return values.astype(np.min_scalar_type(int(values.max())))


def _numbers(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"<u{len(data) // count}")


class _Shard:
    """Counts the terms of documents until they make a shard of the index."""

    def __init__(self, most: int) -> None:
        self.most = min(most, _DOCS)
        self.codes: dict[bytes, int] = defaultdict()
        self.codes.default_factory = self.codes.__len__
        self.ids: list = []
        self.lengths: list[int] = []
        self.keys, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.new: list[np.ndarray] = []
        self.held = 0

    def add(self, doc_id: pa.Scalar, text: str | None) -> None:
        length, number = 0, np.uint64(len(self.ids))
        for terms in _terms(text):
            if terms:
                codes = np.fromiter(map(self.codes.__getitem__, terms), np.uint64, len(terms))
                self.new.append(codes << np.uint64(16) | number)
                length += len(terms)
                self.held += len(terms)
                if self.held > _HELD:
                    self._count()
        if length:
            self.ids.append(doc_id)
            self.lengths.append(length)

    def _count(self) -> None:
        new = np.sort(np.concatenate([np.empty(0, np.uint64), *self.new]))
        firsts = np.flatnonzero(np.append(True, new[1:] != new[:-1])[: len(new)])
        keys = np.concatenate([self.keys, new[firsts]])
        counts = np.concatenate([self.counts, np.diff(firsts, append=len(new))])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        self.keys, self.counts = keys[firsts], np.add.reduceat(counts, firsts) if len(firsts) else counts
        self.new, self.held = [], 0

    @property
    def full(self) -> bool:
        return len(self.ids) >= self.most or len(self.codes) > _TERMS or len(self.keys) > _HELD

    def rows(self, shard: int, schema: pa.Schema) -> pa.RecordBatch:
        """A row for each term, and one without a term that lists the documents."""
        self._count()
        docs, lengths = (self.keys & np.uint64(_DOCS - 1)).astype(np.int64), np.array(self.lengths, np.int64)
        terms = self.keys >> np.uint64(16)
        starts = np.flatnonzero(np.append(True, terms[1:] != terms[:-1]))
        sizes = np.diff(starts, append=len(terms))
        place = np.arange(len(terms)) - np.repeat(starts, sizes)
        blocks = np.flatnonzero(place % BLOCK == 0)
        gaps = np.diff(docs, prepend=0)
        gaps[blocks] = 0
        first_blocks = np.searchsorted(blocks, starts)
        none = pa.nulls(len(starts), schema.field("ids").type)
        columns = {
            "shard": pa.array(np.full(len(starts), shard)),
            "term": pa.array([t.decode() for t in self.codes], pa.string()),
            "documents": pa.array(sizes, pa.int64()),
            "words": pa.nulls(len(starts), pa.int64()),
            "firsts": _binary(docs[blocks].astype("<u2"), first_blocks),
            "top_counts": _binary(_smallest(np.maximum.reduceat(self.counts, blocks)), first_blocks),
            "least_lengths": _binary(_smallest(np.minimum.reduceat(lengths[docs], blocks)), first_blocks),
            "gaps": _binary(gaps.astype("<u2"), starts),
            "counts": _binary(_smallest(self.counts), starts),
            "ids": none,
        }
        listed = {
            "shard": [shard], "term": [None], "documents": [len(lengths)], "words": [int(lengths.sum())], "firsts": [None],
            "top_counts": [None], "least_lengths": [lengths.tobytes()], "gaps": [None], "counts": [None], "ids": [[i.as_py() for i in self.ids]],
        }
        tables = [pa.table(columns, schema), pa.table({k: pa.array(v, schema.field(k).type) for k, v in listed.items()}, schema)]
        return pa.concat_tables(tables).combine_chunks().to_batches()[0]


def index_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shard_docs: int = _DOCS) -> DataFrame:
    """The index of all documents with at least one term, as a table to be written before use.

    Terms are runs of ASCII letters, digits and characters beyond ASCII; A to Z are lower-cased.
    Ids may be null or repeated; each row is a document. A shard has up to ``shard_docs`` of them.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    binaries = ["firsts", "top_counts", "least_lengths", "gaps", "counts"]

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number, schema = _Shard(shard_docs), TaskContext.get().partitionId() << 32, None
        for batch in batches:
            schema = schema or pa.schema(
                [("shard", pa.int64()), ("term", pa.string()), ("documents", pa.int64()), ("words", pa.int64())]
                + [(name, pa.binary()) for name in binaries]
                + [("ids", pa.list_(batch.schema.field("id").type))]
            )
            for key, value in zip(batch["id"], batch["text"]):
                shard.add(key, value.as_py())
                if shard.full:
                    yield shard.rows(number, schema)
                    shard, number = _Shard(shard_docs), number + 1
        if shard.ids:
            yield shard.rows(number, schema)

    columns = ", ".join(f"{name} binary" for name in binaries)
    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(build, f"shard long, term string, documents long, words long, {columns}, ids array<{id_type}>")


class _Collection:
    """The numbers of documents and words, by which term counts are weighed."""

    def __init__(self, documents: int, words: int):
        self.documents, self.words = documents, words

    def norms(self, lengths: np.ndarray) -> np.ndarray:
        """A document's length in hundredths of the average, drawn towards 100 by a quarter."""
        factor = 75 * self.documents
        if factor * int(lengths.max()) < 1 << 63:
            return 25 + lengths.astype(np.int64) * factor // self.words
        return np.array([25 + factor * n // self.words for n in lengths.tolist()], np.int64)

    @staticmethod
    def impacts(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """What a term adds to a score for each unit of its weight, up to a million."""
        counts = counts.astype(np.int64)
        return 1_000_000_000 * counts // (1000 * counts + 8 * norms)


class _PostingList:
    """The documents of one term; a block is unpacked when it is first needed."""

    def __init__(self, row: dict, norms: np.ndarray, collection: _Collection):
        self.size, blocks = row["documents"], -(-row["documents"] // BLOCK)
        self.firsts = _numbers(row["firsts"], blocks).astype(np.int64)
        shortest = collection.norms(_numbers(row["least_lengths"], blocks))
        self.limits = collection.impacts(_numbers(row["top_counts"], blocks), shortest)
        self.limit = int(self.limits.max())
        self.packed = _numbers(row["gaps"], self.size), _numbers(row["counts"], self.size)
        self.norms = norms
        self.unpacked = np.zeros(blocks, bool)
        self.docs, self.impacts = np.empty(self.size, np.int64), np.empty(self.size, np.int64)

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and impacts of some blocks, given in ascending order."""
        places = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        places = places[: len(places) - max(0, places[-1] + 1 - self.size)]
        new = ~self.unpacked[blocks]
        if new.any():
            fresh = places[np.repeat(new, BLOCK)[: len(places)]]
            gaps, counts = (packed[fresh] for packed in self.packed)
            sums = np.cumsum(gaps, dtype=np.int64)
            docs = sums - np.repeat(sums[::BLOCK], BLOCK)[: len(sums)] + np.repeat(self.firsts[blocks[new]], BLOCK)[: len(sums)]
            self.docs[fresh], self.impacts[fresh] = docs, _Collection.impacts(counts, self.norms[docs])
            self.unpacked[blocks] = True
        return self.docs[places], self.impacts[places]


def _kth(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else 0


def best_documents(lists: list[tuple[_PostingList, int]], documents: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers and scores of the ``k`` best of a shard's documents, and of all equal to the last.

    ``lists`` has the posting list and the weight of each of the query's terms.
    """
    lists = sorted(lists, key=lambda x: x[0].limit * x[1])
    limits = np.cumsum([0] + [x.limit * weight for x, weight in lists])  # limits[i]: what the first i lists can add
    scores, least, i = np.zeros(documents, np.int64), 1, len(lists)
    while i and limits[i] >= least:  # list i - 1 is essential: without it and those above, no document is good enough
        i -= 1
        postings, weight = lists[i]
        docs, impacts = postings.read(np.arange(len(postings.firsts)))
        scores[docs] += weight * impacts
        least = max(least, _kth(scores[docs], k))
    found = np.flatnonzero(scores + limits[i] >= max(least, limits[i] + 1))
    while i and len(found):
        i -= 1
        postings, weight = lists[i]
        blocks = np.searchsorted(postings.firsts, found, "right") - 1
        chance = scores[found] + limits[i] + np.where(blocks < 0, 0, weight * postings.limits[blocks]) >= least
        found, blocks = found[chance], blocks[chance]
        wanted = np.unique(blocks[blocks >= 0])
        if len(wanted):
            docs, impacts = postings.read(wanted)
            scores[docs] += weight * impacts
        least = max(least, _kth(scores[found], k))
        found = found[scores[found] + limits[i] >= least]
    return found, scores[found]


def rank_shard(shard: pa.Table, weights: pa.Table, collection: _Collection, k: int) -> pa.Table:
    """``item, doc_id, score``: the ``k`` best documents of one shard for each item of ``weights``."""
    rows = {row["term"]: row for row in shard.to_pylist()}
    listed = rows.pop(None)
    norms = collection.norms(np.frombuffer(listed["least_lengths"], np.int64))
    lists = {term: _PostingList(row, norms, collection) for term, row in rows.items()}
    ids = pa.array(listed["ids"], shard.schema.field("ids").type.value_type)
    items, of_item = weights["item"].combine_chunks(), defaultdict(list)
    for at, (item, term, weight) in enumerate(zip(items.to_pylist(), weights["term"].to_pylist(), weights["weight"].to_pylist())):
        if term in lists:
            of_item[item].append((at, lists[term], weight))
    out = [pa.table({"item": items[:0], "doc_id": ids[:0], "score": pa.array([], pa.int64())})]
    for query in of_item.values():
        docs, scores = best_documents([x[1:] for x in query], len(norms), k)
        found = pa.table({"doc_id": ids.take(pa.array(docs)), "score": scores})
        found = found.sort_by([("score", "descending"), ("doc_id", "ascending")])[:k]
        out.append(found.add_column(0, "item", items.take(pa.array([query[0][0]] * len(found), pa.int64()))))
    return pa.concat_tables(out)


def _ranker(weights: Broadcast, collection: _Collection, k: int):
    def rank(shard: pa.Table) -> pa.Table:
        return rank_shard(shard, weights.value, collection, k)

    return rank


def _query_terms(queries: DataFrame, item_id: str, text: str) -> DataFrame:
    """``item, term, repeats``."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, value in enumerate(batch["text"]):
                for terms in _terms(value.as_py()):
                    items = batch["item"].take(pa.array([row] * len(terms), pa.int64()))
                    yield pa.record_batch({"item": items, "term": pa.array([t.decode() for t in terms], pa.string())})

    queries = queries.select(F.col(item_id).alias("item"), F.col(text).alias("text"))
    terms = queries.mapInArrow(split, f"item {queries.schema['item'].dataType.simpleString()}, term string")
    return terms.groupBy("item", "term").agg(F.count("*").alias("repeats"))


def search(index: DataFrame, queries: DataFrame, k: int = 10, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for each query, best first.

    A term weighs ``floor(1000 * ln((2 N + 2) / (2 df + 1)))``, where ``df`` of the ``N`` documents
    hold it, and counts as often as the query repeats it. Documents need a score above 0; equal
    scores rank by ascending id, null last. Query rows that share an id, null too, are one
    query; a query without a term, or with none that a document holds, has no result.
    """
    spark, shards = index.sparkSession, index.where("term is null")
    total = shards.agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")).first()
    collection = _Collection(total["documents"] or 0, total["words"] or 0)
    terms = materialize(_query_terms(queries, item_id, text), "query-terms")
    known = index.select("term", "documents").join(terms.select("term").distinct(), "term").groupBy("term").agg(F.sum("documents").alias("df"))
    weight = F.floor(1000 * F.ln((2.0 * collection.documents + 2) / (2.0 * F.col("df") + 1))).cast("long")
    weighed = materialize(terms.join(known, "term").select("item", "term", (weight * F.col("repeats")).alias("weight")).where("weight > 0"), "weights")
    slices = weighed.count() // QUERY_TERMS + 1
    item_type = weighed.schema["item"].dataType.simpleString()
    doc_type = index.schema["ids"].dataType.elementType.simpleString()
    best = spark.createDataFrame([], f"item {item_type}, doc_id {doc_type}, score long")
    for number in range(slices):
        part = weighed.where(F.pmod(F.xxhash64("item"), F.lit(slices)) == number)
        shared = spark.sparkContext.broadcast(part.orderBy("item").toArrow())

        wanted = part.select(F.col("term").alias("wanted")).distinct().unionByName(spark.createDataFrame([(None,)], "wanted string"))
        lists = index.join(F.broadcast(wanted), F.col("term").eqNullSafe(F.col("wanted")), "left_semi")
        best = best.unionByName(lists.groupBy("shard").applyInArrow(_ranker(shared, collection, k), best.schema))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item_id), "rank", "doc_id", "score")
