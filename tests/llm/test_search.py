"""Ranked search compared with scores computed for every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lineflow.llm import search
from lineflow.session import materialize


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def ranking(docs, items, k):
    """Every document scored for every query."""
    bags = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    bags = [(doc_id, bag) for doc_id, bag in bags if bag]
    n, length = len(bags), sum(sum(bag.values()) for _, bag in bags)
    df, out = Counter(t for _, bag in bags for t in bag), []
    for item, text in items:
        scores = []
        for doc_id, bag in bags:
            m = 100 - 75 + 75 * sum(bag.values()) * n // length
            score = 0
            for term in terms(text):
                if tf := bag[term]:
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return out


def made_up(n):
    """Documents and queries over a vocabulary with a few frequent words."""
    rng = random.Random(n)
    vocabulary = [f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(500)] + ["Ünder", "中文", "W1", "x"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=int(rng.paretovariate(0.7)) % 200))) for i in range(n)]
    docs += [(i + 10_000, text) for i, text in docs[:90]] + [(50_000, None), (50_001, ""), (50_002, "?!"), (None, docs[3][1])]
    items = [(i, "-".join(rng.choices(vocabulary, k=rng.randint(1, 30)))) for i in range(40)]
    return docs, items + [(100, None), (101, "..."), (102, "unknown"), (None, "w1 w2 w2")]


@pytest.mark.parametrize("shard_docs, broadcast", [(1 << 16, 10**6), (50, 40)])
def test_ranking_equals_scores_of_all_documents(spark, documents, monkeypatch, shard_docs, broadcast):
    monkeypatch.setattr(search, "QUERY_TERMS", broadcast)
    docs, items = made_up(1500)
    table = documents([(*row, "x") for row in docs], "doc_id long, text string, shard string")
    index = materialize(search.index_documents(table, shard_docs=shard_docs))
    found = search.search(index, spark.createDataFrame(items, "item_id int, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(ranking(docs, items, 10), key=str)


def test_blocks_without_a_chance_stay_packed(monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 8)
    shard, rng = search._Shard(5000), random.Random(1)
    for i in range(5000):
        shard.add(pa.scalar(i), "the " * rng.randint(1, 3) + "rare " * (i in (70, 900, 4000)) + "filler " * rng.randint(1, 40))
    fields = [("shard", pa.int64()), ("term", pa.string()), ("documents", pa.int64()), ("words", pa.int64())]
    fields += [(n, pa.binary()) for n in ("firsts", "top_counts", "least_lengths", "gaps", "counts")] + [("ids", pa.list_(pa.int64()))]
    rows = {r["term"]: r for r in shard.rows(0, pa.schema(fields)).to_pylist()}
    collection = search._Collection(5000, rows[None]["words"])
    norms = collection.norms(np.array(shard.lengths))
    lists = {t: search._PostingList(row, norms, collection) for t, row in rows.items() if t}
    docs, scores = search.best_documents([(lists["the"], 3), (lists["rare"], 7000)], 5000, 3)
    assert docs.tolist() == [70, 900, 4000] and lists["the"].unpacked.sum() == 3
    everything = search.best_documents([(lists["the"], 3), (lists["filler"], 2)], 5000, 5000)[0]
    assert everything.tolist() == list(range(5000))


def test_long_texts_and_empty_tables(spark, documents):
    long = documents([(1, "ab " * 3_000_000 + "end"), (2, "end of it")])
    queries = spark.createDataFrame([("a", "end"), ("b", "AB")], "name string, words string")
    found = search.search(materialize(search.index_documents(long)), queries, item_id="name", text="words")
    assert [tuple(r)[:3] for r in found.orderBy("name", "rank").collect()] == [("a", 1, 2), ("a", 2, 1), ("b", 1, 1)]
    nothing = materialize(search.index_documents(long.limit(0)))
    assert search.search(nothing, queries, item_id="name", text="words").count() == 0
