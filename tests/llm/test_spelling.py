"""Spelling variants compared with a comparison of all pairs of words."""

import random
from collections import Counter

import numpy as np
import pytest

from lineflow.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes ``b`` of ``a``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def groups(counts, times=10):
    """The expected rows, from all pairs."""
    forms, rows = {}, {}
    for word, n in counts.items():
        others = [(-counts[o], o) for o in counts if near(word, o)]
        best = min(others, default=None)
        if best and -best[0] >= times * n:
            forms[word] = best[1]
        rows[word] = (n, len(others), -best[0] if word in forms else None)
    out = []
    for word, (n, n_near, form_n) in rows.items():
        root = word
        while root in forms:
            root = forms[root]
        out.append((word, forms.get(word), root, n, n_near, form_n))
    return sorted(out)


@pytest.mark.parametrize("max_blocks", [1 << 22, 40])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, max_blocks):
    monkeypatch.setattr(spelling, "MAX_BLOCKS", max_blocks)
    rng, counts = random.Random(8), Counter()
    for _ in range(400):
        counts["".join(rng.choices("abé中😀", k=rng.randint(1, 6)))] += 10 ** rng.randint(0, 4)
    words = spark.createDataFrame([*counts.items(), (None, 5), ("", 9), ("null", None)], "word string, n long")
    found = spelling.group_variants(words.withColumn("key", words.n))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(groups({w: n for w, n in counts.items() if n > 1}), key=str)


def test_words_are_counted_over_whole_texts(documents):
    texts = ["Häuser HÄUSER houses! houses2houses", None, "", "x" * 2_000_000, "houses " * 300_000, "12 ½"]
    found = spelling.count_words(documents(list(enumerate(texts))), least_length=6)
    assert {r.word: r.n for r in found.collect()} == {"häuser": 1, "hÄuser": 1, "houses": 300_003, "x" * 2_000_000: 1}


def test_long_and_missing_words(spark):
    long = "ab" * 50_000
    words = spark.createDataFrame([(long, 50), (long + "c", 5), (long[1:], 2)], "word string, n int")
    found = {r.n: r for r in spelling.group_variants(words).collect()}
    assert (found[5].root, found[5].n_near, found[2].form) == (long, 1, long)
    assert spelling.group_variants(words.limit(0)).count() == 0


def test_hashes_of_edits_are_those_of_the_edited_words():
    words = ["banana", "cabana"]
    everything = {n: spelling.LengthFilter(0, 1, np.full(1, ~np.uint64(0))) for n in (5, 6)}
    found = {(words[r], k) for rows, keys in spelling._edits(words, np.array([98, 99, 110], np.uint32), everything) for r, k in zip(rows, keys.tolist())}
    want = set()
    for w in words:
        want |= {(w, w[:i] + w[i + 1 :]) for i in range(6)} | {(w, w[:i] + c + w[i + 1 :]) for i in range(6) for c in "bcn" if c > w[i]}
    assert found == {(w, int(spelling.word_keys([edited])[0])) for w, edited in want}
