"""Repeated word passages and byte strings, against brute force on small made-up texts."""

import random
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from lineflow.llm import substrings
from lineflow.llm.exchange import Layout
from lineflow.llm.hashing import mix, window_sums, words
from lineflow.llm.repeats import remove_repeated_passages
from lineflow.llm.substrings import COVERS, remove_earlier_substrings
from lineflow.session import checkpoint_root


def made_up_texts(seed, n=60, words=30):
    """Random texts that share passages of all lengths with each other and with themselves."""
    rng = random.Random(seed)
    vocabulary = ["a", "bb", "ça", "dé中", "e.", "ff", "Ggg"]
    pool = [[rng.choice(vocabulary) for _ in range(words)] for _ in range(8)]
    out = []
    for _ in range(n):
        text = []
        for _ in range(rng.randint(0, 5)):
            if rng.random() < 0.5:
                source = rng.choice(pool)
                start = rng.randrange(words)
                text += source[start : start + rng.randint(1, words)]
            else:
                text += [str(rng.random()) for _ in range(rng.randint(1, 9))]
        out.append(rng.choice([" ", "\n", " \t"]).join(text))
    return out


def odd_rows():
    repeated = " ".join(f"w{i}" for i in range(40))
    return [(900, None), (901, ""), (902, "  \n"), (903, repeated), (904, repeated), (None, repeated), (905, "x " * 5000)]


def brute_words(texts, width):
    split = [(t or "").encode().split() for t in texts]
    starts = Counter(tuple(w[i : i + width]) for w in split for i in range(len(w) - width + 1))
    out = []
    for w in split:
        gone = set()
        for i in range(len(w) - width + 1):
            if starts[tuple(w[i : i + width])] > 1:
                gone.update(range(i, i + width))
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


def brute_bytes(rows, width):
    owner = defaultdict(lambda: float("inf"))
    for i, t in rows:
        data = (t or "").encode()
        for k in range(len(data) - width + 1):
            if i is not None:
                owner[data[k : k + width]] = min(owner[data[k : k + width]], i)
    out = []
    for i, t in rows:
        data = (t or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - width + 1):
            if i is not None and owner[data[k : k + width]] < i:
                gone[k : k + width] = True
        spans = int(np.count_nonzero(gone[:-1] & ~np.append(False, gone[:-2]))) if len(data) else 0
        out.append((i, len(data), int(gone.sum()), spans, bytes(x for x, g in zip(data, gone) if not g)))
    return out


@pytest.mark.parametrize("width", [1, 2, 5, 12, 35])
def test_repeated_passages_match_brute_force(documents, width):
    rows = list(enumerate(made_up_texts(width))) + odd_rows()
    got = remove_repeated_passages(documents(rows), width=width).collect()
    want = [(i, *x) for (i, _), x in zip(rows, brute_words([t for _, t in rows], width))]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("width", [4, 9, 20, 50])
def test_earlier_substrings_match_brute_force(documents, width):
    rows = list(enumerate(made_up_texts(width))) + odd_rows()
    got = remove_earlier_substrings(documents(rows), width=width, ranges=3).collect()
    assert sorted((tuple(r)[:4] + (bytes(r.kept),) for r in got), key=str) == sorted(brute_bytes(rows, width), key=str)


def test_many_parts_and_buckets_give_the_same_result(documents, monkeypatch):
    rows = list(enumerate(made_up_texts(3, n=150))) + odd_rows()
    df = documents(rows)
    words, data = remove_repeated_passages(df, width=9).collect(), remove_earlier_substrings(df, width=25).collect()
    monkeypatch.setattr("lineflow.llm.exchange.BYTES_PER_PART", 500)
    monkeypatch.setattr("lineflow.llm.exchange.HASHES_PER_BUCKET", 300)
    for bits in 10, 2:  # one level of ranges, then several
        monkeypatch.setattr("lineflow.llm.exchange.BITS_PER_LEVEL", bits)
        assert sorted(remove_repeated_passages(df, width=9).collect(), key=str) == sorted(words, key=str)
        assert sorted(remove_earlier_substrings(df, width=25).collect(), key=str) == sorted(data, key=str)


def test_copied_passages_are_compared_whole_and_questions_are_deleted(spark, documents, monkeypatch):
    passage = " ".join(str(random.Random(i).random()) for i in range(500))
    rows = [(i, f"{i} begins {passage} and ends {i}") for i in range(40)]
    sent, answers = {}, substrings.answers

    def counted(asked, layout, name):
        sent[name] = sent.get(name, 0) + (asked.agg(F.sum(F.octet_length("keys") / 8)).first()[0] or 0)
        return answers(asked, layout, name)

    monkeypatch.setattr(substrings, "answers", counted)
    monkeypatch.setattr("lineflow.llm.exchange.BYTES_PER_PART", 20_000)
    monkeypatch.setattr("lineflow.llm.exchange.HASHES_PER_BUCKET", 5_000)
    monkeypatch.setattr("lineflow.llm.exchange.BITS_PER_LEVEL", 2)
    root = Path(urlparse(checkpoint_root(spark)).path)
    before = set(root.glob("questions-*"))
    got = remove_earlier_substrings(documents(rows)).collect()
    assert sorted((tuple(r)[:4] + (bytes(r.kept),) for r in got)) == sorted(brute_bytes(rows, 50))
    assert sent["suffixes"] < 0.1 * sum(len(text) for _, text in rows)
    assert set(root.glob("questions-*")) == before


def test_texts_are_dealt_out_once_for_all_steps(documents, monkeypatch):
    rows = list(enumerate(made_up_texts(5))) + odd_rows() + [(3, "same id"), (3, "same id")]
    plans, answers = [], substrings.answers

    def planned(asked, layout, name):
        plans.append(asked._jdf.queryExecution().executedPlan().toString())
        return answers(asked, layout, name)

    monkeypatch.setattr(substrings, "answers", planned)
    monkeypatch.setattr(substrings, "PARTS_PER_FILE", 2)
    monkeypatch.setattr("lineflow.llm.exchange.BYTES_PER_PART", 2_000)
    got = remove_earlier_substrings(documents(rows), width=20)
    plans.append(got._jdf.queryExecution().executedPlan().toString())
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [0, 1, 1, 1, 1]  # only answers travel
    assert sorted((tuple(r)[:4] + (bytes(r.kept),) for r in got.collect()), key=str) == sorted(brute_bytes(rows, 20), key=str)


@pytest.mark.parametrize("size", [0, 10**9, 10**12, 10**14])
def test_work_of_a_part_does_not_grow_with_the_collection(size):
    layout = Layout.sized(size, size // 5)
    fan_out = np.diff([0, *layout.levels])
    assert fan_out.max() <= 10 and len(layout.levels) <= 3
    assert size // 5 / 2 ** layout.levels[-1] <= 400_000  # hashes in one range


def test_empty_table_and_clashing_columns(spark, documents):
    empty = documents([])
    assert remove_repeated_passages(empty).count() == 0
    assert remove_earlier_substrings(empty).count() == 0
    row = [(1, "a b c", 5, "k")]
    df = spark.createDataFrame(row, "doc_id long, text string, part int, kept string")
    assert remove_repeated_passages(df).collect() == [(1, 3, 0, "a b c")]
    assert remove_earlier_substrings(df).first()["n_bytes"] == 5


def test_covers_hold_every_difference():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_equal_windows_hash_alike_across_chunks(monkeypatch):
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 3, 5000).astype(np.uint8)
    whole = window_sums(codes, 7, 20)
    monkeypatch.setattr("lineflow.llm.hashing._CHUNK", 97)
    for one, other in zip(whole, window_sums(codes, 7, 20)):
        assert (one == other).all()
    windows = [codes[i : i + 7].tobytes() for i in range(len(codes) - 6)]
    assert len(set(zip(windows, mix(whole[0]).tolist()))) == len(set(windows))
    starts, ends, found = words(b" ab ba a  aa b ab")
    assert starts.tolist() == [1, 4, 7, 10, 13, 15] and ends.tolist() == [3, 6, 8, 12, 14, 17]
    assert found[0] == found[5] and len(set(found.tolist())) == 5
