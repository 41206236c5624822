"""Byte-pair encoding compared with the tokenizer library on whole texts."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from lineflow.llm import queries, tokens


@pytest.fixture(scope="module")
def rank_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANK_FILE), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def plain(rank_file):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("plain", pat_str=tokens.PATTERN, mergeable_ranks=ranks, special_tokens={})


def ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def test_cut_texts_give_the_tokens_of_the_whole_text(rank_file, plain, monkeypatch):
    monkeypatch.setattr(tokens, "PIECE", 5)
    codec, rng = tokens.Codec(rank_file), random.Random(3)
    pieces = ["a", "Don't", " ", "  ", "\n", "\t ", "12", "'s", "'", "!", "。", "中文", "é", "　", "\xa0", "\x1c", "<|endoftext|>", "😀"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 20)))
        packed = codec.encode(text)
        assert ids(packed) == plain.encode_ordinary(text)
        assert codec.decode(packed).decode() == text


def test_long_gaps_are_one_match_but_for_the_last_space(rank_file, plain):
    codec = tokens.Codec(rank_file)
    for gap in (" " * 280_000, "\n" * 280_000, " \n" * 140_000):
        for text in (f"a{gap}b", f"a{gap}", f"{gap}!", gap):
            assert ids(codec.encode(text)) == plain.encode_ordinary(text)
    text = "x" + " " * 2_000_000 + "y" * 600_000  # too long a gap for the pattern alone
    assert codec.decode(codec.encode(text)) == text.encode()


def test_query_digests_and_odd_rows(spark, scratch, plain):
    rows = [(1, "The house isn't big. "), (2, None), (3, ""), (None, "½ 中文"), (5, "word " * 200_000), (5, "word")]
    docs = spark.createDataFrame([(*r, b"x") for r in rows], "doc_id long, text string, tokens binary")
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = queries.document_tokens(spark, scratch).collect()
    digest = lambda data: hashlib.sha256(data).hexdigest()
    want = []
    for doc_id, text in rows:
        own = plain.encode_ordinary(text or "")
        want.append((doc_id, len(own), digest(np.array(own, "<u4").tobytes()), digest((text or "").encode())))
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    assert tokens.encode_texts(docs.limit(0)).columns == docs.columns
    assert tokens.encode_texts(docs.limit(0)).count() == 0
