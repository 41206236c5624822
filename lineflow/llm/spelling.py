"""Groups spelling variants of the words of a collection.

Every word of the vocabulary generates what it could be a misspelling of: each text that one
letter less or one other letter makes of it. These edits are looked up in blocked Bloom filters,
one for the words of each length, which every worker has. Only edits that a filter lets through
are shuffled, as pairs of hashes, to an exact join with the vocabulary, which removes the
filters' errors. Each pair of neighbours is found from one side only: from the longer word, or
from the word with the smaller letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineflow.llm.hashing import mix
from lineflow.session import materialize

#: Runs of Latin letters, accented ones included.
WORDS = r"[A-Za-zÀ-ÿ]+"
WORDS_PER_BLOCK = 4  # 16 bits a word, 5 of them set: about 1 error in 100
MAX_BLOCKS = 1 << 22  # 8 bytes each, in one broadcast
_HELD = 200_000  # distinct words that a task counts before it passes them on
_CELLS = 1 << 18  # letters edited at a time
_STEP = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_STEP, -1, 1 << 64))


def count_words(docs: DataFrame, text: str = "text", pattern: str = WORDS, least_length: int = 7) -> DataFrame:
    """``word, n``: how often each word of ``least_length`` letters or more occurs in the texts.

    Words are maximal matches of ``pattern``; only A to Z are lower-cased. Null texts have none.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, counts = re.compile(pattern), Counter()
        pack = lambda: pa.record_batch({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})
        for batch in batches:
            for value in batch["text"]:
                lowered = (value.as_py() or "").encode().lower().decode()  # bytes know ASCII letters only
                found = word.findall(lowered) if len(lowered) < _CELLS else (m[0] for m in word.finditer(lowered))
                counts.update(w for w in found if len(w) >= least_length)
                if len(counts) > _HELD:
                    yield pack()
                    counts.clear()
        yield pack()

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: list[str]) -> np.ndarray:
    """Words of one length as rows of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1)


def _values(letters: np.ndarray) -> np.ndarray:
    return mix((letters.astype(np.uint64) + np.uint64(1)) * np.uint64(_STEP))


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(max(0, length - 1), _STEP, np.uint64)))[:length]


def _finished(sums: np.ndarray, length: int) -> np.ndarray:
    return mix(sums + np.uint64(length * _STEP % (1 << 64)))


def word_keys(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each word, from which those of its edits follow without writing them out."""
    lengths, out = np.fromiter(map(len, words), np.int64, len(words)), np.zeros(len(words), np.uint64)
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        letters = _letters([words[i] for i in rows])
        out[rows] = _finished((_values(letters) * _powers(length)).sum(axis=1, dtype=np.uint64), length)
    return out


def _marks(keys: np.ndarray) -> np.ndarray:
    """The five bits (some may coincide) that a key sets in its block."""
    out = np.zeros(len(keys), np.uint64)
    for k in range(5):
        out |= np.uint64(1) << ((keys >> np.uint64(6 * k)) & np.uint64(63))
    return out


def _block(keys: np.ndarray, blocks: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)


@dataclass(frozen=True)
class LengthFilter:
    """A blocked Bloom filter of the words of one length whose hash leaves ``part`` modulo ``parts``."""

    part: int
    parts: int
    blocks: np.ndarray

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """The places of the keys that may be words."""
        places = np.flatnonzero(keys % np.uint64(self.parts) == self.part) if self.parts > 1 else np.arange(len(keys))
        keys = keys[places]
        marks = _marks(keys)
        return places[self.blocks[_block(keys, len(self.blocks))] & marks == marks]


def _edits(words: list[str], alphabet: np.ndarray, filters: dict[int, LengthFilter]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For words of one length, the numbers of words and the keys of their edits that a filter passes."""
    letters = _letters(words)
    length = letters.shape[1]
    values, powers = _values(letters), _powers(length)
    terms = values * powers
    whole = terms.sum(axis=1, dtype=np.uint64)
    if length - 1 in filters:
        before = np.cumsum(terms, axis=1, dtype=np.uint64)
        shorter = before - terms + (whole[:, None] - before) * _BACK
        new = np.ones(letters.shape, bool)  # either of two equal letters leaves the same word
        new[:, 1:] = letters[:, 1:] != letters[:, :-1]
        rows = np.nonzero(new)[0]
        keys = _finished(shorter[new], length - 1)
        hits = filters[length - 1].passes(keys)
        yield rows[hits], keys[hits]
    if length in filters:
        for letter, value in zip(alphabet, _values(alphabet)):
            places = np.flatnonzero(letters.ravel() < letter)
            rows = places // length
            keys = _finished(whole[rows] + (value - values.ravel()[places]) * powers[places % length], length)
            hits = filters[length].passes(keys)
            yield rows[hits], keys[hits]


def _length_filters(vocabulary: DataFrame) -> Iterator[dict[int, LengthFilter]]:
    """The filters of all lengths, in groups of at most :data:`MAX_BLOCKS` blocks."""
    sizes = vocabulary.groupBy("length").count().orderBy("length").collect()  # one row a length
    units, used = [[]], 0
    for length, count in sizes:
        parts = -(-count // (WORDS_PER_BLOCK * MAX_BLOCKS))
        blocks = count // parts // WORDS_PER_BLOCK + 1
        for part in range(parts):
            if used + blocks > MAX_BLOCKS and units[-1]:
                units.append([])
                used = 0
            units[-1].append((length, part, parts, blocks))
            used += blocks
    mark = F.arrow_udf(lambda keys: pa.array(_marks(keys.to_numpy().view(np.uint64)).view(np.int64)), "long")
    for group in filter(None, units):
        plan = vocabulary.sparkSession.createDataFrame(group, "length int, part long, parts long, blocks long")
        part = F.expr("cast(cast(conv(hex(key), 16, 10) as decimal(20)) % parts as long)")
        block = F.shiftrightunsigned("key", 32) * F.col("blocks")
        marked = (
            vocabulary.join(F.broadcast(plan), "length")
            .where((F.col("parts") == 1) | (F.col("part") == part))
            .groupBy("length", F.shiftrightunsigned(block, 32).alias("block"))
            .agg(F.bit_or(mark("key")).alias("bits"))
            .toArrow()
        )
        lengths, blocks, bits = (marked[c].to_numpy() for c in ("length", "block", "bits"))
        out = {}
        for length, number, parts, size in group:
            array, here = np.zeros(size, np.uint64), lengths == length
            array[blocks[here]] = bits[here].view(np.uint64)
            out[length] = LengthFilter(number, parts, array)
        yield out


def _alphabet(vocabulary: DataFrame) -> np.ndarray:
    """The code points of all words, ascending."""

    def distinct(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[str] = set()
        for batch in batches:
            for word in batch["word"]:
                seen.update(word.as_py())
        yield pa.record_batch({"code": pa.array(map(ord, seen), pa.int32())})

    rows = vocabulary.select("word").mapInArrow(distinct, "code int").distinct().collect()  # one row a letter
    return np.sort(np.array([r["code"] for r in rows], np.uint32))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n, other, other_n``: every pair of words with one letter more, less or different.

    Each pair stands there in both directions. ``vocabulary`` has the columns ``word, n, key, length``.
    """
    alphabet, spark = _alphabet(vocabulary), vocabulary.sparkSession
    pairs = None
    for filters in _length_filters(vocabulary):
        shared = spark.sparkContext.broadcast(filters)

        def probe(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys, lengths = batch["key"].to_numpy(), batch["length"].to_numpy()
                for length in np.unique(lengths).tolist():
                    same = np.flatnonzero(lengths == length)
                    for some in np.array_split(same, len(same) * length // _CELLS + 1):
                        if len(some):
                            words = batch["word"].take(pa.array(some)).to_pylist()
                            for rows, edits in _edits(words, alphabet, shared.value):
                                yield pa.record_batch({"a": keys[some[rows]], "b": edits.view(np.int64)})

        wanted = [n for length in filters for n in (length, length + 1)]
        words = vocabulary.where(F.col("length").isin(wanted)).sortWithinPartitions("length")
        found = materialize(words.select("word", "key", "length").mapInArrow(probe, "a long, b long").distinct(), "edits")
        pairs = found if pairs is None else pairs.unionByName(found)
    if pairs is None:
        return vocabulary.select("word", "n", F.col("word").alias("other"), F.col("n").alias("other_n")).limit(0)
    one = vocabulary.select(F.col("key").alias("a"), "word", "n")
    two = vocabulary.select(F.col("key").alias("b"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    near = pairs.join(two, "b").join(one, "a").where(F.levenshtein("word", "other", 1) == 1)
    near = materialize(near.select("word", "n", "other", "other_n"), "near-words")
    return near.unionByName(near.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms lead from each word. Every round doubles the steps taken."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ahead = roots.join(further, "root", "left")
        if ahead.where("further is not null").isEmpty():
            return roots
        roots = materialize(ahead.select("word", F.coalesce("further", "root").alias("root")), "roots")


def group_variants(words: DataFrame, word: str = "word", n: str = "n", least: int = 2, times: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word that occurs ``least`` times or more.

    ``words`` has one row a word; rows with a null or empty word or a null count are left out, and
    the counts of repeated words are added up. Two words are near if they differ by one
    inserted, deleted or replaced letter; ``n_near`` counts the near words. The ``form`` of a
    word is its most frequent near word (of equal ones the first in code-point order), if that is
    at least ``times`` as frequent; else it is null, as ``form_n``. ``times`` is above 1. ``root``
    is where following the forms ends, the word itself if it has none. The work for a word grows
    with its length and with the number of different letters in the vocabulary.
    """
    if times <= 1:
        raise ValueError("a form has to be more frequent than its variants")

    @F.arrow_udf("long")
    def key(words: pa.Array) -> pa.Array:
        return pa.array(word_keys(words.to_pylist()).view(np.int64))

    counted = words.select(F.col(word).alias("word"), F.col(n).alias("n")).where("word <> '' and n is not null")
    counted = counted.groupBy("word").agg(F.sum("n").cast("long").alias("n")).where(F.col("n") >= least)
    vocabulary = materialize(counted.select("word", "n", key("word").alias("key"), F.length("word").alias("length")), "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))).alias("best")
    )
    is_form = -F.col("best.n") >= F.col("n") * times
    formed = materialize(
        vocabulary.join(best, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("best.n")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
