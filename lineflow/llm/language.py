"""Identifies the language of texts by a string kernel.

A text is described by which letter sequences of one to four characters it holds (a blended
spectrum, presence only). The kernel of two texts is the cosine of these descriptions. The
classifier is kernel ridge regression, one against the rest for each language, in the
Nyström approximation: a fixed number of landmark texts stands for the training sample, so
a text is scored by one matrix product with the landmarks and one with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineflow.llm.rows import unfolded

FEATURES = 1 << 15  # sequences share this many hashed slots
LONGEST = 4
UNDETERMINED = "und"
_BATCH = 64
_PIECE = 1 << 20


@cache
def _folded() -> np.ndarray:
    """By code point: the lower-case letter, or a space for all that is no letter."""
    out = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            out[code] = ord(char.lower()[0])
    return out


def presence(text: str | None) -> np.ndarray | None:
    """Which hashed letter sequences the whole text holds; None if it has no letter."""
    if not text or not any(map(str.isalpha, text)):
        return None
    out = np.zeros(FEATURES, bool)
    for at in range(0, len(text), _PIECE):
        piece = text[at : at + _PIECE + LONGEST].encode("utf-32-le", "surrogatepass")
        letters = _folded()[np.frombuffer(piece, np.uint32)]
        letters = letters[(letters != 32) | (np.roll(letters, 1) != 32)]
        hashed = np.zeros(len(letters), np.uint32)
        for n in range(1, LONGEST + 1):
            hashed = (hashed[: len(letters) - n + 1] ^ letters[n - 1 :]) * np.uint32(0x9E3779B1)
            hashed ^= hashed >> np.uint32(15)
            out[hashed & np.uint32(FEATURES - 1)] = True
    return out


@dataclass(frozen=True)
class LanguageModel:
    """Landmark descriptions as packed bits, and one weight per landmark and language."""

    languages: tuple[str, ...]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, texts: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
        """One row per text description and one column per language, near 1 for a sure match."""
        return _kernel(texts, landmarks) @ self.weights

    def column(self, text: str) -> F.Column:
        """A struct ``lang, score, has_letters`` for a text column. Texts that are null or have
        no letter get ``und`` and 0, and so do all texts if the model knows no language;
        ``has_letters`` tells the two apart."""
        model = self

        @F.arrow_udf("lang string, score double, has_letters boolean")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            landmarks = _unit_rows(np.unpackbits(model.landmarks, axis=1))
            names = np.array(model.languages, object)
            for texts in batches:
                lang, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
                letters = np.zeros(len(texts), bool)
                for at in range(0, len(texts), _BATCH):
                    found = [(i, presence(texts[i].as_py())) for i in range(at, min(at + _BATCH, len(texts)))]
                    rows = [i for i, p in found if p is not None]
                    letters[rows] = True
                    if rows and len(names):
                        each = model.scores(np.stack([p for _, p in found if p is not None]), landmarks)
                        lang[rows] = names[each.argmax(axis=1)]
                        score[rows] = np.clip(each.max(axis=1), 0, 1)
                columns = [pa.array(lang, pa.string()), pa.array(score), pa.array(letters)]
                yield pa.StructArray.from_arrays(columns, ["lang", "score", "has_letters"])

        return predict(text)


def _unit_rows(bits: np.ndarray) -> np.ndarray:
    rows = bits.astype(np.float32)
    rows /= np.sqrt(rows.sum(axis=1, keepdims=True))
    return rows


def _kernel(texts: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    return _unit_rows(texts) @ landmarks.T


def fit_language_model(
    labelled: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    sample_rows: int = 2000,
    landmarks: int = 160,
    ridge: float = 1e-3,
) -> LanguageModel:
    """Learn the languages of ``labelled`` from a bounded sample of its rows.

    The sample holds up to ``sample_rows`` rows, spread evenly over the languages and picked by
    a hash of ``doc_id``, but at least one row of every language; ``landmarks`` of them become
    landmarks. Rows whose text or language is null, or whose text has no letter, teach nothing;
    without any other row the model knows no language and calls every text undetermined.
    """
    rows = labelled.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = rows.where("text is not null and lang is not null")
    sizes = rows.groupBy("lang").count().orderBy("lang").collect()
    if not sizes:
        return LanguageModel((), np.zeros((0, FEATURES // 8), np.uint8), np.zeros((0, 0)))
    each = max(1, sample_rows // len(sizes))
    share = rows.sparkSession.createDataFrame([(r["lang"], 2.0 * each / r["count"]) for r in sizes], "lang string, share double")
    order = F.xxhash64("id", F.lit(1))

    @F.arrow_udf("binary")
    def describe(texts: pa.Array) -> pa.Array:
        found = (presence(t.as_py()) for t in texts)
        return pa.array([None if p is None else np.packbits(p).tobytes() for p in found], pa.binary())

    drawn = (
        rows.join(F.broadcast(share), "lang")
        .where(F.pmod(order, F.lit(1 << 30)) < F.col("share") * (1 << 30))
        .select("lang", order.alias("order"), describe("text").alias("bits"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.isnull("bits"), "order", "bits")))
        .where(F.col("rank") <= each)
        .orderBy("rank", "lang")
        .collect()
    )
    # A filter on the description would make Spark describe every text before drawing the sample.
    drawn = [r for r in drawn if r["bits"] is not None]
    if not drawn:
        return LanguageModel((), np.zeros((0, FEATURES // 8), np.uint8), np.zeros((0, 0)))
    languages = tuple(sorted({r["lang"] for r in drawn}))
    bits = np.stack([np.frombuffer(r["bits"], np.uint8) for r in drawn])
    marks = bits[: max(landmarks, len(languages))]  # ordered by rank, so every language has its share
    basis = _unit_rows(np.unpackbits(marks, axis=1))
    against = np.concatenate(
        [_kernel(np.unpackbits(bits[i : i + _BATCH], axis=1), basis) for i in range(0, len(bits), _BATCH)]
    ).astype(np.float64)
    target = np.array([[r["lang"] == x for x in languages] for r in drawn], np.float64)
    among_marks = against[: len(marks)]
    system = against.T @ against + ridge * len(bits) * among_marks + 1e-6 * np.eye(len(marks))
    return LanguageModel(languages, marks, np.linalg.solve(system, against.T @ target).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``has_letters``; columns of these names are replaced."""
    found = docs.select(F.struct("*").alias("row"), model.column(text).alias("found"))
    added = {"lang_pred": F.col("found.lang"), "score": F.col("found.score"), "has_letters": F.col("found.has_letters")}
    return found.select(unfolded("row", docs.columns, **added))
