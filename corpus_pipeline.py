"""Turns a folder of documents into shuffled, mixed training shards.

``run(spark, data_dir)`` applies the stages in order. Each takes the documents that its
predecessor kept, written as Parquet in between, so a lost executor never costs more than
the running stage. The folder also holds ``benchmark.parquet``, whose passages must not get
into the training data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.llm import contamination, language, mixing, sharding, simhash
from lineflow.llm.queries import SHARDS, held_out
from lineflow.llm.rows import unfolded
from lineflow.session import intermediates_removed, materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without a letter, and fills in the language where the label is missing.

    Documents with letters stay even if no labelled one was there to learn a language from; their
    missing labels then stay missing.
    """
    model = language.fit_language_model(docs.where(~held_out()))
    found = docs.select(F.struct("*").alias("row"), model.column("text").alias("found")).where("found.has_letters")
    told = F.when(F.col("found.lang") != language.UNDETERMINED, F.col("found.lang"))
    filled = found.select(unfolded("row", docs.columns, lang=F.coalesce("row.lang", told)))
    return filled.select([f"`{name}`" for name in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of every group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents of which one word in twenty or more stands in a benchmark passage."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = contamination.find_benchmark_words(rows, benchmark)
    return found.where(~contamination.is_contaminated()).select("row.*")


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that the sources meet their target weights."""
    return mixing.mix_sources(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the shard and slot of every document in a reproducible shuffle."""
    return sharding.shard_rows(docs, SHARDS)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mixing", mix_by_weight),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir`` after all stages."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, function in STAGES:
        with intermediates_removed():
            docs = materialize(function(spark, docs, data_dir), name.replace(" ", "-"), keep=True)
    return docs
