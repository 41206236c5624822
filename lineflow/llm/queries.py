"""The corpus operators applied to the tables of a data folder.

``documents`` (``doc_id, text, lang, source``), ``benchmark`` (``item_id, text``), ``pages``
(``page_id, url``) and ``embeddings`` (``vec_id, embedding, label``) are read whole. Results hold
ids, counts and digests, so that two runs can be compared without moving the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.llm import contamination, language, mixing, repeats, search, secrets, sharding, simhash, substrings, tokens, url_filter, vectors
from lineflow.session import materialize

#: Hosts and paths with the verdict for everything below them.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
SHARDS = 8


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of the documents that no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, predicted from its text by a model of the other three quarters."""
    docs = _table(spark, data_dir, "documents")
    model = language.fit_language_model(docs.where(~held_out()))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    spans = F.col("secrets")
    of = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    by_pattern = F.filter(spans, lambda s: s["kind"].isin(*secrets.PATTERN_KINDS))
    return found.select(
        "doc_id", *map(of, secrets.PATTERN_KINDS), F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(spans).alias("spans")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible shuffle of all documents into shards whose row counts differ by one at most."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return sharding.shard_rows(docs, SHARDS).withColumn("grown_shard", F.lit(None).cast("int"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.find_benchmark_words(docs, _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        F.col("hits.n_words").alias("n_words"),
        contamination.hit_words().alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more that recur."""
    left = repeats.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document gives to a mix of its sources by weight."""
    docs = _table(spark, data_dir, "documents")
    sized = materialize(docs.select("doc_id", "source", mixing.word_count("text").alias("size")), "document-sizes")
    planned = mixing.plan_mix(sized, size=F.col("size"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def earlier_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 50-byte strings that an earlier document holds."""
    left = substrings.remove_earlier_substrings(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    groups = simhash.group_near_duplicates(_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is blocked, and by which listed host and path."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near duplicates of every embedding among those with its label."""
    return vectors.link_near_duplicates(_table(spark, data_dir, "embeddings"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text decoded from them."""
    encoded = tokens.encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return tokens.decode_tokens(encoded.drop("text")).select(
        "doc_id",
        F.expr("octet_length(tokens) div 4").cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    index = materialize(search.index_documents(_table(spark, data_dir, "documents")), "search-index")
    return search.search(index, _table(spark, data_dir, "benchmark"))
