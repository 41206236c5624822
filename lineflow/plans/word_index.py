"""An index of the text files by word, laid out so that one word is found in a small part of it.

The index is a Parquet table with a folder for each of a number of buckets; a word's bucket
follows from its hash. Within a bucket rows are sorted by word, so that a reader skips the row
groups of other words. The number of buckets is part of the folder names, which makes the bucket
of a word a condition on folders alone, whoever wrote the index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.functions import fold_case
from lineflow.operators.aggregates import tokens
from lineflow.plans.sqlparts import fields as _fields
from lineflow.plans.sqlparts import unicode_lower as _unicode_lower
from lineflow.plans.words import text_lines
from lineflow.session import intermediates_removed, new_run_dir
from lineflow.sinks import write_table
from lineflow.sources.tables import table_path


def _bucket(word: Column, buckets: Column) -> Column:
    return F.pmod(F.xxhash64(word), buckets).cast("int")


def word_index(lines: DataFrame) -> DataFrame:
    """``word, file, n, line_ids`` for distinct lines of ``line_id, file, line``.

    ``n`` counts the word's tokens in the file; ``line_ids`` are the lines that hold it, ascending.
    """
    words = tokens(lines, keep=("line_id", "file"))
    found = words.groupBy("word", "file").agg(F.count("*").alias("n"), F.collect_set("line_id").alias("line_ids"))
    return found.withColumn("line_ids", F.array_sort("line_ids"))


@intermediates_removed()
def inverted_index_job(spark: SparkSession, data_dir: str, output: str | None = None, buckets: int = 64) -> DataFrame:
    """Write the word index of the text lines and return it. Look words up with :func:`find_word`."""
    output = output or new_run_dir(spark, "inverted_index")
    index = word_index(text_lines(spark, data_dir))
    index = index.withColumn("buckets", F.lit(buckets)).withColumn("bucket", _bucket(F.col("word"), F.lit(buckets)))
    # Sorting by range lets several tasks share a bucket in which one word has very many rows.
    index = index.repartitionByRange("bucket", "word", "file").sortWithinPartitions("bucket", "word", "file")
    write_table(index, f"{output}/table", partition_by=["buckets", "bucket"], inputs=[table_path(data_dir, "text_lines")])
    return spark.read.schema(index.schema).parquet(f"{output}/table").select("word", "file", "n", "line_ids")


def find_word(spark: SparkSession, index: str, word: str) -> DataFrame:
    """``file, n, line_ids`` of one word, in any case, from the index table at ``index``."""
    wanted = spark.range(1).select(fold_case(F.lit(word))).first()[0]  # as the index folds it
    rows = spark.read.parquet(index).where(F.col("bucket") == _bucket(F.lit(wanted), F.col("buckets")))
    return rows.where(F.col("word") == wanted).select("file", "n", "line_ids")


# --- reference SQL (DuckDB over the line tables), compared with the query in tests ---

INVERTED_INDEX_SQL = f"""WITH l AS (SELECT DISTINCT line_id, file, line FROM text_lines),
t AS (SELECT line_id, file, unnest({_fields()}) AS token FROM l)
SELECT {_unicode_lower('token')} AS word, file, count(*) AS n, list_sort(list(DISTINCT line_id)) AS line_ids
FROM t GROUP BY 1, 2"""
