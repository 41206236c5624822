"""Plain text files as line tables.

``read_text_lines`` reads files or folders of text (gzip included) into the same
``line_id, file, line`` shape as the Parquet line tables, repairing invalid UTF-8. Each
line carries a position that sorts in file order within its file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.functions import field, split_fields, strict_int


def read_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per line of the given files or folders: ``file``, ``pos``, ``line``.

    ``pos`` ascending is the order of the files' paths and, within a file, the order in which
    the lines were written. It holds the path, the split's start offset and an id that grows
    along the split; all are fixed by the file layout and the scan's partitioning, so a
    retried task yields the same values, and no shuffle is needed to place the lines.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"),
        F.struct(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("pos"),
        F.make_valid_utf8(F.col("value")).alias("line"),
    )


def read_lookup(
    spark: SparkSession, paths: str | Sequence[str], sep: str = "\t"
) -> DataFrame:
    """A side file as ``key int, value string, pos`` with the key in field 0 and value in 1.

    Lines with fewer than two fields or a key that is not a strict integer are dropped;
    pass the result to ``last_per_key`` to resolve redefinitions in file order.
    """
    lines = read_text_lines(spark, paths)
    f = split_fields("line", sep)
    return (
        lines.select("file", "pos", f.alias("f"))
        .where(F.size("f") >= 2)
        .select(strict_int(field("f", 0)).alias("key"), field("f", 1).alias("value"), "file", "pos")
        .where(F.col("key").isNotNull())
    )
