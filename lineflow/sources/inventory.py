"""File inventories: which files stand behind a dataset, and how big they are."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def line_file_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, source file): distinct lines and their byte length plus one LF each.

    Each table is first reduced to ``(file, line_id, bytes)`` and deduplicated on
    ``line_id``, then summed per file with partial aggregation, so a file holding a third
    of all lines costs no more than any other.
    """
    parts = []
    for name, df in tables.items():
        parts.append(
            df.select(
                F.lit(name).alias("table_name"),
                F.col("file").alias("path"),
                "line_id",
                (F.octet_length("line") + F.lit(1)).cast("bigint").alias("nbytes"),
            ).distinct()
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name", "path").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("nbytes").cast("bigint").alias("length")
    )


def data_file_inventory(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Visible, non-empty data files under ``path``: ``path``, ``length``, ``modified``.

    Uses the ``binaryFile`` source but selects only metadata columns, so file contents are
    never read. Hidden (``.``/``_``) files are skipped by Spark's listing, as for any table.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", str(recursive).lower())
        .load(path)
        .select(F.col("path"), F.col("length"), F.col("modificationTime").alias("modified"))
        .where(F.col("length") > 0)
    )
