"""Parquet table output."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lineflow.session import file_system, materialize
from lineflow.sinks.text import check_output_path


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    inputs: Iterable[str] = (),
    sort_within: Sequence[str] = (),
) -> None:
    """Write ``df`` as Parquet. With ``partition_by`` and ``mode="overwrite"`` only the
    partitions present in ``df`` are replaced (dynamic partition overwrite)."""
    check_output_path(path, inputs)
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_existing(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``; without rows if nothing has been written there."""
    files, found = file_system(spark, path)
    return spark.read.schema(schema).parquet(path) if files.exists(found) else spark.createDataFrame([], schema)


def append_new(rows: DataFrame, target: str, key: str = "line_id") -> None:
    """Add the rows whose ``key`` the Parquet table ``target`` does not hold yet."""
    known = read_existing(rows.sparkSession, target, rows.schema).select(key)
    rows.join(known, key, "left_anti").select(*rows.columns).write.mode("append").parquet(target)


def replace_partitions(rows: DataFrame, target: str, partition: str, values: Sequence, order_by: Sequence[str] = ()) -> None:
    """Make ``rows`` the whole content of the partitions ``values`` of the Parquet table ``target``.

    ``rows`` may be read from ``target`` itself. A dynamic overwrite leaves a partition without
    new rows as it was, so each of those is overwritten with a file without rows.
    """
    rows = materialize(rows, "kept")
    rows.orderBy(partition, *order_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        partition
    ).parquet(target)
    filled = {row[0] for row in rows.select(partition).distinct().collect()}
    for value in set(values) - filled:
        folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        rows.where("false").drop(partition).write.mode("overwrite").parquet(f"{target}/{partition}={folder}")


def upsert_partitions(
    batch: DataFrame, target: str, keys: Sequence[str], partition: str, order_by: Sequence[str] = ()
) -> None:
    """Merge ``batch`` into the Parquet table ``target`` by ``keys``.

    Rows whose key is in the batch are replaced, new keys are inserted, and other rows
    stay. ``partition`` must be one of the keys and may be null; only partitions the batch
    touches are rewritten, each as part files in the order of ``order_by``. The merged
    partitions are first written to the session's checkpoint folder, because Spark cannot
    overwrite a table while reading it, then swapped in with dynamic partition overwrite.
    Merging the same batch again leaves the table unchanged.
    """
    batch = materialize(batch, "batch")
    old = read_existing(batch.sparkSession, target, batch.schema)
    touched = batch.select(F.col(partition).alias("_touched")).distinct()
    replaced = batch.select(*[F.col(k).alias(f"_{k}") for k in keys])
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    kept = old.join(touched, F.col(partition).eqNullSafe(F.col("_touched")), "left_semi").join(replaced, same, "left_anti")
    merged = materialize(batch.unionByName(kept.select(*batch.columns)), "merged")
    merged.orderBy(partition, *(order_by or [k for k in keys if k != partition])).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(partition).parquet(target)
