"""Line tables: one row per delivered line with ``line_id``, ``file``, ``line``.

A line delivered twice arrives as two rows with the same ``line_id``; the copies are
identical and must count once. Deduplication is a shuffle on ``line_id``, so queries apply
it *after* parsing and projecting to the few columns they need: the exchange then carries a
few narrow columns instead of whole raw lines. ``line_id`` is near-unique, so the exchange
is never skewed, whatever the distribution of phones or pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.session import file_system

LINE_TABLES = ("access_log", "hit_log", "text_lines", "emp_lines", "dept_lines")


def table_path(data_dir: str, name: str) -> str:


    """Where table ``name`` lives under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def line_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The raw rows of table ``name`` under ``data_dir`` (redeliveries not yet removed).

    Where there is no Parquet table but a folder ``name`` of text files, its lines are numbered in
    the order of the files, so every query also runs on text as it was delivered.
    """
    from lineflow.sources.numbered_text import read_numbered_lines

    path, folder = table_path(data_dir, name), f"{data_dir.rstrip('/')}/{name}"
    (files, table), (_, texts) = file_system(spark, path), file_system(spark, folder)
    if not files.exists(table) and files.exists(texts):
        return read_numbered_lines(spark, folder, relative_to=folder)
    return spark.read.parquet(path)


def distinct_lines(df: DataFrame, key: Sequence[str] | str = "line_id") -> DataFrame:
    """Keep one row per ``key`` (default ``line_id``).

    Every column of ``df`` must be a function of the delivered row, so redelivered copies
    project to identical rows and a plain ``distinct`` keeps exactly one per key. Unlike
    ``dropDuplicates`` (an aggregate of ``first`` values, planned as a sort), ``distinct``
    is a hash aggregate whose partial step drops copies before the exchange.
    """
    keys = [key] if isinstance(key, str) else list(key)
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"distinct_lines needs the key columns {missing}")
    return df.distinct()


def distinct_wide_lines(df: DataFrame, key: str = "line_id") -> DataFrame:
    """``distinct_lines`` for rows that carry the raw text, without shuffling the text.

    The keys delivered more than once are found with an exchange of the key alone and
    written once (so the main plan does not rescan the keys). When that set is measured
    small enough to broadcast, rows with a unique key pass through untouched and only the
    redelivered ones are deduplicated, so the bulk of the text never crosses the network.
    Otherwise this is a plain ``distinct``.
    """
    from lineflow.operators.joins import DEFAULT_MAX_BROADCAST_BYTES, measured_size
    from lineflow.session import materialize

    repeated = materialize(
        df.groupBy(key).agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1).select(key)
    )
    _, nbytes = measured_size(repeated)
    if nbytes > DEFAULT_MAX_BROADCAST_BYTES:
        return df.distinct()
    hint = F.broadcast(repeated)
    once = df.join(hint, key, "left_anti")
    again = df.join(hint, key, "left_semi").distinct()
    return once.unionByName(again)
