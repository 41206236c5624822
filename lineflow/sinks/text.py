"""Delimited text output: one rendered record per line, no header, no quoting.

``mode`` is ``"errorifexists"`` (fail when the folder exists) or ``"overwrite"`` (replace
it). Overwriting a folder that a query is still reading deletes its input before the read
finishes, so every writer refuses an output path that equals, holds or lies inside an input.
Ordered output is a global range-partitioned sort: each task writes one sorted part file
and part files follow each other in key order, so no single task ever holds all rows.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.functions import format_record
from lineflow.session import file_system

_MODES = ("errorifexists", "overwrite")


def _normalise(path: str) -> str:
    p = path
    for prefix in ("file://", "file:"):
        if p.startswith(prefix):
            p = p[len(prefix):]
            break
    if "://" in p:
        scheme, rest = p.split("://", 1)
        return f"{scheme}://{posixpath.normpath('/' + rest).lstrip('/')}"
    return posixpath.normpath(p)


def check_output_path(output: str, inputs: Iterable[str] = ()) -> None:
    """Raise ``ValueError`` when ``output`` equals, holds or lies inside one of ``inputs``.

    A table may be a Parquet table or a text folder of the same name, so both are inputs.
    """
    out = _normalise(output)
    for src in [path for src in inputs for path in {src, src.removesuffix(".parquet")}]:
        s = _normalise(src)
        if out == s or out.startswith(s.rstrip("/") + "/") or s.startswith(out.rstrip("/") + "/"):
            raise ValueError(f"output path {output!r} overlaps input {src!r}")


def check_new_folder(spark: SparkSession, output: str) -> None:
    """Raise ``FileExistsError`` when ``output`` exists, whatever it holds."""
    files, path = file_system(spark, output)
    if files.exists(path):
        raise FileExistsError(f"output folder {output!r} already exists")


def check_replaceable(spark: SparkSession, output: str, parts: Iterable[str]) -> None:
    """Raise ``FileExistsError`` when ``output`` holds more than the ``parts`` that a job overwrites.

    A job that replaces its output overwrites each part; anything else would stay beside the
    new results. It may be someone's data, so it is not deleted either.
    """
    files, path = file_system(spark, output)
    if files.exists(path):
        names = {status.getPath().getName() for status in files.listStatus(path)}
        if others := sorted(names - set(parts)):
            raise FileExistsError(f"output folder {output!r} holds {others[0]!r}, which this job does not write; choose another folder")


def write_delimited(
    df: DataFrame,
    path: str,
    columns: Sequence[Column | str],
    sep: str = "\t",
    mode: str = "errorifexists",
    order_by: Sequence[Column | str] = (),
    inputs: Iterable[str] = (),
    null_text: str = "null",
) -> None:
    """Write ``columns`` rendered as ``sep``-joined lines to the text folder ``path``."""
    if mode not in _MODES:
        raise ValueError(f"mode must be one of {_MODES}")
    check_output_path(path, inputs)
    if order_by:
        df = df.orderBy(*order_by)
    df.select(format_record(columns, sep, null_text).alias("value")).write.mode(mode).text(path)


def write_partitioned_text(
    df: DataFrame,
    path: str,
    bucket: str,
    columns: Sequence[Column | str],
    sep: str = "\t",
    mode: str = "errorifexists",
    order_by: Sequence[Column | str] = (),
    inputs: Iterable[str] = (),
    layout: str = "folders",
    buckets: int | None = None,
) -> None:
    """Write each bucket's rows ordered by ``order_by``.

    ``layout="folders"`` (the default) gives one ``bucket=<n>`` sub-folder per bucket
    value; rows are range-sorted by (bucket, order_by), so several tasks may write one
    bucket, each a sorted run, and the part files of a bucket follow each other in order.
    ``layout="numbered"`` gives one part file per bucket number ``0 .. buckets - 1``
    (``part-00000`` holds bucket 0), routed exactly with ``repartitionById``; each bucket is
    then written by a single task, so use it only where buckets are of bounded size. In
    both layouts a bucket without rows gets no output.
    """
    if mode not in _MODES:
        raise ValueError(f"mode must be one of {_MODES}")
    check_output_path(path, inputs)
    if layout == "numbered":
        if buckets is None:
            raise ValueError("layout='numbered' needs the number of buckets")
        routed = df.repartitionById(buckets, F.col(bucket)).sortWithinPartitions(*order_by)
        routed.select(format_record(columns, sep).alias("value")).write.mode(mode).text(path)
        return
    if layout != "folders":
        raise ValueError("layout must be 'folders' or 'numbered'")
    ordered = df.orderBy(F.col(bucket), *order_by)
    (
        ordered.select(format_record(columns, sep).alias("value"), F.col(bucket))
        .write.mode(mode)
        .partitionBy(bucket)
        .text(path)
    )
