"""Text folders as line tables whose numbers follow the files, whatever the files' sizes.

Spark reads a large file in splits, and a split does not know how many lines come before it. So
the lines of each split are counted, the counts are added up in the order of files and splits
(one row a split), and every line gets the sum before its split plus its place within it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineflow.operators.joins import broadcast_if_small
from lineflow.session import file_system, materialize


def read_numbered_lines(spark: SparkSession, folders: str | Sequence[str], relative_to: str | None = None) -> DataFrame:
    """``line_id, file, line_no, line, ingest_ts`` of all text files below ``folders``.

    Only LF ends a line; carriage returns, tabs, spaces and blank lines stay as they are, and
    invalid UTF-8 is repaired. ``file`` is the path, from below ``relative_to`` if given.
    ``line_no`` counts from 1 in each file; ``line_id`` counts over all files in bytewise order of
    ``file``. ``ingest_ts`` is when the file was last changed. Files and folders whose names
    start with ``_`` or ``.`` are left out, and so is a byte-order mark at the start of a file.
    """
    folders = [folders] if isinstance(folders, str) else list(folders)
    # The path comes as a URL, in which a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    if relative_to is not None:
        files, root = file_system(spark, relative_to)
        root = files.makeQualified(root).toUri().getPath().rstrip("/") + "/"
        path = F.substring(path, F.instr(path, root) + len(root), F.length(path))
    read = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folders)
    lines = materialize(
        read.select(
            path.alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("row"),
            F.make_valid_utf8("value").alias("line"),
            F.col("_metadata.file_modification_time").alias("ingest_ts"),
        ),
        "text-lines",
    )
    splits = lines.groupBy("file", "start").agg(F.count("*").alias("n"), F.min("row").alias("first_row"))
    before = F.sum("n").over(Window.orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.withColumn("before", F.coalesce(before, F.lit(0)))
    splits = splits.withColumn("before_file", F.min("before").over(Window.partitionBy("file")))
    line_id = F.col("before") + F.col("row") - F.col("first_row")
    return lines.join(broadcast_if_small(materialize(splits, "splits")), ["file", "start"]).select(
        line_id.alias("line_id"), "file", (line_id - F.col("before_file") + 1).alias("line_no"), "line", "ingest_ts"
    )
