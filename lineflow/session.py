"""Session helpers: the shared work folder and a configured local session.

Jobs that cut lineage or keep streaming state write under the folder named by the session's
``spark.checkpoint.dir`` (or the SparkContext checkpoint directory). On a cluster that is a
shared filesystem every executor can reach; only a local session, whose executors are threads
of one machine, may leave it unset and gets a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job work, from the session's settings.

    Reads ``spark.checkpoint.dir`` or the SparkContext checkpoint directory. When neither
    is set and the master is local (every executor is a thread of this machine), a fresh
    temporary folder is made and registered; on a cluster an unset folder is an error,
    because a machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    current = sc._jsc.sc().getCheckpointDir()
    if not root and current.isDefined():
        root = current.get()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (a shared folder every executor can reach) "
                "before running jobs that keep state or write intermediate tables"
            )
        root = tempfile.mkdtemp(prefix="lineflow-")
    if not current.isDefined():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as its object."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_session(app: str = "lineflow", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


_staged: ContextVar[tuple[list[tuple[SparkSession, str]], ...]] = ContextVar("staged", default=())


@contextmanager
def intermediates_removed() -> Iterator[None]:
    """Delete, at the end of the block, the tables that :func:`materialize` wrote inside it.

    Also works as a decorator. It suits jobs that write their result and read it back; a result
    that still reads an intermediate table must not leave the block.
    """
    made: list[tuple[SparkSession, str]] = []
    token = _staged.set((*_staged.get(), made))
    try:
        yield
    finally:
        _staged.reset(token)
        for spark, path in made:
            files, found = file_system(spark, path)
            files.delete(found, True)


_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries run in the block delete their shuffle files as soon as they end."""
    before = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)


def _staged_path(spark: SparkSession, name: str, keep: bool) -> str:
    """A new path for an intermediate table, noted for removal at the end of the block it belongs to."""
    path = new_run_dir(spark, name)
    blocks = _staged.get()[:-1] if keep else _staged.get()
    if blocks:
        blocks[-1].append((spark, path))
    return path


def materialize(df: DataFrame, name: str = "staged", keep: bool = False) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Used where a plan would otherwise compute the same intermediate (a parse, a per-key
    total) in several branches: Spark does not reuse differently pruned branches, so each
    would rescan and reparse the logs. The written table replaces the lineage, later reads
    take only the columns they need, and the shuffle files behind it are freed at once.
    With ``keep``, the table outlives the innermost :func:`intermediates_removed` block.
    """
    path = _staged_path(df.sparkSession, name, keep)
    with _shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, key: str, buckets: int, name: str = "staged") -> DataFrame:
    """Like :func:`materialize`, with the rows dealt into ``buckets`` files by ``key``.

    It suits wide rows that several steps group or join by ``key``: they cross the network once,
    when they are written, and later steps bring only the other side to them. Spark keeps the
    layout of such files in its catalog, so the table is listed there until it has been opened.
    """
    spark = df.sparkSession
    buckets = min(buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))
    path = _staged_path(spark, name, keep=False)
    table = f"staged_{uuid.uuid4().hex}"
    with _shuffles_freed(spark):
        df.repartition(buckets, key).write.bucketBy(buckets, key).format("parquet").option("path", path).saveAsTable(table)
    try:
        return spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")  # leaves the files, since their path was given
