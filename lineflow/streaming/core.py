"""Shared pieces of the streaming jobs: sources, idempotent batch writes, runners."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lineflow.session import file_system

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def line_stream(
    spark: SparkSession,
    folder: str,
    name: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet line files under ``folder``.

    With ``name``, only files called ``<name>.parquet`` or ``<name>-*.parquet`` are read
    (a folder that holds several tables), or the files of the table if ``<name>.parquet`` is a
    folder itself; without ``name`` every Parquet file in the folder is.
    The schema is taken from the files present at start.
    """
    if name:
        files, table = file_system(spark, f"{folder}/{name}.parquet")
        if files.exists(table) and files.getFileStatus(table).isDirectory():
            folder, name = f"{folder}/{name}.parquet", None
    glob = f"{{{name}.parquet,{name}-*.parquet}}" if name else "*.parquet"
    schema = spark.read.option("pathGlobFilter", glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch_id=<n>`` of ``path``, replacing that partition."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _written(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers ``n`` of the folders ``<name>=<n>`` in ``path``, by one listing of their names."""
    files, folder = file_system(spark, path)
    names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
    return sorted(int(n.removeprefix(f"{name}=")) for n in names if n.startswith(f"{name}="))


def read_partials(spark: SparkSession, path: str, schema: str, after: int = -1, upto: int | None = None) -> DataFrame:
    """The batch partitions after batch ``after`` and up to ``upto`` (an empty frame if none).

    With ``upto`` only the folders of these batches are looked at, however many there are.
    """
    if upto is None:
        batches = [n for n in _written(spark, path, "batch_id") if n > after]
    else:
        files, _ = file_system(spark, path)
        batches = [n for n in range(after + 1, upto + 1) if files.exists(file_system(spark, f"{path}/batch_id={n}")[1])]
    schema = f"{schema}, batch_id long"
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/batch_id={n}" for n in batches])


def run_deduplicated(
    stream: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    available_now: bool = True,
) -> StreamingQuery:
    """Drop redelivered line_ids with checkpointed state and pass each micro-batch to
    ``handle(batch, batch_id)``. With ``available_now`` the query processes what is
    present and stops; otherwise it keeps running."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            handle(batch, batch_id)
        finally:
            batch.unpersist()

    writer = (
        stream.dropDuplicates(["line_id"])
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    # A query keeps the settings of its start. The ids seen so far outgrow executor memory.
    conf = stream.sparkSession.conf
    before = conf.get(_STATE_STORE)
    conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return writer.start()
    finally:
        conf.set(_STATE_STORE, before)


def current_sums(
    spark: SparkSession,
    output: str,
    keys: list[str],
    sums: list[str],
    schema: str,
    upto_batch: int | None = None,
) -> DataFrame:
    """Per ``keys``, the ``sums`` over all batches up to ``upto_batch`` (all if None).

    Reads the latest compacted snapshot at or below ``upto_batch`` plus the partial
    batches after it, so the work does not grow with the number of batches processed.
    """
    snapshots = [n for n in _written(spark, f"{output}/snapshots", "upto") if upto_batch is None or n <= upto_batch]
    latest = max(snapshots, default=-1)
    parts = read_partials(spark, f"{output}/partials", schema, latest, upto_batch)
    if snapshots:
        snap = spark.read.schema(schema).parquet(f"{output}/snapshots/upto={latest}")
        parts = parts.select(*keys, *sums).unionByName(snap.select(*keys, *sums))
    return parts.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in sums])


def compact(spark: SparkSession, output: str, keys: list[str], sums: list[str], schema: str, upto_batch: int) -> None:
    """Fold every batch up to ``upto_batch`` into snapshot ``upto=<upto_batch>``.

    Rewriting the same snapshot (a replayed batch) gives the same rows, so compaction is
    idempotent like the batch writes.
    """
    folded = current_sums(spark, output, keys, sums, schema, upto_batch)
    (
        folded.withColumn("upto", F.lit(upto_batch).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("upto")
        .parquet(f"{output}/snapshots")
    )
