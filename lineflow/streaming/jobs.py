"""The streaming jobs: traffic totals, word counts, landing, enrichment, hourly views and
heavy phone-hour alerts.

Every job takes a streaming DataFrame of raw line rows and an output folder. Under that
folder it keeps ``checkpoint`` (offsets and dedup state), its per-batch partial tables and
its side tables; ``current_*`` functions read the up-to-date result from them. Restarting
a job with the same folder resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lineflow.functions import utc_hour
from lineflow.operators.aggregates import tokens
from lineflow.operators.joins import join_lookup
from lineflow.operators.records import good, parse_access, parse_emp_keyed, parse_hits, parse_traffic
from lineflow.sinks import read_existing, upsert_partitions
from lineflow.streaming.core import compact, current_sums, read_partials, run_deduplicated, write_batch_partition

LATE_LIMIT_SECONDS = 2 * 3600
HEAVY_HOUR_BYTES = 1_000_000
# Every this many batches the partials are folded into a snapshot, which bounds what a
# batch or a reader has to scan.
COMPACT_EVERY = 20
TABLE_BUCKETS = 16

TRAFFIC_PARTIALS = "phone string, up long, down long, lines long"
WORD_PARTIALS = "word string, n long"
PAGE_HOUR_PARTIALS = "page string, hour timestamp, views long"
PHONE_HOUR_PARTIALS = "phone string, hour timestamp, total long, lines long"


def _maybe_compact(spark, output, keys, sums, schema, batch_id):
    if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
        compact(spark, output, keys, sums, schema, batch_id)


def _quarantine_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "line", "reason")


# --- traffic totals ---------------------------------------------------------------------


def _update_traffic_table(spark: SparkSession, output: str, batch_id: int, batches: int) -> None:
    """Bring the phones of the last ``batches`` batches up to date in the result table.

    Their totals are those of all batches up to this one, not what is in the table plus this
    batch, so a batch that runs twice changes nothing.
    """
    recent = read_partials(spark, f"{output}/partials", TRAFFIC_PARTIALS, batch_id - batches, batch_id).select("phone").distinct()
    totals = current_traffic_by_phone(spark, output, batch_id).join(recent, "phone", "left_semi")
    totals = totals.withColumn("bucket", F.pmod(F.xxhash64("phone"), F.lit(TABLE_BUCKETS)).cast("int"))
    upsert_partitions(totals, f"{output}/table", ["phone", "bucket"], "bucket")


def traffic_by_phone_stream(
    stream: DataFrame, output: str, available_now: bool = True, update_every: int = 1
) -> StreamingQuery:
    """Keep the per-phone totals of ``<output>/table`` current as access-log lines stream in.

    The table is updated in place after every ``update_every`` batches; a larger number saves
    rewriting a very large table for each small batch.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_traffic(batch)
        write_batch_partition(_quarantine_rows(parsed), f"{output}/quarantine", batch_id)
        partial = good(parsed).groupBy("phone").agg(
            F.sum("up").alias("up"), F.sum("down").alias("down"), F.count(F.lit(1)).alias("lines")
        )
        write_batch_partition(partial, f"{output}/partials", batch_id)
        if batch_id % update_every == update_every - 1:
            _update_traffic_table(batch.sparkSession, output, batch_id, update_every)
        _maybe_compact(batch.sparkSession, output, ["phone"], ["up", "down", "lines"], TRAFFIC_PARTIALS, batch_id)

    return run_deduplicated(stream, f"{output}/checkpoint", handle, available_now)


def traffic_table(spark: SparkSession, output: str) -> DataFrame:
    """``phone, up, down, total, lines`` as the result table holds them."""
    empty = spark.createDataFrame([], "phone string, up long, down long, total long, lines long, bucket int")
    return read_existing(spark, f"{output}/table", empty.schema).drop("bucket")


def current_traffic_by_phone(spark: SparkSession, output: str, upto_batch: int | None = None) -> DataFrame:
    """``phone, up, down, total, lines`` from all batches processed so far, or up to one of them."""
    out = current_sums(spark, output, ["phone"], ["up", "down", "lines"], TRAFFIC_PARTIALS, upto_batch)
    return out.select("phone", "up", "down", (F.col("up") + F.col("down")).alias("total"), "lines")


# --- word counts ------------------------------------------------------------------------


def word_count_stream(stream: DataFrame, output: str, available_now: bool = True) -> StreamingQuery:
    """Keep word-count partials current as text lines stream in."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        partial = tokens(batch, keep=()).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        write_batch_partition(partial, f"{output}/partials", batch_id)
        _maybe_compact(batch.sparkSession, output, ["word"], ["n"], WORD_PARTIALS, batch_id)

    return run_deduplicated(stream, f"{output}/checkpoint", handle, available_now)


def current_word_counts(spark: SparkSession, output: str) -> DataFrame:


    """``word, n`` from all batches processed so far."""
    return current_sums(spark, output, ["word"], ["n"], WORD_PARTIALS)


# --- exactly-once landing ---------------------------------------------------------------


def land_lines_stream(stream: DataFrame, output: str, available_now: bool = True) -> StreamingQuery:
    """Append each distinct line_id once to ``<output>/landed`` (Parquet file sink, whose
    commit log makes the append exactly-once)."""
    writer = (
        stream.dropDuplicates(["line_id"])
        .select("line_id", "file", "line", "ingest_ts")
        .writeStream.format("parquet")
        .option("path", f"{output}/landed")
        .option("checkpointLocation", f"{output}/checkpoint")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def landed_lines(spark: SparkSession, output: str) -> DataFrame:


    """The landing table: one row per line_id."""
    return spark.read.parquet(f"{output}/landed")


# --- employee enrichment ----------------------------------------------------------------


def emp_enrich_stream(
    stream: DataFrame, lookup: DataFrame, output: str, available_now: bool = True
) -> StreamingQuery:
    """Enrich streaming employee lines from a static ``dept_no, dept_name`` lookup."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_emp_keyed(batch)
        write_batch_partition(_quarantine_rows(parsed), f"{output}/quarantine", batch_id)
        emp = good(parsed).select("emp_line_id", "emp_no", "emp_name", "salary", "dept_no")
        enriched = join_lookup(emp, lookup, "dept_no").select(
            "emp_line_id", "emp_no", "emp_name", "salary", "dept_no", "dept_name"
        )
        write_batch_partition(enriched, f"{output}/enriched", batch_id)

    return run_deduplicated(stream, f"{output}/checkpoint", handle, available_now)


def enriched_employees(spark: SparkSession, output: str) -> DataFrame:


    """Enriched employee rows from all batches processed so far."""
    schema = "emp_line_id long, emp_no string, emp_name string, salary string, dept_no int, dept_name string"
    return read_partials(spark, f"{output}/enriched", schema).drop("batch_id")


# --- hourly page views with a lateness limit --------------------------------------------


def page_views_hourly_stream(stream: DataFrame, output: str, available_now: bool = True) -> StreamingQuery:
    """Count page views per (page, event hour); hits over 2 h late go to ``late``.

    Lines arrive in ingest order, so once a batch has seen ingest time t, an hour H whose
    last countable line must have arrived before H + 1 h + 2 h <= t is finished; each batch
    writes the hours it finished to ``finished`` exactly once.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        hits = parse_hits(batch).where((F.col("n") >= 3) & F.col("event_ts").isNotNull())
        lateness = F.unix_micros("ingest_ts") - F.unix_micros("event_ts")
        hits = hits.withColumn("_late", lateness > F.lit(LATE_LIMIT_SECONDS * 1_000_000))
        write_batch_partition(
            hits.where("_late").select("line_id", "line", "page", "event_ts", "ingest_ts"), f"{output}/late", batch_id
        )
        counted = hits.where(~F.col("_late")).withColumn("hour", utc_hour("event_ts"))
        partial = counted.groupBy("page", "hour").agg(F.count(F.lit(1)).alias("views"))
        write_batch_partition(partial, f"{output}/partials", batch_id)
        # Ingest time seen before this batch and up to it, as scalar subqueries. Each batch writes
        # the latest time so far, so only the one before is read.
        earlier = read_partials(spark, f"{output}/progress", "max_ingest timestamp", batch_id - 2, batch_id - 1)
        seen = batch.select(F.col("ingest_ts").alias("max_ingest")).unionByName(earlier.select("max_ingest"))
        write_batch_partition(seen.agg(F.max("max_ingest").alias("max_ingest")), f"{output}/progress", batch_id)
        t0 = earlier.agg(F.max("max_ingest")).scalar()
        t1 = seen.agg(F.max("max_ingest")).scalar()
        closes = F.col("hour") + F.expr(f"INTERVAL {3600 + LATE_LIMIT_SECONDS} SECONDS")
        totals = current_page_views_hourly(spark, output, upto_batch=batch_id)
        finished = totals.where((closes <= t1) & (t0.isNull() | (closes > t0)))
        write_batch_partition(finished, f"{output}/finished", batch_id)
        _maybe_compact(spark, output, ["page", "hour"], ["views"], PAGE_HOUR_PARTIALS, batch_id)

    return run_deduplicated(stream, f"{output}/checkpoint", handle, available_now)


def current_page_views_hourly(spark: SparkSession, output: str, upto_batch: int | None = None) -> DataFrame:


    """``page, hour, views`` summed over the batches processed so far."""
    return current_sums(spark, output, ["page", "hour"], ["views"], PAGE_HOUR_PARTIALS, upto_batch)


# --- heavy phone-hour alerts ------------------------------------------------------------


def heavy_phone_hours_stream(stream: DataFrame, output: str, available_now: bool = True) -> StreamingQuery:
    """Alert once per (phone, event hour) when its counted traffic first reaches 1 MB.

    Lines more than 2 h late (event time before ingest time) are written to ``late`` and
    not counted.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        typed = good(parse_access(batch)).where(F.col("event_ts").isNotNull())
        lateness = F.unix_micros("ingest_ts") - F.unix_micros("event_ts")
        typed = typed.withColumn("_late", lateness > F.lit(LATE_LIMIT_SECONDS * 1_000_000))
        write_batch_partition(
            typed.where("_late").select("line_id", "phone", "event_ts", "ingest_ts"), f"{output}/late", batch_id
        )
        counted = typed.where(~F.col("_late")).withColumn("hour", utc_hour("event_ts"))
        partial = counted.groupBy("phone", "hour").agg(
            F.sum(F.col("up") + F.col("down")).alias("total"), F.count(F.lit(1)).alias("lines")
        )
        write_batch_partition(partial, f"{output}/partials", batch_id)
        parts = read_partials(spark, f"{output}/partials", PHONE_HOUR_PARTIALS, batch_id - 1, batch_id)
        now = parts.select("phone", "hour", "total", "lines")
        # Counted lines are at most two hours late, so this batch only touches recent
        # hours; the hour filter lets the scans skip old files by their statistics.
        earliest = now.agg(F.min("hour")).scalar()
        before = current_sums(spark, output, ["phone", "hour"], ["total", "lines"], PHONE_HOUR_PARTIALS,
                              batch_id - 1).where(F.col("hour") >= earliest)
        merged = now.join(before.select("phone", "hour", F.col("total").alias("t0"), F.col("lines").alias("l0")),
                          ["phone", "hour"], "left")
        t0 = F.coalesce("t0", F.lit(0))
        # Negative counts can take an hour below the limit and up again, so alerts are looked up.
        told = read_partials(spark, f"{output}/alerts", PHONE_HOUR_PARTIALS).where(
            (F.col("batch_id") < batch_id) & (F.col("hour") >= earliest)
        )
        merged = merged.join(told.select("phone", "hour"), ["phone", "hour"], "left_anti")
        alerts = merged.where(t0 + F.col("total") >= HEAVY_HOUR_BYTES).select(
            "phone", "hour", (t0 + F.col("total")).alias("total"), (F.coalesce("l0", F.lit(0)) + F.col("lines")).alias("lines")
        )
        write_batch_partition(alerts, f"{output}/alerts", batch_id)
        _maybe_compact(spark, output, ["phone", "hour"], ["total", "lines"], PHONE_HOUR_PARTIALS, batch_id)

    return run_deduplicated(stream, f"{output}/checkpoint", handle, available_now)


def current_heavy_phone_hours(spark: SparkSession, output: str) -> DataFrame:


    """``phone, hour, total, lines`` of phone-hours at or over the alert threshold."""
    sums = current_sums(spark, output, ["phone", "hour"], ["total", "lines"], PHONE_HOUR_PARTIALS)
    return sums.where(F.col("total") >= HEAVY_HOUR_BYTES)
