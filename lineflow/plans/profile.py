"""Profiles of the raw inputs: file inventory, field-count drift, re-sent lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.functions import split_fields
from lineflow.operators.joins import broadcast_if_small
from lineflow.operators.windows import successive_rows
from lineflow.session import intermediates_removed, materialize, new_run_dir
from lineflow.sinks import check_replaceable, write_table
from lineflow.sources.inventory import line_file_inventory
from lineflow.sources.tables import LINE_TABLES, distinct_lines, distinct_wide_lines, line_table, table_path
from lineflow.plans.sqlparts import fields as _fields


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (table, source file): distinct lines and byte length (+1 LF per line)."""
    return line_file_inventory({t: line_table(spark, data_dir, t) for t in LINE_TABLES})


@intermediates_removed()
def file_inventory_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the inventory as a table and return it."""
    output = output or new_run_dir(spark, "file_inventory")
    check_replaceable(spark, output, ["table"])
    inputs = [table_path(data_dir, t) for t in LINE_TABLES]
    write_table(file_inventory(spark, data_dir), f"{output}/table", mode="overwrite", inputs=inputs)
    return spark.read.parquet(f"{output}/table")


def field_count_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (table, field count): distinct line_ids and distinct line texts.

    Texts are told apart by their SHA-256, so no text is shuffled to be compared.
    """
    parts = []
    for t in LINE_TABLES:
        lines = distinct_wide_lines(line_table(spark, data_dir, t).select("line_id", "line"))
        parts.append(lines.select(
            F.lit(t).alias("table_name"),
            F.size(split_fields("line")).cast("int").alias("n_fields"),
            F.unhex(F.sha2("line", 256)).alias("text"),
        ))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name", "n_fields").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("text").alias("distinct_texts")
    )


def resent_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts delivered under 2+ distinct line_ids, per log table, compared byte for byte.

    Two passes keep the text out of the big exchange. The first groups narrow rows
    ``(table, 64-bit hash, byte length, line_id)`` to find candidate texts seen under two
    or more line_ids. The second keeps only lines of candidate texts (a measured broadcast
    semi-join) and groups those by the exact text, so a hash collision can only add a
    candidate, never merge two texts.
    """
    parts = []
    for t in ("access_log", "hit_log"):
        lines = line_table(spark, data_dir, t).select(F.lit(t).alias("table_name"), "line_id", "line")
        parts.append(lines.withColumn("h", F.xxhash64("line")).withColumn("len", F.octet_length("line")))
    keyed = parts[0].unionByName(parts[1])
    ids = distinct_lines(keyed.select("table_name", "h", "len", "line_id"))
    candidates = ids.groupBy("table_name", "h", "len").agg(F.count(F.lit(1)).alias("_ids")).where(
        F.col("_ids") >= 2
    ).select("table_name", "h", "len")
    hot = keyed.join(broadcast_if_small(candidates), ["table_name", "h", "len"], "left_semi")
    texts = distinct_lines(hot.select("table_name", "line_id", "line"))
    return texts.groupBy("table_name", "line").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
    ).where(F.col("copies") >= 2)


def collector_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest time that each log collector delivered nothing, up to the table's latest line.

    A collector is the name of a file without its folders. A few collectors may hold all lines, so
    the times are compared minute by minute and only the ends of the minutes with each other.
    """
    parts = []
    for t in ("access_log", "hit_log"):
        lines = line_table(spark, data_dir, t).select(F.lit(t).alias("table_name"), "line_id", F.substring_index("file", "/", -1).alias("collector"), "ingest_ts")
        parts.append(distinct_lines(lines))
    keys = ["table_name", "collector"]
    lines = parts[0].unionByName(parts[1]).select(*keys, F.unix_micros("ingest_ts").alias("at"))
    times = materialize(lines.groupBy(*keys, "at").agg(F.count(F.lit(1)).alias("lines")), "arrivals")
    spans = materialize(
        times.groupBy(*keys).agg(F.sum("lines").alias("lines"), F.min("at").alias("first"), F.max("at").alias("last")), "collectors"
    )
    steps = successive_rows(times, keys, ["at"], F.floor(F.col("at") / 60_000_000))
    silence = lambda start, end: F.struct((end - start).alias("length"), (-start).alias("start"))  # the earliest of equal ones is the greatest
    between = steps.select(*keys, silence(F.col("before.at"), F.col("after.at")).alias("silence"))
    ends = spans.groupBy("table_name").agg(F.max("last").alias("end"))
    since = spans.join(F.broadcast(ends), "table_name").select(*keys, silence(F.col("last"), F.col("end")).alias("silence"))
    longest = between.unionByName(since).groupBy(*keys).agg(F.max("silence").alias("silence"))
    return spans.join(longest, keys).select(
        *keys,
        "lines",
        F.timestamp_micros("first").alias("first_ts"),
        F.timestamp_micros("last").alias("last_ts"),
        F.timestamp_micros(-F.col("silence.start")).alias("silence_start"),
        F.expr("silence.length div 1000000").alias("silence_s"),
    )


# --- reference SQL (DuckDB over the line tables), compared with the queries in tests ---

def _union_lines(tables: tuple[str, ...], cols: str = "line_id, line") -> str:
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, * FROM (SELECT DISTINCT {cols} FROM {t})" for t in tables
    )


FILE_INVENTORY_SQL = f"""WITH u AS ({_union_lines(LINE_TABLES, 'line_id, file, line')})
SELECT table_name, file AS path, count(*) AS lines, sum(octet_length(encode(line)) + 1)::BIGINT AS length
FROM u GROUP BY 1, 2"""

FIELD_COUNT_PROFILE_SQL = f"""WITH u AS ({_union_lines(LINE_TABLES)})
SELECT table_name, len({_fields()})::INTEGER AS n_fields, count(*) AS lines, count(DISTINCT line) AS distinct_texts
FROM u GROUP BY 1, 2"""

RESENT_LINES_REPORT_SQL = f"""WITH u AS ({_union_lines(('access_log', 'hit_log'))})
SELECT table_name, line, count(*) AS copies, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM u GROUP BY 1, 2 HAVING count(*) >= 2"""

COLLECTOR_SILENCES_SQL = f"""WITH u AS ({_union_lines(('access_log', 'hit_log'), 'line_id, file, ingest_ts')}),
c AS (SELECT table_name, split_part(file, '/', -1) AS collector, timezone('UTC', ingest_ts) AS ts,
             max(timezone('UTC', ingest_ts)) OVER (PARTITION BY table_name) AS table_end FROM u),
g AS (SELECT *, coalesce(lead(ts) OVER (PARTITION BY table_name, collector ORDER BY ts), table_end) - ts AS gap FROM c),
b AS (SELECT *, row_number() OVER (PARTITION BY table_name, collector ORDER BY gap DESC, ts) AS place FROM g)
SELECT table_name, collector, count(*) AS lines, min(ts) AS first_ts, max(ts) AS last_ts, max(ts) FILTER (WHERE place = 1) AS silence_start,
       (epoch_us(max(gap)) // 1000000)::BIGINT AS silence_s FROM b GROUP BY 1, 2"""
