"""Streaming queries run over a folder of line tables until every present file is done.

Each function starts the streaming job on ``data_dir`` (files named ``<table>.parquet``
or ``<table>-*.parquet``), waits for it to process what is available, and returns the
job's current result. Passing the same ``output`` again resumes from its checkpoint, so
a new file dropped into the folder is processed exactly once on the next call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lineflow.plans.sqlparts import good_traffic_cte as _good_traffic_cte
from lineflow.plans.sqlparts import hits_cte as _hits_cte
from lineflow.plans.sqlparts import typed_access_cte as _typed_access_cte
from lineflow.plans.staff import EMP_DEPT_LOOKUP_SQL, dept_lookup
from lineflow.plans.words import WORD_COUNT_SQL
from lineflow.session import new_run_dir
from lineflow.streaming.core import line_stream
from lineflow.streaming.jobs import (
    current_heavy_phone_hours,
    current_page_views_hourly,
    current_word_counts,
    emp_enrich_stream,
    enriched_employees,
    heavy_phone_hours_stream,
    land_lines_stream,
    landed_lines,
    page_views_hourly_stream,
    traffic_by_phone_stream,
    traffic_table,
    word_count_stream,
)


def streaming_traffic_by_phone(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:


    """Per-phone traffic totals and good line counts, kept by the streaming job."""
    output = output or new_run_dir(spark, "stream_traffic")
    traffic_by_phone_stream(line_stream(spark, data_dir, "access_log"), output).awaitTermination()
    return traffic_table(spark, output)


def streaming_word_count(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:


    """Word counts kept by the streaming job; equal to the batch word count."""
    output = output or new_run_dir(spark, "stream_words")
    word_count_stream(line_stream(spark, data_dir, "text_lines"), output).awaitTermination()
    return current_word_counts(spark, output)


def streaming_access_dedup(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:


    """The access-log lines landed exactly once per line_id by the streaming job."""
    output = output or new_run_dir(spark, "stream_landing")
    land_lines_stream(line_stream(spark, data_dir, "access_log"), output).awaitTermination()
    return landed_lines(spark, output)


def streaming_emp_enrich(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:


    """Employees enriched by the streaming job from the static department lookup."""
    output = output or new_run_dir(spark, "stream_emp")
    lookup = dept_lookup(spark, data_dir)
    emp_enrich_stream(line_stream(spark, data_dir, "emp_lines"), lookup, output).awaitTermination()
    return enriched_employees(spark, output)


def streaming_page_views_hourly(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:


    """Page views per page and event hour, hits over two hours late left out."""
    output = output or new_run_dir(spark, "stream_page_hours")
    page_views_hourly_stream(line_stream(spark, data_dir, "hit_log"), output).awaitTermination()
    return current_page_views_hourly(spark, output)


def streaming_heavy_phone_hours(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:


    """Phone-hours whose on-time traffic reached one megabyte."""
    output = output or new_run_dir(spark, "stream_heavy_hours")
    heavy_phone_hours_stream(line_stream(spark, data_dir, "access_log"), output).awaitTermination()
    return current_heavy_phone_hours(spark, output)


# --- reference SQL (DuckDB over the line tables), compared with the queries in tests ---

STREAMING_TRAFFIC_BY_PHONE_SQL = f"""WITH {_good_traffic_cte()}
SELECT phone, sum(up)::BIGINT AS up, sum(down)::BIGINT AS down, (sum(up) + sum(down))::BIGINT AS total,
       count(*) AS lines
FROM g GROUP BY phone"""

STREAMING_WORD_COUNT_SQL = WORD_COUNT_SQL

STREAMING_ACCESS_DEDUP_SQL = """SELECT DISTINCT line_id, file, line, timezone('UTC', ingest_ts) AS ingest_ts FROM access_log"""

STREAMING_EMP_ENRICH_SQL = EMP_DEPT_LOOKUP_SQL

STREAMING_PAGE_VIEWS_HOURLY_SQL = f"""WITH {_hits_cte()}
SELECT page, date_trunc('hour', make_timestamp(secs * 1000000)) AS hour, count(*) AS views
FROM h WHERE n >= 3 AND secs IS NOT NULL AND epoch_us(ingest_ts) - secs * 1000000 <= 7200000000
GROUP BY 1, 2"""

STREAMING_HEAVY_PHONE_HOURS_SQL = f"""WITH {_typed_access_cte()}
SELECT phone, date_trunc('hour', event_ts) AS hour, sum(up + down)::BIGINT AS total, count(*) AS lines
FROM a WHERE event_ts IS NOT NULL AND epoch_us(ingest_ts) - epoch_us(event_ts) <= 7200000000
GROUP BY 1, 2 HAVING sum(up + down) >= 1000000"""
