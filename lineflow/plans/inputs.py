"""Shared derivations of the line tables used by several queries.

Each helper parses first, projects to the columns a query needs, and only then removes
redelivered copies, so the ``line_id`` exchange carries narrow rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.operators.records import good, parse_access, parse_hits, parse_traffic
from lineflow.session import materialize
from lineflow.sources.tables import distinct_lines, line_table


def traffic_parsed(spark: SparkSession, data_dir: str) -> DataFrame:


    """Access-log lines parsed for the traffic jobs (phone, up, down, reason)."""
    return parse_traffic(line_table(spark, data_dir, "access_log"))


def good_traffic(spark: SparkSession, data_dir: str, extra: Sequence[str] = ()) -> DataFrame:
    """Distinct good traffic lines: ``line_id, phone, up, down`` (+ ``extra``)."""
    p = good(traffic_parsed(spark, data_dir))
    return distinct_lines(p.select("line_id", "phone", "up", "down", *extra))


def typed_access(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    """Distinct good typed access-log rows with ``line_id`` and the given columns."""
    p = good(parse_access(line_table(spark, data_dir, "access_log")))
    cols = ["line_id", *[c for c in columns if c != "line_id"]]
    return distinct_lines(p.select(*cols))


def hits_parsed(spark: SparkSession, data_dir: str) -> DataFrame:


    """Hit-log lines parsed into visitor, page, times, referrer and agent."""
    return parse_hits(line_table(spark, data_dir, "hit_log"))


def good_hits(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    """Distinct hit lines with at least 2 fields, with ``line_id`` and ``columns``."""
    p = good(hits_parsed(spark, data_dir))
    cols = ["line_id", *[c for c in columns if c != "line_id"]]
    return distinct_lines(p.select(*cols))


def timed_hits(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    """Distinct hit lines with at least 3 fields and a strict integer time in field 2."""
    p = hits_parsed(spark, data_dir).where((F.col("n") >= 3) & F.col("event_ts").isNotNull())
    cols = ["line_id", *[c for c in columns if c != "line_id"]]
    return distinct_lines(p.select(*cols))


def stage_parsed(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Write a parse once and read it back: ``columns``, ``reason`` and, for bad rows only,
    the raw ``line``.

    Jobs that produce both a result and a quarantine read this narrow table twice instead
    of scanning and parsing the raw lines twice; being a written table, it also cuts the
    lineage, so a lost executor does not send the job back to the raw input.
    """
    cols = ["line_id", *[c for c in columns if c != "line_id"]]
    bad_line = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    return materialize(parsed.select(*cols, "reason", bad_line), "parsed")
