"""Removes phones that are no longer in use from the landed access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.functions import field
from lineflow.operators.joins import broadcast_if_small
from lineflow.operators.records import with_fields
from lineflow.plans.access import access_log_daily_tables
from lineflow.plans.sqlparts import typed_access_cte as _typed_access_cte
from lineflow.session import intermediates_removed, materialize, new_run_dir
from lineflow.sinks import replace_partitions


LANDED = "line_id long, event_ts timestamp, phone string, up long, down long, status string, day date"


@intermediates_removed()
def purge_inactive_phones(spark: SparkSession, landed: str, days: int = 5) -> DataFrame:
    """Delete all lines of phones last seen more than ``days`` days before the log's latest event.

    ``landed`` is the output folder of the daily landing. Phones without any event time stay. Only
    days that hold such lines are rewritten, and so is the quarantine only if it holds some.
    Copies made on the way are deleted at the end. Returns the report, which is written to
    ``report`` in that folder: lines before, deleted and left, and phones deleted, per day.
    """
    table = spark.read.schema(LANDED).parquet(f"{landed}/table")
    last = materialize(table.groupBy("phone").agg(F.max("event_ts").alias("last")), "last-seen")
    limit = last.agg(F.max("last") - F.make_dt_interval(F.lit(days))).scalar()
    inactive = broadcast_if_small(materialize(last.where(F.col("last") < limit).select("phone"), "inactive-phones"))

    marked = table.join(inactive.withColumn("gone", F.lit(True)), "phone", "left")
    report = marked.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines_before"),
        F.count("gone").alias("lines_deleted"),
        F.countDistinct(F.when(F.col("gone"), F.col("phone"))).alias("phones_deleted"),
        F.count_if(F.col("gone").isNull()).alias("lines_left"),
    )
    report.write.mode("overwrite").parquet(f"{landed}/report")
    report = spark.read.parquet(f"{landed}/report")

    touched = [row["day"] for row in report.where("lines_deleted > 0").select("day").collect()]
    if touched:
        in_touched = F.col("day").isin([day for day in touched if day is not None])
        if None in touched:
            in_touched = F.col("day").isNull() | in_touched
        kept = table.where(in_touched).join(inactive, "phone", "left_anti").select(table.columns)
        replace_partitions(kept, f"{landed}/table", "day", touched, ["phone", "event_ts", "line_id"])

    bad = spark.read.parquet(f"{landed}/quarantine")
    phones = with_fields(bad).withColumn("phone", field("f", 1))
    if not phones.join(inactive, "phone", "left_semi").isEmpty():
        kept = materialize(phones.join(inactive, "phone", "left_anti").select(bad.columns), "kept-quarantine")
        kept.write.mode("overwrite").parquet(f"{landed}/quarantine")
    return report


def inactive_phones_purge_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Land the access log by day, then delete the phones without recent traffic from it."""
    output = output or new_run_dir(spark, "access_log_purged")
    access_log_daily_tables(spark, data_dir, output)
    return purge_inactive_phones(spark, output)


# --- reference SQL (DuckDB over the line tables), compared with the query in tests ---

INACTIVE_PHONES_PURGE_SQL = f"""WITH {_typed_access_cte()},
gone AS (SELECT phone FROM a GROUP BY phone HAVING max(event_ts) < (SELECT max(event_ts) FROM a) - INTERVAL 5 DAY)
SELECT event_ts::DATE AS day, count(*) AS lines_before, count(*) FILTER (gone.phone IS NOT NULL) AS lines_deleted,
       count(DISTINCT gone.phone) AS phones_deleted, count(*) FILTER (gone.phone IS NULL) AS lines_left
FROM a LEFT JOIN gone USING (phone) GROUP BY 1"""
