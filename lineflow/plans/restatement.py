"""Page-hit figures per day that late arrivals correct, with a record of every correction.

Hits are loaded one arrival day at a time. Distinct visitors are never counted again: a visitor
counts for a day once, with the arrival day of the first hit, so a load only has to find the
visitors that earlier loads have not seen on the days it touches.

Tables below the output folder:

- ``seen``: day and visitor, in a folder for the arrival day that brought the first hit
- ``changes``: what each arrival day added to each day
- ``current``: hits and visitors of each day as of the latest load
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineflow.functions import utc_date
from lineflow.plans.inputs import timed_hits
from lineflow.plans.sqlparts import hits_cte as _hits_cte
from lineflow.session import intermediates_removed, materialize, new_run_dir
from lineflow.sinks import check_output_path, read_existing, upsert_partitions, write_table
from lineflow.sources.tables import table_path

_SEEN = "visitor string, arrival_day date, day date"
_CHANGES = "day date, added long, new_visitors long, arrival_day date"


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return read_existing(spark, path, spark.createDataFrame([], schema).schema)


def load_arrival_day(hits: DataFrame, arrival_day: dt.date, output: str) -> None:
    """Add the hits that arrived on one day: rows of ``visitor, day``, one a line.

    Arrival days are loaded from the oldest on. Loading one again replaces what it brought, so a
    load that failed half-way is simply repeated. A day that is older than the latest load and
    was never loaded itself is refused, since later loads have counted its visitors.
    """
    spark = hits.sparkSession
    hits = materialize(hits.select("visitor", "day"), "arrivals")
    changes = _table(spark, f"{output}/changes", _CHANGES)
    loaded = changes.agg(F.max("arrival_day").alias("latest"), F.count_if(F.col("arrival_day") == arrival_day).alias("rows")).first()
    if loaded["latest"] and arrival_day < loaded["latest"] and not loaded["rows"]:
        raise ValueError(f"arrival day {arrival_day} comes after {loaded['latest']}; load the oldest day first")
    touched = hits.select("day").distinct()
    earlier = _table(spark, f"{output}/seen", _SEEN).where(F.col("arrival_day") < arrival_day)
    earlier = earlier.join(touched, "day", "left_semi")  # only the folders of these days are read
    new = materialize(hits.distinct().join(earlier, ["day", "visitor"], "left_anti"), "new-visitors")
    write_table(
        new.select("visitor", F.lit(arrival_day).alias("arrival_day"), "day"),
        f"{output}/seen", mode="overwrite", partition_by=["arrival_day", "day"],
    )
    added = hits.groupBy("day").agg(F.count("*").alias("added"))
    new_visitors = new.groupBy("day").agg(F.count("*").alias("new_visitors"))
    brought = added.join(new_visitors, "day", "left").select(
        "day", "added", F.coalesce("new_visitors", F.lit(0)).alias("new_visitors"), F.lit(arrival_day).alias("arrival_day")
    )
    write_table(brought.coalesce(1), f"{output}/changes", mode="overwrite", partition_by=["arrival_day"])
    figures = _table(spark, f"{output}/changes", _CHANGES).join(touched, "day", "left_semi").groupBy("day")
    current = figures.agg(F.sum("added").alias("hits"), F.sum("new_visitors").alias("visitors"))
    upsert_partitions(current.select("hits", "visitors", "day"), f"{output}/current", ["day"], "day")


def restated_figures(spark: SparkSession, output: str) -> DataFrame:
    """``day, arrival_day, added, hits, visitors``: each day's figures after every load that changed them."""
    so_far = Window.partitionBy("day").orderBy("arrival_day")
    return _table(spark, f"{output}/changes", _CHANGES).select(
        "day", "arrival_day", "added", F.sum("added").over(so_far).alias("hits"), F.sum("new_visitors").over(so_far).alias("visitors")
    )


@intermediates_removed()
def daily_hits_restatement_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Load all arrival days of the hit log, oldest first, and return the record of corrections."""
    output = output or new_run_dir(spark, "daily_hits_restatement")
    check_output_path(output, [table_path(data_dir, "hit_log")])
    rows = timed_hits(spark, data_dir, ["visitor", "event_ts", "ingest_ts"])
    rows = rows.select("visitor", utc_date("event_ts").alias("day"), utc_date("ingest_ts").alias("arrival_day"))
    rows = materialize(rows, "timed-hits")
    for row in rows.select("arrival_day").distinct().orderBy("arrival_day").collect():  # one row a day
        load_arrival_day(rows.where(F.col("arrival_day") == row["arrival_day"]), row["arrival_day"], output)
    return restated_figures(spark, output)


# --- reference SQL (DuckDB over the line tables), compared with the query in tests ---

DAILY_HITS_RESTATEMENT_SQL = f"""WITH {_hits_cte()},
g AS (SELECT make_timestamp(secs * 1000000)::DATE AS day, ingest_ts::DATE AS arrival_day, visitor
      FROM h WHERE n >= 3 AND secs IS NOT NULL),
a AS (SELECT day, arrival_day, count(*) AS added FROM g GROUP BY 1, 2)
SELECT a.day, a.arrival_day, any_value(a.added) AS added, count(*) AS hits, count(DISTINCT g.visitor) AS visitors
FROM a JOIN g ON g.day = a.day AND g.arrival_day <= a.arrival_day GROUP BY 1, 2"""
