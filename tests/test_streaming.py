"""Streaming jobs: batches of any size, redeliveries across batches, stops and restarts.

The source folder receives the table in several files; the job runs one file per batch,
is stopped after each call, and resumes from its checkpoint on the next one.
"""

import pyarrow.parquet as pq

from lineflow.plans import access, hits, staff
from lineflow.streaming.core import line_stream
from lineflow.streaming.jobs import (
    _update_traffic_table,
    current_heavy_phone_hours,
    current_page_views_hourly,
    current_traffic_by_phone,
    emp_enrich_stream,
    enriched_employees,
    heavy_phone_hours_stream,
    land_lines_stream,
    landed_lines,
    page_views_hourly_stream,
    traffic_by_phone_stream,
    traffic_table,
)
from lineflow.testing import diff_rows


def _stage(data_root, scratch, table, parts, order="ingest_ts"):
    """Copy ``table`` of the odd data set into ``parts`` files in arrival order."""
    t = pq.read_table(f"{data_root}/odd/{table}.parquet").sort_by(order)
    n = t.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    files = []
    for i in range(parts):
        path = f"{scratch}/{table}-{i:03d}.parquet"
        files.append((path, t.slice(bounds[i], bounds[i + 1] - bounds[i])))
    return files


def _run_in_steps(spark, scratch, files, start, table):
    src = f"{scratch}/src"
    import os

    os.makedirs(src, exist_ok=True)
    for path, part in files:
        pq.write_table(part, path.replace(scratch, src))
        # A fresh query each time: stop, then resume from the checkpoint.
        start(line_stream(spark, src, table, max_files_per_trigger=1)).awaitTermination()
    return src


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_traffic_stream_equals_batch_after_restarts(spark, data_root, scratch):
    out = f"{scratch}/out"
    files = _stage(data_root, scratch, "access_log", 4)
    _run_in_steps(spark, scratch, files, lambda s: traffic_by_phone_stream(s, out), "access_log")
    want = _rows(access.traffic_by_phone(spark, f"{data_root}/odd"))
    assert diff_rows(_rows(current_traffic_by_phone(spark, out).drop("lines")), want) == []
    assert diff_rows(_rows(traffic_table(spark, out).drop("lines")), want) == []
    _update_traffic_table(spark, out, 3, 2)  # a batch that runs again leaves the table as it is
    assert diff_rows(_rows(traffic_table(spark, out).drop("lines")), want) == []


def test_landing_keeps_each_line_id_once(spark, data_root, scratch):
    out = f"{scratch}/out"
    files = _stage(data_root, scratch, "access_log", 3)
    # Deliver the last file again under a new name: every row is a redelivery.
    again = (f"{scratch}/access_log-999.parquet", files[-1][1])
    _run_in_steps(spark, scratch, files + [again], lambda s: land_lines_stream(s, out), "access_log")
    landed = landed_lines(spark, out)
    distinct = spark.read.parquet(f"{data_root}/odd/access_log.parquet").select("line_id").distinct().count()
    assert landed.count() == distinct == landed.select("line_id").distinct().count()


def test_emp_enrich_stream_equals_map_join(spark, data_root, scratch):
    out = f"{scratch}/out"
    files = _stage(data_root, scratch, "emp_lines", 3, order="line_id")
    lookup = staff.dept_lookup(spark, f"{data_root}/odd")
    _run_in_steps(spark, scratch, files, lambda s: emp_enrich_stream(s, lookup, out), "emp_lines")
    want = _rows(staff.emp_dept_lookup(spark, f"{data_root}/odd"))
    assert diff_rows(_rows(enriched_employees(spark, out)), want) == []


def test_page_hours_stream_counts_on_time_hits_and_finishes_each_hour_once(spark, data_root, scratch):
    out = f"{scratch}/out"
    files = _stage(data_root, scratch, "hit_log", 4)
    _run_in_steps(spark, scratch, files, lambda s: page_views_hourly_stream(s, out), "hit_log")
    final = current_page_views_hourly(spark, out)
    batch = hits.page_views_hourly(spark, f"{data_root}/odd")
    late = spark.read.parquet(f"{out}/late").count()
    assert final.agg({"views": "sum"}).first()[0] + late == batch.agg({"views": "sum"}).first()[0]
    finished = spark.read.parquet(f"{out}/finished")
    assert finished.count() == finished.select("page", "hour").distinct().count()
    joined = finished.join(final.withColumnRenamed("views", "v"), ["page", "hour"])
    assert joined.where("views != v").count() == 0


def test_heavy_hours_alert_once(spark, data_root, scratch):
    out = f"{scratch}/out"
    files = _stage(data_root, scratch, "access_log", 4)
    _run_in_steps(spark, scratch, files, lambda s: heavy_phone_hours_stream(s, out), "access_log")
    final = current_heavy_phone_hours(spark, out)
    alerts = spark.read.parquet(f"{out}/alerts")
    assert alerts.count() == alerts.select("phone", "hour").distinct().count() == final.count()


def test_results_survive_compaction(spark, data_root, scratch, monkeypatch):
    import lineflow.streaming.jobs as jobs

    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    files = _stage(data_root, scratch, "access_log", 5)
    out_t, out_h = f"{scratch}/t", f"{scratch}/h"

    def both(s):
        traffic_by_phone_stream(s, out_t).awaitTermination()
        return heavy_phone_hours_stream(s, out_h)

    _run_in_steps(spark, scratch, files, both, "access_log")
    assert spark.read.parquet(f"{out_t}/snapshots").select("upto").distinct().count() == 2
    got = _rows(current_traffic_by_phone(spark, out_t).drop("lines"))
    assert diff_rows(got, _rows(access.traffic_by_phone(spark, f"{data_root}/odd"))) == []
    final = current_heavy_phone_hours(spark, out_h)
    alerts = spark.read.parquet(f"{out_h}/alerts")
    assert alerts.count() == alerts.select("phone", "hour").distinct().count() == final.count()


def test_page_hours_with_compaction(spark, data_root, scratch, monkeypatch):
    import lineflow.streaming.jobs as jobs

    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    out = f"{scratch}/out"
    files = _stage(data_root, scratch, "hit_log", 5)
    _run_in_steps(spark, scratch, files, lambda s: page_views_hourly_stream(s, out), "hit_log")
    final = current_page_views_hourly(spark, out)
    batch = hits.page_views_hourly(spark, f"{data_root}/odd")
    late = spark.read.parquet(f"{out}/late").count()
    assert final.agg({"views": "sum"}).first()[0] + late == batch.agg({"views": "sum"}).first()[0]
    finished = spark.read.parquet(f"{out}/finished")
    joined = finished.join(final.withColumnRenamed("views", "v"), ["page", "hour"])
    assert finished.count() == joined.count() and joined.where("views != v").count() == 0
