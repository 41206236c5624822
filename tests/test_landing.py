"""Tables landed day by day, safe outputs, file order, and streams from table folders.

All log lines here are made up.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from line_tables import write_lines_table
from lineflow.cli import main
from lineflow.operators.aggregates import last_per_key
from lineflow.plans import access, hits, staff
from lineflow.sinks import check_output_path, write_delimited
from lineflow.sources import read_lookup
from lineflow.streaming.core import line_stream
from lineflow.streaming.jobs import heavy_phone_hours_stream

DAY = 86_400
START = 1_790_812_800  # 2026-10-01 00:00 UTC


def hit(seconds, visitor="v1", page="/a"):
    return f"{visitor}\t{page}\t{seconds}\t/\tagent"


def traffic(seconds, phone="13800000000", up=1, down=1):
    return f"{seconds * 1000} \t{phone}\tAA:net\t10.0.0.1\th.com\tc\t1\t1\t{up}\t{down}\t200"


def test_a_late_hit_joins_its_day_and_keeps_the_others(spark, scratch):
    first = [hit(START + i) for i in range(5)] + ["v2\t/b", "bad"]
    second = [hit(START + 9), hit(START + DAY), "v3\t/c"]
    write_lines_table(spark, f"{scratch}/one", "hit_log", first)
    write_lines_table(spark, f"{scratch}/two", "hit_log", second, start_id=100)
    for folder in ("one", "two", "two"):
        got = hits.hits_by_day_tables(spark, f"{scratch}/{folder}", f"{scratch}/out")
    days = {str(r.day): r["count"] for r in got.groupBy("day").count().collect()}
    assert days == {"2026-10-01": 6, "2026-10-02": 1, "None": 2}


def test_daily_traffic_tables_keep_late_lines_order_and_quarantine(spark, scratch):
    first = [traffic(START + 50 - i, phone=f"1380000000{i % 3}") for i in range(9)] + ["bad one"]
    write_lines_table(spark, f"{scratch}/one", "access_log", first)
    write_lines_table(spark, f"{scratch}/two", "access_log", [traffic(START + 5), traffic(START + DAY), "bad two"], start_id=100)
    for folder in ("one", "two", "two"):
        got = access.access_log_daily_tables(spark, f"{scratch}/{folder}", f"{scratch}/out")
    assert {str(r.day): r["count"] for r in got.groupBy("day").count().collect()} == {"2026-10-01": 10, "2026-10-02": 1}
    bad = spark.read.parquet(f"{scratch}/out/quarantine")
    assert sorted(r.line for r in bad.collect()) == ["bad one", "bad two"]
    day = spark.read.parquet(f"{scratch}/out/table/day=2026-10-01").select("*", F.input_file_name().alias("file"))
    rows = sorted(day.collect(), key=lambda r: r.file)  # the sort keeps the order within each file
    keys = [(r.phone, r.event_ts, r.line_id) for r in rows]
    assert keys == sorted(keys)


def test_landing_only_bad_lines(spark, scratch):
    write_lines_table(spark, scratch, "access_log", ["bad", ""])
    write_lines_table(spark, scratch, "hit_log", ["bad", ""])
    assert access.access_log_daily_tables(spark, scratch, f"{scratch}-a").count() == 0
    assert access.traffic_daily_upsert(spark, scratch, f"{scratch}-b").count() == 0
    assert hits.hits_by_day_tables(spark, scratch, f"{scratch}-c").count() == 0


def test_outputs_never_touch_inputs_or_existing_folders(spark, scratch):
    write_lines_table(spark, f"{scratch}/data", "access_log", [traffic(START)])
    write_lines_table(spark, f"{scratch}/data", "hit_log", [hit(START)])
    for path in (scratch, f"{scratch}/data", f"{scratch}/data/access_log.parquet/x"):
        with pytest.raises(ValueError):
            check_output_path(path, [f"{scratch}/data/access_log.parquet"])
    lines = spark.read.parquet(f"{scratch}/data/access_log.parquet")
    with pytest.raises(ValueError):
        write_delimited(lines, f"{scratch}/data", ["line"], mode="overwrite", inputs=[f"{scratch}/data/access_log.parquet"])
    assert lines.count() == 1
    spark.range(1).write.parquet(f"{scratch}/there/other")
    for job in (
        access.traffic_by_phone_job,
        access.traffic_by_phone_bucketed_job,
        hits.page_view_total_job,
        hits.page_views_by_page_job,
    ):
        with pytest.raises(FileExistsError):
            job(spark, f"{scratch}/data", f"{scratch}/there")


@pytest.mark.parametrize("seconds", [-(2**63), 2**63 - 1, 2**63])
def test_seconds_beyond_any_time_do_not_fail_the_job(spark, scratch, seconds):
    write_lines_table(spark, scratch, "hit_log", [hit(seconds), hit(START)])
    assert hits.page_views_hourly(spark, scratch).count() == 1
    assert hits.visitor_sessions(spark, scratch).count() == 1
    assert hits.daily_active_visitors(spark, scratch).count() == 1


def test_the_last_line_wins_across_files_of_any_size(spark, scratch):
    raw = f"{scratch}/raw"
    spark.createDataFrame([("7\told\tx",)], "value string").coalesce(1).write.text(f"{raw}/a")
    many = [(f"{i}\tname{i}\tx",) for i in range(100, 4000)] + [("7\tnew\tx",)]
    spark.createDataFrame(many, "value string").coalesce(1).write.text(f"{raw}/b")
    found = last_per_key(read_lookup(spark, [f"{raw}/b", f"{raw}/a"]), "key", "pos", ["value"])
    assert found.where("key = 7").first()["value"] == "new"
    main(["import-text", "--input", f"{raw}/b", f"{raw}/a", "--table", "dept_lines", "--output", f"{scratch}/data"])
    current = staff.dept_current_snapshot(spark, f"{scratch}/data").where("dept_no = 7").first()
    assert current["dept_name"] == "new"


@pytest.mark.parametrize("as_folder", [True, False])
def test_streams_read_tables_stored_as_files_or_folders(spark, data_root, scratch, as_folder):
    table = spark.read.parquet(f"{data_root}/sf0.001/access_log.parquet")
    if as_folder:
        table.repartition(3).write.parquet(f"{scratch}/access_log.parquet")
    stream = line_stream(spark, scratch if as_folder else f"{data_root}/sf0.001", "access_log")
    stream.writeStream.trigger(availableNow=True).option("checkpointLocation", f"{scratch}/c").format("parquet").start(
        f"{scratch}/copy"
    ).awaitTermination()
    assert spark.read.parquet(f"{scratch}/copy").count() == table.count()


def test_an_hour_that_falls_and_rises_again_alerts_once(spark, scratch):
    schema = None
    for i, up in enumerate([1_200_000, -500_000, 700_000]):
        when = dt.datetime(2026, 10, 1, 0, 0, i)
        path = write_lines_table(spark, f"{scratch}/{i}", "in", [traffic(START + i, up=up, down=0)], ingest=[when], start_id=i)
        df = spark.read.parquet(path)
        schema = df.schema
        df.write.mode("append").parquet(f"{scratch}/stream")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/stream")
        heavy_phone_hours_stream(stream, f"{scratch}/out").awaitTermination()
    assert spark.read.parquet(f"{scratch}/out/alerts").count() == 1
