"""The jobs on small hand-made inputs whose expected outputs are worked out by hand.

Every table here is made up for the test; the phone numbers and names are invented.
"""

import glob
import os

import pytest
from pyspark.sql import functions as F

from line_tables import write_lines_table
from lineflow.plans import access, hits, profile, staff


def _text(folder):
    out = []
    for f in sorted(glob.glob(f"{folder}/part-*")):
        with open(f, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_page_fixture(spark, scratch):
    lines = ["u1\t/home\tx", "u2\t/Home", "u1\t/home\ty\tz", "u3\t\tq", "solo", "u4\t", ""]
    write_lines_table(spark, scratch, "hit_log", lines)
    out = f"{scratch}/pages"
    res = hits.page_views_by_page_job(spark, scratch, out)
    assert sorted(map(tuple, res.collect())) == [("", 1), ("/Home", 1), ("/home", 2)]
    assert _text(f"{out}/lines") == ["\t1", "/Home\t1", "/home\t2"]
    q = spark.read.parquet(f"{out}/quarantine")
    assert sorted(r.line_id for r in q.collect()) == [4, 5, 6]
    with pytest.raises(Exception):
        hits.page_views_by_page_job(spark, scratch, out)
    trim = hits.hit_log_trim_job(spark, scratch, f"{scratch}/trim")
    assert sorted((r.visitor, r.page) for r in trim.collect()) == sorted(
        [("u1", "/home"), ("u2", "/Home"), ("u1", "/home"), ("u3", "")])
    total = hits.page_view_total_job(spark, scratch, f"{scratch}/total")
    assert total.first().views == 7
    assert _text(f"{scratch}/total/lines") == ["7"]


def test_page_total_of_empty_input_is_zero(spark, scratch):
    write_lines_table(spark, scratch, "hit_log", [])
    assert hits.page_view_total(spark, scratch).first().views == 0


def test_traffic_fixture(spark, scratch):
    lines = [
        "1 \t13000000001\tm\tip\th\tc\t1\t1\t100\t1000\t200",
        "2 \t13000000001\tm\tip\t\t\t1\t1\t+20\t005\t200",
        "3 \t15000000002\tm\tip\t1\t1\t7\t0\t200",
        "4 \t18000000003\tm\tip\t\t\t1\t1\t3000000000\t-1\t500",
        "5 \t9000\tm\tip\t\t\t4\t6\t50\t60\t",
        "t\tp\t12 \t1\t200", "t\tp\t1.5\t1\t200", "t\tp\t\t1\t200",
        "t\tp\t9223372036854775808\t1\t200", "t\tp",
    ]
    write_lines_table(spark, scratch, "access_log", lines)
    out = f"{scratch}/traffic"
    res = access.traffic_by_phone_bucketed_job(spark, scratch, out)
    assert sorted(map(tuple, res.collect())) == [
        ("13000000001", 120, 1005, 1125, 0), ("15000000002", 7, 0, 7, 1),
        ("18000000003", 3000000000, -1, 2999999999, 2), ("9000", 6, 50, 56, 2)]
    assert _text(f"{out}/lines/bucket=0") == ["13000000001,120,1005,1125"]
    assert _text(f"{out}/lines/bucket=1") == ["15000000002,7,0,7"]
    assert _text(f"{out}/lines/bucket=2") == ["18000000003,3000000000,-1,2999999999", "9000,6,50,56"]
    q = {r.line_id: r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert q == {5: "bad_integer", 6: "bad_integer", 7: "bad_integer", 8: "bad_integer", 9: "field_count"}
    with pytest.raises(Exception):
        access.traffic_by_phone_bucketed_job(spark, scratch, out)


def test_empty_bucket_gets_no_output(spark, scratch):
    write_lines_table(spark, scratch, "access_log", ["1 \t13000000001\tm\tip\th\tc\t1\t1\t5\t5\t200"])
    access.traffic_by_phone_bucketed_job(spark, scratch, f"{scratch}/o")
    assert sorted(d for d in os.listdir(f"{scratch}/o/lines") if d.startswith("bucket=")) == ["bucket=0"]


def test_join_fixture(spark, scratch):
    emp = ["1\tAda\t10.50\t1\tx", "2\tBo\t20.00\t02\tx", "3\tCy\t30.00\t9\tx", "4\tDee\t40.00\t1\t", "5\tEli\t50.00\t3\tx",
           "6\tBad\t1.00\t12a\tx"]
    dept = ["1\tOps\td", "2\tOld\td", "2\tNew\td", "3\tShort", "7\tIdle\td", "dept_no\tname\tdesc", ""]
    write_lines_table(spark, scratch, "emp_lines", emp, start_id=0)
    write_lines_table(spark, scratch, "dept_lines", dept, start_id=100)
    inner = staff.emp_dept_reduce_join_job(spark, scratch, f"{scratch}/inner")
    assert sorted((r.emp_no, r.emp_name, r.salary, r.dept_name) for r in inner.collect()) == [
        ("1", "Ada", "10.50", "Ops"), ("2", "Bo", "20.00", "New"), ("2", "Bo", "20.00", "Old")]
    assert sorted(_text(f"{scratch}/inner/lines")) == sorted(["1\tAda\t10.50\tOps", "2\tBo\t20.00\tOld", "2\tBo\t20.00\tNew"])
    lookup = staff.emp_dept_map_join_job(spark, scratch, f"{scratch}/lookup")
    assert sorted((r.emp_no, r.dept_name) for r in lookup.collect()) == sorted(
        [("1", "Ops"), ("2", "New"), ("3", None), ("5", "Short")])
    assert sorted(_text(f"{scratch}/lookup/lines")) == sorted(
        ["1\tAda\t10.50\tOps", "2\tBo\t20.00\tNew", "3\tCy\t30.00\tnull", "5\tEli\t50.00\tShort"])
    q = spark.read.parquet(f"{scratch}/lookup/quarantine").collect()
    assert sorted((r.src, r.line_id) for r in q) == [("dept_lines", 105), ("dept_lines", 106), ("emp_lines", 5)]
    agree = {r.emp_line_id: (r.inner_rows, r.lookup_name, r.in_lookup) for r in staff.emp_dept_outputs_agree(spark, scratch).collect()}
    assert agree == {0: (1, "Ops", True), 1: (2, "New", True), 2: (0, None, True), 4: (0, "Short", True)}


def test_file_inventory_counts_bytes(spark, scratch):
    for t, lines in {"access_log": ["é\tx"], "hit_log": ["a", "bb"], "text_lines": ["", "x"],
                     "emp_lines": ["1\t2"], "dept_lines": ["1\tx\ty"]}.items():
        write_lines_table(spark, scratch, t, lines)
    rows = {(r.table_name, r.lines, r.length) for r in profile.file_inventory(spark, scratch).collect()}
    assert rows == {("access_log", 1, 5), ("hit_log", 2, 5), ("text_lines", 2, 3), ("emp_lines", 1, 4), ("dept_lines", 1, 6)}


def test_select_fields_by_position(spark):
    from lineflow.operators.records import filter_field_count, good, quarantine, select_fields

    df = spark.createDataFrame([(1, "a\tb\tc"), (2, "x"), (3, "p\tq\t\t")], "line_id long, line string")
    sel = select_fields(df, {"first": 0, "last": -1, "second": 1})
    assert sorted(map(tuple, good(sel).select("line_id", "first", "last", "second").collect())) == [
        (1, "a", "c", "b"), (3, "p", "q", "q")]
    assert [r.line_id for r in quarantine(sel).collect()] == [2]
    assert [r.line_id for r in filter_field_count(df, 3).collect()] == [1]


def test_daily_upsert_is_order_free_and_idempotent(spark, data_root, scratch):
    import random

    lines = spark.read.parquet(f"{data_root}/odd/access_log.parquet")
    days = sorted(r.d for r in lines.select(access.folder_day().alias("d")).distinct().collect())
    rng = random.Random(5)
    order = days[:]
    rng.shuffle(order)
    target = f"{scratch}/target"
    for i, day in enumerate(order + [order[0], order[-1]]):
        batch = lines.where(access.folder_day() == F.lit(day))
        access.merge_daily_traffic(batch, target)
    got = sorted(map(tuple, spark.read.parquet(target).select("phone", "day", "up", "down", "total", "lines").collect()))
    once = sorted(map(tuple, access.traffic_daily_upsert(spark, f"{data_root}/odd", f"{scratch}/once").collect()))
    assert got == once and len(got) > 0
