"""Text sources and sinks: line reading, file order, inventories and output safety."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from lineflow.operators.aggregates import last_per_key
from lineflow.sinks import check_output_path, write_delimited
from lineflow.sources import data_file_inventory, read_lookup, read_text_lines


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_text_lines_handle_line_endings_and_gzip(spark, scratch):
    plain = b"a\tb\n\nc\n"
    _write(f"{scratch}/lf/x.txt", plain)
    _write(f"{scratch}/crlf/x.txt", b"a\tb\r\n\r\nc")
    _write(f"{scratch}/gz/x.txt.gz", gzip.compress(plain))
    for sub in ("lf", "crlf", "gz"):
        rows = read_text_lines(spark, f"{scratch}/{sub}").orderBy("pos").collect()
        assert [r.line for r in rows] == ["a\tb", "", "c"], sub


def test_invalid_utf8_is_repaired_to_one_key(spark, scratch):
    # Deliberately corrupted bytes, made up for the test.
    _write(f"{scratch}/bad/x.txt", b"a\xffb\na\xfeb\n")
    rows = read_text_lines(spark, f"{scratch}/bad").select("line").distinct().collect()
    assert len(rows) == 1


def test_lookup_last_line_wins_across_splits(spark, scratch):
    lines = [f"{i % 7}\tv{i}" for i in range(20000)]
    _write(f"{scratch}/dept/d.txt", ("\n".join(lines) + "\n").encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lk = read_lookup(spark, f"{scratch}/dept")
        assert lk.rdd.getNumPartitions() > 1
        got = {r.key: r.value for r in last_per_key(lk, "key", "pos", ["value"]).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {}
    for i in range(20000):
        want[i % 7] = f"v{i}"
    assert got == want


def test_data_file_inventory_skips_hidden_and_empty(spark, scratch):
    _write(f"{scratch}/inv/a.txt", b"12345")
    _write(f"{scratch}/inv/.hidden", b"zz")
    _write(f"{scratch}/inv/_meta", b"zz")
    _write(f"{scratch}/inv/empty.txt", b"")
    _write(f"{scratch}/inv/sub/b.txt", b"123")
    rows = data_file_inventory(spark, f"{scratch}/inv").collect()
    assert sorted((os.path.basename(r.path), r.length) for r in rows) == [("a.txt", 5), ("b.txt", 3)]
    flat = data_file_inventory(spark, f"{scratch}/inv/sub", recursive=False).collect()
    assert [r.length for r in flat] == [3]


def test_output_path_checks(spark, scratch):
    check_output_path(f"{scratch}/out", [f"{scratch}/in"])
    with pytest.raises(ValueError):
        check_output_path(f"{scratch}/in", [f"{scratch}/in/"])
    with pytest.raises(ValueError):
        check_output_path(f"file:{scratch}/in/x", [f"{scratch}/in"])
    df = spark.createDataFrame([("b", 2), ("a", 1)], "k string, n int")
    write_delimited(df, f"{scratch}/o", ["k", "n"], order_by=["k"])
    with pytest.raises(Exception):
        write_delimited(df, f"{scratch}/o", ["k", "n"])
    write_delimited(df.where(F.col("n") == 1), f"{scratch}/o", ["k", "n"], mode="overwrite")
    text = spark.read.text(f"{scratch}/o").collect()
    assert [r.value for r in text] == ["a\t1"]


def test_numbered_bucket_files(spark, scratch):
    from lineflow.sinks import write_partitioned_text

    df = spark.createDataFrame([("b", 2, 0), ("a", 1, 0), ("z", 9, 2), ("y", 8, 2)], "k string, n int, bucket int")
    write_partitioned_text(df, f"{scratch}/num", "bucket", ["k", "n"], order_by=["k"], layout="numbered", buckets=3)
    files = sorted(f for f in os.listdir(f"{scratch}/num") if f.startswith("part-"))
    contents = {}
    for f in files:
        with open(f"{scratch}/num/{f}", encoding="utf-8") as fh:
            contents[f.split("-")[1]] = fh.read().splitlines()
    assert contents == {"00000": ["a\t1", "b\t2"], "00002": ["y\t8", "z\t9"]}


def test_upsert_replaces_matching_keys_and_keeps_the_rest(spark, scratch):
    import datetime as dt

    from lineflow.sinks import upsert_partitions

    d1, d2 = dt.date(2026, 10, 1), dt.date(2026, 10, 2)
    schema = "phone string, day date, total long"
    first = spark.createDataFrame([("a", d1, 1), ("b", d1, 2), ("a", d2, 3)], schema)
    upsert_partitions(first, f"{scratch}/t", ["phone", "day"], "day")
    second = spark.createDataFrame([("a", d1, 10), ("c", d1, 5)], schema)
    upsert_partitions(second, f"{scratch}/t", ["phone", "day"], "day")
    upsert_partitions(second, f"{scratch}/t", ["phone", "day"], "day")
    got = sorted(map(tuple, spark.read.parquet(f"{scratch}/t").select("phone", "day", "total").collect()))
    assert got == [("a", d1, 10), ("a", d2, 3), ("b", d1, 2), ("c", d1, 5)]
