"""Column expressions: the split rule, strict integers, case folding, record rendering."""

from pyspark.sql import functions as F

from lineflow.functions import (
    epoch_millis_ts,
    fold_case,
    format_record,
    split_fields,
    strict_int,
    strict_long,
    two_place_decimal,
    utc_date,
    utc_hour,
)


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_split_drops_trailing_empties_only(spark):
    lines = ["a\tb\t\t", "", "\t\t", "\ta", "a\t\tb", "a\r", "a\t\r", "x y\t, z"]
    got = _one_col(spark, lines, split_fields)
    assert got == [["a", "b"], [""], [], ["", "a"], ["a", "", "b"], ["a\r"], ["a", "\r"], ["x y", ", z"]]


def test_split_matches_python_rule(spark):
    import random

    rng = random.Random(3)
    lines = ["".join(rng.choice(["a", "\t", "", " ", "é"]) for _ in range(rng.randint(0, 8))) for _ in range(300)]

    def rule(s):
        if s == "":
            return [""]
        parts = s.split("\t")
        while parts and parts[-1] == "":
            parts.pop()
        return parts

    got = _one_col(spark, lines, split_fields)
    assert got == [rule(s) for s in lines]


def test_strict_integers(spark):
    vals = ["+007", "-3", "12 ", " 7", "1.5", "", "9223372036854775807", "9223372036854775808", "3.0", "12a", None]
    assert _one_col(spark, vals, strict_long) == [7, -3, None, None, None, None, 9223372036854775807, None, None, None, None]
    assert _one_col(spark, ["2147483647", "2147483648", "007"], strict_int) == [2147483647, None, 7]


def test_fold_case_is_full_unicode(spark):
    vals = ["HELLO", "Été", "İdil", "ΣΟΦΊΑΣ", "ΣΑΣ ΣΑ", "Œuvre"]
    assert _one_col(spark, vals, fold_case) == [v.lower() for v in vals]


def test_timestamps_and_decimals(spark):
    got = _one_col(spark, ["1790814254685 ", "1790814254685", "N/A ", "12  "], epoch_millis_ts)
    assert got[0] is not None and got[1:] == [None, None, None]
    assert [str(x) if x is not None else None for x in _one_col(spark, ["800.00", "8.5", "12.345", "7.10"], two_place_decimal)] == [
        "800.00", None, None, "7.10"]


def test_utc_hour_and_date_ignore_session_zone(spark):
    secs = 1790899199  # 2026-10-01 23:59:59 UTC, already 2 October in Shanghai
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        ts = F.timestamp_seconds(F.lit(secs))
        row = spark.range(1).select(
            F.unix_seconds(utc_hour(ts)).alias("h"), utc_date(ts).cast("string").alias("d")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.h == secs // 3600 * 3600
    assert row.d == "2026-10-01"


def test_format_record_prints_null(spark):
    df = spark.createDataFrame([("a", None, 3)], "x string, y string, z int")
    assert df.select(format_record(["x", "y", "z"])).first()[0] == "a\tnull\t3"
