"""Text import, restated figures, word lookup, masked export and forecasts.

All log lines, phone numbers and keys here are made up.
"""

import datetime as dt
import hashlib
import hmac
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from line_tables import write_lines_table
from lineflow.operators.masking import replace_by_tokens
from lineflow.plans import forecast, masked_export, restatement, word_index
from lineflow.sources.numbered_text import read_numbered_lines


@pytest.fixture
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_folder_without_lines_gives_an_empty_table(spark, scratch):
    os.makedirs(f"{scratch}/raw")
    open(f"{scratch}/raw/empty.txt", "w").close()
    assert read_numbered_lines(spark, f"{scratch}/raw").count() == 0


def hits(spark, pairs):
    return spark.createDataFrame([(v, dt.date(2026, 10, d)) for v, d in pairs], "visitor string, day date")


def test_late_hits_correct_older_days_and_loading_again_changes_nothing(spark, scratch):
    loads = {2: [("a", 1), ("a", 1), ("b", 2)], 3: [("a", 2), ("b", 1), ("a", 1), ("c", 3)], 5: [("c", 1), ("b", 3)]}
    loads = {dt.date(2026, 10, day): hits(spark, pairs) for day, pairs in loads.items()}
    for day in [*loads, *list(loads)[1:2]]:
        restatement.load_arrival_day(loads[day], day, scratch)
        figures = sorted((r.day.day, r.arrival_day.day, r.added, r.hits, r.visitors) for r in restatement.restated_figures(spark, scratch).collect())
        current = {r.day.day: (r.hits, r.visitors) for r in spark.read.parquet(f"{scratch}/current").collect()}
    assert figures == [(1, 2, 2, 2, 1), (1, 3, 2, 4, 2), (1, 5, 1, 5, 3), (2, 2, 1, 1, 1), (2, 3, 1, 2, 2), (3, 3, 1, 1, 1), (3, 5, 1, 2, 2)]
    assert current == {1: (5, 3), 2: (2, 2), 3: (2, 2)}
    with pytest.raises(ValueError):
        restatement.load_arrival_day(loads[dt.date(2026, 10, 2)], dt.date(2026, 10, 4), scratch)


def test_one_word_is_read_from_one_bucket(spark, scratch):
    lines = [f"Word{i % 500}\tΣΑΣ\tWORD{i % 500}" for i in range(2000)]
    write_lines_table(spark, scratch, "text_lines", lines)
    word_index.inverted_index_job(spark, scratch, f"{scratch}/index")
    found = word_index.find_word(spark, f"{scratch}/index/table", "wOrd7")
    assert [tuple(r) for r in found.collect()] == [("text_lines/part-0.txt", 8, [7, 507, 1007, 1507])]
    assert word_index.find_word(spark, f"{scratch}/index/table", "σας").first().n == 2000
    assert word_index.find_word(spark, f"{scratch}/index/table", "none").count() == 0
    plan = found._jdf.queryExecution().executedPlan()
    assert "bucket" in plan.toString().split("PartitionFilters: [")[1].split("]")[0]
    whole = spark.read.parquet(f"{scratch}/index/table").inputFiles()
    assert found.select(F.input_file_name()).distinct().count() == 1 and len(whole) >= 64


def test_tokens_are_keyed_hashes_and_the_key_shows_nowhere(spark):
    key = b"a made-up key of some length"
    rows = spark.createDataFrame([(1, "13800000000"), (2, "13800000000"), (3, "é"), (4, None)], "id int, phone string").repartition(3)
    masked = replace_by_tokens(rows, {"phone": "phone_token"}, key)
    want = {text: hmac.new(key, f"phone_token:{text}".encode(), hashlib.sha256).hexdigest() for text in ("13800000000", "é")}
    assert {r.id: r.phone_token for r in masked.collect()} == {1: want["13800000000"], 2: want["13800000000"], 3: want["é"], 4: None}
    plan = masked._jdf.queryExecution().toString()
    pads = [bytes(b ^ x for b in key) for x in (0, 0x36, 0x5C)]
    assert not any(form in plan.lower() for pad in pads for form in (pad.hex(), pad.hex(" "), pad.decode("latin-1").lower()))
    with pytest.raises(ValueError):
        replace_by_tokens(rows, {"phone": "t"}, b"short")


def test_masked_export_links_lines_and_drops_what_names_a_phone(spark, data_root):
    folder = f"{data_root}/sf0.001"
    one = masked_export.access_log_masked_export(spark, folder, key=b"first made-up key")
    assert one.columns == ["line_id", "event_ts", "phone_token", "device_token", "host", "category", "up", "down", "status"]
    from lineflow.plans.access import access_log_typed

    pairs = one.join(access_log_typed(spark, folder).select("line_id", "phone"), "line_id").select("phone", "phone_token").distinct()
    assert pairs.count() == pairs.select("phone").distinct().count() == pairs.select("phone_token").distinct().count()
    other = masked_export.access_log_masked_export(spark, folder)
    assert one.select("phone_token").intersect(other.select("phone_token")).count() == 0


def traffic(hour, noise=0.0):
    """Made-up hourly traffic: high in the evening, lower at weekends."""
    level = 1000 + 800 * math.sin(hour % 24 / 24 * 2 * math.pi) - 300 * (hour // 24 % 7 >= 5)
    return level * (1 + noise)


def series(spark, hours, noise):
    rng = random.Random(5)
    return spark.createDataFrame([("k", h, traffic(h, rng.uniform(-noise, noise))) for h in range(hours)], "key string, at long, value double")


def test_a_repeating_week_is_forecast_exactly(spark):
    found = forecast.forecast_day(series(spark, 6 * 168, 0), ["key"]).orderBy("hour").collect()
    assert [r.hour.timestamp() / 3600 for r in found] == list(range(6 * 168, 6 * 168 + 24))
    assert [r.forecast for r in found] == pytest.approx([traffic(h) for h in range(6 * 168, 6 * 168 + 24)])


def test_the_chosen_model_beats_the_same_hour_last_week(spark):
    rows = series(spark, 6 * 168, 0.3)
    errors = {r.model: r.error for r in forecast.model_errors(rows, forecast._expected(rows, ())).collect()}
    found = forecast.forecast_day(rows).collect()
    assert errors[found[0].model] == min(errors.values()) < 0.85 * errors["last week"]
    assert all(r.low < r.forecast < r.high for r in found)


def test_hours_without_traffic_count_zero_and_wrong_clocks_do_not_count(spark, data_root):
    at = lambda h: dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=h)
    rows = [(at(0), at(0), 5), (at(3), at(4), 7), (at(4), at(5), 9), (at(90_000), at(5), 1)]
    found = forecast.hourly_series(spark.createDataFrame(rows, "event_ts timestamp, ingest_ts timestamp, value long")).orderBy("at")
    assert [r.value for r in found.collect()] == [5, 0, 0, 7]
    assert forecast.forecast_day(found).count() == 0
    assert forecast.traffic_forecast(spark, f"{data_root}/sf0.01").count() == 24
