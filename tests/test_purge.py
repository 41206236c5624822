"""Deleting inactive phones from a landed log, on a few made-up lines."""

import os

from line_tables import write_lines_table
from lineflow.plans import purge
from lineflow.session import checkpoint_root, intermediates_removed, materialize, materialize_bucketed

START = 1_790_812_800_000  # 2026-10-01 00:00 UTC
DAY = 86_400_000


def line(phone, at, fields=11):
    time = f"{at} " if at is not None else "-"
    return "\t".join([time, phone, "AA:net", "10.0.0.1", "h", "c", "1", "1", "2", "3", "200"][:fields])


def files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


def test_purge_deletes_everywhere_and_only_once(spark, scratch):
    lines = [
        line("13-old", START),  # alone on its day
        line("13-old", START + DAY),
        line("13-old", None),
        line("15-edge", START + DAY + 1),  # exactly five days before the latest event
        line("15-edge", START + DAY),
        line("17-new", START + 6 * DAY + 1),
        line("18-never", None),
        line("13-old", START, fields=4),
        line("17-new", START, fields=4),
    ]
    write_lines_table(spark, scratch, "access_log", lines)
    before = set(os.listdir(checkpoint_root(spark)))
    out = f"{scratch}/landed"
    rows = purge.inactive_phones_purge_job(spark, scratch, out).collect()
    got = {r.day and r.day.day: tuple(r)[1:] for r in rows}
    assert got == {1: (1, 1, 1, 0), 2: (3, 1, 1, 2), 7: (1, 0, 0, 1), None: (2, 1, 1, 1)}
    table, bad = spark.read.parquet(f"{out}/table"), spark.read.parquet(f"{out}/quarantine")
    assert sorted(r.phone for r in table.collect()) == ["15-edge", "15-edge", "17-new", "18-never"]
    assert [r.line for r in bad.collect()] == [lines[-1]]
    assert set(os.listdir(checkpoint_root(spark))) == before  # no copy of a deleted line is left

    landed = files(f"{out}/table") | files(f"{out}/quarantine")
    again = purge.purge_inactive_phones(spark, out).collect()
    assert sum(r.lines_deleted for r in again) == 0 and sum(r.lines_left for r in again) == 4
    assert files(f"{out}/table") | files(f"{out}/quarantine") == landed


def test_an_empty_log_can_be_purged(spark, scratch):
    write_lines_table(spark, scratch, "access_log", [])
    assert purge.inactive_phones_purge_job(spark, scratch, f"{scratch}/landed").collect() == []


def test_intermediates_go_even_after_an_error(spark):
    kept = materialize(spark.range(3), "kept")
    try:
        with intermediates_removed():
            path = materialize(spark.range(3), "dropped").inputFiles()[0]
            raise KeyError
    except KeyError:
        pass
    assert not os.path.exists(os.path.dirname(path.removeprefix("file://"))) and kept.count() == 3


def test_bucketed_intermediates_keep_all_rows_and_leave_no_table(spark):
    rows = [(None, "a"), (1, None), (1, "b"), (1, "b"), (2, "")]
    with intermediates_removed():
        found = materialize_bucketed(spark.createDataFrame(rows, "key long, text string"), "key", 3)
        assert sorted(map(tuple, found.collect()), key=str) == sorted(rows, key=str)
        assert "Exchange" not in found.groupBy("key").count()._jdf.queryExecution().executedPlan().toString()
        path = found.inputFiles()[0]
    assert not os.path.exists(os.path.dirname(path.removeprefix("file://")))
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("staged_")]
