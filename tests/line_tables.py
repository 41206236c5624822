"""Builds small line tables for tests."""

import datetime as dt


def write_lines_table(spark, folder, name, lines, ingest=None, files=None, start_id=0, ids=None):
    """Write a small line table ``<folder>/<name>.parquet`` from Python strings."""
    rows = []
    for i, line in enumerate(lines):
        lid = ids[i] if ids is not None else start_id + i
        f = files[i] if files else f"{name}/part-0.txt"
        ts = ingest[i] if ingest else dt.datetime(2026, 10, 1, 0, 0, 0) + dt.timedelta(seconds=i)
        rows.append((lid, f, line, ts))
    schema = "line_id bigint, file string, line string, ingest_ts timestamp"
    df = spark.createDataFrame(rows, schema)
    path = f"{folder}/{name}.parquet"
    df.coalesce(1).write.mode("errorifexists").parquet(path)
    return path
