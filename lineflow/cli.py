"""Command line: run a named query or job over a folder of line tables.

    python -m lineflow list
    python -m lineflow run word_count_job --data /data/day1 --output /out/wc
    python -m lineflow daily --data /data/day1 --output /out/day1
    python -m lineflow import-text --input /raw/access --table access_log --output /data/day1

``run`` writes a query's rows as Parquet under ``--output`` (jobs also write their text
lines and quarantine there). ``import-text`` turns plain text files into a line table
(``line_id, file, line_no, line, ingest_ts``) that the queries read. Spark settings come from the
usual ``spark-submit`` configuration; ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from lineflow.plans import access, approx, batch, devices, forecast, graphs, hits, masked_export, models, payments, profile, restatement, staff, streams, word_index, words
from lineflow.sources.numbered_text import read_numbered_lines

QUERIES = {
    name: fn
    for module in (access, approx, devices, forecast, graphs, hits, masked_export, models, payments, profile, restatement, staff, streams, word_index, words, batch)
    for name, fn in vars(module).items()
    if inspect.isfunction(fn)
    and fn.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
}


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run the command; returns the exit status."""
    parser = argparse.ArgumentParser(prog="lineflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query", choices=sorted(QUERIES))
    run.add_argument("--data", required=True)
    run.add_argument("--output", required=True)
    daily = sub.add_parser("daily", help="run the seven core jobs")
    daily.add_argument("--data", required=True)
    daily.add_argument("--output", required=True)
    imp = sub.add_parser("import-text", help="make a line table from text files")
    imp.add_argument("--input", required=True, nargs="+")
    imp.add_argument("--table", required=True)
    imp.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(QUERIES):
            doc = (QUERIES[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    spark = SparkSession.builder.appName(f"lineflow-{args.command}").getOrCreate()
    if args.command == "run":
        fn = QUERIES[args.query]
        params = inspect.signature(fn).parameters
        if "output" in params:
            df = fn(spark, args.data, f"{args.output}/job")
        else:
            df = fn(spark, args.data)
        df.write.mode("errorifexists").parquet(f"{args.output}/rows")
    elif args.command == "daily":
        batch.daily_batch_run(spark, args.data, args.output).show(truncate=False)
    elif args.command == "import-text":
        # Ids follow the files' paths and lines, so the last line for a key is the one that came last.
        table = read_numbered_lines(spark, args.input)
        table.write.mode("errorifexists").parquet(f"{args.output}/{args.table}.parquet")
    return 0


if __name__ == "__main__":
    sys.exit(main())
