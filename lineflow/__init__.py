"""lineflow: batch and streaming analytics over delimited log and record lines, on Spark.

The library turns raw text lines (one row per delivered line, with a ``line_id`` that
identifies redeliveries) into typed tables, counts, joins and reports. Every step is a
lazy DataFrame transformation built from Spark's own expressions, so Catalyst can prune,
push down and pipeline it; nothing is collected to the driver unless a result is bounded
by construction (a handful of centroids, one convergence number).

Subpackages:

- ``functions``: column expressions (the tab split rule, strict integers, timestamps).
- ``sources``: readers for line tables and plain text files, and the file inventory.
- ``sinks``: delimited text and table writers with overwrite/refuse safety checks.
- ``operators``: parsing/quarantine, aggregation, joins, windows, sketches, graphs, models.
- ``plans``: the named queries and jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the counting and landing jobs.
"""

__version__ = "0.1.0"
