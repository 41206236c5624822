"""Structured Streaming jobs over line tables arriving as Parquet files.

Exactly-once across stops and restarts rests on two Spark mechanisms:

- ``dropDuplicates("line_id")`` keeps every landed line_id in the checkpointed state
  store, so a redelivered line is dropped whichever micro-batch it arrives in.
- Each micro-batch writes its outputs into a ``batch_id=<n>`` partition with dynamic
  partition overwrite (``foreachBatch``). A batch replayed after a failure rewrites the
  same partition with the same rows, so nothing is lost or counted twice.

Results are read back by summing the per-batch partials (a grouped aggregation), which is
how the "current" table of each job is defined.
"""
