"""The access log for outside analysis, without phone numbers and devices."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from lineflow.operators.masking import replace_by_tokens
from lineflow.operators.records import access_mac
from lineflow.plans.inputs import typed_access
from lineflow.session import intermediates_removed, new_run_dir
from lineflow.sinks import write_table
from lineflow.sources.tables import table_path


@intermediates_removed()
def access_log_masked_export(spark: SparkSession, data_dir: str, output: str | None = None, key: bytes | None = None) -> DataFrame:
    """Write typed good lines with tokens in place of phone and device.

    The same ``key`` gives the same tokens for later parts of the log. Without one, a random key is
    used and forgotten, so the tokens link the lines of this export alone. Phone, access point
    and ip are left out; neither the key nor a list of values and tokens is written.
    """
    output = output or new_run_dir(spark, "access_log_masked")
    rows = typed_access(spark, data_dir, ["event_ts", "phone", "access_point", "host", "category", "up", "down", "status"])
    rows = rows.select("line_id", "event_ts", "phone", access_mac("access_point").alias("mac"), "host", "category", "up", "down", "status")
    masked = replace_by_tokens(rows, {"phone": "phone_token", "mac": "device_token"}, key or secrets.token_bytes(32))
    write_table(masked, f"{output}/table", inputs=[table_path(data_dir, "access_log")])
    return spark.read.parquet(f"{output}/table")
