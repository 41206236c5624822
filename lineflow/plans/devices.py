"""The devices behind shared phone numbers, from the access points' own record of attachments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.functions import field, strict_long
from lineflow.operators.intervals import join_covering
from lineflow.operators.records import access_mac, good, quarantine, with_fields
from lineflow.operators.windows import chunked_running_sum
from lineflow.plans.inputs import stage_parsed, typed_access
from lineflow.plans.sqlparts import fields as _fields
from lineflow.plans.sqlparts import strict_long as _strict_long
from lineflow.plans.sqlparts import typed_access_cte as _typed_access_cte
from lineflow.session import intermediates_removed, materialize, new_run_dir
from lineflow.sinks import write_table
from lineflow.sources.tables import distinct_lines, line_table, table_path

DAY_MILLIS = 86_400_000
MAX_MILLIS = (1 << 63) // 1000 - 1  # timestamps count microseconds in 64 bits
ATTACHMENT_COLUMNS = ("start", "end", "phone", "mac", "device")


def parse_attachments(lines: DataFrame) -> DataFrame:
    """Typed attachments (epoch milliseconds, MAC in upper case) with a ``reason`` for bad lines:
    ``field_count``, ``bad_integer`` or ``ends_before_start``."""
    p = with_fields(lines)
    start, end = strict_long(field("f", 0)), strict_long(field("f", 1))
    return p.select(
        "line_id",
        "line",
        start.alias("start"),
        end.alias("end"),
        field("f", 2).alias("phone"),
        F.translate(field("f", 3), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("mac"),
        field("f", 4).alias("device"),
        F.when(F.col("n") != 5, F.lit("field_count"))
        .when(start.isNull() | end.isNull(), F.lit("bad_integer"))
        .when(start > end, F.lit("ends_before_start"))
        .alias("reason"),
    )


@intermediates_removed()
def access_line_devices_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write, for every timed access-log line, the device that was attached then and there.

    Of several attachments around a line the latest to start counts, and of equal ones the last
    line; ``candidates`` counts their different devices.
    """
    output = output or new_run_dir(spark, "access_line_devices")
    inputs = [table_path(data_dir, t) for t in ("access_log", "attach_log")]
    parsed = stage_parsed(parse_attachments(line_table(spark, data_dir, "attach_log").select("line_id", "line")), ATTACHMENT_COLUMNS)
    attached = distinct_lines(good(parsed).select("line_id", *ATTACHMENT_COLUMNS)).withColumnRenamed("line_id", "attach_id")
    lines = typed_access(spark, data_dir, ["event_ts", "phone", "access_point"]).where("event_ts is not null")
    lines = materialize(lines.select("line_id", "phone", access_mac("access_point").alias("mac"), F.unix_millis("event_ts").alias("at")), "timed-lines")
    found = join_covering(lines, attached, ["phone", "mac"])
    best = found.groupBy("line_id").agg(
        F.max(F.struct("start", "attach_id", "device")).alias("best"), F.size(F.collect_set("device")).cast("long").alias("candidates")
    )
    result = lines.select("line_id").join(best, "line_id", "left").select(
        "line_id", "best.attach_id", "best.device", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates")
    )
    write_table(result, f"{output}/table", inputs=inputs)
    write_table(quarantine(parsed), f"{output}/quarantine", inputs=inputs)
    return spark.read.parquet(f"{output}/table")


def phone_sharing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per phone: devices and MACs, the most devices attached at one time and when that first was.

    Phones with several devices at once are ``shared``; of the others, those seen under several
    MACs are ``roaming`` and the rest ``fixed``. Attachments become steps up at their start and
    down after their end. Summed over time per device they tell when it is attached at all, and
    those changes summed per phone tell how many devices are. ``peak_ts`` is null for times
    beyond the range of timestamps.
    """
    parsed = good(parse_attachments(line_table(spark, data_dir, "attach_log").select("line_id", "line")))
    attached = materialize(parsed.select("phone", "mac", "device", "start", "end").distinct(), "attachments")
    steps = F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("step")),
        F.struct(F.try_add("end", F.lit(1)).alias("at"), F.lit(-1).alias("step")),
    )
    by_device = (
        attached.select(F.struct("phone", "device").alias("who"), F.inline(steps)).where("at is not null")
        .groupBy("who", "at").agg(F.sum("step").alias("step")).where("step != 0")
    )
    day = F.floor(F.col("at") / DAY_MILLIS)
    levels = chunked_running_sum(materialize(by_device, "device-steps"), "who", day, ["at"], "step", "open")
    was_open, is_open = F.col("open") > F.col("step"), F.col("open") > 0
    changes = levels.where(was_open != is_open).select("who.phone", "at", F.when(is_open, 1).otherwise(-1).alias("step"))
    by_phone = materialize(changes.groupBy("phone", "at").agg(F.sum("step").alias("step")), "phone-steps")
    peaks = chunked_running_sum(by_phone, "phone", day, ["at"], "step", "open").groupBy("phone").agg(
        F.max(F.struct("open", (-F.col("at")).alias("before"))).alias("peak")
    )
    seen = attached.groupBy("phone").agg(F.countDistinct("device").alias("devices"), F.countDistinct("mac").alias("macs"))
    at = -F.col("peak.before")
    return seen.join(peaks, "phone").select(
        "phone",
        "devices",
        "macs",
        F.col("peak.open").alias("peak_devices"),
        F.when(at.between(-MAX_MILLIS, MAX_MILLIS), F.timestamp_millis(at)).alias("peak_ts"),
        F.when(F.col("peak.open") > 1, "shared").when(F.col("macs") > 1, "roaming").otherwise("fixed").alias("kind"),
    )


# --- reference SQL (DuckDB over the line tables), compared with the query in tests ---

_ATTACHMENTS = f"""pt AS (SELECT line_id, {_fields()} AS f FROM (SELECT DISTINCT line_id, line FROM attach_log)),
t AS (SELECT line_id AS attach_id, {_strict_long('f[1]')} AS t0, {_strict_long('f[2]')} AS t1, f[3] AS phone, upper(f[4]) AS mac,
             f[5] AS device FROM pt WHERE len(f) = 5)"""

ACCESS_LINE_DEVICES_SQL = f"""WITH {_typed_access_cte()},
{_ATTACHMENTS},
l AS (SELECT line_id, phone, upper(split_part(access_point, ':', 1)) AS mac, epoch_ms(event_ts) AS ms FROM a WHERE event_ts IS NOT NULL)
SELECT line_id, arg_max(attach_id, (t0, attach_id)) AS attach_id, arg_max(device, (t0, attach_id)) AS device,
       count(DISTINCT device) AS candidates
FROM l LEFT JOIN t ON t.phone = l.phone AND t.mac = l.mac AND t0 <= ms AND ms <= t1 GROUP BY line_id"""

PHONE_SHARING_SQL = f"""WITH {_ATTACHMENTS},
g AS (SELECT DISTINCT phone, mac, device, t0, t1 FROM t WHERE t0 <= t1),
n AS (SELECT phone, ms, count(DISTINCT device) AS open
      FROM (SELECT DISTINCT phone, t0 AS ms FROM g) JOIN g USING (phone) WHERE t0 <= ms AND ms <= t1 GROUP BY phone, ms),
k AS (SELECT phone, max(open) AS peak, arg_max(ms, (open, -ms)) AS ms FROM n GROUP BY phone),
s AS (SELECT phone, count(DISTINCT device) AS devices, count(DISTINCT mac) AS macs FROM g GROUP BY phone)
SELECT phone, devices, macs, peak, make_timestamp(ms * 1000) AS peak_ts,
       CASE WHEN peak > 1 THEN 'shared' WHEN macs > 1 THEN 'roaming' ELSE 'fixed' END AS kind FROM s JOIN k USING (phone)"""
