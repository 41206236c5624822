"""Access-log queries: traffic per phone, bucket, prefix, hour, network, host, category.

Traffic jobs read up and down from the end of the line (3rd and 2nd from last), so a line
that lost its empty status or a middle field still contributes; the typed queries instead
require all 11 fields (``access_log_parse_validate``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineflow.functions import field, field_from_end, split_fields, strict_long, strip_one_cr, utc_date, utc_hour
from lineflow.operators.aggregates import traffic_totals
from lineflow.operators.records import (
    ACCESS_COLUMNS,
    access_mac,
    access_network,
    good,
    parse_access,
    parse_traffic,
    quarantine,
    with_fields,
)
from lineflow.operators.routing import bucket_by_prefix
from lineflow.operators.windows import chunked_sessions, chunked_running_sum, rank_desc_within, successive_rows
from lineflow.plans.inputs import good_traffic, stage_parsed, traffic_parsed, typed_access
from lineflow.plans.sqlparts import bucket as _bucket
from lineflow.plans.sqlparts import fields as _fields
from lineflow.plans.sqlparts import good_traffic_cte as _good_traffic_cte
from lineflow.plans.sqlparts import strict_long as _strict_long
from lineflow.plans.sqlparts import typed_access_cte as _typed_access_cte
from lineflow.sources.tables import distinct_lines, distinct_wide_lines, line_table, table_path
from lineflow.session import intermediates_removed, materialize, new_run_dir
from lineflow.sinks import append_new, check_new_folder, check_output_path, upsert_partitions, write_delimited, write_partitioned_text, write_table


def traffic_by_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """``phone, up, down, total`` over distinct good lines."""
    return traffic_totals(good_traffic(spark, data_dir), "phone")


def traffic_by_phone_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-phone totals plus the prefix bucket (13 -> 0, 15 -> 1, other -> 2)."""
    return traffic_by_phone(spark, data_dir).withColumn("bucket", bucket_by_prefix("phone"))


def traffic_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the traffic jobs leave out: ``line_id, line, reason``."""
    return quarantine(traffic_parsed(spark, data_dir))


@intermediates_removed()
def traffic_by_phone_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write ``phone,up,down,total`` lines ordered by phone; fail if ``output`` exists.

    Layout under ``output``: ``table`` (Parquet result), ``lines`` (text), ``quarantine``.
    Returns the result table as written.
    """
    output = output or new_run_dir(spark, "traffic_by_phone")
    check_new_folder(spark, output)
    inputs = [table_path(data_dir, "access_log")]
    check_output_path(output, inputs)
    parsed = stage_parsed(traffic_parsed(spark, data_dir), ["phone", "up", "down"])
    rows = distinct_lines(good(parsed).select("line_id", "phone", "up", "down"))
    write_table(traffic_totals(rows, "phone"), f"{output}/table", inputs=inputs)
    result = spark.read.parquet(f"{output}/table")
    write_delimited(result, f"{output}/lines", ["phone", "up", "down", "total"], sep=",",
                    order_by=["phone"], inputs=inputs)
    write_table(quarantine(parsed), f"{output}/quarantine", inputs=inputs)
    return result


@intermediates_removed()
def traffic_by_phone_bucketed_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each prefix bucket to ``lines/bucket=<n>`` ordered by phone; no folder for an
    empty bucket; fail if ``output`` exists."""
    output = output or new_run_dir(spark, "traffic_by_phone_bucketed")
    check_new_folder(spark, output)
    inputs = [table_path(data_dir, "access_log")]
    check_output_path(output, inputs)
    parsed = stage_parsed(traffic_parsed(spark, data_dir), ["phone", "up", "down"])
    rows = distinct_lines(good(parsed).select("line_id", "phone", "up", "down"))
    totals = traffic_totals(rows, "phone").withColumn("bucket", bucket_by_prefix("phone"))
    write_table(totals, f"{output}/table", inputs=inputs)
    result = spark.read.parquet(f"{output}/table")
    write_partitioned_text(result, f"{output}/lines", "bucket", ["phone", "up", "down", "total"],
                           sep=",", order_by=["phone"], inputs=inputs)
    write_table(quarantine(parsed), f"{output}/quarantine", inputs=inputs)
    return result


def folder_day(file: str = "file"):
    """The ``YYYY-MM-DD`` folder date in a source file path, as a date."""
    return F.to_date(F.regexp_extract(F.col(file), r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1), "yyyy-MM-dd")


def daily_phone_traffic(lines: DataFrame) -> DataFrame:
    """Per phone and folder day of a batch of access-log lines: up, down, total, lines."""
    parsed = parse_traffic(lines)
    rows = distinct_lines(
        good(parsed.select("line_id", "phone", "up", "down", folder_day().alias("day"), "reason"))
        .drop("reason")
    )
    return traffic_totals(rows, ["phone", "day"], lines=True).select(
        "phone", "day", "up", "down", "total", "lines"
    )


def merge_daily_traffic(lines: DataFrame, target: str) -> None:
    """Merge a batch of access-log lines (one or more folder days) into ``target``."""
    upsert_partitions(daily_phone_traffic(lines), target, ["phone", "day"], "day")


@intermediates_removed()
def traffic_daily_upsert(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Merge the access log's per-phone daily traffic into a running table and return it.

    The whole table is merged as one batch; merging any day's lines again replaces that
    day's rows with the same values. Bad lines go to ``quarantine``.
    """
    output = output or new_run_dir(spark, "traffic_daily")
    lines = line_table(spark, data_dir, "access_log")
    check_output_path(output, [table_path(data_dir, "access_log")])
    merge_daily_traffic(lines, f"{output}/table")
    append_new(quarantine(parse_traffic(lines)), f"{output}/quarantine")
    columns = "phone string, day date, up long, down long, total long, lines long"
    return spark.read.schema(columns).parquet(f"{output}/table").select("phone", "day", "up", "down", "total", "lines")


def access_log_parsed(spark: SparkSession, data_dir: str) -> DataFrame:


    """Every access-log line with its typed fields and quarantine reason (not deduplicated)."""
    return parse_access(line_table(spark, data_dir, "access_log"))


def access_log_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed good access-log rows, one per line_id."""
    return distinct_lines(good(access_log_parsed(spark, data_dir)).select(*ACCESS_COLUMNS))


@intermediates_removed()
def access_log_parse_validate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the typed table and the quarantine (``field_count`` / ``bad_integer``)."""
    output = output or new_run_dir(spark, "access_log_typed")
    inputs = [table_path(data_dir, "access_log")]
    check_output_path(output, inputs)
    parsed = stage_parsed(access_log_parsed(spark, data_dir), ACCESS_COLUMNS)
    write_table(distinct_lines(good(parsed).select(*ACCESS_COLUMNS)), f"{output}/table", inputs=inputs)
    write_table(quarantine(parsed), f"{output}/quarantine", inputs=inputs)
    return spark.read.parquet(f"{output}/table")


@intermediates_removed()
def access_log_daily_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Typed rows partitioned by event day, sorted by phone, event_ts, line_id in each day.

    Rows merge into the days that are there by line_id: a late line joins its older day, and
    running again changes nothing. Bad lines add to the quarantine. The range sort spreads one
    big day across many tasks; each writes a sorted run into that day's folder.
    """
    output = output or new_run_dir(spark, "access_log_daily")
    inputs = [table_path(data_dir, "access_log")]
    check_output_path(output, inputs)
    cols = ["event_ts", "phone", "up", "down", "status"]
    parsed = stage_parsed(access_log_parsed(spark, data_dir), cols)
    rows = distinct_lines(good(parsed).select("line_id", *cols)).withColumn("day", utc_date("event_ts"))
    upsert_partitions(rows, f"{output}/table", ["line_id", "day"], "day", ["phone", "event_ts", "line_id"])
    append_new(quarantine(parsed), f"{output}/quarantine")
    return spark.read.schema(rows.schema).parquet(f"{output}/table").select(
        "line_id", "day", "event_ts", "phone", "up", "down", "status"
    )


def split_access_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, fields, n_fields`` for every distinct access-log line."""
    lines = line_table(spark, data_dir, "access_log").select("line_id", "line")
    f = split_fields("line")
    return distinct_wide_lines(lines).select("line_id", f.alias("fields"), F.size(f).cast("int").alias("n_fields"))


def traffic_by_bucket_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bucket and overall (bucket NULL): phones, lines, up, down, total."""
    rows = good_traffic(spark, data_dir).withColumn("bucket", bucket_by_prefix("phone"))
    out = rows.rollup("bucket").agg(
        F.countDistinct("phone").alias("phones"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("up").alias("up"),
        F.sum("down").alias("down"),
    )
    return out.select("bucket", "phones", "lines", "up", "down", (F.col("up") + F.col("down")).alias("total"))


def traffic_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 3-character phone prefix: phones, lines, up, down, total."""
    rows = good_traffic(spark, data_dir).withColumn("prefix", F.substring("phone", 1, 3))
    out = rows.groupBy("prefix").agg(
        F.countDistinct("phone").alias("phones"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("up").alias("up"),
        F.sum("down").alias("down"),
    )
    return out.select("prefix", "phones", "lines", "up", "down", (F.col("up") + F.col("down")).alias("total"))


def top_phones_by_traffic(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` phones with the largest total (ties by phone), ranked from 1.

    ``orderBy().limit()`` plans as a per-task top-k merged once, so only ``k`` rows per
    task move; the window that numbers them runs over those ``k`` rows.
    """
    top = traffic_by_phone(spark, data_dir).orderBy(F.col("total").desc(), F.col("phone")).limit(k)
    w = Window.orderBy(F.col("total").desc(), F.col("phone"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "phone", "up", "down", "total")


def _hourly(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.withColumn("hour", utc_hour("event_ts")).groupBy(*keys)


def traffic_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event hour: lines, distinct phones, up, down, total."""
    rows = typed_access(spark, data_dir, ["event_ts", "phone", "up", "down"]).where(
        F.col("event_ts").isNotNull()
    )
    out = _hourly(rows, ["hour"]).agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("phone").alias("phones"),
        F.sum("up").alias("up"),
        F.sum("down").alias("down"),
    )
    return out.select("hour", "lines", "phones", "up", "down", (F.col("up") + F.col("down")).alias("total"))


def hourly_unique_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct phones and lines per UTC event hour."""
    return traffic_hourly(spark, data_dir).select("hour", "phones", "lines")


def host_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, errors (any status text but ``200``) and their share per host and UTC event hour."""
    rows = typed_access(spark, data_dir, ["event_ts", "host", "status"]).where(F.col("event_ts").isNotNull())
    out = _hourly(rows, ["host", "hour"]).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("status") != "200").alias("errors")
    )
    return out.select("host", "hour", "lines", "errors", (F.col("errors") / F.col("lines")).alias("error_rate"))


def phone_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Usage sessions per phone split by more than ``gap_seconds`` without a line."""
    rows = typed_access(spark, data_dir, ["event_ts", "phone", "up", "down"]).where(F.col("event_ts").isNotNull())
    rows = materialize(rows.withColumn("micros", F.unix_micros("event_ts")))
    numbered = chunked_sessions(rows, "phone", "micros", "line_id", gap_seconds * 1_000_000, 3_600_000_000)
    out = numbered.groupBy("phone", "session_no").agg(
        F.min("event_ts").alias("start_ts"),
        F.max("event_ts").alias("end_ts"),
        F.expr("(max(micros) - min(micros)) div 1000000").alias("duration_s"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("up").alias("up"),
        F.sum("down").alias("down"),
    )
    return out.withColumn("total", F.col("up") + F.col("down"))


def access_point_moves(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """How often phones in use change from one access point to another, and how many phones do.

    Two successive lines of a phone belong to one session if no more than ``gap_seconds`` lie between.
    """
    rows = typed_access(spark, data_dir, ["event_ts", "phone", "access_point"]).where(F.col("event_ts").isNotNull())
    rows = materialize(rows.select("phone", F.unix_micros("event_ts").alias("micros"), "line_id", access_mac("access_point").alias("mac")))
    hour = F.floor(F.col("micros") / 3_600_000_000)
    steps = successive_rows(rows, ["phone"], ["micros", "line_id"], hour, ["mac"])
    moves = steps.where("before.mac <> after.mac").where(F.col("after.micros") - F.col("before.micros") <= gap_seconds * 1_000_000)
    per_phone = moves.groupBy(F.col("before.mac").alias("from_mac"), F.col("after.mac").alias("to_mac"), "phone").agg(F.count("*").alias("moves"))
    return per_phone.groupBy("from_mac", "to_mac").agg(F.sum("moves").alias("moves"), F.count("*").alias("phones"))


BUSY_SHARE = 0.01  # of all lines; a phone with more is not left to a single task
LINES_PER_TASK = 50_000  # keeps the values of a task's phones in memory


def phone_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per phone with its volume, its reach, and where most of its traffic goes.

    The lines of a phone are brought together once, and all its values are added up and compared
    there. Only the busiest phones are first added up per value wherever their lines are, so that
    they send no more rows than they have different values and no task gets all their lines.
    """
    rows = typed_access(spark, data_dir, ["event_ts", "phone", "access_point", "host", "category", "up", "down"])
    hour = F.lpad(F.floor(F.pmod(F.unix_seconds("event_ts"), F.lit(86400)) / 3600).cast("string"), 2, "0")
    total = F.col("up") + F.col("down")
    rows = materialize(
        rows.select("phone", total.alias("total"), access_mac("access_point").alias("mac"), "host", "category", hour.alias("hour"))
    )
    busiest = rows.stat.freqItems(["phone"], BUSY_SHARE).first()[0] or []
    busy = F.coalesce(F.col("phone").isin(busiest), F.lit(False))
    others = rows.where(~busy).repartition(rows.count() // LINES_PER_TASK + 1, "phone")
    return _profiles(others).unionByName(_profiles(rows.where(busy)))


def _profiles(rows: DataFrame) -> DataFrame:
    """Each line gives one row for its access point, host, category and hour. They are added up per
    phone and value before anything is compared, so all the "most" columns come from one pass."""
    kinds = ("mac", "host", "category", "hour")
    values = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("value")) for kind in kinds])
    spread = rows.select("phone", "total", F.inline(values)).where("value is not null")
    sums = spread.groupBy("phone", "kind", "value").agg(F.count(F.lit(1)).alias("lines"), F.sum("total").alias("total"))
    of = lambda kind, value: F.when(F.col("kind") == kind, value)
    most = lambda kind, by="total": F.min(of(kind, F.struct((-F.col(by)).alias("by"), "value")))["value"]  # ties: the smallest text
    return sums.groupBy("phone").agg(
        F.sum(of("mac", F.col("lines"))).alias("lines"),
        F.sum(of("mac", F.col("total"))).alias("total"),
        F.count_if(F.col("kind") == "mac").alias("macs"),
        F.count_if(F.col("kind") == "host").alias("hosts"),
        most("host").alias("top_host"),
        most("category").alias("top_category"),
        most("mac").alias("top_mac"),
        most("hour", "lines").cast("int").alias("busiest_hour"),
    )


@intermediates_removed()
def phone_profile_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the phone profiles as a table and return it."""
    output = output or new_run_dir(spark, "phone_profiles")
    write_table(phone_profiles(spark, data_dir), f"{output}/table", inputs=[table_path(data_dir, "access_log")])
    return spark.read.parquet(f"{output}/table")


CUBE = ("day", "bucket", "host", "category")


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, distinct phones and traffic for every combination of day, phone bucket, host and category.

    Lines are first added up per phone and combination, and these sums are brought together by
    phone. A phone counts for a combination in the first of its sums that has it. Sorted in three
    ways, the sums of a phone show this for every subset of the dimensions, so a task only holds
    the combinations and not the phones of each. A phone has one bucket, so it is first with and
    without it in the same sums.
    """
    rows = typed_access(spark, data_dir, ["event_ts", "phone", "host", "category", "up", "down"])
    rows = rows.select("phone", utc_date("event_ts").alias("day"), "host", "category", (F.col("up") + F.col("down")).alias("total"))
    cells = ["day", "host", "category"]
    sums = rows.groupBy("phone", *cells).agg(F.count(F.lit(1)).alias("lines"), F.sum("total").alias("total")).repartition("phone")
    subsets = [[name for at, name in enumerate(CUBE) if number >> at & 1] for number in range(1 << len(CUBE))]
    number_of = lambda names: sum(1 << CUBE.index(name) for name in names)
    without_bucket = []  # every subset of the cells leads one of these orders
    for order in (["day", "host", "category"], ["host", "category", "day"], ["category", "day", "host"]):
        before = F.lag(F.struct(*order)).over(Window.partitionBy("phone").orderBy(*order))
        leading = [number_of(order[:n]) for n in range(len(order) + 1)]
        new = {number: n for n, number in enumerate(leading) if number not in without_bucket}
        changed = lambda n: reduce(Column.__or__, [~F.col(name).eqNullSafe(F.col("before")[name]) for name in order[:n]], F.col("before").isNull())
        sums = sums.withColumn("before", before).select(*sums.columns, *[changed(n).cast("int").alias(f"first_{number}") for number, n in new.items()])
        without_bucket += new
    within = lambda number: F.struct(
        F.lit(number).alias("subset"),
        *[F.when(F.lit(name in subsets[number]), F.col(name)).alias(name) for name in cells],
        F.col(f"first_{number}").alias("phones"),
    )
    spread = sums.select("phone", "lines", "total", F.inline(F.array(*map(within, without_bucket))))
    with_bucket = F.struct((F.col("subset") + number_of(["bucket"])).alias("subset"), bucket_by_prefix("phone").alias("bucket"))
    without = F.struct(F.col("subset"), F.lit(None).cast("int").alias("bucket"))
    both = spread.select(*cells, "lines", "phones", "total", F.inline(F.array(with_bucket, without)))
    counted = both.groupBy("subset", *CUBE).agg(*[F.sum(name).alias(name) for name in ("lines", "phones", "total")])
    split_by = F.array(*[F.lit(",".join(names)) for names in subsets])[F.col("subset")]
    return counted.select(split_by.alias("split_by"), *CUBE, "lines", "phones", "total")


@intermediates_removed()
def traffic_cube_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the traffic cube as a table and return it."""
    output = output or new_run_dir(spark, "traffic_cube")
    write_table(traffic_cube(spark, data_dir), f"{output}/table", inputs=[table_path(data_dir, "access_log")])
    return spark.read.parquet(f"{output}/table")


def traffic_readings_agree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per phone, what reading up and down from the line's end adds through malformed lines.

    A line with all its fields reads the same both ways, so one parse tells both totals.
    """
    lines = with_fields(line_table(spark, data_dir, "access_log").select("line_id", "line"))
    number = lambda place: strict_long(field_from_end("f", place))
    typed = (F.col("n") == 11) & number(5).isNotNull() & number(4).isNotNull()
    rows = lines.select("line_id", field("f", 1).alias("phone"), (number(3) + number(2)).alias("total"), typed.alias("typed"), "n")
    rows = distinct_lines(rows.where("n >= 3 and total is not null").drop("n"))
    sums = rows.groupBy("phone").agg(
        F.count_if(~F.col("typed")).alias("extra_lines"),
        F.sum("total").alias("job_total"),
        F.coalesce(F.sum(F.when(F.col("typed"), F.col("total"))), F.lit(0)).alias("typed_total"),
    )
    return sums.where("extra_lines > 0").withColumn("difference", F.col("job_total") - F.col("typed_total"))


#: What happened to a line, its number of fields, and the place of the first of its four numbers.
REPAIRS = (("spaces", 11, 6), ("middle", 10, 5), ("status", 10, 6), ("both", 9, 5))


@intermediates_removed()
def access_log_repair_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the traffic of malformed lines whose four numbers can still be found; keep the rest in quarantine."""
    output = output or new_run_dir(spark, "access_log_repair")
    inputs = [table_path(data_dir, "access_log")]
    parsed = access_log_parsed(spark, data_dir).where(F.col("reason").isNotNull()).select("line_id", "line", "reason")
    lines = with_fields(distinct_lines(materialize(parsed, "malformed")))
    names = ("up_packets", "down_packets", "up", "down")
    fixed = F.lit(None)
    for repair, count, first in reversed(REPAIRS):
        numbers = [strict_long(F.trim(field("f", first + i))) for i in range(4)]
        fits = (F.col("n") == count) & reduce(Column.__and__, [x.isNotNull() for x in numbers])
        parts = [x.alias(name) for x, name in zip(numbers, names)] + [strip_one_cr(field("f", first + 4)).alias("status")]
        fixed = F.when(fits, F.struct(F.lit(repair).alias("repair"), *parts)).otherwise(fixed)
    found = materialize(lines.select("line_id", "line", "reason", field("f", 1).alias("phone"), fixed.alias("fixed")), "repairs")
    repaired = found.where("fixed is not null").select("line_id", "fixed.repair", "phone", *[f"fixed.{name}" for name in names], "fixed.status")
    write_table(repaired, f"{output}/table", inputs=inputs)
    write_table(found.where("fixed is null").select("line_id", "line", "reason"), f"{output}/quarantine", inputs=inputs)
    return spark.read.parquet(f"{output}/table")


def hourly_traffic_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour from the first to the last, with total, prev_total and change.

    Missing hours count as 0. The previous hour comes from an equi-join on ``hour - 1h``
    rather than a global ``lag``, so no single task sees the whole series.
    """
    hourly = materialize(traffic_hourly(spark, data_dir).select("hour", "total"))
    bounds = hourly.agg(
        (F.min(F.unix_seconds("hour")) / 3600).cast("bigint").alias("lo"),
        (F.max(F.unix_seconds("hour")) / 3600).cast("bigint").alias("hi"),
    ).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "hour timestamp, total bigint, prev_total bigint, change bigint")
    # The hour range is generated by a distributed ``range`` (two numbers pass through the
    # driver), so even a span of millions of hours is spread over many tasks.
    hours = spark.range(bounds["lo"], bounds["hi"] + 1).select(
        F.timestamp_seconds(F.col("id") * 3600).alias("hour"), F.lit(bounds["lo"]).alias("lo_h")
    )
    filled = hours.join(hourly, "hour", "left").select(
        "hour", F.timestamp_seconds(F.col("lo_h") * 3600).alias("lo"),
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
    )
    prev = filled.select(
        (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"), F.col("total").alias("prev_total")
    )
    out = filled.join(prev, "hour", "left")
    prev_total = F.when(F.col("hour") > F.col("lo"), F.col("prev_total"))
    return out.select(
        "hour", "total", prev_total.alias("prev_total"), (F.col("total") - prev_total).alias("change")
    )


def traffic_by_phone_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per phone and UTC event date: lines, up, down, total."""
    rows = typed_access(spark, data_dir, ["event_ts", "phone", "up", "down"]).where(
        F.col("event_ts").isNotNull()
    ).withColumn("day", utc_date("event_ts"))
    out = rows.groupBy("phone", "day").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("up").alias("up"), F.sum("down").alias("down")
    )
    return out.select("phone", "day", "lines", "up", "down", (F.col("up") + F.col("down")).alias("total"))


def traffic_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Wi-Fi network name (after the first ':' of the access point)."""
    rows = typed_access(spark, data_dir, ["access_point", "phone", "up", "down"]).withColumn(
        "network", access_network("access_point")
    )
    out = rows.groupBy("network").agg(
        F.countDistinct("access_point").alias("access_points"),
        F.countDistinct("phone").alias("phones"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("up").alias("up"),
        F.sum("down").alias("down"),
    )
    return out.select("network", "access_points", "phones", "lines", "up", "down",
                      (F.col("up") + F.col("down")).alias("total"))


def _by_typed_key(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    rows = typed_access(spark, data_dir, [key, "phone", "up", "down"])
    out = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("phone").alias("phones"),
        F.sum("up").alias("up"),
        F.sum("down").alias("down"),
    )
    return out.select(key, "lines", "phones", "up", "down", (F.col("up") + F.col("down")).alias("total"))


def traffic_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested host (NULL for an empty host field), byte-exact."""
    return _by_typed_key(spark, data_dir, "host")


def traffic_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site category (NULL group for uncategorised lines) with its share of all bytes."""
    per = materialize(_by_typed_key(spark, data_dir, "category"))
    # The grand total is a scalar subquery: computed once, then used as a value.
    grand = per.agg(F.sum("total")).scalar()
    share = F.when(grand == 0, F.lit(0.0)).otherwise(F.col("total") / grand)
    return per.select(
        "category", "lines", "phones", "up", "down", "total", share.cast("double").alias("share")
    )


def status_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per status (field 10 minus one CR when there are exactly 11 fields, else NULL)."""
    lines = line_table(spark, data_dir, "access_log").select("line_id", "line")
    f = split_fields("line")
    status = F.when(F.size(f) == 11, strip_one_cr(field(f, 10)))
    rows = distinct_lines(lines.select("line_id", status.alias("status")))
    return rows.groupBy("status").agg(F.count(F.lit(1)).alias("lines"))


def phone_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per phone: first and last event time, active UTC days, lines."""
    rows = typed_access(spark, data_dir, ["event_ts", "phone"]).where(F.col("event_ts").isNotNull())
    return rows.groupBy("phone").agg(
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
        F.countDistinct(utc_date("event_ts")).alias("active_days"),
        F.count(F.lit(1)).alias("lines"),
    )


def phone_rank_in_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competition rank of each phone's total inside its bucket, and its bucket share."""
    phones = materialize(traffic_by_phone_bucketed(spark, data_dir).select("bucket", "phone", "total"))
    ranked = rank_desc_within(phones, "bucket", "total")
    sums = phones.groupBy("bucket").agg(F.sum("total").alias("bucket_total"))
    share = F.when(F.col("bucket_total") == 0, F.lit(0.0)).otherwise(F.col("total") / F.col("bucket_total"))
    # At most three bucket rows: broadcasting them is bounded by construction.
    return ranked.join(F.broadcast(sums), "bucket").select(
        "bucket", "phone", "total", "rank", share.cast("double").alias("bucket_share")
    )


def phone_running_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per phone, lines in (event_ts, line_id) order with running total and position."""
    rows = typed_access(spark, data_dir, ["event_ts", "phone", "up", "down"]).where(
        F.col("event_ts").isNotNull()
    ).select("line_id", "phone", "event_ts", (F.col("up") + F.col("down")).alias("total"))
    rows = materialize(rows)
    minute = F.floor(F.unix_micros("event_ts") / F.lit(60_000_000)).cast("bigint")
    out = chunked_running_sum(rows, "phone", minute, ["event_ts", "line_id"], "total")
    return out.select("line_id", "phone", "event_ts", "total", "running_total", "seq")


def traffic_spike_hours(spark: SparkSession, data_dir: str, min_hours: int = 24, z_min: float = 3.0) -> DataFrame:
    """Phone-hours at least ``z_min`` population deviations above the phone's hourly mean."""
    rows = typed_access(spark, data_dir, ["event_ts", "phone", "up", "down"]).where(
        F.col("event_ts").isNotNull()
    )
    hourly = materialize(_hourly(rows, ["phone", "hour"]).agg(
        F.sum(F.col("up") + F.col("down")).alias("total")
    ))
    stats = hourly.groupBy("phone").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg(F.col("total").cast("double")).alias("mean"),
        F.stddev_pop(F.col("total").cast("double")).alias("stddev"),
    ).where((F.col("hours") >= min_hours) & (F.col("stddev") > 0))
    z = (F.col("total") - F.col("mean")) / F.col("stddev")
    return hourly.join(stats, "phone").select(
        "phone", "hour", "total", "mean", "stddev", z.alias("z")
    ).where(F.col("z") >= z_min)


def phones_per_access_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device MAC: distinct networks, distinct phones, lines, total bytes."""
    rows = typed_access(spark, data_dir, ["access_point", "phone", "up", "down"])
    rows = rows.select(
        access_mac("access_point").alias("mac"),
        access_network("access_point").alias("network"),
        "phone",
        (F.col("up") + F.col("down")).alias("bytes"),
    )
    return rows.groupBy("mac").agg(
        F.countDistinct("network").alias("networks"),
        F.countDistinct("phone").alias("phones"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("bytes").alias("total"),
    )


def late_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC ingest date: lines, lines over 2 h and over 1 day late, largest delay."""
    rows = typed_access(spark, data_dir, ["event_ts", "ingest_ts"]).where(F.col("event_ts").isNotNull())
    micros = F.unix_micros("ingest_ts") - F.unix_micros("event_ts")
    # Whole seconds, truncated toward zero.
    delay = F.when(micros >= 0, F.floor(micros / 1_000_000)).otherwise(F.ceil(micros / 1_000_000)).cast("bigint")
    rows = rows.select(utc_date("ingest_ts").alias("day"), delay.alias("delay"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("delay") > 7200, 1)).alias("late_2h"),
        F.count(F.when(F.col("delay") > 86400, 1)).alias("late_1d"),
        F.max("delay").alias("max_delay_s"),
    )


# --- reference SQL (DuckDB over the line tables), compared with the queries in tests ---

TRAFFIC_BY_PHONE_SQL = f"""WITH {_good_traffic_cte()}
SELECT phone, sum(up)::BIGINT AS up, sum(down)::BIGINT AS down, (sum(up) + sum(down))::BIGINT AS total
FROM g GROUP BY phone"""

TRAFFIC_BY_PHONE_BUCKETED_SQL = f"""WITH {_good_traffic_cte()}
SELECT phone, sum(up)::BIGINT AS up, sum(down)::BIGINT AS down, (sum(up) + sum(down))::BIGINT AS total,
       {_bucket()}::INTEGER AS bucket
FROM g GROUP BY phone"""

ACCESS_TYPED_SQL = f"""WITH {_typed_access_cte()}
SELECT * FROM a"""

SPLIT_ACCESS_FIELDS_SQL = f"""SELECT line_id, {_fields()} AS fields, len({_fields()})::INTEGER AS n_fields
FROM (SELECT DISTINCT line_id, line FROM access_log)"""

TRAFFIC_BY_BUCKET_ROLLUP_SQL = f"""WITH {_good_traffic_cte()}
SELECT {_bucket()}::INTEGER AS bucket, count(DISTINCT phone) AS phones, count(*) AS lines,
       sum(up)::BIGINT AS up, sum(down)::BIGINT AS down, (sum(up) + sum(down))::BIGINT AS total
FROM g GROUP BY ROLLUP ({_bucket()})"""

TRAFFIC_BY_PREFIX_SQL = f"""WITH {_good_traffic_cte()}
SELECT substr(phone, 1, 3) AS prefix, count(DISTINCT phone) AS phones, count(*) AS lines,
       sum(up)::BIGINT AS up, sum(down)::BIGINT AS down, (sum(up) + sum(down))::BIGINT AS total
FROM g GROUP BY 1"""

TOP_PHONES_BY_TRAFFIC_SQL = f"""WITH {_good_traffic_cte()},
t AS (SELECT phone, sum(up)::BIGINT AS up, sum(down)::BIGINT AS down, (sum(up) + sum(down))::BIGINT AS total
      FROM g GROUP BY phone)
SELECT * FROM (SELECT row_number() OVER (ORDER BY total DESC, phone)::INTEGER AS rank, phone, up, down, total FROM t)
WHERE rank <= 100"""

TRAFFIC_HOURLY_SQL = f"""WITH {_typed_access_cte()}
SELECT date_trunc('hour', event_ts) AS hour, count(*) AS lines, count(DISTINCT phone) AS phones,
       sum(up)::BIGINT AS up, sum(down)::BIGINT AS down, (sum(up) + sum(down))::BIGINT AS total
FROM a WHERE event_ts IS NOT NULL GROUP BY 1"""

HOURLY_TRAFFIC_CHANGE_SQL = f"""WITH {_typed_access_cte()},
t AS (SELECT date_trunc('hour', event_ts) AS hour, (sum(up) + sum(down))::BIGINT AS total
      FROM a WHERE event_ts IS NOT NULL GROUP BY 1),
r AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM t),
f AS (SELECT r.hour, coalesce(t.total, 0)::BIGINT AS total FROM r LEFT JOIN t USING (hour))
SELECT hour, total, lag(total) OVER (ORDER BY hour) AS prev_total,
       total - lag(total) OVER (ORDER BY hour) AS change FROM f"""

TRAFFIC_BY_PHONE_DAY_SQL = f"""WITH {_typed_access_cte()}
SELECT phone, event_ts::DATE AS day, count(*) AS lines, sum(up)::BIGINT AS up, sum(down)::BIGINT AS down,
       (sum(up) + sum(down))::BIGINT AS total
FROM a WHERE event_ts IS NOT NULL GROUP BY 1, 2"""

TRAFFIC_BY_NETWORK_SQL = f"""WITH {_typed_access_cte()},
n AS (SELECT *, CASE WHEN strpos(access_point, ':') = 0 THEN access_point
                     ELSE substr(access_point, strpos(access_point, ':') + 1) END AS network FROM a)
SELECT network, count(DISTINCT access_point) AS access_points, count(DISTINCT phone) AS phones, count(*) AS lines,
       sum(up)::BIGINT AS up, sum(down)::BIGINT AS down, (sum(up) + sum(down))::BIGINT AS total
FROM n GROUP BY network"""

TRAFFIC_BY_HOST_SQL = f"""WITH {_typed_access_cte()}
SELECT host, count(*) AS lines, count(DISTINCT phone) AS phones, sum(up)::BIGINT AS up,
       sum(down)::BIGINT AS down, (sum(up) + sum(down))::BIGINT AS total
FROM a GROUP BY host"""

TRAFFIC_BY_CATEGORY_SQL = f"""WITH {_typed_access_cte()},
c AS (SELECT category, count(*) AS lines, count(DISTINCT phone) AS phones, sum(up)::BIGINT AS up,
             sum(down)::BIGINT AS down, (sum(up) + sum(down))::BIGINT AS total FROM a GROUP BY category)
SELECT *, CASE WHEN sum(total) OVER () = 0 THEN 0.0 ELSE total / sum(total) OVER () END::DOUBLE AS share FROM c"""

STATUS_CODE_COUNTS_SQL = f"""WITH p AS (SELECT line_id, {_fields()} AS f FROM (SELECT DISTINCT line_id, line FROM access_log))
SELECT CASE WHEN len(f) = 11 THEN regexp_replace(f[11], '\\r$', '') END AS status, count(*) AS lines
FROM p GROUP BY 1"""

PHONE_FIRST_LAST_SEEN_SQL = f"""WITH {_typed_access_cte()}
SELECT phone, min(event_ts) AS first_seen, max(event_ts) AS last_seen,
       count(DISTINCT event_ts::DATE) AS active_days, count(*) AS lines
FROM a WHERE event_ts IS NOT NULL GROUP BY phone"""

PHONE_RANK_IN_BUCKET_SQL = f"""WITH {_good_traffic_cte()},
t AS (SELECT phone, (sum(up) + sum(down))::BIGINT AS total, {_bucket()}::INTEGER AS bucket FROM g GROUP BY phone)
SELECT bucket, phone, total, rank() OVER (PARTITION BY bucket ORDER BY total DESC)::INTEGER AS rank,
       CASE WHEN sum(total) OVER (PARTITION BY bucket) = 0 THEN 0.0
            ELSE total / sum(total) OVER (PARTITION BY bucket) END::DOUBLE AS bucket_share
FROM t"""

PHONE_RUNNING_TRAFFIC_SQL = f"""WITH {_typed_access_cte()}
SELECT line_id, phone, event_ts, (up + down)::BIGINT AS total,
       sum(up + down) OVER (PARTITION BY phone ORDER BY event_ts, line_id ROWS UNBOUNDED PRECEDING)::BIGINT AS running_total,
       row_number() OVER (PARTITION BY phone ORDER BY event_ts, line_id)::BIGINT AS seq
FROM a WHERE event_ts IS NOT NULL"""

TRAFFIC_SPIKE_HOURS_SQL = f"""WITH {_typed_access_cte()},
h AS (SELECT phone, date_trunc('hour', event_ts) AS hour, sum(up + down)::BIGINT AS total
      FROM a WHERE event_ts IS NOT NULL GROUP BY 1, 2),
s AS (SELECT phone, count(*) AS hours, avg(total::DOUBLE) AS mean, stddev_pop(total::DOUBLE) AS stddev FROM h GROUP BY phone)
SELECT h.phone, hour, total, mean, stddev, (total - mean) / stddev AS z
FROM h JOIN s USING (phone) WHERE hours >= 24 AND stddev > 0 AND (total - mean) / stddev >= 3"""

PHONES_PER_ACCESS_POINT_SQL = f"""WITH {_typed_access_cte()},
m AS (SELECT upper(split_part(access_point, ':', 1)) AS mac,
             CASE WHEN strpos(access_point, ':') = 0 THEN access_point
                  ELSE substr(access_point, strpos(access_point, ':') + 1) END AS network, phone, up + down AS bytes FROM a)
SELECT mac, count(DISTINCT network) AS networks, count(DISTINCT phone) AS phones, count(*) AS lines,
       sum(bytes)::BIGINT AS total FROM m GROUP BY mac"""

LATE_LINES_REPORT_SQL = f"""WITH {_typed_access_cte()},
d AS (SELECT ingest_ts::DATE AS day,
             trunc((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1000000.0)::BIGINT AS delay
      FROM a WHERE event_ts IS NOT NULL)
SELECT day, count(*) AS lines, count(*) FILTER (WHERE delay > 7200) AS late_2h,
       count(*) FILTER (WHERE delay > 86400) AS late_1d, max(delay) AS max_delay_s FROM d GROUP BY day"""

TRAFFIC_DAILY_UPSERT_SQL = f"""WITH {_good_traffic_cte()},
d AS (SELECT g.*, strptime(regexp_extract(l.file, '(^|/)([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 2), '%Y-%m-%d')::DATE AS day
      FROM g JOIN (SELECT DISTINCT line_id, file FROM access_log) l USING (line_id))
SELECT phone, day, sum(up)::BIGINT AS up, sum(down)::BIGINT AS down, (sum(up) + sum(down))::BIGINT AS total,
       count(*) AS lines
FROM d GROUP BY phone, day"""

ACCESS_LOG_DAILY_TABLES_SQL = f"""WITH {_typed_access_cte()}
SELECT line_id, event_ts::DATE AS day, event_ts, phone, up, down, status FROM a"""

ACCESS_POINT_MOVES_SQL = f"""WITH {_typed_access_cte()},
m AS (SELECT phone, event_ts, upper(split_part(access_point, ':', 1)) AS mac,
             lag(upper(split_part(access_point, ':', 1))) OVER w AS before, lag(event_ts) OVER w AS before_ts
      FROM a WHERE event_ts IS NOT NULL WINDOW w AS (PARTITION BY phone ORDER BY event_ts, line_id))
SELECT before AS from_mac, mac AS to_mac, count(*) AS moves, count(DISTINCT phone) AS phones
FROM m WHERE before <> mac AND event_ts - before_ts <= INTERVAL 30 MINUTE GROUP BY 1, 2"""

PHONE_PROFILE_SQL = f"""WITH {_typed_access_cte()},
m AS (SELECT *, upper(split_part(access_point, ':', 1)) AS mac, up + down AS bytes FROM a),
t AS (SELECT phone, count(*) AS lines, sum(bytes)::BIGINT AS total, count(DISTINCT mac) AS macs, count(DISTINCT host) AS hosts
      FROM m GROUP BY phone),
first_host AS (SELECT DISTINCT ON (phone) phone, host FROM (SELECT phone, host, sum(bytes) AS b FROM m WHERE host IS NOT NULL GROUP BY 1, 2)
               ORDER BY phone, b DESC, host),
first_category AS (SELECT DISTINCT ON (phone) phone, category
                   FROM (SELECT phone, category, sum(bytes) AS b FROM m WHERE category IS NOT NULL GROUP BY 1, 2)
                   ORDER BY phone, b DESC, category),
first_mac AS (SELECT DISTINCT ON (phone) phone, mac FROM (SELECT phone, mac, sum(bytes) AS b FROM m GROUP BY 1, 2) ORDER BY phone, b DESC, mac),
first_hour AS (SELECT DISTINCT ON (phone) phone, hour
               FROM (SELECT phone, hour(event_ts)::INTEGER AS hour, count(*) AS c FROM m WHERE event_ts IS NOT NULL GROUP BY 1, 2)
               ORDER BY phone, c DESC, hour)
SELECT t.*, host, category, mac, hour FROM t LEFT JOIN first_host USING (phone) LEFT JOIN first_category USING (phone)
LEFT JOIN first_mac USING (phone) LEFT JOIN first_hour USING (phone)"""

TRAFFIC_CUBE_SQL = f"""WITH {_typed_access_cte()},
c AS (SELECT event_ts::DATE AS day, {_bucket()} AS bucket, host, category, phone, up + down AS bytes FROM a)
SELECT concat_ws(',', CASE WHEN grouping(day) = 0 THEN 'day' END, CASE WHEN grouping(bucket) = 0 THEN 'bucket' END,
                 CASE WHEN grouping(host) = 0 THEN 'host' END, CASE WHEN grouping(category) = 0 THEN 'category' END) AS split_by,
       day, bucket, host, category, count(*) AS lines, count(DISTINCT phone) AS phones, sum(bytes)::BIGINT AS total
FROM c GROUP BY CUBE (day, bucket, host, category)"""

TRAFFIC_READINGS_AGREE_SQL = f"""WITH {_good_traffic_cte()}, {_typed_access_cte()},
j AS (SELECT g.phone, g.up + g.down AS bytes, a.line_id IS NOT NULL AS typed FROM g LEFT JOIN a USING (line_id))
SELECT phone, count(*) FILTER (WHERE NOT typed) AS extra_lines, sum(bytes)::BIGINT AS job_total,
       coalesce(sum(bytes) FILTER (WHERE typed), 0)::BIGINT AS typed_total,
       (sum(bytes) - coalesce(sum(bytes) FILTER (WHERE typed), 0))::BIGINT AS difference
FROM j GROUP BY phone HAVING count(*) FILTER (WHERE NOT typed) > 0"""


def _repair_sql() -> str:
    parts = []
    for order, (repair, count, first) in enumerate(REPAIRS):
        numbers = [_strict_long(f"trim(f[{first + i}], ' ')") for i in range(1, 5)]
        parts.append(
            f"SELECT line_id, {order} AS place, '{repair}' AS repair, f[2] AS phone, {numbers[0]} AS n1, {numbers[1]} AS n2, {numbers[2]} AS n3, "
            f"{numbers[3]} AS n4, regexp_replace(f[{first + 5}], '\\r$', '') AS status FROM bad WHERE len(f) = {count}"
        )
    return " UNION ALL ".join(parts)


ACCESS_LOG_REPAIR_SQL = f"""WITH {_typed_access_cte()},
bad AS (SELECT * FROM pa WHERE line_id NOT IN (SELECT line_id FROM a)),
r AS ({_repair_sql()})
SELECT line_id, repair, phone, n1, n2, n3, n4, status FROM r WHERE n1 IS NOT NULL AND n2 IS NOT NULL AND n3 IS NOT NULL AND n4 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY place) = 1"""
