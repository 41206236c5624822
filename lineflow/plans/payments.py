"""Dated department names, and payments charged to the name in force on their date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineflow.functions import field, strict_int
from lineflow.operators.joins import broadcast_if_small
from lineflow.operators.records import good, quarantine, with_fields
from lineflow.plans.inputs import stage_parsed
from lineflow.plans.sqlparts import fields as _fields
from lineflow.plans.sqlparts import strict_int as _strict_int
from lineflow.session import intermediates_removed, materialize, new_run_dir
from lineflow.sinks import write_table
from lineflow.sources.tables import distinct_lines, line_table, table_path


def calendar_date(text: Column) -> Column:
    """A real date written ``YYYY-MM-DD``, else null."""
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def name_periods(changes: DataFrame) -> DataFrame:
    """``dept_no, dept_name, valid_from, valid_to`` from rows of ``dept_no, day, dept_name, line_id``.

    The last line for a key and day counts; an empty name closes the department. A name holds up
    to, but not including, ``valid_to``. The windows hold the changes of one department.
    """
    changes = changes.groupBy("dept_no", "day").agg(F.max_by("dept_name", "line_id").alias("dept_name"))
    by_day = Window.partitionBy("dept_no").orderBy("day")
    before = F.lag("dept_name").over(by_day)
    starts = changes.withColumn("before", before).where("before is null or before <> dept_name")
    periods = starts.withColumn("valid_to", F.lead("day").over(by_day)).where("dept_name <> ''")
    return periods.select("dept_no", "dept_name", F.col("day").alias("valid_from"), "valid_to")


def dept_dated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dates between which each name of a department was in force."""
    lines = with_fields(line_table(spark, data_dir, "dept_dated_lines").select("line_id", "line")).where("n = 4")
    changes = lines.select(
        "line_id", strict_int(field("f", 0)).alias("dept_no"), field("f", 1).alias("dept_name"), calendar_date(field("f", 3)).alias("day")
    )
    return name_periods(changes.where("dept_no is not null and day is not null"))


def parse_payments(lines: DataFrame) -> DataFrame:
    """Typed payments with a ``reason`` for lines that are none: ``field_count``, ``bad_dept_no``,
    ``bad_date`` or ``bad_amount``, in this order."""
    p = with_fields(lines)
    dept_no, day, amount = strict_int(field("f", 1)), calendar_date(field("f", 2)), field("f", 3)
    amount = F.when(amount.rlike(r"\A-?[0-9]{1,10}\.[0-9]{2}\z"), amount.try_cast("decimal(12,2)"))
    return p.select(
        "line_id",
        "line",
        field("f", 0).alias("emp_no"),
        dept_no.alias("dept_no"),
        day.alias("pay_date"),
        amount.alias("amount"),
        F.when(F.col("n") != 4, F.lit("field_count"))
        .when(dept_no.isNull(), F.lit("bad_dept_no"))
        .when(day.isNull(), F.lit("bad_date"))
        .when(amount.isNull(), F.lit("bad_amount"))
        .alias("reason"),
    )


@intermediates_removed()
def pay_dept_as_of_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write every payment with the department name in force on its pay date, and a quarantine.

    A department has a few periods, so each payment meets only those of its own key. The periods
    are sent to the payments if they measure small; else both are shuffled by key.
    """
    output = output or new_run_dir(spark, "pay_dept_as_of")
    inputs = [table_path(data_dir, t) for t in ("pay_lines", "dept_dated_lines")]
    columns = ["emp_no", "dept_no", "pay_date", "amount"]
    parsed = stage_parsed(parse_payments(line_table(spark, data_dir, "pay_lines").select("line_id", "line")), columns)
    payments = distinct_lines(good(parsed).select("line_id", *columns))
    periods = materialize(dept_dated_history(spark, data_dir), "periods").withColumnRenamed("dept_no", "of")
    in_force = (F.col("pay_date") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("pay_date") < F.col("valid_to")))
    charged = payments.join(broadcast_if_small(periods), (F.col("dept_no") == F.col("of")) & in_force, "left")
    write_table(charged.select("line_id", *columns, "dept_name"), f"{output}/table", inputs=inputs)
    write_table(quarantine(parsed), f"{output}/quarantine", inputs=inputs)
    return spark.read.parquet(f"{output}/table")


# --- reference SQL (DuckDB over the line tables), compared with the queries in tests ---


def _date(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({x} AS DATE) END)"


_PERIODS = f"""pc AS (SELECT line_id, {_fields()} AS f FROM dept_dated_lines),
uc AS (SELECT line_id, {_strict_int('f[1]')} AS dept_no, f[2] AS dept_name, {_date('f[4]')} AS day FROM pc WHERE len(f) = 4),
lc AS (SELECT dept_no, day, arg_max(dept_name, line_id) AS dept_name FROM uc WHERE dept_no IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2),
sc AS (SELECT * FROM lc QUALIFY lag(dept_name) OVER (PARTITION BY dept_no ORDER BY day) IS DISTINCT FROM dept_name),
ec AS (SELECT dept_no, dept_name, day AS valid_from, lead(day) OVER (PARTITION BY dept_no ORDER BY day) AS valid_to FROM sc),
periods AS (SELECT * FROM ec WHERE dept_name <> '')"""

DEPT_DATED_HISTORY_SQL = f"WITH {_PERIODS} SELECT * FROM periods"

PAY_DEPT_AS_OF_SQL = f"""WITH {_PERIODS},
pp AS (SELECT line_id, {_fields()} AS f FROM (SELECT DISTINCT line_id, line FROM pay_lines)),
pay AS (SELECT line_id, f[1] AS emp_no, {_strict_int('f[2]')} AS dept_no, {_date('f[3]')} AS pay_date,
               CASE WHEN regexp_full_match(f[4], '-?[0-9]{{1,10}}\\.[0-9]{{2}}') THEN f[4]::DECIMAL(12, 2) END AS amount
        FROM pp WHERE len(f) = 4)
SELECT line_id, emp_no, pay.dept_no, pay_date, amount, dept_name
FROM pay LEFT JOIN periods p ON p.dept_no = pay.dept_no AND pay_date >= valid_from AND (valid_to IS NULL OR pay_date < valid_to)
WHERE pay.dept_no IS NOT NULL AND pay_date IS NOT NULL AND amount IS NOT NULL"""
