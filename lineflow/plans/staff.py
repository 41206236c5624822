"""Employee and department queries: the two join jobs, validation and audits.

The department side file is small (it grows with the number of departments, not with the
log volume). The lookup join measures it and broadcasts it only when it is under the
size limits, so the large employee side is never shuffled for the join; the reduce-side
join shuffles both sides on the key, and AQE splits a department holding many employees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineflow.functions import field, split_fields, strict_int
from lineflow.operators.aggregates import last_per_key
from lineflow.operators.joins import join_inner, join_lookup
from lineflow.operators.records import (
    EMP_COLUMNS,
    good,
    parse_dept,
    parse_emp,
    parse_emp_keyed,
    quarantine,
    tag_record_type,
)
from lineflow.operators.windows import rank_desc_within
from lineflow.plans.inputs import stage_parsed
from lineflow.session import intermediates_removed, materialize, new_run_dir
from lineflow.sinks import check_output_path, check_replaceable, write_delimited, write_table
from lineflow.sources.tables import distinct_lines, distinct_wide_lines, line_table, table_path
from lineflow.plans.sqlparts import fields as _fields
from lineflow.plans.sqlparts import strict_int as _strict_int
from lineflow.plans.sqlparts import dept_usable_cte as _dept_usable_cte
from lineflow.plans.sqlparts import emp_keyed_cte as _emp_keyed_cte


def _emp(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_table(spark, data_dir, "emp_lines")


def _dept(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_table(spark, data_dir, "dept_lines")


def tagged_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee and department lines as one feed tagged by field count."""
    emp = distinct_wide_lines(_emp(spark, data_dir).select("line_id", "line")).withColumn("src", F.lit("emp_lines"))
    # Department lines carry unique line_ids, so they need no deduplication.
    dept = _dept(spark, data_dir).select("line_id", "line").withColumn("src", F.lit("dept_lines"))
    return tag_record_type(emp.unionByName(dept), "src")


def emp_dept_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce-side join of the tagged feed: every (employee, department) pair with equal key."""
    feed = tagged_feed(spark, data_dir).where(F.col("key").isNotNull())
    emp = feed.where(F.col("record_type") == "emp").select(
        F.col("line_id").alias("emp_line_id"),
        F.split("data", "\t", -1).alias("d"),
        F.col("key").alias("dept_no"),
    ).select(
        "emp_line_id",
        F.get("d", 0).alias("emp_no"),
        F.get("d", 1).alias("emp_name"),
        F.get("d", 2).alias("salary"),
        "dept_no",
    )
    dept = feed.where(F.col("record_type") == "dept").select(
        F.col("line_id").alias("dept_line_id"),
        F.col("key").alias("dept_no"),
        F.get(F.split("data", "\t", -1), 0).alias("dept_name"),
    )
    return join_inner(emp, dept, "dept_no").select(
        "emp_line_id", "dept_line_id", "emp_no", "emp_name", "salary", "dept_no", "dept_name"
    )


def tagged_key_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feed lines (5 or 3 fields) whose key is not a strict integer."""
    emp = distinct_wide_lines(_emp(spark, data_dir).select("line_id", "line")).withColumn("src", F.lit("emp_lines"))
    dept = _dept(spark, data_dir).select("line_id", "line").withColumn("src", F.lit("dept_lines"))
    feed = emp.unionByName(dept)
    f = split_fields("line")
    n = F.size(f)
    key = F.when(n == 5, strict_int(field(f, 3))).when(n == 3, strict_int(field(f, 0)))
    return feed.where(n.isin(3, 5) & key.isNull()).select(
        "src", "line_id", "line", F.lit("bad_key").alias("reason")
    )


@intermediates_removed()
def emp_dept_reduce_join_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write ``emp_no TAB emp_name TAB salary TAB dept_name`` lines; replace ``output``."""
    output = output or new_run_dir(spark, "emp_dept_reduce_join")
    check_replaceable(spark, output, ["table", "lines", "quarantine"])
    inputs = [table_path(data_dir, "emp_lines"), table_path(data_dir, "dept_lines")]
    write_table(emp_dept_inner(spark, data_dir), f"{output}/table", mode="overwrite", inputs=inputs)
    result = spark.read.parquet(f"{output}/table")
    write_delimited(result, f"{output}/lines", ["emp_no", "emp_name", "salary", "dept_name"],
                    mode="overwrite", order_by=["dept_no", "emp_line_id"], inputs=inputs)
    write_table(tagged_key_quarantine(spark, data_dir), f"{output}/quarantine", mode="overwrite",
                inputs=inputs)
    return result


def dept_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current department per key: ``dept_no, dept_name`` (greatest line_id wins)."""
    usable = good(parse_dept(_dept(spark, data_dir)))
    return last_per_key(usable, "dept_no", "line_id", ["dept_name"])


@intermediates_removed()
def dept_current_snapshot(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write ``dept_no, dept_name, description, versions, line_id`` replacing the previous
    snapshot, and quarantine unusable lines."""
    output = output or new_run_dir(spark, "dept_snapshot")
    inputs = [table_path(data_dir, "dept_lines")]
    parsed = parse_dept(_dept(spark, data_dir))
    snap = last_per_key(good(parsed), "dept_no", "line_id",
                        ["dept_name", "description", "line_id"], versions="versions")
    snap = snap.select("dept_no", "dept_name", "description", "versions", "line_id")
    write_table(snap, f"{output}/table", mode="overwrite", inputs=inputs)
    write_table(quarantine(parsed), f"{output}/quarantine", mode="overwrite", inputs=inputs)
    return spark.read.parquet(f"{output}/table")


def emp_dept_lookup(spark: SparkSession, data_dir: str, broadcast: bool = True) -> DataFrame:
    """Map-side join: one row per 5-field employee line with a strict key, name or NULL."""
    emp = good(parse_emp_keyed(_emp(spark, data_dir)))
    emp = distinct_lines(emp.select("emp_line_id", "emp_no", "emp_name", "salary", "dept_no"), "emp_line_id")
    return join_lookup(emp, dept_lookup(spark, data_dir), "dept_no", broadcast=broadcast).select(
        "emp_line_id", "emp_no", "emp_name", "salary", "dept_no", "dept_name"
    )


def lookup_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee lines with a bad key and unusable department lines."""
    emp = quarantine(parse_emp_keyed(_emp(spark, data_dir))).withColumn("src", F.lit("emp_lines"))
    dept = quarantine(parse_dept(_dept(spark, data_dir))).withColumn("src", F.lit("dept_lines"))
    return emp.unionByName(dept)


@intermediates_removed()
def emp_dept_map_join_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write tab-separated enriched employees with ``null`` for a missing name; replace
    ``output``."""
    output = output or new_run_dir(spark, "emp_dept_map_join")
    check_replaceable(spark, output, ["table", "lines", "quarantine"])
    inputs = [table_path(data_dir, "emp_lines"), table_path(data_dir, "dept_lines")]
    write_table(emp_dept_lookup(spark, data_dir), f"{output}/table", mode="overwrite", inputs=inputs)
    result = spark.read.parquet(f"{output}/table")
    write_delimited(result, f"{output}/lines", ["emp_no", "emp_name", "salary", "dept_name"],
                    mode="overwrite", inputs=inputs)
    write_table(lookup_quarantine(spark, data_dir), f"{output}/quarantine", mode="overwrite",
                inputs=inputs)
    return result


def emp_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed employees (exact salary), one row per distinct good line."""
    return distinct_lines(good(parse_emp(_emp(spark, data_dir))).select(*EMP_COLUMNS), "emp_line_id")


@intermediates_removed()
def emp_records_validate(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the typed employee table and the quarantine of malformed lines."""
    output = output or new_run_dir(spark, "emp_records")
    inputs = [table_path(data_dir, "emp_lines")]
    check_output_path(output, inputs)
    parsed = stage_parsed(parse_emp(_emp(spark, data_dir)), list(EMP_COLUMNS))
    write_table(distinct_lines(good(parsed).select(*EMP_COLUMNS), "emp_line_id"), f"{output}/table", inputs=inputs)
    write_table(quarantine(parsed), f"{output}/quarantine", inputs=inputs)
    return spark.read.parquet(f"{output}/table")


def dept_headcount_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee dept_no: current name (or NULL), headcount and exact salary stats."""
    emp = emp_records(spark, data_dir)
    per = emp.groupBy("dept_no").agg(
        F.count(F.lit(1)).alias("employees"),
        F.sum("salary").cast("decimal(22,2)").alias("salary_total"),
        F.min("salary").alias("salary_min"),
        F.max("salary").alias("salary_max"),
    )
    avg = F.round(F.col("salary_total") / F.col("employees"), 2).cast("decimal(16,2)")
    return join_lookup(per, dept_lookup(spark, data_dir), "dept_no").select(
        "dept_no", "dept_name", "employees", "salary_total", avg.alias("salary_avg"),
        "salary_min", "salary_max",
    )


def _keyed_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    emp = good(parse_emp_keyed(_emp(spark, data_dir)))
    return distinct_lines(emp.select("emp_line_id", "emp_no", "emp_name", "dept_no"), "emp_line_id")


def unmatched_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee lines whose key has no current department (what the inner join drops)."""
    keys = dept_lookup(spark, data_dir).select("dept_no")
    return _keyed_employees(spark, data_dir).join(keys, "dept_no", "left_anti").select(
        "emp_line_id", "emp_no", "emp_name", "dept_no"
    )


def departments_without_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current departments that no 5-field employee line with a strict key refers to."""
    used = _keyed_employees(spark, data_dir).select("dept_no").distinct()
    return dept_lookup(spark, data_dir).join(used, "dept_no", "left_anti").select("dept_no", "dept_name")


def dept_key_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each department key defined more than once, in file order."""
    usable = good(parse_dept(_dept(spark, data_dir))).select("dept_no", "line_id", "dept_name")
    w = Window.partitionBy("dept_no")
    counted = usable.withColumn("_versions", F.count(F.lit(1)).over(w)).where(F.col("_versions") >= 2)
    ordered = w.orderBy("line_id")
    return counted.select(
        "dept_no",
        F.row_number().over(ordered).cast("int").alias("version"),
        "line_id",
        "dept_name",
        (F.col("line_id") == F.max("line_id").over(w)).alias("is_current"),
    )


def dept_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department key's names with the range of line_ids over which they were current."""
    usable = good(parse_dept(_dept(spark, data_dir))).select("dept_no", "dept_name", "line_id")
    in_order = Window.partitionBy("dept_no").orderBy("line_id")
    renamed = ~F.lag("dept_name").over(in_order).eqNullSafe(F.col("dept_name"))
    periods = usable.withColumn("_renamed", renamed | (F.row_number().over(in_order) == 1)).where("_renamed")
    return periods.select(
        "dept_no",
        "dept_name",
        F.col("line_id").alias("from_line_id"),
        F.lead("line_id").over(in_order).alias("until_line_id"),
    )


def duplicate_employee_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """emp_no values on 2+ line_ids, with how many distinct line texts they carry."""
    lines = distinct_wide_lines(_emp(spark, data_dir).select("line_id", "line"))
    f = split_fields("line")
    rows = lines.where(F.size(f) >= 1).select(field(f, 0).alias("emp_no"), "line")
    return rows.groupBy("emp_no").agg(
        F.count(F.lit(1)).alias("copies"), F.countDistinct("line").alias("distinct_lines")
    ).where(F.col("copies") >= 2)


def salary_quantiles_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower quartiles and median of salary per department.

    Salaries are ranked by value ranges, so no task holds all salaries of a department; a
    quantile is the smallest salary that enough employees earn at most.
    """
    emp = materialize(emp_records(spark, data_dir).select("dept_no", "salary"), "salaries")
    sizes = emp.groupBy("dept_no").agg(F.count(F.lit(1)).alias("employees"))
    ranked = rank_desc_within(emp, "dept_no", "salary").distinct().join(sizes, "dept_no")
    at_most = F.col("employees") - F.col("rank") + 1
    quantile = {f"p{int(q * 100)}": F.min(F.when(at_most >= q * F.col("employees"), F.col("salary"))) for q in (0.25, 0.5, 0.75)}
    return ranked.groupBy("dept_no").agg(
        F.first("employees").alias("employees"), *[q.cast("decimal(12,2)").alias(name) for name, q in quantile.items()]
    )


def emp_dept_outputs_agree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee line in either join: inner-join row count and lookup-join name."""
    inner = emp_dept_inner(spark, data_dir).groupBy("emp_line_id").agg(
        F.count(F.lit(1)).alias("inner_rows")
    )
    lookup = emp_dept_lookup(spark, data_dir).select(
        "emp_line_id", F.col("dept_name").alias("lookup_name"), F.lit(True).alias("in_lookup")
    )
    both = inner.join(lookup, "emp_line_id", "full")
    return both.select(
        "emp_line_id",
        F.coalesce("inner_rows", F.lit(0)).cast("bigint").alias("inner_rows"),
        "lookup_name",
        F.coalesce("in_lookup", F.lit(False)).alias("in_lookup"),
    )


def tag_record_type_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tagged employee/department feed with the source table name."""
    return tagged_feed(spark, data_dir)


# --- reference SQL (DuckDB over the line tables), compared with the queries in tests ---

_FEED = f"""fe AS (SELECT 'emp_lines' AS source, line_id, {_fields()} AS f FROM (SELECT DISTINCT line_id, line FROM emp_lines)
        UNION ALL SELECT 'dept_lines', line_id, {_fields()} FROM dept_lines),
tg AS (SELECT source, line_id, CASE WHEN len(f) = 5 THEN 'emp' ELSE 'dept' END AS record_type,
              CASE WHEN len(f) = 5 THEN {_strict_int('f[4]')} ELSE {_strict_int('f[1]')} END AS key,
              CASE WHEN len(f) = 5 THEN concat_ws(chr(9), f[1], f[2], f[3], f[5]) ELSE concat_ws(chr(9), f[2], f[3]) END AS data,
              f
       FROM fe WHERE len(f) IN (3, 5))"""

TAG_RECORD_TYPE_SQL = f"""WITH {_FEED}
SELECT source, line_id, record_type, key, data FROM tg"""

EMP_DEPT_INNER_SQL = f"""WITH {_FEED}
SELECT e.line_id AS emp_line_id, d.line_id AS dept_line_id, e.f[1] AS emp_no, e.f[2] AS emp_name, e.f[3] AS salary,
       e.key AS dept_no, d.f[2] AS dept_name
FROM tg e JOIN tg d ON e.key = d.key AND e.record_type = 'emp' AND d.record_type = 'dept'"""

EMP_DEPT_LOOKUP_SQL = f"""WITH {_dept_usable_cte()}, {_emp_keyed_cte()}
SELECT emp_line_id, emp_no, emp_name, salary, ek.dept_no, cur.dept_name FROM ek LEFT JOIN cur USING (dept_no)"""

DEPT_CURRENT_SNAPSHOT_SQL = f"""WITH {_dept_usable_cte()}
SELECT dept_no, arg_max(dept_name, line_id) AS dept_name, arg_max(description, line_id) AS description,
       count(*) AS versions, max(line_id) AS line_id FROM du GROUP BY dept_no"""

EMP_RECORDS_SQL = f"""WITH {_emp_keyed_cte()}
SELECT emp_line_id, emp_no, emp_name, salary::DECIMAL(12,2) AS salary, dept_no, extra FROM ek
WHERE regexp_full_match(salary, '[0-9]+\\.[0-9][0-9]')"""

DEPT_HEADCOUNT_SALARY_SQL = f"""WITH {_dept_usable_cte()}, {_emp_keyed_cte()},
er AS (SELECT dept_no, salary::DECIMAL(12,2) AS salary FROM ek WHERE regexp_full_match(salary, '[0-9]+\\.[0-9][0-9]')),
s AS (SELECT dept_no, count(*) AS employees, sum(salary)::DECIMAL(22,2) AS salary_total,
             min(salary) AS salary_min, max(salary) AS salary_max FROM er GROUP BY dept_no)
SELECT s.dept_no, cur.dept_name, employees, salary_total,
       round(salary_total / employees, 2)::DECIMAL(16,2) AS salary_avg, salary_min, salary_max
FROM s LEFT JOIN cur USING (dept_no)"""

UNMATCHED_EMPLOYEES_SQL = f"""WITH {_dept_usable_cte()}, {_emp_keyed_cte()}
SELECT emp_line_id, emp_no, emp_name, dept_no FROM ek WHERE dept_no NOT IN (SELECT dept_no FROM cur)"""

DEPARTMENTS_WITHOUT_EMPLOYEES_SQL = f"""WITH {_dept_usable_cte()}, {_emp_keyed_cte()}
SELECT dept_no, dept_name FROM cur WHERE dept_no NOT IN (SELECT dept_no FROM ek)"""

DEPT_KEY_VERSIONS_SQL = f"""WITH {_dept_usable_cte()},
v AS (SELECT *, count(*) OVER (PARTITION BY dept_no) AS c FROM du)
SELECT dept_no, row_number() OVER (PARTITION BY dept_no ORDER BY line_id)::INTEGER AS version, line_id, dept_name,
       line_id = max(line_id) OVER (PARTITION BY dept_no) AS is_current
FROM v WHERE c >= 2"""

DUPLICATE_EMPLOYEE_NUMBERS_SQL = f"""WITH p AS (SELECT line_id, line, {_fields()} AS f FROM (SELECT DISTINCT line_id, line FROM emp_lines))
SELECT f[1] AS emp_no, count(*) AS copies, count(DISTINCT line) AS distinct_lines
FROM p WHERE len(f) >= 1 GROUP BY 1 HAVING count(*) >= 2"""

SALARY_QUANTILES_BY_DEPT_SQL = f"""WITH {_emp_keyed_cte()},
er AS (SELECT dept_no, salary::DECIMAL(12,2) AS salary FROM ek WHERE regexp_full_match(salary, '[0-9]+\\.[0-9][0-9]')),
r AS (SELECT dept_no, salary, count(*) OVER (PARTITION BY dept_no) AS cnt,
             count(*) OVER (PARTITION BY dept_no ORDER BY salary RANGE UNBOUNDED PRECEDING) AS at_or_below FROM er)
SELECT dept_no, max(cnt) AS employees,
       min(salary) FILTER (WHERE at_or_below >= 0.25 * cnt) AS p25,
       min(salary) FILTER (WHERE at_or_below >= 0.5 * cnt) AS p50,
       min(salary) FILTER (WHERE at_or_below >= 0.75 * cnt) AS p75
FROM r GROUP BY dept_no"""

EMP_DEPT_OUTPUTS_AGREE_SQL = f"""WITH {_FEED}, {_dept_usable_cte()}, {_emp_keyed_cte()},
inner_rows AS (SELECT e.line_id AS emp_line_id, count(*) AS inner_rows
               FROM tg e JOIN tg d ON e.key = d.key AND e.record_type = 'emp' AND d.record_type = 'dept' GROUP BY 1),
lk AS (SELECT emp_line_id, cur.dept_name AS lookup_name FROM ek LEFT JOIN cur USING (dept_no))
SELECT coalesce(i.emp_line_id, lk.emp_line_id) AS emp_line_id, coalesce(i.inner_rows, 0)::BIGINT AS inner_rows,
       lk.lookup_name, lk.emp_line_id IS NOT NULL AS in_lookup
FROM inner_rows i FULL JOIN lk ON i.emp_line_id = lk.emp_line_id"""
