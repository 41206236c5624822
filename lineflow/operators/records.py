"""Parsers from raw lines to typed records, with a quarantine reason per bad line.

Every parser returns the typed columns plus ``reason`` (NULL for a good line) and keeps
``line_id`` and ``line``, so one pass yields both the good table (``good``) and the
quarantine (``quarantine``). Parsing is a chain of column expressions: no Python runs per
row, and Catalyst drops any typed column a query does not use.

Field layouts (0-based positions, split rule of ``lineflow.functions.fields``):

- access log, 11 fields: ts_ms, phone, access_point, ip, host, category, up_packets,
  down_packets, up, down, status. Traffic jobs read up and down as the 3rd and 2nd fields
  from the end, so a dropped empty status shifts them as the source format does.
- hit log, 2-5 fields: visitor, page, epoch seconds, referrer, user agent.
- employees, 5 fields: emp_no, name, salary (``d.dd``), dept_no, extra.
- departments, 2+ fields: dept_no, dept_name, description.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineflow.functions import (
    epoch_millis_ts,
    epoch_seconds_ts,
    field,
    field_from_end,
    n_fields,
    split_fields,
    strict_int,
    strict_long,
    strip_one_cr,
    two_place_decimal,
)


def with_fields(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """Add ``f`` (the field array) and ``n`` (its length) to a line table.

    The array comes out of a one-element ``explode``: Catalyst would otherwise inline the
    split into every field reference of a pushed-down filter (for example ``reason IS
    NULL``) and split each line a dozen times. Filters on the parsed columns cannot move
    below the generator, so every line is split exactly once.
    """
    once = lines.select("*", F.explode(F.array(split_fields("line", sep))).alias("f"))
    return once.withColumn("n", n_fields("f"))


def good(parsed: DataFrame) -> DataFrame:
    """Rows without a quarantine reason."""
    return parsed.where(F.col("reason").isNull())


def quarantine(parsed: DataFrame) -> DataFrame:
    """Bad rows as ``line_id, line, reason``, one per line_id."""
    return (
        parsed.where(F.col("reason").isNotNull())
        .select("line_id", "line", "reason")
        .dropDuplicates(["line_id"])
    )


def _empty_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


# --- access log -----------------------------------------------------------------------


def parse_traffic(lines: DataFrame) -> DataFrame:
    """Per-phone traffic view of access-log lines: ``phone``, ``up``, ``down``.

    phone is field 1 verbatim; up and down are the 3rd and 2nd fields from the end as
    strict 64-bit integers. Reasons: ``field_count`` (fewer than 3 fields) and
    ``bad_integer``. Status, time and phone shape are not checked.
    """
    p = with_fields(lines)
    up = strict_long(field_from_end("f", 3))
    down = strict_long(field_from_end("f", 2))
    return p.select(
        "line_id",
        "line",
        *[c for c in ("file", "ingest_ts") if c in lines.columns],
        field("f", 1).alias("phone"),
        up.alias("up"),
        down.alias("down"),
        F.when(F.col("n") < 3, F.lit("field_count"))
        .when(up.isNull() | down.isNull(), F.lit("bad_integer"))
        .alias("reason"),
    )


ACCESS_COLUMNS = (
    "line_id",
    "event_ts",
    "phone",
    "access_point",
    "ip",
    "host",
    "category",
    "up_packets",
    "down_packets",
    "up",
    "down",
    "status",
    "ingest_ts",
)


def parse_access(lines: DataFrame) -> DataFrame:
    """Fully typed access-log records; good lines have exactly 11 fields and integer 6-9.

    ``event_ts`` is field 0 as epoch milliseconds when it is digits plus one space, else
    NULL; host and category are NULL when empty; status loses one trailing CR. Reasons:
    ``field_count`` (checked first) and ``bad_integer``.
    """
    p = with_fields(lines)
    ints = {name: strict_long(field("f", i)) for i, name in
            ((6, "up_packets"), (7, "down_packets"), (8, "up"), (9, "down"))}
    any_bad = F.lit(False)
    for c in ints.values():
        any_bad = any_bad | c.isNull()
    return p.select(
        "line_id",
        "line",
        epoch_millis_ts(field("f", 0)).alias("event_ts"),
        field("f", 1).alias("phone"),
        field("f", 2).alias("access_point"),
        field("f", 3).alias("ip"),
        _empty_to_null(field("f", 4)).alias("host"),
        _empty_to_null(field("f", 5)).alias("category"),
        *[c.alias(name) for name, c in ints.items()],
        strip_one_cr(field("f", 10)).alias("status"),
        "ingest_ts",
        F.when(F.col("n") != 11, F.lit("field_count"))
        .when(any_bad, F.lit("bad_integer"))
        .alias("reason"),
    )


def access_mac(access_point: Column | str) -> Column:
    """Device MAC: text before the first ':' (whole field if none), ASCII upper-cased."""
    ap = F.col(access_point) if isinstance(access_point, str) else access_point
    head = F.substring_index(ap, ":", 1)
    return F.translate(head, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def access_network(access_point: Column | str) -> Column:
    """Network name: text after the first ':' ('' if nothing follows; whole field if none)."""
    ap = F.col(access_point) if isinstance(access_point, str) else access_point
    pos = F.instr(ap, ":")
    return F.when(pos == 0, ap).otherwise(F.substring(ap, pos + 1, 1 << 30))


# --- hit log --------------------------------------------------------------------------

HIT_COLUMNS = ("line_id", "visitor", "page", "event_ts", "referrer", "agent", "ingest_ts")


def parse_hits(lines: DataFrame) -> DataFrame:
    """Typed page hits; good lines have at least 2 fields (reason ``field_count``).

    visitor and page are fields 0 and 1 verbatim (page may be empty); event_ts is field 2
    as strict epoch seconds or NULL; referrer is field 3 or NULL when absent; agent is
    field 4 or NULL when absent or empty. ``event_secs`` keeps the raw integer.
    """
    p = with_fields(lines)
    secs = strict_long(field("f", 2))
    return p.select(
        "line_id",
        "line",
        field("f", 0).alias("visitor"),
        field("f", 1).alias("page"),
        epoch_seconds_ts(field("f", 2)).alias("event_ts"),
        secs.alias("event_secs"),
        field("f", 3).alias("referrer"),
        _empty_to_null(field("f", 4)).alias("agent"),
        "n",
        *[c for c in ("file", "ingest_ts") if c in lines.columns],
        F.when(F.col("n") < 2, F.lit("field_count")).alias("reason"),
    )


# --- employees and departments ----------------------------------------------------------

EMP_COLUMNS = ("emp_line_id", "emp_no", "emp_name", "salary", "dept_no", "extra")


def parse_emp(lines: DataFrame) -> DataFrame:
    """Typed employees: exactly 5 fields, strict 32-bit dept_no, salary ``digits.dd``.

    Reasons, in checking order: ``field_count``, ``bad_dept_no``, ``bad_salary``. The
    salary is ``decimal(12,2)``; ``salary_text`` keeps it verbatim for text outputs.
    """
    p = with_fields(lines)
    dept_no = strict_int(field("f", 3))
    salary = two_place_decimal(field("f", 2))
    return p.select(
        "line_id",
        "line",
        F.col("line_id").alias("emp_line_id"),
        field("f", 0).alias("emp_no"),
        field("f", 1).alias("emp_name"),
        salary.alias("salary"),
        field("f", 2).alias("salary_text"),
        dept_no.alias("dept_no"),
        field("f", 4).alias("extra"),
        "n",
        F.when(F.col("n") != 5, F.lit("field_count"))
        .when(dept_no.isNull(), F.lit("bad_dept_no"))
        .when(salary.isNull(), F.lit("bad_salary"))
        .alias("reason"),
    )


def parse_emp_keyed(lines: DataFrame) -> DataFrame:
    """Employees as the join jobs read them: exactly 5 fields, strict 32-bit key.

    Lines with another field count are dropped silently (reason NULL, ``keep`` false);
    5-field lines with a bad key get reason ``bad_dept_no``. Salary stays text.
    """
    p = with_fields(lines)
    dept_no = strict_int(field("f", 3))
    return p.where(F.col("n") == 5).select(
        "line_id",
        "line",
        F.col("line_id").alias("emp_line_id"),
        field("f", 0).alias("emp_no"),
        field("f", 1).alias("emp_name"),
        field("f", 2).alias("salary"),
        dept_no.alias("dept_no"),
        F.when(dept_no.isNull(), F.lit("bad_dept_no")).alias("reason"),
    )


def parse_dept(lines: DataFrame) -> DataFrame:
    """Department side-file lines: usable with at least 2 fields and a strict int key.

    Reasons: ``field_count`` (fewer than 2 fields, blank lines included) and
    ``bad_dept_no`` (e.g. a header line). description is field 2 or NULL when absent.
    """
    p = with_fields(lines)
    dept_no = strict_int(field("f", 0))
    return p.select(
        "line_id",
        "line",
        dept_no.alias("dept_no"),
        field("f", 1).alias("dept_name"),
        field("f", 2).alias("description"),
        "n",
        F.when(F.col("n") < 2, F.lit("field_count"))
        .when(dept_no.isNull(), F.lit("bad_dept_no"))
        .alias("reason"),
    )


def tag_record_type(lines: DataFrame, source: Column | str | None = None) -> DataFrame:
    """Tag a mixed employee/department feed by field count: 5 is emp, 3 is dept.

    Returns ``source, line_id, record_type, key, data``: key is field 3 (emp) or field 0
    (dept) as a strict 32-bit int or NULL; data is the remaining fields joined by TAB.
    Lines with any other field count give no row, whatever file they came from.
    """
    p = with_fields(lines)
    src = F.col(source) if isinstance(source, str) else (source if source is not None else F.lit(None).cast("string"))
    is_emp = F.col("n") == 5
    data_emp = F.concat_ws("\t", field("f", 0), field("f", 1), field("f", 2), field("f", 4))
    data_dept = F.concat_ws("\t", field("f", 1), field("f", 2))
    return p.where(F.col("n").isin(3, 5)).select(
        src.alias("source"),
        "line_id",
        F.when(is_emp, F.lit("emp")).otherwise(F.lit("dept")).alias("record_type"),
        F.when(is_emp, strict_int(field("f", 3))).otherwise(strict_int(field("f", 0))).alias("key"),
        F.when(is_emp, data_emp).otherwise(data_dept).alias("data"),
    )


def filter_field_count(lines: DataFrame, n: int, sep: str = "\t") -> DataFrame:
    """Keep lines with exactly ``n`` fields under the split rule (adds ``f`` and ``n``)."""
    return with_fields(lines, sep).where(F.col("n") == n)


def select_fields(
    lines: DataFrame,
    fields: dict[str, int],
    keep: tuple[str, ...] = ("line_id",),
    sep: str = "\t",
) -> DataFrame:
    """Project named fields by position: ``{"visitor": 0, "page": 1, "up": -3}``.

    Negative positions count from the end (-1 is the last field). A line too short for
    any requested position gets reason ``field_count``; callers split good rows from the
    quarantine with ``good`` and ``quarantine``.
    """
    p = with_fields(lines, sep)
    need = max(max(i + 1 if i >= 0 else -i for i in fields.values()), 0) if fields else 0
    cols = [(field("f", i) if i >= 0 else field_from_end("f", -i)).alias(name) for name, i in fields.items()]
    return p.select(
        *keep,
        "line",
        *cols,
        F.when(F.col("n") < need, F.lit("field_count")).alias("reason"),
    )
