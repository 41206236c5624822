"""DuckDB SQL fragments used by the reference SQL that tests compare the queries with.

Each plan module keeps its reference SQL as top-level constants next to the query code;
these fragments spell out the shared rules once: the split rule, strict integers, the
Unicode lower-case mapping and event times. Tables are addressed by their names.
"""

from __future__ import annotations


def fields(line: str = "line") -> str:
    """The split rule: trailing tabs dropped, blank line -> [''], tabs-only line -> []."""
    stripped = f"regexp_replace({line}, '\\t+$', '')"
    return (
        f"(CASE WHEN {line} = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] "
        f"ELSE string_split({stripped}, chr(9)) END)"
    )


def strict_long(x: str) -> str:


    """A text as BIGINT when it is an optionally signed run of ASCII digits that fits."""
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN try_cast({x} AS BIGINT) END)"


def strict_int(x: str) -> str:


    """A text as INTEGER when it is an optionally signed run of ASCII digits that fits."""
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN try_cast({x} AS INTEGER) END)"


def unicode_lower(x: str) -> str:
    """DuckDB's lower plus the two context rules it lacks: capital dotted I becomes i with a
    combining dot above, and a capital sigma that ends a word becomes a final sigma."""
    dotted = f"replace({x}, 'İ', 'i' || chr(775))"
    final_sigma = f"regexp_replace({dotted}, '(\\pL)Σ(\\PL|$)', '\\1ς\\2', 'g')"
    return f"lower({final_sigma})"


def utc(ts: str) -> str:
    """A TIMESTAMPTZ column as a naive UTC timestamp."""
    return f"timezone('UTC', {ts})"


def distinct_lines(table: str, cols: str = "line_id, line") -> str:


    """A subquery with one row per line_id of ``table``."""
    return f"(SELECT DISTINCT {cols} FROM {table})"


def good_traffic_cte() -> str:
    """CTE ``g(line_id, phone, up, down)``: distinct good lines of the traffic jobs."""
    return f"""
p AS (SELECT line_id, {fields()} AS f FROM {distinct_lines('access_log')}),
g0 AS (SELECT line_id, f[2] AS phone, {strict_long('f[len(f)-2]')} AS up,
              {strict_long('f[len(f)-1]')} AS down FROM p WHERE len(f) >= 3),
g AS (SELECT * FROM g0 WHERE up IS NOT NULL AND down IS NOT NULL)"""


def typed_access_cte() -> str:
    """CTE ``a``: typed good access-log rows (11 fields, integers in fields 6-9)."""
    return f"""
pa AS (SELECT line_id, {fields()} AS f, {utc('ingest_ts')} AS ingest_ts
       FROM {distinct_lines('access_log', 'line_id, line, ingest_ts')}),
a AS (SELECT line_id,
        CASE WHEN regexp_full_match(f[1], '[0-9]+ ') THEN make_timestamp(try_cast(rtrim(f[1]) AS BIGINT) * 1000) END AS event_ts,
        f[2] AS phone, f[3] AS access_point, f[4] AS ip, NULLIF(f[5], '') AS host, NULLIF(f[6], '') AS category,
        {strict_long('f[7]')} AS up_packets, {strict_long('f[8]')} AS down_packets,
        {strict_long('f[9]')} AS up, {strict_long('f[10]')} AS down,
        regexp_replace(f[11], '\\r$', '') AS status, ingest_ts
      FROM pa WHERE len(f) = 11 AND {strict_long('f[7]')} IS NOT NULL AND {strict_long('f[8]')} IS NOT NULL
        AND {strict_long('f[9]')} IS NOT NULL AND {strict_long('f[10]')} IS NOT NULL)"""


def hits_cte() -> str:
    """CTE ``h``: distinct hit lines with fields, visitor, page, event seconds and n."""
    return f"""
ph AS (SELECT line_id, {fields()} AS f, {utc('ingest_ts')} AS ingest_ts
       FROM {distinct_lines('hit_log', 'line_id, line, ingest_ts')}),
h AS (SELECT line_id, f, len(f) AS n, f[1] AS visitor, f[2] AS page,
             {strict_long('f[3]')} AS secs, f[4] AS referrer, NULLIF(f[5], '') AS agent, ingest_ts FROM ph)"""


def bucket(phone: str = "phone") -> str:


    """The phone prefix bucket: 0 for 13, 1 for 15, 2 otherwise."""
    return f"(CASE WHEN starts_with({phone}, '13') THEN 0 WHEN starts_with({phone}, '15') THEN 1 ELSE 2 END)"


def dept_usable_cte() -> str:
    """CTE ``du(dept_no, dept_name, description, line_id)``: usable department lines."""
    return f"""
pd AS (SELECT line_id, {fields()} AS f FROM dept_lines),
du AS (SELECT {strict_int('f[1]')} AS dept_no, f[2] AS dept_name, f[3] AS description, line_id
       FROM pd WHERE len(f) >= 2 AND {strict_int('f[1]')} IS NOT NULL),
cur AS (SELECT dept_no, arg_max(dept_name, line_id) AS dept_name FROM du GROUP BY dept_no)"""


def emp_keyed_cte() -> str:
    """CTE ``ek``: distinct 5-field employee lines with a strict integer key."""
    return f"""
pe AS (SELECT line_id, {fields()} AS f FROM {distinct_lines('emp_lines')}),
ek AS (SELECT line_id AS emp_line_id, f[1] AS emp_no, f[2] AS emp_name, f[3] AS salary,
              {strict_int('f[4]')} AS dept_no, f[5] AS extra
       FROM pe WHERE len(f) = 5 AND {strict_int('f[4]')} IS NOT NULL)"""
