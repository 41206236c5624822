"""Page-hit queries: page views, visitors, sessions, referrer flow and the page jobs.

Pages are compared exactly as written (case, spaces, query text), so ``/index.html`` and
``/Index.html`` are different pages and the empty path is a page of its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineflow.functions import fold_case, utc_date, utc_hour
from lineflow.operators.records import HIT_COLUMNS, good, quarantine
from lineflow.operators.windows import chunked_sessions
from lineflow.plans.inputs import good_hits, hits_parsed, stage_parsed, timed_hits
from lineflow.session import intermediates_removed, materialize, new_run_dir
from lineflow.sinks import check_new_folder, check_output_path, check_replaceable, upsert_partitions, write_delimited, write_table
from lineflow.sources.tables import distinct_lines, line_table, table_path
from lineflow.plans.sqlparts import hits_cte as _hits_cte
from lineflow.plans.sqlparts import unicode_lower as _unicode_lower


def page_views_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, views`` over distinct lines with at least 2 fields."""
    rows = good_hits(spark, data_dir, ["page"])
    return rows.groupBy("page").agg(F.count(F.lit(1)).alias("views"))


def hit_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit lines with fewer than 2 fields: ``line_id, line, reason``."""
    return quarantine(hits_parsed(spark, data_dir))


@intermediates_removed()
def page_views_by_page_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write ``page TAB views`` lines ordered by page; fail if ``output`` exists."""
    output = output or new_run_dir(spark, "page_views_by_page")
    check_new_folder(spark, output)
    inputs = [table_path(data_dir, "hit_log")]
    check_output_path(output, inputs)
    parsed = stage_parsed(hits_parsed(spark, data_dir), ["page"])
    pages = distinct_lines(good(parsed).select("line_id", "page"))
    write_table(pages.groupBy("page").agg(F.count(F.lit(1)).alias("views")), f"{output}/table", inputs=inputs)
    result = spark.read.parquet(f"{output}/table")
    write_delimited(result, f"{output}/lines", ["page", "views"], order_by=["page"], inputs=inputs)
    write_table(quarantine(parsed), f"{output}/quarantine", inputs=inputs)
    return result


def page_view_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """``views``: distinct line_ids, every line counted whatever its content (0 if empty)."""
    ids = line_table(spark, data_dir, "hit_log").select("line_id")
    return distinct_lines(ids).agg(F.count(F.lit(1)).alias("views"))


@intermediates_removed()
def page_view_total_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the total as one bare number; fail if ``output`` exists."""
    output = output or new_run_dir(spark, "page_view_total")
    check_new_folder(spark, output)
    inputs = [table_path(data_dir, "hit_log")]
    write_table(page_view_total(spark, data_dir).coalesce(1), f"{output}/table", inputs=inputs)
    result = spark.read.parquet(f"{output}/table")
    write_delimited(result.coalesce(1), f"{output}/lines", ["views"], inputs=inputs)
    return result


def hit_log_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, visitor, page`` for every distinct line with at least 2 fields."""
    return good_hits(spark, data_dir, ["visitor", "page"])


@intermediates_removed()
def hit_log_trim_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write ``visitor TAB page`` lines (no grouping or sorting); replace ``output``;
    refuse an output inside the input."""
    output = output or new_run_dir(spark, "hit_log_trim")
    check_replaceable(spark, output, ["table", "lines", "quarantine"])
    inputs = [table_path(data_dir, "hit_log")]
    check_output_path(output, inputs)
    parsed = stage_parsed(hits_parsed(spark, data_dir), ["visitor", "page"])
    write_table(distinct_lines(good(parsed).select("line_id", "visitor", "page")), f"{output}/table",
                mode="overwrite", inputs=inputs)
    result = spark.read.parquet(f"{output}/table")
    write_delimited(result, f"{output}/lines", ["visitor", "page"], mode="overwrite", inputs=inputs)
    write_table(quarantine(parsed), f"{output}/quarantine", mode="overwrite", inputs=inputs)
    return result


def hit_log_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed hits, one row per distinct line with at least 2 fields."""
    return distinct_lines(good(hits_parsed(spark, data_dir)).select(*HIT_COLUMNS))


@intermediates_removed()
def hit_log_parse_validate(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the typed hits table and the quarantine of lines without a page field."""
    output = output or new_run_dir(spark, "hit_log_typed")
    inputs = [table_path(data_dir, "hit_log")]
    check_output_path(output, inputs)
    parsed = stage_parsed(hits_parsed(spark, data_dir), HIT_COLUMNS)
    write_table(distinct_lines(good(parsed).select(*HIT_COLUMNS)), f"{output}/table", inputs=inputs)
    write_table(quarantine(parsed), f"{output}/quarantine", inputs=inputs)
    return spark.read.parquet(f"{output}/table")


@intermediates_removed()
def hits_by_day_tables(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed hits partitioned by UTC event day (NULL day for hits without a time).

    Rows merge into the days that are there by line_id: a late hit joins its older day, and
    running again changes nothing.
    """
    output = output or new_run_dir(spark, "hits_by_day")
    inputs = [table_path(data_dir, "hit_log")]
    check_output_path(output, inputs)
    rows = good_hits(spark, data_dir, ["visitor", "page", "event_ts"]).withColumn("day", utc_date("event_ts"))
    upsert_partitions(rows, f"{output}/table", ["line_id", "day"], "day")
    return spark.read.schema(rows.schema).parquet(f"{output}/table").select("line_id", "day", "visitor", "page", "event_ts")


def top_pages(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most viewed pages (ties by page), with their share of all good lines."""
    per = materialize(page_views_by_page(spark, data_dir))
    top = per.orderBy(F.col("views").desc(), F.col("page")).limit(k)
    # The number of good lines is a scalar subquery: computed once, used as a value.
    total = per.agg(F.sum("views")).scalar()
    w = Window.orderBy(F.col("views").desc(), F.col("page"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "page",
        "views",
        (F.col("views") / total).cast("double").alias("share"),
    )


def page_views_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page and UTC event hour: views and distinct visitors, late hits included."""
    rows = timed_hits(spark, data_dir, ["visitor", "page", "event_ts"])
    rows = rows.withColumn("hour", utc_hour("event_ts"))
    return rows.groupBy("page", "hour").agg(
        F.count(F.lit(1)).alias("views"), F.countDistinct("visitor").alias("visitors")
    )


def unique_visitors_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: exact distinct visitors, views and views per visitor."""
    rows = good_hits(spark, data_dir, ["visitor", "page"])
    out = rows.groupBy("page").agg(
        F.countDistinct("visitor").alias("visitors"), F.count(F.lit(1)).alias("views")
    )
    return out.select("page", "visitors", "views",
                      (F.col("views") / F.col("visitors")).cast("double").alias("views_per_visitor"))


def daily_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event day: distinct visitors, hits, distinct pages."""
    rows = timed_hits(spark, data_dir, ["visitor", "page", "event_ts"])
    rows = rows.withColumn("day", utc_date("event_ts"))
    return rows.groupBy("day").agg(
        F.countDistinct("visitor").alias("visitors"),
        F.count(F.lit(1)).alias("hits"),
        F.countDistinct("page").alias("pages"),
    )


def visitor_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions per visitor split by more than ``gap_seconds`` of inactivity."""
    rows = materialize(timed_hits(spark, data_dir, ["visitor", "page", "event_secs"]))
    numbered = chunked_sessions(rows, "visitor", "event_secs", "line_id", gap_seconds)
    out = numbered.groupBy("visitor", "session_no").agg(
        F.min("event_secs").alias("start_s"),
        F.max("event_secs").alias("end_s"),
        F.count(F.lit(1)).alias("hits"),
        F.countDistinct("page").alias("pages"),
    )
    return out.select(
        "visitor",
        "session_no",
        F.timestamp_seconds("start_s").alias("start_ts"),
        F.timestamp_seconds("end_s").alias("end_ts"),
        "hits",
        "pages",
    )


def page_entry_exit(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Per page: sessions that see it, start there, end there, or see nothing else.

    A session's first and last hit are the least and greatest of its pages' first and last hits,
    so sessions are summed up page by page and never sorted as a whole.
    """
    rows = materialize(timed_hits(spark, data_dir, ["visitor", "page", "event_secs"]))
    numbered = chunked_sessions(rows, "visitor", "event_secs", "line_id", gap_seconds)
    at = F.struct("event_secs", "line_id")
    seen = numbered.groupBy("visitor", "session_no", "page").agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("hits")
    )
    seen = materialize(seen, "session-pages")
    sessions = seen.groupBy("visitor", "session_no").agg(
        F.min_by("page", "first").alias("entry"), F.max_by("page", "last").alias("exit"), F.sum("hits").alias("hits")
    )
    ends = sessions.select(
        F.inline(
            F.array(
                F.struct(F.col("entry").alias("page"), F.lit(1).alias("entry"), F.lit(0).alias("exit"), (F.col("hits") == 1).cast("int").alias("bounce")),
                F.struct(F.col("exit").alias("page"), F.lit(0).alias("entry"), F.lit(1).alias("exit"), F.lit(0).alias("bounce")),
            )
        )
    )
    per_page = ends.groupBy("page").agg(
        F.sum("entry").alias("entries"), F.sum("exit").alias("exits"), F.sum("bounce").alias("bounces")
    )
    none = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return (
        seen.groupBy("page").agg(F.count(F.lit(1)).alias("sessions"))
        .join(per_page, "page", "left")
        .select("page", "sessions", none("entries"), none("exits"), none("bounces"), F.try_divide("bounces", "entries").alias("bounce_rate"))
    )


def visit_funnel(
    spark: SparkSession, data_dir: str, sections: Sequence[str] = ("search", "product", "cart"), gap_seconds: int = 1800
) -> DataFrame:
    """Per day and step: sessions that get through ``sections`` in order up to there.

    A page's section is the first part of its path. Other hits may lie between two steps. Each
    step looks, in the sessions that got to the one before, for the earliest later hit in its
    section, so a session's hits are never sorted or gathered as a whole.
    """
    rows = materialize(timed_hits(spark, data_dir, ["visitor", "page", "event_secs"]))
    section = F.when(F.col("page").startswith("/"), F.regexp_extract("page", "^/([^/?]*)", 1))
    hits = chunked_sessions(rows, "visitor", "event_secs", "line_id", gap_seconds)
    hits = materialize(
        hits.select("visitor", "session_no", F.struct("event_secs", "line_id").alias("at"), section.alias("section")), "session-hits"
    )
    session = ["visitor", "session_no", "day"]
    visits = hits.groupBy("visitor", "session_no").agg(
        utc_date(F.timestamp_seconds(F.min("at.event_secs"))).alias("day"),
        F.min(F.when(F.col("section") == sections[0], F.col("at"))).alias("reached"),
    )
    visits = materialize(visits, "visits")
    steps = [visits.where(F.col("reached").isNotNull())]
    for name in sections[1:]:
        later = hits.where(F.col("section") == name).join(steps[-1], ["visitor", "session_no"]).where("at > reached")
        steps.append(materialize(later.groupBy(session).agg(F.min("at").alias("reached")), "funnel-step"))
    through = reduce(DataFrame.unionByName, [rows.select("day", "visitor", F.lit(i).alias("step")) for i, rows in enumerate(steps, 1)])
    counts = through.groupBy("day", "step").agg(F.count(F.lit(1)).alias("sessions"), F.countDistinct("visitor").alias("visitors"))
    labels = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(name).alias("section")) for i, name in enumerate(sections, 1)])
    days = visits.groupBy("day").agg(F.count(F.lit(1)).alias("all")).select("day", "all", F.inline(labels))
    none = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return days.join(counts, ["day", "step"], "left").select(
        "day", "step", "section", none("sessions"), none("visitors"), (none("sessions") / F.col("all")).alias("share")
    )


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of first visits and number of days later: visitors who are back, and their share.

    The windows hold one row per active day of one visitor, then one row per day of a cohort.
    """
    days = timed_hits(spark, data_dir, ["visitor", "event_ts"]).select("visitor", utc_date("event_ts").alias("day")).distinct()
    first_day = F.min("day").over(Window.partitionBy("visitor"))
    since = days.select(first_day.alias("first_day"), "day").select("first_day", F.date_diff("day", "first_day").alias("days_later"))
    back = since.groupBy("first_day", "days_later").agg(F.count(F.lit(1)).alias("visitors"))
    cohort = F.max("visitors").over(Window.partitionBy("first_day"))  # all of them are there on the first day
    return back.withColumn("cohort", cohort).withColumn("share", F.col("visitors") / F.col("cohort"))


def referrer_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (referrer page, page): hits and distinct visitors, from lines with 4+ fields."""
    p = hits_parsed(spark, data_dir).where(F.col("n") >= 4)
    rows = distinct_lines(p.select("line_id", "visitor", F.col("referrer").alias("from_page"),
                                   F.col("page").alias("to_page")))
    return rows.groupBy("from_page", "to_page").agg(
        F.count(F.lit(1)).alias("hits"), F.countDistinct("visitor").alias("visitors")
    )


def page_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages whose trimmed, lower-cased form is shared by another distinct page text."""
    per = materialize(page_views_by_page(spark, data_dir)).withColumn(
        "norm", fold_case(F.trim("page"))
    )
    groups = per.groupBy("norm").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("views").alias("group_views")
    ).where(F.col("variants") >= 2)
    return per.join(groups, "norm").select("norm", "page", "views", "group_views")


# --- reference SQL (DuckDB over the line tables), compared with the queries in tests ---

PAGE_VIEWS_BY_PAGE_SQL = f"""WITH {_hits_cte()}
SELECT page, count(*) AS views FROM h WHERE n >= 2 GROUP BY page"""

PAGE_VIEW_TOTAL_SQL = """SELECT count(DISTINCT line_id) AS views FROM hit_log"""

HIT_LOG_TRIM_SQL = f"""WITH {_hits_cte()}
SELECT line_id, visitor, page FROM h WHERE n >= 2"""

HIT_LOG_TYPED_SQL = f"""WITH {_hits_cte()}
SELECT line_id, visitor, page, make_timestamp(secs * 1000000) AS event_ts, referrer, agent, ingest_ts
FROM h WHERE n >= 2"""

HITS_BY_DAY_SQL = f"""WITH {_hits_cte()}
SELECT line_id, make_timestamp(secs * 1000000)::DATE AS day, visitor, page, make_timestamp(secs * 1000000) AS event_ts
FROM h WHERE n >= 2"""

TOP_PAGES_SQL = f"""WITH {_hits_cte()},
c AS (SELECT page, count(*) AS views FROM h WHERE n >= 2 GROUP BY page)
SELECT * FROM (SELECT row_number() OVER (ORDER BY views DESC, page)::INTEGER AS rank, page, views,
                      (views / sum(views) OVER ())::DOUBLE AS share FROM c)
WHERE rank <= 100"""

PAGE_VIEWS_HOURLY_SQL = f"""WITH {_hits_cte()}
SELECT page, date_trunc('hour', make_timestamp(secs * 1000000)) AS hour, count(*) AS views,
       count(DISTINCT visitor) AS visitors
FROM h WHERE n >= 3 AND secs IS NOT NULL GROUP BY 1, 2"""

UNIQUE_VISITORS_PER_PAGE_SQL = f"""WITH {_hits_cte()}
SELECT page, count(DISTINCT visitor) AS visitors, count(*) AS views,
       (count(*) / count(DISTINCT visitor))::DOUBLE AS views_per_visitor
FROM h WHERE n >= 2 GROUP BY page"""

DAILY_ACTIVE_VISITORS_SQL = f"""WITH {_hits_cte()}
SELECT make_timestamp(secs * 1000000)::DATE AS day, count(DISTINCT visitor) AS visitors, count(*) AS hits,
       count(DISTINCT page) AS pages
FROM h WHERE n >= 3 AND secs IS NOT NULL GROUP BY 1"""

VISITOR_SESSIONS_SQL = f"""WITH {_hits_cte()},
o AS (SELECT visitor, page, secs, line_id,
             CASE WHEN lag(secs) OVER w IS NULL OR secs - lag(secs) OVER w > 1800 THEN 1 ELSE 0 END AS start
      FROM h WHERE n >= 3 AND secs IS NOT NULL WINDOW w AS (PARTITION BY visitor ORDER BY secs, line_id)),
s AS (SELECT *, sum(start) OVER (PARTITION BY visitor ORDER BY secs, line_id ROWS UNBOUNDED PRECEDING) AS session_no FROM o)
SELECT visitor, session_no::INTEGER AS session_no, make_timestamp(min(secs) * 1000000) AS start_ts,
       make_timestamp(max(secs) * 1000000) AS end_ts, count(*) AS hits, count(DISTINCT page) AS pages
FROM s GROUP BY visitor, session_no"""

REFERRER_TRANSITIONS_SQL = f"""WITH {_hits_cte()}
SELECT referrer AS from_page, page AS to_page, count(*) AS hits, count(DISTINCT visitor) AS visitors
FROM h WHERE n >= 4 GROUP BY 1, 2"""

PAGE_CASE_VARIANTS_SQL = f"""WITH {_hits_cte()},
c AS (SELECT page, count(*) AS views FROM h WHERE n >= 2 GROUP BY page),
k AS (SELECT {_unicode_lower("regexp_replace(page, '^ +| +$', '', 'g')")} AS norm, page, views FROM c),
grp AS (SELECT norm, count(*) AS variants, sum(views) AS group_views FROM k GROUP BY norm)
SELECT k.norm, page, views, group_views::BIGINT AS group_views FROM k JOIN grp USING (norm) WHERE variants >= 2"""

PAGE_ENTRY_EXIT_SQL = f"""WITH {_hits_cte()},
o AS (SELECT visitor, page, secs, line_id,
             CASE WHEN lag(secs) OVER w IS NULL OR secs - lag(secs) OVER w > 1800 THEN 1 ELSE 0 END AS start
      FROM h WHERE n >= 3 AND secs IS NOT NULL WINDOW w AS (PARTITION BY visitor ORDER BY secs, line_id)),
s AS (SELECT *, sum(start) OVER (PARTITION BY visitor ORDER BY secs, line_id ROWS UNBOUNDED PRECEDING) AS session_no FROM o),
e AS (SELECT *, row_number() OVER (PARTITION BY visitor, session_no ORDER BY secs, line_id) AS up,
             row_number() OVER (PARTITION BY visitor, session_no ORDER BY secs DESC, line_id DESC) AS down FROM s)
SELECT page, count(DISTINCT (visitor, session_no)) AS sessions, count(*) FILTER (WHERE up = 1) AS entries,
       count(*) FILTER (WHERE down = 1) AS exits, count(*) FILTER (WHERE up = 1 AND down = 1) AS bounces,
       CASE WHEN count(*) FILTER (WHERE up = 1) > 0
            THEN count(*) FILTER (WHERE up = 1 AND down = 1) / count(*) FILTER (WHERE up = 1) END::DOUBLE AS bounce_rate
FROM e GROUP BY page"""

VISITOR_RETENTION_SQL = f"""WITH {_hits_cte()},
d AS (SELECT DISTINCT visitor, make_timestamp(secs * 1000000)::DATE AS day FROM h WHERE n >= 3 AND secs IS NOT NULL),
f AS (SELECT visitor, min(day) AS first_day FROM d GROUP BY visitor),
c AS (SELECT first_day, count(*) AS cohort FROM f GROUP BY first_day)
SELECT first_day, (day - first_day)::INTEGER AS days_later, count(*) AS visitors, any_value(cohort) AS cohort,
       (count(*) / any_value(cohort))::DOUBLE AS share
FROM d JOIN f USING (visitor) JOIN c USING (first_day) GROUP BY 1, 2"""

VISIT_FUNNEL_SQL = f"""WITH {_hits_cte()},
o AS (SELECT visitor, page, secs, row_number() OVER w AS i,
             CASE WHEN lag(secs) OVER w IS NULL OR secs - lag(secs) OVER w > 1800 THEN 1 ELSE 0 END AS start
      FROM h WHERE n >= 3 AND secs IS NOT NULL WINDOW w AS (PARTITION BY visitor ORDER BY secs, line_id)),
s AS (SELECT *, sum(start) OVER (PARTITION BY visitor ORDER BY i) AS session_no, split_part(split_part(page, '?', 1), '/', 2) AS section,
             starts_with(page, '/') AS has_section FROM o),
v AS (SELECT visitor, session_no, make_timestamp(min(secs) * 1000000)::DATE AS day,
             min(i) FILTER (has_section AND section = 'search') AS a FROM s GROUP BY visitor, session_no),
b AS (SELECT visitor, session_no, min(i) AS b FROM s JOIN v USING (visitor, session_no)
      WHERE has_section AND section = 'product' AND i > a GROUP BY visitor, session_no),
c AS (SELECT visitor, session_no, min(i) AS c FROM s JOIN b USING (visitor, session_no)
      WHERE has_section AND section = 'cart' AND i > b GROUP BY visitor, session_no),
r AS (SELECT day, visitor, unnest([1, 2, 3]) AS step, unnest(['search', 'product', 'cart']) AS section,
             unnest([a IS NOT NULL, b IS NOT NULL, c IS NOT NULL]) AS there
      FROM v LEFT JOIN b USING (visitor, session_no) LEFT JOIN c USING (visitor, session_no))
SELECT day, step, section, count(*) FILTER (there) AS sessions, count(DISTINCT visitor) FILTER (there) AS visitors,
       (count(*) FILTER (there) / count(*))::DOUBLE AS share FROM r GROUP BY day, step, section"""
