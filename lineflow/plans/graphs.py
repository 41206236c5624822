"""Graph queries: hotspot components of phones, visitor communities, page importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.operators.graph import connected_components, pagerank
from lineflow.operators.records import access_mac, good, parse_access
from lineflow.plans.hits import referrer_transitions
from lineflow.plans.inputs import hits_parsed
from lineflow.plans.sqlparts import hits_cte as _hits_cte
from lineflow.plans.sqlparts import typed_access_cte as _typed_access_cte
from lineflow.session import checkpoint_root
from lineflow.sources.tables import line_table

# Pages left out of the visitor graph: the home page and the empty path are viewed by
# nearly every visitor and would join everyone into one community.
COMMON_PAGES = ("/index.html", "")


def _bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Components of a two-sided graph; left nodes sort before right ones, so each
    component is named by its smallest left node."""
    tagged = edges.select(
        F.concat(F.lit("0"), F.col(left)).alias("src"), F.concat(F.lit("1"), F.col(right)).alias("dst")
    ).distinct()
    comp = connected_components(tagged)
    return comp.select(
        F.substring("node", 1, 1).alias("side"),
        F.expr("substring(node, 2)").alias("name"),
        F.expr("substring(component, 2)").alias("component"),
    )


def phone_hotspot_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phones linked through shared device MACs: component (smallest phone), phones, macs."""
    checkpoint_root(spark)
    lines = good(parse_access(line_table(spark, data_dir, "access_log")))  # copies make no new link
    rows = lines.select("phone", access_mac("access_point").alias("mac"))
    comp = _bipartite_components(rows, "phone", "mac")
    sizes = comp.groupBy("component").agg(
        F.count(F.when(F.col("side") == "0", 1)).alias("phones"),
        F.count(F.when(F.col("side") == "1", 1)).alias("macs"),
    )
    return comp.where(F.col("side") == "0").join(sizes, "component").select(
        F.col("name").alias("phone"), "component", "phones", "macs"
    )


def visitor_page_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors linked through viewed pages (home page and empty path left out)."""
    checkpoint_root(spark)
    rows = good(hits_parsed(spark, data_dir)).select("visitor", "page").where(
        ~F.col("page").isin(*COMMON_PAGES)
    )
    comp = _bipartite_components(rows, "visitor", "page")
    visitors = comp.where(F.col("side") == "0")
    sizes = visitors.groupBy("component").agg(F.count(F.lit(1)).alias("visitors"))
    return visitors.join(sizes, "component").select(F.col("name").alias("visitor"), "component", "visitors")


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank (damping 0.85) over the referrer-to-page graph weighted by hits."""
    checkpoint_root(spark)
    edges = referrer_transitions(spark, data_dir).select(
        F.col("from_page").alias("src"), F.col("to_page").alias("dst"), F.col("hits").alias("w")
    )
    return pagerank(edges).select(F.col("node").alias("page"), "rank")


# --- reference SQL (DuckDB over the line tables), compared with the queries in tests ---
# Components as the smallest node reachable, by a recursive reachability closure; fine at
# test scale, where components hold a few thousand nodes.

PHONE_HOTSPOT_COMPONENTS_SQL = f"""WITH RECURSIVE {_typed_access_cte()},
e0 AS (SELECT DISTINCT '0' || phone AS a, '1' || upper(split_part(access_point, ':', 1)) AS b FROM a),
e AS (SELECT a AS s, b AS d FROM e0 UNION SELECT b, a FROM e0),
nodes AS (SELECT DISTINCT s AS n FROM e),
reach(n, r) AS (SELECT n, n FROM nodes UNION SELECT reach.n, e.d FROM reach JOIN e ON reach.r = e.s),
comp AS (SELECT n, min(r) AS c FROM reach GROUP BY n)
SELECT substr(p.n, 2) AS phone, substr(p.c, 2) AS component,
       count(*) FILTER (WHERE left(m.n, 1) = '0') AS phones, count(*) FILTER (WHERE left(m.n, 1) = '1') AS macs
FROM comp p JOIN comp m ON p.c = m.c WHERE left(p.n, 1) = '0' GROUP BY p.n, p.c"""

VISITOR_PAGE_COMPONENTS_SQL = f"""WITH RECURSIVE {_hits_cte()},
e0 AS (SELECT DISTINCT '0' || visitor AS a, '1' || page AS b FROM h WHERE n >= 2 AND page NOT IN ('/index.html', '')),
e AS (SELECT a AS s, b AS d FROM e0 UNION SELECT b, a FROM e0),
nodes AS (SELECT DISTINCT s AS n FROM e),
reach(n, r) AS (SELECT n, n FROM nodes UNION SELECT reach.n, e.d FROM reach JOIN e ON reach.r = e.s),
comp AS (SELECT n, min(r) AS c FROM reach GROUP BY n)
SELECT substr(p.n, 2) AS visitor, substr(p.c, 2) AS component, count(*) AS visitors
FROM comp p JOIN comp m ON p.c = m.c AND left(m.n, 1) = '0' WHERE left(p.n, 1) = '0' GROUP BY p.n, p.c"""
