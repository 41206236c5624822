"""Sketch, graph and model queries checked against exact answers computed another way."""

import collections
import math
import tempfile

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from lineflow.operators import learn
from lineflow.operators.graph import connected_components, pagerank
from lineflow.plans import graphs, hits, models, sqlparts
from lineflow.session import checkpoint_root


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def duck(sf):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("access_log", "hit_log", "text_lines", "emp_lines", "dept_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    return con


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_components_match_union_find_on_random_graphs(spark):
    import random

    rng = random.Random(11)
    edges = [(f"n{rng.randint(0, 300):03d}", f"n{rng.randint(0, 300):03d}") for _ in range(350)]
    edges += [("hub", f"n{i:03d}") for i in range(0, 300, 7)]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_hotspot_components(spark, sf, duck):
    rows = duck.execute("WITH " + sqlparts.typed_access_cte() +
                        " SELECT DISTINCT phone, upper(split_part(access_point, ':', 1)) FROM a").fetchall()
    comp = _union_find([("0" + p, "1" + m) for p, m in rows])
    members = collections.defaultdict(list)
    for node, c in comp.items():
        members[c].append(node)
    want = {}
    for ns in members.values():
        ph = sorted(n[1:] for n in ns if n[0] == "0")
        for p in ph:
            want[p] = (ph[0], len(ph), len(ns) - len(ph))
    got = {r.phone: (r.component, r.phones, r.macs) for r in graphs.phone_hotspot_components(spark, sf).collect()}
    assert got == want


def test_pagerank_matches_linear_solve(spark):
    # A made-up graph with a self-loop, a dangling page and unequal weights.
    edges = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("a", "c", 1), ("c", "c", 1), ("b", "d", 5)]
    df = spark.createDataFrame(edges, "src string, dst string, w long")
    got = {r.node: r.rank for r in pagerank(df).collect()}
    nodes = sorted(got)
    ix = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[ix[t], ix[s]] += w
    out = m.sum(axis=0)
    mn = np.divide(m, out, out=np.zeros_like(m), where=out > 0)
    a = np.eye(n) - 0.85 * (mn + np.outer(np.ones(n), out == 0) / n)
    r = np.linalg.solve(a, np.full(n, 0.15 / n))
    assert all(math.isclose(got[p], r[ix[p]], rel_tol=1e-6) for p in nodes)


def test_usage_clusters_are_a_fixed_point(spark, sf, duck):
    rows = models.phone_usage_clusters(spark, sf).collect()
    per = duck.execute("WITH " + sqlparts.good_traffic_cte() +
                       " SELECT phone, sum(up), sum(down), count(*) FROM g GROUP BY phone").fetchall()
    x = {p: np.array([math.log1p(max(u, 0)), math.log1p(max(d, 0)), math.log1p(c)]) for p, u, d, c in per}
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r.cluster].append(r.phone)
    assert sorted(groups) == list(range(min(8, len({tuple(v) for v in x.values()}))))
    cent = {c: np.mean([x[p] for p in ps], axis=0) for c, ps in groups.items()}
    for r in rows:
        own = np.linalg.norm(x[r.phone] - cent[r.cluster])
        assert abs(r.distance - own) < 1e-9
        assert own <= min(np.linalg.norm(x[r.phone] - c) for c in cent.values()) + 1e-9


def test_clusters_settle_in_few_steps_over_all_rows(spark, monkeypatch):
    checkpoint_root(spark)
    points = spark.range(20_000).select(F.rand(1).alias("x"), F.rand(2).alias("y")).checkpoint()
    steps, assign = [], learn._assign

    def counted(*args):
        steps.append(args)
        assert len(steps) <= 6
        return assign(*args)

    monkeypatch.setattr(learn, "_assign", counted)
    rows, centres = learn.kmeans_fixed_point(points, ["x", "y"], 8)
    means = {r.cluster: (r.x, r.y) for r in rows.groupBy("cluster").agg(F.avg("x").alias("x"), F.avg("y").alias("y")).collect()}
    assert np.allclose([means[i] for i in range(8)], centres, atol=1e-9)


def test_category_model_beats_majority(spark, sf):
    report = models.category_model_report(spark, sf).first()
    assert report.accuracy >= 0.6 and report.accuracy >= report.majority_accuracy
    out = tempfile.mkdtemp(prefix="lineflow-test-") + "/category"
    preds = models.category_from_host(spark, sf, out)
    assert preds.count() == preds.select("line_id").distinct().count()
    written = spark.read.parquet(f"{out}/report").first()
    assert (written.accuracy, written.majority_accuracy) == (report.accuracy, report.majority_accuracy)
