"""Physical plans: no Python in the core jobs, a broadcast lookup, a pruned scan."""

import re

import pytest

from lineflow.plans import access, hits, staff


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [access.traffic_by_phone, hits.page_views_by_page, staff.emp_dept_inner,
     access.phone_running_traffic, hits.visitor_sessions, access.phone_rank_in_bucket],
)
def test_core_queries_run_without_python(spark, data_root, query):
    plan = _plan(query(spark, f"{data_root}/sf0.001"))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_lookup_join_broadcasts_the_small_side(spark, data_root):
    plan = _plan(staff.emp_dept_lookup(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan


def test_lookup_join_can_stay_shuffled(spark, data_root):
    plan = _plan(staff.emp_dept_lookup(spark, f"{data_root}/sf0.001", broadcast=False))
    assert "BroadcastHashJoin" not in plan and "ShuffledHashJoin" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = hits.page_view_total(spark, f"{data_root}/sf0.001")
    scans = [s for s in df._jdf.queryExecution().executedPlan().toString().split("\n") if "FileScan" in s]
    assert scans and all("ReadSchema: struct<line_id:bigint>" in s for s in scans)


@pytest.mark.parametrize(
    "query,schema",
    [
        (access.traffic_by_phone, "struct<line_id:bigint,line:string>"),
        (hits.page_views_by_page, "struct<line_id:bigint,line:string>"),
        (access.status_code_counts, "struct<line_id:bigint,line:string>"),
    ],
)
def test_parsing_queries_read_only_id_and_text(spark, data_root, query, schema):
    plan = _plan(query(spark, f"{data_root}/sf0.001"))
    scans = [s for s in plan.split("\n") if "FileScan" in s]
    assert scans and all(f"ReadSchema: {schema}" in s for s in scans)


def test_traffic_cube_builds_subsets_without_moving_phones_again(spark, data_root):
    plan = _plan(access.traffic_cube(spark, f"{data_root}/sf0.001"))
    after_subsets = plan[: [m.start() for m in re.finditer("Expand|Generate inline", plan)][-1]]
    assert len(re.findall(r"\bExchange\b", after_subsets)) == 1


def test_traffic_cube_holds_no_phones_for_its_subsets(spark, data_root):
    plan = access.traffic_cube(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"Aggregate\(keys=\[(.*?)\]", plan)
    assert any("subset" in k for k in keys) and not any("subset" in k and "phone" in k for k in keys)


def test_phone_profiles_move_most_lines_once_after_parsing(spark, data_root):
    plan = _plan(access.phone_profiles(spark, f"{data_root}/sf0.001"))
    assert len(re.findall(r"\bExchange\b", plan.split("FileScan")[0])) == 1
