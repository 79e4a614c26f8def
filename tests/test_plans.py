"""Plan-level properties of every query: no Python evaluation, no cross joins."""

import pytest
from test_reference_queries import CASES

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("query", [q for q, _ in CASES], ids=[q.__name__ for q, _ in CASES])
def test_plan_stays_in_the_jvm_without_cross_joins(spark, data_dir, query):
    df = query(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [word for word in FORBIDDEN if word in plan]


def test_flagship_scan_reads_only_needed_columns(spark, data_dir):
    from meteoscope.plans import current
    df = current.climate_analysis(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    history_scans = [line for line in plan.splitlines()
                     if "archive_rows" in line and "ReadSchema" in line]
    assert history_scans and all("date_import" not in s.split("ReadSchema")[1]
                                 for s in history_scans)


def test_city_dimension_join_is_broadcast_once_sizes_are_known(spark, data_dir):
    from meteoscope.plans import star
    df = star.build_star_schema(spark, f"{data_dir}/sf0.001")
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in final and "BroadcastHashJoin" in final
    assert "SortMergeJoin" not in final
