"""Plan checks: every query stays in the JVM, joins on keys, and gives the same rows whatever the partitioning."""

from __future__ import annotations

import inspect

import pytest

from compare import compare
from loanlens import jobs

# Jobs that write tables when called; their plans are checked through the tables they build.
WRITERS = {"csv_export", "warehouse_publish", "warehouse_sql", "condition_fact_build", "daily_queue_build",
           "servicing_tape_ingest", "servicing_tape_merge", "servicing_late_arrivals_stream", "stuck_file_alerts_stream",
           "validation_report"}

QUERY_JOBS = sorted(name for name, fn in vars(jobs).items()
                    if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"])


def plan_text(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")


@pytest.mark.parametrize("name", [n for n in QUERY_JOBS if n not in WRITERS])
def test_plan_has_no_python_udf_or_cartesian_product(spark, small_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, small_dir))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan, f"{name} plans {operator}"


@pytest.mark.parametrize("name", ["bottleneck_shift", "servicing_months", "daily_queue_build", "reapplication_match",
                                  "roll_rate_matrix", "stage_medians"])
def test_result_does_not_depend_on_partitioning(spark, small_dir, name):
    results = []
    for partitions in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        results.append(getattr(jobs, name)(spark, small_dir).toPandas())
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    keys = [c for c in results[0].columns if results[0][c].dtype == object][:3]
    assert not compare(results[0], results[1], keys)
