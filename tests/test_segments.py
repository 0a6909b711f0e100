"""Figures by segment equal the same figures computed on that segment alone."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanlens import jobs
from loanlens.functions.stats import exact_quantiles, fine_quantiles
from loanlens.operators import timeseries as T
from loanlens.plans import dashboards
from loanlens.sources.tables import Tables


def values(row, *columns):
    return pytest.approx([row[c] for c in columns], nan_ok=True)


def test_branch_medians_equal_stage_medians(spark, small_dir):
    found = jobs.stage_medians_by_segment(spark, small_dir).where("segment = 'branch_id'").toPandas()
    want = jobs.stage_medians(spark, small_dir).toPandas()
    both = found.merge(want, left_on=["segment_value", "stage"], right_on=["branch_id", "stage"], how="outer")
    assert len(both) == len(found) == len(want)
    assert (both["median_days_x"] - both["median_days_y"]).abs().max() < 1e-9
    assert (both["overall_median_days_x"] - both["overall_median_days_y"]).abs().max() < 1e-9


def test_drilldown_equals_headline_figures(spark, small_dir):
    loans = jobs.located_loans(Tables(spark, small_dir))
    found = {(r["period_focus"], r["segment"], r["segment_value"]): r
             for r in jobs.dashboard_drilldown(spark, small_dir).collect()}
    cases = {("All", "portfolio", "all"): loans, ("All", "branch_id", "BR01"): loans.where("branch_id = 'BR01'"),
             ("Pre-Shock", "portfolio", "all"): loans.where("shock_period = 'Pre-Shock'")}
    for key, rows in cases.items():
        want = [f(rows).first()[0] for f in (dashboards.kpi_median_cycle, dashboards.kpi_median_appraisal_wait,
                                             dashboards.kpi_fallout_dollars, dashboards.kpi_rural_delay_share)]
        assert want == values(found[key], "median_cycle_days", "median_appraisal_wait", "fallout_dollars",
                              "rural_delay_share")
        assert found[key]["loans"] == rows.count()


def test_state_sheets_equal_the_sheets_of_one_state(spark, small_dir):
    t = Tables(spark, small_dir)
    loans = jobs.located_loans(t)
    state = loans.groupBy("property_state").count().orderBy(F.desc("count")).first()[0]
    sheets = jobs.dashboard_state_sheets(spark, small_dir).toPandas()
    mine = sheets[sheets.property_state == state]
    alone = loans.where(F.col("property_state") == state)
    stages = {(r["shock_period"], r["stage"]): r["avg_days"] for r in dashboards.stage_decomposition(alone).collect()
              if r["avg_days"] is not None}
    found = mine[mine.sheet == "stage_decomposition"]
    assert {(r.shock_period, r.item): r.value for r in found.itertuples()} == pytest.approx(stages)
    rework = {f"{r['condition_category']} | {r['responsible_party']}": r["loans_affected"]
              for r in dashboards.rework_by_party(jobs.conditions(t), alone).collect()}
    found = mine[(mine.sheet == "rework_by_party") & (mine.measure == "loans_affected")]
    assert {r.item: r.value for r in found.itertuples()} == rework


def test_vendor_scorecard_against_plain_grouping(spark, small_dir):
    t = Tables(spark, small_dir)
    orders = jobs.loan_times(t).select(
        "amc_vendor_id", "shock_period", "geo_id", "days_appraisal_wait",
        F.date_format("appraisal_ordered", "yyyy-MM").alias("month")).dropna(
        subset=["amc_vendor_id", "days_appraisal_wait"]).toPandas()
    orders["gap"] = orders.days_appraisal_wait - orders.groupby(["geo_id", "month"]).days_appraisal_wait.transform("mean")
    want = orders.groupby(["amc_vendor_id", "shock_period"]).agg(n=("gap", "size"), gap=("gap", "mean"))
    found = jobs.vendor_scorecard(spark, small_dir).toPandas().set_index(["vendor_id", "shock_period"])
    assert len(found) == len(want)
    both = found.join(want.rename_axis(["vendor_id", "shock_period"]))
    assert (both.orders == both.n).all() and (both.adjusted_gap - both.gap).abs().max() <= 5.1e-5


def test_branch_backlog_equals_that_of_its_own_loans(spark, small_dir):
    t = Tables(spark, small_dir)
    found = jobs.branch_workload_build(spark, small_dir).where("branch_id = 'BR01'").toPandas()
    alone = t.mortgage_loans.where("branch_id = 'BR01'")
    days = T.backlog_ewma(T.daily_arrivals(alone, spark)).toPandas().set_index("day").backlog
    for row in found.itertuples():
        end = (pd.Timestamp(row.month_start) + pd.offsets.MonthEnd(0)).date()
        assert row.backlog == pytest.approx(days[end]) if end in days.index else pd.isna(row.backlog)
    assert found.applications.sum() == alone.count()


def test_fine_quantiles_are_exact(spark):
    rows = spark.range(5000).select(F.pmod("id", F.lit(3)).alias("k"), (F.rand(7) * F.lit(3) - 1).alias("v")).unionByName(
        spark.createDataFrame([(9, 1.5), (8, None), (7, 2.0), (7, 2.0)], "k long, v double"))
    wanted = {"low": 0.0, "mid": 0.5, "high": 0.9}
    found = {r["k"]: r for r in fine_quantiles(rows, "v", ["k"], wanted).collect()}
    want = {r["k"]: r for r in exact_quantiles(rows, "v", ["k"], wanted).collect() if r["n_values"]}
    assert found.keys() == want.keys()
    for k, row in want.items():
        assert [row[c] for c in wanted] == values(found[k], *wanted)
