"""Series and reports by segment equal the same ones run on that segment alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanlens import jobs
from loanlens.operators import timeseries as T
from loanlens.plans import reports
from loanlens.sources.tables import Tables


@pytest.fixture(scope="module")
def loans(spark, small_dir):
    rows = jobs.loan_fact(Tables(spark, small_dir)).withColumn("channel", F.when(F.col("channel") != "Retail", F.col("channel")))
    return rows.cache()


def same(keyed, alone, keys, value) -> None:
    """``keyed`` restricted to one value equals ``alone``; figures may differ in their last digits."""
    mine = keyed.where(F.col(keys[0]).eqNullSafe(F.lit(value))).drop(*keys)
    assert mine.columns == alone.columns
    order = [name for name, kind in alone.dtypes if kind != "double"]
    left, right = (df.orderBy(*order).toPandas() for df in (mine, alone))
    assert len(left) == len(right) > 0
    for name in left.columns:
        if name in order:
            assert left[name].tolist() == right[name].tolist()
        else:
            assert left[name].tolist() == pytest.approx(right[name].tolist(), nan_ok=True, abs=1e-9)


@pytest.mark.parametrize("value", ["Wholesale", None])
def test_daily_series(spark, small_dir, loans, value):
    alone, rates = loans.where(F.col("channel").eqNullSafe(F.lit(value))), Tables(spark, small_dir).rate_quotes
    same(T.congestion_series(loans, spark, keys=["channel"]), T.congestion_series(alone, spark), ["channel"], value)
    same(T.demand_vs_expected(loans, rates, spark, keys=["channel"]), T.demand_vs_expected(alone, rates, spark), ["channel"], value)


@pytest.mark.parametrize("report", [
    reports.trailing_doc_aging, reports.branch_exception_rate, reports.funding_mix, reports.title_turnaround,
    reports.suspense_ranking, reports.delivery_timeliness])
def test_reports(loans, report):
    same(report(loans, keys=["region"]), report(loans.where("region = 'Southwest'")), ["region"], "Southwest")


def test_queue_by_branch(spark, loans):
    queue = T.daily_queue_depth(loans, spark)
    same(reports.queue_summary(queue, keys=["branch_id"]), reports.queue_summary(queue.where("branch_id = 'BR01'")), ["branch_id"], "BR01")


def test_congestion_of_every_segment(spark, small_dir, loans):
    found = jobs.congestion_by_segment(spark, small_dir)
    whole = {r["day"]: r for r in jobs.capacity_utilization(spark, small_dir).collect()}
    rows = found.where("segment = 'portfolio' and stage = 'Appraisal'").collect()
    assert len(rows) == len(whole) == 731
    assert all(r["congestion"] == pytest.approx(whole[r["day"]]["appraisal_multiplier"]) for r in rows)
    assert found.select("segment", "segment_value").distinct().count() * 731 * 3 == found.count()


def test_post_closing_sheets_of_one_slice(spark, small_dir, loans):
    found = jobs.post_closing_dashboard(spark, small_dir)
    state = loans.groupBy("property_state").count().orderBy(F.desc("count")).first()[0]
    mine = {(r["sheet"], r["item"], r["measure"]): r["value"] for r in found.where(
        (F.col("property_state") == state) & (F.col("period_focus") == "Post-Shock")).collect()}
    fact = jobs.loan_fact(Tables(spark, small_dir)).where((F.col("property_state") == state) & (F.col("shock_period") == "Post-Shock"))
    mix = {r["funding_type"]: r["volume"] for r in reports.funding_mix(fact).collect()}
    assert {item: value for (sheet, item, measure), value in mine.items() if (sheet, measure) == ("funding_mix", "volume")} == pytest.approx(mix)
    assert {sheet for sheet, *_ in mine} == {report.__name__ for report, *_ in jobs.dashboards.POST_CLOSING_SHEETS}
    assert found.count() == found.select("period_focus", "property_state", "sheet", "item", "measure").distinct().count()
