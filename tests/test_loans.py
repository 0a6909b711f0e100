"""Per-loan rules on hand-built rows: calendar roll, program limits, reapplication links, repairs and quantiles."""

from __future__ import annotations

import math

import pytest

from compare import day, ts
from loanlens import jobs


def _loan(loan_id, **extra):
    # A made-up application with only the never-null columns filled in.
    base = {"loan_id": loan_id, "application_date": ts("2024-03-04 10:00:00"), "status": "Funded",
            "channel": "Retail", "branch_id": "BR01", "loan_officer_id": "E00001", "underwriter_id": "E00002",
            "geo_id": "G001", "loan_purpose": "Purchase", "loan_type": "Conventional", "loan_amount": 250000.0,
            "ltv": 80.0, "note_rate": 6.5, "condition_rounds": 0, "docs_received": ts("2024-03-05 10:00:00")}
    base.update(extra)
    return base


def test_business_day_roll_example(spark, build_tables):
    folder = build_tables(mortgage_loans=[
        _loan("LN1", funded_date=ts("2024-08-31 10:00:00")),   # Saturday before Labor Day
        _loan("LN2", funded_date=ts("2024-12-25 23:30:00")),   # a holiday late in the evening
        _loan("LN3", funded_date=ts("2024-09-03 08:00:00")),   # already a business day
        _loan("LN4", funded_date=None)])
    got = {r["loan_id"]: r["rolled_funded_date"] for r in jobs.business_day_roll(spark, folder).collect()}
    assert got == {"LN1": ts("2024-09-03 10:00:00"), "LN2": ts("2024-12-26 23:30:00"),
                   "LN3": ts("2024-09-03 08:00:00"), "LN4": None}


def test_eligibility_limits_edges(spark, build_tables):
    folder = build_tables(mortgage_loans=[
        _loan("LN1", loan_type="USDA", loan_purpose="Cash-Out Refi", occupancy="Primary Residence", ltv=70.0),
        _loan("LN2", loan_type="FHA", occupancy=" investment ", ltv=90.0, fico=575),
        _loan("LN3", loan_type="Jumbo", loan_amount=806500.0, ltv=85.0, fico=None),
        _loan("LN4", loan_type="Conventional", occupancy=None, ltv=97.0)])
    got = {r["loan_id"]: r for r in jobs.eligibility_limits(spark, folder).collect()}
    assert got["LN1"]["max_ltv"] is None and got["LN1"]["rules_broken"] == ["purpose"]
    assert got["LN2"]["max_ltv"] == 85.0 and got["LN2"]["rules_broken"] == ["ltv", "fico", "occupancy"]
    assert got["LN3"]["rules_broken"] == ["amount"]
    assert got["LN4"]["max_ltv"] == 97.0 and got["LN4"]["rules_broken"] == [] and got["LN4"]["ltv_headroom"] == 0


def test_reapplication_nearest_original_and_null_tolerance(spark, build_tables):
    denied = dict(status="Fallout", fallout_reason="Denied - DTI", fico=680, dti=0.44)  # a fractional DTI
    folder = build_tables(mortgage_loans=[
        _loan("LN1", application_date=ts("2024-01-02 09:00:00"), **denied),
        _loan("LN2", application_date=ts("2024-01-12 09:00:00"), **denied),
        _loan("LN3", application_date=ts("2024-02-21 17:00:00"), fico=690, dti=42.0),   # 50 and 40 days later
        _loan("LN4", application_date=ts("2024-02-01 09:00:00"), fico=None, dti=None),   # nulls do not veto; LN2 is nearer
        _loan("LN5", application_date=ts("2024-02-21 09:00:00"), fico=710, dti=42.0),   # FICO up 30: no match
        _loan("LN6", application_date=ts("2024-01-22 09:00:00"), fico=690, dti=42.0,
              loan_amount=250001.0)])                                                     # other amount
    got = {r["loan_id"]: (r["original_loan_id"], r["days_between"])
           for r in jobs.reapplication_match(spark, folder).collect()}
    assert got == {"LN3": ("LN2", 40), "LN4": ("LN2", 20)}


def test_approximate_quantiles_within_one_percent_of_rank(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = jobs.cycle_time_quantiles_approx(spark, data_dir).toPandas()
    values = jobs.stage_durations(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/mortgage_loans.parquet").select("loan_id", "status", "branch_id"), "loan_id"
    ).filter("status = 'Funded' AND days_total_cycle IS NOT NULL").select("branch_id", "days_total_cycle").toPandas()
    for _, row in got.iterrows():
        xs = sorted(values.loc[values.branch_id == row["branch_id"], "days_total_cycle"])
        n = len(xs)
        assert row["loans"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            target = math.ceil(q * n)
            lo, hi = max(1, math.floor(target - 0.01 * n)), min(n, math.ceil(target + 0.01 * n))
            assert xs[lo - 1] <= row[col] <= xs[hi - 1]


def test_backlog_example(spark):
    from loanlens.operators.timeseries import backlog_ewma
    series = spark.createDataFrame([(day("2024-01-01"), 1.0), (day("2024-01-02"), 5.0), (day("2024-01-03"), 2.0)],
                                   "day date, mean_14d double")
    got = [r["backlog"] for r in backlog_ewma(series).orderBy("day").collect()]
    assert got == pytest.approx([1.0, 3.013330, 2.671041], abs=1e-6)


def test_calendar_enrich_flags(spark, build_tables):
    folder = build_tables(mortgage_loans=[
        _loan("LN1", application_date=ts("2024-07-04 09:00:00")),   # Independence Day, a Thursday
        _loan("LN2", application_date=ts("2024-08-31 10:00:00")),   # a Saturday, month end
        _loan("LN3", application_date=ts("2024-03-12 10:00:00"))])  # an ordinary Tuesday
    got = {r["loan_id"]: r for r in jobs.calendar_enrich(spark, folder).collect()}
    assert (got["LN1"]["is_holiday"], got["LN1"]["is_weekend"], got["LN1"]["is_business_day"]) == (1, 0, 0)
    assert (got["LN2"]["is_weekend"], got["LN2"]["is_month_end"], got["LN2"]["is_month_end_rush"]) == (1, 1, 1)
    assert (got["LN3"]["is_business_day"], got["LN3"]["quarter"], got["LN3"]["week_start"]) == (1, "Q1", day("2024-03-11"))
