"""Investor, forecast and model reports, cleaned loans, the calendar rule and the condition worklist."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import day, ts
from loanlens import jobs
from loanlens.functions.calendar import US_HOLIDAYS, us_holidays
from loanlens.plans.servicing_reports import delinquency_forecast, tape_restatement_impact
from loanlens.sources.extract import parse_date
from loanlens.streaming.conditions import ingest_conditions, logged_conditions, open_worklist


def test_holidays_by_rule():
    assert us_holidays(2024, 2026) == US_HOLIDAYS
    assert "2027-12-31" in us_holidays(2027, 2027) and len(us_holidays(2028, 2028)) == 10


def test_pools_add_up_to_the_book(spark, small_dir):
    money = ["upb_beginning", "scheduled_principal", "unscheduled_principal", "upb_ending"]
    total = lambda df: {r[0]: list(r[1:]) for r in df.groupBy("as_of_month").agg(*[F.sum(c) for c in money]).collect()}
    found, want = total(jobs.pool_remittance_build(spark, small_dir)), total(jobs.amortization(spark, small_dir))
    assert found.keys() == want.keys()
    for month in want:
        assert found[month] == pytest.approx(want[month], abs=0.05)


def test_forecast_moves_loans_by_observed_shares(spark):
    """Nine of ten current loans stay current each month and one pays off."""
    months = [("2024-01-01", 1, "Current", 0, 1.0)] * 10 + [("2024-02-01", 0, "Current", int(i == 0), float(i > 0))
                                                           for i in range(10)]
    book = spark.createDataFrame(months, "as_of_month string, is_new_addition int, delinquency_status string, "
                                         "paid_off_this_month int, upb_ending double").withColumn("bom_status", F.lit("Current"))
    found = {(r[0], r[1]): r[2] for r in delinquency_forecast(spark, book, 2).collect()}
    assert found == pytest.approx({(0, "Current"): 9, (1, "Current"): 8.1, (1, "Paid Off"): 0.9,
                                   (2, "Current"): 7.29, (2, "Paid Off"): 1.71})


def test_fitted_payoffs_sum_to_the_observed(spark, small_dir):
    row = jobs.prepay_model_fit(spark, small_dir).agg(
        F.sum(F.col("observed_rate") * F.col("loan_months")), F.sum(F.col("fitted_rate") * F.col("loan_months"))).first()
    assert row[0] > 0 and row[1] == pytest.approx(row[0], rel=1e-6)


def test_restated_and_late_tapes(spark):
    month = day("2024-01-01")
    rows = [("a", month, "Current", 0, None, ts("2024-02-05")), ("a", month, "30 DPD", 0, None, ts("2024-05-01")),
            ("b", month, None, 0, None, ts("2024-02-05")), ("b", month, None, 0, None, ts("2024-02-05")),
            ("c", month, "60 DPD", 0, None, ts("2024-06-01"))]
    events = spark.createDataFrame(rows, "loan_id string, as_of_month date, delinquency_status string, "
                                         "paid_off_this_month int, pool_id string, reported_at timestamp_ntz")
    assert tuple(tape_restatement_impact(events).first()) == (month, 3, 2, 2, 0, 1, 1)


def test_cleaned_loans_keep_every_loan(spark, small_dir):
    loans = jobs.loan_clean_build(spark, small_dir)
    assert loans.count() == spark.read.parquet(f"{small_dir}/mortgage_loans.parquet").count()
    assert loans.where("days_processing < 0 or days_total_cycle < 0 or dti between 0.001 and 0.999").isEmpty()


def test_dates_in_every_notation(spark):
    texts = ["2024-03-01", "1709251200000000000", "1.7092512E18", None, "soon", "2024-13-01", "NaN", "1e300"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_date("t")).collect()
    assert [r[0] for r in found] == [dt.date(2024, 3, 1)] * 3 + [None] * 5


def test_worklist_goes_on_after_a_stop(spark, tmp_path):
    schema = ("condition_id string, loan_id string, round_number int, condition_type string, issued_at timestamp_ntz, "
              "cleared_at timestamp_ntz")
    loans = spark.createDataFrame([("L1", "B1", "In Process"), ("L2", "B1", "Funded")],
                                  "loan_id string, branch_id string, status string")
    first = [("c1", "L1", 1, "Income - Stub", ts("2024-01-02"), None), ("c2", "L1", 1, "Income - Stub", ts("2024-01-01"), None)]
    second = [first[0], ("c2", "L1", 1, "Income - Stub", ts("2024-01-01"), ts("2024-01-05")),
              ("c3", "L2", 1, "Income - Stub", ts("2024-01-01"), None), ("c4", "L9", 1, "Income - Stub", None, None)]
    source, store = str(tmp_path / "in"), str(tmp_path / "store")
    for rows in (first, second):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(source)
        ingest_conditions(spark, source, store)
    found = open_worklist(logged_conditions(spark, store), loans).collect()
    assert [tuple(r) for r in found] == [("B1", "Borrower", 1, 1, ts("2024-01-02"))]


def test_warehouse_answers_agree_with_the_jobs(spark, small_dir):
    found = {r["question"]: r["answer"] for r in jobs.warehouse_questions(spark, small_dir).collect()}
    assert len(found) == 10 and found["orphan_conditions"] == found["unfunded_serviced"] == 0
    assert found["loans"] == spark.read.parquet(f"{small_dir}/mortgage_loans.parquet").count()
    assert found["serviced_loans"] == jobs.latest_snapshot(spark, small_dir).count()
