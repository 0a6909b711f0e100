"""Servicing derivations on one hand-built loan, checked against worked examples and a month-by-month loop."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from compare import day, ts
from loanlens import jobs

# A made-up retained loan: 300,000 at 6%, LTV 85 (so escrowed), funded mid-January 2024.
LOAN = {"loan_id": "LN0000000001", "application_date": ts("2023-12-01 09:00:00"), "status": "Funded",
        "channel": "Retail", "branch_id": "BR01", "loan_officer_id": "E00001", "underwriter_id": "E00002",
        "geo_id": "G001", "loan_purpose": "Purchase", "loan_type": "Conventional", "loan_amount": 300000.0,
        "ltv": 85.0, "fico": 700, "note_rate": 6.0, "occupancy": "Primary Residence", "condition_rounds": 1,
        "docs_received": ts("2023-12-02 09:00:00"), "funded_date": ts("2024-01-15 12:00:00"),
        "servicing_status": "Retained"}

STATUSES = ["Current", "30 DPD", "60 DPD", "90+ DPD", "30 DPD", "Current", "Current"]
MONTHS = ["2024-01-01", "2024-02-01", "2024-03-01", "2024-04-01", "2024-05-01", "2024-06-01", "2024-07-01"]
# 30-year market rate per month, giving incentives 0.6, 0.5, 0.7, 0.1, 0, 0, 0.
MARKET = [5.4, 5.5, 5.3, 5.9, 6.0, 6.0, 6.0]


def _tapes():
    rows = []
    for i, (month, status) in enumerate(zip(MONTHS, STATUSES)):
        rows.append({"loan_id": LOAN["loan_id"], "as_of_month": day(month), "delinquency_status": status,
                     "paid_off_this_month": 1 if i == len(MONTHS) - 1 else 0, "pool_id": "PL-1",
                     "reported_at": ts(month + " 00:00:00").replace(day=15)})
    # A re-sent copy and an older restatement that the latest row overrides.
    rows.append(dict(rows[1]))
    rows.append({**rows[2], "delinquency_status": "Current", "reported_at": ts("2024-03-02 00:00:00")})
    # A month after the payoff that must not extend the loan's life.
    rows.append({**rows[0], "as_of_month": day("2024-08-01"), "paid_off_this_month": 0})
    return rows


def _quotes():
    return [{"week_start": day(m).replace(day=1 + k * 7), "market_rate_30yr": r, "market_rate_15yr": r - 0.5,
             "short_rate": 5.0} for m, r in zip(MONTHS, MARKET) for k in range(2)]


@pytest.fixture
def book_dir(build_tables):
    return build_tables(mortgage_loans=[LOAN], servicing_events=_tapes(), rate_quotes=_quotes())


def _rows(spark, name, folder):
    return [r.asDict() for r in getattr(jobs, name)(spark, folder).orderBy("as_of_month").collect()]


def test_months_run_from_funding_to_payoff(spark, book_dir):
    rows = _rows(spark, "servicing_months", book_dir)
    assert [str(r["as_of_month"]) for r in rows] == MONTHS
    assert [r["delinquency_status"] for r in rows] == STATUSES
    assert [r["bom_status"] for r in rows] == ["Current"] + STATUSES[:-1]
    assert [r["is_new_addition"] for r in rows] == [1, 0, 0, 0, 0, 0, 0]
    assert [r["paid_off_this_month"] for r in rows] == [0, 0, 0, 0, 0, 0, 1]
    assert [r["rate_incentive"] for r in rows] == pytest.approx([0.6, 0.5, 0.7, 0.1, 0.0, 0.0, 0.0])
    assert rows[3]["seasoning_months"] == pytest.approx(round(91 / 30.44, 1))


def test_amortization_example_and_loop(spark, book_dir):
    rows = _rows(spark, "amortization", book_dir)
    assert rows[0]["monthly_payment"] == pytest.approx(1798.65)
    assert rows[0]["scheduled_principal"] == pytest.approx(298.65)
    # Month-by-month loop: only paying months (BOM Current or 30 DPD) accrue and amortise.
    r = 6.0 / 1200
    payment = 300000 * r / (1 - (1 + r) ** -360)
    balance = 300000.0
    bom = ["Current"] + STATUSES[:-1]
    for i, row in enumerate(rows):
        paying = bom[i] in ("Current", "30 DPD")
        sched = min(max(payment - balance * r, 0), balance) if paying else 0.0
        unsched = balance - sched if i == len(rows) - 1 else 0.0
        assert row["upb_beginning"] == pytest.approx(round(balance, 2), abs=0.006)
        assert row["scheduled_principal"] == pytest.approx(round(sched, 2), abs=0.006)
        assert row["unscheduled_principal"] == pytest.approx(round(unsched, 2), abs=0.006)
        balance = balance - sched - unsched
        assert row["upb_ending"] == pytest.approx(round(balance, 2), abs=0.006)
    assert rows[-1]["upb_ending"] == 0


def test_burnout_example(spark, book_dir):
    rows = _rows(spark, "prepay_burnout", book_dir)
    assert [r["burnout"] for r in rows[:4]] == pytest.approx([1.0, 0.945, 0.945, 0.893025])


def test_streaks_and_escrow_advances(spark, book_dir):
    streaks = [r["months_delinquent"] for r in _rows(spark, "delinquency_streaks", book_dir)]
    assert streaks == [0, 1, 2, 3, 4, 0, 0]
    r = 6.0 / 1200
    share = 0.31 * 300000 * r / (1 - (1 + r) ** -360)
    advances = [r["escrow_advance_balance"] for r in _rows(spark, "escrow_advances", book_dir)]
    assert advances == pytest.approx([0, 0, round(share, 2), round(2 * share, 2), 0, 0, 0])


def test_prepay_speed_example(spark):
    from pyspark.sql import functions as F
    from loanlens.operators.servicing import cpr_expr
    df = spark.createDataFrame([(0.95, 9.0, 1.0, "Primary Residence"), (0.95, 9.0, 1.0, "Investment")],
                               "i double, s double, b double, o string")
    got = [r[0] for r in df.select(cpr_expr(F.col("i"), F.col("s"), F.col("b"), F.col("o"))).collect()]
    assert got == pytest.approx([0.2375, 0.19475])


def test_roll_forward_ties_out(spark, book_dir):
    rows = [r.asDict() for r in jobs.msr_panel_build(spark, book_dir).orderBy("as_of_month").collect()]
    for row in rows:
        parts = row["rf_runoff"] + row["rf_prepay"] + row["rf_credit_and_rate"] + row["rf_residual"]
        assert parts == pytest.approx(row["msr_value_eom"] - row["msr_value_bom"], abs=0.03)
    assert rows[-1]["msr_value_eom"] == 0


def test_expected_migration_conserves_loans(spark, small_dir):
    df = jobs.expected_migration(spark, small_dir).toPandas()
    per_from = df.groupby(["as_of_month", "from_status"]).agg({"expected_loans": "sum", "loans_from": "max"})
    for (_, _), row in per_from.iterrows():
        assert math.isclose(row["expected_loans"], row["loans_from"], rel_tol=1e-9)


def test_a_task_holds_the_months_of_few_loans(spark, small_dir, monkeypatch):
    rows = lambda: sorted(map(tuple, jobs.latest_snapshot(spark, small_dir).collect()))
    usual, loans = rows(), spark.read.parquet(f"{small_dir}/mortgage_loans.parquet").count()
    monkeypatch.setattr("loanlens.operators.servicing.LOANS_A_TASK", 20)
    panel = jobs.msr_panel_build(spark, small_dir)
    assert panel.select(F.spark_partition_id()).distinct().count() > loans / 20 / 2
    assert rows() == usual
