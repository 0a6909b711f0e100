"""The cash-flow value of serviced loans against a month-by-month loop."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from loanlens import jobs

COST_FACTOR = {"Current": 1, "30 DPD": 3.4, "60 DPD": 5.1, "90+ DPD": 8.6, "Foreclosure": 11.5, "REO": 13, "Liquidated": 0,
               "Paid Off": 0}


def test_values_equal_a_monthly_loop(spark, small_dir):
    months = jobs.servicing_months(spark, small_dir).toPandas()
    last = months.as_of_month.max()
    status = dict(months[months.as_of_month == last][["loan_id", "delinquency_status"]].itertuples(index=False))
    moves = Counter()
    for row in months[months.is_new_addition == 0].itertuples():
        moves[row.bom_status, "Paid Off" if row.paid_off_this_month else row.delinquency_status] += 1
    total = Counter()
    for (before, _), n in moves.items():
        total[before] += n
    balances = {row["loan_id"]: row["upb_ending"] for row in jobs.latest_snapshot(spark, small_dir).collect()}
    loans = {row["loan_id"]: row for row in spark.read.parquet(f"{small_dir}/mortgage_loans.parquet").select(
        "loan_id", "loan_amount", "note_rate").collect()}
    got = {row["loan_id"]: row for row in jobs.servicing_cash_flow_value(spark, small_dir).collect()}
    assert set(got) == set(balances)
    late = [loan for loan in got if status[loan] != "Current"][:5]
    assert late
    for loan in [*late, *sorted(got)[:5]]:
        rate = loans[loan]["note_rate"] / 1200
        payment = loans[loan]["loan_amount"] * rate / (1 - (1 + rate) ** -360)
        chance, balance, value, month = {status[loan]: 1.0}, balances[loan], 0.0, 0
        while balance >= 1:
            month += 1
            income = 0.25 / 1200 * balance * sum(chance.get(s, 0) for s in ("Current", "30 DPD"))
            after = Counter()
            for state, p in chance.items():
                if not total[state]:
                    after[state] += p
                for (before, to), n in moves.items():
                    if before == state:
                        after[to] += p * n / total[state]
            chance = after
            years, place = divmod(last.month - 1 + month, 12)
            days = (dt.date(last.year + years, place + 1, 1) - dt.date(2024, 1, 1)).days
            cost = sum(p * COST_FACTOR.get(s, 1) for s, p in chance.items()) * 92 * 1.034 ** (days / 365.25) / 12
            value += (income - cost) / (1 + 9 / 1200) ** month
            balance = balance * (1 + rate) - payment
        assert got[loan]["servicing_value"] == pytest.approx(value)
        assert got[loan]["value_pct"] == pytest.approx(100 * value / balances[loan])
