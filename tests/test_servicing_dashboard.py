"""The servicing dashboard's rows agree with each report, for all states and for one state's loans alone."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from loanlens import jobs
from loanlens.operators import servicing as S
from loanlens.plans import dashboards
from loanlens.sources.tables import TABLE_NAMES, Tables
from test_plans import plan_text


def sheet(rows, state: str, name: str, measure: str) -> dict:
    found = rows.where((F.col("property_state") == state) & (F.col("sheet") == name) & (F.col("measure") == measure))
    return {r["item"]: r["value"] for r in found.collect()}


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    return jobs.servicing_dashboard(spark, small_dir)


def check_reports(spark, folder, rows, state):
    month = F.date_format("as_of_month", "yyyy-MM")
    reports = {
        ("value_roll_forward", "closing_value"): (jobs.portfolio_roll_forward, month),
        ("value_roll_forward", "opening_value"): (jobs.portfolio_roll_forward, month),
        ("delinquency_moves", "share"): (jobs.roll_rate_matrix, F.concat_ws(" | ", "from_status", "to_status")),
        ("portfolio", "total_upb"): (jobs.vw_msr_portfolio_monthly, month),
        ("prepayment_curve", "loan_months"): (jobs.prepay_s_curve, F.col("incentive_bin").cast("string")),
        ("rate_shocks", "pct_change_from_base"): (jobs.shock_sensitivity, F.col("rate_shock_bp").cast("string")),
    }
    for (name, measure), (report, item) in reports.items():
        want = {r[0]: r[1] for r in report(spark, folder).select(item, F.col(measure).cast("double")).collect()}
        assert want and sheet(rows, state, name, measure) == pytest.approx(want, rel=1e-9), name


def test_all_states_equal_the_reports(spark, small_dir, rows):
    check_reports(spark, small_dir, rows, "All")


def test_one_state_equals_the_reports_on_its_loans(spark, small_dir, rows, tmp_path):
    counties = spark.read.parquet(os.path.join(small_dir, "counties.parquet"))
    loans = spark.read.parquet(os.path.join(small_dir, "mortgage_loans.parquet"))
    state = loans.join(counties, "geo_id").groupBy("state").count().orderBy(F.desc("count"), "state").first()["state"]
    for name in TABLE_NAMES:
        table = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        if name == "mortgage_loans":
            table = table.join(counties.where(F.col("state") == state), "geo_id", "left_semi").select(*table.columns)
        table.coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    check_reports(spark, str(tmp_path), rows, state)


def test_a_task_sorts_the_months_of_a_bounded_number_of_loans(spark, small_dir, monkeypatch):
    t = Tables(spark, small_dir)
    monkeypatch.setattr(S, "LOANS_A_TASK", 30)
    tasks = -(-t.mortgage_loans.count() // 30)
    book = jobs.book(spark, t).localCheckpoint()
    panel = S.msr_panel(book)
    shocks = S.rate_shock_revaluation(S.latest_snapshot(panel, t.mortgage_loans))
    plan = plan_text(dashboards.servicing_dashboard(book, panel, shocks, t.mortgage_loans, t.counties))
    dealt = re.findall(r"hashpartitioning\(loan_id#\d+L?, (?:sheet_state#\d+, )?(\d+)\)", plan)
    assert dealt and set(dealt) == {str(tasks)}
