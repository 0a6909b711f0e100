"""Invariants of the queries whose exact output is a modelling choice: bridges tie out, totals are kept, bounds hold."""

from __future__ import annotations

import pandas as pd
import pytest

from loanlens import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_portfolio_roll_forward_ties_out_and_chains(spark, folder):
    df = jobs.portfolio_roll_forward(spark, folder).toPandas().sort_values("as_of_month")
    assert (df["tie_out_gap"].abs() < 0.05).all()
    assert df["closing_value"].iloc[:-1].round(2).tolist() == df["opening_value"].iloc[1:].round(2).tolist()


def test_shock_grid(spark, folder):
    df = jobs.shock_sensitivity(spark, folder).toPandas().sort_values("rate_shock_bp")
    assert df["rate_shock_bp"].tolist() == list(range(-200, 201, 50))
    assert df.loc[df.rate_shock_bp == 0, "pct_change_from_base"].iloc[0] == pytest.approx(0.0)
    shocks = jobs.rate_shock_build(spark, folder).toPandas()
    snapshot = jobs.latest_snapshot(spark, folder).count()
    assert len(shocks) == 9 * snapshot


def test_capacity_bounds(spark, folder):
    df = jobs.capacity_utilization(spark, folder).toPandas()
    assert len(df) == 731
    for stage in ("processing", "appraisal", "underwriting"):
        assert df[f"{stage}_multiplier"].between(1.0, 2.85).all()
        assert (df[f"{stage}_utilization"] >= 0).all()


def test_demand_expected_keeps_the_total(spark, folder):
    df = jobs.demand_vs_expected(spark, folder).toPandas()
    assert df["expected_applications"].sum() == pytest.approx(df["applications"].sum(), rel=1e-9)
    shares = df["expected_purchase_share"] + df["expected_rate_term_share"] + df["expected_cash_out_share"]
    assert shares.round(9).eq(1.0).all()


@pytest.mark.parametrize("name", ["stage_benchmarks", "rework_benchmarks", "stage_congestion", "loan_fact_build",
                                  "star_enrich", "fallout_risk"])
def test_one_row_per_loan(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    loans = spark.read.parquet(f"{folder}/mortgage_loans.parquet").count()
    assert df.count() == loans and df.select("loan_id").distinct().count() == loans


def test_category_normalize_matches_title_case(spark, data_root):
    folder = f"{data_root}/odd"
    got = {r["column_name"]: (r["distinct_before"], r["distinct_after"])
           for r in jobs.category_normalize(spark, folder).collect()}
    loans = pd.read_parquet(f"{folder}/mortgage_loans.parquet", columns=["property_type", "occupancy"])

    def title(text):
        return " ".join(w[:1].upper() + w[1:].lower() for w in text.strip().split(" "))
    for col in ("property_type", "occupancy"):
        values = loans[col].dropna()
        assert got[col] == (values.nunique(), values.map(title).nunique())


def test_validation_report_shape(spark, folder):
    df = jobs.validation_report(spark, folder).toPandas().sort_values("check_id")
    assert df["check_id"].tolist() == list(range(0, 42))
    checks = df[df.check_id > 0]
    tally = df[df.check_id == 0].iloc[0]
    assert tally["detail"] == f"{int(checks['passed'].sum())} of 41 hold"
    assert tally["passed"] == bool(checks["passed"].all())
    assert not (checks["detail"] == "not measured").any()
    assert checks["passed"].iloc[:2].all()


def test_validation_reports_what_is_missing(spark):
    """A table that cannot be read, a view over a missing column and a measure out of range each fail their rule."""
    from loanlens.plans.validation import Rule, validation_report, vendor_measures
    rules = (Rule("unreadable input tables", high=0), Rule("views that do not resolve", high=0), Rule("rows", 5),
             Rule("one vendor's monthly jump / its peers' jump", 1.25))
    def waits(jump):
        rows = [(v, m, w, 10.0) for m in (1, 2) for v, w in (("a", 10.0), ("b", 10.0), ("c", jump if m == 2 else 10.0))]
        return lambda: vendor_measures(spark.createDataFrame(
            rows, "vendor_id string, order_month int, avg_wait double, prev_avg_wait double"))
    good, bad = lambda: spark.range(7), lambda: spark.range(7).select("no_such_column")
    count = lambda n: lambda: spark.range(n).selectExpr("count(*) AS rows")
    for tables, views, n, jump, passed in ((good, good, 7, 20.0, [True] * 4), (bad, good, 7, 20.0, [False, True, True, True]),
                                           (good, bad, 3, 10.0, [True, False, False, False])):
        report = validation_report(spark, {"t": tables}, {"v": views}, [count(n), waits(jump), bad], rules).collect()
        assert [row["passed"] for row in report] == [*passed, all(passed)]


def test_portfolio_view_counts_live_loans(spark, folder):
    view = jobs.vw_msr_portfolio_monthly(spark, folder).toPandas().set_index("as_of_month")
    panel = jobs.msr_panel_build(spark, folder).toPandas()
    live = panel[panel.upb_ending > 0].groupby("as_of_month").size()
    assert view["loan_count"].sort_index().tolist() == live.sort_index().tolist()
    # Prepayment is all-or-nothing and the view keeps only loans with a balance.
    assert (view["rf_prepay"] == 0).all()
