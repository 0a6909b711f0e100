"""Runnable jobs: one function per published query, each taking (spark, data_dir).

``data_dir`` is a folder with one Parquet dataset per input table. Each job
reads only the tables it needs (lazily, so scans are pruned), composes the
operators and returns a DataFrame; jobs that publish a table write it to a
new run folder under the session's shared ``spark.checkpoint.dir`` and
return what they wrote, read back.
"""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import params as P
from loanlens.functions.calendar import date_dim, us_holidays
from loanlens.operators import benchmarks, borrower_linkage as borrowers, joins, loans as L, quality as Q, servicing as S, timeseries as T
from loanlens.plans import analyses, dashboards, lending_limits, reports, servicing_reports, shifts, time_studies, validation, views
from loanlens.session import materialize, work_dir
from loanlens.sources import export, tape_table
from loanlens.sources.tables import TABLE_NAMES, Tables
from loanlens.streaming import conditions as condition_streams, stuck_files, tapes as streams


# ---------------------------------------------------------------- shared builders
def loan_fact(t: Tables) -> DataFrame:
    """The analysis fact: stored loans with durations, periods, tiers, dimensions,
    locks, post-closing fields and dashboard flags (no repairs applied)."""
    df = L.stage_durations(t.mortgage_loans)
    df = joins.star_enrich(df, t.branches, t.counties, t.staff)
    df = df.withColumns({"shock_period": L.shock_period("application_date"),
                         "market_tier": L.market_tier("rural_flag")})
    df = L.lock_extensions(df)
    df = L.post_closing_status(df, t.counties)
    return L.dashboard_fields(df)


def loan_times(t: Tables) -> DataFrame:
    """Loans with durations, shock period and dashboard flags: what the loan table alone can tell."""
    df = L.stage_durations(t.mortgage_loans).withColumn("shock_period", L.shock_period("application_date"))
    return L.dashboard_fields(df)


def published_loan_fact(t: Tables) -> DataFrame:
    """The published fact: stale fallout milestones cleared and late fundings reopened first."""
    repaired = L.cutoff_censor(L.fallout_truncate(t.mortgage_loans))
    df = L.stage_durations(repaired)
    df = joins.star_enrich(df, t.branches, t.counties, t.staff)
    df = df.withColumns({"shock_period": L.shock_period("application_date"),
                         "market_tier": L.market_tier("rural_flag")})
    df = L.lock_extensions(df)
    df = L.post_closing_status(df, t.counties)
    return L.dashboard_fields(df)


def conditions(t: Tables) -> DataFrame:
    return joins.condition_fact(t.loan_conditions, t.mortgage_loans)


def book(spark: SparkSession, t: Tables) -> DataFrame:
    return S.servicing_book(spark, t.mortgage_loans, t.servicing_events, t.rate_quotes)


def congestion(spark: SparkSession, t: Tables) -> DataFrame:
    return T.congestion_series(t.mortgage_loans, spark)


def _keys(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(*cols)


# ---------------------------------------------------------------- per-loan fields
def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keys(L.stage_durations(Tables(spark, data_dir).mortgage_loans),
                 "loan_id", "uw_ready_date", *P.DURATION_COLUMNS)


def period_and_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return _keys(L.period_and_tier(t.mortgage_loans, t.counties), "loan_id", "shock_period", "market_tier")


def lock_extensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keys(L.lock_extensions(Tables(spark, data_dir).mortgage_loans),
                 "loan_id", "lock_expiration", "lock_extensions")


def dashboard_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keys(L.dashboard_fields(Tables(spark, data_dir).mortgage_loans), "loan_id", "completed_loan",
                 "has_timestamp_anomaly", "valid_duration_loan", "fallout_dollars", "application_month")


def focus_filter(spark: SparkSession, data_dir: str, period: str = "All", states=None) -> DataFrame:
    t = Tables(spark, data_dir)
    df = t.mortgage_loans.join(t.counties.select("geo_id", F.col("state").alias("property_state")), "geo_id", "left")
    df = df.withColumn("shock_period", L.shock_period("application_date"))
    return _keys(L.focus_filter(df, period, states), "loan_id", "shock_period", "property_state")


def fallout_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keys(L.fallout_truncate(Tables(spark, data_dir).mortgage_loans),
                 "loan_id", "appraisal_ordered", "appraisal_received", "underwriting_start", "underwriting_end",
                 "conditional_approval_date", "condition_rounds", "final_conditions_cleared", "ctc_date",
                 "closing_scheduled", "funded_date")


def cutoff_censor(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keys(L.cutoff_censor(Tables(spark, data_dir).mortgage_loans), "loan_id", "status",
                 "final_conditions_cleared", "ctc_date", "closing_scheduled", "funded_date")


def post_closing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return _keys(L.post_closing_status(t.mortgage_loans, t.counties), "loan_id", "funding_type",
                 "trailing_docs_status", "trailing_docs_age_days", "first_payment_date", "escrow_flag")


def eligibility_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keys(L.eligibility_limits(Tables(spark, data_dir).mortgage_loans),
                 "loan_id", "max_ltv", "min_fico", "ltv_headroom", "rules_broken")


def risk_based_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    priced = joins.rate_asof(t.mortgage_loans, t.rate_quotes).withColumnRenamed("market_rate_30yr", "market_rate")
    return _keys(L.risk_based_pricing(priced), "loan_id", "market_rate", "model_rate", "rate_gap")


def fallout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keys(L.fallout_risk(Tables(spark, data_dir).mortgage_loans),
                 "loan_id", "fallout_probability", "driver", "dollars_at_risk")


def loan_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published loan fact, ordered by application date within range partitions.

    The extract's own columns come first, in their stored order, then the
    derived ones, so the fact reads as the extract plus its enrichments.
    """
    t = Tables(spark, data_dir)
    fact = published_loan_fact(t)
    stored = t.mortgage_loans.columns
    fact = fact.select(*stored, *[c for c in fact.columns if c not in stored])
    return fact.repartitionByRange("application_date").sortWithinPartitions("application_date")


# ---------------------------------------------------------------- joins
def star_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return _keys(joins.star_enrich(t.mortgage_loans, t.branches, t.counties, t.staff), "loan_id", "branch_name",
                 "region", "branch_size", "property_state", "property_county", "property_msa", "rural_flag",
                 "appraiser_panel_depth", "underwriter_tier", "underwriter_capacity")


def rate_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return _keys(joins.rate_asof(t.mortgage_loans, t.rate_quotes),
                 "loan_id", "quote_week", "market_rate_30yr", "short_rate")


def business_day_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keys(joins.business_day_roll(Tables(spark, data_dir).mortgage_loans), "loan_id", "rolled_funded_date")


def vendor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return _keys(joins.vendor_coverage(t.mortgage_loans, t.counties, t.appraisal_vendors),
                 "loan_id", "eligible_vendors", "preferred_vendor", "assigned_eligible")


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return (joins.orphan_rows(t.loan_conditions, t.mortgage_loans, "loan_conditions")
            .unionByName(joins.orphan_rows(t.servicing_events, t.mortgage_loans, "servicing_events")))


def condition_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the condition fact and the quarantine of conditions whose loan is unknown."""
    t = Tables(spark, data_dir)
    root = f"{work_dir(spark)}/condition_fact"
    run = export.new_run_folder(root)
    conditions(t).write.mode("errorifexists").parquet(f"{run}/fact_condition")
    (t.loan_conditions.join(t.mortgage_loans.select("loan_id"), "loan_id", "left_anti")
     .write.mode("errorifexists").parquet(f"{run}/quarantine"))
    (spark.read.parquet(f"{run}/quarantine").agg(F.count("*").alias("set_aside_conditions"))
     .write.mode("errorifexists").parquet(f"{run}/quarantine_count"))
    export.mark_latest(spark, root, run, data_dir, ["fact_condition", "quarantine", "quarantine_count"])
    return spark.read.parquet(f"{run}/fact_condition")


def _published(spark: SparkSession, data_dir: str, name: str, **tables: DataFrame) -> DataFrame:
    """Write tables to a new run folder of ``name``, record the run and return the first table as written."""
    root = f"{work_dir(spark)}/{name}"
    run = export.new_run_folder(root)
    for table, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{run}/{table}")
    export.mark_latest(spark, root, run, data_dir, list(tables))
    return spark.read.parquet(f"{run}/{next(iter(tables))}")


# ---------------------------------------------------------------- views
def vw_stage_cycle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.vw_stage_cycle_time(loan_fact(Tables(spark, data_dir)))


def vw_appraisal_delay_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.vw_appraisal_delay_by_county(loan_fact(Tables(spark, data_dir)))


def vw_funnel_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.vw_funnel_by_month(loan_fact(Tables(spark, data_dir)))


def vw_condition_rework(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return views.vw_condition_rework(conditions(t), loan_fact(t))


def vw_msr_portfolio_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.vw_msr_portfolio_monthly(S.msr_panel(book(spark, Tables(spark, data_dir))))


def vw_msr_vintage_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return views.vw_msr_vintage_performance(S.msr_panel(book(spark, t)), t.mortgage_loans)


def vw_post_closing_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.vw_post_closing_aging(loan_fact(Tables(spark, data_dir)))


# ---------------------------------------------------------------- dashboard
def kpi_median_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.kpi_median_cycle(loan_times(Tables(spark, data_dir)))


def kpi_median_appraisal_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.kpi_median_appraisal_wait(loan_times(Tables(spark, data_dir)))


def kpi_fallout_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.kpi_fallout_dollars(L.dashboard_fields(Tables(spark, data_dir).mortgage_loans))


def kpi_rural_delay_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.kpi_rural_delay_share(loan_fact(Tables(spark, data_dir)))


def stage_decomposition(spark: SparkSession, data_dir: str, valid_only: bool = False) -> DataFrame:
    return dashboards.stage_decomposition(loan_times(Tables(spark, data_dir)), valid_only)


def wait_vs_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.wait_vs_touch(loan_times(Tables(spark, data_dir)))


def appraisal_delay_map(spark: SparkSession, data_dir: str, wait_range=None) -> DataFrame:
    return dashboards.appraisal_delay_map(loan_fact(Tables(spark, data_dir)), wait_range)


def rework_by_party(spark: SparkSession, data_dir: str, categories=None) -> DataFrame:
    t = Tables(spark, data_dir)
    return dashboards.rework_by_party(conditions(t), loan_fact(t), categories)


def fallout_trend(spark: SparkSession, data_dir: str, last_months: int | None = None) -> DataFrame:
    return dashboards.fallout_trend(loan_times(Tables(spark, data_dir)), last_months)


def located_loans(t: Tables) -> DataFrame:
    """Loans with times, flags, and the state and market tier of their county."""
    places = t.counties.select("geo_id", F.col("state").alias("property_state"),
                               L.market_tier("rural_flag").alias("market_tier"))
    return loan_times(t).join(places, "geo_id", "left")


def dashboard_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of each period for the portfolio and by branch, state and county."""
    return dashboards.dashboard_drilldown(located_loans(Tables(spark, data_dir)))


def dashboard_state_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows behind the dashboard's charts for the portfolio and each state."""
    t = Tables(spark, data_dir)
    return _published(spark, data_dir, "dashboard_state_sheets",
                      state_sheets=dashboards.dashboard_state_sheets(located_loans(t), conditions(t)))


# ---------------------------------------------------------------- analyses
def bottleneck_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.bottleneck_shift(loan_times(Tables(spark, data_dir)))


def delay_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.delay_concentration(loan_fact(Tables(spark, data_dir)))


def fallout_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.fallout_by_period(loan_times(Tables(spark, data_dir)))


def product_pricing_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.product_pricing_gap(Tables(spark, data_dir).mortgage_loans)


def panel_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.panel_capacity(Tables(spark, data_dir).counties)


def quarterly_volume_share(spark: SparkSession, data_dir: str, product: str = "VA") -> DataFrame:
    return analyses.quarterly_volume_share(Tables(spark, data_dir).mortgage_loans, product)


def rate_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return analyses.rate_vs_market(spark, t.mortgage_loans, t.rate_quotes)


def msr_net_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.msr_net_activity(Tables(spark, data_dir).msr_trades)


# ---------------------------------------------------------------- quality
def missingness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.missingness_profile(Tables(spark, data_dir).mortgage_loans)


def unit_drift_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.unit_drift_profile(Tables(spark, data_dir).mortgage_loans)


def unit_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keys(Q.unit_repair(Tables(spark, data_dir).mortgage_loans), "loan_id", "dti_repaired", "was_repaired")


def reapplication_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.reapplication_match(Tables(spark, data_dir).mortgage_loans)


def sequence_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.sequence_anomalies(L.stage_durations(Tables(spark, data_dir).mortgage_loans))


def category_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.category_normalize(Tables(spark, data_dir).mortgage_loans)


def vendor_spikes(spark: SparkSession, data_dir: str, ratio: float = 1.25) -> DataFrame:
    return Q.vendor_spikes(L.stage_durations(Tables(spark, data_dir).mortgage_loans), ratio)


def eligibility_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.eligibility_audit(Tables(spark, data_dir).mortgage_loans)


def loan_clean_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write loans with known defects repaired or flagged, and how many values each repair changed."""
    cleaned = materialize(spark, Q.clean_loans(spark, L.stage_durations(Tables(spark, data_dir).mortgage_loans)),
                          "cleaned_loans")
    marks = [c for c in cleaned.columns if c.startswith("_")]
    return _published(
        spark, data_dir, "loan_clean", loan_clean=cleaned.drop(*marks),
        repairs=cleaned.agg(*[F.count_if(F.col(c)).alias(c[1:]) for c in marks],
                            F.sum("has_timestamp_anomaly").alias("loans_with_negative_durations")))


def borrower_linkage(spark: SparkSession, data_dir: str, days: int = 180, least: float = 0.5) -> DataFrame:
    """Write and return applications that probably follow from an earlier one of the same borrower."""
    links = borrowers.borrower_links(spark, Tables(spark, data_dir).mortgage_loans, days, least)
    return _published(spark, data_dir, "borrower_linkage", borrower_links=links)


# ---------------------------------------------------------------- reports
def trailing_doc_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trailing_doc_aging(loan_fact(Tables(spark, data_dir)))


def branch_exception_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.branch_exception_rate(loan_fact(Tables(spark, data_dir)))


def funding_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.funding_mix(loan_fact(Tables(spark, data_dir)))


def title_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.title_turnaround(Tables(spark, data_dir).mortgage_loans)


def suspense_ranking(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return reports.suspense_ranking(Tables(spark, data_dir).mortgage_loans, k)


def delivery_timeliness(spark: SparkSession, data_dir: str, target_days: float = 15.0) -> DataFrame:
    return reports.delivery_timeliness(Tables(spark, data_dir).mortgage_loans, target_days)


def stage_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stage_medians(L.stage_durations(Tables(spark, data_dir).mortgage_loans))


def stage_medians_by_segment(spark: SparkSession, data_dir: str, segments=reports.SEGMENTS) -> DataFrame:
    """Exact stage medians for every value of the segment columns."""
    t = Tables(spark, data_dir)
    rows = located_loans(t).join(t.branches.select("branch_id", "region"), "branch_id", "left")
    return reports.stage_medians_by_segment(rows, segments)


def stage_wait_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of files still in each stage by days waited, open files included."""
    return time_studies.stage_wait_curves(loan_times(Tables(spark, data_dir)))


def date_range_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary of stage times for each state and month, and answer every range of months from these."""
    summaries = time_studies.month_summaries(located_loans(Tables(spark, data_dir)))
    return time_studies.range_medians(materialize(spark, summaries, "month_summaries"))


def cycle_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the longer cycle time comes from another mix of loans, how much from slower handling."""
    t = Tables(spark, data_dir)
    rows = located_loans(t).join(t.branches.select("branch_id", "region"), "branch_id", "left")
    return time_studies.cycle_change_causes(rows, tuple(s for s in reports.SEGMENTS if s != "shock_period"))


def congestion_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where capacity runs short: daily congestion of each stage by branch, channel, state and other segments."""
    t = Tables(spark, data_dir)
    rows = located_loans(t).join(t.branches.select("branch_id", "region"), "branch_id", "left")
    return T.congestion_by_segment(rows, [s for s in reports.SEGMENTS if s != "shock_period"])


def post_closing_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows behind the post-closing charts, for every period focus and state."""
    fact = materialize(spark, loan_fact(Tables(spark, data_dir)), "post_closing_loans")
    return _published(spark, data_dir, "post_closing_dashboard", sheets=dashboards.post_closing_dashboard(fact))


def bottleneck_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days that post-shock loans would have saved had one stage run as before the shock."""
    return time_studies.bottleneck_what_if(located_loans(Tables(spark, data_dir))).select(
        "scenario", "market_tier", "loans", "limit_days", "avg_cycle_days", "avg_days_saved")


def lending_limit_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the limits that loans obey in practice, and write the loans that break each rule beside them."""
    values = lending_limits.trait_values(Tables(spark, data_dir).mortgage_loans)
    counts = materialize(spark, values.groupBy("parts", "measure", "value").agg(F.count("*").alias("n")), "trait_value_counts")
    rules = materialize(spark, lending_limits.find_limits(counts), "lending_limits")
    return _published(
        spark, data_dir, "lending_limits",
        rules=rules.select(F.array_join("parts", " & ").alias("condition"), "measure", "bound", "limit_value", "loans", "exceptions"),
        breakers=lending_limits.rule_breakers(values, rules))


def milestone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders in which files pass their milestones."""
    return time_studies.milestone_paths(Tables(spark, data_dir).mortgage_loans)


def shock_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which applications and stage times shifted in each state, found from the data alone."""
    return shifts.shock_detection(located_loans(Tables(spark, data_dir)))


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appraisal vendors against their promise and their peers, before and after the shock."""
    t = Tables(spark, data_dir)
    return reports.vendor_scorecard(loan_times(t), t.appraisal_vendors)


def branch_workload_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly workload of each branch against its staff."""
    t = Tables(spark, data_dir)
    backlog = T.branch_backlog(t.mortgage_loans, t.branch_staffing)
    return _published(spark, data_dir, "branch_workload", branch_workload=reports.branch_workload(
        L.stage_durations(t.mortgage_loans), t.branch_staffing, backlog))


def cohort_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.cohort_compare(L.stage_durations(t.mortgage_loans), Q.reapplication_match(t.mortgage_loans))


def rework_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.rework_trend(conditions(t), t.mortgage_loans)


def product_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_profile(Tables(spark, data_dir).mortgage_loans)


def queue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.queue_summary(T.daily_queue_depth(Tables(spark, data_dir).mortgage_loans, spark))


def calendar_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.calendar_effects(spark, Tables(spark, data_dir).mortgage_loans)


def cycle_time_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cycle_time_quantiles_approx(L.stage_durations(Tables(spark, data_dir).mortgage_loans))


# ---------------------------------------------------------------- time series
def date_dim_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the business calendar from the first application's year to the year after the last one's."""
    years = Tables(spark, data_dir).mortgage_loans.agg(
        F.year(F.min("application_date")).alias("first"), F.year(F.max("application_date")).alias("last")).first()
    empty = years["first"] is None
    first, last = (1970, 1970) if empty else (years["first"], years["last"] + 1)
    days = date_dim(spark, f"{first:04}-01-01", f"{last:04}-12-31", us_holidays(first, last))
    return _published(spark, data_dir, "date_dim", date_dim=days.limit(0) if empty else days)


def calendar_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each application with the business-calendar attributes of its application day."""
    loans = Tables(spark, data_dir).mortgage_loans.select("loan_id", "application_date")
    return T.calendar_enrich(loans, "application_date")


def rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.rate_trend(Tables(spark, data_dir).rate_quotes)


def monthly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.monthly_resample(spark, Tables(spark, data_dir).rate_quotes)


def refi_incentive(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.refi_incentive(Tables(spark, data_dir).rate_quotes)


def demand_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return T.demand_vs_expected(t.mortgage_loans, t.rate_quotes, spark)


def daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.daily_arrivals(Tables(spark, data_dir).mortgage_loans, spark)


def backlog_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    arrivals = T.daily_arrivals(Tables(spark, data_dir).mortgage_loans, spark)
    return T.backlog_ewma(arrivals).select("day", "backlog", "demand")


def capacity_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return congestion(spark, Tables(spark, data_dir))


def stage_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    staged = T.stage_congestion(L.stage_durations(t.mortgage_loans), congestion(spark, t))
    return _keys(staged, "loan_id", "mult_processing", "mult_appraisal", "mult_underwriting")


def _benchmark_input(spark: SparkSession, t: Tables) -> DataFrame:
    df = L.stage_durations(t.mortgage_loans)
    df = joins.star_enrich(df, t.branches, t.counties, t.staff)
    df = df.join(analyses.panel_capacity(t.counties).select("geo_id", "panel_capacity_index"), "geo_id", "left")
    return T.stage_congestion(df, congestion(spark, t))


def stage_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    out = benchmarks.stage_benchmarks(_benchmark_input(spark, Tables(spark, data_dir)))
    return out.select("loan_id", *[c for c in out.columns if c.startswith(("expected_", "gap_"))])


def rework_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    out = benchmarks.rework_benchmarks(_benchmark_input(spark, Tables(spark, data_dir)))
    return _keys(out, "loan_id", "condition_rounds", "expected_rounds", "gap_rounds", "days_condition_clearing",
                 "expected_condition_days", "gap_condition_days")


def daily_queue_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily queue table, partitioned by month, and return it."""
    queue = T.daily_queue_depth(Tables(spark, data_dir).mortgage_loans, spark)
    root = f"{work_dir(spark)}/daily_queue"
    run = export.new_run_folder(root)
    (queue.withColumn("snapshot_month", F.date_format("snapshot_date", "yyyy-MM"))
     .write.mode("errorifexists").partitionBy("snapshot_month").parquet(f"{run}/fact_daily_queue"))
    export.mark_latest(spark, root, run, data_dir, ["fact_daily_queue"])
    return spark.read.parquet(f"{run}/fact_daily_queue").select(
        "snapshot_date", "branch_id", "stage", "loans_in_stage")


# ---------------------------------------------------------------- servicing
def _book_columns(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return book(spark, Tables(spark, data_dir)).select("loan_id", "as_of_month", *cols)


def servicing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    tapes = S.resolve_tapes(*S.deal_by_loan(t.mortgage_loans, t.servicing_events))
    return S.servicing_months(spark, t.mortgage_loans, tapes, t.rate_quotes).select(*S.SERVICING_MONTH_COLUMNS)


def amortization(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book_columns(spark, data_dir, "monthly_payment", "upb_beginning", "scheduled_principal",
                         "unscheduled_principal", "upb_ending")


def prepay_burnout(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book_columns(spark, data_dir, "burnout")


def prepay_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book_columns(spark, data_dir, "annualized_cpr", "smm")


def credit_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book_columns(spark, data_dir, "risk_multiplier")


def expected_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.expected_migration(spark, book(spark, Tables(spark, data_dir)))


def delinquency_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book_columns(spark, data_dir, "months_delinquent")


def escrow_advances(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book_columns(spark, data_dir, "escrow_advance_balance")


def servicing_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book_columns(spark, data_dir, "servicing_cost_annual", "float_income", "ancillary_income")


def msr_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book_columns(spark, data_dir, "upb_beginning", "upb_ending", "msr_multiple_bom", "msr_multiple",
                         "msr_value_bom", "msr_value_eom")


def msr_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book_columns(spark, data_dir, "msr_value_bom", "msr_value_eom", "rf_runoff", "rf_prepay",
                         "rf_credit_and_rate", "rf_residual")


def msr_panel_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.msr_panel(book(spark, Tables(spark, data_dir)))


def _snapshot(spark: SparkSession, t: Tables) -> DataFrame:
    return S.latest_snapshot(S.msr_panel(book(spark, t)), t.mortgage_loans, spark)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keys(_snapshot(spark, Tables(spark, data_dir)), "loan_id", "as_of_month", "upb_ending", "escrow_flag",
                 "occupancy", "loan_type", "fico")


def rate_shock_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.rate_shock_revaluation(_snapshot(spark, Tables(spark, data_dir)))


def shock_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.shock_sensitivity(rate_shock_build(spark, data_dir))


def prepay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.prepay_history(S.msr_panel(book(spark, Tables(spark, data_dir))))


def delinquency_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.delinquency_mix(_snapshot(spark, Tables(spark, data_dir)))


def servicing_portfolio_share(spark: SparkSession, data_dir: str, product: str = "VA") -> DataFrame:
    return analyses.servicing_portfolio_share(book(spark, Tables(spark, data_dir)), product)


def prepay_s_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.prepay_s_curve(book(spark, Tables(spark, data_dir)))


def roll_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.roll_rate_matrix(book(spark, Tables(spark, data_dir)))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cohort_retention(book(spark, Tables(spark, data_dir)))


def portfolio_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.portfolio_roll_forward(book(spark, Tables(spark, data_dir)))


def pool_remittance_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly investor report of each loan pool."""
    t = Tables(spark, data_dir)
    tapes = S.resolve_tapes(*S.deal_by_loan(t.mortgage_loans, t.servicing_events))
    return _published(spark, data_dir, "pool_remittance",
                      pool_remittance=servicing_reports.pool_remittance(book(spark, t), tapes))


def servicing_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows behind the servicing charts, for all states and for each. The servicing book is built once."""
    t = Tables(spark, data_dir)
    months = materialize(spark, book(spark, t), "dashboard_book")
    panel = S.msr_panel(months)
    shocks = S.rate_shock_revaluation(S.latest_snapshot(panel, t.mortgage_loans))
    return _published(spark, data_dir, "servicing_dashboard",
                      sheets=dashboards.servicing_dashboard(months, panel, shocks, t.mortgage_loans, t.counties))


def delinquency_forecast(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """The last month's servicing book by status, projected under observed roll rates."""
    return servicing_reports.delinquency_forecast(spark, book(spark, Tables(spark, data_dir)), months)


def servicing_cash_flow_value(spark: SparkSession, data_dir: str, fee: float = 0.25, discount: float = 9.0) -> DataFrame:
    """Value each serviced loan by its expected discounted servicing income and cost, and write the valued book."""
    months = book(spark, Tables(spark, data_dir)).select(
        "loan_id", "as_of_month", "bom_status", "delinquency_status", "paid_off_this_month", "is_new_addition",
        "upb_ending", "note_rate", "_payment")
    valued = servicing_reports.cash_flow_value(spark, materialize(spark, months, "valued_months"), fee, discount)
    return _published(spark, data_dir, "cash_flow_value", valued_book=valued)


def prepay_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the prepayment curve; compare fitted with observed payoff rates."""
    path = export.new_run_folder(f"{work_dir(spark)}/prepay_model")
    return servicing_reports.prepay_model_fit(spark, book(spark, Tables(spark, data_dir)), f"{path}/model")


def tape_restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delinquency as known at the reporting deadline against now."""
    t = Tables(spark, data_dir)
    return servicing_reports.tape_restatement_impact(S.known_tapes(t.servicing_events, t.mortgage_loans))


# ---------------------------------------------------------------- streams
def open_conditions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream new condition rows into a lasting store and return the open worklist.

    Conditions of unknown loans are saved beside it.
    """
    loans = Tables(spark, data_dir).mortgage_loans
    source, pattern = streams.table_source(spark, data_dir, "loan_conditions")
    store = streams.lasting_store(spark, f"{work_dir(spark)}/conditions", source, pattern)
    condition_streams.ingest_conditions(spark, source, store, pattern)
    rows = condition_streams.logged_conditions(spark, store)
    return _published(spark, data_dir, "open_conditions", worklist=condition_streams.open_worklist(rows, loans),
                      set_aside=rows.join(loans.select("loan_id"), "loan_id", "left_anti"))


def servicing_tape_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream new tape files into the source's store and save the current row per loan and month.

    The store lasts, so each call reads only files that came since the last.
    Rows of unknown loans are saved beside the table, counted per loan.
    """
    loans = Tables(spark, data_dir).mortgage_loans
    source, pattern = streams.table_source(spark, data_dir)
    store = streams.lasting_store(spark, f"{work_dir(spark)}/servicing_tapes", source, pattern)
    streams.ingest_tapes(spark, source, store, file_pattern=pattern)
    run = export.new_run_folder(f"{store}/current")
    streams.current_tapes(spark, store, loans).write.mode("errorifexists").parquet(f"{run}/servicing_current")
    streams.set_aside_tapes(spark, store, loans).write.mode("errorifexists").parquet(f"{run}/set_aside")
    export.mark_latest(spark, f"{store}/current", run, data_dir, ["servicing_current", "set_aside"])
    return spark.read.parquet(f"{run}/servicing_current")


def servicing_tape_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring all servicing tapes into a keyed table, load by load, and report what each load changed."""
    t = Tables(spark, data_dir)
    table = export.new_run_folder(f"{work_dir(spark)}/servicing_table")
    tape_table.load_tapes(spark, table, t.servicing_events, t.mortgage_loans)
    return tape_table.load_report(spark, table)


def servicing_late_arrivals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    source, pattern = streams.table_source(spark, data_dir)
    store = streams.lasting_store(spark, f"{work_dir(spark)}/late_arrivals", source, pattern)
    streams.stream_late_arrivals(spark, source, store, file_pattern=pattern)
    return streams.late_arrival_counts(spark, store)


def stuck_file_alerts_stream(spark: SparkSession, data_dir: str, limit_days: float = 21) -> DataFrame:
    """Stream the loans' milestones and raise one alert for each file that waits longer than the limit."""
    store = export.new_run_folder(f"{work_dir(spark)}/stuck_files")
    stuck_files.milestone_events(Tables(spark, data_dir).mortgage_loans).write.parquet(f"{store}/events")
    stuck_files.stream_stuck_files(spark, f"{store}/events", store, limit_days)
    return stuck_files.stuck_file_alerts(spark, store)


# ---------------------------------------------------------------- sources and sinks
def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    tables = {name: t.table(name) for name in TABLE_NAMES}
    return export.csv_export(spark, tables, f"{work_dir(spark)}/csv_export", data_dir)


def dashboard_tables_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the twelve tables that dashboards read as CSV, and report their rows and size.

    The loan table flags reapplications and milestones out of order. Files of
    an earlier export stay, but readers are pointed to the new one.
    """
    t = Tables(spark, data_dir)
    flags = Q.clean_loans(spark, L.stage_durations(t.mortgage_loans)).select("loan_id", "is_reapplication", "has_timestamp_anomaly")
    panel = materialize(spark, S.msr_panel(book(spark, t)), "exported_panel")
    tables = published_tables(spark, t) | {
        "fact_loan": loan_fact(t).drop("has_timestamp_anomaly").join(flags, "loan_id", "left"),
        "fact_msr_monthly": panel,
        "fact_msr_rate_shock": S.rate_shock_revaluation(S.latest_snapshot(panel, t.mortgage_loans)),
    }
    del tables["fact_loan_repaired"]
    root = f"{work_dir(spark)}/dashboard_tables"
    counts = export.csv_export(spark, tables, root, data_dir)
    return export.with_sizes(spark, counts, export.latest_run(spark, root, data_dir)["run"])


def published_tables(spark: SparkSession, t: Tables) -> dict[str, DataFrame]:
    return {
        # All facts and views describe the loans as stored; the repaired loans are a table beside them.
        "fact_loan": loan_fact(t),
        "fact_loan_repaired": published_loan_fact(t),
        "fact_condition": conditions(t),
        "fact_daily_queue": T.daily_queue_depth(t.mortgage_loans, spark),
        "fact_msr_monthly": S.msr_panel(book(spark, t)),
        # Revalued from the panel as published, so the servicing book is built once.
        "fact_msr_rate_shock": lambda written: S.rate_shock_revaluation(
            S.latest_snapshot(written["fact_msr_monthly"], t.mortgage_loans)),
        "dim_date": date_dim(spark),
        "dim_rates": t.rate_quotes,
        "dim_geography": t.counties,
        "dim_branch": t.branches,
        "dim_branch_staffing": t.branch_staffing,
        "dim_employee": t.staff,
        "dim_vendor": t.appraisal_vendors,
    }


VIEW_BUILDERS = {
    "vw_stage_cycle_time": lambda f: views.vw_stage_cycle_time(f["fact_loan"]),
    "vw_appraisal_delay_by_county": lambda f: views.vw_appraisal_delay_by_county(f["fact_loan"]),
    "vw_funnel_by_month": lambda f: views.vw_funnel_by_month(f["fact_loan"]),
    "vw_condition_rework": lambda f: views.vw_condition_rework(f["fact_condition"], f["fact_loan"]),
    "vw_msr_portfolio_monthly": lambda f: views.vw_msr_portfolio_monthly(f["fact_msr_monthly"]),
    "vw_msr_vintage_performance": lambda f: views.vw_msr_vintage_performance(f["fact_msr_monthly"], f["fact_loan"]),
    "vw_post_closing_aging": lambda f: views.vw_post_closing_aging(f["fact_loan"]),
}


def warehouse_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return export.warehouse_publish(spark, published_tables(spark, t), f"{work_dir(spark)}/warehouse",
                                    export.source_version(spark, data_dir, TABLE_NAMES))


# An example of the ad hoc questions the warehouse answers: funded cycle time
# by shock period and market tier, from the published view.
EXAMPLE_WAREHOUSE_SQL = """
SELECT shock_period, market_tier, SUM(loans) AS loans,
       SUM(avg_total_cycle * loans) / SUM(loans) AS avg_total_cycle
FROM vw_stage_cycle_time
GROUP BY shock_period, market_tier
"""


def warehouse_sql(spark: SparkSession, data_dir: str, sql: str = EXAMPLE_WAREHOUSE_SQL) -> DataFrame:
    """Answer SQL from the published warehouse; input files that changed since are published anew first."""
    root = f"{work_dir(spark)}/warehouse"
    version = export.source_version(spark, data_dir, TABLE_NAMES)
    if export.latest_run(spark, root, version) is None:
        warehouse_publish(spark, data_dir)
    return export.warehouse_sql(spark, root, sql, VIEW_BUILDERS, version)


# Each question is answered by one number from the published tables and views.
WAREHOUSE_QUESTIONS_SQL = """
SELECT 'loans' AS question, CAST(COUNT(*) AS DOUBLE) AS answer FROM fact_loan
UNION ALL SELECT 'funded', CAST(COALESCE(SUM(funded), 0) AS DOUBLE) FROM vw_funnel_by_month
UNION ALL SELECT 'orphan_conditions', CAST(COUNT(*) AS DOUBLE)
  FROM fact_condition c LEFT ANTI JOIN fact_loan l ON c.loan_id = l.loan_id
UNION ALL SELECT 'unfunded_serviced', CAST(COUNT(DISTINCT m.loan_id) AS DOUBLE)
  FROM fact_msr_monthly m JOIN fact_loan l ON m.loan_id = l.loan_id WHERE l.status <> 'Funded'
UNION ALL SELECT 'rural_delay_share',
    try_divide(SUM(CASE WHEN market_tier = 'Rural' THEN total_wait_days ELSE 0 END), SUM(total_wait_days))
  FROM vw_appraisal_delay_by_county WHERE shock_period = 'Post-Shock'
UNION ALL SELECT 'drifted_branches', CAST(COUNT(DISTINCT branch_id) AS DOUBLE) FROM fact_loan WHERE dti < 1
UNION ALL SELECT 'property_types', CAST(COUNT(DISTINCT property_type) AS DOUBLE) FROM fact_loan
UNION ALL SELECT 'borrower_conditions', CAST(COALESCE(SUM(condition_count), 0) AS DOUBLE)
  FROM vw_condition_rework WHERE responsible_party = 'Borrower'
UNION ALL SELECT 'serviced_loans', CAST(COUNT(DISTINCT loan_id) AS DOUBLE)
  FROM fact_msr_monthly
  WHERE upb_ending > 0 AND as_of_month = (SELECT MAX(as_of_month) FROM fact_msr_monthly)
UNION ALL SELECT 'peak_underwriting', CAST(COALESCE(MAX(loans), 0) AS DOUBLE)
  FROM (SELECT SUM(loans_in_stage) AS loans FROM fact_daily_queue WHERE stage = 'Underwriting' GROUP BY snapshot_date)
"""


def warehouse_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten figures answered from the published warehouse alone."""
    return warehouse_sql(spark, data_dir, WAREHOUSE_QUESTIONS_SQL)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of the tables held against their expected ranges.

    The loan fact and the servicing panel are written once to the shared work
    folder and read back, so no measure rebuilds them.
    """
    t = Tables(spark, data_dir)

    @cache
    def panel() -> DataFrame:
        return materialize(spark, S.msr_panel(book(spark, t)), "validation_panel")

    @cache
    def fact() -> DataFrame:
        return materialize(spark, loan_fact(t), "validation_loans")

    snapshot = lambda: S.latest_snapshot(panel(), t.mortgage_loans)
    facts = {"fact_loan": fact, "fact_condition": lambda: conditions(t), "fact_msr_monthly": panel}

    class Facts:
        def __getitem__(self, name: str) -> DataFrame:
            return facts[name]()

    V = validation
    return V.validation_report(
        spark,
        tables={name: partial(t.table, name) for name in TABLE_NAMES},
        views={name: partial(build, Facts()) for name, build in VIEW_BUILDERS.items()},
        measures=[
            lambda: V.loan_measures(fact()),
            lambda: V.orphan_measure(joins.orphan_rows(t.loan_conditions, t.mortgage_loans, "loan_conditions"),
                                     "condition rows of unknown loans"),
            lambda: V.orphan_measure(joins.orphan_rows(t.servicing_events, t.mortgage_loans, "servicing_events"),
                                     "tape rows of unknown loans"),
            lambda: V.shift_measures(analyses.bottleneck_shift(fact())),
            lambda: V.tier_measures(analyses.delay_concentration(fact())),
            lambda: V.fallout_measures(analyses.fallout_by_period(fact())),
            lambda: V.shock_measures(analyses.shock_sensitivity(S.rate_shock_revaluation(snapshot()))),
            lambda: V.history_measures(analyses.prepay_history(panel())),
            lambda: V.delinquency_measures(analyses.delinquency_mix(snapshot())),
            lambda: V.missing_measures(Q.missingness_profile(t.mortgage_loans)),
            lambda: Q.reapplication_match(t.mortgage_loans).agg(F.count("*").alias("reapplications")),
            lambda: V.vendor_measures(Q.vendor_spikes(L.stage_durations(t.mortgage_loans))),
        ])
