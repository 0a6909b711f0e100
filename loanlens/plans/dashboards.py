"""Tables behind the operations dashboard's sheets and headline figures.

Inputs are the enriched loan fact (``loan_fact``) and, for rework, the
published condition fact. Sheets that compare two periods compute every
(stage, period) mean in one aggregate and then unfold it, so the output
always has all its rows, even for a period without loans. ``keys`` names
segment columns: every figure is then given for each of their values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import params as P
from loanlens.functions.stats import exact_quantiles
from loanlens.operators.servicing import deal_by_loan
from loanlens.plans import analyses, reports, views

COMPARED_PERIODS = ("Pre-Shock", "Post-Shock")

# Stages of the decomposition sheet, in its display order.
DECOMPOSITION_STAGES = (
    ("Appraisal Wait", "days_appraisal_wait"),
    ("Condition Clearing", "days_condition_clearing"),
    ("UW Touch", "days_uw_touch"),
    ("CTC to Funding", "days_ctc_to_funding"),
    ("App to Docs", "days_app_to_docs"),
    ("Processing", "days_processing"),
    ("UW Queue Wait", "days_uw_queue_wait"),
)
WAIT_TOUCH_STAGES = (
    ("Appraisal Wait", "days_appraisal_wait"),
    ("UW Queue Wait", "days_uw_queue_wait"),
    ("UW Touch", "days_uw_touch"),
    ("Condition Clearing", "days_condition_clearing"),
)


def valid_loans(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("valid_duration_loan"))


def kpi_median_cycle(fact: DataFrame, keys=()) -> DataFrame:
    """Median total cycle time of valid loans, and how many valid loans there are."""
    q = exact_quantiles(valid_loans(fact), "days_total_cycle", keys, {"median_cycle_days": 0.5})
    return q.select(*keys, "median_cycle_days", F.coalesce("n_rows", F.lit(0)).cast("long").alias("valid_loans"))


def kpi_median_appraisal_wait(fact: DataFrame, keys=()) -> DataFrame:
    """Median appraisal wait of valid loans."""
    return exact_quantiles(valid_loans(fact), "days_appraisal_wait", keys, {"median_appraisal_wait": 0.5}).select(
        *keys, "median_appraisal_wait")


def kpi_fallout_dollars(fact: DataFrame, keys=()) -> DataFrame:
    """Total amount of fallen-out applications."""
    return fact.groupBy(*keys).agg(F.sum("fallout_dollars").alias("fallout_dollars"))


def rural_delay_share():
    """Share of valid loans' appraisal-wait days that fall on rural loans, as an aggregate."""
    wait = F.when(F.col("valid_duration_loan"), F.col("days_appraisal_wait"))
    return F.try_divide(F.sum(F.when(F.col("market_tier") == "Rural", wait)), F.sum(wait))


def kpi_rural_delay_share(fact: DataFrame, keys=()) -> DataFrame:
    """Share of valid loans' appraisal-wait days that fall on rural loans."""
    return fact.groupBy(*keys).agg(rural_delay_share().alias("rural_delay_share"))


def headline_figures(fact: DataFrame, keys) -> DataFrame:
    """All headline figures of each segment: loans, two medians, fallout dollars and rural delay share.

    Sums and medians are computed apart and meet in one last aggregate, which
    also pairs segments whose value is missing.
    """
    keys = list(keys)
    sums = fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("loans"), F.sum("fallout_dollars").alias("fallout_dollars"),
                                   rural_delay_share().alias("rural_delay_share"))
    parts = (sums, kpi_median_cycle(fact, keys).drop("valid_loans"), kpi_median_appraisal_wait(fact, keys))
    joined = parts[0]
    for part in parts[1:]:
        joined = joined.unionByName(part, allowMissingColumns=True)
    figures = ("loans", "median_cycle_days", "median_appraisal_wait", "fallout_dollars", "rural_delay_share")
    return joined.groupBy(*keys).agg(*[F.max(c).alias(c) for c in figures])


DRILLDOWN_SEGMENTS = ("branch_id", "property_state", "geo_id")


def dashboard_drilldown(fact: DataFrame, segments=DRILLDOWN_SEGMENTS) -> DataFrame:
    """Headline figures of each period focus for the portfolio and each value of the segment columns."""
    period = F.col("shock_period")
    focus = F.array_compact(F.array(F.lit("All"), F.when(period.isin(*COMPARED_PERIODS), period)))
    parts = [F.struct(F.lit("portfolio").alias("segment"), F.lit("all").alias("segment_value"))] + [
        F.struct(F.lit(c).alias("segment"), F.col(c).cast("string").alias("segment_value")) for c in segments]
    used = ["fallout_dollars", "valid_duration_loan", "days_total_cycle", "days_appraisal_wait", "market_tier"]
    rows = (fact.withColumn("period_focus", F.explode(focus))
            .select("period_focus", F.inline(F.array(*parts)), *used))
    return headline_figures(rows, ["period_focus", "segment", "segment_value"])


def _period_means(df: DataFrame, stages, with_order: bool, keys=()) -> DataFrame:
    aggs = [F.avg(F.when(F.col("shock_period") == p, F.col(c))).alias(f"{i}|{p}")
            for i, (_, c) in enumerate(stages) for p in COMPARED_PERIODS]
    rows = []
    for i, (stage, _) in enumerate(stages):
        for p in COMPARED_PERIODS:
            fields = [F.lit(stage).alias("stage")]
            if with_order:
                fields.append(F.lit(i + 1).alias("stage_order"))
            fields += [F.lit(p).alias("shock_period"), F.col(f"`{i}|{p}`").alias("avg_days")]
            rows.append(F.struct(*fields))
    return df.groupBy(*keys).agg(*aggs).select(*keys, F.inline(F.array(*rows)))


def stage_decomposition(fact: DataFrame, valid_only: bool = False, keys=()) -> DataFrame:
    """Mean of seven stage durations before and after the shock, in display order."""
    df = valid_loans(fact) if valid_only else fact
    return _period_means(df, DECOMPOSITION_STAGES, with_order=True, keys=keys)


def wait_vs_touch(fact: DataFrame, keys=()) -> DataFrame:
    """Waiting against working time of valid loans before and after the shock."""
    return _period_means(valid_loans(fact), WAIT_TOUCH_STAGES, with_order=False, keys=keys)


def appraisal_delay_map(fact: DataFrame, wait_range: tuple | None = None) -> DataFrame:
    """Post-shock appraisal waits of valid loans by state, and by county within state.

    A rollup gives the county rows and one row per state (county null); the
    grand total is dropped. An optional range on the mean applies after
    aggregation. Loan ids are unique in the fact, so loans is a count.
    """
    rows = valid_loans(fact).filter((F.col("shock_period") == "Post-Shock")
                                    & F.col("days_appraisal_wait").isNotNull())
    out = (rows.rollup("property_state", "property_county").agg(
        F.avg("days_appraisal_wait").alias("avg_wait"),
        F.count("loan_id").alias("loans"),
        F.avg("appraiser_panel_depth").alias("avg_panel_depth"),
        F.grouping_id().alias("_level")))
    # Level 0 is a county row, 1 a state row, 3 the grand total. A county
    # row without a county (an unknown geo_id) repeats its state row.
    out = out.filter((F.col("_level") == 1) | ((F.col("_level") == 0) & F.col("property_county").isNotNull()))
    if wait_range is not None:
        lo, hi = wait_range
        out = out.filter(F.col("avg_wait").between(lo, hi))
    return out.select("property_state", "property_county", "avg_wait", "loans", "avg_panel_depth")


def rework_by_party(conditions: DataFrame, fact: DataFrame, categories=None, keys=()) -> DataFrame:
    """Post-shock clearing time, loans affected and mean round by category and party."""
    post = fact.filter(F.col("shock_period") == "Post-Shock").select("loan_id", *keys)
    rows = conditions.join(post, "loan_id", "inner" if keys else "left_semi")
    if categories is not None:
        rows = rows.filter(F.col("condition_category").isin(list(categories)))
    return rows.groupBy(*keys, "condition_category", "responsible_party").agg(
        F.avg("days_to_clear").alias("avg_days_to_clear"),
        F.count_distinct("loan_id").alias("loans_affected"),
        F.avg("round_number").cast("double").alias("avg_round"))


def fallout_trend(fact: DataFrame, last_months: int | None = None, keys=()) -> DataFrame:
    """Fallout dollars by application month and period, with the peak month and period totals.

    The windows run over the aggregated result, one row per month and
    period, which the calendar bounds.
    """
    monthly = (fact.filter(F.col("status") == P.FALLOUT)
               .groupBy(*keys, "application_month", "shock_period")
               .agg(F.sum("loan_amount").alias("fallout_dollars")))
    if last_months is not None:
        latest = F.max("application_month").over(Window.partitionBy())
        monthly = monthly.filter(F.col("application_month") > F.add_months(latest, -int(last_months)))
    whole = Window.partitionBy(*keys)
    return monthly.select(
        *keys, "application_month", "shock_period", "fallout_dollars",
        (F.col("fallout_dollars") == F.max("fallout_dollars").over(whole)).alias("is_peak"),
        F.sum("fallout_dollars").over(Window.partitionBy(*keys, "shock_period")).alias("period_total"))


ALL_STATES = "All"


def dashboard_state_sheets(fact: DataFrame, conditions: DataFrame) -> DataFrame:
    """The rows behind four sheets for all loans together and for each state, one measure a row.

    Every loan counts for the whole portfolio and for its state, so each sheet
    is computed once for all states. Loans without a state count only in the
    whole.
    """
    sheet_state = "sheet_state"
    rows = fact.withColumn(sheet_state, F.explode(F.array_compact(F.array(F.lit(ALL_STATES), F.col("property_state")))))
    keys = [sheet_state]

    def sheet(name: str, df: DataFrame, period, item, measures) -> DataFrame:
        values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        return df.select(F.col(sheet_state).alias("property_state"), F.lit(name).alias("sheet"),
                         period.alias("shock_period"), item.alias("item"), F.inline(values))

    period = F.col("shock_period")
    party = F.concat_ws(" | ", "condition_category", "responsible_party")
    sheets = (
        sheet("stage_decomposition", stage_decomposition(rows, keys=keys), period, F.col("stage"), ["avg_days"]),
        sheet("wait_vs_touch", wait_vs_touch(rows, keys), period, F.col("stage"), ["avg_days"]),
        sheet("rework_by_party", rework_by_party(conditions, rows, keys=keys), F.lit("Post-Shock"), party,
              ["avg_days_to_clear", "loans_affected", "avg_round"]),
        sheet("fallout_trend", fallout_trend(rows, keys=keys), period, F.date_format("application_month", "yyyy-MM"),
              ["fallout_dollars"]),
    )
    out = sheets[0]
    for part in sheets[1:]:
        out = out.unionByName(part)
    return out.where("value is not null")


# Sheets of the post-closing dashboard: report, the columns that name an item, and its measures.
POST_CLOSING_SHEETS = (
    (reports.trailing_doc_aging, ("trailing_docs_status", "age_bucket"), ("items",)),
    (reports.branch_exception_rate, ("branch_id",), ("funded", "exception_rate")),
    (reports.funding_mix, ("funding_type",), ("loans", "volume", "loan_share", "volume_share")),
    (reports.title_turnaround, ("funding_month",), ("loans", "mean_days", "p50_days", "p90_days")),
    (reports.suspense_ranking, ("suspense_reason",), ("suspense_count",)),
    (reports.delivery_timeliness, ("channel",), ("delivered", "avg_days", "on_time_share")),
)


def post_closing_dashboard(fact: DataFrame) -> DataFrame:
    """The rows behind the post-closing charts for each period focus and state, one measure a row.

    Each loan is dealt to the slices that show it, and each report runs once
    over all slices. Loans without a state count only for all states.
    """
    focus = F.array_compact(F.array(F.lit("All"), F.when(F.col("shock_period") != "During Shock", F.col("shock_period"))))
    state = F.array_compact(F.array(F.lit(ALL_STATES), F.col("property_state")))
    keys = ["period_focus", "sheet_state"]
    rows = fact.withColumn("period_focus", F.explode(focus)).withColumn("sheet_state", F.explode(state))
    sheets = []
    for report, item, measures in POST_CLOSING_SHEETS:
        name = F.date_format("funding_month", "yyyy-MM") if item == ("funding_month",) else F.concat_ws(" | ", *item)
        values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        sheets.append(report(rows, keys=keys).select(
            "period_focus", F.col("sheet_state").alias("property_state"), F.lit(report.__name__).alias("sheet"),
            name.alias("item"), F.inline(values)))
    return reduce(DataFrame.unionByName, sheets).where("value is not null")


def servicing_sheets(book: DataFrame, panel: DataFrame, shocks: DataFrame, loans: DataFrame, keys) -> tuple:
    """The servicing dashboard's charts: name, report, the column that names an item or point, and its measures."""
    month = F.date_format("as_of_month", "yyyy-MM")
    return (
        ("portfolio", views.vw_msr_portfolio_monthly(panel, keys), month,
         ("loan_count", "total_upb", "total_msr_value", "avg_multiple", "avg_cpr", "monthly_servicing_cost", "float_income",
          "delinquent_upb")),
        ("value_roll_forward", reports.portfolio_roll_forward(book, keys), month,
         ("opening_value", "additions", "revaluation", "runoff", "prepayment", "credit_and_rate", "residual", "closing_value")),
        ("prepayment_curve", reports.prepay_s_curve(book, keys=keys), F.col("incentive_bin").cast("string"),
         ("loan_months", "realised_cpr", "modelled_cpr")),
        ("delinquency_moves", reports.roll_rate_matrix(book, keys), F.concat_ws(" | ", "from_status", "to_status"),
         ("transitions", "share")),
        ("vintages", views.vw_msr_vintage_performance(panel, loans, keys),
         F.concat_ws(" | ", "vintage_month", F.col("seasoning_months").cast("string")), ("loans", "avg_cpr", "avg_multiple", "dq_rate")),
        ("rate_shocks", analyses.shock_sensitivity(shocks, keys), F.col("rate_shock_bp").cast("string"),
         ("msr_value_m", "avg_cpr", "pct_change_from_base")),
    )


def servicing_dashboard(book: DataFrame, panel: DataFrame, shocks: DataFrame, loans: DataFrame, counties: DataFrame) -> DataFrame:
    """The rows behind the servicing charts for all states and for each, one measure a row.

    Loans without a state count only for all states. Months are dealt by loan, so
    that a task sorts those of a bounded number of loans.
    """
    places = loans.select("loan_id", "geo_id").join(counties.select("geo_id", "state"), "geo_id", "left").select(
        "loan_id", F.explode(F.array_compact(F.array(F.lit(ALL_STATES), F.col("state")))).alias("sheet_state"))
    places, book, panel = deal_by_loan(loans, places, book, panel)
    dealt = [df.join(places, "loan_id") for df in (book, panel, shocks)]
    sheets = []
    for name, report, item, measures in servicing_sheets(*dealt, loans, ["sheet_state"]):
        values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        sheets.append(report.select(F.col("sheet_state").alias("property_state"), F.lit(name).alias("sheet"),
                                    item.alias("item"), F.inline(values)))
    return reduce(DataFrame.unionByName, sheets).where("value is not null")
