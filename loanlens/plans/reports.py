"""Post-closing, servicing and operations reports.

Inputs are the enriched loan fact, the condition fact, the daily queue and
the servicing book. Child tables are aggregated to the loan before they
meet the loan fact, so no loan measure is repeated by a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions import params as P
from loanlens.functions.calendar import date_dim
from loanlens.functions.exprs import day_diff, month_start, round_half_even
from loanlens.functions.stats import exact_quantiles, fine_quantiles

MEDIAN_STAGES = ("days_app_to_docs", "days_processing", "days_appraisal_wait", "days_uw_queue_wait",
                 "days_uw_touch", "days_condition_clearing", "days_ctc_to_funding")


def trailing_doc_aging(fact: DataFrame, edges=(30, 60, 90), keys=()) -> DataFrame:
    """Open post-closing items by document status and age bucket, for each value of ``keys``."""
    a, b, c = edges
    age = F.col("trailing_docs_age_days")
    bucket = (F.when(age.isNull(), "Unknown").when(age <= a, f"0-{a}").when(age <= b, f"{a + 1}-{b}")
              .when(age <= c, f"{b + 1}-{c}").otherwise(f"{c}+"))
    return (fact.filter(F.col("trailing_docs_status").isNotNull() & (F.col("trailing_docs_status") != "Complete"))
            .groupBy(*keys, "trailing_docs_status", bucket.alias("age_bucket"))
            .agg(F.count(F.lit(1)).alias("items")))


def branch_exception_rate(fact: DataFrame, keys=()) -> DataFrame:
    """Share of each branch's funded loans held in investor suspense (status Exception)."""
    return (fact.filter(F.col("status") == P.FUNDED).groupBy(*keys, "branch_id").agg(
        F.count(F.lit(1)).alias("funded"),
        F.count_if(F.col("trailing_docs_status") == "Exception").alias("exceptions"))
        .withColumn("exception_rate", F.col("exceptions") / F.col("funded")))


def funding_mix(fact: DataFrame, keys=()) -> DataFrame:
    """Wet and dry funding counts, volume and shares of funded loans, for each value of ``keys``."""
    per_type = (fact.filter(F.col("status") == P.FUNDED).groupBy(*keys, "funding_type")
                .agg(F.count(F.lit(1)).alias("loans"), F.sum("loan_amount").alias("volume")))
    whole = Window.partitionBy(*keys)
    return per_type.withColumns({
        "loan_share": F.col("loans") / F.sum("loans").over(whole),
        "volume_share": F.try_divide(F.col("volume"), F.sum("volume").over(whole)),
    })


def title_turnaround(fact: DataFrame, keys=()) -> DataFrame:
    """Days from funding to title policy by funding month: count, mean and exact percentiles.

    ``keys`` are segment columns without missing values.
    """
    rows = (fact.filter((F.col("status") == P.FUNDED) & F.col("funded_date").isNotNull()
                        & F.col("title_policy_received_date").isNotNull())
            .select(*keys, month_start("funded_date").alias("funding_month"),
                    day_diff("funded_date", "title_policy_received_date").alias("days")))
    stats = rows.groupBy(*keys, "funding_month").agg(F.count(F.lit(1)).alias("loans"), F.avg("days").alias("mean_days"))
    q = fine_quantiles(rows, "days", [*keys, "funding_month"], {"p50_days": 0.5, "p90_days": 0.9})
    return stats.join(q.select(*keys, "funding_month", "p50_days", "p90_days"), [*keys, "funding_month"], "left")


def suspense_ranking(loans: DataFrame, k: int = 5, keys=()) -> DataFrame:
    """The k most frequent investor suspense reasons, ties broken by reason.

    Reasons are counted first; the ranking runs over that small result.
    """
    counts = (loans.filter((F.col("suspense_flag") == 1) & F.col("suspense_reason").isNotNull())
              .groupBy(*keys, "suspense_reason").agg(F.count(F.lit(1)).alias("suspense_count")))
    w = Window.partitionBy(*keys).orderBy(F.col("suspense_count").desc(), F.col("suspense_reason").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select(*keys, F.col("rank").cast("int"), "suspense_reason", "suspense_count"))


def delivery_timeliness(fact: DataFrame, target_days: float = 15.0, keys=()) -> DataFrame:
    """Days from funding to investor delivery by channel, and the share within target."""
    rows = (fact.filter((F.col("status") == P.FUNDED) & F.col("funded_date").isNotNull()
                        & F.col("investor_delivery_date").isNotNull())
            .withColumn("_days", day_diff("funded_date", "investor_delivery_date")))
    return rows.groupBy(*keys, "channel").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.avg("_days").alias("avg_days"),
        (F.count_if(F.col("_days") <= target_days) / F.count(F.lit(1))).alias("on_time_share"))


def stage_medians(fact: DataFrame, keys=("branch_id",)) -> DataFrame:
    """Exact median of each stage duration per segment beside the stage's overall median."""
    long = fact.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(c).alias("stage"), F.col(c).alias("value")) for c in MEDIAN_STAGES])))
    per_key = exact_quantiles(long, "value", ["stage", *keys], {"median_days": 0.5}).filter(
        F.col("n_values") > 0)
    overall = exact_quantiles(long, "value", ["stage"], {"overall_median_days": 0.5})
    return (per_key.join(F.broadcast(overall.select("stage", "overall_median_days")), "stage", "left")
            .select("stage", *keys, "median_days", "overall_median_days"))


SEGMENTS = ("shock_period", "market_tier", "property_state", "channel", "region", "branch_id", "loan_purpose")


def stage_medians_by_segment(fact: DataFrame, segments=SEGMENTS) -> DataFrame:
    """Exact median of each stage duration for every value of the segment columns, beside the overall one."""
    stages = F.array(*[F.struct(F.lit(c).alias("stage"), F.col(c).alias("value")) for c in MEDIAN_STAGES])
    long = fact.select(*segments, F.inline(stages)).where("value is not null")
    parts = F.array(*[F.struct(F.lit(c).alias("segment"), F.col(c).cast("string").alias("segment_value"))
                      for c in segments])
    each = exact_quantiles(long.select("stage", "value", F.inline(parts)), "value",
                           ["segment", "segment_value", "stage"], {"median_days": 0.5})
    overall = exact_quantiles(long, "value", ["stage"], {"overall_median_days": 0.5})
    # One row for each of the seven stages.
    return each.join(F.broadcast(overall.select("stage", "overall_median_days")), "stage").select(
        "segment", "segment_value", "stage", F.col("n_values").cast("long").alias("loans"), "median_days",
        "overall_median_days")


def vendor_scorecard(loans: DataFrame, vendors: DataFrame) -> DataFrame:
    """Appraisal vendors before and after the shock: promised turnaround kept, and wait against peers.

    Peers are all orders of the same county and month. Orders are first summed
    by county, month, vendor and period; peer means come from those sums, so
    no county's orders are gathered in one task.
    """
    wait = F.col("days_appraisal_wait")
    orders = loans.where(F.col("amc_vendor_id").isNotNull() & wait.isNotNull()).join(
        vendors.select(F.col("vendor_id").alias("amc_vendor_id"), "sla_days"), "amc_vendor_id", "left")
    place = ["geo_id", "order_month"]
    sums = orders.groupBy("geo_id", month_start("appraisal_ordered").alias("order_month"),
                          F.col("amc_vendor_id").alias("vendor_id"), "shock_period").agg(
        F.count(F.lit(1)).alias("n"), F.sum(wait).alias("days"), F.count("sla_days").alias("promised"),
        F.count_if(wait <= F.col("sla_days")).alias("kept"))
    peers = Window.partitionBy(*place)
    peer_mean = F.sum("days").over(peers) / F.sum("n").over(peers)
    return sums.withColumn("gap", F.col("days") - F.col("n") * peer_mean).groupBy("vendor_id", "shock_period").agg(
        F.sum("n").alias("orders"), (F.sum("days") / F.sum("n")).alias("avg_wait"),
        F.try_divide(F.sum("kept"), F.sum("promised")).alias("within_sla_share"),
        round_half_even(F.sum("gap") / F.sum("n"), 4).alias("adjusted_gap"))


def branch_workload(loans: DataFrame, staffing: DataFrame, backlog: DataFrame) -> DataFrame:
    """Arrivals, backlog, output per head and waiting of each staffed branch and month.

    ``loans`` needs stage durations; ``backlog`` has one row per branch and day.
    """
    keys = ["branch_id", "month_start"]
    arrived = loans.groupBy("branch_id", month_start("application_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("applications"))
    done = loans.where(F.col("underwriting_end").isNotNull()).groupBy(
        "branch_id", month_start("underwriting_end").alias("month_start")).agg(
        F.count(F.lit(1)).alias("underwritten"), F.avg("days_uw_queue_wait").alias("avg_uw_queue_wait"),
        F.avg("days_appraisal_wait").alias("avg_appraisal_wait"))
    at_end = backlog.where(F.col("day") == F.last_day("day")).select(
        "branch_id", F.trunc("day", "MM").alias("month_start"), "backlog")
    staffed = staffing.groupBy(*keys).agg(F.max("loan_officers").alias("loan_officers"),
                                          F.max("underwriters").alias("underwriters"))
    out = staffed.join(arrived, keys, "left").join(done, keys, "left").join(at_end, keys, "left").fillna(
        0, ["applications", "underwritten"])
    return out.select(
        *keys, "applications", F.try_divide("applications", "loan_officers").alias("applications_per_officer"), "backlog",
        "underwritten", F.try_divide("underwritten", "underwriters").alias("files_per_underwriter"),
        "avg_uw_queue_wait", "avg_appraisal_wait")


def cohort_compare(loans: DataFrame, members: DataFrame) -> DataFrame:
    """A chosen set of loans against all other loans: count, funded share, cycle time and amount.

    ``members`` holds the member ``loan_id`` values; it is de-duplicated and
    left-joined as a flag.
    """
    flagged = loans.join(members.select("loan_id").distinct().withColumn("_member", F.lit(True)), "loan_id", "left")
    cohort = F.when(F.col("_member"), "member").otherwise("other")
    return flagged.groupBy(cohort.alias("cohort")).agg(
        F.count(F.lit(1)).alias("loans"),
        (F.count_if(F.col("status") == P.FUNDED) / F.count(F.lit(1))).alias("funded_share"),
        F.avg("days_total_cycle").alias("avg_total_cycle"),
        F.avg("loan_amount").alias("avg_amount"))


def rework_trend(conditions: DataFrame, loans: DataFrame) -> DataFrame:
    """Condition rounds and conditions per loan by application month.

    Conditions are counted per loan before the join, so the loan grain holds.
    """
    per_loan = conditions.groupBy("loan_id").agg(F.count(F.lit(1)).alias("_conditions"))
    joined = loans.select("loan_id", "application_date", "condition_rounds").join(per_loan, "loan_id", "left")
    return joined.groupBy(month_start("application_date").alias("application_month")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.avg("condition_rounds").cast("double").alias("avg_condition_rounds"),
        (F.coalesce(F.sum("_conditions"), F.lit(0)) / F.count(F.lit(1))).alias("conditions_per_loan"))


def product_profile(loans: DataFrame) -> DataFrame:
    """Per product: count, mean amount, maximum LTV, minimum FICO and mean note rate."""
    return loans.groupBy("loan_type").agg(
        F.count(F.lit(1)).alias("loans"),
        F.avg("loan_amount").alias("avg_amount"),
        F.max("ltv").alias("max_ltv"),
        F.min("fico").alias("min_fico"),
        F.avg("note_rate").alias("avg_note_rate"))


def queue_summary(queue: DataFrame, days_in_window: int = 731, keys=()) -> DataFrame:
    """Mean pipeline depth per stage over days with loans and over all days of the window.

    ``keys`` are columns of the queue, such as its branch or an attribute joined to it.
    """
    daily = queue.groupBy(*keys, "stage", "snapshot_date").agg(F.sum("loans_in_stage").alias("_depth"))
    return daily.groupBy(*keys, "stage").agg(
        F.avg(F.when(F.col("_depth") > 0, F.col("_depth"))).alias("avg_depth_stored"),
        (F.sum("_depth") / F.lit(float(days_in_window))).alias("avg_depth_all"))


def calendar_effects(spark: SparkSession, loans: DataFrame, start: str = P.WINDOW_START,
                     end: str = P.WINDOW_END) -> DataFrame:
    """Applications and fundings per day on holidays, weekends, month-end rush days and other weekdays."""
    apps = (loans.groupBy(F.to_date("application_date").alias("date_key"))
            .agg(F.count(F.lit(1)).alias("_apps")))
    funds = (loans.filter(F.col("funded_date").isNotNull())
             .groupBy(F.to_date("funded_date").alias("date_key")).agg(F.count(F.lit(1)).alias("_funds")))
    cal = date_dim(spark, start, end)
    day_type = (F.when(F.col("is_holiday") == 1, "Holiday").when(F.col("is_weekend") == 1, "Weekend")
                .when(F.col("is_month_end_rush") == 1, "Month End Rush").otherwise("Weekday"))
    days = cal.join(apps, "date_key", "left").join(funds, "date_key", "left")
    return days.groupBy(day_type.alias("day_type")).agg(
        F.count(F.lit(1)).alias("days"),
        (F.coalesce(F.sum("_apps"), F.lit(0)) / F.count(F.lit(1))).alias("applications_per_day"),
        (F.coalesce(F.sum("_funds"), F.lit(0)) / F.count(F.lit(1))).alias("fundings_per_day"))


# ---------------------------------------------------------------- servicing
def prepay_s_curve(book: DataFrame, bin_width: float = 0.25, keys=()) -> DataFrame:
    """Realised and modelled prepayment speed by refinance-incentive bin."""
    binned = book.withColumn("incentive_bin", F.floor(F.col("rate_incentive") / bin_width) * F.lit(bin_width))
    out = binned.groupBy(*keys, "incentive_bin").agg(
        F.count(F.lit(1)).alias("loan_months"),
        F.try_divide(F.sum("unscheduled_principal"),
                     F.sum(F.col("upb_beginning") - F.col("scheduled_principal"))).alias("realised_smm"),
        F.avg("annualized_cpr").alias("modelled_cpr"))
    return out.withColumn("realised_cpr", F.lit(1.0) - F.pow(F.lit(1.0) - F.col("realised_smm"), F.lit(12.0))) \
        .select(*keys, "incentive_bin", "loan_months", "realised_smm", "realised_cpr", "modelled_cpr")


def roll_rate_matrix(book: DataFrame, keys=()) -> DataFrame:
    """Observed month-to-month status transitions and their share of each starting state."""
    moves = (book.filter(F.col("is_new_addition") == 0)
             .groupBy(*keys, F.col("bom_status").alias("from_status"), F.col("delinquency_status").alias("to_status"))
             .agg(F.count(F.lit(1)).alias("transitions")))
    return moves.withColumn("share", F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy(*keys, "from_status")))


def cohort_retention(book: DataFrame) -> DataFrame:
    """Share of each funding vintage's loans and balance still serviced at each age."""
    aged = book.withColumns({
        "vintage_month": F.col("funding_month"),
        "age_months": F.months_between("as_of_month", "funding_month").cast("int"),
    })
    vintage = (aged.filter(F.col("age_months") == 0).groupBy("vintage_month")
               .agg(F.count(F.lit(1)).alias("_loans0"), F.sum("loan_amount").alias("_amount0")))
    live = F.col("upb_ending") > 0
    cells = aged.groupBy("vintage_month", "age_months").agg(
        F.count_if(live).alias("loans"),
        F.sum(F.when(live, F.col("upb_ending")).otherwise(F.lit(0.0))).alias("_upb"))
    return (cells.join(F.broadcast(vintage), "vintage_month", "left")
            .select("vintage_month", "age_months", "loans",
                    F.try_divide(F.col("loans").cast("double"), F.col("_loans0")).alias("loan_share"),
                    F.try_divide(F.col("_upb"), F.col("_amount0")).alias("upb_share")))


def portfolio_roll_forward(book: DataFrame, keys=()) -> DataFrame:
    """Monthly servicing-right value bridge that ties out.

    opening (last month's close) + additions (value of new loans at start) +
    revaluation (start value minus the loan's last close) + runoff +
    prepayment + credit-and-rate + residual = close. Exit rows are kept, so
    prepayment shows. Unrounded loan values are summed, then rounded.
    """
    prev_close = F.lag("_value_eom").over(Window.partitionBy("loan_id", *keys).orderBy("as_of_month"))
    per_loan = book.withColumns({
        "_addition": F.when(F.col("is_new_addition") == 1, F.col("_value_bom")).otherwise(F.lit(0.0)),
        "_revaluation": F.when(F.col("is_new_addition") == 1, F.lit(0.0))
        .otherwise(F.col("_value_bom") - F.coalesce(prev_close, F.lit(0.0))),
        "_residual": F.col("_value_eom") - F.col("_value_bom") - F.col("_rf_runoff") - F.col("_rf_prepay")
        - F.col("_rf_credit"),
    })
    monthly = per_loan.groupBy(*keys, "as_of_month").agg(
        F.sum("_addition").alias("additions"),
        F.sum("_revaluation").alias("revaluation"),
        F.sum("_rf_runoff").alias("runoff"),
        F.sum("_rf_prepay").alias("prepayment"),
        F.sum("_rf_credit").alias("credit_and_rate"),
        F.sum("_residual").alias("residual"),
        F.sum("_value_eom").alias("closing_value"))
    opening = F.coalesce(F.lag("closing_value").over(Window.partitionBy(*keys).orderBy("as_of_month")), F.lit(0.0))
    out = monthly.withColumn("opening_value", opening)
    parts = ["opening_value", "additions", "revaluation", "runoff", "prepayment", "credit_and_rate", "residual"]
    bridge = F.col(parts[0])
    for p in parts[1:]:
        bridge = bridge + F.col(p)
    out = out.withColumn("tie_out_gap", F.col("closing_value") - bridge)
    return out.select(*keys, "as_of_month", *[F.round(c, 2).alias(c) for c in parts + ["closing_value", "tie_out_gap"]])


def cycle_time_quantiles_approx(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of funded cycle time by branch.

    ``percentile_approx`` keeps a bounded-size sketch per branch whose rank
    error is about 1/accuracy of the branch's count, so memory does not
    grow with the data; the loan count is exact.
    """
    rows = fact.filter((F.col("status") == P.FUNDED) & F.col("days_total_cycle").isNotNull())
    q = F.percentile_approx("days_total_cycle", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (rows.groupBy("branch_id").agg(F.count(F.lit(1)).alias("loans"), q.alias("_q"))
            .select("branch_id", "loans", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75", "p90"))]))
