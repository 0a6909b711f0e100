"""Analyses of the bottleneck story, credit and prepayment, and the lender profile.

Each is a grouped aggregate over a fact; windows only run over the small
aggregated result (a handful of periods, tiers, shocks or months).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions import params as P
from loanlens.functions.exprs import date_lit
from loanlens.operators.servicing import with_month_rates

BOTTLENECK_METRICS = (
    ("appraisal_wait", "days_appraisal_wait"),
    ("uw_touch", "days_uw_touch"),
    ("uw_queue_wait", "days_uw_queue_wait"),
    ("condition_days", "days_condition_clearing"),
    ("condition_rounds", "condition_rounds"),
    ("total_cycle", "days_total_cycle"),
)


def bottleneck_shift(fact: DataFrame) -> DataFrame:
    """Before-and-after means of the stage times, rounds and cycle of funded loans.

    One aggregate computes both periods of every metric; the row is then
    unfolded to one row per metric. The percent change is null when the
    pre-shock mean is 0 or missing.
    """
    rows = fact.filter((F.col("status") == P.FUNDED) & (F.col("days_total_cycle") > 0)
                       & (F.col("days_uw_queue_wait") >= 0))
    aggs = []
    for name, c in BOTTLENECK_METRICS:
        for p, tag in (("Pre-Shock", "pre"), ("Post-Shock", "post")):
            aggs.append(F.avg(F.when(F.col("shock_period") == p, F.col(c).cast("double"))).alias(f"{name}__{tag}"))
    structs = [F.struct(F.lit(name).alias("metric"), F.col(f"{name}__pre").alias("pre"),
                        F.col(f"{name}__post").alias("post")) for name, _ in BOTTLENECK_METRICS]
    out = rows.agg(*aggs).select(F.inline(F.array(*structs)))
    change = F.when(F.col("pre") != 0, (F.col("post") - F.col("pre")) / F.col("pre") * F.lit(100.0))
    return out.withColumn("pct_change", change)


def delay_concentration(fact: DataFrame) -> DataFrame:
    """Post-shock appraisal delay by market tier, with each tier's share of loans and delay days."""
    rows = fact.filter((F.col("shock_period") == "Post-Shock") & F.col("days_appraisal_wait").isNotNull())
    tiers = rows.groupBy("market_tier").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("days_appraisal_wait").alias("total_wait"),
        F.avg("days_appraisal_wait").alias("avg_wait"))
    whole = Window.partitionBy()
    return tiers.withColumns({
        "share_of_loans": F.col("loans") / F.sum("loans").over(whole),
        "share_of_delay_days": F.try_divide(F.col("total_wait"), F.sum("total_wait").over(whole)),
    })


def fallout_by_period(fact: DataFrame) -> DataFrame:
    """Fallout rate and lost volume in millions per shock period."""
    fallout = F.col("status") == P.FALLOUT
    return fact.groupBy("shock_period").agg(
        F.count(F.lit(1)).alias("applications"),
        (F.lit(100.0) * F.count_if(fallout) / F.count(F.lit(1))).alias("fallout_pct"),
        (F.coalesce(F.sum(F.when(fallout, F.col("loan_amount"))), F.lit(0.0)) / F.lit(1e6)).alias("lost_volume_m"))


def product_pricing_gap(loans: DataFrame, fico_band=(700, 760)) -> DataFrame:
    """Mean VA and Conventional note rates within an inclusive FICO band, and the gap."""
    lo, hi = fico_band
    band = loans.filter(F.col("fico").between(lo, hi))
    return band.agg(
        F.avg(F.when(F.col("loan_type") == "VA", F.col("note_rate"))).alias("va_rate"),
        F.avg(F.when(F.col("loan_type") == "Conventional", F.col("note_rate"))).alias("conventional_rate"),
    ).withColumn("gap", F.col("conventional_rate") - F.col("va_rate"))


def panel_capacity(counties: DataFrame) -> DataFrame:
    """Per county: panel depth over the median county's, and the state's metro share.

    The county table is a bounded dimension, so the whole-table median is a
    window over it.
    """
    from loanlens.functions.exprs import round_half_even
    from loanlens.operators.loans import market_tier
    whole = Window.partitionBy()
    median = F.median("appraiser_panel_depth").over(whole)
    return counties.select(
        "geo_id",
        round_half_even(F.try_divide(F.col("appraiser_panel_depth").cast("double"), median), 3)
        .alias("panel_capacity_index"),
        (F.lit(1.0) - F.avg("rural_flag").over(Window.partitionBy("state"))).alias("state_metro_share"),
        market_tier("rural_flag").alias("market_tier"))


def quarterly_volume_share(loans: DataFrame, product: str = "VA") -> DataFrame:
    """Closed volume per quarter, one product's volume and its share."""
    funded = loans.filter((F.col("status") == P.FUNDED) & F.col("funded_date").isNotNull())
    return (funded.groupBy(F.to_date(F.date_trunc("quarter", "funded_date")).alias("quarter_start"))
            .agg(F.sum("loan_amount").alias("closed_volume"),
                 F.coalesce(F.sum(F.when(F.col("loan_type") == product, F.col("loan_amount"))), F.lit(0.0))
                 .alias("product_volume"))
            .withColumn("product_share", F.try_divide(F.col("product_volume"), F.col("closed_volume"))))


def rate_vs_market(spark: SparkSession, loans: DataFrame, rates: DataFrame) -> DataFrame:
    """Monthly mean funded note rate against the monthly market rate; advantage = market − lender."""
    funded = loans.filter((F.col("status") == P.FUNDED) & F.col("funded_date").isNotNull())
    lender = funded.groupBy(F.trunc(F.to_date("funded_date"), "MM").alias("month")).agg(
        F.avg("note_rate").alias("lender_rate"))
    return (with_month_rates(lender, rates, "month").withColumnRenamed("market_rate_30yr", "market_rate")
            .withColumn("advantage", F.col("market_rate") - F.col("lender_rate"))
            .select("month", "lender_rate", "market_rate", "advantage"))


def msr_net_activity(trades: DataFrame) -> DataFrame:
    """Monthly servicing-right balance acquired and sold, the net, and its year-to-date total.

    Repeated trade confirmations count once. The running total is a window
    per calendar year over the monthly result.
    """
    distinct = trades.dropDuplicates(["trade_id"])
    monthly = distinct.groupBy(F.trunc("trade_date", "MM").alias("month")).agg(
        F.coalesce(F.sum(F.when(F.col("side") == "Acquired", F.col("upb"))), F.lit(0.0)).alias("acquired_upb"),
        F.coalesce(F.sum(F.when(F.col("side") == "Sold", F.col("upb"))), F.lit(0.0)).alias("sold_upb"))
    monthly = monthly.withColumn("net_upb", F.col("acquired_upb") - F.col("sold_upb"))
    ytd = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("ytd_net_upb", F.sum("net_upb").over(ytd))


# ---------------------------------------------------------------- servicing
def shock_sensitivity(shocks: DataFrame, keys=()) -> DataFrame:
    """Book value and mean speed per rate shock, change from the base case, monotonicity, asymmetry."""
    per_shock = shocks.groupBy(*keys, "rate_shock_bp").agg(
        (F.sum("scenario_msr_value") / F.lit(1e6)).alias("msr_value_m"),
        F.avg("scenario_cpr").alias("avg_cpr"))
    whole = Window.partitionBy(*keys)
    ordered = Window.partitionBy(*keys).orderBy("rate_shock_bp")
    base = F.max(F.when(F.col("rate_shock_bp") == 0, F.col("msr_value_m"))).over(whole)
    out = per_shock.withColumns({
        "pct_change_from_base": F.try_divide(F.col("msr_value_m") - base, base) * F.lit(100.0),
        "_value_up": F.coalesce(F.col("msr_value_m") >= F.lag("msr_value_m").over(ordered), F.lit(True)),
        "_cpr_down": F.coalesce(F.col("avg_cpr") <= F.lag("avg_cpr").over(ordered), F.lit(True)),
    })
    down = F.max(F.when(F.col("rate_shock_bp") == -100, F.col("pct_change_from_base"))).over(whole)
    up = F.max(F.when(F.col("rate_shock_bp") == 100, F.col("pct_change_from_base"))).over(whole)
    return out.select(
        *keys, "rate_shock_bp", "msr_value_m", "avg_cpr", "pct_change_from_base",
        F.bool_and("_value_up").over(whole).alias("value_rises_with_rates"),
        F.bool_and("_cpr_down").over(whole).alias("cpr_falls_with_rates"),
        (F.abs(up) < F.abs(down)).alias("upside_smaller_than_downside"))


def _value_in_month(column: str, month: str):
    """A column's value in one month, spread to every row of a small monthly result."""
    return F.max(F.when(F.col("as_of_month") == date_lit(month), F.col(column))).over(Window.partitionBy())


def prepay_history(panel: DataFrame, before: str = "2024-08-01", after: str = "2024-11-01") -> DataFrame:
    """Monthly mean speed, multiple and market rate of loans with a balance, against two reference months."""
    monthly = panel.filter(F.col("upb_ending") > 0).groupBy("as_of_month").agg(
        F.avg("annualized_cpr").alias("avg_cpr"),
        F.avg("msr_multiple").alias("avg_multiple"),
        F.avg("market_rate_30yr").alias("market_rate"))
    return monthly.withColumns({
        "is_compared_month": F.col("as_of_month").isin(date_lit(before), date_lit(after)),
        "cpr_ratio_after_before": F.try_divide(_value_in_month("avg_cpr", after), _value_in_month("avg_cpr", before)),
        "multiple_ratio_after_before": F.try_divide(_value_in_month("avg_multiple", after), _value_in_month("avg_multiple", before)),
    })


def delinquency_mix(snapshot: DataFrame) -> DataFrame:
    """Delinquency distribution of the latest month's loans with a balance.

    ``snapshot`` holds the last month's panel rows with a balance.
    """
    per_status = snapshot.groupBy("delinquency_status").agg(F.count(F.lit(1)).alias("loans"))
    whole = Window.partitionBy()
    total = F.sum("loans").over(whole)
    return per_status.select(
        "delinquency_status", "loans",
        (F.lit(100.0) * F.col("loans") / total).alias("pct_of_loans"),
        (F.lit(100.0) * F.sum(F.when(F.col("delinquency_status") == "Current", F.col("loans")).otherwise(0))
         .over(whole) / total).alias("pct_current"),
        (F.lit(100.0) * F.sum(F.when(F.col("delinquency_status").isin(list(P.SERIOUS_STATES)), F.col("loans"))
                              .otherwise(0)).over(whole) / total).alias("pct_serious"))


def servicing_portfolio_share(book: DataFrame, product: str = "VA") -> DataFrame:
    """Retained balance per quarter at its latest month, one product's share and mean speed.

    Months are aggregated first; the quarter's latest month is then picked
    from that small monthly result.
    """
    live = book.filter(F.col("upb_ending") > 0)
    monthly = live.groupBy("as_of_month").agg(
        F.sum("upb_ending").alias("total_upb"),
        F.sum(F.when(F.col("loan_type") == product, F.col("upb_ending")).otherwise(F.lit(0.0))).alias("_product_upb"),
        F.avg("annualized_cpr").alias("avg_cpr"))
    monthly = monthly.withColumn("quarter_start", F.to_date(F.date_trunc("quarter", "as_of_month")))
    monthly = monthly.withColumn("_latest", F.max("as_of_month").over(Window.partitionBy("quarter_start")))
    return (monthly.filter(F.col("as_of_month") == F.col("_latest"))
            .select("quarter_start", F.col("as_of_month").alias("month_used"), "total_upb",
                    F.try_divide(F.col("_product_upb"), F.col("total_upb")).alias("product_share"), "avg_cpr"))
