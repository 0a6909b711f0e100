"""Daily and weekly time series: rates, arrivals, backlog, congestion and queues.

Facts are aggregated to one row per day first (with map-side partial
aggregation), then placed on a dense date spine, and only then windowed.
Row frames therefore mean days, and every window runs over a series whose
length is bounded by the calendar, not by the number of loans.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions import params as P
from loanlens.functions.calendar import US_HOLIDAYS, calendar_attributes, day_spine, is_holiday
from loanlens.functions.exprs import clip, date_lit, round_half_even
from loanlens.operators.joins import monthly_rates, weekly_rate_by_day


# ---------------------------------------------------------------- rates
def rate_trend(rates: DataFrame) -> DataFrame:
    """Weekly 30-year rate with its change over four quotes and a trailing three-quote mean.

    Offsets count rows: a missing week is not filled. The first four rows have
    a change of 0. The weekly series is bounded by its calendar span.
    """
    w = Window.orderBy("week_start")
    change = F.col("market_rate_30yr") - F.lag("market_rate_30yr", 4).over(w)
    return rates.select(
        "week_start", "market_rate_30yr",
        F.coalesce(round_half_even(change, 3), F.lit(0.0)).alias("rate_4wk_change"),
        F.avg("market_rate_30yr").over(w.rowsBetween(-2, 0)).alias("rate_3wk_mean"))


def monthly_resample(spark: SparkSession, rates: DataFrame, start: str = "2024-01-01",
                     end: str = "2026-12-01") -> DataFrame:
    """Monthly mean rates on a full month spine, filled forward then backward."""
    from loanlens.functions.calendar import month_spine
    return monthly_rates(rates, month_spine(spark, start, end))


def refi_incentive(rates: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Daily refinance incentive: the trailing one-year high rate minus today's rate.

    The daily series runs from the first to the last quote week; each day
    carries the latest quote. Partial windows at the start count.
    """
    daily = weekly_rate_by_day(rates).select("day", F.col("market_rate_30yr").alias("rate"))
    w = Window.orderBy("day").rowsBetween(-(lookback_days - 1), 0)
    return (daily.withColumn("trailing_high", F.max("rate").over(w))
            .withColumn("incentive", F.greatest(F.col("trailing_high") - F.col("rate"), F.lit(0.0))))


# ---------------------------------------------------------------- arrivals
def daily_counts(loans: DataFrame, spark: SparkSession, date_col: str = "application_date",
                 start: str = P.WINDOW_START, end: str = P.WINDOW_END, name: str = "applications",
                 keys=()) -> DataFrame:
    """Loans per calendar day on a zero-filled spine from ``start`` to ``end``, for each value of ``keys``.

    A missing segment value is a value of its own.
    """
    if keys:
        return segment_days(loans, start, end, date_col, keys, {name: F.lit(True)})
    counts = (loans.select(F.to_date(date_col).alias("day"))
              .filter(F.col("day").between(date_lit(start), date_lit(end)))
              .groupBy("day").agg(F.count(F.lit(1)).alias(name)))
    spine = day_spine(spark, start, end)
    return (spine.join(counts, "day", "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long")))


def segment_days(loans: DataFrame, start: str, end: str, date_col: str, keys, counts: dict) -> DataFrame:
    """Loans for which each condition of ``counts`` holds, for every segment value with loans and every day.

    Zero rows of all days are added before the last sum, so a missing value
    needs no join.
    """
    whole = {name: F.lit(0).cast("long").alias(name) for name in counts}
    segments = loans.select(*keys).distinct() if keys else loans.sparkSession.range(1)
    days = segments.select(
        *keys, F.explode(F.sequence(date_lit(start), date_lit(end))).alias("day"), *whole.values())
    found = loans.withColumn("day", F.to_date(date_col)).where(F.col("day").between(date_lit(start), date_lit(end))).groupBy(
        *keys, "day").agg(*[F.count_if(condition).alias(name) for name, condition in counts.items()])
    return days.unionByName(found).groupBy(*keys, "day").agg(*[F.sum(name).alias(name) for name in counts])


def branch_backlog(loans: DataFrame, branches: DataFrame, start: str = P.WINDOW_START,
                   end: str = P.WINDOW_END) -> DataFrame:
    """Backlog per branch and day, each branch's from its own arrivals; ``branches`` lists the ids."""
    days = F.sequence(date_lit(start), date_lit(end))
    spine = branches.select("branch_id").distinct().withColumn("day", F.explode(days))
    counts = loans.groupBy("branch_id", F.to_date("application_date").alias("day")).agg(
        F.count(F.lit(1)).alias("applications"))
    trailing = Window.partitionBy("branch_id").orderBy("day").rowsBetween(-13, 0)
    arrivals = spine.join(counts, ["branch_id", "day"], "left").fillna(0, ["applications"]).withColumn(
        "mean_14d", F.avg("applications").over(trailing))
    return backlog_ewma(arrivals, start=start, keys=("branch_id",))


def daily_arrivals(loans: DataFrame, spark: SparkSession, start: str = P.WINDOW_START,
                   end: str = P.WINDOW_END, smoothing_days: int = 14, keys=()) -> DataFrame:
    """Applications per day, zero-filled, with a trailing mean over ``smoothing_days``, for each value of ``keys``."""
    w = Window.partitionBy(*keys).orderBy("day").rowsBetween(-(smoothing_days - 1), 0)
    return (daily_counts(loans, spark, "application_date", start, end, keys=keys)
            .withColumn("mean_14d", F.avg("applications").over(w)))


def backlog_ewma(arrivals: DataFrame, halflife_days: float = 52.0, arrivals_weight: float = 0.38,
                 start: str = P.WINDOW_START, keys=()) -> DataFrame:
    """Backlog as the weight-normalised exponential mean of smoothed arrivals.

    With decay ``w = 0.5^(1/h)``, ``Σ w^(t−i)·x_i / Σ w^(t−i)`` equals the
    ratio of two running sums weighted by ``2^(i/h)``, which Spark computes
    in one ordered window. Demand blends today's arrivals with the backlog.
    """
    idx = F.datediff("day", date_lit(start)).cast("double")
    weight = F.pow(F.lit(2.0), idx / F.lit(float(halflife_days)))
    w = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    out = arrivals.withColumn("_wt", weight)
    out = out.withColumn("backlog", F.sum(F.col("_wt") * F.col("mean_14d")).over(w) / F.sum("_wt").over(w))
    return out.withColumn(
        "demand", F.lit(arrivals_weight) * F.col("mean_14d") + F.lit(1.0 - arrivals_weight) * F.col("backlog")
    ).drop("_wt")


def congestion_multiplier(utilisation, model: P.CongestionModel = P.CongestionModel()):
    """Flat below the knee, then rising with a power: the queueing response to load."""
    excess = F.greatest(utilisation - F.lit(model.knee), F.lit(0.0))
    return clip(F.lit(1.0) + F.pow(excess / F.lit(1.0 - model.knee), F.lit(model.exponent)), 1.0, model.ceiling)


def capacity_utilization(backlog: DataFrame, model: P.CongestionModel = P.CongestionModel(),
                         pre_end: str = P.PRE_SHOCK_END, keys=()) -> DataFrame:
    """Daily capacity, utilisation and congestion multiplier of processing, appraisal and underwriting.

    Capacity is sized so that pre-shock demand runs at each stage's target
    utilisation; internal stages then flex with the surge seen four weeks
    earlier, while the external appraisal panel does not flex at all.
    """
    whole = Window.partitionBy(*keys)
    ordered = Window.partitionBy(*keys).orderBy("day")
    out = backlog.withColumn("base_demand", F.greatest(
        F.avg(F.when(F.col("day") <= date_lit(pre_end), F.col("demand"))).over(whole), F.lit(1e-9)))
    out = out.withColumn("surge", F.greatest(F.col("demand") / F.col("base_demand"), F.lit(1.0)))
    out = out.withColumn("lagged_surge", F.coalesce(F.lag("surge", model.surge_lag_days).over(ordered), F.lit(1.0)))
    cols = {}
    for stage, (target, elasticity, cap) in model.stages.items():
        capacity = (F.col("base_demand") / F.lit(target)) * (F.lit(1.0) + F.lit(elasticity) * (F.col("lagged_surge") - 1))
        util = clip(F.col("demand") / capacity, 0.0, cap)
        cols[f"{stage}_capacity"] = capacity
        cols[f"{stage}_utilization"] = util
        cols[f"{stage}_multiplier"] = congestion_multiplier(util, model)
    return out.withColumns(cols)


def congestion_series(loans: DataFrame, spark: SparkSession, model: P.CongestionModel = P.CongestionModel(),
                      start: str = P.WINDOW_START, end: str = P.WINDOW_END, keys=()) -> DataFrame:
    """Arrivals, backlog and congestion per day from the observed applications, for each value of ``keys``."""
    arrivals = daily_arrivals(loans, spark, start, end, keys=keys)
    backlog = backlog_ewma(arrivals, model.backlog_halflife_days, model.arrivals_weight, start, keys)
    return capacity_utilization(backlog, model, keys=keys)


def congestion_by_segment(loans: DataFrame, segments, model: P.CongestionModel = P.CongestionModel()) -> DataFrame:
    """Daily demand and congestion of each stage for every value of every segment column, and for the portfolio."""
    parts = F.array(F.struct(F.lit("portfolio").alias("segment"), F.lit("all").alias("segment_value")), *[
        F.struct(F.lit(name).alias("segment"), F.col(name).cast("string").alias("segment_value")) for name in segments])
    keys = ["segment", "segment_value"]
    series = congestion_series(loans.select("application_date", F.inline(parts)), loans.sparkSession, model, keys=keys)
    stages = F.array(*[F.struct(F.lit(stage.title()).alias("stage"), *[F.col(f"{stage}_{column}").alias(name) for column, name in (
        ("capacity", "capacity"), ("utilization", "utilization"), ("multiplier", "congestion"))]) for stage in model.stages])
    return series.select(*keys, "day", "demand", F.inline(stages)).select(
        *keys, "stage", "day", "demand", "capacity", "utilization", "congestion")


def stage_congestion(loans: DataFrame, congestion: DataFrame, start: str = P.WINDOW_START,
                     end: str = P.WINDOW_END) -> DataFrame:
    """Congestion multipliers on the day a loan reached processing, appraisal and underwriting.

    Days are clamped to the series window; a missing date reads 1.0 (no
    congestion). Each lookup is a broadcast equi-join on the bounded series.
    Expects ``uw_ready_date`` (from ``stage_durations``).
    """
    lo, hi = date_lit(start), date_lit(end)
    out = loans
    for stage, milestone, name in (("processing", "docs_received", "mult_processing"),
                                   ("appraisal", "appraisal_ordered", "mult_appraisal"),
                                   ("underwriting", "uw_ready_date", "mult_underwriting")):
        key = f"_{stage}_day"
        series = F.broadcast(congestion.select(F.col("day").alias(key), F.col(f"{stage}_multiplier").alias(name)))
        clamped = F.when(F.col(milestone).isNotNull(), F.least(F.greatest(F.to_date(milestone), lo), hi))
        out = (out.withColumn(key, clamped)
               .join(series, key, "left").drop(key)
               .withColumn(name, F.coalesce(F.col(name), F.lit(1.0))))
    return out


# ---------------------------------------------------------------- demand
def demand_vs_expected(loans: DataFrame, rates: DataFrame, spark: SparkSession,
                       start: str = P.WINDOW_START, end: str = P.WINDOW_END,
                       holidays=US_HOLIDAYS, keys=()) -> DataFrame:
    """Observed daily applications and purpose mix against those implied by rates and the calendar.

    With ``keys`` each segment's own total is spread over the days.

    The demand index rises with the refinance incentive, follows a spring
    season, and is scaled by weekday and holiday factors; expected volume
    spreads the observed total in proportion to the index.
    """
    day = F.col("day")
    purpose = F.col("loan_purpose")
    purposes = segment_days(loans, start, end, "application_date", keys, {
        "applications": F.lit(True), "_purchase": purpose == "Purchase", "_rate_term": purpose == "Rate-Term Refi",
        "_cash_out": purpose == "Cash-Out Refi"})
    # After the last quote its incentive goes on; before the first there is none.
    incentive = day_spine(spark, start, end).join(refi_incentive(rates).select("day", "incentive"), "day", "left").withColumn(
        "incentive", F.coalesce(F.last("incentive", ignorenulls=True).over(
            Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)), F.lit(0.0)))
    df = purposes.join(F.broadcast(incentive), "day")
    i = F.col("incentive")
    season = F.lit(1.0) + F.lit(0.30) * F.sin(F.lit(2 * math.pi) * (F.dayofyear(day) - F.lit(78)) / F.lit(365.0))
    base = F.lit(0.10) + F.lit(2.55) * F.pow(i, F.lit(1.55)) + F.lit(0.92) * season * (F.lit(1.0) + F.lit(0.22) * i)
    dow = F.dayofweek(day)  # 1 = Sunday
    weekday = (F.when(dow.isin(2, 3, 4, 5), 1.13).when(dow == 6, 0.94).when(dow == 7, 0.24).otherwise(0.14))
    holiday = F.when(is_holiday(day, holidays), F.lit(0.18)).otherwise(F.lit(1.0))
    whole = Window.partitionBy(*keys)
    df = df.withColumn("demand_index", base * weekday * holiday)
    df = df.withColumn("expected_applications", F.col("demand_index") / F.sum("demand_index").over(whole)
                       * F.sum("applications").over(whole))
    t = clip(i / F.lit(1.10), 0.0, 1.0)
    mix = {"purchase": (0.78, 0.41), "rate_term": (0.08, 0.42), "cash_out": (0.14, 0.17)}
    cols = {}
    for name, (lo, hi) in mix.items():
        cols[f"{name}_share"] = F.try_divide(F.col(f"_{name}"), F.col("applications").cast("double"))
        cols[f"expected_{name}_share"] = F.lit(lo) + (F.lit(hi) - F.lit(lo)) * t
    return df.withColumns(cols).select(
        *keys, "day", "incentive", "demand_index", "applications", "expected_applications",
        "purchase_share", "expected_purchase_share", "rate_term_share", "expected_rate_term_share",
        "cash_out_share", "expected_cash_out_share")


# ---------------------------------------------------------------- queue
def daily_queue_depth(loans: DataFrame, spark: SparkSession, start: str = P.WINDOW_START,
                      end: str = P.WINDOW_END, carry_open: bool = False) -> DataFrame:
    """Loans in each pipeline stage per branch and day, as a sparse series.

    Each loan contributes +1 on the day it enters a stage and −1 on the day it
    leaves (a missing exit counts as leaving on ``end``), so the depth is a
    running sum of signed deltas and never a loan-by-day join. Deltas are
    summed per branch, stage and day before the shuffle, then placed on a
    dense day spine per branch and stage. Only positive depths are kept.
    With ``carry_open`` a missing exit keeps the loan in the stage through
    ``end``, and a loan that entered before ``start`` counts from ``start``.
    """
    lo, hi = date_lit(start), date_lit(end)
    entries = []
    for stage, entry, exit_ in P.QUEUE_STAGES:
        entries.append(F.struct(F.lit(stage).alias("stage"), F.to_date(entry).alias("entry"),
                                F.to_date(exit_).alias("exit")))
    staged = (loans.select("branch_id", F.inline(F.array(*entries)))
              .filter(F.col("entry").isNotNull()))
    if carry_open:
        exit_day = F.coalesce(F.col("exit"), F.date_add(hi, 1))
        entry_day = F.greatest(F.col("entry"), lo)
    else:
        exit_day = F.coalesce(F.col("exit"), hi)
        entry_day = F.col("entry")
    deltas = staged.select(
        "branch_id", "stage",
        F.inline(F.array(
            F.struct(entry_day.alias("snapshot_date"), F.lit(1).alias("delta")),
            F.struct(exit_day.alias("snapshot_date"), F.lit(-1).alias("delta")))))
    daily = (deltas.filter(F.col("snapshot_date").between(lo, hi))
             .groupBy("branch_id", "stage", "snapshot_date").agg(F.sum("delta").alias("delta")))
    keys = daily.select("branch_id", "stage").distinct()
    spine = keys.select("branch_id", "stage", F.explode(F.sequence(lo, hi)).alias("snapshot_date"))
    w = (Window.partitionBy("branch_id", "stage").orderBy("snapshot_date")
         .rowsBetween(Window.unboundedPreceding, 0))
    depth = (spine.join(daily, ["branch_id", "stage", "snapshot_date"], "left")
             .withColumn("loans_in_stage", F.sum(F.coalesce("delta", F.lit(0))).over(w).cast("int")))
    return (depth.filter(F.col("loans_in_stage") > 0)
            .select("snapshot_date", "branch_id", "stage", "loans_in_stage"))


# ---------------------------------------------------------------- calendar
def calendar_enrich(df: DataFrame, date_col: str, holidays=US_HOLIDAYS) -> DataFrame:
    """Attach the calendar attributes of a date column, computed from the date itself."""
    return df.withColumns(calendar_attributes(F.to_date(date_col), holidays))

