"""Studies of where time goes: waiting curves with open files, medians of any month range, causes of change, paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import params as P
from loanlens.functions.exprs import day_diff, ts_lit
from loanlens.functions.stats import exact_quantiles
from loanlens.operators.loans import fallout_truncate
from loanlens.plans.reports import MEDIAN_STAGES

# Milestones of a file in their usual order.
MILESTONES = ("application_date", "docs_received", "processing_start", "processing_end", "appraisal_ordered",
              "appraisal_received", "underwriting_start", "underwriting_end", "conditional_approval_date",
              "final_conditions_cleared", "ctc_date", "funded_date")


# ---------------------------------------------------------------- waits with open files
WAITS = (*P.QUEUE_STAGES, ("Total", "application_date", "funded_date"))


def stage_wait_curves(loans: DataFrame, cutoff: str = P.CUTOFF) -> DataFrame:
    """Share of files still in each stage after so many days, by shock period (product-limit estimate).

    Expects ``shock_period``. A file still open at the cut-off counts among
    those at risk up to its age, so slow open files do not flatter the curve.
    Files are first counted by whole days; the running figures go over these
    counts only, of which a stage and period has one for each day.
    """
    cut = ts_lit(cutoff)
    waits = [F.struct(F.lit(stage).alias("stage"), F.col(start).alias("start"), F.col(end).alias("end"))
             for stage, start, end in WAITS]
    rows = fallout_truncate(loans).select("shock_period", "status", F.inline(F.array(*waits))).where(F.col("start") <= cut)
    done = F.col("end") <= cut
    is_open = (F.col("end") > cut) | (F.col("end").isNull() & (F.col("status") == P.IN_PROCESS))
    days = F.floor(day_diff("start", F.when(done, F.col("end")).otherwise(cut))).cast("int")
    counted = rows.where((done & (F.col("end") >= F.col("start"))) | is_open).groupBy("stage", "shock_period", days.alias("days")).agg(
        F.count("*").alias("_files"), F.count_if(done).alias("finished"))
    series = Window.partitionBy("stage", "shock_period")
    from_here = series.orderBy("days").rowsBetween(0, Window.unboundedFollowing)
    up_to_here = series.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    curve = counted.withColumn("at_risk", F.sum("_files").over(from_here)).withColumn(
        "still_open_share", F.product(1 - F.col("finished") / F.col("at_risk")).over(up_to_here))
    return curve.where("finished > 0").select("stage", "shock_period", "days", "at_risk", "finished", "still_open_share")


# ---------------------------------------------------------------- medians of any month range
# Values kept by a summary; with so many a median is off by under half a percent of the ranks.
SUMMARY_SIZE = 800
SUMMARISED = {"median_cycle_days": "days_total_cycle", "median_appraisal_wait": "days_appraisal_wait"}


def month_summaries(loans: DataFrame, state: str = "property_state") -> DataFrame:
    """Mergeable summaries of the stage times of each application month, for every state and for ``All``.

    Expects loans with ``valid_duration_loan`` and stage times. A summary has a
    fixed size however many loans it covers, so new months are added and
    stored ones never rebuilt.
    """
    states = F.array_compact(F.array(F.lit("All"), F.col(state)))
    return loans.where("valid_duration_loan").withColumn("property_state", F.explode(states)).groupBy(
        "property_state", "application_month").agg(F.count("*").alias("loans"), *[
            F.kll_sketch_agg_double(F.col(column).cast("double"), SUMMARY_SIZE).alias(name) for name, column in SUMMARISED.items()])


def range_medians(summaries: DataFrame) -> DataFrame:
    """Loans and approximate medians of every range of months of each state, from the summaries alone."""
    months = summaries.select("property_state", "application_month")
    first, last = (months.withColumnRenamed("application_month", name) for name in ("first_month", "last_month"))
    ranges = first.join(last, "property_state").where("first_month <= last_month")
    inside = ranges.join(summaries, "property_state").where("application_month between first_month and last_month")
    merged = inside.groupBy("property_state", "first_month", "last_month").agg(
        F.sum("loans").alias("loans"), *[F.kll_merge_agg_double(name, SUMMARY_SIZE).alias(name) for name in SUMMARISED])

    def median(name: str) -> Column:
        return F.when(F.kll_sketch_get_n_double(name) > 0, F.kll_sketch_get_quantile_double(name, F.lit(0.5))).alias(name)

    return merged.select("property_state", "first_month", "last_month", "loans", *map(median, SUMMARISED))


# ---------------------------------------------------------------- causes of a change
def cycle_change_causes(fact: DataFrame, segments: tuple[str, ...]) -> DataFrame:
    """Split the change in mean cycle time into another mix of loans and other times for like loans.

    For each value of each segment: its share of loans and mean days before and
    after the shock; ``mix_days`` is what its changed share adds to the overall
    mean, ``speed_days`` what its changed time adds. Both are means over the
    two orders in which mix and speed can change, so they sum to the whole
    change within each segment. A missing value is a value of its own.
    """
    parts = [F.struct(F.lit(name).alias("segment"), F.col(name).cast("string").alias("segment_value")) for name in segments]
    rows = fact.filter((F.col("status") == P.FUNDED) & (F.col("days_total_cycle") > 0) & (F.col("days_uw_queue_wait") >= 0)
                       & F.col("shock_period").isin("Pre-Shock", "Post-Shock"))
    pre, post = F.col("shock_period") == "Pre-Shock", F.col("shock_period") == "Post-Shock"
    values = rows.select("shock_period", "days_total_cycle", F.inline(F.array(*parts))).groupBy("segment", "segment_value").agg(
        F.count_if(pre).alias("n_pre"), F.count_if(post).alias("n_post"),
        F.sum(F.when(pre, F.col("days_total_cycle"))).alias("days_pre"),
        F.sum(F.when(post, F.col("days_total_cycle"))).alias("days_post"))
    whole = Window.partitionBy("segment")
    total = lambda name: F.sum(name).over(whole)
    values = values.withColumns({
        "share_pre": F.try_divide("n_pre", total("n_pre")), "share_post": F.try_divide("n_post", total("n_post")),
        "avg_pre": F.try_divide("days_pre", "n_pre"), "avg_post": F.try_divide("days_post", "n_post"),
        "middle": (F.try_divide(total("days_pre"), total("n_pre")) + F.try_divide(total("days_post"), total("n_post"))) / 2,
    }).where("middle is not null")
    before, after = F.coalesce("avg_pre", "avg_post"), F.coalesce("avg_post", "avg_pre")
    return values.select(
        "segment", "segment_value", "share_pre", "share_post", "avg_pre", "avg_post",
        ((F.col("share_post") - F.col("share_pre")) * ((before + after) / 2 - F.col("middle"))).alias("mix_days"),
        ((F.col("share_pre") + F.col("share_post")) / 2 * (after - before)).alias("speed_days"))


# ---------------------------------------------------------------- paths
def milestone_paths(loans: DataFrame) -> DataFrame:
    """The orders in which files pass their milestones, how common each is, how it ends and how long it takes."""
    passed = F.array_sort(F.filter(F.array(*[
        F.struct(F.col(name).alias("at"), F.lit(i).alias("place"), F.lit(name).alias("name"))
        for i, name in enumerate(MILESTONES)]), lambda one: one["at"].isNotNull()))
    rows = fallout_truncate(loans).select("status", passed.alias("passed")).select(
        "status", F.array_join(F.col("passed")["name"], " > ").alias("path"),
        day_diff(F.get(F.col("passed"), F.lit(0))["at"], F.element_at("passed", -1)["at"]).alias("days"))
    paths = rows.groupBy("path").agg(
        F.count("*").alias("loans"), F.avg((F.col("status") == P.FUNDED).cast("double")).alias("funded_share"),
        F.avg((F.col("status") == P.FALLOUT).cast("double")).alias("fallout_share"), F.avg("days").alias("avg_days"))
    # The window goes over paths, not loans.
    return paths.select("path", "loans", (F.col("loans") / F.sum("loans").over(Window.partitionBy())).alias("loan_share"),
                        "funded_share", "fallout_share", "avg_days")


# ---------------------------------------------------------------- what to fix first
def bottleneck_what_if(fact: DataFrame) -> DataFrame:
    """Days that post-shock loans would have saved had one stage run as before the shock, by stage and market tier.

    Expects ``stage_durations``, ``shock_period`` and ``market_tier``. In each
    scenario, loans that spent longer in the stage than its pre-shock median
    are cut to that median. Processing and appraisal run side by side, and
    underwriting waits for both: a cut in one of them saves no more than until
    the other is done. Other stages save all that is cut.
    """
    rows = fact.where((F.col("status") == P.FUNDED) & (F.col("days_total_cycle") > 0) & (F.col("days_uw_queue_wait") >= 0))
    until_ready = lambda end: day_diff(end, "uw_ready_date")
    # How long before underwriting the stage itself and the one beside it ended.
    side_by_side = {"days_processing": (until_ready("processing_end"), until_ready("appraisal_received")),
                    "days_appraisal_wait": (until_ready("appraisal_received"), until_ready("processing_end"))}
    stages = []
    for name in MEDIAN_STAGES:
        own, other = side_by_side.get(name, (F.lit(0.0), F.lit(None).cast("double")))
        stages.append(F.struct(F.lit(name).alias("scenario"), F.col(name).alias("days"), own.alias("own"), other.alias("other")))
    spent = rows.select("shock_period", "market_tier", "days_total_cycle", F.inline(F.array(*stages)))
    limits = exact_quantiles(spent.where("shock_period = 'Pre-Shock'"), "days", ["scenario"], {"limit_days": 0.5})
    # One limit for each of the seven stages.
    cut = spent.where("shock_period = 'Post-Shock'").join(F.broadcast(limits.select("scenario", "limit_days")), "scenario", "left")
    saved = F.when(F.col("days") > F.col("limit_days"), F.least("other", F.col("own") + F.col("days") - F.col("limit_days")))
    return cut.groupBy("scenario", "market_tier").agg(
        F.count(F.lit(1)).alias("loans"), F.first("limit_days").alias("limit_days"),
        F.avg("days_total_cycle").alias("avg_cycle_days"), F.avg(F.coalesce(saved, F.lit(0.0))).alias("avg_days_saved"))
