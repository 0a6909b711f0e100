"""Validation of the tables and of the story they tell, as measures held against bounds.

A measure is one number from one query's result. A rule names a measure and
the range it should lie in; its label and detail are made from these, so a
rule is one line. Ranges describe an expected business story, so on other data
a rule may rightly fail. A measure that cannot be computed, because a table or
column is missing, fails its rules and leaves the others alone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.quality import eligibility_rules


@dataclass(frozen=True)
class Rule:
    """``measure`` lies between ``low`` and ``high``; either end may be open."""

    measure: str
    low: float | None = None
    high: float | None = None

    @property
    def label(self) -> str:
        bounds = [f"{word} {bound:,g}" for word, bound in (("at least", self.low), ("at most", self.high))
                  if bound is not None]
        return f"{self.measure}: {' and '.join(bounds)}"


# Measures of program limits, in the order of the eligibility rules.
LIMIT_MEASURES = tuple(f"files breaking limit {number}: {what}" for number, what in enumerate((
    "jumbo LTV", "jumbo amount", "conventional amount", "FHA amount", "USDA amount", "government occupancy",
    "investor LTV", "USDA purpose", "conventional cash-out LTV", "FICO floor", "CLTV under LTV"), 1))

RULES = (
    Rule("unreadable input tables", high=0),
    Rule("views that do not resolve", high=0),
    Rule("applications", 20_000, 25_000),
    Rule("condition rows of unknown loans", high=0),
    Rule("tape rows of unknown loans", high=0),
    Rule("total cycle, after / before", 1.3),
    Rule("appraisal wait, after / before", 2.0),
    Rule("underwriting queue, after / before", high=1.6),
    Rule("appraisal growth / underwriting work growth", 1.8),
    Rule("condition rounds, after / before", 1.2),
    Rule("rural share of loans", 0.15, 0.3),
    Rule("rural share of delay / share of loans", 1.6),
    Rule("rural wait / metro wait", 1.8),
    Rule("fallout rate, after / before", 1.5),
    Rule("lost volume in millions", 500),
    Rule("book value rises with each shock", 1),
    Rule("prepayment speed falls with each shock", 1),
    Rule("value change at -100 bp in percent", -45, -15),
    Rule("gain at higher rates under loss at lower", 1),
    Rule("prepayment speed, November / August 2024", 1.35),
    Rule("value multiple, November / August 2024", high=0.95),
    Rule("percent of loans current", 92, 99),
    Rule("percent of loans seriously delinquent", high=4),
    *(Rule(measure, high=0) for measure in LIMIT_MEASURES),
    Rule("VA rate minus conventional rate, FICO 700-760", high=0),
    Rule("missing DTI, wholesale / retail", 2),
    Rule("fractional DTI values in one branch", 100),
    Rule("reapplications", 30),
    Rule("negative underwriting waits", 40),
    Rule("spellings of property type", 9),
    Rule("one vendor's monthly jump / its peers' jump", 1.25),
)


def _value(key: str, name: str, column: str) -> Column:
    """``column`` on the row whose ``key`` is ``name``."""
    return F.max(F.when(F.col(key) == name, F.col(column)))


def _change(metric: str) -> Column:
    return _value("metric", metric, "post") / _value("metric", metric, "pre")


def loan_measures(fact: DataFrame) -> DataFrame:
    """Everything that one pass over the loan fact can tell."""
    rate = lambda product: F.avg(F.when(F.col("fico").between(700, 760) & (F.col("loan_type") == product),
                                        F.col("note_rate")))
    fractional = fact.groupBy("branch_id").agg(F.count_if(F.col("dti") < 1).alias("n")).agg(F.max("n").alias("n"))
    return fact.agg(
        F.count("*").alias("applications"),
        *[F.count_if(F.coalesce(test, F.lit(False))).alias(measure)
          for (_, test), measure in zip(eligibility_rules(), LIMIT_MEASURES)],
        (rate("VA") - rate("Conventional")).alias("VA rate minus conventional rate, FICO 700-760"),
        F.count_if(F.col("days_uw_queue_wait") < 0).alias("negative underwriting waits"),
        F.count_distinct("property_type").alias("spellings of property type"),
    ).join(fractional.select(F.col("n").alias("fractional DTI values in one branch")), how="left", on=F.lit(True))


def orphan_measure(orphans: DataFrame, name: str) -> DataFrame:
    return orphans.agg(F.coalesce(F.sum("orphan_rows"), F.lit(0)).alias(name))


def shift_measures(shift: DataFrame) -> DataFrame:
    return shift.agg(
        _change("total_cycle").alias("total cycle, after / before"),
        _change("appraisal_wait").alias("appraisal wait, after / before"),
        _change("uw_queue_wait").alias("underwriting queue, after / before"),
        (_change("appraisal_wait") / _change("uw_touch")).alias("appraisal growth / underwriting work growth"),
        _change("condition_rounds").alias("condition rounds, after / before"))


def tier_measures(tiers: DataFrame) -> DataFrame:
    rural = lambda column: _value("market_tier", "Rural", column)
    return tiers.agg(
        rural("share_of_loans").alias("rural share of loans"),
        (rural("share_of_delay_days") / rural("share_of_loans")).alias("rural share of delay / share of loans"),
        (rural("avg_wait") / _value("market_tier", "Metro", "avg_wait")).alias("rural wait / metro wait"))


def fallout_measures(fallout: DataFrame) -> DataFrame:
    rate = lambda period: _value("shock_period", period, "fallout_pct")
    return fallout.agg((rate("Post-Shock") / rate("Pre-Shock")).alias("fallout rate, after / before"),
                       F.sum("lost_volume_m").alias("lost volume in millions"))


def shock_measures(shocks: DataFrame) -> DataFrame:
    return shocks.agg(
        F.first("value_rises_with_rates").cast("int").alias("book value rises with each shock"),
        F.first("cpr_falls_with_rates").cast("int").alias("prepayment speed falls with each shock"),
        F.max(F.when(F.col("rate_shock_bp") == -100, F.col("pct_change_from_base")))
        .alias("value change at -100 bp in percent"),
        F.first("upside_smaller_than_downside").cast("int").alias("gain at higher rates under loss at lower"))


def history_measures(history: DataFrame) -> DataFrame:
    return history.agg(F.first("cpr_ratio_after_before").alias("prepayment speed, November / August 2024"),
                       F.first("multiple_ratio_after_before").alias("value multiple, November / August 2024"))


def delinquency_measures(mix: DataFrame) -> DataFrame:
    return mix.agg(F.first("pct_current").alias("percent of loans current"),
                   F.first("pct_serious").alias("percent of loans seriously delinquent"))


def missing_measures(missing: DataFrame) -> DataFrame:
    dti = missing.where(F.col("column_name") == "dti")
    return dti.agg(F.try_divide(_value("channel", "Wholesale", "pct_null"), _value("channel", "Retail", "pct_null"))
                   .alias("missing DTI, wholesale / retail"))


def vendor_measures(spikes: DataFrame) -> DataFrame:
    """The largest monthly jump of a vendor's wait against the median vendor's in the same month.

    A market-wide slowdown lifts all vendors alike and so does not count.
    """
    jump = F.col("avg_wait") / F.col("prev_avg_wait")
    months = spikes.where("prev_avg_wait > 0").groupBy("order_month").agg(
        (F.max(jump) / F.median(jump)).alias("over_peers"))
    return months.agg(F.max("over_peers").alias("one vendor's monthly jump / its peers' jump"))


def unresolved(builders: dict[str, Callable[[], DataFrame]]) -> int:
    """How many of these tables or views cannot be read or resolved."""
    failed = 0
    for build in builders.values():
        try:
            build().schema
        except (AnalysisException, ValueError):
            failed += 1
    return failed


def validation_report(spark: SparkSession, tables: dict[str, Callable[[], DataFrame]],
                      views: dict[str, Callable[[], DataFrame]], measures: list[Callable[[], DataFrame]],
                      rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Hold every measure against its rule: check_id, label, passed and detail, and a tally as check 0.

    ``measures`` build one-row results whose columns are named as in the rules.
    Each runs once; what comes back is one number a rule.
    """
    found: dict[str, float | None] = {"unreadable input tables": unresolved(tables),
                                      "views that do not resolve": unresolved(views)}
    for build in measures:
        try:
            row = build().first()
        except (AnalysisException, ValueError):
            continue
        found |= row.asDict() if row else {}
    rows = []
    for number, rule in enumerate(rules, 1):
        value = found.get(rule.measure)
        passed = value is not None and (rule.low is None or value >= rule.low) and (rule.high is None or value <= rule.high)
        rows.append((number, rule.label, passed, "not measured" if value is None else f"measured {float(value):,.4g}"))
    good = sum(row[2] for row in rows)
    rows.append((0, "all rules", good == len(rules), f"{good} of {len(rules)} hold"))
    return spark.createDataFrame(rows, "check_id int, label string, passed boolean, detail string")
