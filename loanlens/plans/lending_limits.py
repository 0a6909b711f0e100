"""Limits that loans obey in practice, found from the loans alone, and the few loans that break them."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators.quality import normalize_text
from loanlens.sources.tables import bounded_broadcast

TRAITS = {"loan_type": F.col, "loan_purpose": F.col, "occupancy": normalize_text, "property_type": normalize_text,
          "employment_type": F.col, "channel": F.col}
MEASURES = ("loan_amount", "ltv", "fico")
LEAST_LOANS = 100
# A limit may have this share of exceptions; loans outside the condition must pass it more often than that.
EXCEPTIONS, OUTSIDE = 0.01, 0.05
# Rules and limits, of which each combination of two traits' values has at most six.
BROADCAST_LIMITS = 1_000_000


def trait_values(loans: DataFrame) -> DataFrame:
    """For each loan and measure with a value: every condition that the loan meets, as an array of one or two parts."""
    parts = {name: F.concat(F.lit(f"{name}="), value(name)) for name, value in TRAITS.items()}
    met = [F.array(F.lit("")), *[F.array(part) for part in parts.values()],
           *[F.array(parts[a], parts[b]) for a, b in combinations(parts, 2)]]
    met = F.filter(F.array(*met), lambda one: ~F.exists(one, lambda part: part.isNull()))
    values = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).cast("double").alias("value")) for name in MEASURES])
    return loans.select("loan_id", met.alias("met"), F.inline(values)).where("value is not null").select(
        "loan_id", F.explode("met").alias("parts"), "measure", "value")


def beyond(value: str, bound: str = "bound", limit: str = "limit_value") -> Column:
    return F.when(F.col(bound) == "max", F.col(value) > F.col(limit)).otherwise(F.col(value) < F.col(limit))


def find_limits(counts: DataFrame) -> DataFrame:
    """Limits that matter, from how often each condition has each value (``parts``, ``measure``, ``value``, ``n``).

    A condition's limits are read off its counted values. Each part of it must
    matter: where the loan meets the rest but not this part, values pass the
    limit more often. Those figures are the rest's counts minus the
    condition's, so no loan is read again.
    """
    series = Window.partitionBy("parts", "measure")
    upto = F.sum("n").over(series.orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    placed = counts.where(F.col("parts") != F.array(F.lit(""))).withColumns({"loans": F.sum("n").over(series), "upto": upto}).where(
        F.col("loans") >= LEAST_LOANS).withColumns({"above": F.col("loans") - F.col("upto"), "below": F.col("upto") - F.col("n")})
    few = lambda name: F.col(name) <= EXCEPTIONS * F.col("loans")
    ends = placed.groupBy("parts", "measure").agg(
        F.max("loans").alias("loans"), F.min(F.when(few("above"), F.struct(F.col("value").alias("limit_value"), F.col("above").alias("exceptions")))).alias("top"),
        F.max(F.when(few("below"), F.struct(F.col("value").alias("limit_value"), F.col("below").alias("exceptions")))).alias("bottom"))
    limits = ends.select("parts", "measure", "loans", F.inline(F.array(
        F.struct(F.lit("max").alias("bound"), "top.*"), F.struct(F.lit("min").alias("bound"), "bottom.*"))))
    rest = F.when(F.size("parts") == 1, F.array(F.array(F.lit("")))).otherwise(
        F.transform("parts", lambda part: F.array(part)))
    tried = bounded_broadcast(limits.select("*", F.explode(rest).alias("rest")), BROADCAST_LIMITS)
    others = counts.withColumnsRenamed({"parts": "rest"}).join(tried, ["rest", "measure"]).groupBy(
        "parts", "measure", "bound", "limit_value", "loans", "exceptions", "rest").agg(
        (F.sum("n") - F.col("loans")).alias("others"),
        (F.coalesce(F.sum(F.when(beyond("value"), F.col("n"))), F.lit(0)) - F.col("exceptions")).alias("others_beyond"))
    matters = (F.col("others") == 0) | (F.col("others_beyond") > OUTSIDE * F.col("others"))
    return others.groupBy("parts", "measure", "bound", "limit_value", "loans", "exceptions").agg(
        F.every(matters).alias("rule")).where("rule").drop("rule")


def rule_breakers(values: DataFrame, rules: DataFrame) -> DataFrame:
    """Loans beyond a rule's limit: one row for each loan and rule."""
    broken = values.join(bounded_broadcast(rules.drop("loans", "exceptions"), BROADCAST_LIMITS), ["parts", "measure"])
    return broken.where(beyond("value")).select(
        "loan_id", F.array_join("parts", " & ").alias("condition"), "measure", "bound", "limit_value", "value")
