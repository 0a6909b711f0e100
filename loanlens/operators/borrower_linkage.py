"""Applications that probably come from one borrower, although amounts or terms changed.

Files carry no borrower's name, so links rest on evidence (the Fellegi-Sunter
model). A rejected or withdrawn application is held against later ones of the
same place, and each compared trait is worth the ratio of two shares: how
often it looks so between files of one borrower, and how often by chance.

Chance is seen in the data: an application filed *before* the rejected one
cannot follow from it. These earlier files are paired by the same rules, and
their traits show what strangers have in common. What borrowers keep is then
fitted by expectation maximisation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions import params as P
from loanlens.operators.quality import normalize_text, unit_repair
from loanlens.session import materialize

# Two ways to meet: files with like terms, and files on a like property. Each names the traits that must be equal
# and the amount that may differ by at most the given share. Traits not named may have changed.
PAIRINGS = {
    "terms": (("geo_id", "branch_id", "loan_purpose"), "loan_amount", 0.10),
    "property": (("geo_id", "property_type", "occupancy"), "appraised_value", 0.02),
}
TEXTS = ("loan_type", "loan_purpose", "branch_id", "property_type", "occupancy", "employment_type")
NUMBERS = ("loan_amount", "appraised_value", "fico", "dti")
# Levels of each comparison, most alike first; the last level of a trait is "anything else".
LEVELS = {"loan_amount": 4, "appraised_value": 4, "fico": 5, "dti": 5, "wait": 6, **dict.fromkeys(TEXTS, 2)}
UNKNOWN = -1
# Pairs' worth of belief in the starting shares, which keeps rare levels from deciding alone.
PRIOR_PAIRS = 5.0


def compared_files(loans: DataFrame) -> DataFrame:
    """The compared traits of each application, categories normalised and fractions of DTI turned into percents."""
    return unit_repair(loans).select(
        "loan_id", "geo_id", F.to_date("application_date").alias("day"), (F.col("status") == P.FALLOUT).alias("fell_out"),
        *[normalize_text(c).alias(c) if c in ("property_type", "occupancy") else F.col(c) for c in TEXTS],
        "loan_amount", "appraised_value", F.col("fico").cast("double").alias("fico"), F.col("dti_repaired").alias("dti"))


def relative_gap(c: str) -> Column:
    return F.try_divide(F.abs(F.col(f"b.{c}") - F.col(f"a.{c}")), F.greatest(f"a.{c}", f"b.{c}"))


def nearby_pairs(files: DataFrame, equal: tuple, amount: str, share: float, days: int) -> DataFrame:
    """Pairs of a fallen-out file ``a`` and another ``b`` filed up to ``days`` before or after it.

    Blocks are cut by the equal traits, by amount and by time, so that a
    county with a third of all loans spreads over many. The fallen-out file
    visits the neighbouring blocks; the other one stays in its own.
    """
    known = files.where((F.col(amount) > 0) & F.col("day").isNotNull())
    step = F.floor(F.log(F.col(amount)) / F.lit(-np.log1p(-share)))
    span = F.floor(F.unix_date("day") / F.lit(days))
    around = lambda c: F.explode(F.sequence(c - 1, c + 1))
    a = known.where("fell_out").withColumn("step", around(step)).withColumn("span", around(span)).alias("a")
    b = known.withColumns({"step": step, "span": span}).alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in (*equal, "step", "span")]
    gap = F.abs(F.datediff("b.day", "a.day"))
    return a.join(b, same).where((relative_gap(amount) <= share) & gap.between(1, days) & (F.col("a.loan_id") != F.col("b.loan_id")))


def placed(value: Column, *tests: Column) -> Column:
    """The number of the first test that holds, or the number of tests if none does; unknown without a value."""
    level = F.when(value.isNull(), UNKNOWN)
    for number, test in enumerate(tests):
        level = level.when(test, number)
    return level.otherwise(len(tests))


def comparison(days: int) -> dict[str, Column]:
    """How alike two files are in each trait. Borrowers come back with somewhat better figures, so rises and falls differ."""
    close = lambda c: placed(relative_gap(c), relative_gap(c) == 0, relative_gap(c) <= 0.02, relative_gap(c) <= 0.10)
    moved = lambda up, small, large: placed(up, up.between(0, small), up.between(small, large), up.between(-small, 0), up.between(-large, 0))
    wait = F.abs(F.datediff("b.day", "a.day"))
    same = {c: placed(F.col(f"a.{c}") == F.col(f"b.{c}"), F.col(f"a.{c}") == F.col(f"b.{c}")) for c in TEXTS}
    return {"loan_amount": close("loan_amount"), "appraised_value": close("appraised_value"),
            "fico": moved(F.col("b.fico") - F.col("a.fico"), 10, 25), "dti": moved(F.col("a.dti") - F.col("b.dti"), 2, 5),
            "wait": F.least(F.floor((wait - 1) * LEVELS["wait"] / F.lit(days)), F.lit(LEVELS["wait"] - 1)).cast("int"), **same}


def candidate_pairs(files: DataFrame, days: int) -> DataFrame:
    """All pairs of both pairings, each pair once, with their comparison levels and whether ``b`` came later."""
    found = None
    for name, (equal, amount, share) in PAIRINGS.items():
        pairs = nearby_pairs(files, equal, amount, share, days)
        if found is not None:
            equal, amount, share = PAIRINGS["terms"]
            met = (relative_gap(amount) <= share) & (F.col(f"a.{amount}") > 0) & (F.col(f"b.{amount}") > 0)
            for c in equal:
                met &= F.col(f"a.{c}") == F.col(f"b.{c}")
            pairs = pairs.where(~F.coalesce(met, F.lit(False)))
        changes = [F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in ("loan_amount", *TEXTS)]
        pairs = pairs.select(
            F.lit(name).alias("pairing"), F.col("b.loan_id").alias("loan_id"), F.col("a.loan_id").alias("earlier_loan_id"),
            F.datediff("b.day", "a.day").alias("days_between"), F.concat_ws(", ", *changes).alias("changed"),
            *[level.alias(f"_{c}") for c, level in comparison(days).items()])
        found = pairs if found is None else found.unionAll(pairs)
    return found


def fit_weights(patterns: pd.DataFrame, turns: int = 500) -> tuple[float, dict[str, np.ndarray]]:
    """Log-odds that any pair is a link, and what each level of each trait adds to them.

    ``patterns`` counts the pairs of each combination of levels: ``later`` for
    pairs that may be links, ``before`` for those that cannot.
    """
    later, before = (patterns[c].to_numpy(float) for c in ("later", "before"))
    levels = {c: patterns[f"_{c}"].to_numpy() for c in LEVELS}
    tally = lambda c, n: np.bincount(levels[c][levels[c] != UNKNOWN], n[levels[c] != UNKNOWN], LEVELS[c])
    start, chance = {}, {}
    for c, n in LEVELS.items():
        start[c] = 0.5 ** np.arange(n) / (0.5 ** np.arange(n)).sum()
        seen = tally(c, before) + 0.5
        chance[c] = seen / seen.sum()
    kept, share = start, 0.01
    for _ in range(turns):
        weights = {c: np.log(kept[c] / chance[c]) for c in LEVELS}
        odds = np.log(share / (1 - share)) + sum(np.where(levels[c] == UNKNOWN, 0.0, weights[c][levels[c]]) for c in LEVELS)
        linked = later / (1 + np.exp(-odds))
        fitted = (linked.sum() + 1e-3) / (later.sum() + 1)
        kept = {}
        for c in LEVELS:
            seen = tally(c, linked) + PRIOR_PAIRS * start[c]
            kept[c] = seen / seen.sum()
        settled, share = abs(fitted - share) < 1e-7 * share, fitted
        if settled:
            break
    return float(np.log(share / (1 - share))), {c: np.log(kept[c] / chance[c]) for c in LEVELS}


def log_odds(fitted: tuple[float, dict[str, np.ndarray]]) -> Column:
    base, weights = fitted
    total = F.lit(base)
    for c, values in weights.items():
        worth = F.element_at(F.array(*[F.lit(float(v)) for v in values]), F.col(f"_{c}") + 1)
        total += F.when(F.col(f"_{c}") == UNKNOWN, 0.0).otherwise(worth)
    return total


def borrower_links(spark: SparkSession, loans: DataFrame, days: int = 180, least: float = 0.5) -> DataFrame:
    """Each application's most probable earlier one of the same borrower, if at least ``least`` probable.

    The earlier application fell out at most ``days`` before. ``changed``
    names the terms that differ. Ties go to the nearest, then to the smaller
    id. Only counts of level combinations reach the driver; how many exist
    does not depend on the number of loans.
    """
    pairs = materialize(spark, candidate_pairs(compared_files(loans), days), "borrower_pairs")
    counted = pairs.groupBy("pairing", *[f"_{c}" for c in LEVELS]).agg(
        F.count_if(F.col("days_between") > 0).alias("later"), F.count_if(F.col("days_between") < 0).alias("before")).toPandas()
    odds = F.lit(None).cast("double")
    for name, patterns in counted.groupby("pairing"):
        odds = F.when(F.col("pairing") == name, log_odds(fit_weights(patterns))).otherwise(odds)
    likely = pairs.where("days_between > 0").withColumn("match_probability", 1 / (1 + F.exp(-odds))).where(F.col("match_probability") >= least)
    best = Window.partitionBy("loan_id").orderBy(F.desc("match_probability"), "days_between", "earlier_loan_id")
    return likely.withColumn("_place", F.row_number().over(best)).where("_place = 1").select(
        "loan_id", "earlier_loan_id", "days_between", "match_probability", "changed")
