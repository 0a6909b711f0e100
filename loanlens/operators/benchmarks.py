"""Expected stage durations and rework for each file, against what it took.

The expected values come from the lender's operating model: base stage
times scaled by the file's traits (employment, channel, product, county
panel depth, underwriter capacity and tier) and by the congestion each
stage met on the day the file reached it. Random noise is taken at its
median (1), so the expectation is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.exprs import clip, day_diff

TIER_REWORK = {"Junior": 0.55, "Mid": 0.16, "Senior": 0.0}
UNKNOWN_TIER_REWORK = 0.2


def excess_congestion(m: Column) -> Column:
    """How far a multiplier is above 1, scaled to the congestion ceiling's span."""
    return F.greatest(m - F.lit(1.0), F.lit(0.0)) / F.lit(1.85)


def stage_benchmarks(loans: DataFrame) -> DataFrame:
    """Expected duration of each stage and observed minus expected.

    Expects ``stage_durations``, ``star_enrich`` columns, the county's
    ``panel_capacity_index`` and the multipliers of ``stage_congestion``.
    """
    mp, ma, mu = F.col("mult_processing"), F.col("mult_appraisal"), F.col("mult_underwriting")
    emp, channel = F.col("employment_type"), F.col("channel")
    docs = (F.lit(3.5) * F.when(emp == "Self-Employed", 1.62).when(emp == "Mixed", 1.31).otherwise(1.0)
            * F.when(channel == "Wholesale", 1.24).otherwise(1.0))
    thin = clip(F.lit(1.0) / F.greatest(F.coalesce("panel_capacity_index", F.lit(1.0)), F.lit(0.25)), 1.0, 3.0)
    metro = F.lit(8.0) * F.pow(ma, F.lit(0.58))
    rural = (F.lit(9.0) * F.pow(ma, F.lit(0.62))
             * (F.lit(1.0) + (F.lit(0.78) + F.lit(0.32) * (thin - F.lit(1.0))) * excess_congestion(ma)))
    appraisal = F.when(F.col("rural_flag") == 1, rural).otherwise(metro)
    capacity = F.coalesce(F.col("underwriter_capacity"), F.lit(1.0))
    uw_touch = (F.lit(4.2) * (F.lit(1.0) + F.lit(0.78) * (mu - F.lit(1.0))) / capacity
                * F.when(emp == "Self-Employed", 1.28).otherwise(1.0)
                * F.when(F.col("loan_type") == "Jumbo", 1.22).otherwise(1.0))
    expected = {
        "expected_docs_days": docs,
        "expected_processing_wait_days": F.lit(0.9) * mp,
        "expected_processing_days": F.lit(4.0) * (F.lit(1.0) + F.lit(0.30) * (mp - F.lit(1.0))),
        "expected_appraisal_days": appraisal,
        "expected_uw_queue_days": F.lit(1.1) * mu,
        "expected_uw_touch_days": uw_touch,
        "expected_clear_to_ctc_days": F.lit(0.8),
        "expected_ctc_to_funding_days": F.lit(4.5) * (F.lit(1.0) + F.lit(0.12) * (mu - F.lit(1.0))),
    }
    observed = {
        "docs": F.col("days_app_to_docs"),
        "processing_wait": day_diff("docs_received", "processing_start"),
        "processing": F.col("days_processing"),
        "appraisal": F.col("days_appraisal_wait"),
        "uw_queue": F.col("days_uw_queue_wait"),
        "uw_touch": F.col("days_uw_touch"),
        "clear_to_ctc": day_diff("final_conditions_cleared", "ctc_date"),
        "ctc_to_funding": F.col("days_ctc_to_funding"),
    }
    out = loans.withColumns(expected)
    return out.withColumns({
        f"gap_{name}_days": obs - F.col(f"expected_{name}_days") for name, obs in observed.items()})


def rework_benchmarks(loans: DataFrame) -> DataFrame:
    """Expected condition rounds and clearing days per loan, and observed minus expected.

    Expects ``underwriter_tier``, the congestion multipliers and
    ``days_condition_clearing``.
    """
    mp, mu = F.col("mult_processing"), F.col("mult_underwriting")
    tier = F.col("underwriter_tier")
    tier_add = F.lit(UNKNOWN_TIER_REWORK)
    for name, add in TIER_REWORK.items():
        tier_add = F.when(tier == name, F.lit(add)).otherwise(tier_add)
    emp = F.col("employment_type")
    lam = (F.lit(0.40) + F.lit(3.60) * excess_congestion(F.greatest(mp, mu)) + F.lit(0.70) * excess_congestion(mp)
           + tier_add
           + F.when(emp == "Self-Employed", 0.48).otherwise(0.0) + F.when(emp == "Mixed", 0.26).otherwise(0.0)
           + F.when(F.col("channel") == "Wholesale", 0.34).otherwise(0.0)
           + F.when(F.col("fico") < 680, 0.29).otherwise(0.0)
           + F.when(F.col("ltv") > 90, 0.14).otherwise(0.0))
    rounds = F.least(F.lit(1.0) + lam, F.lit(9.0))
    out = loans.withColumns({"expected_rounds": rounds})
    out = out.withColumn("expected_condition_days",
                         F.col("expected_rounds") * F.lit(4.0) * (F.lit(1.0) + F.lit(0.18) * (mu - F.lit(1.0))))
    return out.withColumns({
        "gap_rounds": F.col("condition_rounds") - F.col("expected_rounds"),
        "gap_condition_days": F.col("days_condition_clearing") - F.col("expected_condition_days"),
    })
