"""Per-loan derivations on the application extract.

Every function takes the loan DataFrame (and small dimensions where needed)
and returns it with columns added or repaired. They are narrow
transformations: no shuffle, except the broadcast joins to dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions import params as P
from loanlens.functions.exprs import clip, date_lit, day_diff, flag, month_start, round_half_even, ts_lit


# ---------------------------------------------------------------- durations
def stage_durations(loans: DataFrame) -> DataFrame:
    """Add ``uw_ready_date`` and the eight stage durations in fractional days.

    Underwriting can start only when both processing and the appraisal are
    done, so the queue wait is measured from the later of the two (a null one
    is ignored). Durations are rounded half-even to 2 decimals; negative values
    are kept so the sequence audit can find them.
    """
    out = loans.withColumn("uw_ready_date", F.greatest("processing_end", "appraisal_received"))
    return out.withColumns({
        name: round_half_even(day_diff(start, end), 2) for name, start, end in P.DURATIONS})


def shock_period(date_col: str | Column = "application_date",
                 pre_end: str = P.PRE_SHOCK_END, post_start: str = P.POST_SHOCK_START) -> Column:
    """Rate-shock period of a date: Pre-Shock, During Shock or Post-Shock."""
    d = F.to_date(F.col(date_col) if isinstance(date_col, str) else date_col)
    return (F.when(d <= date_lit(pre_end), "Pre-Shock")
            .when(d < date_lit(post_start), "During Shock")
            .otherwise("Post-Shock"))


def market_tier(rural_flag: str | Column = "rural_flag") -> Column:
    """Rural for a rural county, Metro for any other county, null without one."""
    r = F.col(rural_flag) if isinstance(rural_flag, str) else rural_flag
    return F.when(r.isNull(), F.lit(None).cast("string")).when(r == 1, "Rural").otherwise("Metro")


def period_and_tier(loans: DataFrame, counties: DataFrame,
                    pre_end: str = P.PRE_SHOCK_END, post_start: str = P.POST_SHOCK_START) -> DataFrame:
    """Add ``shock_period`` and ``market_tier`` (from the loan's county)."""
    tiers = counties.select("geo_id", F.col("rural_flag").alias("_county_rural"))
    return (loans.join(tiers, "geo_id", "left")
            .withColumn("shock_period", shock_period("application_date", pre_end, post_start))
            .withColumn("market_tier", market_tier("_county_rural"))
            .drop("_county_rural"))


# ---------------------------------------------------------------- locks
def lock_extensions(loans: DataFrame, extension_days: int = 15) -> DataFrame:
    """Add ``lock_expiration`` and the number of extensions the file needed.

    The lock must cover the first later milestone reached: funding, else clear
    to close, else the end of underwriting. Each extension buys
    ``extension_days``; no expiry or no milestone means no extension.
    """
    expiry = F.date_add("lock_date", F.col("lock_term_days"))
    end_point = F.coalesce("funded_date", "ctc_date", "underwriting_end")
    overrun = day_diff(F.col("lock_expiration").cast("timestamp_ntz"), end_point)
    return (loans.withColumn("lock_expiration", expiry)
            .withColumn("lock_extensions", F.coalesce(
                F.ceil(F.greatest(overrun, F.lit(0.0)) / F.lit(float(extension_days))).cast("int"),
                F.lit(0))))


# ---------------------------------------------------------------- dashboard
def timestamp_anomaly(uw_ready: Column | None = None) -> Column:
    """True when any milestone precedes the one it should follow."""
    ready = uw_ready if uw_ready is not None else F.greatest("processing_end", "appraisal_received")
    pairs = [(F.col(s) if s != "uw_ready_date" else ready, F.col(e)) for _, s, e in P.DURATIONS]
    return F.coalesce(F.greatest(*[F.coalesce(e < s, F.lit(False)) for s, e in pairs]), F.lit(False))


def dashboard_fields(loans: DataFrame) -> DataFrame:
    """Add the dashboard's calculated fields.

    ``completed_loan`` marks funded files, ``valid_duration_loan`` those of
    them with milestones in order, ``fallout_dollars`` is the amount of a
    fallout (null otherwise, so sums skip other loans) and
    ``application_month`` the first day of the application month.
    """
    completed = F.col("status") == P.FUNDED
    return loans.withColumns({
        "completed_loan": completed,
        "has_timestamp_anomaly": timestamp_anomaly(),
    }).withColumns({
        "valid_duration_loan": F.col("completed_loan") & ~F.col("has_timestamp_anomaly"),
        "fallout_dollars": F.when(F.col("status") == P.FALLOUT, F.col("loan_amount")),
        "application_month": month_start("application_date"),
    })


def focus_filter(loans: DataFrame, period: str = "All", states=None) -> DataFrame:
    """Keep loans of one shock period and, optionally, of chosen states.

    Expects ``shock_period`` and ``property_state`` on the input.
    """
    out = loans
    if period != "All":
        out = out.filter(F.col("shock_period") == F.lit(period))
    if states is not None:
        out = out.filter(F.col("property_state").isin(list(states)))
    return out


# ---------------------------------------------------------------- repairs
def fallout_truncate(loans: DataFrame) -> DataFrame:
    """Null the milestones a fallout never reached, by its fallout stage.

    A file that fell out in a stage cannot have reached later milestones, so
    any stored there are stale. Rounds become 0 for a fallout left without a
    conditional approval.
    """
    is_fallout = F.col("status") == P.FALLOUT
    stage = F.col("fallout_stage")
    # The stages are listed from the latest to the earliest: falling out in a
    # stage clears its own columns and those of every later stage.
    stages = [name for name, _ in P.FALLOUT_TRUNCATION]
    cleared = {c: stages[i:] for i, (_, columns) in enumerate(P.FALLOUT_TRUNCATION) for c in columns}
    updates = {
        c: F.when(is_fallout & stage.isin(stages), F.lit(None).cast("timestamp_ntz")).otherwise(F.col(c))
        for c, stages in cleared.items()}
    out = loans.withColumns(updates)
    return out.withColumn("condition_rounds", F.when(
        is_fallout & F.col("conditional_approval_date").isNull(), F.lit(0)
    ).otherwise(F.col("condition_rounds")))


def cutoff_censor(loans: DataFrame, cutoff: str = P.CUTOFF) -> DataFrame:
    """Reopen files funded after the extract cut-off.

    The extract cannot know of a funding after its cut-off, so such a file is
    still In Process: its funding and closing dates are cleared, and its clear
    to close and final clearing too when they also lie past the cut-off. All
    tests read the stored values.
    """
    cut = ts_lit(cutoff)
    late = (F.col("status") == P.FUNDED) & (F.col("funded_date") > cut)
    late = F.coalesce(late, F.lit(False))
    null_ts = F.lit(None).cast("timestamp_ntz")
    return loans.withColumns({
        "status": F.when(late, F.lit(P.IN_PROCESS)).otherwise(F.col("status")),
        "funded_date": F.when(late, null_ts).otherwise(F.col("funded_date")),
        "closing_scheduled": F.when(late, null_ts).otherwise(F.col("closing_scheduled")),
        "ctc_date": F.when(late & (F.col("ctc_date") > cut), null_ts).otherwise(F.col("ctc_date")),
        "final_conditions_cleared": F.when(late & (F.col("final_conditions_cleared") > cut), null_ts)
        .otherwise(F.col("final_conditions_cleared")),
    })


# ---------------------------------------------------------------- post-closing
def post_closing_status(loans: DataFrame, counties: DataFrame, cutoff: str = P.CUTOFF,
                        dry_states=P.DRY_FUNDING_STATES) -> DataFrame:
    """Add funding type, trailing-document status and age, first payment date and escrow flag.

    All are null unless the loan is Funded. Expects the county state as
    ``property_state``; joins it from ``counties`` when absent.
    """
    cut = ts_lit(cutoff)
    df = loans
    if "property_state" not in df.columns:
        df = df.join(counties.select("geo_id", F.col("state").alias("property_state")), "geo_id", "left")
    funded = F.col("status") == P.FUNDED
    status = (F.when(F.col("suspense_flag") == 1, "Exception")
              .when(F.col("title_policy_received_date").isNull() | (F.col("title_policy_received_date") > cut),
                    "Pending Title Policy")
              .when(F.col("final_docs_received_date").isNull() | (F.col("final_docs_received_date") > cut),
                    "Pending Final Docs")
              .when((F.col("loan_type") == "Conventional") & (F.col("ltv") > 80), "Pending MI Certificate")
              .otherwise("Complete"))
    df = df.withColumns({
        "funding_type": F.when(funded, F.when(F.col("property_state").isin(list(dry_states)), "Dry")
                               .otherwise("Wet")),
        "trailing_docs_status": F.when(funded, status),
        "first_payment_date": F.when(funded, F.add_months(month_start("funded_date"), 2)),
        "escrow_flag": F.when(funded, flag(F.col("ltv") > 80)),
    })
    return df.withColumn("trailing_docs_age_days", F.when(
        funded & (F.col("trailing_docs_status") != "Complete"),
        F.floor(day_diff("funded_date", cut)).cast("int")))


# ---------------------------------------------------------------- eligibility
def _purpose_cap(limits: tuple, purpose: Column) -> Column:
    purchase, rate_term, cash_out = limits
    return (F.when(purpose == "Purchase", F.lit(purchase))
            .when(purpose == "Rate-Term Refi", F.lit(rate_term))
            .when(purpose == "Cash-Out Refi", F.lit(cash_out).cast("double"))
            .otherwise(F.lit(purchase)))


def eligibility_limits(loans: DataFrame, rules: P.ProgramLimits = P.ProgramLimits()) -> DataFrame:
    """Attach the binding program limits and the rules each loan breaks.

    ``max_ltv`` is the lower of the program cap for the product and purpose
    and the occupancy cap; ``rules_broken`` lists ``ltv``, ``amount``,
    ``fico``, ``occupancy`` and ``purpose`` in that order. A comparison with
    a null value breaks nothing.
    """
    product, purpose = F.col("loan_type"), F.col("loan_purpose")
    occ = F.upper(F.trim(F.col("occupancy")))
    program_cap = F.lit(rules.unknown_max_ltv)
    fico_floor = F.lit(rules.unknown_min_fico)
    chain = None
    fico_chain = None
    for name, caps in rules.max_ltv.items():
        cap = _purpose_cap(caps, purpose)
        chain = F.when(product == name, cap) if chain is None else chain.when(product == name, cap)
        floor = F.lit(rules.min_fico[name])
        fico_chain = F.when(product == name, floor) if fico_chain is None else fico_chain.when(product == name, floor)
    program_cap = chain.otherwise(program_cap)
    fico_floor = fico_chain.otherwise(fico_floor)
    occ_cap = F.lit(100.0)
    for o, cap in rules.occupancy_cap.items():
        occ_cap = F.when(occ == o, F.lit(cap)).otherwise(occ_cap)
    amount = F.col("loan_amount")
    amount_broken = (F.when(product == "Conventional", amount > rules.conforming_limit)
                     .when(product == "FHA", amount > rules.fha_limit)
                     .when(product == "VA", amount > rules.va_limit)
                     .when(product == "USDA", amount > rules.usda_limit)
                     .when(product == "Jumbo", amount <= rules.conforming_limit)
                     .otherwise(F.lit(False)))
    usda_cash_out = (product == "USDA") & (purpose == "Cash-Out Refi")
    max_ltv = F.when(program_cap.isNull(), F.lit(None).cast("double")).otherwise(F.least(program_cap, occ_cap))
    out = loans.withColumns({"max_ltv": max_ltv, "min_fico": fico_floor.cast("int")})
    checks = [
        ("ltv", F.col("ltv") > F.col("max_ltv")),
        ("amount", amount_broken),
        ("fico", F.col("fico") < F.col("min_fico")),
        ("occupancy", product.isin(list(rules.government_products)) & (occ != "PRIMARY RESIDENCE")),
        ("purpose", usda_cash_out),
    ]
    broken = F.array_compact(F.array(*[
        F.when(F.coalesce(test, F.lit(False)), F.lit(name)) for name, test in checks]))
    return out.withColumns({
        "ltv_headroom": F.col("max_ltv") - F.col("ltv"),
        "rules_broken": broken,
    })


# ---------------------------------------------------------------- pricing
def pricing_add_ons(addons: P.PricingAddOns = P.PricingAddOns()) -> Column:
    """Sum of the risk add-ons of a loan; a null input adds nothing."""
    fico = F.col("fico")
    fico_add = None
    for limit, add in addons.fico_bands:
        fico_add = (F.when(fico < limit, F.lit(add)) if fico_add is None
                    else fico_add.when(fico < limit, F.lit(add)))
    terms = [
        F.coalesce(fico_add.otherwise(F.lit(0.0)), F.lit(0.0)),
        F.when(F.col("ltv") > addons.high_ltv, F.lit(addons.high_ltv_add)).otherwise(F.lit(0.0)),
    ]
    occ = None
    for o, add in addons.occupancy.items():
        occ = F.when(F.col("occupancy") == o, F.lit(add)) if occ is None else occ.when(F.col("occupancy") == o, F.lit(add))
    terms.append(occ.otherwise(F.lit(0.0)))
    prod = None
    for name, add in addons.product.items():
        prod = F.when(F.col("loan_type") == name, F.lit(add)) if prod is None else prod.when(F.col("loan_type") == name, F.lit(add))
    terms.append(prod.otherwise(F.lit(0.0)))
    terms.append(F.when(F.col("loan_purpose") == "Cash-Out Refi", F.lit(addons.cash_out_add)).otherwise(F.lit(0.0)))
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def risk_based_pricing(loans_with_rate: DataFrame, addons: P.PricingAddOns = P.PricingAddOns()) -> DataFrame:
    """Price each loan: market rate at application plus risk add-ons.

    Expects ``market_rate`` (from :func:`loanlens.operators.joins.rate_asof`).
    ``rate_gap`` is the note rate minus the model rate.
    """
    model = round_half_even(clip(F.col("market_rate") + pricing_add_ons(addons), addons.floor, addons.ceiling), 3)
    return loans_with_rate.withColumn("model_rate", model).withColumn(
        "rate_gap", round_half_even(F.col("note_rate") - F.col("model_rate"), 3))


# ---------------------------------------------------------------- fallout
def fallout_risk(loans: DataFrame, as_of: str = P.CUTOFF, model: P.FalloutModel = P.FalloutModel()) -> DataFrame:
    """Score each file's fallout probability, its driver and the dollars at risk.

    Long cycles and refinances fall out more; weak credit adds a fixed lift.
    Open files are aged to ``as_of``.
    """
    cycle = F.coalesce(day_diff("application_date", "funded_date"), day_diff("application_date", ts_lit(as_of)))
    excess = F.greatest(cycle - F.lit(model.grace_days), F.lit(0.0))
    low_fico = F.coalesce(F.col("fico") < model.low_fico, F.lit(False))
    high_dti = F.coalesce(F.col("dti") > model.high_dti, F.lit(False))
    p = ((F.lit(model.base) + F.lit(model.per_excess_day) * excess)
         * F.when(F.col("loan_purpose") == "Purchase", F.lit(model.purchase_factor)).otherwise(F.lit(model.refi_factor))
         * F.when(F.col("channel") == "Wholesale", F.lit(model.wholesale_factor)).otherwise(F.lit(1.0)))
    p = clip(p + F.lit(model.low_fico_add) * flag(low_fico) + F.lit(model.high_dti_add) * flag(high_dti), 0.0, model.cap)
    driver = (F.when(low_fico | high_dti, "Credit")
              .when(excess > model.timing_excess_days, "Timing").otherwise("None"))
    return loans.withColumns({
        "fallout_probability": p,
        "driver": driver,
    }).withColumn("dollars_at_risk", F.col("fallout_probability") * F.col("loan_amount"))
