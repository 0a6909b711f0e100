"""Servicing and valuation of the retained book, loan by month.

The servicing tapes give each loan's observed monthly status and payoff.
Everything else — balances, prepayment speeds, burnout, streaks, escrow
advances, costs, servicing-right value and its roll-forward — is derived
over the whole loan × month table with window functions on one
``loan_id`` partitioning, ordered by month. Month-to-month state becomes a
lag, a running count or a gaps-and-islands index, so no loop over months is
needed and all windows share one shuffle and one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions import params as P
from loanlens.functions.calendar import month_spine
from loanlens.functions.exprs import (clip, date_lit, flag, lookup, month_start, months_between_starts,
                                      round_half_even)
from loanlens.operators.joins import monthly_rates, quote_range
from loanlens.session import materialize

# Loans whose months one task lays out and sorts: some 80 MB, however many loans there are.
LOANS_A_TASK = 10_000


def deal_by_loan(loans: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    """The tables dealt by ``loan_id``, all into as many partitions as ``loans`` needs.

    A loan's rows here are few, but they grow into a row for each month. So the
    number of loans, not the size of the rows, tells how many tasks are needed.
    """
    parts = max(1, -(-loans.count() // LOANS_A_TASK))
    return [table.repartition(parts, "loan_id") for table in tables]


def loan_month() -> Window:
    """The one window every servicing derivation uses: per loan, by month."""
    return Window.partitionBy("loan_id").orderBy("as_of_month")


def up_to_here() -> Window:
    return loan_month().rowsBetween(Window.unboundedPreceding, 0)


def before_here() -> Window:
    return loan_month().rowsBetween(Window.unboundedPreceding, -1)


# ---------------------------------------------------------------- tapes
def status_severity(status: str | Column = "delinquency_status") -> Column:
    """1 for Current up to 7 for Liquidated; 0 for null or unknown text."""
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(F.array_position(F.array(*[F.lit(x) for x in P.DQ_STATES]), s), F.lit(0))


def tape_priority() -> Column:
    """Orders the tape rows of one loan and month; the greatest one counts."""
    return F.struct(
        F.col("reported_at"),
        F.col("delinquency_status").isNotNull().cast("int"),
        F.coalesce(F.col("paid_off_this_month"), F.lit(0)),
        status_severity("delinquency_status"))


def resolve_tapes(events: DataFrame) -> DataFrame:
    """One current row per loan and month from re-sent and restated tape rows.

    The latest ``reported_at`` wins; ties prefer a known status, then a
    payoff, then the more severe status. ``versions`` counts distinct rows.
    Both steps are aggregations with map-side combining, so a key repeated
    many times is reduced before it is shuffled.
    """
    cols = ["loan_id", "as_of_month", "delinquency_status", "paid_off_this_month", "pool_id", "reported_at"]
    distinct_rows = events.select(*cols).distinct()
    value = F.struct("delinquency_status", "paid_off_this_month", "pool_id", "reported_at")
    return (distinct_rows.groupBy("loan_id", "as_of_month")
            .agg(F.max_by(value, tape_priority()).alias("_kept"), F.count(F.lit(1)).alias("versions"))
            .select("loan_id", "as_of_month", "_kept.*", "versions"))


def known_tapes(events: DataFrame, loans: DataFrame) -> DataFrame:
    """Tape rows of loans that exist (a semi join on the loan keys)."""
    events, known = deal_by_loan(loans, events, loans.select("loan_id"))
    return events.join(known, "loan_id", "left_semi")


def unknown_tapes(events: DataFrame, loans: DataFrame) -> DataFrame:
    """Tape rows whose loan does not exist."""
    events, known = deal_by_loan(loans, events, loans.select("loan_id"))
    return events.join(known, "loan_id", "left_anti")


# ---------------------------------------------------------------- months
def retained_loans(loans: DataFrame) -> DataFrame:
    return (loans.filter((F.col("status") == P.FUNDED) & (F.col("servicing_status") == "Retained")
                         & F.col("funded_date").isNotNull())
            .select("loan_id", month_start("funded_date").alias("funding_month"), "note_rate",
                    "loan_amount", "ltv", "fico", "loan_type", "occupancy"))


def with_month_rates(df: DataFrame, rates: DataFrame, month: str) -> DataFrame:
    """Attach the mean rates of each row's month; a month outside the quotes takes the nearest one's.

    The lookup has one row for each month between the first and last quote,
    so it is bounded by the rate history and is broadcast.
    """
    first, last = quote_range(rates)
    if first is None:
        missing = F.lit(None).cast("double")
        return df.withColumns({"market_rate_30yr": missing, "market_rate_15yr": missing, "short_rate": missing})
    first, last = first.replace(day=1), last.replace(day=1)
    months = month_spine(rates.sparkSession, first.isoformat(), last.isoformat())
    lookup = F.broadcast(monthly_rates(rates, months).withColumnRenamed("month", "_rate_month"))
    nearest = F.when(F.col(month).isNotNull(), F.least(F.greatest(F.col(month), F.lit(first)), F.lit(last)))
    return df.withColumn("_rate_month", nearest).join(lookup, "_rate_month", "left").drop("_rate_month")


def servicing_months(spark: SparkSession, loans: DataFrame, tapes: DataFrame, rates: DataFrame,
                     end: str = P.SERVICING_END, prepay: P.PrepaymentModel = P.PrepaymentModel()) -> DataFrame:
    """One row per retained funded loan per month from funding to exit or ``end``.

    ``tapes`` are resolved tape rows (:func:`resolve_tapes`). A month with no
    row or no status keeps the previous status (Current at first). The loan
    leaves after its first payoff or liquidation month. Loan attributes used
    downstream ride along.

    The month-to-month state later steps need is computed here too, in two
    window passes over one ``loan_id`` partitioning: the carried status and
    the exit, then the BOM status and running counts. Every count looks only
    backwards and months are consecutive, so the month number stands in for a
    row index and dropping the months after an exit changes no kept row.
    State columns start with ``_``:

    - ``_month_no``: months since funding (0 in the funding month);
    - ``_k``: earlier months that began paying (BOM Current or 30 DPD);
    - ``_j``: earlier months with refinance incentive above the burnout threshold;
    - ``_last_current`` / ``_last_reset``: month number of the latest month ending
      Current / ending outside the escrow-advance states, up to this month.
    """
    base, = deal_by_loan(loans, retained_loans(loans).filter(F.col("funding_month") <= date_lit(end)))
    # A loan's tape months travel as one row, and months are laid out only after the
    # join, so the loan-by-month table is never shuffled.
    reported = F.struct("as_of_month", F.struct("delinquency_status", "paid_off_this_month"))
    tape = tapes.groupBy("loan_id").agg(F.map_from_entries(F.collect_list(reported)).alias("_tape"))
    # The merge join leaves its rows dealt by loan, as the windows below need them.
    months = base.join(tape.hint("merge"), "loan_id", "left").withColumn("as_of_month", F.explode(F.sequence(
        F.col("funding_month"), date_lit(end), F.expr("INTERVAL 1 MONTH"))))
    seen = F.try_element_at("_tape", F.col("as_of_month"))
    months = months.withColumns({"_tape_status": seen["delinquency_status"],
                                 "_tape_paid_off": seen["paid_off_this_month"]}).drop("_tape")
    df = with_month_rates(months, rates, "as_of_month").drop("market_rate_15yr")
    df = df.withColumns({
        "_month_no": months_between_starts("funding_month", "as_of_month"),
        "rate_incentive": round_half_even(F.col("note_rate") - F.col("market_rate_30yr"), 3),
    })
    exit_now = F.coalesce((F.col("_tape_paid_off") == 1) | (F.col("_tape_status") == "Liquidated"), F.lit(False))
    df = df.withColumns({
        "delinquency_status": F.coalesce(F.last("_tape_status", ignorenulls=True).over(up_to_here()),
                                         F.lit("Current")),
        "_exits_before": F.coalesce(F.sum(flag(exit_now)).over(before_here()), F.lit(0)),
        "_exit_now": exit_now,
    }).filter(F.col("_exits_before") == 0)
    status = F.col("delinquency_status")
    paying = flag(status.isin(list(P.PAYING_STATES)))
    # BOM status of month i is the status of month i - 1, so the paying months
    # before month m are the first month (BOM Current) plus months 0..m-2 by status.
    two_back = loan_month().rowsBetween(Window.unboundedPreceding, -2)
    df = df.withColumns({
        "bom_status": F.coalesce(F.lag(status).over(loan_month()), F.lit("Current")),
        "_k": (flag(F.col("_month_no") >= 1) + F.coalesce(F.sum(paying).over(two_back), F.lit(0))).cast("double"),
        "_j": F.coalesce(F.sum(flag(F.col("rate_incentive") > prepay.burnout_incentive)).over(before_here()),
                         F.lit(0)).cast("double"),
        "_last_current": F.max(F.when(status == "Current", F.col("_month_no"))).over(up_to_here()),
        "_last_reset": F.max(F.when(~status.isin(list(P.ADVANCE_STATES)), F.col("_month_no"))).over(up_to_here()),
    })
    return df.withColumns({
        "seasoning_months": round_half_even(F.datediff("as_of_month", "funding_month") / F.lit(30.44), 1),
        "is_new_addition": flag(F.col("as_of_month") == F.col("funding_month")),
        "paid_off_this_month": flag(F.col("_exit_now") & (F.col("_tape_paid_off") == 1)),
        "liquidated_this_month": flag(F.col("_exit_now") & (F.col("_tape_status") == "Liquidated")),
    }).drop("_tape_status", "_tape_paid_off", "_exits_before", "_exit_now")


SERVICING_MONTH_COLUMNS = ("loan_id", "as_of_month", "seasoning_months", "market_rate_30yr", "rate_incentive",
                           "bom_status", "delinquency_status", "is_new_addition", "paid_off_this_month",
                           "liquidated_this_month")


# ---------------------------------------------------------------- balances
def amortization(months: DataFrame, model: P.ValuationModel = P.ValuationModel()) -> DataFrame:
    """Level-payment balance, scheduled and unscheduled principal per month.

    Months in which the borrower did not pay add no interest, so the
    beginning balance after ``k`` paying months has a closed form; ``k``
    (``_k``) is the running count of earlier paying months from
    :func:`servicing_months`. A payoff prepays the balance left
    after the scheduled part; a liquidation writes the balance to zero.
    Unrounded values are kept (``_``-prefixed) for downstream formulas.
    """
    n = float(model.term_months)
    r = F.col("note_rate") / F.lit(1200.0)
    r_pay = F.when(r <= 0, F.lit(1e-6)).otherwise(r)
    principal = F.col("loan_amount")
    payment = principal * r_pay / (F.lit(1.0) - F.pow(F.lit(1.0) + r_pay, F.lit(-n)))
    paying = F.col("bom_status").isin(list(P.PAYING_STATES))
    df = months.withColumns({"_payment": payment, "_paying": paying})
    growth = F.pow(F.lit(1.0) + r, F.col("_k"))
    closed = principal * growth - F.col("_payment") * (growth - F.lit(1.0)) / r
    upb_beg = F.greatest(
        F.when(r == 0, principal - F.col("_k") * F.col("_payment")).otherwise(closed), F.lit(0.0))
    df = df.withColumn("_upb_beginning", upb_beg)
    sched = F.when(F.col("_paying"), F.least(
        F.greatest(F.col("_payment") - F.col("_upb_beginning") * r, F.lit(0.0)), F.col("_upb_beginning"))
    ).otherwise(F.lit(0.0))
    df = df.withColumn("_scheduled", sched)
    df = df.withColumn("_unscheduled", F.when(
        F.col("paid_off_this_month") == 1, F.col("_upb_beginning") - F.col("_scheduled")).otherwise(F.lit(0.0)))
    df = df.withColumn("_upb_ending", F.when(F.col("liquidated_this_month") == 1, F.lit(0.0)).otherwise(
        F.col("_upb_beginning") - F.col("_scheduled") - F.col("_unscheduled")))
    return df.withColumns({
        "monthly_payment": round_half_even("_payment", 2),
        "upb_beginning": round_half_even("_upb_beginning", 2),
        "scheduled_principal": round_half_even("_scheduled", 2),
        "unscheduled_principal": round_half_even("_unscheduled", 2),
        "upb_ending": round_half_even("_upb_ending", 2),
    })


# ---------------------------------------------------------------- prepayment
def prepay_burnout(months: DataFrame, model: P.PrepaymentModel = P.PrepaymentModel()) -> DataFrame:
    """Burnout: borrowers who had a strong incentive and stayed become slower to refinance.

    ``j`` (``_j`` from :func:`servicing_months`) counts earlier months with
    incentive above the threshold, so a month's own incentive only affects
    later months.
    """
    return months.withColumn("burnout", F.greatest(
        F.pow(F.lit(1.0 - model.burnout_decay), F.col("_j")), F.lit(model.burnout_floor)))


def cpr_expr(incentive: Column, seasoning: Column, burnout: Column, occupancy: Column,
             model: P.PrepaymentModel = P.PrepaymentModel()) -> Column:
    """Annual prepayment rate from the refinance S-curve, seasoning ramp and burnout."""
    s = F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-model.s_curve_slope) * (incentive - F.lit(model.s_curve_center))))
    ramp = clip(seasoning / F.lit(model.ramp_months), model.ramp_floor, 1.0)
    cpr = (F.lit(model.base_cpr) + F.lit(model.refi_cpr) * s * ramp * burnout) * F.when(
        occupancy == "Investment", F.lit(model.investor_factor)).otherwise(F.lit(1.0))
    return clip(cpr, model.floor, model.ceiling)


def smm_expr(cpr: Column) -> Column:
    return F.lit(1.0) - F.pow(F.lit(1.0) - cpr, F.lit(1.0 / 12.0))


def prepay_speeds(months_with_burnout: DataFrame, model: P.PrepaymentModel = P.PrepaymentModel()) -> DataFrame:
    """Modelled CPR (4 decimals) and SMM (5 decimals, from the unrounded CPR)."""
    df = months_with_burnout.withColumn("_cpr", cpr_expr(
        F.col("rate_incentive"), F.col("seasoning_months"), F.col("burnout"), F.col("occupancy"), model))
    return df.withColumns({
        "annualized_cpr": round_half_even("_cpr", 4),
        "smm": round_half_even(smm_expr(F.col("_cpr")), 5),
    })


# ---------------------------------------------------------------- credit
def credit_risk_expr(fico: Column, ltv: Column, loan_type: Column, occupancy: Column, seasoning: Column) -> Column:
    """Product of FICO, LTV, product, occupancy and seasoning factors, in [0.03, 4.5]."""
    fico_f = (F.when(fico.isNull(), 1.0).when(fico < 620, 3.30).when(fico < 660, 2.35).when(fico < 700, 1.62)
              .when(fico < 740, 1.10).when(fico < 780, 0.78).otherwise(0.55))
    ltv_f = F.when(ltv > 95, 1.55).when(ltv > 90, 1.32).when(ltv > 80, 1.12).otherwise(0.92)
    product_f = lookup(loan_type, {"FHA": 1.85, "USDA": 1.55, "VA": 1.25, "Jumbo": 0.62}, 1.0)
    occ_f = lookup(occupancy, {"Investment": 1.28, "Second Home": 1.12}, 1.0)
    season_f = clip(F.lit(1.65) * F.exp(-F.pow(seasoning - F.lit(24.0), F.lit(2.0)) / F.lit(392.0)), 0.06, 1.75)
    return clip(fico_f * ltv_f * product_f * occ_f * season_f, 0.03, 4.5)


def credit_risk_scores(months: DataFrame) -> DataFrame:
    return months.withColumn("risk_multiplier", credit_risk_expr(
        F.col("fico"), F.col("ltv"), F.col("loan_type"), F.col("occupancy"), F.col("seasoning_months")))


def roll_rate_table(spark: SparkSession) -> DataFrame:
    """The roll-rate matrix as rows (from, to, probability, is_worse): a constant lookup table."""
    rows = [(src, dst, float(p), dst == P.WORSE_STATE.get(src))
            for src, row in P.ROLL_RATES.items() for dst, p in row.items()]
    return spark.createDataFrame(rows, "from_status string, to_status string, base_probability double, is_worse boolean")


def expected_migration(spark: SparkSession, months_with_risk: DataFrame) -> DataFrame:
    """Expected loans and balance moving between delinquency states each month.

    Each loan-month's deterioration probability scales with its credit risk
    (capped at 0.95); the other states of its row share the remainder in
    proportion to their base rates, and the row is renormalised to sum to
    one. Probabilities are summed, nothing is sampled. The matrix is a
    constant lookup table, broadcast on the beginning-of-month status.
    """
    matrix = roll_rate_table(spark)
    worse = matrix.filter("is_worse").select("from_status", F.col("base_probability").alias("_worse_base"))
    cure_total = (matrix.filter(~F.col("is_worse")).groupBy("from_status")
                  .agg(F.sum("base_probability").alias("_cure_total")))
    matrix = matrix.join(worse, "from_status", "left").join(cure_total, "from_status", "left")
    m = months_with_risk.select("as_of_month", F.col("bom_status").alias("from_status"), "risk_multiplier",
                                "upb_beginning")
    joined = m.join(F.broadcast(matrix), "from_status")
    worse_p = F.least(F.coalesce(F.col("_worse_base"), F.lit(0.0)) * F.col("risk_multiplier"), F.lit(0.95))
    remaining = F.greatest(F.lit(1.0) - worse_p, F.lit(0.001))
    raw = F.when(F.col("is_worse"), worse_p).otherwise(
        remaining * F.col("base_probability") / F.greatest(F.col("_cure_total"), F.lit(1e-9)))
    joined = joined.withColumn("probability", raw / (worse_p + remaining))
    return (joined.groupBy("as_of_month", "from_status", "to_status").agg(
        F.count(F.lit(1)).alias("loans_from"),
        F.sum("probability").alias("expected_loans"),
        F.sum(F.col("probability") * F.col("upb_beginning")).alias("expected_upb")))


# ---------------------------------------------------------------- streaks
def delinquency_streaks(months: DataFrame) -> DataFrame:
    """Consecutive months ending outside Current; a cure resets the count to 0.

    Gaps and islands: the count is the distance to the latest Current month
    (``_last_current``), or to the month before funding when there is none.
    """
    return months.withColumn("months_delinquent", (
        F.col("_month_no") - F.coalesce(F.col("_last_current"), F.lit(-1))).cast("int"))


def escrow_advances(months_with_payment: DataFrame, model: P.ValuationModel = P.ValuationModel()) -> DataFrame:
    """Escrow advances the servicer carries for an escrowed loan in serious delinquency.

    Each month ending 60 DPD or worse adds a share of the payment; any other
    month repays the balance to zero, so the balance is the share times the
    length of the current serious run, the distance to ``_last_reset``.
    Expects ``_payment`` (amortization).
    """
    run = (F.col("_month_no") - F.coalesce(F.col("_last_reset"), F.lit(-1))).cast("double")
    escrowed = F.col("ltv") > model.escrow_ltv
    balance = F.when(escrowed, run * F.lit(model.advance_share) * F.col("_payment")).otherwise(F.lit(0.0))
    return months_with_payment.withColumn("_escrow_advance", balance).withColumn(
        "escrow_advance_balance", round_half_even("_escrow_advance", 2))


# ---------------------------------------------------------------- economics
def servicing_cost(status: Column, as_of_month: Column, model: P.ValuationModel = P.ValuationModel()) -> Column:
    years = F.datediff(as_of_month, date_lit(model.cost_epoch)) / F.lit(365.25)
    factor = lookup(status, model.cost_factor, 1.0)
    return F.lit(model.cost_base) * F.pow(F.lit(1.0 + model.cost_drift), years) * factor


def servicing_economics(months_with_balance: DataFrame, model: P.ValuationModel = P.ValuationModel()) -> DataFrame:
    """Annual servicing cost, float income on balances and escrow, and ancillary income."""
    escrow = F.col("ltv") > model.escrow_ltv
    float_rate = F.lit(model.float_base) + F.lit(model.float_escrow) * flag(escrow)
    df = months_with_balance.withColumns({
        "_cost": servicing_cost(F.col("delinquency_status"), F.col("as_of_month"), model),
        "_float": F.col("_upb_ending") * float_rate * F.col("short_rate") / F.lit(100.0) * F.lit(model.float_spread),
    })
    return df.withColumns({
        "servicing_cost_annual": round_half_even("_cost", 2),
        "float_income": round_half_even("_float", 2),
        "ancillary_income": round_half_even(F.lit(model.ancillary_annual / 12.0), 2),
    })


# ---------------------------------------------------------------- valuation
def msr_multiple_expr(cpr: Column, status: Column, cost: Column, short_rate: Column, escrow: Column,
                      model: P.ValuationModel = P.ValuationModel()) -> Column:
    """Servicing-right value as a multiple of the balance.

    Higher with longer expected life (low prepayment) and higher short rates
    on escrow float, lower with delinquency and servicing cost.
    """
    life = clip(F.lit(1.0) / F.greatest(cpr, F.lit(0.02)), 1.2, 14.0)
    life_factor = clip(F.sqrt(life / F.lit(7.0)), 0.42, 1.32)
    haircut = lookup(status, model.haircut, 1.0)
    drag = clip(F.lit(1.18) - F.lit(0.18) * clip(cost / F.lit(model.cost_base), 0.5, 6.0), 0.35, 1.12)
    lift = F.lit(1.0) + F.lit(0.055) * short_rate * F.when(escrow, F.lit(1.0)).otherwise(F.lit(0.35))
    return clip(F.lit(model.multiple_base) * life_factor * haircut * drag * lift,
                model.multiple_floor, model.multiple_ceiling)


def msr_valuation(months_full: DataFrame, model: P.ValuationModel = P.ValuationModel()) -> DataFrame:
    """Beginning and end-of-month multiples and values.

    Both multiples use the month's speed, rates and cost; they differ by the
    delinquency haircut of the beginning and ending status. A loan that
    exits is worth nothing at month end.
    """
    escrow = F.col("ltv") > model.escrow_ltv
    exited = (F.col("paid_off_this_month") == 1) | (F.col("liquidated_this_month") == 1)
    df = months_full.withColumns({
        "_mult_bom": msr_multiple_expr(F.col("_cpr"), F.col("bom_status"), F.col("_cost"), F.col("short_rate"), escrow, model),
        "_mult_eom": msr_multiple_expr(F.col("_cpr"), F.col("delinquency_status"), F.col("_cost"), F.col("short_rate"), escrow, model),
    })
    df = df.withColumns({
        "_value_bom": F.col("_upb_beginning") * F.col("_mult_bom") / F.lit(100.0),
        "_value_eom": F.when(exited, F.lit(0.0)).otherwise(F.col("_upb_ending") * F.col("_mult_eom") / F.lit(100.0)),
        "_exited": exited,
    })
    return df.withColumns({
        "msr_multiple_bom": round_half_even("_mult_bom", 4),
        "msr_multiple": round_half_even("_mult_eom", 4),
        "msr_value_bom": round_half_even("_value_bom", 2),
        "msr_value_eom": round_half_even("_value_eom", 2),
    })


def msr_roll_forward(valued: DataFrame) -> DataFrame:
    """Split the monthly change in value into runoff, prepayment, credit-and-rate and residual."""
    runoff = -F.col("_scheduled") * F.col("_mult_bom") / F.lit(100.0)
    prepay = -F.col("_unscheduled") * F.col("_mult_bom") / F.lit(100.0)
    credit = F.when(F.col("_exited"), F.lit(0.0)).otherwise(
        F.col("_upb_ending") * (F.col("_mult_eom") - F.col("_mult_bom")) / F.lit(100.0))
    df = valued.withColumns({"_rf_runoff": runoff, "_rf_prepay": prepay, "_rf_credit": credit})
    residual = F.col("_value_eom") - F.col("_value_bom") - F.col("_rf_runoff") - F.col("_rf_prepay") - F.col("_rf_credit")
    return df.withColumns({
        "rf_runoff": round_half_even("_rf_runoff", 2),
        "rf_prepay": round_half_even("_rf_prepay", 2),
        "rf_credit_and_rate": round_half_even("_rf_credit", 2),
        "rf_residual": round_half_even(residual, 2),
    })


PANEL_COLUMNS = (
    "loan_id", "as_of_month", "seasoning_months", "upb_beginning", "upb_ending", "scheduled_principal",
    "unscheduled_principal", "note_rate", "market_rate_30yr", "short_rate", "rate_incentive", "annualized_cpr",
    "smm", "delinquency_status", "months_delinquent", "servicing_cost_annual", "escrow_advance_balance",
    "float_income", "ancillary_income", "msr_multiple", "msr_value_bom", "msr_value_eom", "rf_runoff",
    "rf_prepay", "rf_credit_and_rate", "rf_residual", "is_new_addition", "paid_off_this_month",
    "liquidated_this_month")


def servicing_book(spark: SparkSession, loans: DataFrame, events: DataFrame, rates: DataFrame,
                   end: str = P.SERVICING_END, prepay: P.PrepaymentModel = P.PrepaymentModel()) -> DataFrame:
    """Every servicing derivation on one loan × month frame, unrounded columns included.

    The tapes are dealt by loan once and resolved there, then the months,
    balances, burnout, speeds, risk, streaks, advances, economics, value and
    roll-forward are added in turn. All windows share ``loan_month()``.
    """
    tapes = resolve_tapes(*deal_by_loan(loans, events))
    months = servicing_months(spark, loans, tapes, rates, end, prepay)
    df = amortization(months)
    df = prepay_burnout(df, prepay)
    df = prepay_speeds(df, prepay)
    df = credit_risk_scores(df)
    df = delinquency_streaks(df)
    df = escrow_advances(df)
    df = servicing_economics(df)
    df = msr_valuation(df)
    return msr_roll_forward(df)


def msr_panel(book: DataFrame) -> DataFrame:
    """The published 29-column monthly servicing-right panel, rounded for output."""
    return book.withColumns({
        "market_rate_30yr": round_half_even("market_rate_30yr", 3),
        "short_rate": round_half_even("short_rate", 3),
    }).select(*PANEL_COLUMNS)


# ---------------------------------------------------------------- snapshot
def last_rows(panel: DataFrame) -> DataFrame:
    """Each loan's latest row."""
    values = [c for c in panel.columns if c != "loan_id"]
    return (panel.groupBy("loan_id").agg(F.max_by(F.struct(*values), "as_of_month").alias("_last"))
            .select("loan_id", "_last.*"))


def latest_snapshot(panel: DataFrame, loans: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Loans with a balance in the panel's last month, with escrow flag, occupancy, product and FICO.

    A loan's months are consecutive up to its exit, so the rows of the book's
    last month are the loans whose own last row falls in it. A panel that is
    stored is read for its last month only. Given a session, the panel is
    taken as not built yet: each loan's last row is picked while it is built,
    since it is dealt and sorted by loan then, and these rows are written once
    to the shared work folder, so the panel is not built twice. The last month
    is a one-row aggregate used as a broadcast semi-join filter.
    """
    rows = panel
    if spark is not None:
        rows = materialize(spark, last_rows(panel), "last_panel_rows")
    last = rows.agg(F.max("as_of_month").alias("as_of_month"))
    snap = rows.join(F.broadcast(last), "as_of_month", "left_semi")
    if spark is None:
        snap = last_rows(*deal_by_loan(loans, snap))
    snap = snap.filter(F.col("upb_ending") > 0)
    meta = loans.select("loan_id", flag(F.col("ltv") > 80).alias("escrow_flag"), "occupancy", "loan_type", "fico")
    return snap.join(meta, "loan_id", "left").withColumn("escrow_flag", F.coalesce("escrow_flag", F.lit(0)))


def rate_shock_revaluation(snapshot: DataFrame, shocks_bp=P.RATE_SHOCKS_BP,
                           model: P.ValuationModel = P.ValuationModel(),
                           prepay: P.PrepaymentModel = P.PrepaymentModel()) -> DataFrame:
    """Revalue the last month's book under parallel rate shocks.

    Uses the panel's published (rounded) inputs and resets burnout to 1.
    Market and short rates move by the shock; the short rate has a floor.
    The shock list is a literal array exploded per loan (9 rows each).
    """
    df = snapshot.withColumn("rate_shock_bp", F.explode(F.array(*[F.lit(int(b)) for b in shocks_bp])))
    shift = F.col("rate_shock_bp") / F.lit(100.0)
    df = df.withColumns({
        "_market": F.col("market_rate_30yr") + shift,
        "_short": F.greatest(F.col("short_rate") + shift, F.lit(P.SHORT_RATE_FLOOR)),
    })
    cpr = cpr_expr(F.col("note_rate") - F.col("_market"), F.col("seasoning_months"), F.lit(1.0),
                   F.col("occupancy"), prepay)
    df = df.withColumn("_cpr", cpr)
    mult = msr_multiple_expr(F.col("_cpr"), F.col("delinquency_status"), F.col("servicing_cost_annual"),
                             F.col("_short"), F.col("escrow_flag") > 0, model)
    df = df.withColumn("_mult", mult)
    return df.select(
        "loan_id", "as_of_month", "rate_shock_bp",
        round_half_even("_market", 3).alias("shocked_market_rate"),
        round_half_even("_cpr", 4).alias("scenario_cpr"),
        round_half_even("_mult", 4).alias("scenario_multiple"),
        round_half_even(F.col("upb_ending") * F.col("_mult") / F.lit(100.0), 2).alias("scenario_msr_value"))
