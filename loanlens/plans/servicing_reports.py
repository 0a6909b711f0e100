"""Investor, forecast and model reports on the servicing book and its tapes."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions import params as P
from loanlens.functions.exprs import clip, round_half_even
from loanlens.operators.servicing import tape_priority
from loanlens.session import materialize
from loanlens.streaming.tapes import is_late

PAID_OFF = "Paid Off"


def tape_restatement_impact(events: DataFrame) -> DataFrame:
    """Per reporting month, delinquency known at the deadline beside delinquency known now.

    ``events`` holds tape rows of known loans. Both versions of a loan's month
    are picked in one aggregate, the earlier one from the rows in time.
    """
    value = F.struct("delinquency_status", "paid_off_this_month")
    in_time = ~is_late()
    both = events.groupBy("loan_id", "as_of_month").agg(
        F.max_by(value, tape_priority()).alias("now"),
        F.max_by(F.when(in_time, value), F.when(in_time, tape_priority())).alias("then"))
    delinquent = lambda v: F.coalesce(F.col(f"{v}.delinquency_status") != "Current", F.lit(False))
    same = (F.col("now.delinquency_status").eqNullSafe(F.col("then.delinquency_status"))
            & F.col("now.paid_off_this_month").eqNullSafe(F.col("then.paid_off_this_month")))
    known = F.col("then").isNotNull()
    return both.groupBy("as_of_month").agg(
        F.count(F.lit(1)).alias("loans_now"), F.count_if(known).alias("loans_at_deadline"),
        F.count_if(delinquent("now")).alias("delinquent_now"),
        F.count_if(known & delinquent("then")).alias("delinquent_at_deadline"),
        F.count_if(~known).alias("added_loans"), F.count_if(known & ~same).alias("changed_loans"))


def pool_remittance(book: DataFrame, tapes: DataFrame) -> DataFrame:
    """Monthly balances, principal, payoffs, delinquency and pool factor of each loan pool.

    A month without a reported pool takes the loan's latest earlier pool, else
    its first later one. A loan's few pools travel as one array, so the book
    keeps its partitioning by loan.
    """
    pools = tapes.where("pool_id is not null").groupBy("loan_id").agg(
        F.array_sort(F.collect_list(F.struct("as_of_month", "pool_id"))).alias("_pools"))
    so_far = F.filter("_pools", lambda p: p["as_of_month"] <= F.col("as_of_month"))
    pool = F.coalesce(F.try_element_at(so_far, F.lit(-1))["pool_id"], F.get("_pools", F.lit(0))["pool_id"])
    joins_pool = F.row_number().over(Window.partitionBy("loan_id", "pool_id").orderBy("as_of_month")) == 1
    rows = (book.join(pools, "loan_id", "left").withColumn("pool_id", pool)
            .withColumn("_new_amount", F.when(joins_pool, F.col("loan_amount"))))
    money = ("upb_beginning", "scheduled_principal", "unscheduled_principal", "upb_ending")
    sums = rows.groupBy("pool_id", "as_of_month").agg(
        F.count(F.lit(1)).alias("loans"), *[F.sum(c).alias(c) for c in money],
        F.count_if(F.col("paid_off_this_month") == 1).alias("payoffs"),
        F.count_if(~F.col("delinquency_status").isin("Current", "Liquidated")).alias("delinquent_loans"),
        F.coalesce(F.sum("_new_amount"), F.lit(0.0)).alias("_new_amount"))
    upto = Window.partitionBy("pool_id").orderBy("as_of_month").rowsBetween(Window.unboundedPreceding, 0)
    lost = F.col("upb_beginning") - F.col("scheduled_principal") - F.col("unscheduled_principal") - F.col("upb_ending")
    rounded = {c: round_half_even(c, 2).alias(c) for c in money}
    return sums.select(
        "pool_id", "as_of_month", "loans", rounded["upb_beginning"], rounded["scheduled_principal"],
        rounded["unscheduled_principal"], round_half_even(lost, 2).alias("written_off"), rounded["upb_ending"],
        "payoffs", "delinquent_loans",
        F.try_divide("upb_ending", F.sum("_new_amount").over(upto)).alias("pool_factor"))


def observed_rolls(spark: SparkSession, book: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Statuses, the shares in which loans move between them in a month, and the last month's loans by status.

    One aggregate counts moves by month and pair of statuses. Their totals, at
    most one row for each pair, come to the driver. A status without moves
    keeps its loans.
    """
    to = F.when(F.col("paid_off_this_month") == 1, PAID_OFF).otherwise(F.col("delinquency_status"))
    counted = materialize(spark, book.groupBy(
        "as_of_month", "bom_status", "delinquency_status", to.alias("to"), "is_new_addition").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("upb_ending") > 0).alias("open")), "status_moves")
    # Servicers may report statuses beyond the known ones; each is a state of its own.
    seen = {row[0] for row in counted.select(F.explode(F.array("bom_status", "delinquency_status", "to"))).distinct().collect()}
    states = [*P.DQ_STATES, PAID_OFF]
    states += sorted(seen - set(states))
    moves = np.zeros((len(states), len(states)))
    for row in counted.where("is_new_addition = 0").groupBy("bom_status", "to").agg(F.sum("n").alias("n")).collect():
        moves[states.index(row["bom_status"]), states.index(row["to"])] = row["n"]
    last = counted.agg(F.max("as_of_month").alias("as_of_month"))
    loans = np.zeros(len(states))
    for row in counted.join(F.broadcast(last), "as_of_month", "left_semi").groupBy("delinquency_status").agg(
            F.sum("open").alias("n")).collect():
        loans[states.index(row["delinquency_status"])] = row["n"]
    left = moves.sum(axis=1, keepdims=True)
    return states, np.where(left > 0, moves / np.maximum(left, 1), np.eye(len(states))), loans


def delinquency_forecast(spark: SparkSession, book: DataFrame, months: int = 12) -> DataFrame:
    """Expected loans by status in each coming month, under the roll rates observed so far."""
    states, shares, loans = observed_rolls(spark, book)
    rows, total = [], float(loans.sum())
    for ahead in range(months + 1):
        rows += [(ahead, state, float(n), 100 * float(n) / total) for state, n in zip(states, loans) if n > 0]
        loans = loans @ shares
    return spark.createDataFrame(rows, "months_ahead int, delinquency_status string, expected_loans double, "
                                       "pct_of_loans double")


# Months within which a level-payment balance is paid down.
PAID_DOWN = 372


def cash_flow_value(spark: SparkSession, book: DataFrame, fee: float = 0.25, discount: float = 9.0,
                    model: P.ValuationModel = P.ValuationModel()) -> DataFrame:
    """Each serviced loan's expected servicing income less cost, discounted to the book's last month.

    ``fee`` and ``discount`` are in percent a year. What a loan of each status
    is expected to pay and cost in each coming month is the same for all, so it
    is worked out once; each loan then runs its own balance through it. ``book``
    is read twice and should be a written table.
    """
    states, shares, _ = observed_rolls(spark, book)
    last = book.agg(F.max("as_of_month")).first()[0]
    first_cost = dt.date.fromisoformat(model.cost_epoch)
    factor = np.array([0.0 if state == PAID_OFF else model.cost_factor.get(state, 1.0) for state in states])
    paying = np.isin(states, P.PAYING_STATES)
    ahead: list[list[tuple[float, float]]] = [[] for _ in states]
    chance = np.eye(len(states))
    for month in range(1, PAID_DOWN + 1):
        years, place = divmod(last.month - 1 + month, 12) if last else (0, 0)
        day = dt.date(last.year + years, place + 1, 1) if last else first_cost
        annual = model.cost_base * (1 + model.cost_drift) ** ((day - first_cost).days / 365.25)
        income, chance = chance @ paying, chance @ shares
        worth = (1 + discount / 1200) ** -month
        for state, (pays, costs) in enumerate(zip(fee / 1200 * income * worth, annual / 12 * (chance @ factor) * worth)):
            ahead[state].append((float(pays), float(costs)))
    # One row for each status.
    flows = F.broadcast(spark.createDataFrame(
        list(zip(states, ahead)), "delinquency_status string, flows array<struct<pays:double,costs:double>>"))

    def month(so_far: F.Column, flow: F.Column) -> F.Column:
        balance = so_far["balance"]
        left = balance * (1 + F.col("note_rate") / 1200) - F.col("_payment")
        value = so_far["value"] + F.when(balance >= 1, flow["pays"] * balance - flow["costs"]).otherwise(0.0)
        return F.struct(F.when(balance >= 1, left).otherwise(0.0).alias("balance"), value.alias("value"))

    loans = book.where((F.col("as_of_month") == F.lit(last)) & (F.col("upb_ending") > 0)).join(flows, "delinquency_status")
    start = F.struct(F.col("upb_ending").alias("balance"), F.lit(0.0).alias("value"))
    value = F.aggregate("flows", start, month, lambda end: end["value"])
    return loans.select("loan_id", "upb_ending", value.alias("servicing_value")).withColumn(
        "value_pct", 100 * F.col("servicing_value") / F.col("upb_ending"))


PREPAY_FEATURES = ("rate_incentive", "ramp", "burnout")


def prepay_model_fit(spark: SparkSession, book: DataFrame, model_path: str) -> DataFrame:
    """Fit payoffs on incentive, seasoning ramp and burnout, and compare rates by incentive.

    The logistic model has the greatest likelihood over all loan-months that
    could prepay and is saved to ``model_path``. Loan-months with equal inputs
    are counted first, so each pass over the data reads the counts. Without
    any payoff, or with payoffs only, there is nothing to fit.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    rows = book.where((F.col("is_new_addition") == 0) & F.col("bom_status").isin(*P.PAYING_STATES))
    ramp = clip(F.col("seasoning_months") / F.lit(9.0), 0.12, 1.0)
    counted = materialize(spark, rows.groupBy("rate_incentive", ramp.alias("ramp"), "burnout").agg(
        F.count(F.lit(1)).alias("n"), F.sum("paid_off_this_month").alias("paid")), "prepayment_counts")
    usable = counted.dropna(subset=list(PREPAY_FEATURES))
    total = usable.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("paid"), F.lit(0)).alias("paid")).first()
    fitted = F.try_divide(F.col("paid"), F.col("n"))
    if 0 < total["paid"] < total["n"]:
        assembler = VectorAssembler(inputCols=list(PREPAY_FEATURES), outputCol="features")
        cases = assembler.transform(usable.withColumn("rate", F.col("paid") / F.col("n")))
        model = GeneralizedLinearRegression(family="binomial", link="logit", labelCol="rate", weightCol="n",
                                            maxIter=100, tol=1e-12).fit(cases)
        model.save(model_path)
        odds = sum((F.lit(float(b)) * F.col(c) for b, c in zip(model.coefficients, PREPAY_FEATURES)),
                   F.lit(float(model.intercept)))
        fitted = F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))
    incentive_bin = F.floor(F.col("rate_incentive") / 0.25) * F.lit(0.25)
    return counted.groupBy(incentive_bin.cast("double").alias("incentive_bin")).agg(
        F.sum("n").alias("loan_months"), (F.sum("paid") / F.sum("n")).alias("observed_rate"),
        (F.sum(fitted * F.col("n")) / F.sum("n")).alias("fitted_rate"))
