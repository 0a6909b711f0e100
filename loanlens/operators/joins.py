"""Joins of the loan fact to its dimensions, rates and child tables.

Dimensions (counties, branches, staff, vendors, weekly rates) are bounded
reference tables: they are broadcast, so the loan fact is never shuffled to
meet them. Joins of two facts (conditions or tapes to loans) shuffle on
``loan_id``; adaptive execution splits a skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import params as P
from loanlens.functions.calendar import US_HOLIDAYS, next_business_day
from loanlens.functions.exprs import day_diff, round_half_even, strip_space
from loanlens.sources.tables import bounded_broadcast


# ---------------------------------------------------------------- star
def star_enrich(loans: DataFrame, branches: DataFrame, counties: DataFrame, staff: DataFrame) -> DataFrame:
    """Attach branch, county and underwriter attributes without changing the row count.

    All three are left joins on unique dimension keys. An unknown underwriter
    gets capacity 1.0, the neutral value of the workload model.
    """
    b = branches.select("branch_id", "branch_name", "region", "branch_size")
    c = counties.select(
        "geo_id",
        F.col("state").alias("property_state"),
        F.col("county").alias("property_county"),
        F.col("msa").alias("property_msa"),
        "rural_flag", "appraiser_panel_depth")
    s = staff.select(
        F.col("employee_id").alias("underwriter_id"),
        F.col("experience_tier").alias("underwriter_tier"),
        F.col("capacity_index").alias("_uw_capacity"))
    out = (loans.join(b, "branch_id", "left")
           .join(c, "geo_id", "left")
           .join(s, "underwriter_id", "left"))
    return out.withColumn("underwriter_capacity", F.coalesce("_uw_capacity", F.lit(1.0))).drop("_uw_capacity")


# ---------------------------------------------------------------- rates
def quote_range(rates: DataFrame):
    """First and last quote week: one aggregate row of the small rate table."""
    row = rates.agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi")).first()
    return row["lo"], row["hi"]


def weekly_rate_by_day(rates: DataFrame) -> DataFrame:
    """Map every day from the first to the last quote week to the latest quote.

    The result has one row per day between the first and last ``week_start``,
    so its size is bounded by the rate history (about 7 rows per quote); it is
    built on the small rate table alone and is broadcast to its users. A
    missing week simply carries the previous quote.
    """
    bounds = rates.agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    quotes = rates.select(
        F.col("week_start").alias("day"),
        F.col("week_start").alias("quote_week"),
        "market_rate_30yr", "market_rate_15yr", "short_rate")
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    joined = days.join(quotes, "day", "left")
    return joined.select(
        "day",
        *[F.last(c, ignorenulls=True).over(w).alias(c)
          for c in ("quote_week", "market_rate_30yr", "market_rate_15yr", "short_rate")])


def rate_asof(df: DataFrame, rates: DataFrame, date_col: str = "application_date",
              prefix: str = "") -> DataFrame:
    """As-of join: attach the latest weekly quote on or before each row's date.

    Dates before the first quote take the first quote and dates after the
    last take the last, so the lookup clamps the date into the quote range
    and then does a broadcast equi-join on the day.
    """
    lo, hi = quote_range(rates)
    lookup = F.broadcast(weekly_rate_by_day(rates).withColumnRenamed("day", "_asof_day"))
    key = F.least(F.greatest(F.to_date(F.col(date_col)), F.lit(lo)), F.lit(hi))
    out = df.withColumn("_asof_day", key).join(lookup, "_asof_day", "left").drop("_asof_day")
    if prefix:
        for c in ("quote_week", "market_rate_30yr", "market_rate_15yr", "short_rate"):
            out = out.withColumnRenamed(c, prefix + c)
    return out


def monthly_rates(rates: DataFrame, months: DataFrame) -> DataFrame:
    """Mean weekly rates per month on a given month spine, gaps filled.

    ``months`` has one column ``month`` (first days). A month without quotes
    takes the nearest earlier month's mean, and months before any quote the
    nearest later one. The spine is bounded by the calendar range.
    """
    means = (rates.groupBy(F.trunc("week_start", "MM").alias("month"))
             .agg(F.avg("market_rate_30yr").alias("market_rate_30yr"),
                  F.avg("market_rate_15yr").alias("market_rate_15yr"),
                  F.avg("short_rate").alias("short_rate")))
    joined = months.join(means, "month", "left")
    back = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    ahead = Window.orderBy("month").rowsBetween(0, Window.unboundedFollowing)
    cols = ("market_rate_30yr", "market_rate_15yr", "short_rate")
    return joined.select("month", *[
        F.coalesce(F.last(c, ignorenulls=True).over(back), F.first(c, ignorenulls=True).over(ahead)).alias(c)
        for c in cols])


# ---------------------------------------------------------------- calendar
def business_day_roll(df: DataFrame, column: str = "funded_date", out: str = "rolled_funded_date",
                      holidays=US_HOLIDAYS) -> DataFrame:
    """Move a timestamp on a weekend or holiday to the next business day, same time of day.

    Dates are compared, not timestamps, so a holiday is found whatever the
    time of day. The next business day is a pure expression (no join).
    """
    ts = F.col(column)
    day = F.to_date(ts)
    shift = F.datediff(next_business_day(day, holidays), day)
    return df.withColumn(out, F.when(ts.isNull(), F.lit(None).cast("timestamp_ntz"))
                         .otherwise(F.timestamp_add("DAY", shift, ts)))


# ---------------------------------------------------------------- vendors
# States whose vendors may be broadcast; more are joined by a shuffle.
COVERED_STATES = 10_000


def state_vendor_coverage(vendors: DataFrame, counties: DataFrame) -> DataFrame:
    """Per state of the county table: covering vendors, in id order, and the preferred one.

    A vendor covers a state named in its comma list, or every state with
    ``ALL``. Both inputs are bounded reference tables, so the state-by-vendor
    match is small.
    """
    tokens = vendors.select(
        "vendor_id", "is_national",
        F.explode(F.split("coverage_states", ",")).alias("token")
    ).withColumn("token", strip_space(F.col("token")))
    # Each state matches its own code and the ALL sentinel, so the match is an equi-join.
    states = (counties.select(F.col("state").alias("property_state")).distinct()
              .withColumn("token", F.explode(F.array(F.col("property_state"), F.lit("ALL")))))
    pairs = states.join(tokens, "token")
    return (pairs.groupBy("property_state").agg(
        F.array_sort(F.collect_set("vendor_id")).alias("eligible_vendors"),
        F.coalesce(F.min(F.when(F.col("is_national") == 0, F.col("vendor_id"))),
                   F.min(F.when(F.col("is_national") != 0, F.col("vendor_id")))).alias("preferred_vendor")))


def vendor_coverage(loans: DataFrame, counties: DataFrame, vendors: DataFrame) -> DataFrame:
    """Per loan: vendors covering its property state, the preferred one, and
    whether the assigned vendor is among them."""
    coverage = bounded_broadcast(state_vendor_coverage(vendors, counties), COVERED_STATES)
    geo = counties.select("geo_id", F.col("state").alias("property_state"))
    out = (loans.join(geo, "geo_id", "left")
           .join(coverage, "property_state", "left"))
    eligible = F.coalesce("eligible_vendors", F.array().cast("array<string>"))
    return out.withColumns({
        "eligible_vendors": eligible,
        "assigned_eligible": F.when(F.col("amc_vendor_id").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.array_contains(eligible, F.col("amc_vendor_id"))),
    })


# ---------------------------------------------------------------- children
def orphan_rows(child: DataFrame, parent: DataFrame, source_table: str, key: str = "loan_id") -> DataFrame:
    """Rows of a child table whose key has no parent row, counted per key.

    An anti join against the parent keys, then a count with map-side partial
    aggregation, so even a hot orphan key is combined before the shuffle.
    """
    orphans = child.join(parent.select(key), key, "left_anti")
    return (orphans.groupBy(key).agg(F.count(F.lit(1)).alias("orphan_rows"))
            .select(F.lit(source_table).alias("source_table"), key, "orphan_rows"))


def condition_category(condition_type: str = "condition_type"):
    """The part of a condition type before " - ", or all of it."""
    return F.when(F.instr(condition_type, " - ") > 0,
                  F.substring_index(condition_type, " - ", 1)).otherwise(F.col(condition_type))


def condition_party(condition_type: str = "condition_type", category: str = "condition_category"):
    return (F.when(F.col(condition_type).isin(list(P.PROCESSOR_CONDITION_TYPES)), "Processor")
            .when(F.col(category).isin(list(P.THIRD_PARTY_CATEGORIES)), "Third Party")
            .otherwise("Borrower"))


def condition_fact(conditions: DataFrame, loans: DataFrame) -> DataFrame:
    """Publish the conditions of approved loans, one row per condition.

    Re-sent rows are dropped on ``condition_id`` first. Only loans with a
    conditional approval and at least one round keep their conditions.
    Clearing is capped at the loan's final clearing time, since a condition
    cannot clear after the file did.
    """
    approved = (loans.filter(F.col("conditional_approval_date").isNotNull() & (F.col("condition_rounds") > 0))
                .select("loan_id", F.col("final_conditions_cleared").alias("_loan_cleared")))
    conds = conditions.dropDuplicates(["condition_id"])
    joined = conds.join(approved, "loan_id", "inner")
    cleared = F.when(F.col("cleared_at").isNotNull() & F.col("_loan_cleared").isNotNull(),
                     F.least("cleared_at", "_loan_cleared")).otherwise(F.col("cleared_at"))
    out = joined.withColumn("condition_category", condition_category()).withColumns({
        "responsible_party": condition_party(),
        "issued_date": F.col("issued_at"),
        "cleared_date": cleared,
    })
    return out.withColumns({
        "days_to_clear": round_half_even(day_diff("issued_date", "cleared_date"), 2),
        "is_prior_to_doc": F.when(F.col("round_number") == 1, F.lit(1)).otherwise(F.lit(0)),
    }).select("condition_id", "loan_id", "round_number", "condition_type", "condition_category",
              "responsible_party", "issued_date", "cleared_date", "days_to_clear", "is_prior_to_doc")
