"""Dates outside the usual ranges, and missing ones, still get full values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loanlens.functions.calendar import longest_closure, next_business_day
from loanlens.operators.servicing import with_month_rates
from loanlens.operators.timeseries import calendar_enrich, demand_vs_expected, stage_congestion


def quotes(spark, weeks):
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=7 * i), 6.0 - 0.01 * i, 5.0, 4.0) for i in range(weeks)]
    return spark.createDataFrame(
        rows, "week_start date, market_rate_30yr double, market_rate_15yr double, short_rate double")


def test_months_outside_the_quotes_take_the_nearest_rate(spark):
    months = spark.createDataFrame([(dt.date(1999, 5, 1),), (dt.date(2024, 1, 1),), (dt.date(2047, 2, 1),), (None,)],
                                   "month date")
    rates = {r["month"]: r["market_rate_30yr"] for r in with_month_rates(months, quotes(spark, 20), "month").collect()}
    assert rates[dt.date(1999, 5, 1)] == rates[dt.date(2024, 1, 1)] > rates[dt.date(2047, 2, 1)] > 5
    assert rates[None] is None
    assert with_month_rates(months, quotes(spark, 0), "month").count() == 4


def test_missing_milestones_meet_no_congestion(spark):
    """1 January 2024 is congested here; only the loan that was there then is slowed."""
    congestion = spark.createDataFrame([(dt.date(2024, 1, 1), 2.0, 2.5, 3.0)], "day date, processing_multiplier double, "
                                       "appraisal_multiplier double, underwriting_multiplier double")
    day = dt.datetime(2024, 1, 1, 9)
    loans = spark.createDataFrame([("there", day, day, day), ("missing", day, None, None)], "loan_id string, "
                                  "docs_received timestamp_ntz, appraisal_ordered timestamp_ntz, uw_ready_date timestamp_ntz")
    found = {r["loan_id"]: tuple(r)[4:] for r in stage_congestion(loans, congestion).collect()}
    assert found == {"there": (2.0, 2.5, 3.0), "missing": (2.0, 1.0, 1.0)}


def test_calendar_attributes_hold_for_any_year(spark):
    rows = calendar_enrich(spark.createDataFrame([(dt.date(2027, 2, 27),), (None,)], "d date"), "d").collect()
    assert (rows[0]["year"], rows[0]["day_of_week"], rows[0]["is_weekend"], rows[0]["is_month_end_rush"]) == (
        2027, "Saturday", 1, 1)
    assert set(rows[1]) == {None}


def test_demand_keeps_the_last_incentive(spark):
    loans = spark.createDataFrame([(dt.datetime(2024, 3, 1), "Purchase")], "application_date timestamp_ntz, loan_purpose string")
    found = {r["day"]: r["incentive"] for r in demand_vs_expected(loans, quotes(spark, 30), spark).collect()}
    assert found[dt.date(2025, 12, 31)] == found[dt.date(2024, 7, 22)] > 0.2


def test_long_closures_are_skipped(spark):
    """A made-up holiday list that closes two whole weeks."""
    closed = [str(dt.date(2025, 3, 3) + dt.timedelta(days=i)) for i in range(12)]
    assert longest_closure(closed) == 16 and longest_closure([]) == 2
    day = spark.range(1).select(next_business_day(F.lit(dt.date(2025, 3, 1)), closed)).first()[0]
    assert day == dt.date(2025, 3, 17)
