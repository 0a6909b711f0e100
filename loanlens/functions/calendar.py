"""Business calendar: US federal holidays, business days and the date dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.exprs import col

# Observed US federal holidays, 2024 to 2026: New Year's Day, Martin Luther
# King Jr. Day, Presidents' Day, Memorial Day, Juneteenth, Independence Day,
# Labor Day, Columbus Day, Veterans Day, Thanksgiving and Christmas (a
# Saturday holiday is observed on Friday, a Sunday one on Monday).
US_HOLIDAYS = (
    "2024-01-01", "2024-01-15", "2024-02-19", "2024-05-27", "2024-06-19",
    "2024-07-04", "2024-09-02", "2024-10-14", "2024-11-11", "2024-11-28",
    "2024-12-25",
    "2025-01-01", "2025-01-20", "2025-02-17", "2025-05-26", "2025-06-19",
    "2025-07-04", "2025-09-01", "2025-10-13", "2025-11-11", "2025-11-27",
    "2025-12-25",
    "2026-01-01", "2026-01-19", "2026-02-16", "2026-05-25", "2026-06-19",
    "2026-07-03", "2026-09-07", "2026-10-12", "2026-11-11", "2026-11-26",
    "2026-12-25",
)

# US federal holidays by rule: fixed dates (month, day), and the nth weekday of
# a month (month, weekday from Monday = 0, n; -1 is the last one).
FIXED_HOLIDAYS = ((1, 1), (6, 19), (7, 4), (11, 11), (12, 25))
WEEKDAY_HOLIDAYS = ((1, 0, 3), (2, 0, 3), (5, 0, -1), (9, 0, 1), (10, 0, 2), (11, 3, 4))


def us_holidays(first_year: int, last_year: int) -> tuple[str, ...]:
    """Observed federal holidays of whole years, in date order, as ISO dates."""
    found = []
    for year in range(first_year, last_year + 2):  # New Year's Day may be observed in the year before
        for month, day in FIXED_HOLIDAYS:
            date = dt.date(year, month, day)
            found.append(date + dt.timedelta({5: -1, 6: 1}.get(date.weekday(), 0)))
        for month, weekday, n in WEEKDAY_HOLIDAYS:
            days = [date for day in range(1, 32 - (month in (2, 9, 11)) - 2 * (month == 2))
                    if (date := dt.date(year, month, day)).weekday() == weekday]
            found.append(days[n if n < 0 else n - 1])
    return tuple(date.isoformat() for date in sorted(found) if first_year <= date.year <= last_year)


CALENDAR_START = "2024-01-01"
CALENDAR_END = "2026-12-31"


def holiday_array(holidays=US_HOLIDAYS) -> Column:
    return F.array(*[F.lit(dt.date.fromisoformat(h)) for h in holidays])


def is_weekend(day: str | Column) -> Column:
    # dayofweek: 1 = Sunday ... 7 = Saturday
    return F.dayofweek(col(day)).isin(1, 7)


def is_holiday(day: str | Column, holidays=US_HOLIDAYS) -> Column:
    return F.array_contains(holiday_array(holidays), col(day))


def is_business_day(day: str | Column, holidays=US_HOLIDAYS) -> Column:
    return ~is_weekend(day) & ~is_holiday(day, holidays)


def longest_closure(holidays=US_HOLIDAYS) -> int:
    """The most days in a row that are weekend days or holidays."""
    closed = {dt.date.fromisoformat(h) for h in holidays}
    shut = lambda day: day in closed or day.weekday() >= 5
    longest, one = 2, dt.timedelta(days=1)
    for day in closed:
        first = last = day
        while shut(first - one):
            first -= one
        while shut(last + one):
            last += one
        longest = max(longest, (last - first).days + 1)
    return longest


def next_business_day(day: str | Column, holidays=US_HOLIDAYS) -> Column:
    """The date itself when it is a business day, else the next one.

    The expression looks as far ahead as the longest closure in the holiday
    list, so it always finds one and needs no join.
    """
    d = col(day)
    horizon = longest_closure(holidays)
    candidates = [F.when(is_business_day(F.date_add(d, k), holidays), F.date_add(d, k))
                  for k in range(horizon + 1)]
    return F.coalesce(*candidates)


def date_dim(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END,
             holidays=US_HOLIDAYS) -> DataFrame:
    """One row per calendar day with the 15 calendar attributes.

    Weeks start on Monday, the quarter is ``Qn``, and ``is_month_end_rush``
    marks the last five calendar days of a month (``days_to_month_end`` ≤ 4).
    The result is bounded by the date range, so it is safe to broadcast.
    """
    days = spark.range(1).select(F.explode(F.sequence(
        F.lit(dt.date.fromisoformat(start)), F.lit(dt.date.fromisoformat(end)))).alias("date_key"))
    return days.withColumns(calendar_attributes(F.col("date_key"), holidays))


def calendar_attributes(d: Column, holidays=US_HOLIDAYS) -> dict[str, Column]:
    """The calendar attributes of a date, by name; all are null for a missing date."""
    weekend = is_weekend(d)
    holiday = is_holiday(d, holidays)
    return {
        "year": F.year(d),
        "quarter": F.concat(F.lit("Q"), F.quarter(d).cast("string")),
        "month_num": F.month(d),
        "month_name": F.date_format(d, "MMM"),
        "month_start": F.trunc(d, "MM"),
        "week_start": F.date_sub(d, F.weekday(d)),
        "day_of_week": F.date_format(d, "EEEE"),
        "is_weekend": weekend.cast("int"),
        "is_holiday": holiday.cast("int"),
        "is_business_day": (~weekend & ~holiday).cast("int"),
        "is_month_end": (d == F.last_day(d)).cast("int"),
        "days_to_month_end": F.datediff(F.last_day(d), d),
        "is_month_end_rush": (F.datediff(F.last_day(d), d) <= 4).cast("int"),
        "fiscal_period": F.date_format(d, "yyyy-MM"),
    }


def day_spine(spark: SparkSession, start: str, end: str, name: str = "day") -> DataFrame:
    """Every date from ``start`` to ``end`` inclusive, one row each."""
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(dt.date.fromisoformat(start)), F.lit(dt.date.fromisoformat(end)))).alias(name))


def month_spine(spark: SparkSession, start: str, end: str, name: str = "month") -> DataFrame:
    """First days of every month from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(dt.date.fromisoformat(start)), F.lit(dt.date.fromisoformat(end)),
        F.expr("INTERVAL 1 MONTH"))).alias(name))
