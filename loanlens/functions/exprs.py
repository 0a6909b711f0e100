"""Column expressions shared by every operator.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_diff(start: str | Column, end: str | Column) -> Column:
    """Fractional days from ``start`` to ``end`` (timestamps); null if either is null."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(MICROS_PER_DAY)


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even, on the scaled value.

    ``rint(x * 10^d) / 10^d`` equals NumPy's ``round``; adding 0.0 turns a
    negative zero into zero.
    """
    scale = float(10 ** digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def clip(c: str | Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Bound a value to [lo, hi]; a null stays null (greatest/least skip nulls)."""
    x = col(c)
    out = x
    if lo is not None:
        out = F.greatest(out, F.lit(float(lo)))
    if hi is not None:
        out = F.least(out, F.lit(float(hi)))
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(out)


def flag(predicate: Column) -> Column:
    """1 when the predicate holds, else 0 (a null predicate gives 0)."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col(c)), "MM")


def date_lit(value: str) -> Column:
    return F.lit(dt.date.fromisoformat(value))


def ts_lit(value: str) -> Column:
    """A naive timestamp literal (``timestamp_ntz``)."""
    return F.lit(dt.datetime.fromisoformat(value)).cast("timestamp_ntz")


def lookup(key: str | Column, mapping: dict, default=None) -> Column:
    """Map a key through a small literal dictionary, with a default."""
    expr = None
    for k, v in mapping.items():
        expr = (F.when(col(key) == F.lit(k), F.lit(v)) if expr is None
                else expr.when(col(key) == F.lit(k), F.lit(v)))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def months_between_starts(start_month: str | Column, month: str | Column) -> Column:
    """Whole months from one first-of-month date to another."""
    return F.months_between(col(month), col(start_month)).cast("int")


def strip_space(text: Column) -> Column:
    """Text without white space at its ends: spaces, tabs, line breaks and the like."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
