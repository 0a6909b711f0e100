"""Detection of lasting shifts in weekly series, without being told when they happened."""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The search travels with the job, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SERIES_MEANS = {"appraisal_wait": "days_appraisal_wait", "total_cycle": "days_total_cycle"}
# Costs that differ by less than this share of the series' squares count as equal.
EQUAL_COSTS = 1e-10


def segment_starts(values: np.ndarray, least: int = 4, penalty: float = 3.0) -> list[int]:
    """First positions of the stretches that explain the series best, the first stretch (0) left out.

    The squared deviations from each stretch's mean, plus ``penalty`` times the
    noise variance times ln(n) for each break, are least. Ties go to fewer,
    then to earlier breaks. The best split of every beginning of the series is
    built from those of shorter ones.
    """
    n = len(values)
    if n < 2 * least:
        return []
    values = np.asarray(values, float) - np.mean(values)
    price = penalty * np.mean(np.diff(values) ** 2) / 2 * math.log(n)
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values ** 2))
    unit = EQUAL_COSTS * max(squares[-1], np.finfo(float).tiny)
    best: dict[int, tuple[float, tuple[int, ...]]] = {0: (-price, ())}
    for end in range(least, n + 1):
        starts = np.array([start for start in best if start <= end - least])
        inside = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        costs = np.array([best[start][0] for start in starts.tolist()]) + np.maximum(inside, 0) + price
        near = starts[costs <= costs.min() + unit].tolist()
        breaks = min(((*best[start][1], start) if start else () for start in near), key=lambda one: (len(one), one))
        best[end] = float(costs.min()), breaks
    return list(best[n][1])


def weekly_series(loans: DataFrame) -> DataFrame:
    """Applications and mean stage times by week (from Monday) for every state and for ``All``.

    Expects ``property_state`` and stage times. Weeks without applications
    between a state's first and last count 0; means skip weeks without values.
    """
    states = F.array_compact(F.array(F.lit("All"), F.col("property_state")))
    weeks = loans.withColumns({"state": F.explode(states), "week": F.to_date(F.date_trunc("week", "application_date"))}).groupBy(
        "state", "week").agg(F.count("*").cast("double").alias("applications"),
                             *[F.avg(column).alias(name) for name, column in SERIES_MEANS.items()])
    next_week = F.lead("week").over(Window.partitionBy("state").orderBy("week"))
    gap = F.when(F.datediff(next_week, "week") > 7, F.sequence(F.date_add("week", 7), F.date_sub(next_week, 7), F.expr("interval 7 days")))
    weeks = weeks.withColumn("gap", gap)
    empty = weeks.select("state", F.explode("gap").alias("week"), F.lit("applications").alias("measure"), F.lit(0.0).alias("value"))
    each = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).alias("value")) for name in ("applications", *SERIES_MEANS)])
    return weeks.select("state", "week", F.inline(each)).where("value is not null").unionByName(empty)


def shock_detection(loans: DataFrame) -> DataFrame:
    """When applications, appraisal waits and cycle times shifted in each state, with the means on either side.

    Only weekly figures reach a task: a series has one for each week.
    """
    def shifts(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("week")
        values, starts = series["value"].to_numpy(), segment_starts(series["value"].to_numpy())
        edges = [0, *starts, len(values)]
        means = [values[low:high].mean() for low, high in zip(edges[:-1], edges[1:])]
        return pd.DataFrame({"measure": series["measure"].iloc[0], "property_state": series["state"].iloc[0],
                             "break_week": series["week"].iloc[starts].to_numpy(), "mean_before": means[:-1],
                             "mean_after": means[1:]})

    return weekly_series(loans).groupBy("measure", "state").applyInPandas(
        shifts, "measure string, property_state string, break_week date, mean_before double, mean_after double")
