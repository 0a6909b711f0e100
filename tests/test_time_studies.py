"""Waiting curves, medians of month ranges, causes of change and shifts against worked examples and exhaustive search."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest

from compare import ts
from loanlens import jobs
from loanlens.plans.shifts import segment_starts


def loan(number: int, **extra) -> dict:
    # A made-up application.
    return {"loan_id": f"LN{number}", "application_date": ts("2024-03-04 10:00:00"), "status": "Funded", **extra}


def test_open_files_count_until_the_cut_off(spark, build_tables):
    start = {"application_date": ts("2025-12-28 00:00:00")}
    folder = build_tables(mortgage_loans=[
        loan(1, **start, docs_received=ts("2025-12-29 01:00:00")), loan(2, **start, docs_received=ts("2025-12-31 00:00:00")),
        loan(3, status="In Process", application_date=ts("2025-12-29 00:00:00")),
        loan(4, status="Fallout", **start), loan(5, **start, docs_received=ts("2025-12-27 00:00:00"))])
    got = jobs.stage_wait_curves(spark, folder).where("stage = 'Document Collection'").orderBy("days").collect()
    assert [tuple(row)[2:] for row in got] == [(1, 3, 1, pytest.approx(2 / 3)), (3, 1, 1, 0.0)]


def test_ranges_of_months_are_near_the_exact_medians(spark, small_dir):
    rows = jobs.located_loans(jobs.Tables(spark, small_dir)).where("valid_duration_loan").select(
        "property_state", "application_month", "days_total_cycle", "days_appraisal_wait").toPandas()
    got = jobs.date_range_medians(spark, small_dir).toPandas()
    months = rows.groupby("property_state").application_month.nunique().tolist() + [rows.application_month.nunique()]
    assert len(got) == sum(n * (n + 1) // 2 for n in months)
    for row in got.sample(60, random_state=1).itertuples():
        here = rows[(rows.application_month >= row.first_month) & (rows.application_month <= row.last_month)]
        if row.property_state != "All":
            here = here[here.property_state == row.property_state]
        assert row.loans == len(here)
        for name, median in (("days_total_cycle", row.median_cycle_days), ("days_appraisal_wait", row.median_appraisal_wait)):
            values = np.sort(here[name].dropna().to_numpy())
            if not len(values):
                assert median is None or math.isnan(median)
                continue
            places = np.flatnonzero(values == median) + 1
            assert len(places) and abs(places - math.ceil(len(values) / 2)).min() <= max(1, 0.01 * len(values))


def test_causes_add_up_to_the_whole_change(spark, small_dir):
    shift = jobs.bottleneck_shift(spark, small_dir).where("metric = 'total_cycle'").first()
    parts = jobs.cycle_change_causes(spark, small_dir).toPandas().groupby("segment")[["mix_days", "speed_days"]].sum()
    assert len(parts) == 6
    assert parts.sum(axis=1).tolist() == pytest.approx([shift["post"] - shift["pre"]] * 6)


def exhaustive(values: list[float]) -> list[int]:
    n, best = len(values), None
    price = 3 * np.mean(np.diff(values) ** 2) / 2 * math.log(n)
    for count in range(n // 4):
        for starts in combinations(range(4, n - 3), count):
            edges = [0, *starts, n]
            if min(np.diff(edges)) >= 4:
                cost = sum(np.sum((np.array(values[a:b]) - np.mean(values[a:b])) ** 2) for a, b in zip(edges, edges[1:]))
                best = min(best or (math.inf,), (round(cost + price * count, 8), count, starts))
    return list(best[2])


def test_shifts_equal_exhaustive_search():
    rng = np.random.default_rng(3)
    for n in (8, 11, 16, 19):
        for jump in (0, 2, 6):
            values = (rng.normal(size=n) + jump * (np.arange(n) >= n // 2) - jump * (np.arange(n) > n - 5)).tolist()
            assert segment_starts(np.array(values)) == exhaustive(values)
    assert segment_starts(np.full(30, 0.1)) == [] and segment_starts(np.array([1.0] * 7)) == []
    assert segment_starts(np.array([0.0] * 6 + [9.0] * 6)) == [6]


def test_a_planted_break_is_found_and_empty_weeks_count(spark, build_tables):
    days = [f"2024-{month:02}-{day:02} 10:00:00" for month in range(1, 7) for day in (1, 8, 15, 22)]
    loans = [loan(i, application_date=ts(at), appraisal_ordered=ts(at), geo_id="G1" if i % 2 else None,
                  appraisal_received=ts(at.replace("10:", f"{11 if i < 12 else 20}:"))) for i, at in enumerate(days)]
    loans += [loan(100 + i, application_date=ts("2024-12-30 00:00:00")) for i in range(3)]
    folder = build_tables(mortgage_loans=loans, counties=[{"geo_id": "G1", "state": "NM"}])
    found = {(row["measure"], row["property_state"]): row for row in jobs.shock_detection(spark, folder).collect()}
    row = found["appraisal_wait", "All"]
    assert str(row["break_week"]) == "2024-04-01" and row["mean_after"] > 5 * row["mean_before"]
    series = jobs.shifts.weekly_series(jobs.located_loans(jobs.Tables(spark, folder))).where(
        "measure = 'applications' and state = 'All'").toPandas()
    assert len(series) == 53 and series.value.sum() == len(loans) and (series.value == 0).sum() > 25
