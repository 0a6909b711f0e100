"""Alerts for stuck files: against plain gaps between milestones, and once only across a stop."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd

from loanlens import jobs
from loanlens.plans.time_studies import MILESTONES
from loanlens.streaming import stuck_files
from loanlens.streaming.stuck_files import DAY_MICROS, EVENT_SCHEMA, milestone_events, stream_stuck_files, stuck_file_alerts

CUTOFF, LIMIT = dt.datetime(2025, 12, 31), dt.timedelta(days=21)


def plain_gaps(loans: pd.DataFrame) -> dict:
    found = {}
    for row in loans.to_dict("records"):
        events = sorted((row[name].to_pydatetime(), i) for i, name in enumerate(MILESTONES)
                        if not pd.isna(row[name]) and row[name] <= CUTOFF)
        for (at, place), (following, _) in zip(events, [*events[1:], (CUTOFF, None)]):
            ended = place == len(MILESTONES) - 1 or (row["status"] == "Fallout" and at == events[-1][0])
            if ended:
                break
            if following - at > LIMIT:
                found[row["loan_id"]] = MILESTONES[place], at, at + LIMIT
                break
    return found


def alerts(df) -> dict:
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row)[1:] for row in rows}


def test_alerts_equal_gaps_between_milestones(spark, odd_dir):
    loans = pd.read_parquet(os.path.join(odd_dir, "mortgage_loans.parquet")).drop_duplicates("loan_id", keep=False)
    got = alerts(jobs.stuck_file_alerts_stream(spark, odd_dir))
    want = plain_gaps(loans)
    assert want and {key: value for key, value in got.items() if key in set(loans.loan_id)} == want


def test_alerts_come_once_across_a_stop(spark, small_dir, tmp_path):
    loans = spark.read.parquet(os.path.join(small_dir, "mortgage_loans.parquet"))
    source, store, middle = str(tmp_path / "events"), str(tmp_path / "store"), "2025-03-15 00:00:00"
    milestone_events(loans, middle).write.parquet(source)
    stream_stuck_files(spark, source, store)
    early = alerts(stuck_file_alerts(spark, store))
    assert early and all(alert_at < dt.datetime(2025, 3, 15) for _, _, alert_at in early.values())
    milestone_events(loans, middle).write.mode("append").parquet(source)  # sent again
    stream_stuck_files(spark, source, store)
    assert alerts(stuck_file_alerts(spark, store)) == early
    milestone_events(loans, after=middle).write.mode("append").parquet(source)
    stream_stuck_files(spark, source, store)
    late = alerts(stuck_file_alerts(spark, store))
    want = plain_gaps(loans.toPandas())
    # A fallout's last milestone by mid-March is not its last of all, so only other loans are compared.
    others = {row[0] for row in loans.where("status <> 'Fallout'").select("loan_id").collect()}
    assert {k: v for k, v in late.items() if k in others} == {k: v for k, v in want.items() if k in others}


def test_loans_are_followed_side_by_side_and_to_the_microsecond(spark, tmp_path, monkeypatch):
    """Made-up events: a wait of just the limit is no alert, a microsecond more is. No loan needs a Python call of its own."""
    limit, plans = 21 * DAY_MICROS, []

    def run(stream, *args):
        plans.append(stream._jdf.queryExecution().toString())
        return run_to_end(stream, *args)

    run_to_end = stuck_files.run_to_end
    monkeypatch.setattr(stuck_files, "run_to_end", run)
    rows = [("just", 0, 0, False), ("just", 11, limit, True), ("more", 0, 0, False), ("more", 11, limit + 1, True),
            ("", None, 3 * limit, True)]
    spark.createDataFrame(rows, EVENT_SCHEMA).write.parquet(str(tmp_path / "events"))
    stream_stuck_files(spark, str(tmp_path / "events"), str(tmp_path / "store"))
    start = dt.datetime(1970, 1, 1)
    assert alerts(stuck_file_alerts(spark, str(tmp_path / "store"))) == {"more": (MILESTONES[0], start, start + LIMIT)}
    assert "Pandas" not in plans[0]
