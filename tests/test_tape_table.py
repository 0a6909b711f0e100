"""The keyed tape table: equal to a full rebuild, rewritten by month, repeatable and safe to stop."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import day, ts
from loanlens import jobs
from loanlens.operators.servicing import known_tapes, resolve_tapes
from loanlens.sources import tape_table
from loanlens.sources.tape_table import load_report, load_tapes, stored_tapes

VALUES = ["loan_id", "as_of_month", "delinquency_status", "paid_off_this_month", "reported_at", "versions"]


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    read = lambda name: spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet"))
    return read("servicing_events").where("reported_at >= '2025-04-01' and reported_at < '2025-10-01'"), read("mortgage_loans")


def test_loads_equal_a_full_rebuild_and_can_be_repeated(spark, odd, tmp_path):
    events, loans = odd
    table = str(tmp_path / "table")
    early = events.where("reported_at < '2025-09-01'")
    load_tapes(spark, table, early, loans)
    assert same(stored_tapes(spark, table).select(VALUES), resolve_tapes(known_tapes(early, loans)).select(VALUES))
    load_tapes(spark, table, events.where("reported_at >= '2025-08-01'"), loans)  # August comes again
    whole = resolve_tapes(known_tapes(events, loans)).select(VALUES)
    assert same(stored_tapes(spark, table).select(VALUES), whole)
    load_tapes(spark, table, events, loans)
    assert same(stored_tapes(spark, table).select(VALUES), whole)


def test_report_on_made_up_tapes(spark, build_tables):
    loan = {"loan_id": "LN1", "application_date": ts("2024-01-02 00:00:00"), "status": "Funded"}
    row = lambda month, status, at, loan_id="LN1", pool="P": {
        "loan_id": loan_id, "as_of_month": day(month), "delinquency_status": status, "paid_off_this_month": 0,
        "pool_id": pool, "reported_at": ts(at)}
    folder = build_tables(mortgage_loans=[loan], servicing_events=[
        row("2024-03-01", "Current", "2024-04-02 00:00:00"), row("2024-03-01", "Current", "2024-04-02 00:00:00"),
        row("2024-03-01", None, "2024-05-02 00:00:00"), row("2024-04-01", "Current", "2024-05-02 00:00:00"),
        row("2024-04-01", "Current", "2024-06-03 00:00:00"), row("2024-04-01", "Current", "2024-06-03 00:00:00", "LN9"),
        row("2024-03-01", "Current", "2024-04-30 00:00:00", pool="Q")])
    got = [tuple(r) for r in jobs.servicing_tape_merge(spark, folder).orderBy("load_month").collect()]
    assert got == [(day("2024-04-01"), 3, 1, 0, 1), (day("2024-05-01"), 2, 1, 1, 2), (day("2024-06-01"), 1, 0, 0, 2)]
    assert jobs.servicing_tape_merge(spark, build_empty(spark, folder)).collect() == []


def build_empty(spark, folder: str) -> str:
    for name in ("servicing_events", "mortgage_loans"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{folder}/none/{name}.parquet")
    return f"{folder}/none"


def test_a_load_rewrites_only_its_months_and_survives_a_stop(spark, odd, tmp_path, monkeypatch):
    events, loans = odd
    table = str(tmp_path / "table")
    load_tapes(spark, table, events.where("reported_at < '2025-06-01'"), loans)
    before = stored_tapes(spark, table)
    files = {row[0] for row in before.select(F.input_file_name()).distinct().collect()}
    june = events.where("reported_at >= '2025-06-01' and reported_at < '2025-07-01'")

    def stop(*_):
        raise KeyboardInterrupt("stopped before the load was recorded")

    with monkeypatch.context() as patched:
        patched.setattr(tape_table, "mark_latest", stop)
        with pytest.raises(KeyboardInterrupt):
            load_tapes(spark, table, june, loans)
    assert same(stored_tapes(spark, table), before)
    load_tapes(spark, table, june, loans)
    touched = {str(row[0]) for row in known_tapes(june, loans).select("as_of_month").distinct().collect()}
    now = {row[0] for row in stored_tapes(spark, table).select(F.input_file_name()).distinct().collect()}
    months = lambda paths: {path.split("as_of_month=")[1][:10] for path in paths}
    assert months(now - files) == touched and months(files & now) == months(files) - touched
    assert sum(r["added_keys"] for r in load_report(spark, table).collect()) == stored_tapes(spark, table).count()


def test_replaced_input_files_give_new_answers(spark, small_dir, tmp_path):
    folder = tmp_path / "tables"
    shutil.copytree(small_dir, folder, copy_function=shutil.copyfile)  # also where the source is read-only
    ask = "SELECT COUNT(*) FROM fact_loan"
    streams = (jobs.servicing_late_arrivals_stream, "rows_received"), (jobs.open_conditions_stream, "open_conditions")
    count = lambda: [jobs.warehouse_sql(spark, str(folder), ask).first()[0],
                     *[job(spark, str(folder)).agg(F.sum(name)).first()[0] for job, name in streams],
                     jobs.servicing_tape_ingest(spark, str(folder)).count()]
    first = count()
    assert count() == first
    for name in ("mortgage_loans", "servicing_events", "loan_conditions"):
        whole = pq.read_table(f"{small_dir}/{name}.parquet")
        pq.write_table(whole.slice(0, whole.num_rows // 2), folder / f"{name}.parquet")
    events = spark.read.parquet(f"{folder}/servicing_events.parquet").count()
    second = count()
    assert second[0] == spark.read.parquet(f"{folder}/mortgage_loans.parquet").count() and second[1] == events
    assert all((new or 0) < old for new, old in zip(second, first))


def test_rows_dealt_to_many_tasks_merge_alike(spark, small_dir, monkeypatch):
    new = spark.read.parquet(f"{small_dir}/servicing_events.parquet").distinct()
    usual = sorted(map(repr, tape_table.merge_rows(None, new).collect()))
    monkeypatch.setattr("loanlens.sources.tape_table.ROWS_A_TASK", 500)
    assert sorted(map(repr, tape_table.merge_rows(None, new).collect())) == usual
