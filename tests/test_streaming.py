"""Streaming tape ingestion: exactly-once across a stop and restart, and late rows counted however late."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from loanlens.operators.servicing import resolve_tapes
from loanlens.streaming import tapes as streams


def _split_tapes(spark, src_dir, folder, parts=4):
    """Write the tape table as several files, as monthly deliveries would arrive."""
    events = spark.read.parquet(os.path.join(src_dir, "servicing_events.parquet"))
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"tape_{i}")
        events.filter(F.abs(F.hash("loan_id", "as_of_month", "reported_at")) % parts == i).coalesce(1) \
            .write.parquet(path)
        files.extend(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet"))
    return events, files


def _stage(files, landing, upto):
    os.makedirs(landing, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        target = os.path.join(landing, f"tape_{i}.parquet")
        if not os.path.exists(target):
            shutil.copyfile(f, target)


def test_ingest_restarts_without_loss_or_double_count(spark, odd_dir, tmp_path):
    events, files = _split_tapes(spark, odd_dir, str(tmp_path / "deliveries"))
    loans = spark.read.parquet(os.path.join(odd_dir, "mortgage_loans.parquet"))
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    _stage(files, landing, 2)
    streams.ingest_tapes(spark, landing, store, max_files_per_trigger=1)
    # Run again over the same files (a restart after a stop), then after more files land.
    streams.ingest_tapes(spark, landing, store, max_files_per_trigger=1)
    _stage(files, landing, len(files))
    streams.ingest_tapes(spark, landing, store, max_files_per_trigger=1)
    assert streams.logged_tapes(spark, store).count() == events.count()
    # A loan that is added between two runs brings its earlier rows with it.
    late = loans.join(events.select("loan_id").distinct(), "loan_id", "left_semi").limit(1).first()["loan_id"]
    for known in (loans.where(F.col("loan_id") != late), loans):
        got = streams.current_tapes(spark, store, known)
        want = resolve_tapes(events.join(known.select("loan_id"), "loan_id", "left_semi"))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
        aside = streams.set_aside_tapes(spark, store, known)
        assert aside.agg(F.sum("rows")).first()[0] == events.join(known.select("loan_id"), "loan_id", "left_anti").count()
        assert (aside.where(F.col("loan_id") == late).count() == 0) == (known is loans)


def test_late_arrivals_stream_counts_every_row(spark, odd_dir, tmp_path):
    events, files = _split_tapes(spark, odd_dir, str(tmp_path / "deliveries"))
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    # Deliveries in reverse order: the oldest months arrive last, however late.
    _stage(list(reversed(files)), landing, 1)
    streams.stream_late_arrivals(spark, landing, store)
    _stage(list(reversed(files)), landing, len(files))
    streams.stream_late_arrivals(spark, landing, store)
    got = {r["as_of_month"]: r for r in streams.late_arrival_counts(spark, store).collect()}
    assert sum(r["rows_received"] for r in got.values()) == events.count()
    deadline = F.date_add(F.last_day("as_of_month"), 46).cast("timestamp_ntz")
    want = events.groupBy("as_of_month").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("reported_at") > deadline).alias("late"),
        F.count_distinct("loan_id").alias("loans")).collect()
    for r in want:
        assert (got[r["as_of_month"]]["rows_received"], got[r["as_of_month"]]["late_rows"],
                got[r["as_of_month"]]["loans_reported"]) == (r["n"], r["late"], r["loans"])


def test_ingest_job_reads_file_and_folder_tables(spark, odd_dir, tmp_path):
    """The tape table may be one Parquet file or a folder of part files, as Spark writes it."""
    from loanlens import jobs
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in os.listdir(odd_dir):
        if name != "servicing_events.parquet":
            shutil.copyfile(os.path.join(odd_dir, name), folder / name)
    events = spark.read.parquet(os.path.join(odd_dir, "servicing_events.parquet"))
    events.repartition(3).write.parquet(str(folder / "servicing_events.parquet"))
    from_folder = jobs.servicing_tape_ingest(spark, str(folder))
    from_file = jobs.servicing_tape_ingest(spark, odd_dir)
    assert from_folder.count() == from_file.count()
    assert from_folder.exceptAll(from_file).count() == 0
    late = jobs.servicing_late_arrivals_stream(spark, str(folder))
    assert late.agg({"rows_received": "sum"}).first()[0] == events.count()
