"""Sinks round-trip: CSV export and the published warehouse read back whole, and SQL reaches tables and views."""

from __future__ import annotations

import os

from loanlens import jobs
from loanlens.sources import export
from loanlens.sources.tables import TABLE_NAMES
from loanlens.session import work_dir


def test_csv_export_round_trip(spark, odd_dir):
    counts = {r["table_name"]: r["row_count"] for r in jobs.csv_export(spark, odd_dir).collect()}
    for name in TABLE_NAMES:
        assert counts[name] == spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet")).count()
    record = export.latest_run(spark, f"{work_dir(spark)}/csv_export", odd_dir)
    loans = spark.read.option("header", True).option("multiLine", True).csv(f"{record['run']}/mortgage_loans")
    # Dates are written as ISO days with the time dropped.
    sample = [r["application_date"] for r in loans.select("application_date").limit(5).collect()]
    assert all(len(v) == 10 and v[4] == "-" for v in sample)


def test_csv_keeps_quotes_commas_and_line_breaks(spark, tmp_path):
    """Quotes are doubled, as CSV readers expect, and every value comes back as stored."""
    values = ['say "hi"', 'a, "b"', "two\nlines", " padded ", "back\\slash", '"', None]
    table = spark.createDataFrame(list(enumerate(values)), "id int, name string").coalesce(1)
    assert export.csv_export(spark, {"names": table}, str(tmp_path), "made").first()["row_count"] == len(values)
    path = f"{export.latest_run(spark, str(tmp_path), 'made')['run']}/names"
    assert dict(map(tuple, export.csv_scan(spark, path, table.schema).collect())) == dict(enumerate(values))
    assert '"say ""hi"""' in "".join(row["value"] for row in spark.read.text(path).collect())


def test_csv_without_line_breaks_is_split_over_tasks(spark, tmp_path):
    rows = spark.range(20_000).selectExpr("id", """concat('say "', id, '", twice') AS name""")
    for folder, table in (("plain", rows), ("broken", rows.unionAll(spark.sql("SELECT 20000L, 'two\\nlines'")))):
        path = str(tmp_path / folder)
        table.coalesce(1).write.option("header", True).option("escape", '"').csv(path)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
        back = export.csv_scan(spark, path, table.schema)
        assert (back.rdd.getNumPartitions() > 1) == (folder == "plain")
        assert back.exceptAll(table).isEmpty() and back.count() == table.count()
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_warehouse_publish_and_sql(spark, small_dir):
    published = {r["table_name"]: r["row_count"] for r in jobs.warehouse_publish(spark, small_dir).collect()}
    assert published["fact_loan"] == spark.read.parquet(os.path.join(small_dir, "mortgage_loans.parquet")).count()
    assert set(published) >= {"fact_loan", "fact_condition", "fact_daily_queue", "fact_msr_monthly",
                              "fact_msr_rate_shock"}
    rows = jobs.warehouse_sql(spark, small_dir, "SELECT count(*) AS n FROM fact_msr_monthly").collect()
    assert rows[0]["n"] == published["fact_msr_monthly"]
    view = jobs.warehouse_sql(spark, small_dir, "SELECT sum(applications) AS n FROM vw_funnel_by_month").collect()
    assert view[0]["n"] == published["fact_loan"]


def test_conditions_are_written_in_the_parts_they_were_built_in(spark, tmp_path):
    rows = spark.range(300, numPartitions=3).selectExpr("id AS condition_id", "(id * 7) % 100 AS loan_id")
    path = export.warehouse_publish(spark, {"fact_condition": rows}, str(tmp_path)).first()["path"]
    written = spark.read.parquet(path).select("*", "_metadata.file_path", "_metadata.row_index").orderBy("row_index").collect()
    for part in range(3):
        built = [row for row in written if row["condition_id"] // 100 == part]
        assert len(built) == 100 and len({row["file_path"] for row in built}) == 1
        assert [row["loan_id"] for row in built] == list(range(100))
    assert len({row["file_path"] for row in written}) == 3


def test_dashboard_tables_export(spark, small_dir):
    report = {r["table_name"]: r for r in jobs.dashboard_tables_export(spark, small_dir).collect()}
    stored = lambda name: spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).count()
    assert len(report) == 12 and all(r["size_mb"] > 0 for r in report.values())
    assert report["fact_loan"]["row_count"] == stored("mortgage_loans")
    assert report["dim_branch_staffing"]["row_count"] == stored("branch_staffing")
    assert report["fact_msr_monthly"]["row_count"] == jobs.servicing_months(spark, small_dir).count()
    assert report["fact_msr_rate_shock"]["row_count"] == 9 * jobs.latest_snapshot(spark, small_dir).count()
    run = export.latest_run(spark, f"{work_dir(spark)}/dashboard_tables", small_dir)["run"]
    loans = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{run}/fact_loan")
    flags = lambda df: sorted(tuple(map(int, r)) for r in df.groupBy("is_reapplication", "has_timestamp_anomaly").count().collect())
    assert flags(loans) == flags(jobs.loan_clean_build(spark, small_dir))
