"""The servicing tapes as a lasting table keyed by loan and month, updated load by load.

The table is stored by reporting month. A load reads and writes only the months
that its rows name; the months it leaves alone stay in the folders that earlier
loads wrote. A load counts only once its record is written, after its files. So
a stop at any point leaves the table as it was, and the load can be repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.exprs import month_start
from loanlens.operators.servicing import known_tapes, tape_priority, unknown_tapes
from loanlens.sources.export import mark_latest, new_run_folder, recorded_runs

TAPE_COLUMNS = ("loan_id", "as_of_month", "delinquency_status", "paid_off_this_month", "pool_id", "reported_at")
# What a reader of the table sees change.
REPORTED_VALUES = ("delinquency_status", "paid_off_this_month", "pool_id")
KEY = ("loan_id", "as_of_month")
# Rows that one task sorts by key before they are merged.
ROWS_A_TASK = 500_000


@dataclass(frozen=True)
class Load:
    """One finished load: its month, where its rows and the months it rewrote lie, and these months."""

    month: str
    received: str
    written: str
    months: tuple[str, ...]


def _load(run: str, month: str, months: list[str]) -> Load:
    return Load(month, f"{run}/received/load_month={month}", f"{run}/written/{month}", tuple(months))


def finished_loads(spark: SparkSession, table: str) -> list[Load]:
    """All loads of the table, oldest first: one entry a load, so a short list."""
    return [_load(row["run"], row["source"], row["tables"]) for row in recorded_runs(spark, table)]


def _month_folders(loads: list[Load], months: set[str] | None = None) -> list[str]:
    """The folder that holds each month's current rows: that of the last load which rewrote it."""
    latest = {month: f"{load.written}/as_of_month={month}" for load in loads for month in load.months}
    return [folder for month, folder in sorted(latest.items()) if months is None or month in months]


def _read_folders(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Folders of several loads as one table. Their names are not read as columns; rows hold these values themselves."""
    return spark.read.option("recursiveFileLookup", True).parquet(*folders)


def _read_months(spark: SparkSession, folders: list[str]) -> DataFrame:
    return _read_folders(spark, folders).withColumnRenamed("month", "as_of_month")


def stored_tapes(spark: SparkSession, table: str) -> DataFrame:
    """The table after its last finished load: one current row for each loan and month, with its ``versions``."""
    return _read_months(spark, _month_folders(finished_loads(spark, table))).select(*TAPE_COLUMNS, "versions")


def merge_rows(stored: DataFrame | None, new: DataFrame) -> DataFrame:
    """Current rows after new distinct rows came to the stored ones, with ``outcome``: added, changed or same.

    Rows are first dealt by all their values to as many tasks as their number
    needs, and reduced there. So a task sorts a bounded part, and a key with
    very many rows gathers in no task.
    """
    new = new.select(*TAPE_COLUMNS, F.lit(1).cast("long").alias("versions"), F.lit(False).alias("_stored"))
    rows = new if stored is None else new.unionByName(stored.select(*TAPE_COLUMNS, "versions", F.lit(True).alias("_stored")))
    parts = -(-(new.count() + (stored.count() if stored is not None else 0)) // ROWS_A_TASK)
    if parts > 1:
        rows = rows.repartition(parts, *TAPE_COLUMNS)
    before = F.struct(*REPORTED_VALUES)
    merged = rows.groupBy(*KEY).agg(
        F.max_by(F.struct(*TAPE_COLUMNS[2:]), tape_priority()).alias("_kept"), F.sum("versions").alias("versions"),
        F.max(F.when(F.col("_stored"), before)).alias("_before"))
    now = F.struct(*[F.col(f"_kept.{name}").alias(name) for name in REPORTED_VALUES])
    outcome = F.when(F.col("_before").isNull(), "added").when(now.eqNullSafe(F.col("_before")), "same").otherwise("changed")
    return merged.select(*KEY, "_kept.*", "versions", outcome.alias("outcome"))


RECEIVED_SCHEMA = ("loan_id string, as_of_month date, delinquency_status string, paid_off_this_month int, pool_id string, "
                   "reported_at timestamp_ntz, copies long, load date, load_month string")


def load_tapes(spark: SparkSession, table: str, tapes: DataFrame, loans: DataFrame) -> None:
    """Bring tape rows into the table, one load for each calendar month of ``reported_at``, oldest first.

    Rows of unknown loans, or of no month, are set aside beside the table. Rows
    that an earlier finished load brought already change nothing.
    """
    run = new_run_folder(table)
    first_day = F.coalesce(month_start("reported_at"), F.lit("0001-01-01").cast("date"))
    rows = tapes.select(*TAPE_COLUMNS, first_day.alias("load"), first_day.cast("string").alias("load_month"))
    unknown_tapes(rows.where("as_of_month is not null"), loans).unionByName(
        rows.where("as_of_month is null")).write.parquet(f"{run}/set_aside")
    known_tapes(rows.where("as_of_month is not null"), loans).groupBy(*TAPE_COLUMNS, "load", "load_month").agg(
        F.count("*").alias("copies")).hint("rebalance", "load_month").write.partitionBy("load_month").parquet(f"{run}/received")
    received = spark.read.schema(RECEIVED_SCHEMA).parquet(f"{run}/received")
    # Bounded by the calendar: the loads, and the reporting months that each names.
    named = received.groupBy("load_month").agg(F.collect_set(F.col("as_of_month").cast("string")).alias("months")).collect()
    loads = finished_loads(spark, table)
    for load_month, months in sorted(tuple(row) for row in named):
        new = received.where(F.col("load_month") == load_month)
        if earlier := [load.received for load in loads if load.month == load_month]:
            same = [F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}")) for name in TAPE_COLUMNS]
            new = new.alias("new").join(_read_folders(spark, earlier).alias("old"), same, "left_anti")
        folders = _month_folders(loads, set(months))
        merged = merge_rows(_read_months(spark, folders) if folders else None, new)
        merged.withColumns({"month": F.col("as_of_month"), "load": F.lit(load_month).cast("date")}).hint(
            "rebalance", "as_of_month").write.partitionBy("as_of_month").parquet(f"{run}/written/{load_month}")
        mark_latest(spark, table, run, load_month, sorted(months))
        loads.append(_load(run, load_month, months))


def load_report(spark: SparkSession, table: str) -> DataFrame:
    """What the loads of each calendar month brought: rows, new keys, changed keys, and the table's size after them."""
    loads = finished_loads(spark, table)
    if not loads:
        return spark.createDataFrame(
            [], "load_month date, rows_received long, added_keys long, changed_keys long, table_rows long")
    rows = _read_folders(spark, [load.received for load in loads]).groupBy("load").agg(F.sum("copies").alias("rows_received"))
    keys = _read_folders(spark, [load.written for load in loads]).groupBy("load").agg(
        F.count_if(F.col("outcome") == "added").alias("added_keys"),
        F.count_if(F.col("outcome") == "changed").alias("changed_keys"))
    # One row for each load, so the running total needs no partitions.
    so_far = Window.orderBy("load").rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(keys, "load").select(F.col("load").alias("load_month"), "rows_received", "added_keys", "changed_keys",
                                          F.sum("added_keys").over(so_far).alias("table_rows"))
