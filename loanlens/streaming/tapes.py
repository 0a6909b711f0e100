"""Incremental ingestion of monthly servicing tapes with Structured Streaming.

Tapes arrive as Parquet files. Each streaming query reads new files,
applies stateless row logic and appends to a Parquet file sink. The sink's
commit log and the query checkpoint make every run exactly-once: a query
stopped at any point resumes from its last committed batch, and readers of
the sink folder see only committed files, so no row is lost or counted
twice. Keyed results (the current tape row per loan and month, the counts
per reporting month) are aggregations over the sink, computed in batch;
this keeps late data correct however late it arrives, with no state to
expire.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.servicing import known_tapes, resolve_tapes, unknown_tapes
from loanlens.sources.export import folder_state, latest_run, mark_latest, new_run_folder

TAPE_SCHEMA = ("loan_id string, as_of_month date, delinquency_status string, paid_off_this_month int, "
               "pool_id string, reported_at timestamp_ntz")


def tape_stream(spark: SparkSession, source: str, file_pattern: str | None = None,
                max_files_per_trigger: int | None = None, schema: str = TAPE_SCHEMA) -> DataFrame:
    """A stream over the tape files in the folder ``source``.

    ``file_pattern`` (a glob on file names) picks the tape files when the
    folder also holds other tables.
    """
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_to_end(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True, timeout: float | None = None):
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).option("path", sink))
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="1 second")
    handle = query.start()
    handle.awaitTermination(timeout)
    return handle


def table_source(spark: SparkSession, data_dir: str, table: str = "servicing_events") -> tuple[str, str | None]:
    """Where to stream one table of a data folder from: (source folder, file-name pattern or None).

    A table written by Spark is a folder of part files and is streamed from
    that folder. A table stored as a single file is streamed from the data
    folder, picking the file by name. The check goes through the cluster's
    file system, so it works on any storage Spark reaches.
    """
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hadoop_path).isDirectory():
        return path, None
    return data_dir, f"{table}.parquet"


# ---------------------------------------------------------------- ingest
def append_new_rows(spark: SparkSession, source: str, store: str, schema: str, file_pattern: str | None = None,
                    max_files_per_trigger: int | None = None) -> None:
    """Append the rows of all files that the store has not read yet to its log, exactly once."""
    run_to_end(tape_stream(spark, source, file_pattern, max_files_per_trigger, schema), f"{store}/log",
         f"{store}/_checkpoints/log")


def ingest_tapes(spark: SparkSession, source: str, store: str,
                 file_pattern: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Append all new tape rows to the store's one log.

    Whether a row's loan is known is asked when the log is read, never when a
    row arrives. So a stop at any point loses nothing, and rows that came
    before their loan count as soon as the loan exists.
    """
    append_new_rows(spark, source, store, TAPE_SCHEMA, file_pattern, max_files_per_trigger)


def lasting_store(spark: SparkSession, root: str, source: str, file_pattern: str | None = None) -> str:
    """The store of one source under ``root``, so that each run goes on where the last one ended.

    A stream reads a file once, by name. If a file that the store has seen now
    has another size or time, a new store is begun from the files that lie in
    the source. Files that are gone from it, such as archived ones, stay counted.
    """
    stores = f"{root}/{hashlib.sha256(f'{source.rstrip("/")}/{file_pattern or ""}'.encode()).hexdigest()[:16]}"
    files = folder_state(spark, source, file_pattern)
    last = latest_run(spark, stores)
    if last is not None:
        seen = spark.read.parquet(f"{last['run']}/seen")
        there = files.join(seen.withColumnsRenamed({"changed": "_changed", "length": "_length"}), "path")
        if there.where("changed <> _changed or length <> _length").isEmpty():
            files.join(seen, "path", "left_anti").write.mode("append").parquet(f"{last['run']}/seen")
            return last["run"]
    store = new_run_folder(stores)
    files.write.parquet(f"{store}/seen")
    mark_latest(spark, stores, store, source)
    return store


def logged_tapes(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(TAPE_SCHEMA).parquet(f"{store}/log")


def current_tapes(spark: SparkSession, store: str, loans: DataFrame) -> DataFrame:
    """The store as a table keyed by loan and month, for loans that exist: latest tape wins."""
    return resolve_tapes(known_tapes(logged_tapes(spark, store), loans))


def set_aside_tapes(spark: SparkSession, store: str, loans: DataFrame) -> DataFrame:
    """Rows whose loan is unknown so far, counted per loan."""
    return unknown_tapes(logged_tapes(spark, store), loans).groupBy("loan_id").agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- lateness
def is_late(grace_days: int = 45) -> Column:
    """Whether a tape row came after midnight starting day ``grace + 1`` after its month's last day."""
    deadline = F.date_add(F.last_day("as_of_month"), grace_days + 1).cast("timestamp_ntz")
    return F.coalesce(F.col("reported_at") > deadline, F.lit(False))


def late_arrival_flags(tapes: DataFrame, grace_days: int = 45) -> DataFrame:
    """Per tape row: its reporting month, loan and whether it came after the grace period."""
    return tapes.select("as_of_month", "loan_id", is_late(grace_days).cast("int").alias("is_late"))


def stream_late_arrivals(spark: SparkSession, source: str, store: str, grace_days: int = 45,
                         file_pattern: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Stream tape rows into a sink of (reporting month, loan, late flag)."""
    flags = late_arrival_flags(tape_stream(spark, source, file_pattern, max_files_per_trigger), grace_days)
    run_to_end(flags, f"{store}/arrivals", f"{store}/_checkpoints/arrivals")


def late_arrival_counts(spark: SparkSession, store: str) -> DataFrame:
    """Per reporting month: rows received, rows arriving late and distinct loans reported."""
    rows = spark.read.schema("as_of_month date, loan_id string, is_late int").parquet(f"{store}/arrivals")
    return rows.groupBy("as_of_month").agg(
        F.count(F.lit(1)).alias("rows_received"),
        F.sum("is_late").cast("long").alias("late_rows"),
        F.count_distinct("loan_id").alias("loans_reported"))
