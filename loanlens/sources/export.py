"""CSV scan and export, and the published warehouse with its SQL surface.

Every write goes to a new run folder under the output root, and a small
marker names the latest run; readers follow the marker. A new export thus
replaces the earlier one for every reader without deleting any files.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import DateType, StructField, StructType, TimestampNTZType, TimestampType

RUNS_FOLDER = "_runs"


def new_run_folder(root: str) -> str:
    """A fresh, never-used folder under ``root`` for one run's output."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/run={stamp}-{uuid.uuid4().hex[:8]}"


def mark_latest(spark: SparkSession, root: str, run_folder: str, source: str = "",
                tables: list[str] | None = None) -> None:
    """Record a finished run of ``root``: its folder, source data folder and table names.

    Each run adds its own one-line JSON record under ``root/_runs`` through
    Spark, so the record works on any file system the cluster reaches, and
    no earlier file is overwritten or deleted.
    """
    name = run_folder.rstrip("/").rsplit("/", 1)[-1].replace("=", "-")
    record = spark.createDataFrame([(run_folder, source, list(tables or []))],
                                   "run string, source string, tables array<string>")
    record.coalesce(1).write.mode("errorifexists").json(f"{root.rstrip('/')}/{RUNS_FOLDER}/{name}-{uuid.uuid4().hex[:8]}")


def recorded_runs(spark: SparkSession, root: str, source: str | None = None) -> list:
    """All finished runs of ``root`` (optionally from one source), oldest first.

    Run folder names start with a UTC time stamp, so names sort by age; records
    of one run sort by source. Each is a Row with ``run``, ``source`` and ``tables``.
    """
    try:
        records = (spark.read.schema("run string, source string, tables array<string>")
                   .option("recursiveFileLookup", True).json(f"{root.rstrip('/')}/{RUNS_FOLDER}"))
    except AnalysisException:
        return []
    if source is not None:
        records = records.filter(F.col("source") == source)
    return sorted(records.collect(), key=lambda row: (row["run"], row["source"]))


def latest_run(spark: SparkSession, root: str, source: str | None = None):
    """The latest recorded run of ``root`` (optionally from one source), or None."""
    return next(reversed(recorded_runs(spark, root, source)), None)


def folder_state(spark: SparkSession, folder: str, pattern: str | None = None) -> DataFrame:
    """Path, time and size of every file below ``folder``, as ``path``, ``changed`` and ``length``; contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if pattern:
        files = files.option("pathGlobFilter", pattern)
    return files.load(folder).select("path", F.col("modificationTime").alias("changed"), "length")


def source_version(spark: SparkSession, data_dir: str, tables) -> str:
    """A name for the present contents of a data folder's tables; it changes when any of their files does."""
    folder = data_dir.rstrip("/")
    state = None
    for name in tables:
        files = folder_state(spark, f"{folder}/{name}.parquet")
        state = files if state is None else state.unionAll(files)
    files, digest = state.agg(F.count("*"), F.sum(F.xxhash64("path", "changed", "length").cast("decimal(38,0)"))).first()
    return f"{folder} ({files} files, {digest})"


# ---------------------------------------------------------------- csv
def has_broken_values(spark: SparkSession, path: str) -> bool:
    """Whether a quoted value may run over a line's end: some line then has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def csv_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed, comma-separated UTF-8 file into a typed table.

    Dates may be ISO text or, for fields exported as integers, epoch
    nanoseconds; pass such a column as ``long`` in the schema and convert.
    Large files are split over tasks, unless a value holds a line break.
    """
    return (spark.read.schema(schema).option("header", True).option("multiLine", has_broken_values(spark, path))
            .option("encoding", "UTF-8").option("mode", "FAILFAST").option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def csv_schema(schema: StructType) -> StructType:
    """The schema of a table as exported to CSV: dates and timestamps become dates."""
    return StructType([StructField(f.name, DateType(), f.nullable)
                       if isinstance(f.dataType, (DateType, TimestampType, TimestampNTZType)) else f
                       for f in schema.fields])


def _iso_dates(df: DataFrame) -> DataFrame:
    """Dates and timestamps as yyyy-MM-dd text, the time dropped."""
    out = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (DateType, TimestampType, TimestampNTZType)):
            out.append(F.date_format(F.col(field.name), "yyyy-MM-dd").alias(field.name))
        else:
            out.append(F.col(field.name))
    return df.select(*out)


def csv_export(spark: SparkSession, tables: dict[str, DataFrame], root: str, source: str = "") -> DataFrame:
    """Write each table as one folder of headed CSV and report its row count.

    Counts are read back from the written files, so they prove the round
    trip (every row, repeated rows included).
    """
    run = new_run_folder(root)
    for name, df in tables.items():
        # Values are written as stored: the writer would otherwise trim white space. A quote inside a value is doubled.
        (_iso_dates(df).write.mode("errorifexists").option("header", True).option("encoding", "UTF-8")
         .option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(f"{run}/{name}"))
    mark_latest(spark, root, run, source, list(tables))
    counts = None
    for name in tables:
        back = (spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{run}/{name}")
                .agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
        counts = back if counts is None else counts.unionByName(back)
    return counts


def with_sizes(spark: SparkSession, counts: DataFrame, run_folder: str) -> DataFrame:
    """Add the size of each exported table's files, in millions of bytes."""
    sizes = folder_state(spark, run_folder).groupBy(F.element_at(F.split("path", "/"), -2).alias("table_name")).agg(
        (F.sum("length") / F.lit(1e6)).alias("size_mb"))
    return counts.join(sizes, "table_name", "left")


# ---------------------------------------------------------------- warehouse
# Physical layout of the published tables: partition column and the
# columns rows are sorted by within each file, for the usual filters.
LAYOUT = {
    "fact_loan": ("app_month", ("property_state", "branch_id")),
    "fact_condition": (None, ("loan_id",)),
    "fact_daily_queue": ("snapshot_month", ("branch_id", "stage")),
    "fact_msr_monthly": ("as_of_month", ("loan_id",)),
    "fact_msr_rate_shock": (None, ("rate_shock_bp", "loan_id")),
}
# Tables that come in parts of a good size for files. Each part is sorted as it is built.
SORTED_AS_BUILT = ("fact_condition",)


def warehouse_publish(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                      source: str = "") -> DataFrame:
    """Write the published tables into a queryable store, laid out for month, state and branch filters.

    Facts are partitioned by month so month filters prune whole folders,
    and sorted within files by state and branch so Parquet statistics skip
    row groups. Rows are rebalanced on the month before writing, so a
    large month is split over many tasks and files instead of landing in
    one, and each month gets few files. A value of ``tables`` may be a function of the tables
    written so far (name to DataFrame read back), so a table derived from
    another is built from its files rather than recomputed. Returns one row
    per table with its path and row count.
    """
    run = new_run_folder(root)
    written: dict[str, DataFrame] = {}
    for name, df in tables.items():
        if callable(df):
            # Built from tables already published in this run, read back from their files.
            df = df(written)
        part, sort_cols = LAYOUT.get(name, (None, ()))
        out = df
        if name == "fact_loan" and "app_month" not in df.columns:
            out = out.withColumn("app_month", F.date_format("application_date", "yyyy-MM"))
        if name == "fact_daily_queue" and "snapshot_month" not in df.columns:
            out = out.withColumn("snapshot_month", F.date_format("snapshot_date", "yyyy-MM"))
        order = [c for c in ([part] if part else []) + list(sort_cols) if c in out.columns]
        # Rebalance on the folder column: adaptive execution splits a large month over
        # several tasks and merges small ones, without a sampling pass over the input.
        # Tables without a layout are written as they are built, without a shuffle.
        writer_df = out
        if order and name not in SORTED_AS_BUILT:
            writer_df = out.hint("rebalance", part) if part else out.hint("rebalance")
        if order:
            writer_df = writer_df.sortWithinPartitions(*order)
        writer = writer_df.write.mode("errorifexists")
        if part:
            writer = writer.partitionBy(part)
        writer.parquet(f"{run}/{name}")
        written[name] = spark.read.parquet(f"{run}/{name}")
    mark_latest(spark, root, run, source, list(tables))
    summary = None
    for name in tables:
        back = spark.read.parquet(f"{run}/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(f"{run}/{name}").alias("path"), "row_count")
        summary = back if summary is None else summary.unionByName(back)
    return summary


def register_warehouse(spark: SparkSession, root: str, views: dict | None = None,
                       source: str | None = None) -> list[str]:
    """Expose the latest published tables, and the given view builders, as temporary views.

    ``views`` maps a view name to a function of a table lookup
    (``name -> DataFrame``) returning the view's DataFrame.
    """
    record = latest_run(spark, root, source)
    if record is None:
        raise FileNotFoundError(f"nothing published under {root}")
    run = record["run"]
    names = sorted(record["tables"])
    frames = {}
    for name in names:
        frames[name] = spark.read.parquet(f"{run}/{name}")
        frames[name].createOrReplaceTempView(name)
    for view_name, build in (views or {}).items():
        build(frames).createOrReplaceTempView(view_name)
        names.append(view_name)
    return names


def warehouse_sql(spark: SparkSession, root: str, sql: str, views: dict | None = None,
                  source: str | None = None) -> DataFrame:
    """Answer SQL over the latest published tables and views, by name."""
    register_warehouse(spark, root, views, source)
    return spark.sql(sql)
