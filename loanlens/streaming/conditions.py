"""A live worklist of open underwriting conditions, fed by the stream of condition rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import params as P
from loanlens.operators.joins import condition_category, condition_party
from loanlens.streaming.tapes import append_new_rows

CONDITION_SCHEMA = ("condition_id string, loan_id string, round_number int, condition_type string, "
                    "issued_at timestamp_ntz, cleared_at timestamp_ntz")


def ingest_conditions(spark: SparkSession, source: str, store: str, file_pattern: str | None = None,
                      max_files_per_trigger: int | None = None) -> None:
    """Append all new condition rows to the store's log; a stop at any point loses nothing."""
    append_new_rows(spark, source, store, CONDITION_SCHEMA, file_pattern, max_files_per_trigger)


def logged_conditions(spark: SparkSession, store: str) -> DataFrame:
    """One row per condition, however often it was sent; a row that tells its clearing wins."""
    rows = spark.read.schema(CONDITION_SCHEMA).parquet(f"{store}/log")
    told = F.max(F.struct("cleared_at", "issued_at", "loan_id", "condition_type"))
    return rows.groupBy("condition_id").agg(told.alias("_told")).select("condition_id", "_told.*")


def open_worklist(conditions: DataFrame, loans: DataFrame) -> DataFrame:
    """Open conditions of loans in process, by branch and responsible party."""
    waiting = loans.where(F.col("status") == P.IN_PROCESS).select("loan_id", "branch_id")
    rows = conditions.where("cleared_at is null").join(waiting, "loan_id").withColumn(
        "condition_category", condition_category())
    return rows.groupBy("branch_id", condition_party().alias("responsible_party")).agg(
        F.count(F.lit(1)).alias("open_conditions"), F.count_distinct("loan_id").alias("loans_waiting"),
        F.min("issued_at").alias("oldest_issued_at"))
