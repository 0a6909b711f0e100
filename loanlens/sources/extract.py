"""Loan extracts whose payment dates come in more than one notation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NANOS_PER_DAY = 86_400 * 10**9
NUMBER = r"^-?\d+(\.\d+)?([eE][+-]?\d+)?$"


def parse_date(text: str) -> Column:
    """A date from ISO text or from nanoseconds since 1970, whole or in float notation; else null."""
    nanos = F.when(F.col(text).rlike(NUMBER), F.col(text).try_cast("double"))
    days = F.floor(nanos / F.lit(float(NANOS_PER_DAY))).try_cast("int")
    return F.when(F.col(text).rlike(r"^\d{4}-\d{2}-\d{2}$"), F.col(text).try_cast("date")).otherwise(
        F.date_add(F.lit(dt.date(1970, 1, 1)), days))


def load_payment_dates(spark: SparkSession, path: str, set_aside: str) -> DataFrame:
    """Read a headed CSV extract of ``loan_id`` and ``first_payment_date`` into typed rows.

    An empty date is null. Rows whose date has no known notation are written
    to ``set_aside`` as they came and left out.
    """
    raw = spark.read.schema("loan_id string, first_payment_date string").option("header", True).csv(path)
    parsed = raw.withColumn("_date", parse_date("first_payment_date"))
    unknown = F.col("first_payment_date").isNotNull() & F.col("_date").isNull()
    parsed.where(unknown).drop("_date").write.mode("errorifexists").parquet(set_aside)
    return parsed.where(~unknown).select("loan_id", F.col("_date").alias("first_payment_date"))
