"""Alerts for loan files that make no progress, raised from the stream of their milestones.

A loan's milestones form stretches: sessions that end when no milestone follows
within the limit. The stream closes a stretch as its time passes, so an alert
needs no further event of the loan. Open stretches live in the query's
checkpoint: after a stop, each is written once. A loan's first stretch tells
whether it got stuck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import params as P
from loanlens.functions.exprs import ts_lit
from loanlens.plans.time_studies import MILESTONES
from loanlens.streaming.tapes import run_to_end

EPOCH = "1970-01-01 00:00:00"
DAY_MICROS = 86_400_000_000
EVENT_SCHEMA = "loan_id string, place int, at long, closes boolean"
STRETCH_SCHEMA = "loan_id string, begun timestamp, place int, waiting_since long, alert_at long, closed boolean"


def milestone_events(loans: DataFrame, until: str = P.CUTOFF, after: str | None = None) -> DataFrame:
    """Milestones dated up to ``until`` (and later than ``after``) as events, with one that tells the time reached.

    ``at`` counts microseconds since 1970. ``closes`` marks events behind which
    nothing is awaited: funding, and a fallout's last milestone.
    """
    reached = F.filter(F.array(*[F.struct(F.lit(i).alias("place"), F.col(name).alias("time")) for i, name in enumerate(MILESTONES)]),
                       lambda one: one["time"] <= ts_lit(until))
    last = F.array_max(F.transform(F.col("_reached"), lambda one: one["time"]))
    micros = F.timestamp_diff("MICROSECOND", ts_lit(EPOCH), F.col("time"))
    closes = (F.col("place") == MILESTONES.index("funded_date")) | ((F.col("status") == P.FALLOUT) & (F.col("time") == F.col("_last")))
    events = loans.select("loan_id", "status", reached.alias("_reached")).select("loan_id", "status", last.alias("_last"), F.inline("_reached"))
    if after:
        events = events.where(F.col("time") > ts_lit(after))
    clock = loans.sparkSession.range(1).select(F.lit("").alias("loan_id"), F.lit(None).cast("int").alias("place"), F.timestamp_diff(
        "MICROSECOND", ts_lit(EPOCH), ts_lit(until)).alias("at"), F.lit(True).alias("closes"))
    return events.select("loan_id", "place", micros.alias("at"), closes.alias("closes")).unionByName(clock)


def stream_stuck_files(spark: SparkSession, source: str, store: str, limit_days: float = 21) -> None:
    """Read all new milestone events from ``source`` and append each stretch that has ended to the store, once.

    Files of events must arrive in order of time.
    """
    limit = round(limit_days * DAY_MICROS)
    events = spark.readStream.schema(EVENT_SCHEMA).parquet(source).withColumn("time", F.timestamp_micros(F.col("at") * 2)).withWatermark(
        "time", "0 seconds").repartition("loan_id")
    # A wait of just the limit does not end a stretch, a microsecond more does. Spark joins events whose distance
    # equals the gap, so the stream's time runs at double speed and the gap lies between these two waits.
    stretches = events.groupBy("loan_id", F.session_window("time", f"{2 * limit + 1} microseconds").alias("stretch")).agg(
        F.max(F.struct("at", "place")).alias("last"), F.max("closes").alias("closed"))
    run_to_end(stretches.select("loan_id", F.col("stretch.start").alias("begun"), "last.place", F.col("last.at").alias("waiting_since"),
                                (F.col("last.at") + limit).alias("alert_at"), "closed"),
               f"{store}/stretches", f"{store}/_checkpoints/stretches")


def stuck_file_alerts(spark: SparkSession, store: str) -> DataFrame:
    """The alerts raised so far: loans whose first stretch ended while a milestone was awaited."""
    names = F.array(*[F.lit(name) for name in MILESTONES])
    time = lambda name: F.timestamp_add("MICROSECOND", F.col(name), ts_lit(EPOCH)).alias(name)
    first = F.min_by(F.struct("place", "waiting_since", "alert_at", "closed"), "begun")
    return (spark.read.schema(STRETCH_SCHEMA).parquet(f"{store}/stretches").where("loan_id <> ''")  # without the clock's own events
            .groupBy("loan_id").agg(first.alias("first")).select("loan_id", "first.*").where("not closed")
            .select("loan_id", F.get(names, F.col("place")).alias("last_milestone"), time("waiting_since"), time("alert_at")))
