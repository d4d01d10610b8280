"""Delay facts: building them from telemetry and repairing re-appended copies."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions import delays, timekeys
from headway.operators.common import repeat_rows
from headway.schemas import FACT_COLUMNS, OBSERVATION_COLUMNS


def run_start() -> datetime:
    """Start time of a batch run, stamped on every row the run appends.

    Time-zone aware, so Spark reads the same instant whatever the driver's
    local zone.
    """
    return datetime.now(timezone.utc)


def facts_from_observations(obs: DataFrame, tz: str = "UTC",
                            now: datetime | Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One fact per observation row (decoded payload plus ``event_time``).

    service_date and service_hour are the date and hour of event_time in
    ``tz``; delay_status and is_delayed follow the fact rule; ingestion_ts is
    ``now`` on every row, and the columns ``keep`` follow unchanged.  The plan
    is a single projection: no shuffle.
    """
    if now is None:
        now = run_start()
    stamp = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
    return obs.select(
        "vehicle_id",
        "route_id",
        "event_time",
        timekeys.local_date("event_time", tz).alias("service_date"),
        timekeys.local_hour("event_time", tz).alias("service_hour"),
        "delay_seconds",
        delays.fact_delay_status("delay_seconds").alias("delay_status"),
        delays.is_delayed("delay_seconds").alias("is_delayed"),
        "speed_kmh",
        "occupancy",
        stamp.alias("ingestion_ts"),
        *keep,
    )


def restamp_local_time(facts: DataFrame, tz: str) -> DataFrame:
    """Facts with service_date and service_hour re-derived in ``tz``."""
    return facts.select(
        *[
            timekeys.local_date("event_time", tz).alias(c) if c == "service_date"
            else timekeys.local_hour("event_time", tz).alias(c) if c == "service_hour"
            else F.col(c)
            for c in FACT_COLUMNS
        ]
    )


def first_appends(facts: DataFrame) -> DataFrame:
    """Each observation's earliest append: observation columns, ingestion_ts, copies.

    Facts are counted per (observation, ingestion_ts) and the earliest run is
    picked per observation.  Both steps are hash aggregations with map-side
    partial aggregation, so an observation repeated by many runs never lands
    whole in one task.  ``copies`` is the number of wholly equal rows that the
    earliest run wrote (separate receipts of one payload).
    """
    counted = facts.groupBy(*OBSERVATION_COLUMNS, "ingestion_ts").agg(F.count(F.lit(1)).alias("_n"))
    earliest = counted.groupBy(*OBSERVATION_COLUMNS).agg(
        F.min_by(F.struct("ingestion_ts", "_n"), "ingestion_ts").alias("_first")
    )
    return earliest.select(
        *OBSERVATION_COLUMNS,
        F.col("_first.ingestion_ts").alias("ingestion_ts"),
        F.col("_first._n").alias("copies"),
    )


def dedupe_reappends(facts: DataFrame) -> DataFrame:
    """Fact rows of each observation's earliest append only, all columns unchanged."""
    return repeat_rows(first_appends(facts), "copies").select(*FACT_COLUMNS)


def append_audit(facts: DataFrame) -> DataFrame:
    """One row per append run (distinct ingestion_ts) with what it wrote.

    rows: rows of the run; reappended: rows equal in every other column to a
    row of an earlier run; null_dates: rows with NULL service_date; and the
    least and greatest service_date it touched.

    Facts are counted per (observation, run) with a map-side partial
    aggregation, then each observation's first run is found with a window
    over its runs (one row per run that wrote it, so the number of append
    runs bounds it), and the counts are summed per run.  One scan, no join.
    """
    counted = facts.groupBy(*OBSERVATION_COLUMNS, "ingestion_ts").agg(F.count(F.lit(1)).alias("_n"))
    runs_of_observation = Window.partitionBy(*OBSERVATION_COLUMNS)
    flagged = counted.withColumn(
        "_repeat", F.col("ingestion_ts") > F.min("ingestion_ts").over(runs_of_observation)
    )
    return flagged.groupBy("ingestion_ts").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.sum(F.when(F.col("_repeat"), F.col("_n")).otherwise(0)).cast("long").alias("reappended"),
        F.sum(F.when(F.col("service_date").isNull(), F.col("_n")).otherwise(0)).cast("long").alias("null_dates"),
        F.min("service_date").alias("min_service_date"),
        F.max("service_date").alias("max_service_date"),
    )
