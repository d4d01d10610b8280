"""Fleet and incident views built on telemetry observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions import timekeys
from headway.operators.telemetry import observations


def vehicle_reporting_gaps(records: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Silences longer than ``gap_minutes`` between a vehicle's reports within one UTC day.

    A vehicle's points are its distinct event times; a gap runs from one
    point to the next on the same service day.  The window is partitioned by
    vehicle and day, which holds at most 86,400 points (event times are whole
    seconds).  route_id is the least route reported at the point before the gap.
    """
    obs = observations(records, keep=[]).where(
        F.col("vehicle_id").isNotNull() & F.col("event_time").isNotNull()
    )
    # Repeated records collapse in the map-side partial aggregation before
    # the shuffle; the day windows then see distinct points only.
    points = (
        obs.select("vehicle_id", "event_time", "route_id",
                   timekeys.local_date("event_time").alias("service_date"))
        .groupBy("vehicle_id", "service_date", "event_time")
        .agg(F.min("route_id").alias("route_id"))
    )
    day = Window.partitionBy("vehicle_id", "service_date").orderBy("event_time")
    nxt = F.lead(F.struct("event_time")).over(day)
    gaps = points.select(
        "vehicle_id",
        "service_date",
        "route_id",
        F.col("event_time").alias("gap_start"),
        nxt["event_time"].alias("gap_end"),
    ).withColumn("gap_seconds", F.unix_seconds("gap_end") - F.unix_seconds("gap_start"))
    return gaps.where(F.col("gap_seconds") > gap_minutes * 60).select(
        "vehicle_id", "service_date", "route_id", "gap_start", "gap_end", "gap_seconds"
    )


def disruption_incidents(windows: DataFrame) -> DataFrame:
    """Back-to-back alert windows of a route merged into incidents.

    ``windows`` are disruption alerts (route_id, window_start, window_end,
    observations, severe, severe_share).  An incident is a run of a route's
    alert windows where each starts where the previous one ended.  Alerts are
    sparse (a route has at most 96 windows a day), so a window over a route's
    alerts stays small.
    """
    by_route = Window.partitionBy("route_id").orderBy("window_start")
    starts = F.coalesce(F.lag("window_end").over(by_route) != F.col("window_start"), F.lit(True))
    numbered = windows.withColumn("_new", starts.cast("int")).withColumn(
        "_incident", F.sum("_new").over(by_route.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("route_id", "_incident").agg(
        F.min("window_start").alias("started"),
        F.max("window_end").alias("ended"),
        F.count(F.lit(1)).alias("windows"),
        F.sum("observations").alias("observations"),
        F.sum("severe").alias("severe"),
        F.max("severe_share").alias("peak_severe_share"),
    ).select("route_id", "started", "ended", "windows", "observations", "severe", "peak_severe_share")
