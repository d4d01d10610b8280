"""Jobs that hold the stored telemetry against the timetable, trip by trip."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import feeds, stoptimes
from headway.session import fresh_dir
from headway.sinks.parquet import overwrite_snapshot
from headway.sources.tables import landed_feed_files, landed_stop_times, raw_lake

TIMEZONE = "Europe/Berlin"


def _stop_times(spark: SparkSession, root: str, snapshot_date) -> DataFrame:
    lines = landed_stop_times(spark, root)
    day = snapshot_date or lines.agg(F.max("ingestion_date")).first()[0]
    if day is None:
        raise feeds.FeedError("no stop times have landed")
    return stoptimes.stop_times(lines, dt.date.fromisoformat(str(day)))


def curate_stop_times(spark: SparkSession, root: str, snapshot_date=None, path: str | None = None) -> DataFrame:
    """Stop times of one landed snapshot (default: the latest), written over the table at ``path`` and read back.

    A snapshot without a required column fails before anything is written.
    """
    path = path or f"{fresh_dir(spark, 'stop-times')}/stop_times"
    times = _stop_times(spark, root, snapshot_date)
    overwrite_snapshot(times, path)
    return spark.read.schema(times.schema).parquet(path)


def delay_per_trip_from_stop_times(spark: SparkSession, root: str, snapshot_date=None, tz: str = TIMEZONE) -> DataFrame:
    """Delay of each scheduled trip on each day it was seen."""
    return stoptimes.delay_per_trip(raw_lake(spark, root), stoptimes.planned_trips(_stop_times(spark, root, snapshot_date)), tz)


def delay_by_stop(spark: SparkSession, root: str, snapshot_date=None, tz: str = TIMEZONE) -> DataFrame:
    """Mean delay at each stop of a route, to show where along the way vehicles lose time."""
    return stoptimes.delay_by_stop(raw_lake(spark, root), stoptimes.planned_trips(_stop_times(spark, root, snapshot_date)), tz)


def service_delivered_per_route_day(spark: SparkSession, root: str, snapshot_date=None, from_day=None, to_day=None,
                                    tz: str = TIMEZONE) -> DataFrame:
    """Share of each route's scheduled trips that were seen running each day.

    Uses the latest snapshot that holds trips, and by default the two weeks from the Monday after it.
    """
    landed = landed_feed_files(spark, root)
    day = dt.date.fromisoformat(str(snapshot_date or feeds.latest_snapshot(landed, "trips.txt")))
    first = dt.date.fromisoformat(str(from_day or day + dt.timedelta(days=7 - day.weekday())))
    last = dt.date.fromisoformat(str(to_day or first + dt.timedelta(days=13)))
    timed = stoptimes.planned_trips(_stop_times(spark, root, day))
    planned = feeds.curate(landed, "trips.txt", day).join(timed.select("trip_id"), "trip_id", "left_semi")
    running = planned.join(feeds.service_days(landed, day, first, last), "service_id").select("route_id", "trip_id", "service_day").distinct()
    seen = stoptimes.delay_per_trip(raw_lake(spark, root), timed, tz).select("trip_id", "service_day", F.lit(1).alias("seen"))
    rows = running.join(seen, ["trip_id", "service_day"], "left").groupBy("route_id", "service_day")
    counts = rows.agg(F.count(F.lit(1)).alias("scheduled_trips"), F.count("seen").alias("seen_trips"))
    return counts.withColumn("seen_share", F.col("seen_trips") / F.col("scheduled_trips"))
