"""Jobs over timetable feeds: curation, validation, comparison and schedules.

Snapshot parameters default to the most recent landed snapshot that holds
the member a job needs; comparisons default to the two most recent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.archives import unpack_archives
from headway.operators import feeds
from headway.operators.telemetry import observations
from headway.functions import delays, timekeys
from headway.sinks.parquet import overwrite_partitioned, overwrite_snapshot, stored
from headway.sources.tables import feed_archives, landed_feed_files, telemetry_records


def _snapshot(landed: DataFrame, file_name: str, snapshot_date) -> dt.date:
    if snapshot_date is not None:
        return dt.date.fromisoformat(str(snapshot_date))
    latest = feeds.latest_snapshot(landed, file_name)
    if latest is None:
        raise feeds.FeedError(f"no landed snapshot holds {file_name}")
    return latest


def _curated(spark, root, file_name, snapshot_date, typed, strict=True) -> DataFrame:
    landed = landed_feed_files(spark, root)
    day = _snapshot(landed, file_name, snapshot_date)
    if strict:
        feeds.check_snapshot(landed, day, (file_name,))
    return feeds.curate(landed, file_name, day, typed=typed)


def _replaced(spark, root, file_name, snapshot_date, path) -> DataFrame:
    table = _curated(spark, root, file_name, snapshot_date, typed=False)
    return stored(table, lambda df, to: write_feed_table(df, file_name, to), path, file_name.removesuffix(".txt"))


def curate_routes(spark: SparkSession, root: str, snapshot_date=None, path: str | None = None) -> DataFrame:
    """Routes of one landed snapshot, columns chosen by name, values kept as text; replaces the table at ``path``."""
    return _replaced(spark, root, "routes.txt", snapshot_date, path)


def curate_stops(spark: SparkSession, root: str, snapshot_date=None, path: str | None = None) -> DataFrame:
    """Stops of one landed snapshot, columns chosen by name, values kept as text; replaces the table at ``path``."""
    return _replaced(spark, root, "stops.txt", snapshot_date, path)


def curate_trips(spark: SparkSession, root: str, snapshot_date=None, path: str | None = None) -> DataFrame:
    """Trips of one landed snapshot, columns chosen by name, values kept as text; replaces the table at ``path``."""
    return _replaced(spark, root, "trips.txt", snapshot_date, path)


def curate_calendar(spark: SparkSession, root: str, snapshot_date=None, path: str | None = None) -> DataFrame:
    """Calendar of one snapshot: weekday flags as text, validity dates parsed from yyyyMMdd; replaces the table at ``path``."""
    return _replaced(spark, root, "calendar.txt", snapshot_date, path)


def curate_routes_typed(spark: SparkSession, root: str, snapshot_date=None) -> DataFrame:
    """Routes of one snapshot with route_type as an int (NULL unless integer text)."""
    return _curated(spark, root, "routes.txt", snapshot_date, typed=True)


def curate_stops_typed(spark: SparkSession, root: str, snapshot_date=None) -> DataFrame:
    """Stops of one snapshot with coordinates as doubles (NULL unless decimal text)."""
    return _curated(spark, root, "stops.txt", snapshot_date, typed=True)


def curate_trips_typed(spark: SparkSession, root: str, snapshot_date=None) -> DataFrame:
    """Trips of one snapshot with direction_id as an int (NULL unless integer text)."""
    return _curated(spark, root, "trips.txt", snapshot_date, typed=True)


def curate_calendar_typed(spark: SparkSession, root: str, snapshot_date=None) -> DataFrame:
    """Calendar of one snapshot with weekday flags as booleans ('1' true, '0' false)."""
    return _curated(spark, root, "calendar.txt", snapshot_date, typed=True)


def curate_calendar_history(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Calendar rows of every landed snapshot, each written under its own ingestion_date at ``path``."""
    landed = landed_feed_files(spark, root)
    return stored(feeds.curate(landed, "calendar.txt", None), write_calendar_history, path, "calendar")


def write_calendar_history(calendar: DataFrame, path: str) -> None:
    """Store calendars by ingestion_date, replacing only the snapshots written."""
    overwrite_partitioned(calendar, path, ["ingestion_date"], dynamic=True)


def write_feed_table(table: DataFrame, file_name: str, path: str) -> None:
    """Replace one curated table: the calendar partitioned by ingestion_date, the others whole."""
    if file_name == "calendar.txt":
        overwrite_partitioned(table, path, ["ingestion_date"])
    else:
        overwrite_snapshot(table, path)


def parse_feed_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every landed calendar record's validity dates as text and as parsed dates."""
    return feeds.parse_dates(landed_feed_files(spark, root))


def feed_snapshot_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per landed date and wanted member: presence, missing columns, records, bad dates, readiness."""
    return feeds.validate_snapshots(landed_feed_files(spark, root))


def _two_snapshots(landed: DataFrame, file_name: str, old_date, new_date) -> tuple:
    new = _snapshot(landed, file_name, new_date)
    if old_date is None:
        old_date = feeds.previous_snapshot(landed, new, file_name)
        if old_date is None:
            raise feeds.FeedError(f"no snapshot of {file_name} before {new}")
    return dt.date.fromisoformat(str(old_date)), new


def feed_snapshot_diff(spark: SparkSession, root: str, old_date=None, new_date=None) -> DataFrame:
    """Routes added, withdrawn and changed between two snapshots."""
    landed = landed_feed_files(spark, root)
    old, new = _two_snapshots(landed, "routes.txt", old_date, new_date)
    return feeds.routes_diff(landed, old, new)


def stop_snapshot_diff(spark: SparkSession, root: str, old_date=None, new_date=None) -> DataFrame:
    """Stops added, removed, renamed or moved between two snapshots."""
    landed = landed_feed_files(spark, root)
    old, new = _two_snapshots(landed, "stops.txt", old_date, new_date)
    return feeds.stops_diff(landed, old, new)


def active_services_on_date(spark: SparkSession, root: str, snapshot_date=None,
                            service_day=None) -> DataFrame:
    """Services that run on ``service_day`` (default: the snapshot date) by one calendar."""
    landed = landed_feed_files(spark, root)
    day = _snapshot(landed, "calendar.txt", snapshot_date)
    return feeds.active_services(landed, day, service_day or day)


def trips_per_route(spark: SparkSession, root: str, snapshot_date=None) -> DataFrame:
    """Trips and distinct services per route and direction of one snapshot, with route names."""
    landed = landed_feed_files(spark, root)
    return feeds.trips_per_route(landed, _snapshot(landed, "trips.txt", snapshot_date))


def _day_range(snapshot: dt.date, from_day, to_day) -> tuple[dt.date, dt.date]:
    start = dt.date.fromisoformat(str(from_day)) if from_day else snapshot
    end = dt.date.fromisoformat(str(to_day)) if to_day else start + dt.timedelta(days=6)
    return start, end


def scheduled_trips_per_route_day(spark: SparkSession, root: str, snapshot_date=None,
                                  from_day=None, to_day=None) -> DataFrame:
    """Trips scheduled per route and day of a date range (default: a week from the snapshot)."""
    landed = landed_feed_files(spark, root)
    day = _snapshot(landed, "trips.txt", snapshot_date)
    start, end = _day_range(day, from_day, to_day)
    return feeds.scheduled_trips_per_route_day(landed, day, start, end)


def silent_scheduled_routes(spark: SparkSession, root: str, snapshot_date=None,
                            from_day=None, to_day=None) -> DataFrame:
    """Scheduled route-days without any telemetry record of that route on that UTC date.

    Telemetry is first reduced to its distinct (route_id, date) pairs by an
    aggregation, so the anti-join compares two small tables.
    """
    landed = landed_feed_files(spark, root)
    day = _snapshot(landed, "trips.txt", snapshot_date)
    start, end = _day_range(day, from_day, to_day)
    scheduled = feeds.scheduled_trips_per_route_day(landed, day, start, end).where(
        F.col("route_id").isNotNull()
    )
    heard = (
        observations(telemetry_records(spark, root), keep=[])
        .select("route_id", timekeys.local_date("event_time").alias("service_day"))
        .where(F.col("route_id").isNotNull() & F.col("service_day").between(F.lit(start), F.lit(end)))
        .distinct()
    )
    return scheduled.join(heard, ["route_id", "service_day"], "left_anti").select(
        "route_id", "service_day", "scheduled_trips"
    )


def telemetry_unknown_routes(spark: SparkSession, root: str) -> DataFrame:
    """Telemetry route ids that no landed routes file knows, with their volume.

    Telemetry is aggregated per route id first (map-side partial
    aggregation), then anti-joined with the distinct known ids.
    """
    landed = landed_feed_files(spark, root)
    known = feeds.member_rows(landed, "routes.txt", None, ["route_id"]).select("route_id").distinct()
    per_route = (
        observations(telemetry_records(spark, root), keep=[])
        .where(F.col("route_id").isNotNull())
        .groupBy("route_id")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.count_distinct("vehicle_id").alias("vehicles"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )
    return per_route.join(known, "route_id", "left_anti")


def telemetry_position_outliers(spark: SparkSession, root: str, snapshot_date=None,
                                margin_degrees: float = 0.05) -> DataFrame:
    """Telemetry positions outside the stops' bounding box widened by ``margin_degrees``.

    The box is one aggregate row of the stops (four numbers), computed first
    and applied as literal bounds, so the telemetry scan is a plain filter.
    """
    landed = landed_feed_files(spark, root)
    day = _snapshot(landed, "stops.txt", snapshot_date)
    stops = feeds.curate(landed, "stops.txt", day, typed=True)
    lat_lo, lat_hi, lon_lo, lon_hi = stops.agg(
        F.min("stop_lat") - margin_degrees,
        F.max("stop_lat") + margin_degrees,
        F.min("stop_lon") - margin_degrees,
        F.max("stop_lon") + margin_degrees,
    ).first()
    obs = observations(telemetry_records(spark, root), keep=["partition", "offset"])
    inside = F.col("lat").between(lat_lo, lat_hi) & F.col("lon").between(lon_lo, lon_hi)
    return obs.where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.coalesce(inside, F.lit(False))
    ).select("partition", "offset", "vehicle_id", "route_id", "lat", "lon")


def delay_per_trip(spark: SparkSession, root: str, snapshot_date=None) -> DataFrame:
    """Delay seen by each scheduled trip: its route's facts on the days its service runs.

    Facts carry no trip id, so a fact can be tied to a trip only through its
    route and day (``delay_per_trip_from_stop_times`` uses the raw lake's trip ids): a trip's figures pool the
    facts of its route on every service date on which the trip's service
    runs (per the snapshot's calendar).  Weekday and weekend trips of a route
    therefore differ, while trips sharing route and service share figures.
    Facts are first reduced to one row per route and date, and trips to
    distinct (route, service) pairs, so every join works on small tables, and
    only days with facts are held against the calendar.
    """
    from headway.sources.tables import delay_facts

    landed = landed_feed_files(spark, root)
    day = _snapshot(landed, "trips.txt", snapshot_date)
    facts = delay_facts(spark, root).where(
        F.col("route_id").isNotNull() & F.col("service_date").isNotNull()
    )
    route_days = facts.groupBy("route_id", "service_date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("delay_seconds").alias("_delay_sum"),
        F.count("delay_seconds").alias("_delay_n"),
        F.sum(delays.on_time_flag("delay_seconds")).alias("_on_time"),
        F.sum(delays.severe_flag("delay_seconds")).alias("_severe"),
    )
    trips = feeds.curate(landed, "trips.txt", day)
    pairs = trips.select("route_id", "service_id").where(F.col("route_id").isNotNull()).distinct()
    running = feeds.running_on(pairs.join(route_days, "route_id"), "service_date", landed, day)
    per_pair = (
        running.groupBy("route_id", "service_id")
        .agg(
            F.count(F.lit(1)).alias("days_observed"),
            F.sum("_n").alias("observations"),
            (F.sum("_delay_sum") / F.sum("_delay_n")).alias("avg_delay_seconds"),
            (F.sum("_on_time") / F.sum("_n")).alias("pct_on_time"),
            (F.sum("_severe") / F.sum("_n")).alias("pct_severe_delay"),
        )
    )
    return trips.join(per_pair, ["route_id", "service_id"], "left").select(
        "trip_id",
        "route_id",
        "service_id",
        "direction_id",
        F.coalesce("days_observed", F.lit(0)).cast("long").alias("days_observed"),
        F.coalesce("observations", F.lit(0)).cast("long").alias("observations"),
        "avg_delay_seconds",
        "pct_on_time",
        "pct_severe_delay",
    )


def snapshot_of_path(path: str = "path") -> F.Column:
    """The snapshot date named by the yyyy-MM-dd folder of an archive path."""
    return F.try_to_date(F.regexp_extract(path, r"(?:^|/)(\d{4}-\d{2}-\d{2})/[^/]*$", 1), "yyyy-MM-dd")


def unpack_feed_archives(spark: SparkSession, root: str) -> DataFrame:
    """Wanted members of every delivered archive with their text; unreadable archives kept visible."""
    archives = feed_archives(spark, root)
    members = unpack_archives(archives)
    return members.select("path", snapshot_of_path().alias("snapshot_date"), "file_name", "bytes", "content")
