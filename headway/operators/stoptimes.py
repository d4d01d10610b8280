"""Planned stop times, and where a vehicle's reports fall among them.

A timetable clock counts seconds from twelve hours before local noon of the service day.
It passes 24:00:00 for trips after midnight, and it never jumps, also on days when
local clocks do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions import timekeys
from headway.operators.feeds import FeedError

COLUMNS = ["trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence"]
_CSV = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def _fields(line: Column, n: int) -> Column:
    """The text fields of a CSV record as a struct f0, f1 and so on."""
    return F.from_csv(line, ", ".join(f"f{i} string" for i in range(n)), _CSV)


def clock_seconds(text: Column) -> Column:
    """Seconds of H:MM:SS or HH:MM:SS, whose hours may pass 23; NULL for any other text."""
    part = lambda i: F.split_part(text, F.lit(":"), F.lit(i)).cast("int")
    return F.when(text.rlike(r"^[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\z"), part(1) * 3600 + part(2) * 60 + part(3))


def header_of(lines: DataFrame, snapshot_date: dt.date) -> tuple[int, list[str]]:
    """Line number and column names of one snapshot's header; fails unless all required columns are there."""
    first = lines.where(F.col("ingestion_date") == F.lit(snapshot_date)).agg(F.min(F.struct("line_no", "line")).alias("h")).first()["h"]
    if first is None:
        raise FeedError(f"snapshot {snapshot_date}: stop times are missing")
    text = first["line"].removeprefix("﻿")
    row = lines.sparkSession.range(1).select(_fields(F.lit(text), text.count(",") + 1).alias("h")).first()["h"]
    names = [name for name in row if name is not None]
    absent = [c for c in COLUMNS if c not in names]
    if absent:
        raise FeedError(f"snapshot {snapshot_date}: stop times lack {', '.join(absent)}")
    return first["line_no"], list(row)


def stop_times(lines: DataFrame, snapshot_date: dt.date) -> DataFrame:
    """Planned arrivals and departures of one snapshot from its landed lines, each of them a record.

    Only the header passes through the driver.  Every line is parsed by itself, so one file
    is read by as many tasks as it has splits.
    """
    header_no, names = header_of(lines, snapshot_date)
    rows = lines.where((F.col("ingestion_date") == F.lit(snapshot_date)) & (F.col("line_no") != header_no))
    rows = rows.select("ingestion_date", _fields(F.col("line"), len(names)).alias("r"))
    field = {name: F.nullif(F.col(f"r.f{names.index(name)}"), F.lit("")) for name in COLUMNS}
    return rows.select(
        field["trip_id"].alias("trip_id"),
        field["stop_id"].alias("stop_id"),
        F.when(field["stop_sequence"].rlike(r"^[0-9]+\z"), field["stop_sequence"].try_cast("int")).alias("stop_sequence"),
        clock_seconds(field["arrival_time"]).alias("arrival_seconds"),
        clock_seconds(field["departure_time"]).alias("departure_seconds"),
        "ingestion_date",
    )


def planned_trips(times: DataFrame) -> DataFrame:
    """Each trip's first departure and last arrival on the timetable clock, and its distinct calls.

    ``calls`` holds (departure, stop_sequence, stop_id) of every stop with a departure.  Trips that lack
    either time are left out.  A trip has as many calls as it has stops, however often lines repeat.
    """
    call = F.when(F.col("departure_seconds").isNotNull(), F.struct("departure_seconds", "stop_sequence", "stop_id"))
    trips = times.where("trip_id is not null").groupBy("trip_id").agg(
        F.min("departure_seconds").alias("start_seconds"), F.max("arrival_seconds").alias("end_seconds"), F.collect_set(call).alias("calls")
    )
    return trips.where("start_seconds is not null and end_seconds is not null")


def clock_start(service_day: Column, tz: str) -> Column:
    """Epoch seconds at which the timetable clock of a service day stands at zero."""
    noon = F.timestamp_seconds(F.unix_date(service_day).cast("long") * 86400 + 43200)
    return F.unix_seconds(F.to_utc_timestamp(noon, tz)) - 43200


def _nearest_day(timestamp: Column, start_seconds: Column, tz: str) -> Column:
    """The service day on which a trip's start lies nearest to a moment, the earlier on a tie, and its clock's start.

    Clocks start about a day apart, so only the day on which one started last
    before the moment, and its neighbours, can be nearest.
    """
    around = timekeys.local_date(F.timestamp_seconds(timestamp - start_seconds), tz)
    days = F.array(*[F.date_add(around, k) for k in (-1, 0, 1)])
    clocks = F.transform(days, lambda d: F.struct(clock_start(d, tz).alias("clock"), d.alias("day")))
    off = F.transform(clocks, lambda c: F.struct(F.abs(c["clock"] + start_seconds - timestamp).alias("off"), c["day"].alias("day"), c["clock"].alias("clock")))
    return F.array_min(off)


def observed_trips(raw: DataFrame, trips: DataFrame, tz: str) -> DataFrame:
    """Lake rows of planned trips with their service day and the start of its timetable clock."""
    seen = raw.where(F.col("timestamp").between(timekeys.EPOCH_MIN, timekeys.EPOCH_MAX)).select("trip_id", "route_id", "timestamp", "delay_seconds")
    rows = seen.join(trips, "trip_id")
    # A generator holds the day, so that later expressions do not work it out again for every call.
    rows = rows.select("*", F.inline(F.array(_nearest_day(F.col("timestamp"), F.col("start_seconds"), tz))))
    return rows.withColumnRenamed("day", "service_day").drop("off")


def delay_measures() -> list[Column]:
    """Observations, mean delay, and the share with a severe delay."""
    severe = F.when(F.col("delay_seconds") > 300, 1.0).otherwise(0.0)
    return [F.count(F.lit(1)).alias("observations"), F.avg("delay_seconds").alias("avg_delay_seconds"), F.avg(severe).alias("pct_severe_delay")]


def delay_per_trip(raw: DataFrame, trips: DataFrame, tz: str) -> DataFrame:
    """Delay of each planned trip on each service day on which it was seen."""
    plan = ["start_seconds", "end_seconds"]
    rows = observed_trips(raw, trips.select("trip_id", *plan), tz)
    days = rows.groupBy("trip_id", "service_day", "clock", *plan).agg(*delay_measures(), F.max("delay_seconds").alias("max_delay_seconds"))
    moment = lambda c: F.timestamp_seconds(F.col("clock") + F.col(c))
    return days.select(
        "trip_id", "service_day", moment("start_seconds").alias("planned_start"), moment("end_seconds").alias("planned_end"),
        "observations", "avg_delay_seconds", "max_delay_seconds", "pct_severe_delay",
    )


def delay_by_stop(raw: DataFrame, trips: DataFrame, tz: str) -> DataFrame:
    """Delay by route and by the stop that a vehicle should last have left.

    A report's place in the timetable is its time less its delay.  Its stop is looked up among its own
    trip's calls, which travel with the trip as one value, so no report is ever multiplied.
    """
    rows = observed_trips(raw.where("delay_seconds is not null"), trips.select("trip_id", "start_seconds", "calls"), tz)
    place = F.col("timestamp") - F.col("delay_seconds") - F.col("clock")
    # The greatest call also settles ties: by stop_sequence, then by stop_id, null least.
    last = F.array_max(F.filter("calls", lambda c: c["departure_seconds"] <= place))
    rows = rows.select("route_id", "delay_seconds", last.alias("call")).where("call is not null")
    return rows.groupBy("route_id", F.col("call.stop_id").alias("stop_id")).agg(*delay_measures())
