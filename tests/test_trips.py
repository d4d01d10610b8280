"""Trips against their timetable, compared with plain Python over the stored tables and small made-up ones."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from headway.operators import feeds, stoptimes
from headway.plans import trips
from headway.sources.feeds import read_landed_lines

BERLIN = ZoneInfo("Europe/Berlin")
UTC = dt.timezone.utc
LINES = "ingestion_date date, line_no long, line string"
RAW = "trip_id string, route_id string, timestamp long, delay_seconds int"
DAY = dt.date(2024, 3, 11)


def seconds(text):
    found = re.fullmatch(r"(\d\d?):([0-5]\d):([0-5]\d)", text or "", re.ASCII)
    return found and int(found[1]) * 3600 + int(found[2]) * 60 + int(found[3])


def plain_stop_times(lines):
    """(trip_id, stop_id, stop_sequence, arrival, departure) of one snapshot's lines in order."""
    header, *records = csv.reader([lines[0].removeprefix("﻿"), *lines[1:]])
    for record in records:
        row = {name: value or None for name, value in zip(header, record)}
        number = row.get("stop_sequence")
        number = int(number) if number and re.fullmatch("[0-9]+", number) and int(number) < 2**31 else None
        yield row.get("trip_id"), row.get("stop_id"), number, seconds(row.get("arrival_time")), seconds(row.get("departure_time"))


def clock(day):
    noon = dt.datetime.combine(day, dt.time(12), BERLIN)
    return int(noon.timestamp()) - 43200


def placed(raw, times):
    """Each observation of a planned trip with its service day, by trying many days."""
    calls = defaultdict(set)
    arrivals = defaultdict(list)
    for trip, stop, number, arrival, departure in times:
        if trip is not None and departure is not None:
            calls[trip].add((departure, -1 if number is None else number, stop or ""))
        if trip is not None and arrival is not None:
            arrivals[trip].append(arrival)
    for trip, route, timestamp, delay in raw:
        if calls.get(trip) and arrivals.get(trip) and timestamp is not None and -62135596800 <= timestamp <= 253402300799:
            start = min(calls[trip])[0]
            middle = dt.datetime.fromtimestamp(timestamp, UTC).date()
            day = min((middle + dt.timedelta(days=k) for k in range(-4, 4)), key=lambda d: (abs(clock(d) + start - timestamp), d))
            yield trip, route, timestamp, delay, day, start, max(arrivals[trip]), calls[trip]


def plain_trips(rows):
    out = defaultdict(list)
    for trip, _, _, delay, day, start, end, _ in rows:
        out[trip, day, clock(day) + start, clock(day) + end].append(delay)
    return {key: measures(delays) for key, delays in out.items()}


def plain_stops(rows):
    out = defaultdict(list)
    for _, route, timestamp, delay, day, _, _, calls in rows:
        if delay is not None:
            passed = [c for c in calls if c[0] <= timestamp - delay - clock(day)]
            if passed:
                out[route, max(passed)[2] or None].append(delay)
    return {key: measures(delays)[:3] for key, delays in out.items()}


def measures(delays):
    known = [d for d in delays if d is not None]
    severe = sum(d > 300 for d in known) / len(delays)
    return len(delays), round(sum(known) / len(known), 6) if known else None, round(severe, 9), max(known, default=None)


def found_trips(df):
    epoch = lambda c: F.unix_seconds(c).alias(c)
    rows = df.select("trip_id", "service_day", epoch("planned_start"), epoch("planned_end"), "observations", "avg_delay_seconds", "pct_severe_delay", "max_delay_seconds")
    return {tuple(r[:4]): (r[4], r[5] if r[5] is None else round(r[5], 6), round(r[6], 9), r[7]) for r in rows.collect()}


def found_stops(df):
    return {(r.route_id, r.stop_id): (r.observations, round(r.avg_delay_seconds, 6), round(r.pct_severe_delay, 9)) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_tables(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    lines = spark.read.parquet(f"{root}/landed_stop_time_lines.parquet").where(F.col("ingestion_date") == F.lit(DAY)).distinct().orderBy("line_no")
    times = list(plain_stop_times([r.line for r in lines.collect()]))
    table = trips.curate_stop_times(spark, root)
    key = lambda rows: sorted(map(repr, rows))
    if scale == "sf0.01":
        assert key(tuple(r)[:5] for r in table.collect()) == key(times)
    raw = spark.read.parquet(f"{root}/raw_telemetry.parquet").select("trip_id", "route_id", "timestamp", "delay_seconds").collect()
    rows = list(placed(map(tuple, raw), times))
    assert found_trips(trips.delay_per_trip_from_stop_times(spark, root)) == plain_trips(rows)
    assert found_stops(trips.delay_by_stop(spark, root)) == plain_stops(rows)


def made_up(spark, lines, observations):
    times = stoptimes.stop_times(spark.createDataFrame([(DAY, i, line) for i, line in enumerate(lines)], LINES), DAY)
    return spark.createDataFrame(observations, RAW), stoptimes.planned_trips(times), list(placed(observations, plain_stop_times(lines)))


def test_night_trips_clock_changes_and_ties(spark):
    lines = ["﻿trip_id,x,arrival_time,departure_time,stop_id,stop_sequence"]
    lines += ["night,,24:30:00,24:30:00,A,0", "night,,25:10:00,25:10:00,B,1", "night,,25:10:00,25:10:00,B,1"]
    lines += ['"day ""7""",,2:30:00,2:30:00,"A,1",5', '"day ""7""",,3:30:00,3:30:00,C,', '"day ""7""",,,3:30:00,B,9', '"day ""7""",,,3:30:00,Z,9']
    lines += ["half,,,12:00:00,A,1", "half,,--:--:--,,A,x", ",,1:00:00,1:00:00,A,1"]
    changes = [dt.date(2024, 3, 31), dt.date(2024, 10, 27), dt.date(2024, 6, 1)]
    moments = [clock(d + dt.timedelta(days=k)) + s for d in changes for k in (-1, 0, 1) for s in range(0, 90_000, 1500)]
    # Exactly between two starts.
    moments += [clock(d) + 9000 + 43200 for d in changes] + [0, None, 1711846800000]
    observations = [(t, "R", m, delay) for t in ("night", 'day "7"', "half", None, "DEPOT") for m in moments for delay in (0, None, 400, -90)]
    raw, planned, rows = made_up(spark, lines, observations)
    assert found_trips(stoptimes.delay_per_trip(raw, planned, "Europe/Berlin")) == plain_trips(rows)
    assert found_stops(stoptimes.delay_by_stop(raw, planned, "Europe/Berlin")) == plain_stops(rows)
    ends = spark.createDataFrame([("night", "R", t, 1) for t in (-62135596801, -62135596800, 253402300799, 253402300800)], RAW)
    assert stoptimes.delay_per_trip(ends, planned, "Europe/Berlin").select(F.sum("observations")).first()[0] == 2


def test_a_missing_column_fails_before_a_write(spark, scratch):
    lines = spark.createDataFrame([(DAY, 1, "trip_id,arrival_time,departure_time,stop_id"), (DAY, 2, "a,1:00:00,1:00:00,b")], LINES)
    lines.write.parquet(f"{scratch}/landed_stop_time_lines.parquet")
    with pytest.raises(feeds.FeedError, match="stop_sequence"):
        trips.curate_stop_times(spark, scratch, path=f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_one_file_is_read_by_many_tasks(spark, sf01, scratch):
    stored = spark.read.parquet(f"{sf01}/landed_stop_time_lines.parquet").where(F.col("ingestion_date") == F.lit(DAY)).orderBy("line_no")
    os.makedirs(f"{scratch}/ingestion_date={DAY}")
    with open(f"{scratch}/ingestion_date={DAY}/stop_times.txt", "w", encoding="utf-8") as out:
        out.writelines(r.line + "\n" for r in stored.collect())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    try:
        lines = read_landed_lines(spark, scratch)
        assert lines.rdd.getNumPartitions() > 3
        times = stoptimes.stop_times(lines, DAY)
        assert "Python" not in times._jdf.queryExecution().executedPlan().toString()
        want = stoptimes.stop_times(stored, DAY)
        assert times.exceptAll(want).count() == want.exceptAll(times).count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_service_delivered_counts_trips_once(spark, sf01):
    found = trips.service_delivered_per_route_day(spark, sf01)
    assert found.where("seen_trips > scheduled_trips or scheduled_trips = 0 or seen_share != seen_trips / scheduled_trips").count() == 0
    days = found.agg(F.min("service_day"), F.max("service_day")).first()
    assert tuple(days) == (dt.date(2024, 3, 18), dt.date(2024, 3, 31))
    seen = {(r.trip_id, r.service_day) for r in trips.delay_per_trip_from_stop_times(spark, sf01, DAY).collect()}
    landed = spark.read.parquet(f"{sf01}/landed_feed_files.parquet")
    running = feeds.service_days(landed, DAY, *days).collect()
    services = defaultdict(set)
    for r in feeds.curate(landed, "trips.txt", DAY).collect():
        services[r.service_id].add((r.route_id, r.trip_id))
    timed = {r.trip_id for r in stoptimes.planned_trips(trips._stop_times(spark, sf01, DAY)).collect()}
    want = defaultdict(lambda: [0, 0])
    for r in running:
        for route, trip in services[r.service_id]:
            if trip in timed:
                want[route, r.service_day][0] += 1
                want[route, r.service_day][1] += (trip, r.service_day) in seen
    assert {(r.route_id, r.service_day): [r.scheduled_trips, r.seen_trips] for r in found.collect()} == want
