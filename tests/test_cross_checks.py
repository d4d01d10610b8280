"""Approximate and cross-table jobs against brute-force answers on the sample tables."""

from __future__ import annotations

import csv
import datetime as dt
import io
from collections import defaultdict

import pytest

from headway.plans import feeds as feed_jobs
from headway.plans import performance as perf_jobs
from headway.plans import performance_sql, telemetry_sql
from headway.plans import telemetry as telemetry_jobs
from tests.compare import duck, rows_of_duck


def _landed_members(con, member):
    """{ingestion_date: [record dicts in file order]} parsed with the csv module."""
    out = {}
    for day, content in con.execute(
        "SELECT ingestion_date, content FROM landed_feed_files WHERE file_name = ?", [member]
    ).fetchall():
        text = content[1:] if content.startswith("﻿") else content
        rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        header = rows[0]
        out[day] = [
            {h: (r[i] if i < len(r) and r[i] != "" else None) for i, h in enumerate(header)}
            for r in rows[1:]
        ]
    return out


def _check_quantiles(values_by_group, returned, quantiles):
    for key, got in returned.items():
        values = sorted(values_by_group.get(key, []))
        n = len(values)
        for q, v in zip(quantiles, got):
            if n == 0:
                assert v is None
                continue
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x < v for x in values) <= (q + 0.01) * n


def test_delay_percentiles_within_bounds(spark, sf01):
    con = duck(sf01)
    values = defaultdict(list)
    counts = defaultdict(int)
    for route, day, delay in con.execute(
        "SELECT route_id, service_date, delay_seconds FROM delay_facts "
        "WHERE route_id IS NOT NULL AND service_date IS NOT NULL"
    ).fetchall():
        counts[(route, day)] += 1
        if delay is not None:
            values[(route, day)].append(delay)
    rows = perf_jobs.approx_delay_percentiles_route_day(spark, sf01).collect()
    assert {(r.route_id, r.service_date): r.observations for r in rows} == dict(counts)
    _check_quantiles(values, {(r.route_id, r.service_date): (r.p50, r.p90, r.p99) for r in rows},
                     (0.5, 0.9, 0.99))


def test_arrival_lag_percentiles_within_bounds(spark, sf01):
    con = duck(sf01)
    values = defaultdict(list)
    for day, lag in con.execute(
        telemetry_sql.DECODED
        + " SELECT CAST(arrival AS DATE), CAST(floor((epoch_us(arrival) - epoch_us(event_time)) / 1e6) AS BIGINT)"
        " FROM obs WHERE event_time IS NOT NULL"
    ).fetchall():
        values[day].append(lag)
    rows = telemetry_jobs.approx_arrival_lag_percentiles(spark, sf01).collect()
    assert {r.arrival_date: r.records for r in rows} == {k: len(v) for k, v in values.items()}
    _check_quantiles(values, {r.arrival_date: (r.p50_lag, r.p99_lag, r.p999_lag) for r in rows},
                     (0.5, 0.99, 0.999))


@pytest.mark.parametrize("method", ["exact", "sketch"])
def test_distinct_vehicle_estimates_within_five_percent(spark, sf01, method):
    exact = {
        (r, d, h): (n, v)
        for r, d, h, n, v in duck(sf01).execute(
            telemetry_sql.DECODED
            + " SELECT route_id, CAST(event_time AS DATE), CAST(hour(event_time) AS INTEGER), count(*),"
            " count(DISTINCT vehicle_id) FROM obs WHERE route_id IS NOT NULL AND event_time IS NOT NULL"
            " GROUP BY 1, 2, 3"
        ).fetchall()
    }
    rows = telemetry_jobs.approx_distinct_vehicles_route_hour(spark, sf01, method=method).collect()
    assert len(rows) == len(exact)
    for r in rows:
        n, v = exact[(r.route_id, r.service_date, r.service_hour)]
        assert r.observations == n
        assert abs(r.vehicles_est - v) <= 0.05 * v


def test_unknown_routes(spark, sf01):
    con = duck(sf01)
    known = {rec["route_id"] for recs in _landed_members(con, "routes.txt").values() for rec in recs}
    expected = {
        route: (n, v, first, last)
        for route, n, v, first, last in con.execute(
            telemetry_sql.DECODED
            + " SELECT route_id, count(*), count(DISTINCT vehicle_id), min(event_time), max(event_time)"
            " FROM obs WHERE route_id IS NOT NULL GROUP BY 1"
        ).fetchall()
        if route not in known
    }
    got = {
        r.route_id: (r.observations, r.vehicles, r.first_event, r.last_event)
        for r in feed_jobs.telemetry_unknown_routes(spark, sf01).collect()
    }
    norm = lambda t: t.replace(tzinfo=None) if t is not None and t.tzinfo is None else (
        t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t is not None else None)
    assert {k: (a, b, norm(c), norm(d)) for k, (a, b, c, d) in got.items()} == {
        k: (a, b, norm(c), norm(d)) for k, (a, b, c, d) in expected.items()
    }


def test_position_outliers(spark, sf01):
    con = duck(sf01)
    stops = _landed_members(con, "stops.txt")
    latest = max(stops)

    def num(text):
        try:
            return float(text.strip()) if text is not None and text.strip() else None
        except ValueError:
            return None

    lats = [num(s["stop_lat"]) for s in stops[latest] if num(s["stop_lat"]) is not None]
    lons = [num(s["stop_lon"]) for s in stops[latest] if num(s["stop_lon"]) is not None]
    lo_lat, hi_lat, lo_lon, hi_lon = min(lats) - 0.05, max(lats) + 0.05, min(lons) - 0.05, max(lons) + 0.05
    expected = {
        (p, o)
        for p, o, lat, lon in con.execute(
            telemetry_sql.DECODED + ' SELECT "partition", "offset", lat, lon FROM obs'
            " WHERE lat IS NOT NULL AND lon IS NOT NULL"
        ).fetchall()
        if not (lo_lat <= lat <= hi_lat and lo_lon <= lon <= hi_lon)
    }
    got = {(r.partition, r.offset) for r in feed_jobs.telemetry_position_outliers(spark, sf01).collect()}
    assert got == expected


def test_performance_with_names(spark, sf01):
    con = duck(sf01)
    routes = _landed_members(con, "routes.txt")
    names = {}
    for rec in routes[max(routes)]:
        names.setdefault(rec["route_id"], (rec["route_short_name"], rec["route_long_name"]))
    perf = rows_of_duck(con, performance_sql.ROUTE_PERFORMANCE_SQL)
    got = perf_jobs.route_performance_with_names(spark, sf01).collect()
    assert len(got) == len(perf)
    for r in got:
        assert (r.route_short_name, r.route_long_name) == names.get(r.route_id, (None, None))


def test_trips_per_route_and_silent_routes(spark, sf01):
    con = duck(sf01)
    trips = _landed_members(con, "trips.txt")
    day = max(trips)
    counts = defaultdict(int)
    for t in trips[day]:
        counts[(t["route_id"], t["direction_id"])] += 1
    got = {(r.route_id, r.direction_id): r.trips for r in feed_jobs.trips_per_route(spark, sf01).collect()}
    assert got == dict(counts)

    scheduled = {(r.route_id, r.service_day) for r in
                 feed_jobs.scheduled_trips_per_route_day(spark, sf01).collect() if r.route_id is not None}
    heard = set(con.execute(
        telemetry_sql.DECODED + " SELECT DISTINCT route_id, CAST(event_time AS DATE) FROM obs"
    ).fetchall())
    silent = {(r.route_id, r.service_day) for r in feed_jobs.silent_scheduled_routes(spark, sf01).collect()}
    assert silent == scheduled - heard


def test_delay_per_trip_brute_force(spark, sf01):
    con = duck(sf01)
    trips = _landed_members(con, "trips.txt")
    calendars = _landed_members(con, "calendar.txt")
    day = max(trips)

    def feed_date(text):
        if text is None or len(text) != 8 or not text.isdigit():
            return None
        try:
            return dt.datetime.strptime(text, "%Y%m%d").date()
        except ValueError:
            return None

    weekdays = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
    facts = con.execute(
        "SELECT route_id, service_date, delay_seconds FROM delay_facts "
        "WHERE route_id IS NOT NULL AND service_date IS NOT NULL"
    ).fetchall()
    dates = sorted({d for _, d, _ in facts})

    def runs(service_id, d):
        for cal in calendars.get(day, []):
            if cal["service_id"] != service_id:
                continue
            start, end = feed_date(cal["start_date"]), feed_date(cal["end_date"])
            flag = (cal[weekdays[d.weekday()]] or "").strip()
            if start and end and start <= d <= end and flag == "1":
                return True
        return False

    by_route_day = defaultdict(list)
    for route, d, delay in facts:
        by_route_day[(route, d)].append(delay)
    collected = feed_jobs.delay_per_trip(spark, sf01).collect()
    assert len(collected) == len(trips[day])  # one row per trip record, repeats kept
    rows = {(r.trip_id, r.route_id, r.service_id, r.direction_id): r for r in collected}
    for trip in trips[day]:
        got = rows[(trip["trip_id"], trip["route_id"], trip["service_id"], trip["direction_id"])]
        days = [d for d in dates if trip["route_id"] is not None and runs(trip["service_id"], d)
                and (trip["route_id"], d) in by_route_day]
        pooled = [x for d in days for x in by_route_day[(trip["route_id"], d)]]
        assert got.days_observed == len(days)
        assert got.observations == len(pooled)
        known = [x for x in pooled if x is not None]
        if known:
            assert got.avg_delay_seconds == pytest.approx(sum(known) / len(known))
        else:
            assert got.avg_delay_seconds is None
