"""Fact-table jobs against independent DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from headway.plans import performance as jobs
from headway.plans import performance_sql as sql
from headway.plans import refresh
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (jobs.build_route_performance, sql.ROUTE_PERFORMANCE_SQL),
    (jobs.route_hour_performance_local_time, sql.ROUTE_PERFORMANCE_SQL),
    (refresh.route_performance_partial_refresh, sql.ROUTE_PERFORMANCE_SQL),
    (jobs.route_day_performance, sql.ROUTE_DAY_PERFORMANCE_SQL),
    (jobs.network_hour_performance, sql.NETWORK_HOUR_PERFORMANCE_SQL),
    (jobs.hour_of_day_profile, sql.HOUR_OF_DAY_PROFILE_SQL),
    (jobs.route_performance_rollup, sql.PERFORMANCE_ROLLUP_SQL),
    (jobs.hour_bucket_keys, sql.HOUR_BUCKET_KEYS_SQL),
    (jobs.restamp_facts_local_time, sql.RESTAMP_FACTS_UTC_SQL),
    (jobs.dedupe_fact_reappends, sql.DEDUPED_FACTS_SQL),
    (jobs.route_performance_repaired, sql.REPAIRED_PERFORMANCE_SQL),
    (jobs.fact_append_audit, sql.APPEND_AUDIT_SQL),
    (jobs.chronically_delayed_routes, sql.CHRONICALLY_DELAYED_ROUTES_SQL),
    (jobs.worst_routes_per_day, sql.WORST_ROUTES_PER_DAY_SQL),
    (jobs.route_delay_trend, sql.ROUTE_DELAY_TREND_SQL),
    (jobs.severe_delay_episodes, sql.SEVERE_DELAY_EPISODES_SQL),
    (jobs.vehicle_day_summary, sql.VEHICLE_DAY_SUMMARY_SQL),
    (jobs.crowded_route_hours, sql.CROWDED_ROUTE_HOURS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_dir, scale, job, statement):
    root = f"{data_dir}/{scale}"
    assert_same_rows(rows_of_spark(job(spark, root)), rows_of_duck(duck(root), statement))


@pytest.mark.parametrize("tz", ["America/Vancouver", "Europe/Berlin", "Asia/Kolkata"])
def test_local_time_jobs_match_duckdb(spark, sf01, tz):
    con = duck(sf01)
    local = f"timezone('{tz}', event_time)"
    perf_sql = sql.ROUTE_PERFORMANCE_SQL.replace("(event_time AT TIME ZONE 'UTC')", local)
    got = jobs.route_hour_performance_local_time(spark, sf01, tz=tz)
    assert_same_rows(rows_of_spark(got), rows_of_duck(con, perf_sql))
    restamp_sql = sql.RESTAMP_FACTS_UTC_SQL.replace("(event_time AT TIME ZONE 'UTC')", local)
    got = jobs.restamp_facts_local_time(spark, sf01, tz=tz)
    assert_same_rows(rows_of_spark(got), rows_of_duck(con, restamp_sql))


def _episodes_by_scan(rows, severe=300, gap=900):
    """Sequential answer: walk each vehicle's points in time order."""
    import collections

    points = collections.defaultdict(dict)
    for vehicle, t, delay, route in rows:
        best = points[vehicle].get(t)
        points[vehicle][t] = (max(best[0], delay), min(best[1], route)) if best else (delay, route)
    out = []
    for vehicle, by_time in points.items():
        current, last_t = None, None
        for t in sorted(by_time):
            delay, route = by_time[t]
            if delay >= severe:
                if current is not None and t - last_t <= gap:
                    current["ended"], current["points"] = t, current["points"] + 1
                    current["max"] = max(current["max"], delay)
                else:
                    if current is not None:
                        out.append(current)
                    current = {"vehicle": vehicle, "started": t, "ended": t, "points": 1, "max": delay, "route": route}
            elif current is not None:
                out.append(current)
                current = None
            last_t = t
        if current is not None:
            out.append(current)
    return sorted((e["vehicle"], e["started"], e["ended"], e["points"], e["max"], e["route"]) for e in out)
