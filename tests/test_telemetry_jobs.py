"""Telemetry jobs against DuckDB statements that decode the payload with its JSON functions."""

from __future__ import annotations

import pytest

from headway.plans import refresh, telemetry as jobs
from headway.plans import telemetry_sql as sql
from headway.streaming import jobs as streams
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (jobs.decode_telemetry, sql.DECODE_TELEMETRY_SQL),
    (jobs.telemetry_event_time, sql.TELEMETRY_EVENT_TIME_SQL),
    (jobs.local_service_day, sql.LOCAL_SERVICE_DAY_UTC_SQL),
    (jobs.stream_delay_status, sql.STREAM_DELAY_STATUS_SQL),
    (jobs.fact_delay_status, sql.FACT_DELAY_STATUS_SQL),
    (jobs.delay_rule_bands, sql.DELAY_RULE_BANDS_SQL),
    (jobs.late_event_filing, sql.LATE_EVENT_FILING_SQL),
    (jobs.duplicate_messages, sql.DUPLICATE_MESSAGES_SQL),
    (streams.detect_route_disruptions, sql.DETECT_ROUTE_DISRUPTIONS_SQL),
    (jobs.backfill_raw_telemetry, sql.BACKFILL_RAW_TELEMETRY_SQL),
    (jobs.quarantine_malformed_telemetry, sql.QUARANTINE_SQL),
    (jobs.telemetry_quality_by_hour, sql.QUALITY_BY_HOUR_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_facts_match_duckdb(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = jobs.build_delay_facts(spark, root).drop("ingestion_ts")
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(root), sql.DELAY_FACTS_WITHOUT_RUN_TIME_SQL))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_dir, scale, job, statement):
    root = f"{data_dir}/{scale}"
    assert_same_rows(rows_of_spark(job(spark, root)), rows_of_duck(duck(root), statement))


@pytest.mark.parametrize(
    "job,statement",
    [
        (refresh.refresh_route_performance, sql.BUILD_ROUTE_PERFORMANCE_FROM_TELEMETRY_SQL),
        (streams.live_route_hour_performance, sql.BUILD_ROUTE_PERFORMANCE_FROM_TELEMETRY_SQL),
        (streams.vehicle_last_position, sql.VEHICLE_LAST_POSITION_SQL),
    ],
    ids=["refresh_route_performance", "live_route_hour_performance", "vehicle_last_position"],
)
def test_stream_results_match_duckdb(spark, sf01, job, statement):
    assert_same_rows(rows_of_spark(job(spark, sf01)), rows_of_duck(duck(sf01), statement))


def test_reporting_gaps_match_duckdb(spark, sf01):
    got = jobs.vehicle_reporting_gaps(spark, sf01)
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(sf01), sql.VEHICLE_REPORTING_GAPS_SQL))


def test_incidents_merge_adjacent_windows(spark):
    import datetime as dt

    from headway.operators.fleet import disruption_incidents

    t = lambda m: dt.datetime(2024, 1, 1, 8, 0) + dt.timedelta(minutes=m)
    # Made-up alert windows: two adjacent on r1, a separate later one, one on r2.
    windows = spark.createDataFrame(
        [("r1", t(0), t(15), 6, 4, 4 / 6), ("r1", t(15), t(30), 5, 5, 1.0),
         ("r1", t(60), t(75), 8, 4, 0.5), ("r2", t(0), t(15), 5, 3, 0.6)],
        "route_id string, window_start timestamp, window_end timestamp, observations long, severe long, "
        "severe_share double",
    )
    got = sorted(tuple(r) for r in disruption_incidents(windows).collect())
    assert got == [
        ("r1", t(0), t(30), 2, 11, 9, 1.0),
        ("r1", t(60), t(75), 1, 8, 4, 0.5),
        ("r2", t(0), t(15), 1, 5, 3, 0.6),
    ]
