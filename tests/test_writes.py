"""Jobs leave their tables behind: partitions, and what a second run replaces or adds."""

from __future__ import annotations

import os

import pytest

from headway.plans import feeds, performance, telemetry


def partitions(path: str) -> set[str]:
    return {name.split("=")[0] for name in os.listdir(path) if "=" in name}


@pytest.mark.parametrize("job,by,adds", [
    (telemetry.backfill_raw_telemetry, "ingest_date", False),
    (telemetry.build_delay_facts, "service_date", True),
    (telemetry.quarantine_malformed_telemetry, "arrival_date", True),
    (performance.build_route_performance, "service_date", False),
    (performance.route_performance_repaired, "service_date", False),
    (performance.dedupe_fact_reappends, "service_date", False),
    (performance.restamp_facts_local_time, "service_date", False),
    (feeds.curate_routes, None, False),
    (feeds.curate_stops, None, False),
    (feeds.curate_trips, None, False),
    (feeds.curate_calendar, "ingestion_date", False),
    (feeds.curate_calendar_history, "ingestion_date", False),
], ids=lambda x: getattr(x, "__name__", None))
def test_a_second_run_replaces_or_adds(spark, sf001, scratch, job, by, adds):
    path = f"{scratch}/table"
    rows = job(spark, sf001, path=path).count()
    assert rows > 0 and partitions(path) == ({by} if by else set())
    assert job(spark, sf001, path=path).count() == rows * (2 if adds else 1)


def test_the_calendar_keeps_one_snapshot_and_its_history_all(spark, sf001, scratch):
    day = lambda df: {str(r[0]) for r in df.select("ingestion_date").distinct().collect()}
    for snapshot in ("2024-03-04", "2024-03-06"):
        assert day(feeds.curate_calendar(spark, sf001, snapshot, path=f"{scratch}/calendar")) == {snapshot}
    assert len(day(feeds.curate_calendar_history(spark, sf001, path=f"{scratch}/history"))) == 4
