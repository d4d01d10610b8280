"""Physical plan shape: shuffles, pruned scans, partition filters and no Python on hot paths."""

from __future__ import annotations

import re

from headway.operators.facts import facts_from_observations
from headway.operators.performance import route_hour_performance
from headway.operators.telemetry import observations
from headway.plans.performance import performance_for_dates
from headway.sinks.parquet import append_partitioned
from headway.sources.tables import delay_facts, read_fact_lake, read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "PythonMapInArrow", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_route_performance_one_shuffle_pruned_scan(spark, sf01):
    plan = plan_of(route_hour_performance(delay_facts(spark, sf01)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan  # map-side partial aggregation before the shuffle
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == sorted(
        ["route_id", "event_time", "delay_seconds", "speed_kmh", "occupancy"]
    )
    assert not any(node in plan for node in PYTHON_NODES)


def test_fact_build_is_a_single_projection(spark, sf01):
    records = read_table(spark, sf01, "telemetry_messages")
    plan = plan_of(facts_from_observations(observations(records, keep=[])))
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)
    assert "ReadSchema: struct<value:binary>" in plan


def test_date_refresh_prunes_fact_partitions(spark, sf001, scratch):
    lake = f"{scratch}/facts"
    append_partitioned(delay_facts(spark, sf001), lake, ["service_date"])
    plan = plan_of(performance_for_dates(read_fact_lake(spark, lake), ["2024-02-20"]))
    assert re.search(r"PartitionFilters: \[[^\]]*service_date", plan)
