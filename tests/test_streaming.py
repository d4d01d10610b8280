"""Streaming jobs on made-up topic files: alerts close once, restarts add nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from headway.plans import compaction
from headway.sources.tables import telemetry_records
from headway.sources.topic import stream_retained_topic
from headway.streaming import disruptions, positions
from headway.streaming.jobs import detect_route_disruptions, read_raw_lake, start_raw_ingest, start_vehicle_positions
from tests.builders import RECORD, payload

BASE = 1704096000  # 2024-01-01 08:00:00 UTC, start of a quarter-hour window


def _append(spark, topic_dir, rows):
    """Append made-up topic records as one new Parquet file."""
    spark.createDataFrame(rows, RECORD).coalesce(1).write.mode("append").parquet(topic_dir)


def _record(offset, epoch, arrival, **fields):
    text = payload(timestamp=epoch, lat=50.1, lon=8.6, **fields)
    return (None, text.encode(), "vehicle_telemetry", 0, offset, arrival, 0)


def test_disruption_alert_emitted_once_window_closes(spark, scratch):
    topic = f"{scratch}/telemetry_messages.parquet"
    t0 = dt.datetime(2024, 1, 1, 8, 10)
    severe = [_record(i, BASE + 60 * i, t0, vehicle_id=f"v{i}", route_id="r1", delay_seconds=400)
              for i in range(6)]
    calm = [_record(10 + i, BASE + 60 * i, t0, vehicle_id="w", route_id="r2", delay_seconds=10)
            for i in range(6)]
    _append(spark, topic, severe + calm)
    # Much later arrivals move the arrival watermark past 09:15, closing the window.
    later = dt.datetime(2024, 1, 1, 11, 0)
    _append(spark, topic, [_record(20, BASE + 3 * 3600, later, vehicle_id="z", route_id="r3", delay_seconds=0)])

    out, checkpoint = f"{scratch}/alerts", f"{scratch}/checkpoint"
    records = stream_retained_topic(spark, scratch, max_files_per_trigger=1)
    query = disruptions.start_disruption_alerts(records, out, checkpoint, available_now=True)
    query.awaitTermination()
    alerts = spark.read.parquet(out).collect()
    assert [(a.route_id, a.observations, a.severe, a.severe_share) for a in alerts] == [("r1", 6, 6, 1.0)]
    assert alerts[0].window_start == dt.datetime(2024, 1, 1, 8, 0)

    # Restarting with nothing new emits nothing more.
    disruptions.start_disruption_alerts(
        stream_retained_topic(spark, scratch), out, checkpoint, available_now=True
    ).awaitTermination()
    assert spark.read.parquet(out).count() == 1

    # Rows for the closed window that show up in a later micro-batch (made-up
    # records, replayed late by the broker) cannot reopen or repeat the alert.
    _append(spark, topic, [_record(30 + i, BASE + 60 * i, t0, vehicle_id=f"late{i}", route_id="r1",
                                   delay_seconds=500) for i in range(6)])
    disruptions.start_disruption_alerts(
        stream_retained_topic(spark, scratch), out, checkpoint, available_now=True
    ).awaitTermination()
    assert spark.read.parquet(out).count() == 1


def test_raw_ingest_restart_adds_nothing(spark, sf001, scratch):
    raw, checkpoint = f"{scratch}/raw", f"{scratch}/checkpoint"
    for _ in range(2):
        start_raw_ingest(stream_retained_topic(spark, sf001), raw, checkpoint, available_now=True).awaitTermination()
    lake = read_raw_lake(spark, raw)
    assert lake.count() == spark.read.parquet(f"{sf001}/telemetry_messages.parquet").count()
    assert dict(lake.dtypes)["ingest_date"] == "string" and dict(lake.dtypes)["ingest_hour"] == "string"


def test_late_record_replaces_position_only_if_newer(spark, scratch):
    topic = f"{scratch}/telemetry_messages.parquet"
    t = dt.datetime(2024, 1, 1, 9, 0)
    _append(spark, topic, [_record(0, BASE + 600, t, vehicle_id="v", route_id="r1", delay_seconds=1)])
    _append(spark, topic, [
        _record(1, BASE, t + dt.timedelta(hours=1), vehicle_id="v", route_id="old", delay_seconds=2),
        _record(2, BASE + 900, t + dt.timedelta(hours=1), vehicle_id="v", route_id="r2", delay_seconds=3),
    ])
    table = f"{scratch}/positions"
    query = start_vehicle_positions(
        stream_retained_topic(spark, scratch, max_files_per_trigger=1), table, f"{scratch}/ck", available_now=True
    )
    query.awaitTermination()
    [row] = positions.read_positions(spark, table).collect()
    assert (row.route_id, row.delay_seconds) == ("r2", 3)


def test_a_trigger_stores_only_the_vehicles_it_changed(spark, scratch, monkeypatch):
    monkeypatch.setattr(positions, "WHOLE_EVERY", 3)
    topic, table, t = f"{scratch}/telemetry_messages.parquet", f"{scratch}/positions", dt.datetime(2024, 1, 1, 9, 0)
    moved = [["a", "b", "c"], ["a"], ["b"], ["c"], ["a"], ["d", "b"]]
    for k, vehicles in enumerate(moved):
        _append(spark, topic, [_record(10 * k + i, BASE + 60 * k, t, vehicle_id=v, delay_seconds=k) for i, v in enumerate(vehicles)])
        start_vehicle_positions(stream_retained_topic(spark, scratch), table, f"{scratch}/ck", available_now=True).awaitTermination()
        latest = {v: j for j, vs in enumerate(moved[: k + 1]) for v in vs}
        assert {r.vehicle_id: r.delay_seconds for r in positions.read_positions(spark, table).collect()} == latest
    stored = {int(r.batch): r["count"] for r in spark.read.parquet(table).groupBy("batch").count().collect()}
    assert stored == {0: 3, 1: 1, 2: 1, 3: 3, 4: 1, 5: 2}


def test_one_task_writes_positions_but_others_compute_them(spark, scratch):
    task = F.udf(lambda _: str(TaskContext.get().taskAttemptId()))
    rest = [F.lit(0).alias(c) for c in positions.POSITION_COLUMNS[2:]]
    changed = spark.range(0, 8, 1, 4).select(F.col("id").cast("string").alias("vehicle_id"), task("id").alias("route_id"), *rest)
    positions.add_positions(changed, f"{scratch}/table", 0)
    stored = spark.read.parquet(f"{scratch}/table")
    assert stored.select("route_id").distinct().count() == 4
    assert len(stored.inputFiles()) == 1


def test_live_performance_restart_counts_each_record_once(spark, sf001, scratch):
    from headway.plans.refresh import read_performance
    from headway.streaming.jobs import start_live_performance

    table, checkpoint = f"{scratch}/table", f"{scratch}/ck"
    runs = []
    for _ in range(2):
        start_live_performance(stream_retained_topic(spark, sf001), table, checkpoint,
                               available_now=True).awaitTermination()
        runs.append(sorted((tuple(r) for r in read_performance(spark, table).collect()), key=repr))
    assert runs[0] == runs[1]
    total = sum(r[3] for r in runs[1])
    assert total == spark.read.parquet(f"{sf001}/telemetry_messages.parquet").count()


def test_live_performance_merges_later_batches_into_touched_dates(spark, sf001, scratch):
    import os

    import pyarrow.parquet as pq

    from headway.plans import telemetry_sql
    from headway.plans.refresh import read_performance
    from headway.streaming.jobs import start_live_performance
    from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

    table = pq.read_table(os.path.join(sf001, "telemetry_messages.parquet"))
    topic = f"{scratch}/telemetry_messages.parquet"
    os.makedirs(topic)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{topic}/part-0.parquet")
    pq.write_table(table.slice(half), f"{topic}/part-1.parquet")
    start_live_performance(
        stream_retained_topic(spark, scratch, max_files_per_trigger=1), f"{scratch}/perf", f"{scratch}/ck",
        available_now=True,
    ).awaitTermination()
    expected = rows_of_duck(duck(sf001), telemetry_sql.BUILD_ROUTE_PERFORMANCE_FROM_TELEMETRY_SQL)
    assert_same_rows(rows_of_spark(read_performance(spark, f"{scratch}/perf")), expected)


def test_the_streamed_lake_compacts_to_the_same_rows(spark, sf001, scratch):
    raw = f"{scratch}/raw"
    start_raw_ingest(stream_retained_topic(spark, sf001), raw, f"{scratch}/ck", available_now=True).awaitTermination()
    source = read_raw_lake(spark, raw)
    compaction.compact(source, f"{scratch}/compact")
    compact = compaction.read_compacted_lake(spark, f"{scratch}/compact")
    assert compact.exceptAll(source).count() == 0 and source.exceptAll(compact).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alerts_streamed_to_the_end_equal_the_whole_table(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    streamed = detect_route_disruptions(spark, root, min_obs=2)
    whole = disruptions.disruption_windows(telemetry_records(spark, root), min_obs=2)
    assert streamed.columns == whole.columns and whole.count() > 5
    assert streamed.exceptAll(whole).count() == whole.exceptAll(streamed).count() == 0


def test_a_window_still_open_at_the_end_alerts_once(spark, scratch):
    topic = f"{scratch}/telemetry_messages.parquet"
    t = dt.datetime(2024, 1, 1, 9, 0)
    _append(spark, topic, [_record(i, BASE, t, vehicle_id="v", route_id="r", delay_seconds=900) for i in range(6)])
    [alert] = detect_route_disruptions(spark, scratch).collect()
    assert (alert.route_id, alert.observations, alert.severe) == ("r", 6, 6)
