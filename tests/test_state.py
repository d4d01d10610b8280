"""Jobs that write tables: exactly-once facts, partial refreshes, landing and curation."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from headway.operators import feeds
from headway.plans import landing, refresh
from headway.plans import telemetry as telemetry_jobs
from headway.sinks.parquet import overwrite_partitioned
from headway.sources.tables import delay_facts, read_fact_lake


def _topic_folder(src_root: str, dest_root: str, parts: int) -> list[str]:
    """Copy the sample topic table into a folder of ``parts`` files, returned as paths."""
    table = pq.read_table(os.path.join(src_root, "telemetry_messages.parquet"))
    folder = os.path.join(dest_root, "staging")
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_incremental_facts_process_each_record_once(spark, sf001, scratch):
    staged = _topic_folder(sf001, scratch, 2)
    topic = os.path.join(scratch, "telemetry_messages.parquet")
    os.makedirs(topic)
    lake = f"{scratch}/facts"
    expected = telemetry_jobs.build_delay_facts(spark, sf001).drop("ingestion_ts")

    shutil.copy(staged[0], topic)
    first = refresh.build_delay_facts_incremental(spark, scratch, facts_path=lake)
    n_first = first.count()
    again = refresh.build_delay_facts_incremental(spark, scratch, facts_path=lake)
    assert again.count() == n_first  # a rerun with no new records adds nothing

    shutil.copy(staged[1], topic)
    done = refresh.build_delay_facts_incremental(spark, scratch, facts_path=lake)
    got = done.drop("ingestion_ts")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    # Each run stamps one ingestion time; late records sit under their event date.
    assert done.select("ingestion_ts").distinct().count() == 2
    assert done.where(F.col("service_date") != F.to_date("event_time")).count() == 0


def test_topic_files_that_grow_merge_or_repeat_give_one_fact_a_record(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(refresh, "OFFSET_RANGE", 50)  # several ranges in a small topic
    table = pq.read_table(os.path.join(sf001, "telemetry_messages.parquet")).sort_by("timestamp")
    topic, lake = os.path.join(scratch, "telemetry_messages.parquet"), f"{scratch}/facts"
    os.makedirs(topic)
    n = table.num_rows // 4
    steps = [
        {"a": table.slice(n, n)},  # later records first
        {"a": table.slice(n // 2, 2 * n)},  # the same file, grown at both ends
        {"b": table.slice(0, 3 * n)},  # a merged copy beside it
        {"b": table, "c": table.slice(0, n)},
    ]
    want = [n, 2 * n, 3 * n, table.num_rows]
    for files, expected in zip(steps, want):
        for name, rows in files.items():
            pq.write_table(rows, os.path.join(topic, f"{name}.parquet"))
        for _ in range(2):
            facts = refresh.build_delay_facts_incremental(spark, scratch, facts_path=lake)
            assert facts.count() == expected
    got, whole = facts.drop("ingestion_ts"), telemetry_jobs.build_delay_facts(spark, sf001).drop("ingestion_ts")
    assert got.exceptAll(whole).count() == whole.exceptAll(got).count() == 0


def test_partial_refresh_replaces_only_chosen_dates(spark, sf001, scratch):
    table = f"{scratch}/performance"
    full = refresh.route_performance_partial_refresh(spark, sf001, table_path=table)
    before = {(r.route_id, r.service_date, r.service_hour): r.total_observations for r in full.collect()}
    dates = sorted({d for _, d, _ in before if d is not None})
    day, other = dates[0], dates[1]
    # Make-believe change: facts of the chosen day counted twice.
    facts = delay_facts(spark, sf001)
    doubled = facts.unionByName(facts.where(F.to_date("event_time") == F.lit(day)))
    from headway.plans.performance import performance_for_dates

    overwrite_partitioned(performance_for_dates(doubled, [day]), table, ["service_date"], dynamic=True)
    after = {(r.route_id, r.service_date, r.service_hour): r.total_observations
             for r in refresh.read_performance(spark, table).collect()}
    assert set(after) == set(before)
    for key, n in before.items():
        assert after[key] == (2 * n if key[1] == day else n)
    assert any(k[1] == other for k in after)


def test_partial_refresh_of_named_dates_returns_those_rows(spark, sf001, scratch):
    full = {tuple(r) for r in telemetry_free_full(spark, sf001)}
    got = refresh.route_performance_partial_refresh(spark, sf001, dates=["2024-02-20", None],
                                                    table_path=f"{scratch}/t").collect()
    assert {tuple(r) for r in got} == {r for r in full if r[1] in ("2024-02-20", None)}


def telemetry_free_full(spark, root):
    from headway.plans.performance import build_route_performance

    return build_route_performance(spark, root).collect()


def test_static_and_dynamic_overwrite(spark, scratch):
    path = f"{scratch}/calendar"
    one = spark.createDataFrame([("a", dt.date(2024, 3, 1))], "service_id string, ingestion_date date")
    two = spark.createDataFrame([("b", dt.date(2024, 3, 2))], "service_id string, ingestion_date date")
    overwrite_partitioned(one, path, ["ingestion_date"])
    overwrite_partitioned(two, path, ["ingestion_date"], dynamic=True)
    assert spark.read.parquet(path).count() == 2
    overwrite_partitioned(one, path, ["ingestion_date"])
    assert spark.read.parquet(path).count() == 1


def test_land_feed_archives_replaces_same_date_only(spark, sf01, scratch):
    landed_at = f"{scratch}/landed"
    first = landing.land_feed_archives(spark, sf01, landing=landed_at)
    rows = first.collect()
    assert {r.ingestion_date for r in rows} == {dt.date(2024, 3, 12), dt.date(2024, 3, 13), dt.date(2024, 3, 14)}
    again = landing.land_feed_archives(spark, sf01, landing=landed_at)
    assert again.count() == len(rows)  # same date and name replaced, not added


def test_daily_ingest_fails_before_curated_writes(spark, sf01, scratch):
    out = f"{scratch}/curated"
    with pytest.raises(feeds.FeedError, match="trips.txt"):
        landing.ingest_feed_archive_daily(spark, sf01, "2024-03-13", landing=f"{scratch}/landed", out_root=out)
    assert not os.path.exists(out)
    assert spark.read.parquet(f"{scratch}/landed").count() == 3  # what it landed stays


def test_daily_ingest_curates_a_complete_archive(spark, sf01, scratch):
    summary = landing.ingest_feed_archive_daily(
        spark, sf01, "2024-03-14", landing=f"{scratch}/landed", out_root=f"{scratch}/curated"
    )
    rows = {r.table_name: r.rows for r in summary.collect()}
    assert set(rows) == {"routes", "stops", "trips", "calendar"}
    for name, n in rows.items():
        assert spark.read.parquet(f"{scratch}/curated/{name}").count() == n


def test_curate_snapshot_without_trips_writes_nothing(spark, sf01, scratch):
    with pytest.raises(feeds.FeedError):
        landing.curate_feed_snapshot(spark, sf01, "2024-03-08", out_root=f"{scratch}/curated")
    assert not os.path.exists(f"{scratch}/curated")


def test_refresh_counts_each_record_once(spark, sf001, scratch):
    lake = f"{scratch}/lake"
    first = {tuple(r) for r in refresh.refresh_route_performance(spark, sf001, lake=lake).collect()}
    second = {tuple(r) for r in refresh.refresh_route_performance(spark, sf001, lake=lake).collect()}
    assert first == second
    facts = read_fact_lake(spark, f"{lake}/delay_facts")
    assert facts.count() == spark.read.parquet(f"{sf001}/telemetry_messages.parquet").count()


def test_refresh_after_new_records_equals_full_build(spark, sf001, scratch):
    from headway.plans import telemetry_sql
    from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

    staged = _topic_folder(sf001, scratch, 2)
    topic = os.path.join(scratch, "telemetry_messages.parquet")
    os.makedirs(topic)
    lake = f"{scratch}/lake"
    shutil.copy(staged[0], topic)
    refresh.refresh_route_performance(spark, scratch, lake=lake).count()
    shutil.copy(staged[1], topic)
    final = refresh.refresh_route_performance(spark, scratch, lake=lake)
    expected = rows_of_duck(duck(sf001), telemetry_sql.BUILD_ROUTE_PERFORMANCE_FROM_TELEMETRY_SQL)
    assert_same_rows(rows_of_spark(final), expected)


def test_calendar_history_replaces_only_written_snapshots(spark, sf01, scratch):
    from headway.plans import feeds as feed_jobs

    path = f"{scratch}/calendar"
    history = feed_jobs.curate_calendar_history(spark, sf01)
    feed_jobs.write_calendar_history(history, path)
    total = spark.read.parquet(path).count()
    one_day = history.where(F.col("ingestion_date") == F.lit("2024-03-11").cast("date"))
    feed_jobs.write_calendar_history(one_day, path)
    assert spark.read.parquet(path).count() == total == history.count()


def test_repaired_facts_are_written_by_service_date(spark, sf001, scratch):
    from headway.plans import performance as perf_jobs

    path = f"{scratch}/repaired"
    repaired = perf_jobs.dedupe_fact_reappends(spark, sf001)
    perf_jobs.write_repaired_facts(repaired, path)
    back = read_fact_lake(spark, path)
    assert back.count() == repaired.count()
    assert back.where(F.col("service_date").isNull()).count() == repaired.where(F.col("service_date").isNull()).count()
    assert any(name.startswith("service_date=") for name in os.listdir(path))


def test_daily_ingest_of_unreadable_archive_fails_before_curated_writes(spark, sf01, scratch):
    out = f"{scratch}/curated"
    with pytest.raises(feeds.FeedError, match="could not be read"):
        landing.ingest_feed_archive_daily(spark, sf01, "2024-03-15", landing=f"{scratch}/landed", out_root=out)
    assert not os.path.exists(out)


def test_compacting_the_fact_lake_keeps_every_fact(spark, sf001, scratch):
    lake = f"{scratch}/facts"
    refresh.build_delay_facts_incremental(spark, sf001, facts_path=lake)
    source = read_fact_lake(spark, lake)
    compact = refresh.compact_fact_lake(spark, lake, f"{scratch}/compact")
    assert compact.exceptAll(source).count() == 0 and source.exceptAll(compact).count() == 0
    one = refresh.compact_fact_lake(spark, lake, f"{scratch}/compact", dates=["2024-03-05"])
    assert one.count() == source.count()  # re-copying one date replaces only that date
