"""Compaction keeps every row of the raw lake, and a run that stops midway changes nothing."""

from __future__ import annotations

import pytest

from headway.plans import compaction


@pytest.fixture()
def small_files(spark, sf001, scratch):
    """The sample lake as micro-batches leave it, some rows of it twice."""
    rows = spark.read.parquet(f"{sf001}/raw_telemetry.parquet")
    rows.union(rows.where("delay_seconds > 200")).repartition(6).write.partitionBy("ingest_date", "ingest_hour").parquet(f"{scratch}/small")
    return spark.read.schema(rows.schema).parquet(f"{scratch}/small").select(*rows.columns)


def same(a, b) -> bool:
    return a.columns == b.columns and a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_each_partition_keeps_its_rows_in_one_file(spark, small_files, scratch):
    lake = f"{scratch}/lake"
    found = compaction.compact(small_files, lake)
    assert found.columns == ["ingest_date", "ingest_hour", "rows", "files"]
    assert {r.files for r in found.collect()} == {1}
    assert same(compaction.read_compacted_lake(spark, lake), small_files)
    again = compaction.compact(compaction.read_compacted_lake(spark, lake), lake)
    assert same(again, found) and same(compaction.read_compacted_lake(spark, lake), small_files)


def test_large_partitions_are_split(small_files, scratch):
    found = compaction.compact(small_files, f"{scratch}/lake", max_file_mb=0.004).collect()
    assert max(r.files for r in found) > 1


@pytest.mark.parametrize("step", ["fingerprints", "read_if_there"])
def test_a_run_that_stops_midway_leaves_the_lake_as_it_was(spark, small_files, scratch, monkeypatch, step):
    lake = f"{scratch}/lake"
    compaction.compact(small_files.where("ingest_hour < '12'"), lake)
    before = compaction.read_compacted_lake(spark, lake)
    with monkeypatch.context() as patch:
        def stop(*_):
            raise KeyboardInterrupt

        patch.setattr(compaction, step, stop)
        with pytest.raises(KeyboardInterrupt):
            compaction.compact(small_files, lake)
    assert same(compaction.read_compacted_lake(spark, lake), before)


def test_a_changed_row_is_noticed_before_the_switch(spark, small_files, scratch, monkeypatch):
    lake, plain = f"{scratch}/lake", compaction.fingerprints
    calls = []

    def altered(rows):
        calls.append(1)
        return plain(rows.fillna(0, ["delay_seconds"]) if len(calls) == 2 else rows)

    monkeypatch.setattr(compaction, "fingerprints", altered)
    with pytest.raises(compaction.CompactionError):
        compaction.compact(small_files, lake)
    with pytest.raises(FileNotFoundError):
        compaction.read_compacted_lake(spark, lake)
