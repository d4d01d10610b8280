"""Facts from the stored raw lake: every row once, whatever happens between runs."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from headway.plans import lake
from headway.sources.tables import read_fact_lake
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

FACTS_SQL = """
SELECT vehicle_id, route_id, t AS event_time, t::DATE AS service_date, date_part('hour', t)::INT AS service_hour,
       delay_seconds,
       CASE WHEN delay_seconds >= 300 THEN 'SEVERE' WHEN delay_seconds >= 60 THEN 'MINOR'
            WHEN delay_seconds >= 0 THEN 'ON_TIME' ELSE 'EARLY' END AS delay_status,
       CASE WHEN delay_seconds >= 60 THEN 1 ELSE 0 END AS is_delayed, speed_kmh, occupancy
FROM (SELECT *, CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799
                     THEN make_timestamp("timestamp" * 1000000) END AS t FROM raw_telemetry)
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_one_fact_per_lake_row(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    facts = lake.build_facts_from_raw_lake(spark, root)
    assert_same_rows(rows_of_spark(facts.drop("ingestion_ts")), rows_of_duck(duck(root), FACTS_SQL))


@pytest.fixture()
def stored(spark, sf001):
    """The sample lake with every seventh row repeated."""
    rows = spark.read.parquet(f"{sf001}/raw_telemetry.parquet")
    return rows.union(rows.where(F.pmod(F.xxhash64("vehicle_id", "timestamp"), F.lit(7)) == 0)).cache()


def counted(facts):
    return Counter(tuple(r) for r in facts.drop("ingestion_ts").collect())


def write(rows, path, files=3):
    rows.repartition(files).write.mode("append").partitionBy("ingest_date", "ingest_hour").parquet(path)


def read(spark, path):
    return spark.read.schema(lake_schema).parquet(path)


lake_schema = ("vehicle_id string, route_id string, trip_id string, timestamp long, lat double, lon double, speed_kmh int, delay_seconds int, "
               "occupancy int, event_time timestamp, delay_status string, ingest_time timestamp, ingest_date string, ingest_hour string")


def test_late_files_reruns_and_compaction(spark, stored, scratch):
    """Rows of one micro-batch may arrive in several files, some after the lake was rewritten."""
    whole, facts = f"{scratch}/whole", f"{scratch}/facts"
    lake.append_lake_facts(stored, whole)
    want = counted(read_fact_lake(spark, whole))
    parts = [stored.where(F.pmod(F.xxhash64("vehicle_id", "ingest_time", "lat"), F.lit(3)) == i) for i in range(3)]
    write(parts[0], f"{scratch}/lake1")
    lake.append_lake_facts(read(spark, f"{scratch}/lake1"), facts)
    lake.append_lake_facts(read(spark, f"{scratch}/lake1"), facts)
    assert read_fact_lake(spark, facts).count() == parts[0].count()
    write(parts[1], f"{scratch}/lake1")
    # Compaction before the new rows have facts: the same rows in other files.
    write(read(spark, f"{scratch}/lake1"), f"{scratch}/lake2", files=1)
    lake.append_lake_facts(read(spark, f"{scratch}/lake2"), facts)
    write(parts[2], f"{scratch}/lake2")
    for _ in range(2):
        lake.append_lake_facts(read(spark, f"{scratch}/lake2"), facts)
        assert counted(read_fact_lake(spark, facts)) == want


def test_a_write_that_survived_in_part_is_completed(spark, stored, scratch):
    facts = f"{scratch}/facts"
    lake.append_lake_facts(stored, facts)
    want = counted(read_fact_lake(spark, facts))
    files = sorted(glob.glob(f"{facts}/service_date=*/*.parquet"))
    for path in files[::3]:
        os.remove(path)
    assert counted(read_fact_lake(spark, facts)) != want
    lake.append_lake_facts(stored, facts)
    assert counted(read_fact_lake(spark, facts)) == want
    assert read_fact_lake(spark, facts).select("ingestion_ts").distinct().count() == 2
