"""Facts from the stored raw telemetry lake, each stored row exactly once.

Lake rows have no identity, equal rows all count, and compaction moves them to
other files.  So every fact carries where it came from: the arrival hour and a hash of the
lake row.  These columns lie in the same files as the facts, which makes the fact
table its own record of progress: whatever part of a write survived a failure is
known to the next run, and nothing else has to be kept in step.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.functions import timekeys
from headway.operators.common import repeat_rows
from headway.operators.facts import facts_from_observations
from headway.schemas import FACTS
from headway.session import fresh_dir
from headway.sinks.parquet import append_partitioned
from headway.sources.tables import raw_lake, read_fact_lake, read_if_there

HOUR = ["ingest_date", "ingest_hour"]
LAKE_ROW = "lake_row"
ORIGIN = (*HOUR, LAKE_ROW)
# What a fact is made of; rows that agree in these give equal facts.
MEASURES = ["vehicle_id", "route_id", "timestamp", "delay_seconds", "speed_kmh", "occupancy"]
FACTS_WITH_ORIGIN = T.StructType(
    FACTS.fields + [*[T.StructField(c, T.StringType()) for c in HOUR], T.StructField(LAKE_ROW, T.LongType())]
)


def rows_without_fact(lake: DataFrame, facts: DataFrame | None) -> DataFrame:
    """Lake rows (measures and origin) that have no fact yet, equal rows counted.

    Arrival hours are compared by their number of rows first, which reads no other
    column.  Only an hour that has grown since its facts were made is compared row by row,
    and there equal rows are counted before they are shuffled.
    """
    rows = lake.select(*MEASURES, *HOUR, F.xxhash64(*MEASURES, "ingest_time").alias(LAKE_ROW))
    if facts is None:
        return rows
    count = lambda df, name: df.groupBy(*HOUR).agg(F.count(F.lit(1)).alias(name))
    hours = count(lake, "held").join(count(facts, "done"), HOUR, "left")
    unseen = rows.join(hours.where("done is null"), HOUR, "left_semi")
    grown = hours.where("held > done")
    now = rows.join(grown, HOUR, "left_semi").groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
    before = facts.join(grown, HOUR, "left_semi").groupBy(*ORIGIN).agg(F.count(F.lit(1)).alias("made"))
    late = now.join(before, list(ORIGIN), "left").withColumn("n", F.col("n") - F.coalesce("made", F.lit(0)))
    return unseen.unionByName(repeat_rows(late.select(*rows.columns, "n"), "n"))


def append_lake_facts(lake: DataFrame, path: str, tz: str = "UTC", now: datetime | None = None) -> None:
    """Append a fact for every lake row that has none yet to the fact table at ``path``.

    Facts lie under their event date, those without one in their own partition.  A rerun over
    an unchanged lake adds nothing, and rows may come late, in any file and with any arrival
    time.  Hours that have left the lake keep their facts.  One run at a time may write to a table.
    """
    stored = read_if_there(lake.sparkSession, path, FACTS_WITH_ORIGIN)
    rows = rows_without_fact(lake, None if stored is None else stored.select(*ORIGIN))
    obs = rows.withColumn("event_time", timekeys.event_time("timestamp"))
    append_partitioned(facts_from_observations(obs, tz=tz, now=now, keep=ORIGIN), path, ["service_date"])


def build_facts_from_raw_lake(spark: SparkSession, root: str, path: str | None = None, tz: str = "UTC",
                              now: datetime | None = None) -> DataFrame:
    """Bring the fact table at ``path`` (default: a new one) up to date with the stored lake; return it."""
    path = path or f"{fresh_dir(spark, 'lake-facts')}/delay_facts"
    append_lake_facts(raw_lake(spark, root), path, tz=tz, now=now)
    return read_fact_lake(spark, path)
