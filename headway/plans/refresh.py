"""Fact and route-performance jobs that write tables and keep progress between runs.

Each job writes to the paths it is given; when a caller gives none (as the
query registry does), it writes into a fresh folder under the session's
shared checkpoint directory and returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.operators.facts import facts_from_observations
from headway.operators.facts import run_start as facts_run_start
from headway.operators.telemetry import observations
from headway.plans.performance import performance_for_dates
from headway.schemas import FACTS, PERFORMANCE_COLUMNS
from headway.session import fresh_dir
from headway.sinks.parquet import append_partitioned, overwrite_partitioned
from headway.sources.tables import delay_facts, read_fact_lake, read_if_there, telemetry_records

# Facts are stored with the record they come from; readers of the fact columns don't see these.
RECORD_ID = ["topic_partition", "topic_offset"]
FACTS_WITH_RECORD = T.StructType([*FACTS.fields, T.StructField("topic_partition", T.IntegerType()), T.StructField("topic_offset", T.LongType())])
OFFSET_RANGE = 1_000_000

PERFORMANCE_SCHEMA = T.StructType(
    [
        T.StructField("route_id", T.StringType()),
        T.StructField("service_date", T.StringType()),
        T.StructField("service_hour", T.StringType()),
        T.StructField("total_observations", T.LongType()),
        *[T.StructField(c, T.DoubleType()) for c in PERFORMANCE_COLUMNS[4:]],
    ]
)


def read_performance(spark: SparkSession, path: str) -> DataFrame:
    """The performance table with its text date and hour keys kept as text."""
    return spark.read.schema(PERFORMANCE_SCHEMA).parquet(path).select(*PERFORMANCE_COLUMNS)


# ---------------------------------------------------------------- delay facts


def start_fact_stream(records: DataFrame, facts_path: str, checkpoint: str, tz: str = "UTC",
                      available_now: bool = True, interval: str = "10 seconds",
                      run_start: dt.datetime | None = None):
    """Streaming query turning telemetry records into facts, each record exactly once.

    The checkpoint remembers which records were processed and the file sink's
    log commits every micro-batch atomically, so reruns and restarts add
    nothing twice.  Facts are filed by event date: a late record lands in its
    event date's partition while earlier partitions keep their files.
    ingestion_ts is the start of the run that added the row: ``run_start``
    (by default, now) for a bounded ``availableNow`` run, the micro-batch
    time for a continuous stream.
    """
    if available_now:
        stamp = F.lit(run_start or facts_run_start()).cast("timestamp")
    else:
        stamp = F.current_timestamp()
    facts = facts_from_observations(observations(records, keep=[]), tz=tz, now=stamp)
    writer = (
        facts.writeStream.format("parquet")
        .option("path", facts_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("service_date")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def records_without_fact(records: DataFrame, facts: DataFrame | None) -> DataFrame:
    """Topic records (value and record id) that have no fact yet, each once.

    Offsets are compared by range first, which reads no payload.  Most ranges are
    wholly new or wholly done.  Only where a range has grown, or holds a record in several
    copies, are its records compared one by one.
    """
    rows = records.select("value", F.col("partition").alias("topic_partition"), F.col("offset").alias("topic_offset"))
    span = ["topic_partition", F.floor(F.col("topic_offset") / OFFSET_RANGE).alias("offset_range")]
    once = rows.groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("copies"))
    ranges = once.groupBy(*span).agg(F.count(F.lit(1)).alias("held"), F.max("copies").alias("copies"))
    if facts is None:
        ranges = ranges.withColumn("done", F.lit(0).cast("long"))
    else:
        ranges = ranges.join(facts.groupBy(*span).agg(F.count(F.lit(1)).alias("done")), ["topic_partition", "offset_range"], "left")
        ranges = ranges.fillna(0, ["done"])
    keys = ["topic_partition", "offset_range"]
    rows = rows.select("*", span[1])
    new = rows.join(ranges.where("done = 0 and copies = 1"), keys, "left_semi")
    mixed = rows.join(ranges.where("held > done and (done > 0 or copies > 1)"), keys, "left_semi").dropDuplicates(RECORD_ID)
    if facts is not None:
        mixed = mixed.join(facts, RECORD_ID, "left_anti")
    return new.unionByName(mixed).drop("offset_range")


def build_delay_facts_incremental(spark: SparkSession, root: str, tz: str = "UTC", facts_path: str | None = None,
                                  run_start: dt.datetime | None = None) -> DataFrame:
    """Bring the fact lake up to date with every retained record that has no fact yet; return the lake.

    Each fact is stored with its record's partition and offset, so the lake itself says what was
    done: however the topic's files grow, are merged or copied, and wherever an earlier run
    stopped, each record becomes one fact.  One run at a time may write to a lake.
    """
    facts_path = facts_path or f"{fresh_dir(spark, 'delay-facts')}/facts"
    stored = read_if_there(spark, facts_path, FACTS_WITH_RECORD)
    records = records_without_fact(telemetry_records(spark, root), None if stored is None else stored.select(*RECORD_ID))
    facts = facts_from_observations(observations(records, keep=RECORD_ID), tz=tz, now=run_start, keep=tuple(RECORD_ID))
    append_partitioned(facts, facts_path, ["service_date"])
    return read_fact_lake(spark, facts_path)


def refresh_route_performance(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Telemetry -> facts (exactly once per record), then route performance, in that order.

    Only the service dates that received facts in this run are recomputed,
    each from all of its facts, and only their partitions are replaced; the
    first run therefore builds every date.  New facts are found by their
    ingestion_ts (the run's micro-batch times), which Parquet statistics let
    the scan skip older files for.  Facts are keyed in UTC, so a stored
    service_date is the performance table's date.
    """
    lake = lake or fresh_dir(spark, "transit-lake")
    facts_path = f"{lake}/delay_facts"
    marker = f"{lake}/_checkpoints/route_performance_current_through"
    run_start = facts_run_start()
    facts = build_delay_facts_incremental(
        spark, root, facts_path=facts_path, run_start=run_start,
    )
    perf_path = f"{lake}/route_performance"
    since = _read_marker(spark, marker)
    if since is None:
        # First run: every date is new, so build the whole table.
        overwrite_partitioned(performance_for_dates(facts, None), perf_path, ["service_date"])
    else:
        # Dates of facts appended since the last completed refresh (also
        # those of a run that stopped before updating performance).
        touched = [
            None if row["service_date"] is None else row["service_date"].isoformat()
            for row in facts.where(F.col("ingestion_ts") > F.lit(since))
            .select("service_date").distinct().collect()
        ]
        if touched:
            refreshed = performance_for_dates(facts, touched)
            overwrite_partitioned(refreshed, perf_path, ["service_date"], dynamic=True)
    spark.createDataFrame([(run_start,)], "current_through timestamp").write.mode("overwrite").parquet(marker)
    return read_performance(spark, perf_path)


def compact_fact_lake(spark: SparkSession, stream_lake: str, table_path: str,
                      dates: Iterable[str | None] | None = None) -> DataFrame:
    """Copy facts of the chosen service dates from a stream-owned lake into a compact table.

    A checkpointed fact stream leaves a few files per micro-batch and date,
    and its folder must not be rewritten in place (readers trust the sink's
    log).  This copies the chosen dates (all by default) into a batch-owned
    table, rebalanced so each date gets a few well-sized files, replacing
    only those dates there.  Partition pruning keeps the read to the dates
    asked for.
    """
    facts = read_fact_lake(spark, stream_lake)
    if dates is not None:
        chosen = list(dates)
        real = [d for d in chosen if d is not None]
        keep = F.col("service_date").isin([dt.date.fromisoformat(d) for d in real]) if real else F.lit(False)
        if any(d is None for d in chosen):
            keep = keep | F.col("service_date").isNull()
        facts = facts.where(keep)
    overwrite_partitioned(facts, table_path, ["service_date"], dynamic=True)
    return read_fact_lake(spark, table_path)


def _read_marker(spark: SparkSession, path: str):
    try:
        return spark.read.parquet(path).first()["current_through"]
    except AnalysisException:
        return None


def route_performance_partial_refresh(spark: SparkSession, root: str,
                                      dates: Iterable[str | None] | None = None,
                                      table_path: str | None = None) -> DataFrame:
    """Recompute the chosen UTC dates from all their facts and replace only those partitions.

    ``dates`` holds 'yyyy-MM-dd' texts and may hold None (facts without an
    event time).  By default every date present is refreshed.  Returns the
    refreshed rows read back from the table.
    """
    path = table_path or f"{fresh_dir(spark, 'route-performance')}/route_performance"
    facts = delay_facts(spark, root)
    chosen = None if dates is None else list(dates)
    overwrite_partitioned(performance_for_dates(facts, chosen), path, ["service_date"], dynamic=True)
    table = read_performance(spark, path)
    if chosen is None:
        return table
    real = [d for d in chosen if d is not None]
    keep = F.col("service_date").isin(real) if real else F.lit(False)
    if any(d is None for d in chosen):
        keep = keep | F.col("service_date").isNull()
    return table.where(keep)
