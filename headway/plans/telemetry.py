"""Jobs over the retained telemetry topic.

Every job takes the folder holding the tables and returns a DataFrame; jobs
that store their result have a ``write_*`` or ``run_*`` companion.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions import delays, timekeys
from headway.functions.payload import encode_payload
from headway.operators import facts as facts_ops
from headway.operators import fleet, quality
from headway.operators.telemetry import decode_records, observations, payload_faults, raw_telemetry
from headway.schemas import PAYLOAD_FIELDS
from headway.sinks.parquet import append_partitioned, overwrite_partitioned, stored
from headway.sources.tables import telemetry_records


def decode_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Each record's partition and offset with its eight decoded payload fields."""
    return decode_records(telemetry_records(spark, root), keep=["partition", "offset"])


def telemetry_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Each record's epoch field and its event-time instant (NULL outside years 1-9999)."""
    obs = observations(telemetry_records(spark, root), keep=["partition", "offset"])
    return obs.select("partition", "offset", F.col("timestamp").alias("epoch"), "event_time")


def local_service_day(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """Each record's event time with its service date and hour in ``tz``."""
    obs = observations(telemetry_records(spark, root), keep=["partition", "offset"])
    return obs.select(
        "partition",
        "offset",
        "event_time",
        timekeys.local_date("event_time", tz).alias("service_date"),
        timekeys.local_hour("event_time", tz).alias("service_hour"),
    )


def stream_delay_status(spark: SparkSession, root: str) -> DataFrame:
    """Each record's delay labelled with the raw stream's status rule."""
    obs = decode_records(telemetry_records(spark, root), keep=["partition", "offset"])
    return obs.select(
        "partition", "offset", "delay_seconds",
        delays.stream_delay_status("delay_seconds").alias("delay_status"),
    )


def fact_delay_status(spark: SparkSession, root: str) -> DataFrame:
    """Each record's delay labelled with the fact table's status rule and delayed flag."""
    obs = decode_records(telemetry_records(spark, root), keep=["partition", "offset"])
    return obs.select(
        "partition", "offset", "delay_seconds",
        delays.fact_delay_status("delay_seconds").alias("delay_status"),
        delays.is_delayed("delay_seconds").alias("is_delayed"),
    )


def backfill_raw_telemetry(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Raw telemetry rebuilt in batch in the lake at ``path``, each record filed under its broker arrival hour."""
    return stored(raw_telemetry(telemetry_records(spark, root), keep=["partition", "offset"]), write_raw_backfill, path, "raw_telemetry")


def write_raw_backfill(raw: DataFrame, path: str) -> None:
    """Store backfilled raw telemetry, replacing only the arrival hours it rebuilds."""
    overwrite_partitioned(raw, path, ["ingest_date", "ingest_hour"], dynamic=True)


def build_delay_facts(spark: SparkSession, root: str, tz: str = "UTC",
                      now: datetime | None = None, path: str | None = None) -> DataFrame:
    """One delay fact per telemetry record, appended to the table at ``path``; ingestion_ts is ``now`` (the run start).

    Every run appends all records; ``build_delay_facts_incremental`` adds each of them once.
    """
    obs = observations(telemetry_records(spark, root), keep=[])
    return stored(facts_ops.facts_from_observations(obs, tz=tz, now=now), append_delay_facts, path, "delay_facts")


def append_delay_facts(facts: DataFrame, path: str) -> None:
    """Append facts to the lake under service_date (NULL dates get their own partition)."""
    append_partitioned(facts, path, ["service_date"])


def quarantine_malformed_telemetry(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Records whose payload is not a fully readable telemetry object, added to the quarantine table at ``path``."""
    return stored(payload_faults(telemetry_records(spark, root)), write_quarantine, path, "quarantine")


def write_quarantine(faults: DataFrame, path: str) -> None:
    """Store quarantined records by arrival date for inspection; ingest still keeps them."""
    dated = faults.withColumn("arrival_date", timekeys.local_date("arrival"))
    append_partitioned(dated, path, ["arrival_date"])


def late_event_filing(spark: SparkSession, root: str) -> DataFrame:
    """Records per arrival date and event date, with the largest arrival lag."""
    return quality.late_event_filing(telemetry_records(spark, root))


def approx_arrival_lag_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p99 and p99.9 arrival lag per arrival date."""
    return quality.arrival_lag_percentiles(telemetry_records(spark, root))


def approx_distinct_vehicles_route_hour(spark: SparkSession, root: str, method: str = "exact") -> DataFrame:
    """Distinct vehicles per route and hour: exact by default, or a HyperLogLog++ sketch."""
    return quality.approx_distinct_vehicles(telemetry_records(spark, root), method=method)


def delay_rule_bands(spark: SparkSession, root: str) -> DataFrame:
    """Records per combination of the three delay rules, NULL delays counted apart."""
    return quality.delay_rule_bands(telemetry_records(spark, root))


def duplicate_messages(spark: SparkSession, root: str) -> DataFrame:
    """Payloads received more than once, with copies and first and last arrival."""
    return quality.duplicate_messages(telemetry_records(spark, root))


def telemetry_quality_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly quality profile by arrival hour: unreadable, missing, bad epochs, late, repeats."""
    return quality.quality_by_arrival_hour(telemetry_records(spark, root))


def vehicle_reporting_gaps(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Silences of more than ``gap_minutes`` in a vehicle's reports within a service day."""
    return fleet.vehicle_reporting_gaps(telemetry_records(spark, root), gap_minutes)


def route_disruption_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Disruption alert windows merged into incidents per route."""
    from headway.streaming.disruptions import disruption_windows

    return fleet.disruption_incidents(disruption_windows(telemetry_records(spark, root)))


def replay_telemetry_to_topic(spark: SparkSession, root: str, servers: str | None = None,
                              topic: str = "vehicle_telemetry") -> DataFrame:
    """Stored telemetry re-encoded as keyless JSON messages, published to ``topic`` if ``servers`` are given."""
    decoded = decode_records(telemetry_records(spark, root), keep=[])
    messages = decoded.select(encode_payload(PAYLOAD_FIELDS).alias("value"))
    if servers:
        publish_topic(messages, servers, topic)
    return messages


def publish_topic(messages: DataFrame, servers: str, topic: str) -> None:
    """Send each ``value`` to a Kafka topic with no message key."""
    (
        messages.select("value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
