"""Structured Streaming jobs over the telemetry topic.

Every job is a function of a streaming DataFrame of topic records, so the
same code runs on the Kafka source (:func:`headway.sources.topic.read_topic`)
and on a retained copy of the topic read as a file stream.  Production runs
use a 10 second processing-time trigger; the ``(spark, root)`` entry points
run one ``availableNow`` pass over a retained table into a fresh folder under
the session's checkpoint directory and return the resulting table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headway.operators import performance
from headway.operators.facts import facts_from_observations
from headway.operators.telemetry import observations, raw_telemetry
from headway.schemas import PERFORMANCE_COLUMNS, RAW_TELEMETRY, RAW_TELEMETRY_COLUMNS
from headway.session import fresh_dir, shared_dir
from headway.sinks.parquet import overwrite_partitioned
from headway.sources.topic import read_topic, stream_retained_topic
from headway.streaming import disruptions, positions

MICRO_BATCH = "10 seconds"


def _trigger(writer, available_now: bool, interval: str = MICRO_BATCH):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


# ------------------------------------------------------------------ raw ingest


def start_raw_ingest(records: DataFrame, raw_path: str, checkpoint: str,
                     available_now: bool = False, interval: str = MICRO_BATCH) -> StreamingQuery:
    """Append decoded telemetry to the raw lake, partitioned by arrival date and hour.

    ingest_time is the processing time of the micro-batch.  The checkpoint
    and the file sink's log make each record land exactly once across
    restarts; late, repeated and unreadable records are all kept.
    """
    raw = raw_telemetry(records, ingest_time=F.current_timestamp())
    writer = (
        raw.writeStream.format("parquet")
        .option("path", raw_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("ingest_date", "ingest_hour")
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


def read_raw_lake(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw lake; the declared schema keeps the arrival keys as text."""
    return spark.read.schema(RAW_TELEMETRY).parquet(raw_path).select(*RAW_TELEMETRY_COLUMNS)


def _ingest(spark: SparkSession, records: DataFrame, name: str) -> DataFrame:
    base = fresh_dir(spark, name)
    start_raw_ingest(records, f"{base}/raw", f"{base}/_checkpoint", available_now=True).awaitTermination()
    return read_raw_lake(spark, f"{base}/raw")


def ingest_telemetry_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream every retained record into the raw lake; return the lake."""
    return _ingest(spark, stream_retained_topic(spark, root), "raw-telemetry")


def tail_topic(spark: SparkSession, servers: str, topic: str, raw_path: str, checkpoint: str) -> StreamingQuery:
    """Ingest only records that reach the Kafka topic after the query first starts."""
    return start_raw_ingest(read_topic(spark, servers, topic, "latest"), raw_path, checkpoint)


# ------------------------------------------------------------ live aggregates


def start_live_performance(records: DataFrame, table_path: str, checkpoint: str,
                           available_now: bool = False, interval: str = MICRO_BATCH) -> StreamingQuery:
    """Hourly route performance kept current from the stream.

    A stateful streaming aggregation holds one row of running sums per route
    hour (bounded by routes x hours, not by records); there is no watermark,
    so a record counts however late it arrives.  In update mode each
    micro-batch emits only the route hours it changed, which
    :func:`merge_route_hours` folds into just the service_date partitions
    they belong to, so a trigger never rewrites the whole history.
    """
    facts = facts_from_observations(observations(records, keep=[]), now=F.current_timestamp())
    perf = performance.route_hour_performance(facts)

    def publish(batch: DataFrame, epoch: int) -> None:
        merge_route_hours(batch, table_path)

    writer = (
        perf.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


def merge_route_hours(changed: DataFrame, table_path: str) -> None:
    """Replace changed route hours in the performance table, one date partition at a time.

    Rows of the touched dates that did not change are carried over; the
    merged dates are checkpointed (to the session's checkpoint folder) before
    their partitions are overwritten, since the write replaces files the
    merge reads.  Replaying a micro-batch gives the same table.
    """
    from headway.plans.refresh import read_performance

    spark = changed.sparkSession
    keys = ["route_id", "service_date", "service_hour"]
    changed = changed.select(*PERFORMANCE_COLUMNS)
    try:
        current = read_performance(spark, table_path)
        current.schema  # resolves the listing; fails when the table does not exist yet
    except AnalysisException:
        current = None
    if current is None:
        merged = changed
    else:
        dates = changed.select("service_date").distinct()
        touched = current.join(dates, current["service_date"].eqNullSafe(dates["service_date"]), "left_semi")
        kept = touched.join(
            changed.select(*keys),
            [touched[k].eqNullSafe(changed[k]) for k in keys],
            "left_anti",
        )
        merged = kept.unionByName(changed)
    shared_dir(spark)  # make sure a checkpoint folder is set
    merged = merged.checkpoint(eager=True)
    overwrite_partitioned(merged, table_path, ["service_date"], dynamic=True)


def live_route_hour_performance(spark: SparkSession, root: str) -> DataFrame:
    """Live route performance over a retained topic table, run to the end of the table."""
    from headway.plans.refresh import read_performance

    base = fresh_dir(spark, "live-performance")
    start_live_performance(
        stream_retained_topic(spark, root), f"{base}/table", f"{base}/_checkpoint", available_now=True
    ).awaitTermination()
    return read_performance(spark, f"{base}/table")


def start_vehicle_positions(records: DataFrame, table_path: str, checkpoint: str,
                            available_now: bool = False, interval: str = MICRO_BATCH) -> StreamingQuery:
    """Each vehicle's latest position, upserted as records arrive; ``positions.read_positions`` reads the table.

    The state is one row per vehicle (the fleet bounds it): a streaming
    ``max`` over a struct ordered by event time, then arrival, partition and
    offset, so a late record replaces the row only if it wins that order.  A trigger
    writes only the vehicles it changed.
    """
    latest = positions.latest_positions(records)

    def publish(batch: DataFrame, epoch: int) -> None:
        positions.add_positions(batch, table_path, epoch)

    writer = (
        latest.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


def vehicle_last_position(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle's latest position over a retained topic table, run to the end of the table."""
    base = fresh_dir(spark, "vehicle-positions")
    start_vehicle_positions(
        stream_retained_topic(spark, root), f"{base}/table", f"{base}/_checkpoint", available_now=True
    ).awaitTermination()
    return positions.read_positions(spark, f"{base}/table")


def detect_route_disruptions(spark: SparkSession, root: str, min_obs: int = 5, threshold: float = 0.5) -> DataFrame:
    """Disruption alerts of a retained topic table, streamed to its end.

    Windows that the last records leave open are closed from the stream's state, as
    nothing can follow in an ended table.
    """
    base = fresh_dir(spark, "disruptions")
    table, checkpoint = f"{base}/alerts", f"{base}/_checkpoint"
    disruptions.start_disruption_alerts(
        stream_retained_topic(spark, root), table, checkpoint, min_obs, threshold, available_now=True
    ).awaitTermination()
    emitted = spark.read.schema(disruptions.ALERT_SCHEMA).parquet(table)
    return emitted.unionByName(disruptions.open_window_alerts(spark, checkpoint, min_obs, threshold))
