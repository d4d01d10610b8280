"""Data-quality and lateness profiles of the telemetry feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions import delays, timekeys
from headway.functions.payload import parse_payload, payload_text
from headway.operators.telemetry import observations


def late_event_filing(records: DataFrame) -> DataFrame:
    """Records per (arrival date, event date) with the largest arrival lag in seconds."""
    obs = observations(records, keep=[F.col("timestamp").alias("arrival")])
    return (
        obs.select(
            timekeys.local_date("arrival").alias("arrival_date"),
            timekeys.local_date("event_time").alias("service_date"),
            timekeys.lag_seconds("arrival", "event_time").alias("_lag"),
        )
        .groupBy("arrival_date", "service_date")
        .agg(F.count(F.lit(1)).alias("records"), F.max("_lag").alias("max_lag_seconds"))
    )


def arrival_lag_percentiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p99 and p99.9 arrival lag per arrival date (mergeable sketches)."""
    obs = observations(records, keep=[F.col("timestamp").alias("arrival")]).where(
        F.col("event_time").isNotNull()
    )
    q = F.percentile_approx("_lag", [0.5, 0.99, 0.999], accuracy)
    return (
        obs.select(
            timekeys.local_date("arrival").alias("arrival_date"),
            timekeys.lag_seconds("arrival", "event_time").alias("_lag"),
        )
        .groupBy("arrival_date")
        .agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
        .select(
            "arrival_date",
            "records",
            F.col("_q")[0].alias("p50_lag"),
            F.col("_q")[1].alias("p99_lag"),
            F.col("_q")[2].alias("p999_lag"),
        )
    )


def approx_distinct_vehicles(records: DataFrame, method: str = "exact", rsd: float = 0.02) -> DataFrame:
    """Records and the number of distinct vehicles per route and UTC hour.

    ``method="exact"`` (the default) counts distinct vehicles with Spark's
    two-level distinct aggregation: (route-hour, vehicle) pairs are folded
    map-side, then one partial count per route-hour and task is shuffled.  A
    route-hour's vehicles are bounded by the fleet, so this moves less data
    than shipping a sketch per route-hour and task, and it has no error.
    ``method="sketch"`` uses a HyperLogLog++ sketch with relative standard
    deviation ``rsd``, for groups whose cardinality is not bounded.
    """
    obs = observations(records, keep=[]).where(
        F.col("route_id").isNotNull() & F.col("event_time").isNotNull()
    )
    if method == "exact":
        vehicles = F.count_distinct("vehicle_id")
    elif method == "sketch":
        vehicles = F.approx_count_distinct("vehicle_id", rsd)
    else:
        raise ValueError(f"unknown method {method!r}; use 'exact' or 'sketch'")
    return (
        obs.select(
            "route_id",
            timekeys.local_date("event_time").alias("service_date"),
            timekeys.local_hour("event_time").alias("service_hour"),
            "vehicle_id",
        )
        .groupBy("route_id", "service_date", "service_hour")
        .agg(F.count(F.lit(1)).alias("observations"), vehicles.cast("double").alias("vehicles_est"))
    )


def delay_rule_bands(records: DataFrame) -> DataFrame:
    """Records per combination of the three delay rules, with NULL delays counted apart."""
    parsed = records.select(parse_payload("value")["delay_seconds"].alias("d"))
    return (
        parsed.select(
            delays.stream_delay_status("d").alias("stream_status"),
            delays.fact_delay_status("d").alias("fact_status"),
            delays.is_delayed("d").alias("is_delayed"),
            delays.on_time_flag("d").alias("on_time"),
            delays.severe_flag("d").alias("severe"),
            F.col("d").isNull().alias("_null"),
        )
        .groupBy("stream_status", "fact_status", "is_delayed", "on_time", "severe")
        .agg(F.count(F.lit(1)).alias("observations"), F.count_if("_null").alias("null_delays"))
    )


def _digest(value: str = "value") -> F.Column:
    """SHA-256 digest and length of the payload bytes: a 40-byte key for equal bytes."""
    return F.struct(F.unhex(F.sha2(value, 256)).alias("sha"), F.length(value).alias("bytes"))


def duplicate_messages(records: DataFrame) -> DataFrame:
    """Payload byte strings received more than once, with copies and arrival range.

    A first pass counts records per payload digest: 40 bytes per record, folded
    before the shuffle.  Only records whose digest repeats are then grouped by
    their exact bytes, and each surviving payload is decoded once.
    """
    present = records.where(F.col("value").isNotNull() & (F.length("value") > 0))
    repeated = present.groupBy(_digest().alias("_digest")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return _copies(present.withColumn("_digest", _digest()).join(repeated.select("_digest"), "_digest", "left_semi"))


def _copies(present: DataFrame) -> DataFrame:
    copies = (
        present.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_arrival"),
            F.max("timestamp").alias("last_arrival"),
        )
        .where(F.col("copies") >= 2)
    )
    parsed = parse_payload("value")
    return copies.select(
        payload_text("value").alias("value_text"),
        parsed["vehicle_id"].alias("vehicle_id"),
        parsed["timestamp"].alias("event_epoch"),
        "copies",
        "first_arrival",
        "last_arrival",
    )


def quality_by_arrival_hour(records: DataFrame, late_seconds: int = 600) -> DataFrame:
    """Hourly quality profile by arrival hour.

    ``repeated`` counts records whose non-NULL bytes equal those of an earlier
    record in (timestamp, partition, offset) order: per distinct payload,
    every record but the first.

    One scan decodes each payload and takes its SHA-256 digest and length
    (the grouping key for equal bytes, 40 bytes instead of a payload that may
    hold kilobytes).  Records are counted per (arrival hour, payload) with a
    map-side partial aggregation; a window over each payload's hours (one
    row per hour it arrived in, so the calendar bounds it) marks the hour of
    its first record; the counts are then summed per hour.
    """
    digest = F.when(F.col("value").isNotNull(), _digest())
    obs = observations(
        records,
        keep=[F.col("timestamp").alias("arrival"), "partition", "offset", digest.alias("_digest")],
    )
    decoded = [F.col(c) for c in ("vehicle_id", "route_id", "timestamp", "lat", "lon",
                                   "speed_kmh", "delay_seconds", "occupancy")]
    unreadable = F.lit(True)
    for c in decoded:
        unreadable = unreadable & c.isNull()
    lag_micros = F.unix_micros("arrival") - F.unix_micros("event_time")
    per_payload_hour = (
        obs.select(
            timekeys.utc_hour_start("arrival").alias("arrival_hour"),
            "_digest",
            F.struct("arrival", "partition", "offset").alias("_order"),
            unreadable.alias("_unreadable"),
            F.col("route_id").isNull().alias("_null_route"),
            F.col("delay_seconds").isNull().alias("_null_delay"),
            (F.col("timestamp").isNotNull() & F.col("event_time").isNull()).alias("_bad_epoch"),
            F.coalesce(lag_micros > late_seconds * 1_000_000, F.lit(False)).alias("_late"),
            F.coalesce(F.col("event_time") > F.col("arrival"), F.lit(False)).alias("_ahead"),
        )
        .groupBy("arrival_hour", "_digest")
        .agg(
            F.count(F.lit(1)).alias("_records"),
            F.count_if("_unreadable").alias("_unreadable"),
            F.count_if("_null_route").alias("_null_route"),
            F.count_if("_null_delay").alias("_null_delay"),
            F.count_if("_bad_epoch").alias("_bad_epoch"),
            F.count_if("_late").alias("_late"),
            F.count_if("_ahead").alias("_ahead"),
            F.min("_order").alias("_first"),
        )
    )
    hours_of_payload = Window.partitionBy("_digest")
    first_hour = F.col("_first") == F.min("_first").over(hours_of_payload)
    # Every record of a payload is a repeat except its first one; NULL values never repeat.
    repeats = F.when(F.col("_digest").isNull(), F.lit(0)).otherwise(
        F.col("_records") - F.when(first_hour, F.lit(1)).otherwise(F.lit(0))
    )
    return (
        per_payload_hour.withColumn("_repeats", repeats)
        .groupBy("arrival_hour")
        .agg(
            F.sum("_records").cast("long").alias("records"),
            F.sum("_unreadable").cast("long").alias("unreadable"),
            F.sum("_null_route").cast("long").alias("null_route"),
            F.sum("_null_delay").cast("long").alias("null_delay"),
            F.sum("_bad_epoch").cast("long").alias("bad_epoch"),
            F.sum("_late").cast("long").alias("late"),
            F.sum("_ahead").cast("long").alias("ahead"),
            F.sum("_repeats").cast("long").alias("repeated"),
        )
    )
