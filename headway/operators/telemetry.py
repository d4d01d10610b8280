"""Telemetry records -> decoded observations and raw telemetry rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions import delays, timekeys
from headway.functions.payload import parse_payload, payload_fault, payload_text
from headway.schemas import RAW_TELEMETRY_COLUMNS

RECORD_ID = ["partition", "offset"]


def decode_records(records: DataFrame, keep: list | None = None) -> DataFrame:
    """One row per record: ``keep`` columns (names or expressions), then the payload fields.

    A generator holds the parsed payload, so that later filters on its fields
    do not parse it again.
    """
    keep = list(keep if keep is not None else RECORD_ID)
    return records.select(*keep, F.inline_outer(F.array(parse_payload("value"))))


def observations(records: DataFrame, keep: list | None = None) -> DataFrame:
    """Decoded records plus ``event_time`` from the epoch-seconds field."""
    decoded = decode_records(records, keep)
    return decoded.withColumn("event_time", timekeys.event_time("timestamp"))


def raw_telemetry(records: DataFrame, ingest_time: Column | datetime | None = None,
                  keep: list[str] | None = None) -> DataFrame:
    """Raw telemetry rows: payload, event time, stream status and arrival keys.

    ``ingest_time`` defaults to the record's broker timestamp (a batch backfill
    files each record under its arrival hour); a streaming ingest passes the
    micro-batch processing time instead.
    """
    keep = list(keep or [])
    obs = observations(records.withColumnRenamed("timestamp", "_arrival"), keep=keep + ["_arrival"])
    if ingest_time is None:
        stamp = F.col("_arrival")
    elif isinstance(ingest_time, Column):
        stamp = ingest_time
    else:
        stamp = F.lit(ingest_time).cast("timestamp")
    out = (
        obs.withColumn("delay_status", delays.stream_delay_status("delay_seconds"))
        .withColumn("ingest_time", stamp)
        .withColumn("ingest_date", timekeys.date_key(timekeys.local_date("ingest_time")))
        .withColumn("ingest_hour", timekeys.hour_key(timekeys.local_hour("ingest_time")))
    )
    return out.select(*keep, *RAW_TELEMETRY_COLUMNS)


def payload_faults(records: DataFrame) -> DataFrame:
    """Records whose payload is not a fully readable telemetry object.

    A payload is faulty when it is NULL, empty or blank, not valid JSON, not a
    JSON object, or holds a field value that does not fit its type.  Missing
    keys, JSON nulls, unknown keys and numbers sent for text fields are fine.
    """
    text = payload_text("value")
    parsed = records.select(
        "partition",
        "offset",
        F.col("timestamp").alias("arrival"),
        text.alias("raw_text"),
        (parse_payload("value").isNull() | payload_fault("value").isNotNull()).alias("_faulty"),
    )
    return parsed.where("_faulty").select("partition", "offset", "arrival", "raw_text")
