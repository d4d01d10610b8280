"""Small made-up inputs for the tests: topic records, fact rows and feed files."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from headway.schemas import FACTS

RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamptype", T.IntegerType()),
    ]
)
ARRIVAL = dt.datetime(2024, 1, 1, 8, 0, 5)


def payload(**fields) -> str:
    return json.dumps(fields)


def records(spark: SparkSession, payloads: list, arrivals: list | None = None) -> DataFrame:
    """One made-up topic record per payload text (None for a NULL value)."""
    rows = []
    for i, text in enumerate(payloads):
        arrival = arrivals[i] if arrivals else ARRIVAL
        value = None if text is None else text.encode("utf-8")
        rows.append((None, value, "vehicle_telemetry", 0, i, arrival, 0))
    return spark.createDataFrame(rows, RECORD)


def facts(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Made-up fact rows; missing columns are NULL."""
    names = [f.name for f in FACTS.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], FACTS)


def landed(spark: SparkSession, files: list[tuple[str, str, str]]) -> DataFrame:
    """Made-up landed feed members: (ingestion_date, file_name, content)."""
    rows = [(dt.date.fromisoformat(d), name, text) for d, name, text in files]
    return spark.createDataFrame(rows, "ingestion_date date, file_name string, content string")
