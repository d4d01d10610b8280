"""Readers for the tables the jobs start from.

A table lives at ``<root>/<name>.parquet`` (a Parquet file or folder).  The
readers return plain DataFrames; filters and projections applied later are
pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from headway.schemas import FACTS

TELEMETRY = "telemetry_messages"
DELAY_FACTS = "delay_facts"
FEED_ARCHIVES = "feed_archives"
LANDED_FEED_FILES = "landed_feed_files"
RAW_LAKE = "raw_telemetry"
LANDED_STOP_TIMES = "landed_stop_time_lines"


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table under ``root`` as a DataFrame."""
    return spark.read.parquet(table_path(root, name))


def telemetry_records(spark: SparkSession, root: str) -> DataFrame:
    """The retained telemetry topic: key, value, topic, partition, offset, timestamp."""
    return read_table(spark, root, TELEMETRY)


def delay_facts(spark: SparkSession, root: str) -> DataFrame:
    """The delay fact table with its declared schema."""
    return read_table(spark, root, DELAY_FACTS).select(*[c.name for c in FACTS.fields])


def read_fact_lake(spark: SparkSession, path: str) -> DataFrame:
    """A fact lake folder written partitioned by service_date.

    The schema is given so that the partition column keeps its date type and
    partition pruning applies to filters on service_date.
    """
    return spark.read.schema(FACTS).parquet(path).select(*[c.name for c in FACTS.fields])


def read_if_there(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def landed_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed feed members: ingestion_date, file_name, content (whole file text)."""
    return read_table(spark, root, LANDED_FEED_FILES)


def feed_archives(spark: SparkSession, root: str) -> DataFrame:
    """Delivered feed archives as a binary-file listing: path, modificationtime, length, content."""
    return read_table(spark, root, FEED_ARCHIVES)


def raw_lake(spark: SparkSession, root: str) -> DataFrame:
    """The stored raw telemetry lake, one row per record ingested."""
    return read_table(spark, root, RAW_LAKE)


def landed_stop_times(spark: SparkSession, root: str) -> DataFrame:
    """Landed stop times files by line: ingestion_date, line_no, line."""
    return read_table(spark, root, LANDED_STOP_TIMES)
