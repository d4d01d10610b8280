"""Telemetry topic sources: the Kafka topic, or a retained copy of it as a table.

Both yield the Kafka record columns (key, value, topic, partition, offset,
timestamp, timestampType), so every downstream transform is shared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from headway.sources.tables import TELEMETRY, table_path


def read_topic(spark: SparkSession, servers: str, topic: str,
               starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to a Kafka topic as a stream.

    ``latest`` (the default) starts at the end of the topic, skipping the
    backlog; a restarted query resumes from its checkpoint instead, and fails
    if the topic no longer holds the records it has yet to read.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the file system that holds it."""
    try:
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return fs.getFileStatus(hadoop_path).isDirectory()
    except Exception:  # no JVM gateway in this session: only local paths can be checked
        return os.path.isdir(path)


def stream_retained_topic(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A retained topic table under ``root`` read as a file stream from its first record.

    The table may be a folder of Parquet files (new files are picked up as
    they land) or a single Parquet file.
    """
    path = table_path(root, TELEMETRY)
    schema = spark.read.parquet(path).schema
    # Without this option a file older than a week, by its own date, is skipped.
    reader = spark.readStream.schema(schema).option("maxFileAge", "1000000d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    # A file stream watches a folder: watch the parent, keep only this file.
    return reader.option("pathGlobFilter", f"{TELEMETRY}.parquet").parquet(root)
