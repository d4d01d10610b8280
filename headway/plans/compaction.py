"""Merging the raw lake's many small files without a moment in which a reader sees half of it.

A compacted lake is a folder of versions.  A run writes a new one, compares every
partition with the rows it came from, and only then names it the current version, which is a
single small write.  A run that fails before that leaves the lake as it was.  Earlier
versions stay for readers that still use them, until the storage's own rules remove them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.session import fresh_dir
from headway.sources.tables import raw_lake, read_if_there

HOUR = ["ingest_date", "ingest_hour"]
VERSION = T.StructType([T.StructField("version", T.LongType()), T.StructField("folder", T.StringType()), T.StructField("schema", T.StringType())])
MB = 1024 * 1024


class CompactionError(RuntimeError):
    """A compacted partition doesn't hold the rows it was made from."""


def _current(spark: SparkSession, lake: str):
    versions = read_if_there(spark, f"{lake}/versions/*", VERSION)
    return versions and versions.orderBy(F.desc("version")).first()


def read_compacted_lake(spark: SparkSession, lake: str) -> DataFrame:
    """The current version of a compacted lake, with the columns it was written from."""
    current = _current(spark, lake)
    if current is None:
        raise FileNotFoundError(f"{lake} holds no compacted version")
    schema = T.StructType.fromJson(json.loads(current["schema"]))
    return spark.read.schema(schema).parquet(f"{lake}/{current['folder']}").select(*schema.names)


def fingerprints(rows: DataFrame) -> DataFrame:
    """For each partition its number of rows and a sum over their hashes, which no order changes.

    Repeated rows count as often as they occur, unlike in an exclusive or.
    """
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in sorted(rows.columns)]).cast("decimal(20,0)")
    return rows.groupBy(*HOUR).agg(F.count(F.lit(1)).alias("rows"), F.sum(row_hash).alias("fingerprint"))


def file_counts(rows: DataFrame, max_file_mb: float) -> DataFrame:
    """How many files each partition needs, from its share of the bytes of the files it lies in now."""
    in_file = rows.groupBy(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"), *HOUR).agg(F.count(F.lit(1)).alias("n"))
    whole = in_file.groupBy("file").agg(F.sum("n").alias("all"))
    bytes_here = F.sum(F.col("size") * F.col("n") / F.col("all"))
    return in_file.join(whole, "file").groupBy(*HOUR).agg(F.greatest(F.ceil(bytes_here / (max_file_mb * MB)), F.lit(1)).alias("parts"))


def compact(rows: DataFrame, lake: str, max_file_mb: float = 128) -> DataFrame:
    """Make ``rows``, read from Parquet files, the current version of ``lake``; return what each partition holds.

    A partition has one file unless that would be larger than ``max_file_mb``.  Every column stays as it
    is.  Of two runs at once the later one to finish fails.
    """
    spark = rows.sparkSession
    current = _current(spark, lake)
    folder = f"data-{uuid.uuid4().hex[:12]}"
    part = F.pmod(F.xxhash64(*rows.columns), "parts").alias("part")
    counts = file_counts(rows, max_file_mb)
    tasks = counts.agg(F.sum("parts")).first()[0] or 1
    dealt = rows.join(counts, HOUR).select(*rows.columns, part)
    # A fixed number of tasks, as adaptive execution would merge the parts of a large partition again.
    dealt.repartition(int(tasks), *HOUR, "part").drop("part").write.partitionBy(*HOUR).parquet(f"{lake}/{folder}")

    stored = spark.read.schema(rows.schema).parquet(f"{lake}/{folder}")
    before, after = fingerprints(rows), fingerprints(stored)
    changed = before.exceptAll(after).union(after.exceptAll(before)).select(*HOUR).first()
    if changed:
        raise CompactionError(f"partition {changed['ingest_date']} {changed['ingest_hour']} differs from its source; the lake was left as it was")
    number = current["version"] + 1 if current else 1
    version = spark.createDataFrame([(number, folder, rows.schema.json())], VERSION)
    version.coalesce(1).write.parquet(f"{lake}/versions/{number:08d}")

    files = F.count_distinct("_metadata.file_path").alias("files")
    return stored.groupBy(*HOUR).agg(F.count(F.lit(1)).alias("rows"), files)


def compact_raw_lake(spark: SparkSession, root: str, lake: str | None = None, max_file_mb: float = 128) -> DataFrame:
    """Compact the stored raw telemetry lake into ``lake`` (default: a new one): rows and files of each arrival hour."""
    return compact(raw_lake(spark, root), lake or f"{fresh_dir(spark, 'compact-lake')}/raw_telemetry", max_file_mb)
