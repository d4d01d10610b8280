"""Readers for timetable feed files landed as plain files.

Landed members are files ``<root>/ingestion_date=<yyyy-MM-dd>/<name>``; a
member may also be a folder ``<name>`` or ``file_name=<name>`` holding the
file.  :func:`read_landed_folder` reads each file whole, as one row, into
the (ingestion_date, file_name, content) shape every feed job takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.schemas import FEED_MEMBERS

_DATE = r"ingestion_date=(\d{4}-\d{2}-\d{2})"
_NAME = r"/(?:file_name=)?(routes\.txt|stops\.txt|trips\.txt|calendar\.txt)(/|$)"


def read_landed_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every landed feed member under ``root`` as (ingestion_date, file_name, content).

    ``wholetext`` keeps each file as a single value, so quoted line breaks,
    the header line and the byte-order mark stay where the file has them.
    """
    files = spark.read.text(root, wholetext=True, recursiveFileLookup=True).select(
        F.col("value").alias("content"), F.col("_metadata.file_path").alias("_path")
    )
    return files.select(
        F.try_to_date(F.regexp_extract("_path", _DATE, 1), "yyyy-MM-dd").alias("ingestion_date"),
        F.regexp_extract("_path", _NAME, 1).alias("file_name"),
        "content",
    ).where(F.col("file_name").isin(list(FEED_MEMBERS)) & F.col("ingestion_date").isNotNull())


def read_landed_lines(spark: SparkSession, root: str, file_name: str = "stop_times.txt") -> DataFrame:
    """Every line of one member as (ingestion_date, line_no, line), for files too large to read whole.

    A large file is split over many tasks.  ``line_no`` rises from split to split, so
    the header has the least, but it leaves gaps.  Quoted line breaks are not supported.
    """
    lines = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", f"*{file_name}*").text(root)
    in_task = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    # A split starts at its byte position, and it has fewer lines than bytes.
    return lines.select(
        F.try_to_date(F.regexp_extract("_metadata.file_path", _DATE, 1), "yyyy-MM-dd").alias("ingestion_date"),
        (F.col("_metadata.file_block_start") + in_task).alias("line_no"),
        F.col("value").alias("line"),
    ).where(F.col("ingestion_date").isNotNull())
