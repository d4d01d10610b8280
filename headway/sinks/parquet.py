"""Parquet writers for the lake tables.

Partitioned writes are preceded by a ``rebalance`` hint on the partition
column: adaptive execution then sizes the write tasks and splits a skewed
date, instead of every task writing a small file into every partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from headway.session import fresh_dir


def append_partitioned(df: DataFrame, path: str, by: list[str]) -> None:
    """Add rows under their partitions and keep every existing file."""
    df.hint("rebalance", *by).write.mode("append").partitionBy(*by).parquet(path)


def overwrite_partitioned(df: DataFrame, path: str, by: list[str], dynamic: bool = False) -> None:
    """Replace a partitioned table.

    Static (default) replaces the whole table; ``dynamic`` replaces only the
    partitions present in ``df`` and leaves the others as they were.
    """
    mode = "dynamic" if dynamic else "static"
    (
        df.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(*by)
        .parquet(path)
    )


def overwrite_snapshot(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned table."""
    df.write.mode("overwrite").parquet(path)


def stored(df: DataFrame, write: Callable[[DataFrame, str], None], path: str | None, name: str) -> DataFrame:
    """The table at ``path`` after ``write`` has put ``df`` there, with the columns of ``df``.

    Without a path it goes to a new folder under the session's checkpoint folder.
    """
    spark = df.sparkSession
    path = path or f"{fresh_dir(spark, name)}/{name}"
    write(df, path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
