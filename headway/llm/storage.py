"""Scratch tables on storage that every executor can reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.session import fresh_dir


def documents_table(spark: SparkSession, tables_root: str) -> DataFrame:
    """The documents under ``tables_root``: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{tables_root.rstrip('/')}/documents.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the session's checkpoint folder, read back.

    Later steps then prune columns from it and survive a lost executor without
    computing it again.  The folder stays, because results are read lazily.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
