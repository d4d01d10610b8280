"""From raw documents to training tokens.

Each stage takes (spark, documents, tables_root) and returns a DataFrame: quality
rules drop bad texts, one document of each group of near copies stays, personal
data is masked, sources are mixed to their target weights, and the result is
encoded to piece ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import mixing, neardup, personal, pieces, quality
from headway.llm.storage import documents_table, written


def keep_good(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    return quality.good_documents(spark, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    return neardup.without_near_copies(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    return personal.without_personal_data(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    return pieces.encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))


STAGES = [
    ("quality", keep_good),
    ("near_copies", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, tables_root: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written and read back."""
    docs = documents_table(spark, tables_root)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_root), name)
    return docs
