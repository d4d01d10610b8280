"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CHUNK = 4096


def repeat_rows(df: DataFrame, count: str) -> DataFrame:
    """Emit each row ``count`` times and drop the count column.

    Rows are generated in two bounded levels (chunks of at most 4096), so a
    very large count never builds one huge array in a task.
    """
    n = F.col(count)
    chunks = F.sequence(F.lit(0), F.ceil(n / _CHUNK).cast("long") - 1)
    out = df.where(n > 0).withColumn("_chunk", F.explode(chunks))
    size = F.least(F.lit(_CHUNK).cast("long"), n - F.col("_chunk") * _CHUNK).cast("int")
    out = out.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), size)))
    return out.drop("_chunk", "_copy", count)
