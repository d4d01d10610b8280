"""What each filter of a corpus really removes, under every order of applying them.

A document is removed by the first filter in the order that it fails, so the filters
it fails, as a bit mask, decide its fate under all orders.  Orders are numbered
alphabetically.  Those that begin alike are neighbours, and all orders in which a
mask is removed by the same first letters form one interval of numbers.  Counts are added where an
interval starts and taken off where it ends; their running sum over the orders
then gives every removal.  Documents are read once, and what follows handles
at most ``2 ** len(filters)`` masks for each part of the corpus.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.storage import documents_table

WORD_BREAK = r"[\x20\x09-\x0D]+"
COUNTS = ("documents", "good", "toxic")

# Each filter's letter and when a text fails it; E, a copy of an earlier text, needs the whole table.
TEXT_FILTERS = {
    "A": "size(words) < 200",
    "B": "100 * size(array_distinct(words)) < 50 * size(words)",
    "C": "100 * char_length(regexp_replace(text, '[^A-Z]+', '')) > 2 * char_length(text)",
    "D": "text rlike '[#$%&*|]'",
}
COPY_FILTER = "E"


def removal_intervals(filters: int) -> list[tuple[int, int, int, int]]:
    """(mask, step, start, stop): the orders from ``start`` to before ``stop`` remove ``mask`` at ``step``.

    The first letters of an order fix the leading digits of its number in the
    factorial number system, and with them an interval that all its endings share.
    """
    found = []
    for step in range(1, filters + 1):
        width = factorial(filters - step)
        for place, first in enumerate(permutations(range(filters), step)):
            rest = [f for f in range(filters) if f not in first]
            for some in range(2 ** len(rest)):
                mask = 1 << first[-1] | sum(1 << f for i, f in enumerate(rest) if some >> i & 1)
                found.append((mask, step, place * width, (place + 1) * width))
    return found


def removals(masks: DataFrame, filters: str) -> DataFrame:
    """For each part, order and step: what is kept and removed, and what each filter adds.

    ``masks`` has rows (part, mask, documents, good, toxic); bit i of a mask is set if
    the documents fail the i-th of ``filters``, whose letters must be in alphabetical
    order.  ``redundant`` documents fail the filter too but were removed before,
    ``unique_fails`` fail no other, and ``shapley`` is the filter's removals summed
    over all orders.  Every part has a row for every order and step, zeros
    included; without rows there is no part.
    """
    spark = masks.sparkSession
    n, orders = len(filters), ["".join(p) for p in permutations(filters)]
    # At most n! * 3 rows, whatever the corpus.
    intervals = F.broadcast(spark.createDataFrame(removal_intervals(n), "mask int, step int, start int, stop int"))
    ends = F.explode(F.array(*[F.struct(F.col(at).alias("rank"), F.lit(sign).alias("sign")) for at, sign in (("start", 1), ("stop", -1))]))
    changes = masks.join(intervals, "mask").select("part", "step", *COUNTS, ends.alias("end"))
    changes = changes.select("part", "step", "end.rank", *[(F.col(c) * F.col("end.sign")).alias(c) for c in COUNTS], F.lit(None).cast("long").alias("total"))
    every = masks.groupBy("part").agg(F.sum("documents").alias("total"))
    every = every.select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step")).select("*", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1))).alias("rank"))
    every = every.select("part", "step", "rank", *[F.lit(0).cast("long").alias(c) for c in COUNTS], "total")

    # All windows below are of one part, which has a fixed number of rows by now.
    rows = changes.where(F.col("rank") < len(orders)).union(every).repartition("part")
    rows = rows.groupBy("part", "step", "rank").agg(*[F.sum(c).alias(c) for c in COUNTS], F.max("total").alias("total"))
    so_far = Window.partitionBy("part", "step").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("part", "step", "rank", "total", *[F.sum(c).over(so_far).alias(c) for c in COUNTS])
    rows = rows.withColumn("filter_order", F.element_at(F.lit(orders), F.col("rank") + 1))
    rows = rows.withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
    # A filter removes most where it comes first and least where it comes last.
    filter_rows = Window.partitionBy("part", "filter")
    until_here = Window.partitionBy("part", "rank").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        "part", "filter_order", "step",
        (F.col("total") - F.sum("documents").over(until_here)).alias("kept"),
        F.col("documents").alias("removed"),
        (F.max("documents").over(filter_rows) - F.col("documents")).alias("redundant"),
        F.min("documents").over(filter_rows).alias("unique_fails"),
        F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"),
        F.sum("documents").over(filter_rows).alias("shapley"),
    )


def failed_masks(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Documents counted by part and by the filters they fail: (part, mask, documents, good, toxic).

    ``docs`` has doc_id, text and ``part``; ``labels`` has doc_id, quality and toxic, and
    a document counts as good or toxic if any of its labels says 1.  A null text is
    an empty one, and a null part is the part ''.  Of equal texts those with the smallest
    doc_id pass the copy filter, also if several rows have that id; null ids come last.
    """
    text = docs.select("doc_id", F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    words = text.select("*", F.array_remove(F.split("text", WORD_BREAK), "").alias("words"))
    bits = [F.when(F.expr(fails), 1 << i).otherwise(0) for i, fails in enumerate(TEXT_FILTERS.values())]
    slim = words.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), sum(bits[1:], bits[0]).alias("mask"))
    is_one = lambda c: F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(c)
    marks = labels.groupBy("doc_id").agg(is_one("quality"), is_one("toxic"))
    slim = slim.join(marks, "doc_id", "left").fillna(False, ["quality", "toxic"])

    # Copies are counted before they meet, so a text that fills a third of the table is a few rows.
    alike = ["digest", "mask", "part", "quality", "toxic"]
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id").alias("place")
    by_id = slim.groupBy(*alike, place).agg(F.count(F.lit(1)).alias("n"))
    copies = by_id.groupBy(*alike).agg(F.sum("n").alias("n"), F.min(F.struct("place", "n")).alias("first"))
    earliest = F.min("first.place").over(Window.partitionBy("digest"))
    copies = copies.withColumn("new", F.when(F.col("first.place") == earliest, F.col("first.n")).otherwise(0))
    copy_bit = 1 << len(TEXT_FILTERS)
    split = F.explode(F.array(
        F.struct("mask", F.col("new").alias("n")),
        F.struct(F.col("mask").bitwiseOR(copy_bit).alias("mask"), (F.col("n") - F.col("new")).alias("n")),
    ))
    rows = copies.select("part", "quality", "toxic", split.alias("s"))
    total = lambda name, which: F.sum(F.when(which, F.col("s.n")).otherwise(0)).alias(name)
    return rows.groupBy("part", "s.mask").agg(F.sum("s.n").alias("documents"), total("good", F.col("quality")), total("toxic", F.col("toxic")))


def document_filter_audit(spark: SparkSession, tables_root: str) -> DataFrame:
    """The audit of all stored documents, by source."""
    labels = spark.read.parquet(f"{tables_root.rstrip('/')}/labels.parquet")
    return removals(failed_masks(documents_table(spark, tables_root), labels), "".join(TEXT_FILTERS) + COPY_FILTER)
