"""Mix sources to target weights by Poisson replication.

Every document is repeated a random number of times whose mean is its source's
repetition rate: target characters over characters present.  The number comes
from inverting the Poisson distribution at a hash of the document, so a rerun
gives the same mix, and every document decides alone.  Copies are then dealt
out by hash, so that neighbours in the result are unrelated.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.storage import documents_table, written

MOST_AT_ONCE = 8.0
_TERMS = 60


def uniform(*columns: Column) -> Column:
    """A number in (0, 1) that depends on the columns' values alone."""
    return (F.pmod(F.xxhash64(*columns), F.lit(2**52)) + 0.5) / float(2**52)


def cumulative(mean: Column) -> Column:
    """Poisson probabilities of at most 0, 1, 2, ... for a mean of up to ``MOST_AT_ONCE``."""
    log_factorials = F.array(*[F.lit(math.lgamma(k + 1)) for k in range(_TERMS)])
    each = F.transform(log_factorials, lambda g, k: F.exp(k * F.log(mean) - mean - g))
    step = lambda done, p: F.concat(done, F.array(p + F.coalesce(F.get(done, F.size(done) - 1), F.lit(0.0))))
    return F.aggregate(each, F.array().cast("array<double>"), step)


def repetition_rates(sizes: DataFrame, weights: Mapping[str, float] | None, temperature: float, total: float) -> DataFrame:
    """``source``, ``characters`` and ``documents`` with each source's ``rate``.

    A source's target is its share of all weights, times ``total`` times the
    characters present.  ``weights`` gives a weight by source, and a source that
    it lacks gets none; without it a source weighs its characters to the power
    ``temperature``.  A null source counts as a source of its own.
    """
    if weights is None:
        weight = F.pow(F.col("characters").cast("double"), F.lit(temperature))
    else:
        pairs = [x for k, v in weights.items() for x in (F.lit(k), F.lit(float(v)))]
        known = F.create_map(*pairs) if pairs else F.lit(None).cast("map<string,double>")
        weight = F.coalesce(F.try_element_at(known, F.col("source")), F.lit(0.0))
    sizes = sizes.where("characters > 0").withColumn("weight", weight)
    sums = sizes.agg(F.sum("weight").alias("weights"), F.sum("characters").alias("present")).first()
    if not sums.weights:
        return sizes.withColumn("rate", F.lit(0.0)).drop("weight")
    target = F.col("weight") * (total * float(sums.present) / sums.weights)
    return sizes.withColumn("rate", target / F.col("characters")).drop("weight")


def mixed(docs: DataFrame, weights: Mapping[str, float] | None = None, temperature: float = 0.5, total: float = 1.0,
          seed: int = 0) -> DataFrame:
    """``docs`` with each row as often as its source's rate asks, in random order.

    Needs the columns ``doc_id``, ``text`` and ``source``; all columns stay as
    they are.  Repeated rows draw the same number.  Texts without a character
    add nothing to a source's size, and go if the whole source is empty.
    """
    size = F.coalesce(F.char_length("text"), F.lit(0)).cast("long")
    sizes = docs.groupBy("source").agg(F.sum(size).alias("characters"), F.count(F.lit(1)).alias("documents"))
    rates = repetition_rates(sizes, weights, temperature, total).where("rate > 0")
    parts = F.greatest(F.ceil(F.col("rate") / MOST_AT_ONCE).cast("int"), F.lit(1))
    rates = written(rates.select("source", parts.alias("parts"), cumulative(F.col("rate") / parts).alias("upto")), "rates")

    # A sum of Poisson numbers is one again, which keeps the table of each source short.
    draw = lambda part: F.size(F.filter(F.col("m.upto"), lambda p: p < uniform(F.col("d.doc_id"), F.col("d.text"), part, F.lit(seed))))
    times = F.aggregate(F.sequence(F.lit(1), F.col("m.parts")), F.lit(0), lambda n, part: n + draw(part))
    same = F.col("d.source").eqNullSafe(F.col("m.source"))
    chosen = docs.alias("d").join(rates.alias("m"), same).select(F.struct("d.*").alias("row"), times.alias("times"))
    copies = chosen.where("times > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
    place = F.xxhash64("row.doc_id", "row.text", "copy", F.lit(seed + 1))
    dealt = copies.withColumn("place", place).repartition("place").sortWithinPartitions("place")
    return dealt.select("row.*")


def mixed_documents(spark: SparkSession, tables_root: str) -> DataFrame:
    """The stored documents, with sources weighted by the square root of their size."""
    return mixed(documents_table(spark, tables_root))
