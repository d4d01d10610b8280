"""Groups of similar items from their band keys, without comparing all pairs.

Items that share a band key form a bucket.  Sorting all buckets by that key and
the item's further keys puts likely twins side by side, so first only
neighbours are compared, and verified neighbours are joined to components.
Where a bucket still holds several components, each of the others' members is
compared with the bucket's hub, the item that has the least to itself.  What is
then still apart is compared across components, unless a bound shows that it can't be
similar: shingles that no other item has are never shared, and of the others two
items share no more than the smaller count in each part of the hash range.  The
bound is never below the true overlap, so no similar pair of a bucket stays apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.storage import written

PARTS = 64


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows (key, id) sorted by key, each row with the one before it in its bucket.

    The first and last row of a task also come alone, paired with themselves,
    as their bucket may go on in the next task.
    """
    row = lambda k, a, b: pa.RecordBatch.from_arrays([pa.array(x) for x in (k, a, b)], ["key", "a", "b"])
    last = None
    for batch in batches:
        key, item = (batch.column(i).to_numpy() for i in (0, 1))
        if not len(key):
            continue
        if last is None:
            last = key[:1], item[:1]
            yield row(key[:1], item[:1], item[:1])
        key, item = np.append(last[0], key), np.append(last[1], item)
        at = np.flatnonzero((key[1:] == key[:-1]) & (item[1:] != item[:-1]))
        yield row(key[at], item[at], item[at + 1])
        last = key[-1:], item[-1:]
    if last is not None:
        yield row(last[0], last[1], last[1])


def buckets(items: DataFrame) -> DataFrame:
    """Rows (key, a, b) of neighbours, from ``items`` with ``id`` and the array ``bands``."""
    n = F.size("bands")
    further = lambda i, k: F.get("bands", (i + k) % n)
    keys = F.transform("bands", lambda x, i: F.struct(x.alias("key"), further(i, 1).alias("k1"), further(i, 2).alias("k2")))
    rows = items.select("id", F.explode(keys).alias("k")).select("k.*", "id")
    order = ["key", "k1", "k2", "id"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("key", "id")
    return rows.mapInArrow(_neighbours, "key long, a long, b long")


def across_tasks(rows: DataFrame) -> DataFrame:
    """From rows (key, a, b) of ``buckets``, the pair of each bucket of two that two tasks share.

    Both its rows are at the edge of a task and come alone.  Of a larger bucket
    this takes one pair, and later steps compare the others.
    """
    return rows.where("a = b").groupBy("key").agg(F.min("a").alias("a"), F.max("a").alias("b")).select("a", "b")


def pairs_of(rows: DataFrame) -> DataFrame:
    """Distinct pairs with the smaller id first."""
    return rows.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, its smallest member, for every id in the ``links`` (a, b).

    Every round moves each component to the smallest beside it and that one's own
    target, then keeps only links between different components.  So links within a group, of
    which a large group has many, are gone after the first rounds.  Each round is
    written, and a lost executor costs one round at most.
    """
    both = lambda rows: rows.select("a", "b").union(rows.select("b", "a")).where("a != b").distinct()
    ids = links.select(F.col("a").alias("id")).union(links.select("b")).distinct()
    labels, edges = ids.select("id", F.col("id").alias("component")), written(both(links), "edges")
    while not edges.isEmpty():
        near = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("b"))
        target = near.select(F.col("a").alias("b"), F.col("b").alias("to"))
        moved = written(near.join(target, "b").select(F.col("a").alias("id"), "to"), "moved")
        place = lambda rows, c: rows.join(moved.select(F.col("id").alias(c), F.col("to").alias(f"to_{c}")), c)
        # A target may have moved on itself; that link must stay.
        further = place(moved.select(F.col("to").alias("a")).distinct(), "a").select("a", F.col("to_a").alias("b"))
        across = place(place(edges.where("a < b"), "a"), "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        edges = written(both(across.where("a != b").union(further)), "edges")
        labels = labels.join(moved.withColumnRenamed("id", "component"), "component", "left")
        labels = written(labels.select("id", F.coalesce("to", "component").alias("component")), "labels")
    return labels


def joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels``, the result of ``components``, after more ``links``; only components that these touch are moved."""
    ids = links.select(F.col("a").alias("id")).union(links.select("b")).distinct().join(labels, "id", "left_anti")
    labels = labels.union(ids.select("id", "id"))
    for side in ("a", "b"):
        links = links.join(labels.select(F.col("id").alias(side), F.col("component").alias(f"to_{side}")), side)
    moved = components(links.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")))
    labels = labels.join(moved.select(F.col("id").alias("component"), F.col("component").alias("to")), "component", "left")
    return written(labels.select("id", F.coalesce("to", "component").alias("component")), "labels")


def overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Shared occurrences over all occurrences of two sorted multisets."""
    if not len(a) or not len(b):
        return 0.0
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    new = np.flatnonzero(np.append(True, both[1:] != both[:-1]))
    values = both[new]
    in_a = np.searchsorted(a, values, "right") - np.searchsorted(a, values, "left")
    shared = np.minimum(in_a, np.diff(np.append(new, len(both))) - in_a).sum()
    return float(shared / (len(both) - shared))


def beside(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """``pairs`` (a, b) with that column of ``table`` for both ids."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs.select("a", "b", f"{column}_a", f"{column}_b")


def similar(pairs: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """Those ``pairs`` whose ``shingles``, sorted 32-bit hashes, overlap by ``similarity`` or more."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column(2), batch.column(3))
            near = [overlap(*(np.frombuffer(v.as_buffer(), np.uint32) for v in pair)) >= similarity for pair in both]
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(pa.array(near, pa.bool_())) for i in (0, 1)], ["a", "b"])

    return beside(pairs, shingles, "shingles").mapInArrow(compare, "a long, b long")


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 100):
            part = batch.slice(start, 100)
            lists = [np.frombuffer(v.as_buffer(), np.int32) for v in part.column(1)]
            ids = np.repeat(part.column(0).to_numpy(), [len(x) for x in lists])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(lists))], ["id", "element"])


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [np.frombuffer(v.as_buffer(), np.int32) for v in batch.column(1)]
        own = [np.array(v.as_py() or [], np.int32) for v in batch.column(2)]
        shared = [x[~np.isin(x, y)] for x, y in zip(rows, own)]
        parts = [np.bincount(x & (PARTS - 1), minlength=PARTS) for x in shared]
        columns = [batch.column(0), pa.array([len(x) for x in rows], pa.int64()), pa.array([len(x) for x in shared], pa.int64()),
                   pa.array(parts, pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays(columns, ["id", "size", "open", "parts"])


def shareable(shingles: DataFrame) -> DataFrame:
    """What each item can have in common with another at most.

    ``size`` is the number of its shingles, ``open`` that of those which another item
    has too, and ``parts`` counts the latter by the last bits of their hashes.
    """
    elements = shingles.select("id", "shingles").mapInArrow(_elements, "id long, element int")
    owners = elements.groupBy("element").agg(F.min("id").alias("id"), F.max("id").alias("other"))
    own = owners.where("id = other").groupBy("id").agg(F.collect_list("element").alias("own"))
    rows = shingles.join(own, "id", "left").select("id", "shingles", "own")
    return rows.mapInArrow(_profiles, "id long, size long, open long, parts array<int>")


def _apart(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members (key, id) of buckets that hold several components, with their own, ``c``, and the largest, ``top``.

    A bucket of two has only one pair, which is compared as neighbours.
    """
    members = members.join(labels, "id", "left").withColumn("c", F.coalesce("component", "id")).drop("component")
    parts = members.groupBy("key", "c").agg(F.count(F.lit(1)).alias("n"))
    found = parts.groupBy("key").agg(F.max(F.struct("n", "c")).alias("top"), F.sum("n").alias("size"), F.count(F.lit(1)).alias("parts"))
    return written(members.join(found.where("parts > 1 and size > 2").select("key", F.col("top.c").alias("top")), "key"), "apart")


def grouped(
    items: DataFrame,
    shingles_of: Callable[[DataFrame], DataFrame],
    similarity: float,
    likely: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
) -> DataFrame:
    """``id`` and ``component`` of every item that is similar to another.

    ``items`` has one row per ``id`` with its ``bands``.  ``shingles_of`` gives (id,
    shingles) for a table of ids, and ``likely`` may drop pairs (a, b) before their
    shingles are compared.
    """
    rows = written(buckets(items), "buckets")
    neighbours = pairs_of(rows.select("a", "b").union(across_tasks(rows)))
    pairs = written(likely(neighbours), "likely")
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    links = written(similar(pairs, written(shingles_of(ids), "shingles"), similarity), "links")
    labels = components(links)

    members = rows.select("key", F.col("a").alias("id")).union(rows.select("key", F.col("b").alias("id"))).distinct()
    apart = _apart(members, labels)
    shingles = written(shingles_of(apart.select("id").distinct()), "shingles")
    apart = written(apart.join(shareable(shingles), "id"), "apart")
    hubs = apart.groupBy("key").agg(F.max(F.struct(F.col("open") / F.col("size"), "id", "c")).alias("hub"))
    around = pairs_of(apart.join(hubs, "key").where("c != hub.c").select(F.col("id").alias("a"), F.col("hub.id").alias("b")))
    around = written(around.join(neighbours, ["a", "b"], "left_anti"), "around")
    more = written(similar(likely(around), shingles, similarity), "links")
    if not more.isEmpty():
        labels = joined(labels, more)

    # The small number absorbs rounding.
    can_share = lambda most, sizes: most * (1 + similarity) + 1e-6 >= sizes * similarity
    apart = _apart(apart.select("key", "id", "size", "open", "parts"), labels).where(F.col("open") + 1e-6 >= F.col("size") * similarity)
    side = lambda s: apart.select("key", *[F.col(c).alias(f"{s}_{c}") for c in ("id", "size", "open", "parts", "c", "top")])
    rest = side("a").where("a_c != a_top").join(side("b"), "key").where("a_c != b_c and (b_c = b_top or a_id < b_id)")
    sizes = F.col("a_size") + F.col("b_size")
    by_part = F.aggregate(F.zip_with("a_parts", "b_parts", lambda a, b: F.least(a, b)), F.lit(0), lambda total, n: total + n)
    rest = rest.where(can_share(F.least("a_open", "b_open"), sizes) & can_share(by_part, sizes))
    rest = pairs_of(rest.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))
    rest = written(rest.join(neighbours.union(around), ["a", "b"], "left_anti"), "rest")
    more = written(similar(likely(rest), shingles, similarity), "links")
    return labels if more.isEmpty() else joined(labels, more)
