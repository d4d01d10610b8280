"""Passages that repeat across documents, by MinHash banding of paragraphs.

Line breaks say little about where a copied passage starts, so paragraphs are cut
by content: before a pair of words whose hash is the lowest within four words on
both sides.  A passage is then cut the same way in whichever text it stands, and
one of fifty words practically always holds a whole paragraph.  Matching paragraphs
close to each other count as one passage, and a passage that can't reach fifty words
is a common phrase and left out.  Paragraphs that share
the lowest of their five-word shingles under one of four orders are compared; at a
similarity of 0.8 that finds 998 in a thousand pairs, and every exact copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.groups import grouped
from headway.llm.storage import documents_table, written
from headway.llm.textarrays import SHINGLE_WORDS, Words, mix, slices

REACH = 4
PASSAGE_WORDS = 50
_ORDERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)
KEYS = [f"k{i}" for i in range(len(_ORDERS))]


def paragraphs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word of each paragraph and the one after its last, for all texts in order."""
    h = mix(words.hashes + np.append(words.hashes[1:], np.uint64(0)) * np.uint64(3))
    n, counts = len(h), np.diff(words.ranges)
    place = np.arange(n) - np.repeat(words.ranges[:-1], counts)
    lowest = (place >= REACH) & (np.repeat(counts, counts) - place > REACH + 1)
    for k in range(1, min(REACH + 1, n)):
        lowest[k:] &= h[k:] < h[:-k]
        lowest[:-k] &= h[:-k] < h[k:]
    starts = np.flatnonzero(lowest | (place == 0))
    return starts, np.append(starts[1:], n)[: len(starts)]


def _cut(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """A row for each paragraph: its hash, its place in characters, its widest passage in words and its keys.

    If a paragraph matches and the one beside it doesn't, the common passage ends
    before the words that decide on the latter's far edge.  So ``low`` and ``high``
    enclose every passage that holds this paragraph and none of its neighbours.
    Only the first and last paragraph of a text can be too short for a shingle.
    Where one shingle more or less is too great a difference for ``similarity``, only
    equal paragraphs match, and the first key finds those.
    """
    least = similarity / max(1 - similarity, 1e-9) - 1e-6
    for batch in batches:
        for part in slices(batch, "text"):
            words = Words(part.column("text"))
            start, end = paragraphs(words)
            text = np.searchsorted(words.ranges, start, "right") - 1
            first, stop = words.ranges[text], words.ranges[text + 1]
            low = np.maximum(np.append(0, start[:-1])[: len(start)] - REACH + 1, first) - first
            high = np.minimum(np.append(end[1:], len(words.hashes))[: len(start)] + REACH + 1, stop) - first
            long = end - start >= SHINGLE_WORDS
            start, end, text, low, high = (x[long] for x in (start, end, text, low, high))
            keys = [np.zeros(0, np.uint64)] * len(_ORDERS)
            if len(start):
                edges = np.stack([start, end - SHINGLE_WORDS + 1], axis=1).ravel()
                keys = [np.minimum.reduceat(mix(words.windows() ^ order), edges)[::2] for order in _ORDERS]
            character = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
            before = character[words.ends[text]]
            columns = [
                part.column("text_id").take(pa.array(text)), pa.array(words.stretches(start, end).view(np.int64)),
                pa.array((character[words.starts[start]] - before).astype(np.int32)),
                pa.array((character[words.byte_ends()[end - 1]] - before).astype(np.int32)),
                pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32)),
                *[pa.array(k.view(np.int64), mask=(end - start - SHINGLE_WORDS + 1 < least) & (i > 0)) for i, k in enumerate(keys)],
            ]
            yield pa.RecordBatch.from_arrays(columns, ["text_id", "id", "start", "end", "low", "high", *KEYS])


def _meeting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by their first column, those that share it with a different neighbour.

    The first and last row of a task stay too, as theirs may be in the next one.
    """
    last, new = None, True

    def shown(table: pa.RecordBatch, keep: np.ndarray) -> pa.RecordBatch:
        return table.filter(pa.array(keep))

    for batch in batches:
        if not batch.num_rows:
            continue
        first = last is None
        both = [] if first else [pa.concat_arrays([a, b]) for a, b in zip(last.columns, batch.columns)]
        table = batch if first else pa.RecordBatch.from_arrays(both, schema=batch.schema)
        columns = [c.to_numpy() for c in table.columns]
        same = columns[0][1:] == columns[0][:-1]
        other = np.zeros(len(same), bool)
        for c in columns[1:]:
            other |= c[1:] != c[:-1]
        meets = same & other
        keep = np.append(meets, False) | np.append(False, meets)
        keep[0] = keep[0] or first or not new
        new = not keep[-1]
        yield shown(table.slice(0, table.num_rows - 1), keep[:-1])
        last = table.slice(table.num_rows - 1)
    if last is not None:
        yield last


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = [], []
        for text, places in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist()):
            ids += [p["id"] for p in places]
            texts += [text[p["start"] : p["end"]] for p in places]
        hashes, ranges = Words(pa.array(texts, pa.string())).shingles()
        rows = [np.sort(hashes[a:b].astype(np.uint32)).tobytes() for a, b in zip(ranges[:-1].tolist(), ranges[1:].tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(rows, pa.binary())], ["id", "shingles"])


def _shared_groups(rows: DataFrame) -> DataFrame:
    """Each ``group`` that stands in two different texts or more, with its ``first`` place."""
    groups = rows.groupBy("group").agg(F.max("text_id").alias("last"), F.min(F.struct("text_id", "start")).alias("first"))
    return groups.where("last != first.text_id").select("group", "first")


def _in_passages(rows: DataFrame) -> DataFrame:
    """Those paragraphs whose passage may have fifty words, with its place in characters, ``passage``.

    Paragraphs belong to one passage if no word between them is sure to lie outside,
    so a changed word doesn't split it.
    """
    before = Window.partitionBy("text_id").orderBy("low", "start")
    rows = rows.withColumn("reached", F.max("high").over(before.rowsBetween(Window.unboundedPreceding, -1)))
    rows = rows.withColumn("n", F.count(F.when(F.col("low") > F.col("reached"), 1)).over(before))
    whole = Window.partitionBy("text_id", "n")
    rows = rows.withColumn("words", F.max("high").over(whole) - F.min("low").over(whole))
    rows = rows.withColumn("passage", F.struct(F.min("start").over(whole).alias("start"), F.max("end").over(whole).alias("end")))
    return rows.where(F.col("words") >= PASSAGE_WORDS).select("text_id", "start", "end", "group", "passage")


def repeated_paragraphs(docs: DataFrame, text: str = "text", similarity: float = 0.8) -> DataFrame:
    """Rows (text_id, start, end, group, passage, stays) for every paragraph of a passage that stands in two different texts or more.

    ``text_id`` is the hash of the text, ``start`` and ``end`` count characters,
    ``group`` joins equal and similar paragraphs, and ``passage`` is the place of the
    whole passage.  Wholly equal texts count once.
    """
    column = F.col(f"`{text}`")
    texts = docs.where(column.isNotNull()).select(F.xxhash64(column).alias("text_id"), column.alias("text"))
    places = ", ".join(["text_id long, id long, start int, end int, low int, high int", *[f"{k} long" for k in KEYS]])
    # Most paragraphs meet no other, so they are cut twice, for the ranges and for the sort, and not stored.
    cut = texts.mapInArrow(lambda batches: _cut(batches, similarity), places)
    keyed = cut.select(F.explode(F.array_compact(F.array(*KEYS))).alias("key"), "id", "text_id", "start", "end", "low", "high")
    order = ["key", "id", "text_id", "start"]
    keyed = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    shared = written(keyed.mapInArrow(_meeting, keyed.schema), "shared")

    def shingles_of(ids: DataFrame) -> DataFrame:
        place = F.min(F.struct("text_id", "start", "end")).alias("p")
        wanted = shared.join(ids, "id", "left_semi").groupBy("id").agg(place).select("id", "p.*")
        wanted = wanted.groupBy("text_id").agg(F.collect_list(F.struct("id", "start", "end")).alias("places"))
        found = texts.join(wanted, "text_id").select("text", "places").mapInArrow(_shingled, "id long, shingles binary")
        return found.dropDuplicates(["id"])

    items = shared.groupBy("id").agg(F.collect_set("key").alias("bands"))
    labels = grouped(items, shingles_of, similarity)
    places = ["text_id", "start", "end", "low", "high"]
    rows = shared.select("id", *places).distinct().join(labels, "id", "left")
    rows = written(rows.select(*places, F.coalesce("component", "id").alias("group")), "repeats")
    rows = written(_in_passages(rows.join(_shared_groups(rows), "group", "left_semi")), "passages")
    # A group may have lost the places where it is only a common phrase.
    stays = F.struct("text_id", "start") == F.col("first")
    return rows.join(_shared_groups(rows), "group").select("text_id", "start", "end", "group", "passage", stays.alias("stays"))


def with_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` in a struct ``row`` with the arrays ``passages``, found elsewhere too, and ``repeats``, their paragraphs.

    A passage has ``start`` and ``end``.  Each paragraph has ``start``, ``end``, ``group``, and ``stays`` for the one place of its group that
    a clean-up would keep.  ``copies`` counts the rows with the very same text, null
    among them; their repeats are equal.  Empty texts and texts of under five
    words have no paragraphs.
    """
    found = repeated_paragraphs(docs, text)
    repeats = F.sort_array(F.collect_list(F.struct("start", "end", "group", "stays"))).alias("repeats")
    found = found.groupBy("text_id").agg(repeats, F.sort_array(F.collect_set("passage")).alias("passages"))
    text_id = F.xxhash64(F.col(f"`{text}`")).alias("text_id")
    copies = docs.groupBy(text_id).agg(F.count(F.lit(1)).alias("copies"))
    rows = docs.select(F.struct("*").alias("row"), text_id)
    return rows.join(copies.join(found, "text_id", "left"), "text_id").drop("text_id")


def document_repeats(spark: SparkSession, tables_root: str) -> DataFrame:
    """Stored documents that share a passage or their whole text with another."""
    found = with_repeats(documents_table(spark, tables_root).select("doc_id", "text"))
    return found.where("repeats is not null or copies > 1").select("row.doc_id", "copies", "repeats", "passages")
