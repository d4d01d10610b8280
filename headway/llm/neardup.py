"""Near-duplicate documents by BagMinHash signatures and exact multiset overlap.

Two texts are near copies if their multisets of five-word shingles overlap by
0.8 or more: shared occurrences over all occurrences.  Signatures of a hundred
slots, in twenty bands of five, find the candidates (99.9 % of pairs at 0.8),
and the shingles themselves decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.bagminhash import band_keys, signatures
from headway.llm.groups import beside, grouped
from headway.llm.storage import documents_table, written
from headway.llm.textarrays import Words, slices

SLOTS, BANDS = 100, 20
# A pair whose signatures agree in fewer slots is not compared; at a similarity
# of 0.8 that is four and a half standard deviations below the mean.
LEAST_AGREEMENT = 0.62


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            hashes, ranges = Words(part.column("text")).shingles()
            slots = signatures(hashes, ranges, SLOTS)
            keys = band_keys(slots, BANDS).view(np.int64)
            bands = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS), pa.int32()), pa.array(keys.ravel()))
            short = [row.tobytes() for row in slots.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([part.column("id"), bands, pa.array(short, pa.binary())], ["id", "bands", "slots"])


def _multisets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted 32-bit shingle hashes of each text."""
    for batch in batches:
        for part in slices(batch, "text"):
            hashes, ranges = Words(part.column("text")).shingles()
            short = hashes.astype(np.uint32)
            for a, b in zip(ranges[:-1].tolist(), ranges[1:].tolist()):
                short[a:b].sort()
            lists = [short[a:b].tobytes() for a, b in zip(ranges[:-1].tolist(), ranges[1:].tolist())]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(lists, pa.binary())], ["id", "shingles"])


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            x, y = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, SLOTS) for i in (2, 3))
            close = (x == y).mean(axis=1) >= LEAST_AGREEMENT
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(pa.array(close)) for i in (0, 1)], ["a", "b"])


def text_groups(docs: DataFrame, text: str = "text", similarity: float = 0.8) -> DataFrame:
    """``id``, the hash of a text, and ``component`` for every text with a near copy."""
    texts = docs.where(F.col(f"`{text}`").rlike(r"[^\x20\x09-\x0D]")).select(F.xxhash64(F.col(f"`{text}`")).alias("id"), F.col(f"`{text}`").alias("text"))
    signed = texts.mapInArrow(_signed, "id long, bands array<long>, slots binary")
    items = written(signed.groupBy("id").agg(F.first("bands").alias("bands"), F.first("slots").alias("slots")), "signatures")

    def shingles_of(ids: DataFrame) -> DataFrame:
        # The same join at every size: how many ids there are grows with the corpus.
        wanted = texts.join(ids.hint("merge"), "id", "left_semi").groupBy("id").agg(F.first("text").alias("text"))
        return wanted.mapInArrow(_multisets, "id long, shingles binary")

    return grouped(items, shingles_of, similarity, lambda pairs: beside(pairs, items, "slots").mapInArrow(_agreeing, "a long, b long"))


def with_groups(docs: DataFrame, text: str = "text", similarity: float = 0.8) -> DataFrame:
    """``docs`` in a struct ``row`` with ``group``, equal for exact and near copies.

    Exact copies share a group whatever their length.  Empty texts and null texts
    have no words to compare: each kind forms one group of exact copies.
    """
    labels = text_groups(docs, text, similarity)
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col(f"`{text}`")).alias("id"))
    return rows.join(labels, "id", "left").select("row", F.coalesce("component", "id").alias("group"))


def without_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """One row of each group: that with the smallest ``key``.

    A null key comes last.  Among rows with the same key the smallest text stays,
    and of wholly equal rows one.
    """
    labels = text_groups(docs, text, similarity)
    columns = [F.col(f"`{c}`") for c in (key, text)]
    order = F.struct(columns[0].isNull(), columns[0], F.xxhash64(columns[1]), F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]))
    slim = docs.select(F.xxhash64(columns[1]).alias("id"), order.alias("place"))
    first = slim.groupBy("id").agg(F.min("place").alias("place")).join(labels, "id", "left")
    kept = first.groupBy(F.coalesce("component", "id").alias("group")).agg(F.min("place").alias("place"))
    rows = docs.select(F.struct("*").alias("row"), order.alias("place"))
    return rows.join(kept, "place", "left_semi").dropDuplicates(["place"]).select("row.*")


def document_groups(spark: SparkSession, tables_root: str) -> DataFrame:
    """Every stored document with the group of its exact and near copies."""
    docs = documents_table(spark, tables_root).select("doc_id", "text")
    return with_groups(docs).select("row.doc_id", "group")
