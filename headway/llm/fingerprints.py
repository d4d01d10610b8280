"""Context-triggered piecewise hashes: short fingerprints whose edit distance tells how much two texts share.

A rolling hash of seven bytes decides where a text is cut, so an edit moves only
the cuts next to it.  Each piece adds one character, a hash of its bytes.  The
mean piece doubles with the block level; a text takes the first level that
gives at most 64 pieces and also keeps the signature of the next level, so texts
of up to twice the length can be compared.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.storage import documents_table, written
from headway.llm.textarrays import RunningHash, mix, slices

WINDOW_BYTES = 7
MOST_PIECES = 64
LEAST_LEVEL = 2
COMMON_RUN = 3
_LETTERS = np.frombuffer((string.ascii_letters + string.digits + "+/").encode(), np.uint8)


def fingerprints(texts: list[str]) -> list[str]:
    """``level:pieces:pieces of the next level`` for each text; an empty text has no pieces."""
    out = []
    for part in slices(pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"]), "text"):
        running = RunningHash(part.column(0))
        ends = running.ends
        place = np.arange(WINDOW_BYTES, len(running.data) + 1)
        rolled = mix(running.between(place - WINDOW_BYTES, place))
        cuts = place[(rolled & np.uint64((1 << LEAST_LEVEL) - 1)) == 0]
        bits = rolled[cuts - WINDOW_BYTES]
        levels = np.log2((bits & (~bits + np.uint64(1))).astype(np.float64), where=bits > 0, out=np.full(len(bits), 63.0)).astype(np.int64)
        inside = np.searchsorted(cuts, ends)
        for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
            own, level = slice(inside[i], inside[i + 1]), LEAST_LEVEL
            at, high = cuts[own], levels[own]
            high = high[(at >= a + WINDOW_BYTES) & (at < b)]
            at = at[(at >= a + WINDOW_BYTES) & (at < b)]
            while (high >= level).sum() >= MOST_PIECES:
                level += 1
            signs = []
            for k in (level, level + 1):
                edges = np.concatenate([[a], at[high >= k], [b]]) if b > a else np.zeros(1, np.int64)
                signs.append(_LETTERS[(mix(running.between(edges[:-1], edges[1:])) % np.uint64(64)).astype(np.int64)].tobytes().decode())
            out.append(f"{level}:{signs[0]}:{signs[1]}")
    return out


def _alike(a: str, b: str) -> float:
    """One less the share of insertions and deletions between two signatures; 0 without a common run."""
    if a == b:
        return 1.0
    n = min(COMMON_RUN, len(a), len(b))
    runs = {a[i : i + n] for i in range(len(a) - n + 1)}
    if not any(b[i : i + n] in runs for i in range(len(b) - n + 1)):
        return 0.0
    # Longest common subsequence, a bit for each character of a.
    where: dict[str, int] = {}
    for i, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for c in b:
        hit = row & where.get(c, 0)
        row = (row + hit | row - hit) & full
    return 2 * (len(a) - row.bit_count()) / (len(a) + len(b))


def likeness(x: str, y: str) -> float:
    """From 0 to 1, at the block levels that both fingerprints have."""
    if x == y:
        return 1.0
    (i, *a), (j, *b) = x.split(":"), y.split(":")
    pairs = [(a[k - int(i)], b[k - int(j)]) for k in range(int(i), int(i) + 2) if 0 <= k - int(j) < 2]
    return max((_alike(s, t) for s, t in pairs if s and t), default=0.0)


def spliced(text: str, other: str) -> str:
    """``text`` with its last third replaced by the start of ``other``."""
    n = len(text) // 3
    return text[: len(text) - n] + other[:n]


_RESULT = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _results(texts: list[str], following: list[str]) -> list[tuple]:
    edited = [spliced(t, o) for t, o in zip(texts, following)]
    own, new, nxt = fingerprints(texts), fingerprints(edited), fingerprints(following[-1:])
    nxt = own[1:] + nxt
    return [
        (len(t), hashlib.sha256(e.encode()).hexdigest(), f, g, likeness(f, g), likeness(f, h))
        for t, e, f, g, h in zip(texts, edited, own, new, nxt)
    ]


def beside_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text, its splice with the next one, and how alike they are.

    The next document is that with the next smaller ``key``; the last is followed
    by the first.  Null keys come last and equal keys in the order of a hash of
    their texts.  Null texts count as empty.  Documents are sorted across tasks,
    and only the first and last text of each task meet in a second step.
    """
    df = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    order = [F.desc_nulls_last("key"), F.xxhash64("text")]
    kind = df.schema["key"].dataType.simpleString()
    schema = f"key {kind}, {_RESULT}, part int, edge string, text string"
    names = [c.split()[0] for c in schema.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.int32(), pa.string(), pa.string()]

    def rows_of(keys: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(types)
        return pa.RecordBatch.from_arrays([keys, *[pa.array(c, t) for c, t in zip(columns, types)]], names)

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, none = TaskContext.get().partitionId(), (None,) * 6
        last_key = last = None
        for whole in batches:
            for batch in slices(whole, "text"):
                keys, texts = batch.column(0), batch.column(1).to_pylist()
                if last is None:
                    yield rows_of(keys[:1], [(*none, part, "first", texts[0])])
                else:
                    keys, texts = pa.concat_arrays([last_key, keys]), [last, *texts]
                if len(texts) > 1:
                    yield rows_of(keys[:-1], [(*r, part, None, None) for r in _results(texts[:-1], texts[1:])])
                last_key, last = keys[-1:], texts[-1]
        if last is not None:
            yield rows_of(last_key, [(*none, part, "last", last)])

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())
            yield rows_of(batch.column(0), [(*_results([t], [o])[0], None, None, None) for t, o in pairs])

    done = written(df.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(within, schema), "fingerprints")
    first, last = done.where("edge = 'first'"), done.where("edge = 'last'")
    # One row per task, without texts.
    around = Window.orderBy("part")
    follows = first.select("part", F.coalesce(F.lead("part").over(around), F.min("part").over(Window.partitionBy())).alias("next"))
    other = first.select(F.col("part").alias("next"), F.col("text").alias("other"))
    seams = last.select("part", "key", "text").join(follows, "part").join(other, "next").select("key", "text", "other")
    result = done.where("edge is null").unionByName(seams.mapInArrow(across, schema))
    return result.select(F.col("key").alias(key), *[c.split()[0] for c in _RESULT.split(", ")])


def document_fingerprints(spark: SparkSession, tables_root: str) -> DataFrame:
    """Fingerprints of all stored documents."""
    return beside_next(documents_table(spark, tables_root))
