"""Language of texts by the nearest of several centroids per language.

A text becomes a TF-IDF vector of its letter n-grams, hashed to a fixed number of
dimensions and scaled to length one.  Each language is split into a few clusters,
so that different kinds of text in it keep centroids of their own.  A text gets
the language of the centroid with the highest cosine, and is marked as rejected
if it lies farther from it than nearly all training texts of that cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.storage import documents_table
from headway.llm.textarrays import mix, slices, utf8

DIMENSIONS = 4096
CENTROIDS = 3
#: About so many texts of each language train its centroids; document frequencies cover all.
SAMPLE = 500
UNKNOWN = "und"

_AS_LETTER = np.arange(256, dtype=np.uint64)
_AS_LETTER[[b for b in range(128) if not chr(b).isalpha()]] = 32
_ROWS = 1000


def ngram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of runs of two to four bytes, a row for each text; case and anything but letters make no difference."""
    data, ends = utf8(pc.utf8_lower(texts))
    n = len(texts)
    letters, owner = _AS_LETTER[data], np.repeat(np.arange(n), np.diff(ends))
    counts = np.zeros(n * DIMENSIONS, np.int64)
    run = letters
    for k in range(1, 4):
        if len(letters) <= k:
            break
        run = (run[:-1] << np.uint64(8)) | letters[k:]
        whole = (owner[k:] == owner[:-k]) & (run & np.uint64(0xFFFF) != np.uint64(0x2020))
        place = (mix(run + np.uint64(k << 40)) & np.uint64(DIMENSIONS - 1)).astype(np.int64)
        counts += np.bincount((owner[k:] * DIMENSIONS + place)[whole], minlength=len(counts))
    return counts.reshape(n, DIMENSIONS)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            for at in range(0, part.num_rows, _ROWS):
                yield part.slice(at, _ROWS)


def _vectors(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    x = np.log1p(ngram_counts(texts)).astype(np.float32) * idf
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class Centroids:
    """A fitted model; ``least`` is the cosine below which a text is rejected."""

    languages: list[str]
    vectors: np.ndarray
    least: np.ndarray
    idf: np.ndarray


def _clusters(lang: str, x: np.ndarray) -> pd.DataFrame:
    """Spherical k-means; starts from the texts least like those already chosen."""
    chosen = [x.mean(axis=0)]
    while len(chosen) < min(CENTROIDS, len(x)):
        chosen.append(x[(x @ np.stack(chosen).T).max(axis=1).argmin()])
    centres = np.stack(chosen)
    for _ in range(10):
        nearest = (x @ centres.T).argmax(axis=1)
        centres = np.stack([x[nearest == k].mean(axis=0) if (nearest == k).any() else c for k, c in enumerate(centres)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    cosine = x @ centres.T
    nearest = cosine.argmax(axis=1)
    least = [float(np.quantile(cosine[nearest == k, k], 0.01)) if (nearest == k).any() else 0.0 for k in range(len(centres))]
    return pd.DataFrame({"lang": lang, "centre": [c.astype(np.float32).tobytes() for c in centres], "least": least})


def fit(labelled: DataFrame) -> Centroids:
    """Learn from ``text`` and ``lang``; rows without either are left out.

    Only the centroids and the document frequencies reach the driver: their size
    depends on the number of languages and dimensions.
    """
    labelled = labelled.where("lang is not null and text is not null").select("text", "lang")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros(DIMENSIONS, np.int64), 0
        for part in _parts(batches):
            seen += (ngram_counts(part.column("text")) > 0).sum(axis=0)
            texts += part.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, DIMENSIONS)), pa.array(np.append(texts, seen))], ["place", "texts"])

    found = labelled.mapInArrow(frequencies, "place long, texts long").groupBy("place").agg(F.sum("texts")).collect()
    totals = np.zeros(DIMENSIONS + 1)
    for place, texts in found:
        totals[place] = texts
    idf = (np.log((1 + totals[-1]) / (1 + totals[:-1])) + 0.1).astype(np.float32)

    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return Centroids([], np.zeros((0, DIMENSIONS), np.float32), np.zeros(0), idf)
    share = F.create_map(*[x for k, n in sizes.items() for x in (F.lit(k), F.lit(min(1.0, SAMPLE / n)))])
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003.0
    sample = labelled.where(chance < F.element_at(share, F.col("lang")))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            rows = [v.tobytes() for v in _vectors(part.column("text"), idf)]
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(rows, pa.binary())], ["lang", "vector"])

    def cluster(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return _clusters(key[0], np.stack([np.frombuffer(v, np.float32) for v in sorted(rows["vector"])]))

    sample = sample.mapInArrow(vectors, "lang string, vector binary")
    rows = sample.groupBy("lang").applyInPandas(cluster, "lang string, centre binary, least double").collect()
    rows.sort(key=lambda r: (r.lang, bytes(r.centre)))
    centres = np.stack([np.frombuffer(r.centre, np.float32) for r in rows]) if rows else np.zeros((0, DIMENSIONS), np.float32)
    return Centroids([r.lang for r in rows], centres, np.array([r.least for r in rows]), idf)


def predict(docs: DataFrame, model: Centroids, text: str = "text") -> DataFrame:
    """The columns of ``docs`` in ``row``, with ``lang_pred``, ``score`` and ``rejected``.

    A text that is null or has no letter is ``und`` with score 0; so is every text
    if the model has no languages.  A rejected text still names its nearest language.
    """
    df = docs.select(F.struct("*").alias("row"), F.col(f"`{text}`").alias("text"))
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            texts = part.column("text").fill_null("")
            readable = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
            best, score = np.full(len(texts), -1), np.zeros(len(texts))
            if model.languages:
                cosine = _vectors(texts, model.idf) @ model.vectors.T
                best = np.where(readable, cosine.argmax(axis=1), -1)
                score = np.where(readable, np.clip(cosine.max(axis=1), 0, 1), 0.0)
            rejected = (best < 0) | (score < np.append(model.least, 0.0)[best])
            columns = [part.column("row"), pa.array(names[best], pa.string()), pa.array(score, pa.float64()), pa.array(rejected)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "lang_pred", "score", "rejected"])

    schema = df.select("row").schema.add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return df.mapInArrow(nearest, schema)


def document_languages(spark: SparkSession, tables_root: str) -> DataFrame:
    """The language of every stored document, learned from three quarters of them."""
    docs = documents_table(spark, tables_root)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit(docs.where(~held_out))
    found = predict(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score", "rejected")
