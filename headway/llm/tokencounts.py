"""Token counts of the sections of documents, from one encoding of each whole document.

Encoding sections one by one changes the tokens at their edges.  Here a document
is encoded once; each token's span of characters is then matched with the spans
of the sections.  A token that crosses a boundary counts for the section that has
its first character, so the sections' counts add up to the document's.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from headway.llm.storage import documents_table

#: How the vocabulary's own training text was split into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SECTIONS = ArrayType(StructType().add("start", LongType()).add("end", LongType()).add("n_tokens", LongType()))
RANKS_FILE = "byte_bpe_50k.tiktoken"


class Encoder:
    """A byte-level vocabulary that knows each token's place in the text."""

    def __init__(self, ranks_file: str, split: str = SPLIT):
        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=ranks, special_tokens={})
        self._bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self._bytes[rank] = len(token)

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """First character of each token, and the one after its last; a character may lie in several tokens."""
        ids = self._encoding.encode_to_numpy(text, disallowed_special=())
        ends = np.cumsum(self._bytes[ids])
        if text.isascii():
            return np.append(0, ends[:-1])[: len(ends)], ends
        data = np.frombuffer(text.encode(), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80)
        return character[np.append(0, ends[:-1])] - 1, character[ends - 1]


def attributed(starts: np.ndarray, ends: np.ndarray, sections: np.ndarray) -> tuple[np.ndarray, int]:
    """Tokens of each section, and how many cross a boundary; ``sections`` has each one's first character."""
    if not len(sections):
        return np.zeros(0, np.int64), 0
    own = np.searchsorted(sections, starts, "right") - 1
    last = np.searchsorted(sections, ends - 1, "right") - 1
    return np.bincount(own, minlength=len(sections)), int((last > own).sum())


def section_tokens(docs: DataFrame, ranks_file: str, text: str = "text", section: str = r"[^\n]*\n|[^\n]+") -> DataFrame:
    """The columns of ``docs`` in ``row``, with ``n_tokens``, ``n_crossing`` and ``sections``.

    ``section`` is the pattern of a section; by default a line with its line end.
    What lies between two matches counts for the one before, and what precedes the
    first match for a section of its own.  ``sections`` has each one's ``start`` and
    ``end`` in characters and its ``n_tokens``.  Null and empty texts have none.
    """
    docs.sparkSession.sparkContext.addFile(ranks_file)
    name, pattern = os.path.basename(ranks_file), re.compile(section)
    df = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("n_tokens", pa.int64())]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(SparkFiles.get(name))
        for batch in batches:
            totals, crossing, parts, sizes = [], [], [], [0]
            for value in batch.column("text"):
                value = value.as_py()
                starts = [m.start() for m in pattern.finditer(value)]
                if value and (not starts or starts[0]):
                    starts.insert(0, 0)
                edges = np.array([*starts, len(value)], np.int64)
                tokens, crossed = attributed(*encoder.spans(value), edges[:-1]) if value else (edges[:0], 0)
                totals.append(int(tokens.sum()))
                crossing.append(crossed)
                parts.append((edges[:-1], edges[1:], tokens))
                sizes.append(sizes[-1] + len(tokens))
            if parts:
                flat = pa.StructArray.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*parts)], fields=list(kind.value_type))
                lists = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), flat)
                yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(totals), pa.array(crossing), lists], ["row", "n_tokens", "n_crossing", "sections"])

    schema = df.select("row").schema.add("n_tokens", "long").add("n_crossing", "long")
    return df.mapInArrow(count, schema.add("sections", _SECTIONS))


def document_tokens(spark: SparkSession, tables_root: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every stored document and of each of its lines.

    ``tokenizers`` is the folder of the vocabulary, by default that named by TOKENIZER_DIR.
    """
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    found = section_tokens(documents_table(spark, tables_root).select("doc_id", "text"), ranks)
    return found.select("row.doc_id", "n_tokens", "n_crossing", "sections")
