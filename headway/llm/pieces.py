"""SentencePiece encoding and decoding of a byte-fallback BPE vocabulary, as a stream.

A text is read left to right.  For every position there is exactly one piece
that can end the best segmentation up to there: the one that fits the piece
before it, meaning that the vocabulary's merges leave the two side by side.
These backpointers are kept for a window of the longest piece only.  Ids are
committed as soon as all positions from which a later piece can start lead
back to the same boundary, so memory does not grow with the text.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from headway.llm.storage import documents_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
_ANY = -1  # in place of a piece: the start, or a character without one; every piece fits after it
_KNOWN_WORDS = 500_000
_KNOWN_PAIRS = 1_000_000


class Pieces:
    """The pieces of a model file, with streaming encoding and decoding.

    Ids equal those of the model's own encoder, with one exception: a literal
    U+2581, which stands for a space inside the vocabulary, is spelled in bytes,
    so that decoding gives back every text exactly.
    """

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = library.get_piece_size()
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = {i for i in range(n) if library.is_control(i) or library.is_unknown(i) or library.is_byte(i)}
        self.names = {i: library.id_to_piece(i) for i in range(n) if i not in special}
        self.rank = {p: -library.get_score(i) for i, p in self.names.items()}
        self.size = [len(self.names.get(i, " ")) for i in range(n)]
        self.longest = max(self.size)
        self.pairs: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}  # by word, for one space before it
        self.found = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, p in self.names.items():
            # A piece that the merges never make can't end a segmentation.
            if len(p) == 1 or self._merged(p) == [p]:
                self.found.add_word(p, i)
        self.found.make_automaton()
        spelling = [self.names.get(i, "").replace(SPACE, " ").encode() for i in range(n)]
        for b, i in enumerate(self.byte_ids):
            spelling[i] = bytes([b])
        self.spelling = pa.array(spelling + [x.removeprefix(b" ") for x in spelling], pa.binary())
        self._literal_space = array("i", [self.byte_ids[b] for b in SPACE.encode()]).tobytes()

    def _merged(self, text: str) -> list[str]:
        """The merges of the vocabulary applied to a short text, best first."""
        parts, rank, never = list(text), self.rank, float("inf")
        while len(parts) > 1:
            ranks = [rank.get(a + b, never) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == never:
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fit(self, a: int, b: int) -> bool:
        """Whether piece ``b`` may follow piece ``a``."""
        if len(self.pairs) >= _KNOWN_PAIRS:
            self.pairs.clear()
        a_text, b_text = self.names[a], self.names[b]
        fits = self.pairs[a * len(self.size) + b] = self._merged(a_text + b_text) == [a_text, b_text]
        return fits

    def stream(self, text: str) -> Iterator[int]:
        """Ids of ``text``, in which spaces are already marked, each as soon as it is certain."""
        size, pairs, n = self.size, self.pairs, len(self.size)
        start = end = 0  # all before start is committed, all before end has a backpointer
        last = [_ANY]  # the piece that ends at start, start + 1, ..., end
        check = 2 * self.longest
        for stop, piece in self.found.iter(text):
            if stop < end:
                continue
            while end < stop:  # characters that no piece has
                last.append(_ANY)
                end += 1
            before = last[stop + 1 - size[piece] - start]
            if before != _ANY:
                fits = pairs.get(before * n + piece)
                if not (self._fit(before, piece) if fits is None else fits):
                    continue
            last.append(piece)
            end += 1
            if end - start >= check:
                sure = self._boundary(last, start, end)
                yield from self._path(text, last, start, sure)
                # The piece before the boundary still decides what may follow it.
                last, start = last[sure - start :], sure
                check = 2 * max(self.longest, end - start)
        last += [_ANY] * (len(text) - end)
        yield from self._path(text, last, start, len(text))

    def _within_window(self, word: str) -> list[int]:
        """What :meth:`stream` gives for a word that is over before anything could be committed."""
        size, pairs, n = self.size, self.pairs, len(self.size)
        last, end = [_ANY], 0
        for stop, piece in self.found.iter(word):
            if stop < end:
                continue
            if end < stop:
                last += [_ANY] * (stop - end)
                end = stop
            before = last[stop + 1 - size[piece]]
            if before != _ANY:
                fits = pairs.get(before * n + piece)
                if not (self._fit(before, piece) if fits is None else fits):
                    continue
            last.append(piece)
            end += 1
        last += [_ANY] * (len(word) - end)
        return self._path(word, last, 0, len(word))

    def _boundary(self, last: list[int], start: int, end: int) -> int:
        """Where the paths from all places at which a later piece can start meet."""
        ends = set(range(end - self.longest + 1, end + 1))
        while len(ends) > 1:
            far = max(ends)
            ends.remove(far)
            piece = last[far - start]
            ends.add(max(start, far - (1 if piece == _ANY else self.size[piece])))
        return ends.pop()

    def _path(self, text: str, last: list[int], start: int, end: int) -> list[int]:
        """The ids from ``start``, a committed boundary, to ``end``."""
        ids = []
        while end > start:
            piece = last[end - start]
            if piece == _ANY:
                ids += [self.byte_ids[b] for b in reversed(text[end - 1].encode())]
                end -= 1
            else:
                ids.append(piece)
                end -= self.size[piece]
        ids.reverse()
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as 32-bit integers.

        No piece has a space after another character, so paths meet before
        every run of spaces, and words seen before are looked up.
        """
        out: list[bytes] = []
        for i, part in enumerate(f" {text}".split(SPACE) if text else ()):
            if i:
                out.append(self._literal_space)
            before, *words = part.split(" ")
            if before:
                out.append(self._ids(before))
            found = list(map(self.words.get, words))
            if None in found:
                spaces = ""
                for k, word in enumerate(words):
                    spaces += SPACE
                    if found[k] is None:
                        if not word and k + 1 < len(words):
                            found[k] = b""  # goes with the next word
                            continue
                        found[k] = self._ids(spaces + word)
                        if spaces == SPACE and 0 < len(word) <= 2 * self.longest:
                            if len(self.words) >= _KNOWN_WORDS:
                                self.words.clear()
                            self.words[word] = found[k]
                    elif len(spaces) > 1:
                        found[k] = self._ids(spaces + word)
                    spaces = ""
            out += found
        return b"".join(out)

    def _ids(self, word: str) -> bytes:
        return array("i", self._within_window(word) if len(word) <= 2 * self.longest else self.stream(word)).tobytes()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts that lists of ids were made from; control pieces add nothing, null stays null."""
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        ends = np.append(0, np.cumsum(sizes))
        flat = ids.flatten().to_numpy().copy()
        flat[ends[:-1][sizes > 0]] += len(self.size)  # the first piece loses the space that encoding added
        whole = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pc.take(self.spelling, pa.array(flat))), b"")
        return pc.if_else(ids.is_valid(), whole, None).cast(pa.string())


def _shared(spark: SparkSession, model_path: str) -> str:
    """Send the model file to every executor; returns the name to find it by."""
    spark.sparkContext.addFile(model_path)
    return model_path.rstrip("/").rsplit("/", 1)[-1]


_loaded: dict[str, Pieces] = {}


def _pieces(name: str) -> Pieces:
    if name not in _loaded:
        with open(SparkFiles.get(name), "rb") as f:
            _loaded[name] = Pieces(f.read())
    return _loaded[name]


def encoded(docs: DataFrame, model_path: str, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """``docs`` with the array ``ids`` in place of the column ``text``.

    A null text has null ids, an empty one an empty array.  A column that is
    already called ``ids`` is replaced.  Rows are independent, so order, ties and
    repeated rows do not matter.
    """
    name = _shared(docs.sparkSession, model_path)
    rest = [c for c in docs.columns if c not in (text, ids)]
    df = docs.select(*[F.col(f"`{c}`") for c in rest], F.col(f"`{text}`").alias(ids))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(name)
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                rows = batch.slice(part, 500)
                texts = rows.column(rows.num_columns - 1)
                found = [pieces.encode(t or "") for t in texts.to_pylist()]
                ends = np.append(0, np.cumsum([len(x) // 4 for x in found])).astype(np.int32)
                flat = pa.array(np.frombuffer(b"".join(found), np.int32))
                lists = pa.ListArray.from_arrays(pa.array(ends), flat, mask=texts.is_null())
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], lists], [*rest, ids])

    schema = df.drop(ids).schema.add(ids, ArrayType(IntegerType()))
    return df.mapInArrow(encode, schema)


def decoded(docs: DataFrame, model_path: str, ids: str = "piece_ids", text: str = "text") -> DataFrame:
    """``docs`` with ``text`` in place of the array ``ids``; null ids give a null text."""
    name = _shared(docs.sparkSession, model_path)
    rest = [c for c in docs.columns if c not in (text, ids)]
    df = docs.select(*[F.col(f"`{c}`") for c in rest], F.col(f"`{ids}`").alias(text))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(name)
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                rows = batch.slice(part, 500)
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pieces.decode(rows.column(rows.num_columns - 1))], [*rest, text])

    return df.mapInArrow(decode, df.drop(text).schema.add(text, "string"))


def document_pieces(spark: SparkSession, tables_root: str, tokenizers: str | None = None) -> DataFrame:
    """Piece ids of every stored document, and whether decoding them gives back its text.

    ``tokenizers`` is the folder of the model, by default that named by TOKENIZER_DIR.
    """
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs = documents_table(spark, tables_root).select("doc_id", F.xxhash64("text").alias("was"), "text")
    ids = encoded(docs, model).withColumn("kept_ids", F.col("piece_ids"))
    back = decoded(ids, model)
    same = F.xxhash64("text") == F.col("was")
    return back.select("doc_id", F.col("kept_ids").alias("piece_ids"), F.size("kept_ids").alias("n_pieces"), same.alias("exact"))
