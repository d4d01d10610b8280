"""Personal data in texts: fixed formats first, then identifiers found by their context.

E-mail addresses, IP addresses, card and phone numbers and long keys have
formats that a text pattern recognises.  These seeds show which words come
before an identifier.  Spark scores such contexts and the values found after
them against each other, round by round: a context is trusted if most of its
values are known or trusted identifiers of one kind, and a value is trusted if
a trusted context names it.  The contexts that remain then find identifiers
whose format nobody wrote down.

Names and short ids look like any other word.  They are found after a context
that announces hardly anything but identifiers, if they are rare elsewhere.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.storage import documents_table, written
from headway.llm.textarrays import slices

FORMATS = ("email", "ip", "card", "phone")
KINDS = (*FORMATS, "key")

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_KEY = re.compile(r"(?=[^0-9]*[0-9])(?=[^A-Za-z]*[A-Za-z])[A-Za-z0-9_-]{32,}")
_DIGIT = re.compile(r"[0-9]\S*")
_GROUPS = re.compile(r"[0-9]++(?:(?:\)?[ ./-]|\))\(?[0-9]++)+(?![^\s\"'`()\[\]{}<>.,;:!?#*$%&|=])")
_EDGE = "\"'`()[]{}<>.,;:!?#*$%&|="
_WORD = re.compile(r"\S+")
_OPENING = " \"'`("
_SLOTS = 1 << 22

Span = tuple[int, int, int]  # kind, start, end


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: the characters before an @, back to the last match, and a domain."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL_PART.match(text, start - 1, start):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def formatted(text: str) -> list[Span]:
    """Spans with a known format, by kind, then by place; kinds may overlap."""
    spans = [(0, a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split(".")):
            spans.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if 16 <= m.end() - m.start() and 16 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and _passes_luhn(digits):
            spans.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            spans.append((3, *m.span()))
    return spans


def _contexts(text: str, start: int) -> list[str]:
    """The word and the two words before a place, in lower case."""
    words = text[max(0, start - 80) : start].rstrip(_OPENING).lower().split()[-2:]
    return [" ".join(words[-n:]) for n in (1, 2) if len(words) >= n]


def _free(text: str, spans: list[Span]) -> Iterator[tuple[int, int]]:
    """Words with a digit and runs of digit groups, of six or more characters, that touch none of ``spans``."""
    taken, i, done = sorted((a, b) for _, a, b in spans), 0, 0
    for m in _DIGIT.finditer(text):
        start, end = m.span()
        if start < done:
            continue
        while start and not text[start - 1].isspace():
            start -= 1
        while start < end and text[start] in _EDGE:
            start += 1
        while start < end and text[end - 1] in _EDGE:
            end -= 1
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        groups = _GROUPS.match(text, start)
        if groups and groups.end() > end and not any(a < groups.end() for a, _ in taken[i : i + 1]):
            end = done = groups.end()
        if end - start >= 6 and not any(a < end for a, _ in taken[i : i + 1]):
            yield start, end


class _Terms:
    """Terms as marks in a bit field of half a megabyte, however many they are.

    A term that was never added may seem to be in it, so results are joined
    with the terms themselves afterwards.
    """

    def __init__(self, terms: DataFrame) -> None:
        slot = F.pmod(F.crc32(F.encode("term", "UTF-8")), F.lit(_SLOTS)).cast("int")
        bits = terms.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / 32).alias("at"))
        field = bytearray(_SLOTS // 8)
        for at, mask in bits.agg(F.bit_or(F.expr("shiftleft(1L, slot % 32)"))).toLocalIterator():
            field[4 * at : 4 * at + 4] = mask.to_bytes(4, "little")
        self._field = bytes(field) if any(field) else b""

    def __bool__(self) -> bool:
        return bool(self._field)

    def __contains__(self, term: str) -> bool:
        slot = zlib.crc32(term.encode()) % _SLOTS
        return bool(self._field) and bool(self._field[slot // 8] >> slot % 8 & 1)


def _plain(text: str, spans: list[Span], ends: _Terms | set[str]) -> Iterator[tuple[int, int]]:
    """Words that touch none of ``spans`` and follow a word of ``ends``."""
    heads = {w for w in set(text.lower().split()) if w.rstrip(_OPENING) in ends} if ends else ()
    if not heads:
        return
    taken, i, follows = sorted((a, b) for _, a, b in spans), 0, False
    for m in _WORD.finditer(text):
        word = m[0]
        if follows and (core := word.strip(_EDGE)):
            start = m.end() - len(word.lstrip(_EDGE))
            while i < len(taken) and taken[i][1] <= start:
                i += 1
            if i == len(taken) or taken[i][0] >= start + len(core):
                yield start, start + len(core)
        if word.strip(_OPENING):
            follows = word.lower() in heads


def _keys(text: str, spans: list[Span]) -> list[Span]:
    return [(4, a, b) for a, b in _free(text, spans) if _KEY.fullmatch(text, a, b)]


def _each(texts: pa.Array) -> Iterator[str]:
    """The values one by one, as a batch of long texts would take much memory as a list."""
    return (t.as_py() for t in texts)


def _sightings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each context of each seed and each other word with a digit."""
    for batch in batches:
        rows = set()
        for text in _each(batch.column(0)):
            spans = formatted(text)
            spans += _keys(text, spans)
            found = [(KINDS[k], a, b) for k, a, b in spans] + [(None, a, b) for a, b in _free(text, spans)]
            for kind, a, b in found:
                value = hashlib.blake2b(text[a:b].encode(), digest_size=12).hexdigest()
                rows.update((context, value, kind) for context in _contexts(text, a))
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["context", "value", "kind"])


def learned_contexts(docs: DataFrame, text: str = "text", rounds: int = 3, precision: float = 0.9, least: int = 10) -> DataFrame:
    """Rows (context, kind, trust, values): words that announce an identifier, its kind, and how many values they had.

    A context must hold at least ``least`` different trusted values, and they must
    be the share ``precision`` of all its values.  What else the corpus holds doesn't matter.
    """
    texts = docs.select(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    seen = texts.mapInArrow(_sightings, "context string, value string, kind string")
    seen = written(seen.distinct(), "sightings")
    trusted = seen.select("context", "value", "kind", F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0).alias("trust"))
    for i in range(rounds):
        mass = [F.sum(F.when(F.col("kind") == k, F.col("trust")).otherwise(0.0)).alias(k) for k in KINDS]
        scores = trusted.groupBy("context").agg(F.count(F.lit(1)).alias("values"), *mass)
        kinds = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("mass")) for k in KINDS]))
        scores = scores.select("context", "values", kinds.alias("s")).where(F.col("s.mass") >= least)
        scores = scores.where(F.col("s.mass") >= precision * F.col("values"))
        found = written(scores.select("context", "s.kind", (F.col("s.mass") / F.col("values")).alias("trust"), "values"), "contexts")
        if i == rounds - 1:
            break
        # Values after a trusted context take its kind and its trust.
        named = found.select("context", F.struct(F.col("trust").alias("t"), F.col("kind").alias("k")).alias("c"))
        best = seen.where("kind is null").join(named, "context").groupBy("value").agg(F.max("c").alias("c"))
        trusted = seen.join(best, "value", "left").select(
            "context", "value", F.coalesce("kind", "c.k").alias("kind"),
            F.when(F.col("kind").isNotNull(), 1.0).otherwise(F.coalesce("c.t", F.lit(0.0))).alias("trust"),
        )
    return found


def _all_formatted(text: str) -> list[Span]:
    """Spans with a fixed format, keys, and other words that look like an identifier."""
    spans = formatted(text)
    spans += _keys(text, spans)
    return spans + [(-1, a, b) for a, b in _free(text, spans)]


def _last_words(contexts: DataFrame) -> DataFrame:
    return contexts.select(F.element_at(F.split("context", " "), -1).alias("term"))


def learned_names(docs: DataFrame, contexts: DataFrame, text: str = "text", precision: float = 0.9) -> DataFrame:
    """Rows (context, word, kind): names and short ids, which only their context gives away.

    Of all different words after such a context, at most the share
    1 - ``precision`` are such plain ones.  A word counts if at least half of
    its occurrences in ``docs`` follow one of these contexts, so common words stay.
    """
    texts = docs.select(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    ends = _Terms(_last_words(contexts).union(contexts.select("context")))

    def followers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter()
            for t in _each(batch.column(0)) if ends else ():
                for a, b in _plain(t, _all_formatted(t), ends):
                    seen.update((context, t[a:b]) for context in _contexts(t, a) if context in ends)
            keys = list(zip(*seen)) or [(), ()]
            columns = [*(pa.array(k, pa.string()) for k in keys), pa.array(seen.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["context", "word", "n"])

    found = texts.mapInArrow(followers, "context string, word string, n long")
    found = found.groupBy("context", "word").agg(F.sum("n").alias("n")).join(contexts, "context")
    found = written(found.select("context", "word", "kind", "values", "n"), "followers")
    plain = found.groupBy("context", "values").agg(F.count(F.lit(1)).alias("plain"))
    sure = plain.where(F.col("plain") <= (1 - precision) * (F.col("plain") + F.col("values")))
    found = written(found.join(sure, "context", "left_semi"), "announced_words")
    words = _Terms(found.select(F.col("word").alias("term")))
    if not words:
        return found.select("context", "word", "kind")

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter()
            for t in _each(batch.column(0)):
                for word, n in Counter(t.split()).items():
                    if (core := word.strip(_EDGE)) in words:
                        seen[core] += n
            columns = [pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n"])

    total = texts.mapInArrow(occurrences, "word string, n long").groupBy("word").agg(F.sum("n").alias("total"))
    rare = found.groupBy("word").agg(F.max("n").alias("n")).join(total, "word").where(2 * F.col("n") >= F.col("total"))
    return written(found.join(rare.select("word"), "word").select("context", "word", "kind"), "names")


def spans_of(text: str, contexts: Mapping[str, str], names: Mapping[tuple[str, str], str] | None = None) -> tuple[list[Span], list[Span]]:
    """Spans with a fixed format, and those found as keys, by context, or as a name (context, word)."""
    base = formatted(text)
    more = _keys(text, base)
    free = list(_free(text, base + more))
    if names:
        for a, b in _plain(text, base + more + [(-1, *span) for span in free], {c.split()[-1] for c, _ in names}):
            kind = next((names[c, text[a:b]] for c in reversed(_contexts(text, a)) if (c, text[a:b]) in names), None)
            if kind:
                more.append((KINDS.index(kind), a, b))
    for a, b in free:
        kind = next((contexts[c] for c in reversed(_contexts(text, a)) if c in contexts), None)
        if kind:
            more.append((KINDS.index(kind), a, b))
    return base, more


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, done = [], 0
    for a, b, k in sorted((a, -b, k) for k, a, b in spans):
        if a >= done:
            parts += [text[done:a], f"<{KINDS[k].upper()}>"]
        done = max(done, -b)
    return "".join(parts) + text[done:]


def _with_spans(docs: DataFrame, text: str, schema: str, result: Callable[[str, list[Span], list[Span]], tuple]) -> DataFrame:
    """A struct ``row`` with the columns of ``docs``, and columns computed from the text and its spans."""
    contexts = learned_contexts(docs, text)
    named = learned_names(docs, contexts, text)
    ends = _Terms(_last_words(named))

    def announced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each context of a text's words that have no known format; ``word`` is empty if they look like an identifier."""
        for batch in batches:
            rows = set()
            for text_id, t in zip(batch.column(0).to_pylist(), _each(batch.column(1))):
                spans = _all_formatted(t)
                rows.update((text_id, context, "") for kind, a, _ in spans if kind < 0 for context in _contexts(t, a))
                rows.update((text_id, context, t[a:b]) for a, b in _plain(t, spans, ends) for context in _contexts(t, a))
            ids, *words = zip(*rows) if rows else ((), (), ())
            columns = [pa.array(ids, pa.int64()), *(pa.array(w, pa.string()) for w in words)]
            yield pa.RecordBatch.from_arrays(columns, ["text_id", "context", "word"])

    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    learned = contexts.select("context", F.lit("").alias("word"), "kind").union(named)
    heard = docs.select(F.xxhash64(whole).alias("text_id"), whole.alias("text")).mapInArrow(announced, "text_id long, context string, word string")
    heard = heard.join(learned, ["context", "word"]).groupBy("text_id").agg(F.collect_set(F.struct("context", "word", "kind")).alias("contexts"))
    df = docs.select(F.struct("*").alias("row"), F.xxhash64(whole).alias("text_id"))
    df = df.join(written(heard, "announced"), "text_id", "left").select("row", "contexts")
    names = [part.split()[0] for part in schema.split(", ")]
    full = df.select("row").schema
    for part in schema.split(", "):
        full = full.add(*part.split())

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [*batch.columns, batch.column(0).field(text).fill_null("")]
            yield from slices(pa.RecordBatch.from_arrays(columns, ["row", "contexts", "text"]), "text")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            rows = []
            for t, found in zip(_each(part.column("text")), part.column("contexts").to_pylist()):
                known = {c["context"]: c["kind"] for c in found or () if not c["word"]}
                rows.append(result(t, *spans_of(t, known, {(c["context"], c["word"]): c["kind"] for c in found or () if c["word"]})))
            columns = [pa.array(c) for c in zip(*rows)]
            if rows:
                yield pa.RecordBatch.from_arrays([part.column("row"), *columns], ["row", *names])

    return df.mapInArrow(find, full)


def without_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind.

    Null texts stay null.  Rows are independent, so repeated rows change alike,
    and other columns stay as they are.
    """
    found = _with_spans(docs, text, "clean string", lambda t, base, more: (redacted(t, base + more),))
    clean = F.when(F.col(f"row.`{text}`").isNotNull(), F.col("clean")).alias(text)
    return found.select(*[clean if c == text else F.col(f"row.`{c}`") for c in docs.columns])


def personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``docs`` in ``row``, and what was found in ``text``.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the spans with a
    fixed format, and ``base_sha256`` is the digest of their list.  ``spans``
    lists all spans as kind:start:end, in code points, the end excluded, and
    ``n_spans`` counts them.  Null and empty texts have none.
    """

    def result(_: str, base: list[Span], more: list[Span]) -> tuple:
        counts = [sum(k == kind for k, _, _ in base) for kind in range(len(FORMATS))]
        return (*counts, hashlib.sha256(listed(base).encode()).hexdigest(), listed(base + more), len(base + more))

    counts = ", ".join(f"n_{k} long" for k in FORMATS)
    return _with_spans(docs, text, f"{counts}, base_sha256 string, spans string, n_spans long", result)


def document_personal_data(spark: SparkSession, tables_root: str) -> DataFrame:
    """Personal data of every stored document, by place."""
    found = personal_data(documents_table(spark, tables_root).select("doc_id", "text"))
    return found.select("row.doc_id", *[c for c in found.columns if c != "row"])
