"""Web captures as WARC archives: writing pages, and assembling captures from records.

Each page becomes a request, a response and a metadata record.  Pages with equal
payloads are stored once: later ones become revisit records that name the first.
Archives are gzipped text files with the record separator as line end, so Spark's
own writer commits them and any file system will do.  Reading goes line by line
and keeps one record in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.storage import written
from headway.session import fresh_dir

LEAST_SHARED_BYTES = 100
_END = "\r\n"
_RECORD = (
    "kind string, id string, concurrent_to string, refers_to string, uri string, date string, "
    "digest string, payload_bytes long, payload binary, fields map<string,string>"
)


def _record(kind: str | Column, record_id: Column, block: Column, *headers: Column) -> Column:
    """The text of one record; a null header is left out."""
    lines = F.concat_ws(
        _END, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind),
        F.concat(F.lit("WARC-Record-ID: "), record_id), *headers, F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    return F.concat(lines, F.lit(_END * 2), block)


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as archives to the new folder ``path``.

    Of pages with equal payloads of at least a hundred bytes, the one with the
    smallest page_id is a response, and the others revisit it; of repeated rows
    one is.  Null html counts as empty; a null url or page_id has an empty field.
    """
    page = pages.select(
        "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"), F.monotonically_increasing_id().alias("row"),
    ).withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    place = F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "row")
    shared = page.where(F.octet_length("html") >= LEAST_SHARED_BYTES)
    first = shared.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    page = page.join(first.select("digest", "first"), "digest", "left")

    uuid = lambda kind, p: F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        F.md5(F.concat_ws("/", F.lit(kind), p["page_id"].cast("string"), p["row"].cast("string"))),
        "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    revisit = F.col("first").isNotNull() & (F.col("first") != place)
    own = uuid("capture", place)
    to, at = header("WARC-Concurrent-To", own), header("WARC-Date", F.lit(date))
    uri = header("WARC-Target-URI", F.col("url"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}{_END}"), F.when(revisit, "").otherwise(F.col("html")))
    request = F.concat(F.lit("GET "), F.col("url"), F.lit(f" HTTP/1.1{_END}{_END}"))
    about = F.concat(
        F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f"{_END}payload-bytes: "), F.octet_length("html").cast("string"), F.lit(_END),
    )
    records = F.array(
        _record("request", uuid("request", place), request, to, uri, at),
        _record(
            F.when(revisit, "revisit").otherwise("response"), own, http, uri, at,
            header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
            F.when(revisit, header("WARC-Refers-To", uuid("capture", F.col("first")))),
        ),
        _record("metadata", uuid("metadata", place), about, to, uri, at),
    )
    page.select(F.explode(records).alias("value")).write.option("lineSep", _END * 2).option("compression", "gzip").text(path)


def _parsed(head: dict[str, str], block: bytes, payloads: bool) -> tuple:
    """A row of ``_RECORD``."""
    kind, fields, payload, size, digest = head.get("warc-type"), None, None, None, head.get("warc-payload-digest", "").rpartition(":")[2]
    if kind == "response":
        payload = block.partition(b"\r\n\r\n")[2]
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    elif kind == "metadata":
        lines = (x.partition(":") for x in block.decode(errors="replace").splitlines())
        fields = [(k.strip().lower(), v.strip()) for k, colon, v in lines if colon]
    names = ("warc-record-id", "warc-concurrent-to", "warc-refers-to", "warc-target-uri", "warc-date")
    return kind, *map(head.get, names), digest or None, size, payload if payloads else None, fields


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the gzipped archives under ``path``.

    For a response, size and digest are those of the payload itself.  Without
    ``payloads`` that column is null.  A record that its file cuts short is left out.
    """
    types = spark.createDataFrame([], _RECORD).schema
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("line"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * 7 + [pa.int64(), pa.binary(), pa.map_(pa.string(), pa.string())]
        file, head, block, missing = None, None, [], 0  # missing: bytes of the block still to come
        for batch in batches:
            rows = []
            for name, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name != file:
                    file, head, missing = name, None, 0
                if missing:
                    block.append(line + b"\n")
                    missing -= len(line) + 1
                elif head is None:
                    head = {} if line.startswith(b"WARC/") else None
                    continue
                elif line not in (b"\r", b""):
                    key, _, value = line.decode(errors="replace").partition(":")
                    head[key.strip().lower()] = value.strip()
                    continue
                else:
                    block, missing = [], int(head.get("content-length", 0))
                if missing <= 0:
                    whole = b"".join(block)
                    rows.append(_parsed(head, whole[: len(whole) + missing], payloads))
                    head, missing = None, 0
            columns = list(zip(*rows)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], types.names)

    return lines.mapInArrow(parse, types)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its ``id``, ``response``, ``request`` and ``metadata`` fields.

    Requests and metadata meet the response or revisit record that they are
    concurrent to.  What a capture lacks is null; of a repeated record one stays.
    """
    of = lambda *kinds: F.first(F.when(F.col("kind").isin(*kinds), F.struct(*[c for c in records.columns if c != "fields"])), ignorenulls=True)
    metadata = F.first(F.when(F.col("kind") == "metadata", F.col("fields")), ignorenulls=True)
    capture = F.coalesce("concurrent_to", "id").alias("capture")
    found = records.groupBy(capture).agg(of("response", "revisit").alias("response"), of("request").alias("request"), metadata.alias("metadata"))
    return found.withColumnRenamed("capture", "id")


def archived_pages(spark: SparkSession, tables_root: str) -> DataFrame:
    """Archive the stored pages, read them back and report each capture.

    A revisit has its payload's size and digest, and the page whose response holds it.
    """
    path = fresh_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_root.rstrip('/')}/pages.parquet"), path)
    found = captures(read_records(spark, path, payloads=False)).select(
        "id", F.col("metadata")["page-id"].try_cast("long").alias("page_id"),
        F.coalesce("response.payload_bytes", F.col("metadata")["payload-bytes"].try_cast("long")).alias("payload_bytes"),
        F.col("response.digest").alias("payload_digest"), F.col("response.kind").alias("record_type"), F.col("response.refers_to").alias("first"),
    )
    found = written(found, "captures")
    stored = found.where("record_type = 'response'").select(F.col("id").alias("first"), F.col("page_id").alias("refers_to"))
    return found.join(stored, "first", "left").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
