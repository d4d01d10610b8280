"""Tokenising timetable feed files and reading their values.

A landed feed member is one text value holding a whole headered CSV file.
``tokenize_feed_files`` splits such files into records with Python's C-backed
``csv`` module inside ``mapInArrow`` tasks, streaming bounded Arrow batches;
everything after that (choosing columns by header name, typing, validation)
is Spark SQL.  The dialect: comma separated, double-quote quoting with a
doubled quote meaning one quote, quoted fields may hold commas and line
breaks, optional byte-order mark, LF or CRLF line ends, final line break
optional.  Blank lines hold no record.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOM = "\ufeff"
RECORDS_SCHEMA = (
    "ingestion_date date, file_name string, record_no long, header array<string>, fields array<string>"
)
HEADERS_SCHEMA = "ingestion_date date, file_name string, header array<string>"
_BATCH_ROWS = 8192

# The functions below run inside Python workers.  Shipping this module by
# value lets executors run them without the package installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def split_records(text: str) -> Iterator[list[str]]:
    """CSV records of one file in file order; the header comes first."""
    # Set here rather than at import: executors receive this function by value.
    csv.field_size_limit(sys.maxsize)
    if text.startswith(BOM):
        text = text[1:]
    for record in csv.reader(io.StringIO(text, newline=""), strict=False):
        if record:
            yield record


_RECORD_FIELDS = [
    ("ingestion_date", pa.date32()),
    ("file_name", pa.string()),
    ("record_no", pa.int64()),
    ("header", pa.list_(pa.string())),
    ("fields", pa.list_(pa.string())),
]
_HEADER_FIELDS = [
    ("ingestion_date", pa.date32()),
    ("file_name", pa.string()),
    ("header", pa.list_(pa.string())),
]


class _BatchBuilder:
    """Accumulates output rows column by column and emits bounded Arrow batches."""

    def __init__(self, fields: list[tuple[str, pa.DataType]]):
        self.schema = pa.schema(fields)
        self.columns: list[list] = [[] for _ in fields]

    def add(self, *values) -> bool:
        for column, value in zip(self.columns, values):
            column.append(value)
        return len(self.columns[0]) >= _BATCH_ROWS

    def flush(self) -> pa.RecordBatch:
        arrays = [pa.array(c, f.type) for c, f in zip(self.columns, self.schema)]
        for column in self.columns:
            column.clear()
        return pa.RecordBatch.from_arrays(arrays, schema=self.schema)

    def pending(self) -> bool:
        return bool(self.columns[0])


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out = _BatchBuilder(_RECORD_FIELDS)
    for batch in batches:
        cols = batch.to_pydict()
        for day, name, content in zip(cols["ingestion_date"], cols["file_name"], cols["content"]):
            if content is None:
                continue
            records = split_records(content)
            header = next(records, None)
            if header is None:
                continue
            for number, record in enumerate(records, start=1):
                if out.add(day, name, number, header, record):
                    yield out.flush()
    if out.pending():
        yield out.flush()


def _header_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out = _BatchBuilder(_HEADER_FIELDS)
    for batch in batches:
        cols = batch.to_pydict()
        for day, name, content in zip(cols["ingestion_date"], cols["file_name"], cols["content"]):
            header = next(split_records(content), None) if content is not None else None
            out.add(day, name, header)
    if out.pending():
        yield out.flush()


def tokenize_feed_files(files: DataFrame) -> DataFrame:
    """(ingestion_date, file_name, content) -> one row per CSV data record.

    Each row carries the file's header names next to its fields, so columns
    can be chosen by name without a join.  record_no counts data records in
    file order from 1.  A file is a single value, so it is tokenised inside
    one task; files are spread over tasks.
    """
    return files.select("ingestion_date", "file_name", "content").mapInArrow(
        _tokenize_batches, RECORDS_SCHEMA
    )


def feed_headers(files: DataFrame) -> DataFrame:
    """(ingestion_date, file_name, header names); only the first record of each file is read."""
    return files.select("ingestion_date", "file_name", "content").mapInArrow(
        _header_batches, HEADERS_SCHEMA
    )


def column_position(name: str, header: str = "header") -> Column:
    """1-based position of a column name in the header, 0 when absent."""
    return F.array_position(F.col(header), F.lit(name)).cast("int")


def field_text(fields: Column, position: Column) -> Column:
    """The field at a 1-based header position; NULL when absent, short or empty."""
    value = F.when(position > 0, F.try_element_at(fields, position))
    return F.nullif(value, F.lit(""))


# Text accepted by the typed columns: an optionally signed integer, and a
# plain decimal number, each with blanks around it allowed.
_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
_FEED_DATE_TEXT = r"^[0-9]{8}$"


def to_int(text: Column) -> Column:
    """32-bit int of integer text (blanks around ignored), else NULL."""
    return F.when(text.rlike(_INT_TEXT), F.trim(text).try_cast("int"))


def to_double(text: Column) -> Column:
    """Double of decimal-number text (blanks around ignored), else NULL."""
    return F.when(text.rlike(_DECIMAL_TEXT), F.trim(text).try_cast("double"))


def to_flag(text: Column) -> Column:
    """True for '1', false for '0' (blanks around ignored), else NULL."""
    t = F.trim(text)
    return F.when(t == "1", F.lit(True)).when(t == "0", F.lit(False))


def to_feed_date(text: Column) -> Column:
    """Date of exactly eight digits yyyyMMdd forming a real date, else NULL."""
    return F.when(text.rlike(_FEED_DATE_TEXT), F.try_to_date(text, "yyyyMMdd"))


TYPE_CASTS = {"int": to_int, "double": to_double, "boolean": to_flag}
