"""Unpacking delivered feed archives on executors.

A zip archive cannot be split, so archives are the unit of parallelism: each
task opens the archives of its partition with Python's ``zipfile`` and emits
one row per wanted member.  An archive that cannot be read emits a single row
without a member, so it stays visible downstream instead of stopping the job.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from headway.schemas import FEED_MEMBERS

MEMBERS_SCHEMA = "path string, file_name string, bytes long, content string, error string"
# The functions below run inside Python workers.  Shipping this module by
# value lets executors run them without the package installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FIELDS = [
    ("path", pa.string()),
    ("file_name", pa.string()),
    ("bytes", pa.int64()),
    ("content", pa.string()),
    ("error", pa.string()),
]


def read_members(blob: bytes, wanted: tuple[str, ...]) -> list[tuple[str, int | None, str | None, str | None]]:
    """(name, uncompressed size, UTF-8 text, error) of the wanted members, in archive order."""
    found = []
    with zipfile.ZipFile(io.BytesIO(blob)) as archive:
        for info in archive.infolist():
            if info.filename in wanted:
                try:
                    found.append((info.filename, info.file_size, archive.read(info).decode("utf-8"), None))
                except Exception as err:  # one damaged member leaves the others
                    found.append((info.filename, None, None, f"{type(err).__name__}: {err}"))
    return found


def _unpack_batches(batches: Iterator[pa.RecordBatch], wanted: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(_FIELDS)
    for batch in batches:
        cols = batch.to_pydict()
        rows: list[tuple] = []
        for path, blob in zip(cols["path"], cols["content"]):
            try:
                if blob is None:
                    raise ValueError("archive has no content")
                rows += [(path, *member) for member in read_members(blob, wanted)]
            except Exception as err:  # any unreadable archive is reported, not fatal
                rows.append((path, None, None, None, f"{type(err).__name__}: {err}"))
        if rows:
            arrays = [pa.array([r[i] for r in rows], f[1]) for i, f in enumerate(_FIELDS)]
            yield pa.RecordBatch.from_arrays(arrays, schema=schema)


def unpack_archives(archives: DataFrame, wanted: tuple[str, ...] = FEED_MEMBERS) -> DataFrame:
    """(path, content) archives -> (path, file_name, bytes, content, error) member rows."""
    def unpack(batches):
        return _unpack_batches(batches, wanted)

    return archives.select("path", "content").mapInArrow(unpack, MEMBERS_SCHEMA)
