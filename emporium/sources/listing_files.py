"""Third-party listing files: comma-separated text or an archive of it, in whatever encoding it came.

Each file is one row with its content, so files are decoded in parallel and a file that can't be read
becomes a row that says why, not a failed job.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_ZIP = b"PK\x03\x04"


def read_listing_files(files: DataFrame, content: str = "content") -> DataFrame:
    """``files`` with ``header``, ``rows`` (the cells of each listing) and ``problem`` in place of ``content``.

    An archive is known by its first bytes and must hold exactly one listing, a member ending in ``.csv``.
    Text is UTF-8 with or without a byte-order mark, else Windows-1252. Empty lines are no rows, and line
    breaks inside quotes belong to their cell. ``problem`` is NULL for a file that could be read.
    """
    files.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(32 << 20))
    cells = ArrayType(StringType())
    kept = [f for f in files.schema if f.name not in (content, "header", "rows", "problem")]
    new = [StructField("header", cells), StructField("rows", ArrayType(cells)), StructField("problem", StringType())]
    kinds = [pa.list_(pa.string()), pa.list_(pa.list_(pa.string())), pa.string()]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            for i in range(batch.num_rows):  # one file at a time: a file may be large
                found = _listing(batch.column(names.index(content))[i].as_py())
                arrays = [batch.column(names.index(f.name)).slice(i, 1) for f in kept]
                arrays += [pa.array([x], kind) for x, kind in zip(found, kinds)]
                yield pa.RecordBatch.from_arrays(arrays, [f.name for f in (*kept, *new)])

    return files.mapInArrow(decode, StructType(kept + new))


def _listing(content: bytes | None) -> tuple[list[str] | None, list[list[str]], str | None]:
    csv.field_size_limit(1 << 30)
    try:
        lines = csv.reader(io.StringIO(_text(_member(bytes(content or b""))), newline=""))
        header = next(lines, None)
        if not header:
            return None, [], "no header"
        return header, [line for line in lines if line], None
    except (csv.Error, UnicodeDecodeError, ValueError, zipfile.BadZipFile, NotImplementedError, RuntimeError) as error:
        return None, [], str(error)


def _member(content: bytes) -> bytes:
    if not content.startswith(_ZIP):
        return content
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        listings = [n for n in archive.namelist() if n.lower().endswith(".csv")]
        if len(listings) != 1:
            raise ValueError(f"archive with {len(listings)} listings")
        return archive.read(listings[0])


def _text(content: bytes) -> str:
    try:
        return content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return content.decode("cp1252")
