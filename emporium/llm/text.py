"""Vectorised reading of text columns inside Spark tasks.

Arrow hands a task its texts as one run of UTF-8 bytes with offsets. The helpers here find
words and hash them for a whole run at once with numpy, so no Python code runs per word.
Runs are cut to a few megabytes, which bounds a task's memory by the longest single text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RUN_BYTES = 4 << 20
LONG_WORD = 256

_M1 = np.uint64(0x9E3779B97F4A7C15)
_M2 = np.uint64(0xBF58476D1CE4E5B9)
_M3 = np.uint64(0x94D049BB133111EB)

#: Bytes that separate words made of anything but ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

#: Bytes of words made of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = True
ALPHANUMERIC[0x80:] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def bounded_batches(spark: SparkSession) -> None:
    """Let Arrow batches end at 32 MB, whatever the length of the texts in them."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(32 << 20))


def add_columns(
    df: DataFrame,
    f: Callable[[pa.RecordBatch], dict[str, pa.Array]],
    added: str,
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """``df`` with the columns of the schema ``added``, computed by ``f`` for runs of rows.

    A run's ``text`` column holds a few megabytes, or one longer text. Columns of ``df`` whose
    names clash with added ones give way to them; ``keep`` names the columns to return, all by default.
    """
    bounded_batches(df.sparkSession)
    new = StructType.fromDDL(added)
    clash = {x.name.lower() for x in new}
    old = [x for x in df.schema if x.name.lower() not in clash and (keep is None or x.name in keep)]
    names = [x.name for x in old]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch, text):
                out = f(run)
                yield pa.RecordBatch.from_arrays(
                    [column(run, n) for n in names] + [pa.array(out[x.name]) for x in new],
                    names + [x.name for x in new],
                )

    return df.mapInArrow(each, StructType(old + list(new)))


def map_runs(df: DataFrame, f: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, text: str = "text") -> DataFrame:
    """Rows that ``f`` makes from runs of rows whose ``text`` column holds a few megabytes."""
    bounded_batches(df.sparkSession)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch, text):
                yield f(run)

    return df.mapInArrow(each, schema)


def runs(batch: pa.RecordBatch, text: str = "text", limit: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with at most ``limit`` bytes of text and 4,095 rows, or a single longer row."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(text))), 0)
    ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = min(max(int(np.searchsorted(ends, before + limit, side="right")), first + 1), first + 4095)
        yield batch.slice(first, last - first)
        first = last


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, one after the other, and the offsets of each text; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    texts = pa.concat_arrays(texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    h = (h ^ (h >> np.uint64(30))) * _M2
    h = (h ^ (h >> np.uint64(27))) * _M3
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """The words of several texts: byte positions, 64-bit hashes, and the first word of each text."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, k: int) -> np.ndarray:
        """Whether ``k`` words from each word on lie in one text."""
        return np.arange(len(self.start)) + k <= np.repeat(self.first[1:], self.counts)

    def word(self, i: int) -> bytes:
        return self.data[self.start[i] : self.end[i]].tobytes()


def words(texts: pa.Array, letters: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Find and hash the words of ``texts``: longest runs of the bytes marked in ``letters``."""
    data, offsets = utf8(texts)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = letters[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    heads = offsets[:-1][np.diff(offsets) > 0]
    begins[heads] = inside[heads]
    ends = inside[:-1] & ~inside[1:]
    tails = offsets[1:][np.diff(offsets) > 0] - 1
    ends[tails] = inside[tails]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), hash_spans(data, start, end))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, eight bytes at a time."""
    size = end - start
    h = mix(size.astype(np.uint64) * _M1)
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    keep = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    rows, at = None, 0
    while True:
        if rows is None:
            h = mix((h ^ (eight[start] & keep[np.minimum(size, 8)])) * _M1)
        else:
            h[rows] = mix((h[rows] ^ (eight[start[rows] + at] & keep[np.minimum(size[rows] - at, 8)])) * _M1)
        at += 8
        rows = np.flatnonzero((size > at) & (size <= LONG_WORD)) if rows is None else rows[size[rows] > at]
        if not len(rows):
            break
    for i in np.flatnonzero(size > LONG_WORD):
        h[i] = xxhash.xxh3_64_intdigest(data[start[i] : end[i]])
    return h


def window_hashes(h: np.ndarray, k: int) -> np.ndarray:
    """Hash of every ``k`` neighbouring hashes, padded at the end; built from halves, so in log2(k) steps."""

    def joined(a: np.ndarray, b: np.ndarray, shift: int) -> np.ndarray:
        moved = np.zeros_like(b)
        moved[: max(0, len(b) - shift)] = b[shift:]
        return mix(a * _M1 + moved)

    done, size, power, span = None, 0, h, 1
    while k:
        if k & 1:
            done, size = (power, span) if done is None else (joined(done, power, size), size + span)
        k >>= 1
        if k:
            power, span = joined(power, power, span), span * 2
    return done


def spread(marks: np.ndarray, k: int) -> np.ndarray:
    """Whether each place is among the ``k`` places from a marked one on."""
    steps = np.zeros(len(marks) + k, np.int32)
    steps[: len(marks)] = marks
    steps[k:] -= marks
    return np.cumsum(steps[: len(marks)]) > 0
