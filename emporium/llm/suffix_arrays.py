"""Removing byte strings that an earlier document already has, through suffix arrays.

Reference sections (see ``passages``) are sorted by the first eight bytes of their suffixes. The byte in
front of each suffix, in this order, is their Burrows-Wheeler transform of order eight. Suffixes with equal
first bytes are intervals, and each step extends all intervals by the byte in front, so common prefixes
come by increasing length. A suffix that is alone is dropped for good, and the expansion stops at the
minimum length. What is left are the groups of equal strings of that length; each string is removed unless
its document has the smallest id of its group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.passages import CHUNK_BYTES, Search, Units, remove_repeats
from emporium.llm.text import mix, utf8
from emporium.sources.tables import read_table

LEAST_BYTES = 50
PIECE_BYTES = 16


def equal_strings(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``text`` that start a string found elsewhere, and the group of equal strings of each.

    ``length`` is 8 or more.
    """
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(text), ">u8", padded, strides=(1,)).astype(np.uint64)
    order = np.argsort(eight)
    live, group = _together(order, eight[order])
    for _ in range(length - 8):
        longer = live - 1  # the text ends with a separator, so its first byte may follow its last
        front = text[longer]
        by = np.argsort(front, kind="stable")  # intervals stay in order behind each new byte
        live, group = _together(longer[by] % len(text), group[by], front[by])
    return live, group


def _together(suffixes: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that share all keys with a neighbour, and a number for each such interval."""
    new = np.ones(len(suffixes) + 1, bool)
    if len(suffixes):
        new[1:-1] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    held = ~(new[:-1] & new[1:])
    return suffixes[held], np.cumsum(new[:-1][held], dtype=np.int32) - 1


def earlier_strings(length: int):
    """An index that marks the strings which a smaller owner has."""

    def index(sections: list[bytes], owner: np.ndarray, times: np.ndarray) -> np.ndarray:
        size = np.array([len(x) for x in sections])
        text = np.frombuffer(b"\xff".join(sections) + b"\xff", np.uint8)  # no UTF-8 text holds this byte
        row = np.repeat(np.arange(len(size)), size + 1)
        place = np.arange(len(text)) - np.repeat(np.cumsum(size + 1) - size - 1, size + 1)
        order, group = equal_strings(text, length)
        whole = (place + length <= size[row])[order]
        order, group = order[whole], group[whole]
        least = np.full(int(group.max(initial=0)) + 1, np.iinfo(np.int64).max)
        own = owner[row[order]]
        np.minimum.at(least, group, own)
        hit = order[least[group] < own]
        matched = np.zeros(len(size), np.uint64)
        np.bitwise_or.at(matched, row[hit], np.uint64(1) << place[hit].astype(np.uint64))
        return matched

    return index


def _pieces(data: np.ndarray) -> np.ndarray:
    """Hash of the 16 bytes from each byte on."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    eight = np.ndarray(len(data) + 8, "<u8", padded, strides=(1,)).astype(np.uint64)
    return mix(mix(eight[: len(data)]) + eight[8 : len(data) + 8])


def _read(texts: pa.Array) -> Units:
    data, first = utf8(texts)
    return Units(data, 1, first, _pieces(data))


def remove_earlier_strings(docs: DataFrame, length: int = LEAST_BYTES, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for each row of ``docs(doc_id, text)``.

    ``kept`` are the UTF-8 bytes outside of all strings of ``length`` bytes (17 to 79) that also start in a
    document with a smaller id; ``n_spans`` counts the runs removed. Matches don't cross documents. Null
    and empty texts have no bytes. Rows that share an id don't match each other; a null id is the largest.
    """

    def result(rows: pa.Table, u: Units, covered: np.ndarray) -> pa.Table:
        kept, removed, spans = [], [], []
        for a, b in zip(u.first[:-1], u.first[1:]):
            gone = covered[a:b]
            kept.append(u.data[a:b][~gone].tobytes())
            removed.append(int(gone.sum()))
            spans.append(int((gone[1:] & ~gone[:-1]).sum()) + int(gone[:1].sum()))
        table = {"doc_id": rows["doc_id"], "n_bytes": np.diff(u.first), "n_removed": pa.array(removed, pa.int64())}
        return pa.table(table | {"n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary())})

    search = Search(_read, length, PIECE_BYTES, earlier_strings(length), by_owner=True)
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return remove_repeats(docs, search, result, schema, chunk_bytes)


def document_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes of every document outside of 50-byte strings that an earlier document has."""
    found = remove_earlier_strings(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
