"""Finding benchmark passages in documents by a prefix-filtered set join.

An item is cut into windows of consecutive words; a window is contained in a document when all
its words stand there in order. A document that holds the window must hold the window's rarest
word, so that one word is all that has to be joined (the prefix for full containment). Words are
ordered by how often the documents use them, counted over all documents. A joined word fixes where
the window would begin; candidates that would leave the document are dropped (length and position
bounds), and the rest are verified word by word.

Benchmarks are read in blocks of bounded size, and each block meets all documents once, so neither
the benchmark nor the documents are ever held whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.text import ALPHANUMERIC, Words, add_columns, column, map_runs, spread, words
from emporium.operators.ranking import materialize
from emporium.sources.tables import read_table

WINDOW = 13
BLOCK_BYTES = 8 << 20

#: What the blocks before have found, while another block is matched.
EARLIER = {"hit_items": "_earlier_items", "hit_words": "_earlier_words"}


@dataclass
class Windows:
    """Distinct windows of one length: their words' hashes, and the items that hold each."""

    words: np.ndarray
    items: list[np.ndarray]
    rarest: np.ndarray | None = None
    place: np.ndarray | None = None

    def order(self, vocabulary: np.ndarray, counts: np.ndarray) -> None:
        """Find each window's rarest word and sort the windows by it."""
        seen = counts[np.searchsorted(vocabulary, self.words)]
        place = np.argmin(seen, axis=1)
        rarest = self.words[np.arange(len(place)), place]
        by = np.argsort(rarest, kind="stable")
        self.words, self.items = self.words[by], [self.items[i] for i in by]
        self.rarest, self.place = rarest[by], place[by]

    def found(self, w: Words) -> tuple[np.ndarray, np.ndarray]:
        """Where these windows start among the words of ``w``, and which they are."""
        maybe = np.zeros(1 << 16, bool)
        maybe[self.rarest >> np.uint64(48)] = True
        at = np.flatnonzero(maybe[w.hash >> np.uint64(48)])
        low = np.searchsorted(self.rarest, w.hash[at], "left")
        n = np.searchsorted(self.rarest, w.hash[at], "right") - low
        at, low, n = at[n > 0], low[n > 0], n[n > 0]
        which = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        at = np.repeat(at, n)
        text = np.searchsorted(w.first, at, "right") - 1
        start, size = at - self.place[which], self.words.shape[1]
        fits = (start >= w.first[text]) & (start + size <= w.first[text + 1])
        start, which = start[fits], which[fits]
        for k in range(size):
            same = w.hash[start + k] == self.words[which, k]
            start, which = start[same], which[same]
        return start, which


def mark_contamination(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES, keep: list[str] | None = None
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside windows of ``items``) and ``hit_items`` (their ids).

    ``docs`` needs ``text``, ``items`` needs ``item_id`` and ``text``. Words are runs of ASCII letters
    and digits and of all characters beyond ASCII; ASCII capitals count as small letters. An item with
    fewer words than ``window`` is one window. Null and empty texts have no words and hit nothing;
    repeated items count once; without items every document is clean. Columns of ``docs`` named as the
    added ones are replaced.
    """
    names = [c for c in docs.columns if c.lower() not in ("n_words", "n_hit", "hit_items", "hit_words")]
    kept = [c for c in names if keep is None or c in keep]
    out, first = docs.select(*names), True
    for ids, groups in _blocks(items, window, block_bytes):
        if not first:
            out = materialize(out)
        _order(docs, groups)
        out = _mark(out, ids, groups, first)
        first = False
    if first:
        out = _mark(out, [], [], True)
    return out.select(*kept, "n_words", "n_hit", F.array_distinct("hit_items").alias("hit_items"))


def _blocks(items: DataFrame, window: int, block_bytes: int) -> Iterator[tuple[list[str], list[Windows]]]:
    ids, texts, size = [], [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        ids.append(row[0] or "")
        texts.append(row[1])
        size += len(row[1])
        if size >= block_bytes:
            yield ids, _windows(texts, window)
            ids, texts, size = [], [], 0
    if ids:
        yield ids, _windows(texts, window)


def _windows(texts: list[str], window: int) -> list[Windows]:
    w = words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
    by_size: dict[int, dict[bytes, set[int]]] = {}
    for item, (a, b) in enumerate(zip(w.first[:-1], w.first[1:])):
        size = min(window, b - a)
        for i in range(a, b - size + 1) if size else ():
            by_size.setdefault(size, {}).setdefault(w.hash[i : i + size].tobytes(), set()).add(item)
    return [
        Windows(np.frombuffer(b"".join(found), np.uint64).reshape(-1, size), [np.array(sorted(x)) for x in found.values()])
        for size, found in sorted(by_size.items())
    ]


def _order(docs: DataFrame, groups: list[Windows]) -> None:
    """Order the windows' words by their number of uses in all documents."""
    vocabulary = np.unique(np.concatenate([g.words.ravel() for g in groups] or [np.zeros(0, np.uint64)]))
    if not len(vocabulary):
        return

    def count(run: pa.RecordBatch) -> pa.RecordBatch:
        h = words(column(run, "text"), ALPHANUMERIC, lower=True).hash
        maybe = np.zeros(1 << 16, bool)
        maybe[vocabulary >> np.uint64(48)] = True
        h = h[maybe[h >> np.uint64(48)]]
        at = np.minimum(np.searchsorted(vocabulary, h), len(vocabulary) - 1)
        n = np.bincount(at[vocabulary[at] == h], minlength=len(vocabulary))
        used = np.flatnonzero(n)
        return pa.RecordBatch.from_arrays([pa.array(used), pa.array(n[used])], ["word", "n"])

    # One row for each word of the block of items, however many documents there are.
    counts = np.zeros(len(vocabulary), np.int64)
    for word, n in map_runs(docs.select("text"), count, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        counts[word] = n
    for g in groups:
        g.order(vocabulary, counts)


def _mark(docs: DataFrame, ids: list[str], groups: list[Windows], first: bool) -> DataFrame:
    """Add a block's hits; ``hit_words`` holds a bit for each word, so blocks that overlap count once."""
    names = pa.array(ids, pa.string())
    shared = docs.sparkSession.sparkContext.broadcast(groups)

    def mark(run: pa.RecordBatch) -> dict[str, pa.Array]:
        w = words(column(run, "text"), ALPHANUMERIC, lower=True)
        hit = np.zeros(len(w.start), bool)
        pairs = [np.zeros((0, 2), np.int64)]
        for g in shared.value:
            start, which = g.found(w)
            marks = np.zeros(len(hit), bool)
            marks[start] = True
            hit |= spread(marks, g.words.shape[1])
            text = np.searchsorted(w.first, start, "right") - 1
            found = np.unique(np.stack([text, which], 1), axis=0)
            pairs += [np.stack([np.full(len(g.items[j]), i), g.items[j]], 1) for i, j in found]
        found = np.unique(np.concatenate(pairs), axis=0)
        before = None if first else column(run, EARLIER["hit_words"])
        bits = []
        for i, (a, b) in enumerate(zip(w.first[:-1], w.first[1:])):
            if before is not None and (x := before[i].as_py()):
                hit[a:b] |= np.unpackbits(np.frombuffer(x, np.uint8), count=b - a).astype(bool)
            bits.append(np.packbits(hit[a:b]).tobytes() if hit[a:b].any() else b"")
        total = np.concatenate([[0], np.cumsum(hit)])
        lists = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(found[:, 0], np.arange(len(w.first))), pa.int32()), names.take(pa.array(found[:, 1]))
        )
        if not first:
            both = zip(column(run, EARLIER["hit_items"]).to_pylist(), lists.to_pylist())
            lists = pa.array([a + b for a, b in both], pa.list_(pa.string()))
        return {
            "n_words": pa.array(w.counts),
            "n_hit": pa.array(total[w.first[1:]] - total[w.first[:-1]]),
            "hit_items": lists,
            "hit_words": pa.array(bits, pa.binary()),
        }

    if not first:
        docs = docs.drop(*EARLIER.values()).withColumnsRenamed(EARLIER)
    return add_columns(docs, mark, "n_words long, n_hit long, hit_items array<string>, hit_words binary")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold 13-word passages of benchmark items, and whether these make up a twentieth of them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = mark_contamination(docs, read_table(spark, sf_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("hit_items")), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def is_contaminated():
    """At least one hit word, and at least one in twenty."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
