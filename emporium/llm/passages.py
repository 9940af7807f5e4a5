"""Finding repeated passages across a corpus without comparing documents with each other.

The search is for windows of fixed length (words or bytes) that occur more than once. Each window is
filed under its anchor, the short piece inside it with the smallest hash, so equal windows always
share an anchor. Neighbouring windows with one anchor form a section. The work then runs in rounds
over chunks of documents and shards of anchors:

1. chunks send their anchors' hashes, shards answer which of them occur more than once;
2. chunks send the sections of repeated anchors, each distinct one once, as reference text; shards
   index theirs and answer which windows of each section are repeated;
3. chunks remove what repeated windows cover.

Chunks and shards grow in number with the corpus, not in size. A passage that very many documents
share reaches its shard once for each chunk.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.text import bounded_batches, hash_spans, mix, spread

CHUNK_BYTES = 4 << 20
BATCH_BYTES = 1 << 20

_PLACE = np.uint64((1 << 28) - 1)


@dataclass
class Units:
    """The words or bytes of a chunk: their content, where texts begin, and a hash of the piece from each on."""

    data: np.ndarray
    width: int
    first: np.ndarray
    piece: np.ndarray


@dataclass
class Sections:
    """Sections whose anchors may repeat, ordered by shard and content."""

    start: np.ndarray
    count: np.ndarray
    text: np.ndarray
    shard: np.ndarray
    anchor: np.ndarray
    content: np.ndarray

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """First row of each distinct section, and the distinct section of each row."""
        new = np.ones(len(self.start), bool)
        new[1:] = (self.content[1:] != self.content[:-1]) | (self.shard[1:] != self.shard[:-1])
        return np.flatnonzero(new), np.cumsum(new) - 1


@dataclass
class Search:
    """``window`` units make a match; ``piece`` units an anchor. ``index`` answers for one shard's sections.

    ``index(sections, owner, times)`` gets some sections' bytes, the smallest owner that has each and how
    often it occurs, and returns a bit for each of its windows that is a match. Sections that may have a
    window in common come together.
    """

    read: Callable[[pa.Array], Units]
    window: int
    piece: int
    index: Callable[..., np.ndarray]
    by_owner: bool

    def anchors(self, u: Units) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and number of windows of every section, and its anchor's hash."""
        n, wide = len(u.piece), self.window - self.piece + 1
        ends = np.repeat(u.first[1:], np.diff(u.first))
        at = np.flatnonzero(np.arange(self.window, n + self.window) <= ends)
        if not len(at):
            return at, at, np.zeros(0, np.uint64)
        low = (u.piece & ~_PLACE) | (_PLACE - np.arange(n, dtype=np.uint64))
        span = 1
        while span < wide:
            step = min(span, wide - span)
            low[: n - step] = np.minimum(low[: n - step], low[step:])
            span += step
        place = (_PLACE - (low[at] & _PLACE)).astype(np.int64)
        begin = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (at[1:] != at[:-1] + 1)]))
        return at[begin], np.diff(np.append(begin, len(at))), mix(u.piece[place[begin]])

    def repeated_sections(self, u: Units, shards: int, flags: pa.Table) -> Sections:
        """The sections whose anchors occur again in this chunk, or in others by the shards' answers."""
        start, count, anchor = self.anchors(u)
        key, back, times = np.unique(file(anchor, shards), return_inverse=True, return_counts=True)
        again = times > 1
        shard_of = (key >> np.uint64(32)).astype(np.int64)
        for shard, bits in zip(flags["shard"].to_pylist(), flags["bits"].to_pylist()):
            a, b = np.searchsorted(shard_of, [shard, shard + 1])
            again[a:b] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a).astype(bool)
        at = np.flatnonzero(again[back])
        start, count, shard = start[at], count[at], shard_of[back[at]]
        content = hash_spans(u.data, start * u.width, (start + count - 1 + self.window) * u.width)
        by = np.lexsort((start, content, shard))
        text = np.searchsorted(u.first, start, "right") - 1
        return Sections(start[by], count[by], text[by], shard[by], key[back[at]][by].astype(np.uint32), content[by])


def file(anchor: np.ndarray, shards: int) -> np.ndarray:
    """An anchor's shard and, below it, its 32-bit key there."""
    return ((anchor >> np.uint64(32)) % np.uint64(shards) << np.uint64(32)) | (anchor & np.uint64(0xFFFFFFFF))


def remove_repeats(
    docs: DataFrame, search: Search, result: Callable[[pa.Table, Units, np.ndarray], pa.Table], schema: str, chunk_bytes: int
) -> DataFrame:
    """``result(rows, units, covered)`` for every chunk of ``docs(doc_id, text)``, where matches cover units."""
    bounded_batches(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = size // chunk_bytes + 1
    shards = chunks // 4 + 1
    docs = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).alias("chunk"))

    def owners(rows: pa.Table, s: Sections) -> np.ndarray:
        ids = rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        return ids[s.text]

    def send_anchors(rows: pa.Table) -> pa.Table:
        key = np.unique(file(search.anchors(search.read(rows["text"]))[2], shards))
        shard, begin = np.unique(key >> np.uint64(32), return_index=True)
        parts = np.split(key.astype(np.uint32), begin[1:]) if len(shard) else []
        chunk = [rows["chunk"][0].as_py()] * len(shard)
        return _table(chunk=chunk, shard=shard.astype(np.int64), bits=[p.tobytes() for p in parts])

    def flag_anchors(rows: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, np.uint32) for x in rows["bits"].to_pylist()]
        _, back, times = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        flags = np.split(times[back] > 1, np.cumsum([len(p) for p in parts])[:-1])
        return _table(chunk=rows["chunk"], shard=rows["shard"], bits=[np.packbits(f).tobytes() for f in flags])

    def send_sections(rows: pa.Table, flags: pa.Table) -> pa.Table:
        u = search.read(rows["text"])
        s = search.repeated_sections(u, shards, flags)
        one, back = s.distinct()
        if not len(one):
            return _table(chunk=[], shard=[], bits=[], size=[], anchor=[], owner=[], times=[])
        owner = np.minimum.reduceat(owners(rows, s), one)
        times = np.minimum(np.bincount(back), 2).astype(np.uint8)
        a, b = s.start[one] * u.width, (s.start[one] + s.count[one] - 1 + search.window) * u.width
        shard, begin = np.unique(s.shard[one], return_index=True)
        cut = lambda x: [p.tobytes() for p in np.split(x, begin[1:])]
        data = [b"".join(u.data[i:j].tobytes() for i, j in zip(*p)) for p in zip(np.split(a, begin[1:]), np.split(b, begin[1:]))]
        return _table(
            chunk=[rows["chunk"][0].as_py()] * len(shard), shard=shard, bits=data,
            size=cut((b - a).astype(np.uint16)), anchor=cut(s.anchor[one]), owner=cut(owner), times=cut(times),
        )

    def find_matches(rows: pa.Table) -> pa.Table:
        data = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint8)
        kinds = {"size": np.uint16, "anchor": np.uint32, "owner": np.int64, "times": np.uint8}
        sizes, anchor, owner, times = (np.frombuffer(b"".join(rows[c].to_pylist()), t) for c, t in kinds.items())
        end = np.cumsum(sizes, dtype=np.int64)
        begin = end - sizes
        _, one, back = np.unique(hash_spans(data, begin, end), return_index=True, return_inverse=True)
        least = np.full(len(one), np.iinfo(np.int64).max)
        np.minimum.at(least, back, owner)
        total = np.bincount(back, times).astype(np.int64)
        found, by = np.zeros(len(one), np.uint64), np.argsort(anchor[one], kind="stable")
        order, filled = anchor[one][by], np.cumsum(sizes[one][by], dtype=np.int64)
        first = 0
        while first < len(by):  # batches end between anchors
            last = int(np.searchsorted(filled, (filled[first - 1] if first else 0) + BATCH_BYTES, "right"))
            last = int(np.searchsorted(order, order[max(last, first + 1) - 1], "right"))
            part = by[first:last]
            texts = [data[i:j].tobytes() for i, j in zip(begin[one[part]], end[one[part]])]
            found[part] = search.index(texts, least[part], total[part])
            first = last
        matched = found[back]
        if search.by_owner:  # sections of later owners are matched as a whole by the first one's
            matched = np.where(owner > least[back], np.uint64(0xFFFFFFFFFFFFFFFF), matched)
        parts = np.split(matched, np.cumsum([len(x) // 2 for x in rows["size"].to_pylist()])[:-1])
        return _table(chunk=rows["chunk"], shard=rows["shard"], bits=[p.tobytes() for p in parts])

    def finish(rows: pa.Table, flags: pa.Table) -> pa.Table:
        u = search.read(rows["text"])
        matches = flags.filter(flags["matched"])
        s = search.repeated_sections(u, shards, flags.filter(pc.invert(flags["matched"])))
        covered = np.zeros(len(u.piece), bool)
        if len(s.start):
            one, back = s.distinct()
            found = np.zeros(len(one), np.uint64)
            shard = s.shard[one]
            for i, bits in zip(matches["shard"].to_pylist(), matches["bits"].to_pylist()):
                found[slice(*np.searchsorted(shard, [i, i + 1]))] = np.frombuffer(bits, np.uint64)
            found = found[back]
            if search.by_owner:
                owner = owners(rows, s)
                found[owner > np.minimum.reduceat(owner, one)[back]] = np.uint64(0xFFFFFFFFFFFFFFFF)
            for i in range(int(s.count.max())):
                hit = (s.count > i) & (found >> np.uint64(i) & np.uint64(1) > 0)
                covered[s.start[hit] + i] = True
            covered = spread(covered, search.window)
        return result(rows, u, covered)

    answer = "chunk long, shard long, bits binary"
    sections = answer + ", size binary, anchor binary, owner binary, times binary"
    by_chunk = docs.groupBy("chunk")
    flags = by_chunk.applyInArrow(send_anchors, answer).groupBy("shard").applyInArrow(flag_anchors, answer)
    sent = by_chunk.cogroup(flags.groupBy("chunk")).applyInArrow(send_sections, sections)
    matches = sent.groupBy("shard").applyInArrow(find_matches, answer)
    both = flags.withColumn("matched", F.lit(False)).unionByName(matches.withColumn("matched", F.lit(True)))
    return by_chunk.cogroup(both.groupBy("chunk")).applyInArrow(finish, schema)


def _table(**columns) -> pa.Table:
    kinds = {"chunk": pa.int64(), "shard": pa.int64()}
    return pa.table({k: v if isinstance(v, pa.ChunkedArray) else pa.array(v, kinds.get(k, pa.binary())) for k, v in columns.items()})
