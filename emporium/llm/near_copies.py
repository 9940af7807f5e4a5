"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles. Documents with equal sets collapse to one
representative first. Each representative then walks down a few independent random trees: at a
node it chooses some positions of its minwise sketch and goes to the child that the token there
names. Two sets with similarity s take a common branch with probability s at each choice, so with
three choices a level a pair at the threshold loses all common branches of all trees about once in
a million. Small nodes are compared exhaustively by their sketches; nodes of mutual copies are tied
to one member instead of being compared pair by pair.

The ties only gather candidates. Within each candidate group, links are confirmed on the full
shingle sets by a search that looks at unreached documents only, so a group of copies never becomes
a list of pairs. Groups beyond a size limit are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.components import components
from emporium.llm.text import Words, add_columns, bounded_batches, column, mix, window_hashes, words
from emporium.operators.ranking import materialize
from emporium.sources.tables import read_table

SKETCH = 64
TREES = 3
BRANCHES = 3
DEPTH = 4
SMALL_NODE = 32
LARGE_NODE = 50_000
GROUP_SHINGLES = 4_000_000

_LOW = np.uint64((1 << 52) - 1)


def link_near_copies(
    docs: DataFrame,
    shingle: int = 5,
    percent: int = 80,
    large_node: int = LARGE_NODE,
    group_shingles: int = GROUP_SHINGLES,
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs(doc_id, text)``.

    Documents are linked when their sets of ``shingle`` neighbouring words share at least ``percent``
    of their union; ``component_id`` is the smallest id that links lead to, and ``kept`` marks its
    document. Words are runs of anything but ASCII white space, with ASCII capitals as small letters. A text with fewer words is one
    shingle; null and blank texts have none and stay alone. Rows that share an id are one document.
    A row without an id keeps itself and has no component.
    """
    docs = docs.select("doc_id", "text")
    sets = materialize(_sketches(docs, shingle))
    key = ["n_shingles", "set_a", "set_b"]
    firsts = materialize(
        sets.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*key)
        .agg(F.min("doc_id").alias("first"), F.any_value("sketch").alias("sketch"))
    )
    near = components(_ties(firsts.select(F.col("first").alias("id"), "sketch"), percent, large_node))
    groups = firsts.join(near, F.col("first") == F.col("id")).select("id", "component", "n_shingles")
    linked = _confirm(docs, materialize(groups), shingle, percent, group_shingles)
    # Only sets that several rows share, or that have links, need a look at their first document.
    label = firsts.join(linked, F.col("first") == F.col("id"), "left").select(
        *key, F.coalesce("component", "first").alias("component_id")
    )
    out = sets.drop("sketch").join(label, key, "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return out.select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def shingle_sets(w: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, as 52-bit hashes in order, and where each text's set begins."""
    text = w.text.astype(np.uint64)
    whole = w.windows(k)
    found = [(text[whole] << np.uint64(52)) | (window_hashes(w.hash, k)[whole] >> np.uint64(12))]
    for size in range(1, k):  # texts with fewer words are one shingle
        short = np.flatnonzero(w.counts == size)
        found.append((short.astype(np.uint64) << np.uint64(52)) | (window_hashes(w.hash, size)[w.first[short]] >> np.uint64(12)))
    found = np.sort(np.concatenate(found))
    found = found[np.concatenate([[True], found[1:] != found[:-1]])[: len(found)]]
    first = np.searchsorted(found, np.arange(len(w.first), dtype=np.uint64) << np.uint64(52))
    return found & _LOW, first


def _sketches(docs: DataFrame, shingle: int) -> DataFrame:
    """Each row's set size, two 64-bit sums that tell sets apart, and the minwise sketch."""
    rng = np.random.default_rng(17)
    factor = rng.integers(0, 1 << 31, SKETCH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    offset = rng.integers(0, 1 << 32, SKETCH, dtype=np.uint32)

    def sketch(run: pa.RecordBatch) -> dict[str, pa.Array]:
        v, first = shingle_sets(words(column(run, "text"), lower=True), shingle)
        size = np.diff(first)
        full = np.flatnonzero(size)
        least = np.zeros((len(size), SKETCH), np.uint16)
        x = mix(v).astype(np.uint32)
        for i in range(SKETCH) if len(full) else ():
            least[full, i] = np.minimum.reduceat(x * factor[i] + offset[i], first[full]).astype(np.uint16)
        sums = []
        for salt in (1, 2):
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(v + np.uint64(salt << 53)))])
            sums.append(pa.array((total[first[1:]] - total[first[:-1]]).view(np.int64)))
        return {
            "n_shingles": pa.array(size),
            "set_a": sums[0],
            "set_b": sums[1],
            "sketch": pa.array([x.tobytes() for x in least], pa.binary()),
        }

    return add_columns(docs, sketch, "n_shingles long, set_a long, set_b long, sketch binary", keep=["doc_id"])


def _children(node: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """For each row the ids of its ``BRANCHES`` children: positions depend on the node, values on the document."""
    out = []
    for j in range(BRANCHES):
        place = mix(node + np.uint64(j + 1)) % np.uint64(SKETCH)
        token = sketch[np.arange(len(node)), place.astype(np.int64)].astype(np.uint64)
        out.append(mix(node * np.uint64(BRANCHES) + np.uint64(j) + (token << np.uint64(40))))
    return np.stack(out, 1)


def _matrix(sketches: pa.Array) -> np.ndarray:
    flat = b"".join(sketches.to_pylist())
    return np.frombuffer(flat, np.uint16).reshape(-1, SKETCH)


def _ties(firsts: DataFrame, percent: int, large_node: int) -> DataFrame:
    """Edges ``(a, b)`` that connect every two representatives whose sketches look similar enough."""
    schema = "node long, id long, sketch binary"

    def branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = _matrix(column(batch, "sketch"))
            if "node" in batch.schema.names:
                nodes = [column(batch, "node").to_numpy().view(np.uint64)]
            else:
                nodes = [mix(np.full(len(sketches), t + 1, np.uint64)) for t in range(TREES)]
            for node in nodes:
                for child in _children(node, sketches).T:
                    columns = [pa.array(child.view(np.int64)), column(batch, "id"), column(batch, "sketch")]
                    yield pa.RecordBatch.from_arrays(columns, ["node", "id", "sketch"])

    level, nodes, ties = firsts.mapInArrow(branch, schema), [], []
    for depth in range(DEPTH):
        # Nodes with so many documents are few: at most one for every ``large_node`` rows.
        large = materialize(level.groupBy("node").count().where(F.col("count") > large_node).select("node"))
        if large.isEmpty():
            nodes.append(level)
            break
        nodes.append(level.join(large, "node", "left_anti"))
        level = level.join(large, "node", "left_semi").select("node", "id", "sketch")
        if depth < DEPTH - 1:
            level = level.mapInArrow(branch, schema)
        else:  # so many documents that share so many tokens: all are candidates of one group
            least = level.groupBy("node").agg(F.min("id").alias("b"))
            ties.append(level.select("node", F.col("id").alias("a")).join(least, "node").select("a", "b"))
    cut = _least_agreement(percent)
    for part in nodes:
        sent = part.repartition("node").sortWithinPartitions("node")
        ties.append(sent.mapInArrow(lambda batches: _compare(batches, cut), "a long, b long"))
    out = ties[0]
    for more in ties[1:]:
        out = out.unionByName(more)
    return out


def _least_agreement(percent: int) -> int:
    """Agreeing sketch positions that a pair at the threshold misses about once in a million."""
    p = percent / 100
    return int(SKETCH * p - 4.8 * (SKETCH * p * (1 - p)) ** 0.5)


def _compare(batches: Iterator[pa.RecordBatch], cut: int) -> Iterator[pa.RecordBatch]:
    """Ties within nodes, whose rows come one after the other; nodes that go on in the next batch wait for it."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        node = column(batch, "node").to_numpy()
        last = int(np.searchsorted(node, node[-1]))
        if last or (waiting and column(waiting[-1], "node")[0].as_py() != node[0]):
            begin = last or 0
            yield _node_ties(waiting + [batch.slice(0, begin)], cut)
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield _node_ties(waiting, cut)


def _node_ties(batches: list[pa.RecordBatch], cut: int) -> pa.RecordBatch:
    rows = pa.Table.from_batches(batches).combine_chunks()
    key = rows["node"].to_numpy().view(np.uint64)
    ids, sketch = rows["id"].to_numpy(), _matrix(rows["sketch"])
    row, found = np.arange(len(key)), [np.zeros((0, 2), np.int64)]

    def similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        parts = [slice(i, i + 50_000) for i in range(0, len(a), 50_000)]
        return np.concatenate([(sketch[a[s]] == sketch[b[s]]).sum(1) >= cut for s in parts] or [np.zeros(0, bool)])

    for depth in range(DEPTH + 1):
        by = np.argsort(key, kind="stable")
        key, row = key[by], row[by]
        begin = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[: len(key)])
        size = np.diff(np.append(begin, len(key)))
        small = np.repeat(size <= SMALL_NODE, size)
        left = np.repeat(begin + size, size) - np.arange(len(key))  # rows of the node from this one on
        for step in range(1, SMALL_NODE):
            at = np.flatnonzero(small & (left > step))
            if not len(at):
                break
            a, b = row[at], row[at + step]
            same = similar(a, b)
            found.append(np.stack([ids[a[same]], ids[b[same]]], 1))
        at = np.flatnonzero(~small)
        if not len(at):
            break
        first = np.repeat(begin, size)[at]
        same = similar(row[at], row[first]) | (depth == DEPTH)
        found.append(np.stack([ids[row[at[same]]], ids[row[first[same]]]], 1))
        # Where all are similar to the first, they are tied already; other nodes branch on.
        odd = np.isin(first, first[~same])
        at = at[odd]
        if not len(at):
            break
        children = _children(key[at], sketch[row[at]])
        key, row = children.ravel(), np.repeat(row[at], BRANCHES)
    a, b = spanning_ties(np.concatenate(found))
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def spanning_ties(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One tie for each id that the pairs connect with a smaller one, to the smallest such id."""
    ids, ends = np.unique(pairs, return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    low = np.arange(len(ids))
    while True:
        before = low.copy()
        least = np.minimum(low[a], low[b])
        # The lowest id that either end knows spreads to both ends and to those that they follow.
        for at in (a, b, before[a], before[b]):
            np.minimum.at(low, at, least)
        low = low[low]
        if (low == before).all():
            tied = np.flatnonzero(low != np.arange(len(ids)))
            return ids[tied], ids[low[tied]]


def _confirm(docs: DataFrame, groups: DataFrame, shingle: int, percent: int, most: int) -> DataFrame:
    """``(id, component)`` by links that hold on the full sets, from candidate groups ``(id, component, n_shingles)``."""
    bounded_batches(docs.sparkSession)
    size = groups.groupBy("component").agg(F.sum("n_shingles").alias("size"))
    members = groups.select("id", "component").distinct().join(size, "component")
    texts = docs.join(members, docs.doc_id == members.id).select("component", "size", "id", "text")

    def search(table: pa.Table) -> pa.Table:
        return linked_sets(table["id"], table["text"], shingle, percent)

    schema = "id long, component long"
    small = texts.where(F.col("size") <= most).drop("size").groupBy("component").applyInArrow(search, schema)
    large = materialize(texts.where(F.col("size") > most))
    if large.isEmpty():
        return materialize(small)

    # A huge group: tie what links with one member to it, then meet the rest with everyone, block by block.
    pivot = large.groupBy("component").agg(F.min_by("text", "id").alias("pivot"), F.min("id").alias("to"))

    def near_pivot(run: pa.RecordBatch) -> dict[str, pa.Array]:
        near = []
        for text, other in zip(column(run, "text"), column(run, "pivot")):
            v, first = shingle_sets(words(pa.array([text.as_py(), other.as_py()]), lower=True), shingle)
            both = len(np.intersect1d(v[: first[1]], v[first[1] :], assume_unique=True))
            near.append(100 * both >= percent * (len(v) - both) and both > 0)
        return {"near": pa.array(near)}

    tied = materialize(add_columns(large.join(pivot, "component"), near_pivot, "near boolean").drop("pivot"))
    rest = tied.where("not near").groupBy("component").count().withColumnRenamed("count", "rest")
    all_rows = tied.join(rest, "component").withColumn("blocks", F.ceil(F.col("size") / most))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    seekers = all_rows.where("not near").withColumn("seek", own).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    asked = all_rows.where("not near").select("component", own.alias("seek")).distinct()
    sought = all_rows.withColumn("part", own).join(asked, "component")
    blocks = seekers.select("component", "seek", "part", "id", "text").unionByName(
        sought.select("component", "seek", "part", "id", "text")
    )
    found = blocks.groupBy("component", "seek", "part").applyInArrow(search, schema)
    edges = tied.where("near").select(F.col("id").alias("a"), F.col("to").alias("b")).unionByName(found.toDF("a", "b"))
    return materialize(small.unionByName(components(edges)))


def _holders(key: np.ndarray, row: np.ndarray, n: int) -> tuple[list[np.ndarray], list[list[int]]]:
    """The rows of each key that several rows have, and for each of ``n`` rows the numbers of its keys."""
    by = np.argsort(key, kind="stable")
    _, number, times = np.unique(key[by], return_inverse=True, return_counts=True)
    shared = times[number] > 1
    number, row, times = (np.cumsum(times > 1) - 1)[number[shared]], row[by][shared], times[times > 1]
    keys: list[list[int]] = [[] for _ in range(n)]
    for i, k in zip(row.tolist(), number.tolist()):
        keys[i].append(k)
    return np.split(row, np.cumsum(times)[:-1]), keys


def linked_sets(ids: pa.Array, texts: pa.Array, shingle: int, percent: int) -> pa.Table:
    """The smallest id that links lead to, for each text of one group.

    A breadth-first search: each reached document is compared with the unreached ones that may be near.
    Two sets that share enough also share one of their rarest shingles, so a group whose documents have
    only common passages in common needs few comparisons.
    """
    texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
    ids = ids.to_numpy()
    by = np.argsort(ids, kind="stable")
    ids = ids[by]
    sets = []
    for a in range(0, len(ids), 2000):
        v, first = shingle_sets(words(texts.take(pa.array(by[a : a + 2000])), lower=True), shingle)
        sets += np.split(v, first[1:-1])
    sizes = np.array([len(x) for x in sets])
    _, flat, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(often), np.int64)
    rank[np.argsort(often, kind="stable")] = np.arange(len(often))
    row = np.repeat(np.arange(len(ids)), sizes)
    flat = np.sort(row << 32 | rank[flat]) & 0xFFFFFFFF  # the rarest shingles of each set come first
    sets = np.split(flat, np.cumsum(sizes)[:-1])
    # A near set lacks at most ``sizes - least`` shingles of this one, so it has one of the first ``sizes - least + 1``.
    least = (percent * sizes + 99) // 100
    rare = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes) <= np.repeat(sizes - least, sizes)
    holders, keys = _holders(
        np.concatenate([flat[rare], len(often) + np.searchsorted(ids, ids)]),  # rows of one id meet as well
        np.concatenate([row[rare], np.arange(len(ids))]),
        len(ids),
    )
    component = np.where(sizes > 0, -1, np.arange(len(ids)))
    mark = np.zeros(len(often), bool)
    for root in np.flatnonzero(sizes):
        if component[root] >= 0:
            continue
        component[root] = root
        queue = [root]
        while queue:
            at = queue.pop()
            found = []
            for key in keys[at]:
                if len(holders[key]):
                    holders[key] = holders[key][component[holders[key]] < 0]
                    found.append(holders[key])
            rows = np.unique(np.concatenate(found)) if found else []
            if not len(rows):
                continue
            mark[sets[at]] = True
            size = sizes[rows]
            both = np.add.reduceat(mark[np.concatenate([sets[i] for i in rows])], np.cumsum(size) - size, dtype=np.int64)
            mark[sets[at]] = False
            reached = rows[(100 * both >= percent * (sizes[at] + size - both)) | (ids[rows] == ids[at])]
            component[reached] = root
            queue += reached.tolist()
    return pa.table({"id": ids, "component": ids[component]})


def near_copy_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near copies among all documents, by two-word shingles and a similarity of 0.8."""
    return link_near_copies(read_table(spark, sf_dir, "documents"), shingle=2, percent=80)
