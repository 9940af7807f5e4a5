"""Hard negatives for contrastive training, by coordinate pruning of an exact inner-product search.

Every row is a vector with a label. A few rows are anchors; an anchor's positives are the rows of its
label with the largest inner products, and its hard negatives rows of other labels that come close to
a positive without reaching it.

Rows are dealt by length into buckets, and each bucket holds its vectors' coordinates as sorted lists.
A vector of a bucket can only reach a wanted inner product with an anchor if its angle to the anchor is
small enough, so on each coordinate it must lie in a range that follows from the anchor's own value there.
The ranges of the anchor's largest coordinates are cut from the sorted lists and intersected; what is left
is verified exactly. The wanted product comes from a few likely rows that are looked at first.

All anchors meet all buckets. A task holds one bucket and reads anchors as a stream, so neither an anchor
set nor a label that grows with the data has to fit anywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.text import column
from emporium.operators.ranking import materialize
from emporium.sources.tables import read_table

#: Buckets start at the smaller size and grow with the table up to the larger one.
BUCKET_ROWS = (4_096, 131_072)
GROWING_BUCKETS = 64
FOCUS = 5
PROBED = 64
LARGEST = 1 << 26


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    bucket_rows: tuple[int, int] = BUCKET_ROWS,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` from ``rows(vec_id, embedding, label)``.

    Scores are inner products of whole numbers, ``floor(scale * x)`` for each component ``x``; higher ones come
    first and ties go to the smaller ``vec_id``. A positive's negatives are the best ``negatives`` rows of other
    labels whose score is between ``percent`` of its own. Fewer are returned if there are no more.

    Rows without id, label or vector, and rows with a null or non-finite component, take no part. Of rows that
    share a ``vec_id`` the one that sorts first counts. Shorter vectors are filled up with zeros, and scaled
    components beyond 2**26 count as that, so that scores fit 64 bits.
    """
    usable = rows.where("vec_id is not null and label is not null and embedding is not null").where(
        ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    )
    usable = _one_row_each(usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", is_anchor.alias("anchor")))
    whole = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(scale * x.cast("double")), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    usable = usable.select("vec_id", "label", F.coalesce("anchor", F.lit(False)).alias("anchor"), whole.alias("vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    n = usable.count()
    buckets = max(1, -(-n // min(max(bucket_rows[0], n // GROWING_BUCKETS), bucket_rows[1])))
    # Many vectors may have the same length, so ids break ties between buckets.
    dealt = usable.withColumn("length", F.sqrt(square)).repartitionByRange(buckets, F.desc("length"), "vec_id")
    dealt = materialize(dealt.withColumn("bucket", F.spark_partition_id()))

    low, high = percent
    anchors = dealt.where("anchor").select("vec_id", "label", "vector", F.array().cast("array<long>").alias("scores"))
    best = _meet(dealt, anchors, lambda b, batch: b.nearest(batch, positives))
    best = best.groupBy("anchor_id").agg(_first(positives).alias("found"))
    # Negative scores leave nothing between the two bounds.
    best = materialize(best.select("anchor_id", F.transform("found", lambda x: F.struct((-x["s"]).alias("score"), x["id"].alias("id"))).alias("found")))
    wanted = F.array_distinct(F.filter(F.transform("found", lambda x: x["score"]), lambda s: s >= 0))
    asked = anchors.drop("scores").join(best, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "vector", wanted.alias("scores"))
    close = _meet(dealt, asked.where(F.size("scores") > 0), lambda b, batch: b.close_others(batch, negatives, low, high))
    close = close.groupBy("anchor_id", "wanted").agg(_first(negatives).alias("negatives"))
    pairs = best.select("anchor_id", F.explode("found").alias("p")).select(
        "anchor_id", F.col("p.id").alias("positive_id"), F.col("p.score").alias("positive_score")
    )
    close = close.withColumnRenamed("wanted", "positive_score")
    out = pairs.join(close, ["anchor_id", "positive_score"]).select("*", F.posexplode("negatives").alias("place", "n"))
    return out.select(
        "anchor_id",
        "positive_id",
        (F.col("place") + 1).alias("rank"),
        F.col("n.id").alias("negative_id"),
        "positive_score",
        (-F.col("n.s")).alias("negative_score"),
    )


def _one_row_each(rows: DataFrame) -> DataFrame:
    """Rows with distinct ids. Only ids are sent to look for repeated ones, which a good table doesn't have."""
    again = materialize(rows.groupBy("vec_id").count().where("count > 1").select("vec_id"))
    if again.isEmpty():
        return rows
    first = rows.join(again, "vec_id", "left_semi").groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "anchor")).alias("r"))
    return rows.join(again, "vec_id", "left_anti").unionByName(first.select("vec_id", "r.*"))


def _first(k: int) -> Column:
    """The ``k`` best of the pairs of id and score that the buckets found, as ``(s, id)`` with the negative score."""
    return F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), F.col("id").alias("id")))), 1, k)


def _meet(rows: DataFrame, anchors: DataFrame, search: Callable[[Bucket, pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    """What ``search`` finds for each anchor in each bucket of ``rows``, as ``(anchor_id, wanted, id, score)``."""
    nothing = F.lit(None).cast("array<long>").alias("scores")
    held = rows.select("bucket", nothing, "vec_id", "label", "vector")
    last = rows.agg(F.max("bucket")).first()[0] or 0
    every = F.explode(F.sequence(F.lit(0), F.lit(last))).alias("bucket")
    asked = anchors.select(every, "scores", "vec_id", "label", "vector")
    both = held.unionByName(asked).repartition("bucket").sortWithinPartitions("bucket", F.col("scores").isNotNull())

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        at, bucket = None, None
        for batch in batches:
            key = column(batch, "bucket").to_numpy() * 2 + column(batch, "scores").is_valid().to_numpy(zero_copy_only=False)
            for part in np.split(np.arange(len(key)), np.flatnonzero(np.diff(key)) + 1) if len(key) else ():
                rows = batch.slice(part[0], len(part))
                if key[part[0]] // 2 != at:
                    at, bucket, waiting = key[part[0]] // 2, None, []
                if key[part[0]] % 2 == 0:
                    waiting.append(rows)
                    continue
                if waiting:
                    bucket, waiting = Bucket(pa.Table.from_batches(waiting).combine_chunks()), []
                if bucket:  # ranges without rows stay empty
                    yield search(bucket, rows)

    return both.mapInArrow(each, "anchor_id long, wanted long, id long, score long")


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Whole-number vectors as rows, filled up with zeros."""
    vectors = pa.concat_arrays(vectors.chunks) if isinstance(vectors, pa.ChunkedArray) else vectors
    size = vectors.value_lengths().to_numpy()
    width = max(width, int(size.max(initial=0)))
    out = np.zeros((len(size), width), np.int64)
    out[np.arange(width) < size[:, None]] = vectors.flatten().to_numpy()
    return out


class Bucket:
    """Vectors of similar length, with a sorted list of values for each coordinate of their directions."""

    def __init__(self, rows: pa.Table) -> None:
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = _matrix(rows["vector"])
        length = np.sqrt((self.vectors.astype(float) ** 2).sum(1))
        self.longest = length.max()
        self.direction = self.vectors / np.maximum(length, 1e-300)[:, None]
        self.order = np.argsort(self.direction, axis=0)
        self.sorted = np.take_along_axis(self.direction, self.order, 0).T.copy()
        self.largest = int(np.abs(self.vectors).max(initial=0))
        self.real = self.vectors.astype(float)

    def _scores(self, rows: np.ndarray | slice, q: np.ndarray) -> np.ndarray:
        """Exact inner products; in floating point where no sum can leave its whole numbers."""
        if self.largest * int(np.abs(q).max(initial=0)) * len(q) < 1 << 53:
            return (self.real[rows] @ q.astype(float)).astype(np.int64)
        return self.vectors[rows] @ q

    def _focus(self, q: np.ndarray) -> np.ndarray:
        return np.argsort(-np.abs(q), kind="stable")[:FOCUS]

    def _probe(self, q: np.ndarray, focus: np.ndarray) -> np.ndarray:
        """Rows that reach furthest in the direction of the anchor's largest coordinates."""
        ends = [self.order[-PROBED:, f] if q[f] > 0 else self.order[:PROBED, f] for f in focus]
        return np.unique(np.concatenate(ends))

    def _verified(self, q: np.ndarray, focus: np.ndarray, allowed: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the allowed rows that reach ``least``."""
        rows = self.candidates(q, focus, least)
        score = self._scores(rows, q)
        fit = allowed[rows] & (score >= least)
        return self.ids[rows][fit], score[fit]

    def candidates(self, q: np.ndarray, focus: np.ndarray, least: float) -> np.ndarray | slice:
        """All rows whose inner product with ``q`` can be ``least`` or more, and some that the ranges let through."""
        length = float(np.sqrt((q.astype(float) ** 2).sum()))
        reach = length * self.longest
        if least <= 0 or not reach:
            return slice(None) if least <= 0 else np.zeros(0, np.int64)
        if least > reach * (1 + 1e-9):
            return np.zeros(0, np.int64)
        # The angle between a row and the anchor is at most ``wide``, and so is the difference of their angles to an axis.
        wide = np.arccos(min(least / reach, 1.0))
        own = np.arccos(np.clip(q[focus] / length, -1, 1))
        low = np.cos(np.minimum(own + wide, np.pi)) - 1e-7
        high = np.cos(np.maximum(own - wide, 0)) + 1e-7
        first = np.array([np.searchsorted(self.sorted[f], v) for f, v in zip(focus, low)])
        last = np.array([np.searchsorted(self.sorted[f], v, "right") for f, v in zip(focus, high)])
        by = np.argsort(last - first)
        if 2 * (last - first)[by[0]] > len(self.ids):
            return slice(None)
        found = self.order[first[by[0]] : last[by[0]], focus[by[0]]]
        for i in by[1:]:
            value = self.direction[found, focus[i]]
            found = found[(value >= low[i]) & (value <= high[i])]
        return found

    def nearest(self, anchors: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """The ``k`` best other rows with each anchor's label."""
        out = []
        for anchor, label, q in self._each(anchors):
            focus = self._focus(q)
            allowed = (self.labels == label) & (self.ids != anchor)
            probe = self._probe(q, focus)
            seen = self._scores(probe, q)[allowed[probe]]
            least = int(np.partition(seen, len(seen) - k)[len(seen) - k]) if len(seen) >= k else np.iinfo(np.int64).min
            ids, score = self._verified(q, focus, allowed, least)
            best = _best(score, ids, k)
            out.append((anchor, 0, ids[best], score[best]))
        return _found(out)

    def close_others(self, anchors: pa.RecordBatch, k: int, low: int, high: int) -> pa.RecordBatch:
        """For each score in ``scores`` the ``k`` best rows of other labels between ``low`` and ``high`` percent of it."""
        out = []
        wanted = column(anchors, "scores").to_pylist()
        for (anchor, label, q), scores in zip(self._each(anchors), wanted):
            focus = self._focus(q)
            others = self.labels != label
            probe = self._probe(q, focus)
            seen = np.sort(self._scores(probe, q)[others[probe]])
            bounds = [(s, -(-low * s // 100), high * s // 100) for s in scores]
            least = min(_running(seen, a, b, k) for _, a, b in bounds)
            ids, score = self._verified(q, focus, others, least)
            for s, a, b in bounds:
                fit = np.flatnonzero((score >= a) & (score <= b))
                best = fit[_best(score[fit], ids[fit], k)]
                out.append((anchor, s, ids[best], score[best]))
        return _found(out)

    def _each(self, anchors: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray]]:
        vectors = _matrix(column(anchors, "vector"), self.vectors.shape[1])
        # Coordinates that no row of the bucket has add nothing to a score.
        vectors = vectors[:, : self.vectors.shape[1]]
        return zip(column(anchors, "vec_id").to_pylist(), column(anchors, "label").to_pylist(), vectors)


def _running(seen: np.ndarray, low: int, high: int, k: int) -> int:
    """A score that the ``k`` best rows between ``low`` and ``high`` reach, given some sorted scores."""
    end = np.searchsorted(seen, high, "right")
    return max(int(seen[end - k]), low) if end >= k else low


def _best(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by smaller id, in that order."""
    at = np.arange(len(score))
    if len(score) > k:
        edge = np.partition(score, len(score) - k)[len(score) - k]
        above, equal = np.flatnonzero(score > edge), np.flatnonzero(score == edge)
        left = k - len(above)
        if len(equal) > left:
            equal = equal[np.argpartition(ids[equal], left - 1)[:left]]
        at = np.concatenate([above, equal])
    return at[np.lexsort((ids[at], -score[at]))]


def _found(parts: list[tuple[int, int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    n = [len(p[2]) for p in parts]
    columns = [np.repeat(np.array([p[i] for p in parts], np.int64), n) for i in (0, 1)]
    columns += [np.concatenate([p[i] for p in parts] or [np.zeros(0, np.int64)]) for i in (2, 3)]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "wanted", "id", "score"])


def embedding_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth stored vector, against all vectors; every seventh one's label moves on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, sf_dir, "embeddings").withColumn("label", label)
    return mine_hard_negatives(rows, F.col("vec_id") % 50 == 0)
