"""Quality of whole documents by regularised quadratic discriminant analysis of their statistics.

Each document becomes a dozen statistics of its words and characters, transformed so that they are
roughly normal within a class: counts by their logarithm, shares by their log-odds. Each class of
labelled documents then has a mean and a covariance. Covariances are shrunk towards the one that both
classes share and towards a diagonal one, which keeps them invertible with few labels. A document's
score is the difference of its two log-densities, from Mahalanobis distances to both means by
Cholesky factors that are computed once.

A class is known by sums over its documents, so Spark adds up partial sums and all labelled documents
count, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from emporium.llm.text import Words, add_columns, column, words
from emporium.operators.ranking import materialize
from emporium.sources.tables import read_table

#: How far a class covariance moves towards the shared one, and then towards its own diagonal.
TO_SHARED = 0.5
TO_DIAGONAL = 0.1

_UPPER = np.zeros(256, bool)
_UPPER[0x41:0x5B] = True
_LETTER = _UPPER.copy()
_LETTER[0x61:0x7B] = _LETTER[0x80:] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[0x30:0x3A] = True
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".,;:!?"]] = True
_SYMBOL = ~(_LETTER | _DIGIT | _STOP)
_SYMBOL[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

STATISTICS = (
    "words", "letters_per_word", "spread_of_lengths", "capitals", "digits", "stops", "symbols", "bare_words",
    "distinct_words", "repeated_neighbours", "repeated_pairs", "words_per_line",
)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``(doc_id, statistics)`` for each row of ``docs(doc_id, text)``; the array follows ``STATISTICS``.

    Null and empty texts have the statistics of a text without words.
    """

    def measure(run: pa.RecordBatch) -> dict[str, pa.Array]:
        table = _statistics(words(column(run, "text")))
        return {"statistics": pa.array(list(table), pa.list_(pa.float64()))}

    return add_columns(docs, measure, "statistics array<double>", keep=["doc_id"])


def _statistics(w: Words) -> np.ndarray:
    """One row for each text: logarithms of counts and log-odds of shares."""
    n, size = w.counts, w.end - w.start
    text = w.text

    def total(marks: np.ndarray) -> np.ndarray:
        return np.bincount(text, marks, len(n))

    def inside(kind: np.ndarray) -> np.ndarray:
        """Characters of a kind in each word."""
        sums = np.concatenate([[0], np.cumsum(kind[w.data], dtype=np.int64)])
        return sums[w.end] - sums[w.start]

    def odds(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.log((part + 0.5) / (np.maximum(whole - part, 0) + 0.5))

    def distinct(keys: np.ndarray, of: np.ndarray) -> np.ndarray:
        by = np.lexsort((keys, of))
        k, t = keys[by], of[by]
        new = np.ones(len(by), bool)
        new[1:] = (k[1:] != k[:-1]) | (t[1:] != t[:-1])
        return np.bincount(t[new], minlength=len(n))

    letters = inside(_LETTER)
    chars, many = total(size), np.maximum(n, 1)
    mean = chars / many
    spread = np.sqrt(np.maximum(total(size.astype(float) ** 2) / many - mean**2, 0))
    after = np.flatnonzero(text[1:] == text[:-1]) + 1
    same = np.bincount(text[after], w.hash[after] == w.hash[after - 1], len(n))
    pairs = w.hash[after - 1] * np.uint64(3) + w.hash[after]
    breaks = np.concatenate([[0], np.cumsum(w.data == 0x0A)])
    lines = breaks[w.offsets[1:]] - breaks[w.offsets[:-1]] + 1
    return np.stack(
        [
            np.log1p(n),
            np.log1p(mean),
            np.log1p(spread),
            odds(total(inside(_UPPER)), total(letters)),
            odds(total(inside(_DIGIT)), chars),
            odds(total(inside(_STOP)), chars),
            odds(total(inside(_SYMBOL)), chars),
            odds(total(letters == 0), n),
            odds(distinct(w.hash, text), n),
            odds(same, np.maximum(n - 1, 0)),
            odds(np.maximum(n - 1, 0) - distinct(pairs, text[after]), np.maximum(n - 1, 0)),
            np.log1p(n / lines),
        ],
        axis=1,
    )


def _matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and log-determinants of the classes, with the log-odds of class 1."""

    mean: np.ndarray
    whiten: np.ndarray
    log_volume: np.ndarray
    prior: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        apart = [((x - m) @ f.T) for m, f in zip(self.mean, self.whiten)]
        density = [-0.5 * (a**2).sum(1) - v for a, v in zip(apart, self.log_volume)]
        return density[1] - density[0] + self.prior


def fit_discriminant(labelled: DataFrame, to_shared: float = TO_SHARED, to_diagonal: float = TO_DIAGONAL) -> Discriminant | float:
    """The discriminant of ``labelled(statistics, label)``, or the share of label 1 if a class has no documents.

    Without any labels that share is a half.
    """
    size = len(STATISTICS) + 1

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, size, size))
        for batch in batches:
            x, y = _matrix(column(batch, "statistics")), column(batch, "label").to_numpy()
            x = np.concatenate([np.ones((len(x), 1)), x], axis=1)
            total += np.stack([x[y == c].T @ x[y == c] for c in (0, 1)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["place", "value"])

    parts = labelled.select("statistics", F.col("label").cast("int")).mapInArrow(sums, "place int, value double")
    rows = parts.groupBy("place").agg(F.sum("value")).collect()  # a few hundred numbers, however many documents
    moments = np.zeros(2 * size * size)
    for place, value in rows:
        moments[place] = value
    moments = moments.reshape(2, size, size)
    count = moments[:, 0, 0]
    if not count.all():
        return float(count[1] / count.sum()) if count.any() else 0.5
    mean = moments[:, 0, 1:] / count[:, None]
    own = moments[:, 1:, 1:] / count[:, None, None] - mean[:, :, None] * mean[:, None, :]
    shared = (own * count[:, None, None]).sum(0) / count.sum()
    floor = 1e-3 + 1e-3 * np.trace(shared) / len(shared)
    factors = []
    for c in own:
        c = (1 - to_shared) * c + to_shared * shared
        c = (1 - to_diagonal) * c + np.diag(to_diagonal * np.diag(c) + floor)
        factors.append(np.linalg.cholesky(c))
    return Discriminant(
        mean,
        np.stack([np.linalg.inv(f) for f in factors]),
        np.array([np.log(np.diag(f)).sum() for f in factors]),
        float(np.log(count[1] / count[0])),
    )


def score_statistics(measured: DataFrame, model: Discriminant | float) -> DataFrame:
    """``measured(statistics, ...)`` with ``quality`` in place of the statistics: how likely label 1 is, from 0 to 1."""
    kept = [x for x in measured.schema if x.name not in ("statistics", "quality")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if isinstance(model, float):
                found = np.full(batch.num_rows, model)
            else:
                found = 1 / (1 + np.exp(-np.clip(model.log_odds(_matrix(column(batch, "statistics"))), -30, 30)))
            yield pa.RecordBatch.from_arrays([column(batch, x.name) for x in kept] + [pa.array(found)], [x.name for x in kept] + ["quality"])

    return measured.mapInArrow(score, StructType([*kept, StructField("quality", DoubleType())]))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, quality)`` for each row of ``docs(doc_id, text)``, learnt from ``labels(doc_id, quality)``.

    Labels other than 0 and 1 and those of unknown documents don't count. Null and empty texts are scored as
    texts without words, and very long ones whole. Repeated rows are scored each, and a repeated label counts
    as often as it stands. If all labels agree every document gets the share of label 1; without labels, a half.
    """
    # A document's statistics take some hundred bytes, so only these are sent to meet the labels.
    measured = materialize(text_statistics(docs))
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("label"))
    return score_statistics(measured, fit_discriminant(measured.join(known, "doc_id")))


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones outside of the held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels").where(~held_out))
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= 0.3).cast("int").alias("predicted"),
    )
