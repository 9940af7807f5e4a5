"""Toxicity of whole documents by a recurrent network that reads every window of their words.

A word enters the network as three numbers: how much likelier a document is toxic if it holds this
word, any word with its first four bytes, or any word with its first six. The network reads
windows of words in both directions and pools them by attention; windows overlap by half, and a
document is as toxic as its worst window. Windows without any telling word all look the same to the
network and share one score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.recurrent import AttentiveRecurrent
from emporium.llm.text import ALPHANUMERIC, Words, add_columns, column, hash_spans, map_runs, words
from emporium.operators.ranking import materialize
from emporium.sources.tables import read_table

#: Most labelled documents that the network learns from; those with the smallest hashes are taken.
TRAINING_DOCUMENTS = 20_000
TELLING = 3_000
#: Keys must be so much clearer than chance that few of all keys look it by accident (a power of their number).
CLEARER = 0.7
HEADS = (4, 6)
WINDOW = 32
EPOCHS = 30


def _keys(w: Words) -> list[np.ndarray]:
    """Hashes of each word and of its first bytes."""
    return [w.hash] + [hash_spans(w.data, w.start, np.minimum(w.start + n, w.end)) + np.uint64(n) for n in HEADS]


@dataclass
class Evidence:
    """Keys that toxic documents hold more often than expected, with the numbers of clean and toxic ones."""

    key: np.ndarray
    clean: np.ndarray
    toxic: np.ndarray
    share: float

    def inputs(self, w: Words, label: np.ndarray | None = None) -> np.ndarray:
        """Each word's inputs; while learning, a document (``label`` of each word) doesn't count itself."""
        out = np.zeros((len(w.start), 3), np.float32)
        maybe = np.zeros(1 << 16, bool)
        maybe[self.key >> np.uint64(48)] = True
        for i, key in enumerate(_keys(w)) if len(self.key) else ():
            at = np.flatnonzero(maybe[key >> np.uint64(48)])
            row = np.minimum(np.searchsorted(self.key, key[at]), len(self.key) - 1)
            at, row = (x[self.key[row] == key[at]] for x in (at, row))
            own = np.zeros(len(at)) if label is None else label[at]
            others = self.clean[row] - (0 if label is None else 1 - own), self.toxic[row] - own
            out[at, i] = evidence(*others, self.share)
        return out


def evidence(clean: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """How far a key raises the log-odds of toxicity above those of any document."""
    return np.maximum(np.log((toxic + 0.5) / (clean + 0.5)) - np.log(share / (1 - share)), 0) / 3


def _windows(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window, and its text: one at least for each text with words, overlapping by half."""
    step = WINDOW // 2
    n = np.where(w.counts > 0, np.maximum(-(-(w.counts - step) // step), 1), 0)
    text = np.repeat(np.arange(len(n)), n)
    return w.first[text] + step * (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)), text


def _cut(inputs: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Inputs of the windows, with zeros after the end of a text."""
    at = start[:, None] + np.arange(WINDOW)
    return np.where((at < end[:, None])[:, :, None], inputs[np.minimum(at, len(inputs) - 1)], 0)


def learn(labelled: DataFrame) -> tuple[Evidence, AttentiveRecurrent | None]:
    """Evidence and network from ``labelled(text, toxic)``, which holds a bounded number of rows."""

    def count(run: pa.RecordBatch) -> pa.RecordBatch:
        w, y = words(column(run, "text"), ALPHANUMERIC, lower=True), column(run, "toxic").to_numpy()
        pairs = [np.unique(np.stack([k, w.text.astype(np.uint64)], 1), axis=0) for k in _keys(w)]
        key, text = np.concatenate(pairs).T
        key, back = np.unique(key, return_inverse=True)
        toxic = np.bincount(back, y[text.astype(int)], len(key)).astype(np.int64)
        clean = np.bincount(back, minlength=len(key)) - toxic
        return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(clean), pa.array(toxic)], ["key", "clean", "toxic"])

    n, toxic = labelled.agg(F.count("*"), F.sum("toxic")).first()
    nothing = Evidence(np.zeros(0, np.uint64), np.zeros(0), np.zeros(0), (toxic or 0) / max(n, 1))
    if not toxic or toxic == n:
        return nothing, None
    share = toxic / n
    counts = map_runs(labelled, count, "key long, clean long, toxic long").groupBy("key")
    counts = materialize(counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    seen = F.col("clean") + F.col("toxic")
    # Log-likelihood ratio of the key's own share of toxic documents against the general one.
    clearer = F.col("toxic") * F.log(F.col("toxic") / (seen * share)) + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (seen * (1 - share)))).otherwise(0.0)
    telling = counts.where(F.col("toxic") > seen * share).withColumn("clearer", clearer)
    telling = telling.where(F.col("clearer") > CLEARER * float(np.log(max(counts.count(), 2))))
    top = telling.orderBy(F.desc("clearer"), "key").limit(TELLING).select("key", "clean", "toxic").collect()
    table = np.array([tuple(r) for r in top], np.int64).reshape(-1, 3)
    key = table[:, 0].view(np.uint64) if len(table) else nothing.key
    by = np.argsort(key)
    known = Evidence(key[by], table[by, 1], table[by, 2], share)

    def examples(run: pa.RecordBatch) -> pa.RecordBatch:
        """The window of each document with the strongest signs of toxicity, and one from its middle if it is clean."""
        w, y = words(column(run, "text"), ALPHANUMERIC, lower=True), column(run, "toxic").to_numpy()
        x = known.inputs(w, y[w.text])
        start, text = _windows(w)
        signs = np.concatenate([[0], np.cumsum(np.maximum(x, 0).sum(1, dtype=float))])
        found = signs[np.minimum(start + WINDOW, w.first[text + 1])] - signs[start]
        by = np.lexsort((-found, text))
        first = by[np.searchsorted(text[by], np.unique(text))]
        cut = _cut(x, start[first], w.first[text[first] + 1])
        return pa.RecordBatch.from_arrays([pa.array([c.tobytes() for c in cut], pa.binary()), pa.array(y[text[first]])], ["x", "toxic"])

    rows = map_runs(labelled, examples, "x binary, toxic int").collect()
    x = np.frombuffer(b"".join(r["x"] for r in rows), np.float32).reshape(-1, WINDOW, 3)
    y = np.array([r["toxic"] for r in rows], np.float32)
    network = AttentiveRecurrent(3)
    order = np.lexsort(x.reshape(len(x), -1).T[:8])  # the same order however Spark returns the rows
    network.fit(x[order], y[order], max(3, min(EPOCHS, 60_000 // len(y))))
    return known, network


def score_toxicity(docs: DataFrame, labelled: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1; at 0.5 and above a text is more likely toxic than not.

    ``labelled(text, toxic)`` are documents with the label 0 or 1. Texts without words are as toxic as a
    neutral window. If all labels agree, or there are none, every text gets the share of toxic labels.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn(labelled))

    def score(run: pa.RecordBatch) -> dict[str, pa.Array]:
        known, network = model.value
        if network is None:
            return {"toxicity": pa.array(np.full(run.num_rows, known.share))}
        w = words(column(run, "text"), ALPHANUMERIC, lower=True)
        x = known.inputs(w)
        start, text = _windows(w)
        told = np.concatenate([[0], np.cumsum(x.any(1))])
        telling = np.flatnonzero(told[np.minimum(start + WINDOW, w.first[text + 1])] > told[start])
        best = np.full(run.num_rows, -np.inf)
        neutral = np.ones(run.num_rows, bool)
        neutral[np.setdiff1d(text, np.delete(text, telling))] = False
        best[neutral] = network.log_odds(np.zeros((1, WINDOW, 3), np.float32))[0]
        for i in range(0, len(telling), 8192):
            part = telling[i : i + 8192]
            odds = network.log_odds(_cut(x, start[part], w.first[text[part] + 1]))
            np.maximum.at(best, text[part], odds)
        return {"toxicity": pa.array(1 / (1 + np.exp(-np.clip(best, -30, 30))))}

    return add_columns(docs, score, "toxicity double", keep=keep)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones outside of the held-out fifth."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, sf_dir, "labels").where(~held_out & F.col("toxic").isin(0, 1))
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS).select("doc_id", F.col("toxic").cast("int"))
    # The sample's size is fixed, so it can be sent to every task.
    labelled = docs.join(F.broadcast(sample), "doc_id").select("text", "toxic")
    scored = score_toxicity(docs, labelled, keep=["doc_id"])
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
