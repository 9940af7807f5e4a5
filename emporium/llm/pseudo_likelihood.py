"""Scoring documents by masked pseudo-likelihood.

Every word is predicted from both sides, and a document's score is the sum of the log-probabilities.
A word's probability joins what the corpus remembers with what a small network expects:

- All documents are counted: how often each word stands between the same two neighbours, and how often
  anything does. The word being scored leaves itself out, so only other places speak for it.
- The network reads two words on either side and predicts the class of the hidden word: the most frequent
  words are classes of their own, the others are grouped with words about as frequent. It learns from every
  place of every document: each task trains on its own, and the mean of their weights starts the next round, with other documents.
  Its expectation counts as much as ``PRIOR`` places, which decides between neighbours that were hardly ever seen.

Counts are exchanged between chunks of documents and shards of neighbours, whose numbers grow with the corpus.
A chunk sends each different window once, so a passage that very many documents share doesn't fill a shard.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emporium.llm.recurrent import Adam
from emporium.llm.text import Words, bounded_batches, column, mix, runs, words
from emporium.sources.tables import read_table

#: Hash buckets that decide on the class of a word.
BUCKETS = 1 << 16
CLASSES = 64
SINGLE_WORDS = 32
#: In how many rounds the network learns, each from its share of the documents, and the places of a step.
ROUNDS = 3
STEP_PLACES = 4096
SIDES = (-2, -1, 1, 2)
#: How many places of the corpus the network's expectation is worth.
PRIOR = 2.0
CHUNK_BYTES = 4 << 20
KEY_BYTES = 7

_EDGE, _ALONE = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


@dataclass
class Classes:
    """The class of each bucket, the log-probability of the bucket within its class, and its number of words."""

    of: np.ndarray
    within: np.ndarray
    size: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Classes:
        """Frequent buckets alone; the others in groups of about equal total, in order of frequency."""
        counts = counts + 1.0  # words that no document holds keep a small probability
        order = np.argsort(-counts, kind="stable")
        of = np.zeros(len(counts), np.int64)
        of[order[:SINGLE_WORDS]] = np.arange(SINGLE_WORDS)
        rest = order[SINGLE_WORDS:]
        before = np.cumsum(counts[rest]) - counts[rest]
        of[rest] = SINGLE_WORDS + (before * (CLASSES - SINGLE_WORDS) / counts[rest].sum()).astype(int)
        return cls(of, np.log(counts / np.bincount(of, counts, CLASSES)[of]), counts)

    def contexts(self, w: Words, bucket: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Classes of the words beside the places ``at``; beyond the text stands a class of its own."""
        text = np.searchsorted(w.first, at, "right") - 1
        out = np.full((len(at), len(SIDES)), CLASSES, np.uint8)
        for i, side in enumerate(SIDES):
            inside = (at + side >= w.first[text]) & (at + side < w.first[text + 1])
            out[inside, i] = self.of[bucket[at[inside] + side]]
        return out


class Network:
    """Log-probabilities of the hidden class from the classes around it."""

    def __init__(self, hidden: int = 24, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        make = lambda *s: (rng.normal(size=s) * 0.1).astype(np.float32)
        self.w = {"side": make(len(SIDES), CLASSES + 1, hidden), "bias": make(hidden), "out": make(hidden, CLASSES), "base": make(CLASSES)}

    def _hidden(self, context: np.ndarray) -> np.ndarray:
        h = self.w["side"][0].take(context[:, 0], axis=0) + self.w["bias"]
        for i in range(1, len(SIDES)):
            h += self.w["side"][i].take(context[:, i], axis=0)
        return np.tanh(h, out=h)

    def log_probabilities(self, context: np.ndarray) -> np.ndarray:
        z = self._hidden(context) @ self.w["out"]
        z += self.w["base"]
        z -= z.max(initial=0)
        z -= np.log(np.exp(z) @ np.ones((CLASSES, 1), np.float32))
        return z

    def fit(self, context: np.ndarray, target: np.ndarray, adam: Adam) -> None:
        """One pass over the places, in steps of ``STEP_PLACES``; few places make up to 32 smaller steps."""
        order = np.random.default_rng(9).permutation(len(target))
        steps = max(len(order) // STEP_PLACES, min(len(order) // 64, 32), 1)
        hidden = len(self.w["bias"])
        for at in np.array_split(order, steps) if len(order) else ():
            n, beside = len(at), context[at]
            h = self._hidden(beside)
            error = h @ self.w["out"]
            error += self.w["base"]
            error -= error.max()
            np.exp(error, out=error)
            error /= (error @ np.full(CLASSES, n, np.float32))[:, None]
            error[np.arange(n), target[at]] -= np.float32(1 / n)
            down = (error @ self.w["out"].T) * (1 - h * h)
            # ``np.add.at`` is many times slower where a data type was pickled, as that of a sent network's weights.
            down = down.view(np.float32)
            side = np.zeros(self.w["side"].size, np.float32)
            weight = (beside + np.arange(len(SIDES)) * (CLASSES + 1)) * hidden
            for k in range(len(SIDES)):
                np.add.at(side, (weight[:, k, None] + np.arange(hidden)).ravel(), down.ravel())
            adam.update({"side": side.reshape(self.w["side"].shape), "bias": down.sum(0), "out": h.T @ error, "base": error.sum(0)})

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in self.w.values()])

    def set_flat(self, values: np.ndarray) -> None:
        ends = np.cumsum([x.size for x in self.w.values()])
        for x, part in zip(self.w.values(), np.split(values, ends[:-1])):
            x[:] = part.reshape(x.shape)


def _buckets(w: Words) -> np.ndarray:
    return (w.hash >> np.uint64(48)).astype(np.int64)


def _counts(docs: DataFrame) -> np.ndarray:
    """Words of all documents in each bucket; a task adds up what it reads before it sends anything."""
    bounded_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for run in runs(batch):
                total += np.bincount(_buckets(words(column(run, "text"), lower=True)), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    counts = np.zeros(BUCKETS)
    for bucket, n in found.collect():  # a row for each bucket, whatever the input
        counts[bucket] = n
    return counts


def learn(docs: DataFrame) -> tuple[Classes, Network]:
    """Classes and a network from all places of ``docs(text)``."""
    counts = _counts(docs)
    classes, network = Classes.from_counts(counts), Network()
    network.w["base"][:] = np.log(np.bincount(classes.of, classes.size, CLASSES) / classes.size.sum())
    for turn in range(ROUNDS):
        share = docs.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn)
        network.set_flat(_train(share, classes, network, 0.01 / (turn + 1)))
    return classes, network


def _train(docs: DataFrame, classes: Classes, network: Network, rate: float) -> np.ndarray:
    """The mean of the weights that tasks reach from ``network`` with their documents, by their numbers of places."""
    start = docs.sparkSession.sparkContext.broadcast((classes, network))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, network = copy.deepcopy(start.value)
        adam, places = Adam(network.w, rate), 0
        for batch in batches:
            for run in runs(batch):
                w = words(column(run, "text"), lower=True)
                bucket = _buckets(w)
                network.fit(classes.contexts(w, bucket, np.arange(len(bucket))), classes.of[bucket], adam)
                places += len(bucket)
        if places:
            weights = np.append(network.flat().astype(float), 1) * places
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(weights))), pa.array(weights)], ["i", "weight"])

    found = docs.select("text").mapInArrow(train, "i long, weight double").groupBy("i").agg(F.sum("weight"))
    total = np.array([weight for _, weight in sorted(found.collect())])  # a row for each weight, whatever the input
    return total[:-1] / total[-1] if len(total) else network.flat()


@dataclass
class Windows:
    """The different windows and words of a chunk, ordered by shard, and which of them each place has."""

    shard: np.ndarray
    key: np.ndarray
    times: np.ndarray
    window: np.ndarray
    word: np.ndarray

    @classmethod
    def of(cls, w: Words, shards: int) -> Windows:
        """A key holds 36 bits of the neighbours' hash and 20 of the word's. A single word is its own neighbour."""
        left, right = np.full(len(w.hash), _EDGE), np.full(len(w.hash), _EDGE)
        same = w.text[1:] == w.text[:-1]
        left[1:][same], right[:-1][same] = w.hash[:-1][same], w.hash[1:][same]
        around = np.concatenate([mix(mix(left) + right), mix(w.hash ^ _ALONE)])
        word = np.tile(w.hash, 2)
        _, one, back, times = np.unique(mix(around) + word, return_index=True, return_inverse=True, return_counts=True)
        around, word = around[one], word[one]
        shard = ((mix(around) >> np.uint64(20)) % np.uint64(shards)).astype(np.int64)
        key = around << np.uint64(28) >> np.uint64(8) | word >> np.uint64(44)
        by = np.argsort(key, kind="stable")
        by = by[np.argsort(shard[by].astype(np.min_scalar_type(shards)), kind="stable")]  # small numbers sort faster
        rank = np.empty(len(by), np.int64)
        rank[by] = np.arange(len(by))
        return cls(shard[by], key[by], times[by], *np.split(rank[back], 2))


def _pack(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of all values, compressed; first bytes first, as sorted or small values differ little there."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), -1)[:, :width].T.tobytes(), 1)


def _unpack(data: bytes, width: int, kind: str) -> np.ndarray:
    data = zstandard.decompress(data)
    raw = np.zeros((len(data) // width, np.dtype(kind).itemsize), np.uint8)
    raw[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return raw.view(kind).ravel()


def _count_windows(rows: pa.Table, own: int) -> pa.Table:
    """For each window that chunks sent to a shard: how often all have it, and how often its neighbours.

    Most windows stand nowhere else. A bit tells which do, and only these get their two counts.
    """
    sent = [_unpack(x, KEY_BYTES, "<u8") for x in rows["key"].to_pylist()]
    times = np.concatenate([_unpack(x, 4, "<u4") for x in rows["times"].to_pylist()])
    key, back = np.unique(np.concatenate(sent), return_inverse=True)
    seen = np.bincount(back, times, len(key))
    around = key >> np.uint64(20)
    first = np.flatnonzero(np.append(True, around[1:] != around[:-1]))
    total = np.repeat(np.add.reduceat(seen, first), np.diff(np.append(first, len(key))))
    known, counts = [], []
    for part in np.split(back, np.cumsum([len(x) for x in sent])[:-1]):
        more = total[part] > own
        known.append(np.packbits(more).tobytes())
        counts.append(_pack(np.concatenate([seen[part[more]], total[part[more]]]).astype("<f4"), 4))
    return pa.table({"chunk": rows["chunk"], "shard": rows["shard"], "known": pa.array(known, pa.binary()), "counts": pa.array(counts, pa.binary())})


def _read_counts(told: pa.Table, shard: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray]:
    """Both counts of a chunk's windows, without the place that is being scored."""
    out = np.zeros((2, len(shard)))
    for i, known, counts in zip(*(told[c].to_pylist() for c in ("shard", "known", "counts"))):
        a, b = np.searchsorted(shard, [i, i + 1])
        more = np.flatnonzero(np.unpackbits(np.frombuffer(known, np.uint8), count=b - a)) + a
        out[:, more] = _unpack(counts, 4, "<f4").reshape(2, -1) - own
    return out[0], out[1]


def score_documents(docs: DataFrame, training: DataFrame | None = None, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``, ``log_probability`` (the sum over all words) and its mean, ``per_token``.

    The model is learnt from ``training(text)``, by default from ``docs``; then a word doesn't count itself.
    Words are runs of anything but ASCII white space, in small letters. Null and empty texts have a sum of 0
    and a null mean. A repeated row is a document like any other. A very long text is scored whole, in one task.
    Columns of ``docs`` named as the added ones are replaced; ``keep`` names the columns to return, all by default.
    """
    bounded_batches(docs.sparkSession)
    corpus = docs if training is None else training
    model = docs.sparkSession.sparkContext.broadcast(learn(corpus))
    own = int(training is None)
    size = sum(d.agg(F.sum(F.octet_length("text"))).first()[0] or 0 for d in {id(docs): docs, id(corpus): corpus}.values())
    chunks = size // CHUNK_BYTES + 1
    shards = chunks // 2 + 1

    def chunked(df: DataFrame, row: list[str]) -> DataFrame:
        spread = F.pmod(F.xxhash64(*[c for c in ("doc_id", "text") if c in df.columns]), F.lit(chunks))
        return df.select(F.struct(F.lit(0).alias("_"), *row).alias("row"), "text", spread.alias("chunk"))

    def sender(counted: int, sign: int):
        def send(rows: pa.Table) -> pa.Table:
            found = Windows.of(words(rows["text"], lower=True), shards)
            shard, first = np.unique(found.shard, return_index=True)
            cut = lambda x, width: pa.array([_pack(p, width) for p in np.split(x, first[1:])][: len(shard)], pa.binary())
            chunk = np.full(len(shard), sign * (rows["chunk"][0].as_py() + 1))
            return pa.table({"chunk": chunk, "shard": shard, "key": cut(found.key, KEY_BYTES), "times": cut((found.times * counted).astype("<u4"), 4)})

        return send

    added = {"n_tokens": "long", "log_probability": "double", "per_token": "double"}
    names = [c for c in docs.columns if c.lower() not in added and (keep is None or c in keep)]
    asked = chunked(docs, names)
    sent = asked.groupBy("chunk").applyInArrow(sender(own, 1), "chunk long, shard long, key binary, times binary")
    if training is not None:
        known = chunked(training, []).groupBy("chunk")
        sent = sent.unionByName(known.applyInArrow(sender(1, -1), sent.schema))
    count = lambda rows: _count_windows(rows, own)
    told = sent.groupBy("shard").applyInArrow(count, "chunk long, shard long, known binary, counts binary")
    told = told.where("chunk > 0").withColumn("chunk", F.col("chunk") - 1)

    def finish(rows: pa.Table, told: pa.Table) -> pa.Table:
        classes, network = model.value
        w = words(rows["text"], lower=True)
        found = Windows.of(w, shards)
        seen, total = _read_counts(told, found.shard, own)
        bucket = _buckets(w)
        # Of the words in a bucket, each has its share of it; half a place is set aside for words never seen.
        expected = classes.within[bucket] + np.log(np.maximum(seen[found.word] - 0.5, 0.5) / (classes.size[bucket] + 1))
        for i in range(0, len(bucket), 4096):
            at = np.arange(i, min(i + 4096, len(bucket)))
            expected[at] += network.log_probabilities(classes.contexts(w, bucket, at))[at - i, classes.of[bucket[at]]]
        score = np.log((seen[found.window] + PRIOR * np.exp(expected)) / (total[found.window] + PRIOR))
        sums = np.bincount(w.text, score, len(w.counts))
        mean = np.where(w.counts > 0, sums / np.maximum(w.counts, 1), np.nan)
        return pa.table({"row": rows["row"], "n_tokens": w.counts, "log_probability": sums, "per_token": pa.array(mean, from_pandas=True)})

    schema = StructType([asked.schema["row"], *StructType.fromDDL(", ".join(f"{n} {t}" for n, t in added.items()))])
    scored = asked.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInArrow(finish, schema)
    return scored.select(*[F.col("row")[n].alias(n) for n in names], *added)


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document's words are beside their neighbours, by a model of all documents."""
    return score_documents(read_table(spark, sf_dir, "documents").select("doc_id", "text"), keep=["doc_id"])
