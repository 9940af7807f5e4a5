"""Finding and masking credentials, with a random forest that rejects false positives.

Candidates are long runs of key-like characters with a digit, keys in an issuer's format, and every
value assigned to a credential's name, whatever its length and characters. The forest judges it by length
and character transitions, by how much of it dictionary words cover, by the path of its document and
by the words around it. It learns from labelled findings: given ones, or those that rules decide for
certain (an issuer's key format or an assignment to a credential's name on one side, plain numbers
and plain words on the other).
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.forest import Forest
from emporium.llm.text import add_columns, column, map_runs, words
from emporium.sources.tables import read_table

#: Most labelled findings that the forest learns from; those with the smallest hashes are taken.
TRAINING_FINDINGS = 20_000
DICTIONARY_WORDS = 2_000
MASK = "[secret]"

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}={0,2}")
ISSUED = re.compile(r"(AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abpr]-[A-Za-z0-9-]{20,}")
NAMED = r"(?:password|passwd|secret|token|api[_-]?key|access[_-]?key)['\"]?\s*[:=]+\s*"
ASSIGNED = re.compile(NAMED + r"['\"]?$", re.IGNORECASE)
#: A value in quotes, or else all up to the next white space.
ASSIGNMENT = re.compile(NAMED + r'''(?:"((?:\\.|[^"\\\n])++)"|'((?:\\.|[^'\\\n])++)'|['"]?([^\s'"]\S*))''', re.IGNORECASE)
#: What stands in the place of a credential: nothing, a variable, a call or a gap to fill in.
REFERENCE = re.compile(r"none|null|nil|true|false|\$\{\w+\}|<[^<>]*>|\{\{.*\}\}|\*+|[A-Za-z_][\w.]*(\(.*\)|\[.*\])[,;]*", re.IGNORECASE)
PLAIN = re.compile(r"[0-9]+|[A-Za-z]+[-_/][A-Za-z-_/]*[0-9]{0,4}|[0-9]+([-/][0-9]+)+")
NEAR = 40

FINDING = "path string, value string, before string, after string"


@dataclass
class Judge:
    """What has been learnt about candidates."""

    dictionary: frozenset[str]
    odds: dict[str, float]
    forest: Forest | None

    def features(self, findings: list[tuple[str, str, str, str]]) -> np.ndarray:
        return np.array([self._features(*f) for f in findings]).reshape(len(findings), 13)

    def _features(self, path: str, value: str, before: str, after: str) -> list[float]:
        kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in value]
        changes = Counter(a + b for a, b in zip(kinds, kinds[1:]) if a != b)
        share = np.array(list(Counter(value).values())) / len(value)
        near = [self.odds.get(w, 0.0) for w in _near_words(before, after)]
        return [
            len(value),
            kinds.count("d") / len(value),
            kinds.count("u") / len(value),
            sum(changes.values()) / len(value),
            (changes["ld"] + changes["dl"]) / len(value),
            (changes["ud"] + changes["du"]) / len(value),
            (changes["lu"] + changes["ul"]) / len(value),
            -(share * np.log2(share)).sum(),
            self._coverage(value.lower()),
            self.odds.get(f"path {path}", 0.0),
            max(near, default=0.0),
            min(near, default=0.0),
            float(ASSIGNED.search(before) is not None),
        ]

    def _coverage(self, value: str) -> float:
        """The share of characters inside dictionary words, longest words first from the left."""
        at = covered = 0
        while at < len(value):
            size = next((n for n in range(8, 2, -1) if value[at : at + n] in self.dictionary), 0)
            covered += size
            at += size or 1
        return covered / len(value)

    def scores(self, findings: list[tuple[str, str, str, str]]) -> np.ndarray:
        if not findings:
            return np.zeros(0)
        if self.forest is None:
            known = [(label(*f[1:]), ASSIGNED.search(f[2]) is not None) for f in findings]
            return np.array([float(assigned if one is None else one) for one, assigned in known])
        return self.forest.score(self.features(findings))


def _near_words(before: str, after: str) -> list[str]:
    return [f"before {w.lower()}" for w in re.findall(r"\w+|[=:]", before)[-2:]] + [
        f"after {w.lower()}" for w in re.findall(r"\w+", after)[:1]
    ]


def label(value: str, before: str, after: str) -> int | None:
    """1 for certain secrets, 0 for certain false positives, None where rules can't tell."""
    if ISSUED.fullmatch(value):
        return 1
    if ASSIGNED.search(before):
        if REFERENCE.fullmatch(value):
            return 0
        return None if value.isalpha() or PLAIN.fullmatch(value) else 1  # a word or number may be a password
    return 0 if PLAIN.fullmatch(value) else None


def candidates(path: str | None, text: str | None) -> list[tuple[int, tuple[str, str, str, str]]]:
    """Where candidates start in a text, and the findings they make."""
    text = text or ""
    spans = {m.span() for pattern in (CANDIDATE, ISSUED) for m in pattern.finditer(text)}
    for m in ASSIGNMENT.finditer(text):
        start, end = m.span(m.lastindex)
        if m.lastindex == 3:
            end = start + len(m[3].rstrip(",;'\""))
        if end > start:
            spans.add((start, end))
    return [(a, (path or "", text[a:b], text[max(0, a - NEAR) : a], text[b : b + NEAR])) for a, b in sorted(spans)]


def _joined(spans: list[tuple[int, int, float]]) -> list[tuple[int, int, float]]:
    """Sorted ``(start, length, score)`` with overlapping ones made one."""
    out: list[tuple[int, int, float]] = []
    for at, size, score in spans:
        if out and at < out[-1][0] + out[-1][1]:
            first, length, best = out.pop()
            at, size, score = first, max(first + length, at + size) - first, max(best, score)
        out.append((at, size, score))
    return out


def labelled_findings(docs: DataFrame, path: str) -> DataFrame:
    """``(path, value, before, after, label)`` for the candidates that rules decide for certain."""

    def find(run: pa.RecordBatch) -> pa.RecordBatch:
        rows = zip(column(run, path).cast(pa.string()).to_pylist(), column(run, "text").to_pylist())
        found = [(*f, label(*f[1:])) for p, t in rows for _, f in candidates(p, t)]
        columns = list(zip(*[f for f in found if f[4] is not None])) or [()] * 5
        kinds = [pa.string()] * 4 + [pa.int32()]
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)], ["path", "value", "before", "after", "label"])

    return map_runs(docs.select(path, "text"), find, f"{FINDING}, label int")


def _dictionary(docs: DataFrame) -> frozenset[str]:
    """The words of three to eight bytes that the documents use most; counted over all of them."""

    def count(run: pa.RecordBatch) -> pa.RecordBatch:
        w = words(column(run, "text"), lower=True)
        size = w.end - w.start
        at = np.flatnonzero((size > 2) & (size < 9))
        _, first, n = np.unique(w.hash[at], return_index=True, return_counts=True)
        text = [w.word(i).decode(errors="replace") for i in at[first]]
        return pa.RecordBatch.from_arrays([pa.array(text, pa.string()), pa.array(n)], ["word", "n"])

    counts = map_runs(docs.select("text"), count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return frozenset(r["word"] for r in counts.orderBy(F.desc("n"), "word").limit(DICTIONARY_WORDS).collect() if r["word"].isalpha())


def learn(docs: DataFrame, findings: DataFrame) -> Judge:
    """A judge trained from at most ``TRAINING_FINDINGS`` of the labelled ``findings``."""
    sample = findings.orderBy(F.xxhash64("value", "before", "path"), "value", "before").limit(TRAINING_FINDINGS).collect()
    rows, y = [tuple(r)[:4] for r in sample], np.array([r["label"] for r in sample], int)
    seen: dict[str, list[int]] = {}
    for (path, _, before, after), one in zip(rows, y):
        for w in {f"path {path}", *_near_words(before, after)}:
            seen.setdefault(w, [0, 0])[one] += 1
    base = np.log((y.sum() + 1) / (len(y) - y.sum() + 1)) if len(y) else 0.0
    odds = {w: float(np.log((b + 1) / (a + 1)) - base) for w, (a, b) in seen.items() if a + b > 2}
    judge = Judge(_dictionary(docs), odds, None)
    if 0 < y.sum() < len(y):
        judge.forest = Forest(judge.features(rows), y)
    return judge


def mask_secrets(docs: DataFrame, path: str = "source", findings: DataFrame | None = None, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_candidates``, ``secrets`` (start, length and score of each) and ``masked_text``.

    ``path`` names the column that tells where a document comes from. ``findings`` are labelled rows
    ``(path, value, before, after, label)``; by default rules label the documents' own. If all labels
    agree there is nothing to learn: the rules alone decide, and values assigned to a credential's name that
    they leave open are masked. Null and empty texts have no secrets
    and stay as they are. Columns of ``docs`` named as the added ones are replaced.
    """
    judge = docs.sparkSession.sparkContext.broadcast(learn(docs, labelled_findings(docs, path) if findings is None else findings))

    def mask(run: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = column(run, "text").to_pylist()
        found = [candidates(p, t) for p, t in zip(column(run, path).cast(pa.string()).to_pylist(), texts)]
        scores = iter(judge.value.scores([f for doc in found for _, f in doc]).tolist())
        secrets = [_joined([(at, len(f[1]), s) for at, f in doc if (s := next(scores)) >= 0.5]) for doc in found]
        for i, spans in enumerate(secrets):
            for at, size, _ in reversed(spans):
                texts[i] = texts[i][:at] + MASK + texts[i][at + size :]
        fields = pa.struct({"start": pa.int64(), "length": pa.int64(), "score": pa.float64()})
        return {
            "n_candidates": pa.array([len(doc) for doc in found], pa.int64()),
            "secrets": pa.array([[dict(zip(("start", "length", "score"), s)) for s in spans] for spans in secrets], pa.list_(fields)),
            "masked_text": pa.array(texts, pa.string()),
        }

    added = "n_candidates long, secrets array<struct<start:long,length:long,score:double>>, masked_text string"
    return add_columns(docs, mask, added, keep=keep)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many credentials each document holds and where, and the digest of its masked text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    return mask_secrets(docs, keep=["doc_id"]).select(
        "doc_id",
        "n_candidates",
        F.size("secrets").cast("long").alias("n_secrets"),
        "secrets",
        F.sha2(F.coalesce("masked_text", F.lit("")), 256).alias("masked_sha256"),
    )
