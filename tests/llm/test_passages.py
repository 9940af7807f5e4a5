"""Repeated passages are removed exactly where a direct search finds them."""

import random
from collections import Counter

import pytest

from emporium.llm.suffix_arrays import remove_earlier_strings
from emporium.llm.suffix_automata import CountingAutomaton, remove_repeated_passages


def documents(seed, joined):
    rng = random.Random(seed)
    vocabulary = [f"{chr(97 + i % 26)}é{i}" for i in range(40)]
    some = lambda n: rng.choices(vocabulary, k=n)
    shared = [some(rng.randint(5, 60)) for _ in range(6)]
    docs = []
    for i in range(70):
        text = []
        for _ in range(rng.randint(0, 4)):
            text += some(rng.randint(0, 30)) + rng.choice(shared) * rng.choice([1, 1, 1, 2])
        docs.append((i * 9 % 70, joined.join(text)))
    return docs + [(100, None), (101, ""), (102, " "), (103, docs[3][1]), (104, "ab" * 200), (105, "ab" * 200)]


def covered(n, starts, length):
    return {i + k for i in starts for k in range(length)} & set(range(n))


@pytest.mark.parametrize("chunk", [1 << 20, 2000])
def test_words(spark, chunk):
    docs = documents(1, " ")
    texts = {i: (t or "").split(" ") if (t or "").strip() else [] for i, t in docs}
    times = Counter(tuple(w[a : a + 12]) for w in texts.values() for a in range(len(w) - 11))
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, chunk int")
    rows = remove_repeated_passages(df, 12, chunk).collect()
    assert len(rows) == len(docs)
    for r in rows:
        w = texts[r["doc_id"]]
        gone = covered(len(w), [a for a in range(len(w) - 11) if times[tuple(w[a : a + 12])] > 1], 12)
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        assert (r["n_words"], r["n_removed"], r["kept"]) == (len(w), len(gone), kept), r["doc_id"]
    assert remove_repeated_passages(df.limit(0)).count() == 0


@pytest.mark.parametrize("chunk", [1 << 20, 2000])
def test_bytes(spark, chunk):
    docs = documents(2, "")
    texts = {i: (t or "").encode() for i, t in docs}
    first = {}
    for i in sorted(texts):
        for a in range(len(texts[i]) - 49):
            first.setdefault(texts[i][a : a + 50], i)
    df = spark.createDataFrame(docs, "doc_id long, text string")
    rows = remove_earlier_strings(df, chunk_bytes=chunk).collect()
    assert len(rows) == len(docs)
    for r in rows:
        t = texts[r["doc_id"]]
        gone = covered(len(t), [a for a in range(len(t) - 49) if first[t[a : a + 50]] < r["doc_id"]], 50)
        spans = sum(i - 1 not in gone for i in gone)
        kept = bytes(x for i, x in enumerate(t) if i not in gone)
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == (len(t), len(gone), spans, kept), r["doc_id"]


def test_automaton_counts_places():
    rng = random.Random(3)
    for _ in range(200):
        texts = [rng.choices(range(3), k=rng.randint(3, 20)) for _ in range(4)]
        weights = [rng.randint(1, 2) for _ in texts]
        times = Counter()
        for t, n in zip(texts, weights):
            for a in range(len(t) - 2):
                times[tuple(t[a : a + 3])] += n
        automaton = CountingAutomaton(texts, weights)
        for t in texts:
            assert automaton.repeats(t, 3) == sum(1 << a for a in range(len(t) - 2) if times[tuple(t[a : a + 3])] > 1)
