"""Components of near copies match a comparison of all pairs."""

import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from emporium.llm.components import components
from emporium.llm.near_copies import BRANCHES, LARGE_NODE, TREES, _sketches, _ties, link_near_copies, linked_sets, spanning_ties


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def expected(docs, k, percent):
    sets = {}
    for i, text in docs:
        w = lower(text or "").encode().split()
        sets[i] = {tuple(w[a : a + k]) for a in range(len(w) - k + 1)} or ({tuple(w)} if w else set())
    low = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and low[b] < low[a]:
                    low[a], changed = low[b], True
    return {i: (len(sets[i]), low[i], low[i] == i) for i in sets}


@pytest.mark.parametrize("limits", [{}, {"large_node": 5, "group_shingles": 400}])
def test_matches_all_pairs(spark, limits):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(200)]
    docs = []
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.randint(3, 90))
        for _ in range(rng.choice([1, 1, 2, 9])):
            copy = [x if rng.random() > 0.04 else rng.choice(vocabulary) for x in base]
            docs.append((len(docs) * 3, " ".join(copy)))
    docs += [(1000, None), (1001, ""), (1002, " \n"), (1003, "One"), (1004, "one"), (1005, docs[0][1].upper())]
    rng.shuffle(docs)
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, component_id int")
    rows = link_near_copies(df, shingle=2, percent=80, **limits).collect()
    assert len(rows) == len(docs)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == expected(docs, 2, 80)


def test_a_large_group_needs_few_ties(spark):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join(x if rng.random() > 0.02 else f"v{rng.randint(0, 999)}" for x in base) for _ in range(1500)]
    sketches = _sketches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 2)
    ties = _ties(sketches.select(F.col("doc_id").alias("id"), "sketch"), 80, LARGE_NODE)
    assert ties.count() <= TREES * BRANCHES * len(texts)
    assert {r["component"] for r in components(ties).collect()} == {0}


def test_a_common_passage_costs_few_comparisons():
    rng = random.Random(6)
    passage = " ".join(f"p{i}" for i in range(30))
    texts = [passage + " " + " ".join(f"w{rng.randrange(100_000)}" for _ in range(12)) for _ in range(8000)]
    texts += [t + " end" for t in texts[:50]]
    began = time.process_time()
    found = linked_sets(pa.array(range(len(texts))), pa.array(texts), 2, 80)
    assert time.process_time() - began < 10  # comparing all pairs takes several times as long
    assert found["component"].to_pylist() == [*range(8000), *range(50)]


def test_spanning_ties():
    rng = np.random.default_rng(4)
    for n in (0, 1, 5, 40, 90):
        pairs = rng.integers(0, 60, (n, 2)) * 7
        low = {i: i for i in pairs.ravel().tolist()}
        for _ in range(n):
            for a, b in pairs.tolist():
                low[a] = low[b] = min(low[a], low[b])
        assert dict(zip(*map(np.ndarray.tolist, spanning_ties(pairs)))) == {i: k for i, k in low.items() if i != k}


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, None)], "doc_id long, text string")
    rows = sorted(link_near_copies(df, shingle=2).collect(), key=str)
    assert [(r["doc_id"], r["component_id"], r["kept"]) for r in rows].count((1, 1, True)) == 2
    assert link_near_copies(df.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80)], "a long, b long")
    assert {r["id"]: r["component"] for r in components(edges).collect()} == {**dict.fromkeys(range(41), 0), 80: 80, 90: 80}
