"""Benchmark passages are found exactly where a direct search finds them."""

import random
import re

import pytest

from emporium.llm.decontaminate import mark_contamination

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def tokens(text):
    return WORD.findall(re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))


def expected(docs, items, size):
    out = {}
    for i, text in docs:
        w, hit, found = tokens(text), set(), set()
        for item, t in items:
            v = tokens(t)
            k = min(size, len(v))
            windows = {tuple(v[a : a + k]) for a in range(len(v) - k + 1)} if k else set()
            for a in range(len(w) - k + 1) if k else ():
                if tuple(w[a : a + k]) in windows:
                    hit |= set(range(a, a + k))
                    found.add(str(item))
        out[i] = (len(w), len(hit), sorted(found))
    return out


@pytest.mark.parametrize("block", [8 << 20, 60])
def test_matches_a_direct_search(spark, block):
    rng = random.Random(5)
    vocabulary = ["the", "of", "Ä", "no9", "alpha", "beta", "gamma"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 9)))) for i in range(12)]
    items += [(3, items[3][1]), (40, None), (41, " .,! "), (42, "alpha")]
    docs = [(i, ", ".join(rng.choices(vocabulary, k=rng.randint(1, 60)))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "ALPHA"), (103, "x" * 5000 + " the-of"), (104, docs[0][1])]
    df = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, N_Words string")
    got = mark_contamination(df, spark.createDataFrame(items, "item_id int, text string"), window=4, block_bytes=block)
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], sorted(r["hit_items"])) for r in got.collect()} == expected(docs, items, 4)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r["n_words"], r["n_hit"], r["hit_items"]) for r in mark_contamination(docs, none).collect()] == [(2, 0, [])]
    assert mark_contamination(docs.limit(0), none).count() == 0
