"""Scores equal a direct count, prefer real word order on unseen documents, and know texts that occur again."""

import math
import pickle
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa

from emporium.llm.pseudo_likelihood import CLASSES, PRIOR, Classes, Network, _buckets, learn, score_documents
from emporium.llm.recurrent import Adam
from emporium.llm.text import words


def test_probabilities_sum_to_one():
    classes = Classes.from_counts(np.random.default_rng(0).integers(0, 1000, 1 << 16).astype(float))
    assert np.allclose(np.bincount(classes.of, np.exp(classes.within), CLASSES), 1)
    assert np.allclose(np.exp(Network().log_probabilities(np.array([[1, 2, 3, CLASSES]]))).sum(), 1, atol=1e-5)


def test_a_sent_network_learns_as_fast_as_a_new_one():
    """Tasks train a network that was pickled on its way to them."""
    rng = np.random.default_rng(1)
    context, target = rng.integers(0, CLASSES + 1, (40_000, 4)), rng.integers(0, CLASSES, 40_000)

    def learnt(network):
        start = time.process_time()
        network.fit(context, target, Adam(network.w, 0.01))
        return time.process_time() - start, network.flat()

    new = [learnt(Network()) for _ in range(5)]
    sent = [learnt(pickle.loads(pickle.dumps(Network()))) for _ in range(5)]
    assert np.array_equal(new[0][1], sent[0][1])
    assert min(t for t, _ in sent) < 2 * min(t for t, _ in new)


def direct(texts, known, own):
    """Log-probability of each text, counted word by word over ``known``."""
    classes, network = known[1]

    def places(text):
        w = (text or "").lower().split()
        return [((a, b), x) for a, x, b in zip([None, *w], w, [*w[1:], None])]

    windows = Counter(p for t in known[0] for p in places(t))
    around = Counter(p[0] for t in known[0] for p in places(t))
    single = Counter(p[1] for t in known[0] for p in places(t))
    out = []
    for text in texts:
        w = words(pa.array([text], pa.string()), lower=True)
        bucket = _buckets(w)
        at = np.arange(len(bucket))
        classed = network.log_probabilities(classes.contexts(w, bucket, at))[at, classes.of[bucket]] if len(at) else []
        total = 0.0
        for i, (beside, x) in enumerate(places(text)):
            share = max(single[x] - own - 0.5, 0.5) / (classes.size[bucket[i]] + 1)
            expected = math.exp(classed[i] + classes.within[bucket[i]]) * share
            total += math.log((windows[beside, x] - own + PRIOR * expected) / (around[beside] - own + PRIOR))
        out.append(total)
    return out


def test_equals_direct_count(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices("a b c D e rare1 rare2".split(), k=rng.randint(1, 30))) for _ in range(60)]
    texts += [None, "", " \n", "one", "one", texts[0], "x " * 5000]
    df = spark.createDataFrame([(i, t, "kept", 1) for i, t in enumerate(texts)], "doc_id long, text string, row string, per_token int")
    got = sorted(score_documents(df).collect())
    assert list(got[0].asDict()) == ["doc_id", "text", "row", "n_tokens", "log_probability", "per_token"]
    assert np.allclose([r.log_probability for r in got], direct(texts, (texts, learn(df)), 1), atol=1e-3)
    assert [r.n_tokens for r in got] == [len((t or "").split()) for t in texts]
    part = df.where("doc_id < 40")
    got = sorted(score_documents(df, part.select("text"), keep=["doc_id"]).collect())
    assert np.allclose([r.log_probability for r in got], direct(texts, (texts[:40], learn(part)), 0), atol=1e-3)


def test_network_learns_from_every_place(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(200)]
    texts = [" ".join(rng.choices(vocabulary, range(1, 201), k=2000)) for _ in range(400)]

    def weights(last):
        df = spark.createDataFrame([(t,) for t in [*texts, last]], "text string")
        return np.concatenate([x.ravel() for x in learn(df)[1].w.values()])

    one = weights("w198 w122")
    assert np.allclose(one, weights("w198 w122"), atol=1e-6)
    assert not np.allclose(one, weights("w122 w198"), atol=1e-6)


def test_word_order_matters(spark):
    rng = random.Random(4)
    phrase = "one two three four five six seven eight nine ten".split()

    def doc():
        start = rng.randrange(10)
        return [phrase[(start + i) % 10] for i in range(60)]

    train = spark.createDataFrame([(" ".join(doc()),) for _ in range(300)], "text string")
    rows = []
    for i in range(40):
        w = doc()
        rows += [(2 * i, " ".join(w)), (2 * i + 1, " ".join(rng.sample(w, len(w))))]
    df = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    scored = {r["doc_id"]: r for r in score_documents(df, train).collect()}
    assert all(scored[2 * i]["log_probability"] > scored[2 * i + 1]["log_probability"] + 30 for i in range(40))
    assert (scored[900]["n_tokens"], scored[900]["log_probability"], scored[901]["per_token"]) == (0, 0.0, None)
    assert score_documents(df.limit(0)).count() == 0


def test_rare_words_and_copies_are_told_apart(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = [" ".join(rng.choices(vocabulary, k=80)) for _ in range(200)]
    swapped = texts[0].split()
    swapped[10], swapped[50] = swapped[50], swapped[10]
    train = spark.createDataFrame([(t,) for t in texts], "text string")
    both = spark.createDataFrame([(0, texts[0]), (1, " ".join(swapped))], "doc_id long, text string")
    whole, changed = (r.log_probability for r in sorted(score_documents(both, train).collect()))
    assert whole > changed + 5
    df = spark.createDataFrame(list(enumerate(texts + texts[:20])), "doc_id long, text string")
    scored = {r.doc_id: r.per_token for r in score_documents(df).collect()}
    twice = [scored[i] for i in (*range(20), *range(200, 220))]
    assert min(twice) > max(scored[i] for i in range(20, 200)) + 1
