"""The discriminant equals a direct computation, and it tells junk from prose. Texts are made up for the test."""

import random

import numpy as np

from emporium.llm.quality import STATISTICS, fit_discriminant, score_quality, text_statistics


def texts(rng, n):
    """Pairs of a text and its label: prose, shouting, stuttering and symbols between words."""
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(400)]
    for i in range(n):
        w = rng.choices(vocabulary, k=rng.choice([8, 60, 400]))
        kind = i % 6
        if kind == 0:
            w = [x.upper() + "!!" for x in w]
        elif kind == 1:
            w = [x for x in w[: len(w) // 4] for _ in range(4)]
        elif kind == 2:
            w = [x for pair in zip(w, "|" * len(w)) for x in pair]
        yield " ".join(w).capitalize() if kind else " ".join(w), int(kind > 2)


def test_held_out_documents(spark):
    rows = [(i, text, y) for i, (text, y) in enumerate(texts(random.Random(4), 900))]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").repartition(5)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 500] + [(3, None), (4, 7), (99999, 1)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["quality"] for r in score_quality(docs, labels).collect()}
    assert len(scores) == 900 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == y for i, _, y in rows if i >= 500]) > 0.97


def test_sums_give_the_direct_discriminant(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, len(STATISTICS))) * np.linspace(0.5, 2, len(STATISTICS))
    y = rng.integers(0, 2, 300)
    x[y == 1] += 1
    rows = spark.createDataFrame([(a.tolist(), int(b)) for a, b in zip(x, y)], "statistics array<double>, label int")
    model = fit_discriminant(rows.repartition(7), to_shared=0.3, to_diagonal=0.2)
    own = [np.cov(x[y == c].T, bias=True) for c in (0, 1)]
    shared = sum(c * np.mean(y == k) for k, c in enumerate(own))
    expected = np.log(np.mean(y == 1) / np.mean(y == 0))
    for k, sign in ((0, -1), (1, 1)):
        c = 0.7 * own[k] + 0.3 * shared
        c = 0.8 * c + np.diag(0.2 * np.diag(c)) + np.eye(len(c)) * (1e-3 + 1e-3 * np.trace(shared) / len(c))
        d = x - x[y == k].mean(0)
        expected = expected + sign * (-0.5 * (d @ np.linalg.inv(c) * d).sum(1) - 0.5 * np.linalg.slogdet(c)[1])
    assert np.allclose(model.log_odds(x), expected)


def test_statistics_of_one_text(spark):
    text = "Aa bb bb 12 ||\ncc, aa bb bb"
    (row,) = text_statistics(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    s = dict(zip(STATISTICS, row["statistics"]))

    def odds(part, whole):
        return np.log((part + 0.5) / (whole - part + 0.5))

    assert np.isclose(s["words"], np.log(10)) and np.isclose(s["words_per_line"], np.log(5.5))
    assert np.isclose(s["capitals"], odds(1, 14)) and np.isclose(s["digits"], odds(2, 19))
    assert np.isclose(s["symbols"], odds(2, 19)) and np.isclose(s["stops"], odds(1, 19))
    assert np.isclose(s["bare_words"], odds(2, 9)) and np.isclose(s["distinct_words"], odds(6, 9))
    assert np.isclose(s["repeated_neighbours"], odds(2, 8)) and np.isclose(s["repeated_pairs"], odds(1, 8))


def test_odd_rows(spark):
    long = "word and other " * 200_000
    rows = [(1, None, "x"), (2, "", "x"), (2, "", "x"), (None, "some words here", None), (5, long, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(2, 0), (5, 1)], "doc_id long, quality int")
    scores = score_quality(docs, labels).collect()
    assert len(scores) == 5 and all(0 <= r["quality"] <= 1 for r in scores)
    assert len({r["quality"] for r in scores if r["doc_id"] in (1, 2)}) == 1
    assert {r["quality"] for r in score_quality(docs, labels.where("quality = 1")).collect()} == {1.0}
    assert {r["quality"] for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).count() == 0
