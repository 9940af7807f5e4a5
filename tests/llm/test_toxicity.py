"""The network's gradients are right, and it finds insults in unseen documents. Texts are made up for the test."""

import random

import numpy as np

from emporium.llm.recurrent import AttentiveRecurrent
from emporium.llm.toxicity import score_toxicity


def test_gradients():
    rng = np.random.default_rng(1)
    net = AttentiveRecurrent(2, hidden=3)
    net.w = {k: v.astype(float) for k, v in net.w.items()}
    x, y = rng.normal(size=(5, 4, 2)), np.array([0, 1, 1, 0, 1.0])

    def loss():
        z = net.log_odds(x)
        return np.mean(np.log1p(np.exp(z)) - y * z)

    for name, slope in net.slopes(x, y).items():
        for at in np.ndindex(slope.shape):
            old = net.w[name][at]
            net.w[name][at] = old + 1e-3
            up = loss()
            net.w[name][at] = old - 1e-3
            down = loss()
            net.w[name][at] = old
            assert abs((up - down) / 2e-3 - slope[at]) < 1e-3, (name, at)


def test_held_out_documents(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}x" for i in range(300)]

    def doc(toxic):
        w = rng.choices(vocabulary, k=rng.randint(5, 200))
        return " ".join(w[:3] + [rng.choice(["grumblehead", "fool", "nitwit"])] * toxic + w[3:])

    rows = [(i, doc(i % 5 == 0), int(i % 5 == 0)) for i in range(1000)]
    df = spark.createDataFrame(rows + [(2000, None, 0), (2001, "", 0)], "doc_id long, text string, toxic int")
    scored = score_toxicity(df, df.where("doc_id < 600").select("text", "toxic")).where("doc_id >= 600").collect()
    assert len(scored) == 402
    assert np.mean([(r["toxicity"] >= 0.5) == r["toxic"] for r in scored]) > 0.97
    assert {r["toxicity"] for r in score_toxicity(df, df.where("toxic = 0").select("text", "toxic")).collect()} == {0.0}
    assert score_toxicity(df.limit(0), df.select("text", "toxic").limit(0)).count() == 0
