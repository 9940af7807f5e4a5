"""Hard negatives match a comparison of all rows. Vectors are made up for the test."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporium.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def expected(rows, step, positives=5, negatives=3):
    whole = {}
    for i, v, label, _ in rows:
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v):
            whole[i] = ([math.floor(256 * float(np.float32(x))) for x in v], label)
    out = set()
    for a in (i for i in whole if i % step == 0):
        score = {i: sum(x * y for x, y in zip(whole[a][0], v)) for i, (v, _) in whole.items()}
        order = sorted((i for i in score if i != a), key=lambda i: (-score[i], i))
        for p in [i for i in order if whole[i][1] == whole[a][1]][:positives]:
            near = [i for i in order if whole[i][1] != whole[a][1] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(a, p, rank + 1, i, score[p], score[i]) for rank, i in enumerate(near[:negatives])}
    return out


@pytest.mark.parametrize("bucket", [(2048, 131072), (16, 40)])
def test_matches_all_pairs(spark, bucket):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 8))
    rows = []
    for i in range(600):
        v = centres[rng.integers(12)] + rng.normal(size=8) * rng.choice([0.02, 0.4, 1.5])
        v *= rng.choice([0.05, 0.3, 0.31, 2]) / np.linalg.norm(v)
        rows.append((i, [float(x) for x in v], int(rng.integers(4)), "x"))
    same = rows[50][1]
    rows += [(1000 + i, same, i % 3, None) for i in range(80)]  # ties of a whole group
    rows += [(2000, [0.0] * 8, 1, "x"), (2010, [], 2, "x"), (2020, same[:3], 1, "x")]
    rows += [(3000, None, 1, "x"), (3010, same, None, "x"), (3020, [math.nan] * 8, 1, "x"), (3030, [math.inf] * 8, 1, "x")]
    rows += [(3040, [None] * 8, 1, "x"), (None, same, 1, "x")]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = mine_hard_negatives(df, F.col("vec_id") % 10 == 0, bucket_rows=bucket).collect()
    wanted = expected(rows, 10)
    assert len(found) == len(wanted) > 300
    assert {tuple(r) for r in found} == wanted


def test_large_numbers_and_repeated_rows(spark):
    rng = np.random.default_rng(9)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=5) * 5e4], i % 2, "x") for i in range(60)]
    df = spark.createDataFrame(rows + rows[:20], SCHEMA)
    found = mine_hard_negatives(df, F.col("vec_id") % 7 == 0, scale=256).collect()
    assert {tuple(r) for r in found} == expected(rows, 7) and len(found) == len(set(found))


def test_without_rows(spark):
    df = spark.createDataFrame([(0, [1.0], 1, "x")], SCHEMA)
    assert mine_hard_negatives(df, F.col("vec_id") == 0).count() == 0
    assert mine_hard_negatives(df.limit(0), F.col("vec_id") == 0).count() == 0
