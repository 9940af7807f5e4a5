import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from emporium.operators import ranking


@pytest.fixture(scope="module")
def tied(spark):
    rnd = random.Random(7)
    # Heavily tied values, one of them carried by a third of the rows, and some NULL groups.
    rows = []
    for i in range(3000):
        v = 5 if i % 3 == 0 else rnd.randint(0, 40)
        rows.append((f"u{i:05d}", v, rnd.choice(["a", "b", "c", None]), float(rnd.randint(0, 9))))
    return spark.createDataFrame(rows, "id string, v int, g string, w double").repartition(7)


def test_row_number_matches_native(spark, tied):
    mine = ranking.global_row_number(tied, [F.col("v").asc(), F.col("id").asc()], "rn")
    native = tied.withColumn("rn2", F.row_number().over(Window.orderBy("v", "id")))
    j = mine.join(native.select("id", "rn2"), "id")
    assert j.where(F.col("rn") != F.col("rn2")).count() == 0
    assert j.count() == 3000


@pytest.mark.parametrize("desc", [False, True])
def test_rank_matches_native(spark, tied, desc):
    mine = ranking.global_rank(tied, "v", descending=desc, out="r")
    order = F.col("v").desc() if desc else F.col("v").asc()
    native = tied.withColumn("r2", F.rank().over(Window.orderBy(order)))
    j = mine.join(native.select("id", "r2"), "id")
    assert j.count() == 3000 and j.where(F.col("r") != F.col("r2")).count() == 0


@pytest.mark.parametrize("n", [1, 2, 4, 5, 7, 3000])
def test_ntile_matches_native(spark, tied, n):
    small = tied.orderBy("id").limit(n)
    numbered = ranking.global_row_number(small, [F.col("v").asc(), F.col("id").asc()], "rn").withColumn("n", F.lit(n))
    mine = numbered.withColumn("t", ranking.ntile(F.col("rn"), F.col("n"), 5))
    native = small.withColumn("t2", F.ntile(5).over(Window.orderBy("v", "id")))
    j = mine.join(native.select("id", "t2"), "id")
    assert j.where(F.col("t") != F.col("t2")).count() == 0


def test_quantile_bucket_formula(spark):
    import math

    for n in [1, 2, 3, 10, 999]:
        df = spark.range(1, n + 1).withColumn("n", F.lit(n))
        got = [r[0] for r in df.select(ranking.quantile_bucket(F.col("id"), F.col("n"), 5)).collect()]
        want = [1 if n == 1 else max(1, math.ceil(5 * (r - 1) / (n - 1))) for r in range(1, n + 1)]
        assert got == want


def test_percent_rank_score_matches_float_form(spark):
    for n in [1, 2, 3, 17, 2999]:
        df = spark.range(1, n + 1).withColumn("n", F.lit(n))
        got = [r[0] for r in df.select(ranking.percent_rank_score(F.col("id"), F.col("n"))).collect()]
        want = [1 if n == 1 else min(5, (5 * (r - 1)) // (n - 1) + 1) for r in range(1, n + 1)]
        assert got == want


def test_running_sum_and_dense_rank_within_groups(spark, tied):
    rs = ranking.running_sum(tied, ["g"], [F.col("v").desc(), F.col("id").asc()], F.col("w"), "cum")
    native = tied.withColumn(
        "cum2",
        F.sum("w").over(Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("id")).rowsBetween(Window.unboundedPreceding, 0)),
    )
    j = rs.join(native.select("id", "cum2"), "id")
    assert j.count() == 3000 and j.where(F.abs(F.col("cum") - F.col("cum2")) > 1e-9).count() == 0
    dr = ranking.dense_rank_within(tied, ["g"], "v", descending=True, out="d")
    nd = tied.withColumn("d2", F.dense_rank().over(Window.partitionBy("g").orderBy(F.col("v").desc())))
    j = dr.join(nd.select("id", "d2"), "id")
    assert j.count() == 3000 and j.where(F.col("d") != F.col("d2")).count() == 0


def test_same_result_under_other_partition_counts(spark, sf001):
    from emporium.plans import marketplace

    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = sorted(tuple(r) for r in marketplace.customer_rfm(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "17")
    b = sorted(tuple(r) for r in marketplace.customer_rfm(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_no_unpartitioned_window_over_buyers(spark, sf001):
    from emporium.plans import marketplace, retail

    for df in (marketplace.customer_rfm(spark, sf001), retail.rfm_ntile(spark, sf001), retail.product_rank_in_category(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Window" not in plan or "partitionspec=[]" not in plan.replace(" ", "").lower()
        assert "SinglePartition" not in plan or "Window" not in plan.split("SinglePartition")[0].split("\n")[-1]
