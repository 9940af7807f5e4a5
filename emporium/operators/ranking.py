"""Exact global ranks without a single-partition window.

``Window.orderBy`` with no ``partitionBy`` moves every row into one task. Here the rows
are instead sorted by a *total* order with ``orderBy`` (Spark samples the keys and
range-partitions them, so partitions stay balanced even when one value is shared by a
third of all rows, because the tiebreaker keeps keys unique). Each row's position
inside its partition comes from ``monotonically_increasing_id``; the sizes of the
partitions, one number per partition, give the offsets. Ranks with ties sort only the
distinct values with their row counts, which Spark counts map side, so a hot value
costs one row per task.

The sorted, tagged rows are checkpointed into the session's ``spark.checkpoint.dir``
when one is configured, which cuts the lineage and keeps the numbering stable if an
executor is lost; otherwise they are persisted, and a lost block is recomputed from the
same shuffle with the same range boundaries.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PART = "_rk_part"
_MONO = "_rk_mono"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once: checkpointed into ``spark.checkpoint.dir`` when set, else persisted."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def global_row_number(df: DataFrame, order: list[Column], out: str = "row_number") -> DataFrame:
    """1-based row number over ``order``, which must be a total order (add a unique tiebreaker)."""
    tagged = materialize(
        df.orderBy(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_MONO, F.monotonically_increasing_id())
    )
    # One row per non-empty partition: bounded by the partition count, not the data.
    sizes = {r[_PART]: r["n"] for r in tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for p in range(max(sizes) + 1 if sizes else 0):
        offsets.append(running)
        running += sizes.get(p, 0)
    if not offsets:
        return tagged.withColumn(out, F.lit(None).cast("bigint")).drop(_PART, _MONO)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col(_PART) + 1)
    local = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    return tagged.withColumn(out, offset + local + 1).drop(_PART, _MONO)


def global_rank(
    df: DataFrame,
    value: str,
    descending: bool = False,
    out: str = "rank",
) -> DataFrame:
    """SQL ``RANK()`` over one value column: 1 + the number of rows strictly before.

    Rows are first counted per distinct value (combined map side, so a value shared by
    a third of all rows is one partial count per task); only the distinct values are
    sorted, and each value's rank is the running count before it plus one.
    """
    v = F.col("_rk_v").desc_nulls_last() if descending else F.col("_rk_v").asc_nulls_first()
    counts = df.groupBy(F.col(value).alias("_rk_v")).agg(F.count(F.lit(1)).alias("_rk_n"))
    ranked = running_sum(counts, [], [v], F.col("_rk_n"), out="_rk_cum")
    ranked = ranked.select("_rk_v", (F.col("_rk_cum") - F.col("_rk_n") + 1).alias(out))
    joined = df.join(ranked, df[value].eqNullSafe(ranked["_rk_v"]), "inner")
    return joined.drop("_rk_v")


def _idiv(a: Column, b: Column) -> Column:
    """Integer division of non-negative a by positive b, without a floating-point quotient."""
    return ((a - a % b) / b).cast("bigint")


def ntile(row_number: Column, n: Column, tiles: int) -> Column:
    """SQL ``NTILE(tiles)`` from an exact row number: the first n mod tiles tiles hold one extra row."""
    t = F.lit(tiles).cast("bigint")
    q = _idiv(n, t)
    r = n % t
    big = r * (q + 1)
    return (
        F.when(row_number <= big, _idiv(row_number - 1, q + 1) + 1)
        .otherwise(r + _idiv(row_number - big - 1, q) + 1)
        .cast("int")
    )


def quantile_bucket(row_number: Column, n: Column, buckets: int) -> Column:
    """max(1, ceil(buckets * (r - 1) / (n - 1))), and 1 when n = 1, in exact integer arithmetic."""
    a = (row_number - 1) * buckets
    b = n - 1
    return (
        F.when(n <= 1, F.lit(1))
        .otherwise(F.greatest(F.lit(1).cast("bigint"), _idiv(a + b - 1, b)))
        .cast("int")
    )


def percent_rank_score(rank: Column, n: Column, buckets: int = 5) -> Column:
    """min(buckets, floor(buckets * (rank - 1) / (n - 1)) + 1), 1 when n = 1, exactly."""
    return (
        F.when(n <= 1, F.lit(1))
        .otherwise(F.least(F.lit(buckets).cast("bigint"), _idiv((rank - 1) * buckets, n - 1) + 1))
        .cast("int")
    )


def running_sum(
    df: DataFrame,
    partition: list[str],
    order: list[Column],
    weight: Column,
    out: str = "running_sum",
) -> DataFrame:
    """Inclusive running sum of ``weight`` within each ``partition`` group, in ``order``.

    ``order`` must make rows of one group totally ordered. The rows are sorted by group
    and order, so one big group is spread over several range partitions; each partition
    sums its own slice with a window bounded by the partition, and the totals of earlier
    slices of the same group, at most one row per partition and group, are added back.
    """
    from pyspark.sql import Window

    tagged = materialize(
        df.withColumn("_rs_w", weight)
        .orderBy(*[F.col(p) for p in partition], *order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_MONO, F.monotonically_increasing_id())
    )
    keys = [_PART, *partition]
    local_w = Window.partitionBy(*keys).orderBy(_MONO).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.withColumn("_rs_local", F.sum("_rs_w").over(local_w))
    slices = tagged.groupBy(*keys).agg(F.sum("_rs_w").alias("_rs_t"))
    before = Window.partitionBy(*partition).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_rs_off", F.sum("_rs_t").over(before)).select(
        *[F.col(k).alias(f"_o{k}") for k in keys], "_rs_off"
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_o{k}")) for k in keys]
    joined = local.join(offsets, cond, "inner").drop(*[f"_o{k}" for k in keys])
    zero = F.lit(0).cast(joined.schema["_rs_local"].dataType)
    return joined.withColumn(out, F.col("_rs_local") + F.coalesce(F.col("_rs_off"), zero)).drop(
        "_rs_w", "_rs_local", "_rs_off", _PART, _MONO
    )


def dense_rank_within(
    df: DataFrame,
    partition: list[str],
    value: str,
    descending: bool = True,
    out: str = "dense_rank",
) -> DataFrame:
    """SQL ``DENSE_RANK()`` of ``value`` inside each group, over the distinct values only."""
    v = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()
    distinct = df.select(*partition, value).distinct()
    ranked = running_sum(distinct, partition, [v], F.lit(1).cast("bigint"), out=out)
    ranked = ranked.select(*[F.col(c).alias(f"_dr_{c}") for c in [*partition, value]], out)
    cond = [F.col(c).eqNullSafe(F.col(f"_dr_{c}")) for c in [*partition, value]]
    res = df.join(ranked, cond, "inner")
    return res.drop(*[f"_dr_{c}" for c in [*partition, value]]).withColumn(out, F.col(out).cast("int"))
