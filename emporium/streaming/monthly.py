"""Keep the monthly performance mart current while orders arrive as a stream.

Orders are read with Structured Streaming as files land. The child tables (items,
payments, reviews) and customers are reduced to one row per order or customer once and
stored, so each micro-batch only joins its own orders against them. Every micro-batch
writes its partial sums to its own ``batch_id=<n>`` folder, replacing that folder if
the batch is replayed, so together with the query checkpoint a restart resumes exactly
where it stopped, without losing or double-counting an order. No watermark is used:
an order counts in its purchase month however late it arrives. Each batch stores only
additive sums per (purchase month, person); the mart merges them, so reading it costs
one aggregate over those partial sums, not over the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.columns import MONEY, money_sum
from emporium.operators import marts


def stage_children(customers: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame, out: str) -> dict[str, str]:
    """Store per-order child aggregates and the customer lookup once, for every batch to join."""
    it = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("units_sold"),
        money_sum("price").alias("merchandise_gmv_brl"),
        money_sum("freight_value").alias("freight_value_brl"),
    )
    pay = payments.groupBy("order_id").agg(money_sum("payment_value").alias("paid_value_brl"))
    rev = reviews.groupBy("order_id").agg(
        F.sum("review_score").cast("bigint").alias("review_score_sum"), F.count(F.lit(1)).alias("review_count")
    )
    paths = {}
    for name, df in {
        "items": it,
        "payments": pay,
        "reviews": rev,
        "customers": customers.select("customer_id", "customer_unique_id"),
    }.items():
        p = f"{out.rstrip('/')}/children/{name}"
        df.write.mode("overwrite").parquet(p)
        paths[name] = p
    return paths


def rollup_batch(batch: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Order rollups of one micro-batch of orders, the same columns as ``marts.order_rollup``."""
    o = batch.select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
    o = (
        o.join(children["items"], "order_id", "left")
        .join(children["payments"], "order_id", "left")
        .join(children["reviews"], "order_id", "left")
        .join(children["customers"], "customer_id", "left")
    )
    zero = F.lit(0).cast(MONEY)
    return o.select(
        "order_id",
        "customer_unique_id",
        "order_status",
        "order_purchase_timestamp",
        F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce("merchandise_gmv_brl", zero).alias("merchandise_gmv_brl"),
        F.coalesce("freight_value_brl", zero).alias("freight_value_brl"),
        F.coalesce("paid_value_brl", zero).alias("paid_value_brl"),
        F.coalesce("review_score_sum", F.lit(0)).cast("bigint").alias("review_score_sum"),
        F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"),
    )


def run_order_stream(
    spark: SparkSession,
    orders_dir: str,
    children: dict[str, str],
    out: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Consume every order file available now in ``orders_dir`` (a folder or a glob), then stop.

    All of them are one micro-batch, as each batch reads the child aggregates once; with
    ``max_files_per_trigger`` they are taken oldest first, so many at a time. Rerun to pick
    up files that landed since.
    """
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(orders_dir).schema
    kids = {n: spark.read.parquet(p) for n, p in children.items()}
    state = f"{out.rstrip('/')}/partials"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partials = marts.monthly_partials(rollup_batch(batch, kids))
        partials.write.mode("overwrite").parquet(f"{state}/batch_id={batch_id}")

    stream = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    q = (
        stream.parquet(orders_dir)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{out.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def current_mart(spark: SparkSession, out: str) -> DataFrame:
    """The monthly performance mart over every order rolled up so far."""
    partials = spark.read.parquet(f"{out.rstrip('/')}/partials").drop("batch_id")
    return marts.monthly_from_partials(partials)


def streaming_monthly_performance(
    spark: SparkSession,
    orders_dir: str,
    file_glob: str,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    out: str,
) -> DataFrame:
    children = stage_children(customers, items, payments, reviews, out)
    run_order_stream(spark, orders_dir, children, out, file_glob)
    return current_mart(spark, out)
