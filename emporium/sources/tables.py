"""Reading the stored source tables.

Every table lives as ``<root>/<name>.parquet``. Readers pass only the columns a job
needs so the Parquet scan prunes the rest, and filters placed on the result are pushed
into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARKETPLACE_SOURCES = (
    "mkt_customers",
    "geolocation",
    "mkt_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "mkt_products",
    "sellers",
    "category_translation",
)

RETAIL_SOURCES = ("retail_users", "retail_products", "retail_orders")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def marketplace(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_tables(spark, root, MARKETPLACE_SOURCES)


def retail(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_tables(spark, root, RETAIL_SOURCES)
