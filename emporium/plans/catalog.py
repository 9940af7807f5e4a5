"""Catalogue and landing queries over a folder of stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import cleaning
from emporium.sources import files, lineage
from emporium.sources.tables import MARKETPLACE_SOURCES, read_table, table_path


def _stored_position(df: DataFrame) -> DataFrame:
    """Stored order of a Parquet scan as one sortable struct (file, row in file)."""
    return df.withColumn(
        "_position", F.struct(F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("i"))
    )


def clean_product_feed(spark: SparkSession, root: str, price_multiplier: float = 1.0) -> DataFrame:
    """Clean the stored catalogue as a feed; fails when no row is accepted."""
    feed = _stored_position(read_table(spark, root, "retail_products"))
    accepted, _ = cleaning.clean_feed(feed, "_position", price_multiplier)
    if accepted.isEmpty():
        raise ValueError("product feed: no row accepted")
    return accepted


def rejected_product_rows(spark: SparkSession, root: str, price_multiplier: float = 1.0) -> DataFrame:
    """The rows the cleaning rejects, each with its reason."""
    feed = _stored_position(read_table(spark, root, "retail_products"))
    return cleaning.clean_feed(feed, "_position", price_multiplier)[1]


def canonical_category(spark, root):
    p = read_table(spark, root, "retail_products")
    return cleaning.canonical_category(p, "product_name").select("product_id", "canonical_category", "matched")


def safe_product_ids(spark, root):
    external = read_table(spark, root, "mkt_products")
    reserved = read_table(spark, root, "retail_products")
    mapped = cleaning.safe_ids(external, "product_id", reserved, "product_id", 16)
    return cleaning.assert_safe_ids(mapped, reserved, "product_id")


def normalize_crawl_times(spark, root):
    p = read_table(spark, root, "retail_products").select("product_id", "crawl_time")
    return cleaning.normalize_times(p, "crawl_time", "Asia/Taipei", out="crawl_time_local").select(
        "product_id", "crawl_time_local"
    )


LINEAGE_BATCH_ID = "batch-0001"
LINEAGE_LOADED_AT = dt.datetime(2024, 1, 1, 0, 0, 0)


def add_source_lineage(spark, root, batch_id: str = LINEAGE_BATCH_ID, loaded_at: dt.datetime = LINEAGE_LOADED_AT):
    return lineage.add_lineage(read_table(spark, root, "mkt_orders"), "mkt_orders", batch_id, loaded_at)


def fingerprint_source_files(spark, root):
    return files.fingerprint_files(spark, {n: table_path(root, n) for n in MARKETPLACE_SOURCES})


CANONICAL_CATEGORY_SQL = """
WITH t AS (SELECT product_id, lower(trim(product_name)) AS x FROM retail_products)
SELECT product_id, c AS canonical_category, c IS NOT NULL AS matched FROM (
  SELECT product_id, CASE
    WHEN x = 'skincare' THEN 'Skincare' WHEN x = 'makeup' THEN 'Makeup' WHEN x = 'hair care' THEN 'Hair Care'
    WHEN x = 'feminine care' THEN 'Feminine Care' WHEN x = 'fashion accessories' THEN 'Fashion Accessories'
    WHEN x = 'wellness' THEN 'Wellness'
    WHEN x LIKE '%skin%' OR x LIKE '%facial%' OR x LIKE '%beauty care%' THEN 'Skincare'
    WHEN x LIKE '%makeup%' OR x LIKE '%cosmetic%' OR x LIKE '%lipstick%' OR x LIKE '%foundation%' OR x LIKE '%mascara%' THEN 'Makeup'
    WHEN x LIKE '%hair%' OR x LIKE '%shampoo%' OR x LIKE '%conditioner%' THEN 'Hair Care'
    WHEN x LIKE '%feminine%' OR x LIKE '%menstrual%' OR x LIKE '%sanitary%' OR x LIKE '%period care%' THEN 'Feminine Care'
    WHEN x LIKE '%fashion%' OR x LIKE '%accessor%' OR x LIKE '%clothing%' OR x LIKE '%jewelry%' OR x LIKE '%jewellery%'
         OR x LIKE '%handbag%' THEN 'Fashion Accessories'
    WHEN x LIKE '%wellness%' OR x LIKE '%health%' OR x LIKE '%supplement%' OR x LIKE '%vitamin%' OR x LIKE '%fitness%' THEN 'Wellness'
  END AS c FROM t)
"""

SAFE_PRODUCT_IDS_SQL = """
SELECT product_id,
       CASE WHEN length(product_id) <= 16 AND product_id NOT IN (SELECT product_id FROM retail_products) THEN product_id
            ELSE 'E' || substr(sha1(product_id), 1, 15) END AS safe_id
FROM mkt_products
"""

NORMALIZE_CRAWL_TIMES_SQL = """
SELECT product_id,
       CAST(strptime(substr(crawl_time, 1, 19), '%Y-%m-%d %H:%M:%S')
            - to_minutes((CASE WHEN substr(crawl_time, 20, 1) = '-' THEN -1 ELSE 1 END)
                         * (CAST(substr(crawl_time, 21, 2) AS INTEGER) * 60 + CAST(substr(crawl_time, 24, 2) AS INTEGER)))
            + INTERVAL 8 HOUR AS TIMESTAMP) AS crawl_time_local
FROM retail_products
"""

CLEAN_PRODUCT_FEED_SQL = """
WITH t AS (SELECT row_number() OVER () AS pos, regexp_replace(product_id, '^\\s+|\\s+$', '', 'g') AS product_id,
                  regexp_replace(product_name, '^\\s+|\\s+$', '', 'g') AS product_name,
                  regexp_replace(category, '^\\s+|\\s+$', '', 'g') AS category,
                  price::DOUBLE AS price, rating, review_count FROM retail_products),
     v AS (SELECT * FROM t WHERE product_id <> '' AND product_name <> '' AND category <> '' AND price > 0
                           AND rating > 0 AND rating <= 5 AND review_count >= 0),
     f AS (SELECT * FROM v WHERE pos = (SELECT MIN(pos) FROM v v2 WHERE v2.product_id = v.product_id))
SELECT product_id, product_name, category, CAST(round_even(price, 2) AS DECIMAL(18,2)) AS price, round_even(rating, 2) AS rating,
       review_count, (SELECT COUNT(*) FROM t) - (SELECT COUNT(*) FROM f) AS rejected_rows
FROM f
"""
