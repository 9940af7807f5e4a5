"""Queries over third-party listing files and the catalogue they are laid over."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import cleaning, listings, retail
from emporium.operators.ranking import global_row_number, materialize
from emporium.sources.listing_files import read_listing_files
from emporium.sources.tables import read_table


def _mapped_files(spark: SparkSession, root: str) -> DataFrame:
    # Decoding runs in Python, so its result is kept for the passes that follow.
    return materialize(listings.map_listing_columns(read_listing_files(read_table(spark, root, "feed_files"))))


def resolve_feed_columns(spark: SparkSession, root: str) -> DataFrame:
    """Which header of each received file holds which product field, or why the file can't be used."""
    files = listings.map_listing_columns(read_listing_files(read_table(spark, root, "feed_files")))
    fields = [F.col("headers").getItem(f).alias(f"{f}_header") for f in cleaning.FIELD_ALIASES]
    return files.select("file_id", "file_name", "status", "problem", F.size("rows").cast("bigint").alias("listings"), *fields)


def quarantine_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every listing that is not accepted, with its file, row and reason; a failed file is one row."""
    files = _mapped_files(spark, root)
    rejected = listings.judge_listings(files).where("reason is not null").select("file_id", "row_number", "product_id", "reason")
    failed = files.where("status = 'failed'").select(
        "file_id", F.lit(0).cast("bigint").alias("row_number"), F.lit(None).cast("string").alias("product_id"), F.lit("failed_file").alias("reason")
    )
    return rejected.unionByName(failed)


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """What each product cost over time, from all deliveries that list it validly."""
    judged = listings.judge_listings(_mapped_files(spark, root))
    return listings.price_periods(judged.where(F.coalesce("reason", F.lit(listings.DUPLICATE)) == listings.DUPLICATE))


def ingest_product_feed(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue with the accepted listings of all received files laid over it; fails when none is accepted."""
    judged = materialize(listings.judge_listings(_mapped_files(spark, root)).where("reason is null"))
    if judged.isEmpty():
        raise ValueError("listing files: no listing accepted")
    return _overlaid(spark, root, judged, F.struct("file_id", "row_number"))


def overlay_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue with cleaned third-party products laid over its first rows, in the order of their feed."""
    return _overlaid(spark, root, read_table(spark, root, "raw_products"), F.col("feed_position"))


def _overlaid(spark: SparkSession, root: str, products: DataFrame, order: Column) -> DataFrame:
    """Lay ``products`` over the stored catalogue, position by position, and score the result again.

    Catalogue rows beyond the last product stay as they are, so new ids must not clash with theirs. Categories are
    mapped to the shop's own; one that can't be mapped fails the job.
    """
    base = read_table(spark, root, "retail_products")
    stored = base.withColumn("_stored", F.struct("_metadata.file_path", "_metadata.row_index"))
    placed = materialize(global_row_number(stored, [F.col("_stored")], out="_place").drop("_stored"))
    products = cleaning.canonical_category(products.withColumn("_order", order), "category")
    unknown = F.raise_error(F.concat(F.lit("unknown category "), F.col("category"))).cast("string")
    products = materialize(products.withColumn("category", F.coalesce("canonical_category", unknown)))
    rest = placed.where(F.col("_place") > products.count())
    ids = cleaning.assert_safe_ids(cleaning.safe_ids(products, "product_id", rest, "product_id"), rest, "product_id")
    products = products.join(ids, "product_id").withColumn("product_id", F.col("safe_id"))
    overlaid = materialize(cleaning.overlay_catalog(placed, products, [F.col("_place")], [F.col("_order")]).drop("_place"))
    return retail.product_scores(overlaid)
