"""From the cells of third-party listing files to accepted products, rejected rows and price histories.

Each file names its columns in its own way. Headers are resolved once for each file, every listing gets a
verdict, and nothing is dropped: accepted and rejected listings together are all listings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.columns import MONEY, first_number, ratio, trim_all
from emporium.operators.cleaning import FIELD_ALIASES, header_key

DUPLICATE = "duplicate"


def map_listing_columns(files: DataFrame, aliases: dict[str, list[str]] = FIELD_ALIASES) -> DataFrame:
    """Find the product fields in the ``header`` of each file.

    Adds ``headers``, a map from field to the header that holds it, ``places`` with each field's position in
    the header, and ``status``: 'mapped', or 'failed' with the reason in ``problem`` if the file could not be
    read or a field has no header. Headers are compared without case, spaces and punctuation; a field takes
    the first of its ``aliases``. An entry ``field=header`` in ``column_map`` overrules the aliases of its field.
    """
    keys = F.transform("header", header_key)
    place = {f: _place(F.col("_keys"), _names(f, names)) for f, names in aliases.items()}
    mapped = files.withColumn("_keys", keys).withColumn("places", F.struct(*[c.alias(f) for f, c in place.items()])).drop("_keys")
    fields = [F.struct(F.lit(f).alias("key"), F.get("header", F.col(f"places.{f}")).alias("value")) for f in aliases]
    missing = F.array_compact(F.array(*[F.when(F.col(f"places.{f}").isNull(), F.lit(f)) for f in aliases]))
    unmapped = F.when(F.size(missing) > 0, F.concat(F.lit("no column for "), F.array_join(missing, ", ")))
    mapped = mapped.withColumn("problem", F.coalesce("problem", unmapped))
    return mapped.select(
        "*",
        F.when(F.col("header").isNotNull(), F.map_from_entries(F.filter(F.array(*fields), lambda x: x["value"].isNotNull()))).alias("headers"),
        F.when(F.col("problem").isNull(), F.lit("mapped")).otherwise(F.lit("failed")).alias("status"),
    )


def _names(field: str, aliases: list[str]) -> Column:
    """The keys of the headers that may hold a field, the preferred one first."""
    entries = F.filter("column_map", lambda e: F.substring_index(e, "=", 1) == field)
    given = F.regexp_replace(F.get(entries, F.size(entries) - 1), "^[^=]*=?", "")
    default = F.array(*[header_key(F.lit(a)) for a in aliases])
    return F.when(given != "", F.array(header_key(given))).otherwise(default)


def _place(keys: Column, names: Column) -> Column:
    """Where the first of ``names`` stands among ``keys``, from 0; the last place if it stands there twice."""
    name = F.get(F.array_intersect(names, keys), F.lit(0))
    at = F.array_position(F.reverse(keys), name)
    return F.when(at > 0, F.size(keys) - at).cast("int")


def judge_listings(mapped: DataFrame) -> DataFrame:
    """One row for each listing of the mapped files, with ``reason`` NULL if it is accepted.

    ``mapped`` holds ``file_id``, ``rows``, ``places``, ``price_multiplier`` and whatever else is to be kept of a
    file. Text is trimmed of all white space and missing text is empty. The reason is the first that applies of
    'missing_text', 'invalid_price', 'invalid_rating', 'invalid_review_count' and 'duplicate'. The first valid listing
    of an id, by file and row, is accepted and later ones are duplicates. Prices are in the shop's currency.
    """
    kept = [c for c in mapped.columns if c not in ("rows", "places", "header", "headers", "price_multiplier")]
    cells = mapped.where("status = 'mapped'").select(*kept, "places", "price_multiplier", F.posexplode("rows").alias("at", "cells"))

    def cell(field: str) -> Column:
        return F.coalesce(F.get("cells", F.col(f"places.{field}")), F.lit(""))

    listing = cells.select(
        *kept,
        (F.col("at") + 1).cast("bigint").alias("row_number"),
        *[trim_all(cell(f)).alias(f) for f in ("product_id", "product_name", "category")],
        (first_number(cell("price")) * F.col("price_multiplier").cast("double")).alias("price"),
        first_number(cell("rating")).alias("rating"),
        first_number(cell("review_count")).alias("review_count"),
    )
    price, rating, reviews = F.col("price"), F.col("rating"), F.col("review_count")
    fault = (
        F.when((F.col("product_id") == "") | (F.col("product_name") == "") | (F.col("category") == ""), "missing_text")
        .when(~F.coalesce(price > 0, F.lit(False)), "invalid_price")
        .when(~F.coalesce((rating > 0) & (rating <= 5), F.lit(False)), "invalid_rating")
        .when(~F.coalesce((reviews >= 0) & (reviews % 1 == 0), F.lit(False)), "invalid_review_count")
    )
    judged = listing.withColumn("_fault", fault).withColumn("_at", F.struct("file_id", "row_number"))
    # One position for each id is sent to meet the listings, however often the id is repeated.
    first = judged.where("_fault is null").groupBy(F.col("product_id").alias("_id")).agg(F.min("_at").alias("_first"))
    judged = judged.join(first, F.col("product_id") == F.col("_id"), "left")
    again = F.when(F.col("_at") != F.col("_first"), DUPLICATE)
    return judged.withColumn("reason", F.coalesce("_fault", again)).withColumns(
        {"price": F.bround("price", 2).try_cast(MONEY), "rating": F.bround("rating", 2), "review_count": reviews.try_cast("bigint")}
    ).drop("_fault", "_at", "_id", "_first")


def price_periods(listings: DataFrame) -> DataFrame:
    """Periods of one price for each product, from ``listings(product_id, price, modified_at, file_id, row_number)``.

    If a product is listed more than once at one time, the first listing by file and row counts. ``valid_to`` is
    the start of the product's next period, and ``price_change`` compares with the period before.
    """
    # At most one row for each product and delivery time is left, which bounds what a window holds.
    seen = listings.groupBy("product_id", "modified_at").agg(F.min_by("price", F.struct("file_id", "row_number")).alias("price"))
    in_time = Window.partitionBy("product_id").orderBy("modified_at")
    before = F.lag("price").over(in_time)
    seen = seen.withColumn("_new", F.when(before.isNull() | (before != F.col("price")), 1).otherwise(0))
    seen = seen.withColumn("_period", F.sum("_new").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    periods = seen.groupBy("product_id", "_period").agg(
        F.min("modified_at").alias("valid_from"), F.first("price").alias("price"), F.count("*").alias("observations")
    )
    by_period = Window.partitionBy("product_id").orderBy("_period")
    return periods.select(
        "product_id",
        "valid_from",
        F.lead("valid_from").over(by_period).alias("valid_to"),
        "price",
        "observations",
        (ratio("price", F.lag("price").over(by_period)) - 1).alias("price_change"),
    )
