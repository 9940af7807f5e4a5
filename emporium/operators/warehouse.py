"""Star schema of the marketplace: four dimensions, the identity bridge and four facts.

Each function is a pure ``DataFrame -> DataFrame`` step. Child tables are always reduced
to one row per key *before* they are joined, so a join never multiplies rows, and every
lookup that could repeat keys (postal prefixes in geolocation) is made distinct first.
Spark chooses the join strategy from table statistics; none of these joins is forced to
broadcast, since customers, products and sellers can all be large.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.columns import (
    MONEY,
    date_key,
    month_key,
    monday_week,
    weekday_monday1,
)

DELIVERED = "delivered"
CURRENCY = "BRL"

# Load lineage that the bridge and the facts carry forward from landed sources.
LINEAGE_COLUMNS = ("_source_file", "_load_batch_id", "_loaded_at", "_source_row_number")


def _lineage(df: DataFrame) -> list[str]:
    return [c for c in LINEAGE_COLUMNS if c in df.columns]


ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def geography_flag(df: DataFrame, prefix_col: str, geolocation: DataFrame) -> DataFrame:
    """Add ``geography_match_status`` without multiplying rows: prefixes are made distinct first."""
    prefixes = (
        geolocation.select(F.col("geolocation_zip_code_prefix").alias("_geo_prefix"))
        .where(F.col("_geo_prefix").isNotNull())
        .distinct()
        .withColumn("_geo_hit", F.lit(True))
    )
    joined = df.join(prefixes, df[prefix_col] == prefixes["_geo_prefix"], "left")
    return joined.withColumn(
        "geography_match_status",
        F.when(F.col("_geo_hit"), F.lit("matched")).otherwise(F.lit("unmatched")),
    ).drop("_geo_prefix", "_geo_hit")


def customer_identity_bridge(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """One row per customer record, mapped to its person, with the record's own address."""
    base = customers.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        *_lineage(customers),
    )
    flagged = geography_flag(base, "customer_zip_code_prefix", geolocation)
    return flagged.select(*[c for c in flagged.columns if c not in LINEAGE_COLUMNS], *_lineage(customers))


def dim_customer(customers: DataFrame, orders: DataFrame, delivered: str = DELIVERED) -> DataFrame:
    """One row per person, with the address of the record that ordered last.

    Orders are first reduced to one row per customer record, then records are grouped
    per person with ``min_by`` over a sort key, an aggregate Spark combines map side, so
    a person with very many records does not land in one task.
    """
    per_record = orders.groupBy("customer_id").agg(
        F.max("order_purchase_timestamp").alias("_last_ts"),
        F.min("order_purchase_timestamp").alias("_first_ts"),
        F.count(F.lit(1)).alias("_orders"),
        F.count(F.when(F.col("order_status") == delivered, 1)).alias("_delivered"),
    )
    rec = customers.join(per_record, "customer_id", "left")
    # Sort key: records with orders first, later last order first, then smallest id.
    ts_desc = F.expr("timestampdiff(MICROSECOND, _last_ts, TIMESTAMP_NTZ'9999-12-31 00:00:00')")
    key = F.struct(
        F.when(F.col("_last_ts").isNull(), 1).otherwise(0).alias("k0"),
        ts_desc.alias("k1"),
        F.col("customer_id").alias("k2"),
    )
    address = F.struct(
        F.col("customer_zip_code_prefix").alias("zip"),
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
    )
    people = rec.groupBy("customer_unique_id").agg(
        F.min_by(address, key).alias("_addr"),
        F.count(F.lit(1)).alias("customer_record_count"),
        F.min("_first_ts").alias("_first"),
        F.max("_last_ts").alias("_last"),
        F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint").alias("total_order_count"),
        F.coalesce(F.sum("_delivered"), F.lit(0)).cast("bigint").alias("delivered_order_count"),
    )
    return people.select(
        "customer_unique_id",
        F.col("_addr.zip").alias("preferred_customer_zip_code_prefix"),
        F.col("_addr.city").alias("preferred_customer_city"),
        F.col("_addr.state").alias("preferred_customer_state"),
        F.col("customer_record_count").cast("bigint").alias("customer_record_count"),
        F.to_date("_first").alias("first_order_date"),
        F.to_date("_last").alias("last_order_date"),
        "total_order_count",
        "delivered_order_count",
    )


def dim_product(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with the English category and a translation status; sic columns renamed."""
    t = translation.select(
        F.col("product_category_name").alias("_t_name"),
        F.col("product_category_name_english").alias("category_en"),
    )
    j = products.join(t, products["product_category_name"] == t["_t_name"], "left")
    cat = F.col("product_category_name")
    status = (
        F.when(cat.isNull() | (F.trim(cat) == ""), F.lit("missing"))
        .when(F.col("_t_name").isNull(), F.lit("untranslated"))
        .otherwise(F.lit("translated"))
    )
    return j.select(
        "product_id",
        cat.alias("category_pt"),
        "category_en",
        status.alias("category_translation_status"),
        F.col("product_name_lenght").alias("product_name_length"),
        F.col("product_description_lenght").alias("product_description_length"),
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def dim_seller(sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    base = sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")
    return geography_flag(base, "seller_zip_code_prefix", geolocation)


def source_date_bounds(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row (min_date, max_date) over the eight source date columns, NULLs ignored.

    Each table is reduced to its own bounds by one aggregate before the three one-row
    results meet, instead of unioning every date first.
    """

    def bounds(df: DataFrame, cols, tag: str) -> DataFrame:
        mins = [F.min(F.to_date(c)) for c in cols]
        maxs = [F.max(F.to_date(c)) for c in cols]
        lo = mins[0] if len(mins) == 1 else F.least(*mins)
        hi = maxs[0] if len(maxs) == 1 else F.greatest(*maxs)
        return df.agg(lo.alias(f"lo_{tag}"), hi.alias(f"hi_{tag}"))

    b = (
        bounds(orders, ORDER_TIME_COLUMNS, "o")
        .crossJoin(bounds(items, ["shipping_limit_date"], "i"))
        .crossJoin(bounds(reviews, ["review_creation_date", "review_answer_timestamp"], "r"))
    )
    return b.select(
        F.least("lo_o", "lo_i", "lo_r").alias("min_date"),
        F.greatest("hi_o", "hi_i", "hi_r").alias("max_date"),
    )


def calendar_days(bounds: DataFrame) -> DataFrame:
    """Explode a one-row (min_date, max_date) into one row per day, bounds included."""
    return bounds.select(
        F.explode(F.sequence("min_date", "max_date", F.expr("INTERVAL 1 DAY"))).alias("calendar_date")
    )


def dim_date(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every day between the source bounds, with Monday-based week numbers (0-53)."""
    d = F.col("calendar_date")
    days = calendar_days(source_date_bounds(orders, items, reviews))
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter"),
        month_key(d).alias("month"),
        F.month(d).alias("month_number"),
        monday_week(d).alias("week"),
        weekday_monday1(d).cast("int").alias("weekday"),
        F.when(weekday_monday1(d) >= 6, 1).otherwise(0).alias("is_weekend"),
    )


def child_counts(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("order_id").agg(F.count(F.lit(1)).alias(name))


def fact_orders(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Order header with person id, purchase date key, child counts and presence flags."""
    o = orders.select("order_id", "customer_id", "order_status", *ORDER_TIME_COLUMNS, *_lineage(orders))
    for df, name in ((items, "item_count"), (payments, "payment_record_count"), (reviews, "review_record_count")):
        o = o.join(child_counts(df, name), "order_id", "left")
    o = o.join(customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")
    counts = ["item_count", "payment_record_count", "review_record_count"]
    flags = ["has_items", "has_payment", "has_review"]
    return o.select(
        "order_id",
        "customer_id",
        "customer_unique_id",
        "order_status",
        F.col("order_purchase_timestamp").alias("purchase_timestamp"),
        F.col("order_approved_at").alias("approved_timestamp"),
        F.col("order_delivered_carrier_date").alias("delivered_carrier_timestamp"),
        F.col("order_delivered_customer_date").alias("delivered_timestamp"),
        F.col("order_estimated_delivery_date").alias("estimated_delivery_timestamp"),
        date_key("order_purchase_timestamp").alias("purchase_date_key"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        *[F.when(F.coalesce(F.col(c), F.lit(0)) > 0, 1).otherwise(0).alias(f) for c, f in zip(counts, flags)],
        *_lineage(orders),
    )


def fact_order_items(items: DataFrame, currency: str = CURRENCY) -> DataFrame:
    return items.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        F.col("price").cast(MONEY).alias("price_brl"),
        F.col("freight_value").cast(MONEY).alias("freight_value_brl"),
        F.lit(currency).alias("currency_code"),
        *_lineage(items),
    )


def fact_payments(payments: DataFrame, currency: str = CURRENCY) -> DataFrame:
    return payments.select(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        F.col("payment_value").cast(MONEY).alias("payment_value_brl"),
        F.lit(currency).alias("currency_code"),
        *_lineage(payments),
    )


def fact_reviews(reviews: DataFrame) -> DataFrame:
    """Every review row under ``review_id:order_id``; ``concat`` keeps a NULL part NULL."""
    return reviews.select(
        F.concat(F.col("review_id"), F.lit(":"), F.col("order_id")).alias("review_key"),
        F.col("review_id").alias("source_review_id"),
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
        *_lineage(reviews),
    )


# Promotion days of the retail calendar year.
RETAIL_PROMOTION_DATES = ("2025-02-14", "2025-06-18", "2025-09-09", "2025-11-11", "2025-12-12")
RETAIL_CALENDAR_START = "2025-01-01"
RETAIL_CALENDAR_END = "2025-12-31"


def retail_calendar(
    spark: SparkSession,
    start: str = RETAIL_CALENDAR_START,
    end: str = RETAIL_CALENDAR_END,
    promo_dates=RETAIL_PROMOTION_DATES,
    window: int = 0,
) -> DataFrame:
    """Retail calendar with ISO weeks, day names, weekend and promotion flags.

    ``window`` widens each promotion to the days within that distance.
    """
    bounds = spark.range(1).select(
        F.to_date(F.lit(start)).alias("min_date"), F.to_date(F.lit(end)).alias("max_date")
    )
    days = calendar_days(bounds).withColumnRenamed("calendar_date", "date")
    promo = set()
    for p in promo_dates:
        base = dt.date.fromisoformat(p)
        for k in range(-window, window + 1):
            promo.add((base + dt.timedelta(days=k)).isoformat())
    d = F.col("date")
    is_promo = d.isin([F.to_date(F.lit(x)) for x in sorted(promo)]) if promo else F.lit(False)
    return days.select(
        d,
        F.year(d).alias("year"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter"),
        month_key(d).alias("month"),
        F.weekofyear(d).alias("week"),
        F.date_format(d, "EEEE").alias("weekday"),
        F.when(weekday_monday1(d) >= 6, 1).otherwise(0).alias("is_weekend"),
        F.when(is_promo, 1).otherwise(0).alias("is_promotion"),
        (F.year(d) * 100 + F.month(d)).alias("month_sort"),
    )
