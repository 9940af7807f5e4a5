"""Marketplace marts: order rollup, overview, months, RFM, segments and categories.

Sales scope is delivered orders; the cancel rate counts canceled orders over all placed
orders. Both status values are parameters. Money stays ``decimal(18,2)`` so sums do not
depend on partitioning; ratios are doubles and NULL on a zero denominator unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.columns import MONEY, money_sum, money_sum0, month_key, ratio, ratio_or_zero
from emporium.operators.ranking import global_rank, materialize, percent_rank_score
from emporium.operators.warehouse import DELIVERED, dim_product

CANCELED = "canceled"


def order_rollup(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """One row per order; items, payments and reviews are each reduced to order grain first.

    The three child aggregates and the header are all keyed by ``order_id``, so Spark
    joins them on one hash partitioning; only the customer lookup shuffles on its own key.
    """
    it = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("units_sold"),
        money_sum("price").alias("merchandise_gmv_brl"),
        money_sum("freight_value").alias("freight_value_brl"),
    )
    pay = payments.groupBy("order_id").agg(money_sum("payment_value").alias("paid_value_brl"))
    rev = reviews.groupBy("order_id").agg(
        F.sum("review_score").cast("bigint").alias("review_score_sum"),
        F.count(F.lit(1)).alias("review_count"),
    )
    o = orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
    o = o.join(it, "order_id", "left").join(pay, "order_id", "left").join(rev, "order_id", "left")
    o = o.join(customers.select("customer_id", "customer_unique_id"), "customer_id", "left")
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


def _delivered(c: str, delivered: str) -> F.Column:
    return F.when(F.col("order_status") == delivered, F.col(c))


def _sales_aggs(delivered: str, canceled: str) -> list:
    d = F.col("order_status") == delivered
    return [
        F.count(F.lit(1)).alias("total_placed_orders"),
        F.count(F.when(d, 1)).alias("orders"),
        money_sum0(_delivered("merchandise_gmv_brl", delivered)).alias("merchandise_gmv_brl"),
        money_sum0(_delivered("paid_value_brl", delivered)).alias("paid_value_brl"),
        F.coalesce(F.sum(_delivered("units_sold", delivered)), F.lit(0)).cast("bigint").alias("units_sold"),
        money_sum0(_delivered("freight_value_brl", delivered)).alias("freight_value_brl"),
        F.coalesce(F.sum(_delivered("review_score_sum", delivered)), F.lit(0)).alias("_rsum"),
        F.coalesce(F.sum(_delivered("review_count", delivered)), F.lit(0)).alias("_rcnt"),
        F.count(F.when(F.col("order_status") == canceled, 1)).alias("canceled_orders"),
    ]


def business_overview(rollup: DataFrame, delivered: str = DELIVERED, canceled: str = CANCELED) -> DataFrame:
    """The one-row headline overview of the marketplace.

    One pass: orders are summed per person first (a map-side combined aggregate, so a
    person with very many orders costs one partial row per task), and the overview is
    the sum over persons; orders without a known person form one group of their own
    that counts in the order totals but not as a buyer.
    """
    d = F.col("order_status") == delivered
    per_person = rollup.groupBy("customer_unique_id").agg(
        *_sales_aggs(delivered, canceled),
        F.max(F.when(d, F.to_date("order_purchase_timestamp"))).alias("_last"),
    )
    buyer = F.col("customer_unique_id").isNotNull() & (F.col("orders") >= 1)
    t = per_person.agg(
        F.sum("total_placed_orders").alias("total_placed_orders"),
        F.sum("orders").alias("orders"),
        F.count(F.when(buyer, 1)).alias("purchasing_customers"),
        F.count(F.when(buyer & (F.col("orders") >= 2), 1)).alias("repeat_customers"),
        money_sum0("merchandise_gmv_brl").alias("merchandise_gmv_brl"),
        money_sum0("paid_value_brl").alias("paid_value_brl"),
        F.coalesce(F.sum("units_sold"), F.lit(0)).cast("bigint").alias("units_sold"),
        money_sum0("freight_value_brl").alias("freight_value_brl"),
        F.sum("_rsum").alias("_rsum"),
        F.sum("_rcnt").alias("_rcnt"),
        F.sum("canceled_orders").alias("canceled_orders"),
        F.max("_last").alias("_last"),
    )
    return t.select(
        F.date_add("_last", 1).alias("as_of_date"),
        F.coalesce(F.col("total_placed_orders"), F.lit(0)).cast("bigint").alias("total_placed_orders"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.col("purchasing_customers").cast("bigint"),
        F.col("repeat_customers").cast("bigint"),
        ratio("repeat_customers", "purchasing_customers").alias("repeat_purchase_rate"),
        "merchandise_gmv_brl",
        "paid_value_brl",
        "units_sold",
        "freight_value_brl",
        ratio("merchandise_gmv_brl", "orders").alias("aov_brl"),
        ratio("_rsum", "_rcnt").alias("average_review_score"),
        F.coalesce(F.col("canceled_orders"), F.lit(0)).cast("bigint").alias("canceled_orders"),
        ratio("canceled_orders", "total_placed_orders").alias("cancel_rate"),
    )


MONTHLY_PARTS = [
    "total_placed_orders", "orders", "merchandise_gmv_brl", "paid_value_brl", "units_sold",
    "freight_value_brl", "_rsum", "_rcnt", "canceled_orders",
]


def monthly_partials(rollup: DataFrame, delivered: str = DELIVERED, canceled: str = CANCELED) -> DataFrame:
    """Additive sums per (purchase month, person); partials of several batches can be merged."""
    return rollup.groupBy(month_key("order_purchase_timestamp").alias("month_key"), "customer_unique_id").agg(
        *_sales_aggs(delivered, canceled)
    )


def monthly_from_partials(partials: DataFrame) -> DataFrame:
    """The monthly mart from (month, person) partial sums, merging repeated groups first."""
    merged = partials.groupBy("month_key", "customer_unique_id").agg(*[F.sum(c).alias(c) for c in MONTHLY_PARTS])
    buyer = F.col("customer_unique_id").isNotNull() & (F.col("orders") >= 1)
    m = merged.groupBy("month_key").agg(
        F.sum("total_placed_orders").alias("total_placed_orders"),
        F.sum("orders").alias("orders"),
        F.count(F.when(buyer, 1)).alias("purchasing_customers"),
        money_sum0("merchandise_gmv_brl").alias("merchandise_gmv_brl"),
        money_sum0("paid_value_brl").alias("paid_value_brl"),
        F.coalesce(F.sum("units_sold"), F.lit(0)).cast("bigint").alias("units_sold"),
        money_sum0("freight_value_brl").alias("freight_value_brl"),
        F.sum("_rsum").alias("_rsum"),
        F.sum("_rcnt").alias("_rcnt"),
        F.sum("canceled_orders").alias("canceled_orders"),
    )
    return monthly_columns(m)


def monthly_performance(rollup: DataFrame, delivered: str = DELIVERED, canceled: str = CANCELED) -> DataFrame:
    """The overview per purchase month; a month without deliveries keeps AOV 0.

    Orders are summed per (month, person) first, so distinct buyers per month are a
    plain count of groups rather than a distinct aggregate over all orders.
    """
    return monthly_from_partials(monthly_partials(rollup, delivered, canceled))


def monthly_columns(m: DataFrame) -> DataFrame:
    return m.select(
        "month_key",
        F.col("total_placed_orders").cast("bigint"),
        F.col("orders").cast("bigint"),
        F.col("purchasing_customers").cast("bigint"),
        "merchandise_gmv_brl",
        "paid_value_brl",
        "units_sold",
        "freight_value_brl",
        ratio_or_zero("merchandise_gmv_brl", "orders").alias("aov_brl"),
        ratio("_rsum", "_rcnt").alias("average_review_score"),
        F.col("canceled_orders").cast("bigint"),
        ratio("canceled_orders", "total_placed_orders").alias("cancel_rate"),
    )


# RFM segments of the marketplace, first match wins: name and rule over (r, f, m) scores.
RFM_SEGMENTS = [
    ("Champions", lambda r, f, m: (r >= 4) & (f >= 4) & (m >= 4)),
    ("Loyal Customers", lambda r, f, m: (r >= 3) & (f >= 4)),
    ("Potential Loyalists", lambda r, f, m: (r >= 4) & f.between(2, 3)),
    ("New Customers", lambda r, f, m: (r >= 4) & (f == 1)),
    ("Big Spenders", lambda r, f, m: (m >= 4) & (f >= 2)),
    ("At Risk", lambda r, f, m: (r <= 2) & (f >= 3)),
    ("Hibernating", lambda r, f, m: (r <= 2) & (f <= 2)),
]
RFM_DEFAULT_SEGMENT = "Needs Attention"


def segment_of(rules, default: str, r: str, f: str, m: str) -> F.Column:
    """First matching segment name for score columns r, f and m."""
    rc, fc, mc = F.col(r), F.col(f), F.col(m)
    expr = None
    for name, rule in rules:
        cond = rule(rc, fc, mc)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default))


def customer_rfm(rollup: DataFrame, delivered: str = DELIVERED) -> DataFrame:
    """Per buyer: recency, frequency, monetary value, percent-rank scores and segment.

    Percent ranks are exact and distributed (see ``emporium.operators.ranking``); the
    as-of date and buyer count are one-row aggregates joined to every buyer.
    """
    d = rollup.where((F.col("order_status") == delivered) & F.col("customer_unique_id").isNotNull())
    buyers = d.groupBy("customer_unique_id").agg(
        F.max(F.to_date("order_purchase_timestamp")).alias("last_purchase_date"),
        F.count(F.lit(1)).alias("frequency"),
        money_sum("merchandise_gmv_brl").alias("monetary_value_brl"),
    )
    scope = rollup.where(F.col("order_status") == delivered).agg(F.date_add(F.max(F.to_date("order_purchase_timestamp")), 1).alias("as_of_date"))
    # Buyers are read by both ranks, the buyer count and the result: compute them once.
    b = materialize(
        buyers.crossJoin(scope).withColumn("recency_days", F.datediff("as_of_date", "last_purchase_date").cast("int"))
    )
    n = b.agg(F.count(F.lit(1)).alias("_n"))
    b = global_rank(b, "recency_days", descending=True, out="_r_rank")
    b = global_rank(b, "monetary_value_brl", descending=False, out="_m_rank")
    b = b.crossJoin(n)
    b = b.select(
        "*",
        percent_rank_score(F.col("_r_rank"), F.col("_n")).alias("r_score"),
        F.least(F.col("frequency"), F.lit(5)).cast("int").alias("f_score"),
        percent_rank_score(F.col("_m_rank"), F.col("_n")).alias("m_score"),
    )
    return b.select(
        "customer_unique_id",
        "as_of_date",
        "last_purchase_date",
        "recency_days",
        F.col("frequency").cast("bigint"),
        "monetary_value_brl",
        F.col("frequency").cast("bigint").alias("orders_per_customer"),
        F.when(F.col("frequency") >= 2, 1).otherwise(0).alias("is_repeat_customer"),
        "r_score",
        "f_score",
        "m_score",
        (F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")).cast("int").alias("rfm_score"),
        segment_of(RFM_SEGMENTS, RFM_DEFAULT_SEGMENT, "r_score", "f_score", "m_score").alias("rfm_segment"),
    )


def customer_segments(rfm: DataFrame) -> DataFrame:
    """Per segment (at most eight rows): counts, means, totals and share of buyers."""
    s = rfm.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("is_repeat_customer") == 1, 1)).alias("repeat_customers"),
        F.avg("recency_days").alias("average_recency_days"),
        F.avg("frequency").alias("average_frequency"),
        money_sum("monetary_value_brl").alias("total_monetary_value_brl"),
        F.avg(F.col("monetary_value_brl").cast("double")).alias("average_monetary_value_brl"),
    )
    # The total runs over the aggregated segments, at most eight rows.
    total = F.sum("customers").over(Window.partitionBy())
    return s.select(
        "rfm_segment",
        F.col("customers").cast("bigint"),
        F.col("repeat_customers").cast("bigint"),
        ratio("repeat_customers", "customers").alias("repeat_purchase_rate"),
        "average_recency_days",
        "average_frequency",
        "total_monetary_value_brl",
        "average_monetary_value_brl",
        ratio(F.col("customers"), total).alias("customer_share"),
    )


MISSING_CATEGORY = "__missing__"
UNCATEGORIZED = "Uncategorized"


def category_performance(
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    products: DataFrame,
    translation: DataFrame,
    delivered: str = DELIVERED,
    low_rating: int = 2,
) -> DataFrame:
    """Per category over delivered items; a review counts once per distinct category of its order."""
    deliv = orders.where(F.col("order_status") == delivered).select("order_id")
    dp = dim_product(products, translation).select(
        "product_id", "category_pt", "category_en", "category_translation_status"
    )
    it = (
        items.select("order_id", "product_id", "price", "freight_value")
        .join(deliv, "order_id", "left_semi")
        .join(dp, "product_id")
        .withColumn("category_id", F.coalesce(F.col("category_pt"), F.lit(MISSING_CATEGORY)))
    )
    # One row per (order, category): the distinct pairs that weight reviews, and partial
    # sums that the category totals add up, so no distinct count needs its own expansion.
    # The category's descriptive columns depend on its id alone, so they group along.
    cat_cols = ["category_id", "category_pt", "category_en", "category_translation_status"]
    per_order = it.groupBy("order_id", *cat_cols).agg(
        F.count(F.lit(1)).alias("_units"),
        F.sum("price").alias("_gmv"),
        F.sum("freight_value").alias("_freight"),
    )
    sales = per_order.groupBy(*cat_cols).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_units").alias("units_sold"),
        F.sum("_gmv").cast(MONEY).alias("merchandise_gmv_brl"),
        F.try_divide(F.sum("_gmv").cast("double"), F.sum("_units").cast("double")).alias("average_item_price_brl"),
        F.sum("_freight").cast(MONEY).alias("freight_value_brl"),
    )
    pairs = per_order.select("order_id", "category_id")
    rv = (
        pairs.join(reviews.select("order_id", "review_score"), "order_id", "inner")
        .groupBy("category_id")
        .agg(
            F.avg("review_score").alias("average_review_score"),
            F.avg(F.when(F.col("review_score") <= low_rating, 1.0).otherwise(0.0)).alias("low_rating_rate"),
        )
    )
    c = sales.join(rv, "category_id", "left")
    return c.select(
        "category_id",
        "category_pt",
        "category_en",
        F.coalesce("category_en", "category_pt", F.lit(UNCATEGORIZED)).alias("category_display_name"),
        "category_translation_status",
        F.col("orders").cast("bigint"),
        F.col("units_sold").cast("bigint"),
        "merchandise_gmv_brl",
        "average_item_price_brl",
        "freight_value_brl",
        ratio_or_zero("freight_value_brl", "merchandise_gmv_brl").alias("freight_ratio"),
        "average_review_score",
        "low_rating_rate",
    )


DELIVERED_SCOPE = "order_status = delivered"
PLACED_SCOPE = "all placed orders"
RATED_SCOPE = "delivered orders with category and review"

# The metric dictionary published with the marts: name, display name, definition, scope, grain and source fields,
# and the expression that gives the current value from one row of overview, buyer means and ratings (None: a code).
METRICS = [
    ("orders", "Delivered orders", "Orders that reached the customer.", DELIVERED_SCOPE, "overview, month", "mkt_orders.order_status", "orders"),
    ("purchasing_customers", "Buyers", "Persons with a delivered order.", DELIVERED_SCOPE, "overview, month", "mkt_customers.customer_unique_id", "purchasing_customers"),
    ("repeat_customers", "Repeat buyers", "Persons with at least two delivered orders.", DELIVERED_SCOPE, "overview", "mkt_customers.customer_unique_id", "repeat_customers"),
    ("repeat_purchase_rate", "Repeat rate", "Share of buyers who bought again.", DELIVERED_SCOPE, "overview, segment", "mkt_customers.customer_unique_id", "repeat_purchase_rate"),
    ("merchandise_gmv_brl", "GMV", "Item value of delivered orders, without freight.", DELIVERED_SCOPE, "overview, month, category", "order_items.price", "merchandise_gmv_brl"),
    ("paid_value_brl", "Paid value", "Payments of delivered orders.", DELIVERED_SCOPE, "overview, month", "order_payments.payment_value", "paid_value_brl"),
    ("units_sold", "Units", "Items of delivered orders.", DELIVERED_SCOPE, "overview, month, category", "order_items.order_item_id", "units_sold"),
    ("aov_brl", "Average order value", "GMV for each delivered order.", DELIVERED_SCOPE, "overview, month", "order_items.price", "aov_brl"),
    ("average_review_score", "Review score", "Mean score of the reviews of delivered orders.", DELIVERED_SCOPE, "overview, month, category", "order_reviews.review_score", "average_review_score"),
    ("cancel_rate", "Cancel rate", "Share of placed orders that were cancelled.", PLACED_SCOPE, "overview, month", "mkt_orders.order_status", "cancel_rate"),
    ("customer_recency_days", "Recency", "Days since a buyer's last delivered order.", DELIVERED_SCOPE, "customer", "mkt_orders.order_purchase_timestamp", "recency_days"),
    ("customer_frequency", "Frequency", "Delivered orders of a buyer.", DELIVERED_SCOPE, "customer", "mkt_orders.order_id", "frequency"),
    ("customer_monetary_value_brl", "Monetary value", "Item value of a buyer's delivered orders.", DELIVERED_SCOPE, "customer", "order_items.price", "monetary_value_brl"),
    ("rfm_score", "RFM score", "Three digits: scores for recency, frequency and monetary value.", DELIVERED_SCOPE, "customer", "mkt_orders.order_purchase_timestamp, order_items.price", None),
    ("freight_ratio", "Freight ratio", "Freight over item value.", DELIVERED_SCOPE, "category", "order_items.freight_value, order_items.price", "try_divide(double(freight_value_brl), double(merchandise_gmv_brl))"),
    ("low_rating_rate", "Low rating rate", "Share of reviews with a score of 2 or less, each counted for every category of its order.", RATED_SCOPE, "category", "order_reviews.review_score", "low_rating_rate"),
]


def currency_of(metric: str) -> str | None:
    return "BRL" if metric.endswith("_brl") else None


def metric_definitions(spark: SparkSession) -> DataFrame:
    """The sixteen metric definitions shipped with the marts."""
    rows = [(name, title, text, formula, scope, grain, fields, currency_of(name)) for name, title, text, scope, grain, fields, formula in METRICS]
    return spark.createDataFrame(
        rows,
        "metric_name string, display_name string, definition string, formula string, "
        "scope string, grain string, source_fields string, currency string",
    )


def metric_sheet(
    rollup: DataFrame, items: DataFrame, reviews: DataFrame, products: DataFrame, delivered: str = DELIVERED, low_rating: int = 2
) -> DataFrame:
    """The metric dictionary with its as-of date and current values, one row per metric.

    Customer metrics are means over buyers. A review counts once for each category of its order, as in
    ``category_performance``.
    """
    overview = business_overview(rollup, delivered)
    d = rollup.where(F.col("order_status") == delivered)
    buyers = d.where("customer_unique_id is not null").groupBy("customer_unique_id").agg(
        F.max(F.to_date("order_purchase_timestamp")).alias("last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("merchandise_gmv_brl").cast("double").alias("monetary"),
    )
    # The mean recency follows from the mean last date, so no buyer has to meet the as-of date.
    means = buyers.agg(F.avg(F.unix_date("last")).alias("last"), F.avg("frequency").alias("frequency"), F.avg("monetary").alias("monetary_value_brl"))
    bought = items.join(products.select("product_id", F.coalesce("product_category_name", F.lit(MISSING_CATEGORY)).alias("category")), "product_id")
    categories = bought.select("order_id", "category").distinct().groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    rated = reviews.join(d.select("order_id"), "order_id", "left_semi").join(categories, "order_id")
    low = rated.agg(F.try_divide(F.sum(F.when(F.col("review_score") <= low_rating, F.col("n")).otherwise(0)), F.sum("n")).alias("low_rating_rate"))
    one = overview.crossJoin(means).crossJoin(low).withColumn("recency_days", F.unix_date("as_of_date") - F.col("last"))  # one row each
    rows = [
        F.struct(
            F.lit(name).alias("metric_name"),
            F.lit(text).alias("definition"),
            F.lit(scope).alias("order_scope"),
            F.lit(currency_of(name)).cast("string").alias("currency_code"),
            F.col("as_of_date"),
            F.expr(value or "null").cast("double").alias("value"),
        )
        for name, _, text, scope, _, _, value in METRICS
    ]
    return one.select(F.explode(F.array(*rows)).alias("m")).select("m.*")
