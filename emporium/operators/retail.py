"""Retail analytics: sales, profit, products, RFM, channels, advertising and calendars.

Order scope is ``status = 'completed'`` unless stated. Facts are aggregated to the
grain of the answer before they meet a dimension, so a hot product or user costs one
partial row per task, and every ratio is NULL on a zero denominator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.columns import MONEY, minmax, money_sum, month_key, price_band, ratio
from emporium.operators.ranking import (
    dense_rank_within,
    global_row_number,
    materialize,
    ntile,
    quantile_bucket,
    running_sum,
)

COMPLETED = "completed"
REFUNDED = "refunded"
CANCELLED = "cancelled"
RFM_AS_OF = "2025-12-31"


def completed(orders: DataFrame, status: str = COMPLETED) -> DataFrame:
    return orders.where(F.col("status") == status)


def _profit_aggs() -> list:
    return [
        money_sum("net_sales").alias("net_sales"),
        F.sum("quantity").cast("bigint").alias("units"),
        money_sum("cost").alias("cost"),
    ]


# ---------------------------------------------------------------- catalogue scores


def product_scores(products: DataFrame) -> DataFrame:
    """Catalogue with price band, competitor counts, hot score and opportunity score.

    One aggregate per category and price band holds the competitor counts and the bounds that
    scale every part of the scores; its few rows then meet the catalogue once.
    """
    values = {
        "sold": F.log1p(F.col("sold_count").cast("double")),
        "rating": F.col("rating").cast("double"),
        "reviews": F.log1p(F.col("review_count").cast("double")),
    }
    p = products.withColumn("price_band", price_band("price"))
    bounds = [f(v).alias(f"{n}_{end}") for n, v in values.items() for f, end in ((F.min, "lo"), (F.max, "hi"))]
    groups = p.groupBy("category", "price_band").agg(F.count(F.lit(1)).alias("n"), *bounds)
    in_category = F.sum("n").over(Window.partitionBy("category"))
    groups = groups.select(
        "*",
        F.when(F.col("category").isNotNull(), in_category).alias("category_count"),
        F.when(F.col("category").isNotNull() & F.col("price_band").isNotNull(), F.col("n")).alias("band_count"),
    )
    limits = groups.agg(
        *[f(f"{n}_{end}").alias(f"{n}_{end}") for n in values for f, end in ((F.min, "lo"), (F.max, "hi"))],
        *[f(f"{n}_count").cast("double").alias(f"{n}_{end}") for n in ("category", "band") for f, end in ((F.min, "lo"), (F.max, "hi"))],
    )
    counts = groups.select(F.col("category").alias("_category"), F.col("price_band").alias("_band"), "category_count", "band_count")
    same = F.col("category").eqNullSafe(F.col("_category")) & F.col("price_band").eqNullSafe(F.col("_band"))
    values |= {n: F.col(f"{n}_count").cast("double") for n in ("category", "band")}
    part = {n: minmax(v, F.col(f"{n}_lo"), F.col(f"{n}_hi")) for n, v in values.items()}
    hot = 100 * (0.5 * part["sold"] + 0.2 * part["rating"] + 0.3 * part["reviews"])
    demand = 0.65 * part["sold"] + 0.35 * part["reviews"]
    competition = 0.55 * part["category"] + 0.45 * part["band"]
    return p.join(counts, same, "left").crossJoin(limits).select(
        *[c for c in products.columns if c not in SCORES],
        "price_band",
        "category_count",
        "band_count",
        F.bround(hot, 2).alias("hot_score"),
        F.bround(100 * (0.65 * demand + 0.35 * (1 - competition)), 2).alias("opportunity_score"),
    )


SCORES = ("price_band", "category_count", "band_count", "hot_score", "opportunity_score")


def hot_score(products: DataFrame) -> DataFrame:
    """0-100 demand score: 0.5 sold, 0.2 rating and 0.3 reviews, each min-max scaled."""
    return product_scores(products).select("product_id", "hot_score")


def opportunity_score(products: DataFrame) -> DataFrame:
    """0-100 score of demand against competition in the product's category and price band."""
    return product_scores(products).select("product_id", *SCORES[:3], "opportunity_score")


def price_bands(products: DataFrame) -> DataFrame:
    return products.select("product_id", price_band("price").alias("price_band"))


# ---------------------------------------------------------------- KPIs and months


def sales_kpis(orders: DataFrame) -> DataFrame:
    """One row of the order KPIs: GMV, net sales, orders, profit, margin, AOV, buyers, repeat rate."""
    c = F.col("status") == COMPLETED
    gmv_scope = F.col("status").isin(COMPLETED, REFUNDED)
    t = orders.agg(
        money_sum(F.when(gmv_scope, F.col("gross_amount"))).alias("gmv"),
        money_sum(F.when(c, F.col("net_sales"))).alias("net_sales"),
        F.count_distinct(F.when(c, F.col("order_id"))).alias("orders"),
        money_sum(F.when(c, F.col("net_sales") - F.col("cost"))).alias("gross_profit"),
    )
    u = (
        completed(orders)
        .groupBy("user_id")
        .agg(F.count_distinct("order_id").alias("n"))
        .agg(F.count(F.lit(1)).alias("users"), F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_users"))
    )
    return t.crossJoin(u).select(
        "gmv",
        "net_sales",
        "orders",
        "gross_profit",
        ratio("gross_profit", "net_sales").alias("gross_margin"),
        ratio("net_sales", "orders").alias("aov"),
        "users",
        ratio("repeat_users", "users").alias("repeat_rate"),
    )


def ad_totals(ads: DataFrame) -> DataFrame:
    return ads.agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"),
        F.sum("spend").alias("spend"),
        F.sum("attributed_revenue").alias("attributed_revenue"),
    )


def ad_ratios() -> list:
    return [
        ratio("clicks", "impressions").alias("ctr"),
        ratio("conversions", "clicks").alias("cvr"),
        ratio("spend", "clicks").alias("cpc"),
        ratio("spend", "conversions").alias("cpa"),
        ratio("attributed_revenue", "spend").alias("roas"),
    ]


KPI_ORDER = [
    "gmv", "net_sales", "orders", "gross_profit", "gross_margin", "aov", "users", "repeat_rate",
    "ctr", "cvr", "cpc", "cpa", "roas",
]


def kpi_summary(orders: DataFrame, ads: DataFrame) -> DataFrame:
    """Thirteen headline KPIs as (kpi, value) rows."""
    row = sales_kpis(orders).crossJoin(ad_totals(ads).select(*ad_ratios()))
    row = row.select(*[F.col(k).cast("double").alias(k) for k in KPI_ORDER])
    return row.unpivot([], KPI_ORDER, "kpi", "value")


def monthly_growth(orders: DataFrame) -> DataFrame:
    """Per month over all statuses, with growth against the previous present month."""
    c = F.col("status") == COMPLETED
    m = orders.groupBy(month_key("order_date").alias("month_key")).agg(
        money_sum(F.when(F.col("status").isin(COMPLETED, REFUNDED), F.col("gross_amount"))).alias("gmv"),
        F.count_distinct(F.when(c, F.col("order_id"))).alias("orders"),
        money_sum("net_sales").alias("net_sales"),
        money_sum(F.col("net_sales") - F.col("cost")).alias("gross_profit"),
    )
    # The window runs over the aggregated months only, a handful of rows per year.
    w = Window.orderBy("month_key")
    prior = F.lag("net_sales").over(w)
    return m.select(
        "month_key",
        "gmv",
        F.col("orders").cast("bigint"),
        "net_sales",
        "gross_profit",
        ratio("gross_profit", "net_sales").alias("gross_margin"),
        ratio("net_sales", "orders").alias("aov"),
        prior.alias("prior_net_sales"),
        ratio(F.col("net_sales") - prior, prior).alias("mom_net_sales"),
    )


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Per month over completed orders only, with growth against the previous row."""
    m = completed(orders).groupBy(month_key("order_date").alias("month")).agg(
        money_sum("net_sales").alias("net_sales"),
        F.count_distinct("order_id").alias("orders"),
        money_sum("cost").alias("cost"),
        F.count_distinct("user_id").alias("users"),
    )
    w = Window.orderBy("month")
    prev = F.lag("net_sales").over(w)
    return m.select(
        "month",
        "net_sales",
        F.col("orders").cast("bigint"),
        "cost",
        F.col("users").cast("bigint"),
        (F.col("net_sales") - F.col("cost")).cast(MONEY).alias("gross_profit"),
        ratio("net_sales", "orders").alias("aov"),
        (ratio("net_sales", prev) - 1).alias("mom"),
    )


# ---------------------------------------------------------------- products and categories


def product_sales(orders: DataFrame) -> DataFrame:
    """Completed net sales, units and cost per product, reduced before any join."""
    return completed(orders).groupBy("product_id").agg(*_profit_aggs())


def product_performance(orders: DataFrame, products: DataFrame) -> DataFrame:
    sales = product_sales(orders)
    scores = product_scores(products).select(
        "product_id", "product_name", "category", "price", "hot_score", "opportunity_score"
    )
    j = sales.join(scores, "product_id", "inner")
    return j.select(
        "product_id",
        "product_name",
        "category",
        "price",
        "hot_score",
        "opportunity_score",
        "net_sales",
        "units",
        "cost",
        (F.col("net_sales") - F.col("cost")).cast(MONEY).alias("gross_profit"),
        ratio(F.col("net_sales") - F.col("cost"), "net_sales").alias("gross_margin"),
    )


def product_rank_in_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Dense sales rank inside each category and cumulative share of its sales (Pareto).

    Both the rank and the running share are computed with the distributed helpers, so
    a category holding most of the catalogue is still split across tasks.
    """
    p = product_sales(orders).join(products.select("product_id", "product_name", "category"), "product_id", "inner")
    ranked = dense_rank_within(p, ["category"], "net_sales", descending=True, out="sales_rank")
    running = running_sum(
        ranked,
        ["category"],
        [F.col("net_sales").desc(), F.col("product_id").asc()],
        F.col("net_sales"),
        out="_cum",
    )
    totals = p.groupBy(F.col("category").alias("_cat")).agg(F.sum("net_sales").alias("_total"))
    j = running.join(totals, F.col("category").eqNullSafe(F.col("_cat")), "inner")
    return j.select(
        "category",
        "product_id",
        "product_name",
        "net_sales",
        "units",
        "sales_rank",
        ratio("_cum", "_total").alias("cumulative_share"),
    )


def category_profit(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Net sales, profit, margin and units per category over completed orders."""
    per_product = product_sales(orders)
    j = per_product.join(products.select("product_id", "category"), "product_id", "inner")
    c = j.groupBy("category").agg(
        money_sum("net_sales").alias("net_sales"),
        money_sum(F.col("net_sales") - F.col("cost")).alias("gross_profit"),
        F.sum("units").cast("bigint").alias("units"),
    )
    return c.select(
        "category", "net_sales", "gross_profit", ratio("gross_profit", "net_sales").alias("gross_margin"), "units"
    )


def thin_margin_products(orders: DataFrame, products: DataFrame, max_margin: float = 0.30) -> DataFrame:
    """Products with units at least the mean over sold products and margin below ``max_margin``."""
    p = product_sales(orders).join(products.select("product_id", "product_name", "category"), "product_id", "inner")
    p = p.withColumn("margin", ratio(F.col("net_sales") - F.col("cost"), "net_sales"))
    mean_units = p.agg(F.avg("units").alias("_mean_units"))
    return (
        p.crossJoin(mean_units)
        .where((F.col("units") >= F.col("_mean_units")) & (F.col("margin") < max_margin))
        .select("product_id", "product_name", "category", "units", "margin")
    )


def portfolio_concentration(orders: DataFrame, products: DataFrame, n: int = 20) -> DataFrame:
    """Top-n share of net sales, overall margin, catalogue size and high-opportunity products."""
    perf = product_performance(orders, products)
    # A top-n report: the limit is the feature, taken by a distributed top-k.
    top = perf.orderBy(F.col("net_sales").desc(), F.col("product_id").asc()).limit(n)
    top_sum = top.agg(F.sum("net_sales").alias("_top"))
    totals = perf.agg(F.sum("net_sales").alias("_net"), F.sum("gross_profit").alias("_profit"))
    cat = product_scores(products).agg(
        F.count(F.lit(1)).alias("products"),
        F.count(F.when(F.col("opportunity_score") >= 70, 1)).alias("high_opportunity_products"),
    )
    return (
        top_sum.crossJoin(totals)
        .crossJoin(cat)
        .select(
            ratio("_top", "_net").alias("top_share"),
            ratio("_profit", "_net").alias("overall_margin"),
            F.col("products").cast("bigint"),
            F.col("high_opportunity_products").cast("bigint"),
        )
    )


# ---------------------------------------------------------------- buyers and RFM


def repeat_rate(orders: DataFrame, start: str = "2025-01-01", end: str = "2025-12-31") -> DataFrame:
    """Buyers, buyers with at least two distinct orders, and their ratio in an inclusive window."""
    w = completed(orders).where(F.col("order_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    u = w.groupBy("user_id").agg(F.count_distinct("order_id").alias("n"))
    return u.agg(
        F.count(F.lit(1)).alias("purchasing_users"),
        F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_users"),
    ).select(
        F.col("purchasing_users").cast("bigint"),
        F.col("repeat_users").cast("bigint"),
        ratio("repeat_users", "purchasing_users").alias("repeat_rate"),
    )


# Retail RFM segments, first match wins: name and rule over (r, f) scores.
RETAIL_SEGMENTS = [
    ("Champions", lambda r, f: (r >= 4) & (f >= 4)),
    ("Loyal", lambda r, f: f >= 4),
    ("New & Promising", lambda r, f: (r >= 4) & (f <= 2)),
    ("At Risk", lambda r, f: (r <= 2) & (f >= 3)),
    ("Hibernating", lambda r, f: (r <= 2) & (f <= 2)),
]
RETAIL_DEFAULT_SEGMENT = "Potential Loyalists"


def retail_segment(r: str = "r_score", f: str = "f_score"):
    rc, fc = F.col(r), F.col(f)
    expr = None
    for name, rule in RETAIL_SEGMENTS:
        expr = F.when(rule(rc, fc), F.lit(name)) if expr is None else expr.when(rule(rc, fc), F.lit(name))
    return expr.otherwise(F.lit(RETAIL_DEFAULT_SEGMENT))


def rfm_base(orders: DataFrame, as_of: str = RFM_AS_OF) -> DataFrame:
    """Per buyer over completed orders: last order, recency, frequency and monetary value."""
    b = completed(orders).groupBy("user_id").agg(
        F.max("order_date").alias("last_order"),
        F.count_distinct("order_id").alias("frequency"),
        money_sum("net_sales").alias("monetary"),
    )
    return b.withColumn("recency", F.datediff(F.to_date(F.lit(as_of)), "last_order").cast("int"))


def _numbered(b: DataFrame) -> DataFrame:
    """Exact row numbers of every buyer by recency, frequency and monetary value (ties by user)."""
    b = materialize(b)
    n = b.agg(F.count(F.lit(1)).alias("_n"))
    for c in ("recency", "frequency", "monetary"):
        b = global_row_number(b, [F.col(c).asc(), F.col("user_id").asc()], out=f"_rn_{c}")
    return b.crossJoin(n)


def _rfm_columns(b: DataFrame, score) -> DataFrame:
    n = F.col("_n")
    return b.select(
        "*",
        (6 - score(F.col("_rn_recency"), n)).cast("int").alias("r_score"),
        score(F.col("_rn_frequency"), n).cast("int").alias("f_score"),
        score(F.col("_rn_monetary"), n).cast("int").alias("m_score"),
    ).withColumn("rfm_segment", retail_segment())


def rfm_ntile(orders: DataFrame, as_of: str = RFM_AS_OF) -> DataFrame:
    """Retail RFM by quintile tiles (SQL ``NTILE(5)``, ties by user id)."""
    b = _rfm_columns(_numbered(rfm_base(orders, as_of)), lambda rn, n: ntile(rn, n, 5))
    return b.select(
        "user_id", "recency", F.col("frequency").cast("bigint"), "monetary", "r_score", "f_score", "m_score", "rfm_segment"
    )


def rfm_quantile(orders: DataFrame, as_of: str = RFM_AS_OF) -> DataFrame:
    """Retail RFM by a quantile cut of the first-occurrence rank (ties by user id)."""
    b = _rfm_columns(_numbered(rfm_base(orders, as_of)), lambda rn, n: quantile_bucket(rn, n, 5))
    return b.select(
        "user_id",
        "last_order",
        "recency",
        F.col("frequency").cast("bigint"),
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        "rfm_segment",
    )


def rfm_summary(rfm: DataFrame) -> DataFrame:
    return rfm.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("users"),
        money_sum("monetary").alias("revenue"),
        F.avg("frequency").alias("avg_frequency"),
    )


# Suggested action per retail segment; any other label gets the last action.
SEGMENT_ACTIONS = [
    ("Champions", "retain"),
    ("Potential Loyalists", "drive repeat purchase"),
    ("New & Promising", "nurture"),
    ("At Risk", "win back"),
    ("Hibernating", "low-cost reactivation"),
    ("Loyal", "deepen membership"),
]
DEFAULT_ACTION = "nurture non-buyers"
UNSEGMENTED = "No Purchase / Unsegmented"


def enrich_users(users: DataFrame, rfm: DataFrame) -> DataFrame:
    """Every registered user with RFM fields, customer type, display segment and action."""
    r = rfm.select("user_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score", "rfm_segment")
    j = users.select(
        "user_id", "age_group", "region", "register_date", "acquisition_channel", "repeat_propensity"
    ).join(r, "user_id", "left")
    seg = F.when(F.col("rfm_segment").isNull() | (F.trim("rfm_segment") == ""), F.lit(UNSEGMENTED)).otherwise(
        F.col("rfm_segment")
    )
    action = None
    for name, act in SEGMENT_ACTIONS:
        cond = F.col("segment_display") == name
        action = F.when(cond, F.lit(act)) if action is None else action.when(cond, F.lit(act))
    return (
        j.withColumn(
            "customer_type",
            F.when(F.col("frequency").isNull(), F.lit("No Purchase"))
            .when(F.col("frequency") >= 2, F.lit("Repeat"))
            .otherwise(F.lit("New")),
        )
        .withColumn("segment_display", seg)
        .withColumn("action", action.otherwise(F.lit(DEFAULT_ACTION)))
    )


def channel_quality(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Buyers, net sales and revenue per buyer by acquisition channel."""
    per_user = completed(orders).groupBy("user_id").agg(money_sum("net_sales").alias("net_sales"))
    j = per_user.join(users.select("user_id", "acquisition_channel"), "user_id", "inner")
    c = j.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("buyers"), money_sum("net_sales").alias("net_sales")
    )
    return c.select(
        "acquisition_channel",
        F.col("buyers").cast("bigint"),
        "net_sales",
        ratio("net_sales", "buyers").alias("revenue_per_buyer"),
    )


# ---------------------------------------------------------------- advertising


def campaign_efficiency(ads: DataFrame) -> DataFrame:
    """Five sums per campaign and the CTR, CVR, CPC, CPA and ROAS ratios of those sums."""
    c = ads.groupBy("campaign_id").agg(
        F.first("campaign_name").alias("campaign_name"),
        F.first("channel").alias("channel"),
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("conversions").cast("bigint").alias("conversions"),
        F.sum("spend").cast("double").alias("spend"),
        F.sum("attributed_revenue").cast("double").alias("attributed_revenue"),
    )
    return c.select("*", *ad_ratios())


def low_return_campaigns(efficiency: DataFrame, max_roas: float = 2.0) -> DataFrame:
    """Campaigns spending more than the mean campaign with ROAS below ``max_roas``."""
    mean = efficiency.agg(F.avg("spend").alias("_mean_spend"))
    return (
        efficiency.crossJoin(mean)
        .where((F.col("spend") > F.col("_mean_spend")) & (F.col("roas") < max_roas))
        .select("campaign_id", "campaign_name", "spend", "roas")
    )


# ---------------------------------------------------------------- calendar effects


def daily_net_sales(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Completed net sales per day that had sales, inside the calendar."""
    d = completed(orders).groupBy(F.col("order_date").alias("date")).agg(money_sum("net_sales").alias("net_sales"))
    return d.join(calendar.select("date", "is_weekend", "is_promotion"), "date", "inner")


def calendar_uplift(calendar: DataFrame, orders: DataFrame) -> DataFrame:
    """Days, net sales and mean daily sales by weekend and promotion, counting days without sales."""
    d = completed(orders).groupBy(F.col("order_date").alias("date")).agg(money_sum("net_sales").alias("net_sales"))
    j = calendar.select("date", "is_weekend", "is_promotion").join(d, "date", "left")
    g = j.groupBy("is_weekend", "is_promotion").agg(
        F.count(F.lit(1)).alias("days"), money_sum("net_sales").alias("net_sales")
    )
    return g.select(
        "is_weekend", "is_promotion", F.col("days").cast("bigint"), "net_sales",
        ratio("net_sales", "days").alias("avg_daily_net_sales"),
    )


def promotion_uplift(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Mean daily sales on promotion days over other days, minus one (days with sales only)."""
    d = daily_net_sales(orders, calendar)
    m = d.agg(
        F.avg(F.when(F.col("is_promotion") == 1, F.col("net_sales").cast("double"))).alias("p"),
        F.avg(F.when(F.col("is_promotion") == 0, F.col("net_sales").cast("double"))).alias("b"),
    )
    return m.select(
        F.coalesce("p", F.lit(0.0)).alias("promotion_mean"),
        F.coalesce("b", F.lit(1.0)).alias("baseline_mean"),
    ).withColumn("uplift", F.col("promotion_mean") / F.col("baseline_mean") - 1)


# ---------------------------------------------------------------- dashboard


def dashboard_rollups(orders: DataFrame, products: DataFrame, users: DataFrame, ads: DataFrame) -> DataFrame:
    """Four dashboard rollups in one table, with NULL in the columns a rollup does not use.

    Completed orders meet products and users once; ``GROUPING SETS`` then computes the
    three order rollups from that one star join, and ads are aggregated on their own.
    """
    o = completed(orders).select("order_id", "user_id", "product_id", "quantity", "net_sales", "cost")
    star = o.join(products.select("product_id", "category"), "product_id", "inner").join(
        users.select("user_id", "region", "acquisition_channel"), "user_id", "inner"
    )
    dims = ["category", "product_id", "region", "acquisition_channel"]
    g = star.groupingSets(
        [["category"], ["category", "product_id"], ["region", "acquisition_channel"]], *dims
    ).agg(
        F.grouping_id().alias("_gid"),
        money_sum("net_sales").alias("net_sales"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("units"),
        money_sum("cost").alias("cost"),
        money_sum(F.col("net_sales") - F.col("cost")).alias("gross_profit"),
        F.count_distinct("user_id").alias("buyers"),
    )
    # grouping_id bits follow the column order: (category) = 0111, (category, product) = 0011.
    g = g.withColumn(
        "rollup",
        F.when(F.col("_gid") == 7, F.lit("category"))
        .when(F.col("_gid") == 3, F.lit("category_product"))
        .otherwise(F.lit("region_channel")),
    )
    money_null = F.lit(None).cast(MONEY)
    orders_part = g.select(
        "rollup",
        "category",
        "product_id",
        "region",
        "acquisition_channel",
        F.lit(None).cast("string").alias("ad_channel"),
        F.lit(None).cast("string").alias("campaign_id"),
        "net_sales",
        F.when(F.col("rollup") == "category", F.col("orders")).cast("bigint").alias("orders"),
        F.when(F.col("rollup") == "category_product", F.col("units")).cast("bigint").alias("units"),
        F.when(F.col("rollup") == "category_product", F.col("cost")).alias("cost"),
        F.when(F.col("rollup") != "region_channel", F.col("gross_profit")).alias("gross_profit"),
        F.when(F.col("rollup") == "region_channel", F.col("buyers")).cast("bigint").alias("buyers"),
        *[F.lit(None).cast("bigint").alias(c) for c in ("impressions", "clicks", "conversions")],
        *[F.lit(None).cast("double").alias(c) for c in ("spend", "attributed_revenue", "ctr", "cvr", "roas")],
    )
    a = ads.groupBy(F.col("channel").alias("ad_channel"), "campaign_id").agg(
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("conversions").cast("bigint").alias("conversions"),
        F.sum("spend").cast("double").alias("spend"),
        F.sum("attributed_revenue").cast("double").alias("attributed_revenue"),
    )
    ads_part = a.select(
        F.lit("ad_campaign").alias("rollup"),
        *[F.lit(None).cast("string").alias(c) for c in ("category", "product_id", "region", "acquisition_channel")],
        "ad_channel",
        "campaign_id",
        money_null.alias("net_sales"),
        *[F.lit(None).cast("bigint").alias(c) for c in ("orders", "units")],
        money_null.alias("cost"),
        money_null.alias("gross_profit"),
        F.lit(None).cast("bigint").alias("buyers"),
        "impressions",
        "clicks",
        "conversions",
        "spend",
        "attributed_revenue",
        ratio("clicks", "impressions").alias("ctr"),
        ratio("conversions", "clicks").alias("cvr"),
        ratio("attributed_revenue", "spend").alias("roas"),
    )
    return orders_part.unionByName(ads_part)
