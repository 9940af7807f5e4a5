"""Sliceable retail measures, top-k lists and call-outs for dashboards.

A measure is evaluated at a grain ``by`` (column names) under filters ``where``, a map
from a table name to a predicate over that table. Filters flow one way, dimension to
fact: the calendar filters orders and ads by date; products and users filter orders
only. Each dimension with a predicate reaches the fact by a semi join, so filtering never
multiplies fact rows; a dimension is joined for its columns only when ``by`` needs them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.columns import MONEY, money_sum, month_key, price_band, ratio
from emporium.operators import retail
from emporium.operators.ranking import materialize

PRODUCT_COLUMNS = ("category", "product_name", "price", "price_band", "hot_score", "opportunity_score")
USER_COLUMNS = ("region", "acquisition_channel", "age_group")


@dataclass(frozen=True)
class RetailStar:
    """The retail star: orders and ads as facts, products, users and calendar as dimensions."""

    orders: DataFrame
    products: DataFrame
    users: DataFrame
    calendar: DataFrame | None = None
    ads: DataFrame | None = None


def _products(star: RetailStar) -> DataFrame:
    return retail.product_scores(star.products)


def filtered_orders(star: RetailStar, by=(), where: dict | None = None) -> DataFrame:
    """Orders reached by every filter in ``where``, with the ``by`` columns attached."""
    where = where or {}
    o = star.orders.withColumn("month", month_key("order_date"))
    if "calendar" in where:
        cal = star.calendar.where(where["calendar"]).select(F.col("date").alias("order_date"))
        o = o.join(cal, "order_date", "left_semi")
    if "orders" in where:
        o = o.where(where["orders"])
    need_p = [c for c in by if c in PRODUCT_COLUMNS]
    need_u = [c for c in by if c in USER_COLUMNS]
    if "products" in where:
        p = _products(star).where(where["products"]).select("product_id")
        o = o.join(p, "product_id", "left_semi")
    if "users" in where:
        u = star.users.where(where["users"]).select("user_id")
        o = o.join(u, "user_id", "left_semi")
    if need_p:
        scored = {"hot_score", "opportunity_score"} & set(need_p)
        p = _products(star) if scored else star.products.withColumn("price_band", price_band("price"))
        o = o.join(p.select("product_id", *need_p), "product_id", "inner")
    if need_u:
        o = o.join(star.users.select("user_id", *need_u), "user_id", "inner")
    return o


def sales_measures(star: RetailStar, by, where: dict | None = None) -> DataFrame:
    """GMV, net sales, orders, profit, margin, AOV, buyers and units at grain ``by``."""
    o = filtered_orders(star, by, where)
    c = F.col("status") == retail.COMPLETED
    g = o.groupBy(*by).agg(
        money_sum(F.when(F.col("status").isin(retail.COMPLETED, retail.REFUNDED), F.col("gross_amount"))).alias("gmv"),
        money_sum(F.when(c, F.col("net_sales"))).alias("net_sales"),
        F.count_distinct(F.when(c, F.col("order_id"))).alias("orders"),
        money_sum(F.when(c, F.col("net_sales") - F.col("cost"))).alias("gross_profit"),
        F.count_distinct(F.when(c, F.col("user_id"))).alias("buyers"),
        F.sum(F.when(c, F.col("quantity"))).cast("bigint").alias("units"),
    )
    return g.select(
        *by,
        "gmv",
        "net_sales",
        F.col("orders").cast("bigint"),
        "gross_profit",
        ratio("gross_profit", "net_sales").alias("gross_margin"),
        ratio("net_sales", "orders").alias("aov"),
        F.col("buyers").cast("bigint"),
        "units",
    )


def fixed_window_repeat(
    star: RetailStar,
    by,
    where: dict | None = None,
    start: str = "2025-01-01",
    end: str = "2025-12-31",
) -> DataFrame:
    """Buyers, repeat buyers and rate in a fixed window that replaces any calendar filter."""
    kept = {k: v for k, v in (where or {}).items() if k != "calendar"}
    window = F.col("order_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    prior = kept.get("orders")
    kept["orders"] = window if prior is None else (prior & window)
    o = retail.completed(filtered_orders(star, by, kept))
    per_user = o.groupBy(*by, "user_id").agg(F.count_distinct("order_id").alias("n"))
    g = per_user.groupBy(*by).agg(
        F.count(F.lit(1)).alias("buyers"), F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_buyers")
    )
    return g.select(
        *by,
        F.col("buyers").cast("bigint"),
        F.col("repeat_buyers").cast("bigint"),
        ratio("repeat_buyers", "buyers").alias("repeat_rate"),
    )


def catalog_measures(star: RetailStar, by, where: dict | None = None) -> DataFrame:
    """Product count, high-opportunity count and mean scores; only product filters apply."""
    p = _products(star)
    if where and "products" in where:
        p = p.where(where["products"])
    g = p.groupBy(*by).agg(
        F.count(F.lit(1)).alias("products"),
        F.count(F.when(F.col("opportunity_score") >= 70, 1)).alias("high_opportunity_products"),
        F.avg("hot_score").alias("avg_hot_score"),
        F.avg("opportunity_score").alias("avg_opportunity_score"),
    )
    return g.select(
        *by,
        F.col("products").cast("bigint"),
        F.col("high_opportunity_products").cast("bigint"),
        "avg_hot_score",
        "avg_opportunity_score",
    )


def customer_measures(enriched: DataFrame, by, where: dict | None = None) -> DataFrame:
    """Registered, new and repeat users and mean RFM values; only user filters apply."""
    u = enriched
    if where and "users" in where:
        u = u.where(where["users"])
    g = u.groupBy(*by).agg(
        F.count(F.lit(1)).alias("registered_users"),
        F.count(F.when(F.col("customer_type") == "New", 1)).alias("new_users"),
        F.count(F.when(F.col("customer_type") == "Repeat", 1)).alias("repeat_users"),
        F.avg("recency").alias("avg_recency"),
        F.avg("frequency").alias("avg_frequency"),
        F.avg(F.col("monetary").cast("double")).alias("avg_monetary"),
    )
    return g.select(
        *by,
        F.col("registered_users").cast("bigint"),
        F.col("new_users").cast("bigint"),
        F.col("repeat_users").cast("bigint"),
        "avg_recency",
        "avg_frequency",
        "avg_monetary",
    )


def ad_measures(ads: DataFrame, by, where: dict | None = None, calendar: DataFrame | None = None) -> DataFrame:
    """Five ad sums and five ratios at grain ``by`` (month, channel, campaign_id...)."""
    a = ads.withColumn("month", month_key("date"))
    if where and "calendar" in where and calendar is not None:
        a = a.join(calendar.where(where["calendar"]).select("date"), "date", "left_semi")
    if where and "ads" in where:
        a = a.where(where["ads"])
    g = a.groupBy(*by).agg(
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("conversions").cast("bigint").alias("conversions"),
        F.sum("spend").cast("double").alias("spend"),
        F.sum("attributed_revenue").cast("double").alias("attributed_revenue"),
    )
    return g.select("*", *retail.ad_ratios())


def prior_month_sales(star: RetailStar, where: dict | None = None) -> DataFrame:
    """Net sales per calendar month and of the calendar month before, with growth.

    The prior month is found by shifting each month's key forward one calendar month
    and joining, so a month without sales is not skipped the way ``lag`` would skip it.
    The shifted dates are still held to the calendar and its filter.
    """
    cal = star.calendar if not where or "calendar" not in where else star.calendar.where(where["calendar"])
    months = cal.select(F.col("month")).distinct()
    inside = star.orders.join(cal.select(F.col("date").alias("order_date")), "order_date", "left_semi")
    m = retail.completed(inside).groupBy(month_key("order_date").alias("month")).agg(
        money_sum("net_sales").alias("net_sales")
    )
    shifted = m.select(
        month_key(F.add_months(F.to_date(F.concat(F.col("month"), F.lit("-01"))), 1)).alias("month"),
        F.col("net_sales").alias("prior_month_net_sales"),
    )
    j = months.join(m, "month", "left").join(shifted, "month", "left")
    return j.select(
        "month",
        "net_sales",
        "prior_month_net_sales",
        ratio(F.col("net_sales") - F.col("prior_month_net_sales"), "prior_month_net_sales").alias("growth"),
    )


def _top_dense(df: DataFrame, value: str, n: int, out: str) -> DataFrame:
    """Rows whose dense rank by ``value`` (descending) is at most ``n``, ties kept.

    The n best distinct values come from a distributed top-k, so only n values meet the
    rows again, and the rank itself is numbered over those n values alone.
    """
    best = df.select(value).where(F.col(value).isNotNull()).distinct().orderBy(F.col(value).desc()).limit(n)
    ranked = best.withColumn(out, F.row_number().over(Window.orderBy(F.col(value).desc())).cast("int"))
    return df.join(F.broadcast(ranked), value, "inner")


def top_products_by_sales(star: RetailStar, where: dict | None = None, n: int = 10) -> DataFrame:
    """Product names with dense net-sales rank up to ``n``; names compare exactly."""
    o = retail.completed(filtered_orders(star, ["product_name"], where))
    g = o.groupBy("product_name").agg(
        money_sum("net_sales").alias("net_sales"),
        money_sum(F.col("net_sales") - F.col("cost")).alias("gross_profit"),
    )
    return _top_dense(g, "net_sales", n, "sales_rank").select("product_name", "net_sales", "gross_profit", "sales_rank")


def top_products_by_opportunity(star: RetailStar, where: dict | None = None, n: int = 10) -> DataFrame:
    p = _products(star)
    if where and "products" in where:
        p = p.where(where["products"])
    g = p.groupBy("product_name").agg(
        F.avg("opportunity_score").alias("avg_opportunity_score"), F.avg("hot_score").alias("avg_hot_score")
    )
    # Means are computed once: a second computation may add in another order and differ in the last digit.
    return _top_dense(materialize(g), "avg_opportunity_score", n, "opportunity_rank").select(
        "product_name", "avg_opportunity_score", "avg_hot_score", "opportunity_rank"
    )


def overview_actions(star: RetailStar, where: dict | None = None) -> DataFrame:
    """Best month, top-selling and lowest-margin categories and the GMV minus net sales gap."""
    by_month = sales_measures(star, ["month"], where)
    by_cat = sales_measures(star, ["category"], where).where(F.col("net_sales") > 0)
    total = sales_measures(star, [], where)
    best = by_month.agg(
        F.min_by(
            F.struct("month", "net_sales"),
            F.struct(F.col("net_sales").isNull().alias("k0"), (-F.col("net_sales")).alias("k"), F.col("month")),
        ).alias("b")
    )
    top = by_cat.agg(
        F.min_by("category", F.struct((-F.col("net_sales")).alias("k"), F.col("category"))).alias("top_category"),
        F.min_by(F.struct("category", "gross_margin"), F.struct(F.col("gross_margin"), F.col("category"))).alias("low"),
    )
    return best.crossJoin(top).crossJoin(total.select("gmv", "net_sales")).select(
        F.col("b.month").alias("best_month"),
        F.col("b.net_sales").alias("best_month_net_sales"),
        "top_category",
        F.col("low.category").alias("lowest_margin_category"),
        F.col("low.gross_margin").alias("lowest_margin"),
        (F.col("gmv") - F.col("net_sales")).cast(MONEY).alias("gmv_net_gap"),
    )


def product_actions(star: RetailStar, where: dict | None = None, top_n: int = 10) -> DataFrame:
    """Headline, invest, optimise and watch picks, one product each."""
    p = _products(star)
    if where and "products" in where:
        p = p.where(where["products"])
    sales = retail.product_sales(filtered_orders(star, (), {k: v for k, v in (where or {}).items() if k != "products"}))
    j = p.select("product_id", "product_name", "opportunity_score", "hot_score").join(sales, "product_id", "left")
    j = j.select(
        "product_id",
        "product_name",
        "opportunity_score",
        "hot_score",
        F.coalesce(F.col("net_sales"), F.lit(0).cast(MONEY)).alias("net_sales"),
        ratio(F.col("net_sales") - F.col("cost"), "net_sales").alias("gross_margin"),
    )
    cols = ["product_id", "product_name", "opportunity_score", "hot_score", "net_sales", "gross_margin"]
    row = F.struct(*cols)

    def pick(df: DataFrame, role: str, *keys) -> DataFrame:
        return df.agg(F.min_by(row, F.struct(*keys, F.col("product_id"))).alias("r")).where(
            F.col("r").isNotNull()
        ).select(F.lit(role).alias("role"), "r.*")

    def neg(c: str):
        return -F.col(c)

    headline = pick(j, "headline", neg("opportunity_score"), neg("hot_score"))
    invest = pick(j.where(F.col("opportunity_score") >= 70), "invest", neg("opportunity_score"), neg("net_sales"))
    # A top-n list: the limit is the feature.
    top = j.orderBy(F.col("net_sales").desc(), F.col("product_id").asc()).limit(top_n)
    optimise = pick(
        top, "optimise", F.col("gross_margin").isNull().cast("int"), F.col("gross_margin"), neg("net_sales")
    )
    watch = pick(j.where(F.col("opportunity_score") < 70), "watch", neg("hot_score"), neg("opportunity_score"))
    return headline.unionByName(invest).unionByName(optimise).unionByName(watch)


# Segment pairs of the segment call-outs, in display order.
SEGMENT_GROUPS = [
    ("Champions", "maintain"),
    ("Loyal", "maintain"),
    ("Potential Loyalists", "grow"),
    ("New & Promising", "grow"),
    ("At Risk", "recover"),
    ("Hibernating", "recover"),
]


def segment_actions(enriched: DataFrame, orders: DataFrame, where: dict | None = None) -> DataFrame:
    """Users per segment, grouped as maintain, grow and recover; any segment filter is ignored."""
    spark = enriched.sparkSession
    groups = spark.createDataFrame(SEGMENT_GROUPS, "rfm_segment string, action_group string")
    counts = enriched.groupBy("rfm_segment").agg(F.count(F.lit(1)).alias("users"))
    champions = enriched.where(F.col("rfm_segment") == "Champions").select("user_id")
    champ_sales = (
        retail.completed(orders)
        .join(champions, "user_id", "left_semi")
        .agg(money_sum("net_sales").alias("_champ_sales"))
    )
    j = groups.join(counts, "rfm_segment", "left").crossJoin(champ_sales)
    return j.select(
        "rfm_segment",
        "action_group",
        F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users"),
        F.when(F.col("rfm_segment") == "Champions", F.col("_champ_sales")).cast(MONEY).alias("net_sales"),
    )


def budget_actions(ads: DataFrame, where: dict | None = None) -> DataFrame:
    """Increase the best channel by ROAS, watch the second dense rank and reduce the worst."""
    ch = ad_measures(ads, ["channel"], where).where(F.col("roas").isNotNull())
    # One row per advertising channel: a handful of rows.
    best = F.dense_rank().over(Window.orderBy(F.col("roas").desc()))
    worst = F.dense_rank().over(Window.orderBy(F.col("roas").asc()))
    ranked = ch.withColumns({"_best": best, "_worst": worst})
    actions = F.array_compact(
        F.array(
            F.when(F.col("_best") == 1, F.lit("increase")),
            F.when(F.col("_best") == 2, F.lit("watch")),
            F.when(F.col("_worst") == 1, F.lit("reduce")),
        )
    )
    return ranked.select(F.explode(actions).alias("action"), "channel", "roas", "cpa")


def headline_findings(
    promotion: DataFrame,
    categories: DataFrame,
    kpis: DataFrame,
    campaigns: DataFrame,
    scores: DataFrame,
) -> DataFrame:
    """Six finding rows with subject, value and a readable sentence."""
    promo = promotion.select(
        F.lit("promotion_uplift").alias("finding"), F.lit("promotion days").alias("subject"), F.col("uplift").alias("value")
    )
    best_cat = categories.agg(
        F.min_by(F.struct("category", "net_sales"), F.struct((-F.col("net_sales")).alias("k"), F.col("category"))).alias("c")
    ).select(F.lit("best_category").alias("finding"), F.col("c.category").alias("subject"), F.col("c.net_sales").cast("double").alias("value"))
    rr = kpis.where(F.col("kpi") == "repeat_rate").select(
        F.lit("repeat_rate").alias("finding"), F.lit("completed buyers").alias("subject"), F.col("value")
    )
    valid = campaigns.where(F.col("roas").isNotNull())
    camp = valid.agg(
        F.min_by(F.struct("campaign_name", "roas"), F.struct((-F.col("roas")).alias("k"), F.col("campaign_id"))).alias("b"),
        F.min_by(F.struct("campaign_name", "roas"), F.struct(F.col("roas").alias("k"), F.col("campaign_id"))).alias("w"),
    )
    best = camp.select(F.lit("best_campaign").alias("finding"), F.col("b.campaign_name").alias("subject"), F.col("b.roas").alias("value"))
    worst = camp.select(F.lit("worst_campaign").alias("finding"), F.col("w.campaign_name").alias("subject"), F.col("w.roas").alias("value"))
    opp = scores.agg(
        F.min_by(F.struct("product_name", "opportunity_score"), F.struct((-F.col("opportunity_score")).alias("k"), F.col("product_id"))).alias("o")
    ).select(F.lit("top_opportunity").alias("finding"), F.col("o.product_name").alias("subject"), F.col("o.opportunity_score").alias("value"))
    rows = promo.unionByName(best_cat).unionByName(rr).unionByName(best).unionByName(worst).unionByName(opp)
    v = F.col("value")
    pct = F.concat(F.format_number(v * 100, 1), F.lit("%"))
    millions = F.concat(F.format_number(v / 1e6, 2), F.lit(" million"))
    text = (
        F.when(v.isNull(), F.concat(F.col("finding"), F.lit(": no candidate")))
        .when(F.col("finding") == "promotion_uplift", F.concat(F.lit("Promotion days sell "), pct, F.lit(" more per day than other days")))
        .when(F.col("finding") == "best_category", F.concat(F.lit("Best category is "), F.col("subject"), F.lit(" with net sales of "), millions))
        .when(F.col("finding") == "repeat_rate", F.concat(F.lit("Repeat rate of completed buyers is "), pct))
        .when(F.col("finding") == "best_campaign", F.concat(F.lit("Best campaign is "), F.col("subject"), F.lit(" with ROAS "), F.format_number(v, 2)))
        .when(F.col("finding") == "worst_campaign", F.concat(F.lit("Weakest campaign is "), F.col("subject"), F.lit(" with ROAS "), F.format_number(v, 2)))
        .otherwise(F.concat(F.lit("Top opportunity is "), F.col("subject"), F.lit(" scoring "), F.format_number(v, 2)))
    )
    return rows.select("finding", "subject", "value", text.alias("text"))


# ---------------------------------------------------------------- marketplace marts


def mart_measures(overview: DataFrame, monthly: DataFrame, category: DataFrame, rfm: DataFrame, where: dict | None = None) -> DataFrame:
    """Thirty dashboard measures over the four marketplace marts, as (mart, measure, value) rows.

    Rates are re-weighted from the summed counts; mean item price, review score and
    low-rating rate are plain means of mart rows, as the dashboard defines them.
    """
    where = where or {}
    m = monthly.where(where["monthly"]) if "monthly" in where else monthly
    c = category.where(where["category"]) if "category" in where else category
    r = rfm.where(where["rfm"]) if "rfm" in where else rfm
    def d(x: str):
        return F.col(x).cast("double")

    ov = overview.select(
        d("total_placed_orders").alias("placed_orders"),
        d("orders").alias("delivered_orders"),
        d("purchasing_customers").alias("purchasing_customers"),
        d("repeat_customers").alias("repeat_customers"),
        ratio("repeat_customers", "purchasing_customers").alias("repeat_purchase_rate"),
        d("merchandise_gmv_brl").alias("gmv"),
        d("paid_value_brl").alias("paid_value"),
        d("freight_value_brl").alias("freight_value"),
        ratio("merchandise_gmv_brl", "orders").alias("aov"),
        ratio("canceled_orders", "total_placed_orders").alias("cancel_rate"),
        ratio("freight_value_brl", "merchandise_gmv_brl").alias("freight_share_of_gmv"),
    )
    mo = m.agg(
        F.sum("merchandise_gmv_brl").cast("double").alias("monthly_gmv"),
        F.sum("orders").cast("double").alias("monthly_orders"),
        ratio(F.sum("merchandise_gmv_brl"), F.sum("orders")).alias("monthly_aov"),
        ratio(F.sum("canceled_orders"), F.sum("total_placed_orders")).alias("monthly_cancel_rate"),
    )
    ca = c.agg(
        F.count(F.lit(1)).cast("double").alias("categories"),
        F.sum("merchandise_gmv_brl").cast("double").alias("category_gmv"),
        F.sum("orders").cast("double").alias("category_orders_summed"),
        F.sum("units_sold").cast("double").alias("category_units"),
        ratio(F.sum("freight_value_brl"), F.sum("merchandise_gmv_brl")).alias("category_freight_ratio"),
        F.avg("average_item_price_brl").alias("category_mean_item_price_unweighted"),
        F.avg("average_review_score").alias("category_review_score_unweighted"),
        F.avg("low_rating_rate").alias("category_low_rating_rate_unweighted"),
    )
    rf = r.agg(
        F.count(F.lit(1)).cast("double").alias("rfm_customers"),
        F.count(F.when(F.col("is_repeat_customer") == 1, 1)).cast("double").alias("rfm_repeat_customers"),
        ratio(F.count(F.when(F.col("is_repeat_customer") == 1, 1)), F.count(F.lit(1))).alias("rfm_repeat_rate"),
        F.avg("recency_days").alias("rfm_mean_recency_days"),
        F.avg("frequency").alias("rfm_mean_frequency"),
        F.sum("monetary_value_brl").cast("double").alias("rfm_total_monetary"),
        F.avg(F.col("monetary_value_brl").cast("double")).alias("rfm_mean_monetary"),
    )
    parts = []
    for mart, df in (("overview", ov), ("monthly", mo), ("category", ca), ("rfm", rf)):
        cols = df.columns
        parts.append(df.unpivot([], cols, "measure", "value").select(F.lit(mart).alias("mart"), "measure", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def category_leaders(category: DataFrame, where: dict | None = None, min_orders: int = 1000) -> DataFrame:
    """Top category by GMV in the slice, and worst low-rating rate among large categories."""
    sliced = category.where(where["category"]) if where and "category" in where else category
    top = sliced.agg(
        F.min_by(
            F.struct("category_id", "category_display_name", F.col("merchandise_gmv_brl").cast("double").alias("v")),
            F.struct((-F.col("merchandise_gmv_brl")).alias("k"), F.col("category_display_name")),
        ).alias("x")
    ).select(F.lit("top_gmv").alias("leader"), "x.*")
    big = category.where((F.col("orders") >= min_orders) & F.col("low_rating_rate").isNotNull())
    worst = big.agg(
        F.min_by(
            F.struct("category_id", "category_display_name", F.col("low_rating_rate").alias("v")),
            F.struct((-F.col("low_rating_rate")).alias("k"), F.col("category_display_name")),
        ).alias("x")
    ).select(F.lit("worst_low_rating").alias("leader"), "x.*")
    out = top.unionByName(worst).where(F.col("category_id").isNotNull() | F.col("v").isNotNull())
    return out.select("leader", "category_id", "category_display_name", F.col("v").alias("value"))
