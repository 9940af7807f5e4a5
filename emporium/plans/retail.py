"""Retail queries over a folder of stored tables (``retail_orders``, ``retail_products``, ``retail_users``).

Each function takes ``(spark, root)``. The ``*_SQL`` constants state the same results in
SQL over views named like the tables, for the test suite to run in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import measures, retail, warehouse
from emporium.sources.tables import read_table


def _orders(spark, root):
    return read_table(spark, root, "retail_orders")


def _products(spark, root):
    return read_table(spark, root, "retail_products")


def _users(spark, root):
    return read_table(spark, root, "retail_users")


def star_of(spark: SparkSession, root: str, ads: DataFrame | None = None) -> measures.RetailStar:
    return measures.RetailStar(
        orders=_orders(spark, root),
        products=_products(spark, root),
        users=_users(spark, root),
        calendar=warehouse.retail_calendar(spark),
        ads=ads,
    )


def hot_score(spark, root):
    return retail.hot_score(_products(spark, root))


def opportunity_score(spark, root):
    return retail.opportunity_score(_products(spark, root))


def price_band(spark, root):
    return retail.price_bands(_products(spark, root))


def monthly_growth(spark, root):
    return retail.monthly_growth(_orders(spark, root))


def monthly_sales(spark, root):
    return retail.monthly_sales(_orders(spark, root))


def product_performance(spark, root):
    return retail.product_performance(_orders(spark, root), _products(spark, root))


def product_rank_in_category(spark, root):
    return retail.product_rank_in_category(_orders(spark, root), _products(spark, root))


def category_profit(spark, root):
    return retail.category_profit(_orders(spark, root), _products(spark, root))


def repeat_rate_window(spark, root):
    return retail.repeat_rate(_orders(spark, root), "2025-01-01", "2025-12-31")


def rfm_ntile(spark, root):
    return retail.rfm_ntile(_orders(spark, root))


def rfm_quantile(spark, root):
    return retail.rfm_quantile(_orders(spark, root))


def rfm_segment_summary(spark, root):
    return retail.rfm_summary(rfm_quantile(spark, root))


def enrich_users(spark, root):
    return retail.enrich_users(_users(spark, root), rfm_quantile(spark, root))


def channel_quality(spark, root):
    return retail.channel_quality(_users(spark, root), _orders(spark, root))


def thin_margin_products(spark, root):
    return retail.thin_margin_products(_orders(spark, root), _products(spark, root), 0.30)


def calendar_uplift(spark, root):
    return retail.calendar_uplift(warehouse.retail_calendar(spark), _orders(spark, root))


def promotion_uplift(spark, root):
    return retail.promotion_uplift(_orders(spark, root), warehouse.retail_calendar(spark))


def portfolio_concentration(spark, root):
    return retail.portfolio_concentration(_orders(spark, root), _products(spark, root), 20)


def sales_measures(spark, root):
    """Sales measures by month and category for users in the Taipei region."""
    return measures.sales_measures(
        star_of(spark, root), ["month", "category"], {"users": F.col("region") == "Taipei"}
    )


def fixed_window_repeat(spark, root):
    """Repeat buyers of Skincare and Makeup over all of 2025, although the slice selects June."""
    where = {
        "calendar": F.col("date").between(F.to_date(F.lit("2025-06-01")), F.to_date(F.lit("2025-06-30"))),
        "products": F.col("category").isin("Skincare", "Makeup"),
    }
    return measures.fixed_window_repeat(star_of(spark, root), ["category"], where, "2025-01-01", "2025-12-31")


def catalog_measures(spark, root):
    """Catalogue measures of the 101-300 band by category; date and region filters do not reach it."""
    where = {
        "products": F.col("price_band") == "101-300",
        "calendar": F.col("month") == "2025-06",
        "users": F.col("region") == "Taipei",
    }
    return measures.catalog_measures(star_of(spark, root), ["category"], where)


def customer_measures(spark, root):
    return measures.customer_measures(enrich_users(spark, root), ["region"])


def prior_month_sales(spark, root):
    return measures.prior_month_sales(star_of(spark, root))


def top_products_by_sales(spark, root):
    return measures.top_products_by_sales(star_of(spark, root), None, 10)


def top_products_by_opportunity(spark, root):
    return measures.top_products_by_opportunity(star_of(spark, root), None, 10)


def overview_actions(spark, root):
    return measures.overview_actions(star_of(spark, root))


def product_actions(spark, root):
    return measures.product_actions(star_of(spark, root))


def segment_actions(spark, root):
    return measures.segment_actions(enrich_users(spark, root), _orders(spark, root))


def check_retail_row_rules(spark, root):
    from emporium.operators import quality

    return quality.check_retail_row_rules(_orders(spark, root), _products(spark, root), _users(spark, root))


# ---------------------------------------------------------------- SQL statements

_MINMAX = "CASE WHEN MAX({x}) OVER () = MIN({x}) OVER () THEN 0.0 ELSE ({x} - MIN({x}) OVER ()) / (MAX({x}) OVER () - MIN({x}) OVER ()) END"

HOT_SCORE_SQL = f"""
SELECT product_id, round_even(100 * (0.5 * {_MINMAX.format(x='ln(1 + sold_count)')}
                                     + 0.2 * {_MINMAX.format(x='rating')}
                                     + 0.3 * {_MINMAX.format(x='ln(1 + review_count)')}), 2) AS hot_score
FROM retail_products
"""

_BAND = """CASE WHEN price IS NULL THEN NULL WHEN price <= 100 THEN '0-100' WHEN price <= 300 THEN '101-300'
               WHEN price <= 500 THEN '301-500' ELSE '501+' END"""

PRICE_BAND_SQL = f"SELECT product_id, {_BAND} AS price_band FROM retail_products"

OPPORTUNITY_SCORE_SQL = f"""
WITH p AS (SELECT *, {_BAND} AS price_band FROM retail_products),
     q AS (SELECT *, COUNT(*) OVER (PARTITION BY category) AS category_count,
                  COUNT(*) OVER (PARTITION BY category, price_band) AS band_count FROM p)
SELECT product_id, price_band, category_count, band_count,
       round_even(100 * (0.65 * (0.65 * {_MINMAX.format(x='ln(1 + sold_count)')} + 0.35 * {_MINMAX.format(x='ln(1 + review_count)')})
                         + 0.35 * (1 - (0.55 * {_MINMAX.format(x='category_count')} + 0.45 * {_MINMAX.format(x='band_count')}))), 2)
       AS opportunity_score
FROM q
"""

MONTHLY_GROWTH_SQL = """
WITH m AS (SELECT strftime(order_date, '%Y-%m') AS month_key,
                  SUM(gross_amount) FILTER (WHERE status IN ('completed', 'refunded')) AS gmv,
                  COUNT(DISTINCT order_id) FILTER (WHERE status = 'completed') AS orders,
                  SUM(net_sales) AS net_sales, SUM(net_sales - cost) AS gross_profit
           FROM retail_orders GROUP BY 1)
SELECT month_key, gmv, orders, net_sales, gross_profit,
       gross_profit::DOUBLE / NULLIF(net_sales, 0)::DOUBLE AS gross_margin,
       net_sales::DOUBLE / NULLIF(orders, 0) AS aov,
       LAG(net_sales) OVER (ORDER BY month_key) AS prior_net_sales,
       (net_sales - LAG(net_sales) OVER (ORDER BY month_key))::DOUBLE
           / NULLIF(LAG(net_sales) OVER (ORDER BY month_key), 0)::DOUBLE AS mom_net_sales
FROM m
"""

MONTHLY_SALES_SQL = """
WITH m AS (SELECT strftime(order_date, '%Y-%m') AS month, SUM(net_sales) AS net_sales,
                  COUNT(DISTINCT order_id) AS orders, SUM(cost) AS cost, COUNT(DISTINCT user_id) AS users
           FROM retail_orders WHERE status = 'completed' GROUP BY 1)
SELECT month, net_sales, orders, cost, users, net_sales - cost AS gross_profit,
       net_sales::DOUBLE / NULLIF(orders, 0) AS aov,
       net_sales::DOUBLE / NULLIF(LAG(net_sales) OVER (ORDER BY month), 0)::DOUBLE - 1 AS mom
FROM m
"""

_PRODUCT_SALES = """SELECT product_id, SUM(net_sales) AS net_sales, CAST(SUM(quantity) AS BIGINT) AS units, SUM(cost) AS cost
                    FROM retail_orders WHERE status = 'completed' GROUP BY 1"""

PRODUCT_PERFORMANCE_SQL = f"""
WITH s AS ({_PRODUCT_SALES}), h AS ({HOT_SCORE_SQL}), o AS ({OPPORTUNITY_SCORE_SQL})
SELECT s.product_id, p.product_name, p.category, p.price, h.hot_score, o.opportunity_score,
       s.net_sales, s.units, s.cost, s.net_sales - s.cost AS gross_profit,
       (s.net_sales - s.cost)::DOUBLE / NULLIF(s.net_sales, 0)::DOUBLE AS gross_margin
FROM s JOIN retail_products p USING (product_id) JOIN h USING (product_id) JOIN o USING (product_id)
"""

PRODUCT_RANK_IN_CATEGORY_SQL = f"""
WITH s AS ({_PRODUCT_SALES}),
     j AS (SELECT p.category, s.product_id, p.product_name, s.net_sales, s.units
           FROM s JOIN retail_products p USING (product_id))
SELECT category, product_id, product_name, net_sales, units,
       CAST(DENSE_RANK() OVER (PARTITION BY category ORDER BY net_sales DESC) AS INTEGER) AS sales_rank,
       SUM(net_sales) OVER (PARTITION BY category ORDER BY net_sales DESC, product_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE
         / NULLIF(SUM(net_sales) OVER (PARTITION BY category), 0)::DOUBLE AS cumulative_share
FROM j
"""

CATEGORY_PROFIT_SQL = """
SELECT p.category, SUM(o.net_sales) AS net_sales, SUM(o.net_sales - o.cost) AS gross_profit,
       SUM(o.net_sales - o.cost)::DOUBLE / NULLIF(SUM(o.net_sales), 0)::DOUBLE AS gross_margin,
       CAST(SUM(o.quantity) AS BIGINT) AS units
FROM retail_orders o JOIN retail_products p USING (product_id) WHERE o.status = 'completed' GROUP BY 1
"""

REPEAT_RATE_WINDOW_SQL = """
WITH u AS (SELECT user_id, COUNT(DISTINCT order_id) AS n FROM retail_orders
           WHERE status = 'completed' AND order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY 1)
SELECT COUNT(*) AS purchasing_users, COUNT(*) FILTER (WHERE n >= 2) AS repeat_users,
       (COUNT(*) FILTER (WHERE n >= 2))::DOUBLE / NULLIF(COUNT(*), 0) AS repeat_rate FROM u
"""

_RFM_BASE = """SELECT user_id, MAX(order_date) AS last_order,
                      CAST(date_diff('day', MAX(order_date), DATE '2025-12-31') AS INTEGER) AS recency,
                      COUNT(DISTINCT order_id) AS frequency, SUM(net_sales) AS monetary
               FROM retail_orders WHERE status = 'completed' GROUP BY user_id"""

_RETAIL_SEGMENT = """CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'Champions' WHEN f_score >= 4 THEN 'Loyal'
                          WHEN r_score >= 4 AND f_score <= 2 THEN 'New & Promising'
                          WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
                          WHEN r_score <= 2 AND f_score <= 2 THEN 'Hibernating' ELSE 'Potential Loyalists' END"""

RFM_NTILE_SQL = f"""
WITH b AS ({_RFM_BASE}),
     t AS (SELECT *, 6 - NTILE(5) OVER (ORDER BY recency, user_id) AS r_score,
                  NTILE(5) OVER (ORDER BY frequency, user_id) AS f_score,
                  NTILE(5) OVER (ORDER BY monetary, user_id) AS m_score FROM b)
SELECT user_id, recency, frequency, monetary, CAST(r_score AS INTEGER) AS r_score, CAST(f_score AS INTEGER) AS f_score,
       CAST(m_score AS INTEGER) AS m_score, {_RETAIL_SEGMENT} AS rfm_segment FROM t
"""

_QB = "CASE WHEN n = 1 THEN 1 ELSE GREATEST(1, CAST(ceil(5.0 * ({r} - 1) / (n - 1)) AS INTEGER)) END"

RFM_QUANTILE_SQL = f"""
WITH b AS ({_RFM_BASE}),
     k AS (SELECT *, ROW_NUMBER() OVER (ORDER BY recency, user_id) AS rr, ROW_NUMBER() OVER (ORDER BY frequency, user_id) AS fr,
                  ROW_NUMBER() OVER (ORDER BY monetary, user_id) AS mr, COUNT(*) OVER () AS n FROM b),
     t AS (SELECT *, 6 - {_QB.format(r='rr')} AS r_score, {_QB.format(r='fr')} AS f_score, {_QB.format(r='mr')} AS m_score FROM k)
SELECT user_id, last_order, recency, frequency, monetary, CAST(r_score AS INTEGER) AS r_score,
       CAST(f_score AS INTEGER) AS f_score, CAST(m_score AS INTEGER) AS m_score, {_RETAIL_SEGMENT} AS rfm_segment FROM t
"""

RFM_SEGMENT_SUMMARY_SQL = f"""
SELECT rfm_segment, COUNT(*) AS users, SUM(monetary) AS revenue, AVG(frequency) AS avg_frequency
FROM ({RFM_QUANTILE_SQL}) GROUP BY 1
"""

ENRICH_USERS_SQL = f"""
WITH r AS ({RFM_QUANTILE_SQL}),
     j AS (SELECT u.user_id, u.age_group, u.region, u.register_date, u.acquisition_channel, u.repeat_propensity,
                  r.recency, r.frequency, r.monetary, r.r_score, r.f_score, r.m_score, r.rfm_segment,
                  CASE WHEN r.frequency IS NULL THEN 'No Purchase' WHEN r.frequency >= 2 THEN 'Repeat' ELSE 'New' END AS customer_type,
                  CASE WHEN r.rfm_segment IS NULL OR trim(r.rfm_segment) = '' THEN 'No Purchase / Unsegmented'
                       ELSE r.rfm_segment END AS segment_display
           FROM retail_users u LEFT JOIN r USING (user_id))
SELECT *, CASE segment_display WHEN 'Champions' THEN 'retain' WHEN 'Potential Loyalists' THEN 'drive repeat purchase'
                               WHEN 'New & Promising' THEN 'nurture' WHEN 'At Risk' THEN 'win back'
                               WHEN 'Hibernating' THEN 'low-cost reactivation' WHEN 'Loyal' THEN 'deepen membership'
                               ELSE 'nurture non-buyers' END AS action
FROM j
"""

CHANNEL_QUALITY_SQL = """
SELECT u.acquisition_channel, COUNT(DISTINCT o.user_id) AS buyers, SUM(o.net_sales) AS net_sales,
       SUM(o.net_sales)::DOUBLE / COUNT(DISTINCT o.user_id) AS revenue_per_buyer
FROM retail_orders o JOIN retail_users u USING (user_id) WHERE o.status = 'completed' GROUP BY 1
"""

THIN_MARGIN_PRODUCTS_SQL = f"""
WITH s AS ({_PRODUCT_SALES}),
     j AS (SELECT s.product_id, p.product_name, p.category, s.units,
                  (s.net_sales - s.cost)::DOUBLE / NULLIF(s.net_sales, 0)::DOUBLE AS margin
           FROM s JOIN retail_products p USING (product_id))
SELECT product_id, product_name, category, units, margin FROM j
WHERE units >= (SELECT AVG(units) FROM j) AND margin < 0.30
"""

_CALENDAR = """SELECT CAST(d AS DATE) AS date, CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS is_weekend,
                      CASE WHEN CAST(d AS DATE) IN (DATE '2025-02-14', DATE '2025-06-18', DATE '2025-09-09',
                                                    DATE '2025-11-11', DATE '2025-12-12') THEN 1 ELSE 0 END AS is_promotion,
                      strftime(d, '%Y-%m') AS month
               FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) g(d)"""

CALENDAR_UPLIFT_SQL = f"""
WITH c AS ({_CALENDAR}),
     d AS (SELECT order_date AS date, SUM(net_sales) AS net_sales FROM retail_orders WHERE status = 'completed' GROUP BY 1)
SELECT is_weekend, is_promotion, COUNT(*) AS days, SUM(d.net_sales) AS net_sales,
       SUM(d.net_sales)::DOUBLE / COUNT(*) AS avg_daily_net_sales
FROM c LEFT JOIN d USING (date) GROUP BY 1, 2
"""

PROMOTION_UPLIFT_SQL = f"""
WITH c AS ({_CALENDAR}),
     d AS (SELECT order_date AS date, SUM(net_sales) AS net_sales FROM retail_orders WHERE status = 'completed' GROUP BY 1),
     j AS (SELECT c.is_promotion, d.net_sales::DOUBLE AS v FROM d JOIN c USING (date)),
     m AS (SELECT COALESCE(AVG(v) FILTER (WHERE is_promotion = 1), 0.0) AS promotion_mean,
                  COALESCE(AVG(v) FILTER (WHERE is_promotion = 0), 1.0) AS baseline_mean FROM j)
SELECT promotion_mean, baseline_mean, promotion_mean / baseline_mean - 1 AS uplift FROM m
"""

PORTFOLIO_CONCENTRATION_SQL = f"""
WITH perf AS ({PRODUCT_PERFORMANCE_SQL}),
     top AS (SELECT net_sales FROM perf ORDER BY net_sales DESC, product_id LIMIT 20)
SELECT (SELECT SUM(net_sales) FROM top)::DOUBLE / NULLIF((SELECT SUM(net_sales) FROM perf), 0)::DOUBLE AS top_share,
       (SELECT SUM(gross_profit)::DOUBLE / NULLIF(SUM(net_sales), 0)::DOUBLE FROM perf) AS overall_margin,
       (SELECT COUNT(*) FROM retail_products) AS products,
       (SELECT COUNT(*) FROM ({OPPORTUNITY_SCORE_SQL}) WHERE opportunity_score >= 70) AS high_opportunity_products
"""

SALES_MEASURES_SQL = """
SELECT strftime(o.order_date, '%Y-%m') AS month, p.category,
       SUM(o.gross_amount) FILTER (WHERE o.status IN ('completed', 'refunded')) AS gmv,
       SUM(o.net_sales) FILTER (WHERE o.status = 'completed') AS net_sales,
       COUNT(DISTINCT o.order_id) FILTER (WHERE o.status = 'completed') AS orders,
       SUM(o.net_sales - o.cost) FILTER (WHERE o.status = 'completed') AS gross_profit,
       (SUM(o.net_sales - o.cost) FILTER (WHERE o.status = 'completed'))::DOUBLE
           / NULLIF(SUM(o.net_sales) FILTER (WHERE o.status = 'completed'), 0)::DOUBLE AS gross_margin,
       (SUM(o.net_sales) FILTER (WHERE o.status = 'completed'))::DOUBLE
           / NULLIF(COUNT(DISTINCT o.order_id) FILTER (WHERE o.status = 'completed'), 0) AS aov,
       COUNT(DISTINCT o.user_id) FILTER (WHERE o.status = 'completed') AS buyers,
       CAST(SUM(o.quantity) FILTER (WHERE o.status = 'completed') AS BIGINT) AS units
FROM retail_orders o JOIN retail_products p USING (product_id)
WHERE o.user_id IN (SELECT user_id FROM retail_users WHERE region = 'Taipei')
GROUP BY 1, 2
"""

FIXED_WINDOW_REPEAT_SQL = """
WITH u AS (SELECT p.category, o.user_id, COUNT(DISTINCT o.order_id) AS n
           FROM retail_orders o JOIN retail_products p USING (product_id)
           WHERE o.status = 'completed' AND o.order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
             AND p.category IN ('Skincare', 'Makeup')
           GROUP BY 1, 2)
SELECT category, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       (COUNT(*) FILTER (WHERE n >= 2))::DOUBLE / COUNT(*) AS repeat_rate
FROM u GROUP BY 1
"""

_SCORED = f"""SELECT p.*, h.hot_score, o.opportunity_score, o.price_band
              FROM retail_products p JOIN ({HOT_SCORE_SQL}) h USING (product_id) JOIN ({OPPORTUNITY_SCORE_SQL}) o USING (product_id)"""

CATALOG_MEASURES_SQL = f"""
SELECT category, COUNT(*) AS products, COUNT(*) FILTER (WHERE opportunity_score >= 70) AS high_opportunity_products,
       AVG(hot_score) AS avg_hot_score, AVG(opportunity_score) AS avg_opportunity_score
FROM ({_SCORED}) WHERE price_band = '101-300' GROUP BY 1
"""

CUSTOMER_MEASURES_SQL = f"""
SELECT region, COUNT(*) AS registered_users, COUNT(*) FILTER (WHERE customer_type = 'New') AS new_users,
       COUNT(*) FILTER (WHERE customer_type = 'Repeat') AS repeat_users,
       AVG(recency) AS avg_recency, AVG(frequency) AS avg_frequency, AVG(monetary::DOUBLE) AS avg_monetary
FROM ({ENRICH_USERS_SQL}) GROUP BY 1
"""

PRIOR_MONTH_SALES_SQL = f"""
WITH c AS ({_CALENDAR}),
     months AS (SELECT DISTINCT month FROM c),
     m AS (SELECT strftime(order_date, '%Y-%m') AS month, SUM(net_sales) AS net_sales FROM retail_orders
           WHERE status = 'completed' AND order_date IN (SELECT date FROM c) GROUP BY 1)
SELECT months.month, cur.net_sales, prev.net_sales AS prior_month_net_sales,
       (cur.net_sales - prev.net_sales)::DOUBLE / NULLIF(prev.net_sales, 0)::DOUBLE AS growth
FROM months LEFT JOIN m cur ON cur.month = months.month
LEFT JOIN m prev ON prev.month = strftime(CAST(months.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""

TOP_PRODUCTS_BY_SALES_SQL = """
WITH g AS (SELECT p.product_name, SUM(o.net_sales) AS net_sales, SUM(o.net_sales - o.cost) AS gross_profit
           FROM retail_orders o JOIN retail_products p USING (product_id) WHERE o.status = 'completed' GROUP BY 1),
     r AS (SELECT *, CAST(DENSE_RANK() OVER (ORDER BY net_sales DESC) AS INTEGER) AS sales_rank FROM g)
SELECT * FROM r WHERE sales_rank <= 10
"""

TOP_PRODUCTS_BY_OPPORTUNITY_SQL = f"""
WITH g AS (SELECT product_name, AVG(opportunity_score) AS avg_opportunity_score, AVG(hot_score) AS avg_hot_score
           FROM ({_SCORED}) GROUP BY 1),
     r AS (SELECT *, CAST(DENSE_RANK() OVER (ORDER BY avg_opportunity_score DESC) AS INTEGER) AS opportunity_rank FROM g)
SELECT * FROM r WHERE opportunity_rank <= 10
"""

OVERVIEW_ACTIONS_SQL = """
WITH o AS (SELECT o.*, p.category, strftime(o.order_date, '%Y-%m') AS month FROM retail_orders o
           JOIN retail_products p USING (product_id)),
     m AS (SELECT month, SUM(net_sales) FILTER (WHERE status = 'completed') AS net_sales FROM o GROUP BY 1),
     c AS (SELECT category, SUM(net_sales) FILTER (WHERE status = 'completed') AS net_sales,
                  (SUM(net_sales - cost) FILTER (WHERE status = 'completed'))::DOUBLE
                      / NULLIF(SUM(net_sales) FILTER (WHERE status = 'completed'), 0)::DOUBLE AS gross_margin
           FROM o GROUP BY 1 HAVING SUM(net_sales) FILTER (WHERE status = 'completed') > 0)
SELECT (SELECT month FROM m ORDER BY net_sales DESC NULLS LAST, month LIMIT 1) AS best_month,
       (SELECT net_sales FROM m ORDER BY net_sales DESC NULLS LAST, month LIMIT 1) AS best_month_net_sales,
       (SELECT category FROM c ORDER BY net_sales DESC, category LIMIT 1) AS top_category,
       (SELECT category FROM c ORDER BY gross_margin, category LIMIT 1) AS lowest_margin_category,
       (SELECT gross_margin FROM c ORDER BY gross_margin, category LIMIT 1) AS lowest_margin,
       (SELECT SUM(gross_amount) FILTER (WHERE status IN ('completed', 'refunded'))
               - SUM(net_sales) FILTER (WHERE status = 'completed') FROM o) AS gmv_net_gap
"""

PRODUCT_ACTIONS_SQL = f"""
WITH s AS ({_PRODUCT_SALES}),
     j AS (SELECT p.product_id, p.product_name, p.opportunity_score, p.hot_score, COALESCE(s.net_sales, 0) AS net_sales,
                  (s.net_sales - s.cost)::DOUBLE / NULLIF(s.net_sales, 0)::DOUBLE AS gross_margin
           FROM ({_SCORED}) p LEFT JOIN s USING (product_id)),
     top AS (SELECT * FROM j ORDER BY net_sales DESC, product_id LIMIT 10)
SELECT * FROM (SELECT 'headline' AS role, * FROM j ORDER BY opportunity_score DESC, hot_score DESC, product_id LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'invest', * FROM j WHERE opportunity_score >= 70
                         ORDER BY opportunity_score DESC, net_sales DESC, product_id LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'optimise', * FROM top ORDER BY gross_margin NULLS LAST, net_sales DESC, product_id LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'watch', * FROM j WHERE opportunity_score < 70
                         ORDER BY hot_score DESC, opportunity_score DESC, product_id LIMIT 1)
"""

SEGMENT_ACTIONS_SQL = f"""
WITH e AS ({ENRICH_USERS_SQL}),
     g(rfm_segment, action_group) AS (VALUES ('Champions', 'maintain'), ('Loyal', 'maintain'),
        ('Potential Loyalists', 'grow'), ('New & Promising', 'grow'), ('At Risk', 'recover'), ('Hibernating', 'recover'))
SELECT g.rfm_segment, g.action_group, (SELECT COUNT(*) FROM e WHERE e.rfm_segment = g.rfm_segment) AS users,
       CASE WHEN g.rfm_segment = 'Champions' THEN
            (SELECT SUM(net_sales) FROM retail_orders WHERE status = 'completed'
               AND user_id IN (SELECT user_id FROM e WHERE rfm_segment = 'Champions')) END AS net_sales
FROM g
"""
