"""Marketplace queries over a folder of stored source tables.

Each function takes ``(spark, root)``: ``root`` is the folder that holds
``<table>.parquet`` for every source. The ``*_SQL`` constants state the same results in
plain SQL over views named like the source tables; the test suite runs them in DuckDB
and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import marts, warehouse
from emporium.sources.tables import read_table, table_path


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def rollup_of(spark: SparkSession, root: str) -> DataFrame:
    o, c, i, p, r = _t(spark, root, "mkt_orders", "mkt_customers", "order_items", "order_payments", "order_reviews")
    return marts.order_rollup(o, c, i, p, r)


def order_rollup(spark: SparkSession, root: str) -> DataFrame:
    return rollup_of(spark, root)


def business_overview(spark: SparkSession, root: str) -> DataFrame:
    return marts.business_overview(rollup_of(spark, root))


def monthly_performance(spark: SparkSession, root: str) -> DataFrame:
    return marts.monthly_performance(rollup_of(spark, root))


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    return marts.customer_rfm(rollup_of(spark, root))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return marts.customer_segments(customer_rfm(spark, root))


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    o, i, r, p, t = _t(spark, root, "mkt_orders", "order_items", "order_reviews", "mkt_products", "category_translation")
    return marts.category_performance(o, i, r, p, t)


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    c, o = _t(spark, root, "mkt_customers", "mkt_orders")
    return warehouse.dim_customer(c, o)


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    p, t = _t(spark, root, "mkt_products", "category_translation")
    return warehouse.dim_product(p, t)


def dim_seller(spark: SparkSession, root: str) -> DataFrame:
    s, g = _t(spark, root, "sellers", "geolocation")
    return warehouse.dim_seller(s, g)


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    o, i, r = _t(spark, root, "mkt_orders", "order_items", "order_reviews")
    return warehouse.dim_date(o, i, r)


def customer_identity_bridge(spark: SparkSession, root: str) -> DataFrame:
    c, g = _t(spark, root, "mkt_customers", "geolocation")
    return warehouse.customer_identity_bridge(c, g)


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    o, c, i, p, r = _t(spark, root, "mkt_orders", "mkt_customers", "order_items", "order_payments", "order_reviews")
    return warehouse.fact_orders(o, c, i, p, r)


def fact_order_items(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.fact_order_items(read_table(spark, root, "order_items"))


def fact_payments(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.fact_payments(read_table(spark, root, "order_payments"))


def fact_reviews(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.fact_reviews(read_table(spark, root, "order_reviews"))


ORDER_ROLLUP_SQL = """
WITH it AS (SELECT order_id, COUNT(*) AS units_sold, SUM(price) AS gmv, SUM(freight_value) AS freight
            FROM order_items GROUP BY order_id),
     pay AS (SELECT order_id, SUM(payment_value) AS paid FROM order_payments GROUP BY order_id),
     rev AS (SELECT order_id, SUM(review_score) AS rsum, COUNT(*) AS rcnt FROM order_reviews GROUP BY order_id)
SELECT o.order_id, c.customer_unique_id, o.order_status, o.order_purchase_timestamp,
       CAST(COALESCE(it.units_sold, 0) AS BIGINT) AS units_sold,
       COALESCE(it.gmv, 0) AS merchandise_gmv_brl,
       COALESCE(it.freight, 0) AS freight_value_brl,
       COALESCE(pay.paid, 0) AS paid_value_brl,
       CAST(COALESCE(rev.rsum, 0) AS BIGINT) AS review_score_sum,
       CAST(COALESCE(rev.rcnt, 0) AS BIGINT) AS review_count
FROM mkt_orders o
LEFT JOIN mkt_customers c ON c.customer_id = o.customer_id
LEFT JOIN it ON it.order_id = o.order_id
LEFT JOIN pay ON pay.order_id = o.order_id
LEFT JOIN rev ON rev.order_id = o.order_id
"""

BUSINESS_OVERVIEW_SQL = f"""
WITH r AS ({ORDER_ROLLUP_SQL}),
     d AS (SELECT * FROM r WHERE order_status = 'delivered'),
     p AS (SELECT customer_unique_id, COUNT(*) AS n FROM d WHERE customer_unique_id IS NOT NULL GROUP BY 1)
SELECT CAST((SELECT MAX(CAST(order_purchase_timestamp AS DATE)) FROM d) + INTERVAL 1 DAY AS DATE) AS as_of_date,
       (SELECT COUNT(*) FROM r) AS total_placed_orders,
       (SELECT COUNT(*) FROM d) AS orders,
       (SELECT COUNT(*) FROM p) AS purchasing_customers,
       (SELECT COUNT(*) FROM p WHERE n >= 2) AS repeat_customers,
       (SELECT COUNT(*) FROM p WHERE n >= 2)::DOUBLE / NULLIF((SELECT COUNT(*) FROM p), 0) AS repeat_purchase_rate,
       (SELECT COALESCE(SUM(merchandise_gmv_brl), 0) FROM d) AS merchandise_gmv_brl,
       (SELECT COALESCE(SUM(paid_value_brl), 0) FROM d) AS paid_value_brl,
       (SELECT CAST(COALESCE(SUM(units_sold), 0) AS BIGINT) FROM d) AS units_sold,
       (SELECT COALESCE(SUM(freight_value_brl), 0) FROM d) AS freight_value_brl,
       (SELECT SUM(merchandise_gmv_brl)::DOUBLE / NULLIF(COUNT(*), 0) FROM d) AS aov_brl,
       (SELECT SUM(review_score_sum)::DOUBLE / NULLIF(SUM(review_count), 0) FROM d) AS average_review_score,
       (SELECT COUNT(*) FROM r WHERE order_status = 'canceled') AS canceled_orders,
       (SELECT COUNT(*) FILTER (WHERE order_status = 'canceled')::DOUBLE / NULLIF(COUNT(*), 0) FROM r) AS cancel_rate
"""

MONTHLY_PERFORMANCE_SQL = f"""
WITH r AS ({ORDER_ROLLUP_SQL})
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month_key,
       COUNT(*) AS total_placed_orders,
       COUNT(*) FILTER (WHERE order_status = 'delivered') AS orders,
       COUNT(DISTINCT customer_unique_id) FILTER (WHERE order_status = 'delivered') AS purchasing_customers,
       COALESCE(SUM(merchandise_gmv_brl) FILTER (WHERE order_status = 'delivered'), 0) AS merchandise_gmv_brl,
       COALESCE(SUM(paid_value_brl) FILTER (WHERE order_status = 'delivered'), 0) AS paid_value_brl,
       CAST(COALESCE(SUM(units_sold) FILTER (WHERE order_status = 'delivered'), 0) AS BIGINT) AS units_sold,
       COALESCE(SUM(freight_value_brl) FILTER (WHERE order_status = 'delivered'), 0) AS freight_value_brl,
       CASE WHEN COUNT(*) FILTER (WHERE order_status = 'delivered') = 0 THEN 0.0
            ELSE SUM(merchandise_gmv_brl) FILTER (WHERE order_status = 'delivered')::DOUBLE
                 / COUNT(*) FILTER (WHERE order_status = 'delivered') END AS aov_brl,
       SUM(review_score_sum) FILTER (WHERE order_status = 'delivered')::DOUBLE
           / NULLIF(SUM(review_count) FILTER (WHERE order_status = 'delivered'), 0) AS average_review_score,
       COUNT(*) FILTER (WHERE order_status = 'canceled') AS canceled_orders,
       COUNT(*) FILTER (WHERE order_status = 'canceled')::DOUBLE / COUNT(*) AS cancel_rate
FROM r GROUP BY 1
"""

CUSTOMER_RFM_SQL = f"""
WITH r AS ({ORDER_ROLLUP_SQL}),
     d AS (SELECT * FROM r WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL),
     a AS (SELECT MAX(CAST(order_purchase_timestamp AS DATE)) + INTERVAL 1 DAY AS as_of_date FROM d),
     b AS (SELECT customer_unique_id, MAX(CAST(order_purchase_timestamp AS DATE)) AS last_purchase_date,
                  COUNT(*) AS frequency, SUM(merchandise_gmv_brl) AS monetary_value_brl
           FROM d GROUP BY 1),
     x AS (SELECT b.*, CAST(a.as_of_date AS DATE) AS as_of_date,
                  CAST(date_diff('day', b.last_purchase_date, CAST(a.as_of_date AS DATE)) AS INTEGER) AS recency_days
           FROM b CROSS JOIN a),
     k AS (SELECT x.*, RANK() OVER (ORDER BY recency_days DESC) AS rr,
                  RANK() OVER (ORDER BY monetary_value_brl ASC) AS mr,
                  COUNT(*) OVER () AS n FROM x),
     s AS (SELECT k.*,
                  CASE WHEN n = 1 THEN 1 ELSE LEAST(5, (rr - 1) * 5 // (n - 1) + 1) END AS r_score,
                  LEAST(frequency, 5) AS f_score,
                  CASE WHEN n = 1 THEN 1 ELSE LEAST(5, (mr - 1) * 5 // (n - 1) + 1) END AS m_score
           FROM k)
SELECT customer_unique_id, as_of_date, last_purchase_date, recency_days, frequency, monetary_value_brl,
       frequency AS orders_per_customer, CASE WHEN frequency >= 2 THEN 1 ELSE 0 END AS is_repeat_customer,
       r_score, f_score, m_score, 100 * r_score + 10 * f_score + m_score AS rfm_score,
       CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
            WHEN r_score >= 3 AND f_score >= 4 THEN 'Loyal Customers'
            WHEN r_score >= 4 AND f_score BETWEEN 2 AND 3 THEN 'Potential Loyalists'
            WHEN r_score >= 4 AND f_score = 1 THEN 'New Customers'
            WHEN m_score >= 4 AND f_score >= 2 THEN 'Big Spenders'
            WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
            WHEN r_score <= 2 AND f_score <= 2 THEN 'Hibernating'
            ELSE 'Needs Attention' END AS rfm_segment
FROM s
"""

CUSTOMER_SEGMENTS_SQL = f"""
WITH f AS ({CUSTOMER_RFM_SQL})
SELECT rfm_segment, COUNT(*) AS customers, COUNT(*) FILTER (WHERE is_repeat_customer = 1) AS repeat_customers,
       (COUNT(*) FILTER (WHERE is_repeat_customer = 1))::DOUBLE / COUNT(*) AS repeat_purchase_rate,
       AVG(recency_days) AS average_recency_days, AVG(frequency) AS average_frequency,
       SUM(monetary_value_brl) AS total_monetary_value_brl, AVG(monetary_value_brl::DOUBLE) AS average_monetary_value_brl,
       COUNT(*)::DOUBLE / SUM(COUNT(*)) OVER () AS customer_share
FROM f GROUP BY rfm_segment
"""

DIM_PRODUCT_SQL = """
SELECT p.product_id, p.product_category_name AS category_pt, t.product_category_name_english AS category_en,
       CASE WHEN p.product_category_name IS NULL OR trim(p.product_category_name, ' ') = '' THEN 'missing'
            WHEN t.product_category_name IS NULL THEN 'untranslated' ELSE 'translated' END AS category_translation_status,
       p.product_name_lenght AS product_name_length, p.product_description_lenght AS product_description_length,
       p.product_photos_qty, p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
FROM mkt_products p LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
"""

CATEGORY_PERFORMANCE_SQL = f"""
WITH dp AS ({DIM_PRODUCT_SQL}),
     it AS (SELECT i.order_id, i.price, i.freight_value, dp.category_pt, dp.category_en, dp.category_translation_status,
                   COALESCE(dp.category_pt, '__missing__') AS category_id
            FROM order_items i JOIN mkt_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
            LEFT JOIN dp ON dp.product_id = i.product_id),
     s AS (SELECT category_id, ANY_VALUE(category_pt) AS category_pt, ANY_VALUE(category_en) AS category_en,
                  ANY_VALUE(category_translation_status) AS category_translation_status,
                  COUNT(DISTINCT order_id) AS orders, COUNT(*) AS units_sold, SUM(price) AS merchandise_gmv_brl,
                  AVG(price::DOUBLE) AS average_item_price_brl, SUM(freight_value) AS freight_value_brl
           FROM it GROUP BY 1),
     pr AS (SELECT DISTINCT order_id, category_id FROM it),
     rv AS (SELECT pr.category_id, AVG(r.review_score) AS average_review_score,
                   AVG(CASE WHEN r.review_score <= 2 THEN 1.0 ELSE 0.0 END) AS low_rating_rate
            FROM pr JOIN order_reviews r ON r.order_id = pr.order_id GROUP BY 1)
SELECT s.category_id, s.category_pt, s.category_en,
       COALESCE(s.category_en, s.category_pt, 'Uncategorized') AS category_display_name,
       s.category_translation_status, s.orders, s.units_sold, s.merchandise_gmv_brl, s.average_item_price_brl,
       s.freight_value_brl,
       CASE WHEN s.merchandise_gmv_brl = 0 THEN 0.0 ELSE s.freight_value_brl::DOUBLE / s.merchandise_gmv_brl::DOUBLE END AS freight_ratio,
       rv.average_review_score, rv.low_rating_rate
FROM s LEFT JOIN rv ON rv.category_id = s.category_id
"""

GEO_FLAG_SQL = """CASE WHEN {p} IN (SELECT geolocation_zip_code_prefix FROM geolocation
                                    WHERE geolocation_zip_code_prefix IS NOT NULL)
                  THEN 'matched' ELSE 'unmatched' END AS geography_match_status"""

DIM_SELLER_SQL = f"""
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state,
       {GEO_FLAG_SQL.format(p='seller_zip_code_prefix')}
FROM sellers
"""

CUSTOMER_IDENTITY_BRIDGE_SQL = f"""
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       {GEO_FLAG_SQL.format(p='customer_zip_code_prefix')}
FROM mkt_customers
"""

DIM_CUSTOMER_SQL = """
WITH rec AS (SELECT c.*, o.last_ts, o.first_ts, COALESCE(o.n, 0) AS n, COALESCE(o.nd, 0) AS nd
             FROM mkt_customers c LEFT JOIN (
                SELECT customer_id, MAX(order_purchase_timestamp) AS last_ts, MIN(order_purchase_timestamp) AS first_ts,
                       COUNT(*) AS n, COUNT(*) FILTER (WHERE order_status = 'delivered') AS nd
                FROM mkt_orders GROUP BY 1) o ON o.customer_id = c.customer_id),
     pick AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_unique_id
                                           ORDER BY last_ts DESC NULLS LAST, customer_id) AS k FROM rec)
SELECT customer_unique_id,
       MAX(customer_zip_code_prefix) FILTER (WHERE k = 1) AS preferred_customer_zip_code_prefix,
       MAX(customer_city) FILTER (WHERE k = 1) AS preferred_customer_city,
       MAX(customer_state) FILTER (WHERE k = 1) AS preferred_customer_state,
       COUNT(*) AS customer_record_count,
       CAST(MIN(first_ts) AS DATE) AS first_order_date, CAST(MAX(last_ts) AS DATE) AS last_order_date,
       CAST(SUM(n) AS BIGINT) AS total_order_count, CAST(SUM(nd) AS BIGINT) AS delivered_order_count
FROM pick GROUP BY customer_unique_id
"""

_DATES_SQL = """
SELECT CAST(d AS DATE) AS d FROM (
  SELECT order_purchase_timestamp AS d FROM mkt_orders UNION ALL SELECT order_approved_at FROM mkt_orders
  UNION ALL SELECT order_delivered_carrier_date FROM mkt_orders UNION ALL SELECT order_delivered_customer_date FROM mkt_orders
  UNION ALL SELECT order_estimated_delivery_date FROM mkt_orders UNION ALL SELECT shipping_limit_date FROM order_items
  UNION ALL SELECT review_creation_date FROM order_reviews UNION ALL SELECT review_answer_timestamp FROM order_reviews)
WHERE d IS NOT NULL
"""

DIM_DATE_SQL = f"""
WITH b AS (SELECT MIN(d) AS lo, MAX(d) AS hi FROM ({_DATES_SQL})),
     s AS (SELECT CAST(g.generate_series AS DATE) AS calendar_date FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) g)
SELECT CAST(strftime(calendar_date, '%Y%m%d') AS INTEGER) AS date_key, calendar_date,
       year(calendar_date) AS year, 'Q' || quarter(calendar_date) AS quarter, strftime(calendar_date, '%Y-%m') AS month,
       month(calendar_date) AS month_number, CAST(strftime(calendar_date, '%W') AS INTEGER) AS week,
       isodow(calendar_date) AS weekday, CASE WHEN isodow(calendar_date) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM s
"""

FACT_ORDERS_SQL = """
SELECT o.order_id, o.customer_id, c.customer_unique_id, o.order_status,
       o.order_purchase_timestamp AS purchase_timestamp, o.order_approved_at AS approved_timestamp,
       o.order_delivered_carrier_date AS delivered_carrier_timestamp, o.order_delivered_customer_date AS delivered_timestamp,
       o.order_estimated_delivery_date AS estimated_delivery_timestamp,
       CAST(strftime(o.order_purchase_timestamp, '%Y%m%d') AS INTEGER) AS purchase_date_key,
       COALESCE(i.n, 0) AS item_count, COALESCE(p.n, 0) AS payment_record_count, COALESCE(r.n, 0) AS review_record_count,
       CASE WHEN i.n > 0 THEN 1 ELSE 0 END AS has_items, CASE WHEN p.n > 0 THEN 1 ELSE 0 END AS has_payment,
       CASE WHEN r.n > 0 THEN 1 ELSE 0 END AS has_review
FROM mkt_orders o JOIN mkt_customers c ON c.customer_id = o.customer_id
LEFT JOIN (SELECT order_id, COUNT(*) AS n FROM order_items GROUP BY 1) i ON i.order_id = o.order_id
LEFT JOIN (SELECT order_id, COUNT(*) AS n FROM order_payments GROUP BY 1) p ON p.order_id = o.order_id
LEFT JOIN (SELECT order_id, COUNT(*) AS n FROM order_reviews GROUP BY 1) r ON r.order_id = o.order_id
"""

FACT_ORDER_ITEMS_SQL = """
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price AS price_brl,
       freight_value AS freight_value_brl, 'BRL' AS currency_code FROM order_items
"""

FACT_PAYMENTS_SQL = """
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value AS payment_value_brl,
       'BRL' AS currency_code FROM order_payments
"""

FACT_REVIEWS_SQL = """
SELECT review_id || ':' || order_id AS review_key, review_id AS source_review_id, order_id, review_score,
       review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp FROM order_reviews
"""


def category_leaders(spark: SparkSession, root: str, min_orders: int = 1000) -> DataFrame:
    from emporium.operators import measures

    return measures.category_leaders(category_performance(spark, root), None, min_orders)


def mart_measures(spark: SparkSession, root: str) -> DataFrame:
    from emporium.operators import measures
    from emporium.operators.ranking import materialize

    rollup = materialize(rollup_of(spark, root))  # three marts read it
    return measures.mart_measures(
        marts.business_overview(rollup),
        marts.monthly_performance(rollup),
        category_performance(spark, root),
        marts.customer_rfm(rollup),
    )


def streaming_monthly_performance(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The monthly mart kept current from a stream of the stored orders."""
    from emporium.plans.profiles import default_output
    from emporium.streaming.monthly import streaming_monthly_performance as run

    c, i, p, r = _t(spark, root, "mkt_customers", "order_items", "order_payments", "order_reviews")
    # A stream reads folders or globs; the braces match the table both as one file and as a folder of files.
    orders = table_path(root, "{mkt_orders}")
    return run(spark, orders, "*.parquet", c, i, p, r, out or default_output(spark, "order-stream"))


CATEGORY_LEADERS_SQL = f"""
WITH c AS ({CATEGORY_PERFORMANCE_SQL})
SELECT * FROM (SELECT 'top_gmv' AS leader, category_id, category_display_name, merchandise_gmv_brl::DOUBLE AS value
               FROM c ORDER BY merchandise_gmv_brl DESC, category_display_name LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'worst_low_rating', category_id, category_display_name, low_rating_rate FROM c
               WHERE orders >= 1000 AND low_rating_rate IS NOT NULL
               ORDER BY low_rating_rate DESC, category_display_name LIMIT 1)
"""
