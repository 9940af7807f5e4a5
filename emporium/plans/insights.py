"""Marketplace investigations over a folder of stored source tables, each with SQL of the same result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import buying, geography, marts
from emporium.plans import marketplace
from emporium.sources.tables import read_table


def dim_geography(spark: SparkSession, root: str) -> DataFrame:
    """One place and point for each postal prefix."""
    return geography.dim_geography(read_table(spark, root, "geolocation"))


def delivery_experience(spark: SparkSession, root: str) -> DataFrame:
    """Distance, delivery time, lateness, freight and ratings of each route between states."""
    names = ("mkt_orders", "order_items", "order_reviews", "mkt_customers", "sellers")
    return geography.delivery_experience(*[read_table(spark, root, n) for n in names], dim_geography(spark, root))


def cohort_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Who orders a second time, by month and category of the first order."""
    return buying.cohort_conversion(*[read_table(spark, root, n) for n in ("mkt_orders", "mkt_customers", "order_items", "mkt_products")])


def category_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Whether a category's sales hang on a few sellers or products."""
    return buying.category_concentration(*[read_table(spark, root, n) for n in ("mkt_orders", "order_items", "mkt_products")])


def metric_sheet(spark: SparkSession, root: str) -> DataFrame:
    """What each published metric means and what it is now."""
    rest = [read_table(spark, root, n) for n in ("order_items", "order_reviews", "mkt_products")]
    return marts.metric_sheet(marketplace.rollup_of(spark, root), *rest)


_GEOGRAPHY = """
g AS (SELECT geolocation_zip_code_prefix AS zip_code_prefix, geolocation_lat AS lat, geolocation_lng AS lng,
             strip_accents(regexp_replace(lower(geolocation_city), '^\\s+|\\s+$', '', 'g')) AS city,
             geolocation_city AS raw, geolocation_state AS state FROM geolocation),
cities AS (SELECT zip_code_prefix, city, ROW_NUMBER() OVER (PARTITION BY zip_code_prefix ORDER BY COUNT(*) DESC, city) AS r
           FROM g WHERE city IS NOT NULL GROUP BY zip_code_prefix, city),
states AS (SELECT zip_code_prefix, state, ROW_NUMBER() OVER (PARTITION BY zip_code_prefix ORDER BY COUNT(*) DESC, state) AS r
           FROM g WHERE state IS NOT NULL GROUP BY zip_code_prefix, state),
kinds AS (SELECT zip_code_prefix, COUNT(*) AS n FROM (SELECT DISTINCT * FROM g) GROUP BY ALL),
geography AS (SELECT zip_code_prefix, COUNT(*) AS observations, COUNT(*) - ANY_VALUE(k.n) AS repeated_rows,
                     MEDIAN(lat) AS latitude, MEDIAN(lng) AS longitude, ANY_VALUE(c.city) AS representative_city,
                     ANY_VALUE(s.state) AS representative_state
              FROM g JOIN kinds k USING (zip_code_prefix)
              LEFT JOIN (SELECT * FROM cities WHERE r = 1) c USING (zip_code_prefix)
              LEFT JOIN (SELECT * FROM states WHERE r = 1) s USING (zip_code_prefix) GROUP BY zip_code_prefix)
"""

DIM_GEOGRAPHY_SQL = f"WITH {_GEOGRAPHY} SELECT * FROM geography"

DELIVERY_EXPERIENCE_SQL = f"""
WITH {_GEOGRAPHY},
s AS (SELECT order_id, seller_id, SUM(freight_value) AS freight FROM order_items GROUP BY ALL),
t AS (SELECT s.order_id, s.seller_id, s.freight, l.seller_state, c.customer_state,
             CASE WHEN a.latitude + a.longitude + b.latitude + b.longitude IS NOT NULL THEN 6371 * acos(greatest(-1, least(1, sin(radians(a.latitude)) * sin(radians(b.latitude))
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * cos(radians(b.longitude - a.longitude))))) END AS km,
             epoch_us(o.order_delivered_customer_date - o.order_purchase_timestamp) / 86400e6 AS days,
             (o.order_delivered_customer_date::DATE > o.order_estimated_delivery_date::DATE)::INT AS late
      FROM s JOIN mkt_orders o ON o.order_id = s.order_id AND o.order_status = 'delivered'
      LEFT JOIN mkt_customers c USING (customer_id) LEFT JOIN sellers l ON l.seller_id = s.seller_id
      LEFT JOIN geography a ON a.zip_code_prefix = l.seller_zip_code_prefix
      LEFT JOIN geography b ON b.zip_code_prefix = c.customer_zip_code_prefix),
r AS (SELECT seller_state, customer_state, AVG(review_score) AS average_review_score,
             AVG((review_score <= 2)::INT) AS low_rating_rate FROM t JOIN order_reviews USING (order_id) GROUP BY ALL)
SELECT t.seller_state, t.customer_state, COUNT(*) AS shipments, SUM(freight) AS freight_value_brl, AVG(km) AS average_distance_km,
       AVG(days) AS average_delivery_days, AVG(late) AS late_rate, ANY_VALUE(average_review_score) AS average_review_score,
       ANY_VALUE(low_rating_rate) AS low_rating_rate
FROM t LEFT JOIN r ON r.seller_state IS NOT DISTINCT FROM t.seller_state AND r.customer_state IS NOT DISTINCT FROM t.customer_state
GROUP BY t.seller_state, t.customer_state
"""

COHORT_CONVERSION_SQL = """
WITH o AS (SELECT order_id, customer_unique_id, order_purchase_timestamp AS at,
                  ROW_NUMBER() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) AS r
           FROM mkt_orders JOIN mkt_customers USING (customer_id) WHERE order_status = 'delivered'),
     p AS (SELECT a.order_id, strftime(a.at, '%Y-%m') AS cohort_month, date_diff('day', a.at::DATE, b.at::DATE) AS days
           FROM o a LEFT JOIN o b ON b.customer_unique_id = a.customer_unique_id AND b.r = 2 WHERE a.r = 1),
     c AS (SELECT DISTINCT order_id, COALESCE(product_category_name, '__missing__') AS category_id
           FROM order_items JOIN mkt_products USING (product_id))
SELECT cohort_month, category_id, COUNT(*) AS customers, COUNT(days) AS converted_customers,
       COUNT(days) / COUNT(*) AS conversion_rate, AVG(days) AS average_days_to_second
FROM p JOIN c USING (order_id) GROUP BY cohort_month, category_id
"""

CATEGORY_CONCENTRATION_SQL = """
WITH t AS (SELECT COALESCE(product_category_name, '__missing__') AS category_id, seller_id, product_id, price
           FROM order_items JOIN mkt_products USING (product_id) JOIN mkt_orders USING (order_id) WHERE order_status = 'delivered'),
     s AS (SELECT category_id, seller_id, SUM(price) AS v, ROW_NUMBER() OVER (PARTITION BY category_id ORDER BY SUM(price) DESC, seller_id) AS r
           FROM t GROUP BY category_id, seller_id),
     p AS (SELECT category_id, product_id, SUM(price) AS v, ROW_NUMBER() OVER (PARTITION BY category_id ORDER BY SUM(price) DESC, product_id) AS r
           FROM t GROUP BY category_id, product_id),
     a AS (SELECT category_id, SUM(price) AS gmv, COUNT(DISTINCT seller_id) AS sellers, COUNT(DISTINCT product_id) AS products FROM t GROUP BY ALL)
SELECT category_id, gmv AS merchandise_gmv_brl, sellers, products, s.seller_id AS top_seller_id, s.v::DOUBLE / NULLIF(gmv, 0)::DOUBLE AS top_seller_share,
       p.product_id AS top_product_id, p.v::DOUBLE / NULLIF(gmv, 0)::DOUBLE AS top_product_share
FROM a JOIN (SELECT * FROM s WHERE r = 1) s USING (category_id) JOIN (SELECT * FROM p WHERE r = 1) p USING (category_id)
"""

METRIC_VALUES_SQL = f"""
WITH o AS ({marketplace.BUSINESS_OVERVIEW_SQL}), r AS ({marketplace.CUSTOMER_RFM_SQL}),
     m AS (SELECT AVG(recency_days) AS recency, AVG(frequency) AS frequency, AVG(monetary_value_brl) AS monetary FROM r),
     c AS (SELECT DISTINCT order_id, COALESCE(product_category_name, '__missing__') AS category
           FROM order_items JOIN mkt_products USING (product_id) JOIN mkt_orders USING (order_id) WHERE order_status = 'delivered'),
     l AS (SELECT AVG((review_score <= 2)::INT) AS low FROM order_reviews JOIN c USING (order_id))
SELECT v.name AS metric_name, as_of_date, v.value FROM o, m, l, LATERAL (VALUES
  ('orders', orders::DOUBLE), ('purchasing_customers', purchasing_customers), ('repeat_customers', repeat_customers),
  ('repeat_purchase_rate', repeat_purchase_rate), ('merchandise_gmv_brl', merchandise_gmv_brl), ('paid_value_brl', paid_value_brl),
  ('units_sold', units_sold), ('aov_brl', aov_brl), ('average_review_score', average_review_score), ('cancel_rate', cancel_rate),
  ('customer_recency_days', recency), ('customer_frequency', frequency), ('customer_monetary_value_brl', monetary), ('rfm_score', NULL),
  ('freight_ratio', freight_value_brl::DOUBLE / NULLIF(merchandise_gmv_brl, 0)), ('low_rating_rate', low)) v(name, value)
"""
