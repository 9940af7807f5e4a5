"""Quality checks and gates over a folder of stored source tables.

The warehouse and mart gates build the tables they check from the sources (or take
already built ones) and run every named check as one Spark job; a failed gate raises
``QualityGateError`` naming every failed check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import marts, quality, warehouse
from emporium.operators.contracts import CONTRACTS
from emporium.sources.tables import MARKETPLACE_SOURCES, marketplace, read_table

WAREHOUSE_KEYS = {
    "dim_customer": ["customer_unique_id"],
    "dim_product": ["product_id"],
    "dim_seller": ["seller_id"],
    "dim_date": ["date_key"],
    "bridge_customer_identity": ["customer_id"],
    "fact_orders": ["order_id"],
    "fact_order_items": ["order_id", "order_item_id"],
    "fact_payments": ["order_id", "payment_sequential"],
    "fact_reviews": ["review_key"],
}

WAREHOUSE_TABLES = list(WAREHOUSE_KEYS)


def materialize(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Compute each table once before several checks read it.

    Tables are checkpointed into ``spark.checkpoint.dir`` when one is set (lineage cut,
    safe against lost executors), else cached.
    """
    from emporium.operators.ranking import materialize as once

    return {n: once(df) for n, df in tables.items()}


def build_warehouse(s: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The nine warehouse tables as lazy plans over the source tables."""
    return {
        "dim_customer": warehouse.dim_customer(s["mkt_customers"], s["mkt_orders"]),
        "dim_product": warehouse.dim_product(s["mkt_products"], s["category_translation"]),
        "dim_seller": warehouse.dim_seller(s["sellers"], s["geolocation"]),
        "dim_date": warehouse.dim_date(s["mkt_orders"], s["order_items"], s["order_reviews"]),
        "bridge_customer_identity": warehouse.customer_identity_bridge(s["mkt_customers"], s["geolocation"]),
        "fact_orders": warehouse.fact_orders(
            s["mkt_orders"], s["mkt_customers"], s["order_items"], s["order_payments"], s["order_reviews"]
        ),
        "fact_order_items": warehouse.fact_order_items(s["order_items"]),
        "fact_payments": warehouse.fact_payments(s["order_payments"]),
        "fact_reviews": warehouse.fact_reviews(s["order_reviews"]),
    }


def check_source_inputs(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_source_inputs(spark, quality.read_present(spark, root, MARKETPLACE_SOURCES))


def check_unique_keys(spark, root):
    return quality.check_unique_keys(marketplace(spark, root))


def check_foreign_keys(spark, root):
    return quality.check_foreign_keys(marketplace(spark, root))


def check_amounts_and_scores(spark, root):
    s = marketplace(spark, root)
    return quality.check_amounts_and_scores(s["order_items"], s["order_payments"], s["order_reviews"])


def check_timestamps(spark, root):
    return quality.check_timestamps(marketplace(spark, root))


def check_warehouse_counts(spark, root):
    s = marketplace(spark, root)
    return quality.check_warehouse_counts(build_warehouse(s), s)


def check_identity_mapping(spark, root):
    s = marketplace(spark, root)
    return quality.check_identity_mapping(build_warehouse(s), s)


def check_status_values(spark, root):
    s = marketplace(spark, root)
    return quality.check_status_values(build_warehouse(s), s["mkt_orders"])


def check_date_coverage(spark, root):
    s = marketplace(spark, root)
    w = build_warehouse(s)
    return quality.check_date_coverage(w["dim_date"], s["mkt_orders"], s["order_items"], s["order_reviews"])


def check_join_fanout(spark, root):
    s = marketplace(spark, root)
    return quality.check_join_fanout(s["order_items"], s["mkt_orders"], s["mkt_products"], s["sellers"])


def validate_catalog(spark, root):
    return quality.validate_catalog(read_table(spark, root, "retail_products"))


def _keys_report(tables: dict[str, DataFrame], keys: dict[str, list[str]]) -> DataFrame:
    parts = [quality.key_stats(tables[t], k).select(F.lit(t).alias("table_name"), "*") for t, k in keys.items()]
    out = quality.union_all(parts)
    return out.withColumn(
        "status", quality.status_of((F.col("null_key_rows") == 0) & (F.col("duplicate_rows") == 0))
    )


def _orphans_report(relations) -> DataFrame:
    parts = [quality.orphan_counts(c, cc, p, pc).select(F.lit(n).alias("relation"), "*") for n, c, cc, p, pc in relations]
    out = quality.union_all(parts)
    return out.withColumn("status", quality.status_of(F.col("orphan_rows") == 0))


def warehouse_report(spark: SparkSession, s: dict[str, DataFrame | None], w: dict[str, DataFrame]) -> DataFrame:
    """The twelve warehouse checks as (check, status) rows."""
    q = quality
    inputs = q.check_source_inputs(spark, s)
    present = all(s.get(n) is not None for n in MARKETPLACE_SOURCES)
    rows = [q.summarize("ods_inputs_exist", inputs)]
    exists = all(w.get(t) is not None for t in WAREHOUSE_TABLES)
    rows.append(spark.range(1).select(F.lit("dwd_tables_exist").alias("check"), F.lit(q.PASSED if exists else q.FAILED).alias("status")))
    if not (present and exists):
        return q.union_all(rows)
    rows.append(q.summarize("primary_keys_unique", _keys_report(w, WAREHOUSE_KEYS)))
    fks = [
        ("bridge->dim_customer", w["bridge_customer_identity"], "customer_unique_id", w["dim_customer"], "customer_unique_id"),
        ("items->fact_orders", w["fact_order_items"], "order_id", w["fact_orders"], "order_id"),
        ("payments->fact_orders", w["fact_payments"], "order_id", w["fact_orders"], "order_id"),
        ("reviews->fact_orders", w["fact_reviews"], "order_id", w["fact_orders"], "order_id"),
        ("items->dim_product", w["fact_order_items"], "product_id", w["dim_product"], "product_id"),
        ("items->dim_seller", w["fact_order_items"], "seller_id", w["dim_seller"], "seller_id"),
        ("orders->dim_date", w["fact_orders"], "purchase_date_key", w["dim_date"], "date_key"),
    ]
    rows.append(q.summarize("foreign_keys_complete", _orphans_report(fks)))
    rows.append(q.summarize("source_row_counts", q.check_warehouse_counts(w, s)))
    ident = q.check_identity_mapping(w, s)
    rows.append(ident.where(F.col("check") == "bridge_mapping").select("check", "status"))
    rows.append(ident.where(F.col("check") == "review_source_mapping").select("check", "status"))
    grains = {k: WAREHOUSE_KEYS[k] for k in ("fact_order_items", "fact_payments", "fact_reviews")}
    rows.append(q.summarize("fact_grains", _keys_report(w, grains)))
    sv = q.check_status_values(w, s["mkt_orders"])
    rows.append(sv.where(F.col("check") == "status_set").select(F.lit("source_status_preserved").alias("check"), "status"))
    rows.append(sv.where(F.col("check") == "currency_brl").select("check", "status"))
    rows.append(q.summarize("date_range", q.check_date_coverage(w["dim_date"], s["mkt_orders"], s["order_items"], s["order_reviews"])))
    rows.append(q.summarize("gmv_join_safety", q.check_join_fanout(s["order_items"], s["mkt_orders"], s["mkt_products"], s["sellers"])))
    return q.union_all(rows)


def warehouse_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    s = quality.read_present(spark, root, MARKETPLACE_SOURCES)
    w = materialize(build_warehouse(s)) if all(v is not None for v in s.values()) else {}
    return quality.gate(warehouse_report(spark, s, w), "warehouse_quality_gate")


MART_KEYS = {
    "overview": [],
    "monthly": ["month_key"],
    "customer_rfm": ["customer_unique_id"],
    "segments": ["rfm_segment"],
    "category": ["category_id"],
    "metric_definitions": ["metric_name"],
}


def build_marts(spark: SparkSession, w: dict[str, DataFrame], s: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six marts as plans over the order rollup, which is computed once for all that read it."""
    rollup = marts.order_rollup(s["mkt_orders"], s["mkt_customers"], s["order_items"], s["order_payments"], s["order_reviews"])
    rollup = materialize({"rollup": rollup})["rollup"]
    rfm = marts.customer_rfm(rollup)
    return {
        "overview": marts.business_overview(rollup),
        "monthly": marts.monthly_performance(rollup),
        "customer_rfm": rfm,
        "segments": marts.customer_segments(rfm),
        "category": marts.category_performance(
            s["mkt_orders"], s["order_items"], s["order_reviews"], s["mkt_products"], s["category_translation"]
        ),
        "metric_definitions": marts.metric_definitions(spark),
    }


def mart_report(spark: SparkSession, w: dict[str, DataFrame], s: dict[str, DataFrame], m: dict[str, DataFrame]) -> DataFrame:
    """The fifteen mart checks as (check, status) rows."""
    q = quality

    def lit_row(name: str, ok: bool) -> DataFrame:
        return spark.range(1).select(F.lit(name).alias("check"), F.lit(q.PASSED if ok else q.FAILED).alias("status"))

    inputs = all(w.get(t) is not None for t in WAREHOUSE_TABLES)
    tables = all(m.get(t) is not None for t in MART_KEYS)
    rows = [lit_row("dwd_inputs_exist", inputs), lit_row("analytics_tables_exist", tables)]
    if not (inputs and tables):
        return q.union_all(rows)
    keyed = {t: k for t, k in MART_KEYS.items() if k}
    pk = _keys_report(m, keyed)
    one_overview = m["overview"].agg(F.count(F.lit(1)).alias("n")).select(q.status_of(F.col("n") == 1).alias("status"))
    rows.append(q.summarize("primary_keys_unique", pk.select("status").unionByName(one_overview)))
    fk = _orphans_report([("rfm->dim_customer", m["customer_rfm"], "customer_unique_id", w["dim_customer"], "customer_unique_id")])
    rows.append(q.summarize("foreign_keys_complete", fk))
    buyers = (
        w["fact_orders"].where(F.col("order_status") == warehouse.DELIVERED).select("customer_unique_id").distinct()
    )
    rfm_people = m["customer_rfm"].select("customer_unique_id")
    mismatch = buyers.exceptAll(rfm_people).unionByName(rfm_people.exceptAll(buyers))
    rows.append(
        mismatch.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("customer_unique_id_contract").alias("check"), q.status_of(F.col("n") == 0).alias("status")
        )
    )
    ro = q.reconcile_overview(m["overview"], s["mkt_orders"], s["mkt_customers"], s["order_items"], s["order_payments"], s["order_reviews"])
    rows.append(q.summarize("gmv_reconciliation", ro.where(F.col("metric") == "merchandise_gmv_brl")))
    rows.append(q.summarize("paid_value_reconciliation", ro.where(F.col("metric") == "paid_value_brl")))
    score_range = (
        m["overview"].select(F.col("average_review_score").alias("v"))
        .unionByName(m["monthly"].select(F.col("average_review_score").alias("v")))
        .unionByName(m["category"].select(F.col("average_review_score").alias("v")))
        .where(F.col("v").isNotNull())
        .select(q.status_of(F.col("v").between(1, 5)).alias("status"))
    )
    rows.append(
        q.summarize("review_score_range_and_reconciliation", ro.where(F.col("metric") == "average_review_score").select("status").unionByName(score_range))
    )
    rate = m["overview"].select(
        q.status_of(
            F.coalesce(
                F.col("repeat_purchase_rate").between(0, 1)
                & (F.abs(F.col("repeat_purchase_rate") - F.col("repeat_customers") / F.col("purchasing_customers")) <= 1e-9),
                F.col("purchasing_customers") == 0,
            )
        ).alias("status")
    )
    rows.append(q.summarize("repeat_rate_range_and_definition", rate.unionByName(ro.where(F.col("metric") == "repeat_purchase_rate").select("status"))))
    rr = q.reconcile_rollups(m["overview"], m["monthly"], m["category"], m["segments"], s["mkt_orders"])
    rows.append(q.summarize("monthly_reconciliation", rr.where(F.col("check").startswith("monthly_") | (F.col("check") == "month_count"))))
    rows.append(q.summarize("category_reconciliation", rr.where(F.col("check").startswith("category_"))))
    rows.append(q.summarize("segment_reconciliation", rr.where(F.col("check").startswith("segment_"))))
    freight = m["category"].select(
        q.status_of((F.col("freight_value_brl") >= 0) & (F.col("freight_ratio") >= 0)).alias("status")
    ).unionByName(rr.where(F.col("check") == "category_freight_value_brl").select("status"))
    rows.append(q.summarize("freight_ratio_nonnegative", freight))
    rows.append(q.summarize("rfm_grain_and_scores", q.check_rfm(m["customer_rfm"], s["mkt_orders"], s["mkt_customers"])))
    rows.append(
        m["metric_definitions"].agg(F.count_distinct("metric_name").alias("n")).select(
            F.lit("metric_definitions_complete").alias("check"), q.status_of(F.col("n") == 16).alias("status")
        )
    )
    return q.union_all(rows)


def mart_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    s = marketplace(spark, root)
    w = materialize(build_warehouse(s))
    return quality.gate(mart_report(spark, w, s, materialize(build_marts(spark, w, s))), "mart_quality_gate")


def reconcile_overview(spark, root):
    s = marketplace(spark, root)
    rollup = marts.order_rollup(s["mkt_orders"], s["mkt_customers"], s["order_items"], s["order_payments"], s["order_reviews"])
    return quality.reconcile_overview(
        marts.business_overview(rollup), s["mkt_orders"], s["mkt_customers"], s["order_items"], s["order_payments"], s["order_reviews"]
    )


def reconcile_rollups(spark, root):
    s = marketplace(spark, root)
    m = materialize(build_marts(spark, {}, s))
    return quality.reconcile_rollups(m["overview"], m["monthly"], m["category"], m["segments"], s["mkt_orders"])


def check_rfm(spark, root):
    s = marketplace(spark, root)
    m = build_marts(spark, {}, s)
    return quality.check_rfm(m["customer_rfm"], s["mkt_orders"], s["mkt_customers"])


CHECK_UNIQUE_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, {list(c.key)!r} AS key_columns,
               CAST(COALESCE(SUM(n) FILTER (WHERE {' OR '.join(f'{k} IS NULL' for k in c.key)}), 0) AS BIGINT) AS null_key_rows,
               CAST(COALESCE(SUM(n) FILTER (WHERE NOT ({' OR '.join(f'{k} IS NULL' for k in c.key)}) AND n > 1), 0) AS BIGINT) AS duplicate_rows,
               COUNT(*) FILTER (WHERE NOT ({' OR '.join(f'{k} IS NULL' for k in c.key)})) AS distinct_keys,
               CASE WHEN COALESCE(SUM(n) FILTER (WHERE {' OR '.join(f'{k} IS NULL' for k in c.key)}), 0) = 0
                     AND COALESCE(SUM(n) FILTER (WHERE NOT ({' OR '.join(f'{k} IS NULL' for k in c.key)}) AND n > 1), 0) = 0
                    THEN 'passed' ELSE 'failed' END AS status
        FROM (SELECT {', '.join(c.key)}, COUNT(*) AS n FROM {t} GROUP BY ALL)"""
    for t, c in CONTRACTS.items()
    if c.key
)

CHECK_JOIN_FANOUT_SQL = """
WITH b AS (SELECT COUNT(*) AS rows_before, COALESCE(SUM(price), 0) AS amount_before FROM order_items),
     a AS (SELECT COUNT(*) AS rows_after, COALESCE(SUM(i.price), 0) AS amount_after FROM order_items i
           JOIN mkt_orders o USING (order_id) JOIN mkt_products p USING (product_id) JOIN sellers s USING (seller_id))
SELECT rows_before, rows_after, amount_before, amount_after,
       CASE WHEN rows_before = rows_after AND abs(amount_before - amount_after) <= 1e-6 THEN 'passed' ELSE 'failed' END AS status
FROM b, a
"""

VALIDATE_CATALOG_SQL = """
WITH r AS (
  SELECT COUNT(*) FILTER (WHERE product_id IS NULL OR trim(product_id) = '') AS blank_product_id,
         COUNT(*) FILTER (WHERE product_name IS NULL OR trim(product_name) = '') AS blank_product_name,
         COUNT(*) FILTER (WHERE category IS NULL OR trim(category) = '') AS blank_category,
         (SELECT COALESCE(SUM(n), 0) FROM (SELECT product_id, COUNT(*) AS n FROM retail_products
                                           WHERE product_id IS NOT NULL GROUP BY 1) WHERE n > 1) AS duplicate_product_id,
         COUNT(*) FILTER (WHERE price IS NULL OR price <= 0) AS price_not_positive,
         COUNT(*) FILTER (WHERE rating IS NULL OR rating < 0.01 OR rating > 5) AS rating_out_of_range,
         COUNT(*) FILTER (WHERE review_count IS NULL OR review_count < 0) AS review_count_invalid,
         COUNT(*) FILTER (WHERE sold_count IS NULL OR sold_count < 0) AS sold_count_invalid,
         CASE WHEN COUNT(*) = 0 THEN 1 ELSE 0 END AS empty_catalog
  FROM retail_products),
 u AS (UNPIVOT r ON COLUMNS(*) INTO NAME rule VALUE violations)
SELECT rule, CAST(violations AS BIGINT) AS violations, CASE WHEN violations = 0 THEN 'passed' ELSE 'failed' END AS status,
       (SELECT MAX(violations) FROM u) = 0 AS passed_all
FROM u
"""
