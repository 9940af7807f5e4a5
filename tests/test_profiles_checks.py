import os

import pandas as pd
import pytest

from emporium.plans import checks as ck
from emporium.plans import profiles as pf
from emporium.sources.tables import MARKETPLACE_SOURCES
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    ("profile_cardinality", pf.profile_cardinality, pf.PROFILE_CARDINALITY_SQL),
    ("unmatched_categories", pf.unmatched_categories, pf.UNMATCHED_CATEGORIES_SQL),
    ("profile_relations", pf.profile_relations, pf.PROFILE_RELATIONS_SQL),
    ("check_unique_keys", ck.check_unique_keys, ck.CHECK_UNIQUE_KEYS_SQL),
    ("check_join_fanout", ck.check_join_fanout, ck.CHECK_JOIN_FANOUT_SQL),
    ("validate_catalog", ck.validate_catalog, ck.VALIDATE_CATALOG_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, name, fn, sql, scale):
    root = os.path.join(data_root(), scale)
    assert_same(fn(spark, root), duck(root), sql)


def test_profile_columns_brute_force(spark):
    root = os.path.join(data_root(), "odd")
    got = {(r.table_name, r.column_name): r for r in pf.profile_columns(spark, root).collect()}
    approx = {(r.table_name, r.column_name): r for r in pf.profile_columns_approx(spark, root).collect()}
    for t in MARKETPLACE_SOURCES:
        df = pd.read_parquet(os.path.join(root, f"{t}.parquet"))
        for i, c in enumerate(df.columns):
            r = got[(t, c)]
            assert r.position == i + 1
            assert r.missing == int(df[c].isna().sum()) or df[c].dtype.kind == "f"
            exact = df[c].dropna().nunique()
            assert r.distinct_values == exact, (t, c)
            a = approx[(t, c)].distinct_estimate
            if exact <= 100:
                assert a == exact
            else:
                assert abs(a - exact) <= 0.05 * exact


def test_quality_gates_pass_on_clean_data(spark, sf001):
    assert {r.status for r in ck.warehouse_quality_gate(spark, sf001).collect()} == {"passed"}
    assert {r.status for r in ck.mart_quality_gate(spark, sf001).collect()} == {"passed"}


def test_unique_key_check_catches_injected_duplicate(spark, sf001):
    from emporium.operators import quality
    from emporium.sources.tables import marketplace

    t = marketplace(spark, sf001)
    t["mkt_orders"] = t["mkt_orders"].unionByName(t["mkt_orders"].limit(1))
    rep = {r.table_name: r for r in quality.check_unique_keys(t).collect()}
    assert rep["mkt_orders"].status == "failed"
    assert rep["mkt_orders"].duplicate_rows == 2


def test_foreign_key_check_reports_orphans(spark, sf001):
    from pyspark.sql import functions as F

    from emporium.operators import quality
    from emporium.sources.tables import marketplace

    t = marketplace(spark, sf001)
    t["order_items"] = t["order_items"].withColumn(
        "seller_id", F.when(F.col("order_item_id") == 1, F.lit("zz-missing")).otherwise(F.col("seller_id"))
    )
    rep = {r.relation: r for r in quality.check_foreign_keys(t).collect()}
    bad = rep["order_items.seller_id->sellers.seller_id"]
    assert bad.status == "failed" and bad.sample_orphans == ["zz-missing"]


def test_catalog_rules_each_catch_their_fault(spark):
    from emporium.operators import quality

    # Made-up catalogue rows, each breaking one rule.
    rows = [
        ("P1", "ok", "Skincare", 10.0, 4.0, 1, 1),
        (" ", "blank id", "Skincare", 10.0, 4.0, 1, 1),
        ("P2", "", "Skincare", 10.0, 4.0, 1, 1),
        ("P3", "no category", "\t", 10.0, 4.0, 1, 1),
        ("P1", "duplicate id", "Skincare", 10.0, 4.0, 1, 1),
        ("P4", "free", "Skincare", 0.0, 4.0, 1, 1),
        ("P5", "bad rating", "Skincare", 10.0, 5.5, 1, 1),
        ("P6", "negative reviews", "Skincare", 10.0, 4.0, -1, 1),
        ("P7", "no sales count", "Skincare", 10.0, 4.0, 1, None),
    ]
    df = spark.createDataFrame(rows, "product_id string, product_name string, category string, price double, rating double, review_count int, sold_count int")
    got = {r.rule: r.violations for r in quality.validate_catalog(df).collect()}
    assert got == {
        "blank_product_id": 1, "blank_product_name": 1, "blank_category": 1, "duplicate_product_id": 2,
        "price_not_positive": 1, "rating_out_of_range": 1, "review_count_invalid": 1, "sold_count_invalid": 1,
        "empty_catalog": 0,
    }
    empty = {r.rule: (r.violations, r.passed_all) for r in quality.validate_catalog(df.limit(0)).collect()}
    assert empty["empty_catalog"] == (1, False)


def test_retail_row_rules_catch_broken_accounting(spark, sf001):
    from pyspark.sql import functions as F

    from emporium.operators import quality
    from emporium.sources.tables import read_table

    orders = read_table(spark, sf001, "retail_orders")
    broken = orders.withColumn(
        "refund_amount", F.when(F.col("status") == "completed", F.lit(1).cast("decimal(18,2)")).otherwise(F.col("refund_amount"))
    )
    rep = {r.rule: r for r in quality.check_retail_row_rules(broken, read_table(spark, sf001, "retail_products"), read_table(spark, sf001, "retail_users")).collect()}
    assert rep["completed_accounting"].status == "failed"
    assert rep["refunded_accounting"].status == "passed"
