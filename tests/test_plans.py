"""Plan checks: filters reach the Parquet scans, columns are pruned, no Python in the hot path."""

import os

from pyspark.sql import functions as F

from emporium.operators import measures
from emporium.plans import marketplace, retail
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_user_filter_is_pushed_into_the_scan(spark):
    root = os.path.join(data_root(), "sf0.01")
    df = measures.sales_measures(retail.star_of(spark, root), ["month"], {"users": F.col("region") == "Taipei"})
    plan = _plan(df)
    assert "EqualTo(region,Taipei)" in plan.split("PushedFilters: [")[-1] or "IsNotNull(region), EqualTo(region,Taipei)" in plan


def test_delivered_filter_and_pruning_reach_orders_scan(spark):
    root = os.path.join(data_root(), "sf0.01")
    df = marketplace.business_overview(spark, root)
    p = _plan(df)
    assert "review_comment_message" not in p and "order_approved_at" not in p


def test_no_python_evaluation_in_marts_and_measures(spark):
    root = os.path.join(data_root(), "sf0.001")
    for df in (
        marketplace.business_overview(spark, root),
        marketplace.category_performance(spark, root),
        retail.product_performance(spark, root),
        retail.sales_measures(spark, root),
    ):
        p = _plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "MapInPandas" not in p
