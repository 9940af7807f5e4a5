import pytest

from emporium.plans import marketplace as mk
from tests.oracle import assert_same, duck

CASES = [
    ("order_rollup", mk.order_rollup, mk.ORDER_ROLLUP_SQL),
    ("business_overview", mk.business_overview, mk.BUSINESS_OVERVIEW_SQL),
    ("monthly_performance", mk.monthly_performance, mk.MONTHLY_PERFORMANCE_SQL),
    ("customer_rfm", mk.customer_rfm, mk.CUSTOMER_RFM_SQL),
    ("customer_segments", mk.customer_segments, mk.CUSTOMER_SEGMENTS_SQL),
    ("category_performance", mk.category_performance, mk.CATEGORY_PERFORMANCE_SQL),
    ("dim_customer", mk.dim_customer, mk.DIM_CUSTOMER_SQL),
    ("dim_product", mk.dim_product, mk.DIM_PRODUCT_SQL),
    ("dim_seller", mk.dim_seller, mk.DIM_SELLER_SQL),
    ("dim_date", mk.dim_date, mk.DIM_DATE_SQL),
    ("customer_identity_bridge", mk.customer_identity_bridge, mk.CUSTOMER_IDENTITY_BRIDGE_SQL),
    ("fact_orders", mk.fact_orders, mk.FACT_ORDERS_SQL),
    ("fact_order_items", mk.fact_order_items, mk.FACT_ORDER_ITEMS_SQL),
    ("fact_payments", mk.fact_payments, mk.FACT_PAYMENTS_SQL),
    ("fact_reviews", mk.fact_reviews, mk.FACT_REVIEWS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["0.001", "0.01", "odd"])
def test_matches_sql(spark, name, fn, sql, scale):
    from tests.conftest import data_root
    import os

    root = os.path.join(data_root(), scale if scale == "odd" else f"sf{scale}")
    assert_same(fn(spark, root), duck(root), sql)


def test_overview_slice_sf001(spark, sf001):
    row = mk.business_overview(spark, sf001).collect()[0]
    assert row.total_placed_orders > 0
    assert row.orders <= row.total_placed_orders
    assert row.repeat_customers <= row.purchasing_customers
