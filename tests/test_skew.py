"""A third of all orders on one person and a third of all items on one product."""

import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from emporium.plans import marketplace as mk
from emporium.sources.tables import MARKETPLACE_SOURCES
from tests.conftest import data_root
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def skewed(tmp_path_factory):
    src = os.path.join(data_root(), "sf0.01")
    out = tmp_path_factory.mktemp("skewed")
    for n in MARKETPLACE_SOURCES:
        shutil.copyfile(os.path.join(src, f"{n}.parquet"), out / f"{n}.parquet")
    orders = pq.read_table(out / "mkt_orders.parquet")
    hot_customer = orders.column("customer_id")[0].as_py()
    idx = pa.array(range(orders.num_rows))
    cid = pc.if_else(pc.equal(pc.bit_wise_and(idx, 3), 0), pa.scalar(hot_customer), orders.column("customer_id"))
    pq.write_table(orders.set_column(orders.schema.get_field_index("customer_id"), "customer_id", cid), out / "mkt_orders.parquet")
    items = pq.read_table(out / "order_items.parquet")
    hot_product = items.column("product_id")[0].as_py()
    idx = pa.array(range(items.num_rows))
    pid = pc.if_else(pc.equal(pc.bit_wise_and(idx, 3), 0), pa.scalar(hot_product), items.column("product_id"))
    pq.write_table(items.set_column(items.schema.get_field_index("product_id"), "product_id", pid), out / "order_items.parquet")
    return str(out)


@pytest.mark.parametrize(
    "fn,sql",
    [
        (mk.business_overview, mk.BUSINESS_OVERVIEW_SQL),
        (mk.monthly_performance, mk.MONTHLY_PERFORMANCE_SQL),
        (mk.customer_rfm, mk.CUSTOMER_RFM_SQL),
        (mk.dim_customer, mk.DIM_CUSTOMER_SQL),
        (mk.category_performance, mk.CATEGORY_PERFORMANCE_SQL),
    ],
    ids=["overview", "monthly", "rfm", "dim_customer", "category"],
)
def test_hot_keys_give_exact_results(spark, skewed, fn, sql):
    assert_same(fn(spark, skewed), duck(skewed), sql)
