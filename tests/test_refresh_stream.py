import os
import shutil

import pyarrow.parquet as pq
import pytest

from emporium.plans import marketplace as mk
from emporium.plans import refresh
from emporium.sources import publish
from emporium.streaming import monthly
from emporium.sources.tables import MARKETPLACE_SOURCES
from tests.conftest import data_root
from tests.oracle import assert_same, duck


def test_refresh_publishes_and_reruns_identically(spark, tmp_path):
    root = os.path.join(data_root(), "sf0.001")
    out = str(tmp_path / "out")
    first = refresh.refresh(spark, root, out).collect()
    ids = {layer: publish.latest_build(spark, out, layer) for layer in ("landing", "warehouse", "marts")}
    again = refresh.refresh(spark, root, out).collect()
    assert first == again
    assert ids == {layer: publish.latest_build(spark, out, layer) for layer in ("landing", "warehouse", "marts")}
    assert_same(refresh.refresh(spark, root, out), duck(root), mk.BUSINESS_OVERVIEW_SQL)
    exported = os.path.join(out, "exports", ids["marts"], "monthly")
    part = [f for f in os.listdir(exported) if f.endswith(".csv")][0]
    with open(os.path.join(exported, part), "rb") as f:
        assert f.read(3) == b"\xef\xbb\xbf"


def test_failed_landing_keeps_previous_build(spark, tmp_path):
    good = os.path.join(data_root(), "sf0.001")
    out = str(tmp_path / "out")
    refresh.land_marketplace_sources(spark, good, out)
    before = publish.latest_build(spark, out, "landing")
    bad = tmp_path / "bad"
    bad.mkdir()
    for n in MARKETPLACE_SOURCES:
        if n != "sellers":
            shutil.copy(os.path.join(good, f"{n}.parquet"), bad / f"{n}.parquet")
    with pytest.raises(Exception):
        refresh.land_marketplace_sources(spark, str(bad), out)
    assert publish.latest_build(spark, out, "landing") == before
    assert os.path.isdir(os.path.join(out, "landing", "failures"))


def test_stream_restart_counts_every_order_once(spark, tmp_path):
    root = os.path.join(data_root(), "odd")
    orders = pq.read_table(os.path.join(root, "mkt_orders.parquet"))
    src = tmp_path / "orders"
    src.mkdir()
    n = orders.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    out = str(tmp_path / "state")
    t = {k: spark.read.parquet(os.path.join(root, f"{k}.parquet")) for k in ("mkt_customers", "order_items", "order_payments", "order_reviews")}
    children = monthly.stage_children(t["mkt_customers"], t["order_items"], t["order_payments"], t["order_reviews"], out)
    for i in range(3):
        pq.write_table(orders.slice(cuts[i], cuts[i + 1] - cuts[i]), src / f"part-{i}.parquet")
        monthly.run_order_stream(spark, str(src), children, out)
        if i == 0:
            monthly.run_order_stream(spark, str(src), children, out)
    assert_same(monthly.current_mart(spark, out), duck(root), mk.MONTHLY_PERFORMANCE_SQL)


@pytest.mark.parametrize("files", [0, 3])
def test_stream_reads_a_table_of_one_or_many_files(spark, tmp_path, files):
    root = os.path.join(data_root(), "sf0.001")
    for name in ("mkt_customers", "order_items", "order_payments", "order_reviews"):
        shutil.copy(os.path.join(root, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    orders = spark.read.parquet(os.path.join(root, "mkt_orders.parquet"))
    if files:
        orders.repartition(files).write.parquet(str(tmp_path / "mkt_orders.parquet"))
    else:
        shutil.copy(os.path.join(root, "mkt_orders.parquet"), tmp_path / "mkt_orders.parquet")
    assert_same(mk.streaming_monthly_performance(spark, str(tmp_path)), duck(root), mk.MONTHLY_PERFORMANCE_SQL)


def test_category_leaders_and_mart_measures(spark):
    root = os.path.join(data_root(), "sf0.01")
    assert_same(mk.category_leaders(spark, root), duck(root), mk.CATEGORY_LEADERS_SQL)
    rows = {(r.mart, r.measure): r.value for r in mk.mart_measures(spark, root).collect()}
    assert len(rows) == 30
    assert rows[("monthly", "monthly_gmv")] == pytest.approx(rows[("overview", "gmv")])
    assert rows[("category", "category_gmv")] == pytest.approx(rows[("overview", "gmv")])
    assert rows[("rfm", "rfm_customers")] == rows[("overview", "purchasing_customers")]


def test_category_leaders_with_a_reachable_order_floor(spark):
    root = os.path.join(data_root(), "sf0.01")
    df = mk.category_leaders(spark, root, min_orders=20)
    assert {r.leader for r in df.collect()} == {"top_gmv", "worst_low_rating"}
    assert_same(df, duck(root), mk.CATEGORY_LEADERS_SQL.replace("orders >= 1000", "orders >= 20"))


def test_settings_are_stored_and_merged(spark, tmp_path):
    root, out = os.path.join(data_root(), "sf0.001"), str(tmp_path / "out")
    first = {r.key: r.value for r in refresh.upsert_run_metadata(spark, root, out, {"status": "checked", "a": "1"}).collect()}
    again = {r.key: r.value for r in refresh.upsert_run_metadata(spark, root, out, {"a": "2"}).collect()}
    assert first["currency"] == "BRL" and first["a"] == "1" and again == {**first, "a": "2"}
    assert {r.key: r.value for r in publish.read_metadata(spark, out, refresh.SETTINGS).collect()} == again


def test_marts_carry_their_as_of_date_and_exports_are_whole(spark, tmp_path, monkeypatch):
    root, out = os.path.join(data_root(), "sf0.001"), str(tmp_path / "out")

    def stopped(df, key, path):
        df.limit(1).write.csv(path)
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(refresh, "export_csv", stopped)
        refresh.refresh(spark, root, out)
    overview = refresh.refresh(spark, root, out).first()
    build = publish.latest_build(spark, out, "marts")
    assert publish.metadata_value(publish.read_metadata(spark, out, "marts"), "as_of_date") == str(overview.as_of_date)
    for name in refresh.MART_EXPORT_KEYS:
        exported = spark.read.csv(os.path.join(out, "exports", build, name), header=True)
        assert exported.count() == publish.read_published(spark, out, "marts", name).count()
