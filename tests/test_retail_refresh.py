"""The retail reports are published as a unit, and a failed run leaves the earlier ones."""

import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from emporium.operators import quality
from emporium.plans import retail
from emporium.plans.retail_refresh import REPORTS, TABLES, refresh_reports
from emporium.sources import publish
from emporium.sources.tables import RETAIL_SOURCES


@pytest.fixture
def ads(spark):
    """Two campaigns made up for the test."""
    schema = "date string, campaign_id string, campaign_name string, channel string, impressions long, clicks long, conversions long, spend double, attributed_revenue double"
    rows = [(f"2025-01-0{d}", c, f"Campaign {c}", "CRM", 100 * d, 10 * d, d, 5.0 * d, 20.0 * d) for d in (1, 2, 3) for c in ("a", "b")]
    return spark.createDataFrame(rows, schema).withColumn("date", F.to_date("date"))


def parts(path, ending):
    return [open(os.path.join(path, f), "rb").read() for f in sorted(os.listdir(path)) if f.endswith(ending)]


def test_reports_are_published_together(spark, sf001, ads, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    first = {r.report: r for r in refresh_reports(spark, sf001, ads, out).collect()}
    assert set(first) == set(TABLES)
    expected = {"monthly": retail.monthly_sales, "products": retail.product_performance, "users": retail.enrich_users}
    for name, query in expected.items():
        stored = publish.read_published(spark, out, REPORTS, name)
        assert sorted(map(str, stored.collect())) == sorted(map(str, query(spark, sf001).collect()))
        assert first[name].rows == stored.count()
    assert len({first[n].sales for n in ("monthly", "products", "categories", "rfm", "users")}) == 1
    assert first["ads"].sales is None and first["ads"].rows == 2

    exports = {r.report: r.path for r in publish.read_published(spark, out, REPORTS, "_exports").collect()}
    for name in set(TABLES) - {"kpi_summary"}:
        files = parts(exports[name], ".csv")
        assert files[0].startswith(b"\xef\xbb\xbf")
        assert spark.read.csv(exports[name], header=True, multiLine=True, escape='"').count() == first[name].rows
    kpis = [json.loads(line) for text in parts(exports["kpi_summary"], ".json") for line in text.splitlines()]
    assert len(kpis) == first["kpi_summary"].rows == 13

    build = publish.latest_build(spark, out, REPORTS)
    assert {r.report: r for r in refresh_reports(spark, sf001, ads, out).collect()} == first
    assert publish.latest_build(spark, out, REPORTS) == build

    # An order that breaks the accounting, and then figures that don't agree, stop a run before it is published.
    broken = tmp_path / "broken"
    broken.mkdir()
    for name in RETAIL_SOURCES:
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), broken / f"{name}.parquet")
    orders = spark.read.parquet(os.path.join(sf001, "retail_orders.parquet"))
    first_id = orders.agg(F.min("order_id")).first()[0]
    changed = orders.withColumn("quantity", F.when(F.col("order_id") == first_id, 0).otherwise(F.col("quantity")).cast("int"))
    other = tmp_path / "other"
    shutil.copytree(broken, other, ignore=shutil.ignore_patterns("retail_orders*"))
    changed.write.parquet(str(other / "retail_orders.parquet"))
    with pytest.raises(ValueError, match="quantity_positive"):
        refresh_reports(spark, str(other), ads, out)
    disagree = quality.reconcile_retail_kpis
    monkeypatch.setattr(quality, "reconcile_retail_kpis", lambda *a: disagree(*a).withColumn("status", F.lit("failed")))
    with pytest.raises(ValueError, match="gmv"):
        refresh_reports(spark, sf001, ads.where("campaign_id = 'a'"), out)
    assert publish.latest_build(spark, out, REPORTS) == build
    assert publish.read_published(spark, out, REPORTS, "ads").count() == 2
