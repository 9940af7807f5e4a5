"""Marketplace investigations against SQL, and on rows that the test makes up."""

import datetime as dt
import os

import pytest

from emporium.operators import buying, geography
from emporium.plans import insights
from tests.conftest import data_root
from tests.oracle import assert_same, duck

QUERIES = ["dim_geography", "delivery_experience", "cohort_conversion", "category_concentration"]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, name, scale):
    root = os.path.join(data_root(), scale)
    assert_same(getattr(insights, name)(spark, root), duck(root), getattr(insights, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_metric_sheet(spark, scale):
    root = os.path.join(data_root(), scale)
    sheet = insights.metric_sheet(spark, root)
    assert_same(sheet.select("metric_name", "as_of_date", "value"), duck(root), insights.METRIC_VALUES_SQL)
    rows = {r.metric_name: r for r in sheet.collect()}
    assert len(rows) == 16 and all(r.definition for r in rows.values())
    assert {n for n, r in rows.items() if r.currency_code == "BRL"} == {n for n in rows if n.endswith("_brl")}
    assert rows["cancel_rate"].order_scope == "all placed orders" and rows["orders"].order_scope == "order_status = delivered"


def test_places_without_accents_and_far_points(spark):
    """Observations made up for the test: one prefix holds most rows, and one has only missing values."""
    rows = [(1, float(i % 5), 10.0, [" São Paulo", "SAO PAULO ", "sa\u0303o paulo\u00a0", "Santos"][i % 4], "SP") for i in range(400)]
    rows += [(1, 9e9, None, None, None), (2, 1.0, 2.0, "b", "X"), (2, 2.0, 4.0, "ç", "Y"), (3, None, None, None, None), (3, None, None, None, None)]
    schema = "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double, geolocation_city string, geolocation_state string"
    found = {r[0]: tuple(r[1:]) for r in geography.dim_geography(spark.createDataFrame(rows, schema).repartition(7)).collect()}
    assert found == {1: (401, 380, 2.0, 10.0, "sao paulo", "SP"), 2: (2, 0, 1.5, 3.0, "b", "X"), 3: (2, 1, None, None, None, None)}


def test_distance(spark):
    rows = [(0.0, 0.0, 0.0, 180.0), (0.0, 0.0, 0.0, 90.0), (52.0, 13.0, 52.0, 13.0), (None, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    km = [r[0] for r in df.select(geography.distance_km(*[df[c] for c in "abcd"])).collect()]
    assert km[:3] == pytest.approx([6371 * 3.14159265, 6371 * 3.14159265 / 2, 0]) and km[3] is None


def test_a_person_with_a_third_of_all_orders(spark):
    """Orders made up for the test."""
    day = dt.datetime(2024, 1, 31, 23)
    orders = [(f"o{i:04}", f"c{i}", "delivered", day + dt.timedelta(hours=i)) for i in range(300)]
    people = [(f"c{i}", "one" if i % 3 == 0 else f"p{i}") for i in range(300)]
    items = [(o, k) for o, *_ in orders for k in ("a", "a", "b", "unknown")]
    frames = [
        spark.createDataFrame(orders, "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz"),
        spark.createDataFrame(people, "customer_id string, customer_unique_id string"),
        spark.createDataFrame(items, "order_id string, product_id string"),
        spark.createDataFrame([("a", "toys"), ("b", None)], "product_id string, product_category_name string"),
    ]
    rows = {tuple(r) for r in buying.cohort_conversion(*frames).collect()}
    assert rows == {(m, c, n, k, k / n, d) for c in ("toys", "__missing__") for m, n, k, d in (("2024-01", 1, 1, 1.0), ("2024-02", 200, 0, None))}
