"""Each check and reconciliation reports the fault it exists for, on a small shop with one fault at a time."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from emporium.operators import marts, measures, profiling, quality, retail
from emporium.operators.contracts import CONTRACTS
from emporium.plans import checks
from emporium.sources import publish, sinks

# Made-up shop: three orders of two people, two of them delivered.
DAY = [dt.datetime(2024, 1, 30, 9), dt.datetime(2024, 1, 31, 10), dt.datetime(2024, 2, 2, 11)]
ROWS = {
    "mkt_customers": [("c1", "ann", 1000, "lapa", "SP"), ("c2", "ann", 1000, "lapa", "SP"), ("c3", "bob", 2000, "rio", "RJ")],
    "geolocation": [(1000, -23.5, -46.6, "lapa", "SP"), (2000, -22.9, -43.2, "rio", "RJ")],
    "mkt_orders": [
        ("o1", "c1", "delivered", DAY[0], DAY[0], DAY[1], DAY[2], DAY[2]),
        ("o2", "c2", "delivered", DAY[1], DAY[1], DAY[1], DAY[2], DAY[2]),
        ("o3", "c3", "canceled", DAY[2], None, None, None, DAY[2]),
    ],
    "order_items": [
        ("o1", 1, "p1", "s1", DAY[1], Decimal("10.00"), Decimal("1.00")),
        ("o1", 2, "p2", "s1", DAY[1], Decimal("20.00"), Decimal("2.00")),
        ("o2", 1, "p1", "s2", DAY[2], Decimal("10.00"), Decimal("0.00")),
    ],
    "order_payments": [
        ("o1", 1, "voucher", 1, Decimal("13.00")),
        ("o1", 2, "credit_card", 2, Decimal("20.00")),
        ("o2", 1, "boleto", 1, Decimal("10.00")),
    ],
    "order_reviews": [("r1", "o1", 5, None, "good", DAY[2], DAY[2]), ("r2", "o2", 2, None, None, DAY[2], DAY[2])],
    "mkt_products": [("p1", "pets", *[1.0] * 7), ("p2", "toys", *[2.0] * 7)],
    "sellers": [("s1", 1000, "lapa", "SP"), ("s2", 2000, "rio", "RJ")],
    "category_translation": [("pets", "pets"), ("toys", "toys")],
}


@pytest.fixture(scope="module")
def shop(spark):
    return {n: spark.createDataFrame(rows, CONTRACTS[n].schema()) for n, rows in ROWS.items()}


@pytest.fixture(scope="module")
def warehouse(shop):
    return checks.materialize(checks.build_warehouse(shop))


@pytest.fixture(scope="module")
def built(spark, shop, warehouse):
    return checks.materialize(checks.build_marts(spark, warehouse, shop))


def failures(report, name):
    """Names of the rows that failed; a check that reports nothing fails the test."""
    rows = report.collect()
    assert rows
    return {r[name] for r in rows if r["status"] != "passed"}


def altered(df, column, where, value):
    return df.withColumn(column, F.when(F.expr(where), F.expr(value)).otherwise(F.col(column)).cast(df.schema[column].dataType))


def test_source_inputs(spark, shop):
    assert failures(quality.check_source_inputs(spark, shop), "table_name") == set()
    bad = {**shop, "sellers": None, "order_items": shop["order_items"].drop("price"), "geolocation": shop["geolocation"].limit(0)}
    report = quality.check_source_inputs(spark, bad)
    assert failures(report, "table_name") == {"sellers", "order_items", "geolocation"}
    rows = {r.table_name: r for r in report.collect()}
    assert (rows["order_items"].missing_columns, rows["order_items"].rows) == (["price"], 3)
    assert (rows["sellers"].present, rows["geolocation"].present) == (False, True)


def test_foreign_keys_count_nulls_apart_from_orphans(shop):
    assert failures(quality.check_foreign_keys(shop), "relation") == set()
    items = altered(shop["order_items"], "seller_id", "order_id = 'o1'", "CASE order_item_id WHEN 1 THEN 'gone' END")
    report = {r.relation: r for r in quality.check_foreign_keys({**shop, "order_items": items}).collect()}
    row = report.pop("order_items.seller_id->sellers.seller_id")
    assert (row.null_rows, row.orphan_rows, row.sample_orphans, row.status) == (1, 1, ["gone"], "failed")
    assert {r.status for r in report.values()} == {"passed"}


def test_amounts_and_scores(shop):
    tables = [shop[n] for n in ("order_items", "order_payments", "order_reviews")]
    report = {r.check_column: r for r in quality.check_amounts_and_scores(*tables).collect()}
    assert {r.status for r in report.values()} == {"passed"}
    assert (report["order_items.price"].min_value, report["order_items.price"].max_value) == (10.0, 20.0)
    bad = [
        altered(tables[0], "price", "order_item_id = 2", "-1"),
        altered(tables[1], "payment_value", "order_id = 'o1'", "NULL"),
        altered(tables[2], "review_score", "order_id = 'o1'", "6"),
    ]
    report = {r.check_column: r.violations for r in quality.check_amounts_and_scores(*bad).collect()}
    assert report == {
        "order_items.price": 1, "order_items.freight_value": 0, "order_payments.payment_value": 2, "order_reviews.review_score": 1,
    }


def test_timestamps(shop):
    report = {r.check_column: r for r in quality.check_timestamps(shop).collect()}
    assert len(report) == 8 and {r.status for r in report.values()} == {"passed"}
    approved = report["mkt_orders.order_approved_at"]
    assert (approved.non_null, approved.invalid, approved.min_value, approved.max_value) == (2, 0, DAY[0], DAY[1])
    text = shop["order_items"].withColumn(
        "shipping_limit_date", F.when(F.col("order_item_id") == 2, "soon").otherwise(F.col("shipping_limit_date").cast("string"))
    )
    unbought = shop["mkt_orders"].withColumn("order_purchase_timestamp", F.lit(None).cast("timestamp_ntz"))
    report = quality.check_timestamps({**shop, "order_items": text, "mkt_orders": unbought})
    assert failures(report, "check_column") == {"order_items.shipping_limit_date", "mkt_orders.order_purchase_timestamp"}


def test_warehouse_counts(shop, warehouse):
    report = quality.check_warehouse_counts(warehouse, shop)
    assert failures(report, "table_name") == set()
    assert {r.table_name: r.observed for r in report.collect()}["dim_customer"] == 2
    bad = {**warehouse, "fact_reviews": warehouse["fact_reviews"].limit(1), "dim_customer": warehouse["dim_customer"].limit(1)}
    assert failures(quality.check_warehouse_counts(bad, shop), "table_name") == {"fact_reviews", "dim_customer"}


def test_identity_mapping(shop, warehouse):
    assert failures(quality.check_identity_mapping(warehouse, shop), "check") == set()
    for table, column, check in [
        ("bridge_customer_identity", "customer_unique_id", "bridge_mapping"),
        ("fact_orders", "customer_unique_id", "order_identity"),
        ("fact_reviews", "source_review_id", "review_source_mapping"),
    ]:
        bad = {**warehouse, table: warehouse[table].withColumn(column, F.lit("someone"))}
        assert failures(quality.check_identity_mapping(bad, shop), "check") == {check}


def test_status_values(shop, warehouse):
    assert failures(quality.check_status_values(warehouse, shop["mkt_orders"]), "check") == set()
    facts = warehouse["fact_orders"]
    renamed = {**warehouse, "fact_orders": altered(facts, "order_status", "order_id = 'o3'", "'completed'")}
    assert failures(quality.check_status_values(renamed, shop["mkt_orders"]), "check") == {"status_set"}
    priced = next(t for t in ("fact_orders", "fact_order_items", "fact_payments") if "currency_code" in warehouse[t].columns)
    dollars = {**warehouse, priced: warehouse[priced].withColumn("currency_code", F.lit("USD"))}
    assert "currency_brl" in failures(quality.check_status_values(dollars, shop["mkt_orders"]), "check")


def test_date_coverage(shop, warehouse):
    sources = [shop[n] for n in ("mkt_orders", "order_items", "order_reviews")]
    whole = quality.check_date_coverage(warehouse["dim_date"], *sources).first()
    assert (whole.status, whole.gaps, whole.days) == ("passed", 0, 4)
    gap = quality.check_date_coverage(warehouse["dim_date"].where("calendar_date <> DATE '2024-02-01'"), *sources).first()
    assert (gap.status, gap.gaps) == ("failed", 1)
    assert quality.check_date_coverage(warehouse["dim_date"].where("calendar_date < DATE '2024-02-02'"), *sources).first().status == "failed"


def test_overview_reconciliation(shop, built):
    sources = [shop[n] for n in ("mkt_orders", "mkt_customers", "order_items", "order_payments", "order_reviews")]
    report = quality.reconcile_overview(built["overview"], *sources)
    assert {r.metric: r.expected for r in report.collect()} == {
        "merchandise_gmv_brl": 40.0, "paid_value_brl": 43.0, "purchasing_customers": 1.0, "repeat_customers": 1.0,
        "repeat_purchase_rate": 1.0, "average_review_score": 3.5,
    }
    assert failures(report, "metric") == set()
    wrong = altered(built["overview"], "paid_value_brl", "true", "paid_value_brl + 1")
    assert failures(quality.reconcile_overview(wrong, *sources), "metric") == {"paid_value_brl"}


def test_rollup_reconciliation(shop, built):
    def failed(**changed):
        m = {**built, **changed}
        return failures(quality.reconcile_rollups(m["overview"], m["monthly"], m["category"], m["segments"], shop["mkt_orders"]), "check")

    assert failed() == set()
    assert failed(category=altered(built["category"], "units_sold", "true", "units_sold + 1")) == {"category_units_sold"}
    assert failed(segments=altered(built["segments"], "customers", "true", "customers + 1")) == {"segment_customers"}
    assert {"month_count", "monthly_total_placed_orders"} <= failed(monthly=built["monthly"].where("month_key <> '2024-02'"))


def test_rfm_check(shop, built):
    def violations(rfm):
        return {r.check: r.violations for r in quality.check_rfm(rfm, shop["mkt_orders"], shop["mkt_customers"]).collect() if r.violations}

    rfm = built["customer_rfm"]
    assert violations(rfm) == {}
    assert violations(altered(rfm, "frequency", "true", "9")) == {"frequency_matches": 1}
    assert violations(altered(rfm, "last_purchase_date", "true", "DATE '2020-01-01'")) == {"last_purchase_matches": 1}
    assert violations(altered(rfm, "m_score", "true", "6")) == {"scores_in_range": 1, "composite_adds_up": 1}
    assert violations(rfm.limit(0)) == {"frequency_matches": 1, "last_purchase_matches": 1}


def test_gates_name_every_failed_check(spark, shop, warehouse, built):
    quality.gate(checks.warehouse_report(spark, shop, warehouse), "warehouse")
    lost = {**warehouse, "fact_orders": warehouse["fact_orders"].where("order_id <> 'o2'")}
    with pytest.raises(quality.QualityGateError) as e:
        quality.gate(checks.warehouse_report(spark, shop, lost), "warehouse")
    assert e.value.failed == ["foreign_keys_complete", "source_row_counts"]
    with pytest.raises(quality.QualityGateError) as e:
        quality.gate(checks.warehouse_report(spark, shop, {**warehouse, "dim_date": None}), "warehouse")
    assert e.value.failed == ["dwd_tables_exist"]
    quality.gate(checks.mart_report(spark, warehouse, shop, built), "marts")
    with pytest.raises(quality.QualityGateError) as e:
        quality.gate(checks.mart_report(spark, warehouse, shop, {k: v for k, v in built.items() if k != "monthly"}), "marts")
    assert e.value.failed == ["analytics_tables_exist"]
    wrong = {**built, "overview": altered(built["overview"], "average_review_score", "true", "7")}
    with pytest.raises(quality.QualityGateError) as e:
        quality.gate(checks.mart_report(spark, warehouse, shop, wrong), "marts")
    assert e.value.failed == ["review_score_range_and_reconciliation"]


def test_table_key_and_time_profiles(spark, tmp_path):
    path = str(tmp_path / "visits")
    rows = [(1, "a", DAY[0]), (1, "a", DAY[0]), (2, "b", None), (None, "b", DAY[2])]
    spark.createDataFrame(rows, "id int, page string, seen_date timestamp_ntz").coalesce(1).write.parquet(path)
    visits = spark.read.parquet(path)
    shape = profiling.profile_table({"visits": visits}, {"visits": path}).first()
    assert (shape.rows, shape.columns, shape.duplicate_rows, shape.rows_in_duplicate_groups) == (4, 3, 1, 2)
    assert shape.stored_bytes == sum(f.stat().st_size for f in (tmp_path / "visits").glob("*.parquet"))
    assert len(shape.sample_rows) == 3 and '"id":2' in shape.sample_rows[2]
    keys = {tuple(r.key_columns): r for r in profiling.profile_keys({"visits": visits}, [("visits", ["id"]), ("visits", ["id", "page"])]).collect()}
    one = keys[("id",)]
    assert (one.distinct_tuples, one.null_part_rows, one.duplicate_rows, one.rows_in_duplicate_groups, one.qualifies) == (3, 1, 1, 2, False)
    unique = profiling.profile_keys({"visits": visits.where("id = 2")}, [("visits", ["id"])]).first()
    assert unique.qualifies
    times = profiling.profile_times({"visits": visits}, profiling.time_columns_of({"visits": visits})).collect()
    assert [tuple(r) for r in times] == [("visits", "seen_date", 3, 1, DAY[0], DAY[2])]


def test_load_audit_compares_counts(shop):
    landed = {"mkt_orders": shop["mkt_orders"].limit(2), "sellers": shop["sellers"]}
    report = publish.load_audit({n: shop[n] for n in landed}, landed, {"mkt_orders": "order_purchase_timestamp"})
    rows = {r.table_name: tuple(r)[1:] for r in report.collect()}
    assert rows["sellers"] == (2, 2, "loaded", None, None)
    assert rows["mkt_orders"] == (3, 2, "count_mismatch", DAY[0], DAY[1])


def test_json_export_keeps_nulls(spark, shop, tmp_path):
    path = str(tmp_path / "reviews")
    assert sinks.export_json(shop["order_reviews"].select("review_id", "review_comment_message"), path) == 2
    lines = sorted(r.value for r in spark.read.text(path).collect())
    assert lines == ['{"review_id":"r1","review_comment_message":"good"}', '{"review_id":"r2","review_comment_message":null}']


# Made-up retail rows: one product sold twice, one refund, and a campaign without spend.
RETAIL_ORDERS = [
    ("1", "u1", "p1", "completed", 2, "200.00", "180.00", "80.00"),
    ("2", "u1", "p2", "completed", 1, "50.00", "50.00", "20.00"),
    ("3", "u2", "p1", "completed", 1, "100.00", "100.00", "40.00"),
    ("4", "u2", "p2", "refunded", 1, "50.00", "0.00", "0.00"),
]


@pytest.fixture(scope="module")
def retail_tables(spark):
    orders = spark.createDataFrame(
        RETAIL_ORDERS, "order_id string, user_id string, product_id string, status string, quantity int, gross string, net string, paid string"
    ).select(
        "order_id", "user_id", "product_id", "status", "quantity",
        *[F.col(a).cast("decimal(18,2)").alias(b) for a, b in (("gross", "gross_amount"), ("net", "net_sales"), ("paid", "cost"))],
    )
    products = spark.createDataFrame([("p1", "Pets"), ("p2", "Toys")], "product_id string, category string")
    users = spark.createDataFrame([("u1", "north", "search"), ("u2", "north", "search")], "user_id string, region string, acquisition_channel string")
    ads = spark.createDataFrame(
        [("video", "k1", "spring", 1000, 100, 10, 50.0, 200.0), ("search", "k2", "brand", 0, 0, 0, 0.0, 0.0)],
        "channel string, campaign_id string, campaign_name string, impressions long, clicks long, conversions long, spend double, attributed_revenue double",
    )
    return orders, products, users, ads


def test_dashboard_rollups(retail_tables):
    rows = {(r.rollup, r.category or r.region or r.campaign_id, r.product_id): r for r in retail.dashboard_rollups(*retail_tables).collect()}
    assert len(rows) == 7
    pets = rows[("category", "Pets", None)]
    assert (pets.net_sales, pets.orders, pets.gross_profit, pets.buyers) == (Decimal("280.00"), 2, Decimal("160.00"), None)
    sold = rows[("category_product", "Pets", "p1")]
    assert (sold.net_sales, sold.units, sold.cost, sold.orders) == (Decimal("280.00"), 3, Decimal("120.00"), None)
    north = rows[("region_channel", "north", None)]
    assert (north.net_sales, north.buyers, north.acquisition_channel) == (Decimal("330.00"), 2, "search")
    assert (rows[("ad_campaign", "k1", None)].roas, rows[("ad_campaign", "k1", None)].ctr) == (4.0, 0.1)
    assert rows[("ad_campaign", "k2", None)].roas is None


def test_retail_kpis_agree_by_both_ways(retail_tables):
    orders, _, _, ads = retail_tables
    report = quality.reconcile_retail_kpis(orders, ads)
    assert failures(report, "kpi") == set()
    values = {r.kpi: float(r.value_b) for r in report.collect()}
    assert values == {"gmv": 400.0, "net_sales": 330.0, "orders": 3.0, "gross_profit": 190.0, "ctr": 0.1, "cvr": 0.1, "roas": 4.0}


def test_headline_findings(spark):
    findings = measures.headline_findings(
        spark.createDataFrame([(0.25,)], "uplift double"),
        spark.createDataFrame([("Toys", 2_000_000), ("Pets", 2_000_000)], "category string, net_sales long"),
        spark.createDataFrame([("repeat_rate", 0.5), ("gmv", 9.0)], "kpi string, value double"),
        spark.createDataFrame([("k1", "spring", 4.0), ("k2", "brand", None), ("k3", "autumn", 1.5)], "campaign_id string, campaign_name string, roas double"),
        spark.createDataFrame([("p2", "Ball", 70.0), ("p1", "Leash", 70.0)], "product_id string, product_name string, opportunity_score double"),
    )
    assert {r.finding: (r.subject, r.value) for r in findings.collect()} == {
        "promotion_uplift": ("promotion days", 0.25),
        "best_category": ("Pets", 2_000_000.0),
        "repeat_rate": ("completed buyers", 0.5),
        "best_campaign": ("spring", 4.0),
        "worst_campaign": ("autumn", 1.5),
        "top_opportunity": ("Leash", 70.0),
    }
    assert "Promotion days sell 25.0% more per day than other days" in {r.text for r in findings.collect()}


def test_metric_definitions_are_distinct(spark):
    assert marts.metric_definitions(spark).select("metric_name").distinct().count() == 16


def shuffled_bytes(df):
    """Bytes that a query's shuffles wrote, from the metrics of the plan that ran."""
    df.collect()
    total, nodes = 0, [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
            continue
        if name.endswith("QueryStageExec"):
            nodes.append(node.plan())
            continue
        if name == "ShuffleExchangeExec":
            total += node.metrics().apply("shuffleBytesWritten").value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


def test_key_checks_do_not_shuffle_whole_keys(spark):
    rows = 4000
    long_id = F.concat(*[F.sha2(F.concat_ws("-", F.col("id").cast("string"), F.lit(str(i))), 256) for i in range(4)])
    t = spark.range(rows).select(long_id.alias("review_id"), F.reverse(long_id).alias("order_id"))
    key = ["review_id", "order_id"]
    checks = {
        "keys": (quality.key_stats(t, key), (0, 0, rows)),
        "references": (quality.check_foreign_keys({"a": t, "b": t}, [("a", "order_id", "b", "order_id")], samples=False), None),
        "rows": (quality.joined_rows(t, key, t, key), (rows,)),
    }
    for name, (report, expected) in checks.items():
        assert 0 < shuffled_bytes(report) < 100 * rows, name
        row = report.first()
        assert row["status"] == "passed" if expected is None else tuple(row) == expected


def test_composite_keys_are_told_apart_part_by_part(spark):
    rows = [("a", "bc"), ("ab", "c"), ("abc", ""), ("a", None), (None, "a"), ("x", "y"), ("x", "y")]
    t = spark.createDataFrame(rows, "p string, q string")
    assert tuple(quality.key_stats(t, ["p", "q"]).first()) == (2, 2, 4)
    # A row with a NULL part joins nothing; the repeated pair joins itself four times.
    assert quality.joined_rows(t, ["p", "q"], t, ["p", "q"]).first().observed == 7
    orphans = quality.orphan_counts(t, "p", t.where("p <> 'x'"), "p").first()
    assert (orphans.null_rows, orphans.orphan_rows) == (1, 2)
