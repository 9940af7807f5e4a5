from pyspark.sql import functions as F

from emporium.operators import measures, retail, warehouse
from emporium.plans import retail as rt


def _star(spark, root):
    return rt.star_of(spark, root)


def test_product_filter_reaches_orders_but_not_users(spark, sf001):
    star = _star(spark, sf001)
    by_cat = measures.sales_measures(star, ["category"], {"products": F.col("category") == "Makeup"})
    assert {r.category for r in by_cat.collect()} <= {"Makeup"}
    users = retail.enrich_users(star.users, retail.rfm_quantile(star.orders))
    plain = measures.customer_measures(users, ["region"]).collect()
    filtered = measures.customer_measures(users, ["region"], {"products": F.col("category") == "Makeup"}).collect()
    assert sorted(plain) == sorted(filtered)


def test_user_filter_reaches_orders_only_through_user_id(spark, sf001):
    star = _star(spark, sf001)
    taipei = measures.sales_measures(star, [], {"users": F.col("region") == "Taipei"}).collect()[0]
    ids = [r.user_id for r in star.users.where(F.col("region") == "Taipei").collect()]
    want = star.orders.where(F.col("user_id").isin(ids) & (F.col("status") == "completed")).agg(F.sum("net_sales")).collect()[0][0]
    assert taipei.net_sales == want


def test_fixed_window_replaces_calendar_filter(spark, sf001):
    star = _star(spark, sf001)
    june = {"calendar": F.col("month") == "2025-06"}
    a = measures.fixed_window_repeat(star, ["category"], june).collect()
    b = measures.fixed_window_repeat(star, ["category"], None).collect()
    assert sorted(a) == sorted(b)


def test_calendar_filter_changes_sales_but_not_catalog(spark, sf001):
    star = _star(spark, sf001)
    june = {"calendar": F.col("month") == "2025-06"}
    all_year = measures.sales_measures(star, [], None).collect()[0]
    june_only = measures.sales_measures(star, [], june).collect()[0]
    assert june_only.net_sales < all_year.net_sales
    assert sorted(measures.catalog_measures(star, ["category"], june).collect()) == sorted(
        measures.catalog_measures(star, ["category"], None).collect()
    )


def test_prior_month_is_calendar_month_not_previous_row(spark):
    cal = warehouse.retail_calendar(spark)
    # Made-up orders: sales in January and March only, so March has no prior month.
    rows = [("o1", "u1", "p1", "2025-01-10", 1, 10, 0, 10, 0, 10, 5, "completed"), ("o2", "u1", "p1", "2025-03-10", 1, 20, 0, 20, 0, 20, 5, "completed")]
    orders = spark.createDataFrame(rows, "order_id string, user_id string, product_id string, order_date string, quantity int, unit_price int, discount_amount int, gross_amount int, refund_amount int, net_sales int, cost int, status string").withColumn("order_date", F.to_date("order_date")).withColumn("net_sales", F.col("net_sales").cast("decimal(18,2)"))
    star = measures.RetailStar(orders=orders, products=None, users=None, calendar=cal)
    got = {r.month: r for r in measures.prior_month_sales(star).collect()}
    assert len(got) == 12
    assert got["2025-03"].prior_month_net_sales is None and got["2025-02"].prior_month_net_sales == 10
    assert got["2025-01"].prior_month_net_sales is None


def test_segment_filter_is_ignored(spark, sf001):
    star = _star(spark, sf001)
    users = retail.enrich_users(star.users, retail.rfm_quantile(star.orders))
    a = measures.segment_actions(users, star.orders, {"users": F.col("rfm_segment") == "Champions"}).collect()
    b = measures.segment_actions(users, star.orders).collect()
    assert sorted(a) == sorted(b) and len(a) == 6
