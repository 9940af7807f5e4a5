"""How people come back, and whom a category's sales hang on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.columns import MONEY, month_key, ratio
from emporium.operators.marts import MISSING_CATEGORY
from emporium.operators.warehouse import DELIVERED


def _categories(products: DataFrame) -> DataFrame:
    return products.select("product_id", F.coalesce("product_category_name", F.lit(MISSING_CATEGORY)).alias("category_id"))


def cohort_conversion(orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame, delivered: str = DELIVERED) -> DataFrame:
    """By month and category of persons' first delivered order: how many ordered again, and after how many days.

    Orders are counted for each person and day first, which Spark combines before it sends them, so a person with
    a third of all orders costs one row for each day. A person counts in every category of the first order.
    """
    o = orders.where(F.col("order_status") == delivered).join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    days = o.groupBy("customer_unique_id", F.to_date("order_purchase_timestamp").alias("day")).agg(
        F.min(F.struct("order_purchase_timestamp", "order_id")).alias("first"), F.count(F.lit(1)).alias("n")
    )
    persons = days.groupBy("customer_unique_id").agg(F.slice(F.sort_array(F.collect_list(F.struct("day", "first", "n"))), 1, 2).alias("d"))
    first, after = F.get("d", F.lit(0)), F.get("d", F.lit(1))
    persons = persons.select(
        "customer_unique_id",
        first["first"]["order_id"].alias("order_id"),
        month_key(first["day"]).alias("cohort_month"),
        F.when(first["n"] > 1, F.lit(0)).otherwise(F.datediff(after["day"], first["day"])).alias("days"),
    )
    bought = items.select("order_id", "product_id").join(_categories(products), "product_id").select("order_id", "category_id").distinct()
    return persons.join(bought, "order_id").groupBy("cohort_month", "category_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("days").alias("converted_customers"),
        ratio(F.count("days"), F.count(F.lit(1))).alias("conversion_rate"),
        F.avg("days").alias("average_days_to_second"),
    )


def category_concentration(orders: DataFrame, items: DataFrame, products: DataFrame, delivered: str = DELIVERED) -> DataFrame:
    """Per category of delivered items: its sales, sellers and products, and the largest share of one of either.

    Sales are summed for each seller and product of a category first; both leaders come from these sums.
    """
    sold = items.join(orders.where(F.col("order_status") == delivered).select("order_id"), "order_id", "left_semi")
    sold = sold.join(_categories(products), "product_id").groupBy("category_id", "seller_id", "product_id").agg(F.sum("price").alias("sales"))

    def leader(of: str) -> DataFrame:
        """How many there are in each category, and the one with the highest sales; ties go to the smallest id."""
        sums = sold.groupBy("category_id", f"{of}_id").agg(F.sum("sales").alias("sales"))
        top = F.min(F.struct((-F.col("sales")).alias("sales"), F.col(f"{of}_id").alias("id")))
        found = sums.groupBy("category_id").agg(F.sum("sales").cast(MONEY).alias("total"), F.count(F.lit(1)).alias(f"{of}s"), top.alias("top"))
        return found.select("category_id", "total", f"{of}s", F.col("top.id").alias(f"top_{of}_id"), ratio(-F.col("top.sales"), F.col("total")).alias(f"top_{of}_share"))

    out = leader("seller").withColumnRenamed("total", "merchandise_gmv_brl").join(leader("product").drop("total"), "category_id")
    return out.select(
        "category_id", "merchandise_gmv_brl", "sellers", "products", "top_seller_id", "top_seller_share", "top_product_id", "top_product_share"
    )
