"""Where customers and sellers are, and what their distance does to deliveries."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.columns import money_sum, trim_all
from emporium.operators.ranking import materialize, running_sum
from emporium.operators.warehouse import DELIVERED

EARTH_RADIUS_KM = 6371


@lru_cache(maxsize=1)
def _accented() -> tuple[str, str]:
    """Letters that are a base letter with accents, and these base letters, in the same order."""
    split = {c: unicodedata.normalize("NFD", c) for c in map(chr, range(0xC0, 0x1F00))}
    found = {c: s[0] for c, s in split.items() if len(s) > 1 and all(map(unicodedata.combining, s[1:]))}
    return "".join(found), "".join(found.values())


def without_accents(text: Column) -> Column:
    """``text`` with accented letters as plain ones, whether the accent is part of the letter or follows it."""
    return F.regexp_replace(F.translate(text, *_accented()), r"\p{Mn}+", "")


def dim_geography(geolocation: DataFrame) -> DataFrame:
    """One row per postal prefix: a point and a place that stand for its repeated, inconsistent observations.

    Coordinates are exact medians. Equal rows are counted first; the remaining values are sorted over all tasks
    and summed up to the middle, so a prefix with a tenth of all rows is spread like any other.
    """
    g = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"),
        F.col("geolocation_city").alias("city"),
        F.col("geolocation_state").alias("state"),
    )
    rows = materialize(g.groupBy(*g.columns).agg(F.count(F.lit(1)).alias("n")))
    size = rows.groupBy("zip_code_prefix").agg(F.sum("n").alias("observations"), (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"))
    city = _most_frequent(rows, without_accents(trim_all(F.lower("city"))), "representative_city")
    state = _most_frequent(rows, F.col("state"), "representative_state")
    out = size.join(_medians(rows), "zip_code_prefix", "left").join(city, "zip_code_prefix", "left").join(state, "zip_code_prefix", "left")
    return out.select("zip_code_prefix", "observations", "repeated_rows", "latitude", "longitude", "representative_city", "representative_state")


def _most_frequent(rows: DataFrame, text: Column, out: str) -> DataFrame:
    """The text with the most observations in each prefix; ties go to the smallest."""
    counted = rows.select("zip_code_prefix", "n", text.alias("text")).where("text is not null")
    counted = counted.groupBy("zip_code_prefix", "text").agg(F.sum("n").alias("n"))
    return counted.groupBy("zip_code_prefix").agg(F.min(F.struct(-F.col("n"), "text")).getField("text").alias(out))


def _medians(rows: DataFrame) -> DataFrame:
    pair = F.array(*[F.struct(F.lit(a).alias("axis"), F.col(a).alias("value")) for a in ("lat", "lng")])
    values = rows.select("zip_code_prefix", "n", F.explode(pair).alias("p")).select("zip_code_prefix", "n", "p.*").where("value is not null")
    values = values.groupBy("zip_code_prefix", "axis", "value").agg(F.sum("n").alias("n"))
    total = values.groupBy("zip_code_prefix", "axis").agg(F.sum("n").alias("total"))
    ranked = running_sum(values, ["zip_code_prefix", "axis"], [F.col("value")], F.col("n"), out="until").join(total, ["zip_code_prefix", "axis"])

    def middle(axis: str) -> Column:
        """The mean of the values at the one or two middle places."""
        low, high = (F.min(F.when((F.col("axis") == axis) & (F.col("until") >= F.floor((F.col("total") + k) / 2)), F.col("value"))) for k in (1, 2))
        return (low + high) / 2

    return ranked.groupBy("zip_code_prefix").agg(middle("lat").alias("latitude"), middle("lng").alias("longitude"))


def distance_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Great-circle distance on a sphere, in degrees to kilometres."""
    half_lat, half_lng = F.radians(lat_b - lat_a) / 2, F.radians(lng_b - lng_a) / 2
    chord = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(half_lng), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def delivery_experience(
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geography: DataFrame,
    delivered: str = DELIVERED,
    low_rating: int = 2,
) -> DataFrame:
    """Per route between states: shipments, freight, distance, delivery time, lateness and review scores.

    A shipment is what one seller sent for one delivered order. ``geography`` has one point for each prefix, and items
    and reviews are reduced to shipments and orders first, so no join multiplies shipments. A shipment without a value
    that a mean needs is left out of that mean only.
    """
    o = orders.where(F.col("order_status") == delivered).select(
        "order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"
    )
    sent = items.groupBy("order_id", "seller_id").agg(F.sum("freight_value").alias("freight"))
    score = F.col("review_score")
    rated = reviews.groupBy("order_id").agg(
        F.sum(score).alias("scores"), F.count(score).alias("reviews"), F.count(F.when(score <= low_rating, 1)).alias("low")
    )
    point = geography.select("zip_code_prefix", "latitude", "longitude")

    def place(df: DataFrame, prefix: str, name: str) -> DataFrame:
        columns = [F.col("zip_code_prefix").alias(f"_{name}"), F.col("latitude").alias(f"{name}_lat"), F.col("longitude").alias(f"{name}_lng")]
        return df.join(point.select(*columns), F.col(prefix) == F.col(f"_{name}"), "left").drop(prefix, f"_{name}")

    buyer = place(customers.select("customer_id", "customer_state", "customer_zip_code_prefix"), "customer_zip_code_prefix", "buyer")
    shop = place(sellers.select("seller_id", "seller_state", "seller_zip_code_prefix"), "seller_zip_code_prefix", "shop")
    s = sent.join(o, "order_id").join(rated, "order_id", "left").join(buyer, "customer_id", "left").join(shop, "seller_id", "left")
    taken = F.timestamp_diff("MICROSECOND", F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")) / 86_400_000_000
    late = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    return s.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("shipments"),
        money_sum("freight").alias("freight_value_brl"),
        F.avg(distance_km(F.col("shop_lat"), F.col("shop_lng"), F.col("buyer_lat"), F.col("buyer_lng"))).alias("average_distance_km"),
        F.avg(taken).alias("average_delivery_days"),
        F.avg(late.cast("int")).alias("late_rate"),
        F.try_divide(F.sum("scores"), F.sum("reviews")).alias("average_review_score"),
        F.try_divide(F.sum("low"), F.sum("reviews")).alias("low_rating_rate"),
    )
