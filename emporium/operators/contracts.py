"""Source contracts of the marketplace: required columns with types, keys, times and relations."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructField, StructType


@dataclass(frozen=True)
class SourceContract:
    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...] = ()
    time_columns: tuple[str, ...] = ()
    money_columns: tuple[str, ...] = ()
    extra: dict = field(default_factory=dict)

    @property
    def required(self) -> list[str]:
        return [c for c, _ in self.columns]

    def schema(self) -> StructType:
        from pyspark.sql.types import _parse_datatype_string

        return StructType([StructField(c, _parse_datatype_string(t), True) for c, t in self.columns])


MONEY = "decimal(18,2)"
TS = "timestamp_ntz"

CONTRACTS = {
    c.name: c
    for c in [
        SourceContract(
            "mkt_customers",
            (("customer_id", "string"), ("customer_unique_id", "string"), ("customer_zip_code_prefix", "int"),
             ("customer_city", "string"), ("customer_state", "string")),
            key=("customer_id",),
        ),
        SourceContract(
            "geolocation",
            (("geolocation_zip_code_prefix", "int"), ("geolocation_lat", "double"), ("geolocation_lng", "double"),
             ("geolocation_city", "string"), ("geolocation_state", "string")),
        ),
        SourceContract(
            "mkt_orders",
            (("order_id", "string"), ("customer_id", "string"), ("order_status", "string"),
             ("order_purchase_timestamp", TS), ("order_approved_at", TS), ("order_delivered_carrier_date", TS),
             ("order_delivered_customer_date", TS), ("order_estimated_delivery_date", TS)),
            key=("order_id",),
            time_columns=("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                          "order_delivered_customer_date", "order_estimated_delivery_date"),
        ),
        SourceContract(
            "order_items",
            (("order_id", "string"), ("order_item_id", "int"), ("product_id", "string"), ("seller_id", "string"),
             ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY)),
            key=("order_id", "order_item_id"),
            time_columns=("shipping_limit_date",),
            money_columns=("price", "freight_value"),
        ),
        SourceContract(
            "order_payments",
            (("order_id", "string"), ("payment_sequential", "int"), ("payment_type", "string"),
             ("payment_installments", "int"), ("payment_value", MONEY)),
            key=("order_id", "payment_sequential"),
            money_columns=("payment_value",),
        ),
        SourceContract(
            "order_reviews",
            (("review_id", "string"), ("order_id", "string"), ("review_score", "int"),
             ("review_comment_title", "string"), ("review_comment_message", "string"),
             ("review_creation_date", TS), ("review_answer_timestamp", TS)),
            key=("review_id", "order_id"),
            time_columns=("review_creation_date", "review_answer_timestamp"),
        ),
        SourceContract(
            "mkt_products",
            (("product_id", "string"), ("product_category_name", "string"), ("product_name_lenght", "double"),
             ("product_description_lenght", "double"), ("product_photos_qty", "double"),
             ("product_weight_g", "double"), ("product_length_cm", "double"), ("product_height_cm", "double"),
             ("product_width_cm", "double")),
            key=("product_id",),
        ),
        SourceContract(
            "sellers",
            (("seller_id", "string"), ("seller_zip_code_prefix", "int"), ("seller_city", "string"),
             ("seller_state", "string")),
            key=("seller_id",),
        ),
        SourceContract(
            "category_translation",
            (("product_category_name", "string"), ("product_category_name_english", "string")),
            key=("product_category_name",),
        ),
    ]
}

# The six enforced source relations: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("mkt_orders", "customer_id", "mkt_customers", "customer_id"),
    ("order_items", "order_id", "mkt_orders", "order_id"),
    ("order_items", "product_id", "mkt_products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "mkt_orders", "order_id"),
    ("order_reviews", "order_id", "mkt_orders", "order_id"),
]

# Further relations that are profiled but not enforced.
PROFILED_RELATIONS = FOREIGN_KEYS + [
    ("mkt_customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("mkt_products", "product_category_name", "category_translation", "product_category_name"),
]


def relation_name(child: str, ccol: str, parent: str, pcol: str) -> str:
    return f"{child}.{ccol}->{parent}.{pcol}"
