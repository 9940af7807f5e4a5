"""Data quality checks, reconciliations and quality gates.

Every check returns a small DataFrame of report rows, one per rule, table or relation,
so checks can be unioned and run together. The work behind each row is a Spark
aggregate over the whole table; only the finished report rows, a handful per check, are
ever collected, by the gates that decide whether a build may be published.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.columns import MONEY, is_blank, money_sum, ratio
from emporium.operators import retail
from emporium.operators.contracts import CONTRACTS, FOREIGN_KEYS, relation_name
from emporium.operators.warehouse import ORDER_TIME_COLUMNS, source_date_bounds

PASSED = "passed"
FAILED = "failed"


class QualityGateError(RuntimeError):
    """Raised when a quality gate has failed checks; the message names every one."""

    def __init__(self, gate: str, failed: list[str]):
        super().__init__(f"{gate} failed: {', '.join(failed)}")
        self.failed = failed


def status_of(ok: Column) -> Column:
    return F.when(ok, F.lit(PASSED)).otherwise(F.lit(FAILED))


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _within(observed: Column, expected: Column) -> Column:
    """|observed - expected| <= max(1e-6, 1e-9 |expected|), or both NULL."""
    tol = F.greatest(F.lit(1e-6), F.abs(expected) * 1e-9)
    return (observed.isNull() & expected.isNull()) | (F.abs(observed - expected) <= tol)


# ---------------------------------------------------------------- sources


def check_source_inputs(spark: SparkSession, tables: dict[str, DataFrame | None], contracts=CONTRACTS) -> DataFrame:
    """Per source: present, rows, required columns it lacks, and a status."""
    parts = []
    for name, contract in contracts.items():
        df = tables.get(name)
        if df is None:
            parts.append(
                spark.range(1).select(
                    F.lit(name).alias("table_name"),
                    F.lit(False).alias("present"),
                    F.lit(0).cast("bigint").alias("rows"),
                    F.array_sort(F.array(*[F.lit(c) for c in contract.required])).alias("missing_columns"),
                )
            )
            continue
        missing = sorted(set(contract.required) - set(df.columns))
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"),
                F.lit(True).alias("present"),
                F.col("rows").cast("bigint"),
                F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
            )
        )
    out = union_all(parts)
    ok = F.col("present") & (F.col("rows") > 0) & (F.size("missing_columns") == 0)
    return out.withColumn("status", status_of(ok))


def read_present(spark: SparkSession, root: str, names) -> dict[str, DataFrame | None]:
    """Read each named table, with None for a table that cannot be read."""
    from pyspark.errors import AnalysisException

    from emporium.sources.tables import read_table

    out = {}
    for n in names:
        try:
            out[n] = read_table(spark, root, n)
        except AnalysisException:
            out[n] = None
    return out


def key_digest(*key: str) -> Column:
    """16 bytes that stand for a key where keys are only compared; empty when a part is NULL.

    Checks compare every key of every table, so their shuffles carry MD5 digests instead of long or
    composite keys. Parts are digested one by one, so ("a", "bc") and ("ab", "c") stay different.
    """
    parts = [F.md5(F.col(k).cast("string")) for k in key]
    return F.coalesce(F.unhex(parts[0] if len(parts) == 1 else F.md5(F.concat(*parts))), F.lit("").cast("binary"))


def key_counts(df: DataFrame, key: list[str], name: str = "n") -> DataFrame:
    """Rows of each key, as (_k, n); all rows with a NULL key part are one group.

    Checks that read the same key of the same table through this share one shuffle.
    """
    return df.groupBy(key_digest(*key).alias("_k")).agg(F.count(F.lit(1)).alias(name))


def key_stats(df: DataFrame, key: list[str]) -> DataFrame:
    """One row: rows with a NULL key part, rows in repeated full keys, and distinct full keys."""
    full = F.length("_k") > 0
    return key_counts(df, key).agg(
        F.coalesce(F.sum(F.when(~full, F.col("n"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.coalesce(F.sum(F.when(full & (F.col("n") > 1), F.col("n"))), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.count(F.when(full, 1)).cast("bigint").alias("distinct_keys"),
    )


def joined_rows(left: DataFrame, lkey: list[str], right: DataFrame, rkey: list[str]) -> DataFrame:
    """One row: how many rows the inner join of two tables on a key has, from the rows of each key on both sides."""
    both = key_counts(left, lkey).join(key_counts(right, rkey, "m"), "_k", "inner")
    pairs = F.sum(F.when(F.length("_k") > 0, F.col("n") * F.col("m")))
    return both.agg(F.coalesce(pairs, F.lit(0)).cast("bigint").alias("observed"))


def check_unique_keys(tables: dict[str, DataFrame], contracts=CONTRACTS) -> DataFrame:
    """Each declared key: no NULL part and no duplicate, counting every row of a duplicate group."""
    parts = []
    for name, c in contracts.items():
        if not c.key:
            continue
        s = key_stats(tables[name], list(c.key))
        parts.append(
            s.select(
                F.lit(name).alias("table_name"),
                F.array(*[F.lit(k) for k in c.key]).alias("key_columns"),
                "null_key_rows",
                "duplicate_rows",
                "distinct_keys",
            )
        )
    out = union_all(parts)
    return out.withColumn("status", status_of((F.col("null_key_rows") == 0) & (F.col("duplicate_rows") == 0)))


def orphan_counts(child: DataFrame, ccol: str, parent: DataFrame, pcol: str) -> DataFrame:
    """One row: NULL references and orphan rows."""
    refs = key_counts(child, [ccol]).join(key_counts(parent, [pcol], "parents"), "_k", "left")
    full = F.length("_k") > 0
    return refs.agg(
        F.coalesce(F.sum(F.when(~full, F.col("n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce(F.sum(F.when(full & F.col("parents").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
    )


def orphan_stats(child: DataFrame, ccol: str, parent: DataFrame, pcol: str, sample: int = 5) -> DataFrame:
    """One row: NULL references, orphan rows and the first orphan values by string order.

    References are counted by value before they meet the parent's keys, so a value that a third of the
    child rows hold is one row in the join.
    """
    keys = parent.select(F.col(pcol).alias("_k")).where(F.col("_k").isNotNull()).distinct().withColumn("_known", F.lit(True))
    refs = child.groupBy(F.col(ccol).alias("_k")).agg(F.count(F.lit(1)).alias("n")).join(keys, "_k", "left")
    orphan = F.col("_k").isNotNull() & F.col("_known").isNull()
    counts = refs.agg(
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
    )
    # A report of the first few orphans: the limit is the feature.
    first = (
        refs.where(orphan)
        .select(F.col("_k").cast("string").alias("v"))
        .orderBy("v")
        .limit(sample)
        .agg(F.array_sort(F.collect_list("v")).alias("sample_orphans"))
    )
    return counts.crossJoin(first)


def check_foreign_keys(tables: dict[str, DataFrame], relations=FOREIGN_KEYS, samples: bool = True) -> DataFrame:
    """NULL references and orphans of each relation; ``samples`` adds the first orphan values."""
    stats = orphan_stats if samples else orphan_counts
    parts = []
    for child, ccol, parent, pcol in relations:
        s = stats(tables[child], ccol, tables[parent], pcol)
        parts.append(s.select(F.lit(relation_name(child, ccol, parent, pcol)).alias("relation"), "*"))
    out = union_all(parts)
    return out.withColumn("status", status_of((F.col("null_rows") == 0) & (F.col("orphan_rows") == 0)))


def _numeric_rule(df: DataFrame, name: str, col: str, ok: Column) -> DataFrame:
    v = F.col(col).cast("double")
    return df.agg(
        F.count(F.when(~F.coalesce(ok, F.lit(False)), 1)).cast("bigint").alias("violations"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
    ).select(F.lit(name).alias("check_column"), "violations", "min_value", "max_value")


def check_amounts_and_scores(items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Money present, numeric (not NaN) and >= 0; review scores present and in 1-5."""

    def amount_ok(c):
        x = F.col(c).cast("double")
        return x.isNotNull() & ~F.isnan(x) & (x >= 0)

    parts = [
        _numeric_rule(items, "order_items.price", "price", amount_ok("price")),
        _numeric_rule(items, "order_items.freight_value", "freight_value", amount_ok("freight_value")),
        _numeric_rule(payments, "order_payments.payment_value", "payment_value", amount_ok("payment_value")),
        _numeric_rule(
            reviews, "order_reviews.review_score", "review_score",
            F.col("review_score").isNotNull() & F.col("review_score").between(1, 5),
        ),
    ]
    return union_all(parts).withColumn("status", status_of(F.col("violations") == 0))


TIMESTAMP_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm:ss.SSSSSS", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm", "yyyy-MM-dd"]


def parse_time(c: Column, dtype) -> Column:
    """A typed time column is itself; text is tried against several formats."""
    from pyspark.sql.types import StringType

    if isinstance(dtype, StringType):
        return F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in TIMESTAMP_FORMATS]).cast("timestamp_ntz")
    return c.cast("timestamp_ntz")


def time_stats(tables: dict[str, DataFrame], columns: list[tuple[str, str]]) -> DataFrame:
    """One row per (table, column): present, invalid and valid values and their bounds; one scan for each table."""
    by_table: dict[str, list[str]] = {}
    for table, col in columns:
        by_table.setdefault(table, []).append(col)
    parts = []
    for table, cols in by_table.items():
        stats = []
        for c in cols:
            t = parse_time(F.col(c), tables[table].schema[c].dataType)
            stats.append(
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.count(F.col(c)).cast("bigint").alias("non_null"),
                    F.count(F.when(F.col(c).isNotNull() & t.isNull(), 1)).cast("bigint").alias("invalid"),
                    F.count(t).cast("bigint").alias("valid"),
                    F.count(F.lit(1)).cast("bigint").alias("rows"),
                    F.min(t).alias("min_value"),
                    F.max(t).alias("max_value"),
                )
            )
        parts.append(tables[table].agg(F.array(*stats).alias("stats")).select(F.inline("stats")))
    return union_all(parts)


SOURCE_TIME_COLUMNS = [("mkt_orders", c) for c in ORDER_TIME_COLUMNS] + [
    ("order_items", "shipping_limit_date"),
    ("order_reviews", "review_creation_date"),
    ("order_reviews", "review_answer_timestamp"),
]


def check_timestamps(tables: dict[str, DataFrame], columns=SOURCE_TIME_COLUMNS) -> DataFrame:
    out = time_stats(tables, columns).select(
        F.concat_ws(".", "table_name", "column_name").alias("check_column"), "non_null", "invalid", "min_value", "max_value"
    )
    bad = (F.col("invalid") > 0) | (
        (F.col("check_column") == "mkt_orders.order_purchase_timestamp") & (F.col("non_null") == 0)
    )
    return out.withColumn("status", status_of(~bad))


# ---------------------------------------------------------------- retail row rules


def _rules_report(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Violations per rule in one aggregate pass; NULL passes unless the rule says otherwise."""
    row = df.agg(*[F.count(F.when(~F.coalesce(r, F.lit(True)), 1)).cast("bigint").alias(n) for n, r in rules])
    return row.unpivot([], [n for n, _ in rules], "rule", "violations")


def check_retail_row_rules(orders: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    g, d, n, r, c = (F.col(x) for x in ("gross_amount", "discount_amount", "net_sales", "refund_amount", "cost"))
    s = F.col("status")
    any_null = reduce(lambda a, b: a | b, [F.col(x).isNull() for x in orders.columns])
    order_rules = [
        ("orders_not_null", F.coalesce(~any_null, F.lit(False))),
        ("gross_is_quantity_times_price", g == F.col("quantity") * F.col("unit_price")),
        ("discount_within_gross", (d >= 0) & (d <= g)),
        ("completed_accounting", ~((s == "completed") & ((n != g - d) | (r != 0)))),
        ("refunded_accounting", ~((s == "refunded") & ((r != g - d) | (n != 0) | (c != 0)))),
        ("cancelled_accounting", ~((s == "cancelled") & ((n != 0) | (r != 0) | (c != 0)))),
        ("status_known", s.isin(retail.COMPLETED, retail.REFUNDED, retail.CANCELLED)),
        ("quantity_positive", F.col("quantity") > 0),
    ]
    product_rules = [
        ("product_price_positive", F.col("price") > 0),
        ("product_rating_range", F.col("rating").between(1, 5)),
    ]
    user_rules = [("repeat_propensity_range", F.col("repeat_propensity").between(0, 1))]
    out = union_all(
        [_rules_report(orders, order_rules), _rules_report(products, product_rules), _rules_report(users, user_rules)]
    )
    return out.withColumn("status", status_of(F.col("violations") == 0))


def validate_catalog(products: DataFrame) -> DataFrame:
    """Strict catalogue check: nine rules, and ``passed_all`` only when every rule passes."""
    ids = products.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    dup = ids.agg(
        F.coalesce(F.sum(F.when(F.col("product_id").isNotNull() & (F.col("n") > 1), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("duplicate_product_id")
    )

    def invalid_count(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) < 0)

    rules = products.agg(
        F.count(F.when(is_blank("product_id"), 1)).cast("bigint").alias("blank_product_id"),
        F.count(F.when(is_blank("product_name"), 1)).cast("bigint").alias("blank_product_name"),
        F.count(F.when(is_blank("category"), 1)).cast("bigint").alias("blank_category"),
        F.count(F.when(F.col("price").isNull() | (F.col("price") <= 0), 1)).cast("bigint").alias("price_not_positive"),
        F.count(F.when(F.col("rating").isNull() | ~F.col("rating").between(0.01, 5), 1)).cast("bigint").alias("rating_out_of_range"),
        F.count(F.when(invalid_count("review_count"), 1)).cast("bigint").alias("review_count_invalid"),
        F.count(F.when(invalid_count("sold_count"), 1)).cast("bigint").alias("sold_count_invalid"),
        F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).cast("bigint").alias("empty_catalog"),
    ).crossJoin(dup)
    names = [
        "blank_product_id", "blank_product_name", "blank_category", "duplicate_product_id", "price_not_positive",
        "rating_out_of_range", "review_count_invalid", "sold_count_invalid", "empty_catalog",
    ]
    all_ok = reduce(lambda a, b: a & b, [F.col(x) == 0 for x in names])
    long = rules.withColumn("passed_all", all_ok).unpivot(["passed_all"], names, "rule", "violations")
    return long.select("rule", "violations", status_of(F.col("violations") == 0).alias("status"), "passed_all")


# ---------------------------------------------------------------- warehouse checks


def _count_row(name: str, df: DataFrame, label: str = "table_name") -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("observed")).select(F.lit(name).alias(label), "observed")


def check_warehouse_counts(warehouse: dict[str, DataFrame], sources: dict[str, DataFrame]) -> DataFrame:
    """Warehouse tables keep their source row counts; one customer row per person."""
    pairs = [
        ("fact_orders", "mkt_orders"),
        ("fact_order_items", "order_items"),
        ("fact_payments", "order_payments"),
        ("fact_reviews", "order_reviews"),
        ("dim_product", "mkt_products"),
        ("dim_seller", "sellers"),
        ("bridge_customer_identity", "mkt_customers"),
    ]
    parts = []
    for w, s in pairs:
        exp = sources[s].agg(F.count(F.lit(1)).cast("bigint").alias("expected"))
        parts.append(_count_row(w, warehouse[w]).crossJoin(exp))
    persons = key_stats(sources["mkt_customers"], ["customer_unique_id"]).select(F.col("distinct_keys").alias("expected"))
    parts.append(_count_row("dim_customer", warehouse["dim_customer"]).crossJoin(persons))
    return union_all(parts).withColumn("status", status_of(F.col("observed") == F.col("expected")))


def check_identity_mapping(warehouse: dict[str, DataFrame], sources: dict[str, DataFrame]) -> DataFrame:
    """Bridge, order identities and reviews join back to their sources on two columns."""
    cust = sources["mkt_customers"].select("customer_id", "customer_unique_id")
    bridge = warehouse["bridge_customer_identity"]
    person = ["customer_id", "customer_unique_id"]
    b = joined_rows(bridge, person, cust, person)
    fo = warehouse["fact_orders"].select("order_id", "customer_id", "customer_unique_id")
    o = fo.join(sources["mkt_orders"].select("order_id"), "order_id", "inner").join(
        cust, ["customer_id", "customer_unique_id"], "inner"
    )
    rv = joined_rows(
        warehouse["fact_reviews"], ["source_review_id", "order_id"], sources["order_reviews"], ["review_id", "order_id"]
    )
    parts = [
        b.select(F.lit("bridge_mapping").alias("check"), "observed").crossJoin(_count_row("x", bridge).select(F.col("observed").alias("expected"))),
        _count_row("order_identity", o, "check").crossJoin(
            _count_row("x", warehouse["fact_orders"]).select(F.col("observed").alias("expected"))
        ),
        rv.select(F.lit("review_source_mapping").alias("check"), "observed").crossJoin(
            _count_row("x", warehouse["fact_reviews"]).select(F.col("observed").alias("expected"))
        ),
    ]
    return union_all(parts).withColumn("status", status_of(F.col("observed") == F.col("expected")))


def check_status_values(warehouse: dict[str, DataFrame], orders: DataFrame, forbidden=("completed", "refunded"), currency: str = "BRL") -> DataFrame:
    """Warehouse statuses equal the source's and hold no retail status; facts hold one currency."""
    w = warehouse["fact_orders"].select(F.col("order_status").alias("s")).distinct()
    src = orders.select(F.col("order_status").alias("s")).distinct()
    diff = w.exceptAll(src).unionByName(src.exceptAll(w)).agg(F.count(F.lit(1)).alias("d"))
    found = w.agg(
        F.array_sort(F.collect_list("s")).alias("observed"),
        F.max(F.when(F.col("s").isin(*forbidden), 1).otherwise(0)).alias("bad"),
    )
    status_row = found.crossJoin(diff).select(
        F.lit("status_set").alias("check"),
        "observed",
        (F.col("d") + F.coalesce(F.col("bad"), F.lit(0))).cast("bigint").alias("violations"),
    )
    cur = union_all(
        [warehouse[t].select(F.col("currency_code").alias("c")) for t in ("fact_orders", "fact_order_items", "fact_payments") if "currency_code" in warehouse[t].columns]
    ).where(F.col("c").isNotNull()).distinct()
    cur_row = cur.agg(F.array_sort(F.collect_list("c")).alias("observed")).select(
        F.lit("currency_brl").alias("check"),
        "observed",
        F.when(F.size("observed") == 0, 1)
        .otherwise(F.size(F.array_remove("observed", currency)))
        .cast("bigint")
        .alias("violations"),
    )
    return status_row.unionByName(cur_row).withColumn("status", status_of(F.col("violations") == 0))


def check_date_coverage(dim_date: DataFrame, orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    b = source_date_bounds(orders, items, reviews)
    d = dim_date.agg(
        F.min("calendar_date").alias("observed_min"),
        F.max("calendar_date").alias("observed_max"),
        F.count(F.lit(1)).cast("bigint").alias("days"),
    )
    j = b.crossJoin(d).select(
        F.col("min_date").alias("expected_min"),
        F.col("max_date").alias("expected_max"),
        "observed_min",
        "observed_max",
        "days",
        (F.datediff("max_date", "min_date") + 1 - F.col("days")).cast("bigint").alias("gaps"),
    )
    ok = (F.col("expected_min") == F.col("observed_min")) & (F.col("expected_max") == F.col("observed_max")) & (F.col("gaps") == 0)
    return j.withColumn("status", status_of(F.coalesce(ok, F.lit(False))))


def check_join_fanout(items: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    before = items.agg(F.count(F.lit(1)).alias("rows_before"), money_sum("price").alias("amount_before"))
    # The smaller parents come first, so that rows meet the orders with nothing but their order and price.
    joined = (
        items.select("order_id", "product_id", "seller_id", "price")
        .join(sellers.select("seller_id"), "seller_id", "inner")
        .join(products.select("product_id"), "product_id", "inner")
        .select(key_digest("order_id").alias("_k"), "price")
        .join(orders.where(F.col("order_id").isNotNull()).select(key_digest("order_id").alias("_k")), "_k", "inner")
    )
    after = joined.agg(F.count(F.lit(1)).alias("rows_after"), money_sum("price").alias("amount_after"))
    j = before.crossJoin(after).select(
        F.col("rows_before").cast("bigint"),
        F.col("rows_after").cast("bigint"),
        F.coalesce("amount_before", F.lit(0).cast(MONEY)).alias("amount_before"),
        F.coalesce("amount_after", F.lit(0).cast(MONEY)).alias("amount_after"),
    )
    ok = (F.col("rows_before") == F.col("rows_after")) & (F.abs(F.col("amount_before") - F.col("amount_after")) <= 1e-6)
    return j.withColumn("status", status_of(ok))


# ---------------------------------------------------------------- mart reconciliations


def reconcile_overview(overview: DataFrame, orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame, delivered: str = "delivered") -> DataFrame:
    """Recompute six headline figures straight from source rows and compare with the overview."""
    d = orders.where(F.col("order_status") == delivered).select("order_id", "customer_id")
    gmv = items.join(d.select("order_id"), "order_id", "left_semi").agg(F.sum("price").cast("double").alias("merchandise_gmv_brl"))
    paid = payments.join(d.select("order_id"), "order_id", "left_semi").agg(F.sum("payment_value").cast("double").alias("paid_value_brl"))
    people = (
        d.join(customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")
        .groupBy("customer_unique_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(
            F.count(F.lit(1)).cast("double").alias("purchasing_customers"),
            F.count(F.when(F.col("n") >= 2, 1)).cast("double").alias("repeat_customers"),
        )
        .withColumn("repeat_purchase_rate", ratio("repeat_customers", "purchasing_customers"))
    )
    score = reviews.join(d.select("order_id"), "order_id", "left_semi").agg(
        F.avg(F.col("review_score").cast("double")).alias("average_review_score")
    )
    metrics = ["merchandise_gmv_brl", "paid_value_brl", "purchasing_customers", "repeat_customers", "repeat_purchase_rate", "average_review_score"]
    expected = gmv.crossJoin(paid).crossJoin(people).crossJoin(score).select(*[F.col(m).cast("double") for m in metrics])
    exp_long = expected.unpivot([], metrics, "metric", "expected")
    obs_long = overview.select(*[F.col(m).cast("double") for m in metrics]).unpivot([], metrics, "metric", "observed")
    j = obs_long.join(exp_long, "metric", "full_outer")
    return j.select("metric", "observed", "expected", status_of(_within(F.col("observed"), F.col("expected"))).alias("status"))


MONTHLY_RECONCILED = ["total_placed_orders", "orders", "merchandise_gmv_brl", "paid_value_brl", "units_sold", "freight_value_brl", "canceled_orders"]
CATEGORY_RECONCILED = ["merchandise_gmv_brl", "units_sold", "freight_value_brl"]


def reconcile_rollups(overview: DataFrame, monthly: DataFrame, category: DataFrame, segments: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly, category and segment marts add up to the overview; shares and counts agree."""
    ov = overview.select(*[F.col(c).cast("double").alias(c) for c in set(MONTHLY_RECONCILED) | {"purchasing_customers"}])
    m = monthly.agg(*[F.sum(c).cast("double").alias(f"monthly_{c}") for c in MONTHLY_RECONCILED], F.count(F.lit(1)).cast("double").alias("month_count"))
    c = category.agg(*[F.sum(x).cast("double").alias(f"category_{x}") for x in CATEGORY_RECONCILED])
    s = segments.agg(
        F.sum("customers").cast("double").alias("segment_customers"),
        F.sum("customer_share").cast("double").alias("segment_share_total"),
    )
    months = orders.select(F.date_format("order_purchase_timestamp", "yyyy-MM").alias("m")).distinct().agg(
        F.count(F.lit(1)).cast("double").alias("_months")
    )
    row = ov.crossJoin(m).crossJoin(c).crossJoin(s).crossJoin(months)
    pairs = (
        [(f"monthly_{x}", f"monthly_{x}", x) for x in MONTHLY_RECONCILED]
        + [(f"category_{x}", f"category_{x}", x) for x in CATEGORY_RECONCILED]
        + [("segment_customers", "segment_customers", "purchasing_customers")]
    )
    parts = [row.select(F.lit(n).alias("check"), F.col(o).alias("observed"), F.col(e).alias("expected")) for n, o, e in pairs]
    parts.append(row.select(F.lit("segment_share_total").alias("check"), F.col("segment_share_total").alias("observed"), F.lit(1.0).alias("expected")))
    parts.append(row.select(F.lit("month_count").alias("check"), F.col("month_count").alias("observed"), F.col("_months").alias("expected")))
    out = union_all(parts)
    return out.withColumn("status", status_of(F.coalesce(_within(F.col("observed"), F.col("expected")), F.lit(False))))


def check_rfm(rfm: DataFrame, orders: DataFrame, customers: DataFrame, delivered: str = "delivered") -> DataFrame:
    """Compare the RFM mart with a fresh count of delivered orders per person."""
    fresh = (
        orders.where(F.col("order_status") == delivered)
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")
        .groupBy("customer_unique_id")
        .agg(F.count(F.lit(1)).alias("_freq"), F.max(F.to_date("order_purchase_timestamp")).alias("_last"))
    )
    j = rfm.select("customer_unique_id", "frequency", "last_purchase_date").join(fresh, "customer_unique_id", "full_outer")
    freq = j.agg(
        F.count(F.when(~F.coalesce(F.col("frequency") == F.col("_freq"), F.lit(False)), 1)).cast("bigint").alias("frequency_matches"),
        F.count(F.when(~F.coalesce(F.col("last_purchase_date") == F.col("_last"), F.lit(False)), 1)).cast("bigint").alias("last_purchase_matches"),
    )
    in_range = reduce(lambda a, b: a & b, [F.col(s).between(1, 5) for s in ("r_score", "f_score", "m_score")])
    scores = rfm.agg(
        F.count(F.when(~F.coalesce(in_range, F.lit(False)), 1)).cast("bigint").alias("scores_in_range"),
        F.count(F.when(~F.coalesce(F.col("rfm_score") == F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score"), F.lit(False)), 1)).cast("bigint").alias("composite_adds_up"),
        (F.greatest(F.count_distinct("as_of_date"), F.lit(1)) - 1).cast("bigint").alias("single_as_of_date"),
    )
    names = ["frequency_matches", "last_purchase_matches", "scores_in_range", "composite_adds_up", "single_as_of_date"]
    out = freq.crossJoin(scores).unpivot([], names, "check", "violations")
    return out.withColumn("status", status_of(F.col("violations") == 0))


RECONCILED_KPIS = ["gmv", "net_sales", "orders", "gross_profit", "ctr", "cvr", "roas"]


def reconcile_retail_kpis(orders: DataFrame, ads: DataFrame) -> DataFrame:
    """Seven retail KPIs by two independent formulations, which must agree."""
    a = retail.kpi_summary(orders, ads).where(F.col("kpi").isin(*RECONCILED_KPIS)).withColumnRenamed("value", "value_a")
    b_orders = orders.agg(
        F.sum(F.when(F.col("status").isin(retail.COMPLETED, retail.REFUNDED), F.col("gross_amount"))).cast("double").alias("gmv"),
        F.sum("net_sales").cast("double").alias("net_sales"),
        F.count_distinct(F.when(F.col("status") == retail.COMPLETED, F.col("order_id"))).cast("double").alias("orders"),
        F.sum(F.col("net_sales") - F.col("cost")).cast("double").alias("gross_profit"),
    )
    b_ads = ads.agg(
        ratio(F.sum("clicks"), F.sum("impressions")).alias("ctr"),
        ratio(F.sum("conversions"), F.sum("clicks")).alias("cvr"),
        ratio(F.sum("attributed_revenue"), F.sum("spend")).alias("roas"),
    )
    b = b_orders.crossJoin(b_ads).unpivot([], RECONCILED_KPIS, "kpi", "value_b")
    j = a.join(b, "kpi", "full_outer")
    ok = (F.col("value_a").isNull() & F.col("value_b").isNull()) | (
        F.abs(F.col("value_a") - F.col("value_b")) <= 0.02 + 1e-9 * F.abs(F.col("value_b"))
    )
    return j.select("kpi", "value_a", "value_b", status_of(F.coalesce(ok, F.lit(False))).alias("status"))


# ---------------------------------------------------------------- gates


def gate(report: DataFrame, name: str) -> DataFrame:
    """Collect the (check, status) rows, one per check, and raise naming every failed check."""
    rows = report.select("check", "status").collect()
    failed = sorted(r["check"] for r in rows if r["status"] != PASSED)
    if failed:
        raise QualityGateError(name, failed)
    spark = report.sparkSession
    return spark.createDataFrame([(r["check"], r["status"]) for r in rows], "check string, status string")


def summarize(name: str, report: DataFrame) -> DataFrame:
    """Fold a multi-row report into one (check, status) row: passed only if every row passed."""
    return report.agg(
        F.when(F.count(F.when(F.col("status") != PASSED, 1)) == 0, F.lit(PASSED)).otherwise(F.lit(FAILED)).alias("status")
    ).select(F.lit(name).alias("check"), "status")
