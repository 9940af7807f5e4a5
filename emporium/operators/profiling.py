"""Profiling of source tables: columns, table shape, keys, times, relations and cardinality.

Column profiles unpivot every table into (table, column, value) rows once and aggregate
them by column, so one pass serves all columns of all tables; values repeated in a hot
key collapse map side before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.quality import time_stats, union_all

EXACT_UP_TO = 1000
APPROX_RSD = 0.01


def _long_values(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, value) for every cell, values cast to text."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        wide = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
        parts.append(wide.unpivot([], cols, "column_name", "value").select(F.lit(name).alias("table_name"), "column_name", "value"))
    return union_all(parts)


def _column_meta(spark, tables: dict[str, DataFrame]) -> DataFrame:
    rows = [
        (name, f.name, i + 1, f.dataType.simpleString())
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string")


def _row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n, df in tables.items()]
    )


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: position, type, missing count and rate, exact distinct count."""
    spark = next(iter(tables.values())).sparkSession
    per_value = _long_values(tables).groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_col = per_value.groupBy("table_name", "column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("missing"),
        F.count("value").cast("bigint").alias("distinct_values"),
    )
    return _finish(spark, tables, per_col, "distinct_values")


def _finish(spark, tables, per_col: DataFrame, measure: str) -> DataFrame:
    meta = _column_meta(spark, tables)
    j = meta.join(per_col, ["table_name", "column_name"], "left").join(_row_counts(tables), "table_name", "left")
    return j.select(
        "table_name",
        "column_name",
        "position",
        "data_type",
        F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"),
        F.when(F.col("rows") == 0, F.lit(0.0)).otherwise(F.coalesce("missing", F.lit(0)) / F.col("rows")).alias("missing_rate"),
        F.coalesce(F.col(measure), F.lit(0)).alias(measure),
    )


def profile_columns_approx(tables: dict[str, DataFrame], exact_up_to: int = EXACT_UP_TO, rsd: float = APPROX_RSD) -> DataFrame:
    """As ``profile_columns`` with a HyperLogLog distinct estimate, made exact for small columns.

    One pass gives exact missing counts and the estimate; a second pass counts exactly
    the columns whose estimate is at most ``exact_up_to``, which are cheap by definition.
    """
    spark = next(iter(tables.values())).sparkSession
    long = _long_values(tables)
    est = long.groupBy("table_name", "column_name").agg(
        F.count(F.when(F.col("value").isNull(), 1)).cast("bigint").alias("missing"),
        F.approx_count_distinct("value", rsd).cast("double").alias("estimate"),
    )
    # One row per column: the list of small columns is bounded by the schema.
    small = [(r["table_name"], r["column_name"]) for r in est.where(F.col("estimate") <= exact_up_to).collect()]
    if small:
        keys = spark.createDataFrame(small, "table_name string, column_name string")
        exact = (
            long.join(F.broadcast(keys), ["table_name", "column_name"], "left_semi")
            .where(F.col("value").isNotNull())
            .distinct()
            .groupBy("table_name", "column_name")
            .agg(F.count(F.lit(1)).cast("double").alias("exact"))
        )
        est = est.join(exact, ["table_name", "column_name"], "left").withColumn(
            "estimate", F.coalesce(F.col("exact"), F.col("estimate"))
        ).drop("exact")
    return _finish(spark, tables, est.withColumnRenamed("estimate", "distinct_estimate"), "distinct_estimate")


def stored_files(spark, paths: dict[str, str]) -> DataFrame:
    """(table_name, path, file_name, bytes) of every stored data file, listed by Spark.

    Only the file metadata is read; file contents are not selected, so not loaded.
    """
    parts = []
    for name, path in paths.items():
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(path)
            .select("path", "length")
            .withColumn("file_name", F.element_at(F.split("path", "/"), -1))
            .where(~F.col("file_name").startswith("_") & ~F.col("file_name").startswith("."))
        )
        parts.append(files.select(F.lit(name).alias("table_name"), "path", "file_name", F.col("length").alias("bytes")))
    return union_all(parts)


def duplicate_stats(df: DataFrame) -> DataFrame:
    """One row: rows, surplus duplicate rows and rows in duplicate groups (NULLs equal)."""
    g = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return g.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("rows_in_duplicate_groups"),
    )


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in tables.items():
        parts.append(
            duplicate_stats(df).select(
                F.lit(name).alias("table_name"),
                "rows",
                F.lit(len(df.columns)).alias("columns"),
                "duplicate_rows",
                "rows_in_duplicate_groups",
            )
        )
    return union_all(parts)


def sample_rows(df: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` rows in stored order (file, then row position) as JSON texts."""
    cols = df.columns
    # A fixed small sample: the limit is the feature, taken by a distributed top-k.
    ordered = df.select(*cols, F.col("_metadata.file_path").alias("_f"), F.col("_metadata.row_index").alias("_i"))
    first = ordered.orderBy("_f", "_i").limit(n)
    return first.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("_f", "_i", F.to_json(F.struct(*cols)).alias("j")))),
            lambda s: s["j"],
        ).alias("sample_rows")
    )


def profile_table(tables: dict[str, DataFrame], paths: dict[str, str]) -> DataFrame:
    """Per table: rows, columns, stored bytes, duplicates and the first three rows."""
    spark = next(iter(tables.values())).sparkSession
    shape = table_shape(tables)
    sizes = stored_files(spark, paths).groupBy("table_name").agg(F.sum("bytes").cast("bigint").alias("stored_bytes"))
    samples = union_all([sample_rows(df).select(F.lit(n).alias("table_name"), "sample_rows") for n, df in tables.items()])
    j = shape.join(sizes, "table_name", "left").join(samples, "table_name", "left")
    return j.select("table_name", "rows", "columns", "stored_bytes", "duplicate_rows", "rows_in_duplicate_groups", "sample_rows")


def key_profile(df: DataFrame, key: list[str]) -> DataFrame:
    g = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    s = g.agg(
        F.count(F.lit(1)).cast("bigint").alias("distinct_tuples"),
        F.coalesce(F.sum(F.when(any_null, F.col("n"))), F.lit(0)).cast("bigint").alias("null_part_rows"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("rows_in_duplicate_groups"),
    )
    return s.withColumn("qualifies", (F.col("null_part_rows") == 0) & (F.col("duplicate_rows") == 0))


# Candidate keys profiled per source, in order.
CANDIDATE_KEYS = [
    ("mkt_customers", ["customer_id"]),
    ("mkt_customers", ["customer_unique_id"]),
    ("geolocation", ["geolocation_zip_code_prefix"]),
    ("geolocation", ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state"]),
    ("mkt_orders", ["order_id"]),
    ("order_items", ["order_id", "order_item_id"]),
    ("order_items", ["order_id"]),
    ("order_payments", ["order_id", "payment_sequential"]),
    ("order_reviews", ["review_id"]),
    ("order_reviews", ["order_id"]),
    ("order_reviews", ["review_id", "order_id"]),
    ("mkt_products", ["product_id"]),
    ("sellers", ["seller_id"]),
    ("category_translation", ["product_category_name"]),
]


def profile_keys(tables: dict[str, DataFrame], candidates=CANDIDATE_KEYS) -> DataFrame:
    parts = [
        key_profile(tables[t], k).select(F.lit(t).alias("table_name"), F.array(*[F.lit(c) for c in k]).alias("key_columns"), "*")
        for t, k in candidates
    ]
    return union_all(parts)


def profile_times(tables: dict[str, DataFrame], columns) -> DataFrame:
    return time_stats(tables, columns).select(
        "table_name",
        "column_name",
        "valid",
        (F.col("rows") - F.col("valid")).alias("invalid_or_missing"),
        "min_value",
        "max_value",
    )


def time_columns_of(tables: dict[str, DataFrame], extra=("order_approved_at",)) -> list[tuple[str, str]]:
    """Columns named like times (``*timestamp*`` or ``*_date``) plus an explicit list."""
    out = []
    for t, df in tables.items():
        for c in df.columns:
            if "timestamp" in c or c.endswith("_date") or c in extra:
                out.append((t, c))
    return out


def relation_profile(child: DataFrame, ccol: str, parent: DataFrame, pcol: str) -> DataFrame:
    """Child rows and keys, orphans and parent keys of one relation, NULLs ignored."""
    c = child.where(F.col(ccol).isNotNull()).groupBy(F.col(ccol).alias("_k")).agg(F.count(F.lit(1)).alias("n"))
    p = parent.where(F.col(pcol).isNotNull()).select(F.col(pcol).alias("_k")).distinct()
    flagged = c.join(p.withColumn("_hit", F.lit(True)), "_k", "left")
    orphan = F.col("_hit").isNull()
    s = flagged.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.count(F.lit(1)).cast("bigint").alias("child_distinct"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.when(orphan, 1)).cast("bigint").alias("orphan_distinct"),
    )
    return s.crossJoin(p.agg(F.count(F.lit(1)).cast("bigint").alias("parent_distinct")))


def profile_relations(tables: dict[str, DataFrame], relations) -> DataFrame:
    from emporium.operators.contracts import relation_name

    parts = [
        relation_profile(tables[c], cc, tables[p], pc).select(F.lit(relation_name(c, cc, p, pc)).alias("relation"), "*")
        for c, cc, p, pc in relations
    ]
    return union_all(parts)


def cardinality(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Parents with children, with several, with none, and the most children of one parent."""
    p = parents.where(F.col(key).isNotNull()).select(key).distinct()
    c = children.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    j = p.join(c, key, "left").withColumn("n", F.coalesce("n", F.lit(0)))
    return j.agg(
        F.count(F.lit(1)).cast("bigint").alias("parents"),
        F.count(F.when(F.col("n") >= 1, 1)).cast("bigint").alias("with_children"),
        F.count(F.when(F.col("n") >= 2, 1)).cast("bigint").alias("with_several"),
        F.count(F.when(F.col("n") == 0, 1)).cast("bigint").alias("without_children"),
        F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("max_children"),
    )


def profile_cardinality(tables: dict[str, DataFrame]) -> DataFrame:
    o = tables["mkt_orders"]
    specs = [
        ("order_items", o, tables["order_items"], "order_id"),
        ("order_payments", o, tables["order_payments"], "order_id"),
        ("order_reviews", o, tables["order_reviews"], "order_id"),
        ("customer_records", tables["mkt_customers"], tables["mkt_customers"], "customer_unique_id"),
    ]
    return union_all([cardinality(p, c, k).select(F.lit(n).alias("relation"), "*") for n, p, c, k in specs])


def unmatched_keys(df: DataFrame, col: str, lookup: DataFrame, lcol: str) -> DataFrame:
    """Non-null values of ``col`` absent from ``lookup``, with the rows carrying each."""
    keys = lookup.select(F.col(lcol).alias("_k")).distinct()
    vals = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).cast("bigint").alias("products"))
    return vals.join(keys, vals[col] == keys["_k"], "left_anti")


def unmatched_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    return unmatched_keys(products, "product_category_name", translation, "product_category_name")
