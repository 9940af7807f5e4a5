"""Profiles of the marketplace sources over a folder of stored tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import profiling
from emporium.operators.contracts import PROFILED_RELATIONS
from emporium.sources.tables import MARKETPLACE_SOURCES, marketplace, read_table, table_path


def profile_columns(spark, root):
    return profiling.profile_columns(marketplace(spark, root))


def profile_columns_approx(spark, root):
    return profiling.profile_columns_approx(marketplace(spark, root))


def profile_table(spark, root):
    return profiling.profile_table(marketplace(spark, root), {n: table_path(root, n) for n in MARKETPLACE_SOURCES})


def profile_keys(spark, root):
    return profiling.profile_keys(marketplace(spark, root))


def profile_times(spark, root):
    t = marketplace(spark, root)
    return profiling.profile_times(t, profiling.time_columns_of(t))


def profile_relations(spark, root):
    return profiling.profile_relations(marketplace(spark, root), PROFILED_RELATIONS)


def profile_cardinality(spark, root):
    return profiling.profile_cardinality(marketplace(spark, root))


def unmatched_categories(spark, root):
    return profiling.unmatched_categories(read_table(spark, root, "mkt_products"), read_table(spark, root, "category_translation"))


def default_output(spark: SparkSession, tag: str) -> str:
    """A new folder under the session's checkpoint folder, for jobs called without an output."""
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("pass an output folder or set spark.checkpoint.dir to a shared folder")
    return f"{base.rstrip('/')}/{tag}-{uuid.uuid4().hex}"


def write_source_profiles(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Write every profile of the nine sources as Parquet under ``out``; returns the paths."""
    t = marketplace(spark, root)
    profiles = {
        "columns": profiling.profile_columns(t),
        "keys": profiling.profile_keys(t),
        "times": profiling.profile_times(t, profiling.time_columns_of(t)),
        "relations": profiling.profile_relations(t, PROFILED_RELATIONS),
        "cardinality": profiling.profile_cardinality(t),
        "unmatched_categories": profiling.unmatched_categories(t["mkt_products"], t["category_translation"]),
    }
    paths = {}
    for name, df in profiles.items():
        p = f"{out.rstrip('/')}/{name}"
        df.coalesce(1).write.mode("errorifexists").parquet(p)
        paths[name] = p
    return paths


def profile_marketplace_sources(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Table shape and duplicates per source, with the detailed profiles written alongside."""
    out = out or default_output(spark, "source-profiles")
    write_source_profiles(spark, root, out)
    shape = profiling.table_shape(marketplace(spark, root))
    path = f"{out.rstrip('/')}/tables"
    shape.coalesce(1).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


PROFILE_CARDINALITY_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM mkt_orders),
     specs AS (
       SELECT 'order_items' AS relation, o.order_id AS k, (SELECT COUNT(*) FROM order_items i WHERE i.order_id = o.order_id) AS n FROM o
       UNION ALL SELECT 'order_payments', o.order_id, (SELECT COUNT(*) FROM order_payments i WHERE i.order_id = o.order_id) FROM o
       UNION ALL SELECT 'order_reviews', o.order_id, (SELECT COUNT(*) FROM order_reviews i WHERE i.order_id = o.order_id) FROM o
       UNION ALL SELECT 'customer_records', customer_unique_id, COUNT(*) FROM mkt_customers
                 WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id)
SELECT relation, COUNT(*) AS parents, COUNT(*) FILTER (WHERE n >= 1) AS with_children,
       COUNT(*) FILTER (WHERE n >= 2) AS with_several, COUNT(*) FILTER (WHERE n = 0) AS without_children,
       COALESCE(MAX(n), 0) AS max_children
FROM specs GROUP BY relation
"""

UNMATCHED_CATEGORIES_SQL = """
SELECT product_category_name, COUNT(*) AS products FROM mkt_products
WHERE product_category_name IS NOT NULL
  AND product_category_name NOT IN (SELECT product_category_name FROM category_translation WHERE product_category_name IS NOT NULL)
GROUP BY 1
"""

PROFILE_RELATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}.{cc}->{p}.{pc}' AS relation,
               COUNT(x.{cc}) AS child_rows, COUNT(DISTINCT x.{cc}) AS child_distinct,
               COUNT(x.{cc}) FILTER (WHERE x.{cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS orphan_rows,
               COUNT(DISTINCT x.{cc}) FILTER (WHERE x.{cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS orphan_distinct,
               (SELECT COUNT(DISTINCT {pc}) FROM {p}) AS parent_distinct
        FROM {c} x"""
    for c, cc, p, pc in PROFILED_RELATIONS
)

