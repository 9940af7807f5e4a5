"""Publishing layers atomically: versioned builds, commit records, run metadata and audits.

A layer lives under ``<root>/<layer>/``. Each build writes its tables to
``builds/<build_id>/<table>`` and becomes visible only when a commit record for it is
appended to ``commits/``. Readers take the newest committed build, so they never see a
half-written build or a mix of two builds, and a failed build leaves the previous one
readable. Build ids are derived from the build's inputs, so rerunning a stopped job
finds its own committed build and resumes instead of writing a second copy.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "build_id string, committed_at timestamp_ntz, tables array<string>"
METADATA_TABLE = "_run_metadata"


def layer_path(root: str, layer: str) -> str:
    return f"{root.rstrip('/')}/{layer}"


def build_path(root: str, layer: str, build_id: str) -> str:
    return f"{layer_path(root, layer)}/builds/{build_id}"


def derive_build_id(*parts: str) -> str:
    """A stable id from the build's inputs (ids of upstream builds, file hashes)."""
    return hashlib.sha256("|".join(parts).encode("utf-8")).hexdigest()


def commits(spark: SparkSession, root: str, layer: str) -> DataFrame | None:
    try:
        return spark.read.schema(COMMIT_SCHEMA).json(f"{layer_path(root, layer)}/commits")
    except AnalysisException:
        return None


def latest_build(spark: SparkSession, root: str, layer: str) -> str | None:
    """Id of the newest committed build of a layer, or None when nothing is published."""
    c = commits(spark, root, layer)
    if c is None:
        return None
    row = c.agg(F.max_by("build_id", "committed_at").alias("b")).collect()[0]
    return row["b"]


def is_committed(spark: SparkSession, root: str, layer: str, build_id: str) -> bool:
    c = commits(spark, root, layer)
    return c is not None and not c.where(F.col("build_id") == build_id).isEmpty()


def make_current(spark: SparkSession, root: str, layer: str, build_id: str) -> bool:
    """Whether a build is committed; if a later one has replaced it, it becomes the newest again."""
    if not is_committed(spark, root, layer, build_id):
        return False
    if latest_build(spark, root, layer) != build_id:
        tables = commits(spark, root, layer).where(F.col("build_id") == build_id).first()["tables"]
        commit(spark, root, layer, build_id, tables)
    return True


def read_published(spark: SparkSession, root: str, layer: str, table: str, build_id: str | None = None) -> DataFrame:
    build_id = build_id or latest_build(spark, root, layer)
    if build_id is None:
        raise FileNotFoundError(f"no published build of layer {layer} under {root}")
    return spark.read.parquet(f"{build_path(root, layer, build_id)}/{table}")


def write_build(tables: dict[str, DataFrame], root: str, layer: str, build_id: str) -> dict[str, str]:
    """Write every table of a build (replacing a partial earlier attempt of the same build)."""
    paths = {}
    for name, df in tables.items():
        p = f"{build_path(root, layer, build_id)}/{name}"
        df.write.mode("overwrite").option("compression", "zstd").parquet(p)
        paths[name] = p
    return paths


def commit(spark: SparkSession, root: str, layer: str, build_id: str, tables: list[str], at: dt.datetime | None = None) -> None:
    """Append the commit record that makes a build visible; written last, after every check."""
    at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rec = spark.createDataFrame([(build_id, at, list(tables))], COMMIT_SCHEMA)
    rec.coalesce(1).write.mode("append").json(f"{layer_path(root, layer)}/commits")


def record_failure(spark: SparkSession, root: str, layer: str, build_id: str, reason: str) -> None:
    at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rec = spark.createDataFrame([(build_id, at, reason)], "build_id string, failed_at timestamp_ntz, reason string")
    rec.coalesce(1).write.mode("append").json(f"{layer_path(root, layer)}/failures")


def publish_layer(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    check,
    root: str,
    layer: str,
    build_id: str,
    derived=None,
) -> dict[str, DataFrame]:
    """Write a build, run ``check`` on the written tables, and commit only if it passes.

    ``derived`` optionally computes further tables (such as row counts) from the written
    ones, so they are read back instead of recomputed. ``check`` takes the written tables
    and raises when the build must not be published; the failure is recorded and the
    previous build stays the visible one.
    """
    write_build(tables, root, layer, build_id)
    written = {n: spark.read.parquet(f"{build_path(root, layer, build_id)}/{n}") for n in tables}
    if derived is not None:
        extra = derived(written)
        write_build(extra, root, layer, build_id)
        written.update({n: spark.read.parquet(f"{build_path(root, layer, build_id)}/{n}") for n in extra})
        tables = {**tables, **extra}
    try:
        check(written)
    except Exception as e:
        record_failure(spark, root, layer, build_id, str(e))
        raise
    commit(spark, root, layer, build_id, list(tables))
    return written


def upsert_metadata(current: DataFrame | None, updates: dict[str, str]) -> DataFrame:
    """Key/value run settings with new values replacing old ones under the same key."""
    spark = SparkSession.getActiveSession()
    new = spark.createDataFrame(sorted(updates.items()), "key string, value string")
    if current is None:
        return new
    return current.join(new.select("key"), "key", "left_anti").unionByName(new)


def read_metadata(spark: SparkSession, root: str, layer: str, build_id: str | None = None) -> DataFrame | None:
    try:
        return read_published(spark, root, layer, METADATA_TABLE, build_id)
    except (FileNotFoundError, AnalysisException):
        return None


def metadata_value(meta: DataFrame | None, key: str) -> str | None:
    if meta is None:
        return None
    rows = meta.where(F.col("key") == key).select("value").collect()
    return rows[0]["value"] if rows else None


def load_audit(sources: dict[str, DataFrame], landed: dict[str, DataFrame], time_col: dict[str, str] | None = None) -> DataFrame:
    """One row per landed table: source and landed row counts, status and time bounds."""
    time_col = time_col or {}
    parts = []
    for name, src in sources.items():
        s = src.agg(F.count(F.lit(1)).cast("bigint").alias("source_rows"))
        ld = landed[name]
        tc = time_col.get(name)
        aggs = [F.count(F.lit(1)).cast("bigint").alias("loaded_rows")]
        if tc:
            aggs += [F.min(tc).cast("timestamp_ntz").alias("min_purchase_timestamp"), F.max(tc).cast("timestamp_ntz").alias("max_purchase_timestamp")]
        else:
            aggs += [F.lit(None).cast("timestamp_ntz").alias("min_purchase_timestamp"), F.lit(None).cast("timestamp_ntz").alias("max_purchase_timestamp")]
        l = ld.agg(*aggs)
        parts.append(s.crossJoin(l).select(F.lit(name).alias("table_name"), "source_rows", "loaded_rows",
                                           F.when(F.col("source_rows") == F.col("loaded_rows"), F.lit("loaded")).otherwise(F.lit("count_mismatch")).alias("status"),
                                           "min_purchase_timestamp", "max_purchase_timestamp"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
