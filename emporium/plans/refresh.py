"""The marketplace refresh: land the sources, model the warehouse, aggregate the marts.

Each stage reads the newest published build of the stage before it, writes a new build,
runs its quality gate on what it wrote and publishes by commit record only when every
check passes (see ``emporium.sources.publish``). Build ids derive from the inputs, so a
rerun after a stop finds the stages that already published and resumes after them, and
a rerun of a finished refresh changes nothing.

Layout under ``out``: ``landing/``, ``warehouse/``, ``marts/`` and ``exports/``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import quality
from emporium.operators.ranking import materialize
from emporium.plans import checks
from emporium.sources import files, lineage, publish
from emporium.sources.sinks import export_csv
from emporium.sources.tables import MARKETPLACE_SOURCES, table_path

LANDING, WAREHOUSE, MARTS = "landing", "warehouse", "marts"
DATA_MODE = "marketplace"
CURRENCY = "BRL"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _rows(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n, df in tables.items()]
    return quality.union_all(parts)


def _source_gate(spark: SparkSession, s: dict[str, DataFrame | None]) -> None:
    """Every source contract check, as one gate, before anything is written."""
    inputs = quality.check_source_inputs(spark, s)
    rows = [quality.summarize("source_inputs", inputs)]
    if all(v is not None for v in s.values()):
        rows += [
            quality.summarize("unique_keys", quality.check_unique_keys(s)),
            quality.summarize("foreign_keys", quality.check_foreign_keys(s, samples=False)),
            quality.summarize("amounts_and_scores", quality.check_amounts_and_scores(s["order_items"], s["order_payments"], s["order_reviews"])),
            quality.summarize("timestamps", quality.check_timestamps(s)),
        ]
    quality.gate(quality.union_all(rows), "source validation")


def land_marketplace_sources(
    spark: SparkSession, root: str, out: str, batch_id: str | None = None, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """Validate the nine sources, then land them unchanged with lineage, audit and manifest."""
    s = quality.read_present(spark, root, MARKETPLACE_SOURCES)
    paths = {n: table_path(root, n) for n in MARKETPLACE_SOURCES if s[n] is not None}
    if not paths:
        raise FileNotFoundError(f"no marketplace source under {root}")
    manifest = files.hash_files(files.list_files(spark, paths))
    manifest = materialize(manifest)
    # The build id digests every file's hash; the digest is aggregated by Spark into one row.
    entry = F.concat_ws(":", "table_name", "file_name", F.coalesce("sha256", F.lit("missing")))
    digest = manifest.agg(F.sha2(F.concat_ws("|", F.array_sort(F.collect_list(entry))), 256)).first()[0]
    build_id = publish.derive_build_id(LANDING, digest)
    if publish.make_current(spark, out, LANDING, build_id):
        return publish.read_published(spark, out, LANDING, "_audit", build_id)
    try:
        _source_gate(spark, s)
    except Exception as e:
        publish.record_failure(spark, out, LANDING, build_id, str(e))
        raise
    batch_id = batch_id or build_id
    loaded_at = loaded_at or _now()
    landed = {n: lineage.add_lineage(df, n, batch_id, loaded_at) for n, df in s.items()}
    meta = publish.upsert_metadata(
        None, {"data_mode": DATA_MODE, "currency": CURRENCY, "status": "loaded", "batch_id": batch_id, "loaded_at": loaded_at.isoformat()}
    )

    def check(written: dict[str, DataFrame]) -> None:
        after = files.compare_fingerprints(manifest, files.hash_files(files.list_files(spark, paths)))
        changed = after.where(F.col("changed")).select("file_name").collect()
        if changed:
            raise RuntimeError("sources changed during the load: " + ", ".join(r["file_name"] for r in changed))
        bad = written["_audit"].where(F.col("status") != "loaded").select("table_name").collect()
        if bad:
            raise RuntimeError("landed counts differ: " + ", ".join(r["table_name"] for r in bad))

    def audit(written: dict[str, DataFrame]) -> dict[str, DataFrame]:
        landed_back = {n: written[n] for n in MARKETPLACE_SOURCES}
        return {"_audit": publish.load_audit(s, landed_back, {"mkt_orders": "order_purchase_timestamp"})}

    tables = {**landed, "_manifest": manifest, publish.METADATA_TABLE: meta}
    written = publish.publish_layer(spark, tables, check, out, LANDING, build_id, derived=audit)
    return written["_audit"]


def _landed(spark: SparkSession, out: str, build_id: str) -> dict[str, DataFrame]:
    return {n: publish.read_published(spark, out, LANDING, n, build_id) for n in MARKETPLACE_SOURCES}


def build_marketplace_warehouse(spark: SparkSession, out: str) -> DataFrame:
    """Model the newest landing into the star schema, gate it and publish all nine tables."""
    landing_id = publish.latest_build(spark, out, LANDING)
    if landing_id is None:
        raise FileNotFoundError("no published landing to build the warehouse from")
    build_id = publish.derive_build_id(WAREHOUSE, landing_id)
    if publish.make_current(spark, out, WAREHOUSE, build_id):
        return publish.read_published(spark, out, WAREHOUSE, "_tables", build_id)
    s = _landed(spark, out, landing_id)
    built_at = _now()
    stamped = {
        n: df.withColumns({"data_mode": F.lit(DATA_MODE), "build_id": F.lit(build_id), "build_time": F.lit(built_at).cast("timestamp_ntz")})
        for n, df in checks.build_warehouse(s).items()
    }
    meta = publish.upsert_metadata(
        publish.read_metadata(spark, out, LANDING, landing_id),
        {"status": "warehouse_built", "warehouse_build_id": build_id, "built_at": built_at.isoformat()},
    )

    def check(written: dict[str, DataFrame]) -> None:
        w = {n: written[n] for n in checks.WAREHOUSE_TABLES}
        quality.gate(checks.warehouse_report(spark, s, w), "warehouse_quality_gate")

    tables = {**stamped, publish.METADATA_TABLE: meta}

    def counts(written: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return {"_tables": _rows(spark, {n: written[n] for n in checks.WAREHOUSE_TABLES})}

    written = publish.publish_layer(spark, tables, check, out, WAREHOUSE, build_id, derived=counts)
    return written["_tables"]


def sources_from_warehouse(w: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Source-shaped views of the warehouse facts and dimensions, for the mart operators."""
    dp = w["dim_product"]
    return {
        "mkt_orders": w["fact_orders"].select(
            "order_id", "customer_id", "order_status", F.col("purchase_timestamp").alias("order_purchase_timestamp")
        ),
        "mkt_customers": w["bridge_customer_identity"].select("customer_id", "customer_unique_id"),
        "order_items": w["fact_order_items"].select(
            "order_id", "order_item_id", "product_id", "seller_id", F.col("price_brl").alias("price"),
            F.col("freight_value_brl").alias("freight_value"),
        ),
        "order_payments": w["fact_payments"].select("order_id", F.col("payment_value_brl").alias("payment_value")),
        "order_reviews": w["fact_reviews"].select("order_id", "review_score"),
        "mkt_products": dp.select(
            "product_id", F.col("category_pt").alias("product_category_name"),
            F.col("product_name_length").alias("product_name_lenght"),
            F.col("product_description_length").alias("product_description_lenght"),
            "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
        ),
        "category_translation": dp.where(F.col("category_en").isNotNull())
        .select(F.col("category_pt").alias("product_category_name"), F.col("category_en").alias("product_category_name_english"))
        .distinct(),
    }


MART_EXPORT_KEYS = {
    "overview": ["as_of_date"],
    "monthly": ["month_key"],
    "customer_rfm": ["customer_unique_id"],
    "segments": ["rfm_segment"],
    "category": ["category_id"],
    "metric_definitions": ["metric_name"],
}


def build_marketplace_marts(spark: SparkSession, out: str) -> DataFrame:
    """Aggregate the newest warehouse into the six marts, gate, publish, then export CSV."""
    wh_id = publish.latest_build(spark, out, WAREHOUSE)
    if wh_id is None:
        raise FileNotFoundError("no published warehouse to build the marts from")
    meta = publish.read_metadata(spark, out, WAREHOUSE, wh_id)
    if publish.metadata_value(meta, "data_mode") != DATA_MODE or publish.metadata_value(meta, "currency") != CURRENCY:
        raise RuntimeError("the published warehouse is not a marketplace build in BRL")
    build_id = publish.derive_build_id(MARTS, wh_id)
    if not publish.make_current(spark, out, MARTS, build_id):
        w = {n: publish.read_published(spark, out, WAREHOUSE, n, wh_id) for n in checks.WAREHOUSE_TABLES}
        s = sources_from_warehouse(w)
        built = checks.build_marts(spark, w, s)
        built_at = _now()
        stamped = {n: df.withColumns({"build_id": F.lit(build_id), "build_time": F.lit(built_at).cast("timestamp_ntz")}) for n, df in built.items()}

        def check(written: dict[str, DataFrame]) -> None:
            m = {n: written[n].drop("build_id", "build_time") for n in MART_EXPORT_KEYS}
            quality.gate(checks.mart_report(spark, w, s, m), "mart_quality_gate")

        def counts(written: dict[str, DataFrame]) -> dict[str, DataFrame]:
            as_of = written["overview"].first()["as_of_date"]
            settings = {"status": "marts_built", "marts_build_id": build_id, "as_of_date": str(as_of or "")}
            return {
                "_tables": _rows(spark, {n: written[n] for n in MART_EXPORT_KEYS}),
                publish.METADATA_TABLE: publish.upsert_metadata(meta, settings),
            }

        publish.publish_layer(spark, stamped, check, out, MARTS, build_id, derived=counts)
    export_root = f"{out.rstrip('/')}/exports/{build_id}"
    for n, key in MART_EXPORT_KEYS.items():
        if not _exists(spark, f"{export_root}/{n}"):
            # The usual path appears when its rows are complete; a stopped run leaves a hidden folder at most.
            begun = f"{export_root}/_{n}-{uuid.uuid4().hex}"
            export_csv(publish.read_published(spark, out, MARTS, n, build_id).drop("build_id", "build_time"), key, begun)
            _rename(spark, begun, f"{export_root}/{n}")
    return publish.read_published(spark, out, MARTS, "_tables", build_id)


def _exists(spark: SparkSession, path: str) -> bool:
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def _rename(spark: SparkSession, begun: str, path: str) -> None:
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    system = path_of(begun).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.rename(path_of(begun), path_of(path)):
        raise OSError(f"cannot rename {begun} to {path}")


def refresh(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Land, model and aggregate in order; returns the published overview row."""
    land_marketplace_sources(spark, root, out)
    build_marketplace_warehouse(spark, out)
    build_marketplace_marts(spark, out)
    return publish.read_published(spark, out, MARTS, "overview").drop("build_id", "build_time")


def _output(spark: SparkSession, out: str | None, root: str) -> str:
    """The given output folder, else one per input folder under ``spark.checkpoint.dir``.

    Keying the default on the input folder makes repeated calls over the same inputs
    resume from what an earlier call published instead of rebuilding every stage.
    """
    if out:
        return out
    import hashlib

    base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("pass an output folder or set spark.checkpoint.dir to a shared folder")
    return f"{base.rstrip('/')}/refresh-{hashlib.sha256(root.encode('utf-8')).hexdigest()}"


def land_marketplace_sources_query(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return land_marketplace_sources(spark, root, _output(spark, out, root))


def build_marketplace_warehouse_query(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = _output(spark, out, root)
    land_marketplace_sources(spark, root, out)
    return build_marketplace_warehouse(spark, out)


def build_marketplace_marts_query(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = _output(spark, out, root)
    land_marketplace_sources(spark, root, out)
    build_marketplace_warehouse(spark, out)
    return build_marketplace_marts(spark, out)


def refresh_marketplace(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return refresh(spark, root, _output(spark, out, root))


SETTINGS = "settings"


def upsert_run_metadata(spark: SparkSession, root: str, out: str | None = None, updates: dict | None = None) -> DataFrame:
    """Land the sources, then merge new settings into the stored run metadata, new values winning."""
    out = _output(spark, out, root)
    land_marketplace_sources(spark, root, out)
    current = publish.read_metadata(spark, out, SETTINGS)
    current = publish.read_metadata(spark, out, LANDING) if current is None else current
    updates = updates or {"status": "validated", "capability_lineage": "true", "capability_manifest": "true"}
    merged = {publish.METADATA_TABLE: publish.upsert_metadata(current, updates)}
    return publish.publish_layer(spark, merged, lambda written: None, out, SETTINGS, uuid.uuid4().hex)[publish.METADATA_TABLE]
