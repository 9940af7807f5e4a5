"""The retail reports, built, checked and published as one unit.

Every run first checks the stored rows, then builds all reports, reconciles the headline figures, exports the
reports and only then makes them visible with one commit record. Whatever fails before that leaves the reports
of the last good run as they are, and readers never see reports of two runs side by side.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.columns import MONEY
from emporium.operators import quality, retail
from emporium.operators.ranking import materialize
from emporium.plans import retail as plans
from emporium.sources import publish
from emporium.sources.sinks import export_csv, export_json
from emporium.sources.tables import RETAIL_SOURCES, read_table

REPORTS = "retail_reports"

#: Each report's key, by which its export is ordered, and the column whose sum is its sales figure.
TABLES = {
    "monthly": ("month", "net_sales"),
    "products": ("product_id", "net_sales"),
    "categories": ("category", "net_sales"),
    "rfm": ("rfm_segment", "revenue"),
    "users": ("user_id", "monetary"),
    "ads": ("campaign_id", None),
    "kpi_summary": ("kpi", None),
}


def build_reports(spark: SparkSession, root: str, ads: DataFrame) -> dict[str, DataFrame]:
    """The seven reports over the stored shop tables and a daily campaign table."""
    return {
        "monthly": plans.monthly_sales(spark, root),
        "products": plans.product_performance(spark, root),
        "categories": plans.category_profit(spark, root),
        "rfm": plans.rfm_segment_summary(spark, root),
        "users": plans.enrich_users(spark, root),
        "ads": retail.campaign_efficiency(ads),
        "kpi_summary": retail.kpi_summary(read_table(spark, root, "retail_orders"), ads),
    }


def _digest(tables: dict[str, DataFrame]) -> str:
    """A text that changes with any row of the tables, but not with the order or the files that hold them."""
    sums = [
        df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).select(F.lit(n).alias("name"), F.struct("*").cast("string").alias("sum"))
        for n, df in tables.items()
    ]
    return "|".join(sorted(f"{r['name']}:{r['sum']}" for r in quality.union_all(sums).collect()))


def _require(checks: DataFrame, what: str, name: str) -> None:
    """Fail and name every check that did not pass; there are a dozen at most."""
    failed = [r[name] for r in checks.where("status <> 'passed'").collect()]
    if failed:
        raise ValueError(f"{what}: {', '.join(sorted(failed))}")


def refresh_reports(spark: SparkSession, root: str, ads: DataFrame, out: str) -> DataFrame:
    """Check, build, reconcile, export and publish the retail reports below ``out``.

    Returns ``(report, rows, sales)`` of the published reports. On tables that were published before, the reports
    of that run become current again. Exports are found through the published table ``_exports``.
    """
    ads = materialize(ads)
    known = publish.derive_build_id(REPORTS, _digest({**{n: read_table(spark, root, n) for n in RETAIL_SOURCES}, "ads": ads}))
    _require(plans.check_retail_row_rules(spark, root), "retail rows break rules", "rule")
    earlier = publish.commits(spark, out, REPORTS)
    done = None if earlier is None else earlier.where(F.col("build_id").startswith(known)).agg(F.max_by("build_id", "committed_at")).first()[0]
    if done:
        publish.make_current(spark, out, REPORTS, done)
        return publish.read_published(spark, out, REPORTS, "_summary", done)

    build = f"{known}-{uuid.uuid4().hex}"  # a stopped run's files are never written over or read
    exports = {n: f"{out.rstrip('/')}/exports/{REPORTS}/{build}/{n}" for n in TABLES}

    def summary(written: dict[str, DataFrame]) -> dict[str, DataFrame]:
        rows = []
        for n, (_, sales) in TABLES.items():
            total = F.sum(sales).cast(MONEY) if sales else F.lit(None).cast(MONEY)
            rows.append(written[n].agg(F.count(F.lit(1)).alias("rows"), total.alias("sales")).select(F.lit(n).alias("report"), "rows", "sales"))
        return {"_summary": quality.union_all(rows), "_exports": spark.createDataFrame(sorted(exports.items()), "report string, path string")}

    def check_and_export(written: dict[str, DataFrame]) -> None:
        _require(quality.reconcile_retail_kpis(read_table(spark, root, "retail_orders"), ads), "retail KPIs don't agree", "kpi")
        for n, (key, _) in TABLES.items():
            if n == "kpi_summary":
                export_json(written[n], exports[n])
            else:
                export_csv(written[n], [key], exports[n])

    written = publish.publish_layer(spark, build_reports(spark, root, ads), check_and_export, out, REPORTS, build, derived=summary)
    return written["_summary"]
