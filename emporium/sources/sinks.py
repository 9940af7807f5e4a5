"""Sinks: key-ordered CSV, JSON records and relational databases over JDBC.

All writes are Spark writes: executors write their own partitions and nothing passes
through the driver. Output folders are given by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def export_csv(df: DataFrame, key: list[str], path: str, bom: bool = True) -> int:
    """Write ``df`` ordered by ``key`` as headered UTF-8 CSV with ``\\n`` line ends.

    Values are quoted with ``"`` and doubled quotes, never trimmed; the first header
    cell carries a UTF-8 byte-order mark when ``bom`` is set so spreadsheet tools read
    the encoding. Each part file is key ordered and parts follow the global key order.
    Returns the number of data rows written.
    """
    out = df.orderBy(*key)
    if bom and df.columns:
        first = df.columns[0]
        out = out.withColumnRenamed(first, "﻿" + first)
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", "\n")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return df.count()


def export_json(df: DataFrame, path: str) -> int:
    """Write ``df`` as JSON records, one object per line, NULL fields kept as null."""
    df.write.mode("errorifexists").option("ignoreNullFields", False).json(path)
    return df.count()


def to_json_records(df: DataFrame) -> DataFrame:
    """One JSON text per row, for payloads that travel inside another table."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("json"))


def write_jdbc(
    tables: list[tuple[str, DataFrame]],
    url: str,
    properties: dict | None = None,
    batchsize: int = 5000,
) -> dict[str, int]:
    """Load tables into a relational database, parents first, replacing their rows.

    ``tables`` is in parent-before-child order. Each table is truncated (its definition
    and constraints stay) and loaded in ``batchsize`` row batches by every partition in
    parallel. Credentials belong in ``properties``, taken by the caller from its own
    configuration. Returns the row counts written per table.
    """
    props = dict(properties or {})
    written = {}
    for name, df in tables:
        (
            df.write.mode("overwrite")
            .option("truncate", True)
            .option("batchsize", batchsize)
            .jdbc(url, name, properties=props)
        )
        written[name] = df.count()
    return written


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties or {}))
