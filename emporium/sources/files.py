"""File sources: marketplace CSV exports, typed CSV tables, product feeds, JSON payloads, hashes.

Text files are read by Spark's own CSV and JSON readers wherever their options express
the format. Feed files whose encoding or container (ZIP) the CSV reader cannot handle
are decoded inside ``mapInPandas`` on the executors, one file per task at a time; file
hashes stream each file in chunks on the executors, so a file of any size is hashed
whole without passing through the driver.
"""

from __future__ import annotations

import csv
import hashlib
import io
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from emporium.operators.contracts import SourceContract

# Unquoted tokens that mean "no value" in marketplace exports.
NA_TOKENS = ["NA", "N/A", "NaN", "null", "NULL"]


def _read_by_header(spark: SparkSession, path: str, schema: StructType, **options) -> DataFrame:
    """The columns of ``schema``, found by their names in the header, whatever their order.

    Further columns are left out. A missing column is an error, and so is a file whose header
    differs from that of the first file.
    """
    options = {"header": True, "encoding": "UTF-8", "mode": "FAILFAST", **options}
    found = spark.read.options(**options).csv(path).columns
    missing = [n for n in schema.names if n not in found]
    if missing:
        raise ValueError(f"{path}: missing columns {', '.join(missing)}")
    stored = StructType([schema[n] if n in schema.names else StructField(n, StringType()) for n in found])
    return spark.read.options(**options, enforceSchema=False).schema(stored).csv(path).select(*schema.names)


def read_source_csv(spark: SparkSession, path: str, contract: SourceContract, na_tokens=NA_TOKENS) -> DataFrame:
    """Read a headered CSV export with quoted multi-line fields into the contract's types.

    Every column is read as text first; an empty unquoted field is NULL, and in non-text
    columns the NA tokens are NULL too. Each column is then cast to its contract type,
    and a malformed value fails the load. ``multiLine`` keeps quoted line breaks inside
    their field.
    """
    texts = StructType([StructField(f.name, StringType(), True) for f in contract.schema().fields])
    return _typed(_read_by_header(spark, path, texts, multiLine=True, quote='"', escape='"'), contract, na_tokens)


def _typed(raw: DataFrame, contract: SourceContract, na_tokens: list[str]) -> DataFrame:
    """Text columns as the contract's types."""
    cols = []
    for f in contract.schema().fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            cols.append(c.alias(f.name))
        else:
            blanked = F.when(c.isin(*na_tokens) | (F.trim(c) == ""), F.lit(None)).otherwise(c)
            cols.append(blanked.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def read_drifted_exports(spark: SparkSession, path: str, contract: SourceContract, na_tokens=NA_TOKENS) -> DataFrame:
    """Read CSV exports of one table whose columns changed order and number from file to file.

    Each file's columns are taken by the names in its own header, and further columns are left out. All headers
    are read before any row: a file that lacks a column of the contract fails the job, naming both.
    """
    names = contract.schema().names
    # A header is the first line of its file's first block, so one task reads it in stored order.
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"))
    headers = lines.where("at = 0").groupBy("file").agg(F.first("value").alias("header"))
    layouts = headers.groupBy("header").agg(F.array_sort(F.collect_list("file")).alias("files")).collect()
    if not layouts:
        raise ValueError(f"{path}: no export with a header")
    parts = []
    for header, files in sorted(layouts, key=lambda r: r["files"]):
        found = next(csv.reader([header.removeprefix("\ufeff")]))
        missing = [n for n in names if n not in found]
        if missing:
            raise ValueError(f"{files[0]}: missing columns {', '.join(missing)}")
        # Columns are read by place; names that no one asks for may repeat.
        stored = StructType([StructField(n if n in names and found.index(n) == i else f"_{i}", StringType()) for i, n in enumerate(found)])
        options = {"header": True, "encoding": "UTF-8", "mode": "FAILFAST", "multiLine": True, "quote": '"', "escape": '"'}
        parts.append(spark.read.options(**options).schema(stored).csv(files).select(*names))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return _typed(out, contract, na_tokens)


def read_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an exported table with a declared schema; a leading byte-order mark is ignored."""
    return _read_by_header(spark, path, schema)


FEED_SCHEMA = "file string, row_number bigint, record map<string,string>"


def _decode(data: bytes) -> str:
    try:
        return data.decode("utf-8-sig")
    except UnicodeDecodeError:
        return data.decode("cp1252")


def _feed_rows(pdfs, member: str | None):
    import pandas as pd

    for pdf in pdfs:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            data = bytes(content)
            if data[:4] == b"PK\x03\x04":
                with zipfile.ZipFile(io.BytesIO(data)) as z:
                    names = [n for n in z.namelist() if not n.endswith("/")]
                    if member is not None:
                        if member not in names:
                            raise ValueError(f"{path}: no member {member}")
                        pick = member
                    else:
                        csvs = [n for n in names if n.lower().endswith(".csv")]
                        if len(csvs) != 1:
                            raise ValueError(f"{path}: expected exactly one CSV member, found {len(csvs)}")
                        pick = csvs[0]
                    data = z.read(pick)
            reader = csv.reader(io.StringIO(_decode(data)))
            header = next(reader, None)
            if not header:
                raise ValueError(f"{path}: feed has no header")
            for i, row in enumerate(reader, start=1):
                if not row:
                    continue
                row += [None] * (len(header) - len(row))  # a short row lacks values, not columns
                out.append((path, i, dict(zip(header, row))))
        yield pd.DataFrame(out, columns=["file", "row_number", "record"])


def read_feed_files(spark: SparkSession, path_glob: str, member: str | None = None) -> DataFrame:
    """Read many CSV or ZIP feed files into (file, row_number, record) rows.

    ZIP is recognised by its magic bytes and needs the named ``member`` or exactly one
    CSV inside. Text is UTF-8 (with or without a mark), else cp1252. A file without a
    header line is an error. Records keep each file's own headers, so files with
    different layouts can be mapped afterwards (see ``records_to_columns``).
    """
    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")
    return files.mapInPandas(lambda it: _feed_rows(it, member), FEED_SCHEMA)


def records_to_columns(feed: DataFrame, headers: list[str]) -> DataFrame:
    """Columns named ``headers`` from the feed records (NULL where a file lacks one)."""
    return feed.select("file", "row_number", *[F.col("record").getItem(h).alias(h) for h in headers])


def feed_headers(feed: DataFrame) -> list[str]:
    """Distinct header names over all feed files: a small set, one entry per column."""
    return sorted(r["k"] for r in feed.select(F.explode(F.map_keys("record")).alias("k")).distinct().collect())


JSON_PRODUCT_KEYS = ["id", "name", "category", "price", "sold_count", "rating", "review_count", "shop_name", "location"]
JSON_PRODUCT_SCHEMA = (
    "id string, name string, category string, price decimal(18,2), sold_count int, rating double, "
    "review_count int, shop_name string, location string"
)


def map_json_products(df: DataFrame, json_col: str = "payload", keep=("source_url", "crawl_time"), required=JSON_PRODUCT_KEYS) -> DataFrame:
    """Typed catalogue rows from JSON payloads, naming the required keys each payload lacks.

    A key present with JSON null is not missing; ``json_object_keys`` tells the two apart.
    """
    parsed = F.from_json(F.col(json_col), JSON_PRODUCT_SCHEMA)
    present = F.json_object_keys(F.col(json_col))
    missing = F.array_sort(F.array_except(F.array(*[F.lit(k) for k in required]), F.coalesce(present, F.array().cast("array<string>"))))
    p = df.select(parsed.alias("p"), missing.alias("missing_keys"), *keep)
    return p.select(
        F.col("p.id").alias("product_id"),
        F.col("p.name").alias("product_name"),
        F.col("p.category").alias("category"),
        F.col("p.price").alias("price"),
        F.col("p.sold_count").alias("sold_count"),
        F.col("p.rating").alias("rating"),
        F.col("p.review_count").alias("review_count"),
        F.col("p.shop_name").alias("shop_name"),
        F.col("p.location").alias("location"),
        *keep,
        "missing_keys",
    )


HASH_SCHEMA = "path string, bytes bigint, sha256 string"
_CHUNK = 8 << 20


def _hash_files(pdfs):
    import pandas as pd
    from pyarrow import fs

    for pdf in pdfs:
        out = []
        for path in pdf["path"]:
            filesystem, p = fs.FileSystem.from_uri(path)
            h = hashlib.sha256()
            n = 0
            try:
                with filesystem.open_input_stream(p) as f:
                    while True:
                        b = f.read(_CHUNK)
                        if not b:
                            break
                        h.update(b)
                        n += len(b)
                out.append((path, n, h.hexdigest()))
            except FileNotFoundError:
                out.append((path, None, None))
        yield pd.DataFrame(out, columns=["path", "bytes", "sha256"])


def list_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(table_name, path, file_name) of every stored data file; contents are not read."""
    parts = []
    for name, path in paths.items():
        f = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(path)
            .select("path")
            .withColumn("file_name", F.element_at(F.split("path", "/"), -1))
            .where(~F.col("file_name").startswith("_") & ~F.col("file_name").startswith("."))
            .select(F.lit(name).alias("table_name"), "path", "file_name")
        )
        parts.append(f)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hash_files(files: DataFrame) -> DataFrame:
    """SHA-256 and size of each listed file, streamed on the executors."""
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, 2)  # a number keeps the tasks apart
    hashed = files.select("path").distinct().repartition(tasks).mapInPandas(_hash_files, HASH_SCHEMA)
    return files.join(hashed, "path", "left")


def compare_fingerprints(before: DataFrame, after: DataFrame) -> DataFrame:
    """Mark files whose hash changed or that vanished between two hashings."""
    a = after.select("path", F.col("sha256").alias("_after"), F.col("bytes").alias("_after_bytes"))
    j = before.join(a, "path", "left")
    changed = F.col("_after").isNull() | (F.col("_after") != F.col("sha256"))
    return j.select("table_name", "file_name", "bytes", "sha256", changed.alias("changed"))


def fingerprint_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Hash every stored file of the given tables, then hash them again and compare.

    The first hashing is materialised before the second one starts, so the comparison
    detects files that changed while the hashes ran, as a load does around its reads.
    """
    files = list_files(spark, paths)
    before = hash_files(files).checkpoint(eager=True) if spark.sparkContext.getCheckpointDir() else hash_files(files).cache()
    before.count()
    return compare_fingerprints(before, hash_files(files))
