"""Cleaning of third-party product feeds and retail inputs.

Feeds arrive with varied headers, display-formatted numbers, stray white space,
duplicates and bad rows. These steps map, parse, validate and deduplicate them as plain
DataFrame expressions; duplicates are resolved with an aggregation per id (``min`` of a
stored position), which Spark combines map side, so an id repeated in a third of all
rows still spreads over every task.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.columns import MONEY, first_number, is_blank, trim_all
from emporium.operators.ranking import global_row_number

# Accepted feed headers per field, in priority order.
FIELD_ALIASES = {
    "product_id": ["product_id", "id", "asin", "sku", "model_number"],
    "product_name": ["product_name", "name", "title", "product"],
    "category": ["category", "product_category", "main_category", "breadcrumbs"],
    "price": ["price", "discounted_price", "price_value", "unit_price", "actual_price"],
    "rating": ["rating", "review_score", "rating_stars", "average_rating"],
    "review_count": ["review_count", "rating_count", "ratings_count", "num_reviews"],
}


def header_key(name: Column) -> Column:
    """How a header is compared: its runs of small ASCII letters and digits, joined by ``_``."""
    return F.array_join(F.regexp_extract_all(F.lower(name), F.lit("([a-z0-9]+)")), "_")


def resolve_columns(df: DataFrame, aliases: dict | None = None, overrides: dict | None = None) -> DataFrame:
    """Select the six product fields by the first matching normalised header.

    ``overrides`` maps a field to its own alias list, replacing the default one. A field
    without any matching header is an error naming it.
    """
    aliases = {**(aliases or FIELD_ALIASES), **(overrides or {})}
    headers = sorted({*df.columns, *(n for names in aliases.values() for n in names)})
    keys = dict(zip(headers, df.sparkSession.range(1).select(F.array(*[header_key(F.lit(h)) for h in headers])).first()[0]))
    by_norm = {}
    for c in df.columns:
        by_norm.setdefault(keys[c], c)
    chosen, missing = {}, []
    for field, names in aliases.items():
        hit = next((by_norm[keys[n]] for n in names if keys[n] in by_norm), None)
        if hit is None:
            missing.append(field)
        else:
            chosen[field] = hit
    if missing:
        raise ValueError(f"unmapped feed fields: {', '.join(missing)}")
    return df.select(*[F.col(f"`{src}`").alias(field) for field, src in chosen.items()])


def normalized_keys(record: Column) -> Column:
    """The same map with every key replaced by its ``header_key``."""
    return F.transform_keys(record, lambda k, v: header_key(k))


def resolve_feed_records(feed: DataFrame, aliases: dict | None = None, overrides: dict | None = None) -> DataFrame:
    """Map each record of ``read_feed_files`` to the six product fields, file by file.

    Files may use different headers, so the lookup runs per record: a field takes the
    value under the first alias its file has, and a record whose file has none of a
    field's aliases fails the job naming the field.
    """
    aliases = {**(aliases or FIELD_ALIASES), **(overrides or {})}
    # Normalise the keys once per record; every alias lookup below reads the same map.
    feed = feed.withColumn("_norm", normalized_keys(F.col("record")))
    m = F.col("_norm")
    cols = []
    for field, names in aliases.items():
        expr = None
        for n in names:
            k = header_key(F.lit(n))
            cond = F.map_contains_key(m, k)
            expr = F.when(cond, F.element_at(m, k)) if expr is None else expr.when(cond, F.element_at(m, k))
        fail = F.raise_error(F.concat(F.lit(f"unmapped feed field {field} in "), F.col("file")))
        cols.append(expr.otherwise(fail.cast("string")).alias(field))
    return feed.select("file", "row_number", *cols)


def parse_numbers(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace each text column by its first signed decimal (commas dropped); NULL if none."""
    return df.select(*[first_number(c).alias(c) if c in cols else F.col(c) for c in df.columns])




def clean_feed(
    df: DataFrame,
    position: str,
    price_multiplier: float = 1.0,
) -> tuple[DataFrame, DataFrame]:
    """Split a feed into accepted and rejected rows.

    ``position`` orders rows as stored. A row is rejected with the first failing reason:
    blank id, name or category after trimming all white space, price x multiplier not
    above 0, rating outside (0, 5], or a negative or fractional review count. Among valid
    rows the first per id wins and later ones are rejected as duplicates. Accepted rows
    carry trimmed text, the price rounded half to even and ``rejected_rows``, the number
    of rejects, on every row.
    """
    t = df.select(
        trim_all(F.col("product_id").cast("string")).alias("product_id"),
        trim_all(F.col("product_name").cast("string")).alias("product_name"),
        trim_all(F.col("category").cast("string")).alias("category"),
        (F.col("price").cast("double") * price_multiplier).alias("_price"),
        F.col("rating").cast("double").alias("_rating"),
        F.col("review_count").cast("double").alias("_reviews"),
        F.col(position).alias("_pos"),
    )
    reason = (
        F.when(is_blank("product_id"), F.lit("blank_id"))
        .when(is_blank("product_name"), F.lit("blank_name"))
        .when(is_blank("category"), F.lit("blank_category"))
        .when(F.col("_price").isNull() | F.isnan("_price") | (F.col("_price") <= 0), F.lit("price_not_positive"))
        .when(F.col("_rating").isNull() | ~((F.col("_rating") > 0) & (F.col("_rating") <= 5)), F.lit("rating_out_of_range"))
        .when(
            F.col("_reviews").isNull() | (F.col("_reviews") < 0) | (F.col("_reviews") != F.floor("_reviews")),
            F.lit("review_count_invalid"),
        )
    )
    t = t.withColumn("reject_reason", reason)
    valid = t.where(F.col("reject_reason").isNull())
    first = valid.groupBy(F.col("product_id").alias("_id")).agg(F.min("_pos").alias("_first"))
    valid = valid.join(first, F.col("product_id") == F.col("_id"), "inner").withColumn(
        "reject_reason", F.when(F.col("_pos") != F.col("_first"), F.lit("duplicate_id"))
    ).drop("_id", "_first")
    accepted = valid.where(F.col("reject_reason").isNull())
    rejected = t.where(F.col("reject_reason").isNotNull()).unionByName(valid.where(F.col("reject_reason").isNotNull()))
    n_rejected = rejected.agg(F.count(F.lit(1)).cast("bigint").alias("rejected_rows"))
    out = accepted.crossJoin(n_rejected).select(
        "product_id",
        "product_name",
        "category",
        F.bround("_price", 2).cast(MONEY).alias("price"),
        F.bround("_rating", 2).alias("rating"),
        F.col("_reviews").cast("int").alias("review_count"),
        "rejected_rows",
    )
    rej = rejected.select(
        "product_id", "product_name", "category", F.col("_price").alias("price"), F.col("_rating").alias("rating"),
        F.col("_reviews").alias("review_count"), F.col("_pos").alias("position"), "reject_reason",
    )
    return out, rej


# Canonical retail categories and their keywords, in match order.
CATEGORY_KEYWORDS = [
    ("Skincare", ["skin", "facial", "beauty care"]),
    ("Makeup", ["makeup", "cosmetic", "lipstick", "foundation", "mascara"]),
    ("Hair Care", ["hair", "shampoo", "conditioner"]),
    ("Feminine Care", ["feminine", "menstrual", "sanitary", "period care"]),
    ("Fashion Accessories", ["fashion", "accessor", "clothing", "jewelry", "jewellery", "handbag"]),
    ("Wellness", ["wellness", "health", "supplement", "vitamin", "fitness"]),
]


def canonical_category(df: DataFrame, text_col: str, keywords=CATEGORY_KEYWORDS) -> DataFrame:
    """Add ``canonical_category`` (exact name, else first keyword hit in order) and ``matched``."""
    text = F.lower(trim_all(F.col(text_col)))
    expr = None
    for name, _ in keywords:
        cond = text == name.lower()
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    for name, words in keywords:
        cond = None
        for w in words:
            c = text.contains(w)
            cond = c if cond is None else (cond | c)
        expr = expr.when(cond, F.lit(name))
    cat = expr.otherwise(F.lit(None).cast("string"))
    return df.withColumn("canonical_category", cat).withColumn("matched", F.col("canonical_category").isNotNull())


def safe_ids(ids: DataFrame, id_col: str, reserved: DataFrame, reserved_col: str, max_len: int = 16) -> DataFrame:
    """Fit ids into ``max_len`` characters without clashing with reserved ids.

    An id that is short enough and not reserved keeps its value; any other becomes
    ``E`` and the first ``max_len - 1`` hex digits of its SHA-1. Call ``assert_safe_ids``
    on the result to fail on a second collision.
    """
    r = reserved.select(F.col(reserved_col).alias("_reserved")).where(F.col("_reserved").isNotNull()).distinct()
    j = ids.select(F.col(id_col).alias("product_id")).join(r, F.col("product_id") == F.col("_reserved"), "left")
    keep = (F.length("product_id") <= max_len) & F.col("_reserved").isNull()
    hashed = F.concat(F.lit("E"), F.substring(F.sha1(F.encode("product_id", "UTF-8")), 1, max_len - 1))
    return j.select("product_id", F.when(keep, F.col("product_id")).otherwise(hashed).alias("safe_id"))


def assert_safe_ids(mapped: DataFrame, reserved: DataFrame, reserved_col: str) -> DataFrame:
    """Fail when a safe id repeats or is reserved; returns ``mapped`` unchanged otherwise."""
    r = reserved.select(F.col(reserved_col).alias("safe_id")).distinct()
    dup = mapped.groupBy("safe_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    clash = mapped.join(r, "safe_id", "left_semi")
    bad = dup.select("safe_id").unionByName(clash.select("safe_id")).limit(1).collect()
    if bad:
        raise ValueError(f"safe id collision: {bad[0]['safe_id']}")
    return mapped


def overlay_catalog(base: DataFrame, feed: DataFrame, base_order: list[Column], feed_order: list[Column], source_tag: str = "external_feed") -> DataFrame:
    """Replace the first ``min(n_feed, n_base)`` base rows, by position, with feed rows.

    Both sides are numbered by an exact distributed row number and joined on it; a
    matched base row takes the feed's id, whole name, category, price, rating
    and review count, keeps its own sold count and is tagged with ``source_tag``.
    """
    b = global_row_number(base, base_order, out="_pos")
    f = global_row_number(
        feed.select(
            F.col("product_id").alias("_f_id"),
            F.col("product_name").alias("_f_name"),
            F.col("category").alias("_f_cat"),
            F.col("price").cast(MONEY).alias("_f_price"),
            F.col("rating").cast("double").alias("_f_rating"),
            F.col("review_count").cast("int").alias("_f_reviews"),
        ),
        feed_order,
        out="_pos",
    )
    j = b.join(f, "_pos", "left")
    hit = F.col("_f_id").isNotNull()
    repl = {
        "product_id": "_f_id",
        "product_name": "_f_name",
        "category": "_f_cat",
        "price": "_f_price",
        "rating": "_f_rating",
        "review_count": "_f_reviews",
    }
    cols = []
    for c in base.columns:
        if c in repl:
            cols.append(F.when(hit, F.col(repl[c])).otherwise(F.col(c)).cast(base.schema[c].dataType).alias(c))
        elif c == "data_source_type":
            cols.append(F.when(hit, F.lit(source_tag)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


OFFSET_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"


def normalize_times(df: DataFrame, col: str, zone: str = "Asia/Taipei", out: str | None = None) -> DataFrame:
    """Offset timestamps (``yyyy-MM-dd HH:mm:ss+hh:mm``) as zone-less wall time of ``zone``.

    A value that does not parse fails the job instead of becoming NULL.
    """
    c = F.col(col)
    wall = F.to_timestamp_ntz(F.substring(c, 1, 19), F.lit("yyyy-MM-dd HH:mm:ss"))
    offset = F.substring(c, 20, 6)
    local = F.convert_timezone(offset, F.lit(zone), wall)
    checked = F.when(c.isNull() | ~c.rlike(OFFSET_TIME), F.raise_error(F.concat(F.lit("unparseable time: "), F.coalesce(c, F.lit("NULL"))))).otherwise(local)
    return df.withColumn(out or f"{col}_local", checked.cast("timestamp_ntz"))


def normalize_dates(df: DataFrame, cols: list[str]) -> DataFrame:
    """Dates as ``DateType``; a value that does not parse fails the job."""
    return df.select(*[F.to_date(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def derive_order_amounts(lines: DataFrame) -> DataFrame:
    """Order money fields from quantity, unit price, discount rate, margin and status.

    gross = quantity x unit price; discount = gross x rate; net sales = gross - discount
    when completed; refund = gross - discount when refunded; cost = gross x (1 - margin)
    when completed; each rounded to cents half away from zero from unrounded inputs.
    """
    q = F.col("quantity").cast("decimal(18,0)")
    up = F.col("unit_price_exact")
    gross = q * up
    disc = gross * F.col("discount_rate").cast("decimal(18,6)")
    s = F.col("status")
    zero = F.lit(0).cast(MONEY)

    def cents(x: Column) -> Column:
        return F.round(x, 2).cast(MONEY)

    return lines.select(
        "*",
        cents(up).alias("unit_price"),
        cents(gross).alias("gross_amount"),
        cents(disc).alias("discount_amount"),
        F.when(s == "completed", cents(gross - disc)).otherwise(zero).alias("net_sales"),
        F.when(s == "refunded", cents(gross - disc)).otherwise(zero).alias("refund_amount"),
        F.when(s == "completed", cents(gross * (1 - F.col("margin").cast("decimal(18,6)")))).otherwise(zero).alias("cost"),
    ).drop("unit_price_exact")
