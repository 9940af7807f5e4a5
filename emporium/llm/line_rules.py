"""Quality rules for documents, with lines that too many documents of a host share taken out.

Menus, notices and other boilerplate recur on many pages of a host. Each normalised line is hashed,
the distinct documents that carry it are counted for each host, and lines above the limit are
removed; a document that loses more than half its words that way is rejected.

Copies of one document count as one, so a page that was copied a thousand times is not taken for
boilerplate. A document's sketch holds the smallest hashes of its word pairs. Keys made of a few minwise
hashes lead each document to the first one that shares its most common key, and their sketches tell
whether it is a copy of that one or a page that only has menus and notices in common with it.

Everything is built-in Spark expressions. Lines and keys are counted with partial sums, so neither a
huge host nor a line that stands on a third of all pages gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.ranking import materialize
from emporium.sources.tables import read_table

MOST_DOCUMENTS = 50
LEAST_WORDS = 50
#: Hashes in a document's sketch, the keys made from it, minwise hashes in each key, and the similarity of copies.
SKETCH, KEYS, ORDERS, ALIKE = 64, 8, 3, 0.7
#: A line belongs to a copied text if fewer than one in so many rows with it are documents of their own.
COPIES = 10

SPACES = " \t\n\x0b\f\r"
SPACE = r"[ \t\n\x0B\f\r]+"
SYMBOL = r"[#*$%&|<>]"

ADDED = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_removed_words", "base_failed", "kept", "clean_text",
)


def apply_line_rules(docs: DataFrame, host: str = "source", most_documents: int = MOST_DOCUMENTS) -> DataFrame:
    """``docs(doc_id, text, <host>)`` with counts, verdicts and ``clean_text``, the text without frequent lines.

    ``base_failed`` marks documents of fewer than 50 words, or with more than half their words in
    three-word sequences that they repeat. ``kept`` is false for these and for documents that lose more
    than half their words with lines that over ``most_documents`` documents of their host carry. Null
    texts count as empty; a null host is a host of its own; repeated rows are judged alike. Columns of
    ``docs`` named as the added ones are replaced.
    """
    docs = docs.select(*[c for c in docs.columns if c.lower() not in ADDED])
    old = docs.columns
    words = F.btrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    read = docs.select(
        *old,
        F.unhex(F.md5(F.concat_ws("\x01", F.col("doc_id").cast("string"), host, "text"))).alias("_row"),
        F.when(words == "", F.array().cast("array<string>")).otherwise(F.split(words, SPACE)).alias("_words"),
        F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "").alias("_lines"),
    )
    removed = _frequent_lines(read, host, most_documents)
    counted = _repeats(read).select(
        *old,
        "_row",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
    )
    lost = F.coalesce("n_removed_words", F.lit(0).cast("long"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # One comparison over both sides of the join: a filter on it stays above, where the counts are known.
    rejected = F.greatest(failed, 2 * lost > F.col("n_words"))
    left = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("_removed", _line_hash(x)))
    return counted.join(removed, "_row", "left").select(
        *old,
        "n_words",
        "word_chars",
        F.coalesce("n_symbols", F.lit(0).cast("long")).alias("n_symbols"),
        "n_dup_lines",
        "n_repeat_words",
        lost.alias("n_removed_words"),
        failed.alias("base_failed"),
        (~rejected).alias("kept"),
        F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("clean_text"),
    )


def _line_hash(line: Column) -> Column:
    """Hash of a line without regard to case and spacing."""
    return F.xxhash64(_line_words(F.lower(line)))


def _line_words(line: Column) -> Column:
    return F.split(F.btrim(line, F.lit(SPACES)), SPACE)


def _sketch(words: Column) -> Column:
    """The smallest hashes of a text's different pairs of neighbouring words, or of its only word."""
    pairs = F.zip_with(words, _later(words, 1), lambda x, y: F.xxhash64(x, y))
    pairs = F.slice(pairs, F.lit(1), F.greatest(F.size(words) - 1, F.lit(1)))
    return F.slice(F.sort_array(F.array_distinct(pairs)), 1, SKETCH)


def _keys(sketch: Column) -> Column:
    """``KEYS`` hashes, each from the smallest entries of a sketch under a few orders."""

    def least(order: int) -> Column:
        return F.array_min(F.transform(sketch, lambda x: F.xxhash64(x, F.lit(order))))

    return F.array(*[F.xxhash64(F.lit(k), *[least(k * ORDERS + i) for i in range(ORDERS)]) for k in range(KEYS)])


def _similarity(a: Column, b: Column) -> Column:
    """How similar two documents are, judged by the smallest hashes that either sketch has."""
    size = F.least(F.greatest(F.size(a), F.size(b)), F.lit(SKETCH))
    both = F.slice(F.sort_array(F.array_union(a, b)), F.lit(1), F.greatest(size, F.lit(1)))
    return F.size(F.array_intersect(both, F.array_intersect(a, b))) / F.greatest(size, F.lit(1))


def _later(a: Column, n: int) -> Column:
    """An array without its first ``n`` elements."""
    return F.slice(a, F.lit(n + 1), F.greatest(F.size(a) - n, F.lit(0)))


def _frequent_lines(read: DataFrame, host: str, most: int) -> DataFrame:
    """For each row with frequent lines: their hashes in ``_removed`` and how many words they take."""
    line = F.transform("_lines", lambda x: F.struct(_line_hash(x).alias("line"), F.size(_line_words(x)).alias("n")))
    marks = materialize(read.select(F.col(host).alias("host"), "_row", _sketch(F.col("_words")).alias("sketch"), line.alias("lines")))
    lines = marks.select("host", "_row", F.posexplode("lines").alias("place", "l")).select("host", "_row", "place", "l.*")
    common = marks.select("host", F.explode(F.array_distinct("lines.line")).alias("line")).groupBy("host", "line").count()
    common = common.where(F.col("count") > most).select(F.col("host").alias("_host"), F.col("line").alias("_line"))
    same_line = F.col("host").eqNullSafe(F.col("_host")) & (F.col("line") == F.col("_line"))
    found = materialize(lines.join(common, same_line).drop("_host", "_line"))

    rows = found.select("_row").distinct()
    documents = _documents(marks.select("host", "_row", "sketch").dropDuplicates(["_row"]).join(rows, "_row"))
    documents = found.select("host", "line", "_row").distinct().join(documents, "_row")
    frequent = documents.groupBy("host", "line").agg(F.count_distinct("document").alias("n"), F.count("document").alias("rows"))
    frequent = frequent.where((F.col("n") > most) & (COPIES * F.col("n") >= F.col("rows")))
    frequent = frequent.select(F.col("host").alias("_host"), F.col("line").alias("_line"))
    found = found.join(frequent, same_line).dropDuplicates(["_row", "place"])  # equal rows share a key, and so their lines
    return found.groupBy("_row").agg(F.collect_set("line").alias("_removed"), F.sum("n").alias("n_removed_words"))


def _documents(rows: DataFrame) -> DataFrame:
    """``(_row, document)`` for ``rows(host, _row, sketch)``: copies have the ``_row`` of one of them, others their own."""
    keys = rows.select("host", "_row", F.explode(_keys(F.col("sketch"))).alias("key"))
    shared = keys.groupBy("host", "key").agg(F.count("*").alias("n"), F.min("_row").alias("first")).where("n > 1")
    shared = shared.select(F.col("host").alias("_host"), F.col("key").alias("_key"), "n", "first")
    met = keys.join(shared, F.col("host").eqNullSafe(F.col("_host")) & (F.col("key") == F.col("_key")))
    met = met.groupBy("_row").agg(F.max(F.struct("n", "key", "first")).getField("first").alias("first"))
    firsts = rows.select(F.col("_row").alias("first"), F.col("sketch").alias("other"))
    alike = rows.join(met, "_row").join(firsts, "first").where(_similarity(F.col("sketch"), F.col("other")) >= ALIKE)
    return rows.select("_row").join(alike.select("_row", "first"), "_row", "left").select("_row", F.coalesce("first", "_row").alias("document"))


def _repeats(read: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the words inside three-word windows that a text holds more than once.

    Neighbours are brought together by zipping shifted arrays. No lambda looks into another column, which
    Spark would compute again for every element when it moves a filter below this step.
    """
    size = F.size("_words")
    two = F.zip_with("_words", _later(F.col("_words"), 1), lambda a, b: F.xxhash64(a, b))
    three = F.zip_with(two, _later(F.col("_words"), 2), lambda h, c: F.xxhash64(h, c))
    whole = F.slice(three, F.lit(1), F.greatest(size - 2, F.lit(0)))
    windows = F.sort_array(F.transform(whole, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = read.withColumn("_windows", windows)

    def both(x: Column, y: Column) -> Column:
        return F.when(x["h"] == y["h"], F.array(x["i"], y["i"])).otherwise(F.array().cast("array<int>"))

    twice = F.array_distinct(F.flatten(F.zip_with("_windows", _later(F.col("_windows"), 1), both)))
    places = F.flatten(F.transform(twice, lambda i: F.array(i, i + 1, i + 2)))
    return ordered.withColumn("n_repeat_words", F.size(F.array_distinct(places)).cast("long")).drop("_windows")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdicts of the quality rules for every document, by its source."""
    rated = apply_line_rules(read_table(spark, sf_dir, "documents").select("doc_id", "text", "source"))
    return rated.drop("text", "source", "clean_text")
