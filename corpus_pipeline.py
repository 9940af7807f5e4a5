"""Turning crawled documents into training tokens, stage by stage.

Each stage reads the documents that the one before it kept and applies its decisions to them:
boilerplate lines go and poor documents with them, one document of each group of near copies stays,
documents with benchmark passages go, credentials are masked, and the texts become tokens. A stage's
result is written as Parquet before the next one starts, so a lost executor costs at most one stage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.bpe import encode_texts, tokenizer_file
from emporium.llm.decontaminate import is_contaminated, mark_contamination
from emporium.llm.line_rules import apply_line_rules
from emporium.llm.near_copies import link_near_copies
from emporium.llm.secrets import mask_secrets
from emporium.sources.tables import read_table


def _with_text(docs: DataFrame, changed: DataFrame, text: str) -> DataFrame:
    """The columns of ``docs``, with ``text`` from another column and its length after it."""
    n_chars = F.coalesce(F.length(text), F.lit(0)).cast("long")
    new = {"text": F.col(text).alias("text"), "n_chars": n_chars.alias("n_chars")}
    return changed.select(*[new.get(c, F.col(c)) for c in docs.columns])


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that many documents of a source share, and documents that fail the rules."""
    return _with_text(docs, apply_line_rules(docs).where("kept"), "clean_text")


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Of rows that share an id the one that sorts first stays. Documents without an id are kept.
    """
    kept = link_near_copies(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    rows = docs.join(kept, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("row"))
    return rows.select("row.*").unionByName(docs.where("doc_id is null"))


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    marked = mark_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return marked.where(~is_contaminated()).select(*docs.columns)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the texts."""
    return _with_text(docs, mask_secrets(docs), "masked_text")


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return encode_texts(docs, tokenizer_file())


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("benchmark passages", benchmark_passages),
    ("secrets", secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; results go below the session's checkpoint folder."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        shared = tempfile.mkdtemp(prefix="corpus-")
    folder = f"{shared.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
