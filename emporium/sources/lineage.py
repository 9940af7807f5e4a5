"""Load lineage: batch id, source name, load time and a gap-free source row number."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def add_lineage(df: DataFrame, source: str, batch_id: str, loaded_at: dt.datetime) -> DataFrame:
    """Add ``_source_file``, ``_load_batch_id``, ``_loaded_at`` and ``_source_row_number``.

    ``df`` must be a direct Parquet scan. The row number is the 1-based position in
    stored order across all files of the table, in file order: the row's index inside
    its file (Parquet's ``_metadata.row_index``) plus the rows of the files before it.
    File sizes come from one aggregate row per file, so no sort of the data is needed and
    the numbers do not depend on how the job is partitioned.
    """
    cols = df.columns
    tagged = df.select(*cols, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_idx"))
    per_file = tagged.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    # One row per stored file: bounded by the file count, not by the rows.
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    j = tagged.join(F.broadcast(offsets), "_file", "inner")
    return j.select(
        *cols,
        F.lit(source).alias("_source_file"),
        F.lit(batch_id).alias("_load_batch_id"),
        F.lit(loaded_at).cast("timestamp_ntz").alias("_loaded_at"),
        (F.col("_offset") + F.col("_idx") + 1).cast("bigint").alias("_source_row_number"),
    )
