"""Session settings the jobs are designed for.

Adaptive execution re-plans at every shuffle from measured sizes: it coalesces small
partitions, converts a join to a broadcast only when the measured side is small, and
splits skewed partitions of sort-merge joins so a hot key does not become one task.
Exact ranks and staged builds write into ``spark.checkpoint.dir``, which must be shared
storage on a cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}


def builder(app_name: str = "emporium", shuffle_partitions: int | None = None, conf: dict | None = None):
    """A session builder with the recommended settings; size shuffle partitions to the data.

    At large scale set ``shuffle_partitions`` near total shuffle bytes / 128 MB (adaptive
    execution then merges what is smaller); locally, about twice the cores.
    """
    b = SparkSession.builder.appName(app_name)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b


def require_checkpoint_dir(spark: SparkSession) -> str:
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise ValueError("set spark.checkpoint.dir to a shared folder before running ranked or staged jobs")
    return d
