"""A SparkSession configured for the lake's jobs.

The settings are the ones these jobs rely on at scale: adaptive execution re-plans joins from
runtime sizes, splits skewed shuffle partitions (one station can hold a large share of the
measurement lines) and coalesces small ones; the shuffle partition count is an upper bound that
AQE shrinks. Timestamps are zoneless throughout, and the session zone is pinned to UTC so that
no zoned step can shift them. Checkpoints must live on shared storage on a cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def lake_session(app_name: str = "airlake", master: str | None = None,
                 shuffle_partitions: int = 2000, max_partition_bytes: str = "256m",
                 checkpoint_dir: str | None = None) -> SparkSession:
    """Build (or get) a session with the lake's settings.

    ``checkpoint_dir`` is used only when the cluster has not set ``spark.checkpoint.dir``.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    spark = (b.config("spark.sql.adaptive.enabled", "true")
             .config("spark.sql.adaptive.skewJoin.enabled", "true")
             .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
             .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
             .config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
             .config("spark.sql.session.timeZone", "UTC")
             .config("spark.sql.parquet.compression.codec", "snappy")
             .getOrCreate())
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured and checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
