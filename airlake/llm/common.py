"""Steps that several document operators share."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2 << 20
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def whole_text(name: str = "text") -> Column:
    """The text column, with null read as empty."""
    return F.coalesce(F.col(name), F.lit(""))


def text_slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of an Arrow array of texts, each of bounded size or a single text."""
    ends = np.cumsum(pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under the checkpoint folder, or the warehouse where none is set.

    Both are storage that the driver and all executors share.
    """
    base = (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
            or spark.conf.get("spark.sql.warehouse.dir"))
    return f"{base.rstrip('/')}/{uuid.uuid4().hex}"


def _write(df: DataFrame, path: str, drop_shuffles: bool) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, str(drop_shuffles or before == "true").lower())
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def written(df: DataFrame, drop_shuffles: bool = False) -> DataFrame:
    """Write a table to shared storage and read it back.

    Later steps then neither compute it again nor depend on the executors that computed it. With ``drop_shuffles``
    the shuffle files behind it go once it is written; otherwise Spark keeps them until it next collects garbage.
    """
    return _write(df, shared_folder(df.sparkSession), drop_shuffles)


@contextmanager
def written_meanwhile(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``written``, for a table that nothing reads after the ``with`` block: its files go at the end of it."""
    spark, path = df.sparkSession, shared_folder(df.sparkSession)
    try:
        yield _write(df, path, drop_shuffles=True)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def shard_count(spark: SparkSession, size: int, shard_size: int, per_partition: int = 4) -> int:
    """Number of hash shards that keeps each near ``shard_size`` and every core busy."""
    return max(math.ceil(size / shard_size), per_partition * int(spark.conf.get("spark.sql.shuffle.partitions")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of an undirected graph, as (node, component).

    ``edges`` has two columns, ``a`` and ``b``, of one orderable type; the component is its
    smallest node. Each round points neighbours at the smallest node they can see, first the
    larger neighbours and then the smaller ones, until every component is a star around its
    smallest node. Rounds grow with the logarithm of the longest path; no step gathers a
    component in one task.
    """
    def pointed(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        return pairs.join(least, "a")

    def pairs(a: str, b: str) -> list[Column]:
        return [F.col(a).alias("a"), F.col(b).alias("b")]

    edges = written(edges.filter("a != b").select(F.greatest("a", "b").alias("a"),
                                                  F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(*pairs("b", "a")))
        large = pointed(both).filter("b > a").select(*pairs("b", "least")).distinct()
        small = pointed(large)
        edges = written(small.filter("b != least").select(*pairs("b", "least")).unionByName(
            small.select(*pairs("a", "least"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
