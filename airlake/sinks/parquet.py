"""Parquet writers: the partitioned hourly table, idempotent appends and result folders.

The hourly table is laid out as ``year=Y/month=MM/estacion_id=N`` folders. A station-month holds
at most one row per hour (plus a few repeats), so partitions are small and evenly sized whatever
the station; hashing the rows on the three keys before the write gives each folder exactly one
file, written by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.schemas import METEO_COLUMNS, METEO_HOURLY
from airlake.sources.hourly_files import scan_parquet_partitioned
from airlake.sources.lake import path_exists

PARTITION_KEYS = ["year", "month", "estacion_id"]
STATION_MONTH = ["estacion_id", "year", "month"]


def path_layout(rows: DataFrame) -> DataFrame:
    """Rows with ``month`` as two-digit text, the form used in folder names."""
    data = [c for c in rows.columns if c not in PARTITION_KEYS]
    return rows.select(*data, "year", F.lpad(F.col("month").cast("string"), 2, "0").alias("month"),
                       "estacion_id")


def write_hourly_partitioned(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Write hourly rows as Snappy Parquet, one file per year, month and station folder."""
    out = path_layout(rows).repartition(*PARTITION_KEYS)
    (out.write.mode(mode).option("compression", "snappy").partitionBy(*PARTITION_KEYS)
     .parquet(path))


def replace_station_months(rows: DataFrame, path: str) -> None:
    """Replace the station-months that ``rows`` hold, and no others."""
    (path_layout(rows).repartition(*PARTITION_KEYS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("compression", "snappy")
     .partitionBy(*PARTITION_KEYS).parquet(path))


def write_hourly_by_month(rows: DataFrame, path: str) -> None:
    """Write hourly rows as one folder per year and month, shared by all stations, into a new table.

    Spark plans the files by size: a month becomes one file, or several where it is larger than the session's
    advisory partition size. Rows are in station and time order, so a reader of one station skips the rest.
    """
    by_month = rows.withColumn("month", F.lpad(F.col("month").cast("string"), 2, "0")).hint("rebalance", "year", "month")
    (by_month.sortWithinPartitions("year", "month", "estacion_id", "timestamp").write.option("compression", "snappy")
     .partitionBy("year", "month").parquet(path))


def read_hourly(spark: SparkSession, path: str) -> DataFrame:
    """An hourly table partitioned by month or by station-month, month and keys as INT."""
    return scan_parquet_partitioned(spark, path)


def _stored_keys(spark: SparkSession, path: str) -> DataFrame | None:
    """Stored station-months; None while nothing has been written at ``path``."""
    if not path_exists(spark, path):
        return None
    return read_hourly(spark, path).select(*STATION_MONTH).distinct()


def append_missing_station_months(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Append the rows whose station-month the table at ``path`` does not hold yet.

    A station-month is written whole or not at all, and stored months are never touched, even
    partial ones, so running the same append twice writes nothing the second time. The rows to
    append are checkpointed before the write: the result is what was appended, not a plan that
    would re-read the table after it changed. Returns the appended rows.
    """
    rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in METEO_HOURLY.fields])
    stored = _stored_keys(spark, path)
    if stored is not None:  # rows with an unreadable hour have a NULL year and month, also when stored
        stored = stored.toDF(*(f"stored_{k}" for k in STATION_MONTH))
        same = [F.col(k).eqNullSafe(F.col(f"stored_{k}")) for k in STATION_MONTH]
    new = rows if stored is None else rows.join(stored, same, "left_anti")
    new = new.select(*METEO_COLUMNS).checkpoint(eager=True)
    write_hourly_partitioned(new, path, mode="append")
    return new


def overwrite_result(result: DataFrame, path: str, partition_by: list[str] | None = None,
                     dynamic: bool = False) -> None:
    """Replace a result folder with ``result``.

    With ``partition_by`` and ``dynamic``, only the partitions present in ``result`` are
    replaced and the folder's other partitions keep their rows (per-write option, so the
    session's setting is left alone).
    """
    w = result.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
        if dynamic:
            w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)
