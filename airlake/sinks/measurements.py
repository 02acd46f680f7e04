"""The stored measurements table, one folder per calendar month, and its replacement month by month.

Only folders of months that are written again change. A month that has lost all its measurements can't be
emptied by writing nothing to it, so every folder also holds a row without a station, which readers leave out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.operators.curation import MEASUREMENT
from airlake.sources.lake import path_exists

STORED = "estacion_id int, msfl_code string, med_fecha_inicio timestamp_ntz, med_fecha_final timestamp_ntz, concentracion double, month date"


def month_of(start: Column | str = "med_fecha_inicio") -> Column:
    return F.trunc(F.to_date(start), "month")


def replace_months(measurements: DataFrame, months: list[dt.date], path: str) -> None:
    """Make the folders of ``months`` hold exactly the measurements that start in them.

    Spark plans the files by size, so a large month is written by several tasks.
    """
    spark = measurements.sparkSession
    marks = spark.createDataFrame([(m,) for m in months], "month date")
    rows = measurements.select(*MEASUREMENT, month_of().alias("month")).filter(F.col("month").isin(months)).unionByName(marks, allowMissingColumns=True)
    (rows.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))


def read_measurements(spark: SparkSession, path: str) -> DataFrame:
    """All stored measurements with their month; none before the first write."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).parquet(path).filter("estacion_id IS NOT NULL")
