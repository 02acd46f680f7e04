"""Keep each station's daily pollutant means current while export lines arrive.

A mean can't be corrected for a line that was counted before, so the distinct measurements of each batch are stored by
month. The days of the months that a batch touches are then worked out again from all measurements stored for them:
late lines count, and repeated ones don't, however long after the first they come. A batch that runs again after a
failure replaces its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airlake.operators.curation import MEASUREMENT, curated_measurements
from airlake.operators.pollution import daily_pollution
from airlake.schemas import RAW_MEASUREMENTS
from airlake.sinks.measurements import STORED, month_of
from airlake.sources.lake import checkpointed, path_exists

MEASUREMENT_TEXTS = ["estacion_id", "msfl_code", "med_fecha_inicio", "med_fecha_final", "med_concentracion_estandar"]
DAILY = "estacion_id int, msfl_code string, date date, n_values bigint, avg_concentracion double, max_concentracion double"


def _replace_folders(rows: DataFrame, path: str, *by: str) -> None:
    rows.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def merge_lines(lines: DataFrame, batch: int, measurements_path: str, daily_path: str) -> None:
    """Store one batch's measurements and bring the daily table up to date."""
    spark = lines.sparkSession
    # One task may read a whole file, so its lines are dealt out before their texts are read.
    new = checkpointed(curated_measurements(lines.repartition(*MEASUREMENT_TEXTS)).select(*MEASUREMENT, month_of().alias("month"), F.lit(batch).alias("batch")))
    months = [r.month for r in new.select("month").distinct().collect()]  # calendar months, so their number is bounded
    if not months:
        return
    _replace_folders(new, measurements_path, "month", "batch")
    known = spark.read.schema(f"{STORED}, batch bigint").parquet(measurements_path).filter(F.col("month").isin(months))
    _replace_folders(daily_pollution(known.select(*MEASUREMENT).distinct()).withColumn("month", month_of("date")), daily_path, "month")


def start_daily_pollution(spark: SparkSession, export_dir: str, measurements_path: str, daily_path: str, checkpoint_path: str,
                          files_per_batch: int = 100, available_now: bool = True) -> StreamingQuery:
    """Start (or resume) the stream from the Parquet files of export lines under ``export_dir``."""
    stream = spark.readStream.schema(RAW_MEASUREMENTS).option("maxFilesPerTrigger", files_per_batch).parquet(export_dir)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        lambda lines, batch: merge_lines(lines, batch, measurements_path, daily_path))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_daily_pollution(spark: SparkSession, daily_path: str) -> DataFrame:
    """The daily table; empty until a usable line has arrived."""
    if not path_exists(spark, daily_path):
        return spark.createDataFrame([], DAILY)
    return spark.read.schema(f"{DAILY}, month date").parquet(daily_path).drop("month")
