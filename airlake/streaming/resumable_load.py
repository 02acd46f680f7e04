"""Load the measurement export, arriving as CSV files, into the clean measurements table.

A Structured Streaming file source picks up export files as they land; every micro-batch is
cleaned by the loader rules (normalized headers, each column cleaned by its declared kind, lines
without a valid start time discarded) and appended to the table. Progress is the stream's
checkpoint: after a stop, a restart reads only files not yet committed.

Each batch writes into its own ``batch_id=N`` partition with dynamic partition overwrite, so a
batch that is replayed after a failure replaces its own earlier output instead of adding to
it: every line is loaded exactly once. Lines read and kept are counted while the batch is
written (``observe``), with no second pass, and stored per batch beside the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airlake.operators.measurements import conform_schema, drop_invalid_rows
from airlake.schemas import MEASUREMENT_COLUMNS
from airlake.sources.export_csv import csv_options, export_header, text_schema, without_long_lines

BATCH = "batch_id"


def _write_batch_partition(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


def start_resumable_load(spark: SparkSession, export_dir: str, table_path: str, report_path: str,
                         checkpoint_path: str, files_per_batch: int = 100,
                         available_now: bool = True, multiline: bool = True) -> StreamingQuery:
    """Start (or resume) loading every export file under ``export_dir``.

    ``available_now`` processes what is there and stops; otherwise the query keeps watching
    the folder. ``files_per_batch`` bounds the work of one batch. Lines with more fields than the
    header are skipped. ``multiline=False`` splits large files, for exports whose fields have no
    line breaks.
    """
    names = export_header(spark, export_dir, multiline)
    lines = (spark.readStream.schema(text_schema(names)).options(**csv_options(multiline))
             .option("maxFilesPerTrigger", files_per_batch).csv(export_dir))
    clean = conform_schema(without_long_lines(lines, names))

    def load(batch: DataFrame, batch_id: int) -> None:
        seen = Observation(f"load_{batch_id}")
        observed = batch.observe(seen, F.count(F.lit(1)).alias("n_read"),
                                 F.count_if(F.col("med_fecha_inicio").isNotNull()).alias("n_kept"))
        _write_batch_partition(drop_invalid_rows(observed).withColumn(BATCH, F.lit(batch_id)), table_path)
        m = seen.get
        report = batch.sparkSession.createDataFrame(
            [(int(m.get("n_read", 0)), int(m.get("n_kept", 0)), batch_id)],
            f"n_read BIGINT, n_kept BIGINT, {BATCH} BIGINT")
        _write_batch_partition(report, report_path)

    writer = clean.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_loaded(spark: SparkSession, table_path: str) -> DataFrame:
    """The clean measurements table, without the load batch column."""
    return spark.read.parquet(table_path).select(*MEASUREMENT_COLUMNS)


def read_load_report(spark: SparkSession, report_path: str) -> DataFrame:
    """Lines read, kept and discarded over all batches, with the discarded share in percent."""
    r = spark.read.parquet(report_path).agg(
        F.coalesce(F.sum("n_read"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum("n_kept"), F.lit(0)).cast("bigint").alias("kept"))
    discarded = F.col("total") - F.col("kept")
    pct = F.coalesce(F.try_divide(discarded * 100.0, F.col("total")), F.lit(0.0))
    return r.select("total", "kept", discarded.alias("discarded"), pct.alias("discarded_pct"))
