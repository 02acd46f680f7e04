"""Jobs that rebuild the lake's base tables: curated measurements and the compacted hourly table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.operators.curation import checked_lines, distinct_measurements
from airlake.operators.meteo_tables import station_hour_dedup, unify_meteo_generations
from airlake.operators.pollution import complete_hourly_pollution
from airlake.sinks.parquet import read_hourly, write_hourly_by_month
from airlake.sources.lake import checkpointed

log = logging.getLogger(__name__)


@dataclass
class CuratedExport:
    """The curated table, the lines set aside with their reasons, and the numbers of lines."""
    measurements: DataFrame
    set_aside: DataFrame
    n_read: int
    n_kept: int

    @property
    def n_set_aside(self) -> int:
        return self.n_read - self.n_kept


def curate_export(spark: SparkSession, raw: DataFrame, out_dir: str) -> CuratedExport:
    """Write ``measurements`` and ``set_aside`` under ``out_dir``, which must not hold them yet.

    The export is read and parsed once. ``set_aside`` has the unusable lines as they were exported, with a
    ``reason`` each.
    """
    checked = checkpointed(checked_lines(raw))
    paths = [f"{out_dir.rstrip('/')}/{name}" for name in ("measurements", "set_aside")]
    distinct_measurements(checked).write.parquet(paths[0])
    checked.filter(F.col("reason").isNotNull()).select("line.*", "reason").write.parquet(paths[1])
    counts = checked.agg(F.count("*").alias("n_read"), F.count_if(F.col("reason").isNull()).alias("n_kept")).first()
    result = CuratedExport(*map(spark.read.parquet, paths), counts.n_read, counts.n_kept)
    log.info("export: %d lines read, %d kept, %d set aside", result.n_read, result.n_kept, result.n_set_aside)
    return result


def rebuild_hourly_table(spark: SparkSession, current: DataFrame, legacy: DataFrame, path: str) -> DataFrame:
    """Write both generations of hourly files as one new table, with one row per station-hour and few files.

    Legacy rows only fill hours that the current table lacks. The sources stay as they are, and a rebuild
    from the new table gives the same rows.
    """
    write_hourly_by_month(station_hour_dedup(unify_meteo_generations(current, legacy)), path)
    return read_hourly(spark, path)


def write_hourly_pollution(spark: SparkSession, curated: DataFrame, hours: DataFrame, path: str) -> DataFrame:
    """Write the complete hourly series of measured and modelled pollution as a new table."""
    complete_hourly_pollution(curated, hours).write.parquet(path)
    return spark.read.parquet(path)
