"""The analysis jobs: business questions written to result folders, plus the catalog setup.

Each job takes its inputs as DataFrames (or table locations) and an output folder, writes one
sub-folder per result with overwrite semantics, and returns one row per folder with the rows it
holds afterwards. The hourly rows of the analysis window are persisted once and shared by all
hourly questions, so the table is scanned once per job rather than once per question; the
cache is dropped when the job ends. Losing an executor only recomputes its cached blocks.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from airlake.functions.temporal import HALF_MONTH_ES
from airlake.operators import measurements, ordering, weather
from airlake.operators.filters import filter_year_range
from airlake.sinks.parquet import overwrite_result
from airlake.sources import tables

log = logging.getLogger(__name__)

# Columns the hourly questions read; the persisted window holds only these.
HOURLY_QUESTION_COLUMNS = ["estacion_id", "year", "month", "day", "apparent_temperature",
                           "temperature_2m", "relative_humidity_2m", "precipitation"]


@dataclass
class RunReport:
    """Folders written (result, n_rows) and the values the job reports without writing."""
    folders: DataFrame
    reported: dict = field(default_factory=dict)


def _write_all(spark: SparkSession, results: dict[str, DataFrame], out_dir: str) -> DataFrame:
    counts = []
    for name, df in results.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        overwrite_result(df, path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "result STRING, n_rows BIGINT")


def run_all(spark: SparkSession, meteo: DataFrame, raw: DataFrame, out_dir: str,
            years: tuple[int, int] = weather.YEARS_FULL) -> RunReport:
    """The five business questions over ``years``, each written to its own result folder.

    Folders: q1_heat_index, q2_quincenas_estacion, q2_quincenas_global, q3_precipitacion_anual,
    q3_precipitacion_consolidado, q4_humedad_temperatura, q5_pm_municipios. The humidity and
    heat correlation is computed and reported, not written.
    """
    window = filter_year_range(meteo, years).select(*HOURLY_QUESTION_COLUMNS) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        results = {
            "q1_heat_index": weather.heat_index_top(window, years),
            "q2_quincenas_estacion": weather.half_month_by_station(window, years, HALF_MONTH_ES)
            .withColumnRenamed("half_month", "quincena"),
            "q2_quincenas_global": weather.half_month_global(window, years),
            "q3_precipitacion_anual": weather.annual_precipitation_top(window, years),
            "q3_precipitacion_consolidado": weather.precipitation_consolidated(window, years),
            "q4_humedad_temperatura": weather.monthly_humidity(window, years),
            "q5_pm_municipios": measurements.particulates_wide_top(raw),
        }
        folders = _write_all(spark, results, out_dir)
        corr = weather.humidity_heat_correlation(window, years).first()[0]
    finally:
        window.unpersist()
    log.info("humidity and heat correlation %s-%s: %s", years[0], years[1], corr)
    return RunReport(folders, {"corr_humidity_heat": corr})


def run_recent(spark: SparkSession, meteo: DataFrame, typed: DataFrame, out_dir: str) -> RunReport:
    """Recent heat ranking, the hourly weather-measurement join and the monthly AQI trend.

    The two recent half-month comparisons are computed (their row counts are logged) and
    returned as DataFrames in ``reported``, not written.
    """
    hourly = measurements.hourly_concentration(typed)
    results = {
        "heat_index_ranking": weather.heat_index_ranking(meteo),
        "joined_mads_meteo": measurements.join_hourly_measurements(meteo, hourly),
        "tendencia_mensual": weather.monthly_aqi_trend(meteo),
    }
    folders = _write_all(spark, results, out_dir)
    reported = {
        "half_month_by_station_recent": weather.half_month_by_station_recent(meteo),
        "half_month_global_recent": weather.half_month_global_recent(meteo),
    }
    for name, df in reported.items():
        log.info("%s: %d rows", name, df.count())
    return RunReport(folders, reported)


def dashboard_extracts(spark: SparkSession, meteo: DataFrame, raw: DataFrame, out_dir: str,
                       k: int = 10, years: tuple[int, int] = weather.YEARS_FULL) -> RunReport:
    """The five chart feeds, each a small result folder.

    hottest_stations and rainiest_stations are the top ``k`` by mean apparent temperature and
    by total precipitation; half_month_comparison the pooled half-month means;
    monthly_temperature_humidity the monthly means; pm_by_municipality PM2.5 beside PM10 for the
    municipalities with the highest mean PM2.5.
    """
    window = filter_year_range(meteo, years).select(*HOURLY_QUESTION_COLUMNS) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        results = {
            "hottest_stations": weather.heat_index_top(window, years, k),
            "rainiest_stations": ordering.top_k(weather.precipitation_consolidated(window, years),
                                                "precip_total_mm", k, ["estacion_id"]),
            "half_month_comparison": weather.half_month_global(window, years),
            "monthly_temperature_humidity": weather.monthly_humidity(window, years),
            "pm_by_municipality": measurements.particulates_wide_top(raw),
        }
        folders = _write_all(spark, results, out_dir)
    finally:
        window.unpersist()
    return RunReport(folders)


def catalog_setup(spark: SparkSession, measurements_path: str, meteo_path: str,
                  database: str | None = None) -> DataFrame:
    """Register ``measurements`` and the partitioned ``meteo`` table, then recover partitions.

    Idempotent: the tables are created only if absent and partitions are recovered each run.
    Returns one row per table: rows a full read returns and registered partitions.
    """
    prefix = f"{database}." if database else ""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    m = tables.table_external(spark, f"{prefix}measurements", measurements_path)
    h = tables.table_partitioned(spark, f"{prefix}meteo", meteo_path)
    n_parts = spark.sql(f"SHOW PARTITIONS {prefix}meteo").count()
    return spark.createDataFrame([("measurements", m.count(), 0), ("meteo", h.count(), n_parts)],
                                 "table_name STRING, n_rows BIGINT, n_partitions BIGINT")
