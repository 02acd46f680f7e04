"""Every query of the library as a job over a lake folder.

Each function takes a ``SparkSession`` and the folder that holds the base tables
(``medicion_raw``, ``meteo_hourly``, ``meteo_legacy``, ``api_payloads``) and returns a lazy
DataFrame over the whole tables. Nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.functions import temporal
from airlake.operators import (air_reports, curation, filters, forecasts, measurements, meteo_tables, ordering, payloads,
                               pollution, stations, weather)
from airlake.plans import curation as rebuilding
from airlake.sources import weather_api
from airlake.sources.lake import (API_PAYLOADS, METEO_HOURLY, METEO_LEGACY, RAW_MEASUREMENTS,
                                  checkpointed, new_folder, read_table)


def _meteo(spark: SparkSession, lake_dir: str) -> DataFrame:
    return read_table(spark, lake_dir, METEO_HOURLY)


def _raw(spark: SparkSession, lake_dir: str) -> DataFrame:
    return read_table(spark, lake_dir, RAW_MEASUREMENTS)


def _typed(spark: SparkSession, lake_dir: str) -> DataFrame:
    return measurements.typed_projection(_raw(spark, lake_dir))


# ---------------------------------------------------------------- heat, rain, humidity

def heat_index_top(spark: SparkSession, lake_dir: str) -> DataFrame:
    return weather.heat_index_top(_meteo(spark, lake_dir))


def heat_index_ranking(spark: SparkSession, lake_dir: str) -> DataFrame:
    return weather.heat_index_ranking(_meteo(spark, lake_dir))


def half_month_by_station(spark: SparkSession, lake_dir: str) -> DataFrame:
    return weather.half_month_by_station(_meteo(spark, lake_dir))


def half_month_by_station_recent(spark: SparkSession, lake_dir: str) -> DataFrame:
    return weather.half_month_by_station_recent(_meteo(spark, lake_dir))


def half_month_global(spark: SparkSession, lake_dir: str) -> DataFrame:
    return weather.half_month_global(_meteo(spark, lake_dir))


def half_month_global_recent(spark: SparkSession, lake_dir: str) -> DataFrame:
    return weather.half_month_global_recent(_meteo(spark, lake_dir))


def annual_precipitation_top(spark: SparkSession, lake_dir: str) -> DataFrame:
    return weather.annual_precipitation_top(_meteo(spark, lake_dir))


def precipitation_consolidated(spark: SparkSession, lake_dir: str) -> DataFrame:
    return weather.precipitation_consolidated(_meteo(spark, lake_dir))


def monthly_humidity(spark: SparkSession, lake_dir: str) -> DataFrame:
    return weather.monthly_humidity(_meteo(spark, lake_dir))


def humidity_heat_correlation(spark: SparkSession, lake_dir: str) -> DataFrame:
    return weather.humidity_heat_correlation(_meteo(spark, lake_dir))


def monthly_aqi_trend(spark: SparkSession, lake_dir: str) -> DataFrame:
    return weather.monthly_aqi_trend(_meteo(spark, lake_dir))


def rainiest_stations(spark: SparkSession, lake_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` stations with the most precipitation, as the dashboard's top-ten chart shows."""
    consolidated = weather.precipitation_consolidated(_meteo(spark, lake_dir))
    return ordering.top_k(consolidated, "precip_total_mm", k, ["estacion_id"])


def meteo_sorted(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The whole hourly table in station and time order."""
    return ordering.sort_results(_meteo(spark, lake_dir), ["estacion_id", "timestamp"])


def meteo_complete_pairs(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Hourly rows that have both apparent temperature and humidity."""
    return filters.filter_not_null(_meteo(spark, lake_dir), ["apparent_temperature", "relative_humidity_2m"])


def meteo_in_years(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Hourly rows of 2020 to 2024."""
    return filters.filter_year_range(_meteo(spark, lake_dir), (2020, 2024))


# ---------------------------------------------------------------- measurements

def typed_projection(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _typed(spark, lake_dir)


def particulate_lines(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Raw export lines of PM2.5 and PM10."""
    return filters.filter_pollutants(_raw(spark, lake_dir))


def particulates_top(spark: SparkSession, lake_dir: str) -> DataFrame:
    return measurements.particulates_top(_typed(spark, lake_dir))


def particulates_wide_top(spark: SparkSession, lake_dir: str) -> DataFrame:
    return measurements.particulates_wide_top(_raw(spark, lake_dir))


def parse_export_timestamps(spark: SparkSession, lake_dir: str) -> DataFrame:
    return measurements.parse_export_timestamps(_raw(spark, lake_dir))


def parse_grouped_numbers(spark: SparkSession, lake_dir: str) -> DataFrame:
    return measurements.parse_grouped_numbers(_raw(spark, lake_dir))


def hourly_concentration(spark: SparkSession, lake_dir: str) -> DataFrame:
    return measurements.hourly_concentration(_typed(spark, lake_dir))


def truncate_to_hour(spark: SparkSession, lake_dir: str) -> DataFrame:
    return measurements.truncate_start_to_hour(_typed(spark, lake_dir))


def join_hourly_measurements(spark: SparkSession, lake_dir: str) -> DataFrame:
    hourly = measurements.hourly_concentration(_typed(spark, lake_dir))
    return measurements.join_hourly_measurements(_meteo(spark, lake_dir), hourly)


def clean_strings(spark: SparkSession, lake_dir: str) -> DataFrame:
    return measurements.clean_strings(_raw(spark, lake_dir))


def clean_decimals(spark: SparkSession, lake_dir: str) -> DataFrame:
    return measurements.clean_decimals(_raw(spark, lake_dir))


def clean_integers(spark: SparkSession, lake_dir: str) -> DataFrame:
    return measurements.clean_integers(_raw(spark, lake_dir))


def clean_timestamps(spark: SparkSession, lake_dir: str) -> DataFrame:
    return measurements.clean_timestamps(_raw(spark, lake_dir))


def conform_schema(spark: SparkSession, lake_dir: str) -> DataFrame:
    return measurements.conform_schema(_raw(spark, lake_dir))


def drop_invalid_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    return measurements.drop_invalid_rows(measurements.conform_schema(_raw(spark, lake_dir)))


def load_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    return measurements.load_report(_raw(spark, lake_dir))


def normalize_headers(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The export's header mapping: position, source name and normalized name."""
    mapping = measurements.header_mapping(_raw(spark, lake_dir))
    return spark.createDataFrame(mapping, "position INT, source_name STRING, column_name STRING")


# ---------------------------------------------------------------- enrichment planning

def _payloads(spark: SparkSession, lake_dir: str) -> DataFrame:
    return read_table(spark, lake_dir, API_PAYLOADS)


def station_catalog(spark: SparkSession, lake_dir: str) -> DataFrame:
    return stations.station_catalog(_typed(spark, lake_dir))


def resolve_date_range(spark: SparkSession, lake_dir: str, today: dt.date | None = None,
                       date_start: dt.date | None = None, date_end: dt.date | None = None) -> DataFrame:
    """The one date range the enrichment job fetches; ``today`` defaults to the current date."""
    return stations.resolve_date_range(station_catalog(spark, lake_dir), today, date_start, date_end)


def _fetch_range(catalog: DataFrame, today, date_start, date_end) -> tuple[dt.date, dt.date]:
    """The resolved range as two dates: one aggregate row, brought to the driver as a scalar."""
    row = stations.resolve_date_range(catalog, today, date_start, date_end).first()
    return row["start_date"], row["end_date"]


def date_chunks(spark: SparkSession, lake_dir: str, today: dt.date | None = None,
                date_start: dt.date | None = None, date_end: dt.date | None = None) -> DataFrame:
    """Every station's request chunks over the resolved range.

    The catalog is checkpointed: both the range and the chunks need it, and the export behind it
    is large.
    """
    catalog = station_catalog(spark, lake_dir).checkpoint()
    start, end = _fetch_range(catalog, today, date_start, date_end)
    return stations.date_chunks(catalog, start, end)


def pending_chunks(spark: SparkSession, lake_dir: str, today: dt.date | None = None,
                   date_start: dt.date | None = None, date_end: dt.date | None = None) -> DataFrame:
    """The chunks of ``date_chunks`` that still miss at least one stored station-month."""
    chunks = date_chunks(spark, lake_dir, today, date_start, date_end)
    return stations.pending_chunks(chunks, _meteo(spark, lake_dir))


# ---------------------------------------------------------------- API responses

def explode_hourly_json(spark: SparkSession, lake_dir: str) -> DataFrame:
    return payloads.explode_hourly_json(_payloads(spark, lake_dir))


def calendar_parts(spark: SparkSession, lake_dir: str) -> DataFrame:
    return payloads.calendar_parts(payloads.explode_hourly_json(_payloads(spark, lake_dir)))


def join_weather_air_quality(spark: SparkSession, lake_dir: str) -> DataFrame:
    return payloads.join_weather_air_quality(_payloads(spark, lake_dir), station_catalog(spark, lake_dir))


def enforce_meteo_schema(spark: SparkSession, lake_dir: str) -> DataFrame:
    return payloads.enforce_meteo_schema(join_weather_air_quality(spark, lake_dir))


def fetch_outcome_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    return payloads.fetch_outcome_report(_payloads(spark, lake_dir))


# ---------------------------------------------------------------- hourly-table maintenance

def _legacy(spark: SparkSession, lake_dir: str) -> DataFrame:
    return read_table(spark, lake_dir, METEO_LEGACY)


def partition_completeness(spark: SparkSession, lake_dir: str) -> DataFrame:
    return meteo_tables.partition_completeness(_meteo(spark, lake_dir))


def unify_meteo_generations(spark: SparkSession, lake_dir: str) -> DataFrame:
    return meteo_tables.unify_meteo_generations(_meteo(spark, lake_dir), _legacy(spark, lake_dir))


def epoch_millis_to_timestamp(spark: SparkSession, lake_dir: str) -> DataFrame:
    return meteo_tables.epoch_millis_timestamps(_legacy(spark, lake_dir))


def half_month_label(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each hourly row with the half of the month its day falls in."""
    return _meteo(spark, lake_dir).select(
        "estacion_id", "timestamp", "day", temporal.half_month_label("day").alias("half_month"))


def source_api_payloads(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every logged request, fetched again through the API client with the log in place of the service.

    The client gets the logged responses in their order, rate limits included. One row per request: the last
    status, the attempts made, the seconds that a client waits between them, and the body if there is one.
    """
    log = _payloads(spark, lake_dir)
    place = F.from_json("body", "latitude double, longitude double")
    places = log.groupBy("estacion_id").agg(F.max(place["latitude"]).alias("lat"), F.max(place["longitude"]).alias("lon"))
    requests = log.select(*weather_api.REQUEST_KEY).distinct().join(places, "estacion_id")
    fetched = checkpointed(weather_api.replay(requests, weather_api.logged_replies(log), jitter=0.0))
    return fetched.select(*weather_api.REQUEST_KEY, "status", F.col("attempt").alias("attempts"), "waited_s", "body")


def station_hour_dedup(spark: SparkSession, lake_dir: str) -> DataFrame:
    return meteo_tables.station_hour_dedup(_meteo(spark, lake_dir))


def hourly_gap_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    return meteo_tables.hourly_gap_report(_meteo(spark, lake_dir))


def measurement_weather_coverage(spark: SparkSession, lake_dir: str) -> DataFrame:
    hourly = measurements.hourly_concentration(_typed(spark, lake_dir))
    return measurements.measurement_weather_coverage(_meteo(spark, lake_dir), hourly)


# ---------------------------------------------------------------- measured and modelled pollution

def _curated(spark: SparkSession, lake_dir: str) -> DataFrame:
    return curation.curated_measurements(_raw(spark, lake_dir))


def curated_measurements(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The curated table, after writing it and the lines set aside to a new folder."""
    return rebuilding.curate_export(spark, _raw(spark, lake_dir), new_folder(spark, "curated")).measurements


def rebuild_hourly_table(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Both generations of hourly files, read back from the new table written for them."""
    return rebuilding.rebuild_hourly_table(spark, _meteo(spark, lake_dir), _legacy(spark, lake_dir), new_folder(spark, "hourly"))


def complete_hourly_pollution(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every station's hourly pollutant series, read back from the new table written for it."""
    return rebuilding.write_hourly_pollution(spark, _curated(spark, lake_dir), station_hour_dedup(spark, lake_dir), new_folder(spark, "pollution"))


def modelled_vs_measured(spark: SparkSession, lake_dir: str) -> DataFrame:
    return pollution.modelled_vs_measured(_curated(spark, lake_dir), station_hour_dedup(spark, lake_dir))


def pollution_episodes(spark: SparkSession, lake_dir: str) -> DataFrame:
    return pollution.pollution_episodes(_curated(spark, lake_dir))


def municipality_air_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    return air_reports.municipality_air_report(_curated(spark, lake_dir), _raw(spark, lake_dir))


def pollution_trend(spark: SparkSession, lake_dir: str) -> DataFrame:
    return air_reports.pollution_trend(_curated(spark, lake_dir))


def pollution_weather_link(spark: SparkSession, lake_dir: str) -> DataFrame:
    return air_reports.pollution_weather_link(_curated(spark, lake_dir), station_hour_dedup(spark, lake_dir))


def pollution_forecast(spark: SparkSession, lake_dir: str) -> DataFrame:
    return forecasts.pollution_forecast(_curated(spark, lake_dir), station_hour_dedup(spark, lake_dir))
