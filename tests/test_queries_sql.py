"""Every query that has a plain-SQL statement of its result, checked against DuckDB."""

import os

import pytest

from airlake.operators import air_reports as R
from airlake.operators import curation as C
from airlake.operators import measurements as M
from airlake.operators import meteo_tables as T
from airlake.operators import payloads as P
from airlake.operators import pollution as A
from airlake.operators import stations as S
from airlake.operators import weather as W
from airlake.plans import lake_queries as lq
from tests.oracle import compare

# (job, SQL, columns compared only by their own laws, result order matters)
CASES = {
    "heat_index_top": (lq.heat_index_top, W.HEAT_INDEX_TOP_SQL, ("p90_heat_index",), True),
    "heat_index_ranking": (lq.heat_index_ranking, W.HEAT_INDEX_RANKING_SQL, ("p90_heat_index",), True),
    "half_month_by_station": (lq.half_month_by_station, W.HALF_MONTH_BY_STATION_SQL, (), True),
    "half_month_by_station_recent": (lq.half_month_by_station_recent, W.HALF_MONTH_BY_STATION_RECENT_SQL, (), True),
    "half_month_global": (lq.half_month_global, W.HALF_MONTH_GLOBAL_SQL, (), True),
    "half_month_global_recent": (lq.half_month_global_recent, W.HALF_MONTH_GLOBAL_RECENT_SQL, (), True),
    "annual_precipitation_top": (lq.annual_precipitation_top, W.ANNUAL_PRECIPITATION_TOP_SQL, (), True),
    "precipitation_consolidated": (lq.precipitation_consolidated, W.PRECIPITATION_CONSOLIDATED_SQL, (), True),
    "rainiest_stations": (lq.rainiest_stations, W.RAINIEST_STATIONS_SQL, (), True),
    "monthly_humidity": (lq.monthly_humidity, W.MONTHLY_HUMIDITY_SQL, (), True),
    "humidity_heat_correlation": (lq.humidity_heat_correlation, W.HUMIDITY_HEAT_CORRELATION_SQL, (), False),
    "monthly_aqi_trend": (lq.monthly_aqi_trend, W.MONTHLY_AQI_TREND_SQL, (), True),
    "meteo_sorted": (lq.meteo_sorted, W.METEO_SORTED_SQL, (), False),
    "meteo_complete_pairs": (lq.meteo_complete_pairs, W.METEO_COMPLETE_PAIRS_SQL, (), False),
    "meteo_in_years": (lq.meteo_in_years, W.METEO_IN_YEARS_SQL, (), False),
    "particulate_lines": (lq.particulate_lines, M.PARTICULATE_LINES_SQL, (), False),
    "typed_projection": (lq.typed_projection, M.TYPED_PROJECTION_SQL, (), False),
    "particulates_top": (lq.particulates_top, M.PARTICULATES_TOP_SQL, (), True),
    "particulates_wide_top": (lq.particulates_wide_top, M.PARTICULATES_WIDE_TOP_SQL, (), True),
    "parse_export_timestamps": (lq.parse_export_timestamps, M.PARSE_EXPORT_TIMESTAMPS_SQL, (), False),
    "parse_grouped_numbers": (lq.parse_grouped_numbers, M.PARSE_GROUPED_NUMBERS_SQL, (), False),
    "hourly_concentration": (lq.hourly_concentration, M.HOURLY_CONCENTRATION_SQL, (), False),
    "truncate_to_hour": (lq.truncate_to_hour, M.TRUNCATE_TO_HOUR_SQL, (), False),
    "join_hourly_measurements": (lq.join_hourly_measurements, M.JOIN_HOURLY_MEASUREMENTS_SQL, (), False),
    "station_catalog": (lq.station_catalog, S.STATION_CATALOG_SQL, (), False),
    "explode_hourly_json": (lq.explode_hourly_json, P.EXPLODE_HOURLY_JSON_SQL, (), False),
    "calendar_parts": (lq.calendar_parts, P.CALENDAR_PARTS_SQL, (), False),
    "join_weather_air_quality": (lq.join_weather_air_quality, P.JOIN_WEATHER_AIR_QUALITY_SQL, (), False),
    "enforce_meteo_schema": (lq.enforce_meteo_schema, P.ENFORCE_METEO_SCHEMA_SQL, (), False),
    "fetch_outcome_report": (lq.fetch_outcome_report, P.FETCH_OUTCOME_REPORT_SQL, (), False),
    "partition_completeness": (lq.partition_completeness, T.PARTITION_COMPLETENESS_SQL, (), False),
    "unify_meteo_generations": (lq.unify_meteo_generations, T.UNIFY_METEO_GENERATIONS_SQL, (), False),
    "epoch_millis_to_timestamp": (lq.epoch_millis_to_timestamp, T.EPOCH_MILLIS_TIMESTAMPS_SQL, (), False),
    "half_month_label": (lq.half_month_label, T.HALF_MONTH_LABEL_SQL, (), False),
    "station_hour_dedup": (lq.station_hour_dedup, T.STATION_HOUR_DEDUP_SQL, (), False),
    "hourly_gap_report": (lq.hourly_gap_report, T.HOURLY_GAP_REPORT_SQL, (), False),
    "measurement_weather_coverage": (lq.measurement_weather_coverage, M.MEASUREMENT_WEATHER_COVERAGE_SQL, (), False),
    "curated_measurements": (lq.curated_measurements, C.CURATED_MEASUREMENTS_SQL, (), False),
    "modelled_vs_measured": (lq.modelled_vs_measured, A.MODELLED_VS_MEASURED_SQL, (), False),
    "complete_hourly_pollution": (lq.complete_hourly_pollution, A.COMPLETE_HOURLY_POLLUTION_SQL, (), False),
    "pollution_episodes": (lq.pollution_episodes, A.POLLUTION_EPISODES_SQL, (), False),
    "municipality_air_report": (lq.municipality_air_report, R.MUNICIPALITY_AIR_REPORT_SQL, (), False),
    "pollution_trend": (lq.pollution_trend, R.POLLUTION_TREND_SQL, (), False),
    "pollution_weather_link": (lq.pollution_weather_link, R.POLLUTION_WEATHER_LINK_SQL, (), False),
    "rebuild_hourly_table": (lq.rebuild_hourly_table, T.REBUILT_HOURS_SQL, (), False),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    job, sql, skip, ordered = CASES[name]
    lake = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    compare(job(spark, lake), sql, lake, ordered=ordered, skip=skip)


def test_sorted_output_is_in_key_order(spark, sf001):
    rows = lq.meteo_sorted(spark, sf001).select("estacion_id", "timestamp").collect()
    keys = [(r[0], r[1]) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0] is not None, k[0], k[1] is not None, k[1]))
