"""Air reports by hand-worked measurements."""

import datetime as dt

import pytest

from airlake.operators import air_reports
from airlake.schemas import METEO_HOURLY, RAW_MEASUREMENTS


def measured(spark, *rows):
    """Hour-long measurements from (station, pollutant, start, concentration)."""
    return spark.createDataFrame([(s, code, start, start + dt.timedelta(hours=1), float(c), 1) for s, code, start, c in rows],
                                 "estacion_id int, msfl_code string, med_fecha_inicio timestamp_ntz, med_fecha_final timestamp_ntz, concentracion double, n_lines bigint")


def test_municipalities_average_their_stations(spark):
    def line(station, code, name):
        return {**dict.fromkeys(RAW_MEASUREMENTS.names), "estacion_id": station, "codigo_municipio": code, "municipio": name}

    raw = spark.createDataFrame([line("1", "5001", "Medellin"), line(" 1", "05001", "MEDELLÍN"), line("1", "05002", "Abejorral"), line("2", "05001", "MEDELLÍN"),
                                 line("3", None, "Nowhere"), line("4", "b", "x"), line("4", "a", None), line("4", "00000", "nan")], RAW_MEASUREMENTS)
    day, next_day = dt.datetime(2023, 5, 1, 4), dt.datetime(2023, 5, 2, 4)
    curated = measured(spark, (1, "PM10", day, 40), (1, "PM10", day + dt.timedelta(hours=2), 44), (2, "PM10", day, 50), (2, "PM10", next_day, 45),
                       (1, "O3", day, 9), (3, "PM10", day, 99), (4, "PM2.5", day, 16))
    found = sorted(map(tuple, air_reports.municipality_air_report(curated, raw).collect()))
    assert found == [("00000", 2023, "PM2.5", None, 1, 1, 16.0, 1), ("05001", 2023, "PM10", "MEDELLÍN", 2, 2, 45.5, 1)]


def test_trend_compares_equal_months_only(spark):
    rows = [(1, "PM10", dt.datetime(y, m, 3), c) for y, m, c in [(2020, 1, 10), (2021, 1, 8), (2023, 1, 1), (2021, 7, 500), (2020, 2, 5), (2022, 2, 6)]]
    found = air_reports.pollution_trend(measured(spark, *rows, (1, "PM10", dt.datetime(2020, 1, 9), 12), (2, "PM10", dt.datetime(2020, 1, 9), 12)))
    # Changes: 11 to 8, 11 to 1 over three years, 8 to 1 over two, and 5 to 6 over two.
    assert [tuple(r) for r in found.collect()] == [(1, "PM10", 6, 4, pytest.approx((-3 - 10 / 3) / 2))]


def test_weather_link_ignores_differences_between_stations(spark):
    start = dt.datetime(2024, 3, 1)
    hours = [start + dt.timedelta(hours=h) for h in range(3)]
    values = {1: (1.0, 2.0, 3.0), 2: (103.0, 102.0, 101.0), 3: (7.0, 7.0, float("nan"))}
    weather = spark.createDataFrame([{**dict.fromkeys(METEO_HOURLY.names), "estacion_id": s, "timestamp": t, "temperature_2m": 10.0 * h + s, "precipitation": 0.0,
                                      "wind_speed_10m": values[s][h]} for s in values for h, t in enumerate(hours)], METEO_HOURLY)
    found = {r.variable: tuple(r)[2:] for r in air_reports.pollution_weather_link(
        measured(spark, *[(s, "CO", t, values[s][h] if s < 3 else 5) for s in values for h, t in enumerate(hours)]), weather).collect()}
    assert found == {"temperature_2m": (3, 9, pytest.approx(0.0)), "precipitation": (3, 9, None), "wind_speed_10m": (3, 8, pytest.approx(1.0))}
    assert found["wind_speed_10m"][2] <= 1
