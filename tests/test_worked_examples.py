"""Small tables whose results are worked out by hand."""

import datetime as dt

import pytest

from airlake.operators import measurements, meteo_tables, payloads, stations, weather
from airlake.plans import analysis
from airlake.schemas import API_PAYLOADS, MEASUREMENTS, METEO_HOURLY, RAW_MEASUREMENTS

T = dt.datetime


@pytest.fixture(scope="module")
def meteo(spark):
    def hour(station, at, **values):
        return {"estacion_id": station, "timestamp": at, "year": at.year, "month": at.month, "day": at.day, **values}

    # Stations 1 and 2 tie in heat; station 3 has one warm hour outside the years and one without heat.
    rows = [hour(1, T(2023, 1, 10, h), apparent_temperature=20.0 + h, temperature_2m=18.0, relative_humidity_2m=80.0 - h,
                 precipitation=1.0, us_aqi=40, pm2_5=10.0) for h in range(3)]
    rows += [hour(2, T(2023, 1, 20), apparent_temperature=21.0, temperature_2m=None, relative_humidity_2m=79.0, precipitation=5.0),
             hour(2, T(2024, 2, 15), apparent_temperature=21.0, temperature_2m=20.0, relative_humidity_2m=79.0, precipitation=None, us_aqi=60),
             hour(3, T(2019, 12, 31), apparent_temperature=40.0, temperature_2m=40.0, precipitation=90.0),
             hour(3, T(2024, 2, 16), apparent_temperature=None, temperature_2m=25.0, precipitation=3.0)]
    names = METEO_HOURLY.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], METEO_HOURLY)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_heat(meteo):
    assert rows(weather.heat_index_top(meteo)) == [(1, 21.0, 22.0, 22.0, 3), (2, 21.0, 21.0, 21.0, 2)]
    assert rows(weather.heat_index_top(meteo, limit=1)) == [(1, 21.0, 22.0, 22.0, 3)]
    assert [r[0] for r in rows(weather.heat_index_ranking(meteo, None))] == [3, 1, 2]


def test_ninetieth_percentile_is_within_its_rank_error(spark):
    n = 50_000
    hours = spark.range(n).selectExpr("1 as estacion_id", "2023 as year", "cast((id * 7919) % 50000 as float) as apparent_temperature")
    p90 = weather.heat_index_top(hours).first()["p90_heat_index"]
    assert abs(p90 - 0.9 * n) <= n / weather.PERCENTILE_ACCURACY + 1


def test_half_months(meteo):
    assert rows(weather.half_month_by_station(meteo)) == [
        (1, "first_half", 21.0, 18.0, pytest.approx((2 / 3) ** 0.5), 3), (2, "first_half", 21.0, 20.0, 0.0, 1),
        (2, "second_half", 21.0, None, 0.0, 1)]
    assert [(r[1], r[2], r[3]) for r in rows(weather.half_month_global(meteo))] == [(21.0, 18.5, 4), (21.0, None, 1)]


def test_rain_and_humidity(meteo):
    assert rows(weather.annual_precipitation_top(meteo)) == [(2, 2023, 5.0, 5.0, 1), (1, 2023, 3.0, 1.0, 3), (3, 2024, 3.0, 3.0, 1)]
    assert rows(weather.precipitation_consolidated(meteo, None)) == [(3, 93.0, 46.5, 2), (2, 5.0, 5.0, 1), (1, 3.0, 3.0, 1)]
    assert rows(weather.monthly_humidity(meteo)) == [(2023, 1, 21.0, 79.0, 18.0, 4), (2024, 2, 21.0, 79.0, 20.0, 1)]
    assert rows(weather.humidity_heat_correlation(meteo)) == [(pytest.approx(-1.0),)]
    assert rows(weather.monthly_aqi_trend(meteo)) == [(2023, 1, 21.0, 40.0, 10.0), (2024, 2, 21.0, 60.0, None)]


@pytest.fixture(scope="module")
def typed(spark):
    def line(station, code, value, start, name="A", lat=4.0, **more):
        return {"estacion_id": station, "msfl_code": code, "med_concentracion_estandar": value, "med_fecha_inicio": start,
                "nombre_est": name, "latitud": lat, "longitud": -74.0, **more}
    lines = [line(1, "PM10", 10.0, T(2023, 1, 10, 0, 15)), line(1, "PM10", 20.0, T(2023, 1, 10, 0, 45), name="B"), line(1, "PM10", None, T(2023, 1, 10, 0, 50)),
             line(1, "O3", 7.0, T(2023, 1, 10, 0)), line(1, "O3", 9.0, None, name="0"), line(1, "O3", 1.0, T(2022, 1, 1), name="old", lat=None),
             line(2, None, 3.0, T(2023, 1, 20), name="Z"), line(2, None, 3.0, T(2023, 1, 20), name="Y", altitud=5.0), line(3, "O3", 3.0, None), line(None, "O3", 3.0, T(2023, 1, 1))]
    names = MEASUREMENTS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in lines], MEASUREMENTS)


def test_hourly_concentration_and_its_join(meteo, typed):
    hourly = measurements.hourly_concentration(typed)
    found = {tuple(r)[:3]: r["concentracion"] for r in hourly.collect()}
    assert found[1, "PM10", T(2023, 1, 10)] == 15.0 and found[2, None, T(2023, 1, 20)] == 3.0 and found[1, "O3", None] == 9.0
    joined = sorted(((r["estacion_id"], r["hour_ts"], r["msfl_code"] or "", r["concentracion"]) for r in
                     measurements.join_hourly_measurements(meteo.where("year = 2023"), hourly).collect()))
    assert joined == [(1, T(2023, 1, 10, 0), "O3", 7.0), (1, T(2023, 1, 10, 0), "PM10", 15.0), (1, T(2023, 1, 10, 1), "", None),
                      (1, T(2023, 1, 10, 2), "", None), (2, T(2023, 1, 20), "", 3.0)]


def test_station_catalog_takes_the_earliest_located_line(typed):
    d = dt.date
    catalog = stations.station_catalog(typed)
    assert sorted(rows(catalog)) == [(1, "A", 4.0, -74.0, 0.0, "", "", "", d(2022, 1, 1), d(2023, 1, 10)),
                                     (2, "Y", 4.0, -74.0, 5.0, "", "", "", d(2023, 1, 20), d(2023, 1, 20))]
    plan = catalog._jdf.queryExecution().executedPlan().toString()
    first = plan.split("Exchange hashpartitioning(estacion_id")[-1]
    assert "Sort" not in first


def test_particulates_need_more_than_a_hundred_lines(spark):
    def line(town, code, value):
        return tuple({"municipio": town, "departamento": "D", "msfl_code": code, "med_concentracion_estandar": value}.get(n) for n in RAW_MEASUREMENTS.fieldNames())
    lines = [line("few", "PM2.5", "99")] * 100 + [line("many", "PM2.5", "1,000.5")] * 100 + [line("many", "PM2.5", "ND"), line("many", "PM10", "8")]
    found = measurements.particulates_wide_top(spark.createDataFrame(lines, RAW_MEASUREMENTS)).collect()
    assert [(r["municipio"], r["avg_pm25"], r["avg_pm10"], r["n_pm25"], r["n_pm10"]) for r in found] == [("many", 1000.5, 8.0, 101, 1)]


def test_chart_feeds_hold_their_questions(spark, meteo, tmp_path):
    raw = spark.createDataFrame([], RAW_MEASUREMENTS)
    analysis.dashboard_extracts(spark, meteo, raw, str(tmp_path), k=1)
    feed = lambda name: rows(spark.read.parquet(f"{tmp_path}/{name}"))
    assert [r[0] for r in feed("hottest_stations")] == [1] and [r[0] for r in feed("rainiest_stations")] == [2]
    assert [r[1] for r in feed("half_month_comparison")] == [21.0, 21.0]
    assert len(feed("monthly_temperature_humidity")) == 2 and feed("pm_by_municipality") == []


def test_repeated_station_hours_collapse_to_the_fullest_row(spark):
    def hour(station, **values):
        return tuple({"estacion_id": station, "timestamp": T(2023, 1, 1), "year": 2023, **values}.get(n) for n in METEO_HOURLY.fieldNames())
    table = spark.createDataFrame([hour(1, temperature_2m=9.0), hour(1, temperature_2m=1.0, pm10=2.0), hour(1, temperature_2m=1.0, pm10=3.0),
                                   hour(2), hour(2), hour(None, ozone=float("nan")), hour(None, ozone=5.0)], METEO_HOURLY)
    once = meteo_tables.station_hour_dedup(table)
    found = {r["estacion_id"]: (r["temperature_2m"], r["pm10"], str(r["ozone"])) for r in once.collect()}
    assert found == {1: (1.0, 3.0, "None"), 2: (None, None, "None"), None: (None, None, "nan")} and once.count() == 3
    assert sorted(map(str, meteo_tables.station_hour_dedup(once).collect())) == sorted(map(str, once.collect()))


def test_only_valid_json_bodies_give_hours(spark):
    good = '{"hourly": {"time": ["2024-01-01T00:00"], "pm10": [1.5]}}'
    # Made-up damaged bodies for the parser to reject.
    bodies = [good, good + " trailing", good[:-1], good + "," + good, good.replace("1.5", "NaN"), '{"hourly": null}', "", "[]"]
    log = spark.createDataFrame([(i, 1, "air_quality", None, None, 1, None, 200, b) for i, b in enumerate(bodies)], API_PAYLOADS)
    assert [(r["request_id"], r["pm10"]) for r in payloads.explode_hourly_json(log).collect()] == [(0, 1.5)]
