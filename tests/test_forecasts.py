"""Forecasts: what they may know, how good they are, and the plain guesses beside them."""

import datetime as dt

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from airlake.operators.forecasts import pollution_forecast
from airlake.plans import lake_queries as lq
from airlake.schemas import METEO_HOURLY

MEASURED = "estacion_id int, msfl_code string, med_fecha_inicio timestamp_ntz, med_fecha_final timestamp_ntz, concentracion double, n_lines bigint"


def series(spark, values):
    """Daily PM2.5 means from (station, date, concentration)."""
    return spark.createDataFrame([(s, "PM2.5", dt.datetime.combine(d, dt.time(3)), dt.datetime.combine(d, dt.time(4)), float(c), 1) for s, d, c in values], MEASURED)


def windy(spark, days):
    """One stored hour a day from (station, date, wind speed)."""
    return spark.createDataFrame([{**dict.fromkeys(METEO_HOURLY.names), "estacion_id": s, "timestamp": dt.datetime.combine(d, dt.time(5)), "wind_speed_10m": float(w)}
                                  for s, d, w in days], METEO_HOURLY)


def test_plain_guesses_and_the_day_after_the_data(spark):
    day = dt.date(2024, 1, 30)
    values = [(1, day, 10), (1, day + dt.timedelta(1), 20), (1, day + dt.timedelta(4), 60), (2, day, 7)]
    found = sorted(pollution_forecast(series(spark, values), windy(spark, [])).collect())
    after = day + dt.timedelta(5)
    assert [tuple(r)[:5] for r in found] == [(1, day + dt.timedelta(1), 20, 10, 10), (1, day + dt.timedelta(4), 60, 20, 15), (1, after, None, 60, 30), (2, after, None, 7, 7)]
    assert all(r.forecast >= 0 for r in found) and found[3].forecast == pytest.approx(7)
    assert pollution_forecast(series(spark, []), windy(spark, [])).count() == 0


def test_wind_of_the_day_before_is_learned_and_the_future_is_not(spark):
    start, days = dt.date(2023, 9, 1), 240
    wind = [(i * 7919) % 11 for i in range(days)]  # without a pattern from day to day
    dates = [start + dt.timedelta(i) for i in range(days)]
    values = [(1, dates[i], 60 - 5 * wind[i - 1]) for i in range(1, days)]
    weather = windy(spark, [(1, d, w) for d, w in zip(dates, wind)])
    report = Observation()
    full = {r.date: r.forecast for r in pollution_forecast(series(spark, values), weather, report=report).collect()}
    assert report.get["forecast"] < 0.5 * min(report.get["past_mean"], report.get["last_value"])
    cut = dt.date(2024, 3, 10)
    changed = [(s, d, c if d < cut else 500) for s, d, c in values]
    past = {r.date: r.forecast for r in pollution_forecast(series(spark, changed), weather.filter(F.col("timestamp") < F.lit(cut))).collect()}
    assert all(past[d] == full[d] for d in full if d <= cut)


def test_forecasts_are_no_worse_than_plain_guesses(spark, sf001):
    report = Observation()
    rows = pollution_forecast(lq._curated(spark, sf001), lq.station_hour_dedup(spark, sf001), report=report).filter("measured IS NOT NULL").collect()
    errors = report.get
    assert rows and all(r.forecast >= 0 for r in rows)
    assert errors["forecast"] <= 1.05 * min(errors["last_value"], errors["past_mean"])
