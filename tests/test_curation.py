"""Curated measurements and what is built on them, by hand-worked lines and by their laws."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from airlake.functions.temporal import TIMESTAMP_FORMATS
from airlake.operators import curation, pollution
from airlake.operators.meteo_tables import station_hour_dedup
from airlake.plans import curation as jobs
from airlake.schemas import METEO_HOURLY, RAW_MEASUREMENTS
from airlake.sources.lake import new_folder, read_table


def lines(spark, *cells):
    """Export lines from (station, pollutant, concentration, start, end)."""
    names = ["estacion_id", "msfl_code", "med_concentracion_estandar", "med_fecha_inicio", "med_fecha_final"]
    return spark.createDataFrame([{**dict.fromkeys(RAW_MEASUREMENTS.names), **dict(zip(names, c))} for c in cells], RAW_MEASUREMENTS)


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("text, number", [
    ("1,591.66", 1591.66), ("12,5", 12.5), ("24.17 µg/m3", 24.17), ("1,234,567", 1234567.0), (" 7 ", 7.0), ("0", 0.0), ("12,5 ppb", 12.5),
    ("ND", None), ("nan", None), ("NULL", None), ("", None), (None, None), ("1e3", None), ("12.5µg", None), ("-9999", -9999.0), ("3-4", None)])
def test_numbers(spark, text, number):
    assert spark.createDataFrame([(text,)], "x string").select(curation.read_number("x")).first()[0] == number


@pytest.mark.parametrize("text, time", [
    ("2021 Mar 05 01:00:00 PM", dt.datetime(2021, 3, 5, 13)), ("2021 Ene 05 12:00:00 AM", dt.datetime(2021, 1, 5)),
    ("2021 Abr 30 11:59:59 PM", dt.datetime(2021, 4, 30, 23, 59, 59)), ("2021 ago 01 01:00:00 AM", dt.datetime(2021, 8, 1, 1)),
    ("2021 Dic 31 01:00:00 PM", dt.datetime(2021, 12, 31, 13)), ("2021-03-05 13:00:00", dt.datetime(2021, 3, 5, 13)),
    ("03/05/2021 13:00", dt.datetime(2021, 3, 5, 13)), ("2021 Abr 31 01:00:00 AM", None), ("Ene", None), (" ", None), (None, None)])
def test_times(spark, text, time):
    assert spark.createDataFrame([(text,)], "x string").select(curation.read_time("x")).first()[0] == time


def test_lines_are_kept_once_or_set_aside_with_a_reason(spark):
    good = ("7", "pm10", "12,5", "2021 Ene 05 01:00:00 PM", "2021-01-05 14:00:00")
    raw = lines(spark, good, (" 07 ", "PM10", "12.5 µg/m3", "01/05/2021 13:00", "2021 Ene 05 02:00:00 PM"), (*good[:4], "unknown"), (*good[:4], None),
                ("x7", *good[1:]), ("99999999999", *good[1:]), ("7", None, *good[2:]), (*good[:3], "soon", None), (*good[:2], "ND", *good[3:]),
                (*good[:2], "-9999", *good[3:]))
    result = jobs.curate_export(spark, raw, new_folder(spark, "curated"))
    start = dt.datetime(2021, 1, 5, 13)
    assert sorted(map(tuple, result.measurements.collect()), key=repr) == sorted(
        [(7, "PM10", start, dt.datetime(2021, 1, 5, 14), 12.5, 2), (7, "PM10", start, None, 12.5, 2)], key=repr)
    assert (result.n_read, result.n_kept, result.n_set_aside) == (10, 4, 6)
    assert sorted(r.reason for r in result.set_aside.collect()) == [
        "negative_concentration", "no_concentration", "no_pollutant", "no_start", "no_station", "no_station"]
    assert raw.exceptAll(result.set_aside.drop("reason")).count() == 4


def test_no_line_is_lost(spark, odd):
    raw = read_table(spark, odd, "medicion_raw")
    result = jobs.curate_export(spark, raw, new_folder(spark, "curated"))
    assert result.measurements.agg(F.sum("n_lines")).first()[0] + result.set_aside.count() == raw.count() == result.n_read


@pytest.fixture(scope="module")
def tables(spark, odd):
    return read_table(spark, odd, "medicion_raw"), read_table(spark, odd, "meteo_hourly")


def test_storing_lines_and_hours_twice_changes_nothing(spark, tables):
    raw, meteo = tables
    once = curation.curated_measurements(raw), station_hour_dedup(meteo)
    twice = curation.curated_measurements(raw.unionByName(raw)), station_hour_dedup(meteo.unionByName(meteo))
    rounded = [c for c, t in pollution.modelled_vs_measured(*once).dtypes if t == "double"]

    def compared(tables):
        return pollution.modelled_vs_measured(*tables).withColumns({c: F.round(c, 9) for c in rounded})

    assert same(compared(once), compared(twice))
    assert same(pollution.pollution_episodes(once[0]), pollution.pollution_episodes(twice[0]))


def test_measured_hours_do_not_depend_on_modelled_ones(spark, tables):
    raw, meteo = tables
    curated = curation.curated_measurements(raw)
    full = pollution.complete_hourly_pollution(curated, station_hour_dedup(meteo)).withColumn("concentracion", F.round("concentracion", 9))
    alone = pollution.complete_hourly_pollution(curated, meteo.limit(0)).withColumn("concentracion", F.round("concentracion", 9))
    assert same(full.filter("source = 'measured'"), alone)
    assert full.count() == full.select(*pollution.SERIES_HOUR).distinct().count() > alone.count()


def measured(spark, *rows):
    """Curated measurements from (pollutant, start, minutes, concentration) at station 1."""
    return spark.createDataFrame([(1, code, start, start + dt.timedelta(minutes=minutes), float(c), 1) for code, start, minutes, c in rows],
                                 "estacion_id int, msfl_code string, med_fecha_inicio timestamp_ntz, med_fecha_final timestamp_ntz, concentracion double, n_lines bigint")


def test_modelled_against_measured_by_hand(spark):
    hour = dt.datetime(2024, 3, 1, 5)
    later = [hour + dt.timedelta(hours=h) for h in range(4)]
    curated = measured(spark, ("PM10", hour, 60, 10), ("PM10", hour + dt.timedelta(minutes=30), 15, 20), ("PM10", later[1], 60, 30), ("PM10", later[2], 1440, 99),
                       ("PM10", later[3], 60, 0), ("O3", hour, 60, 5), ("O3", later[1], 60, 5), ("H2S", hour, 60, 1))
    rows = [{**dict.fromkeys(METEO_HOURLY.names), "estacion_id": 1, "timestamp": t, "pm10": pm10, "ozone": o3}
            for t, pm10, o3 in zip(later, (13.0, 34.0, 50.0, None), (1.0, 2.0, None, None))]
    hours = spark.createDataFrame(rows, METEO_HOURLY)
    found = {r.msfl_code: tuple(r)[2:] for r in pollution.modelled_vs_measured(curated, hours).collect()}
    assert found == {"PM10": (2, 22.5, 23.5, pytest.approx(10 ** 0.5), pytest.approx(1.0)), "O3": (2, 5.0, 1.5, pytest.approx(12.5 ** 0.5), None)}
    assert found["PM10"][4] <= 1
    series = {(r.msfl_code, r.hour_ts): (r.concentracion, r.source) for r in pollution.complete_hourly_pollution(curated, hours).collect()}
    assert series[("PM10", later[2])] == (50.0, "modelled") and series[("PM10", later[3])] == (0.0, "measured")
    assert series[("H2S", hour)] == (1.0, "measured") and len(series) == 7


def test_episodes_end_at_clean_and_at_missing_days(spark):
    def day(month, day, year=2024):
        return dt.datetime(year, month, day, 7)

    over = [("PM2.5", day(12, 30, 2023), 60, 20), ("PM2.5", day(12, 31, 2023), 60, 40), ("PM2.5", day(1, 1), 60, 16), ("PM2.5", day(1, 1), 15, 15),
            ("PM2.5", day(1, 2), 60, 15), ("PM2.5", day(1, 3), 60, 15.000001), ("PM2.5", day(1, 5), 60, 90), ("PM10", day(1, 3), 60, 45), ("O3", day(1, 3), 60, 900)]
    found = sorted(tuple(r)[1:] for r in pollution.pollution_episodes(measured(spark, *over)).collect())
    assert found == [("PM2.5", dt.date(2023, 12, 30), dt.date(2024, 1, 1), 3, 40.0), ("PM2.5", dt.date(2024, 1, 3), dt.date(2024, 1, 3), 1, 15.000001),
                     ("PM2.5", dt.date(2024, 1, 5), dt.date(2024, 1, 5), 1, 90.0)]


def test_rebuilt_hourly_table_has_few_files_and_rebuilds_to_itself(spark, odd):
    current, legacy = read_table(spark, odd, "meteo_hourly"), read_table(spark, odd, "meteo_legacy")
    paths = [new_folder(spark, "hourly") for _ in range(2)]
    rebuilt = jobs.rebuild_hourly_table(spark, current, legacy, paths[0])
    assert same(jobs.rebuild_hourly_table(spark, rebuilt, legacy, paths[1]), rebuilt)
    months = rebuilt.select("year", "month").distinct().collect()
    folders = glob.glob(paths[0].removeprefix("file:") + "/year=*/month=*")
    assert len(folders) == len(months) > 12
    assert all(len(glob.glob(f + "/*.parquet")) == 1 for f in folders)


def test_each_time_is_read_once_in_each_form(spark):
    raw = spark.createDataFrame([], RAW_MEASUREMENTS)
    plan = curation.curated_measurements(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("gettimestamp(") <= 2 * len(TIMESTAMP_FORMATS)


@pytest.mark.parametrize("text", ["2021 Mar 05 12:00:00 AM", "2021 Dec 31 12:59:59 PM", "2021 Jan 01 01:00:00 AM", "2021 Feb 30 01:00:00 AM", "2021 Mar 05 13:00:00 PM",
                                  "2021 Mar 05 01:60:00 AM", " 2021 Mar 05 01:00:00 PM\n", "2021 mar 05 01:00:00 pm", "0000 Mar 05 01:00:00 AM", "2021 Abr 05 01:00:00 PM"])
def test_usual_and_seldom_times_of_a_line_are_read_alike(spark, text):
    raw = lines(spark, ("7", "PM10", "12.5", text, text))
    expected = raw.select(curation.read_time("med_fecha_inicio").cast("string")).first()[0]
    read = curation.checked_lines(raw).select(F.col("med_fecha_inicio").cast("string"), F.col("med_fecha_final").cast("string"))
    assert tuple(read.first()) == (expected, expected)
