"""Physical plans: scans read only the needed columns, filters reach the scan, top-k stays top-k."""

import re

import pytest

from airlake.operators import curation, forecasts, measurements, pollution
from airlake.plans import lake_queries as lq


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_heat_ranking_prunes_columns_and_pushes_filters(spark, sf001):
    plan = _plan(lq.heat_index_top(spark, sf001))
    assert "ReadSchema: struct<estacion_id:int,year:int,apparent_temperature:float>" in plan
    assert "PushedFilters: [IsNotNull(year), GreaterThanOrEqual(year,2020), LessThanOrEqual(year,2024)" in plan
    assert "TakeOrderedAndProject(limit=20" in plan
    assert "partial_avg" in plan


def test_particulate_filter_reaches_the_scan(spark, sf001):
    plan = _plan(lq.particulates_top(spark, sf001))
    assert "PushedFilters: [In(msfl_code, [PM10,PM2.5])" in plan
    assert "ReadSchema: struct<msfl_code:string,med_concentracion_estandar:string,departamento:string,municipio:string>" in plan


def test_fetch_report_never_reads_response_bodies(spark, sf001):
    plan = _plan(lq.fetch_outcome_report(spark, sf001))
    assert "body" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("result", [pollution.complete_hourly_pollution, pollution.modelled_vs_measured])
def test_hourly_pollution_is_shuffled_before_tasks_gather_its_keys(spark, sf001, result):
    plan = _plan(result(lq._curated(spark, sf001), lq.station_hour_dedup(spark, sf001)))
    assert "partial_avg(measured" in re.split(r"Exchange hashpartitioning\([^)]*hour_ts", plan)[0]


@pytest.mark.parametrize("read", [measurements.conform_schema, curation.checked_lines])
def test_each_text_is_trimmed_once(spark, sf001, read):
    plan = read(lq._raw(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("trim(msfl_code") == plan.count("trim(med_fecha_inicio") == 1


def test_the_digits_of_each_number_are_found_once(spark, sf001):
    plan = measurements.conform_schema(lq._raw(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("translate(latitud") == plan.count("translate(duracion") == 1


@pytest.mark.parametrize("read", [measurements.conform_schema, curation.checked_lines])
def test_the_jvm_compiles_the_reading_of_measurements(spark, sf001, read):
    """It leaves methods of 8000 bytes or more uncompiled, which run many times slower."""
    lines = read(lq._raw(spark, sf001))
    code = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(lines._jdf.queryExecution(), "codegen")
    sizes = re.findall(r"maxMethodCodeSize:([0-9]+)", code)
    assert sizes and max(map(int, sizes)) < 8000


def test_municipality_texts_are_counted_before_they_are_cleaned(spark, sf001):
    cleaning = [node for node in re.split(r"[+:]- ", _plan(lq.municipality_air_report(spark, sf001))) if "trim(codigo_municipio" in node]
    assert cleaning and all("n_lines" in node for node in cleaning)


def test_forecast_weights_add_up_products_without_a_row_for_each(spark):
    known = spark.createDataFrame([], "month date, measured double, deviation double, " + ", ".join(f"{f} double" for f in forecasts.FEATURES))
    known = known.union(known.sparkSession.range(3).selectExpr("date'2024-01-01'", *["double(id)"] * (2 + len(forecasts.FEATURES))))
    assert "Generate" not in _plan(forecasts.learned_weights(known)).split("partial_sum(")[-1]
