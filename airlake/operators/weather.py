"""Business questions over the hourly weather table (``meteo``).

Each question is one filter, one ``groupBy().agg()`` and an optional sort or top-k. Spark runs
every aggregate as partial (map-side) aggregation, an exchange on the group keys and a final
aggregation, so even a station that holds a third of all rows reaches the shuffle as one
partial row per input partition. ``percentile_approx`` keeps a mergeable quantile sketch per
group (``ObjectHashAggregate``), so it combines map-side as well.

Every stored row counts: repeated station-hours are not removed, as the reports define.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.functions.statistics import correlation
from airlake.functions.temporal import HALF_MONTH_EN, HALF_MONTH_ES, half_month_label
from airlake.operators.filters import filter_not_null, filter_year_range
from airlake.operators.ordering import sort_results, top_k

# Default analysis window of the reports, and the recent window of the second script.
YEARS_FULL = (2020, 2024)
YEARS_RECENT = (2022, 2024)
# Relative rank error of the approximate percentile is 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def _heat_stats(meteo: DataFrame, years: tuple[int, int] | None, accuracy: int) -> DataFrame:
    x = F.col("apparent_temperature")
    rows = filter_not_null(filter_year_range(meteo, years), ["apparent_temperature"])
    return rows.groupBy("estacion_id").agg(
        F.avg(x).alias("avg_heat_index"),
        F.max(x).alias("max_heat_index"),
        F.percentile_approx(x, 0.9, accuracy).alias("p90_heat_index"),
        F.count(F.lit(1)).alias("n_horas"),
    )


def heat_index_top(meteo: DataFrame, years: tuple[int, int] | None = YEARS_FULL, limit: int | None = 20,
                   accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Stations by mean apparent temperature, highest first, with maximum, p90 and hours.

    ``limit=None`` ranks every station (a full sort instead of a top-k).
    """
    stats = _heat_stats(meteo, years, accuracy)
    if limit is None:
        return sort_results(stats, ["avg_heat_index", "estacion_id"], descending=["avg_heat_index"])
    return top_k(stats, "avg_heat_index", limit, ["estacion_id"])


def heat_index_ranking(meteo: DataFrame, years: tuple[int, int] | None = YEARS_RECENT,
                       accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Every station ranked by mean apparent temperature over the recent window."""
    return heat_index_top(meteo, years, None, accuracy)


def _with_half_month(meteo: DataFrame, years, labels, name: str) -> DataFrame:
    rows = filter_not_null(filter_year_range(meteo, years), ["apparent_temperature"])
    return rows.withColumn(name, half_month_label("day", labels))


def half_month_by_station(meteo: DataFrame, years: tuple[int, int] | None = YEARS_FULL,
                          labels: tuple[str, str] = HALF_MONTH_EN) -> DataFrame:
    """Per station and half of the month: mean apparent and real temperature, spread, hours."""
    rows = _with_half_month(meteo, years, labels, "half_month")
    out = rows.groupBy("estacion_id", "half_month").agg(
        F.avg("apparent_temperature").alias("avg_apparent_temp"),
        F.avg("temperature_2m").alias("avg_temp_real"),
        F.stddev_pop("apparent_temperature").alias("std_apparent_temp"),
        F.count(F.lit(1)).alias("n_horas"),
    )
    return sort_results(out, ["estacion_id", "half_month"])


def half_month_by_station_recent(meteo: DataFrame, years: tuple[int, int] | None = YEARS_RECENT,
                                 labels: tuple[str, str] = HALF_MONTH_ES) -> DataFrame:
    """Per station and quincena over the recent window: mean apparent and real temperature, hours."""
    rows = _with_half_month(meteo, years, labels, "quincena")
    out = rows.groupBy("estacion_id", "quincena").agg(
        F.avg("apparent_temperature").alias("avg_heat_index"),
        F.avg("temperature_2m").alias("avg_temp_real"),
        F.count(F.lit(1)).alias("n_horas"),
    )
    return sort_results(out, ["estacion_id", "quincena"])


def half_month_global(meteo: DataFrame, years: tuple[int, int] | None = YEARS_FULL,
                      labels: tuple[str, str] = HALF_MONTH_ES, with_spread: bool = False) -> DataFrame:
    """Pooled over all stations and hours: one row per half of the month.

    A pooled mean over every hour, not a mean of station means.
    """
    rows = _with_half_month(meteo, years, labels, "quincena")
    aggs = [F.avg("apparent_temperature").alias("avg_heat_index"),
            F.avg("temperature_2m").alias("avg_temp_real")]
    if with_spread:
        aggs.append(F.stddev_pop("apparent_temperature").alias("std_heat_index"))
    aggs.append(F.count(F.lit(1)).alias("n_horas"))
    return sort_results(rows.groupBy("quincena").agg(*aggs), ["quincena"])


def half_month_global_recent(meteo: DataFrame, years: tuple[int, int] | None = YEARS_RECENT,
                             labels: tuple[str, str] = HALF_MONTH_ES) -> DataFrame:
    """``half_month_global`` over the recent window, with the population standard deviation."""
    return half_month_global(meteo, years, labels, with_spread=True)


def precipitation_by_station_year(meteo: DataFrame, years: tuple[int, int] | None = YEARS_FULL) -> DataFrame:
    """Total and hourly mean precipitation per station and year, over non-NULL hours."""
    rows = filter_not_null(filter_year_range(meteo, years), ["precipitation"])
    return rows.groupBy("estacion_id", "year").agg(
        F.sum("precipitation").alias("precip_total_mm"),
        F.avg("precipitation").alias("precip_avg_hora"),
        F.count(F.lit(1)).alias("n_horas"),
    )


def annual_precipitation_top(meteo: DataFrame, years: tuple[int, int] | None = YEARS_FULL,
                             limit: int = 20) -> DataFrame:
    """The rainiest station-years; a station may appear for several years."""
    return top_k(precipitation_by_station_year(meteo, years), "precip_total_mm", limit,
                 ["estacion_id", "year"])


def precipitation_consolidated(meteo: DataFrame, years: tuple[int, int] | None = YEARS_FULL) -> DataFrame:
    """Roll each station's yearly totals up to one row: total, mean yearly total, years.

    The second aggregate runs over the already small station-year table; both group on
    ``estacion_id`` first, so Spark reuses the first exchange's partitioning when it can.
    """
    yearly = precipitation_by_station_year(meteo, years)
    out = yearly.groupBy("estacion_id").agg(
        F.sum("precip_total_mm").alias("precip_total_mm"),
        F.avg("precip_total_mm").alias("precip_avg_anual"),
        F.count(F.lit(1)).alias("n_anios"),
    )
    return sort_results(out, ["precip_total_mm", "estacion_id"], descending=["precip_total_mm"])


def monthly_humidity(meteo: DataFrame, years: tuple[int, int] | None = YEARS_FULL) -> DataFrame:
    """Monthly means of apparent temperature, humidity and real temperature."""
    rows = filter_not_null(filter_year_range(meteo, years), ["apparent_temperature", "relative_humidity_2m"])
    out = rows.groupBy("year", "month").agg(
        F.avg("apparent_temperature").alias("avg_heat_index"),
        F.avg("relative_humidity_2m").alias("avg_humidity"),
        F.avg("temperature_2m").alias("avg_temp_real"),
        F.count(F.lit(1)).alias("n_horas"),
    )
    return sort_results(out, ["year", "month"])


def humidity_heat_correlation(meteo: DataFrame, years: tuple[int, int] | None = YEARS_FULL) -> DataFrame:
    """Pearson correlation of humidity and apparent temperature over complete hourly pairs, as one row."""
    x, y = "relative_humidity_2m", "apparent_temperature"
    rows = filter_not_null(filter_year_range(meteo, years), [x, y])
    return rows.agg(correlation(x, y).alias("corr_humidity_heat"))


def monthly_aqi_trend(meteo: DataFrame, years: tuple[int, int] | None = None) -> DataFrame:
    """Monthly means of apparent temperature, US AQI and PM2.5 over hours with both heat and AQI."""
    rows = filter_not_null(filter_year_range(meteo, years), ["apparent_temperature", "us_aqi"])
    out = rows.groupBy("year", "month").agg(
        F.avg("apparent_temperature").alias("avg_heat_index"),
        F.avg("us_aqi").alias("avg_aqi"),
        F.avg("pm2_5").alias("avg_pm25"),
    )
    return sort_results(out, ["year", "month"])


# ---------------------------------------------------------------- the same results in plain SQL
# DuckDB statements over the base tables, used by the tests to check the DataFrame plans.

HEAT_INDEX_TOP_SQL = """
SELECT estacion_id, avg(apparent_temperature) AS avg_heat_index,
       max(apparent_temperature) AS max_heat_index,
       quantile_disc(apparent_temperature, 0.9) AS p90_heat_index, count(*) AS n_horas
FROM meteo_hourly
WHERE year BETWEEN 2020 AND 2024 AND apparent_temperature IS NOT NULL
GROUP BY estacion_id ORDER BY avg_heat_index DESC, estacion_id LIMIT 20
"""

HEAT_INDEX_RANKING_SQL = """
SELECT estacion_id, avg(apparent_temperature) AS avg_heat_index,
       max(apparent_temperature) AS max_heat_index,
       quantile_disc(apparent_temperature, 0.9) AS p90_heat_index, count(*) AS n_horas
FROM meteo_hourly
WHERE year BETWEEN 2022 AND 2024 AND apparent_temperature IS NOT NULL
GROUP BY estacion_id ORDER BY avg_heat_index DESC, estacion_id
"""

HALF_MONTH_BY_STATION_SQL = """
SELECT estacion_id, CASE WHEN day <= 15 THEN 'first_half' ELSE 'second_half' END AS half_month,
       avg(apparent_temperature) AS avg_apparent_temp, avg(temperature_2m) AS avg_temp_real,
       stddev_pop(apparent_temperature) AS std_apparent_temp, count(*) AS n_horas
FROM meteo_hourly
WHERE year BETWEEN 2020 AND 2024 AND apparent_temperature IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

HALF_MONTH_BY_STATION_RECENT_SQL = """
SELECT estacion_id, CASE WHEN day <= 15 THEN '1ra_quincena' ELSE '2da_quincena' END AS quincena,
       avg(apparent_temperature) AS avg_heat_index, avg(temperature_2m) AS avg_temp_real,
       count(*) AS n_horas
FROM meteo_hourly
WHERE year BETWEEN 2022 AND 2024 AND apparent_temperature IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

HALF_MONTH_GLOBAL_SQL = """
SELECT CASE WHEN day <= 15 THEN '1ra_quincena' ELSE '2da_quincena' END AS quincena,
       avg(apparent_temperature) AS avg_heat_index, avg(temperature_2m) AS avg_temp_real,
       count(*) AS n_horas
FROM meteo_hourly
WHERE year BETWEEN 2020 AND 2024 AND apparent_temperature IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

HALF_MONTH_GLOBAL_RECENT_SQL = """
SELECT CASE WHEN day <= 15 THEN '1ra_quincena' ELSE '2da_quincena' END AS quincena,
       avg(apparent_temperature) AS avg_heat_index, avg(temperature_2m) AS avg_temp_real,
       stddev_pop(apparent_temperature) AS std_heat_index, count(*) AS n_horas
FROM meteo_hourly
WHERE year BETWEEN 2022 AND 2024 AND apparent_temperature IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

ANNUAL_PRECIPITATION_TOP_SQL = """
SELECT estacion_id, year, sum(precipitation) AS precip_total_mm,
       avg(precipitation) AS precip_avg_hora, count(*) AS n_horas
FROM meteo_hourly
WHERE precipitation IS NOT NULL AND year BETWEEN 2020 AND 2024
GROUP BY 1, 2 ORDER BY precip_total_mm DESC, estacion_id, year LIMIT 20
"""

PRECIPITATION_CONSOLIDATED_SQL = """
WITH yearly AS (
  SELECT estacion_id, year, sum(precipitation) AS total
  FROM meteo_hourly
  WHERE precipitation IS NOT NULL AND year BETWEEN 2020 AND 2024
  GROUP BY 1, 2)
SELECT estacion_id, sum(total) AS precip_total_mm, avg(total) AS precip_avg_anual,
       count(*) AS n_anios
FROM yearly GROUP BY 1 ORDER BY precip_total_mm DESC, estacion_id
"""

RAINIEST_STATIONS_SQL = PRECIPITATION_CONSOLIDATED_SQL.rstrip() + " LIMIT 10\n"

MONTHLY_HUMIDITY_SQL = """
SELECT year, month, avg(apparent_temperature) AS avg_heat_index,
       avg(relative_humidity_2m) AS avg_humidity, avg(temperature_2m) AS avg_temp_real,
       count(*) AS n_horas
FROM meteo_hourly
WHERE apparent_temperature IS NOT NULL AND relative_humidity_2m IS NOT NULL
  AND year BETWEEN 2020 AND 2024
GROUP BY 1, 2 ORDER BY 1, 2
"""

HUMIDITY_HEAT_CORRELATION_SQL = """
SELECT CASE WHEN stddev_pop(relative_humidity_2m) * stddev_pop(apparent_temperature) = 0 THEN NULL
            ELSE covar_pop(relative_humidity_2m, apparent_temperature)
                 / (stddev_pop(relative_humidity_2m) * stddev_pop(apparent_temperature)) END
       AS corr_humidity_heat
FROM meteo_hourly
WHERE year BETWEEN 2020 AND 2024
  AND relative_humidity_2m IS NOT NULL AND apparent_temperature IS NOT NULL
"""

MONTHLY_AQI_TREND_SQL = """
SELECT year, month, avg(apparent_temperature) AS avg_heat_index, avg(us_aqi) AS avg_aqi,
       avg(pm2_5) AS avg_pm25
FROM meteo_hourly
WHERE apparent_temperature IS NOT NULL AND us_aqi IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

METEO_SORTED_SQL = "SELECT * FROM meteo_hourly ORDER BY estacion_id, timestamp"

METEO_COMPLETE_PAIRS_SQL = """
SELECT * FROM meteo_hourly
WHERE apparent_temperature IS NOT NULL AND relative_humidity_2m IS NOT NULL
"""

METEO_IN_YEARS_SQL = "SELECT * FROM meteo_hourly WHERE year BETWEEN 2020 AND 2024"
