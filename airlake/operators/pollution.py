"""Measured pollution, beside the values that the weather service models for the same hours.

All of it starts from ``curated_measurements`` and, for modelled values, from ``station_hour_dedup``: each
measurement and each stored hour counts once, however often it was delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.functions.statistics import correlation
from airlake.functions.temporal import truncate_to_hour
from airlake.operators.curation import CURATED_MEASUREMENTS_SQL
from airlake.operators.meteo_tables import STATION_HOUR_DEDUP_SQL

# Column of the hourly table that models each measured pollutant.
MODELLED = {"PM2.5": "pm2_5", "PM10": "pm10", "O3": "ozone", "NO2": "nitrogen_dioxide", "SO2": "sulphur_dioxide", "CO": "carbon_monoxide"}
# Daily means above these are unhealthy: the World Health Organization's 24-hour guideline levels, in µg/m³.
DAILY_LIMITS = {"PM2.5": 15.0, "PM10": 45.0}
SERIES_HOUR = ["estacion_id", "msfl_code", "hour_ts"]


def hourly_measurements(curated: DataFrame) -> DataFrame:
    """Measurements over an hour or less, with the hour they start in."""
    start, end = F.col("med_fecha_inicio"), F.col("med_fecha_final")
    return curated.filter((end > start) & (end <= start + F.expr("INTERVAL '60' MINUTE"))).select(
        "estacion_id", "msfl_code", truncate_to_hour("med_fecha_inicio").alias("hour_ts"), "concentracion")


def modelled_values(hours: DataFrame) -> DataFrame:
    """The hourly table's pollutant columns as rows, without NULLs."""
    pairs = F.array(*[F.struct(F.lit(code).alias("msfl_code"), F.col(c).cast("double").alias("value")) for code, c in MODELLED.items()])
    return hours.select("estacion_id", F.col("timestamp").alias("hour_ts"), F.inline(F.filter(pairs, lambda p: p["value"].isNotNull())))


def hourly_pollution(curated: DataFrame, hours: DataFrame) -> DataFrame:
    """Measured mean and modelled value for every station, pollutant and hour that has either.

    Both kinds of rows go through one aggregate. Hardly any share a key, so they are shuffled before it: a task then
    holds the keys of one shuffle partition, not those of a whole file split.
    """
    missing = F.lit(None).cast("double")
    measured = hourly_measurements(curated).withColumnRenamed("concentracion", "measured").withColumn("modelled", missing)
    modelled = modelled_values(hours).select(*SERIES_HOUR, missing.alias("measured"), F.col("value").alias("modelled"))
    return measured.unionByName(modelled).repartition(*SERIES_HOUR).groupBy(*SERIES_HOUR).agg(F.avg("measured").alias("measured"), F.max("modelled").alias("modelled"))


def complete_hourly_pollution(curated: DataFrame, hours: DataFrame) -> DataFrame:
    """The measured value of every hour that has one, and the modelled value of the others."""
    return hourly_pollution(curated, hours).select(
        *SERIES_HOUR, F.coalesce("measured", "modelled").alias("concentracion"),
        F.when(F.col("measured").isNotNull(), "measured").otherwise("modelled").alias("source"))


def modelled_vs_measured(curated: DataFrame, hours: DataFrame) -> DataFrame:
    """Per station and pollutant, how far modelled values are from measured ones in the hours that have both.

    Means are rounded to 10 decimals, so that the order of summation doesn't show.
    """
    measured, modelled = F.col("measured"), F.col("modelled")
    return (hourly_pollution(curated, hours).filter(measured.isNotNull() & modelled.isNotNull()).groupBy("estacion_id", "msfl_code")
            .agg(F.count("*").alias("n_hours"), F.round(F.avg(measured), 10).alias("avg_measured"), F.round(F.avg(modelled), 10).alias("avg_modelled"),
                 F.sqrt(F.avg((modelled - measured) * (modelled - measured))).alias("rmse"), correlation(measured, modelled).alias("correlation")))


def daily_means(curated: DataFrame, limits: dict[str, float] = DAILY_LIMITS) -> DataFrame:
    """Mean concentration per station, pollutant and date, and whether it is over the pollutant's limit.

    Means are rounded to 6 decimals, so that the order of summation never decides about a limit.
    """
    means = (curated.filter(F.col("msfl_code").isin(*limits)).groupBy("estacion_id", "msfl_code", F.to_date("med_fecha_inicio").alias("date"))
             .agg(F.round(F.avg("concentracion"), 6).alias("concentracion")))
    return means.withColumn("over", over_limit(limits))


def over_limit(limits: dict[str, float]) -> Column:
    """Whether ``concentracion`` is greater than the limit of ``msfl_code``."""
    return F.coalesce(*[F.when(F.col("msfl_code") == code, F.col("concentracion") > limit) for code, limit in limits.items()])


def daily_pollution(curated: DataFrame) -> DataFrame:
    """Number, mean and maximum of each station's measurements of each pollutant, by the date they start on."""
    return curated.groupBy("estacion_id", "msfl_code", F.to_date("med_fecha_inicio").alias("date")).agg(
        F.count("*").alias("n_values"), F.avg("concentracion").alias("avg_concentracion"), F.max("concentracion").alias("max_concentracion"))


def pollution_episodes(curated: DataFrame, limits: dict[str, float] = DAILY_LIMITS) -> DataFrame:
    """Runs of consecutive days over the limit, per station and pollutant.

    Within a run, the date less the number of earlier days over the limit is always the same. A window
    holds one row for each date of a station's pollutant at most.
    """
    series = Window.partitionBy("estacion_id", "msfl_code").orderBy("date")
    run = F.date_sub("date", F.row_number().over(series))
    return (daily_means(curated, limits).filter("over").withColumn("run", run).groupBy("estacion_id", "msfl_code", "run")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").alias("n_days"), F.max("concentracion").alias("peak"))
            .drop("run"))


# ---------------------------------------------------------------- the same results in plain SQL

_HOURLY_SQL = f"""
curated AS ({CURATED_MEASUREMENTS_SQL}),
hours AS ({STATION_HOUR_DEDUP_SQL}),
measured AS (
  SELECT estacion_id, msfl_code, date_trunc('hour', med_fecha_inicio) AS hour_ts, avg(concentracion) AS x
  FROM curated WHERE med_fecha_final > med_fecha_inicio AND med_fecha_final <= med_fecha_inicio + INTERVAL 60 MINUTE GROUP BY ALL),
modelled AS ({" UNION ALL ".join(f"SELECT estacion_id, '{code}' AS msfl_code, timestamp AS hour_ts, {c}::DOUBLE AS y FROM hours WHERE {c} IS NOT NULL" for code, c in MODELLED.items())})
"""

MODELLED_VS_MEASURED_SQL = f"""
WITH {_HOURLY_SQL}
SELECT estacion_id, msfl_code, count(*) AS n_hours, avg(x) AS avg_measured, avg(y) AS avg_modelled, sqrt(avg((x - y) ** 2)) AS rmse,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM measured JOIN modelled USING (estacion_id, msfl_code, hour_ts) GROUP BY ALL
"""

COMPLETE_HOURLY_POLLUTION_SQL = f"""
WITH {_HOURLY_SQL}
SELECT estacion_id, msfl_code, hour_ts, coalesce(x, y) AS concentracion, CASE WHEN x IS NULL THEN 'modelled' ELSE 'measured' END AS source
FROM measured FULL JOIN modelled USING (estacion_id, msfl_code, hour_ts)
"""

DAILY_MEANS_SQL = f"""
curated AS ({CURATED_MEASUREMENTS_SQL}),
daily AS (
  SELECT estacion_id, msfl_code, med_fecha_inicio::DATE AS date, round(avg(concentracion), 6) AS concentracion
  FROM curated WHERE msfl_code IN ('PM2.5', 'PM10') GROUP BY ALL)
"""

POLLUTION_EPISODES_SQL = f"""
WITH {DAILY_MEANS_SQL},
starts AS (
  SELECT *, date - 1 IS DISTINCT FROM lag(date) OVER (PARTITION BY estacion_id, msfl_code ORDER BY date) AS new
  FROM daily WHERE concentracion > CASE msfl_code WHEN 'PM2.5' THEN 15 ELSE 45 END),
runs AS (SELECT *, sum(new::INT) OVER (PARTITION BY estacion_id, msfl_code ORDER BY date) AS run FROM starts)
SELECT estacion_id, msfl_code, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days, max(concentracion) AS peak
FROM runs GROUP BY estacion_id, msfl_code, run
"""

DAILY_POLLUTION_SQL = f"""
SELECT estacion_id, msfl_code, med_fecha_inicio::DATE AS date, count(*) AS n_values, avg(concentracion) AS avg_concentracion,
       max(concentracion) AS max_concentracion
FROM ({CURATED_MEASUREMENTS_SQL}) GROUP BY ALL
"""
