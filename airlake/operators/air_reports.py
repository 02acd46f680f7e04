"""Reports on the air: by municipality and year, its trend over the years, and the weather that goes with it.

All start from ``curated_measurements``. Each aggregates to days, months or stations before anything is joined
or ranked, so what is left is small however many lines the export has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.functions.cleaning import clean_string, strict_integer
from airlake.functions.statistics import exact_mean
from airlake.operators.curation import CLEAN_TEXT_SQL, CURATED_MEASUREMENTS_SQL
from airlake.operators.meteo_tables import STATION_HOUR_DEDUP_SQL
from airlake.operators.pollution import DAILY_LIMITS, DAILY_MEANS_SQL, SERIES_HOUR, daily_means, hourly_measurements, over_limit

WEATHER = ["temperature_2m", "apparent_temperature", "relative_humidity_2m", "wind_speed_10m", "precipitation"]
MUNICIPALITY_CODE_LENGTH = 5


def most_frequent(rows: DataFrame, by: str, value: str) -> DataFrame:
    """For each ``by``, the value that most lines have (``n_lines`` of each row), and of equally frequent ones the first; NULLs don't count."""
    lines = F.when(F.col(by).isNotNull() & F.col(value).isNotNull(), F.col("n_lines"))
    counted = rows.groupBy(by, value).agg((-F.sum(lines)).alias("fewer")).filter("fewer IS NOT NULL")
    return counted.groupBy(by).agg(F.min(F.struct("fewer", value)).alias("first")).select(by, f"first.{value}")


def municipality_spellings(raw: DataFrame) -> DataFrame:
    """Stations with the municipality codes and names that their export lines give, and the number of lines of each spelling."""
    def of_spelling(c: Column) -> Column:
        """A value that depends on the count, too, since filters on it would otherwise move below the count and read every line."""
        return F.when(F.col("n_lines") > 0, c)

    code = clean_string("codigo_municipio")
    code = F.when(F.length(code) < MUNICIPALITY_CODE_LENGTH, F.lpad(code, MUNICIPALITY_CODE_LENGTH, "0")).otherwise(code)
    return raw.groupBy("estacion_id", "codigo_municipio", "municipio").agg(F.count("*").alias("n_lines")).select(
        of_spelling(strict_integer(clean_string("estacion_id"))).alias("estacion_id"), of_spelling(code).alias("codigo_municipio"),
        of_spelling(clean_string("municipio")).alias("municipio"), "n_lines")


def municipality_air_report(curated: DataFrame, raw: DataFrame, limits: dict[str, float] = DAILY_LIMITS) -> DataFrame:
    """Per municipality, year and particulate: its mean, days measured and days over the limit.

    A station belongs to the municipality code that most of its export lines name, whatever else they hold. A
    municipality's value on a day is the mean of its stations' daily means, so stations count alike however
    often they measure.
    """
    lines = municipality_spellings(raw)
    stations, names = most_frequent(lines, "estacion_id", "codigo_municipio"), most_frequent(lines, "codigo_municipio", "municipio")
    daily = daily_means(curated, limits).drop("over").join(stations, "estacion_id").withColumn("year", F.year("date"))
    group = ["codigo_municipio", "year", "msfl_code"]
    n_stations = daily.groupBy(*group).agg(F.count_distinct("estacion_id").alias("n_stations"))
    days = daily.groupBy(*group, "date").agg(F.round(F.avg("concentracion"), 6).alias("concentracion"))
    report = days.groupBy(*group).agg(F.count("*").alias("n_days"), F.avg("concentracion").alias("avg_concentracion"),
                                      F.count_if(over_limit(limits)).alias("days_over"))
    return report.join(n_stations, group).join(names, "codigo_municipio", "left").select(
        *group, "municipio", "n_stations", "n_days", "avg_concentracion", "days_over")


def pollution_trend(curated: DataFrame) -> DataFrame:
    """Typical change per year of each station's pollutants: the median over all pairs of equal calendar months.

    Comparing March only with March leaves the seasons out, and a median ignores outliers. The arrays hold a value
    for each year, and a change for each pair of years, so they stay short whatever the number of measurements.
    """
    start, series = F.col("med_fecha_inicio"), ["estacion_id", "msfl_code"]
    months = curated.groupBy(*series, F.month(start).alias("month"), F.year(start).alias("year")).agg(
        F.round(exact_mean("concentracion"), 6).alias("value"))
    years = months.groupBy(*series, "month").agg(F.collect_list(F.struct("year", "value")).alias("years"))

    def changes(years: Column) -> Column:
        return F.flatten(F.transform(years, lambda a: F.transform(
            F.filter(years, lambda b: b["year"] > a["year"]), lambda b: (b["value"] - a["value"]) / (b["year"] - a["year"]))))

    all_changes = years.groupBy(*series).agg(F.sum(F.size("years")).alias("n_months"),
                                             F.sort_array(F.flatten(F.collect_list(changes(F.col("years"))))).alias("changes"))
    n = F.size("changes")
    middle = [F.get("changes", F.floor((n - odd) / 2).cast("int")) for odd in (1, 0)]
    return all_changes.filter(n > 0).select(*series, "n_months", n.cast("bigint").alias("n_pairs"), ((middle[0] + middle[1]) / 2).alias("trend"))


def pollution_weather_link(curated: DataFrame, hours: DataFrame) -> DataFrame:
    """How each measured pollutant goes along with each weather value of the same station and hour.

    Stations are first summed up by themselves. Adding up their variances and covariances then gives the
    correlation of the differences from each station's own means, so dirtier or warmer places don't count.
    """
    measured = hourly_measurements(curated).groupBy(*SERIES_HOUR).agg(F.avg("concentracion").alias("x"))
    weather = hours.select("estacion_id", F.col("timestamp").alias("hour_ts"), *WEATHER)
    values = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("y")) for c in WEATHER])
    pairs = measured.join(weather, ["estacion_id", "hour_ts"]).select("estacion_id", "msfl_code", "x", F.inline(values)).filter("y IS NOT NULL AND NOT isnan(y)")

    n, x_varies, y_varies = F.count("*"), F.min("x") < F.max("x"), F.min("y") < F.max("y")
    stations = pairs.groupBy("estacion_id", "msfl_code", "variable").agg(
        n.alias("n"), *[F.when(varies, n * spread).otherwise(0.0).alias(name)  # exactly 0 where nothing varies
                        for name, spread, varies in (("xx", F.var_pop("x"), x_varies), ("yy", F.var_pop("y"), y_varies),
                                                     ("xy", F.covar_pop("x", "y"), x_varies & y_varies))])
    r = F.try_divide(F.sum("xy"), F.sqrt(F.sum("xx")) * F.sqrt(F.sum("yy")))
    r = F.when(r.isNotNull(), F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0)))
    return stations.groupBy("msfl_code", "variable").agg(F.count("*").alias("n_stations"), F.sum("n").alias("n_hours"), r.alias("correlation"))


# ---------------------------------------------------------------- the same results in plain SQL

_CODE = CLEAN_TEXT_SQL.format(x="codigo_municipio")
_STATION = CLEAN_TEXT_SQL.format(x="estacion_id")

MUNICIPALITY_AIR_REPORT_SQL = f"""
WITH {DAILY_MEANS_SQL},
lines AS (
  SELECT CASE WHEN regexp_matches({_STATION}, '^[+-]?[0-9]+$') THEN TRY_CAST({_STATION} AS INTEGER) END AS estacion_id,
         CASE WHEN length({_CODE}) < 5 THEN lpad({_CODE}, 5, '0') ELSE {_CODE} END AS codigo_municipio, {CLEAN_TEXT_SQL.format(x="municipio")} AS municipio
  FROM medicion_raw),
stations AS (
  SELECT estacion_id, codigo_municipio FROM lines WHERE estacion_id IS NOT NULL AND codigo_municipio IS NOT NULL GROUP BY estacion_id, codigo_municipio
  QUALIFY row_number() OVER (PARTITION BY estacion_id ORDER BY count(*) DESC, codigo_municipio) = 1),
names AS (
  SELECT codigo_municipio, municipio FROM lines WHERE codigo_municipio IS NOT NULL AND municipio IS NOT NULL GROUP BY codigo_municipio, municipio
  QUALIFY row_number() OVER (PARTITION BY codigo_municipio ORDER BY count(*) DESC, municipio) = 1),
days AS (
  SELECT codigo_municipio, msfl_code, date, round(avg(concentracion), 6) AS value, list(estacion_id) AS stations
  FROM daily JOIN stations USING (estacion_id) GROUP BY ALL)
SELECT codigo_municipio, year(date)::INT AS year, msfl_code, any_value(municipio) AS municipio, len(list_distinct(flatten(list(stations)))) AS n_stations,
       count(*) AS n_days, avg(value) AS avg_concentracion, count(*) FILTER (value > CASE msfl_code WHEN 'PM2.5' THEN 15 ELSE 45 END) AS days_over
FROM days LEFT JOIN names USING (codigo_municipio) GROUP BY codigo_municipio, year(date), msfl_code
"""

POLLUTION_TREND_SQL = f"""
WITH curated AS ({CURATED_MEASUREMENTS_SQL}),
months AS (
  SELECT estacion_id, msfl_code, year(med_fecha_inicio) AS y, month(med_fecha_inicio) AS m, round(avg(concentracion::DECIMAL(28, 10)), 6) AS value FROM curated GROUP BY ALL),
counted AS (SELECT estacion_id, msfl_code, count(*) AS n_months FROM months GROUP BY ALL)
SELECT estacion_id, msfl_code, n_months, count(*) AS n_pairs, median((b.value - a.value) / (b.y - a.y)) AS trend
FROM months a JOIN months b USING (estacion_id, msfl_code, m) JOIN counted USING (estacion_id, msfl_code)
WHERE b.y > a.y GROUP BY ALL
"""

POLLUTION_WEATHER_LINK_SQL = f"""
WITH curated AS ({CURATED_MEASUREMENTS_SQL}),
hours AS ({STATION_HOUR_DEDUP_SQL}),
measured AS (
  SELECT estacion_id, msfl_code, date_trunc('hour', med_fecha_inicio) AS hour_ts, avg(concentracion) AS x
  FROM curated WHERE med_fecha_final > med_fecha_inicio AND med_fecha_final <= med_fecha_inicio + INTERVAL 60 MINUTE GROUP BY ALL),
weather AS (
  {" UNION ALL ".join(f"SELECT estacion_id, timestamp AS hour_ts, '{c}' AS variable, {c}::DOUBLE AS y FROM hours WHERE {c} IS NOT NULL AND NOT isnan({c})" for c in WEATHER)}),
pairs AS (
  SELECT *, x - avg(x) OVER s AS dx, y - avg(y) OVER s AS dy, min(x) OVER s < max(x) OVER s AS x_varies, min(y) OVER s < max(y) OVER s AS y_varies
  FROM measured JOIN weather USING (estacion_id, hour_ts) WINDOW s AS (PARTITION BY estacion_id, msfl_code, variable))
SELECT msfl_code, variable, count(DISTINCT estacion_id) AS n_stations, count(*) AS n_hours,
       CASE WHEN bool_or(x_varies) AND bool_or(y_varies) THEN corr(dx, dy) END AS correlation
FROM pairs GROUP BY ALL
"""
