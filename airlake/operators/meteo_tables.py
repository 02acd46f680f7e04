"""Hourly-table maintenance: completeness of stored months and merging the legacy generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlake.functions.temporal import epoch_millis_to_timestamp
from airlake.schemas import METEO_HOURLY


def partition_completeness(meteo: DataFrame) -> DataFrame:
    """Per stored station-month: rows, distinct hours, the month's hours, duplicates, completeness."""
    agg = meteo.groupBy("estacion_id", "year", "month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("timestamp").alias("n_hours"))
    days = F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1))))
    expected = (days * 24).cast("bigint")
    return agg.select("estacion_id", "year", "month", "n_rows", "n_hours",
                      expected.alias("expected_hours"),
                      (F.col("n_rows") - F.col("n_hours")).alias("duplicate_rows"),
                      (F.col("n_hours") == expected).alias("complete"))


def station_hour_dedup(meteo: DataFrame) -> DataFrame:
    """One stored row per station-hour, unchanged.

    The row with the most filled cells stays; among those the one with the higher value in the first
    column that differs (NULL lowest, NaN highest). Few hours are stored twice, so those are found by
    their keys alone and only their rows are compared; the others stay where they are.
    """
    columns = [F.col(f.name) for f in METEO_HOURLY.fields]
    repeated = (meteo.groupBy(F.col("estacion_id").alias("of"), F.col("timestamp").alias("at")).agg(F.count("*").alias("n"))
                .filter("n > 1").select("of", "at"))
    same_hour = F.col("estacion_id").eqNullSafe(F.col("of")) & F.col("timestamp").eqNullSafe(F.col("at"))
    filled = sum((c.isNotNull().cast("int") for c in columns), F.lit(0))
    best = (meteo.join(repeated, same_hour, "left_semi").groupBy("estacion_id", "timestamp")
            .agg(F.max(F.struct(filled.alias("filled"), F.struct(*columns).alias("row"))).alias("best")).select("best.row.*"))
    return meteo.join(repeated, same_hour, "left_anti").select(*columns).unionByName(best)


def legacy_to_current(legacy: DataFrame) -> DataFrame:
    """Legacy rows under the current schema: millisecond times, padded month, no air quality."""
    present = set(legacy.columns)
    out = []
    for f in METEO_HOURLY.fields:
        if f.name == "timestamp":
            out.append(epoch_millis_to_timestamp("timestamp").alias("timestamp"))
        elif f.name == "month":
            out.append(F.col("month").try_cast("int").alias("month"))
        elif f.name in present:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return legacy.select(*out)


def unify_meteo_generations(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Current rows plus legacy rows whose station-hour the current table does not have."""
    old = legacy_to_current(legacy)
    hour = ["estacion_id", "timestamp"]
    # Only the much smaller legacy table's hours matter.
    keys = current.select(*hour).join(old.select(*hour).distinct(), hour, "left_semi").distinct()
    return current.select(*[f.name for f in METEO_HOURLY.fields]).unionByName(
        old.join(keys, ["estacion_id", "timestamp"], "left_anti"))


def epoch_millis_timestamps(legacy: DataFrame) -> DataFrame:
    """Legacy stored milliseconds beside their zoneless timestamp."""
    return legacy.select("estacion_id", F.col("timestamp").alias("timestamp_ms"),
                         epoch_millis_to_timestamp("timestamp").alias("ts"))


# ---------------------------------------------------------------- the same results in plain SQL

PARTITION_COMPLETENESS_SQL = """
SELECT estacion_id, year, month, count(*) AS n_rows, count(DISTINCT timestamp) AS n_hours,
       CAST(24 * day(last_day(make_date(year, month, 1))) AS BIGINT) AS expected_hours,
       count(*) - count(DISTINCT timestamp) AS duplicate_rows,
       count(DISTINCT timestamp) = 24 * day(last_day(make_date(year, month, 1))) AS complete
FROM meteo_hourly GROUP BY estacion_id, year, month
"""

_AIR_QUALITY_NULLS = ", ".join(
    f"CAST(NULL AS {'SMALLINT' if c == 'us_aqi' else 'FLOAT'}) AS {c}"
    for c in ["pm10", "pm2_5", "carbon_monoxide", "nitrogen_dioxide", "sulphur_dioxide", "ozone",
              "us_aqi"])

UNIFY_METEO_GENERATIONS_SQL = f"""
SELECT {", ".join(f.name for f in METEO_HOURLY.fields)} FROM meteo_hourly
UNION ALL
SELECT l.estacion_id, epoch_ms(l.timestamp) AS timestamp, l.year, TRY_CAST(l.month AS INTEGER),
       l.day, l.temperature_2m, l.apparent_temperature, l.relative_humidity_2m, l.wind_speed_10m,
       l.precipitation, l.weather_code, {_AIR_QUALITY_NULLS}, l.lat, l.lon
FROM meteo_legacy l
WHERE NOT EXISTS (SELECT 1 FROM meteo_hourly h
                  WHERE h.estacion_id = l.estacion_id AND h.timestamp = epoch_ms(l.timestamp))
"""

EPOCH_MILLIS_TIMESTAMPS_SQL = """
SELECT estacion_id, timestamp AS timestamp_ms, epoch_ms(timestamp) AS ts FROM meteo_legacy
"""

_FILLED = " + ".join(f"({f.name} IS NOT NULL)::INT" for f in METEO_HOURLY.fields)
_HIGHEST_FIRST = ", ".join(f"{f.name} DESC NULLS LAST" for f in METEO_HOURLY.fields)

_BEST_ROW = f"QUALIFY row_number() OVER (PARTITION BY estacion_id, timestamp ORDER BY {_FILLED} DESC, {_HIGHEST_FIRST}) = 1"

STATION_HOUR_DEDUP_SQL = f"""
SELECT {", ".join(f.name for f in METEO_HOURLY.fields)} FROM meteo_hourly
{_BEST_ROW}
"""

REBUILT_HOURS_SQL = f"SELECT * FROM ({UNIFY_METEO_GENERATIONS_SQL}) {_BEST_ROW}"

HALF_MONTH_LABEL_SQL = """
SELECT estacion_id, timestamp, day,
       CASE WHEN day <= 15 THEN 'first_half' ELSE 'second_half' END AS half_month
FROM meteo_hourly
"""


def hourly_gap_report(meteo: DataFrame) -> DataFrame:
    """Per station, every run of missing hours between its first and last stored hour.

    Distinct station-hours, then the previous stored hour of each by a window over the station
    in time order: a station holds at most one row per calendar hour, so each window group is
    bounded by the hours of the covered period, whatever the table's size. One row per gap:
    gap_start, gap_end (inclusive) and missing_hours.
    """
    hours = meteo.select("estacion_id", "timestamp").distinct()
    w = Window.partitionBy("estacion_id").orderBy("timestamp")
    prev = hours.withColumn("prev", F.lag("timestamp").over(w))
    step = F.timestamp_diff("HOUR", F.col("prev"), F.col("timestamp"))
    gaps = prev.where(F.col("prev").isNotNull() & (step > 1))
    return gaps.select("estacion_id",
                       F.timestamp_add("HOUR", F.lit(1), F.col("prev")).alias("gap_start"),
                       F.timestamp_add("HOUR", F.lit(-1), F.col("timestamp")).alias("gap_end"),
                       (step - 1).cast("bigint").alias("missing_hours"))


HOURLY_GAP_REPORT_SQL = """
WITH h AS (SELECT DISTINCT estacion_id, timestamp FROM meteo_hourly),
p AS (SELECT estacion_id, timestamp,
             lag(timestamp) OVER (PARTITION BY estacion_id ORDER BY timestamp) AS prev FROM h)
SELECT estacion_id, prev + INTERVAL 1 HOUR AS gap_start, timestamp - INTERVAL 1 HOUR AS gap_end,
       CAST(date_diff('hour', prev, timestamp) - 1 AS BIGINT) AS missing_hours
FROM p WHERE prev IS NOT NULL AND date_diff('hour', prev, timestamp) > 1
"""
