"""Station dimension and fetch planning for the enrichment job.

Each station's attributes come from a single row chosen by a total order (earliest start time, then
the attributes themselves), so the result never depends on file order or partitioning. The typed
measurements are first reduced to a row for each distinct set of attributes, map-side and without a
sort; the choice is made among those few.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.operators.measurements import TYPED_PROJECTION_SQL

STATION_ATTRIBUTES = ["nombre_est", "latitud", "longitud", "altitud", "departamento", "municipio",
                      "tipo_estacion"]
# Months per API request.
CHUNK_MONTHS = 3


def station_catalog(measurements: DataFrame) -> DataFrame:
    """One row per station with coordinates: attributes of its earliest located row, date span."""
    start = F.col("med_fecha_inicio")
    versions = measurements.where(F.col("estacion_id").isNotNull()).groupBy("estacion_id", *STATION_ATTRIBUTES).agg(
        F.min(start).alias("start"), F.max(start).alias("end"))
    located = F.col("latitud").isNotNull() & F.col("longitud").isNotNull()
    # Struct order: start time (NULL last), then the attributes (NULL first, Spark's struct ordering).
    pick = F.when(located, F.struct(F.col("start").isNull().alias("no_start"), "start", *STATION_ATTRIBUTES))
    agg = versions.groupBy("estacion_id").agg(
        F.min(pick).alias("first"),
        F.min(F.to_date("start")).alias("date_min"),
        F.max(F.to_date("end")).alias("date_max"))
    agg = agg.where(F.col("first").isNotNull() & F.col("date_min").isNotNull())
    f = F.col("first")
    return agg.select(
        "estacion_id", f["nombre_est"].alias("nombre_est"), f["latitud"].alias("latitud"),
        f["longitud"].alias("longitud"), F.coalesce(f["altitud"], F.lit(0.0)).alias("altitud"),
        F.coalesce(f["departamento"], F.lit("")).alias("departamento"),
        F.coalesce(f["municipio"], F.lit("")).alias("municipio"),
        F.coalesce(f["tipo_estacion"], F.lit("")).alias("tipo_estacion"),
        "date_min", "date_max")


def resolve_date_range(catalog: DataFrame, today: dt.date | None = None,
                       date_start: dt.date | None = None, date_end: dt.date | None = None) -> DataFrame:
    """The one date range to fetch, from the stations' spans, optional bounds and today's date.

    ``today=None`` takes the session's current date. Returns one row (start_date, end_date).
    """
    today_c = F.current_date() if today is None else F.lit(today)
    yesterday = F.date_sub(today_c, 1)
    lo_in = F.lit(date_start).cast("date")
    hi_in = F.lit(date_end).cast("date")
    span = catalog.agg(F.min("date_min").alias("lo"), F.max("date_max").alias("hi"),
                       F.count(F.lit(1)).alias("n"))
    if date_start is not None and date_end is not None:
        return span.select(lo_in.alias("start_date"), F.least(hi_in, yesterday).alias("end_date"))
    hi = F.least(F.col("hi"), yesterday)
    start = lo_in if date_start is not None else F.greatest(F.date_sub(hi, 7), F.col("lo"))
    end = F.least(hi_in if date_end is not None else hi, yesterday)
    empty_start = F.add_months(F.trunc(today_c, "month"), -1)
    return span.select(
        F.when(F.col("n") == 0, empty_start).otherwise(start).alias("start_date"),
        F.when(F.col("n") == 0, yesterday).otherwise(end).alias("end_date"))


def chunk_starts(start: str, end: str, months: int = CHUNK_MONTHS) -> F.Column:
    """Array of chunk start dates for the range in date columns ``start``..``end``.

    The k-th start adds ``months`` k times in a row, each step keeping the day of month or
    clamping to a shorter month's last day (Jan 31 -> Apr 30 -> Jul 30), so chunks tile the
    range exactly. An inverted range gives an empty array.
    """
    s, e = F.col(start), F.col(end)
    n = F.floor(F.months_between(e, s) / months).cast("int") + 1
    ks = F.sequence(F.lit(0), F.greatest(n, F.lit(0)))
    fold = F.transform(ks, lambda k: F.aggregate(F.array_repeat(F.lit(0), k), s,
                                                  lambda acc, _x: F.add_months(acc, months)))
    return F.when(s <= e, F.filter(fold, lambda d: d <= e)).otherwise(F.array().cast("array<date>"))


def date_chunks(catalog: DataFrame, start_date: dt.date | None, end_date: dt.date | None,
                months: int = CHUNK_MONTHS) -> DataFrame:
    """Every station's request chunks tiling [start_date, end_date], the last one clipped."""
    if start_date is None or end_date is None:
        return catalog.select("estacion_id", F.lit(None).cast("date").alias("chunk_start"),
                              F.lit(None).cast("date").alias("chunk_end")).where(F.lit(False))
    ranged = catalog.select("estacion_id", F.lit(start_date).alias("s"), F.lit(end_date).alias("e"))
    starts = ranged.select("estacion_id", "e", F.explode(chunk_starts("s", "e", months)).alias("chunk_start"))
    end = F.least(F.date_sub(F.add_months("chunk_start", months), 1), F.col("e"))
    return starts.select("estacion_id", "chunk_start", end.alias("chunk_end"))


def stored_station_months(meteo: DataFrame) -> DataFrame:
    """Distinct (estacion_id, year, month) keys present in the hourly table."""
    return meteo.select("estacion_id", "year", "month").distinct()


def pending_chunks(chunks: DataFrame, meteo: DataFrame) -> DataFrame:
    """Chunks with at least one touched calendar month that has no stored hourly row.

    Expands each chunk to its months, anti-joins the stored station-month keys (a small,
    pre-aggregated side), then returns the distinct chunks left.
    """
    months = chunks.select(
        "estacion_id", "chunk_start", "chunk_end",
        F.explode(F.sequence(F.trunc("chunk_start", "month"), F.trunc("chunk_end", "month"),
                             F.expr("INTERVAL 1 MONTH"))).alias("m"))
    months = months.select("estacion_id", "chunk_start", "chunk_end",
                           F.year("m").alias("year"), F.month("m").alias("month"))
    missing = months.join(stored_station_months(meteo), ["estacion_id", "year", "month"], "left_anti")
    return missing.select("estacion_id", "chunk_start", "chunk_end").distinct()


# ---------------------------------------------------------------- the same result in plain SQL

def _station_catalog_sql() -> str:
    attrs_order = ", ".join(f"{a} ASC NULLS FIRST" for a in STATION_ATTRIBUTES)
    return f"""
WITH m AS ({TYPED_PROJECTION_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY estacion_id
                               ORDER BY med_fecha_inicio ASC NULLS LAST, {attrs_order}) AS rn
  FROM m WHERE estacion_id IS NOT NULL AND latitud IS NOT NULL AND longitud IS NOT NULL),
span AS (
  SELECT estacion_id, min(CAST(med_fecha_inicio AS DATE)) AS date_min,
         max(CAST(med_fecha_inicio AS DATE)) AS date_max
  FROM m WHERE estacion_id IS NOT NULL GROUP BY estacion_id)
SELECT r.estacion_id, r.nombre_est, r.latitud, r.longitud, coalesce(r.altitud, 0.0) AS altitud,
       coalesce(r.departamento, '') AS departamento, coalesce(r.municipio, '') AS municipio,
       coalesce(r.tipo_estacion, '') AS tipo_estacion, s.date_min, s.date_max
FROM ranked r JOIN span s ON s.estacion_id = r.estacion_id
WHERE r.rn = 1 AND s.date_min IS NOT NULL
"""


STATION_CATALOG_SQL = _station_catalog_sql()
