"""Transforms of the agency's measurement export.

Two cleaners exist and are alternatives, not a chain:

* ``typed_projection`` is the lake's typing step: strict casts, commas as thousands separators
  and the export's 12-hour timestamps only.
* ``conform_schema`` is the row-preserving loader: lenient decimal cleaning, several timestamp
  forms, textual null markers, any header spelling.

Every transform is a single ``select`` (no shuffle), so it fuses into one codegen stage with the
scan and scales with the number of input splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airlake.functions.cleaning import (clean_decimal, clean_integer, clean_string, number_digits,
                                        parse_grouped_number, strict_decimal, strict_integer, strip_ws, without_markers)
from airlake.functions.temporal import (HALF_MONTH_ES, half_month_label, parse_export_timestamp,
                                        parse_timestamp_any, parse_trimmed_timestamp, truncate_to_hour)
from airlake.schemas import LOADER_KINDS, MEASUREMENT_COLUMNS
from airlake.operators.filters import PARTICULATE_CODES, filter_pollutants
from airlake.operators.ordering import top_k

TEXT_COLUMNS = [c for c, k in LOADER_KINDS.items() if k == "text"]
DECIMAL_COLUMNS = [c for c, k in LOADER_KINDS.items() if k == "decimal"]


def typed_projection(raw: DataFrame, concentration: str = "double") -> DataFrame:
    """Type the text export into the lake's 18-column measurements schema.

    Whole numbers for ids, department code and duration ('60 min' -> NULL); decimals with a point
    for coordinates ('4,5' -> NULL); concentration with thousands commas deleted; start and end
    in the export's 'yyyy MMM dd hh:mm:ss a' form. Other text passes through untouched.

    ``concentration="int"`` reproduces the historical integer column, truncating through double.
    """
    conc = parse_grouped_number("med_concentracion_estandar")
    if concentration == "int":
        conc = conc.try_cast("int")
    exprs = {
        "estacion_id": strict_integer("estacion_id"),
        "med_concentracion_estandar": conc,
        "med_fecha_inicio": parse_export_timestamp("med_fecha_inicio"),
        "med_fecha_final": parse_export_timestamp("med_fecha_final"),
        "latitud": strict_decimal("latitud"),
        "longitud": strict_decimal("longitud"),
        "altitud": strict_decimal("altitud"),
        "duracion": strict_integer("duracion"),
        "codigo_departamento": strict_integer("codigo_departamento"),
    }
    return raw.select(*[exprs.get(c, F.col(c)).alias(c) for c in MEASUREMENT_COLUMNS])


def parse_export_timestamps(raw: DataFrame) -> DataFrame:
    """The start-time text beside its parse in the export's 12-hour format."""
    return raw.select(F.col("med_fecha_inicio").alias("fecha_text"),
                      parse_export_timestamp("med_fecha_inicio").alias("med_fecha_inicio"))


def parse_grouped_numbers(raw: DataFrame) -> DataFrame:
    """The concentration text beside its value with thousands commas removed."""
    return raw.select(F.col("med_concentracion_estandar").alias("concentracion_text"),
                      parse_grouped_number("med_concentracion_estandar").alias("concentracion"))


# ---------------------------------------------------------------- lenient loader


def normalize_header_name(name: str) -> str | None:
    """Trim and lower-case a header; unify the duration spellings; None drops an index column."""
    n = name.strip().lower()
    if n in ("duraci_n", "duración", "duration"):
        n = "duracion"
    if n.startswith(":") or n.startswith("unnamed"):
        return None
    return n


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column by ``normalize_header_name`` and drop index-like columns."""
    keep = [(c, normalize_header_name(c)) for c in df.columns]
    return df.select(*[F.col(f"`{c}`").alias(n) for c, n in keep if n is not None])


def header_mapping(df: DataFrame) -> list[tuple[int, str, str | None]]:
    """(position, source name, normalized name or None) for each column of ``df``."""
    return [(i + 1, c, normalize_header_name(c)) for i, c in enumerate(df.columns)]


def _clean(kind: str, name: str):
    """The cleaned column; texts and timestamps come trimmed, numbers as their digits."""
    if kind == "text":
        return without_markers(name)
    if kind == "decimal":
        # Never NaN: only digits, '.' and '-' survive and the text must be a plain number.
        return clean_decimal(name, digits_only=True)
    if kind == "integer":
        return clean_integer(name, digits_only=True)
    return parse_trimmed_timestamp(name)


_PREPARED = {"text": strip_ws, "timestamp": strip_ws, "decimal": number_digits, "integer": number_digits}
_KIND_TYPES = {"text": "string", "decimal": "double", "integer": "bigint", "timestamp": "timestamp_ntz"}


def conform_schema(raw: DataFrame, kinds: dict[str, str] = LOADER_KINDS) -> DataFrame:
    """Clean every column by its declared kind into the loader's fixed schema; drop no row.

    Missing schema columns become typed NULLs, extra input columns are dropped, the order is
    fixed by ``kinds``. Header spellings are normalized first.
    """
    df = normalize_headers(raw)
    present = set(df.columns)
    # Trimming texts and finding the digits of numbers is a step of its own: the rules use a text several times, and would
    # do it each time. That also makes the generated methods too long for the JVM to compile.
    df = df.withColumns({c: _PREPARED[kind](c) for c, kind in kinds.items() if c in present})
    out = []
    for name, kind in kinds.items():
        if name in present:
            out.append(_clean(kind, name).alias(name))
        else:
            out.append(F.lit(None).cast(_KIND_TYPES[kind]).alias(name))
    return df.select(*out)


def clean_strings(raw: DataFrame) -> DataFrame:
    """The eleven text columns, trimmed, with textual null markers as NULL."""
    df = normalize_headers(raw)
    return df.select(*[clean_string(c).alias(c) for c in TEXT_COLUMNS])


def clean_decimals(raw: DataFrame) -> DataFrame:
    """Concentration and coordinates read leniently (comma as decimal mark)."""
    df = normalize_headers(raw)
    return df.select(*[clean_decimal(c).alias(c) for c in DECIMAL_COLUMNS])


def clean_integers(raw: DataFrame) -> DataFrame:
    """Duration text beside its lenient integer value (rounded half to even)."""
    df = normalize_headers(raw)
    return df.select(F.col("duracion").alias("duracion_text"), clean_integer("duracion").alias("duracion"))


def clean_timestamps(raw: DataFrame) -> DataFrame:
    """Start and end times read by the fixed list of forms."""
    df = normalize_headers(raw)
    return df.select(parse_timestamp_any("med_fecha_inicio").alias("med_fecha_inicio"),
                     parse_timestamp_any("med_fecha_final").alias("med_fecha_final"))


def drop_invalid_rows(clean: DataFrame, report: Observation | None = None) -> DataFrame:
    """Keep cleaned rows with a valid start time.

    The others are counted while the rows pass: every action on the result reports them as ``discarded`` in
    the observed metrics named ``drop_invalid_rows``, and ``report`` takes them for the caller.
    """
    start = F.col("med_fecha_inicio")
    return clean.observe(report or "drop_invalid_rows", F.count_if(start.isNull()).alias("discarded")).where(start.isNotNull())


def load_report(raw: DataFrame) -> DataFrame:
    """One row: lines read, kept (valid start time), discarded, and the discarded percentage.

    A single global aggregate: each task counts its split, only the partial counts shuffle.
    """
    df = normalize_headers(raw)
    kept_flag = parse_timestamp_any("med_fecha_inicio").isNotNull() \
        if "med_fecha_inicio" in df.columns else F.lit(False)
    counts = df.agg(F.count(F.lit(1)).alias("total"), F.count_if(kept_flag).alias("kept"))
    discarded = F.col("total") - F.col("kept")
    pct = F.coalesce(F.try_divide(discarded * 100.0, F.col("total")), F.lit(0.0))
    return counts.select("total", "kept", discarded.alias("discarded"), pct.alias("discarded_pct"))


# ---------------------------------------------------------------- hourly facts


def truncate_start_to_hour(measurements: DataFrame) -> DataFrame:
    """Start time beside its hour."""
    return measurements.select("med_fecha_inicio", truncate_to_hour("med_fecha_inicio").alias("hour_ts"))


def hourly_concentration(measurements: DataFrame) -> DataFrame:
    """Mean concentration per station, pollutant and start hour (not weighted by duration).

    Groups are (station, pollutant, hour): fine-grained, so a station holding a large share of
    the lines still spreads over many keys; map-side partial aggregation collapses repeats.
    """
    return (measurements
            .withColumn("hour_ts", truncate_to_hour("med_fecha_inicio"))
            .groupBy("estacion_id", "msfl_code", "hour_ts")
            .agg(F.avg("med_concentracion_estandar").alias("concentracion")))


def join_hourly_measurements(meteo: DataFrame, hourly: DataFrame,
                             labels: tuple[str, str] = HALF_MONTH_ES) -> DataFrame:
    """Attach each station-hour's pollutant concentrations to its weather row; keep every weather row.

    Both sides are large and keyed by (station, hour), so this is a shuffle join on both keys;
    adaptive execution splits skewed partitions. The concentration side is aggregated first,
    which bounds it to one row per station, pollutant and hour.
    """
    left = meteo.select(
        "estacion_id", truncate_to_hour("timestamp").alias("hour_ts"), "apparent_temperature",
        "temperature_2m", "relative_humidity_2m", "us_aqi", "pm2_5", "pm10", "year", "month",
        half_month_label("day", labels).alias("quincena"))
    joined = left.join(hourly, ["estacion_id", "hour_ts"], "left")
    return joined.select("estacion_id", "hour_ts", "apparent_temperature", "temperature_2m",
                         "relative_humidity_2m", "us_aqi", "pm2_5", "pm10", "msfl_code",
                         "concentracion", "year", "month", "quincena")


# ---------------------------------------------------------------- particulates


def particulates_top(measurements: DataFrame, codes: tuple[str, ...] = PARTICULATE_CODES,
                     limit: int = 20) -> DataFrame:
    """Municipality x department x pollutant by mean concentration (long form), top ``limit``."""
    rows = filter_pollutants(measurements, codes).where(F.col("med_concentracion_estandar").isNotNull())
    x = F.col("med_concentracion_estandar")
    out = rows.groupBy("municipio", "departamento", "msfl_code").agg(
        F.avg(x).alias("avg_contaminacion"),
        F.max(x).alias("pico_contaminacion"),
        F.count(F.lit(1)).alias("n_mediciones"))
    return top_k(out, "avg_contaminacion", limit, ["municipio", "departamento", "msfl_code"])


def particulates_wide_top(raw: DataFrame, min_pm25_lines: int = 100, limit: int = 20) -> DataFrame:
    """Municipalities by mean PM2.5 beside PM10 (wide form), from the raw export.

    Counts include lines whose concentration does not parse; means skip them. Municipalities
    with ``min_pm25_lines`` PM2.5 lines or fewer are left out.
    """
    rows = filter_pollutants(raw, ("PM2.5", "PM10")).select(
        "municipio", "departamento", "msfl_code",
        parse_grouped_number("med_concentracion_estandar").alias("concentracion"))
    code, x = F.col("msfl_code"), F.col("concentracion")
    out = rows.groupBy("municipio", "departamento").agg(
        F.avg(F.when(code == "PM2.5", x)).alias("avg_pm25"),
        F.avg(F.when(code == "PM10", x)).alias("avg_pm10"),
        F.count_if(code == "PM2.5").alias("n_pm25"),
        F.count_if(code == "PM10").alias("n_pm10"))
    return top_k(out.where(F.col("n_pm25") > min_pm25_lines), "avg_pm25", limit,
                 ["municipio", "departamento"])


# ---------------------------------------------------------------- the same results in plain SQL
# DuckDB statements over the base tables, used by the tests to check the DataFrame plans.

# White space stripped at both ends, as strip_ws does.
_TRIM = "regexp_replace({x}, '^[\\s\\p{{Z}}\\x0B\\x85]+|[\\s\\p{{Z}}\\x0B\\x85]+$', '', 'g')"
_INT = ("CASE WHEN regexp_matches(" + _TRIM + ", '^[+-]?[0-9]+$') "
        "THEN TRY_CAST(" + _TRIM + " AS INTEGER) END")
_DEC = ("CASE WHEN regexp_matches(" + _TRIM + ", '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
        "THEN TRY_CAST(" + _TRIM + " AS DOUBLE) END")
_EXPORT_TS = "try_strptime({x}, '%Y %b %d %I:%M:%S %p')"


def _typed_select_sql() -> str:
    typed = {
        "estacion_id": _INT.format(x="estacion_id"),
        "med_concentracion_estandar": _DEC.format(x="replace(med_concentracion_estandar, ',', '')"),
        "med_fecha_inicio": _EXPORT_TS.format(x="med_fecha_inicio"),
        "med_fecha_final": _EXPORT_TS.format(x="med_fecha_final"),
        "latitud": _DEC.format(x="latitud"), "longitud": _DEC.format(x="longitud"),
        "altitud": _DEC.format(x="altitud"), "duracion": _INT.format(x="duracion"),
        "codigo_departamento": _INT.format(x="codigo_departamento"),
    }
    cols = ",\n  ".join(f"{typed[c]} AS {c}" if c in typed else c for c in MEASUREMENT_COLUMNS)
    return f"SELECT\n  {cols}\nFROM medicion_raw"


TYPED_PROJECTION_SQL = _typed_select_sql()

PARTICULATES_TOP_SQL = f"""
WITH m AS ({TYPED_PROJECTION_SQL})
SELECT municipio, departamento, msfl_code, avg(med_concentracion_estandar) AS avg_contaminacion,
       max(med_concentracion_estandar) AS pico_contaminacion, count(*) AS n_mediciones
FROM m
WHERE msfl_code IN ('PM2.5', 'PM10') AND med_concentracion_estandar IS NOT NULL
GROUP BY 1, 2, 3
ORDER BY avg_contaminacion DESC, municipio NULLS FIRST, departamento NULLS FIRST,
         msfl_code NULLS FIRST
LIMIT 20
"""

PARTICULATES_WIDE_TOP_SQL = f"""
WITH m AS (
  SELECT municipio, departamento, msfl_code,
         {_DEC.format(x="replace(med_concentracion_estandar, ',', '')")} AS c
  FROM medicion_raw WHERE msfl_code IN ('PM2.5', 'PM10'))
SELECT municipio, departamento,
       avg(CASE WHEN msfl_code = 'PM2.5' THEN c END) AS avg_pm25,
       avg(CASE WHEN msfl_code = 'PM10' THEN c END) AS avg_pm10,
       count(*) FILTER (WHERE msfl_code = 'PM2.5') AS n_pm25,
       count(*) FILTER (WHERE msfl_code = 'PM10') AS n_pm10
FROM m GROUP BY 1, 2
HAVING count(*) FILTER (WHERE msfl_code = 'PM2.5') > 100
ORDER BY avg_pm25 DESC NULLS LAST, municipio NULLS FIRST, departamento NULLS FIRST
LIMIT 20
"""

PARTICULATE_LINES_SQL = "SELECT * FROM medicion_raw WHERE msfl_code IN ('PM2.5', 'PM10')"

PARSE_EXPORT_TIMESTAMPS_SQL = f"""
SELECT med_fecha_inicio AS fecha_text, {_EXPORT_TS.format(x="med_fecha_inicio")} AS med_fecha_inicio
FROM medicion_raw
"""

PARSE_GROUPED_NUMBERS_SQL = f"""
SELECT med_concentracion_estandar AS concentracion_text,
       {_DEC.format(x="replace(med_concentracion_estandar, ',', '')")} AS concentracion
FROM medicion_raw
"""

HOURLY_CONCENTRATION_SQL = f"""
WITH m AS ({TYPED_PROJECTION_SQL})
SELECT estacion_id, msfl_code, date_trunc('hour', med_fecha_inicio) AS hour_ts,
       avg(med_concentracion_estandar) AS concentracion
FROM m GROUP BY 1, 2, 3
"""

TRUNCATE_TO_HOUR_SQL = f"""
WITH m AS ({TYPED_PROJECTION_SQL})
SELECT med_fecha_inicio, date_trunc('hour', med_fecha_inicio) AS hour_ts FROM m
"""

JOIN_HOURLY_MEASUREMENTS_SQL = f"""
WITH h AS ({HOURLY_CONCENTRATION_SQL})
SELECT w.estacion_id, date_trunc('hour', w.timestamp) AS hour_ts, w.apparent_temperature,
       w.temperature_2m, w.relative_humidity_2m, w.us_aqi, w.pm2_5, w.pm10, h.msfl_code,
       h.concentracion, w.year, w.month,
       CASE WHEN w.day <= 15 THEN '1ra_quincena' ELSE '2da_quincena' END AS quincena
FROM meteo_hourly w
LEFT JOIN h ON h.estacion_id = w.estacion_id AND h.hour_ts = date_trunc('hour', w.timestamp)
"""


def measurement_weather_coverage(meteo: DataFrame, hourly: DataFrame) -> DataFrame:
    """Per station and pollutant: measured hours, those with a stored weather hour, and the share.

    ``hourly`` is ``hourly_concentration``. The weather side is reduced to distinct
    station-hours before the left join, so repeated weather rows do not inflate the counts.
    """
    weather_hours = meteo.select("estacion_id", truncate_to_hour("timestamp").alias("hour_ts")) \
        .distinct().withColumn("has_weather", F.lit(True))
    measured = hourly.where(F.col("hour_ts").isNotNull()) \
        .select("estacion_id", "msfl_code", "hour_ts").distinct()
    joined = measured.join(weather_hours, ["estacion_id", "hour_ts"], "left")
    out = joined.groupBy("estacion_id", "msfl_code").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.count_if(F.col("has_weather")).alias("n_with_weather"))
    return out.withColumn("share_with_weather", F.col("n_with_weather") / F.col("n_hours"))


MEASUREMENT_WEATHER_COVERAGE_SQL = f"""
WITH h AS ({HOURLY_CONCENTRATION_SQL}),
m AS (SELECT DISTINCT estacion_id, msfl_code, hour_ts FROM h WHERE hour_ts IS NOT NULL),
w AS (SELECT DISTINCT estacion_id, date_trunc('hour', timestamp) AS hour_ts FROM meteo_hourly)
SELECT m.estacion_id, m.msfl_code, count(*) AS n_hours,
       count(w.hour_ts) AS n_with_weather, count(w.hour_ts) / count(*) AS share_with_weather
FROM m LEFT JOIN w ON w.estacion_id = m.estacion_id AND w.hour_ts = m.hour_ts
GROUP BY m.estacion_id, m.msfl_code
"""
