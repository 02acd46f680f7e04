"""Table schemas of the lake, as Spark ``StructType``s.

Column names are Spanish because they are the agency export's data contract.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DoubleType, FloatType, IntegerType, LongType,
                               ShortType, StringType, StructField, StructType,
                               TimestampNTZType)

# The 18 columns of the measurement export, in export order.
MEASUREMENT_COLUMNS = [
    "estacion_id", "nombre_fgda", "nombre_est", "msfl_code", "med_concentracion_estandar",
    "med_fecha_inicio", "med_fecha_final", "latitud", "longitud", "altitud", "nombre_unidad",
    "sigla_unidad", "duracion", "codigo_departamento", "departamento", "codigo_municipio",
    "municipio", "tipo_estacion",
]

# Raw export: every column is text.
RAW_MEASUREMENTS = StructType([StructField(c, StringType(), True) for c in MEASUREMENT_COLUMNS])

# How the loader cleans each column ("text", "decimal", "integer", "timestamp").
LOADER_KINDS = {
    "estacion_id": "text", "nombre_fgda": "text", "nombre_est": "text", "msfl_code": "text",
    "med_concentracion_estandar": "decimal", "med_fecha_inicio": "timestamp",
    "med_fecha_final": "timestamp", "latitud": "decimal", "longitud": "decimal",
    "altitud": "decimal", "nombre_unidad": "text", "sigla_unidad": "text", "duracion": "integer",
    "codigo_departamento": "text", "departamento": "text", "codigo_municipio": "text",
    "municipio": "text", "tipo_estacion": "text",
}

# Typed measurements of the lake (the typed projection of the export).
_TYPED = {
    "estacion_id": IntegerType(), "med_concentracion_estandar": DoubleType(),
    "med_fecha_inicio": TimestampNTZType(), "med_fecha_final": TimestampNTZType(),
    "latitud": DoubleType(), "longitud": DoubleType(), "altitud": DoubleType(),
    "duracion": IntegerType(), "codigo_departamento": IntegerType(),
}
MEASUREMENTS = StructType([StructField(c, _TYPED.get(c, StringType()), True) for c in MEASUREMENT_COLUMNS])

# Hourly weather and air quality per station: 17 data columns plus year, month and the station.
METEO_HOURLY = StructType([
    StructField("estacion_id", IntegerType(), True),
    StructField("timestamp", TimestampNTZType(), True),
    StructField("year", IntegerType(), True),
    StructField("month", IntegerType(), True),
    StructField("day", IntegerType(), True),
    StructField("temperature_2m", FloatType(), True),
    StructField("apparent_temperature", FloatType(), True),
    StructField("relative_humidity_2m", FloatType(), True),
    StructField("wind_speed_10m", FloatType(), True),
    StructField("precipitation", FloatType(), True),
    StructField("weather_code", ShortType(), True),
    StructField("pm10", FloatType(), True),
    StructField("pm2_5", FloatType(), True),
    StructField("carbon_monoxide", FloatType(), True),
    StructField("nitrogen_dioxide", FloatType(), True),
    StructField("sulphur_dioxide", FloatType(), True),
    StructField("ozone", FloatType(), True),
    StructField("us_aqi", ShortType(), True),
    StructField("lat", DoubleType(), True),
    StructField("lon", DoubleType(), True),
])
METEO_COLUMNS = [f.name for f in METEO_HOURLY.fields]

# Hourly variables requested from the weather API, per endpoint.
WEATHER_VARIABLES = ["temperature_2m", "apparent_temperature", "relative_humidity_2m",
                     "wind_speed_10m", "precipitation", "weather_code"]
AIR_QUALITY_VARIABLES = ["pm10", "pm2_5", "carbon_monoxide", "nitrogen_dioxide",
                         "sulphur_dioxide", "ozone", "us_aqi"]

# Log of API responses.
API_PAYLOADS = StructType([
    StructField("request_id", LongType(), True),
    StructField("estacion_id", IntegerType(), True),
    StructField("endpoint", StringType(), True),
    StructField("chunk_start", DateType(), True),
    StructField("chunk_end", DateType(), True),
    StructField("attempt", IntegerType(), True),
    StructField("requested_at", TimestampNTZType(), True),
    StructField("status", IntegerType(), True),
    StructField("body", StringType(), True),
])
