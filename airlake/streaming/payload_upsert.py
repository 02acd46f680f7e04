"""Keep the hourly table current while weather-API responses arrive.

The response log is read as a stream. Each micro-batch is merged into the stored hourly table by station and
hour, and only the station-months that it touches are written again. Beside its values every stored hour
keeps when the weather and the air quality in it arrived, so the later response wins whatever the order, and a
batch that runs again after a failure changes nothing.

Air quality can arrive before the weather of the same hour. Such hours wait in a table of their own, since
the hourly table holds weather hours only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from airlake.functions.temporal import parse_iso_hour
from airlake.operators.payloads import HOUR_KEYS, enforce_meteo_schema, explode_hourly_json
from airlake.schemas import AIR_QUALITY_VARIABLES, API_PAYLOADS, METEO_COLUMNS, METEO_HOURLY, WEATHER_VARIABLES
from airlake.sinks.parquet import STATION_MONTH, replace_station_months
from airlake.sources.lake import checkpointed, path_exists

# When each half of an hour's values arrived: the order in which responses count.
ARRIVALS = {"weather_arrival": WEATHER_VARIABLES, "air_quality_arrival": AIR_QUALITY_VARIABLES}
_ARRIVAL = StructType([API_PAYLOADS["requested_at"], API_PAYLOADS["request_id"]])
STORED = StructType([*METEO_HOURLY.fields, *[StructField(half, _ARRIVAL) for half in ARRIVALS]])


def _latest(rows: DataFrame, by: list[str], order: dict[str, Column]) -> DataFrame:
    """One row for each ``by``, with each half of the values from the row where its ``order`` is highest."""
    best = rows.groupBy(*by).agg(*[F.max_by(F.struct(*ARRIVALS[half], half), order[half]).alias(f"of_{half}") for half in ARRIVALS])
    return best.select(*by, *[f"of_{half}.*" for half in ARRIVALS])


def batch_hours(batch: DataFrame, catalog: DataFrame) -> DataFrame:
    """The station-hours in a batch's successful responses, typed as stored; a repeated time keeps its last place."""
    arrival = F.struct("requested_at", "request_id")
    entries = explode_hourly_json(batch, HOUR_KEYS).filter(parse_iso_hour("time").isNotNull()).withColumns(
        {f"{e}_arrival": F.when(F.col("endpoint") == e, arrival) for e in ("weather", "air_quality")})
    order = {half: F.when(F.col(half).isNotNull(), F.struct(half, "pos")) for half in ARRIVALS}
    located = catalog.select("estacion_id", F.col("latitud").alias("lat"), F.col("longitud").alias("lon"))
    return enforce_meteo_schema(_latest(entries, ["estacion_id", "time"], order).join(located, "estacion_id"), *ARRIVALS)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], STORED)


def merge_batch(batch: DataFrame, table_path: str, waiting_path: str, catalog: DataFrame) -> None:
    """Merge one batch of responses into the hourly table."""
    spark = batch.sparkSession
    new = checkpointed(batch_hours(batch, catalog))
    months = new.select("year", "month").distinct().collect()  # calendar months, so their number is bounded
    if not months:
        return
    touched = F.concat_ws("-", "year", "month").isin([f"{m.year}-{m.month}" for m in months])
    stations = new.select(*STATION_MONTH).distinct()
    known = _stored(spark, table_path).unionByName(_stored(spark, waiting_path)).filter(touched).join(stations, STATION_MONTH, "left_semi")
    hour = ["estacion_id", "timestamp", "year", "month", "day", "lat", "lon"]
    # Stations may have moved in the catalog since; the new place holds for the whole hour.
    places = catalog.select("estacion_id", F.col("latitud").alias("lat"), F.col("longitud").alias("lon"))
    rows = known.drop("lat", "lon").join(places, "estacion_id").unionByName(new)
    merged = checkpointed(_latest(rows, hour, {half: F.col(half) for half in ARRIVALS}).select(*STORED.names))
    complete = F.col("weather_arrival").isNotNull()
    for part, path in ((merged.filter(complete), table_path), (merged.filter(~complete), waiting_path)):
        if not part.isEmpty():
            replace_station_months(part, path)


def start_payload_enrichment(spark: SparkSession, payload_dir: str, table_path: str, waiting_path: str, checkpoint_path: str,
                             catalog: DataFrame, files_per_batch: int = 100, available_now: bool = True) -> StreamingQuery:
    """Start (or resume) the stream from the response files under ``payload_dir``.

    ``catalog`` gives the stations' coordinates; hours of stations that it lacks are left out.
    """
    stream = (spark.readStream.schema(API_PAYLOADS).option("maxFilesPerTrigger", files_per_batch)
              .parquet(payload_dir))
    writer = (stream.writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda batch, _: merge_batch(batch, table_path, waiting_path, catalog)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_enriched(spark: SparkSession, table_path: str) -> DataFrame:
    """The hourly table in the lake's 20 columns; empty until a response has succeeded."""
    return _stored(spark, table_path).select(*METEO_COLUMNS)
