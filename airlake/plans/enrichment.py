"""The enrichment job: backfill hourly weather and air quality for every station.

One batch plan: station catalog -> date range -> three-month chunks -> chunks with a missing
station-month -> fetch both endpoints -> the latest entry of each hour asked for -> the stored
schema -> append only station-months the hourly table does not hold. Fetched responses are
checkpointed at once, so a lost executor or a second action never calls the service again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.functions.temporal import parse_iso_hour
from airlake.operators import meteo_tables, payloads, stations
from airlake.schemas import AIR_QUALITY_VARIABLES, METEO_COLUMNS, METEO_HOURLY
from airlake.sinks import parquet as sinks
from airlake.sources.lake import path_exists

Fetcher = Callable[[DataFrame], DataFrame]
ENDPOINTS = ["weather", "air_quality"]


def _stored(spark: SparkSession, hourly_path: str) -> DataFrame:
    if path_exists(spark, hourly_path):
        return sinks.read_hourly(spark, hourly_path)
    return spark.createDataFrame([], METEO_HOURLY)


def _fetched_rows(chunks: DataFrame, catalog: DataFrame, fetcher: Fetcher) -> DataFrame:
    """Hourly rows for the dates of ``chunks``, after one request per chunk and endpoint.

    Responses may hold other hours too; only those on the dates asked for count.
    """
    located = chunks.join(catalog.select("estacion_id", F.col("latitud").alias("lat"),
                                         F.col("longitud").alias("lon")), "estacion_id")
    requests = located.withColumn("endpoint", F.explode(F.array(*[F.lit(e) for e in ENDPOINTS]))).checkpoint(eager=True)
    responses = fetcher(requests).checkpoint(eager=True)
    asked = chunks.select("estacion_id", F.explode(F.sequence("chunk_start", "chunk_end")).alias("date")).distinct()
    entries = payloads.explode_hourly_json(responses, payloads.HOUR_KEYS)
    return payloads.station_hours(
        entries.withColumn("date", F.to_date(parse_iso_hour("time"))).join(asked, ["estacion_id", "date"], "left_semi"), catalog)


def incremental_enrichment(spark: SparkSession, measurements: DataFrame, hourly_path: str,
                           fetcher: Fetcher, today: dt.date | None = None,
                           date_start: dt.date | None = None,
                           date_end: dt.date | None = None) -> DataFrame:
    """Fetch and append the station-months missing from the hourly table; return the rows added.

    ``measurements`` is the typed measurements table. A rerun finds every fetched month stored
    and adds nothing.
    """
    catalog = stations.station_catalog(measurements).checkpoint(eager=True)
    row = stations.resolve_date_range(catalog, today, date_start, date_end).first()
    chunks = stations.date_chunks(catalog, row["start_date"], row["end_date"])
    pending = stations.pending_chunks(chunks, _stored(spark, hourly_path))
    return sinks.append_missing_station_months(spark, _fetched_rows(pending, catalog, fetcher), hourly_path)


def refresh_partial_months(spark: SparkSession, measurements: DataFrame, hourly_path: str,
                           fetcher: Fetcher, today: dt.date | None = None) -> DataFrame:
    """Re-fetch station-months stored only in part and replace those that gain hours.

    Each partial month is asked for from its first day to its last, or to yesterday. A replaced
    month has one row per hour: the fetched one, with the stored air quality where the fetch has
    none, or the stored one where the fetch lacks the hour. So no stored hour or value is lost, and
    a failed fetch changes nothing. Complete months are never touched. Returns the rows written.
    """
    catalog = stations.station_catalog(measurements).checkpoint(eager=True)
    hourly = sinks.read_hourly(spark, hourly_path)
    first = F.make_date("year", "month", F.lit(1))
    yesterday = F.date_sub(F.current_date() if today is None else F.lit(today), 1)
    partial = (meteo_tables.partition_completeness(hourly).where(~F.col("complete"))
               .select(*sinks.STATION_MONTH, "n_hours", first.alias("chunk_start"), F.least(F.last_day(first), yesterday).alias("chunk_end"))
               .where("chunk_start <= chunk_end").checkpoint(eager=True))
    fetched = _fetched_rows(partial.select("estacion_id", "chunk_start", "chunk_end"), catalog, fetcher)
    stored = meteo_tables.station_hour_dedup(hourly.join(partial, sinks.STATION_MONTH, "left_semi"))
    hour = ["estacion_id", "timestamp"]
    both = fetched.withColumn("new", F.struct(*METEO_COLUMNS)).select(*hour, "new").join(
        stored.withColumn("old", F.struct(*METEO_COLUMNS)).select(*hour, "old"), hour, "full")
    no_air = F.coalesce(*[F.col("new")[v].cast("double") for v in AIR_QUALITY_VARIABLES]).isNull()
    merged = both.select(*[
        (F.when(F.col("new").isNull() | no_air, F.col("old")[c]).otherwise(F.col("new")[c]) if c in AIR_QUALITY_VARIABLES
         else F.when(F.col("new").isNull(), F.col("old")[c]).otherwise(F.col("new")[c])).alias(c) for c in METEO_COLUMNS])
    gained = (merged.groupBy(*sinks.STATION_MONTH).agg(F.count(F.lit(1)).alias("hours")).join(partial, sinks.STATION_MONTH)
              .where("hours > n_hours").select(*sinks.STATION_MONTH))
    out = merged.join(gained, sinks.STATION_MONTH, "left_semi").select(*METEO_COLUMNS).checkpoint(eager=True)
    if not out.isEmpty():
        sinks.replace_station_months(out, hourly_path)
    return out
