"""Weather-API responses: parsing, alignment, typing and outcome reporting.

Response bodies are JSON documents with parallel arrays under ``hourly``. They are parsed by
``from_json`` against a fixed schema that names only the needed fields, then expanded with
``posexplode`` on the time array and ``get`` on every variable array, so a short array or a
missing variable nulls only its own cells. No Python touches the bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from airlake.functions.temporal import parse_iso_hour
from airlake.operators.stations import STATION_CATALOG_SQL
from airlake.schemas import AIR_QUALITY_VARIABLES, METEO_HOURLY, WEATHER_VARIABLES

HOURLY_VARIABLES = WEATHER_VARIABLES + AIR_QUALITY_VARIABLES

# Only the fields the lake uses; everything else in a body is skipped by the parser.
BODY_SCHEMA = StructType([
    StructField("hourly", StructType(
        [StructField("time", ArrayType(StringType()), True)]
        + [StructField(v, ArrayType(DoubleType()), True) for v in HOURLY_VARIABLES]), True),
])


def successful(payloads: DataFrame) -> DataFrame:
    """Responses with status 200 and a body."""
    return payloads.where((F.col("status") == 200) & F.col("body").isNotNull())


def explode_hourly_json(payloads: DataFrame, keys: tuple[str, ...] = ("request_id", "endpoint")) -> DataFrame:
    """One row per entry of each successful body's ``hourly.time``, with all 13 variables.

    ``keys`` are carried from the payload row. Bodies without ``hourly`` or not valid JSON give
    no rows; a variable absent from a body, or shorter than ``time``, gives NULL cells.
    """
    # As an entry of an array, a body with text after its end is not valid either.
    listed = F.concat(F.lit("["), "body", F.lit("]"))
    bodies = F.from_json(listed, ArrayType(BODY_SCHEMA))
    # Behind a generator the parsed body is a value, not an expression that filter and projection each compute.
    parsed = successful(payloads).where(F.try_parse_json(listed).isNotNull()).select(*keys, F.explode(F.array(bodies)).alias("b")) \
        .where(F.size("b") == 1).select(*keys, F.col("b")[0]["hourly"].alias("h"))
    rows = parsed.select(*keys, "h", F.posexplode(F.col("h")["time"]).alias("pos", "time"))
    return rows.select(*keys, "pos", "time",
                       *[F.get(F.col("h")[v], F.col("pos")).alias(v) for v in HOURLY_VARIABLES])


def calendar_parts(hourly: DataFrame) -> DataFrame:
    """Hour text parsed to a zoneless timestamp, with its year, month and day."""
    ts = parse_iso_hour("time")
    return hourly.select("request_id", "pos", ts.alias("timestamp")).select(
        "request_id", "pos", "timestamp", F.year("timestamp").alias("year"),
        F.month("timestamp").alias("month"), F.dayofmonth("timestamp").alias("day"))


CHUNK_KEY = ["estacion_id", "chunk_start", "chunk_end"]


def latest_success(payloads: DataFrame, endpoint: str) -> DataFrame:
    """Per chunk, the latest status-200 response of ``endpoint`` (latest arrival, then highest id).

    Picks the winning request id with a small aggregate first, then semi-joins the bodies, so
    the large bodies cross the network once.
    """
    ok = payloads.where((F.col("status") == 200) & (F.col("endpoint") == endpoint))
    winners = ok.groupBy(*CHUNK_KEY).agg(
        F.max_by("request_id", F.struct("requested_at", "request_id")).alias("request_id"))
    return ok.join(winners.select("request_id"), "request_id", "left_semi")


def align_responses(responses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Align each chunk's weather and air-quality responses hour by hour, keeping weather hours.

    ``responses`` holds at most one status-200 row per chunk and endpoint (as ``latest_success``
    gives). Air-quality values come from the entry with the same time text; when a time repeats
    the last position wins. The station's id and coordinates come from the catalog, not the
    body.
    """
    keys = ("request_id", "requested_at", *CHUNK_KEY)
    ok = responses.where(F.col("status") == 200)
    weather = explode_hourly_json(ok.where(F.col("endpoint") == "weather"), keys)
    air = explode_hourly_json(ok.where(F.col("endpoint") == "air_quality"), keys)
    air_last = air.groupBy(*CHUNK_KEY, "time").agg(
        F.max_by(F.struct(*AIR_QUALITY_VARIABLES), F.col("pos")).alias("aq"))
    w = weather.select(*CHUNK_KEY, "time", *WEATHER_VARIABLES)
    joined = w.join(air_last, [*CHUNK_KEY, "time"], "left")
    located = joined.join(catalog.select("estacion_id", F.col("latitud").alias("lat"),
                                         F.col("longitud").alias("lon")), "estacion_id", "inner")
    return located.select("estacion_id", "time", *WEATHER_VARIABLES,
                          *[F.col("aq")[v].alias(v) for v in AIR_QUALITY_VARIABLES], "lat", "lon")


def join_weather_air_quality(payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per chunk, the latest successful weather and air-quality responses, aligned by hour."""
    latest = latest_success(payloads, "weather").unionByName(latest_success(payloads, "air_quality"))
    return align_responses(latest, catalog)


def enforce_meteo_schema(aligned: DataFrame, *also: str) -> DataFrame:
    """Narrow aligned rows to the stored 20-column hourly schema, followed by the columns ``also``.

    Measures become the nearest FLOAT; weather_code and us_aqi are truncated toward zero and a
    value outside the SMALLINT range nulls only that cell.
    """
    ts = parse_iso_hour("time")
    exprs = {
        "estacion_id": F.col("estacion_id").cast("int"),
        "timestamp": ts,
        "year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts),
        "lat": F.col("lat").cast("double"), "lon": F.col("lon").cast("double"),
    }
    out = []
    for field in METEO_HOURLY.fields:
        name = field.name
        if name in exprs:
            out.append(exprs[name].alias(name))
        elif name in ("weather_code", "us_aqi"):
            out.append(F.col(name).cast("double").try_cast("smallint").alias(name))
        else:
            out.append(F.col(name).cast("double").cast("float").alias(name))
    return aligned.select(*out, *also)


HOUR_KEYS = ("estacion_id", "endpoint", "requested_at", "request_id")


def station_hours(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """The stored hourly rows that the hour entries of any number of responses give.

    ``entries`` is ``explode_hourly_json`` with ``HOUR_KEYS``. Weather and air quality of a
    station-hour each come from the last-arrived body that holds the hour, and in it from the last
    position, whatever range the body was asked for. Hours without weather, unreadable times and
    stations absent from the catalog give no rows. The result depends on the entries alone, not on
    how they were batched, and repeated entries change nothing.
    """
    def latest(endpoint: str, variables: list[str]) -> DataFrame:
        held = entries.where((F.col("endpoint") == endpoint) & parse_iso_hour("time").isNotNull())
        return held.groupBy("estacion_id", "time").agg(F.max_by(
            F.struct(*variables), F.struct("requested_at", "request_id", "pos")).alias(endpoint))

    located = catalog.select("estacion_id", F.col("latitud").alias("lat"), F.col("longitud").alias("lon"))
    joined = latest("weather", WEATHER_VARIABLES).join(
        latest("air_quality", AIR_QUALITY_VARIABLES), ["estacion_id", "time"], "left").join(located, "estacion_id")
    return enforce_meteo_schema(joined.select("estacion_id", "time", "weather.*", *[
        F.col("air_quality")[v].alias(v) for v in AIR_QUALITY_VARIABLES], "lat", "lon"))


def call_report(payloads: DataFrame, max_attempts: int = 5, base_delay: float = 60.0) -> DataFrame:
    """Each logged call with its status, outcome and the seconds a client waits before the next try.

    Only rate-limited calls are tried again, up to ``max_attempts``, and each wait is twice the last.
    """
    limited = F.col("status") == 429
    again = limited & (F.col("attempt") < max_attempts)
    outcome = (F.when((F.col("status") == 200) & F.col("body").isNotNull(), "fetched").when(again, "retry")
               .when(limited, "gave up").otherwise("failed"))
    return payloads.select(
        "request_id", "estacion_id", "endpoint", "chunk_start", "chunk_end", "attempt", "requested_at", "status",
        outcome.alias("outcome"), F.when(again, base_delay * F.pow(F.lit(2.0), F.col("attempt") - 1)).otherwise(0.0).alias("wait_s"))


def fetch_outcome_report(payloads: DataFrame) -> DataFrame:
    """Per station chunk and endpoint: requests, rate limits, failures, success and last status."""
    status = F.col("status")
    return payloads.groupBy("estacion_id", "endpoint", "chunk_start", "chunk_end").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(status == 429).alias("n_rate_limited"),
        F.count_if(~status.isin(200, 429)).alias("n_failed"),
        F.coalesce(F.bool_or(status == 200), F.lit(False)).alias("succeeded"),
        F.max_by("status", F.struct("requested_at", "request_id")).alias("last_status"))


# ---------------------------------------------------------------- the same results in plain SQL

_JSON_SHAPE = ('{"hourly": {"time": ["VARCHAR"], '
               + ", ".join(f'"{v}": ["DOUBLE"]' for v in HOURLY_VARIABLES) + "}}")


def _explode_sql(source: str, keys: list[str]) -> str:
    """One row per hour entry of each status-200 body in relation ``source``."""
    k = ", ".join(keys)
    values = ", ".join(f"j.hourly.{v}[i] AS {v}" for v in HOURLY_VARIABLES)
    return f"""
SELECT {k}, CAST(i - 1 AS INTEGER) AS pos, j.hourly.time[i] AS time, {values}
FROM (SELECT {k}, json_transform(body, '{_JSON_SHAPE}') AS j
      FROM {source} WHERE status = 200 AND body IS NOT NULL AND json_valid(body)) t,
     LATERAL (SELECT unnest(range(1, len(j.hourly.time) + 1)) AS i) r
"""


EXPLODE_HOURLY_JSON_SQL = _explode_sql("api_payloads", ["request_id", "endpoint"])

_ISO_HOUR = ("CASE WHEN regexp_matches(time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$') "
             "THEN try_strptime(time, '%Y-%m-%dT%H:%M') END")

CALENDAR_PARTS_SQL = f"""
WITH e AS ({EXPLODE_HOURLY_JSON_SQL}), t AS (SELECT request_id, pos, {_ISO_HOUR} AS ts FROM e)
SELECT request_id, pos, ts AS timestamp, year(ts) AS year, month(ts) AS month, day(ts) AS day FROM t
"""


def _join_weather_air_quality_sql() -> str:
    keys = ["request_id", *CHUNK_KEY]
    chunk = ", ".join(CHUNK_KEY)
    on_chunk = " AND ".join(f"a.{c} = w.{c}" for c in CHUNK_KEY)
    wv = ", ".join(f"w.{v}" for v in WEATHER_VARIABLES)
    av = ", ".join(f"a.{v}" for v in AIR_QUALITY_VARIABLES)
    return f"""
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY {chunk}, endpoint
                               ORDER BY requested_at DESC, request_id DESC) AS rn
  FROM api_payloads WHERE status = 200),
lw AS (SELECT * FROM latest WHERE rn = 1 AND endpoint = 'weather'),
la AS (SELECT * FROM latest WHERE rn = 1 AND endpoint = 'air_quality'),
w AS ({_explode_sql("lw", keys)}),
a0 AS ({_explode_sql("la", keys)}),
a AS (SELECT *, row_number() OVER (PARTITION BY {chunk}, time ORDER BY pos DESC) AS rk FROM a0),
cat AS ({STATION_CATALOG_SQL})
SELECT w.estacion_id, w.time, {wv}, {av}, cat.latitud AS lat, cat.longitud AS lon
FROM w LEFT JOIN a ON a.rk = 1 AND {on_chunk} AND a.time = w.time
JOIN cat ON cat.estacion_id = w.estacion_id
"""


JOIN_WEATHER_AIR_QUALITY_SQL = _join_weather_air_quality_sql()


def _enforce_meteo_schema_sql() -> str:
    cols = []
    for f in METEO_HOURLY.fields:
        n = f.name
        if n == "timestamp":
            cols.append("ts AS timestamp")
        elif n in ("year", "month", "day"):
            cols.append(f"{n}(ts) AS {n}")
        elif n in ("estacion_id", "lat", "lon"):
            cols.append(n)
        elif n in ("weather_code", "us_aqi"):
            cols.append(f"TRY_CAST(trunc({n}) AS SMALLINT) AS {n}")
        else:
            cols.append(f"CAST({n} AS FLOAT) AS {n}")
    return f"""
WITH j AS ({JOIN_WEATHER_AIR_QUALITY_SQL}), t AS (SELECT *, {_ISO_HOUR} AS ts FROM j)
SELECT {", ".join(cols)} FROM t
"""


ENFORCE_METEO_SCHEMA_SQL = _enforce_meteo_schema_sql()

FETCH_OUTCOME_REPORT_SQL = """
SELECT estacion_id, endpoint, chunk_start, chunk_end, count(*) AS n_requests,
       count(*) FILTER (WHERE status = 429) AS n_rate_limited,
       count(*) FILTER (WHERE status NOT IN (200, 429)) AS n_failed,
       coalesce(bool_or(status = 200), false) AS succeeded,
       (array_agg(status ORDER BY requested_at DESC, request_id DESC))[1] AS last_status
FROM api_payloads GROUP BY estacion_id, endpoint, chunk_start, chunk_end
"""
