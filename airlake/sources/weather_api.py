"""Fetching hourly series from the weather API, one request per station chunk and endpoint.

Requests are rows (estacion_id, lat, lon, endpoint, chunk_start, chunk_end). A fetcher turns
them into response rows shaped like the response log (request_id, estacion_id, endpoint,
chunk_start, chunk_end, attempt, requested_at, status, body). Two fetchers exist:

* ``http_fetcher``: calls the service from the executors, inside ``mapInPandas``, so requests
  are spread over tasks by ``repartition``. Rate-limited calls (HTTP 429) are retried up to
  ``max_attempts`` times, waiting ``base_delay * 2**n`` seconds plus up to ``jitter`` seconds;
  any other error, or running out of attempts, gives a row with that status and no body.
* ``replay_fetcher``: the same client, answered from a log of earlier responses instead of the service.
"""

from __future__ import annotations

import datetime as dt
import math
import random
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.functions.temporal import parse_iso_hour
from airlake.operators.payloads import HOUR_KEYS, HOURLY_VARIABLES, explode_hourly_json
from airlake.schemas import AIR_QUALITY_VARIABLES, WEATHER_VARIABLES

# Service endpoints and the hourly variables asked of each.
ENDPOINTS = {
    "weather": ("https://archive-api.open-meteo.com/v1/archive", WEATHER_VARIABLES),
    "air_quality": ("https://air-quality-api.open-meteo.com/v1/air-quality", AIR_QUALITY_VARIABLES),
}
# Series are asked in the stations' local zone, wind in m/s.
TIMEZONE = "America/Bogota"
WIND_UNIT = "ms"
RATE_LIMITED = 429

RESPONSE_SCHEMA = ("request_id BIGINT, estacion_id INT, endpoint STRING, chunk_start DATE, "
                   "chunk_end DATE, attempt INT, requested_at TIMESTAMP_NTZ, status INT, "
                   "body STRING, waited_s DOUBLE")

# A transport takes a request, with the columns of its row as attributes, and returns (HTTP status, body text).
Transport = Callable[[Any], tuple[int, str | None]]
REQUEST_KEY = ["estacion_id", "endpoint", "chunk_start", "chunk_end"]


def urllib_transport(timeout: float = 60.0) -> Transport:
    """The public service over HTTPS."""
    def call(request):
        url, variables = ENDPOINTS[request.endpoint]
        query = {"latitude": request.lat, "longitude": request.lon, "start_date": str(request.chunk_start),
                 "end_date": str(request.chunk_end), "hourly": ",".join(variables), "timezone": TIMEZONE}
        if request.endpoint == "weather":
            query["wind_speed_unit"] = WIND_UNIT
        try:
            with urllib.request.urlopen(f"{url}?{urllib.parse.urlencode(query)}", timeout=timeout) as r:
                return r.status, r.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as e:
            return e.code, None
        except OSError:
            return 0, None
    return call


def paced(transport: Transport, seconds: float, sleep: Callable[[float], None] = time.sleep,
          clock: Callable[[], float] = time.monotonic) -> Transport:
    """The transport, with each call at least so many seconds after the one before."""
    last = -math.inf

    def call(request):
        nonlocal last
        if (wait := last + seconds - clock()) > 0:
            sleep(wait)
        last = clock()
        return transport(request)
    return call


def fetch_with_retries(transport: Transport, request: Any, max_attempts: int = 5,
                       base_delay: float = 60.0, jitter: float = 5.0,
                       sleep: Callable[[float], None] = time.sleep) -> tuple[int, str | None, int, float]:
    """Call once, retrying only on HTTP 429 with exponential backoff.

    Returns (last status, body or None, attempts made, seconds waited).
    """
    waited = 0.0
    for attempt in range(1, max_attempts + 1):
        status, body = transport(request)
        if status != RATE_LIMITED or attempt == max_attempts:
            return status, (body if status == 200 else None), attempt, waited
        delay = base_delay * 2 ** (attempt - 1) + random.uniform(0, jitter)
        sleep(delay)
        waited += delay
    raise AssertionError("unreachable")


def http_fetcher(transport_factory: Callable[[], Transport] = urllib_transport, n_tasks: int = 8,
                 calls_per_minute: float | None = None, **retry) -> Callable[[DataFrame], DataFrame]:
    """A fetcher calling ``transport_factory()`` on the executors, ``n_tasks`` requests at a time.

    ``calls_per_minute`` is a budget for all tasks together, retries included. Each task gets an equal share
    of it, so the budget holds without the tasks knowing of each other.
    """
    def fetch(requests: DataFrame) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            transport = transport_factory()
            if calls_per_minute:
                transport = paced(transport, 60.0 * n_tasks / calls_per_minute, **{k: v for k, v in retry.items() if k == "sleep"})
            for b in batches:
                for r in b.itertuples(index=False):
                    status, body, attempts, waited = fetch_with_retries(transport, r, **retry)
                    yield pd.DataFrame([{  # at once, so that no task holds many bodies
                        "request_id": None, "estacion_id": r.estacion_id, "endpoint": r.endpoint,
                        "chunk_start": r.chunk_start, "chunk_end": r.chunk_end, "attempt": attempts,
                        "requested_at": dt.datetime.now().replace(microsecond=0),
                        "status": status, "body": body, "waited_s": waited}])
        return (requests.repartition(n_tasks).mapInPandas(run, RESPONSE_SCHEMA)
                .withColumn("request_id", F.monotonically_increasing_id()))
    return fetch


# ---------------------------------------------------------------- answers from a log of earlier responses

REPLY = "array<struct<status: int, body: string>>"


def replay_transport() -> Transport:
    """Answers each call for a request with the next of the request's ``replies``; after the last, with an error."""
    request, calls = None, 0

    def call(asked):
        nonlocal request, calls
        request, calls = asked, calls + 1 if asked is request else 1
        reply = asked.replies[calls - 1] if calls <= len(asked.replies) else {"status": 500, "body": None}
        return reply["status"], reply["body"]
    return call


def replay(requests: DataFrame, replies: DataFrame, **retry) -> DataFrame:
    """Send requests through the client, with answers from ``replies`` (by ``REQUEST_KEY``). Waits are counted, not spent."""
    answered = requests.join(replies, REQUEST_KEY, "left").withColumn("replies", F.coalesce("replies", F.array().cast(REPLY)))
    return http_fetcher(replay_transport, sleep=lambda seconds: None, **retry)(answered)


def logged_replies(log: DataFrame) -> DataFrame:
    """The logged responses of each request, in the order in which they arrived."""
    ordered = F.array_sort(F.collect_list(F.struct("requested_at", "request_id", "status", "body")))
    return log.groupBy(*REQUEST_KEY).agg(ordered.alias("all")).select(
        *REQUEST_KEY, F.transform("all", lambda r: F.struct(r["status"], r["body"])).cast(REPLY).alias("replies"))


def hours_on_record(requests: DataFrame, log: DataFrame, most_limits: int = 4) -> DataFrame:
    """For each request, a reply with all hours on its dates that the log holds for its station and endpoint.

    Hours may come from responses to other requests; the latest response that holds an hour counts. Before that
    the service refuses as many calls as it did for those dates, ``most_limits`` at most. A request without
    any hour fails.
    """
    days = requests.select(*REQUEST_KEY, F.explode(F.sequence("chunk_start", "chunk_end")).alias("date")).distinct()
    series = ["estacion_id", "endpoint"]
    entries = explode_hourly_json(log, HOUR_KEYS).withColumn("date", F.to_date(parse_iso_hour("time"))).join(
        days.select(*series, "date").distinct(), [*series, "date"], "left_semi")
    latest = entries.groupBy(*series, "date", "time").agg(
        F.max_by(F.struct(*HOURLY_VARIABLES), F.struct("requested_at", "request_id", "pos")).alias("of"))
    hours = latest.join(days, [*series, "date"]).groupBy(*REQUEST_KEY).agg(F.array_sort(F.collect_list(F.struct("time", "of.*"))).alias("hours"))
    body = F.to_json(F.struct(F.struct(*[F.col("hours")[c].alias(c) for c in ["time", *HOURLY_VARIABLES]]).alias("hourly")))
    refused = log.filter(F.col("status") == RATE_LIMITED).select(*series, "request_id", F.explode(F.sequence("chunk_start", "chunk_end")).alias("date"))
    limits = refused.join(days, [*series, "date"]).groupBy(*REQUEST_KEY).agg(F.count_distinct("request_id").alias("limits"))
    limit = F.struct(F.lit(RATE_LIMITED).alias("status"), F.lit(None).cast("string").alias("body"))
    n = F.least(F.coalesce("limits", F.lit(0)), F.lit(most_limits)).cast("int")
    return hours.select(*REQUEST_KEY, body.alias("body")).join(limits, REQUEST_KEY, "left").select(
        *REQUEST_KEY, F.concat(F.array_repeat(limit, n), F.array(F.struct(F.lit(200).alias("status"), "body"))).cast(REPLY).alias("replies"))


def replay_fetcher(log: DataFrame, **retry) -> Callable[[DataFrame], DataFrame]:
    """A fetcher for which ``log`` stands in for the service."""
    return lambda requests: replay(requests, hours_on_record(requests, log), **retry)
