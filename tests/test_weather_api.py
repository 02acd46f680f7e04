"""The retry policy of the weather API client, against a scripted transport."""

import datetime as dt
import json

from airlake.schemas import API_PAYLOADS
from airlake.sources import weather_api
from airlake.sources.weather_api import fetch_with_retries


def _scripted(statuses):
    calls = iter(statuses)
    return lambda *_: (lambda s: (s, "{}" if s == 200 else None))(next(calls))


def _fetch(statuses, **kw):
    waits = []
    out = fetch_with_retries(_scripted(statuses), None, jitter=0.0, sleep=waits.append, **kw)
    return out, waits


def test_rate_limits_are_retried_with_doubling_waits():
    (status, body, attempts, waited), waits = _fetch([429, 429, 200])
    assert (status, body, attempts) == (200, "{}", 3)
    assert waits == [60.0, 120.0] and waited == 180.0


def test_gives_up_after_max_attempts():
    (status, body, attempts, _), waits = _fetch([429] * 5)
    assert (status, body, attempts) == (429, None, 5)
    assert waits == [60.0, 120.0, 240.0, 480.0]


def test_other_errors_are_not_retried():
    (status, body, attempts, waited), waits = _fetch([500, 200])
    assert (status, body, attempts, waited) == (500, None, 1, 0.0) and waits == []


def test_jitter_stays_within_bounds():
    waits = []
    fetch_with_retries(_scripted([429, 200]), None, base_delay=1.0, jitter=5.0,
                       sleep=waits.append)
    assert 1.0 <= waits[0] <= 6.0


class _FlakyService:
    """A made-up service: rate-limits each request once, then answers with one hour of data."""

    def __init__(self):
        self.seen = set()

    def __call__(self, request):
        key = (request.endpoint, request.lat, request.lon, str(request.chunk_start))
        if key not in self.seen:
            self.seen.add(key)
            return 429, None
        return 200, '{"hourly": {"time": ["%sT00:00"], "temperature_2m": [%s]}}' % (request.chunk_start, request.lat)


def test_http_fetcher_runs_on_executors_and_retries(spark):
    from airlake.sources.weather_api import http_fetcher
    requests = spark.createDataFrame(
        [(i, float(i), -74.0, ep, dt.date(2024, 1, 1), dt.date(2024, 3, 31))
         for i in range(1, 6) for ep in ("weather", "air_quality")],
        "estacion_id INT, lat DOUBLE, lon DOUBLE, endpoint STRING, chunk_start DATE, chunk_end DATE")
    fetch = http_fetcher(_FlakyService, n_tasks=3, base_delay=0.0, jitter=0.0)
    rows = fetch(requests).collect()
    assert len(rows) == 10
    assert all(r["status"] == 200 and r["attempt"] == 2 and r["body"] for r in rows)
    assert len({r["request_id"] for r in rows}) == 10


def test_report_has_every_call(spark):
    from airlake.operators.payloads import call_report
    at = lambda h: dt.datetime(2025, 7, 1, h)
    start, end = dt.date(2024, 1, 1), dt.date(2024, 3, 31)
    # Made-up response log: twelve calls for one chunk, another chunk's error and a reply without a body.
    rows = [(i, 1, "weather", start, end, i, at(i), 429 if i < 12 else 200, None if i < 12 else "{}") for i in range(1, 13)]
    rows += [(40, 3, "air_quality", start, end, 1, at(1), 500, None), (41, 3, "air_quality", start, end, 2, at(2), 200, None)]
    got = {r["request_id"]: (r["status"], r["attempt"], r["outcome"], r["wait_s"]) for r in
           call_report(spark.createDataFrame(rows, API_PAYLOADS)).collect()}
    assert len(got) == 14
    assert got[1] == (429, 1, "retry", 60.0) and got[4] == (429, 4, "retry", 480.0)
    assert got[5] == (429, 5, "gave up", 0.0) and got[12] == (200, 12, "fetched", 0.0)
    assert got[40][2] == got[41][2] == "failed"


def test_calls_keep_their_distance():
    now, waits = [100.0], []

    def sleep(seconds):
        waits.append(seconds)
        now[0] += seconds

    call = weather_api.paced(lambda request: (200, request), 1.5, sleep, lambda: now[0])
    assert call("a") == (200, "a") and waits == []
    now[0] += 0.5
    call("b")
    now[0] += 9
    call("c")
    assert waits == [1.0]


def _log(spark, *rows):
    """A made-up response log from (id, endpoint, first and last day of January 2024, status, body)."""
    return spark.createDataFrame([(i, 1, endpoint, dt.date(2024, 1, a), dt.date(2024, 1, b), 1, dt.datetime(2025, 7, 1, i), status, body)
                                  for i, endpoint, a, b, status, body in rows], API_PAYLOADS)


def _hours(times, temperatures):
    return json.dumps({"hourly": {"time": times, "temperature_2m": temperatures}})


def test_replayed_requests_meet_the_logged_responses_in_order(spark):
    log = _log(spark, (3, "weather", 1, 9, 200, "late"), (1, "weather", 1, 9, 429, None), (2, "weather", 1, 9, 429, None), (4, "weather", 1, 9, 200, "later"),
               (5, "air_quality", 1, 9, 500, None), (6, "air_quality", 1, 9, 200, "after an error"), *[(6 + i, "weather", 2, 9, 429, None) for i in range(1, 7)])
    requests = log.select(*weather_api.REQUEST_KEY).distinct()
    got = weather_api.replay(requests, weather_api.logged_replies(log), jitter=0.0).collect()
    assert sorted((r.endpoint, r.chunk_start.day, r.status, r.attempt, r.waited_s, r.body) for r in got) == [
        ("air_quality", 1, 500, 1, 0.0, None), ("weather", 1, 200, 3, 180.0, "late"), ("weather", 2, 429, 5, 900.0, None)]


def test_hours_on_record_come_from_any_response(spark):
    first, second, other = "2024-01-01T23:00", "2024-01-02T00:00", "2024-01-05T00:00"
    log = _log(spark, (1, "weather", 1, 2, 429, None), (2, "weather", 1, 2, 200, _hours([first, second, second], [1.5, 2.0, 3.0])),
               (3, "weather", 2, 5, 200, _hours([second, other], [None, 4.0])), (4, "air_quality", 1, 2, 200, "{}"))
    requests = spark.createDataFrame([(1, e, dt.date(2024, 1, 1), dt.date(2024, 1, 3)) for e in ("weather", "air_quality")],
                                     "estacion_id int, endpoint string, chunk_start date, chunk_end date")
    got = {r.endpoint: r for r in weather_api.replay_fetcher(log, jitter=0.0)(requests).collect()}
    hourly = json.loads(got["weather"].body)["hourly"]
    assert (hourly["time"], hourly["temperature_2m"]) == ([first, second], [1.5, None])
    assert (got["weather"].attempt, got["weather"].waited_s) == (2, 60.0)
    assert (got["air_quality"].status, got["air_quality"].body) == (500, None)
