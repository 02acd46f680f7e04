"""Hourly rows from a stream of API responses, with hand-written expectations."""

import datetime as dt
import json

import pytest

from airlake.schemas import API_PAYLOADS
from airlake.sinks.parquet import read_hourly
from airlake.streaming import payload_upsert as up

D = dt.date
T = dt.datetime
H = ["2024-01-01T00:00", "2024-01-01T01:00"]


def _body(times, **series):
    # Made-up API response bodies for the test.
    return json.dumps({"latitude": 0, "hourly": {"time": times, **series}})


def _row(rid, station, endpoint, at, status, body, start=D(2024, 1, 1)):
    return (rid, station, endpoint, start, D(2024, 3, 31), 1, at, status, body)


RESPONSES = [
    _row(2, 1, "weather", T(2025, 7, 1, 9), 200, _body([*H, H[1]], temperature_2m=[20.0, 21.0, 22.0]), D(2023, 12, 1)),
    _row(1, 1, "weather", T(2025, 7, 1, 10), 200, _body(H[:1], temperature_2m=[10.0])),
    _row(3, 1, "weather", T(2025, 7, 1, 11), 429, None),
    _row(4, 2, "weather", T(2025, 7, 1, 11), 200, _body(H, temperature_2m=[1.0, 2.0])),
    _row(5, 1, "air_quality", T(2025, 7, 2), 200, _body([*H, H[0]], pm10=[5.0, 6.0, None])),
    _row(6, 1, "air_quality", T(2025, 7, 2), 200, _body(["2024-01-01T02:00", "soon"], pm10=[9.0, 9.0])),
    _row(7, 1, "weather", T(2025, 7, 2, 9), 200, '{"latitude": 0}'),
]
# The later body lacks 01:00, which keeps the earlier body's last entry; the last air quality of 00:00
# is null; station 2 is not in the catalog.
EXPECTED = {T(2024, 1, 1, 0): (10.0, None), T(2024, 1, 1, 1): (22.0, 6.0)}


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame([(1, 4.5, -74.0)], "estacion_id INT, latitud DOUBLE, longitud DOUBLE")


@pytest.mark.parametrize("order", [range(7), [4, 5, 6, 0, 1, 2, 3]])
@pytest.mark.parametrize("cuts", [[], [1], [1, 2, 3, 4, 5, 6], [5]])
def test_table_is_current_after_each_batch_and_replays_change_nothing(spark, tmp_path, catalog, cuts, order):
    arriving, paths = [RESPONSES[i] for i in order], (str(tmp_path / "hourly"), str(tmp_path / "waiting"))
    for a, b in zip([0, *cuts], [*cuts, len(RESPONSES)]):
        for start in {0, a}:  # all earlier batches run again after a failure
            up.merge_batch(spark.createDataFrame(arriving[start:b], API_PAYLOADS), *paths, catalog)
    rows = read_hourly(spark, paths[0]).collect()
    assert len(rows) == 2 and {r["timestamp"]: (r["temperature_2m"], r["pm10"]) for r in rows} == EXPECTED
    assert up.read_enriched(spark, paths[0]).count() == 2


def test_untouched_station_months_keep_their_files(spark, tmp_path, catalog):
    paths = (str(tmp_path / "hourly"), str(tmp_path / "waiting"))
    for rid, month in ((1, "01"), (2, "02"), (3, "02")):
        body = _body([f"2024-{month}-03T00:00"], temperature_2m=[float(rid)])
        up.merge_batch(spark.createDataFrame([_row(rid, 1, "weather", T(2025, 7, rid), 200, body)], API_PAYLOADS), *paths, catalog)
        if rid == 2:
            before = {p: p.stat().st_mtime_ns for p in (tmp_path / "hourly").rglob("part-*")}
    after = {p: p.stat().st_mtime_ns for p in (tmp_path / "hourly").rglob("part-*")}
    assert len(before) == len(after) == 2 and len(before.items() & after.items()) == 1
    assert sorted(r.temperature_2m for r in read_hourly(spark, paths[0]).collect()) == [1.0, 3.0]


def test_no_success_yet_is_an_empty_table(spark, tmp_path, catalog):
    paths = (str(tmp_path / "hourly"), str(tmp_path / "waiting"))
    up.merge_batch(spark.createDataFrame(RESPONSES[2:3], API_PAYLOADS), *paths, catalog)
    assert up.read_enriched(spark, paths[0]).count() == 0
