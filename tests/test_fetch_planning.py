"""Fetch planning: the resolved date range, its three-month chunks and the chunks still missing."""

import datetime as dt

from airlake.operators import stations

D = dt.date


def _catalog(spark, spans):
    rows = [(i + 1, lo, hi) for i, (lo, hi) in enumerate(spans)]
    return spark.createDataFrame(rows, "estacion_id INT, date_min DATE, date_max DATE")


def _range(spark, spans, today, start=None, end=None):
    r = stations.resolve_date_range(_catalog(spark, spans), today, start, end).collect()
    assert len(r) == 1
    return r[0]["start_date"], r[0]["end_date"]


def test_range_without_stations_is_last_month_to_yesterday(spark):
    assert _range(spark, [], D(2024, 3, 10)) == (D(2024, 2, 1), D(2024, 3, 9))


def test_range_defaults_to_the_last_week_of_data(spark):
    assert _range(spark, [(D(2024, 1, 1), D(2024, 2, 20))], D(2024, 3, 10)) == (D(2024, 2, 13), D(2024, 2, 20))


def test_range_start_never_before_earliest_date(spark):
    assert _range(spark, [(D(2024, 2, 18), D(2024, 2, 20))], D(2024, 3, 10)) == (D(2024, 2, 18), D(2024, 2, 20))


def test_range_is_capped_at_yesterday(spark):
    spans = [(D(2024, 1, 1), D(2024, 5, 1)), (D(2023, 6, 1), D(2023, 7, 1))]
    assert _range(spark, spans, D(2024, 3, 10)) == (D(2024, 3, 2), D(2024, 3, 9))
    assert _range(spark, spans, D(2024, 3, 10), D(2020, 1, 1), D(2030, 1, 1)) == (D(2020, 1, 1), D(2024, 3, 9))
    assert _range(spark, spans, D(2024, 3, 10), None, D(2024, 1, 15)) == (D(2024, 3, 2), D(2024, 1, 15))
    assert _range(spark, spans, D(2024, 3, 10), D(2023, 1, 1), None) == (D(2023, 1, 1), D(2024, 3, 9))


def _add_months(d, n):
    y, m = divmod(d.month - 1 + n, 12)
    y, m = d.year + y, m + 1
    last = (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(y, m, min(d.day, last))


def _brute_chunks(start, end):
    out, s = [], start
    while s <= end:
        nxt = _add_months(s, 3)
        out.append((s, min(nxt - dt.timedelta(days=1), end)))
        s = nxt
    return out


def _chunks(spark, start, end, n_stations=2):
    cat = _catalog(spark, [(start, end)] * n_stations)
    rows = stations.date_chunks(cat, start, end).collect()
    return sorted((r["estacion_id"], r["chunk_start"], r["chunk_end"]) for r in rows)


def test_chunks_tile_the_range(spark):
    for start, end in [(D(2020, 1, 1), D(2024, 12, 31)), (D(2021, 1, 31), D(2021, 12, 1)),
                       (D(2020, 2, 29), D(2021, 3, 1)), (D(2024, 3, 5), D(2024, 3, 5)),
                       (D(2019, 11, 30), D(2025, 6, 29))]:
        got = _chunks(spark, start, end)
        expected = sorted((i, s, e) for i in (1, 2) for s, e in _brute_chunks(start, end))
        assert got == expected, (start, end)
    assert len(_chunks(spark, D(2020, 1, 1), D(2024, 12, 31), 1)) == 20


def test_chunks_keep_or_clamp_day_of_month(spark):
    starts = [s for _, s, _ in _chunks(spark, D(2021, 1, 31), D(2021, 12, 31), 1)]
    assert starts[:3] == [D(2021, 1, 31), D(2021, 4, 30), D(2021, 7, 30)]


def test_inverted_range_gives_no_chunks(spark):
    assert _chunks(spark, D(2024, 5, 1), D(2024, 4, 1)) == []


def test_pending_chunks_need_one_missing_month(spark):
    chunks = spark.createDataFrame(
        [(1, D(2024, 1, 1), D(2024, 3, 31)), (1, D(2024, 4, 1), D(2024, 6, 30)),
         (2, D(2024, 1, 15), D(2024, 2, 10))],
        "estacion_id INT, chunk_start DATE, chunk_end DATE")
    # Station 1 has all of January to March stored (March only in part); station 2 only January.
    meteo = spark.createDataFrame(
        [(1, 2024, 1), (1, 2024, 2), (1, 2024, 3), (1, 2024, 3), (2, 2024, 1), (3, 2024, 2)],
        "estacion_id INT, year INT, month INT")
    got = sorted(tuple(r) for r in stations.pending_chunks(chunks, meteo).collect())
    assert got == [(1, D(2024, 4, 1), D(2024, 6, 30)), (2, D(2024, 1, 15), D(2024, 2, 10))]
