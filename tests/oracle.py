"""Comparison of a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["medicion_raw", "meteo_hourly", "meteo_legacy", "api_payloads"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def lake_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_rows(sql: str, lake: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(lake, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in map(_norm, row))


def compare(spark_df, sql: str, lake: str, ordered: bool = False, rel: float = 1e-6,
            skip: tuple[str, ...] = ()) -> None:
    """Assert equal columns and rows (as multisets, or in order when ``ordered``)."""
    names, expected = duck_rows(sql, lake)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    idx = [i for i, n in enumerate(names) if n not in skip]
    if not ordered:
        got = sorted(got, key=lambda r: _key([r[i] for i in idx]))
        expected = sorted(expected, key=lambda r: _key([r[i] for i in idx]))
    for g, e in zip(got, expected):
        for i in idx:
            assert _close(g[i], e[i], rel), (names[i], g, e)
