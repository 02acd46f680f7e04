"""The loader's cleaners against plain-Python statements of their rules, on every raw row."""

import datetime as dt
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from airlake.operators import measurements as M
from airlake.plans import lake_queries as lq
from airlake.schemas import MEASUREMENT_COLUMNS

NULL_MARKERS = {"", "nan", "NaN", "None", "NULL"}
MONTHS = {m: i + 1 for i, m in enumerate(
    ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"])}


def py_string(v):
    if v is None:
        return None
    s = v.strip()
    return None if s in NULL_MARKERS else s


def py_decimal(v):
    if v is None:
        return None
    s = re.sub(r"[^0-9.\-]", "", v.replace(",", "."))
    return float(s) if re.fullmatch(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)", s) else None


def py_integer(v):
    d = py_decimal(v)
    return None if d is None else round(d)


def _ts(y, mo, d, h=0, mi=0, s=0):
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0))
    except ValueError:
        return None


FRACTION = r"(?:\.[0-9]{1,9})?"


def py_timestamp(v):
    """First form that fits: ISO, month-first slashes, day-first slashes, export 12-hour form."""
    if v is None:
        return None
    s = v.strip()
    forms = []
    m = re.fullmatch(rf"([0-9]{{4}})-([0-9]{{2}})-([0-9]{{2}}) ([0-9]{{2}}):([0-9]{{2}}):([0-9]{{2}}){FRACTION}", s)
    forms.append(m and _ts(*m.groups()))
    m = re.fullmatch(rf"([0-9]{{4}})-([0-9]{{2}})-([0-9]{{2}})[Tt]([0-9]{{2}}):([0-9]{{2}})(?::([0-9]{{2}}))?{FRACTION}", s)
    forms.append(m and _ts(*m.groups()))
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", s)
    forms.append(m and _ts(*m.groups()))
    slash = rf"([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})(?: ([0-9]{{1,2}}):([0-9]{{2}})(?::([0-9]{{2}}))?{FRACTION})?"
    m = re.fullmatch(slash, s)
    if m:
        a, b, y, h, mi, sec = m.groups()
        forms.append(_ts(y, a, b, h or 0, mi or 0, sec))
        forms.append(_ts(y, b, a, h or 0, mi or 0, sec))
    m = re.fullmatch(r"([0-9]{4}) ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) ([AaPp][Mm])", s)
    if m and m.group(2).lower() in MONTHS and 1 <= int(m.group(4)) <= 12:
        y, mon, d, h, mi, sec, ap = m.groups()
        h = int(h) % 12 + (12 if ap.lower() == "pm" else 0)
        forms.append(_ts(y, MONTHS[mon.lower()], d, h, mi, sec))
    return next((f for f in forms if f), None)


# Made-up odd values for the cleaners, beside every raw row.
ODD_TEXT = [None, "", "  ", "nan", "NaN", "None", "NULL", "Null", "\tBogotá ", " x y ",
            "3,14", "-7.5 ppb", "1e3", "24.17 µg/m3", "1,234.5", "abc", "-9999", "2,5", "3.5",
            "60 min", "1440", "0.5", "-", ".5", "5.",
            "2021-03-05 13:00:00", "2021-03-05T13:00", "2021-03-05T13:00:07.25", "2021-03-05",
            "03/04/2021", "13/04/2021", "31/02/2021", "3/4/2021 7:05", "03/04/2021 13:00:59",
            "2021 Mar 05 01:00:00 PM", "2021 Ene 05 01:00:00 PM", "2021 mar 05 12:30:00 am",
            " 2021 Dec 31 11:59:59 PM\t", "2021-02-30 00:00:00"]


def _inputs(spark, lake):
    raw = lq._raw(spark, lake)
    odd = spark.createDataFrame([tuple([v] * len(MEASUREMENT_COLUMNS)) for v in ODD_TEXT], raw.schema)
    return raw.unionByName(odd)


def _same(got, expected):
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-12), (g, e)
            else:
                assert a == b, (g, e)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_conform_schema_follows_the_cleaning_rules(spark, scale):
    lake = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    raw = _inputs(spark, lake)
    conformed = M.conform_schema(raw)
    assert conformed.columns == MEASUREMENT_COLUMNS
    pyfn = {"text": py_string, "decimal": py_decimal, "integer": py_integer, "timestamp": py_timestamp}
    expected = [tuple(pyfn[M.LOADER_KINDS[c]](r[c]) for c in MEASUREMENT_COLUMNS) for r in raw.collect()]
    key = lambda t: tuple((x is None, str(x)) for x in t)
    _same(sorted((tuple(r) for r in conformed.collect()), key=key), sorted(expected, key=key))


def test_single_cleaners_on_odd_values(spark):
    df = spark.createDataFrame([(v,) for v in ODD_TEXT], "t STRING")
    from airlake.functions.cleaning import clean_decimal, clean_integer, clean_string
    from airlake.functions.temporal import parse_timestamp_any
    got = df.select("t", clean_string("t"), clean_decimal("t"), clean_integer("t"),
                    parse_timestamp_any("t")).collect()
    for t, s, d, i, ts in got:
        assert (s, d, i, ts) == (py_string(t), py_decimal(t), py_integer(t), py_timestamp(t)), t
    examples = {r[0]: r for r in got}
    assert examples["1e3"][2] == 13.0 and examples["24.17 µg/m3"][2] == 24.173
    assert examples["2,5"][3] == 2 and examples["3.5"][3] == 4
    assert examples["03/04/2021"][4] == dt.datetime(2021, 3, 4)
    assert examples["13/04/2021"][4] == dt.datetime(2021, 4, 13)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_report_and_dropped_rows_agree(spark, scale):
    lake = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    raw = lq._raw(spark, lake)
    report = lq.load_report(spark, lake).first()
    kept = lq.drop_invalid_rows(spark, lake).count()
    total = raw.count()
    expected_kept = sum(1 for r in raw.select("med_fecha_inicio").collect() if py_timestamp(r[0]) is not None)
    assert (report["total"], report["kept"], report["discarded"]) == (total, expected_kept, total - expected_kept)
    assert kept == expected_kept
    assert math.isclose(report["discarded_pct"], 100.0 * (total - kept) / total)


def test_normalize_headers(spark):
    df = spark.createDataFrame([tuple(range(6))], [" DURACIÓN ", "Duration", ":id", "Unnamed: 0", "duraci_n", "Estacion_ID"])
    assert M.header_mapping(df) == [(1, " DURACIÓN ", "duracion"), (2, "Duration", "duracion"),
                                    (3, ":id", None), (4, "Unnamed: 0", None), (5, "duraci_n", "duracion"),
                                    (6, "Estacion_ID", "estacion_id")]
