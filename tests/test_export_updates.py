"""Merging a newer export into the stored measurements."""

import datetime as dt
import glob
import os

from airlake.plans.export_updates import export_changes, merge_new_export
from airlake.sinks.measurements import read_measurements
from airlake.sources.lake import new_folder

COLUMNS = "estacion_id int, msfl_code string, med_fecha_inicio timestamp_ntz, med_fecha_final timestamp_ntz, concentracion double"
MARCH, APRIL, MAY = (dt.datetime(2024, month, 30, 5) for month in (3, 4, 5))


def export(spark, *rows):
    return spark.createDataFrame([(1, "PM10", start, end, float(c)) for start, end, c in rows], COLUMNS)


def changes(df):
    return sorted((r.med_fecha_inicio, r.med_fecha_final is None, r.change) for r in df.collect())


def test_changes_and_their_reverse(spark):
    earlier = export(spark, (MARCH, None, 1), (MARCH, APRIL, 1), (APRIL, None, 2), (APRIL, None, 3), (MAY, None, 4))
    newer = export(spark, (MARCH, None, 1), (MARCH, None, 1), (APRIL, None, 3), (MAY, APRIL, 4), (MAY, None, 4))
    assert changes(export_changes(earlier, newer)) == [(MARCH, False, "removed"), (APRIL, True, "revised"), (MAY, False, "added")]
    assert changes(export_changes(newer, earlier)) == [(MARCH, False, "added"), (APRIL, True, "revised"), (MAY, False, "removed")]
    assert export_changes(newer, newer).isEmpty()


def test_missing_values_and_zeros_are_compared_as_equal(spark):
    rows = [(None, "PM10", MARCH, None, None), (1, None, MARCH, None, 0.0), (1, "PM10", None, APRIL, float("nan")), (1, "PM10", None, APRIL, None)]
    earlier = spark.createDataFrame([*rows, rows[0]], COLUMNS)
    same = spark.createDataFrame([rows[0], (1, None, MARCH, None, -0.0), *rows[2:], rows[3]], COLUMNS)
    assert export_changes(earlier, same).isEmpty() and export_changes(earlier.limit(0), same.limit(0)).isEmpty()
    newer = spark.createDataFrame([(None, "PM10", MARCH, None, 1.0), *rows[1:3]], COLUMNS)
    found = [(r.estacion_id, r.msfl_code, r.med_fecha_inicio, r.change) for r in export_changes(earlier, newer).collect()]
    assert sorted(found, key=str) == [(1, "PM10", None, "revised"), (None, "PM10", MARCH, "revised")]
    assert {r.change for r in export_changes(earlier, newer.limit(0)).collect()} == {"removed"}


def test_exports_are_compared_in_one_shuffle(spark):
    found = export_changes(export(spark, (MARCH, None, 1)), export(spark, (MARCH, None, 2)))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_only_changed_months_are_written_again(spark):
    def files():
        return {f: os.stat(f).st_mtime_ns for f in glob.glob(path.removeprefix("file:") + "/month=*/*.parquet")}

    def stored():
        return sorted((r.med_fecha_inicio, r.concentracion) for r in read_measurements(spark, path).collect())

    path = new_folder(spark, "measurements")
    first = merge_new_export(spark, export(spark, (MARCH, None, 1), (APRIL, None, 2), (MAY, None, 3)), path)
    assert (first.added, first.removed, first.revised) == (3, 0, 0) and len(stored()) == 3
    before = files()
    second = merge_new_export(spark, export(spark, (MARCH, None, 1), (MAY, None, 4)), path)
    assert (second.added, second.removed, second.revised) == (0, 1, 1)
    assert stored() == [(MARCH, 1.0), (MAY, 4.0)]  # April is empty now
    kept = [f for f, time in files().items() if before.get(f) == time]
    assert len(kept) == 1 and "month=2024-03-01" in kept[0]
    after = files()
    third = merge_new_export(spark, export(spark, (MARCH, None, 1), (MAY, None, 4)), path)
    assert (third.added, third.removed, third.revised) == (0, 0, 0) and files() == after
