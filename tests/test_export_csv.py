"""Reading export files that are short, long, quoted or ordered differently. All lines are made up."""

import pytest

from airlake.sources import hourly_files, tables
from airlake.streaming.resumable_load import read_load_report, read_loaded, start_resumable_load

LINES = ["a,b,c", '1,"x, ""y""",3', "4,5", '6,"' + "long " * 3000 + '",8,9,10', "11,,13", '"14","","16"']


@pytest.fixture()
def export(tmp_path):
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "one.csv").write_text("\n".join(LINES) + "\n", encoding="utf-8")
    return tmp_path / "export"


@pytest.mark.parametrize("multiline", [True, False])
def test_the_load_skips_long_lines(spark, tmp_path, multiline):
    folder = tmp_path / "export"
    folder.mkdir()
    (folder / "x.csv").write_text("estacion_id,med_fecha_inicio\n7,2021 Mar 05 01:00:00 PM\n8,2021 Mar 05 01:00:00 PM,9\n9,\n", encoding="utf-8")
    paths = [str(tmp_path / p) for p in ("table", "report", "checkpoint")]
    start_resumable_load(spark, str(folder), *paths, multiline=multiline).awaitTermination()
    assert [r["estacion_id"] for r in read_loaded(spark, paths[0]).collect()] == ["7"]
    assert tuple(read_load_report(spark, paths[1]).first()) == (2, 1, 1, 50.0)


def test_tolerant_reader_skips_only_invalid_files(spark, tmp_path):
    folder = tmp_path / "with a space"
    spark.range(3).selectExpr("cast(id as int) as estacion_id").write.parquet(f"{folder}/good one")
    (folder / "bad.parquet").write_text("not Parquet")
    assert hourly_files.scan_parquet_tolerant(spark, str(folder), ["estacion_id"]).count() == 3
    with pytest.raises(FileNotFoundError):
        hourly_files.scan_parquet_tolerant(spark, str(tmp_path / "missing"))
    with pytest.raises(Exception, match="nowhere|scheme|FileSystem"):
        hourly_files.scan_parquet_tolerant(spark, "nowhere://bucket/x")


def test_a_table_keeps_its_place(spark, tmp_path):
    for name in "ab":
        spark.range(1).selectExpr("cast(id as int) as estacion_id").write.parquet(f"{tmp_path}/{name}")
    table = f"placed_{tmp_path.name.replace('-', '_')}"
    tables.table_external(spark, table, f"{tmp_path}/a")
    assert tables.table_external(spark, table, f"{tmp_path}/a").count() == 1
    with pytest.raises(ValueError):
        tables.table_external(spark, table, f"{tmp_path}/b")
    spark.sql(f"DROP TABLE {table}")
