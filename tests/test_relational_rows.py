"""Typing of clean measurements for the relational table (the JDBC I/O itself needs a database)."""

from decimal import Decimal

from airlake.operators.measurements import conform_schema, drop_invalid_rows
from airlake.plans import lake_queries as lq
from airlake.sinks.relational import column_types, relational_rows


def test_rows_get_distinct_positive_ids_and_fixed_decimals(spark, odd):
    clean = drop_invalid_rows(conform_schema(lq._raw(spark, odd)))
    rows = relational_rows(clean)
    assert dict(rows.dtypes)["med_concentracion_estandar"] == "decimal(15,4)"
    assert dict(rows.dtypes)["latitud"] == "decimal(12,6)" and dict(rows.dtypes)["duracion"] == "int"
    ids = rows.select("id").collect()
    assert len(ids) == clean.count() == len({r[0] for r in ids}) and min(r[0] for r in ids) > 0


def test_values_that_do_not_fit_become_null(spark):
    clean = spark.createDataFrame([("1", 12.34567, 4.5, 1e12, 3)],
                                  "estacion_id STRING, med_concentracion_estandar DOUBLE, latitud DOUBLE, "
                                  "altitud DOUBLE, duracion BIGINT")
    full = clean
    for c in ["nombre_fgda", "nombre_est", "msfl_code", "med_fecha_inicio", "med_fecha_final", "longitud",
              "nombre_unidad", "sigla_unidad", "codigo_departamento", "departamento", "codigo_municipio",
              "municipio", "tipo_estacion"]:
        full = full.withColumn(c, full["estacion_id"].cast("string").substr(1, 0))
    r = relational_rows(full).first()
    assert r["med_concentracion_estandar"] == Decimal("12.3457")
    assert r["altitud"] is None and r["latitud"] == Decimal("4.500000")
    assert "med_concentracion_estandar DECIMAL(15,4)" in column_types()
