"""Catalog tables over the lake's Parquet folders.

Tables are registered over files that already exist (``LOCATION``), so registering never copies
or rewrites data. The hourly table is partitioned by year, month and station; folders written
after it was registered become visible once its partitions are recovered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airlake.schemas import MEASUREMENTS, METEO_HOURLY

HOURLY_PARTITIONS = ["year", "month", "estacion_id"]


def _ddl_columns(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def _location(path: str) -> str:
    return path.replace("'", "\\'")


def _at_location(spark: SparkSession, name: str, location: str) -> None:
    """Fail if ``name`` was registered earlier over other files."""
    stored = next(r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {name}").collect() if r.col_name == "Location")
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    a, b = (p.getFileSystem(conf).makeQualified(p).toString() for p in map(spark._jvm.org.apache.hadoop.fs.Path, (stored, location)))
    if a != b:
        raise ValueError(f"table {name} is registered over {a}, not {b}")


def table_external(spark: SparkSession, name: str, location: str,
                   schema: StructType = MEASUREMENTS) -> DataFrame:
    """Register Parquet files at ``location`` as table ``name`` with ``schema``; return the table."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl_columns(schema)}) USING PARQUET "
              f"LOCATION '{_location(location)}'")
    _at_location(spark, name, location)
    return spark.table(name)


def table_partitioned(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Create the partitioned hourly table if absent, then register its existing partitions.

    17 data columns and the partition columns year, month, estacion_id, Snappy Parquet. A
    second run finds the table and only recovers partitions again.
    """
    data = StructType([f for f in METEO_HOURLY.fields if f.name not in HOURLY_PARTITIONS])
    keys = StructType([METEO_HOURLY[k] for k in HOURLY_PARTITIONS])
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl_columns(data)}, {_ddl_columns(keys)}) "
              f"USING PARQUET PARTITIONED BY ({', '.join(HOURLY_PARTITIONS)}) "
              f"OPTIONS ('compression' 'snappy') LOCATION '{_location(location)}'")
    _at_location(spark, name, location)
    table_recover_partitions(spark, name)
    return read_meteo_table(spark, name)


def table_recover_partitions(spark: SparkSession, name: str) -> None:
    """Add partition folders written since ``name`` was registered to the catalog."""
    spark.catalog.recoverPartitions(name)


def read_meteo_table(spark: SparkSession, name: str) -> DataFrame:
    """The hourly table in the lake's column order."""
    return spark.table(name).select(*[f.name for f in METEO_HOURLY.fields])
