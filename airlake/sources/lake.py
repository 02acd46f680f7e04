"""Locating the lake's base tables.

A lake folder holds one Parquet dataset per table, named ``<table>.parquet``. Every reader takes
the folder as an argument; nothing here knows a fixed location.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RAW_MEASUREMENTS = "medicion_raw"
METEO_HOURLY = "meteo_hourly"
METEO_LEGACY = "meteo_legacy"
API_PAYLOADS = "api_payloads"


def table_path(lake_dir: str, name: str) -> str:
    return f"{lake_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    """Read one base table of the lake."""
    return spark.read.parquet(table_path(lake_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether the storage holds ``path``. Storage errors are raised, never taken for an absence."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(where)


def shared_dir(spark: SparkSession) -> str:
    """Storage that the driver and all executors share: the checkpoint folder, or the warehouse where none is set."""
    return (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
            or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name for a job's output, new in each run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in shared storage, so that later steps neither repeat nor lose it."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()
