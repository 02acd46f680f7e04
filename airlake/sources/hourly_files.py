"""Reading Parquet files of the lake: the partitioned hourly table and loose measurement files."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airlake.schemas import MEASUREMENTS, METEO_COLUMNS, METEO_HOURLY
from airlake.sources.lake import path_exists

# Columns the enrichment job needs from the measurement files.
STATION_COLUMNS = ["estacion_id", "nombre_est", "latitud", "longitud", "altitud", "departamento",
                   "municipio", "tipo_estacion", "med_fecha_inicio"]


def scan_parquet_partitioned(spark: SparkSession, path: str,
                             years: tuple[int, int] | None = None) -> DataFrame:
    """The hourly table stored as ``year=/month=/estacion_id=`` folders, for an inclusive year range.

    The schema is given, so the partition columns read as INT ('03' -> 3) with no inference
    pass, and the year predicate is a partition filter: folders outside the range are never
    listed into the scan.
    """
    df = spark.read.schema(METEO_HOURLY).parquet(path)
    if years is not None:
        df = df.where(F.col("year").between(years[0], years[1]))
    return df.select(*METEO_COLUMNS)


def scan_parquet_merge_schema(spark: SparkSession, path: str) -> DataFrame:
    """Hourly files with differing column sets, read under the union of their columns."""
    return spark.read.option("mergeSchema", "true").parquet(path).select(*METEO_COLUMNS)


def _stored_types(paths: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each file URI, the Spark types by column in its Parquet footer, or NULL if it isn't valid Parquet.

    Only invalid content is passed over: a file that can't be reached or opened raises.
    """
    import pyarrow as pa
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq
    from pyspark.sql.pandas.types import from_arrow_type

    for batch in paths:
        types = []
        for uri in batch["path"]:
            scheme, _, rest = uri.partition(":")
            if scheme == "file":
                fs, inner = pafs.LocalFileSystem(), unquote(rest)
            else:
                fs, inner = pafs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")
            with fs.open_input_file(inner) as f:
                try:
                    types.append({c.name: from_arrow_type(c.type, prefer_timestamp_ntz=True).simpleString() for c in pq.read_schema(f)})
                except pa.ArrowInvalid:
                    types.append(None)
        yield pd.DataFrame({"path": batch["path"], "types": types})


def _parquet_files(spark: SparkSession, prefix: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
            .option("recursiveFileLookup", "true").load(prefix)
            .select(F.col("_metadata.file_path").alias("path")))


def readable_files(spark: SparkSession, prefix: str, required: list[str]) -> DataFrame:
    """The ``*.parquet`` files under ``prefix`` whose footer reads and has ``required``, with those columns' types.

    Files are listed by Spark and their footers checked in parallel, a small Python step per
    file on the executors; file contents are not read here.
    """
    checked = _parquet_files(spark, prefix).mapInPandas(_stored_types, "path STRING, types MAP<STRING, STRING>")
    types = F.array(*[F.col("types")[c] for c in required])
    return checked.select("path", types.alias("types")).where(F.forall("types", lambda t: t.isNotNull()))


def scan_parquet_tolerant(spark: SparkSession, prefix: str, columns: list[str] | None = None,
                          schema: StructType = MEASUREMENTS) -> DataFrame:
    """Rows of every readable measurement file under ``prefix`` that has all ``columns``.

    Corrupt files, files that are not Parquet and files lacking a required column add nothing. Exactly the
    accepted files are then read, so any other error, such as one of the storage, is raised. Files may store a
    column in different types: each is read as it was written and cast to ``schema``, and a value that doesn't
    fit gives NULL. Raises ``FileNotFoundError`` when the prefix holds no ``*.parquet`` file at all.
    """
    columns = columns or STATION_COLUMNS
    if not path_exists(spark, prefix) or _parquet_files(spark, prefix).isEmpty():
        raise FileNotFoundError(f"no Parquet files under {prefix}")
    # The driver lists the files of any scan; here it lists them by the types in which they store the columns.
    stored = readable_files(spark, prefix, columns).groupBy("types").agg(F.collect_list("path").alias("paths")).collect()
    rows = spark.createDataFrame([], StructType([schema[c] for c in columns]))
    for group in stored:
        ddl = ", ".join(f"`{c}` {t}" for c, t in zip(columns, group.types))
        files = spark.read.schema(ddl).parquet(*[unquote(p) for p in group.paths])
        rows = rows.unionByName(files.select(*[F.col(c).try_cast(schema[c].dataType).alias(c) for c in columns]))
    return rows
